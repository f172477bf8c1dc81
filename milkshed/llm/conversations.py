"""Repair conversations to have at most one leading system message, then complete exchanges.

Spark sorts the messages, flags their faults and splits them into blocks, all without shuffling the
full texts. A *piece* is the part of one conversation that falls in one block, and the
``role_grammar`` parser only ever processes one piece at a time. For a conversation that spans
blocks, a few candidate routes per piece are chained to choose the parser stacks at the block
boundaries. If there are too many pieces for one chain, each run of pieces is first merged into one
larger piece. This bounds the size of every group regardless of conversation length.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from milkshed.functions.sql import (
    case_when_label,
    to_aliased_columns,
    over,
    with_columns,
)
from milkshed.llm.role_grammar import NEW_ROLES, NO_ROLE, EditCosts, RoleParser
from milkshed.llm.tasks import sizes_to_offsets, extend_schema, offsets_to_run_ids
from milkshed.skew import compute_partition_count, with_group_aggregates
from milkshed.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    ensure_materialized,
)
from milkshed.workers import map_batches

BLOCK_MESSAGES = 1024
CHAIN_PIECES = 1024
TIE_CHARACTERS = 48
WHITE_SPACE = r"' \t\n\u000B\u000C\r'"
DIGEST = (
    "unhex(sha2(concat(length(nvl(role, '')), ':', nvl(role, ''), nvl(text, '')), 256))"
)
LEGAL_NEIGHBOURS = "('su', 'ua', 'au')"
# Candidate parses of a piece, sorted by edit script. ``turns`` counts the messages after repair.
ROUTES = "routes array<struct<entry: int, exit: int, cost: bigint, turns: bigint>>"
# Boundary conditions for parsing a complete conversation.
ENDS = {
    "entry": str(RoleParser.START),
    "exit": str(RoleParser.ACCEPTED),
    "turns_before": "0L",
    "previous": "''",
}
CHOICE = "block bigint, entry int, exit int, turns_before bigint, previous string"
STEPS = (
    "step bigint, action string, new_initial string, new_turn bigint, previous string"
)


def plan_repairs(
    messages: DataFrame,
    costs: EditCosts = EditCosts(),
    block_messages: int = BLOCK_MESSAGES,
    chain_pieces: int = CHAIN_PIECES,
) -> DataFrame:
    """Return each conversation's minimum-cost edits, one per row, indexed by ``block``, ``step``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. An
    edit's ``action`` is K(eep), R(erole), D(elete) or I(nsert), and ties between repairs are broken
    by the lexicographic order of these letters. Each edit includes its ``cost``, the message's
    ``turn``, ``role`` and ``fault``, whether that role ``is_illegal`` after the previous one, and
    the ``new_turn`` and ``new_role``. Roles are identified by their initials.

    Only the first matching fault applies: a ``blank`` text or a ``duplicate`` of an earlier role
    and text must be deleted, and a ``truncated`` text, which does not end a sentence, costs extra
    to keep. A null role or text is treated as empty, and texts may have any length. Null turns sort
    first, and ties are broken by role, text prefix and then digest. A repeated row counts as a
    duplicate. Rows with a null ``conv_id`` form one conversation, and empty input yields no edits.
    """
    if block_messages < 1 or chain_pieces < 2:
        raise ValueError("a block needs a message, and a chain two pieces")

    def build_edits() -> DataFrame:
        pieces = materialize(
            _split_into_blocks(materialize(_order_messages(messages)), block_messages)
        )
        complete_pieces = with_columns(pieces.filter("is_whole"), **ENDS)
        partial_pieces = pieces.filter("NOT is_whole")
        selected_routes = _select_block_routes(
            _compute_block_routes(partial_pieces, costs), chain_pieces
        )
        routed_pieces = partial_pieces.join(selected_routes, ["conversation", "block"])
        return _format_edits(
            _steps(complete_pieces.unionByName(routed_pieces), costs), costs
        )

    return materialize_with_cleanup(messages.sparkSession, build_edits)


def attach_texts(edits: DataFrame, messages: DataFrame) -> DataFrame:
    """Add the resulting ``text`` to each edit: empty for an insert, and null for a delete."""
    join_keys = ["conversation", "digest"]
    is_retained = "action IN ('K', 'R')"
    texts = messages.select(
        *to_aliased_columns(conversation="struct(conv_id)", digest=DIGEST), "text"
    )
    retained = with_columns(edits.filter(is_retained), conversation="struct(conv_id)")
    retained = (
        texts.distinct()
        .join(retained.hint("shuffle_hash"), join_keys)
        .select(*edits.columns, "text")
    )
    return retained.union(
        with_columns(
            edits.filter(f"NOT {is_retained}"), text="IF(action = 'I', '', NULL)"
        )
    )


def repaired(edits: DataFrame, messages: DataFrame) -> DataFrame:
    """Apply the edits and return the repaired conversations, with turns renumbered from 0."""
    remaining = attach_texts(edits, messages).filter("action != 'D'")
    return remaining.selectExpr(
        "conv_id", "new_turn AS turn", "new_role AS role", "text"
    )


def diagnose(edits: DataFrame) -> DataFrame:
    """Aggregate missing turns, fault counts, illegal role pairs and cost per conversation."""
    missing_turns = (
        "cast(max(turn) AS decimal(20)) - min(turn) + 1 - count(DISTINCT turn)"
    )
    aggregates = to_aliased_columns(
        gaps=f"try_cast(nvl({missing_turns}, 0) AS bigint)",
        **{
            fault: f"count_if(fault = '{fault}')"
            for fault in ("blank", "duplicate", "truncated")
        },
        illegal="count_if(is_illegal)",
        cost="sum(cost)",
    )
    return edits.groupBy("conv_id").agg(*aggregates)


def _order_messages(messages: DataFrame) -> DataFrame:
    """Drop the texts, sort the messages and add a ``place`` that increases in sort order."""
    last_char = f"right(trim(TRAILING {WHITE_SPACE} FROM nvl(text, '')), 1)"
    fault_conditions = {
        "blank": f"{last_char} = ''",
        "truncated": f"{last_char} NOT IN ('.', '!', '?')",
    }
    sort_columns = to_aliased_columns(
        conv_id="conv_id",
        turn="bigint(turn)",
        role="nvl(role, '')",
        opening=f"left(nvl(text, ''), {TIE_CHARACTERS})",
        digest=DIGEST,
        # Acts as a salt, so duplicates of one row can span several partitions.
        copy_no="monotonically_increasing_id()",
    )
    rows = ensure_materialized(messages.select("conv_id", "turn", "role", "text"))
    projected = rows.select(
        *sort_columns, *to_aliased_columns(flaw=case_when_label(fault_conditions))
    )
    keys = projected.columns[:-1]
    sorted_df = projected.repartitionByRange(
        compute_partition_count(messages), *keys
    ).sortWithinPartitions(*keys)
    return sorted_df.drop("opening", "copy_no").withColumn(
        "place", monotonically_increasing_id()
    )


def _split_into_blocks(ordered: DataFrame, block_messages: int) -> DataFrame:
    """Collect each piece's ``messages``, with one letter each in ``initials`` and ``faults``."""
    first_seen = ordered.groupBy("conv_id", "digest").agg(
        *to_aliased_columns(place="min(place)", is_first="true")
    )
    combined = ordered.unionByName(first_seen.drop("digest"), allowMissingColumns=True)
    blocks = with_columns(combined, block=f"place div {block_messages}").repartition(
        "block"
    )
    fault = "IF(max(flaw) = 'blank' OR bool_or(is_first), max(flaw), 'duplicate')"
    passthrough = {name: f"max({name})" for name in ("turn", "role", "digest")}
    flagged = blocks.groupBy("block", "conv_id", "place").agg(
        *to_aliased_columns(**passthrough, fault=fault)
    )
    initial = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?') AS initial"
    sorted_messages = (
        f"sort_array(collect_list(struct(place, turn, role, digest, fault, {initial})))"
    )
    # A conversation that is neither first nor last in its block cannot span other blocks.
    min_conv, max_conv = (
        f"{func}(struct(conv_id)) {over(['block'])}" for func in ("min", "max")
    )
    return (
        flagged.groupBy("block", "conv_id")
        .agg(*to_aliased_columns(messages=sorted_messages))
        .selectExpr(
            "struct(conv_id) AS conversation",
            "block",
            "messages",
            "array_join(messages.initial, '') AS initials",
            "array_join(transform(messages.fault, fault -> left(fault, 1)), '', '-') AS faults",
            f"{min_conv} < struct(conv_id) AND struct(conv_id) < {max_conv} AS is_whole",
        )
    )


def _compute_block_routes(partial_pieces: DataFrame, costs: EditCosts) -> DataFrame:
    input_df = partial_pieces.select("conversation", "block", "initials", "faults")

    def add_routes(batch, arrow_schema):
        parser = RoleParser(costs)

        @cache
        def compute_routes(initials: str, faults: str) -> list[tuple]:
            sorted_routes = sorted(
                (edit_script, entry, end, cost, len(roles) - roles.count(NO_ROLE))
                for entry in parser.stack_numbers
                for end, (cost, edit_script, roles) in parser.repairs(
                    initials, faults, entry
                ).items()
            )
            return [route[1:] for route in sorted_routes]

        routes = list(
            map(
                compute_routes,
                batch["initials"].to_pylist(),
                batch["faults"].to_pylist(),
            )
        )
        yield pa.record_batch([*batch.columns, routes], schema=arrow_schema)

    routes_df = map_batches(input_df, add_routes, extend_schema(input_df, ROUTES))
    return routes_df.selectExpr(
        "conversation", "block", "right(initials, 1) AS last", "routes"
    )


def _select_block_routes(routes_df: DataFrame, chain_pieces: int) -> DataFrame:
    """Select each piece's entry and exit stacks in its conversation's minimum-cost repair."""
    flagged = with_group_aggregates(
        routes_df, ["conversation"], is_long=f"count(*) > {chain_pieces}"
    )
    run_key = to_aliased_columns(run=f"IF(is_long, block div {chain_pieces}, 0)")
    pieces = to_aliased_columns(
        pieces="sort_array(collect_list(struct(block, last, routes)))"
    )
    chains = flagged.groupBy("conversation", "is_long", *run_key).agg(*pieces)
    chains = materialize(chains.withColumnRenamed("run", "block"))
    resolved_chains = with_columns(chains.filter("NOT is_long"), **ENDS)
    runs = chains.filter("is_long")
    if not runs.isEmpty():
        run_boundaries = _select_block_routes(_merged(runs), chain_pieces)
        resolved_chains = resolved_chains.unionByName(
            runs.join(run_boundaries, ["conversation", "block"])
        )

    def select_routes(batch, arrow_schema):
        boundaries = batch.select(list(ENDS)).to_pylist()
        for conversation, chain, boundary in zip(
            batch["conversation"], batch["pieces"], boundaries
        ):
            blocks, last_initials, routes = chain.values.flatten()
            _, ranks = _find_min_cost_chains(routes)[
                boundary["entry"], boundary["exit"]
            ]
            entries, exits, _, turns = _take_routes(routes, ranks).flatten()
            columns = (
                pa.repeat(conversation, len(blocks)),
                blocks,
                entries,
                exits,
                boundary["turns_before"] + sizes_to_offsets(turns.to_numpy())[:-1],
                [boundary["previous"], *last_initials.to_pylist()[:-1]],
            )
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return map_batches(
        resolved_chains,
        select_routes,
        extend_schema(chains.select("conversation"), CHOICE),
    )


def _merged(runs: DataFrame) -> DataFrame:
    """Merge each run of pieces into a single piece.

    Sorting the merged routes by their ranks is equivalent to sorting by concatenated edit script.
    """
    last_initial = to_aliased_columns(last="element_at(pieces, -1).last")
    input_df = runs.select("conversation", "block", *last_initial, "pieces")

    def merge_batch(batch, arrow_schema):
        merged_routes = []
        for chain in batch["pieces"]:
            routes = chain.values.field("routes")
            sorted_routes = sorted(
                (
                    ranks,
                    *endpoints,
                    cost,
                    _take_routes(routes, ranks).field("turns").sum().as_py(),
                )
                for endpoints, (cost, ranks) in _find_min_cost_chains(routes).items()
            )
            merged_routes.append([route[1:] for route in sorted_routes])
        yield pa.record_batch([*batch.columns[:-1], merged_routes], schema=arrow_schema)

    return map_batches(
        input_df, merge_batch, extend_schema(input_df.drop("pieces"), ROUTES)
    )


def _take_routes(routes: pa.ListArray, ranks: bytes) -> pa.StructArray:
    offsets = sizes_to_offsets(routes.value_lengths().to_numpy())[:-1]
    return routes.flatten().take(offsets + list(ranks))


def _find_min_cost_chains(
    routes: pa.ListArray,
) -> dict[tuple[int, int], tuple[int, bytes]]:
    """Map each (entry, exit) stack pair to its minimum total cost and each piece's route rank."""
    if len(routes) == 1:
        ranked = enumerate(routes[0].as_py())
        return {
            (route["entry"], route["exit"]): (route["cost"], bytes([rank]))
            for rank, route in ranked
        }
    middle, best = len(routes) // 2, {}
    right_chains = _find_min_cost_chains(routes[middle:])
    for (entry, left_exit), (left_cost, left_ranks) in _find_min_cost_chains(
        routes[:middle]
    ).items():
        for (right_entry, end), (right_cost, right_ranks) in right_chains.items():
            if right_entry == left_exit:
                chain = left_cost + right_cost, left_ranks + right_ranks
                best[entry, end] = min(chain, best.get((entry, end), chain))
    return best


def _steps(pieces: DataFrame, costs: EditCosts) -> DataFrame:
    """Explode each piece into one row per edit from ``entry`` to ``exit``, with its ``message``."""
    input_cols = ("initials", "faults", "entry", "exit", "previous")

    def explode_edits(batch, arrow_schema):
        get_repairs = cache(RoleParser(costs).repairs)
        repairs = []
        prev_initials = []
        for initials, faults, entry, end, prev_initial in zip(
            *(batch[name].to_pylist() for name in input_cols)
        ):
            repairs.append(get_repairs(initials, faults, entry)[end])
            prev_initials += [prev_initial, *initials[:-1]]
        actions = np.array([action for repair in repairs for action in repair.audit])
        offsets = sizes_to_offsets([len(repair.audit) for repair in repairs])
        piece_idx = offsets_to_run_ids(offsets)
        turns = sizes_to_offsets(actions != "D")
        message_idx = pa.array(
            sizes_to_offsets(actions != "I")[:-1], mask=actions == "I"
        )
        columns = (
            batch["conversation"].take(piece_idx),
            batch["block"].take(piece_idx),
            batch["messages"].flatten().take(message_idx),
            np.arange(len(piece_idx)) - offsets[piece_idx],
            actions,
            [initial for repair in repairs for initial in repair.roles],
            batch["turns_before"].to_numpy()[piece_idx]
            + turns[:-1]
            - turns[offsets[piece_idx]],
            pa.array(prev_initials, pa.string()).take(message_idx),
        )
        yield pa.record_batch(list(columns), schema=arrow_schema)

    passthrough_df = pieces.selectExpr(
        "conversation", "block", "messages[0] AS message"
    )
    return map_batches(pieces, explode_edits, extend_schema(passthrough_df, STEPS))


def _format_edits(steps: DataFrame, costs: EditCosts) -> DataFrame:
    assigned_role = case_when_label(
        {role: f"new_initial = '{key}'" for key, role in NEW_ROLES.items()}
    )
    action_costs = (
        f"map('K', 0, 'R', {costs.rerole}, 'D', {costs.delete}, 'I', {costs.insert})"
    )
    truncation_penalty = (
        f"IF(message.fault = 'truncated' AND action != 'D', {costs.truncated}, 0)"
    )
    role_pair = "nullif(previous, '') || message.initial"
    return steps.selectExpr(
        "conversation.conv_id",
        "block",
        "step",
        "action",
        f"bigint({action_costs}[action] + {truncation_penalty}) AS cost",
        *(f"message.{name}" for name in ("turn", "role", "digest", "fault")),
        f"nvl({role_pair} NOT IN {LEGAL_NEIGHBOURS}, false) AS is_illegal",
        "IF(action = 'D', NULL, new_turn) AS new_turn",
        f"IF(action = 'K', message.role, {assigned_role}) AS new_role",
    )
