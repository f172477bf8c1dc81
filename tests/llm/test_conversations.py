"""Tests for conversation repair. All chat messages here are synthetic."""

import random
import re
from collections import defaultdict
from itertools import product

import pytest

from milkshed.llm import conversations, queries
from milkshed.llm.role_grammar import EditCosts, RoleParser
from tests.llm import plain
from tests.llm.made_up import in_order, with_conflicting_columns

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = (
    "user",
    "user",
    "assistant",
    "assistant",
    "system",
    "tool",
    "agent",
    "User",
    "",
    None,
)
TEXTS = ("Hi.", "Sure!\n", "Why?", "cut off", "é.\x0b", "end. ", " \t\x0c", "", None)


def make_random_conversation(
    seed: int, conv_id: int | None, length: int
) -> list[tuple]:
    rng = random.Random(seed)
    turns = [None, *range(-2, 2 * length)]
    texts = [*TEXTS, *(f"Line {i}{rng.choice('.. ')}" for i in range(length))]
    return [(conv_id, *map(rng.choice, (turns, ROLES, texts))) for _ in range(length)]


def assert_repair_matches_reference(spark, rows, **repair_options):
    by_conversation = defaultdict(list)
    for conv_id, turn, role, text in rows:
        by_conversation[conv_id].append((turn, role or "", text or ""))
    expected = {
        conv_id: plain.diagnose_conversation(conv_rows)
        for conv_id, conv_rows in by_conversation.items()
    }

    messages_df = with_conflicting_columns(
        spark.createDataFrame(rows, MESSAGES_SCHEMA).coalesce(2)
    )
    edits_df = conversations.plan_repairs(messages_df, **repair_options)
    edit_scripts = defaultdict(str)
    for edit in edits_df.orderBy("block", "step").collect():
        edit_scripts[edit.conv_id] += edit.action
    actual = [
        (*row, edit_scripts[row.conv_id])
        for row in conversations.diagnose(edits_df).collect()
    ]
    assert in_order(actual) == in_order(
        (conv_id, *result[:-1]) for conv_id, result in expected.items()
    )
    assert in_order(
        conversations.repaired(edits_df, messages_df).collect()
    ) == in_order(
        (conv_id, turn, *message)
        for conv_id, result in expected.items()
        for turn, message in enumerate(result[-1])
    )


def test_parser_finds_min_cost_edit_script():
    parser = RoleParser(EditCosts())
    costs = {"K": 0, "R": 3, "D": 4, "I": 3}
    insertions = [[], [("I", "u")], [("I", "a")]]
    for initials, violations in product(
        product("sua?", repeat=3), ("---", "t-b", "dtt")
    ):
        choices = [insertions]
        for initial, violation in zip(initials, violations):
            keep_or_relabel = (
                []
                if violation in "bd"
                else [[("K", initial)], [("R", "u")], [("R", "a")]]
            )
            choices += [[[("D", "")], *keep_or_relabel], insertions]
        valid_scripts = []
        for script in product(*choices):
            actions, roles = map(
                "".join, zip(*(edit for part in script for edit in part))
            )
            if re.fullmatch("(s?(ua)+)?", roles):
                remaining = [
                    violation
                    for violation, [edit] in zip(violations, script[1::2])
                    if edit[0] != "D"
                ]
                valid_scripts.append(
                    (sum(map(costs.get, actions)) + 3 * remaining.count("t"), actions)
                )
        actual = parser.repairs("".join(initials), violations, parser.START)[
            parser.ACCEPTED
        ]
        assert actual[:2] == min(valid_scripts)


def test_edit_costs_determine_chosen_repair():
    def get_edit_script(costs):
        return (
            RoleParser(costs)
            .repairs("uua", "---", RoleParser.START)[RoleParser.ACCEPTED]
            .audit
        )

    assert (get_edit_script(EditCosts()), get_edit_script(EditCosts(delete=1))) == (
        "KIKK",
        "DKK",
    )
    with pytest.raises(ValueError):
        EditCosts(insert=0)


@pytest.mark.parametrize("block_messages", [1, 7, conversations.BLOCK_MESSAGES])
def test_edge_case_repairs_are_independent_of_block_size(spark, block_messages):
    rows = [
        row for i in range(150) for row in make_random_conversation(i, i, 1 + i % 9)
    ]
    rows += (
        make_random_conversation(1, None, 12)
        + make_random_conversation(2, -5, 400)
        + [(7, 3, "user", "Again.")] * 300
    )
    rows += [
        (200, 0, "user", "long " * 400_000 + "."),
        (200, 1, "assistant", " " * 100_000),
    ]
    assert_repair_matches_reference(spark, rows, block_messages=block_messages)


def test_merges_hierarchically_when_chain_limit_is_exceeded(spark, monkeypatch):
    max_chain_lengths = []
    original_merge = conversations._merged

    def merge_spy(runs_df):
        max_chain_lengths.append(runs_df.selectExpr("max(size(pieces))").first()[0])
        return original_merge(runs_df)

    monkeypatch.setattr(conversations, "_merged", merge_spy)
    rows = (
        make_random_conversation(3, 1, 900)
        + make_random_conversation(4, None, 60)
        + make_random_conversation(5, 2, 7)
    )
    # A single-role conversation has many equal-cost repairs.
    rows += [(3, turn, "user", f"Line {turn}.") for turn in range(201)]
    assert_repair_matches_reference(spark, rows, block_messages=1, chain_pieces=24)
    assert len(max_chain_lengths) >= 2 and max(max_chain_lengths) == 24


def test_long_conversation_is_parsed_in_multiple_blocks(spark):
    role_expr = "IF(id % 2 = 0, 'user', 'assistant') AS role"
    messages_df = spark.range(20_000).selectExpr(
        "1L AS conv_id", "id AS turn", role_expr, "id || '.' AS text"
    )
    edits_df = conversations.plan_repairs(messages_df.filter("turn != 10001"))
    assert edits_df.groupBy("block").count().filter("count > 1025").isEmpty()
    assert in_order(conversations.diagnose(edits_df).collect()) == [
        (1, 1, 0, 0, 0, 1, 3)
    ]
    changes_df = edits_df.filter("action != 'K'").select("action", "new_turn")
    assert in_order(changes_df.collect()) == [("I", 10001)]


def test_empty_input_returns_no_edits(spark):
    assert_repair_matches_reference(spark, [])


def test_repaired_shared_dataset_has_valid_role_order(spark, data_dir):
    roles = defaultdict(str)
    for row in (
        queries.repaired_conversations(spark, data_dir).orderBy("turn").collect()
    ):
        roles[row.conv_id] += row.role[0]
    assert roles and all(
        re.fullmatch("s?(ua)+", sequence) for sequence in roles.values()
    )
