"""Find near-duplicate embeddings by cosine similarity.

Exact duplicates are counted and collapsed into one vector. The distinct vectors are hashed to
binary codes with ``quantiser``, and Spark counts the keys of every hash table without shuffling
the embeddings. Only vectors that share a key are sent to that bucket, where pairs that are close
in Hamming distance are reranked by exact cosine similarity. A pair is counted in the first table
it collides in, except for pairs in dense clusters, which follow the rules in ``vector_crowds``.

Large buckets are split into slices, and each pair of slices is a *tile* that any task can process.
Tasks return a link count per vector and a spanning forest, so the full edge list is never
materialized.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id, size

from milkshed.functions.sql import to_aliased_columns, with_columns
from milkshed.llm.components import connected_components, find_local_roots
from milkshed.llm.quantiser import Quantiser, fit_quantiser, rescale_rows
from milkshed.llm.tasks import extend_schema, to_list_array, concat_ranges
from milkshed.llm.vector_crowds import (
    NO_HOME_TABLE,
    get_core_links,
    with_dense_clusters,
)
from milkshed.llm.vectors import IS_FINITE_NONZERO, sample_vectors, to_matrix
from milkshed.skew import lookup_join, compute_partition_count
from milkshed.sources.scratch import materialize, materialize_with_cleanup
from milkshed.workers import map_batches

SAMPLE_ROWS = 4096
SLICE_ROWS = 1024
CROWD_ROWS = 64
# For parallelism, even a bucket that fits in one slice gets about one tile per this many rows.
ROWS_PER_TILE = 16
# Approximate number of vector components per task, and per batch processed within a task.
TASK_COMPONENTS = 1 << 23
STEP_COMPONENTS = 1 << 21
BUCKET = ("table_no", "bucket")


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    recall: float = 0.999,
    sample_rows: int = SAMPLE_ROWS,
    slice_rows: int = SLICE_ROWS,
    crowd_rows: int = CROWD_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    Two rows are linked if the cosine similarity of their ``embedding`` values is at least
    ``threshold`` in double precision and they have the same value in the ``within`` column. There
    are no false positives, and pairs right at the threshold are found with probability ``recall``.
    Each connected component is identified by its smallest id, which is the one marked ``kept``.
    The quantiser is fitted on at most ``sample_rows`` vectors, but all rows are indexed.

    A row has no links if its id or ``within`` value is null, or if its vector is null, empty or
    zero or contains a null or non-finite value. Vectors of different lengths are never linked.
    Duplicate rows are preserved in the output and linked to each other, and rows with the same id
    belong to the same component. Other columns are ignored, and empty input gives an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("threshold and recall must lie in (0, 1]")
    group_key = col(within).cast("string") if within else lit("")
    scope = concat(size("embedding"), lit(":"), group_key).alias("scope")
    rows = vectors.select(col("vec_id").cast("long"), "embedding", scope)
    digest = "struct(xxhash64(scope, embedding) AS high, xxhash64(1, embedding, scope) AS low)"
    is_valid = f"vec_id IS NOT NULL AND scope IS NOT NULL AND {IS_FINITE_NONZERO}"
    rows = with_columns(rows, digest=f"IF({is_valid}, {digest}, NULL)")

    def build_result() -> DataFrame:
        distinct_df = materialize(_deduplicate_vectors(rows))
        count, width = distinct_df.agg(F.count("*"), F.max(size("embedding"))).first()
        content_keyed_df = distinct_df.selectExpr("digest.low AS vec_id", "embedding")
        sample = sample_vectors(content_keyed_df, sample_rows, "codes")
        sample = (
            to_matrix(sample["embedding"], width)
            if len(sample)
            else np.ones((1, width or 1))
        )
        quantiser = fit_quantiser(sample, count, threshold, recall)
        encoded_df = materialize(
            _with_hash_codes(distinct_df.drop("digest"), quantiser)
        )
        candidates_df = with_dense_clusters(
            _find_bucket_candidates(encoded_df), threshold, crowd_rows
        )
        sliced_df = _assign_bucket_slices(candidates_df, slice_rows, crowd_rows)
        matches_df = materialize(
            _rerank_candidates(sliced_df, quantiser, threshold).union(
                get_core_links(candidates_df)
            )
        )
        return _assign_components(
            rows.select("vec_id", "digest"), distinct_df, matches_df
        )

    return materialize_with_cleanup(vectors.sparkSession, build_result)


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    aggregations = to_aliased_columns(
        vec_id="min(vec_id)",
        copies="count(*)",
        scope="first(scope)",
        embedding="first(embedding)",
    )
    distinct_df = rows.filter("digest IS NOT NULL").groupBy("digest").agg(*aggregations)
    return distinct_df.withColumn("number", monotonically_increasing_id())


def _with_hash_codes(distinct_df: DataFrame, quantiser: Quantiser) -> DataFrame:
    chunk_size = math.ceil(STEP_COMPONENTS / max(quantiser.projection.shape))

    def encode(batch, arrow_schema):
        for offset in range(0, len(batch), chunk_size):
            chunk = batch[offset : offset + chunk_size]
            keys = quantiser.keys(to_matrix(chunk["embedding"], quantiser.width))
            codes = to_list_array(
                keys.ravel(), np.arange(len(chunk) + 1) * quantiser.tables
            )
            yield pa.record_batch([*chunk.columns, codes], schema=arrow_schema)

    return map_batches(
        distinct_df, encode, extend_schema(distinct_df, "code array<bigint>")
    )


def _find_bucket_candidates(encoded_df: DataFrame) -> DataFrame:
    """Return the vectors that share a hash key, with their shared buckets listed in ``visits``."""
    keys_df = encoded_df.selectExpr(
        "number", "scope", "posexplode(code) AS (table_no, key)"
    )
    entries_df = keys_df.selectExpr(
        "number", "table_no", "xxhash64(scope, key) AS bucket"
    )
    shared_buckets_df = materialize(
        entries_df.groupBy(*BUCKET).count().filter("count > 1")
    )
    aggregations = to_aliased_columns(
        visits="collect_list(struct(count, table_no, bucket))"
    )
    return encoded_df.join(
        lookup_join(entries_df, shared_buckets_df, BUCKET)
        .groupBy("number")
        .agg(*aggregations),
        "number",
    )


def _assign_bucket_slices(
    candidates_df: DataFrame, slice_rows: int, crowd_rows: int
) -> DataFrame:
    """Assign each candidate to a slice in each of its buckets, one row per vector and bucket.

    ``own`` is the slice index, and ``meets`` is the number of slices it is compared against.

    A ``party`` is a group of vectors that need not be compared with each other in this bucket:
    a dense cluster outside its home table, or the cluster's core in its home table. The slices of
    a bucket's largest group come last and are compared only with the ``loose`` slices before them.
    """
    entries_df = candidates_df.selectExpr("*", "inline(visits)").drop("visits")
    entries_df = with_columns(
        entries_df, party="IF(table_no != home OR is_core, crowd, NULL)"
    )
    is_dense = col("count") >= crowd_rows
    group_sizes_df = (
        entries_df.filter(is_dense)
        .filter("party IS NOT NULL")
        .groupBy(*BUCKET, "party")
        .count()
    )
    largest_group_df = materialize(
        group_sizes_df.groupBy(*BUCKET).agg(
            *to_aliased_columns(largest="max(struct(count, party))")
        )
    )
    dense_df = lookup_join(
        entries_df.filter(is_dense), largest_group_df, BUCKET, "left"
    )

    def build_slice_count_expr(rows: str) -> str:
        return f"int(greatest(ceil({rows} / {slice_rows}), sqrt(2 * {rows} / {ROWS_PER_TILE})))"

    sliced_df = with_columns(
        dense_df.unionByName(entries_df.filter(~is_dense), allowMissingColumns=True),
        spared=build_slice_count_expr("nvl(largest.count, 0)"),
        loose=build_slice_count_expr("(count - nvl(largest.count, 0))"),
        is_spared="party = largest.party",
    )
    return with_columns(
        sliced_df.filter("loose > 0"),
        own="IF(is_spared, loose + pmod(hash(number), spared), pmod(hash(number), loose))",
        meets="IF(is_spared, loose, loose + spared)",
    )


def _rerank_candidates(
    sliced_df: DataFrame, quantiser: Quantiser, threshold: float
) -> DataFrame:
    """Rerank candidate pairs by exact cosine similarity, distributing the tiles across tasks.

    Each output row holds a partial ``links`` count for the vector ``number`` and the id of a
    ``parent`` in the same connected component.
    """
    shuffle_rows = sliced_df.agg(F.sum("meets")).first()[0] or 0
    num_tasks = compute_partition_count(
        sliced_df, shuffle_rows * (quantiser.width + quantiser.tables), TASK_COMPONENTS
    )
    replicated_df = with_columns(sliced_df, other="explode(sequence(0, meets - 1))")
    payload_cols = (
        "number",
        "vec_id",
        "copies",
        "scope",
        "embedding",
        "code",
        "home",
        "is_core",
    )
    tile_expr = "struct(table_no, bucket, least(own, other) AS low, greatest(own, other) AS high)"
    tiles_df = replicated_df.select(
        *payload_cols, *to_aliased_columns(tile=tile_expr, is_second="own > other")
    )
    tiles_df = with_columns(
        tiles_df, task=f"pmod(hash(tile), {num_tasks})"
    ).repartitionById(num_tasks, "task")

    def rerank(members: pa.Table) -> pa.Table:
        return _rerank_tiles(members.flatten(), quantiser.radius, threshold)

    output_schema = "number bigint, vec_id bigint, links bigint, parent bigint"
    return tiles_df.groupBy("task").applyInArrow(rerank, output_schema)


def _rerank_tiles(members: pa.Table, radius: int, threshold: float) -> pa.Table:
    sort_cols = (
        "tile.table_no",
        "tile.bucket",
        "tile.low",
        "tile.high",
        "scope",
        "is_second",
    )
    members = members.sort_by([(name, "ascending") for name in sort_cols])
    width = pc.max(pc.list_value_length(members["embedding"])).as_py()
    vectors = rescale_rows(to_matrix(members["embedding"], width))
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    codes = np.asarray(pc.list_flatten(members["code"])).reshape(len(members), -1)
    table_no = members["tile.table_no"].to_numpy()
    copy_counts = members["copies"].to_numpy()
    home_table = members["home"].to_numpy()
    is_core = members["is_core"].to_numpy()
    link_counts = np.zeros(len(members), np.int64)
    roots = np.arange(len(members))
    for left, right in _iter_pair_batches(
        members.select(sort_cols), STEP_COMPONENTS // (width + codes.shape[1])
    ):
        differing_bits = codes[left] ^ codes[right]
        is_collision = differing_bits == 0
        left_home = home_table[left]
        same_cluster = (left_home != NO_HOME_TABLE) & (left_home == home_table[right])
        same_cluster &= is_collision[np.arange(len(left)), left_home]
        should_compare = (
            np.where(same_cluster, left_home, is_collision.argmax(axis=1))
            == table_no[left]
        )
        should_compare &= ~(same_cluster & is_core[left] & is_core[right])
        is_candidate = should_compare & (
            np.bitwise_count(differing_bits).sum(axis=1) <= radius
        )
        left = left[is_candidate]
        right = right[is_candidate]
        dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
        is_link = dot_products / (norms[left] * norms[right]) >= threshold
        left, right = left[is_link], right[is_link]
        np.add.at(link_counts, left, copy_counts[right])
        np.add.at(link_counts, right, copy_counts[left])
        roots = find_local_roots(len(roots), roots[left], roots[right])[roots]
    ids = members["vec_id"]
    result_columns = {
        "number": members["number"],
        "vec_id": ids,
        "links": link_counts,
        "parent": ids.take(roots),
    }
    return pa.table(result_columns).filter(link_counts > 0)


def _iter_pair_batches(
    sorted_keys: pa.Table, step: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the pairs in each tile, in batches of about ``step`` pairs."""
    *tile_keys, is_second = (column.to_numpy() for column in sorted_keys.columns)
    is_tile_start = np.any([column[1:] != column[:-1] for column in tile_keys], axis=0)
    side_ids = 2 * np.concatenate([[0], np.cumsum(is_tile_start)]) + is_second
    is_diagonal = (
        sorted_keys["tile.low"].to_numpy() == sorted_keys["tile.high"].to_numpy()
    )
    pair_starts = np.where(
        is_diagonal,
        np.arange(1, len(side_ids) + 1),
        side_ids.searchsorted(side_ids, "right"),
    )
    pair_counts = side_ids.searchsorted(side_ids | 1, "right") - pair_starts
    split_points = np.flatnonzero(np.diff(np.cumsum(pair_counts) // max(step, 1))) + 1
    for rows in np.split(np.arange(len(side_ids)), split_points):
        yield np.repeat(rows, pair_counts[rows]), concat_ranges(
            pair_starts[rows], pair_counts[rows]
        )


def _assign_components(
    rows: DataFrame, distinct_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    link_totals_df = matches_df.groupBy("number").agg(
        *to_aliased_columns(links="sum(links)")
    )
    link_counts_df = distinct_df.join(link_totals_df, "number", "left").selectExpr(
        "digest", "vec_id AS parent", "nvl(links, 0) + copies - 1 AS n_links"
    )
    members_df = materialize(
        lookup_join(materialize(rows), link_counts_df, ["digest"], "left")
    )
    edges_df = members_df.select("vec_id", "parent").union(
        matches_df.select("vec_id", "parent").distinct()
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "vec_id")
    return lookup_join(members_df, components_df, ["vec_id"], "left").selectExpr(
        "vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(component, vec_id) AS component_id",
        "component IS NULL AS kept",
    )
