"""Approximate nearest neighbour search by inner product, over learned partitions.

A two-level tree of routers, each fitted on a bounded sample, assigns every vector to its most
probable partition, so the partition count grows with the row count. A query probes its most
probable partitions, and the candidates in them are reranked by exact inner product. The probe count
is calibrated: a sample of vectors is searched by brute force against all rows, and the smallest
count that reaches the target recall on that sample is used.

Vectors that are null, empty or zero, or that have a null or non-finite component, are ignored, as
are rows with a null id. Shorter vectors are treated as zero-padded.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dense_rank,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from milkshed.llm.routing import MAX_SCORES_PER_BATCH, Router, RouterTree, fit_router
from milkshed.llm.tasks import sizes_to_offsets, extend_schema, to_list_array, share
from milkshed.llm.vectors import IS_FINITE_NONZERO, sample_vectors, to_matrix
from milkshed.skew import compute_partition_count
from milkshed.sources.scratch import materialize, ensure_materialized
from milkshed.workers import map_batches

SAMPLE_ROWS = 16_384
SAMPLE_ROWS_PER_PARTITION = 64
PARTITION_ROWS = 2048
RECALL_TRIAL_QUERIES = 256
# Approximate cap on both the queries and the vectors a task compares, regardless of partition skew.
BLOCK_ROWS = 16_384
MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double, partition int"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VectorIndex:
    """All valid ``vectors`` with their ``partition``, and the row count of each partition."""

    router: RouterTree
    vectors: DataFrame
    sizes: np.ndarray

    @property
    def width(self) -> int:
        return len(self.router.root.weights) - 1


def build_index(
    vectors: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    partition_rows: int = PARTITION_ROWS,
) -> VectorIndex:
    """Build an index over ``vec_id`` and ``embedding``. Extra columns of any name are ignored.

    Each router is fitted on at most ``sample_rows`` vectors, with up to one partition per 64 of
    them. Root partitions are split into partitions of about ``partition_rows`` rows, giving up to
    65,536 partitions by default.
    """
    valid_df = ensure_materialized(_filter_valid_vectors(vectors))
    dim = valid_df.agg(F.max(size("embedding"))).first()[0] or 1
    sample = to_matrix(sample_vectors(valid_df, sample_rows, "fit")["embedding"], dim)
    sample = sample if len(sample) else np.ones((1, dim))
    root = fit_router(sample, max(len(sample) // SAMPLE_ROWS_PER_PARTITION, 1))
    children = [Router(np.zeros((dim + 1, 1)))] * root.partitions
    index = _assign_partitions(valid_df, RouterTree(root, children))
    if index.sizes.max() < 2 * partition_rows:
        return index
    for partition, weights in _fit_inner_routers(
        index, sample_rows, partition_rows
    ).collect():
        children[partition] = Router(np.frombuffer(weights, "<f4").reshape(dim + 1, -1))
    return _assign_partitions(valid_df, RouterTree(root, children))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Scores are double-precision inner products, with ties broken by the smaller id. A query never
    matches its own id, and it matches all other rows if there are fewer than ``k``. Duplicate rows
    count once, and empty inputs give an empty result.
    """
    router = share(queries.sparkSession, index.router)
    sizes = index.sizes
    dim = index.width
    n_probes = 1 + int(np.searchsorted(measure_recall(index, k), recall))

    def route_queries(batch, arrow_schema):
        for chunk in pa.table(batch).to_batches(
            math.ceil(MAX_SCORES_PER_BATCH / len(sizes))
        ):
            ranked = router.value.ranked(to_matrix(chunk["embedding"], dim))
            rows_before = np.cumsum(sizes[ranked], axis=1) - sizes[ranked]
            is_probed = ((np.arange(len(sizes)) < n_probes) | (rows_before <= k)) & (
                sizes[ranked] > 0
            )
            probe_lists = to_list_array(
                ranked[is_probed].astype(np.int32),
                sizes_to_offsets(is_probed.sum(axis=1)),
            )
            yield pa.record_batch([*chunk.columns, probe_lists], schema=arrow_schema)

    def rerank(query_table, candidate_table):
        return pa.concat_tables(
            _find_best_matches(query_table, candidate_table, dim, k)
        )

    valid_queries = _filter_valid_vectors(queries)
    routed_df = materialize(
        map_batches(
            valid_queries,
            route_queries,
            extend_schema(valid_queries, "visits array<int>"),
        )
    )
    probes_df = routed_df.selectExpr(
        "vec_id", "embedding", "explode(visits) AS partition"
    )
    query_counts = _count_by_partition(probes_df, len(sizes))
    log.info(
        "Probing %d of %d partitions: %.3g scores",
        n_probes,
        len(sizes),
        1.0 * sizes @ query_counts,
    )
    row_blocks, query_blocks = (
        np.maximum(np.ceil(counts / block_rows), 1).astype(np.int32)
        for counts in (sizes, query_counts)
    )
    n_tasks = compute_partition_count(
        queries, row_blocks.astype(int) @ query_blocks - len(sizes)
    )
    group_keys = "partition", "row_block", "query_block"
    probes_df = _assign_blocks(
        probes_df, query_block=query_blocks, row_block=row_blocks
    )
    candidates_df = _assign_blocks(
        index.vectors, row_block=row_blocks, query_block=query_blocks
    )
    probes_df, candidates_df = (
        df.repartition(n_tasks, *group_keys) for df in (probes_df, candidates_df)
    )
    cogrouped = probes_df.groupBy(*group_keys).cogroup(
        candidates_df.groupBy(*group_keys)
    )
    matches = cogrouped.applyInArrow(rerank, MATCHES_SCHEMA)
    return _select_top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def measure_recall(
    index: VectorIndex, k: int, n_queries: int = RECALL_TRIAL_QUERIES
) -> np.ndarray:
    """Return recall@k for 1, 2, 3... probes, measured on ``n_queries`` sampled index vectors."""
    dim = index.width
    queries = sample_vectors(index.vectors, n_queries, "trial")
    broadcast_queries = share(index.vectors.sparkSession, queries)

    def search_brute_force(batch, _):
        for matches in _find_best_matches(
            broadcast_queries.value, pa.table(batch), dim, k
        ):
            yield from matches.to_batches()

    matches = map_batches(
        index.vectors, search_brute_force, StructType.fromDDL(MATCHES_SCHEMA)
    )
    ground_truth = _select_top_k(matches, k).select("query_id", "partition").toArrow()
    if not len(ground_truth):
        return np.ones(len(index.sizes))
    partition_ranks = np.argsort(
        index.router.ranked(to_matrix(queries["embedding"], dim)), axis=1
    )
    query_idx = pc.index_in(
        ground_truth["query_id"], queries["vec_id"].combine_chunks()
    ).to_numpy()
    probe_ranks = partition_ranks[query_idx, ground_truth["partition"].to_numpy()]
    return np.cumsum(np.bincount(probe_ranks, minlength=len(index.sizes))) / len(
        probe_ranks
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    return df.filter(f"vec_id IS NOT NULL AND {IS_FINITE_NONZERO}")


def _assign_partitions(valid_df: DataFrame, router: RouterTree) -> VectorIndex:
    broadcast_router = share(valid_df.sparkSession, router)
    dim = len(router.root.weights) - 1

    def assign_batch(batch, arrow_schema):
        partition_ids = broadcast_router.value.home(
            to_matrix(batch["embedding"], dim)
        ).astype(np.int32)
        yield pa.record_batch([*batch.columns, partition_ids], schema=arrow_schema)

    assigned_df = materialize(
        map_batches(valid_df, assign_batch, extend_schema(valid_df, "partition int"))
    )
    return VectorIndex(
        router, assigned_df, _count_by_partition(assigned_df, router.partitions)
    )


def _fit_inner_routers(
    index: VectorIndex, sample_rows: int, partition_rows: int
) -> DataFrame:
    """Fit a router on a sample of each oversized partition, one per task, and return the weights."""
    sizes, dim = index.sizes, index.width
    sample_rates = np.where(
        sizes >= 2 * partition_rows, sample_rows / np.maximum(sizes, 1), 0
    )
    uniform_hash = pmod(xxhash64("vec_id", "embedding"), lit(1 << 40)) / (1 << 40)
    samples = (
        _join_partition_stats(index.vectors, rate=sample_rates)
        .filter(uniform_hash < col("rate"))
        .distinct()
    )

    def fit_partition(key, sample):
        partition = key[0].as_py()
        points = to_matrix(sample.sort_by("vec_id")["embedding"], dim)
        n_splits = min(
            sizes[partition] // partition_rows, len(points) // SAMPLE_ROWS_PER_PARTITION
        )
        weights = fit_router(points, max(n_splits, 1)).weights.astype("<f4").tobytes()
        return pa.table({"part": [partition], "weights": [weights]})

    by_partition = samples.repartitionById(len(sizes), "partition").groupBy("partition")
    return by_partition.applyInArrow(fit_partition, "part bigint, weights binary")


def _join_partition_stats(df: DataFrame, **stat_columns: np.ndarray) -> DataFrame:
    """Broadcast-join per-partition statistics. The routers bound the number of partitions."""
    stats = pa.table(stat_columns)
    stats = stats.append_column("partition", pa.array(range(len(stats)), pa.int32()))
    return df.join(broadcast(df.sparkSession.createDataFrame(stats)), "partition")


def _count_by_partition(df: DataFrame, n_partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(n_partitions)])


def _assign_blocks(df: DataFrame, **block_counts: np.ndarray) -> DataFrame:
    """Salt rows over the first block column and replicate them over every value of the second.

    Each keyword names a block column and gives its number of blocks in each partition.
    """
    salt_col, replica_col = block_counts
    salt = pmod(F.hash("vec_id"), salt_col).alias(salt_col)
    replicas = explode(sequence(lit(0), col(replica_col) - 1)).alias(replica_col)
    return _join_partition_stats(df, **block_counts).select(*df.columns, salt, replicas)


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k`` matches. Spark applies the limit per task before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.withColumn("rank", dense_rank().over(window))
    return ranked.filter(col("rank") <= k).dropDuplicates(["query_id", "rank"])


def _find_best_matches(
    queries: pa.Table, candidates: pa.Table, dim: int, k: int
) -> Iterator[pa.Table]:
    """Yield exact scores for each query's top ``k`` candidates and any within rounding error.

    Rounding in a matrix product varies by row, so it is only used to shortlist candidates. Final
    scores are summed in a fixed order, so identical vectors get identical scores.
    """
    candidates = candidates.sort_by("vec_id")
    vectors = to_matrix(candidates["embedding"], dim)
    keep_idx = _limit_duplicate_vectors(vectors, candidates["vec_id"].to_numpy(), k + 1)
    candidates = candidates.take(keep_idx)
    vectors = vectors[keep_idx]
    ids = candidates["vec_id"].to_numpy()
    batch_size = math.ceil(MAX_SCORES_PER_BATCH / max(len(candidates), k * dim))
    for start in range(0, max(len(queries), 1), batch_size):
        query_vectors = to_matrix(queries["embedding"][start : start + batch_size], dim)
        query_ids = queries["vec_id"][start : start + batch_size].to_numpy()
        is_not_self = query_ids[:, None] != ids
        approx_scores = np.where(is_not_self, query_vectors @ vectors.T, -np.inf)
        kth_score = (
            np.partition(approx_scores, -k)[:, -k] if len(candidates) > k else -np.inf
        )
        tolerance = (
            1e-15 * dim * np.abs(query_vectors) @ np.abs(vectors).max(axis=0, initial=0)
        )
        query_idx, row_idx = np.nonzero(
            is_not_self & ~(approx_scores < (kth_score - tolerance)[:, None])
        )
        scores = np.cumsum(query_vectors[query_idx] * vectors[row_idx], axis=1)[:, -1]
        columns = (
            query_ids[query_idx],
            ids[row_idx],
            scores,
            candidates["partition"].take(row_idx),
        )
        yield pa.table(list(columns), ["query_id", "vec_id", "score", "partition"])


def _limit_duplicate_vectors(
    vectors: np.ndarray, ids: np.ndarray, max_copies: int
) -> np.ndarray:
    """Return row indices for the first ``max_copies`` distinct ids of each distinct vector.

    Rows must be sorted by id. Later copies would lose the tie-break, so they can be dropped.
    """
    copies_by_vector: dict[bytes, dict[int, int]] = {}
    for row, (vector, vec_id) in enumerate(zip(vectors, ids.tolist())):
        if (
            len(copies := copies_by_vector.setdefault(vector.tobytes(), {}))
            < max_copies
        ):
            copies.setdefault(vec_id, row)
    return np.array(
        [row for copies in copies_by_vector.values() for row in copies.values()],
        np.int64,
    )
