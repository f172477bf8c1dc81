import math
from collections import defaultdict

import numpy as np
import pytest

from milkshed.llm import neighbours, queries, routing
from tests.llm.made_up import in_order, with_conflicting_columns


def vectors(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    )


def brute_force_neighbours(rows, query_id, k):
    ids = np.array([key for key, _ in rows])
    matrix = np.array([v for _, v in rows], np.float32)
    scores = np.cumsum(matrix.astype(float) * matrix[ids == query_id][0], axis=1)[:, -1]
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id]
    return (
        dict(zip(ids[order].tolist(), scores[order].tolist())),
        ids[order[:k]].tolist(),
    )


def compute_recall(results, rows, k):
    by_query, hits = defaultdict(list), 0
    for match in sorted(results):
        by_query[match.query_id].append(match)
    for query_id, matches in by_query.items():
        scores, top_k_ids = brute_force_neighbours(rows, query_id, k)
        assert [match.rank for match in matches] == list(range(1, k + 1))
        assert matches == sorted(
            matches, key=lambda match: (-match.score, match.vec_id)
        )
        assert all(match.score == scores[match.vec_id] for match in matches)
        hits += len({match.vec_id for match in matches} & set(top_k_ids))
    return sorted(by_query), hits / k / len(by_query)


def test_refined_partition_is_balanced_and_reduces_edge_cut():
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(8, 16)).repeat(100, axis=0) + rng.normal(size=(800, 16)) / 2
    )
    graph = routing.build_knn_graph(points)
    initial = np.arange(800) % 8
    refined = routing.refine_balanced_partition(graph, initial, 8)
    assert np.bincount(refined).max() <= 105
    assert (
        np.mean(refined[graph] != refined[:, None])
        < np.mean(initial[graph] != initial[:, None]) / 2
    )


def test_high_recall_with_few_probes_on_skewed_clusters(spark):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(40, 24)).repeat(75, axis=0) + rng.normal(size=(3000, 24)) / 3
    )
    points *= rng.uniform(0.8, 1.25, (3000, 1))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    index = neighbours.build_index(df := vectors(spark, rows), sample_rows=2000)
    assert index.sizes.sum() == 3000
    assert neighbours.measure_recall(index, 10)[len(index.sizes) // 4] >= 0.95
    results = neighbours.search(
        index, df.filter("vec_id % 10 = 0"), 10, block_rows=90
    ).collect()
    query_ids, recall = compute_recall(results, rows, 10)
    assert query_ids == list(range(0, 3000, 10)) and recall >= 0.9


def test_partition_count_scales_with_rows_beyond_sample_limit(spark):
    rng = np.random.default_rng(2)
    points = (
        rng.normal(size=(60, 24)).repeat(70, axis=0) + rng.normal(size=(4200, 24)) / 3
    )
    rows = list(enumerate(points.tolist()))
    index = neighbours.build_index(df := vectors(spark, rows), 512, partition_rows=100)
    assert index.router.root.partitions == 8 and 30 < len(index.sizes) <= 42
    assert index.sizes.sum() == 4200
    results = neighbours.search(index, df.filter("vec_id % 20 = 0"), 10).collect()
    assert compute_recall(results, rows, 10)[1] >= 0.9


def test_handles_invalid_vectors_ties_and_fewer_than_k_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0]),
        (None, [9.0, 9.0]),
    ]
    df = vectors(spark, [*rows, *enumerate(invalid_vectors, 10)])
    assert in_order(
        neighbours.search(neighbours.build_index(df), df, 20).collect()
    ) == [
        *((1, 1, 2, 2.0), (1, 2, 3, 2.0), (2, 1, 3, 4.0)),
        *((2, 2, 1, 2.0), (3, 1, 2, 4.0), (3, 2, 1, 2.0)),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_no_neighbours_when_index_has_no_other_rows(spark, rows):
    index = neighbours.build_index(vectors(spark, rows))
    assert (
        neighbours.search(index, vectors(spark, [(0, [1.0, 2.0])]), 3).collect() == []
    )


def test_recall_on_shared_embeddings(spark, data_dir, table):
    rows = [(row["vec_id"], row["embedding"]) for row in table("embeddings")]
    query_ids, recall = compute_recall(
        queries.nearest_neighbours(spark, data_dir).collect(), rows, 20
    )
    assert (
        query_ids == sorted(key for key, _ in rows if key % 20 == 0) and recall >= 0.9
    )
