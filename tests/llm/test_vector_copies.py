import math

import numpy as np
import pytest

from milkshed.llm import quantiser, queries, vector_copies
from tests.llm import plain
from tests.llm.made_up import in_order

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"
CONFLICTING_COLUMNS = ("scope", "digest", "number", "code", "copies", "parent", "kept")


def collect_similar_groups(spark, rows, **options):
    df = spark.createDataFrame(rows, VECTORS_SCHEMA).coalesce(2)
    df = df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))
    return in_order(
        vector_copies.find_near_duplicates(df, within="label", **options).collect()
    )


def make_noisy_clusters(dim: int, offset: float = 0) -> list[tuple]:
    """Generate clusters of 1 to 200 noisy vectors whose cosine similarities straddle the threshold."""
    rng = np.random.default_rng(dim)
    sizes = [200, *[1, 2, 3, 8] * 60]
    centres = quantiser.normalise_rows(rng.normal(size=(len(sizes), dim)) + offset)
    vectors = np.repeat(centres, sizes, axis=0)
    vectors += rng.normal(size=vectors.shape) * 0.135 / math.sqrt(dim)
    vectors = rng.permutation(np.vstack([vectors, vectors[:30], 3 * vectors[-30:]]))
    return [(i, vector.tolist(), int(i % 7 == 0)) for i, vector in enumerate(vectors)]


@pytest.mark.parametrize(
    "width, offset, slice_rows", [(64, 0, 16), (200, 2, 1024), (3, 0, 99)]
)
def test_high_recall_without_false_positives(spark, width, offset, slice_rows):
    rows = make_noisy_clusters(width, offset)
    actual = sorted(collect_similar_groups(spark, rows, slice_rows=slice_rows))
    expected = plain.cluster_vectors(rows)
    assert all(
        approx[1] <= exact[1] and approx[2] >= exact[2]
        for approx, exact in zip(actual, expected)
    )
    assert sum(row[1] for row in actual) >= 0.995 * sum(row[1] for row in expected) > 0
    assert (
        np.mean(
            [
                approx[2:] == exact[2:]
                for approx, exact in zip(actual, expected, strict=True)
            ]
        )
        > 0.99
    )


@pytest.mark.parametrize("crowd_rows", [2, vector_copies.CROWD_ROWS])
def test_cluster_with_dense_core_and_border_points_matches_brute_force(
    spark, crowd_rows
):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(400, 16)) * np.linspace(0.001, 0.04, 400)[:, None]
    vectors = (0.25 + noise) * rng.uniform(0.1, 10, size=(400, 1))
    vectors = np.vstack(
        [vectors, vectors[::9], -vectors[:5], rng.normal(size=(300, 16))]
    )
    rows = [
        (i, x.tolist(), int(i % 4 == 0)) for i, x in enumerate(rng.permutation(vectors))
    ]
    actual = collect_similar_groups(
        spark, rows, recall=1, slice_rows=32, crowd_rows=crowd_rows
    )
    assert actual == in_order(plain.cluster_vectors(rows))


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(vector_copies, "_rerank_tiles", fail_if_called)
    jittered_expr = (
        "transform(sequence(1, 16), at -> at + sin(hash(id, at)) / 1e6) AS embedding"
    )
    random_expr = "transform(sequence(1, 16), at -> sin(hash(id, at))) AS embedding"
    cluster_df = spark.range(10_000).selectExpr(
        "id AS vec_id", jittered_expr, "0L AS label"
    )
    singletons_df = spark.range(10_000, 30_000).selectExpr("id", random_expr, "id")
    result_df = vector_copies.find_near_duplicates(
        cluster_df.union(singletons_df), within="label"
    )
    counts_df = result_df.groupBy("n_links", result_df.component_id == 0).count()
    assert in_order(counts_df.collect()) == in_order(
        [(9_999, True, 10_000), (0, False, 20_000)]
    )


@pytest.mark.parametrize("crowd_rows", [2, vector_copies.CROWD_ROWS])
def test_handles_edge_case_rows(spark, as_if_large, crowd_rows):
    above_threshold, below_threshold = (
        [c, math.sqrt(1 - c * c)] for c in (0.98 + 1e-12, 0.98 - 1e-12)
    )
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0], 0),
        (2, above_threshold, 0),
        (3, [1.0, 0.0], 1),
        (4, below_threshold, 1),
    ]
    rows += [(5, [0.0, 1e300], 0), (6, [0.0, 1e-300], 0), (7, [0.0, 1.0, 0.0], 0)]
    rows += [(8, [1.0, 0.0], None), (9, [1.0, 0.0], None), (None, [1.0, 0.0], 0)]
    rows += [(10, [-1.0, 0.0], 0)] * 3 + [
        (20 + i, x, 0) for i, x in enumerate(invalid_vectors * 2)
    ]
    singletons = [(key, 0, key, True) for key in (3, 4, 7, 8, 9, None, *range(20, 32))]
    linked = [(1, 1, 1, True), (2, 1, 1, False), (5, 1, 5, True), (6, 1, 5, False)]
    actual = collect_similar_groups(spark, rows, crowd_rows=crowd_rows)
    assert actual == in_order(singletons + linked + [(10, 2, 10, True)] * 3)


def test_empty_input_returns_no_groups(spark):
    assert collect_similar_groups(spark, []) == []


def test_matches_brute_force_on_shared_embeddings(spark, data_dir, table):
    rows = [
        (row["vec_id"], row["embedding"], row["label"]) for row in table("embeddings")
    ]
    actual = queries.near_duplicate_vectors(spark, data_dir).collect()
    assert in_order(actual) == in_order(plain.cluster_vectors(rows))


def test_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 16)) * np.geomspace(3, 0.1, 16)
    rotation = quantiser.learn_rotation(points, rng)
    errors = [np.square(np.sign(x) - x).sum() for x in (points, points @ rotation)]
    assert (
        np.allclose(rotation @ rotation.T, np.eye(16)) and errors[1] < 0.6 * errors[0]
    )
    assert np.allclose((points @ rotation > 0).mean(axis=0), 0.5, atol=0.05)


def test_hash_key_length_grows_with_row_count():
    sample = np.random.default_rng(0).normal(size=(2000, 64))
    models = [
        quantiser.fit_quantiser(sample, num_rows, 0.98, 0.9)
        for num_rows in (10**3, 10**9)
    ]
    assert [model.projection.shape[1] // model.tables for model in models] == [14, 34]
