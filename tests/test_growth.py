"""Scalability tests for task size and shuffle volume as tables grow."""

import re
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from milkshed import skew
from milkshed.estimators import least_squares
from milkshed.operators import boosted_trend, smoothing
from milkshed.operators.editions import FACT_KEY, with_merge_action
from milkshed.operators.packed import estimate
from milkshed.plans import publish, study, weekly
from milkshed.plans.setup import initialise
from milkshed.queries.catalog import get_all_queries, get_all_statements
from milkshed.queries.defaults import TEST_END, TRAIN_END
from milkshed.sources import stored_table
from tests.builders import fact_rows, make_df, make_seasonal_volumes, write_tables
from tests.comparison import assert_same_rows, run_duckdb_query, to_tuples

QUERIES = get_all_queries()


@pytest.fixture
def small_tasks(spark):
    """Target 20 rows per task in stages with high-cardinality grouping keys."""
    spark.conf.set("spark.milkshed.taskRows", "20")
    yield
    spark.conf.unset("spark.milkshed.taskRows")


@pytest.fixture
def many_areas(tmp_path) -> str:
    """Write a 2,000-row fact table for one market, with gaps, nulls and duplicate rows."""
    areas = (
        fact_rows(1, [None, *range(area, area + 21)], area=area) for area in range(100)
    )
    rows = [row for months in areas for row in months[:9] + months[12:] + months[-1:]]
    return write_tables(tmp_path / "areas", monthly_intake=rows)


@pytest.fixture
def large_fact(spark, warehouse):
    """Store a fact table whose files count as large; yield its rows and one update per month."""
    spark.conf.set(stored_table.BUCKET_ROWS[0], "200")
    rows = [row for key in range(300) for row in fact_rows(key, [1, 2, None])]
    warehouse.fact.append(make_df(spark, "monthly_intake", rows))
    yield rows, fact_rows(0, [7, None, 9])
    spark.conf.unset(stored_table.BUCKET_ROWS[0])


@pytest.fixture
def many_deliveries(tmp_path) -> str:
    """Write 2,000 delivery rows, 10% of them duplicates.

    Some rows have a null producer and a delivery ID that collides with a producer ID.
    """
    days = [date(2022, 1, 3) + timedelta(i // 20) for i in range(1800)]
    rows = [
        (i, f"C{i % 2}", i % 7 or None, day, i % 11 or None, datetime(2023, 1, 1), None)
        for i, day in enumerate(days)
    ]
    rows[2] = (2, "C0", None, *rows[2][3:])
    strikes = [(days[300], None)]
    return write_tables(
        tmp_path / "deliveries", deliveries=rows + rows[:200], strike_days=strikes
    )


def get_shuffle_partition_counts(df, capsys) -> list[int]:
    """Return the partition count of each shuffle in the physical plan, from the scan onwards."""
    df.explain()
    counts = re.findall(r"Exchange \w+\(.*, (\d+)\), [A-Z]", capsys.readouterr().out)
    return [int(count) for count in reversed(counts)]


def count_nonempty_partitions(df) -> int:
    return len({row[0] for row in df.select(spark_partition_id(), "*").collect()})


def test_estimator_receives_large_batch_in_chunks(spark):
    def sum_series(rows):
        return [{"total": np.sum(row["y"]), "held": len(rows)} for row in rows]

    series_df = spark.range(3000, numPartitions=1).selectExpr(
        "id", "array(1D, double(id)) AS y"
    )
    results = to_tuples(
        estimate(series_df, sum_series, {"y": "y"}, "total double, held int")
    )
    assert [row[:3] for row in results] == [(i, [1, i], i + 1) for i in range(3000)]
    assert max(row[3] for row in results) <= 512


def test_refit_partitions_scale_with_model_count(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(boosted_trend, "FITS_PER_TASK", 4)
    rows = [
        row
        for key in range(32)
        for row in fact_rows(key, make_seasonal_volumes(36, key))
    ]
    refit_df = QUERIES["saved_model_refit"](
        spark, write_tables(tmp_path, monthly_intake=rows)
    )
    assert count_nonempty_partitions(refit_df) > 12


def test_chunked_least_squares_matches_individual_solve():
    rates = np.linspace(0.1, 2, 5000)
    months = np.arange(12) / 12
    batch_sizes = []

    def solve(rates):
        def evaluate(x, indices):
            batch_sizes.append(x.shape[0] * x.shape[1])
            fits = np.exp(x * months)
            residuals = fits - np.exp(rates[indices, None] * months)
            return residuals, lambda selected: np.array_split(
                (months * fits[selected])[:, None], 3
            )

        zeros = np.zeros((len(rates), 1))
        with np.errstate(all="ignore"):
            return least_squares.minimise(evaluate, zeros[None], zeros - 5, zeros + 5)[
                0
            ][:, 0]

    estimates = solve(rates)
    np.testing.assert_allclose(estimates, rates)
    np.testing.assert_equal(estimates[4321], solve(rates[4321:4322])[0])
    assert max(batch_sizes) < 2000


def test_refit_uses_one_partition_per_trend_and_seasonal_variant(
    spark, tmp_path, monkeypatch
):
    inputs, refit = [], smoothing.refit
    monkeypatch.setattr(smoothing, "refit", lambda *a: inputs.append(a[0]) or refit(*a))
    rows = [
        row
        for key in range(40)
        for row in fact_rows(key, make_seasonal_volumes(163, key, 0.05))
    ]
    QUERIES["best_family_forecast"](spark, write_tables(tmp_path, monthly_intake=rows))
    assignments = to_tuples(
        inputs[0].select(spark_partition_id(), "trend", "seasonal", "season_length")
    )
    assert (
        len(set(assignments))
        == len({row[0] for row in assignments})
        == len({row[1:] for row in assignments})
    )
    assert len(set(assignments)) > 1


def test_coverage_partitions_scale_with_row_count(
    spark, many_areas, small_tasks, capsys
):
    coverage_df = QUERIES["period_coverage"](spark, many_areas)
    assert get_shuffle_partition_counts(coverage_df, capsys) == [100, 100]
    assert_same_rows(
        coverage_df,
        run_duckdb_query(get_all_statements()["period_coverage"], many_areas),
    )


def test_study_keeps_fitted_values_for_best_candidates_only(
    spark, warehouse, monkeypatch
):
    columns, materialize = [], study.materialize
    monkeypatch.setattr(
        study, "materialize", lambda df: columns.extend(df.columns) or materialize(df)
    )
    rows = [
        row
        for key in range(3)
        for row in fact_rows(key, make_seasonal_volumes(156, key))
    ]
    fact_df = make_df(spark, "monthly_intake", rows)
    keys = ["market_id"]
    study.run_study(warehouse, fact_df, TRAIN_END, TEST_END)
    assert "candidate_id" in columns and "fits" not in columns

    split_df = study.split_comparable_series(
        study.build_study_series(fact_df, TEST_END), TRAIN_END
    )
    best_df = smoothing.select_best_candidates(
        smoothing.grid_search(split_df, keys, with_fits=True), keys
    )
    expected = to_tuples(smoothing.explode_fits_and_forecasts(best_df, keys))
    assert len(expected) == len(rows)
    assert_same_rows(
        warehouse.outputs("study").read("smoothing_forecasts"), expected, tolerance=0
    )


def test_upsert_joins_only_candidate_rows(spark, warehouse, large_fact, monkeypatch):
    (rows, updates), join_inputs, join = large_fact, [], stored_table.lookup_join
    monkeypatch.setattr(
        stored_table, "lookup_join", lambda *a: join_inputs.append(a[0]) or join(*a)
    )
    warehouse.fact.upsert(make_df(spark, "monthly_intake", updates), FACT_KEY)
    assert_same_rows(join_inputs[0], rows[:3])
    assert_same_rows(warehouse.fact.read(), updates + rows[3:])


def test_key_filter_false_positives_do_not_affect_upsert(
    spark, warehouse, large_fact, monkeypatch
):
    monkeypatch.setattr(skew, "FILTER_WORDS", 1)
    (rows, updates), fact = large_fact, warehouse.fact
    inserts = [row for key in range(300, 315) for row in fact_rows(key, [4, 5])]
    before_df = fact.read()
    folders = fact.upsert(make_df(spark, "monthly_intake", updates + inserts), FACT_KEY)
    rows_by_action = {"replaced": updates, "inserted": inserts, "kept": rows[3:]}
    expected = [
        (*row, action) for action, group in rows_by_action.items() for row in group
    ]
    assert_same_rows(with_merge_action(*fact.read_apart(folders), before_df), expected)


def test_upsert_does_not_shuffle_unchanged_rows(
    spark, warehouse, large_fact, monkeypatch
):
    (rows, updates), shuffled, write = large_fact, [], stored_table.StoredTable._write
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    monkeypatch.setattr(
        stored_table.StoredTable,
        "_write",
        lambda *a: shuffled.extend(to_tuples(a[1])) or write(*a),
    )
    warehouse.fact.upsert(make_df(spark, "monthly_intake", updates), FACT_KEY)
    assert_same_rows(shuffled, updates)
    assert_same_rows(warehouse.fact.read(), updates + rows[3:])
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split_size


def test_upsert_compacts_files_above_count_limit(
    spark, warehouse, large_fact, monkeypatch
):
    monkeypatch.setattr(stored_table, "MOST_COPIED_FILES", 1)
    (rows, updates), fact = large_fact, warehouse.fact
    fact.append(make_df(spark, "monthly_intake", rows))
    old_files = set(fact.read().inputFiles())
    _, unchanged_df = fact.read_apart(
        fact.upsert(make_df(spark, "monthly_intake", updates), FACT_KEY)
    )
    assert len(set(unchanged_df.inputFiles()) - old_files) == 3
    assert_same_rows(unchanged_df, rows[3:] * 2)


@pytest.mark.parametrize(
    "name", ["latest_months", "first_differences", "fraction_split", "series_status"]
)
def test_area_series_partitions_scale_with_row_count(
    spark, many_areas, small_tasks, capsys, name
):
    result_df = QUERIES[name](spark, many_areas)
    assert get_shuffle_partition_counts(result_df, capsys) == [100]
    assert_same_rows(
        result_df, run_duckdb_query(get_all_statements()[name], many_areas)
    )


def test_publish_partitions_scale_with_market_count(
    spark, warehouse, monkeypatch, capsys
):
    monkeypatch.setattr(boosted_trend, "FITS_PER_TASK", 2)
    inputs, fit = [], boosted_trend.fit
    monkeypatch.setattr(boosted_trend, "fit", lambda df: inputs.append(df) or fit(df))
    num_markets = skew.compute_partition_count(spark.range(1)) + 4
    rows = [
        row
        for key in range(num_markets)
        for row in fact_rows(key, make_seasonal_volumes(36, key))
    ]
    initialise(warehouse)
    run_df = publish.publish_vintage(
        warehouse, make_df(spark, "monthly_intake", rows), TEST_END
    )
    assert (
        run_df.count() == 13 * num_markets
        and get_shuffle_partition_counts(inputs[0], capsys)[0] >= num_markets
    )


def test_fit_partitions_scale_with_area_count(spark, warehouse, monkeypatch, capsys):
    monkeypatch.setattr(boosted_trend, "FITS_PER_TASK", 1)
    inputs, fit = [], boosted_trend.fit
    monkeypatch.setattr(boosted_trend, "fit", lambda df: inputs.append(df) or fit(df))
    num_areas = skew.compute_partition_count(spark.range(1)) + 4
    rows = [
        row
        for i in range(num_areas)
        for row in fact_rows(1, make_seasonal_volumes(36, i), area=i)
    ]
    forecast_df = publish.forecast_areas(
        warehouse, make_df(spark, "monthly_intake", rows)
    )
    assert to_tuples(forecast_df.groupBy("areas").count()) == [
        (num_areas, 13 * num_areas)
    ]
    assert get_shuffle_partition_counts(inputs[0], capsys)[0] >= num_areas


def test_rollup_partitions_scale_with_delivery_count(
    spark, many_deliveries, small_tasks, capsys
):
    weekly_df = QUERIES["weekly_rollup"](spark, many_deliveries)
    assert sorted(get_shuffle_partition_counts(weekly_df, capsys)) == [8, 8, 100]
    assert_same_rows(
        weekly_df,
        run_duckdb_query(get_all_statements()["weekly_rollup"], many_deliveries),
    )


def test_weekly_export_rollup_bounds_rows_per_task(
    spark, many_deliveries, small_tasks, monkeypatch, capsys
):
    name = "weekly_split_export"
    inputs = []
    materialize = weekly.materialize
    monkeypatch.setattr(
        weekly, "materialize", lambda df: inputs.append(df) or materialize(df)
    )
    exported_df = QUERIES[name](spark, many_deliveries)
    assert max(get_shuffle_partition_counts(inputs[0], capsys)) == 100
    assert_same_rows(
        exported_df, run_duckdb_query(get_all_statements()[name], many_deliveries)
    )


@pytest.mark.parametrize(
    "name, tables",
    [
        ("weekly_split_export", "many_deliveries"),
        ("weekly_rollup", "many_deliveries"),
        ("latest_months", "many_areas"),
    ],
)
def test_large_file_is_split_across_tasks_before_shuffle(
    spark, small_tasks, monkeypatch, request, name, tables
):
    folder = request.getfixturevalue(tables)
    df_class = type(spark.range(0))
    inputs, repartition = [], df_class.repartition
    monkeypatch.setattr(
        df_class, "repartition", lambda *a: inputs.append(a[0]) or repartition(*a)
    )
    result_df = QUERIES[name](spark, folder)
    sizes = [
        size for _, size in to_tuples(inputs[0].groupBy(spark_partition_id()).count())
    ]
    assert sum(sizes) == 2000 and max(sizes) <= 300
    assert_same_rows(result_df, run_duckdb_query(get_all_statements()[name], folder))
