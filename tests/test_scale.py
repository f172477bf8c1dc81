"""Cluster-scale query plan properties: skew handling, pruning, and task failure recovery."""

import os
import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

import milkshed
from milkshed import skew
from milkshed.operators.editions import FACT_KEY, with_merge_action
from milkshed.operators.sheets import SHEET_NAMES, group_cells_into_rows, with_prices
from milkshed.plans.ingest import build_incoming_rows
from milkshed.queries.catalog import get_all_queries
from milkshed.queries.defaults import SNAPSHOT_DATE
from milkshed.sources import scratch
from milkshed.sources.stored_table import StoredTable
from milkshed.sources.tables import read_cells, read_lookup
from tests.builders import fact_rows, make_df, write_tables
from tests.comparison import assert_same_rows, to_tuples

QUERIES = get_all_queries()
# Maximum number of shuffles allowed per query. None of these queries may use Python UDFs.
EXPECTED_SHUFFLES = {
    "monthly_series": 1,
    "report_combined_series": 1,
    "series_by_level": 2,
    "first_differences": 2,
    "series_status": 2,
    "decompose_multiplicative": 2,
    "kpss_trend_test": 2,
    "autocorrelation": 2,
    "partial_autocorrelation": 2,
    "fourier_features": 2,
    "correlation_screen": 2,
    "current_outlook": 2,
    "run_accuracy": 3,
    "weekly_rollup": 4,
}

FAILING_TASKS_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark import TaskContext
from pyspark.sql import SparkSession
from milkshed.plans import publish
from milkshed.queries.defaults import FORECAST_CUTOFF
from milkshed.queries.sandbox import warehouse_with
from milkshed.queries.workbooks import workbook_cells
from milkshed.sources.tables import read_fact

def fail_once(batches):
    yield from batches
    if TaskContext.get().attemptNumber() == 0:
        raise RuntimeError("lost on purpose")

spark = (
    SparkSession.builder.master("local[4,3]")
    .config("spark.sql.shuffle.partitions", "4")
    .config("spark.ui.enabled", "false")
    .config("spark.checkpoint.dir", sys.argv[3])
    .getOrCreate()
)
fact, warehouse = read_fact(spark, sys.argv[2]), warehouse_with(spark, sys.argv[2])
stored = warehouse.fact.append(fact.mapInArrow(fail_once, fact.schema))
assert stored.count() == fact.count()
assert publish.publish_vintage(warehouse, stored, FORECAST_CUTOFF).count() > 0
assert workbook_cells(spark, sys.argv[2]).count() > 0
"""


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where half the rows share one key and a few keys are null."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN int(id % 700) END AS key"
    )
    return spark.range(4000).selectExpr(
        "id", key_expr, "IF(id % 7 = 0, NULL, id * 3) AS value"
    )


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, lopsided, as_if_large, how):
    lookup = spark.range(600).selectExpr("id % 400 AS key", "id AS detail")
    salted = skew.lookup_join(lopsided, lookup, ["key"], how)
    assert_same_rows(
        salted, to_tuples(lopsided.join(lookup, "key", how).select(salted.columns))
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, lopsided, as_if_large):
    joined = skew.lookup_join(lopsided, spark.range(700).toDF("key"), ["key"])
    partition_sizes = joined.groupBy(spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < 700


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates = spark.range(4000, numPartitions=40).selectExpr("id div 4000 AS key")
    joined = skew.lookup_join(duplicates, spark.range(9).toDF("key"), ["key"])
    partition_sizes = joined.groupBy(spark_partition_id()).count()
    assert to_tuples(partition_sizes.agg(F.sum("count"), F.max("count") < 1500)) == [
        (4000, True)
    ]


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_hot_key_in_small_file_is_split_at_default_threshold(
    spark, as_if_large, tmp_path
):
    spark.conf.unset(skew.HOT_KEY_ROWS[0])
    spark.range(1_000_000, numPartitions=1).selectExpr("0L AS key").write.parquet(
        f"{tmp_path}/hot"
    )
    duplicates = spark.read.parquet(f"{tmp_path}/hot")
    joined = skew.lookup_join(duplicates, spark.range(9).toDF("key"), ["key"])
    assert max_partition_rows(joined) < 400_000


@pytest.mark.parametrize(
    "helper",
    [
        lambda df: skew.lookup_join(df, df.sparkSession.range(9), ["id"], "left"),
        lambda df: skew.with_group_aggregates(df, ["key"], total="sum(value)"),
        lambda df: skew.with_row_number(df, ["key"], ["id"], "place"),
    ],
)
def test_skew_helpers_evaluate_input_once(spark, lopsided, helper):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    assert (
        len(helper(lopsided.mapInArrow(count_rows, lopsided.schema)).collect()) == 4000
    )
    assert row_counter.value == 4000


def test_upsert_spreads_hot_key_across_partitions(
    spark, warehouse, as_if_large, monkeypatch
):
    unchanged, revised = (
        make_df(spark, "monthly_intake", fact_rows(key, [5]) * 4000) for key in (1, 2)
    )
    before = warehouse.fact.append(unchanged.union(revised.limit(1)))
    written, original_write = [], StoredTable._write
    monkeypatch.setattr(
        StoredTable,
        "_write",
        lambda *args: written.append(args[1]) or original_write(*args),
    )
    incoming, retained = warehouse.fact.read_apart(
        warehouse.fact.upsert(revised, FACT_KEY)
    )
    assert (
        retained.count() == written[-1].count() == 4000
        and max_partition_rows(written[-1]) < 1000
    )

    merged = with_merge_action(incoming, retained, before).where("action = 'replaced'")
    assert merged.count() == 4000 and max_partition_rows(merged) < 1000


@pytest.mark.parametrize("name", ["period_coverage", "weekly_forecast"])
def test_input_is_scanned_once(spark, data_dir, capsys, name):
    plan = get_query_plan(QUERIES[name](spark, data_dir), capsys)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1


@pytest.mark.parametrize("keys", [["key"], []])
def test_range_partitioned_row_number_matches_window_function(
    lopsided, as_if_large, keys
):
    window = f"OVER (PARTITION BY {keys[0] if keys else 'true'} ORDER BY id)"
    expected = lopsided.selectExpr(
        "*", f"row_number() {window}", f"lag(value) {window}"
    )
    numbered = skew.with_row_number(
        lopsided, keys, ["id"], "place", {"before": "value"}
    )
    assert_same_rows(numbered, to_tuples(expected))


def test_group_aggregates_match_window_function(lopsided, as_if_large):
    expected = lopsided.selectExpr("*", "sum(value) OVER (PARTITION BY key)")
    aggregated = skew.with_group_aggregates(lopsided, ["key"], total="sum(value)")
    assert_same_rows(aggregated, to_tuples(expected))


def test_duplicate_lookup_names_do_not_cause_join_explosion(spark, tmp_path):
    sheets = {
        "volume": {(4, 4): "2023-08-01", (5, 2): "1", (5, 3): "A", (5, 4): "10"},
        "price": {(4, 3): "A", (5, 2): "2023-08-01", (5, 3): "2"},
    }
    cells = [
        (1, SNAPSHOT_DATE, SHEET_NAMES[kind], *position, text)
        for kind, sheet in sheets.items()
        for position, text in sheet.items()
    ]
    lookup = [(7, 1, 1, "A", "A", "A")] * 100_000
    folder = write_tables(tmp_path, sheet_cells=cells, area_lookup=lookup)
    totals = QUERIES["load_batch_totals"](spark, folder)
    assert to_tuples(totals.select("row_count", "volume_sum", "price_sum")) == [
        (10**10, 1e11, 2e10)
    ]
    assert QUERIES["upsert_revised_months"](spark, folder).count() == 1


def test_with_prices_uses_single_skew_join(spark, as_if_large, capsys):
    def make_sheet_rows(row_count: int, hot_key_rows: int, *columns: str):
        area_expr = f"IF(id < {hot_key_rows}, 0, id - {hot_key_rows}) AS area_code"
        edition_exprs = "1L AS office_id", "DATE '2023-10-06' AS snapshot_date"
        return spark.range(row_count, numPartitions=8).selectExpr(
            *edition_exprs, area_expr, *columns
        )

    months = "array(DATE '2023-08-01', DATE '1999-12-01')"
    figures_expr = (
        f"transform({months}, period -> struct(5, 4, period AS period, 5D)) AS figures"
    )
    volumes = make_sheet_rows(
        50, 0, "1L AS market_id", "1 AS region", "'Vega' AS area_name", figures_expr
    )
    prices = make_sheet_rows(
        20_050, 20_000, "map(DATE '2023-08-01', double(id)) AS prices"
    )
    aqe_size_configs = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    for name in aqe_size_configs:
        spark.conf.set(f"spark.sql.adaptive.{name}", "8k")
    try:
        joined = with_prices(volumes, prices)
        counts = Counter(
            (row.period.year, row.price is None) for row in joined.collect()
        )
    finally:
        for name in aqe_size_configs:
            spark.conf.unset(f"spark.sql.adaptive.{name}")
    assert counts == {(2023, False): 20_050, (1999, True): 50}
    final_plan = get_query_plan(joined, capsys).partition("== Initial Plan")[0]
    assert re.findall(r"Join\S*", final_plan) == ["Join(skew=true)"]


def test_build_incoming_rows_scans_volume_figures_once(
    spark, awkward_dir, warehouse, capsys
):
    rows = group_cells_into_rows(read_cells(spark, awkward_dir))
    outputs = warehouse.outputs("load")
    incoming = build_incoming_rows(rows, read_lookup(spark, awkward_dir), outputs)
    plan_nodes = re.split(
        r"^\(\d+\) ", get_query_plan(incoming, capsys), flags=re.MULTILINE
    )
    assert (
        sum("EqualTo(kind,volume)" in node and "figures" in node for node in plan_nodes)
        == 1
    )
    expected_quarantined = to_tuples(QUERIES["stray_sheet_cells"](spark, awkward_dir))
    assert expected_quarantined
    assert_same_rows(outputs.read("quarantined_cells"), expected_quarantined)


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_relational_queries_avoid_python_udfs_and_extra_shuffles(
    spark, data_dir, capsys, name
):
    plan = get_query_plan(QUERIES[name](spark, data_dir), capsys)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        <= EXPECTED_SHUFFLES[name]
    )
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_predicate_pushdown_and_column_pruning(spark, data_dir, capsys, monkeypatch):
    materialized = []
    materialize = scratch.materialize
    monkeypatch.setattr(
        scratch, "materialize", lambda df: materialized.append(df) or materialize(df)
    )
    QUERIES["auto_arima_search"](spark, data_dir)
    plan = get_query_plan(materialized[0], capsys)
    assert "LessThanOrEqual(period,2021-12-31)" in plan
    assert "ReadSchema: struct<market_id:bigint,period:date,volume:double>" in plan


@pytest.mark.parametrize(
    "name", ["smoothing_grid_search", "holdout_accuracy", "adf_level_test"]
)
def test_models_are_fitted_once(spark, data_dir, capsys, name):
    plan = get_query_plan(QUERIES[name](spark, data_dir), capsys)
    assert len(re.findall(r"^\(\d+\) MapInArrow", plan, re.MULTILINE)) == 1


def test_jobs_recover_from_task_failures_without_package_on_workers(
    awkward_dir, tmp_path
):
    arguments = (
        Path(milkshed.__file__).parents[1],
        awkward_dir,
        tmp_path / "checkpoints",
    )
    result = subprocess.run(
        [sys.executable, "-c", FAILING_TASKS_SCRIPT, *arguments],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr[-3000:]
    assert "lost on purpose" in result.stderr
