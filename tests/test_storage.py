"""Tests for stored tables, job outputs, text exports and delete operations."""

import re
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from milkshed.operators.editions import FACT_KEY
from milkshed.plans import ingest, maintenance
from milkshed.plans.setup import initialise
from milkshed.plans.together import run_concurrently
from milkshed.queries import editions_sql, maintenance_sql
from milkshed.queries.defaults import RUN_TS, VINTAGE
from milkshed.sources.scratch import materialize, scratch_scope
from milkshed.sources.tables import read_cells, read_fact, read_forecasts, read_lookup
from milkshed.sources.text_exports import export_text, read_export
from milkshed.sources.warehouse import FORECASTS_LAYOUT
from tests import awkward
from tests.builders import fact_rows, make_df
from tests.comparison import assert_same_rows, run_duckdb_query

THREE_YEAR_FACT_ROWS = fact_rows(1, [None, *range(35)])


@pytest.fixture
def fact(spark, warehouse):
    warehouse.fact.append(make_df(spark, "monthly_intake", THREE_YEAR_FACT_ROWS))
    return warehouse.fact


def read_exported_lines(path):
    return [
        line
        for part in sorted(Path(path).glob("*.csv"))
        for line in part.read_text().splitlines()
    ]


def test_missing_table_reads_as_empty_with_schema(spark, warehouse):
    assert (
        warehouse.fact.read().dtypes
        == make_df(spark, "monthly_intake", THREE_YEAR_FACT_ROWS).dtypes
    )
    assert warehouse.fact.read().count() == 0
    assert ingest.high_water_mark(warehouse.fact) is None


def test_delete_rewrites_only_affected_partitions(fact):
    before = fact.read()
    deleted = fact.delete(col("volume") < 3)
    assert_same_rows(deleted, THREE_YEAR_FACT_ROWS[1:4])
    assert_same_rows(fact.read(), THREE_YEAR_FACT_ROWS[:1] + THREE_YEAR_FACT_ROWS[4:])
    assert_same_rows(before, THREE_YEAR_FACT_ROWS)
    rewritten = set(before.inputFiles()) ^ set(fact.read().inputFiles())
    expected_partitions = ["part=2010-02-01", "part=2010-03-01", "part=2010-04-01"]
    assert sorted(Path(path).parent.name for path in rewritten) == expected_partitions
    assert [Path(path).name for path in fact.unused_folders()] == expected_partitions


def test_range_delete_writes_no_data_files(fact, warehouse):
    files = set(Path(warehouse.root.path).rglob("*.parquet"))
    maintenance.delete_periods(warehouse, date(2010, 11, 2), date(2011, 2, 1))
    assert set(Path(warehouse.root.path).rglob("*.parquet")) == files
    assert_same_rows(fact.read(), THREE_YEAR_FACT_ROWS[:11] + THREE_YEAR_FACT_ROWS[14:])
    assert len(fact.unused_folders()) == 3


def list_data_files(warehouse) -> set[Path]:
    return set(Path(warehouse.root.path).rglob("*.parquet"))


def test_vintage_delete_writes_no_data_files(spark, awkward_dir, warehouse):
    initialise(warehouse, stored_forecasts=read_forecasts(spark, awkward_dir))
    files = list_data_files(warehouse)
    maintenance.delete_vintage(warehouse, VINTAGE)
    assert (
        list_data_files(warehouse) == files
        and len(warehouse.forecasts.unused_folders()) == 1
    )
    remaining_rows = [row for row in awkward.forecasts() if row[4] != VINTAGE]
    assert_same_rows(warehouse.forecasts.read(), remaining_rows)


def test_single_row_upsert_rewrites_one_bucket(spark, warehouse, small_buckets):
    rows = [row for key in range(40) for row in fact_rows(key, [1, 2, 3])]
    fact = warehouse.fact
    fact.append(materialize(make_df(spark, "monthly_intake", rows)))
    assert len(files := list_data_files(warehouse)) == 3 * 4

    revised = fact_rows(7, [1, 20])[1]
    fact.upsert(make_df(spark, "monthly_intake", [revised]), FACT_KEY)
    [replaced] = map(Path, fact.unused_folders())
    assert replaced.parent.name == "part=2010-02-01"
    assert {path.parts[-3:-1] for path in list_data_files(warehouse) - files} == {
        replaced.parts[-2:]
    }
    rows[3 * 7 + 1] = revised
    assert_same_rows(fact.read(), rows)

    maintenance.delete_periods(warehouse, date(2010, 3, 1), date(2010, 3, 1))
    assert ingest.high_water_mark(fact) == date(2010, 2, 1)
    assert_same_rows(fact.read().filter("period > '2010-01-01'"), rows[1::3])


def test_repartitions_grown_tables_and_outdated_layouts(
    spark, fact, warehouse, small_buckets
):
    added = [row for key in range(2, 21) for row in fact_rows(key, [5])]
    fact.append(make_df(spark, "monthly_intake", added))
    legacy_table = warehouse.table(
        "stored_forecasts", replace(FORECASTS_LAYOUT, partition="period")
    )
    legacy_table.append(make_df(spark, "stored_forecasts", awkward.forecasts()[:30]))

    rewritten = maintenance.lay_out_again(warehouse)
    assert [Path(path).name for path in rewritten] == [
        "monthly_intake",
        "stored_forecasts",
    ]
    assert fact.state().buckets == 2 and maintenance.lay_out_again(warehouse) == []
    assert_same_rows(fact.read(), THREE_YEAR_FACT_ROWS + added)
    assert_same_rows(warehouse.forecasts.read(), awkward.forecasts()[:30])


def test_date_filter_prunes_partitions(spark, fact, warehouse, capsys):
    assert (
        len(read_fact(spark, warehouse.root.path, date(2010, 3, 31)).inputFiles()) == 3
    )
    fact.read().filter("period >= '2012-11-01'").explain()
    assert re.search(
        r"PartitionFilters: \[[^]]* >= 2012-11-01", capsys.readouterr().out
    )


def test_append_writes_one_file_per_small_partition(spark, warehouse):
    rows = [row for market_id in range(20) for row in fact_rows(market_id, range(4))]
    repartitioned = make_df(spark, "monthly_intake", rows).repartition(20, "market_id")
    stored = warehouse.fact.append(repartitioned)
    assert len(stored.inputFiles()) == 4


def test_noop_delete_does_not_commit(fact, warehouse):
    state = fact.state()
    maintenance.delete_periods(warehouse, date(2011, 1, 2), date(2011, 1, 31))
    assert fact.state() == state
    with pytest.raises(ValueError, match="after its end"):
        maintenance.delete_periods(warehouse, date(2012, 1, 1), date(2011, 1, 1))


def test_deleting_latest_periods_lowers_high_water_mark(fact, warehouse):
    assert ingest.high_water_mark(fact) == date(2012, 12, 1)
    maintenance.delete_periods(warehouse, date(2010, 11, 1), date(2012, 12, 1))
    assert ingest.high_water_mark(fact) == date(2010, 10, 1)


def test_concurrent_write_conflict_raises_without_losing_data(spark, fact):
    extra = make_df(spark, "monthly_intake", fact_rows(2, [7]))

    def combine_with_concurrent_append(old, new):
        fact.append(extra)
        return new

    with pytest.raises(FileExistsError):
        fact.merge(extra, combine_with_concurrent_append)
    assert_same_rows(fact.read(), THREE_YEAR_FACT_ROWS + fact_rows(2, [7]))


def test_compaction_rewrites_only_fragmented_partitions(spark, fact, warehouse):
    warehouse.fact.append(make_df(spark, "monthly_intake", fact_rows(2, [7])))
    fact.compact(most_folders=1)
    assert len(fact.state().folders) == 36
    assert_same_rows(fact.read(), THREE_YEAR_FACT_ROWS + fact_rows(2, [7]))
    unused = maintenance.unused_folders(warehouse)
    assert [Path(path).name for path in unused] == ["part=2010-01-01"] * 2


def test_read_rejects_mismatched_layout(fact, warehouse):
    with pytest.raises(ValueError, match="another layout"):
        warehouse.table("monthly_intake", FORECASTS_LAYOUT).read()


def test_history_import_is_idempotent(spark, warehouse):
    for _ in range(2):
        initialise(warehouse, make_df(spark, "monthly_intake", THREE_YEAR_FACT_ROWS))
    assert_same_rows(warehouse.fact.read(), THREE_YEAR_FACT_ROWS)


def test_deletes_single_runs_and_vintages_with_arbitrary_names(
    spark, awkward_dir, warehouse
):
    initialise(warehouse, stored_forecasts=read_forecasts(spark, awkward_dir))
    run_rows = [row for row in awkward.forecasts() if row[4:] == (VINTAGE, RUN_TS)]
    assert_same_rows(maintenance.find_run(warehouse, VINTAGE, RUN_TS), run_rows)
    assert_same_rows(maintenance.delete_run(warehouse, VINTAGE, RUN_TS), run_rows)
    assert maintenance.delete_run(warehouse, VINTAGE, RUN_TS).count() == 0

    names = ["", 'a;b "c" d\'e 5%/f\\', "\N{COW}", "long " * 80, "absent"]
    for name in names:
        maintenance.delete_vintage(warehouse, name)
    remaining_rows = [
        row
        for row in awkward.forecasts()
        if row[4] not in names and row not in run_rows
    ]
    assert_same_rows(warehouse.forecasts.read(), remaining_rows)


def test_prune_runs_is_atomic_and_idempotent(
    spark, awkward_dir, warehouse, stopped_at_commit
):
    initialise(warehouse, stored_forecasts=read_forecasts(spark, awkward_dir))
    with stopped_at_commit("stored_forecasts"):
        maintenance.prune_runs(warehouse)
    assert_same_rows(warehouse.forecasts.read(), awkward.forecasts())
    expected = run_duckdb_query(maintenance_sql.PRUNE_REPEATED_RUNS, awkward_dir)
    for _ in range(2):
        assert_same_rows(maintenance.prune_runs(warehouse), expected)


def test_incremental_replay_matches_full_replay(
    spark, awkward_dir, warehouse, stopped_at_commit
):
    cells = read_cells(spark, awkward_dir)
    lookup = read_lookup(spark, awkward_dir)
    early_cells = cells.filter(col("snapshot_date") <= awkward.SNAPSHOTS[1])
    ingest.replay_editions(warehouse, early_cells, lookup)
    with stopped_at_commit("replayed_intake"):
        ingest.replay_editions(warehouse, cells, lookup)
    ingest.replay_editions(warehouse, cells, lookup)
    expected = run_duckdb_query(editions_sql.REPLAY_EDITIONS_WITH_RESTART, awkward_dir)
    assert_same_rows(ingest.replay_editions(warehouse, early_cells, lookup), expected)


def test_merging_and_storing_editions_are_idempotent(spark, awkward_dir, warehouse):
    initialise(warehouse, read_fact(spark, awkward_dir))
    inputs = read_cells(spark, awkward_dir), read_lookup(spark, awkward_dir)
    for _ in range(2):
        merged = ingest.merge_revisions(warehouse, *inputs)
        history = ingest.store_edition_history(warehouse, *inputs)
    expected = run_duckdb_query(editions_sql.UPSERT_REVISED_MONTHS, awkward_dir)
    assert_same_rows(merged.drop("action"), expected.drop_columns("action"))
    assert_same_rows(
        history, run_duckdb_query(editions_sql.SHEET_FACT_ROWS, awkward_dir)
    )


def test_failed_write_preserves_previous_output(spark, warehouse):
    outputs = warehouse.outputs("job")
    with pytest.raises(FileNotFoundError):
        outputs.read("result")
    outputs.write("result", spark.range(3))
    with pytest.raises(Exception, match="on purpose"):
        outputs.write(
            "result",
            spark.range(9).filter("id < 8 OR raise_error('on purpose') IS NULL"),
        )
    assert outputs.read("result").count() == 3
    outputs.write("result", spark.range(5))
    assert outputs.read("result").count() == 5


def test_text_export_uses_expected_csv_dialect(spark, warehouse):
    rows = [
        (
            1,
            date(2023, 2, 1),
            300000000.5,
            None,
            ' a;"é" ',
            datetime(2023, 1, 2, 3, 4, 5),
        ),
        (2, date(2023, 3, 1), 1200.0, -1e-7, "plain", datetime(2023, 1, 2, 3, 4, 5)),
    ]
    df = make_df(spark, "stored_forecasts", rows).drop("run_ts").coalesce(1)
    outputs = warehouse.outputs("exports")
    assert read_exported_lines(export_text(df, outputs, "table")) == [
        "market_id;period;forecast_volume;forecast_daily;vintage",
        '1;2023-02-01;300000000,5;;" a;""é"" "',
        "2;2023-03-01;1200;-0,0000001;plain",
    ]
    lines_with_bom = read_exported_lines(
        export_text(df.limit(1), outputs, "table", "NA", byte_order_mark=True)
    )
    assert (
        lines_with_bom[0].encode().startswith(b"\xef\xbb\xbfmarket_id;")
        and ";NA;" in lines_with_bom[1]
    )
    assert_same_rows(read_export(outputs, "table", df.schema, "NA"), [rows[0][:5]])


def test_exported_doubles_round_trip_losslessly(spark, warehouse):
    values = [
        0.0,
        0.1,
        1 / 3,
        1e-3,
        9.999999999e-4,
        1e7,
        9999999.999,
        5e-324,
        1.7976931348623157e308,
        -2e23,
        100.0,
    ]
    df = spark.createDataFrame(
        [(index, value) for index, value in enumerate(values)], "id int, value double"
    )
    outputs = warehouse.outputs("exports")
    assert not any(
        "E" in line for line in read_exported_lines(export_text(df, outputs, "numbers"))
    )
    assert_same_rows(
        read_export(outputs, "numbers", df.schema), list(enumerate(values)), tolerance=0
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(spark.range(3))
    before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        run_concurrently(spark, lambda: materialize(spark.range(1)))
        assert len(set(checkpoint_dir.iterdir()) - before) == 1
    assert set(checkpoint_dir.iterdir()) == before and existing_df.count() == 3
