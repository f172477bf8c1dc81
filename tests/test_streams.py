"""Streaming results match batch results regardless of row order, batching and restarts."""

import os
import random
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from milkshed.queries import reports_sql, series_sql, weekly_sql, workbooks
from milkshed.sources.landing import stream_reports
from milkshed.sources.stored_table import StoredTable
from milkshed.sources.tables import (
    read_forecasts,
    read_lookup,
    read_table,
    stream_parquet,
)
from milkshed.streaming import deliveries, intake, reports
from milkshed.streaming.batches import STATE_STORE_CONF
from tests import awkward, brute_force
from tests.builders import make_arrow_table, fact_rows
from tests.comparison import assert_same_rows, records, run_duckdb_query, to_tuples
from tests.test_workbooks import parse_report_file_name

[LATE_MONTH] = fact_rows(1, [5], date(2023, 2, 1))


@pytest.fixture
def feed(spark, tmp_path, stopped_at_commit, warehouse, monkeypatch):
    """Provide a function that streams shuffled rows in three files, with injected failures.

    The second batch fails once before its commit and once after it. The function returns a
    callback that streams one late row and counts the partitions read or rewritten per table.
    """

    def stream_with_failures(source_table, rows, start_query, target_table):
        rows, input_dir = (
            random.Random(3).sample(rows, len(rows)),
            tmp_path / "incoming",
        )
        input_dir.mkdir()

        def run_stream():
            start_query(
                stream_parquet(spark, input_dir, source_table, files_per_batch=1)
            ).awaitTermination()

        def write_and_process_file(file_index):
            path = input_dir / f"{file_index}.parquet"
            pq.write_table(make_arrow_table(source_table, rows[file_index::3]), path)
            # Backdate each file a month further to simulate late-arriving copies of old files.
            os.utime(path, (1.7e9 - file_index * 2.6e6,) * 2)
            run_stream()

        def count_touched_partitions(late_row):
            def get_active_partitions():
                return {
                    (t.folder.path, f)
                    for t in warehouse.tables()
                    for f in t.state().folders
                }

            def spy_scan(table, folders):
                scanned.update((table.folder.path, name) for name in folders)
                return original_scan(table, folders)

            before = get_active_partitions()
            scanned = set()
            original_scan = StoredTable._scan
            monkeypatch.setattr(StoredTable, "_scan", spy_scan)
            pq.write_table(
                make_arrow_table(source_table, [late_row]), input_dir / "late.parquet"
            )
            run_stream()
            touched = {
                tuple(map(os.path.basename, x))
                for x in scanned | (before ^ get_active_partitions())
            }
            return Counter(table_name for table_name, _ in touched)

        write_and_process_file(0)
        with stopped_at_commit(target_table):
            write_and_process_file(1)
        with stopped_at_commit(target_table, after=True):
            run_stream()
        write_and_process_file(2)
        return count_touched_partitions

    return stream_with_failures


def expected_latest_volumes():
    volume_reports = [
        (parse_report_file_name(name)[1], landed_at, file_id, office, sheet_or_status)
        for (
            file_id,
            office,
            name,
            landed_at,
            _,
        ), sheet_or_status in awkward.report_files()
        if isinstance(sheet_or_status, dict)
        and parse_report_file_name(name)[0] == "volume"
    ]
    latest_by_key = {}
    for snapshot_date, _, file_id, office, sheet in sorted(volume_reports):
        for _, region, period, volume, _, area_code in brute_force.extract_volume_rows(
            sheet, office, awkward.lookup()
        ):
            latest_by_key[office, area_code, region, period] = (
                volume,
                snapshot_date,
                file_id,
            )
    return [(*key, *values) for key, values in latest_by_key.items()]


def test_monthly_series(warehouse, awkward_dir, feed):
    count_touched_partitions = feed(
        "monthly_intake",
        awkward.fact(),
        lambda stream_df: intake.follow_series(warehouse, stream_df),
        "current_series",
    )
    expected = run_duckdb_query(series_sql.STREAM_MONTHLY_SERIES, awkward_dir)
    assert_same_rows(intake.series_table(warehouse).read(), expected)
    assert count_touched_partitions(LATE_MONTH) == {"current_series": 1}


def test_batch_writes_one_file_per_month_regardless_of_state_partitions(
    spark, warehouse, tmp_path
):
    rows = [
        row
        for market in range(40)
        for row in fact_rows(market, [5, 6, 7], date(2023, 1, 1))
    ]
    path = tmp_path / "rows.parquet"
    pq.write_table(make_arrow_table("monthly_intake", rows), path)
    fact_stream = stream_parquet(spark, path, "monthly_intake")
    intake.follow_series(warehouse, fact_stream).awaitTermination()
    series_df = intake.series_table(warehouse).read()
    assert (series_df.count(), len(series_df.inputFiles())) == (120, 3)


def test_state_uses_rocksdb_and_late_row_rewrites_one_bucket(
    spark, warehouse, tmp_path, small_buckets
):
    (input_dir := tmp_path / "incoming").mkdir()
    rows = [
        row
        for market in range(40)
        for row in fact_rows(market, [5, 6], date(2023, 1, 1))
    ]
    table = intake.series_table(warehouse)
    for name, batch_rows in (("first", rows), ("late", [LATE_MONTH])):
        buckets_before = set(table.state().folders)
        pq.write_table(
            make_arrow_table("monthly_intake", batch_rows),
            input_dir / f"{name}.parquet",
        )
        query = intake.follow_series(
            warehouse, stream_parquet(spark, input_dir, "monthly_intake")
        )
        query.awaitTermination()

    [state_operator] = query.lastProgress.stateOperators
    assert (
        state_operator.numRowsUpdated == 1
        and "rocksdbPutCount" in state_operator.customMetrics
    )
    assert any(Path(warehouse.stream_checkpoint("series")).rglob("2.changelog"))
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_CONF)
    [rewritten_bucket] = buckets_before - set(table.state().folders)
    assert (
        len(buckets_before) == 2 * 4 and "/part=2023-02-01/bucket=" in rewritten_bucket
    )
    assert to_tuples(table.read().selectExpr("count(*)", "sum(volume)")) == [(80, 445)]


def test_forecast_scores(spark, warehouse, awkward_dir, feed):
    forecasts_df = read_forecasts(spark, awkward_dir)
    count_touched_partitions = feed(
        "monthly_intake",
        awkward.fact(),
        lambda stream_df: intake.follow_scores(warehouse, stream_df, forecasts_df),
        "current_scores",
    )
    expected = run_duckdb_query(reports_sql.STREAM_FORECAST_ERRORS, awkward_dir)
    assert_same_rows(intake.scores_table(warehouse).read(), expected)
    assert count_touched_partitions(LATE_MONTH) == {"current_scores": 1}


def test_weekly_totals(spark, warehouse, awkward_dir, feed):
    strikes_df = read_table(spark, awkward_dir, "strike_days")
    count_touched_partitions = feed(
        "deliveries",
        awkward.deliveries(),
        lambda stream_df: deliveries.follow_weeks(warehouse, stream_df, strikes_df),
        "current_weeks",
    )
    expected = run_duckdb_query(weekly_sql.WEEKLY_ROLLUP, awkward_dir)
    assert_same_rows(deliveries.totals_table(warehouse).read(), expected)
    late_row = (
        -1,
        "late",
        1,
        expected["week_start"][0].as_py(),
        5,
        datetime(2024, 1, 1),
        None,
    )
    assert count_touched_partitions(late_row) == {
        "delivery_ledger": 1,
        "current_weeks": 1,
    }


def test_reported_volumes(spark, warehouse, awkward_dir, feed):
    lookup_df = read_lookup(spark, awkward_dir)
    files = [row for row, _ in awkward.report_files()]
    count_touched_partitions = feed(
        "report_files",
        files,
        lambda stream_df: reports.follow_volumes(warehouse, stream_df, lookup_df),
        "current_volumes",
    )
    volumes_df = (
        reports.volumes_table(warehouse).read().drop("landed_at", "row_no", "col_no")
    )
    assert_same_rows(volumes_df, expected_latest_volumes())
    reasons = sorted(
        row["reason"] for row in records(reports.rejected_table(warehouse).read())
    )
    assert reasons == ["bad_name"] * 5 + ["empty", "missing_sheet", "not_workbook"]
    assert count_touched_partitions((-1, *files[0][1:])) == {"current_volumes": 1}


def test_reported_volumes_in_one_batch(spark, awkward_dir):
    assert_same_rows(
        workbooks.stream_report_ingest(spark, awkward_dir), expected_latest_volumes()
    )


def test_streams_workbooks_from_landing_directory(
    spark, warehouse, awkward_dir, tmp_path
):
    (_, office, name, _, content), sheet = awkward.report_files()[0]
    office_dir = tmp_path / "landing" / f"office={office}"
    office_dir.mkdir(parents=True)
    (office_dir / name).write_bytes(content)
    (office_dir / "volumen..2024_01_01.xlsx").touch()
    files_stream = stream_reports(spark, tmp_path / "landing")
    reports.follow_volumes(
        warehouse, files_stream, read_lookup(spark, awkward_dir)
    ).awaitTermination()
    expected_volumes = {
        (row[5], row[1], row[2]): row[3]
        for row in brute_force.extract_volume_rows(sheet, office, awkward.lookup())
    }
    volumes_df = (
        reports.volumes_table(warehouse)
        .read()
        .select("area_code", "region", "period", "volume")
    )
    assert_same_rows(
        volumes_df, [(*key, volume) for key, volume in expected_volumes.items()]
    )
    rejected_df = reports.rejected_table(warehouse).read().drop("file_id")
    assert to_tuples(rejected_df) == [(office, "volumen..2024_01_01.xlsx", "empty")]
