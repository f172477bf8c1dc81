"""Tests for the landing folder manifest and the stream that loads complete editions.

The corrupt downloads are synthetic test data.
"""

import os
import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from milkshed.queries.defaults import SNAPSHOT_DATE
from milkshed.queries.workbooks import stream_edition_ledger
from milkshed.sources.folders import Folder
from milkshed.sources.landing import read_raw_files, stream_reports
from milkshed.sources.manifest import RawFileSource
from milkshed.sources.tables import read_lookup, stream_parquet
from milkshed.streaming.editions import EditionTables, edition_ledger, follow_editions
from tests import awkward, brute_force
from tests.builders import (
    SINGLE_AREA_LOOKUP,
    make_arrow_table,
    make_edition_files,
    make_df,
)
from tests.comparison import assert_same_rows, to_tuples
from tests.test_workbooks import parse_report_file_name


def expected_ledger_and_rows():
    editions, ledger, stored_rows = {}, [], []
    files_by_arrival = sorted(
        awkward.report_files(), key=lambda file: (file[0][3], file[0][0])
    )
    for (file_id, office, name, _, _), parse_result in files_by_arrival:
        if parse_result != "bad_name":
            kind, snapshot = parse_report_file_name(name)
            editions.setdefault((office, snapshot), {})[kind] = file_id, parse_result
    for edition, files in editions.items():
        ids, results = zip(
            *(files.get(kind, (None, "absent")) for kind in ("volume", "price"))
        )
        statuses = ["ok" if isinstance(result, dict) else result for result in results]
        is_loaded = statuses == ["ok", "ok"]
        facts = is_loaded and brute_force.build_fact_rows(
            *results, edition[0], awkward.lookup()
        )
        rows = list(facts or [])
        sums = (float(sum(row[i] or 0 for row in rows)) for i in (3, 6))
        unpriced_count = sum(row[6] is None for row in rows)
        ledger.append(
            (*edition, *ids, *statuses, is_loaded, len(rows), unpriced_count, *sums)
        )
        stored_rows += [(*edition, *row) for row in rows]
    return ledger, stored_rows


def test_ledger_handles_edge_case_files_in_single_batch(spark, awkward_dir):
    assert_same_rows(
        stream_edition_ledger(spark, awkward_dir), expected_ledger_and_rows()[0]
    )


def test_results_are_independent_of_order_batching_and_restarts(
    spark, awkward_dir, warehouse, tmp_path, stopped_at_commit
):
    files = [row for row, _ in awkward.report_files()]
    folder = tmp_path / "incoming"
    random.Random(5).shuffle(files)
    folder.mkdir()

    def run_stream():
        stream = stream_parquet(spark, folder, "report_files")
        follow_editions(
            warehouse, stream, read_lookup(spark, awkward_dir)
        ).awaitTermination()

    pq.write_table(make_arrow_table("report_files", files[::2]), folder / "0.parquet")
    run_stream()
    pq.write_table(make_arrow_table("report_files", files[1::2]), folder / "1.parquet")
    with stopped_at_commit("edition_ledger"):
        run_stream()
    run_stream()
    expected_ledger, expected_rows = expected_ledger_and_rows()
    assert_same_rows(edition_ledger(warehouse), expected_ledger)
    assert_same_rows(EditionTables(warehouse).rows.read(), expected_rows)
    unreadable = [
        (row[0], reason)
        for row, reason in awkward.report_files()
        if isinstance(reason, str)
    ]
    rejected_df = EditionTables(warehouse).rejected.read()
    assert_same_rows(rejected_df.select("file_id", "reason"), unreadable)


def test_edition_loads_when_complete_and_is_retracted_when_corrupted(
    spark, warehouse, tmp_path
):
    volume, price = make_edition_files(SNAPSHOT_DATE, date(2023, 8, 1), [5, "#REF!", 7])
    (office_dir := tmp_path / "landing" / "office=1").mkdir(parents=True)
    tables = EditionTables(warehouse)
    lookup_df = make_df(spark, "area_lookup", SINGLE_AREA_LOOKUP)

    def ingest_files(*uploads):
        for (_, _, name, _, _), content in uploads:
            (office_dir / name).write_bytes(content)
        stream = stream_reports(spark, tmp_path / "landing")
        follow_editions(warehouse, stream, lookup_df).awaitTermination()
        [entry] = to_tuples(edition_ledger(warehouse))
        assert tables.rows.read().count() == entry[7]
        return entry[4:]

    assert ingest_files((volume, volume[4]), (price, b"")) == (
        "ok",
        "empty",
        False,
        0,
        0,
        0,
        0,
    )
    assert ingest_files((price, price[4])) == ("ok", "ok", True, 2, 0, 12, 1800)
    assert to_tuples(tables.quarantine.read().select("cell_text")) == [("#REF!",)]
    commit_number = tables.ledger.state().number
    assert ingest_files()[2] and tables.ledger.state().number == commit_number
    assert ingest_files((volume, b"<html>")) == ("web_page", "ok", False, 0, 0, 0, 0)
    rejected_df = tables.rejected.read().select("file_name", "reason")
    assert_same_rows(rejected_df, [(price[2], "empty"), (volume[2], "web_page")])


@pytest.fixture
def landed(tmp_path):
    contents = {
        "top.xlsx": b"1",
        "a b%/c/empty.gz": b"",
        "a b%/c/d/deep.gz": b"22",
        "e/f": b"333",
    }
    for name, content in (contents | {"_draft": b"4", ".hidden/g": b"5"}).items():
        (path := tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (1.7e9,) * 2)
    return [
        (name, len(content), 17 * 10**11, content) for name, content in contents.items()
    ]


def test_local_and_remote_storage_return_same_files(
    spark, tmp_path, remote_path, landed
):
    name_expr = f"substring_index(path, '/{tmp_path.name}/', -1)"
    for folder in (tmp_path, remote_path):
        files_df = read_raw_files(spark, folder)
        assert_same_rows(
            files_df.selectExpr(name_expr, "length", "modified_ms", "content"), landed
        )


def test_manifest_does_not_collect_file_list_to_driver(
    spark, tmp_path, landed, monkeypatch
):
    with monkeypatch.context() as patch:
        for method_name in ("collect", "toArrow", "toLocalIterator", "inputFiles"):
            patch.setattr(type(spark.range(0)), method_name, None)
        patch.setattr(Folder, "names", None)
        manifest_df = RawFileSource(Folder(spark, str(tmp_path))).manifest()
    assert manifest_df.count() == len(landed)
