"""Tests for reading, auditing and loading workbooks. The corrupt files are synthetic."""

import io
import os
import zipfile
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milkshed.operators import report_files
from milkshed.plans import ingest, maintenance
from milkshed.plans.setup import initialise
from milkshed.queries import maintenance as maintenance_queries
from milkshed.queries import workbooks
from milkshed.queries.defaults import REPAIR_FIRST, REPAIR_LAST, SNAPSHOT_DATE
from milkshed.sources import xlsx
from milkshed.sources.landing import read_landed_reports, read_reports
from milkshed.sources.tables import read_cells, read_fact, read_lookup
from milkshed.sources.xlsx import read_sheet
from tests import awkward, brute_force
from tests.builders import (
    SINGLE_AREA_LOOKUP,
    make_edition_files,
    fact_rows,
    make_df,
    make_raw_workbook,
    make_workbook,
)
from tests.comparison import assert_same_rows, records, to_tuples

LATEST_STORED_PERIOD = date(2023, 7, 1)


def parse_report_file_name(file_name):
    prefix, _, date_str, _ = file_name.split(".")
    return {
        "volumen": "volume",
        "precio": "price",
    }[
        prefix
    ], datetime.strptime(date_str, "%Y_%m_%d").date()


def expected_load(snapshot_date=None, keep_unpriced=True, after=LATEST_STORED_PERIOD):
    latest = {}
    for (_, office, name, _, _), sheet_or_status in sorted(
        awkward.report_files(), key=lambda f: (f[0][3], f[0][0])
    ):
        if sheet_or_status != "bad_name":
            latest[office, *parse_report_file_name(name)] = sheet_or_status
    rows = []
    for office in awkward.FILE_OFFICES:
        paired_dates = [
            d
            for d in awkward.SNAPSHOTS
            if (office, "volume", d) in latest and (office, "price", d) in latest
        ]
        sheets = [
            latest[office, kind, snapshot_date or max(paired_dates)]
            for kind in ("volume", "price")
        ]
        if all(isinstance(sheet, dict) for sheet in sheets):
            rows += brute_force.build_fact_rows(
                *sheets, office, awkward.lookup(), keep_unpriced
            )
    return [row for row in rows if row[2] > after]


def test_read_sheet_returns_stored_cell_values():
    shared_strings = '<si><r><t xml:space="preserve"> a</t></r><r><t>b </t></r><rPh><t>hint</t></rPh></si>'
    rows = """
        <row r="4"><c r="B4" t="s"><v>0</v></c><c r="C4"><f>1+1</f><v>2.50</v></c>
            <c t="e"><v>#REF!</v></c><c r="F4" s="1"/><c r="AB4" s="1"><v>45108</v></c></row>
        <row><c t="str"><f>A1</f><v>x_x000A_y</v></c><c t="inlineStr"><is><t/></is></c>
            <c t="inlineStr"><is><t>&lt;5% &amp; _x005F_x0041_ _xD83D__xDC04_</t></is></c></row>"""
    content = make_raw_workbook({"other": "", "wanted ": rows}, shared_strings)
    assert read_sheet(content, "wanted ") == (
        "ok",
        [
            (4, {2: " ab ", 3: "2.50", 4: "#REF!", 28: "45108"}),
            (5, {1: "x\ny", 3: "<5% & _x0041_ \N{COW}"}),
        ],
    )
    assert read_sheet(content, "wanted") == ("missing_sheet", ())


@pytest.mark.parametrize(
    "rows",
    [
        "<row>",
        '<row r="x"/>',
        '<row r="99999999999"/>',
        '<row><c t="s"><v>7</v></c></row>',
    ],
)
def test_malformed_sheet_returns_not_workbook_status(rows):
    assert read_sheet(make_raw_workbook({"sheet": rows}), "sheet") == (
        "not_workbook",
        (),
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.floats(0, 0.999), st.integers(0, 255)), min_size=1, max_size=4
    )
)
def test_read_sheet_does_not_raise_on_corrupt_bytes(mutations):
    content = bytearray(
        make_workbook({"sheet": {(4, 2): "a", (5, 2): "b", (5, 3): "1"}})
    )
    for relative_offset, byte in mutations:
        content[int(relative_offset * len(content))] = byte
    assert read_sheet(bytes(content), "sheet")[0] in ("ok", "not_workbook", "web_page")


def test_large_sheet_is_streamed_and_validation_returns_no_cells(monkeypatch):
    content = make_workbook(
        {"sheet": {(row_no, 3): f"text {row_no}" for row_no in range(1, 30)}}
    )
    status, buffered = read_sheet(content, "sheet")
    monkeypatch.setattr(xlsx, "HELD_CELLS", 10)
    _, streamed = read_sheet(content, "sheet")
    assert status == "ok" and [next(streamed), *streamed] == buffered
    assert read_sheet(content, "sheet", with_cells=False) == ("ok", [])


def test_ingest_lists_empty_unpaired_and_corrupt_landing_files(
    spark, warehouse, tmp_path
):
    corrupt_zip = io.BytesIO()
    with zipfile.ZipFile(corrupt_zip, "w", zipfile.ZIP_LZMA) as archive:
        archive.writestr("_rels/.rels", "<Relationships/>" * 50)
    corrupt_zip.getbuffer()[50:60] = b"\xff" * 10
    (*_, volume_name, _, volume_bytes), (*_, price_name, _, price_bytes) = (
        make_edition_files(SNAPSHOT_DATE, REPAIR_FIRST, [5])
    )
    files_by_office = {
        1: {volume_name: volume_bytes, price_name: price_bytes},
        2: {volume_name: b"", price_name: b"<html>"},
        3: {volume_name: volume_bytes},
        4: {price_name: corrupt_zip.getvalue()},
    }
    for office, contents in files_by_office.items():
        (office_dir := tmp_path / "landing 100%" / f"office={office}").mkdir(
            parents=True
        )
        for name, content in contents.items():
            (office_dir / name).write_bytes(content)

    files_df = read_reports(spark, tmp_path / "landing 100%")
    outputs = warehouse.outputs("ingest")
    rejected = [(2, volume_name, "empty"), (2, price_name, "web_page")]
    rejected += [(4, price_name, "not_workbook")]
    skipped = [(2, "volume: empty, price: web_page"), (3, "price: not_landed")]
    skipped += [(4, "volume: not_landed, price: not_workbook")]
    for snapshot_date in (SNAPSHOT_DATE, None):
        lookup_df = make_df(spark, "area_lookup", SINGLE_AREA_LOOKUP)
        ingest.ingest_reports(warehouse, files_df, lookup_df, snapshot_date)
        assert_same_rows(outputs.read("rejected_files").drop("file_id"), rejected)
        assert_same_rows(outputs.read("skipped_offices").drop("snapshot_date"), skipped)
    assert warehouse.fact.read().count() == 1
    assert ingest.audit_landing(warehouse, files_df).count() == 6


def test_audit_covers_every_file_and_lists_rejected_files(
    spark, awkward_dir, warehouse
):
    files, expected = awkward.report_files(), []
    for (file_id, office, name, landed_at, content), sheet_or_status in files:
        status = "ok" if isinstance(sheet_or_status, dict) else sheet_or_status
        kind_and_date = (
            (None, None) if status == "bad_name" else parse_report_file_name(name)
        )
        is_superseded = any(
            f[1:3] == (office, name) and (f[3], f[0]) > (landed_at, file_id)
            for f, _ in files
        )
        expected.append(
            (file_id, office, name, *kind_and_date, len(content), status, is_superseded)
        )
    assert_same_rows(
        ingest.audit_landing(warehouse, read_landed_reports(spark, awkward_dir)),
        expected,
    )
    assert_same_rows(workbooks.report_file_audit(spark, awkward_dir), expected)
    rejected = [(*row[:3], row[6]) for row in expected if row[6] != "ok"]
    assert_same_rows(
        warehouse.outputs("landing_audit").read("rejected_files"), rejected
    )


def test_cells_round_trip_through_workbooks(spark, awkward_dir):
    expected = [
        (file_id, office, *parse_report_file_name(name), row_no, col_no, text)
        for (file_id, office, name, _, _), sheet_or_status in awkward.report_files()
        if isinstance(sheet_or_status, dict)
        for (row_no, col_no), text in sheet_or_status.items()
        if text and row_no >= 4 and col_no >= 2
    ]
    assert_same_rows(workbooks.workbook_cells(spark, awkward_dir), expected)


def test_loads_snapshot_for_given_date(spark, awkward_dir):
    assert_same_rows(
        workbooks.ingest_reports(spark, awkward_dir), expected_load(SNAPSHOT_DATE)
    )


def test_loads_latest_snapshot_without_unpriced_volume(spark, awkward_dir):
    loaded_df = workbooks.ingest_newest_reports_priced(spark, awkward_dir)
    assert_same_rows(loaded_df, expected_load(keep_unpriced=False))


def test_landing_file_ingest_is_atomic_and_idempotent_after_failure(
    spark, awkward_dir, warehouse, tmp_path, stopped_at_commit
):
    for (
        file_id,
        office,
        name,
        landed_at,
        content,
    ), sheet_or_status in awkward.report_files():
        if sheet_or_status != "bad_name":
            path = tmp_path / "landing zone" / f"office={office}" / str(file_id) / name
            path.parent.mkdir(parents=True)
            path.write_bytes(content)
            os.utime(path, (landed_at.timestamp() + file_id,) * 2)
    ingest_args = (
        warehouse,
        read_reports(spark, tmp_path / "landing zone"),
        read_lookup(spark, awkward_dir),
        SNAPSHOT_DATE,
    )

    with stopped_at_commit("monthly_intake"):
        ingest.ingest_reports(*ingest_args)
    assert warehouse.fact.read().count() == 0

    expected = expected_load(SNAPSHOT_DATE, after=date.min)
    outputs = warehouse.outputs("ingest")
    assert_same_rows(ingest.ingest_reports(*ingest_args), expected)
    assert sum(
        row["row_count"] for row in records(outputs.read("month_totals"))
    ) == len(expected)
    assert to_tuples(outputs.read("rejected_files").drop("file_id")) == [
        (2, "precio..2023_10_06.xlsx", "web_page")
    ]
    quarantined = {
        row["cell_text"] for row in records(outputs.read("quarantined_cells"))
    }
    assert quarantined == {"ND", "nd ", "1.204,5", "#REF!", " 7", "7\n", "NaN"}

    assert ingest.ingest_reports(*ingest_args).count() == 0
    assert_same_rows(warehouse.fact.read(), expected)


def expected_repaired_fact():
    retained_rows = [
        row for row in awkward.fact() if not REPAIR_FIRST <= row[2] <= REPAIR_LAST
    ]
    source_rows = expected_load(SNAPSHOT_DATE, after=date.min)
    for office in (11, 14, 15, 16):
        volume_sheet, price_sheet = (
            awkward.sheet(office, SNAPSHOT_DATE, kind) for kind in ("volume", "price")
        )
        source_rows += brute_force.build_fact_rows(
            volume_sheet, {} if office == 14 else price_sheet, office, awkward.lookup()
        )
    return retained_rows + [row for row in source_rows if row[2] >= REPAIR_FIRST]


def test_reload_reports_monthly_totals_before_and_after(spark, awkward_dir):
    monthly_totals = {}
    for version_index, rows in enumerate((awkward.fact(), expected_repaired_fact())):
        for market_id, _, period, volume, *_ in rows:
            totals = monthly_totals.setdefault((market_id, period), [0, 0, 0.0, 0.0])
            totals[version_index] += 1
            totals[2 + version_index] += volume or 0
    expected = [(*key, *totals) for key, totals in monthly_totals.items()]
    assert_same_rows(
        maintenance_queries.reload_period_range(spark, awkward_dir), expected
    )


def test_reload_is_atomic_and_idempotent(
    spark, awkward_dir, warehouse, stopped_at_commit
):
    initialise(warehouse, read_fact(spark, awkward_dir))
    files_df = read_landed_reports(spark, awkward_dir)
    lookup_df = read_lookup(spark, awkward_dir)
    dates = (REPAIR_FIRST, REPAIR_LAST, SNAPSHOT_DATE)
    cells_df = read_cells(spark, awkward_dir)
    with stopped_at_commit("monthly_intake"):
        maintenance.reload_periods(warehouse, files_df, lookup_df, *dates, cells_df)
    assert_same_rows(warehouse.fact.read(), awkward.fact())
    for rows_before in (awkward.fact(), expected_repaired_fact()):
        report_df = maintenance.reload_periods(
            warehouse, files_df, lookup_df, *dates, cells_df
        )
        assert sum(row["rows_before"] for row in records(report_df)) == len(rows_before)
        assert_same_rows(warehouse.fact.read(), expected_repaired_fact())


def test_repeated_reload_picks_up_late_and_corrected_files(spark, warehouse):
    def reload(*files):
        files_df = make_df(spark, "report_files", files)
        lookup_df = make_df(spark, "area_lookup", SINGLE_AREA_LOOKUP)
        report_df = maintenance.reload_periods(
            warehouse, files_df, lookup_df, REPAIR_FIRST, REPAIR_LAST, SNAPSHOT_DATE
        )
        return to_tuples(
            report_df.orderBy("period").select("rows_before", "volume_after")
        )

    warehouse.fact.append(
        make_df(spark, "monthly_intake", fact_rows(1, [1] * 4, date(2023, 4, 1)))
    )
    assert reload() == [(1, 1), (1, 0), (1, 0), (1, 0)]
    late_files = make_edition_files(SNAPSHOT_DATE, REPAIR_FIRST, [5, 6, 7, 8])
    assert reload(*late_files) == [(1, 1), (0, 5), (0, 6), (0, 7), (0, 8)]

    warehouse.fact.append(
        make_df(spark, "monthly_intake", fact_rows(1, [9], date(2023, 9, 1)))
    )
    corrected_files = make_edition_files(
        SNAPSHOT_DATE, REPAIR_FIRST, [5, 60, 7, 80, 90], first_id=3
    )
    assert reload(*late_files, *corrected_files) == [
        (1, 1),
        (1, 5),
        (1, 60),
        (1, 7),
        (1, 80),
        (1, 9),
    ]


def test_file_selection_prunes_content_column(spark, data_dir, capsys):
    report_files.get_reports_as_of(
        read_landed_reports(spark, data_dir), SNAPSHOT_DATE
    ).explain()
    assert "content" not in capsys.readouterr().out
