"""Small hand-computed cases that catch logic errors shared by the Spark code and reference SQL."""

from datetime import date, datetime

import pytest

from milkshed.operators.sheets import SHEET_NAMES
from milkshed.queries import editions, reports
from tests.builders import fact_rows, write_tables
from tests.comparison import assert_same_rows

MARCH, APRIL, MAY, JUNE, JULY, AUGUST = (date(2023, month, 1) for month in range(3, 9))
EARLY = datetime(2023, 4, 2)
LATE = datetime(2023, 6, 2)
FIRST = date(2023, 9, 1)
SECOND = date(2023, 10, 6)


@pytest.fixture(scope="module")
def runs_dir(tmp_path_factory):
    """Write actuals and three forecast runs.

    Run "a" has an absolute error of 1 in April and 7 in May. Runs "B" and "b" share a
    timestamp, and "b" wins the tie because it sorts last.
    """
    forecasts = [
        *[(1, APRIL, 99.0, "a", EARLY)] * 2,
        (1, MAY, 207.0, "a", EARLY),
        (1, JUNE, 290.0, "a", EARLY),
        (1, JUNE, 310.0, "B", LATE),
        (1, JULY, 410.0, "B", LATE),
        (1, JUNE, 3.0, "b", LATE),
        (1, JULY, None, "b", LATE),
        (2, AUGUST, 50.0, "a", EARLY),
    ]
    return write_tables(
        tmp_path_factory.mktemp("runs"),
        monthly_intake=fact_rows(1, [50, 200, None], APRIL) + fact_rows(1, [50], APRIL),
        stored_forecasts=[
            (key, period, volume, 1.0, *run) for key, period, volume, *run in forecasts
        ],
    )


@pytest.fixture(scope="module")
def sheets_dir(tmp_path_factory):
    """Write two sheet snapshots and a lookup that duplicates "Twin" and has no row for "Lost"."""
    sheets = {
        FIRST: [["", "", MARCH, APRIL], ["1", "Vega", 9, 11]],
        SECOND: [
            ["", "", APRIL, MAY, JUNE, JULY],
            ["1", "Vega", 10, 20, 30, 40],
            ["2", "Twin", "nd", "", 5, 5],
            ["2", "Lost", "", 7, "", 5],
            ["Total", "", 10.5, 28, 35, 50],
        ],
    }
    cells = [
        (1, snapshot, SHEET_NAMES["volume"], row_no, col_no, str(text))
        for snapshot, rows in sheets.items()
        for row_no, row in enumerate(rows, 4)
        for col_no, text in enumerate(row, 2)
    ]
    return write_tables(
        tmp_path_factory.mktemp("sheets"),
        sheet_cells=cells + cells[:9],
        area_lookup=[
            (1, 1, 1, "Vega", "Vega", None),
            *[(2, 1, 1, "Twin", "Twin", None)] * 2,
        ],
        monthly_intake=fact_rows(1, [8, 10, None, 30], MARCH),
    )


def test_forecast_bands(spark, runs_dir):
    assert_same_rows(
        reports.forecast_bands(spark, runs_dir),
        [
            (1, JUNE, "b", 3.0, 2, 5.0, -6.8, 12.8),
            (1, JULY, "b", None, 2, 5.0, None, None),
            (2, AUGUST, "a", 50.0, 0, None, None, None),
        ],
    )


def test_forecasts_side_by_side(spark, runs_dir):
    assert_same_rows(
        reports.forecasts_side_by_side(spark, runs_dir),
        [
            (1, APRIL, 100.0, 0.0001, 99.0, None, None, None, -0.01, "-1%"),
            (1, MAY, 200.0, 0.0002, None, None, None, None, None, None),
            (1, JUNE, None, None, 3.0, 290.0, None, None, None, None),
        ],
    )


def test_current_outlook(spark, runs_dir):
    assert_same_rows(
        reports.current_outlook(spark, runs_dir),
        [
            (1, APRIL, 100.0, "actual", None, None),
            (1, MAY, 200.0, "actual", None, None),
            (1, JUNE, 3.0, "forecast", "b", LATE),
            (1, JULY, 410.0, "forecast", "B", LATE),
            (2, AUGUST, 50.0, "forecast", "a", EARLY),
        ],
    )


def test_sheet_total_check(spark, sheets_dir):
    assert_same_rows(
        editions.sheet_total_check(spark, sheets_dir),
        [
            (1, FIRST, MARCH, None, 9.0, 9.0, "no_total"),
            (1, FIRST, APRIL, None, 11.0, 11.0, "no_total"),
            (1, SECOND, APRIL, 10.5, 10.0, 10.0, "ok"),
            (1, SECOND, MAY, 28.0, 27.0, 20.0, "sheet_differs"),
            (1, SECOND, JUNE, 35.0, 35.0, 40.0, "load_differs"),
            (1, SECOND, JULY, 50.0, 50.0, 50.0, "ok"),
        ],
    )


def test_late_report_rows(spark, sheets_dir):
    assert_same_rows(
        editions.late_report_rows(spark, sheets_dir),
        [
            (1, 1, 1, MARCH, FIRST, 9.0, 8.0, "revised"),
            (1, 1, 1, MAY, SECOND, 20.0, None, "revised"),
            (1, 2, 2, JUNE, SECOND, 5.0, None, "missing"),
        ],
    )
