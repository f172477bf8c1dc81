"""Tests for weekly files and the weekly forecast model. All companies and values are synthetic."""

import math
from datetime import date, timedelta
from pathlib import Path
from statistics import mean

import pytest

from milkshed.operators import weekly_files
from milkshed.plans.weekly import export_weekly_split, load_weekly_files
from milkshed.queries import weekly, weekly_sql
from milkshed.sources.landing import read_weekly_files
from milkshed.sources.tables import read_table
from tests import awkward
from tests.builders import write_tables
from tests.comparison import assert_same_rows, records, run_duckdb_query, to_tuples


def lines(company, weeks, litres_fn, strike_weeks=()):
    def format_line(week):
        monday = date(2021, 1, 4) + timedelta(weeks=week)
        return f"{monday};{company};{round(litres_fn(week))};;;1;{int(week in strike_weeks)}"

    return "\n".join(map(format_line, weeks))


def test_loads_landing_files_and_quarantines_invalid_lines(
    spark, awkward_dir, warehouse, tmp_path
):
    (tmp_path / "landing").mkdir()
    for _, name, content in awkward.weekly_files():
        (tmp_path / "landing" / name).write_bytes(content.encode())
    loaded_df = load_weekly_files(
        warehouse, read_weekly_files(spark, tmp_path / "landing")
    )
    expected = run_duckdb_query(weekly_sql.WEEKLY_FILE_LOAD, awkward_dir).drop_columns(
        "file_id"
    )
    assert_same_rows(loaded_df.drop("file_id"), expected)

    outputs = warehouse.outputs("weekly_load")
    quarantined = [row["line"] for row in records(outputs.read("quarantined_lines"))]
    assert "2021-02-30;A;10;;;3;0" in quarantined
    assert len(quarantined) + outputs.read("weeks").count() == len(expected)


def test_exported_weeks_round_trip_through_parser(spark, data_dir, warehouse):
    tables = read_table(spark, data_dir, "deliveries"), read_table(
        spark, data_dir, "strike_days"
    )
    validation_df = (
        export_weekly_split(warehouse, *tables)
        .filter("split = 'validation'")
        .drop("split")
    )
    export_dir = warehouse.outputs("weekly_exports").current_path("validation")
    assert (
        next(Path(export_dir).glob("*.csv"))
        .read_text()
        .startswith("semana;empresa;total_litros;min_fecha;")
    )
    assert validation_df.select("week_start").distinct().count() == 7
    parsed_df = weekly_files.parse(read_weekly_files(spark, export_dir))
    assert_same_rows(
        parsed_df.select(*weekly_files.CSV_HEADERS), to_tuples(validation_df)
    )


def test_model_recovers_known_trend_seasonality_and_strike_effect(spark, tmp_path):
    strike_weeks = (20, 45, 82)

    def true_litres(week):
        return (
            1e6
            * math.exp(0.002 * week + 0.1 * math.sin(2 * math.pi * week * 7 / 365.25))
            * (0.7 if week in strike_weeks else 1)
        )

    training = {
        "planted": lines(
            "planted", [*range(30), *range(36, 80)], true_litres, strike_weeks
        ),
        "short": lines("short", range(51), true_litres),
        "dry": lines("dry", range(60), lambda week: 0),
        "once": lines("once", range(60), lambda week: 100 * (week == 3) - 1),
        "calm": lines("calm", range(60), lambda week: 500),
    }
    files = [
        (1, "training_superseded", lines("planted", range(30), lambda week: 1)),
        (2, "training", "\n".join(training.values())),
        (
            3,
            "validation",
            "\n".join(
                lines(name, range(80, 87), lambda week: 7, strike_weeks)
                for name in training
            ),
        ),
        (4, "other", lines("planted", range(80), lambda week: 1)),
    ]
    rows = records(
        weekly.weekly_forecast(
            spark, write_tables(tmp_path, weekly_files=files)
        ).orderBy("week_start")
    )
    predicted = {
        name: [row["prediction"] for row in rows if row["company"] == name]
        for name in training
    }
    assert predicted["planted"] == pytest.approx(
        [true_litres(week) for week in range(80, 87)], rel=1e-3
    )
    assert predicted["calm"] == pytest.approx([500] * 7, rel=1e-3)
    assert (predicted["short"], predicted["dry"]) == ([], [0] * 7)
    assert len(predicted["once"]) == 7 and all(map(math.isfinite, predicted["once"]))


def test_model_outperforms_naive_last_week_baseline(spark, data_dir):
    baseline_sql = f"""
        SELECT company, arg_max(total_litres, (week_start, file_id, line_no))
        FROM ({weekly_sql.WEEKLY_FILE_LOAD})
        WHERE split = 'training' AND total_litres + strike IS NOT NULL
        GROUP BY company"""
    last_week_litres = dict(to_tuples(run_duckdb_query(baseline_sql, data_dir)))
    rows = [
        row for row in records(weekly.weekly_forecast(spark, data_dir)) if row["actual"]
    ]

    def relative_mape(rows):
        naive_mape = mean(
            abs(last_week_litres[row["company"]] / row["actual"] - 1) for row in rows
        )
        return (
            mean(abs(row["prediction"] / row["actual"] - 1) for row in rows)
            / naive_mape
        )

    assert relative_mape(rows) < 0.6
    assert relative_mape([row for row in rows if row["strike"]]) < 0.3
