"""Tests that each market is forecast by the model family with the lowest test-year error."""

import math
from datetime import date
from itertools import groupby

import numpy as np
import pytest

from milkshed.operators import arima, smoothing
from milkshed.operators.families import FAMILIES
from milkshed.operators.packed import pack
from milkshed.operators.series import MARKET_KEY, aggregate_monthly_volume
from milkshed.plans import families
from milkshed.queries import model_search, production
from milkshed.queries.defaults import FORECAST_CUTOFF, TEST_END, TRAIN_END
from milkshed.queries.sandbox import warehouse_with
from milkshed.sources.tables import read_fact
from tests import brute_force
from tests.builders import add_months, fact_rows, make_seasonal_volumes, write_tables
from tests.comparison import assert_same_rows, records, to_tuples


def run_model_comparison(spark, folder):
    warehouse = warehouse_with(spark, folder)
    dates = (TRAIN_END, TEST_END, FORECAST_CUTOFF)
    df = families.forecast_with_best_family(warehouse, read_fact(spark, folder), *dates)
    grouped = groupby(
        records(df.orderBy("market_id", "period")), lambda row: row["market_id"]
    )
    return warehouse, {key: list(rows) for key, rows in grouped}


@pytest.fixture(scope="module")
def shared(spark, data_dir):
    return run_model_comparison(spark, data_dir)


def test_selects_lowest_test_error_and_stays_close_to_seasonal_naive(shared, data_dir):
    (warehouse, markets), forecast_pairs = shared, []
    series = brute_force.market_series(data_dir, FORECAST_CUTOFF, strict=True)
    train = {
        key: [y for p, y in history.items() if p <= TRAIN_END]
        for key, history in series.items()
    }
    assert set(markets) == {
        key
        for key, y in train.items()
        if 36 <= len(y) < len(series[key]) and len(set(y)) > 1
    }
    pct_errors = {}
    for row in records(warehouse.outputs("families").read("test_forecasts")):
        assert row["actual"] == pytest.approx(series[row["market_id"]][row["period"]])
        assert row["period"].year == 2022
        family_errors = pct_errors.setdefault((row["market_id"], row["family"]), [])
        family_errors += (
            [abs(row["forecast"] / row["actual"] - 1)] if row["actual"] else []
        )
    for key, rows in markets.items():
        mapes = [rows[0][f"{family}_mape"] for family in FAMILIES]
        assert mapes == pytest.approx(
            [np.mean(pct_errors[key, family]) for family in FAMILIES]
        )
        assert rows[0]["family"] == FAMILIES[np.argmin(mapes)]
        horizon = [add_months(max(series[key]), months) for months in range(1, 14)]
        assert [row["period"] for row in rows] == horizon
        baseline = (
            brute_force.seasonal_naive_forecast(series[key], period)
            for period in horizon
        )
        forecast_pairs += zip((row["forecast_volume"] for row in rows), baseline)
    assert (
        len(markets) >= 20
        and brute_force.median_absolute_percentage_error(forecast_pairs) < 0.06
    )
    assert all(math.isfinite(forecast) for forecast, _ in forecast_pairs)
    assert np.mean([rows[0]["is_fallback"] for rows in markets.values()]) < 0.25


def test_saved_best_models_reproduce_their_forecasts(spark, shared, data_dir):
    (warehouse, markets), fact_df = shared, read_fact(spark, data_dir)
    series_df = pack(aggregate_monthly_volume(fact_df, MARKET_KEY), MARKET_KEY)

    def read_models(family):
        models_df = (
            families.get_best_models_table(warehouse)
            .read()
            .filter(f"{family} IS NOT NULL")
        )
        return models_df.selectExpr("market_id", "market_id AS model_id", f"{family}.*")

    forecasts_by_family = {
        "smoothing": smoothing.forecast_saved_models(
            series_df, read_models("smoothing"), MARKET_KEY
        ),
        "arima": arima.forecast_rows(
            arima.replay(
                arima.join_saved_models(series_df, read_models("arima"), MARKET_KEY), 12
            ),
            MARKET_KEY,
        ),
    }
    for family, forecast_df in forecasts_by_family.items():
        expected = [
            (key, row["period"], row["forecast_volume"])
            for key, rows in markets.items()
            for row in rows[:12]
            if row["family"] == family and not row["is_fallback"]
        ]
        assert expected
        assert_same_rows(
            forecast_df.select("market_id", "period", "forecast"), expected
        )


def test_falls_back_to_production_model_and_reports_skipped_markets(spark, tmp_path):
    noiseless = np.round(
        1e5 * 1.004 ** np.arange(163) * (1 + 0.3 * np.sin(np.arange(163) * np.pi / 6))
    )
    volumes = make_seasonal_volumes(163, seed=1)
    rows = fact_rows(1, [*noiseless[:160], 0, *noiseless[161:]]) + fact_rows(
        2, [*volumes[:144], *[0] * 12]
    )
    rows += (
        fact_rows(3, [*volumes[:160], None])
        + fact_rows(4, volumes[:144])
        + fact_rows(5, [7] * 150)
    )
    rows += fact_rows(6, volumes[:157]) + fact_rows(6, [1], date(2023, 6, 1))
    warehouse, markets = run_model_comparison(
        spark, folder := write_tables(tmp_path, monthly_intake=rows)
    )

    selections = {
        key: (rows[0]["family"], rows[0]["is_fallback"])
        for key, rows in markets.items()
    }
    assert selections == {1: ("smoothing", True), 2: ("boosted", False)}
    published_df = production.publish_vintage(spark, folder).filter("market_id <= 2")
    columns = "market_id", "period", "forecast_volume"
    forecasts = [
        tuple(map(row.get, columns)) for rows in markets.values() for row in rows
    ]
    assert_same_rows(published_df.select(*columns), forecasts)
    skipped_df = (
        warehouse.outputs("families")
        .read("skipped_markets")
        .select("market_id", "reason")
    )
    assert dict(to_tuples(skipped_df)) == {
        3: "has_null",
        4: "no_test_month",
        5: "constant",
        6: "gap",
    }


def test_smoothing_and_arima_scores_match_model_study(spark, awkward_dir):
    study_rows = records(model_search.model_study(spark, awkward_dir))
    scores = {(row["market_id"], row["family"]): row["mape_frac"] for row in study_rows}
    rows = records(model_search.best_family_forecast(spark, awkward_dir))
    assert rows and all(math.isfinite(row["forecast_volume"]) for row in rows)
    for row in rows:
        assert all(
            row[f"{name}_mape"] == scores[row["market_id"], name]
            for name in FAMILIES[1:]
        )
