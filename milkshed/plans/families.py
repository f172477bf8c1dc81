"""Forecast every market with its best-performing model family."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from milkshed.operators import families, smoothing
from milkshed.operators.boosted_trend import repartition_for_fitting
from milkshed.operators.features import MONTHLY
from milkshed.operators.packed import (
    HAS_GAP,
    HAS_NULL,
    pack,
    get_skipped_series,
    split_after,
    filter_valid_series,
)
from milkshed.operators.series import MARKET_KEY, aggregate_monthly_volume
from milkshed.plans.model_store import ModelStore
from milkshed.plans.study import COMPARABLE, repartition_for_search
from milkshed.plans.together import run_concurrently, write_concurrently
from milkshed.sources.scratch import materialize
from milkshed.sources.stored_table import TableLayout, StoredTable
from milkshed.sources.warehouse import Warehouse

BEST_MODELS_LAYOUT = TableLayout(f"market_id bigint, {families.MODEL_SCHEMA}", "family")
COMPLETENESS_RULES = HAS_GAP | HAS_NULL


def get_best_models_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("best_models", BEST_MODELS_LAYOUT)


def forecast_with_best_family(
    warehouse: Warehouse, fact: DataFrame, train_end: date, test_end: date, cutoff: date
) -> DataFrame:
    """Evaluate all three families per market, retrain and save the best, and forecast 13 months.

    The families are trained up to ``train_end`` and scored on the months up to ``test_end``. The
    best keeps its variant or orders and is refitted on all months up to ``cutoff``. If the refit
    fails, e.g. multiplicative seasonality with a zero-volume month, the production model is the
    fallback. The comparison favours Holt-Winters, whose variant is also selected on the test months.
    """
    outputs = warehouse.outputs("families")
    spec = ModelStore(warehouse).specification(MONTHLY)
    series = materialize(
        pack(aggregate_monthly_volume(fact, MARKET_KEY, cutoff), MARKET_KEY)
    )
    complete_series = filter_valid_series(series, COMPLETENESS_RULES).withColumn(
        "spec", lit(spec.to_json())
    )
    split = materialize(split_after(split_after(complete_series, test_end), train_end))
    comparable = repartition_for_search(filter_valid_series(split, COMPARABLE))

    def materialize_and_union(*dfs: DataFrame) -> DataFrame:
        jobs = (partial(materialize, df) for df in dfs)
        return families.union_families(*run_concurrently(warehouse.spark, *jobs))

    trials = materialize_and_union(
        families.run_smoothing_trials(
            filter_valid_series(split, COMPARABLE), MARKET_KEY
        ),
        families.run_arima_trials(comparable, MARKET_KEY),
        families.run_boosted_trials(comparable, MARKET_KEY),
    )
    best_trials = materialize(
        families.select_best_trials(trials, MARKET_KEY).join(
            complete_series, list(MARKET_KEY)
        )
    )

    num_markets = best_trials.count()
    smoothing_trials = best_trials.filter("family = 'smoothing'")
    # Most selected variants belong to the four damped/undamped pairs with annual seasonality.
    inputs_by_family = {
        "smoothing": smoothing.repartition_by_variant(
            smoothing_trials, MARKET_KEY, num_markets // 4
        ),
        "arima": repartition_for_search(best_trials.filter("family = 'arima'")),
    }
    challengers = materialize_and_union(
        *(
            families.retrain(df, MARKET_KEY, family)
            for family, df in inputs_by_family.items()
        )
    ).filter(families.HAS_FORECAST)
    remaining_markets = repartition_for_fitting(
        best_trials.join(challengers, list(MARKET_KEY), "left_anti"),
        MARKET_KEY,
        num_markets,
    )
    boosted_models = families.retrain(remaining_markets, MARKET_KEY, "boosted")
    models = get_best_models_table(warehouse).replace(
        families.union_families(challengers, boosted_models)
    )

    tables = {
        "test_forecasts": families.compare_with_test_actuals(trials, MARKET_KEY),
        "scores": trials.select(*MARKET_KEY, "family", "rmse", "mape_frac"),
        "skipped_markets": get_skipped_series(
            series, MARKET_KEY, COMPLETENESS_RULES
        ).union(get_skipped_series(split, MARKET_KEY, COMPARABLE)),
    }
    write_concurrently(outputs, tables)
    return families.forecast_rows(models, MARKET_KEY)
