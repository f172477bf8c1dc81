"""Evaluate the production model on a holdout set, then refit it on all data and save it."""

from datetime import date

from pyspark.sql import DataFrame

from milkshed.operators import accuracy, boosted_trend, features
from milkshed.operators.boosted_trend import MODELLABLE, Specification
from milkshed.operators.packed import (
    HAS_GAP,
    HAS_NULL,
    pack,
    get_skipped_series,
    split_after,
    unpack,
    filter_valid_series,
)
from milkshed.operators.series import MARKET_KEY, aggregate_monthly_volume
from milkshed.operators.splits import holdout_split
from milkshed.plans.model_store import ModelStore
from milkshed.plans.together import run_concurrently, write_concurrently
from milkshed.skew import repartition_for_compute
from milkshed.sources.scratch import materialize
from milkshed.sources.warehouse import Warehouse


def develop_model(
    warehouse: Warehouse,
    fact: DataFrame,
    target: str,
    cutoff: date | None = None,
    specification: Specification = Specification(),
) -> DataFrame:
    """Evaluate, fit and save a ``target`` model per eligible series; return the holdout predictions."""
    outputs = warehouse.outputs(f"develop_{features.validate_target(target)}")
    keys = warehouse.keys
    packed = materialize(pack(aggregate_monthly_volume(fact, keys, cutoff), keys))
    eligible = filter_valid_series(packed, MODELLABLE)
    series = features.expand_targets(eligible, [target])
    model_inputs = repartition_for_compute(
        boosted_trend.with_specifications(series, {target: specification}), keys
    )

    def evaluate() -> DataFrame:
        holdout = outputs.write("holdout", boosted_trend.holdout(model_inputs, keys))
        outputs.write("accuracy", accuracy.compute_accuracy_metrics(holdout, keys))
        return holdout

    def write_diagnostics() -> None:
        correlations = features.compute_feature_correlations(eligible, keys, [target])
        tables = {
            "skipped_markets": get_skipped_series(packed, keys, MODELLABLE),
            "split_plan": unpack(series, keys).withColumn("split", holdout_split(keys)),
            "correlated_features": correlations.filter("selected").drop("selected"),
        }
        write_concurrently(outputs, tables)

    def refit_and_save() -> None:
        ModelStore(warehouse).save(
            target, boosted_trend.fit(model_inputs), specification
        )

    return run_concurrently(
        warehouse.spark, evaluate, refit_and_save, write_diagnostics
    )[0]


def compare_saved_with_refit(
    warehouse: Warehouse, fact: DataFrame, train_end: date
) -> DataFrame:
    """Save models for both targets as of ``train_end``, reload them and forecast with and without refitting."""
    store = ModelStore(warehouse)
    model_key = [*MARKET_KEY, "target"]
    markets = materialize(
        filter_valid_series(
            pack(aggregate_monthly_volume(fact, MARKET_KEY), MARKET_KEY),
            HAS_GAP | HAS_NULL,
        )
    )
    train_series = filter_valid_series(split_after(markets, train_end), MODELLABLE)
    num_markets = markets.count()
    train_series = boosted_trend.repartition_for_fitting(
        train_series, MARKET_KEY, num_markets
    )
    for target in features.TARGETS:
        models = boosted_trend.fit(features.expand_targets(train_series, [target]))
        store.save(target, models, Specification())

    # Co-partition both sides before the join, so the large model rows are shuffled only once.
    saved_models, series = (
        boosted_trend.repartition_for_fitting(
            df, model_key, num_markets * len(features.TARGETS)
        )
        for df in (store.load(*features.TARGETS), features.expand_targets(markets))
    )
    return boosted_trend.compare_saved_and_refit(
        saved_models.join(series, model_key), model_key
    )
