"""Production forecasts: retrain from the saved specifications and forecast 13 months ahead."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from milkshed.operators import accuracy, boosted_trend, features, runs
from milkshed.operators.boosted_trend import MODELLABLE
from milkshed.operators.packed import (
    pack,
    pack_without_shuffle,
    get_skipped_series,
    split_after,
    unpack,
    filter_valid_series,
)
from milkshed.operators.reports import STORED_PREFIX
from milkshed.operators.series import AREA_KEY, MARKET_KEY, aggregate_monthly_volume
from milkshed.plans.model_store import ModelStore
from milkshed.plans.together import run_concurrently
from milkshed.skew import with_group_aggregates
from milkshed.sources.outputs import Outputs
from milkshed.sources.scratch import materialize
from milkshed.sources.text_exports import export_text
from milkshed.sources.warehouse import Warehouse, vintage_partition


def vintage_name(cutoff: date) -> str:
    """Return the default vintage name for a forecast trained on data up to ``cutoff``."""
    return f"{STORED_PREFIX} {cutoff:%Y-%m}"


def publish_vintage(
    warehouse: Warehouse,
    fact: DataFrame,
    cutoff: date,
    vintage: str | None = None,
    run_ts: datetime | None = None,
    label: str | None = None,
) -> DataFrame:
    """Forecast both targets as of ``cutoff``, append the run in one commit, and return it."""
    series = materialize(
        pack(aggregate_monthly_volume(fact, warehouse.keys, cutoff), warehouse.keys)
    )
    outputs = warehouse.outputs("publish")
    return _append_run(
        warehouse, series, vintage or vintage_name(cutoff), outputs, run_ts, label
    )


def find_run_by_label(
    warehouse: Warehouse, vintage: str, label: str
) -> DataFrame | None:
    """Return the run published under ``label``, or None if it was never published or was deleted."""
    table = warehouse.forecasts
    if run_ts := table.state().notes.get(label):
        run_filter = runs.matches_run(vintage, datetime.fromisoformat(run_ts))
        if not (
            run := table.read([vintage_partition(vintage)]).filter(run_filter)
        ).isEmpty():
            return run
    return None


def backfill_vintages(
    warehouse: Warehouse, fact: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Publish a point-in-time vintage for each past cutoff and join the forecasts to the actuals.

    The fact table is aggregated once. Each cutoff is committed under its own label, so a restart
    publishes only the runs that are missing or have been deleted.
    """
    market_series = materialize(
        pack(aggregate_monthly_volume(fact, MARKET_KEY), MARKET_KEY)
    )

    def get_or_publish_run(cutoff: date) -> DataFrame:
        vintage = vintage_name(cutoff)
        label = f"backfill {cutoff}"
        if (run := find_run_by_label(warehouse, vintage, label)) is not None:
            return run
        training = split_after(market_series, cutoff).select(*market_series.columns)
        outputs = warehouse.outputs("backfill") / str(cutoff)
        return _append_run(warehouse, training, vintage, outputs, None, label)

    published_runs = reduce(
        DataFrame.unionByName, map(get_or_publish_run, dict.fromkeys(cutoffs))
    )
    actuals = unpack(market_series, MARKET_KEY)
    return accuracy.with_actuals(
        published_runs, actuals, runs.with_horizons, "left"
    ).select(
        *MARKET_KEY,
        "vintage",
        "horizon",
        "period",
        "forecast_volume",
        "forecast_daily",
        "actual",
    )


def forecast_and_export(
    warehouse: Warehouse, fact: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Export the monthly forecast, named by run date, and return its union with the actuals."""
    outputs = warehouse.outputs("forecast")
    market_series = materialize(
        pack(aggregate_monthly_volume(fact, MARKET_KEY), MARKET_KEY)
    )
    forecasts = boosted_trend.forecast(
        _refit(warehouse, market_series, [features.MONTHLY]), MARKET_KEY
    )
    predictions = _to_long_format(
        forecasts, "prediction", actual="double(NULL)", prediction="forecast"
    )
    predictions, _ = run_concurrently(
        warehouse.spark,
        partial(materialize, predictions),
        partial(
            outputs.write,
            "skipped_markets",
            get_skipped_series(market_series, MARKET_KEY, MODELLABLE),
        ),
    )
    export_text(
        predictions,
        outputs,
        f"predictions_{run_date or _utc_now().date()}",
        null_text="NA",
    )
    history = unpack(filter_valid_series(market_series, MODELLABLE), MARKET_KEY)
    actuals = _to_long_format(
        history, "actual", actual="volume", prediction="double(NULL)"
    )
    return actuals.unionByName(predictions)


def forecast_areas(
    warehouse: Warehouse, fact: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Forecast each area independently and add its market's monthly total to every row."""
    outputs = warehouse.outputs("area_forecast")
    area_series = materialize(
        pack_without_shuffle(aggregate_monthly_volume(fact, AREA_KEY, cutoff), AREA_KEY)
    )
    outputs.write(
        "skipped_areas", get_skipped_series(area_series, AREA_KEY, MODELLABLE)
    )
    valid_series = boosted_trend.repartition_for_fitting(
        filter_valid_series(area_series, MODELLABLE), AREA_KEY, area_series.count()
    )
    forecasts = boosted_trend.forecast(boosted_trend.fit(valid_series), AREA_KEY)
    return with_group_aggregates(
        forecasts.selectExpr(*AREA_KEY, "period", "forecast AS forecast_volume"),
        [*MARKET_KEY, "period"],
        market_forecast="sum(forecast_volume)",
        areas="count(*)",
    )


def _append_run(
    warehouse: Warehouse,
    series: DataFrame,
    vintage: str,
    outputs: Outputs,
    run_ts: datetime | None,
    label: str | None,
) -> DataFrame:
    table, run_ts = warehouse.forecasts, run_ts or _utc_now()

    def forecast_and_append() -> DataFrame:
        models = _refit(warehouse, series, features.TARGETS)
        forecasts = boosted_trend.forecast_both_targets(models, warehouse.keys)
        run_rows = forecasts.withColumns(
            {"vintage": lit(vintage), "run_ts": runs.run_ts_literal(run_ts)}
        )
        table.compact()
        return table.append(run_rows, notes=label and {label: run_ts.isoformat()})

    def write_skipped_markets() -> None:
        outputs.write(
            "skipped_markets", get_skipped_series(series, warehouse.keys, MODELLABLE)
        )

    return run_concurrently(
        warehouse.spark, forecast_and_append, write_skipped_markets
    )[0]


def _refit(
    warehouse: Warehouse, packed_series: DataFrame, targets: Sequence[str]
) -> DataFrame:
    store = ModelStore(warehouse)
    num_fits = packed_series.count() * len(targets)
    valid_series = boosted_trend.repartition_for_fitting(
        filter_valid_series(packed_series, MODELLABLE), warehouse.keys, num_fits
    )
    target_series = features.expand_targets(valid_series, targets)
    saved_specs = {target: store.specification(target) for target in targets}
    return boosted_trend.fit(
        boosted_trend.with_specifications(target_series, saved_specs)
    )


def _to_long_format(
    months: DataFrame, kind: str, actual: str, prediction: str
) -> DataFrame:
    return months.selectExpr(
        *MARKET_KEY,
        "period",
        f"'{kind}' AS kind",
        f"{actual} AS actual",
        f"{prediction} AS prediction",
    )


def _utc_now() -> datetime:
    """Return the current UTC time, naive and truncated to seconds to match stored run timestamps."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)
