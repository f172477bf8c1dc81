"""National pipeline: develop, publish and score forecasts for the aggregate of all markets."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from milkshed.functions.dates import per_day
from milkshed.functions.sql import to_aliased_columns
from milkshed.operators import reports
from milkshed.operators.boosted_trend import MODELLABLE
from milkshed.operators.features import TARGETS
from milkshed.operators.packed import pack, get_skipped_series, split_after
from milkshed.operators.series import aggregate_national_months
from milkshed.plans.develop import develop_model
from milkshed.plans.model_store import ModelStore
from milkshed.plans.publish import publish_vintage, find_run_by_label, vintage_name
from milkshed.plans.reporting import write_report_tables
from milkshed.sources.scratch import materialize
from milkshed.sources.warehouse import Warehouse


def publish_national_vintages(
    warehouse: Warehouse,
    fact: DataFrame,
    cutoffs: Sequence[date],
    vintages: Sequence[str] = (),
    skip_missing: bool = True,
) -> DataFrame:
    """Save both national models, publish a vintage per cutoff, and score the stored runs.

    ``vintages`` gives the vintage name for each cutoff, in order. A cutoff whose series has a gap
    or is too short is recorded as skipped. Missing volumes are treated as zero unless
    ``skip_missing`` is false, and are reported in ``missing_rows``. The fact table is scanned once,
    and a restart skips completed runs.
    """
    nation = warehouse.nation
    last_cutoff = max(cutoffs)
    vintage_by_cutoff = dict(
        zip(cutoffs, vintages or map(vintage_name, cutoffs), strict=True)
    )
    months = materialize(aggregate_national_months(fact, last_cutoff, skip_missing))
    store = ModelStore(nation)
    store.initialise()
    for target in TARGETS:
        develop_model(nation, months, target, specification=store.specification(target))
    for cutoff, vintage in vintage_by_cutoff.items():
        if find_run_by_label(nation, vintage, label := f"{cutoff} {vintage}") is None:
            publish_vintage(nation, months, cutoff, vintage, label=label)
    nation.outputs("publish").write(
        "skipped_cutoffs", _get_skipped_cutoffs(months, list(vintage_by_cutoff))
    )

    stored_forecasts = nation.forecasts.read()
    write_report_tables(nation, months, stored_forecasts, last_cutoff)
    actuals = months.select(
        "period", "volume", *to_aliased_columns(daily_volume=per_day()), "missing_rows"
    )
    return stored_forecasts.join(actuals, "period", "left").select(
        *("vintage", "run_ts", "period", "forecast_volume", "forecast_daily"),
        *actuals.columns[1:],
        *to_aliased_columns(**reports.ERRORS),
    )


def _get_skipped_cutoffs(months: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    def get_skip_reasons(cutoff: date) -> DataFrame:
        training = split_after(pack(months, []), cutoff)
        return get_skipped_series(
            training.withColumn("cutoff", lit(cutoff)), ["cutoff"], MODELLABLE
        )

    return reduce(DataFrame.unionByName, map(get_skip_reasons, cutoffs))
