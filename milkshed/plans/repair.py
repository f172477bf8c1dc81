"""Repair and republish a vintage that was built from incorrect data."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from milkshed.operators.profiling import aggregate_by_market
from milkshed.plans.maintenance import delete_vintage, reload_periods
from milkshed.plans.publish import publish_vintage, vintage_name
from milkshed.plans.reporting import write_report_tables
from milkshed.sources.warehouse import Warehouse


def repair_and_republish(
    warehouse: Warehouse,
    files: DataFrame,
    lookup: DataFrame,
    first: date,
    last: date,
    snapshot_date: date,
    cutoff: date,
    vintage: str | None = None,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Delete a vintage, reload a date range, republish the vintage and rebuild the reports.

    Every step overwrites existing data, so retrying after a failure produces the same tables.
    Returns a summary for each market in the fact or forecast table, before or after the repair.
    """
    vintage = vintage or vintage_name(cutoff)
    fact = warehouse.fact
    forecasts = warehouse.forecasts
    old_fact = fact.read()
    old_forecasts = forecasts.read()
    warehouse.outputs("repair").write(
        "rows_per_vintage", delete_vintage(warehouse, vintage)
    )
    reload_periods(warehouse, files, lookup, first, last, snapshot_date, cells)
    publish_vintage(warehouse, repaired_fact := fact.read(), cutoff, vintage)
    errors = write_report_tables(warehouse, repaired_fact, forecasts.read(), cutoff)[
        "errors"
    ]

    matches_vintage = col("vintage") == vintage
    market_metrics = (
        old_fact.select("market_id").distinct(),
        aggregate_by_market(
            old_forecasts.withColumn("gone", matches_vintage),
            withdrawn_rows="count_if(gone)",
        ),
        aggregate_by_market(repaired_fact, fact_rows="count(*)"),
        aggregate_by_market(errors, error_rows="count(*)"),
        aggregate_by_market(
            forecasts.read().filter(matches_vintage),
            forecast_rows="count(*)",
            forecast_start="min(period)",
            forecast_total="sum(forecast_volume)",
        ),
    )
    summary = reduce(
        lambda left, right: left.join(right, "market_id", "full"), market_metrics
    )
    return summary.fillna(
        0, ["withdrawn_rows", "fact_rows", "error_rows", "forecast_rows"]
    )
