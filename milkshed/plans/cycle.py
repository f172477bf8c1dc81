"""Monthly pipeline: ingest new reports, publish a forecast vintage and rebuild the report tables."""

from datetime import date

from pyspark.sql import DataFrame

from milkshed.operators.profiling import aggregate_by_market
from milkshed.plans.ingest import ingest_reports
from milkshed.plans.publish import publish_vintage, find_run_by_label, vintage_name
from milkshed.plans.reporting import write_report_tables
from milkshed.sources.warehouse import Warehouse


def run_monthly_cycle(
    warehouse: Warehouse,
    files: DataFrame,
    lookup: DataFrame,
    snapshot_date: date,
    cutoff: date,
    vintage: str | None = None,
) -> DataFrame:
    """Ingest an edition, publish a vintage, rebuild the reports and return a summary per market.

    The job is idempotent: a rerun adds only missing data. It produces the same tables and summary
    after an interrupted run, or after its months or its vintage have been deleted.
    """
    vintage = vintage or vintage_name(cutoff)
    fact = warehouse.fact
    forecasts = warehouse.forecasts
    label = f"cycle {snapshot_date} {cutoff} {vintage}"
    ingest_reports(warehouse, files, lookup, snapshot_date, label=label)
    if (run := find_run_by_label(warehouse, vintage, label)) is None:
        run = publish_vintage(warehouse, fact.read(), cutoff, vintage, label=label)
    errors = write_report_tables(warehouse, fact.read(), forecasts.read(), cutoff)[
        "errors"
    ]

    summary = aggregate_by_market(fact.read(), last_period="max(period)")
    for market_metrics in (
        aggregate_by_market(
            fact.read(fact.last_written_by(label)), rows_appended="count(*)"
        ),
        aggregate_by_market(
            run, forecast_rows="count(*)", forecast_total="sum(forecast_volume)"
        ),
        aggregate_by_market(errors, error_rows="count(*)"),
    ):
        summary = summary.join(market_metrics, "market_id", "left")
    return summary.fillna(0, ["rows_appended", "forecast_rows", "error_rows"]).select(
        "market_id",
        "rows_appended",
        "last_period",
        "forecast_rows",
        "forecast_total",
        "error_rows",
    )
