"""Inspect, delete and repair stored rows."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from milkshed.operators import runs
from milkshed.operators.profiling import aggregate_by_market, compare_states
from milkshed.plans import ingest, maintenance, publish, repair
from milkshed.queries.defaults import (
    FORECAST_CUTOFF,
    REPAIR_FIRST,
    REPAIR_LAST,
    RUN_TS,
    SNAPSHOT_DATE,
    VINTAGE,
)
from milkshed.queries.sandbox import warehouse_with
from milkshed.sources.landing import read_landed_reports
from milkshed.sources.tables import read_cells, read_forecasts, read_lookup


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each stored run to detect reruns, incomplete runs and duplicate appends."""
    return runs.audit(read_forecasts(spark, data_dir))


def run_lookup(
    spark: SparkSession,
    data_dir: str,
    vintage: str = VINTAGE,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Return the rows matching a vintage and run timestamp, for review before deleting the run."""
    return read_forecasts(spark, data_dir).filter(runs.matches_run(vintage, run_ts))


def delete_run(
    spark: SparkSession,
    data_dir: str,
    vintage: str = VINTAGE,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Delete one run of a vintage and return the deleted rows."""
    return maintenance.delete_run(
        warehouse_with(spark, data_dir, "stored_forecasts"), vintage, run_ts
    )


def delete_vintage(
    spark: SparkSession, data_dir: str, vintage: str = VINTAGE
) -> DataFrame:
    """Delete all runs of a vintage and return row counts per vintage before and after."""
    return maintenance.delete_vintage(
        warehouse_with(spark, data_dir, "stored_forecasts"), vintage
    )


def prune_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only each vintage's latest run, deduplicate it and return the remaining forecasts."""
    return maintenance.prune_runs(warehouse_with(spark, data_dir, "stored_forecasts"))


def delete_period_range(
    spark: SparkSession,
    data_dir: str,
    first: date = REPAIR_FIRST,
    last: date = REPAIR_LAST,
) -> DataFrame:
    """Delete a date range from the fact table and return monthly row counts before and after."""
    return maintenance.delete_periods(
        warehouse_with(spark, data_dir, "monthly_intake"), first, last
    )


def reload_period_range(
    spark: SparkSession,
    data_dir: str,
    first: date = REPAIR_FIRST,
    last: date = REPAIR_LAST,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Delete recent months, reload an edition and compare the fact table before and after."""
    warehouse = warehouse_with(spark, data_dir, "monthly_intake")
    files = read_landed_reports(spark, data_dir)
    lookup = read_lookup(spark, data_dir)
    cells = read_cells(spark, data_dir)
    return maintenance.reload_periods(
        warehouse, files, lookup, first, last, snapshot_date, cells
    )


def repeatable_range_repair(
    spark: SparkSession,
    data_dir: str,
    first: date = REPAIR_FIRST,
    last: date = REPAIR_LAST,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Repair a range, merge revisions and repair again; return monthly totals after each step."""
    warehouse = warehouse_with(spark, data_dir, "monthly_intake")
    files = read_landed_reports(spark, data_dir)
    lookup = read_lookup(spark, data_dir)
    dates = (first, last, snapshot_date)
    cells = read_cells(spark, data_dir)
    edition = maintenance.read_edition(warehouse, files, lookup, snapshot_date, cells)
    run_repair = partial(
        maintenance.repair_periods,
        warehouse,
        files,
        lookup,
        *dates,
        cells,
        offered=edition
    )
    run_merge = partial(ingest.merge_revisions, warehouse, cells, lookup)
    states = {}
    for name, step in (
        ("repaired", run_repair),
        ("merged", run_merge),
        ("final", run_repair),
    ):
        step()
        states[name] = warehouse.fact.state()
    fact_by_step = dict(zip(states, warehouse.fact.read_states(*states.values())))
    return compare_states(fact_by_step, ["market_id", "period"], summed=["volume"])


def repair_and_republish(
    spark: SparkSession,
    data_dir: str,
    first: date = REPAIR_FIRST,
    last: date = REPAIR_LAST,
    snapshot_date: date = SNAPSHOT_DATE,
    cutoff: date = FORECAST_CUTOFF,
    vintage: str | None = None,
) -> DataFrame:
    """Publish a vintage, repair recent months, republish; return old and new totals per market."""
    warehouse = warehouse_with(spark, data_dir, "monthly_intake", "stored_forecasts")
    published = publish.publish_vintage(
        warehouse, warehouse.fact.read(), cutoff, vintage
    )
    files = read_landed_reports(spark, data_dir)
    lookup = read_lookup(spark, data_dir)
    dates = (first, last, snapshot_date, cutoff)
    cells = read_cells(spark, data_dir)
    summary = repair.repair_and_republish(
        warehouse, files, lookup, *dates, vintage, cells
    )
    withdrawn_totals = aggregate_by_market(
        published, withdrawn_total="sum(forecast_volume)"
    )
    return summary.join(withdrawn_totals, "market_id", "left").select(
        "market_id", "withdrawn_rows", "withdrawn_total", *summary.columns[2:]
    )
