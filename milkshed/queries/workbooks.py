"""Audit landed report workbooks, select snapshots and load them into the fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from milkshed.operators import report_files
from milkshed.plans import cycle, ingest
from milkshed.queries.defaults import CYCLE_CUTOFF, LANDING_DAY, SNAPSHOT_DATE
from milkshed.queries.sandbox import create_scratch_warehouse, warehouse_with
from milkshed.sources.landing import (
    read_landed_reports,
    resolve_landing_path,
    stream_reports,
)
from milkshed.sources.tables import read_lookup
from milkshed.streaming import editions, reports


def snapshot_select(
    spark: SparkSession, data_dir: str, day: date = LANDING_DAY
) -> DataFrame:
    """Select each office's latest report pair as of ``day`` by file name, without opening files."""
    return report_files.get_reports_as_of(read_landed_reports(spark, data_dir), day)


def report_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each landed file for invalid names, HTML content, corruption and renamed sheets."""
    return ingest.audit_landing(
        create_scratch_warehouse(spark), read_landed_reports(spark, data_dir)
    )


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data cells of every readable report, regardless of sheet width."""
    outputs = create_scratch_warehouse(spark).outputs("workbook_cells")
    return report_files.explode_cells(
        ingest.open_workbooks(read_landed_reports(spark, data_dir), outputs)
    )


def ingest_reports(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Load the ``snapshot_date`` edition and return the appended rows, including unpriced ones."""
    warehouse = warehouse_with(spark, data_dir, "monthly_intake")
    files = read_landed_reports(spark, data_dir)
    lookup = read_lookup(spark, data_dir)
    return ingest.ingest_reports(warehouse, files, lookup, snapshot_date)


def ingest_newest_reports_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each office's latest edition, dropping unpriced rows, and return the appended rows."""
    warehouse = warehouse_with(spark, data_dir, "monthly_intake")
    files = read_landed_reports(spark, data_dir)
    lookup = read_lookup(spark, data_dir)
    return ingest.ingest_reports(warehouse, files, lookup, keep_unpriced=False)


def monthly_cycle(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = SNAPSHOT_DATE,
    cutoff: date = CYCLE_CUTOFF,
    vintage: str | None = None,
) -> DataFrame:
    """Load an edition, publish a vintage, rebuild reports and return a summary row per market."""
    warehouse = warehouse_with(spark, data_dir, "monthly_intake", "stored_forecasts")
    files = read_landed_reports(spark, data_dir)
    lookup = read_lookup(spark, data_dir)
    return cycle.run_monthly_cycle(
        warehouse, files, lookup, snapshot_date, cutoff, vintage
    )


def stream_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files and return the latest reported volume per area and month."""
    warehouse = create_scratch_warehouse(spark)
    files = stream_reports(spark, resolve_landing_path(spark, data_dir, "report_files"))
    reports.follow_volumes(
        warehouse, files, read_lookup(spark, data_dir)
    ).awaitTermination()
    return reports.volumes_table(warehouse).read().drop("landed_at", "row_no", "col_no")


def stream_edition_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files and return each edition's file pair and blocker or load result."""
    warehouse = create_scratch_warehouse(spark)
    files = stream_reports(spark, resolve_landing_path(spark, data_dir, "report_files"))
    editions.follow_editions(
        warehouse, files, read_lookup(spark, data_dir)
    ).awaitTermination()
    return editions.edition_ledger(warehouse)
