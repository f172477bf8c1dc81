"""Queries that reshape, audit, load and merge report editions stored as spreadsheet cells."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from milkshed.operators import editions, sheet_audits, sheets
from milkshed.operators.sheets import IS_PRICE_SHEET, IS_VOLUME_SHEET
from milkshed.plans import ingest
from milkshed.queries.defaults import SNAPSHOT_DATE
from milkshed.queries.sandbox import create_scratch_warehouse, warehouse_with
from milkshed.sources.tables import read_cells, read_fact, read_lookup


def volume_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the volume sheets (one column per month) into typed rows with standard area codes."""
    outputs = create_scratch_warehouse(spark).outputs("volume_sheets")
    lines = ingest.unpivot_sheets(
        _read_sheet_rows(spark, data_dir).filter(IS_VOLUME_SHEET), outputs
    )
    return sheets.build_volume_rows(lines, read_lookup(spark, data_dir))


def price_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the price sheets (one column per area) to typed rows, dropping incomplete months."""
    outputs = create_scratch_warehouse(spark).outputs("price_sheets")
    lines = ingest.unpivot_sheets(
        _read_sheet_rows(spark, data_dir).filter(IS_PRICE_SHEET), outputs
    )
    return sheets.build_price_rows(lines, read_lookup(spark, data_dir))


def sheet_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the history of each edition's volumes joined to its prices."""
    cells = read_cells(spark, data_dir)
    lookup = read_lookup(spark, data_dir)
    return ingest.store_edition_history(create_scratch_warehouse(spark), cells, lookup)


def load_batch_totals(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Preview a load, summarising new, skipped and unpriced rows per market and month."""
    cells = read_cells(spark, data_dir)
    lookup = read_lookup(spark, data_dir)
    return ingest.preview_load(cells, lookup, read_fact(spark, data_dir), snapshot_date)


def replay_editions_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table by replaying all editions in date order, appending only new months."""
    cells = read_cells(spark, data_dir)
    lookup = read_lookup(spark, data_dir)
    return ingest.replay_editions(create_scratch_warehouse(spark), cells, lookup)


def upsert_revised_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest reported values and return the fact table with each row's merge action."""
    warehouse = warehouse_with(spark, data_dir, "monthly_intake")
    return ingest.merge_revisions(
        warehouse, read_cells(spark, data_dir), read_lookup(spark, data_dir)
    )


def late_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving and revised volumes that an append-only load would skip."""
    fact = read_fact(spark, data_dir)
    return sheet_audits.find_late_volumes(
        _read_volume_rows(spark, data_dir), fact, editions.get_latest_period(fact)
    )


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each area's monthly volume between consecutive editions."""
    return sheet_audits.compute_revisions(_read_volume_rows(spark, data_dir))


def area_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find area names in the sheets that match either no lookup row or more than one."""
    return sheet_audits.audit_area_names(
        read_cells(spark, data_dir), read_lookup(spark, data_dir)
    )


def stray_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells a load quarantines, with their positions so offices can correct them."""
    return sheets.stray_cells(
        sheets.build_report_lines(_read_sheet_rows(spark, data_dir))
    )


def sheet_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each volume sheet's reported totals with its area rows and the loaded totals."""
    return sheet_audits.reconcile_totals(
        _read_sheet_rows(spark, data_dir), read_lookup(spark, data_dir)
    )


def _read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.group_cells_into_rows(read_cells(spark, data_dir))


def _read_volume_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read volume rows with a deduplicated lookup, as duplicates do not affect the comparisons."""
    lines = sheets.build_report_lines(
        _read_sheet_rows(spark, data_dir).filter(IS_VOLUME_SHEET)
    )
    return sheets.build_volume_rows(lines, read_lookup(spark, data_dir).distinct())
