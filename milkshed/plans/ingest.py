"""Ingest the offices' reports into the warehouse from workbook files or cell-level data."""

from collections.abc import Set
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from milkshed.operators import editions, report_files, sheet_audits, sheets
from milkshed.plans.together import run_concurrently
from milkshed.sources.outputs import Outputs
from milkshed.sources.scratch import materialize
from milkshed.sources.stored_table import TableLayout, StoredTable
from milkshed.sources.warehouse import FACT_LAYOUT, Warehouse

# Writing an edition rewrites only its own snapshot_date partition and office_id bucket.
EDITION_ROWS_LAYOUT = TableLayout(
    f"office_id bigint, snapshot_date date, {FACT_LAYOUT.schema}",
    "snapshot_date",
    bucketed_by="office_id",
)


def high_water_mark(fact: StoredTable, excluded: Set[str] = frozenset()) -> date | None:
    """Return the latest stored period from the partition names, without scanning any data."""
    return max(
        map(date.fromisoformat, fact.partitions_between(None, None) - excluded),
        default=None,
    )


def audit_landing(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Assign a status to every landed file and write the list of rejected files."""
    outputs = warehouse.outputs("landing_audit")
    statuses = outputs.write("files", report_files.audit(files))
    _save_rejected_files(statuses, outputs)
    return statuses


def open_workbooks(files: DataFrame, outputs: Outputs) -> DataFrame:
    """Parse each file once, record the rejected files, and return the sheet rows."""
    sheet_rows = materialize(report_files.open_reports(files))
    _save_rejected_files(report_files.get_file_statuses(sheet_rows), outputs)
    return sheet_rows


def open_edition(
    files: DataFrame, snapshot_date: date | None, outputs: Outputs
) -> DataFrame:
    """Return the sheet rows of one edition per office, recording offices with no readable report."""
    edition_files = report_files.get_edition_files(files, snapshot_date)
    sheet_rows = materialize(report_files.open_reports(edition_files))
    statuses = report_files.get_file_statuses(sheet_rows)
    skipped_editions, _ = run_concurrently(
        files.sparkSession,
        lambda: outputs.write(
            "skipped_offices", report_files.get_skipped_editions(statuses)
        ),
        lambda: _save_rejected_files(statuses, outputs),
    )
    return sheet_rows.join(skipped_editions, list(sheets.EDITION), "left_anti")


def unpivot_sheets(sheet_rows: DataFrame, outputs: Outputs) -> DataFrame:
    """Unpivot sheet rows into materialized report lines and quarantine cells with invalid text."""
    lines = materialize(sheets.build_report_lines(sheet_rows))
    _quarantine_invalid_cells(lines, outputs)
    return lines


def build_incoming_rows(
    sheet_rows: DataFrame,
    lookup: DataFrame,
    outputs: Outputs,
    keep_unpriced: bool = True,
) -> DataFrame:
    """Build fact rows from sheet rows. Invalid cells are quarantined before any row can be stored."""
    lines = materialize(sheets.build_report_lines(sheet_rows))
    incoming_rows, _ = run_concurrently(
        sheet_rows.sparkSession,
        lambda: sheets.fact_rows(lines, lookup, keep_unpriced),
        lambda: _quarantine_invalid_cells(lines, outputs),
    )
    return incoming_rows


def ingest_reports(
    warehouse: Warehouse,
    files: DataFrame,
    lookup: DataFrame,
    snapshot_date: date | None = None,
    keep_unpriced: bool = True,
    label: str | None = None,
) -> DataFrame:
    """Append the months after the high-water mark from one edition, and return those rows.

    Without a ``snapshot_date``, each office's latest edition is used. All offices are appended in
    one atomic commit, so an interrupted run loads nothing and a rerun adds no duplicates.
    """
    outputs = warehouse.outputs("ingest")
    fact = warehouse.fact
    sheet_rows = open_edition(files, snapshot_date, outputs)
    incoming_rows = build_incoming_rows(sheet_rows, lookup, outputs, keep_unpriced)
    appended = fact.append(
        editions.filter_after_high_water_mark(incoming_rows, high_water_mark(fact)),
        label,
    )
    outputs.write("month_totals", sheet_audits.month_totals(appended))
    return appended


def preview_load(
    cells: DataFrame, lookup: DataFrame, fact: DataFrame, snapshot_date: date
) -> DataFrame:
    """Dry-run the load of one snapshot's cells and report what it would append and ignore."""
    sheet_rows = sheets.group_cells_into_rows(
        cells.filter(col("snapshot_date") == snapshot_date)
    )
    lines = sheets.build_report_lines(sheet_rows)
    volumes = sheets.build_volume_rows(lines, lookup)
    prices = sheets.build_price_rows(lines, lookup)
    return sheet_audits.compute_batch_totals(
        volumes, prices, editions.get_latest_period(fact)
    )


def store_edition_history(
    warehouse: Warehouse, cells: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Upsert every edition into the history table; a resubmitted edition replaces its own rows."""
    history = warehouse.table("edition_history", EDITION_ROWS_LAYOUT)
    incoming_rows = build_incoming_rows(
        sheets.group_cells_into_rows(cells),
        lookup,
        warehouse.outputs("edition_history"),
    )
    history.upsert(incoming_rows, sheets.EDITION)
    return history.read()


def replay_editions(
    warehouse: Warehouse, cells: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Load editions oldest first, each adding only the months that are new for its office.

    High-water marks come from the target table, so the replay is idempotent: running it in batches,
    resuming after a failure or reprocessing the same editions always produces the same rows.
    """
    table = warehouse.table("replayed_intake", EDITION_ROWS_LAYOUT)
    lines = unpivot_sheets(
        sheets.group_cells_into_rows(cells), warehouse.outputs("replay")
    )
    new_volumes = editions.get_incremental_lines(
        sheets.build_volume_lines(lines, lookup), table.read()
    )
    table.append(
        sheets.with_prices(new_volumes, sheets.build_price_lines(lines, lookup))
    )
    return table.read()


def merge_revisions(
    warehouse: Warehouse, cells: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Upsert each area's latest records and return the full fact table with an ``action`` column."""
    # The merge counts identical rows once, so deduplicate the lookup to avoid needless join fan-out.
    incoming_rows = build_incoming_rows(
        sheets.group_cells_into_rows(cells),
        lookup.distinct(),
        warehouse.outputs("merge"),
    )
    fact = warehouse.fact
    merge_result = fact.upsert(
        editions.get_latest_records(incoming_rows), editions.FACT_KEY
    )
    return editions.with_merge_action(
        *fact.read_apart(merge_result), merge_result.suspects
    )


def _save_rejected_files(statuses: DataFrame, outputs: Outputs) -> None:
    outputs.save("rejected_files", report_files.rejected(statuses), "parquet")


def _quarantine_invalid_cells(lines: DataFrame, outputs: Outputs) -> None:
    outputs.save("quarantined_cells", sheets.stray_cells(lines), "parquet")
