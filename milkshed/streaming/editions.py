"""Stream the landing folder, loading each edition once both workbooks are present and readable.

An edition's two files may arrive weeks apart, and either may be redelivered. Each workbook is
therefore parsed once, and its report lines are staged in a table until the other file arrives. A
batch joins only the editions that its own files belong to. The ledger is written last and every
earlier step is idempotent, so replaying a batch after a failure produces the same tables.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from milkshed.operators import ledger, report_files, sheets
from milkshed.operators.sheets import EDITION
from milkshed.plans.ingest import EDITION_ROWS_LAYOUT
from milkshed.plans.together import run_concurrently
from milkshed.sources.landing import WatchedFolder
from milkshed.sources.scratch import materialize
from milkshed.sources.warehouse import Warehouse
from milkshed.streaming.landings import start_report_stream
from milkshed.streaming.reports import REJECTED_LAYOUT

FILE_SCHEMA = "office_id bigint, snapshot_date date, file_id bigint, kind string"
MEASUREMENT_FIELDS = "row_no: int, col_no: int, period: date, value: double"
LINES_SCHEMA = f"{FILE_SCHEMA}, region int, name string, figures array<struct<{MEASUREMENT_FIELDS}>>"
INVALID_CELLS_SCHEMA = (
    f"{FILE_SCHEMA}, row_no int, col_no int, name string, period date, cell_text string"
)


class EditionTables:
    """Tables maintained by the stream. All except ``rejected`` are partitioned by edition."""

    def __init__(self, warehouse: Warehouse):
        self.rows = warehouse.table("loaded_editions", EDITION_ROWS_LAYOUT)
        self.ledger = warehouse.table(
            "edition_ledger", replace(EDITION_ROWS_LAYOUT, schema=ledger.SCHEMA)
        )
        self.lines = warehouse.table(
            "edition_lines", replace(EDITION_ROWS_LAYOUT, schema=LINES_SCHEMA)
        )
        self.quarantine = warehouse.table(
            "stray_cells", replace(EDITION_ROWS_LAYOUT, schema=INVALID_CELLS_SCHEMA)
        )
        self.rejected = warehouse.table("rejected_edition_files", REJECTED_LAYOUT)


def follow_editions(
    warehouse: Warehouse,
    files: DataFrame | WatchedFolder,
    lookup: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the priced rows of every complete edition and a ledger of all editions.

    A redelivered file replaces its edition's rows, or deletes them if it is unreadable.
    """
    spark = warehouse.spark
    tables = EditionTables(warehouse)

    def stage_report_lines(reports_df: DataFrame, entries_df: DataFrame) -> None:
        lines_df = materialize(
            sheets.build_report_lines(
                ledger.filter_to_current_files(reports_df, entries_df)
            )
        )
        updated_files_df = ledger.filter_to_current_files(
            report_files.get_file_statuses(reports_df), entries_df
        )
        invalid_cells_df = sheets.stray_cells(lines_df, [*EDITION, "file_id"])
        report_key = [*EDITION, "kind"]
        run_concurrently(
            spark,
            lambda: tables.lines.upsert(lines_df, report_key, updated_files_df),
            lambda: tables.quarantine.upsert(
                invalid_cells_df, report_key, updated_files_df
            ),
        )

    def load_editions(reports_df: DataFrame, statuses_df: DataFrame) -> None:
        entries_df = materialize(
            ledger.build_updated_entries(
                tables.ledger.read_near(statuses_df), statuses_df
            )
        )
        stage_report_lines(reports_df, entries_df)
        complete_df = entries_df.filter(ledger.IS_LOADED)
        lines_df = ledger.filter_to_current_files(
            tables.lines.read_near(complete_df), complete_df
        )
        tables.rows.upsert(sheets.fact_rows(lines_df, lookup), EDITION, entries_df)
        tables.ledger.upsert(
            ledger.with_totals(entries_df, tables.rows.read_near(entries_df)), EDITION
        )

    def process_batch(batch_df: DataFrame) -> None:
        reports_df = materialize(report_files.open_reports(batch_df), spark)
        statuses_df = report_files.get_file_statuses(reports_df)
        run_concurrently(
            spark,
            lambda: tables.rejected.upsert(
                report_files.rejected(statuses_df), ["file_id"]
            ),
            lambda: load_editions(reports_df, statuses_df),
        )

    return start_report_stream(warehouse, "editions", files, process_batch, every)


def edition_ledger(warehouse: Warehouse) -> DataFrame:
    """Return every edition seen by the stream, with its files, blocking reason and load totals."""
    return ledger.flatten_ledger(EditionTables(warehouse).ledger.read())
