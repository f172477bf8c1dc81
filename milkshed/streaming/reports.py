"""Stream the landing folder to maintain the latest reported volume for each area and month."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from milkshed.functions.sql import to_aliased_columns
from milkshed.operators import report_files, sheets
from milkshed.sources.landing import WatchedFolder
from milkshed.sources.scratch import materialize
from milkshed.sources.stored_table import TableLayout, StoredTable, hash_bucket_expr
from milkshed.sources.warehouse import Warehouse
from milkshed.streaming.landings import start_report_stream

VOLUME_KEYS = ("office_id", "area_code", "region", "period")
# All of these columns are stored with each row, so the result is independent of arrival order.
PRECEDENCE_COLUMNS = "snapshot_date, landed_at, file_id, row_no, col_no"
# A workbook spans all years but only one office, so a landed file rewrites one bucket of offices.
OFFICE_BUCKET_EXPR = hash_bucket_expr("office_id", 64)
VOLUMES_LAYOUT = TableLayout(
    "office_id bigint, area_code bigint, region int, period date, volume double, "
    "snapshot_date date, file_id bigint, landed_at timestamp_ntz, row_no int, col_no int",
    OFFICE_BUCKET_EXPR,
)
REJECTED_LAYOUT = TableLayout(
    "file_id bigint, office_id bigint, file_name string, reason string",
    OFFICE_BUCKET_EXPR,
)


def volumes_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("current_volumes", VOLUMES_LAYOUT)


def rejected_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("rejected_reports", REJECTED_LAYOUT)


def follow_volumes(
    warehouse: Warehouse,
    files: DataFrame | WatchedFolder,
    lookup: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each landed volume report into ``volumes_table``, or log it in ``rejected_table``."""
    volumes = volumes_table(warehouse)
    rejected = rejected_table(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        non_price_files_df = report_files.parse_file_names(batch_df).filter(
            "kind IS DISTINCT FROM 'price'"
        )
        reports_df = materialize(report_files.open_reports(non_price_files_df))
        rejected.upsert(
            report_files.rejected(report_files.get_file_statuses(reports_df)),
            ["file_id"],
        )
        cells_df = sheets.build_volume_cells(
            sheets.build_report_lines(reports_df), lookup.distinct()
        )
        volumes.merge(
            _get_latest_volumes(cells_df),
            lambda existing_df, updates_df: _get_latest_volumes(
                existing_df.unionByName(updates_df)
            ),
        )

    return start_report_stream(warehouse, "volumes", files, process_batch, every)


def _get_latest_volumes(cells_df: DataFrame) -> DataFrame:
    latest_df = cells_df.groupBy(*VOLUME_KEYS).agg(
        *to_aliased_columns(cell=f"max(struct({PRECEDENCE_COLUMNS}, volume))")
    )
    return latest_df.select(*VOLUME_KEYS, "cell.*")
