"""The edition ledger: tracks the two current source files and the load totals of each edition.

An *entry* holds an edition's ``volume`` and ``price`` files, each as a struct that sorts by landing
time and is null until such a file lands. Entries are merged by taking the maximum, so updates are
idempotent and independent of arrival order.
"""

from pyspark.sql import DataFrame

from milkshed.functions.sql import to_aliased_columns
from milkshed.operators.sheet_audits import LOAD_TOTAL_AGGREGATES
from milkshed.operators.sheets import EDITION, SHEET_NAMES

LANDED_FILE_TYPE = "struct<landed_at: timestamp_ntz, file_id: bigint, status: string>"
SCHEMA = (
    f"office_id bigint, snapshot_date date, volume {LANDED_FILE_TYPE}, price {LANDED_FILE_TYPE}, "
    "row_count bigint, unpriced_rows bigint, volume_sum double, price_sum double"
)
IS_LOADED = "(volume.status <=> 'ok' AND price.status <=> 'ok')"


def build_updated_entries(ledger: DataFrame, statuses: DataFrame) -> DataFrame:
    """Build updated entries for the editions in ``statuses``, ignoring files with invalid names."""
    file_struct = "struct(landed_at, file_id, status)"
    latest_file_exprs = {
        f"new_{kind}": f"max(IF(kind = '{kind}', {file_struct}, NULL))"
        for kind in SHEET_NAMES
    }
    incoming = (
        statuses.filter("kind IS NOT NULL")
        .groupBy(*EDITION)
        .agg(*to_aliased_columns(**latest_file_exprs))
    )
    merged_cols = to_aliased_columns(
        **{kind: f"greatest({kind}, new_{kind})" for kind in SHEET_NAMES}
    )
    return incoming.join(ledger, list(EDITION), "left").select(*EDITION, *merged_cols)


def filter_to_current_files(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Filter to rows whose ``file_id`` is referenced by one of the ledger entries."""
    current_file_ids = entries.selectExpr(
        "explode(array(volume.file_id, price.file_id)) AS file_id"
    )
    return df.join(current_file_ids, "file_id", "left_semi")


def with_totals(entries: DataFrame, fact_rows: DataFrame) -> DataFrame:
    """Add each edition's row counts and sums to its entry, defaulting to 0 if it has no rows."""
    totals = fact_rows.groupBy(*EDITION).agg(
        *to_aliased_columns(**LOAD_TOTAL_AGGREGATES)
    )
    return entries.join(totals, list(EDITION), "left").fillna(
        0, list(LOAD_TOTAL_AGGREGATES)
    )


def flatten_ledger(ledger: DataFrame) -> DataFrame:
    """Flatten the ledger's struct columns; a report that has not landed gets status ``absent``."""
    return ledger.selectExpr(
        *EDITION,
        *(f"{kind}.file_id AS {kind}_file_id" for kind in SHEET_NAMES),
        *(f"nvl({kind}.status, 'absent') AS {kind}_status" for kind in SHEET_NAMES),
        f"{IS_LOADED} AS is_loaded",
        "row_count",
        "unpriced_rows",
        "volume_sum",
        "price_sum",
    )
