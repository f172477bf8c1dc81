"""Stream deliveries into weekly company totals, handling duplicate and late rows.

A duplicate must be dropped however late it arrives, so streaming state would have to hold every id
indefinitely. The ids are stored in a ledger table instead. A duplicate has the same date and
company as its original, so a micro-batch reads only the ledger partitions of the affected company
weeks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from milkshed.operators import weekly
from milkshed.skew import lookup_join
from milkshed.sources.stored_table import TableLayout, StoredTable, hash_bucket_expr
from milkshed.sources.warehouse import Warehouse
from milkshed.streaming.batches import start

LEDGER_LAYOUT = TableLayout(
    "delivery_id bigint, company string, producer_id bigint, delivery_date date, litres bigint, "
    "week_start date",
    f"concat(week_start, '_', {hash_bucket_expr('company', 4)})",
)
TOTALS_LAYOUT = TableLayout(weekly.WEEK_SCHEMA, "week_start")


def totals_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("current_weeks", TOTALS_LAYOUT)


def follow_weeks(
    warehouse: Warehouse,
    deliveries: DataFrame,
    strike_days: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Insert new deliveries into the ledger and upsert their weeks into ``totals_table``."""
    ledger = warehouse.table("delivery_ledger", LEDGER_LAYOUT)
    totals = totals_table(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = ledger.insert_new(
            weekly.deduplicate_deliveries(batch_df), ["delivery_id"]
        )
        # Use all incoming rows, not just new ones, so a retry recovers from a crash between writes.
        affected_weeks_df = incoming_df.select(*weekly.WEEK_KEY).distinct()
        week_deliveries_df = lookup_join(
            ledger.read_near(incoming_df),
            affected_weeks_df,
            weekly.WEEK_KEY,
            "left_semi",
        )
        totals.upsert(
            weekly.aggregate_weekly_totals(
                weekly.repartition_with_salt(week_deliveries_df), strike_days
            ),
            weekly.WEEK_KEY,
        )
        ledger.compact()

    return start(
        deliveries.drop("remark"),
        warehouse.stream_checkpoint("weeks"),
        process_batch,
        every,
    )
