"""Stream appended fact rows to incrementally update the monthly series and forecast scores.

The state is a few running sums per market and month, so it grows with the number of markets rather
than rows, and it is stored off-heap. A late row updates its month's sums. Only that market and
month is emitted, and only its market bucket is rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from milkshed.functions.dates import per_day
from milkshed.functions.sql import to_aliased_columns, with_columns
from milkshed.operators import accuracy, series
from milkshed.operators.accuracy import MARKET_MONTH_KEY
from milkshed.operators.runs import RUN_KEY
from milkshed.sources.scratch import materialize
from milkshed.sources.stored_table import TableLayout, StoredTable
from milkshed.sources.warehouse import Warehouse
from milkshed.streaming.batches import start

SERIES_LAYOUT = TableLayout(
    "market_id bigint, period date, row_count bigint, avg_price double, volume double, "
    "daily_volume double",
    "period",
    bucketed_by="market_id",
)
SCORES_LAYOUT = TableLayout(
    "market_id bigint, vintage string, run_ts timestamp_ntz, period date, actual double, "
    "forecast_volume double, volume_error double, rel_error double, is_alert boolean",
    "period",
    bucketed_by="market_id",
)


def series_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("current_series", SERIES_LAYOUT)


def scores_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("current_scores", SCORES_LAYOUT)


def follow_series(
    warehouse: Warehouse, fact: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each market's monthly series by upserting the months that change."""
    table = series_table(warehouse)
    agg_exprs = to_aliased_columns(
        row_count="count(*)", avg_price=series.STRICT_PRICE, volume=series.STRICT_VOLUME
    )

    def upsert_series(batch_df: DataFrame) -> None:
        table.upsert(with_columns(batch_df, daily_volume=per_day()), MARKET_MONTH_KEY)

    monthly_df = series.between(fact).groupBy(*MARKET_MONTH_KEY).agg(*agg_exprs)
    return start(
        monthly_df, warehouse.stream_checkpoint("series"), upsert_series, every
    )


def follow_scores(
    warehouse: Warehouse,
    fact: DataFrame,
    forecasts: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the errors of the stored forecasts by rescoring each changed month."""
    table = scores_table(warehouse)

    def upsert_scores(batch_df: DataFrame) -> None:
        # The streaming session has no adaptive query execution, which the join needs for hot keys.
        actuals_df = materialize(batch_df, warehouse.spark)
        if periods := table.partitions_of(actuals_df):
            scores_df = accuracy.flag_large_errors(
                forecasts.filter(col("period").isin(periods)), actuals_df
            )
            table.upsert(scores_df, [*RUN_KEY, "period"])

    monthly_df = series.aggregate_monthly_volume(fact, series.MARKET_KEY)
    return start(
        monthly_df, warehouse.stream_checkpoint("scores"), upsert_scores, every
    )
