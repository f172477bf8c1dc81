"""Aggregate the fact table into monthly series and apply row-level transformations to them.

A market's rollup is a plain aggregation with map-side partial sums, so a huge market costs no more
to shuffle than a small one. Windows run only afterwards, on at most one row per calendar month.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from milkshed.functions.dates import per_day
from milkshed.functions.sql import to_aliased_columns, over, with_columns
from milkshed.skew import repartition_by_size

MARKET_KEY = ("market_id",)
AREA_KEY = ("market_id", "area_code")
# Earlier months are stored, but excluded from series and models.
SERIES_START = date(2010, 1, 1)

STRICT_VOLUME = "IF(count(volume) = count(*), sum(volume), NULL)"
LENIENT_VOLUME = "coalesce(sum(volume), 0D)"
# A null price makes the weighted mean null unless its row has zero volume.
STRICT_PRICE = f"""IF(count_if(price IS NULL AND volume != 0) = 0,
    try_divide(sum(price * volume), {STRICT_VOLUME}), NULL)"""
COMPLETE_PRICE = """IF(count(price * volume) = count(*),
    try_divide(sum(price * volume), sum(volume)), NULL)"""


def between(
    df: DataFrame, first: date | None = SERIES_START, last: date | None = None
) -> DataFrame:
    """Filter rows to an inclusive period range; pass None to leave either end unbounded."""
    if first:
        df = df.filter(f"period >= DATE '{first.isoformat()}'")
    if last:
        df = df.filter(f"period <= DATE '{last.isoformat()}'")
    return df


def repartition_for_rollup(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by area keys: at about one row per month, map-side aggregation wastes memory."""
    return repartition_by_size(fact, keys) if "area_code" in keys else fact


def aggregate_monthly_volume(
    fact: DataFrame,
    keys: Sequence[str],
    last: date | None = None,
    *,
    first: date | None = SERIES_START,
    skip_missing: bool = False,
) -> DataFrame:
    """Sum litres per series and month. Nulls propagate unless ``skip_missing`` is set."""
    volume_expr = LENIENT_VOLUME if skip_missing else STRICT_VOLUME
    rows = repartition_for_rollup(between(fact, first, last), keys)
    return rows.groupBy(*keys, "period").agg(*to_aliased_columns(volume=volume_expr))


def build_priced_series(
    fact: DataFrame, keys: Sequence[str], last: date | None = None
) -> DataFrame:
    """Compute monthly volume-weighted price, litres and litres per day, propagating nulls."""
    by_month = between(fact, last=last).groupBy(*keys, "period")
    totals = by_month.agg(
        *to_aliased_columns(avg_price=STRICT_PRICE, volume=STRICT_VOLUME)
    )
    return with_columns(totals, daily_volume=per_day())


def build_lenient_priced_series(
    fact: DataFrame, keys: Sequence[str], last: date | None = None
) -> DataFrame:
    """Sum monthly litres ignoring nulls, with an average price only for months with no nulls."""
    by_month = between(fact, last=last).groupBy(*keys, "period")
    return by_month.agg(
        *to_aliased_columns(volume=LENIENT_VOLUME, avg_price=COMPLETE_PRICE)
    )


def aggregate_national_months(
    fact: DataFrame, last: date | None, skip_missing: bool
) -> DataFrame:
    """Aggregate all markets into one row per month, counting null volumes in ``missing_rows``."""
    lenient_price = (
        "try_divide(sum(price * volume), sum(IF(price IS NULL, NULL, volume)))"
    )
    volume_expr, price_expr = (
        (LENIENT_VOLUME, lenient_price)
        if skip_missing
        else (STRICT_VOLUME, STRICT_PRICE)
    )
    total_aggs = to_aliased_columns(
        volume=volume_expr, price=price_expr, missing_rows="count_if(volume IS NULL)"
    )
    return between(fact, last=last).groupBy("period").agg(*total_aggs)


def rollup_by_level(fact: DataFrame) -> DataFrame:
    """Roll up monthly series at region, market and overall level, reusing the regional sums."""
    region_totals = (
        between(fact)
        .groupBy("period", "market_id", "region")
        .agg(
            *to_aliased_columns(
                volume=LENIENT_VOLUME,
                priced_volume="coalesce(sum(IF(price IS NULL, NULL, volume)), 0D)",
                paid="sum(price * volume)",
            )
        )
    )
    group_keys = ["period", "market_id", "region"]
    level_totals = region_totals.groupingSets(
        [group_keys[:1], group_keys[:2], group_keys], *group_keys
    ).agg(
        *to_aliased_columns(
            level="CASE grouping_id() WHEN 0 THEN 'region' WHEN 1 THEN 'market' ELSE 'all' END",
            volume="sum(volume)",
            priced_volume="sum(priced_volume)",
            paid="sum(paid)",
        )
    )
    return level_totals.selectExpr(
        "level",
        "market_id",
        "region",
        "period",
        "year(period) AS year",
        "month(period) AS month",
        "volume",
        f"{per_day()} AS daily_volume",
        "priced_volume",
        "try_divide(paid, priced_volume) AS avg_price",
    )


def unpivot_measures(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot ``volume`` and ``daily_volume`` into two name/value rows per month."""
    with_daily_volume = with_columns(series, daily_volume=per_day())
    return with_daily_volume.unpivot(
        [*keys, "period"], ["volume", "daily_volume"], "name", "value"
    )


def latest_months(series: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    recency = expr(f"row_number() {over(keys, 'period DESC')} AS recency")
    return series.select(*keys, "period", recency, "volume").filter(
        col("recency") <= count
    )


def first_differences(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each month's volume change from the previous row in its series, even across gaps."""
    window = over(keys, "period")
    differences = series.selectExpr(
        *keys,
        "period",
        f"lag(period) {window} AS previous_period",
        "volume",
        f"volume - lag(volume) {window} AS difference",
    )
    return differences.filter("previous_period IS NOT NULL")
