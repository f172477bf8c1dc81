"""Aggregate producer deliveries by company and week or month."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from milkshed.functions.dates import monday_of
from milkshed.functions.sql import to_aliased_columns, with_columns
from milkshed.operators.profiling import DISTINCT_SKETCH_BITS
from milkshed.skew import repartition_by_size

WEEK_KEY = ("week_start", "company")
WEEK_SCHEMA = (
    "week_start date, company string, total_litres bigint, first_date date, last_date date, "
    "producers bigint, strike int"
)


def rollup(deliveries: DataFrame, strike_days: DataFrame) -> DataFrame:
    """Compute litres, date range, producer count and strike flag per company and Monday-start week."""
    return aggregate_weekly_totals(deduplicate_deliveries(deliveries), strike_days)


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate dated deliveries and add ``week_start`` and ``lot``. Resent rows are exact duplicates."""
    dated_deliveries = deliveries.filter("delivery_date IS NOT NULL").select(
        "delivery_id", "company", "producer_id", "delivery_date", "litres"
    )
    return repartition_with_salt(
        with_columns(dated_deliveries, week_start=monday_of("delivery_date"))
    ).distinct()


def repartition_with_salt(deliveries: DataFrame) -> DataFrame:
    """Add the salt column ``lot`` and repartition by week, company and salt into bounded partitions.

    The salt is the producer ID, or the delivery ID if that is null, and spreads out skewed companies.
    Duplicates share a salt, so this one shuffle serves both deduplication and producer counting.
    """
    salted = with_columns(deliveries, lot="coalesce(producer_id, delivery_id)")
    return repartition_by_size(salted, [*WEEK_KEY, "lot"])


def aggregate_weekly_totals(
    deduplicated: DataFrame, strike_days: DataFrame
) -> DataFrame:
    """Aggregate deliveries salted by ``repartition_with_salt``; each ``lot`` has at most one producer."""
    partial_totals = deduplicated.groupBy(*WEEK_KEY, "lot").agg(
        *to_aliased_columns(
            litres="sum(litres)",
            first_date="min(delivery_date)",
            last_date="max(delivery_date)",
            has_producer="count(producer_id) > 0",
        )
    )
    weekly_totals = partial_totals.groupBy(*WEEK_KEY).agg(
        *to_aliased_columns(
            total_litres="coalesce(sum(litres), 0)",
            first_date="min(first_date)",
            last_date="max(last_date)",
            producers="count_if(has_producer)",
        )
    )
    strike_weeks = strike_days.select(
        to_aliased_columns(week_start=monday_of("strike_date"), strike="1")
    ).distinct()
    # Safe to broadcast: at most 53 rows per year, however many duplicate dates the input has.
    return weekly_totals.join(broadcast(strike_weeks), "week_start", "left").fillna(
        0, ["strike"]
    )


def estimate_active_producers(deliveries: DataFrame) -> DataFrame:
    """Estimate distinct producers per month and company; a null company marks the monthly total.

    The total merges the per-company HyperLogLog sketches, so deliveries are scanned only once.
    """
    valid_deliveries = deliveries.filter(
        "producer_id IS NOT NULL AND delivery_date IS NOT NULL"
    )
    sketches = valid_deliveries.groupBy(
        *to_aliased_columns(period="trunc(delivery_date, 'month')"), "company"
    ).agg(
        *to_aliased_columns(
            sketch=f"hll_sketch_agg(producer_id, {DISTINCT_SKETCH_BITS})"
        )
    )
    grouped = sketches.groupingSets(
        [["period", "company"], ["period"]], "period", "company"
    )
    return grouped.agg(
        *to_aliased_columns(
            approx_producers="hll_sketch_estimate(hll_union_agg(sketch))"
        )
    )
