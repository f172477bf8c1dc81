"""Data quality checks and profiling to run on stored tables before using them."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from milkshed.functions.dates import months_apart
from milkshed.functions.sql import (
    case_when_label,
    to_aliased_columns,
    over,
    with_columns,
)
from milkshed.operators.series import between, repartition_for_rollup
from milkshed.skew import estimate_scan_partitions
from milkshed.sources.scratch import ensure_materialized

MIN_SERIES_LENGTH = 36
# Sketch sizes: about 0.8% error on distinct counts and 0.1% rank error on quantiles.
DISTINCT_SKETCH_BITS = 14
QUANTILE_ACCURACY = 1000

# A table snapshot, given as one DataFrame or a sequence of disjoint DataFrames.
TableState = DataFrame | Sequence[DataFrame]


def series_status(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count missing, duplicated and null months per series, and report the first failed check."""
    # Region IDs are small integers, so a bit mask counts distinct values without a second shuffle.
    monthly_stats = (
        repartition_for_rollup(between(fact), keys)
        .groupBy(*keys, "period")
        .agg(
            *to_aliased_columns(
                is_repeated="count(*) > bit_count(bit_or(shiftleft(1L, region)))",
                has_null="count(volume) < count(*)",
                litres="sum(volume)",
            )
        )
    )
    status_rules = {
        "gap": "missing_months > 0",
        "repeated": "repeated_months > 0",
        "has_null": "null_months > 0",
        "short": f"months < {MIN_SERIES_LENGTH}",
        "constant": "lowest = highest",
        "non_positive": "lowest <= 0",
    }
    series_stats = monthly_stats.groupBy(*keys).agg(
        *to_aliased_columns(
            first_period="min(period)",
            last_period="max(period)",
            months="count(*)",
            missing_months=f"{months_apart('max(period)', 'min(period)')} + 1 - count(*)",
            repeated_months="count_if(is_repeated)",
            null_months="count_if(has_null)",
            lowest="min(litres)",
            highest="max(litres)",
        )
    )
    return series_stats.select(
        "*", *to_aliased_columns(status=case_when_label(status_rules, "ok"))
    ).drop("lowest", "highest")


def period_coverage(fact: DataFrame) -> DataFrame:
    """Count rows, areas and nulls per market and calendar month, including months with no data.

    An area is absent if it has no rows in a month between its first and last. To avoid exploding
    those months per area, each area contributes +1 at its start and -1 after its end; the running
    sum is the number of areas expected to report.

    Areas are hashed into buckets (``lot``) of bounded size. Each bucket is pre-aggregated by market
    and month within its partition, so even a skewed market shuffles one row per bucket and month.
    """
    null_flags = to_aliased_columns(
        no_volume="volume IS NULL", no_price="price IS NULL"
    )
    rows = ensure_materialized(
        fact.select("market_id", "area_code", "period", *null_flags)
    )
    num_partitions = estimate_scan_partitions(rows)
    bucketed = with_columns(
        rows, lot=f"pmod(hash(market_id, area_code), {num_partitions})"
    )
    bucketed = bucketed.repartitionById(num_partitions, "lot")
    area_months = bucketed.groupBy("lot", "market_id", "area_code", "period").agg(
        *to_aliased_columns(
            row_count="count(*)",
            null_volumes="count_if(no_volume)",
            null_prices="count_if(no_price)",
        )
    )
    area_window = over(["area_code", "market_id", "lot"])
    flagged = with_columns(
        area_months,
        area_count="1",
        opened=f"int(period = min(period) {area_window})",
        ended=f"int(period = max(period) {area_window})",
    )
    sum_aggs = to_aliased_columns(
        **{name: f"sum({name})" for name in flagged.columns[4:]}
    )
    partial_sums = (
        flagged.groupBy("lot", "market_id", "period")
        .agg(*sum_aggs)
        .repartition(num_partitions, "market_id")
    )
    market_window = over(["market_id"], "period")
    market_months = with_columns(
        partial_sums.groupBy("market_id", "period").agg(*sum_aggs),
        continuing=f"sum(opened - ended) {market_window}",
        following=f"coalesce(lead(period) {market_window}, add_months(period, 1))",
    )
    gap_filled = with_columns(
        market_months,
        age=f"explode(sequence(0, {months_apart('following', 'period')} - 1))",
    )
    count_columns = ["row_count", "area_count", "null_volumes", "null_prices"]
    return gap_filled.selectExpr(
        "market_id",
        "add_months(period, age) AS period",
        *(f"IF(age = 0, {column}, 0) AS {column}" for column in count_columns),
        "continuing + IF(age = 0, ended - area_count, 0) AS absent_areas",
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Return the data type, row count and non-null count of every column in a single pass."""
    column_structs = ", ".join(
        f"struct('{name}' AS column_name, {position} AS position, '{data_type}' AS data_type, "
        f"count(*) AS row_count, count(`{name}`) AS non_null_count)"
        for position, (name, data_type) in enumerate(table.dtypes, 1)
    )
    return table.agg(
        *to_aliased_columns(columns=f"array({column_structs})")
    ).selectExpr("inline(columns)")


def profile_months_approx(fact: DataFrame) -> DataFrame:
    """Return approximate distinct area counts and volume and price percentiles per month."""
    monthly_stats = fact.groupBy("period").agg(
        *to_aliased_columns(
            row_count="count(*)",
            approx_areas=f"hll_sketch_estimate(hll_sketch_agg(area_code, {DISTINCT_SKETCH_BITS}))",
            volumes=f"approx_percentile(volume, array(0.5, 0.95), {QUANTILE_ACCURACY})",
            prices=f"approx_percentile(price, array(0.5, 0.95), {QUANTILE_ACCURACY})",
        )
    )
    quantiles = to_aliased_columns(
        volume_p50="volumes[0]",
        volume_p95="volumes[1]",
        price_p50="prices[0]",
        price_p95="prices[1]",
    )
    return monthly_stats.select("period", "row_count", "approx_areas", *quantiles)


def aggregate_by_market(df: DataFrame, **agg_exprs: str) -> DataFrame:
    return df.groupBy("market_id").agg(*to_aliased_columns(**agg_exprs))


def compare_before_and_after(
    before: TableState,
    after: TableState,
    keys: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    return compare_states({"before": before, "after": after}, keys, summed)


def compare_states(
    states: Mapping[str, TableState], keys: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """Compare row counts and totals of the ``summed`` columns across named table snapshots.

    A DataFrame shared by several snapshots is scanned once and counted in each of them.
    """
    states_by_df = defaultdict(set)
    for state, snapshot in states.items():
        for df in [snapshot] if isinstance(snapshot, DataFrame) else snapshot:
            states_by_df[df].add(state)
    tagged_dfs = (
        df.selectExpr(
            *keys,
            *summed,
            *(f"{state in state_names} AS `in_{state}`" for state in states),
        )
        for df, state_names in states_by_df.items()
    )
    measures = {"rows": "count(*)"} | {column: f"sum({column})" for column in summed}
    agg_exprs = {
        f"{name}_{state}": f"coalesce({measure} FILTER (WHERE `in_{state}`), 0)"
        for name, measure in measures.items()
        for state in states
    }
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(*keys)
        .agg(*to_aliased_columns(**agg_exprs))
    )
