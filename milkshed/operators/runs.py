"""Operations on stored forecast runs, keyed by market, vintage and processing time.

A run has at most one distinct row per calendar month, so it can be collected into one row. A
market can have any number of runs, so nothing here collects or sorts a whole market in one task.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from milkshed.functions.dates import months_apart
from milkshed.functions.sql import to_aliased_columns, with_columns
from milkshed.operators.features import HORIZON
from milkshed.skew import with_row_number
from milkshed.sources.schemas import get_column_names

RUN_KEY = ("market_id", "vintage", "run_ts")


def run_ts_literal(run_ts: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, which is unaffected by the session time zone."""
    return lit(run_ts.isoformat()).cast("timestamp_ntz")


def matches_run(vintage: str, run_ts: datetime) -> Column:
    return (col("vintage") == vintage) & (col("run_ts") == run_ts_literal(run_ts))


def without_copies(forecasts: DataFrame) -> DataFrame:
    """Deduplicate to one row per run and month; repeated rows are always exact duplicates."""
    return forecasts.distinct()


def with_horizons(forecasts: DataFrame) -> DataFrame:
    """Deduplicate rows and add ``horizon``, starting at 1 for each run's earliest month.

    Collecting each run into a set removes duplicates map-side, before the only shuffle.
    """
    months_expr = "collect_set(struct(period, forecast_volume, forecast_daily))"
    runs = forecasts.groupBy(*RUN_KEY).agg(
        *to_aliased_columns(first_period="min(period)", months=months_expr)
    )
    exploded = runs.selectExpr(*RUN_KEY, "first_period", "inline(months)")
    horizon = f"1 + {months_apart('period', 'first_period')}"
    return with_columns(exploded, horizon=horizon).drop("first_period")


def latest_runs(forecasts: DataFrame) -> DataFrame:
    """Return the deduplicated rows of the latest run for each market and vintage."""
    latest_run_keys = forecasts.groupBy("market_id", "vintage").agg(
        *to_aliased_columns(run_ts="max(run_ts)")
    )
    latest_forecasts = without_copies(forecasts).join(
        latest_run_keys, list(RUN_KEY), "left_semi"
    )
    return latest_forecasts.select(*get_column_names("stored_forecasts"))


def audit(forecasts: DataFrame) -> DataFrame:
    """Count rows and months per run to detect reruns, incomplete runs and duplicate appends."""
    span = f"{months_apart('max(period)', 'min(period)')} + 1"
    run_stats = forecasts.groupBy(*RUN_KEY).agg(
        *to_aliased_columns(
            row_count="count(*)", months="bigint(size(collect_set(period)))", span=span
        )
    )
    numbered = with_row_number(
        run_stats, ["market_id", "vintage"], ["run_ts"], "run_no", size="runs"
    )
    flags = to_aliased_columns(
        is_latest="run_no = runs",
        is_complete=f"row_count = {HORIZON} AND months = {HORIZON} AND span = {HORIZON}",
    )
    return numbered.select(*RUN_KEY, "row_count", "months", "run_no", *flags)


def compute_revisions(forecasts: DataFrame) -> DataFrame:
    """Compute the change in each month's forecast between consecutive runs."""
    month_key = ["market_id", "period"]
    non_null_forecasts = (
        forecasts.filter("forecast_volume IS NOT NULL")
        .drop("forecast_daily")
        .distinct()
    )
    with_previous = with_row_number(
        non_null_forecasts,
        month_key,
        ["run_ts", "vintage"],
        "revision_no",
        {"previous_volume": "forecast_volume"},
    )
    change = "forecast_volume - previous_volume"
    return with_previous.select(
        *month_key,
        "revision_no",
        "vintage",
        "run_ts",
        "forecast_volume",
        "previous_volume",
        *to_aliased_columns(
            change=change, rel_change=f"try_divide({change}, abs(previous_volume))"
        ),
    )
