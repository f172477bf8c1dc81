"""Select which rows from each report edition to load into the fact table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkshed.functions.sql import (
    PRECEDING_ROWS_FRAME,
    to_aliased_columns,
    over,
    with_columns,
)
from milkshed.operators.sheets import EDITION
from milkshed.skew import lookup_join, with_group_aggregates
from milkshed.sources.schemas import get_column_names
from milkshed.sources.scratch import ensure_materialized

FACT_KEY = ("market_id", "area_code", "region", "period")


def get_latest_period(fact: DataFrame) -> date | None:
    """Return the latest period (the high-water mark), or None if there are no rows."""
    return fact.agg(F.max("period")).first()[0]


def filter_after_high_water_mark(
    df: DataFrame, high_water_mark: date | None
) -> DataFrame:
    """Filter to the rows for an append-only load, which skips revisions and late-arriving areas."""
    return df.filter(f"period > DATE '{high_water_mark}'") if high_water_mark else df


def get_incremental_lines(lines: DataFrame, existing: DataFrame) -> DataFrame:
    """Trim volume lines to what loading each office's editions in chronological order would append.

    An edition's high-water mark is the latest period across existing data and all earlier editions,
    so a running maximum over one row per edition replaces a loop over dates.
    """
    lines = ensure_materialized(lines)
    existing_periods = existing.selectExpr(
        "office_id", "date(NULL) AS snapshot_date", "period"
    )
    periods = lines.selectExpr(
        *EDITION, "array_max(figures.period) AS period"
    ).unionByName(existing_periods)
    max_periods = periods.groupBy(*EDITION).agg(
        *to_aliased_columns(reach="max(period)")
    )
    preceding_window = over(
        ["office_id"], "snapshot_date NULLS FIRST", PRECEDING_ROWS_FRAME
    )
    high_water_marks = max_periods.select(
        *EDITION, *to_aliased_columns(mark=f"max(reach) {preceding_window}")
    )
    new_figures = "filter(figures, x -> mark IS NULL OR x.period > mark)"
    return with_columns(
        lookup_join(lines, high_water_marks, EDITION), figures=new_figures
    ).drop("mark")


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return, for each fact key, the distinct rows from the latest edition that contains it."""
    columns = get_column_names("monthly_intake")
    deduplicated = df.groupBy(*columns).agg(
        *to_aliased_columns(stated_on="max(snapshot_date)")
    )
    with_latest_date = with_group_aggregates(
        deduplicated, FACT_KEY, newest="max(stated_on)"
    )
    return with_latest_date.filter("stated_on = newest").select(*columns)


def with_merge_action(
    incoming: DataFrame, unchanged: DataFrame, existing: DataFrame
) -> DataFrame:
    """Union incoming and unchanged rows, with an ``action`` of ``replaced``, ``inserted`` or ``kept``.

    ``existing`` is the fact table before the merge; it only needs the rows that may have been replaced.
    """
    join_keys = list(FACT_KEY)
    existing_keys = with_columns(
        existing.select(join_keys).distinct(), action="'replaced'"
    )
    labelled = lookup_join(incoming, existing_keys, join_keys, "left")
    return with_columns(unchanged, action="'kept'").unionByName(
        labelled.fillna("inserted", ["action"])
    )
