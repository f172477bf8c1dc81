"""Audit report sheets for data that a load would silently drop, duplicate or ignore."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from milkshed.functions import cells as cell
from milkshed.functions.sql import (
    case_when_label,
    to_aliased_columns,
    over,
    with_columns,
)
from milkshed.operators import sheets
from milkshed.operators.editions import FACT_KEY
from milkshed.operators.sheets import AREA_COLUMN, EDITION, HEADER_ROW, LABEL_COLUMN

TOTAL_LABEL = "Total"
TOTAL_TOLERANCE = 0.5
LOAD_TOTAL_AGGREGATES = {
    "row_count": "count(*)",
    "volume_sum": "coalesce(sum(volume), 0D)",
    "price_sum": "coalesce(sum(price), 0D)",
    "unpriced_rows": "count_if(price IS NULL)",
}


def audit_area_names(cells: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return area names in the sheets that match zero or multiple lookup rows."""
    data_cells = cells.filter(sheets.IS_DATA_CELL)
    join_keys = ["office_id", "kind", "name"]
    label_aggs = to_aliased_columns(
        region=f"max(IF(col_no = {LABEL_COLUMN}, {cell.region('cell_text')}, NULL))",
        name=f"max(IF(col_no = {AREA_COLUMN}, cell_text, NULL))",
    )
    volume_names = (
        data_cells.filter(sheets.IS_VOLUME_SHEET)
        .filter(f"row_no > {HEADER_ROW} AND col_no <= {AREA_COLUMN}")
        .groupBy(*EDITION, "row_no")
        .agg(*label_aggs)
        .filter("region IS NOT NULL AND name IS NOT NULL")
        .selectExpr(*EDITION, "'volume' AS kind", "name")
    )
    price_names = (
        data_cells.filter(sheets.IS_PRICE_SHEET)
        .filter(f"row_no = {HEADER_ROW} AND col_no > {LABEL_COLUMN}")
        .selectExpr(*EDITION, "'price' AS kind", "cell_text AS name")
    )
    usage_aggs = to_aliased_columns(
        editions="bigint(size(collect_set(snapshot_date)))",
        last_seen="max(snapshot_date)",
    )
    problem_expr = "IF(matches = 0, 'unmatched', 'ambiguous') AS problem"
    return (
        volume_names.unionByName(price_names)
        .groupBy(join_keys)
        .agg(*usage_aggs)
        .join(_count_alias_matches(lookup), join_keys, "left")
        .fillna(0, ["matches"])
        .filter("matches != 1")
        .selectExpr(*join_keys, "matches", problem_expr, "editions", "last_seen")
    )


def reconcile_totals(sheet_rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Reconcile the stated total, area sum and loaded total for each volume sheet and month."""
    match_counts = _count_alias_matches(lookup).filter("kind = 'volume'").drop("kind")
    grid = sheets.build_cell_grid(
        sheet_rows.filter(sheets.IS_VOLUME_SHEET)
    ).withColumnRenamed("value", "litres")
    joined = grid.join(match_counts, ["office_id", "name"], "left")
    totals = joined.groupBy(*EDITION, "period").agg(
        *to_aliased_columns(
            stated_total=f"sum(IF(label = '{TOTAL_LABEL}', litres, NULL))",
            area_total="coalesce(sum(IF(region IS NULL, NULL, litres)), 0D)",
            loaded_total="coalesce(sum(IF(region IS NULL, NULL, litres * matches)), 0D)",
        )
    )
    status_rules = {
        "no_total": "stated_total IS NULL",
        "sheet_differs": f"abs(area_total - stated_total) > {TOTAL_TOLERANCE}",
        "load_differs": f"abs(loaded_total - area_total) > {TOTAL_TOLERANCE}",
    }
    return with_columns(totals, status=case_when_label(status_rules, "ok"))


def month_totals(fact_rows: DataFrame) -> DataFrame:
    """Return monthly row counts and unweighted sums for manually checking a load."""
    return fact_rows.groupBy("period").agg(*to_aliased_columns(**LOAD_TOTAL_AGGREGATES))


def compute_batch_totals(
    volume_rows: DataFrame, price_rows: DataFrame, high_water_mark: date | None
) -> DataFrame:
    """Preview a load's totals and unpriced rows per market and month, flagging new months.

    A load joins volumes to prices many-to-many on area and month. Both sides are pre-aggregated
    here, so the preview stays cheap even when duplicate names would cause join fan-out.
    """
    join_keys = [*EDITION, "area_code", "period"]
    volumes = volume_rows.groupBy(*join_keys, "market_id").agg(
        *to_aliased_columns(volumes="count(*)", litres="coalesce(sum(volume), 0D)")
    )
    prices = price_rows.groupBy(join_keys).agg(
        *to_aliased_columns(prices="count(*)", paid="sum(price)")
    )
    total_aggs = to_aliased_columns(
        row_count="sum(volumes * coalesce(prices, 1))",
        volume_sum="sum(litres * coalesce(prices, 1))",
        price_sum="sum(volumes * coalesce(paid, 0))",
        unpriced_rows="sum(IF(prices IS NULL, volumes, 0))",
        unpriced_volume="sum(IF(prices IS NULL, litres, 0))",
    )
    totals = (
        volumes.join(prices, join_keys, "left")
        .groupBy("market_id", "period")
        .agg(*total_aggs)
    )
    with_high_water_mark = totals.withColumn(
        "high_water_mark", lit(high_water_mark).cast("date")
    )
    return with_columns(
        with_high_water_mark, is_new="coalesce(period > high_water_mark, true)"
    )


def find_late_volumes(
    volume_rows: DataFrame, fact: DataFrame, high_water_mark: date | None
) -> DataFrame:
    """Return the latest volumes for loaded months that are missing or differ in the fact table."""
    reported = (
        volume_rows.filter("volume IS NOT NULL")
        .filter(col("period") <= lit(high_water_mark))
        .groupBy(*FACT_KEY)
        .agg(
            *to_aliased_columns(
                newest="max(struct(snapshot_date, volume AS reported_volume))"
            )
        )
        .select(*FACT_KEY, "newest.*")
    )
    stored = fact.groupBy(*FACT_KEY).agg(
        *to_aliased_columns(stored_volume="max(volume)", reason="'revised'")
    )
    joined = reported.join(stored, list(FACT_KEY), "left").fillna("missing", ["reason"])
    return joined.filter("stored_volume IS DISTINCT FROM reported_volume")


def compute_revisions(volume_rows: DataFrame) -> DataFrame:
    """Return changes in each area's monthly volume between successive editions that report it."""
    area_month_key = ["office_id", "area_code", "region", "period"]
    by_edition = volume_rows.filter("volume IS NOT NULL").groupBy(
        *area_month_key, "snapshot_date"
    )
    window = over(area_month_key, "snapshot_date")
    with_previous = with_columns(
        by_edition.agg(*to_aliased_columns(volume="max(volume)")),
        previous_date=f"lag(snapshot_date) {window}",
        previous_volume=f"lag(volume) {window}",
    )
    return with_columns(
        with_previous.filter("volume != previous_volume"),
        change="volume - previous_volume",
        rel_change="try_divide(volume - previous_volume, previous_volume)",
    )


def _count_alias_matches(lookup: DataFrame) -> DataFrame:
    aliases = lookup.selectExpr(
        "office_id",
        "stack(2, 'volume', volume_alias, 'price', price_alias) AS (kind, name)",
    )
    return aliases.groupBy("office_id", "kind", "name").agg(
        *to_aliased_columns(matches="count(*)")
    )
