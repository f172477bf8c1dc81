"""Turn the offices' wide volume and price sheets into typed fact rows.

Headers are data in these sheets: months in one, areas in the other. So a sheet travels as *sheet
rows*, each with a map from column number to text, and is unpivoted against its header row. Only
one row, of at most the 16,384 columns that a spreadsheet has, is ever gathered in one place.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from milkshed.functions import cells as cell
from milkshed.functions.sql import (
    case_when_label,
    to_aliased_columns,
    with_columns,
    with_sequential_columns,
)
from milkshed.skew import lookup_join

# The sheet that each kind of report must have. The first name ends in a space.
SHEET_NAMES = {"volume": "VOLUMEN REGIONAL Y DEPTAL ", "price": "PRECIO ($) TOTAL DEP"}
NOT_AVAILABLE = "nd"
HEADER_ROW = 4
# Column 2 holds the region in volume sheets and the month in price sheets.
LABEL_COLUMN = 2
AREA_COLUMN = 3
ROWS_PER_BLOCK = 32

EDITION = ("office_id", "snapshot_date")
PRICED_AREA = (*EDITION, "area_code")
VOLUME_COLUMNS = ("market_id", "region", "period", "volume", "area_name", "area_code")
# Sheets read from workbooks also carry their file, as one edition can land more than once.
SHEET_IDENTITY = (*EDITION, "sheet", "landed_at", "file_id")
IS_DATA_CELL = (
    f"row_no >= {HEADER_ROW} AND col_no >= {LABEL_COLUMN} AND cell_text != ''"
)
IS_VOLUME_SHEET, IS_PRICE_SHEET = (f"sheet = '{name}'" for name in SHEET_NAMES.values())


def group_cells_into_rows(cells: DataFrame) -> DataFrame:
    """Gather the non-blank cells of each report row; a cell that was sent twice counts once."""
    filled = cells.filter(f"({IS_VOLUME_SHEET} OR {IS_PRICE_SHEET}) AND {IS_DATA_CELL}")
    gathered = to_aliased_columns(
        cells="map_from_entries(collect_set(struct(col_no, cell_text)))"
    )
    return filled.groupBy(*EDITION, "sheet", "row_no").agg(*gathered)


def with_both_sheets(cells: DataFrame) -> DataFrame:
    """The cells of editions that have a volume sheet and a price sheet."""
    has_both = to_aliased_columns(
        has_both=f"bool_or({IS_VOLUME_SHEET}) AND bool_or({IS_PRICE_SHEET})"
    )
    complete = cells.groupBy(*EDITION).agg(*has_both).filter("has_both")
    return lookup_join(cells, complete, EDITION, "left_semi")


def build_cell_grid(rows: DataFrame) -> DataFrame:
    """Every row under every heading, blank cells included, with the ``value`` of numbers.

    Below the header, volume rows count if their region is 1 or 2, and price rows if they have a
    month and no blank under any heading. Of each cell's ``name`` and ``period`` one comes from its
    row and the other from its column, so both kinds of sheet are unpivoted in the same pass.
    """
    label = f"IF(row_no > {HEADER_ROW}, cells[{LABEL_COLUMN}], NULL)"
    is_complete = "size(array_except(map_keys(headings), map_keys(cells))) = 0"
    side = f"""named_struct(
        'label', {label},
        'area', cells[{AREA_COLUMN}],
        'region', IF({IS_VOLUME_SHEET}, {cell.region(label)}, NULL),
        'month', IF({IS_PRICE_SHEET} AND {is_complete}, {cell.month(label)}, NULL))"""
    labelled = with_sequential_columns(_with_headings(rows), side=side)
    # Zipping the two maps takes time linear in the sheet's width; looking each cell up would not.
    pairs = "map_zip_with(headings, cells, (col_no, top, text) -> struct(top AS top, text AS text))"
    long = labelled.selectExpr("*", f"explode({pairs}) AS (col_no, pair)")
    located = to_aliased_columns(
        kind=case_when_label({"volume": IS_VOLUME_SHEET}, "price"),
        label="side.label",
        row_counts="side.region IS NOT NULL OR side.month IS NOT NULL",
        region="side.region",
        name="coalesce(pair.top.area, side.area)",
        period="coalesce(pair.top.month, side.month)",
        cell_text="pair.text",
    )
    headed = long.filter("pair.top IS NOT NULL")
    cells = headed.select(
        *_get_sheet_key_columns(rows), "block", "row_no", "col_no", *located
    )
    return with_columns(cells, value=cell.number("cell_text"))


def build_report_lines(rows: DataFrame) -> DataFrame:
    """The cells of the rows that count, as one *line* per name and block of rows.

    A line's ``figures`` are its numbers and blanks. Its ``strays`` are the cells whose text is
    neither a number nor the not-available mark. Names are matched, and volumes paired with prices,
    line by line, which moves far fewer rows than doing so for every cell would. A block's rows
    already lie together, so gathering its lines takes no further shuffle.
    """
    gathered = (
        "collect_list(struct(row_no, col_no, period, {})) FILTER (WHERE {})".format
    )
    lists = to_aliased_columns(
        figures=gathered("value", "value IS NOT NULL OR cell_text IS NULL"),
        strays=gathered(
            "cell_text", f"value IS NULL AND cell_text != '{NOT_AVAILABLE}'"
        ),
    )
    cells = build_cell_grid(rows).filter("row_counts")
    lines = cells.groupBy(
        *_get_sheet_key_columns(rows), "block", "kind", "region", "name"
    ).agg(*lists)
    return lines.drop("sheet", "block")


def stray_cells(lines: DataFrame, origin: Sequence[str] = EDITION) -> DataFrame:
    """The cells to quarantine, with their place."""
    stray = lines.selectExpr("*", "inline(strays)")
    return stray.select(
        *origin, "kind", "row_no", "col_no", "name", "period", "cell_text"
    )


def build_volume_lines(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Volume lines with their standard areas."""
    return _join_area_lookup(lines, lookup, "volume")


def build_price_lines(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """An area of an edition with a map of ``prices`` by month. A repeated month parts its line."""
    whole = "array(map_from_arrays(figures.period, figures.value))"
    parted = "transform(figures, figure -> map(figure.period, figure.value))"
    maps = (
        f"IF(size(array_distinct(figures.period)) = size(figures), {whole}, {parted})"
    )
    return _join_area_lookup(lines, lookup, "price").selectExpr(
        *PRICED_AREA, f"explode({maps}) AS prices"
    )


def build_volume_cells(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Volume cells with their standard areas. A blank gives a null volume; text gives no row."""
    return _explode_cells(build_volume_lines(lines, lookup), "volume")


def build_volume_rows(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fact-shaped rows of each edition, before prices are attached."""
    return build_volume_cells(lines, lookup).select(*EDITION, *VOLUME_COLUMNS)


def build_price_rows(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Numeric prices under standard area codes."""
    prices = _explode_cells(_join_area_lookup(lines, lookup, "price"), "price")
    return prices.select(*PRICED_AREA, "period", "price")


def with_prices(
    volumes: DataFrame, prices: DataFrame, keep_unpriced: bool = True
) -> DataFrame:
    """From volume and price lines, each volume with every price of its edition, area and month.

    Whole lines are joined, once, and only then taken apart. Adaptive execution can split a hot key
    on either side of an inner join, but not on the price side of a left join. So each area gets
    one more line instead, which has no prices and takes the months that its other lines lack.
    """
    offered = prices
    takes_month = "map_contains_key(prices, period)"
    if keep_unpriced:
        offered = prices.unionByName(
            _get_priced_months(volumes, prices), allowMissingColumns=True
        )
        takes_month = f"nvl({takes_month}, NOT array_contains(priced, period))"
    paired = _explode_cells(volumes.join(offered, list(PRICED_AREA)), "volume").filter(
        takes_month
    )
    return paired.selectExpr(*EDITION, *VOLUME_COLUMNS, "prices[period] AS price")


def fact_rows(
    lines: DataFrame, lookup: DataFrame, keep_unpriced: bool = True
) -> DataFrame:
    return with_prices(
        build_volume_lines(lines, lookup),
        build_price_lines(lines, lookup),
        keep_unpriced,
    )


def _get_priced_months(volumes: DataFrame, prices: DataFrame) -> DataFrame:
    """Each area's ``priced`` months, which the calendar bounds. No volume figure is read."""
    months = prices.selectExpr(*PRICED_AREA, "explode(map_keys(prices)) AS month")
    areas = months.unionByName(volumes.select(*PRICED_AREA), allowMissingColumns=True)
    return areas.groupBy(*PRICED_AREA).agg(
        *to_aliased_columns(priced="collect_set(month)")
    )


def _with_headings(rows: DataFrame) -> DataFrame:
    """Give each row its sheet's ``headings``: the data columns, each with its month or its area.

    The header is copied once for each block of rows, so a long sheet spreads over many tasks. As
    a left join this can never broadcast the rows, which would leave few tasks to unpivot them.
    """
    sheet = _get_sheet_key_columns(rows)
    blocked = with_columns(rows, block=f"row_no div {ROWS_PER_BLOCK}")
    # The join would add this filter on one side only, and the sides could not share their shuffle.
    blocked = blocked.filter(" AND ".join(f"{column} IS NOT NULL" for column in sheet))
    tops = with_sequential_columns(
        blocked, header=f"IF(row_no = {HEADER_ROW}, cells, NULL)"
    )
    outline = to_aliased_columns(
        header="first(header, true)", blocks="collect_set(block)"
    )
    heading = f"""named_struct(
        'month', IF({IS_VOLUME_SHEET} AND col_no > {AREA_COLUMN}, {cell.month("text")}, NULL),
        'area', IF({IS_PRICE_SHEET} AND col_no > {LABEL_COLUMN}, text, NULL))"""
    headings = f"""map_filter(transform_values(header, (col_no, text) -> {heading}),
        (col_no, heading) -> heading.month IS NOT NULL OR heading.area IS NOT NULL)"""
    headers = with_sequential_columns(
        tops.groupBy(sheet).agg(*outline), headings=headings
    )
    copies = headers.selectExpr(*sheet, "headings", "explode(blocks) AS block")
    return blocked.join(copies, [*sheet, "block"], "left")


def _get_sheet_key_columns(rows: DataFrame) -> list[str]:
    return [column for column in SHEET_IDENTITY if column in rows.columns]


def _explode_cells(lines: DataFrame, measure: str) -> DataFrame:
    return lines.selectExpr(
        "*", f"inline(figures) AS (row_no, col_no, period, {measure})"
    )


def _join_area_lookup(lines: DataFrame, lookup: DataFrame, kind: str) -> DataFrame:
    """Names match exactly and within their office. Unknown ones vanish; ambiguous ones multiply."""
    aliases = lookup.selectExpr(
        "office_id", f"{kind}_alias AS name", "market_id", "area_code", "area_name"
    )
    # Both sides are shuffled as they are, so adaptive execution can split a name that is hot.
    return lines.filter(f"kind = '{kind}'").join(aliases, ["office_id", "name"])
