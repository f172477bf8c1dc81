"""Parse the semicolon-delimited files of weekly totals that companies submit."""

from pyspark.sql import DataFrame

from milkshed.functions.dates import parse_iso_date
from milkshed.functions.sql import (
    case_when_label,
    with_columns,
    with_sequential_columns,
)
from milkshed.skew import repartition_for_compute
from milkshed.sources.text_exports import BYTE_ORDER_MARK

SPLITS = ("training", "validation")
# Maps output column names to source CSV headers, in file order.
CSV_HEADERS = {
    "week_start": "semana",
    "company": "empresa",
    "total_litres": "total_litros",
    "first_date": "min_fecha",
    "last_date": "max_fecha",
    "producers": "cant_prod",
    "strike": "dummy_paro",
}
NULL_VALUES = ("", "NA")


def parse(files: DataFrame) -> DataFrame:
    """Return one row per data line with its ``status`` and raw ``line``; invalid lines have null values.

    Spark's CSV reader cannot number lines or distinguish a wrong field count from an invalid value.
    """
    text = (
        f"IF(startswith(content, '{BYTE_ORDER_MARK}'), substring(content, 2), content)"
    )
    split = case_when_label(
        {name: f"startswith(file_name, '{name}')" for name in SPLITS}
    )
    labelled_files = with_columns(
        repartition_for_compute(files, ["file_id"]), split=split
    )
    lines = labelled_files.selectExpr(
        "file_id",
        "split",
        rf"posexplode(split({text}, r'\r?\n')) AS (lines_before, line)",
    )
    data_lines = lines.filter(f"line NOT IN ('', '{';'.join(CSV_HEADERS.values())}')")

    raw_fields = {column: f"get(fields, {i})" for i, column in enumerate(CSV_HEADERS)}
    typed_fields = {
        "week_start": parse_iso_date(raw_fields["week_start"]),
        "company": f"IF({raw_fields['company']} IN {NULL_VALUES}, NULL, {raw_fields['company']})",
        "total_litres": _parse_count_sql(raw_fields["total_litres"]),
        "first_date": parse_iso_date(raw_fields["first_date"]),
        "last_date": parse_iso_date(raw_fields["last_date"]),
        "producers": _parse_count_sql(raw_fields["producers"]),
        "strike": f"CASE {raw_fields['strike']} WHEN '0' THEN 0 WHEN '1' THEN 1 END",
    }
    week_struct = f"struct({', '.join(f'{value} AS {column}' for column, value in typed_fields.items())})"
    parsed = with_sequential_columns(
        data_lines, fields="split(line, ';')", week=week_struct
    )

    parse_errors = [
        f"(week.{column} IS NULL AND {raw_fields[column]} NOT IN {NULL_VALUES})"
        for column in CSV_HEADERS
    ]
    error_conditions = {
        "bad_shape": f"size(fields) != {len(CSV_HEADERS)}",
        "bad_value": " OR ".join(
            ["week.week_start IS NULL", "week.company IS NULL", *parse_errors]
        ),
    }
    validated = with_sequential_columns(
        parsed, status=case_when_label(error_conditions, "ok")
    )
    value_columns = (
        f"IF(status = 'ok', week.{column}, NULL) AS {column}" for column in CSV_HEADERS
    )
    return validated.selectExpr(
        "file_id",
        "lines_before + 1 AS line_no",
        "split",
        "status",
        *value_columns,
        "line",
    )


def _parse_count_sql(field: str) -> str:
    return (
        rf"IF({field} RLIKE r'^-?[0-9]{{1,18}}\z', try_cast({field} AS bigint), NULL)"
    )
