"""CSV exports for European spreadsheets: semicolon-delimited UTF-8, decimal commas, ISO dates."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from milkshed.functions.sql import with_columns
from milkshed.functions.text import to_decimal_comma, from_decimal_comma
from milkshed.sources.outputs import Outputs

CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# An unquoted empty field is always read as null. Using a Unicode noncharacter as the null marker
# preserves a quoted empty field as an empty string.
UNUSED_NULL_MARKER = chr(0xFFFF)


def export_text(
    df: DataFrame,
    outputs: Outputs,
    name: str,
    null_text: str = "",
    byte_order_mark: bool = False,
) -> str:
    """Write a new version of the export ``name``, one CSV file per task, and return its path.

    Set ``byte_order_mark`` for spreadsheet programs that need a BOM to detect UTF-8.
    """
    double_columns = _get_double_columns(df.schema)
    csv_df = with_columns(
        df, **{column: f"string({column})" for column in double_columns}
    )
    csv_df = with_columns(
        csv_df, **{column: to_decimal_comma(column) for column in double_columns}
    )
    if byte_order_mark:
        csv_df = csv_df.withColumnRenamed(
            csv_df.columns[0], BYTE_ORDER_MARK + csv_df.columns[0]
        )
    return outputs.save(name, csv_df, "csv", nullValue=null_text, **CSV_OPTIONS)


def read_export(
    outputs: Outputs, name: str, schema: StructType, null_text: str = ""
) -> DataFrame:
    """Read an export back, matching its columns to ``schema`` by position."""
    double_columns = _get_double_columns(schema)
    csv_schema = StructType(
        [
            StructField(
                f.name, StringType() if f.name in double_columns else f.dataType
            )
            for f in schema
        ]
    )
    reader = outputs.folder.spark.read.options(
        nullValue=null_text or UNUSED_NULL_MARKER,
        multiLine=True,
        mode="FAILFAST",
        **CSV_OPTIONS,
    )
    csv_df = reader.csv(outputs.current_path(name), csv_schema)
    return with_columns(
        csv_df, **{column: from_decimal_comma(column) for column in double_columns}
    )


def _get_double_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == DoubleType()]
