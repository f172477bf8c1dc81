"""Readers for the manually maintained area lookup, which is often stored as spreadsheets."""

from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from milkshed.skew import repartition_for_compute
from milkshed.sources.landing import OFFICE_ID_EXPR, read_raw_files
from milkshed.sources.schemas import get_column_names
from milkshed.sources.tables import read_parquet
from milkshed.sources.xlsx import read_sheet
from milkshed.workers import map_batches

# Headers used by the offices. The target column names are also accepted as headers.
HEADER_TO_COLUMN = {
    "Departamento_Recoleccion": "volume_alias",
    "Departamento_Precio": "price_alias",
    "nombre_departamento": "area_name",
    "cod_depto_divipola": "area_code",
}
ID_COLUMNS = ("area_code", "market_id", "office_id")
ROWS_PER_BATCH = 10_000


def read_area_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup as Parquet if ``path`` ends in ``.parquet``, otherwise as workbooks."""
    if str(path).rstrip("/").endswith(".parquet"):
        return read_parquet(spark, path, "area_lookup")
    return read_lookup_workbooks(spark, path)


def read_lookup_workbooks(spark: SparkSession, workbooks: str) -> DataFrame:
    """Load the typed area lookup from a workbook, or from all workbooks under a folder.

    The first sheet must start with a header row, with columns in any order. Extra columns and
    blank rows are ignored, blank cells become null, and text is preserved as is. If there is no
    ``office_id`` column, it is derived from a folder name such as ``office=17``. Unlike a report,
    an unreadable lookup fails the job, because skipping it would silently drop rows.
    """
    files = read_raw_files(spark, workbooks).filter("endswith(path, '.xlsx')")
    files = files.selectExpr(
        "path", f"string({OFFICE_ID_EXPR}) AS office_id", "content"
    )
    string_schema = StructType(
        [StructField(name, StringType()) for name in get_column_names("area_lookup")]
    )
    rows = map_batches(
        repartition_for_compute(files, ["path"]), _parse_lookup_batch, string_schema
    )
    # Spreadsheets may store 17 as 17.0. Casting via decimal handles that and keeps long IDs exact.
    id_casts = {
        name: rows[name].cast("decimal(38, 0)").cast("bigint") for name in ID_COLUMNS
    }
    return rows.withColumns(id_casts)


def _parse_lookup_batch(batch: pa.RecordBatch, schema: pa.Schema):
    for file in batch.to_pylist():
        status, sheet = read_sheet(file["content"], sheet_name=None)
        rows = (cells for _, cells in sheet if cells)
        column_indexes = {
            HEADER_TO_COLUMN.get(header, header): index
            for index, header in next(rows, {}).items()
        }
        if missing := set(schema.names) - {*column_indexes, "office_id"}:
            raise ValueError(
                f"{file['path']} ({status}) lacks the columns {sorted(missing)}"
            )
        present_columns = [name for name in schema.names if name in column_indexes]
        records = (
            {name: cells.get(column_indexes[name]) for name in present_columns}
            for cells in rows
        )
        non_empty_records = (
            {"office_id": file["office_id"]} | row
            for row in records
            if any(row.values())
        )
        for chunk in batched(non_empty_records, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)
