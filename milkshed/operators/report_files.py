"""Select landed report workbooks by file name and parse them on the executors."""

from datetime import date
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit
from pyspark.sql.types import StructType

from milkshed.functions.dates import parse_iso_date
from milkshed.functions.sql import case_when_label, to_aliased_columns, with_columns
from milkshed.operators.sheets import EDITION, HEADER_ROW, IS_DATA_CELL, SHEET_NAMES
from milkshed.skew import repartition_for_compute, with_group_aggregates
from milkshed.sources.xlsx import read_sheet
from milkshed.workers import map_batches

# Valid file names have the form <prefix>..<snapshot date>.xlsx.
FILE_PREFIXES = {"volume": "volumen", "price": "precio"}
PROPER_NAME = rf"^(?:{'|'.join(FILE_PREFIXES.values())})\.\.([0-9_]{{10}})\.xlsx\z"
FILE_COLUMNS = (
    "file_id",
    "office_id",
    "file_name",
    "landed_at",
    "kind",
    "snapshot_date",
)
ROWS_PER_BATCH = 2000


def parse_file_names(files: DataFrame) -> DataFrame:
    """Parse ``kind`` and ``snapshot_date`` from file names; both are null for invalid names."""
    date_expr = parse_iso_date(
        f"replace(regexp_extract(file_name, r'{PROPER_NAME}'), '_', '-')"
    )
    kind_conditions = {
        kind: f"snapshot_date IS NOT NULL AND startswith(file_name, '{prefix}')"
        for kind, prefix in FILE_PREFIXES.items()
    }
    return with_columns(
        with_columns(files, snapshot_date=date_expr),
        kind=case_when_label(kind_conditions),
    )


def get_landed_editions(files: DataFrame) -> DataFrame:
    """Return the latest volume and price file IDs of each edition, null if not landed."""
    file_id_aggs = {
        f"{kind}_file_id": f"max(IF(kind = '{kind}', struct(landed_at, file_id), NULL)).file_id"
        for kind in FILE_PREFIXES
    }
    return (
        parse_file_names(files)
        .filter("kind IS NOT NULL")
        .groupBy(*EDITION)
        .agg(*to_aliased_columns(**file_id_aggs))
    )


def get_latest_editions(editions: DataFrame) -> DataFrame:
    """Return each office's latest edition and its edition count."""
    edition_aggs = to_aliased_columns(
        newest="max(struct(snapshot_date, volume_file_id, price_file_id))",
        editions="count(*)",
    )
    return (
        editions.groupBy("office_id")
        .agg(*edition_aggs)
        .select("office_id", "newest.*", "editions")
    )


def get_reports_as_of(files: DataFrame, day: date) -> DataFrame:
    """Return each office's latest report pair as of ``day``, without reading file content."""
    landed = files.filter(col("landed_at").cast("date") <= day)
    current = get_latest_editions(
        get_landed_editions(landed).dropna().filter(col("snapshot_date") <= day)
    )
    return current.withColumn("age_days", datediff(lit(day), "snapshot_date"))


def get_edition_files(files: DataFrame, snapshot_date: date | None) -> DataFrame:
    """Return each office's files for ``snapshot_date``, or for its latest complete edition if None.

    Unpaired reports are included so that they are also validated and reported.
    """
    if snapshot_date:
        file_names = [
            f"{prefix}..{snapshot_date:%Y_%m_%d}.xlsx"
            for prefix in FILE_PREFIXES.values()
        ]
        files = files.filter(col("file_name").isin(file_names))
    editions = get_landed_editions(files)
    if not snapshot_date:
        unpaired = editions.filter("volume_file_id IS NULL OR price_file_id IS NULL")
        editions = (
            get_latest_editions(editions.dropna())
            .drop("editions")
            .unionByName(unpaired)
        )
    file_ids = editions.selectExpr(
        "explode(array(volume_file_id, price_file_id)) AS file_id"
    )
    return files.join(file_ids, "file_id", "left_semi")


def open_reports(files: DataFrame, with_cells: bool = True) -> DataFrame:
    """Parse each file into sheet rows with a ``status``; a corrupt file never fails the job.

    Every file yields exactly one header row, possibly empty, which serves as its file-level record.
    """
    sheet_expr = case_when_label(
        {name: f"kind = '{kind}'" for kind, name in SHEET_NAMES.items()}
    )
    prepared = parse_file_names(files).select(
        *FILE_COLUMNS,
        *to_aliased_columns(
            size_bytes="bigint(length(content))",
            sheet=sheet_expr,
            content="IF(kind IS NULL, NULL, content)",
        ),
    )
    parsed_fields = StructType.fromDDL(
        "status string, row_no int, cells map<int, string>"
    )
    schema = StructType([*prepared.drop("content").schema.toNullable(), *parsed_fields])

    def parse_batch(batch, arrow_schema):
        metadata = batch.drop_columns("content")
        rows = _iter_sheet_rows(batch, with_cells)
        while chunk := list(islice(rows, ROWS_PER_BATCH)):
            file_indices, *columns = map(list, zip(*chunk))
            yield pa.record_batch(
                [*metadata.take(file_indices).columns, *columns], schema=arrow_schema
            )

    return map_batches(
        repartition_for_compute(prepared, ["file_id"]), parse_batch, schema
    )


def _iter_sheet_rows(batch: pa.RecordBatch, with_cells: bool):
    for file_index, (sheet, content) in enumerate(
        zip(batch["sheet"].to_pylist(), batch["content"])
    ):
        status, rows = (
            read_sheet(content.as_py(), sheet, with_cells)
            if sheet
            else ("bad_name", ())
        )
        header = {}
        for row_no, cells in rows:
            if row_no == HEADER_ROW:
                header = cells
            elif row_no > HEADER_ROW:
                yield file_index, status, row_no, cells
        yield file_index, status, HEADER_ROW, header


def get_file_statuses(opened: DataFrame) -> DataFrame:
    return opened.filter(f"row_no = {HEADER_ROW}").select(
        *FILE_COLUMNS, "size_bytes", "status"
    )


def rejected(statuses: DataFrame) -> DataFrame:
    """Return the files that cannot be loaded, with their names and rejection reasons."""
    invalid_files = statuses.filter("status != 'ok'")
    return invalid_files.selectExpr(
        "file_id", "office_id", "file_name", "status AS reason"
    )


def get_skipped_editions(statuses: DataFrame) -> DataFrame:
    """The editions that lack a readable report, with a reason such as ``price: not_landed``."""
    reason_exprs = (
        f"'{kind}: ' || nullif(nvl(max(IF(kind = '{kind}', status, NULL)), 'not_landed'), 'ok')"
        for kind in FILE_PREFIXES
    )
    reason_aggs = to_aliased_columns(
        reason=f"concat_ws(', ', {', '.join(reason_exprs)})"
    )
    return statuses.groupBy(*EDITION).agg(*reason_aggs).filter("reason != ''")


def explode_cells(opened: DataFrame) -> DataFrame:
    """Explode sheet rows into one row per non-blank cell in the data range."""
    cells = opened.selectExpr(
        "file_id",
        "office_id",
        "kind",
        "snapshot_date",
        "row_no",
        "explode(cells) AS (col_no, cell_text)",
    )
    return cells.filter(IS_DATA_CELL)


def audit(files: DataFrame) -> DataFrame:
    """Return each file's status and whether a later file with the same name superseded it."""
    landing_order = "struct(landed_at, file_id)"
    statuses = get_file_statuses(open_reports(files, with_cells=False))
    with_latest = with_group_aggregates(
        statuses, ["office_id", "file_name"], latest=f"max({landing_order})"
    )
    return with_columns(with_latest, superseded=f"{landing_order} < latest").drop(
        "landed_at", "latest"
    )
