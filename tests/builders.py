"""Build small synthetic tables, series and workbooks for tests."""

import io
import zipfile
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from milkshed.operators.packed import pack
from milkshed.operators.report_files import FILE_PREFIXES
from milkshed.operators.sheets import SHEET_NAMES
from milkshed.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
SINGLE_AREA_LOOKUP = [(1, 1, 1, "Vega", "Vega", "Vega")]


def add_months(period: date, months: int) -> date:
    year, month = divmod(period.year * 12 + period.month - 1 + months, 12)
    return date(year, month + 1, 1)


def make_arrow_table(table_name: str, rows) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, table_name: str, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **rows) -> str:
    """Write each table as Parquet and return the folder path; unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def fact_rows(
    market_id: int,
    volumes,
    start_period: date = date(2010, 1, 1),
    area: int = 1,
    region: int = 1,
):
    """Build one area's fact rows for consecutive months."""
    return [
        (
            market_id,
            region,
            add_months(start_period, i),
            None if volume is None else float(volume),
            "Vega",
            area,
            900.0 + i,
        )
        for i, volume in enumerate(volumes)
    ]


def make_edition_files(snapshot: date, start_period: date, volumes, first_id: int = 1):
    """Build volume and price reports for consecutive months, matching ``SINGLE_AREA_LOOKUP``."""
    sheets = {"volume": {(5, 2): "1", (5, 3): "Vega"}, "price": {(4, 3): "Vega"}}
    for i, volume in enumerate(volumes):
        month = add_months(start_period, i).isoformat()
        sheets["volume"] |= {(4, 4 + i): month, (5, 4 + i): str(volume)}
        sheets["price"] |= {(5 + i, 2): month, (5 + i, 3): "900"}
    return [
        (
            file_id,
            1,
            f"{FILE_PREFIXES[kind]}..{snapshot:%Y_%m_%d}.xlsx",
            datetime(2024, 1, file_id),
            make_workbook({SHEET_NAMES[kind]: cells}),
        )
        for file_id, (kind, cells) in enumerate(sheets.items(), first_id)
    ]


def make_seasonal_volumes(
    num_months: int, seed: int, noise: float = 0.01
) -> np.ndarray:
    """Generate whole-litre volumes with an upward trend, multiplicative seasonality and noise."""
    t = np.arange(num_months)
    noise_factor = 1 + noise * np.random.default_rng(seed).standard_normal(num_months)
    return np.round(
        (100_000 + 500 * t)
        * (1 + 0.2 * np.sin(2 * np.pi * t / 12 + seed))
        * noise_factor
    )


def make_packed_series(spark, **series):
    """Build packed series that start in January 2010, keyed by ``name``."""
    rows = [
        {
            "name": name,
            "period": add_months(date(2010, 1, 1), i),
            "volume": float(value),
        }
        for name, values in series.items()
        for i, value in enumerate(values)
    ]
    return pack(spark.createDataFrame(pa.Table.from_pylist(rows)), ["name"])


def make_workbook(sheets: dict[str, dict[tuple[int, int], str]]) -> bytes:
    """Build a workbook whose text cells alternate between shared, inline and rich-text strings."""
    shared_strings, xml_by_sheet = [], {}
    for name, cells in sheets.items():
        rows = {}
        for (row_no, col_no), text in sorted(cells.items()):
            rows.setdefault(row_no, []).append(
                _cell_xml(row_no, col_no, text, shared_strings)
            )
        xml_by_sheet[name] = "".join(
            f'<row r="{row_no}">{"".join(row)}</row>' for row_no, row in rows.items()
        )
    return make_raw_workbook(
        xml_by_sheet, "".join(f"<si><t>{text}</t></si>" for text in shared_strings)
    )


def make_raw_workbook(
    xml_by_sheet: dict[str, str], shared_strings_xml: str = ""
) -> bytes:
    """Build a workbook from the raw XML of each sheet's rows and of the shared strings."""

    def build_relationships_xml(*entries):
        items = (
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in entries
        )
        return f"<Relationships>{''.join(items)}</Relationships>"

    sheet_elements = "".join(
        f'<sheet name={quoteattr(name)} r:id="s{i}"/>'
        for i, name in enumerate(xml_by_sheet)
    )
    namespaces = f'xmlns="{SPREADSHEET_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}"'
    parts = {
        "_rels/.rels": build_relationships_xml(
            ("w", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": f"<workbook {namespaces}><sheets>{sheet_elements}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("t", "sharedStrings", "texts.xml"),
            *(
                (f"s{i}", "worksheet", f"/xl/tabs/{i}.xml")
                for i in range(len(xml_by_sheet))
            ),
        ),
        "xl/texts.xml": f'<sst xmlns="{SPREADSHEET_NAMESPACE}">{shared_strings_xml}</sst>',
    }
    for i, rows_xml in enumerate(xml_by_sheet.values()):
        sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
        parts[f"xl/tabs/{i}.xml"] = sheet_xml
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _cell_xml(
    row_no: int, col_no: int, text: str | None, shared_strings: list[str]
) -> str:
    col_letters, remaining = "", col_no
    while remaining:
        remaining, digit = divmod(remaining - 1, 26)
        col_letters = chr(ord("A") + digit) + col_letters
    open_tag = f'<c r="{col_letters}{row_no}"'
    text = escape(text or "")
    if not text:
        return f"{open_tag}/>"
    if text.isdecimal():
        return f"{open_tag}><v>{text}</v></c>"
    if (row_no + col_no) % 3 == 0:
        shared_strings.append(text)
        return f'{open_tag} t="s"><v>{len(shared_strings) - 1}</v></c>'
    inline_xml = (
        f"<t>{text}</t>"
        if (row_no + col_no) % 3 == 1
        else f"<r><t>{text}</t></r><r><t/></r>"
    )
    return f'{open_tag} t="inlineStr"><is>{inline_xml}</is></c>'
