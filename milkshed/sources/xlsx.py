"""Just enough of the .xlsx format to take the stored text out of one sheet, inside a task."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable
from xml.etree import ElementTree

# A sheet with more cells is not held in memory, but checked first and then read row by row.
HELD_CELLS = 100_000
ESCAPED_CHARACTERS = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")
LAST_ROW, LAST_COLUMN = 1_048_576, 16_384


class MissingSheetError(Exception):
    pass


def read_sheet(
    content: bytes, sheet_name: str | None, with_cells: bool = True
) -> tuple[str, Iterable[tuple[int, dict[int, str]]]]:
    """A file's status, and each row of the named or first sheet with its non-blank cells.

    A file that is damaged anywhere gives no rows at all.
    """
    if not content:
        return "empty", ()
    if content.lstrip().startswith(b"<"):
        return "web_page", ()
    held, room = [], HELD_CELLS if with_cells else -1
    try:
        for row in _iter_sheet_rows(content, sheet_name, with_cells):
            if (room := room - 1 - len(row[1])) >= 0:
                held.append(row)
    except MissingSheetError:
        return "missing_sheet", ()
    # Every compression method and parser has errors of its own, and all mean the same here.
    except Exception:
        return "not_workbook", ()
    return "ok", (
        _iter_sheet_rows(content, sheet_name, True) if with_cells and room < 0 else held
    )


def _iter_sheet_rows(content, sheet_name, with_texts):
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = _read_relationships(archive, "")["officeDocument"]
        links = _read_relationships(archive, workbook)
        sheets = ElementTree.fromstring(archive.read(workbook)).iterfind(
            "{*}sheets/{*}sheet"
        )
        wanted = [
            tab
            for tab in sheets
            if sheet_name in (None, _unescape(tab.get("name", "")))
        ]
        if not wanted:
            raise MissingSheetError(sheet_name)
        link = [value for key, value in wanted[0].items() if key.endswith("}id")][0]
        texts_part = links.get("sharedStrings")
        texts = _iter_shared_strings(archive.open(texts_part)) if texts_part else ()
        # To check a sheet, it is enough to know which numbers refer to a shared text.
        shared = list(texts) if with_texts else range(sum(1 for _ in texts))
        yield from _parse_rows(archive.open(links[link]), shared)


def _iter_shared_strings(texts_xml):
    for _, element in ElementTree.iterparse(texts_xml):
        if element.tag.rpartition("}")[2] == "si":
            yield _extract_text(element)
            element.clear()


def _read_relationships(archive, part):
    """The parts that ``part`` refers to, under their link ids and under their kinds."""
    folder, name = posixpath.split(part)
    listing = archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    links = {}
    for link in ElementTree.fromstring(listing):
        target = posixpath.normpath(
            posixpath.join(folder, link.attrib["Target"])
        ).lstrip("/")
        links[link.attrib["Id"]] = links[posixpath.basename(link.attrib["Type"])] = (
            target
        )
    return links


def _parse_rows(sheet_xml, shared_texts):
    row_no = 0
    for _, element in ElementTree.iterparse(sheet_xml):
        if element.tag.endswith("}row"):
            space = element.tag[:-3]
            row_no = int(element.get("r", row_no + 1))
            col_no = 0
            cells = {}
            for cell in element.findall(f"{space}c"):
                col_no = (
                    _parse_column_number(cell.get("r", "").rstrip("0123456789"))
                    or col_no + 1
                )
                if text := _parse_cell_text(cell, space, shared_texts):
                    cells[col_no] = text
            if not 0 < row_no <= LAST_ROW or max(cells, default=0) > LAST_COLUMN:
                raise ValueError("a cell lies outside the sheet")
            element.clear()
            yield row_no, cells


def _parse_cell_text(cell, space, shared_texts):
    kind = cell.get("t")
    value = cell.findtext(f"{space}v")
    if kind == "inlineStr":
        return "".join(map(_extract_text, cell.findall(f"{space}is")))
    if value and kind == "s":
        return shared_texts[int(value)]
    return _unescape(value) if value and kind == "str" else value


def _extract_text(item):
    """Plain or rich text with its pieces joined. Phonetic hints are not part of it."""
    pieces = item.findall("{*}t") + item.findall("{*}r/{*}t")
    return "".join(_unescape(piece.text or "") for piece in pieces)


def _unescape(text):
    def decode(match):
        return bytes.fromhex(re.sub("[_x]", "", match[0])).decode(
            "utf-16-be", "replace"
        )

    return ESCAPED_CHARACTERS.sub(decode, text)


def _parse_column_number(letters):
    number = 0
    for letter in letters:
        number = 26 * number + int(letter, 36) - 9
    return number
