"""Decode the cell values of an Office Open XML workbook (ECMA-376). Runs on executors."""

from __future__ import annotations

import datetime
import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Exceptions raised when decoding a truncated, encrypted or corrupt file.
DECODE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Excel stores dates as the number of days since this epoch.
EPOCH = datetime.datetime(1899, 12, 30)
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384

_EPOCH_1904_OFFSET_DAYS = 1462
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]')

# A cell is (position, kind, text, number). Booleans are encoded as 0 and 1.
Cell = tuple[int, str, str | None, float | None]


class Workbook:
    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        root = self._part("xl/workbook.xml")
        by_id, by_type = {}, {}
        for relationship in self._part("xl/_rels/workbook.xml.rels"):
            target = posixpath.normpath(
                posixpath.join("/xl", relationship.attrib["Target"])
            ).lstrip("/")
            by_id[relationship.attrib["Id"]] = by_type[
                posixpath.basename(relationship.attrib["Type"])
            ] = target

        self.sheets: list[tuple[str, str]] = [
            (
                sheet.attrib["name"],
                by_id[
                    {_strip_namespace(key): value for key, value in sheet.items()}["id"]
                ],
            )
            for sheet in root.iterfind("{*}sheets/{*}sheet")
        ]
        self._strings = (
            list(map(_text, self._part(by_type["sharedStrings"])))
            if "sharedStrings" in by_type
            else []
        )
        self._date_styles = (
            _date_styles(self._part(by_type["styles"]))
            if "styles" in by_type
            else set()
        )
        uses_1904_epoch = any(
            options.get("date1904") in ("1", "true")
            for options in root.iterfind("{*}workbookPr")
        )
        self._day_shift = _EPOCH_1904_OFFSET_DAYS if uses_1904_epoch else 0

    def rows(self, part: str) -> Iterator[tuple[int, list[Cell]]]:
        """Yield the row number and populated cells of each non-empty row in a sheet."""
        row_no, columns = 0, {}
        for _, row in ElementTree.iterparse(self._archive.open(part)):
            if not row.tag.endswith("}row"):
                continue
            namespace = row.tag.removesuffix("row")
            prev_row_no = row_no
            row_no = int(row.get("r", row_no + 1))
            position = 0
            cells = []
            for cell in row.findall(f"{namespace}c"):
                letters = cell.get("r", "").rstrip("0123456789")
                position = (
                    columns.get(letters)
                    or columns.setdefault(letters, _parse_column_number(letters))
                    or position + 1
                )
                if value := self._value(cell, namespace):
                    cells.append((position, *value))
            if not prev_row_no < row_no <= MAX_ROWS or not _has_increasing_positions(
                cells
            ):
                raise ValueError(
                    f"Row {row_no} or its cells are out of order or outside the sheet"
                )
            if cells:
                yield row_no, cells
            row.clear()

    def _value(
        self, cell: ElementTree.Element, namespace: str
    ) -> tuple[str, str | None, float | None] | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            inline = cell.find(f"{namespace}is")
            return None if inline is None else ("string", _text(inline), None)
        raw_value = cell.findtext(f"{namespace}v")
        if not raw_value:
            return None
        if cell_type == "n" and cell.get("s", "0") in self._date_styles:
            return "timestamp", None, float(raw_value) + self._day_shift
        if cell_type in ("n", "b"):
            return "double" if cell_type == "n" else "boolean", None, float(raw_value)
        if cell_type == "d":
            timestamp = datetime.datetime.fromisoformat(raw_value).replace(tzinfo=None)
            return "timestamp", None, (timestamp - EPOCH) / datetime.timedelta(days=1)
        return (
            "string",
            self._strings[int(raw_value)] if cell_type == "s" else raw_value,
            None,
        )

    def _part(self, name: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(name))


def _strip_namespace(tag: str) -> str:
    return tag.rpartition("}")[2]


def _text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich text element, excluding phonetic hints."""
    runs = [
        run for child in item if not child.tag.endswith("}rPh") for run in child.iter()
    ]
    return "".join([run.text or "" for run in runs if run.tag.endswith("}t")])


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _has_increasing_positions(cells: list[Cell]) -> bool:
    positions = [0, *(cell[0] for cell in cells), MAX_COLUMNS + 1]
    return positions == sorted(set(positions))


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indexes of the cell styles that format a number as a date or time."""
    is_date = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = _FORMAT_LITERALS.sub(
            "", custom_format.attrib["formatCode"].lower()
        )
        is_date[int(custom_format.attrib["numFmtId"])] = any(
            letter in placeholders for letter in "ymdhs"
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date.get(int(style.get("numFmtId", 0)))
    }
