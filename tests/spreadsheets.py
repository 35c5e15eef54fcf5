"""Test helpers for writing small xlsx files, plus a minimal reference reader to compare results against."""

from __future__ import annotations

import io
import re
import zipfile
from typing import NamedTuple
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES_XML = f"""<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/>
<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


class StyledNumber(NamedTuple):
    """A numeric cell with a style index: built-in date (1), custom date (2), or custom non-date format (3)."""

    number: float
    style: int = 1


def workbook(
    sheets: dict[str, list[list] | str], shared: bool = True, from_1904: bool = False
) -> bytes:
    """Build an xlsx file. Each sheet is a list of rows (``None`` for an empty cell) or the raw XML of its rows."""
    strings = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, StyledNumber):
            return f'<c r="{address}" s="{value.style}"><v>{value.number}</v></c>'
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        strings.append(f'<t xml:space="preserve">{escape(value)}</t>')
        if shared:
            return f'<c r="{address}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is>{strings[-1]}</is></c>'

    def render_row(row_number: int, values: list) -> str:
        return f'<row r="{row_number}">{"".join(render_cell(f"{chr(65 + i)}{row_number}", v) for i, v in enumerate(values))}</row>'

    parts = {"styles.xml": _STYLES_XML}
    relationships = {"styles.xml": "styles", "strings.xml": "sharedStrings"}
    sheet_elements = []
    for index, (name, rows) in enumerate(sheets.items()):
        # Number the parts in reverse so that readers must resolve sheets through the workbook relationships.
        part = f"worksheets/sheet{len(sheets) - index}.xml"
        rows_xml = (
            rows
            if isinstance(rows, str)
            else "".join(
                render_row(row_number, cells)
                for row_number, cells in enumerate(rows, 1)
            )
        )
        parts[part], relationships[part] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
            "worksheet",
        )
        sheet_elements.append(
            f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="{part}"/>'
        )
    parts["strings.xml"] = (
        f"<sst {_MAIN_XMLNS}>{''.join(f'<si>{text}</si>' for text in strings)}</sst>"
    )
    parts["workbook.xml"] = (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><workbookPr date1904="{int(from_1904)}"/>'
        f"<sheets>{''.join(sheet_elements)}</sheets></workbook>"
    )
    relationships_xml = "".join(
        f'<Relationship Id="{target}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for target, rel_type in relationships.items()
    )
    parts["_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def read_cells(content: bytes) -> dict[str, dict[tuple[int, int], object]] | None:
    """Return each sheet's values keyed by (row, column), or ``None`` for a truncated file.

    Any styled number is treated as a date.
    """
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    relationships = {
        rel.getAttribute("Id"): rel
        for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
    }
    shared_string_parts = [
        rel.getAttribute("Target")
        for rel in relationships.values()
        if "sharedStrings" in rel.getAttribute("Type")
    ]
    shared_strings = [
        get_text(item, "t")
        for part in shared_string_parts
        for item in find_elements(part, "si")
    ]
    readers = {
        "s": lambda cell: shared_strings[int(get_text(cell, "v"))],
        "inlineStr": lambda cell: get_text(cell, "t"),
        "b": lambda cell: get_text(cell, "v") == "1",
        "": lambda cell: (
            StyledNumber(float(get_text(cell, "v")))
            if cell.getAttribute("s")
            else float(get_text(cell, "v"))
        ),
    }
    sheets = {}
    for sheet in find_elements("workbook.xml", "sheet"):
        cells = sheets[sheet.getAttribute("name")] = {}
        for cell in find_elements(
            relationships[sheet.getAttribute("r:id")].getAttribute("Target"), "c"
        ):
            column_letter, row_number = re.fullmatch(
                r"([A-Z])(\d+)", cell.getAttribute("r")
            ).groups()
            cells[int(row_number), ord(column_letter) - 64] = readers[
                cell.getAttribute("t")
            ](cell)
    return sheets
