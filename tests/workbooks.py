"""Test helpers that build and parse XLSX workbooks independently of the library under test."""

import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from decimal import Decimal
from pathlib import Path
from xml.dom import minidom
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def zip_workbook(sheets: Mapping[str, str], shared_strings: str = "") -> bytes:
    """Build a workbook from the inner XML of each sheet's ``sheetData``. Parts are numbered in reverse sheet order."""
    parts = {
        name: f"worksheets/part{len(sheets) - index}.xml"
        for index, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="s{n}"/>'
        for n, name in enumerate(sheets, start=1)
    )
    relationships_xml = (
        f'<Relationship Id="text" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/strings.xml"/>'
        + "".join(
            f'<Relationship Id="s{n}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{part}"/>'
            for n, part in enumerate(parts.values(), start=1)
        )
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{package_ns}">{relationships_xml}</Relationships>',
        )
        archive.writestr("xl/strings.xml", f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>")
        for name, rows_xml in sheets.items():
            archive.writestr(
                f"xl/{parts[name]}",
                f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
    return buffer.getvalue()


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]], inline: bool = False
) -> bytes:
    """Build a workbook from values: str for a text cell, Decimal for a numeric cell, None to omit the cell."""
    shared_strings = {}

    def render_cell(reference: str, value) -> str:
        if isinstance(value, Decimal):
            return f'<c r="{reference}"><v>{value}</v></c>'
        if inline:
            return f'<c r="{reference}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return f'<c r="{reference}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{chr(65 + index)}{row_number}", value)
            for index, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    xml_by_sheet = {
        name: "".join(render_row(n, values) for n, values in enumerate(rows, start=1))
        for name, rows in sheets.items()
    }
    return zip_workbook(
        xml_by_sheet,
        "".join(
            f'<si><t xml:space="preserve">{escape(text)}</t></si>'
            for text in shared_strings
        ),
    )


def parse_workbook(content: bytes) -> dict[str, dict[int, dict[str, tuple[str, bool]]]]:
    """Return ``(text, is_number)`` for each cell, keyed by sheet name, row number and column letter."""

    def extract_text(node, tag: str) -> str:
        escaped_text = "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )
        return re.sub(
            "_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), escaped_text
        )

    with zipfile.ZipFile(io.BytesIO(content)) as archive:

        def read_elements(part: str, tag: str) -> list:
            xml = archive.read(part[1:] if part[0] == "/" else f"xl/{part}")
            return minidom.parseString(xml).getElementsByTagName(tag)

        parts, shared_strings = {}, []
        for relationship in read_elements("_rels/workbook.xml.rels", "Relationship"):
            parts[relationship.getAttribute("Id")] = relationship.getAttribute("Target")
            if relationship.getAttribute("Type").endswith("sharedStrings"):
                shared_strings = [
                    extract_text(item, "t")
                    for item in read_elements(relationship.getAttribute("Target"), "si")
                ]
        sheets = {}
        for sheet in read_elements("workbook.xml", "sheet"):
            rows = sheets[sheet.getAttribute("name")] = {}
            for cell in read_elements(parts[sheet.getAttribute("r:id")], "c"):
                if cell.childNodes:
                    column, row_number = re.fullmatch(
                        "([A-Z]+)([0-9]+)", cell.getAttribute("r")
                    ).groups()
                    cell_type, raw_value = cell.getAttribute("t"), extract_text(
                        cell, "v"
                    ) or extract_text(cell, "t")
                    value = (
                        shared_strings[int(raw_value)]
                        if cell_type == "s"
                        else raw_value
                    )
                    rows.setdefault(int(row_number), {})[column] = (
                        value,
                        not cell_type,
                    )
        return sheets


def read_sheet_values(path: str | Path) -> dict[str, list[list]]:
    """Return each sheet's non-empty rows in order, with numbers as Decimal and missing cells as None."""

    def parse_row(cells: dict) -> list:
        values_by_index = {
            ord(column) - 65: Decimal(text) if is_number else text
            for column, (text, is_number) in cells.items()
        }
        return [values_by_index.get(index) for index in range(max(values_by_index) + 1)]

    sheets = parse_workbook(Path(path).read_bytes())
    return {
        name: [parse_row(rows[row_number]) for row_number in sorted(rows)]
        for name, rows in sheets.items()
    }


def list_report_parts(report_dir: Path) -> list[Path]:
    """Return the sorted paths of all files in a report's latest run."""
    return sorted((report_dir / (report_dir / "LATEST").read_text().strip()).iterdir())


def read_report_sheets(report_dir: Path) -> dict[str, list[list]]:
    """Read a single-part report with ``read_sheet_values``."""
    (part,) = list_report_parts(report_dir)
    return read_sheet_values(part)
