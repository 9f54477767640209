"""Compress pre-rendered row XML into sheets and zip them into a workbook: the Python side of writing XLSX files."""

import gzip
import io
import itertools
import re
import shutil
import sys
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote
from xml.sax.saxutils import quoteattr

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SHEET_ROWS = 1_048_576

# Placeholder for the row number in rendered XML. Quotes in cell text are escaped, so no value can contain it.
ROW_NUMBER_PLACEHOLDER = '#"'

# Indexes into the cell formats (cellXfs) in _STYLES_XML.
DATE_STYLE = 1
TIME_STYLE = 2
HEADING_STYLE = 3
BANNER_STYLE = 4

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_COMPRESSION_RATIO = 256

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_STYLES_XML = f"""<styleSheet xmlns="{_MAIN_NS}">
<fonts count="2"><font><sz val="11"/><name val="Calibri"/></font><font><b/><sz val="11"/><name val="Calibri"/></font>
</fonts><fills count="3"><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill>
<fill><patternFill patternType="solid"><fgColor rgb="FFFFFF00"/></patternFill></fill></fills>
<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>
<cellXfs count="5"><xf/><xf numFmtId="14" applyNumberFormat="1"/><xf numFmtId="22" applyNumberFormat="1"/>
<xf fontId="1" applyFont="1"/><xf fontId="1" fillId="2" applyFont="1" applyFill="1"/></cellXfs></styleSheet>"""
_INVALID_XML_CHARS = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")
_ESCAPE_PREFIX_PATTERN = re.compile("_x(?=[0-9a-fA-F]{4})")


@dataclass(frozen=True)
class SheetLayout:
    """Layout settings shared by all sheets in a workbook. ``heading`` is the XML of the header row."""

    sheet_name: str
    heading: str
    column_count: int
    sheet_rows: int = MAX_SHEET_ROWS


def _paginate_rows(
    blocks: Iterable[list[str]], layout: SheetLayout
) -> Iterator[tuple[int, int, str]]:
    """Assign each row a sheet and row number. Blocks are never split across sheets; an empty string is a blank row.

    Each sheet starts with the header row. If a block includes the header row, the rows above it are repeated too.
    """
    sheet_no = 1
    row_no = 0
    header_rows = [layout.heading]
    for block in blocks:
        if row_no and row_no + len(block) > layout.sheet_rows:
            sheet_no, row_no = sheet_no + 1, 0
        if layout.heading in block:
            header_rows = block[: block.index(layout.heading) + 1]
        elif row_no == 0:
            block = [*header_rows, *block]
        if row_no == 0:
            block = list(itertools.dropwhile(lambda row: not row, block))
        for row in block:
            row_no += 1
            if row:
                yield sheet_no, row_no, row


def _build_metadata_parts(sheet_count: int, sheet_name: str) -> dict[str, str]:
    sheet_ids = range(1, sheet_count + 1)
    sheet_name = re.sub(r"[][:*?/\\]", " ", sheet_name)
    names = [sheet_name[:31], *(f"{sheet_name[:24]} {n}" for n in sheet_ids[1:])]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for n, name in zip(sheet_ids, names)
    )
    parts = [
        *(("worksheet", f"worksheets/sheet{n}.xml") for n in sheet_ids),
        ("styles", "styles.xml"),
    ]

    def build_relationships_xml(targets: list[tuple[str, str]]) -> str:
        relationships = (
            f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{part_type}" Target="{target}"/>'
            for n, (part_type, target) in enumerate(targets, start=1)
        )
        return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{"".join(relationships)}</Relationships>'

    overrides_xml = "".join(
        f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
        for part_type, part in [("sheet.main", "workbook.xml"), *parts]
    )
    return {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE_NS}/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Default Extension="xml" ContentType="application/xml"/>{overrides_xml}</Types>',
        "_rels/.rels": build_relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(parts),
        "xl/styles.xml": _STYLES_XML,
    }


def _iter_sheet_xml(
    rows: Iterator[tuple[int, int, str]], layout: SheetLayout
) -> Iterator[str]:
    cols_xml = f'<cols><col min="1" max="{layout.column_count}" width="22" customWidth="1"/></cols>'
    yield f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NS}">{cols_xml}<sheetData>'
    while xml := "".join(
        row.replace(ROW_NUMBER_PLACEHOLDER, f'{row_no}"')
        for _, row_no, row in itertools.islice(rows, 1000)
    ):
        yield _INVALID_XML_CHARS.sub(
            lambda match: f"_x{ord(match[0]):04X}_",
            _ESCAPE_PREFIX_PATTERN.sub("_x005F_x", xml),
        )
    yield "</sheetData></worksheet>"


def compress_sheets(
    blocks: Iterable[list[str]], layout: SheetLayout
) -> Iterator[bytes]:
    """Paginate the row blocks into sheets and yield the gzip-compressed XML of each sheet."""
    for _, rows in itertools.groupby(
        _paginate_rows(blocks, layout), lambda numbered_row: numbered_row[0]
    ):
        compressor = zlib.compressobj(level=1, wbits=_GZIP_WBITS)
        yield b"".join(
            [
                *(
                    compressor.compress(xml.encode())
                    for xml in _iter_sheet_xml(rows, layout)
                ),
                compressor.flush(),
            ]
        )


def _add_sheet(archive: zipfile.ZipFile, part: str, sheet: bytes) -> None:
    """Stream a compressed sheet into the workbook, using ZIP64 only if it may exceed 2 GiB uncompressed."""
    with archive.open(
        part, "w", force_zip64=len(sheet) * _MAX_COMPRESSION_RATIO > zipfile.ZIP64_LIMIT
    ) as entry:
        shutil.copyfileobj(gzip.open(io.BytesIO(sheet)), entry)


def save_workbook(
    staging_uri: str, file_name: str, sheets: Iterable[bytes], sheet_name: str
) -> int:
    """Write a workbook in the staging directory, move it to the parent directory, and return its sheet count.

    Each attempt uses its own temporary file, so a retried or speculative task leaves no duplicate or partial workbook.
    """
    filesystem, staging_dir = fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", staging_uri), safe=":/@")
    )
    temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
    sheet_count = 0
    with (
        filesystem.open_output_stream(temp_path) as stream,
        zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive,
    ):
        for sheet_count, sheet in enumerate(sheets, start=1):
            _add_sheet(archive, f"xl/worksheets/sheet{sheet_count}.xml", sheet)
        for part, xml in _build_metadata_parts(sheet_count, sheet_name).items():
            archive.writestr(part, _XML_DECLARATION + xml)
    filesystem.move(temp_path, f"{staging_dir.rpartition('/')[0]}/{file_name}")
    return sheet_count
