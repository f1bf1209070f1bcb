"""Serializes rows of values to an .xlsx file (ECMA-376). Runs on executors and cannot write formulas."""

import io
import re
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape, quoteattr

from depotbooks.sources.xlsx import NUMBER, TEXT

# Cell types that the writer supports in addition to plain text and numbers.
AMOUNT, HEADING, TITLE = "a", "h", "T"

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'
_OPEN_XML = "http://schemas.openxmlformats.org"
_SHEET_NAMESPACE = f"{_OPEN_XML}/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = f"{_OPEN_XML}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Index of each cell type in the cell styles below. Number format 4 is the built-in #,##0.00.
_STYLE_INDEX_BY_KIND = {TEXT: 0, NUMBER: 0, AMOUNT: 1, HEADING: 2, TITLE: 3}
_STYLES = f"""<styleSheet xmlns="{_SHEET_NAMESPACE}">
<fonts count="3"><font><sz val="11"/></font><font><b/><sz val="11"/></font><font><b/><sz val="14"/></font></fonts>
<fills count="2"><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill></fills>
<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>
<cellXfs count="4"><xf numFmtId="0" fontId="0"/><xf numFmtId="4" fontId="0" applyNumberFormat="1"/>
<xf numFmtId="0" fontId="1" applyFont="1"/><xf numFmtId="0" fontId="2" applyFont="1"/></cellXfs></styleSheet>"""

# Matches characters that are invalid in XML, and underscores that would be misread as starting an escape sequence.
_NEEDS_ESCAPE = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\U0000fffe\U0000ffff]|_(?=x[0-9a-fA-F]{4})"
)


def serialize_workbook(tabs: Sequence[dict]) -> bytes:
    """Serialize ``tabs``, each with a ``name``, column ``widths`` and ``rows`` of ``cells`` and ``kinds``.

    The output is byte-for-byte deterministic.
    """
    sheet_paths = [
        f"worksheets/sheet{sheet_id}.xml" for sheet_id in range(1, len(tabs) + 1)
    ]
    part_types = {**dict.fromkeys(sheet_paths, "worksheet"), "styles.xml": "styles"}
    sheets_xml = "".join(
        f'<sheet name={quoteattr(tab["name"])} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        for sheet_id, tab in enumerate(tabs, 1)
    )
    parts = {
        "[Content_Types].xml": _content_types_xml(
            {"workbook.xml": "sheet.main", **part_types}
        ),
        "_rels/.rels": _links({"xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _links(part_types),
        "xl/styles.xml": _STYLES,
        **{
            f"xl/{sheet_path}": _sheet_xml(tab)
            for sheet_path, tab in zip(sheet_paths, tabs)
        },
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(
                zipfile.ZipInfo(name), _XML_DECLARATION + xml, zipfile.ZIP_DEFLATED
            )
    return buffer.getvalue()


def _sheet_xml(tab: dict) -> str:
    columns_xml = "".join(
        f'<col min="{column_number}" max="{column_number}" width="{width}" customWidth="1"/>'
        for column_number, width in enumerate(tab["widths"], 1)
    )
    rows_xml = "".join(
        _row_xml(row_number, **row) for row_number, row in enumerate(tab["rows"], 1)
    )
    return f'<worksheet xmlns="{_SHEET_NAMESPACE}"><cols>{columns_xml}</cols><sheetData>{rows_xml}</sheetData></worksheet>'


def _row_xml(row_number: int, cells: Sequence[str | None], kinds: str) -> str:
    non_empty_cells = (
        (column, value, kind)
        for column, (value, kind) in enumerate(zip(cells, kinds))
        if value
    )
    cells_xml = "".join(
        _cell_xml(f"{chr(ord('A') + column)}{row_number}", value, kind)
        for column, value, kind in non_empty_cells
    )
    return f'<row r="{row_number}">{cells_xml}</row>'


def _cell_xml(address: str, value: str, kind: str) -> str:
    tag_prefix = f'<c r="{address}" s="{_STYLE_INDEX_BY_KIND[kind]}"'
    if kind in (NUMBER, AMOUNT):
        return f"{tag_prefix}><v>{value}</v></c>"
    text = escape(
        _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", value),
        {"\r": "&#13;"},
    )
    return f'{tag_prefix} t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _links(targets: dict[str, str]) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, (target, rel_type) in enumerate(targets.items(), 1)
    )
    return f'<Relationships xmlns="{_OPEN_XML}/package/2006/relationships">{relationships_xml}</Relationships>'


def _content_types_xml(part_types: dict[str, str]) -> str:
    default_xml = '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    overrides_xml = "".join(
        f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
        for part, part_type in part_types.items()
    )
    return f'<Types xmlns="{_OPEN_XML}/package/2006/content-types">{default_xml}{overrides_xml}</Types>'
