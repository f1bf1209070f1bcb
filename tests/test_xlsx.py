"""Test the workbook reader against handwritten XML, so that a matching bug in the writer cannot mask a failure."""

import io
import zipfile
from xml.etree import ElementTree

import pytest

from depotbooks.sinks.xlsx import serialize_workbook
from depotbooks.sources import workbooks
from depotbooks.sources.tables import WORKBOOK_FILES, read_table
from depotbooks.sources.xlsx import UnreadableWorkbook, Workbook
from tests.support import collect_rows, make_workbook

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

SHARED_STRINGS_XML = """<si><t xml:space="preserve"> plain </t></si>
    <si><r><rPr><b/></rPr><t>ri</t></r><r><t>ch</t></r><rPh sb="0" eb="1"><t>guide</t></rPh></si>
    <si><t/></si><si><t>a_x000D_b _x005F_x0041_</t></si>"""
STYLES_XML = """<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
    <numFmt numFmtId="165" formatCode="0.00 &quot;days&quot;\\m;[Red]-0.00"/></numFmts>
    <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""


def make_xlsx_from_xml(rows_xml, workbook_properties="", target="sheets/one.xml"):
    def build_relationships_xml(**targets):
        relationships = (
            f'<Relationship Id="id-{rel_type}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
            for rel_type, path in targets.items()
        )
        return (
            f'<Relationships xmlns="urn:links">{"".join(relationships)}</Relationships>'
        )

    sheets_xml = '<sheets><sheet name="Tab" sheetId="7" r:id="id-worksheet"/></sheets>'
    parts = {
        "_rels/.rels": build_relationships_xml(officeDocument="xl/book.xml"),
        "xl/book.xml": f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NS}"><workbookPr {workbook_properties}/>{sheets_xml}</workbook>',
        "xl/_rels/book.xml.rels": build_relationships_xml(
            worksheet=target, sharedStrings="texts.xml", styles="/xl/looks.xml"
        ),
        "xl/sheets/one.xml": f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/texts.xml": f"<sst {MAIN_XMLNS}>{SHARED_STRINGS_XML}</sst>",
        "xl/looks.xml": f"<styleSheet {MAIN_XMLNS}>{STYLES_XML}</styleSheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("cell", "text", "kind"),
    [
        ('<c t="s"><v>0</v></c>', " plain ", "t"),
        ('<c t="s"><v>1</v></c>', "rich", "t"),
        ('<c t="s"><v>2</v></c>', None, "-"),
        ('<c t="s"><v>3</v></c>', "a\rb _x0041_", "t"),
        (
            '<c t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c>',
            "inline",
            "t",
        ),
        ("<c><v>3.1800000000000002</v></c>", "3.1800000000000002", "n"),
        ('<c s="1"><v>45475.99</v></c>', "2024-07-02", "d"),
        ('<c s="2"><v>1</v></c>', "1900-01-01", "d"),
        ('<c s="2"><v>61</v></c>', "1900-03-01", "d"),
        ('<c s="2"><v>1e99</v></c>', "1e99", "n"),
        ('<c s="3"><v>45475</v></c>', "45475", "n"),
        ('<c s="1" t="s"><v>0</v></c>', " plain ", "t"),
        ('<c t="d"><v>2024-07-02T09:00:00</v></c>', "2024-07-02", "d"),
        ('<c t="e"><f>1/0</f><v>#DIV/0!</v></c>', "#DIV/0!", "t"),
        ('<c t="str"><f>A1</f><v>saved</v></c>', "saved", "t"),
        ("<c><f>1+1</f><v>3</v></c>", "3", "n"),
        ("<c><f>1+1</f></c>", None, "-"),
        ('<c t="b"><v>0</v></c>', "FALSE", "t"),
    ],
)
def test_reads_stored_cell_value_and_type(cell, text, kind):
    content = make_xlsx_from_xml(f"<row>{cell}<c><v>0</v></c></row>")
    assert list(Workbook(content).rows("Tab", 2)) == [(1, [text, "0"], kind + "n")]


def test_supports_1904_date_system():
    content = make_xlsx_from_xml(
        '<row><c s="1"><v>44013</v></c></row>', 'date1904="true"'
    )
    assert list(Workbook(content).rows("Tab", 1)) == [(1, ["2024-07-02"], "d")]


@pytest.mark.parametrize(
    "target", ["sheets/one.xml", "/xl/sheets/one.xml", "../xl/sheets/one.xml"]
)
def test_preserves_row_and_column_positions_in_sparse_sheet(target):
    rows_xml = """<row r="3"><c r="B3"><v>1</v></c><c><v>2</v></c></row><row><c r="AA4"><v>9</v></c></row>
              <row><c r="A5"><v>3</v></c><c r="D5"><v>9</v></c></row>"""
    assert list(
        Workbook(make_xlsx_from_xml(rows_xml, target=target)).rows("Tab", 3)
    ) == [
        (3, [None, "1", "2"], "-nn"),
        (5, ["3", None, None], "n--"),
    ]


# These corruption cases are synthetic.
@pytest.mark.parametrize(
    "content",
    [
        b"",
        make_xlsx_from_xml("")[:-30],
        make_xlsx_from_xml("<row>"),
        make_xlsx_from_xml("", target="sheets/two.xml"),
        make_xlsx_from_xml("<row><c><v>12345</v></c></row>").replace(
            b"12345", b"54321"
        ),
    ],
    ids=["empty", "cut off", "broken tab", "lost tab", "wrong checksum"],
)
def test_rejects_corrupt_file_before_reading_rows(content):
    with pytest.raises(UnreadableWorkbook):
        Workbook(content)


def test_text_round_trips_without_becoming_formula():
    texts = [
        "=1+1",
        " <a> & 'b' ",
        "a\r\nb\rc",
        "\x00\x1b",
        "_x0041_",
        "_x005F_x0041_",
        "_x0041\x00",
        "\U0001f33f",
    ]
    content = make_workbook({'A & "B"': [texts]})
    assert list(Workbook(content).rows('A & "B"', len(texts))) == [
        (1, texts, "t" * len(texts))
    ]
    sheet = ElementTree.fromstring(
        zipfile.ZipFile(io.BytesIO(content)).read("xl/worksheets/sheet1.xml")
    )
    assert sheet.find(".//{*}f") is None


def test_formats_amount_with_thousands_separator_and_two_decimals():
    sheet = {
        "name": "Tab",
        "widths": [9],
        "rows": [{"cells": ["1234.50"], "kinds": "a"}],
    }
    archive = zipfile.ZipFile(io.BytesIO(serialize_workbook([sheet])))
    cell = ElementTree.fromstring(archive.read("xl/worksheets/sheet1.xml")).find(
        ".//{*}c"
    )
    styles = ElementTree.fromstring(archive.read("xl/styles.xml")).find("{*}cellXfs")
    assert styles[int(cell.get("s"))].get("numFmtId") == "4"


def test_read_cell_grid_parses_valid_workbook_and_flags_truncated_file(spark, tables):
    content = make_xlsx_from_xml(
        '<row r="3"><c r="B3" t="s"><v>1</v></c><c r="C3" s="1"><v>45475</v></c></row>'
    )
    files_df = read_table(
        spark,
        tables(workbook_files=[(1, "a", content), (2, "b", content[:-40])]),
        WORKBOOK_FILES,
    )
    assert collect_rows(workbooks.read_cell_grid(files_df, {"Tab": 3})) == [
        (1, None, None, None, None, True),
        (1, "Tab", None, None, None, None),
        (1, "Tab", 3, [None, "rich", "2024-07-02"], "-td", None),
        (2, None, None, None, None, False),
    ]


def test_reads_all_rows_from_large_sheet():
    rows = [(row_number, f"line {row_number}") for row_number in range(1, 3001)]
    actual_rows = Workbook(make_workbook({"Tab": rows})).rows("Tab", 2)
    assert list(actual_rows) == [
        (row_number, [str(row_number), text], "nt") for row_number, text in rows
    ]
