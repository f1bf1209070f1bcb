"""Reads the cached cell values of one .xlsx file (ECMA-376). Runs on executors; formulas are never evaluated."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import date, timedelta
from xml.etree import ElementTree
from xml.parsers import expat

# Cell type codes. A row's kinds string has one code per column.
EMPTY, TEXT, NUMBER, DAY = "-", "t", "n", "d"

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")

_CHUNK_BYTES = 16 << 10
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    expat.ExpatError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class UnreadableWorkbook(Exception):
    """Raised when the content is corrupt or is not an .xlsx file."""


class Workbook:
    """An .xlsx reader that checks every tab's XML up front, so streaming its rows cannot fail partway through."""

    def __init__(self, content: bytes):
        try:
            self._archive = zipfile.ZipFile(io.BytesIO(content))
            workbook_part = self._links("")["officeDocument"]
            rels = self._links(workbook_part)
            root = self._xml(workbook_part)
            self.tabs = {
                tab.attrib["name"]: rels[_get_relationship_id(tab)]
                for tab in root.iterfind("{*}sheets/{*}sheet")
            }
            self._is_1904 = any(
                props.get("date1904") in ("1", "true")
                for props in root.iterfind("{*}workbookPr")
            )
            shared_strings = (
                self._xml(rels["sharedStrings"]) if "sharedStrings" in rels else ()
            )
            self._strings = {
                str(index): _extract_text(item)
                for index, item in enumerate(shared_strings)
            }
            self._date_styles = (
                _date_styles(self._xml(rels["styles"])) if "styles" in rels else set()
            )
            for part in self.tabs.values():
                _check_well_formed(self._chunks(part))
        except _CORRUPT_FILE_ERRORS as exc:
            raise UnreadableWorkbook(str(exc)) from exc

    def rows(self, tab: str, width: int) -> Iterator[tuple[int, list[str | None], str]]:
        """Yield the row number, cell texts and type codes of each row with data in its first ``width`` columns."""
        column_indexes = {chr(ord("A") + column): column for column in range(width)}
        row_number = 0
        for row in _iter_row_elements(self._chunks(self.tabs[tab])):
            row_number = (
                int(row.get("r")) if row.get("r", "").isdecimal() else row_number + 1
            )
            texts, kinds, column = [None] * width, [EMPTY] * width, -1
            for cell in row:
                address = cell.get("r")
                column = (
                    column_indexes.get(address.rstrip("0123456789"), width)
                    if address
                    else column + 1
                )
                if column < width and (value := self._value(cell))[0]:
                    texts[column], kinds[column] = value
            if any(texts):
                yield row_number, texts, "".join(kinds)

    def _value(self, cell: ElementTree.Element) -> tuple[str | None, str]:
        namespace = cell.tag[:-1]
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(_extract_text, cell.findall(f"{namespace}is"))), TEXT
        raw_value = cell.findtext(f"{namespace}v")
        if not raw_value:
            return None, EMPTY
        match cell_type:
            case "n":
                return (
                    self._day(raw_value)
                    if cell.get("s", "0") in self._date_styles
                    else (raw_value, NUMBER)
                )
            case "s":
                return self._strings.get(raw_value.strip(), "#REF!"), TEXT
            case "d":
                return raw_value[:10], DAY
            case "b":
                return ("TRUE" if raw_value == "1" else "FALSE"), TEXT
        return _unescape(raw_value), TEXT

    def _day(self, serial: str) -> tuple[str, str]:
        try:
            days = float(serial) // 1
            # Excel's 1900 date system incorrectly treats 1900 as a leap year.
            epoch = (
                date(1904, 1, 1)
                if self._is_1904
                else date(1899, 12, 31 if days < 60 else 30)
            )
            return (epoch + timedelta(days)).isoformat(), DAY
        except (OverflowError, ValueError):
            return serial, NUMBER

    def _xml(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _chunks(self, part: str) -> Iterator[bytes]:
        with self._archive.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                yield chunk

    def _links(self, part: str) -> dict[str, str]:
        """Return the relationship targets of ``part``, keyed by both ID and the last segment of the type URI."""
        folder, name = posixpath.split(part)
        targets = {}
        for rel in self._xml(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join("/", folder, rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                posixpath.basename(rel.attrib["Type"])
            ] = target
        return targets


def _check_well_formed(chunks: Iterable[bytes]) -> None:
    parser = expat.ParserCreate(namespace_separator=" ")
    for chunk in chunks:
        parser.Parse(chunk)
    parser.Parse(b"", True)


def _iter_row_elements(chunks: Iterable[bytes]) -> Iterator[ElementTree.Element]:
    """Yield a tab's row elements, removing them from the tree after each chunk to limit memory use."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    for chunk in chunks:
        parser.feed(chunk)
        for rows in document.iterfind("*/{*}sheetData"):
            # The last row may be only partially parsed.
            yield from rows[:-1]
            del rows[:-1]
    yield from document.iterfind("*/{*}sheetData/*")


def _get_relationship_id(tab: ElementTree.Element) -> str | None:
    return next((value for name, value in tab.items() if name.endswith("}id")), None)


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich text element, excluding phonetic guides."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        return _unescape(item[0].text or "")
    nodes = (
        node
        for child in item
        for node in (child if child.tag.endswith("}r") else [child])
    )
    return _unescape(
        "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    )


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indexes of the cell styles that use a date or time format."""
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        symbols = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")).split(
            ";"
        )[0]
        is_date[int(custom_format.attrib["numFmtId"])] = any(
            symbol in "dmyhs" for symbol in symbols.lower()
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date.get(int(style.get("numFmtId", 0)))
    }
