"""Row-by-row reference implementation of the loading rules in plain Python, used to verify the Spark results."""

import csv
import io
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from depotbooks.layout import SALES_HEADER
from depotbooks.sources.xlsx import UnreadableWorkbook, Workbook
from tests.support import read_rows, make_summary_cell


def parse_number(text):
    text = (text or "").strip()
    return (
        Decimal(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text, re.ASCII | re.I)
        else None
    )


def parse_date(text):
    prefix = (text or "").strip()[:10]
    try:
        return (
            date.fromisoformat(prefix)
            if re.fullmatch(r"\d{8}|\d{4}-\d\d-\d\d", prefix, re.ASCII)
            else None
        )
    except ValueError:
        return None


def extract_month(name, pattern):
    match = re.fullmatch(pattern.format(r"(\d{4}-\d\d)"), name, re.ASCII)
    return match and match[1]


def find_rule_violation(cells, month):
    if len(cells) < 6:
        return "short_row", None
    if parse_date(cells[0]) is None:
        return "bad_date", cells[0]
    if (
        parse_number(cells[4]) is None
        or not -(2**31) <= parse_number(cells[4]) <= 2**31 - 1
    ):
        return "bad_qty", cells[4]
    if Fraction(parse_number(cells[4])).denominator > 1:
        return "fractional_qty", cells[4]
    return (
        None
        if parse_date(cells[0]).isoformat().startswith(month)
        else ("outside_month", cells[0])
    )


@dataclass
class Export:
    """A tab or file with its name and header validation result, parsed lines and (row, reason, value) rejects."""

    book: int
    name: str
    month: str | None
    verdict: str | None
    rows: dict
    lines: list = field(default_factory=list)
    rejects: list = field(default_factory=list)

    def __post_init__(self):
        self.data = {
            row: cells
            for row, cells in sorted(self.rows.items())
            if row > 1 and any(cells)
        }
        has_header = (
            tuple((cell or "").strip() for cell in self.rows.get(1, ())[:6])
            == SALES_HEADER
        )
        self.verdict = self.verdict or ("ok" if has_header else "bad_header")
        for row, cells in self.data.items() if self.verdict == "ok" else ():
            if violation := find_rule_violation(cells, self.month):
                self.rejects.append((row, *violation))
            else:
                trimmed_cells = [(cell or "").strip() or None for cell in cells]
                values = (
                    parse_date(cells[0]),
                    *trimmed_cells[1:4],
                    int(parse_number(cells[4])),
                    trimmed_cells[5],
                )
                self.lines.append((self.book, self.month, self.name, row, *values))

    @property
    def file_verdict(self):
        return "bad_row" if self.rejects else self.verdict


def read_sheet_exports(data_dir):
    rows_by_source = defaultdict(dict)
    for book, source, row, cells in read_rows(data_dir, "sheet_rows"):
        rows_by_source[book, source][row] = cells
    for (book, source), rows in rows_by_source.items():
        month = extract_month(source, "Raw - {}") or extract_month(source, r"{}\.csv")
        no_month_status = "bad_name" if source.endswith(".csv") else "skipped"
        yield Export(book, source, month, None if month else no_month_status, rows)


def decode(content):
    for codec, encoding in (("utf-8-sig", "utf-8"), ("cp1252", "windows-1252")):
        try:
            return encoding, content.decode(codec)
        except UnicodeDecodeError:
            pass
    return "unknown", None


def read_deliveries(data_dir):
    """Return the delivered files keyed by file ID, in arrival order."""
    exports = {}
    for file_id, book, name, _, content in sorted(
        read_rows(data_dir, "drop_files"), key=lambda file: (file[3], file[0])
    ):
        month = extract_month(name, r"{}\.csv")
        text = decode(content)[1]
        error_flags = {
            "ignored": not name.endswith(".csv"),
            "bad_name": not month,
            "unknown_encoding": text is None,
            "empty": not text,
        }
        records = dict(enumerate(csv.reader(io.StringIO(text or "", newline="")), 1))
        exports[file_id] = Export(
            book, name, month, next(filter(error_flags.get, error_flags), None), records
        )
    return exports


def compute_ledger(data_dir):
    """Return the delivery outcomes keyed by file ID, and the merged lines tagged with their file ID."""
    lines = read_rows(data_dir, "pasted_lines")
    files = read_deliveries(data_dir)
    sources = {line[:2]: line[2] for line in lines}
    book_ids = {line[0] for line in lines}
    latest_ids = {
        (file.book, file.name): file_id
        for file_id, file in files.items()
        if file.file_verdict == "ok"
    }
    outcomes, replacements = {}, {}
    for file_id, file in files.items():
        can_load_month = sources.get((file.book, file.month), file.name) == file.name
        if file.file_verdict != "ok":
            outcomes[file_id] = file.file_verdict
        elif file.book not in book_ids:
            outcomes[file_id] = "waiting"
        elif file.lines and not can_load_month:
            outcomes[file_id] = "arrives_twice"
        else:
            outcomes[file_id] = (
                "accepted"
                if latest_ids[file.book, file.name] == file_id
                else "superseded"
            )
        if outcomes[file_id] == "accepted" and can_load_month:
            replacements[file.book, file.month] = [
                (*line, file_id) for line in file.lines
            ]
    unchanged_lines = [(*line, None) for line in lines if line[:2] not in replacements]
    return outcomes, unchanged_lines + [
        line for month_lines in replacements.values() for line in month_lines
    ]


class Book:
    """A parsed workbook with its validation result, sales tabs, price rows, reps and Summary rows."""

    def __init__(self, book, content):
        try:
            workbook = Workbook(content)
        except UnreadableWorkbook:
            workbook = None
        tabs = workbook.tabs if workbook else {}

        def read_tab(tab, width):
            return list(workbook.rows(tab, width)) if tab in tabs else []

        self.sales = [
            Export(
                book,
                tab,
                month,
                None,
                {row: cells for row, cells, _ in read_tab(tab, 6)},
            )
            for tab in tabs
            if (month := extract_month(tab, "Raw - {}"))
        ]
        self.products = [
            (book, row, *_parse_product(*cells))
            for row, cells, _ in read_tab("Products", 5)
            if row > 1
        ]
        self.faults = [
            (tab, None, "missing_tab", None)
            for tab in ("Products", "Reps")
            if workbook and tab not in tabs
        ]
        self.faults += [
            ("Products", row, problem, cells[3 if problem == "bad_price" else 4])
            for row, cells, _ in read_tab("Products", 5)
            if row > 1 and (problem := _parse_product(*cells)[-1])
        ]
        self.reps = [
            (book, *cells, row) for row, cells, _ in read_tab("Reps", 3) if row > 1
        ]
        self.summary = [
            (book, row, list(map(_parse_summary_cell, cells, kinds)))
            for row, cells, kinds in read_tab("Summary", 9)
        ]
        self.bad_rows = sum(
            bool(find_rule_violation(cells, tab.month))
            for tab in self.sales
            for cells in tab.data.values()
        )
        error_flags = {
            "unreadable": not workbook,
            "bad_header": any(tab.verdict != "ok" for tab in self.sales),
            "bad_row": self.bad_rows,
            "missing_tab": not {"Products", "Reps"} <= set(tabs),
            "bad_product": any(product[-1] for product in self.products),
        }
        self.verdict = next(filter(error_flags.get, error_flags), "ok")


def _parse_product(code, name, category, price_text, date_text):
    is_valid_price = parse_number(price_text) is not None and abs(
        parse_number(price_text)
    ) < Decimal("99999999.995")
    unit_price = (
        parse_number(price_text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if is_valid_price
        else None
    )
    problem = (
        "bad_date"
        if parse_date(date_text) is None
        else "bad_price" if price_text and unit_price is None else None
    )
    return code, name, category, unit_price, parse_date(date_text), problem


def _parse_summary_cell(text, kind):
    return make_summary_cell(
        round(Decimal(text), 8)
        if kind == "n"
        else parse_date(text) if kind == "d" else text
    )


def books(data_dir):
    return {
        book: Book(book, content)
        for book, _, content in read_rows(data_dir, "workbook_files")
    }


def find_load_faults(data_dir):
    """Yield every validation error in the workbooks and their latest drops, with the offending value."""

    def format_row(cells):
        return "|".join(cell or "" for cell in [*cells, *[""] * 6][:6])

    latest_files = {
        (file.book, file.name): file for file in read_deliveries(data_dir).values()
    }
    for (book_id, book), (_, name, _) in zip(
        books(data_dir).items(), read_rows(data_dir, "workbook_files")
    ):
        errors = (
            [(name, None, "unreadable", None)]
            if book.verdict == "unreadable"
            else list(book.faults)
        )
        drops = [file for file in latest_files.values() if file.book == book_id]
        for export in book.sales + drops:
            if export.verdict == "bad_header":
                errors.append(
                    (export.name, 1, "bad_header", format_row(export.rows.get(1, [])))
                )
            elif export.verdict not in ("ok", "ignored"):
                errors.append((export.name, None, export.verdict, None))
            for row, reason, value in export.rejects:
                display_value = (
                    format_row(export.rows[row])
                    if reason == "short_row"
                    else value or None
                )
                errors.append((export.name, row, reason, display_value))
        for file in drops:
            if (
                file.file_verdict == "ok"
                and file.data
                and any(tab.data and tab.month == file.month for tab in book.sales)
            ):
                errors.append((file.name, None, "arrives_twice", None))
        yield from ((book_id, *error) for error in errors)


def extract_books(data_dir, with_drops=True):
    """Return the rejected book IDs, the loaded book IDs and the tables extracted from the loaded books."""
    latest_files = {
        (file.book, file.name): file
        for file in read_deliveries(data_dir).values()
        if with_drops
    }
    rejected_ids = []
    loaded_ids = []
    tables = defaultdict(list)
    for book_id, book in books(data_dir).items():
        exports = book.sales + [
            file for file in latest_files.values() if file.book == book_id
        ]
        months = [export.month for export in exports if export.lines]
        is_valid = book.verdict == "ok" and all(
            export.file_verdict in ("ok", "ignored") for export in exports
        )
        if not is_valid or len(months) > len(set(months)):
            rejected_ids.append(book_id)
            continue
        loaded_ids.append(book_id)
        tables["pasted_lines"] += [line for export in exports for line in export.lines]
        tables["price_rows"] += [
            (book_id, *product[2:7], product[1]) for product in book.products
        ]
        tables["rep_rows"] += book.reps
        tables["summary_rows"] += book.summary
    return rejected_ids, loaded_ids, tables
