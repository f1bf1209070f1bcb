"""Test file parsing, validation, loading and merging against the reference implementation in ``by_hand``."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from depotbooks.queries import catalogue, ingest, reports, updates
from tests import by_hand
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    read_rows,
    run_queries_concurrently,
)

QUERIES = (
    updates.refresh_from_inbox,
    updates.ingest_new_drops,
    updates.stream_drop_ledger,
    updates.merge_drops,
    reports.monthly_close,
    reports.audit_workbooks,
    *(
        query
        for query in catalogue.QUERIES.values()
        if query.__module__ == ingest.__name__
    ),
)


@pytest.fixture(scope="module")
def result(spark, data_dir):
    futures = run_queries_concurrently(spark, data_dir, QUERIES)
    return lambda name: [
        tuple(row.values()) for row in futures[name].result().to_pylist()
    ]


@pytest.fixture(scope="module")
def files(data_dir):
    return by_hand.read_deliveries(data_dir)


@pytest.fixture(scope="module")
def sources(data_dir):
    return list(by_hand.read_sheet_exports(data_dir))


@pytest.fixture(scope="module")
def books(data_dir):
    return by_hand.books(data_dir)


def test_decode_drops_detects_encoding_and_bom(result, data_dir):
    expected = []
    for file_id, book, name, _, content in read_rows(data_dir, "drop_files"):
        encoding, body = by_hand.decode(content)
        has_bom = encoding == "utf-8" and content.startswith(b"\xef\xbb\xbf")
        if name.endswith(".csv"):
            expected.append(
                (
                    file_id,
                    book,
                    encoding,
                    has_bom,
                    None if body is None else len(body),
                    body,
                )
            )
    assert_same_rows(result("decode_drops"), expected)


def test_csv_records_are_parsed_and_numbered(result, files):
    expected = [
        (
            file_id,
            row,
            file.book,
            file.name,
            len(cells),
            *(cell or None for cell in (cells + [""] * 6)[:6]),
        )
        for file_id, file in files.items()
        for row, cells in file.rows.items()
        if any(cells) and file.verdict != "ignored"
    ]
    assert_same_rows(result("scan_csv_drops"), expected)


def test_drop_validation_matches_reference(result, files):
    expected = []
    for file_id, file in files.items():
        counts = (
            (len(file.lines), len(file.rejects))
            if file.verdict == "ok"
            else (None, None)
        )
        first_reject = file.rejects[0][:2] if file.rejects else (None, None)
        expected.append(
            (file_id, file.book, file.month, file.file_verdict, *counts, *first_reject)
        )
    assert_same_rows(result("check_drops"), expected)


def test_redelivery_diff_matches_reference(result, files):
    def count_line_keys(file):
        key_values = (
            (line[position] for position in (5, 7, 8, 4, 6, 9)) for line in file.lines
        )
        return Counter(
            "|".join(str(value) for value in values if value is not None)
            for values in key_values
        )

    valid_files, expected = defaultdict(list), []
    for file_id, file in files.items():
        if file.file_verdict == "ok":
            valid_files[file.book, file.name].append((file_id, file))
    for (old_id, old), (new_id, new) in (
        pair for versions in valid_files.values() for pair in pairwise(versions)
    ):
        unchanged = (count_line_keys(old) & count_line_keys(new)).total()
        units_delta = sum(line[8] for line in new.lines) - sum(
            line[8] for line in old.lines
        )
        expected.append(
            (
                new_id,
                new.book,
                new.name,
                old_id,
                unchanged,
                len(new.lines) - unchanged,
                len(old.lines) - unchanged,
                units_delta,
            )
        )
    assert expected
    assert_same_rows(result("redelivery_diff"), expected)


def test_source_validation_matches_reference(result, sources):
    assert_same_rows(
        result("check_sources"),
        [(s.book, s.name, s.month, s.verdict, len(s.data)) for s in sources],
    )


def test_every_data_row_is_parsed_or_rejected(result, sources):
    assert_same_rows(
        result("parse_sales_rows"),
        [line for source in sources for line in source.lines],
    )
    assert_same_rows(
        result("reject_bad_rows"),
        [(s.book, s.name, *reject) for s in sources for reject in s.rejects],
    )


def arrives_twice(source, sources):
    month_sources = [
        other
        for other in sources
        if (other.book, other.month) == (source.book, source.month) and other.lines
    ]
    return source.name.endswith(".csv") and len(month_sources) == 2


def test_union_selects_one_source_per_month(result, sources):
    expected = [
        (
            s.book,
            s.month,
            s.name,
            len(s.lines),
            sum(line[8] for line in s.lines),
            "arrives_twice" if arrives_twice(s, sources) else "taken",
        )
        for s in sources
        if s.lines
    ]
    assert_same_rows(result("union_sources"), expected)


def test_book_loads_in_full_or_reports_first_error(result, sources):
    errors_by_book = defaultdict(list)
    line_counts = Counter()
    for source in sorted(
        sources, key=lambda source: (source.name.endswith(".csv"), source.name)
    ):
        line_counts[source.book] += len(source.lines)
        errors_by_book[source.book] += [
            (source.name, row, reason) for row, reason, _ in source.rejects
        ]
        if source.verdict in ("bad_name", "bad_header"):
            errors_by_book[source.book].append((source.name, None, source.verdict))
        if arrives_twice(source, sources):
            errors_by_book[source.book].append((source.name, None, "arrives_twice"))
    expected = [
        (
            (book, "refused", 0, len(errors), *errors[0])
            if errors
            else (book, "loaded", line_counts[book], 0, None, None, None)
        )
        for book, errors in errors_by_book.items()
    ]
    assert_same_rows(result("load_sheet_rows"), expected)


def test_workbook_tab_scans_match_reference(result, books):
    tabs = [tab for book in books.values() for tab in book.sales]
    cells = [
        (tab.book, tab.name, row, tab.month, *values)
        for tab in tabs
        for row, values in tab.rows.items()
    ]
    assert_same_rows(result("scan_workbook_tabs"), cells)
    assert_same_rows(
        result("scan_product_tabs"),
        [product for book in books.values() for product in book.products],
    )
    assert_same_rows(
        result("scan_rep_tabs"),
        [(rep[0], rep[4], *rep[1:4]) for book in books.values() for rep in book.reps],
    )


def test_workbook_validation_matches_reference(result, books):
    expected = []
    for book_id, book in books.items():
        counts = (
            len(book.sales),
            sum(len(tab.data) for tab in book.sales),
            book.bad_rows,
        )
        expected.append(
            (
                book_id,
                book.verdict,
                *([None] * 3 if book.verdict == "unreadable" else counts),
            )
        )
    assert_same_rows(result("check_workbooks"), expected)


def test_extract_reports_loaded_row_counts(result, data_dir):
    rejected, loaded, raw_tables = by_hand.extract_books(data_dir)
    counts = [
        Counter(row[0] for row in raw_tables[name])
        for name in ("pasted_lines", "price_rows", "rep_rows")
    ]
    expected = [(book, "refused", None, None, None, True) for book in rejected]
    expected += [
        (book, "loaded", *(count[book] for count in counts), False) for book in loaded
    ]
    assert_same_rows(
        [(*row[:5], bool(row[5])) for row in result("extract_raw_tables")], expected
    )


def test_every_load_error_is_listed_with_its_value(result, data_dir):
    assert_same_rows(result("list_load_faults"), by_hand.find_load_faults(data_dir))
    assert {row[0] for row in result("list_load_faults")} == set(
        by_hand.extract_books(data_dir)[0]
    )


def compute_expected_close(data_dir, tables, with_drops):
    """Return each book's failed stage (None on success) and a directory with the loaded books' tables."""
    rejected, loaded, raw_tables = by_hand.extract_books(data_dir, with_drops)
    folder = tables(**raw_tables)
    dq_failed = {
        book
        for book, passed in run_sql_definition(
            folder, "dq_gate", "book_id, book_passed"
        )
        if not passed
    }
    headers = dict(run_sql_definition(folder, "summary_headers"))
    failed_stages = {
        book: "build" if book in dq_failed else None if book in headers else "reconcile"
        for book in loaded
    }
    return failed_stages | dict.fromkeys(rejected, "extract"), folder


def compute_closed_months(data_dir, tables):
    failed_stages, folder = compute_expected_close(data_dir, tables, with_drops=True)
    sources = {line[:2]: line[2] for line in read_rows(folder, "pasted_lines")}
    metrics = run_sql_definition(
        folder, "monthly_summary", "book_id, month, revenue, units, invoices, top_rep"
    )
    metrics = {row[:2]: row[2:] for row in metrics}
    statuses = run_sql_definition(
        folder, "recon_status", "book_id, month, status, revenue_gap, unexplained"
    )
    months = [
        (*row[:2], None, sources[row[:2]], *metrics[row[:2]], *row[2:])
        for row in statuses
        if not failed_stages[row[0]]
    ]
    failures = [
        (book, None, stage, *[None] * 8)
        for book, stage in failed_stages.items()
        if stage
    ]
    assert months and failures
    return months, failures


def test_monthly_close_matches_reference(result, data_dir, tables):
    months, failures = compute_closed_months(data_dir, tables)
    assert_same_rows(result("monthly_close"), months + failures)


def test_each_incremental_refresh_matches_full_close_of_changed_books(
    result, data_dir, tables
):
    workbooks = read_rows(data_dir, "workbook_files")
    deliveries = sorted(
        read_rows(data_dir, "drop_files"), key=lambda file: (file[3], file[0])
    )
    expected, latest_reports, previous_contents = [], {}, {}
    for run, delivered in enumerate([[], deliveries[::-1], deliveries], 1):
        current_files = {file[1:3]: file for file in delivered}
        months, failures = compute_closed_months(
            tables(workbook_files=workbooks, drop_files=current_files.values()), tables
        )
        contents = {
            key: file[-1]
            for key, file in current_files.items()
            if key[1].endswith(".csv")
        }
        changed_books, previous_contents = {
            book for (book, _), _ in contents.items() - previous_contents.items()
        }, contents
        for book in (
            row[0] for row in workbooks if run == 1 or row[0] in changed_books
        ):
            failed_stage = next((row[2] for row in failures if row[0] == book), None)
            if not failed_stage:
                latest_reports[book] = [
                    (row[1], run, *row[3:6], row[8]) for row in months if row[0] == book
                ]
            expected += [
                (run, book, month, failed_stage, *rest)
                for month, *rest in latest_reports.get(book) or [[None] * 6]
            ]
    assert_same_rows(result("refresh_from_inbox"), expected)


def test_audit_matches_reference(result, data_dir, tables):
    failed_stages, folder = compute_expected_close(data_dir, tables, with_drops=False)
    headlines = run_sql_definition(
        folder,
        "recon_headline",
        "book_id, overstated, understated, months, months_matched",
    )
    headlines = defaultdict(
        lambda: (0, 0, 0, 0), {row[0]: row[1:] for row in headlines}
    )
    status_counts = Counter(
        run_sql_definition(folder, "recon_status", "book_id, status")
    )
    expected = [
        (
            book,
            stage,
            *(
                [None] * 5
                if stage
                else (*headlines[book], status_counts[book, "unexplained"])
            ),
        )
        for book, stage in failed_stages.items()
    ]
    assert_same_rows(result("audit_workbooks"), expected)


def test_merged_lines_and_ledger_match_reference(result, data_dir, files):
    outcomes, lines = by_hand.compute_ledger(data_dir)
    assert_same_rows(result("merge_drops"), lines)
    entries = [
        (
            file_id,
            file.book,
            file.name,
            outcomes[file_id],
            len(file.lines) if file.verdict == "ok" else None,
        )
        for file_id, file in files.items()
    ]
    assert_same_rows(result("stream_drop_ledger"), entries)


def test_streaming_ingest_matches_full_rebuild(result, data_dir, tables):
    _, lines = by_hand.compute_ledger(data_dir)
    static_tables = {
        name: read_rows(data_dir, name)
        for name in ("price_rows", "rep_rows", "summary_rows")
    }
    folder = tables(pasted_lines=lines, **static_tables)
    source_file_ids = {line[:2]: line[-1] for line in lines if line[-1] is not None}
    statuses = {
        row[:2]: row[2]
        for row in run_sql_definition(folder, "recon_status", "book_id, month, status")
    }
    months = [
        row
        for row in run_sql_definition(folder, "monthly_summary")
        if row[:2] in source_file_ids
    ]
    assert months
    assert_same_rows(
        result("ingest_new_drops"),
        [(*row, source_file_ids[row[:2]], statuses.get(row[:2])) for row in months],
    )
