"""Test queries against hand-calculated results covering ties, nulls and a year boundary."""

from datetime import date
from decimal import Decimal
from hashlib import md5

import pytest

from depotbooks.queries import catalogue, quality, reports
from tests.support import (
    assert_same_rows,
    drop,
    make_line,
    make_price,
    make_rep,
    collect_rows,
    run_queries_concurrently,
    summary,
)

DECEMBER = "2023-12-30"
JANUARY = "2024-01-02"
APRIL = "2024-04-01"

# Book 1 prices POT at 2.00, then 3.00 from January; the later price is listed first, so legacy lookups used it.
# It prices HOE at 10.00, then 8.00 from January. Book 2 prices POT at 5.00, then 4.00, and duplicates a book 1 line.
LINES = [
    make_line(2, DECEMBER, "A-1", qty=5, rep="S2"),
    make_line(3, DECEMBER, "A-1", product="HOE"),
    make_line(4, DECEMBER, "A-1", qty=5, rep="S2"),
    make_line(2, JANUARY, "A-2", qty=4),
    make_line(3, JANUARY, "A-2", customer="Oak Row", rep="S3"),
    make_line(4, JANUARY, None, product="HOE", qty=2, rep="S2"),
    make_line(5, JANUARY, "A-1", product=None, qty=7, rep=None),
    make_line(2, APRIL, None, product="RAKE"),
    make_line(9, DECEMBER, "A-1", qty=2, book=2),
    make_line(7, JANUARY, "A-2", qty=4, book=2),
]
PRICES = [
    make_price(2, "3.00", "2024-01-01"),
    make_price(3, "2.00", "2023-01-01"),
    make_price(4, "10.00", "2023-01-01", "HOE"),
    make_price(5, None, "2024-01-01", "HOE"),
    make_price(6, "8.00", "2024-01-01", "HOE"),
    make_price(2, "5.00", "2023-01-01", book=2),
    make_price(3, "4.00", "2024-01-01", book=2),
]
REPS = [
    make_rep(2),
    make_rep(3, "S2", "Ben", "South"),
    make_rep(4, "S3", "Ada", None),
    make_rep(2, name="Abe", book=2),
]
MANUAL_SUMMARY = summary(
    ("Dec 2023", 25.004, 11, 1, 40, 10, 30, 0, "Ben"),
    ("Jan 2024", 35, 14, 2, 17.5, 12, 20, None, "Ada"),
    ("Feb 2024", "none"),
)
DUPLICATE_LINE_HASH = md5(b"A-2|POT|4|2024-01-02|Fern Yard|S1").hexdigest()

EXPECTED = {
    "revenue_by_rep": [
        (1, "2023-12", "Ada", 10, 1, 1),
        (1, "2023-12", "Ben", 10, 1, 2),
        (1, "2024-01", "Ben", 16, 1, 1),
        (1, "2024-01", "Ada", 15, 2, 2),
        (1, "2024-01", None, None, 1, None),
        (1, "2024-04", "Ada", None, 1, None),
        (2, "2023-12", "Abe", 10, 1, 1),
        (2, "2024-01", "Abe", 16, 1, 1),
    ],
    "legacy_summary": [
        (1, "2023-12", "Dec 2023", 40, 11, 1, 40, 10, 30, 0, "Ben"),
        (1, "2024-01", "Jan 2024", 35, 14, 2, 17.5, 12, 20, 0, "Ben"),
        (1, "2024-04", "Apr 2024", 0, 1, 0, None, 0, 0, 0, "Ada"),
        (2, "2023-12", "Dec 2023", 10, 2, 1, 10, 10, 0, 0, "Abe"),
        (2, "2024-01", "Jan 2024", 20, 4, 1, 20, 20, 0, 0, "Abe"),
    ],
    "legacy_summary_audit": [
        (1, "2023-12", "Revenue", Decimal("25.004"), None, 40, None, 15),
        (1, "2024-01", "Central", None, "blank", 0, None, None),
        (1, "2024-01", "Top Rep", None, "Ada", None, "Ben", None),
    ],
    "revenue_bridge": [
        (1, "2023-12", 25, 15, -10, -10, 0, 0, 20),
        (1, "2024-01", 35, 0, -5, 0, 1, 0, 31),
    ],
    "short_fill_rows": [(1, "2023-12", Decimal("25.004"), 3, 1, 15)],
    "rep_restatement": [
        (1, "2023-12", "S1", 10, 10, 0, 2, 1),
        (1, "2023-12", "S2", 30, 10, -20, 1, 1),
        (1, "2024-01", "S1", 12, 12, 0, 2, 2),
        (1, "2024-01", "S2", 20, 16, -4, 1, 1),
        (1, "2024-01", "S3", 3, 3, 0, 3, 3),
        (1, "2024-04", "S1", 0, 0, 0, 1, 1),
        (2, "2023-12", "S1", 10, 10, 0, 1, 1),
        (2, "2024-01", "S1", 20, 16, -4, 1, 1),
    ],
    "consolidated_summary": [
        ("2023-12", 2, 30, 8, 2, 15, 20, 10, None, 1, "Ada", 30, None),
        ("2024-01", 2, 47, 18, 3, Decimal("15.67"), 28, 16, None, 1, "Ben", 47, 17),
        ("2024-04", 1, None, 1, 0, None, None, None, None, None, None, 47, None),
    ],
    "revenue_rollup": [
        ("all", None, None, None, 9, 27, 77, 4),
        ("month", "2023-12", None, None, 3, 8, 30, 2),
        ("month", "2024-01", None, None, 5, 18, 47, 3),
        ("month", "2024-04", None, None, 1, 1, None, 0),
        ("region", "2023-12", "North", None, 2, 3, 20, 2),
        ("region", "2023-12", "South", None, 1, 5, 10, 1),
        ("region", "2024-01", "North", None, 2, 8, 28, 2),
        ("region", "2024-01", "South", None, 1, 2, 16, 0),
        ("region", "2024-01", None, None, 2, 8, 3, 2),
        ("region", "2024-04", "North", None, 1, 1, None, 0),
        ("category", "2023-12", "North", "Pots", 2, 3, 20, 2),
        ("category", "2023-12", "South", "Pots", 1, 5, 10, 1),
        ("category", "2024-01", "North", "Pots", 2, 8, 28, 2),
        ("category", "2024-01", "South", "Pots", 1, 2, 16, 0),
        ("category", "2024-01", None, "Pots", 1, 1, 3, 1),
        ("category", "2024-01", None, None, 1, 7, None, 1),
        ("category", "2024-04", "North", None, 1, 1, None, 0),
    ],
    "stale_price_ranking": [
        (2024, 1, "POT", 9, 1, 9, 2),
        (2024, 2, "HOE", 4, -4, 2, 1),
    ],
    "price_list_conflicts": [
        (1, "POT", 2, 1, 0, 0, 3, 2),
        (1, "HOE", 3, 0, 1, 1, 10, 10),
    ],
    "invoice_conflicts": [
        (1, "A-1", 3, 2, 1, 2, 0, date(2023, 12, 30)),
        (1, "A-2", 2, 1, 2, 2, 1, date(2024, 1, 2)),
    ],
    "missing_months": [(1, "2024-02", True, 0), (1, "2024-03", False, 2)],
    "cross_book_copies": [
        (1, "2024-01", 2, DUPLICATE_LINE_HASH, "A-2", 2, 1),
        (2, "2024-01", 7, DUPLICATE_LINE_HASH, "A-2", 2, 1),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tables):
    drop_files = [
        drop(1, b"", "2024-03.csv"),
        drop(2, b"", "2024-03.csv"),
        drop(3, b"", "2024-02.CSV"),
    ]
    source_dir = tables(
        pasted_lines=LINES,
        price_rows=PRICES,
        rep_rows=REPS,
        summary_rows=MANUAL_SUMMARY,
        drop_files=drop_files,
    )
    return run_queries_concurrently(
        spark, source_dir, map(catalogue.QUERIES.get, EXPECTED)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(
        [tuple(row.values()) for row in results[name].result().to_pylist()],
        EXPECTED[name],
    )


def test_finds_invoice_number_gaps(spark, tables):
    max_number = 10**18 - 1
    valid_invoices = {
        1: "A-007",
        2: "A-7",
        3: "A-8",
        4: "A-8",
        5: "A-11",
        6: "A-011",
        7: "A-2000000",
        8: "0",
        9: str(max_number),
    }
    non_sequence_invoices = [
        None,
        "A-",
        "a-9",
        "A-9 ",
        "A-9\n",
        "A-" + "0" * 18 + "9",
        "A-٩",
    ]
    lines = [
        make_line(day, f"2024-03-{day:02}", invoice)
        for day, invoice in valid_invoices.items()
    ]
    lines += [
        make_line(row, invoice=invoice)
        for row, invoice in enumerate(non_sequence_invoices, 20)
    ]
    lines += [make_line(2, invoice="A-9", book=2)]
    assert_same_rows(
        quality.invoice_number_gaps(spark, tables(pasted_lines=lines)),
        [
            (1, "A-", 9, 10, 2, date(2024, 3, 4), date(2024, 3, 5)),
            (1, "A-", 12, 1_999_999, 1_999_988, date(2024, 3, 6), date(2024, 3, 7)),
            (
                1,
                "",
                1,
                max_number - 1,
                max_number - 1,
                date(2024, 3, 8),
                date(2024, 3, 9),
            ),
        ],
    )


def test_quantiles_preserve_decimal_precision_for_large_invoice(spark, tables):
    source_dir = tables(
        pasted_lines=[make_line(2, qty=2_000_000_001)],
        price_rows=[make_price(2, "99999999.99")],
    )
    invoice_total = 2_000_000_001 * Decimal("99999999.99")
    assert collect_rows(reports.approx_invoice_quantiles(spark, source_dir)) == [
        ("2024-03", 1, invoice_total, invoice_total, invoice_total)
    ]
