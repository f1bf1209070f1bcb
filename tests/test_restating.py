"""Test that merge, restate, build and streaming jobs run in sequence on one warehouse match a full rebuild."""

import pytest

from depotbooks.layout import PRICE_COLUMNS
from depotbooks.operators import joins
from depotbooks.operators.quality import FACT, SUMMARY
from depotbooks.plans.build import CHECK_RESULTS, BLOCKED_BOOKS, build_marts
from depotbooks.plans.price_edits import merge_price_edits, restate_months
from depotbooks.sinks.warehouse import Warehouse
from depotbooks.sources.tables import PRICE_EDITS, PRICES, read_table
from depotbooks.streaming.feeds import replay_table
from depotbooks.streaming.prices import maintain_price_windows
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_edit,
    make_line,
    make_price,
    make_rep,
    collect_rows,
)

# Book 2 has no price for HOE, and book 4 has no rep. The edits raise two prices in book 1, insert the missing
# price in book 2, delete the price in book 3 and update the price in book 4.
BOOKS = {
    "pasted_lines": [
        *(make_line(2, book=book) for book in (1, 2, 3, 4)),
        *(make_line(3, product="HOE", book=book) for book in (1, 2)),
    ],
    "rep_rows": [make_rep(2, book=book) for book in (1, 2, 3)],
}
STARTING_PRICES = [
    *(make_price(2, "2.00", book=book) for book in (1, 2, 3, 4)),
    make_price(3, "7.00", code="HOE"),
]
EDITS = [
    make_edit(1, 2, "5.00"),
    make_edit(2, 3, "9.00", code="HOE"),
    make_edit(3, 3, "1.00", code="HOE", book=2),
    make_edit(4, 2, None, None, cleared=True, book=3),
    make_edit(5, 2, "3.00", book=4),
]


@pytest.fixture(scope="module")
def source(tables):
    return tables(**BOOKS, price_rows=STARTING_PRICES, price_edits=EDITS)


@pytest.fixture(scope="module")
def rebuilt(tables, source):
    return tables(
        **BOOKS,
        price_rows=run_sql_definition(
            source, "merge_price_edits", ", ".join(PRICE_COLUMNS)
        ),
    )


@pytest.fixture
def edits(spark, source):
    return read_table(spark, source, PRICE_EDITS).where


def assert_marts_equal(spark, output_dir, rebuilt_dir, books=(1, 2, 3, 4)):
    for table, query_name in {
        FACT: "fact_sales_lines",
        SUMMARY: "monthly_summary",
    }.items():
        expected = [
            row
            for row in run_sql_definition(rebuilt_dir, query_name)
            if row[0] in books
        ]
        assert_same_rows(Warehouse(spark, output_dir).read(table), expected)


def test_restate_then_merge_then_restate_matches_full_rebuild(
    spark, source, rebuilt, edits, output
):
    restate_months(spark, source, edits("edit_id = 1"), output)
    merge_price_edits(spark, source, edits("edit_id > 1"), output)
    restated_df = restate_months(spark, source, edits("false"), output)
    assert_same_rows(
        collect_rows(restated_df, "book_id", "change"),
        [(1, 2), (2, 1), (3, -2), (4, 1)],
    )
    assert_marts_equal(spark, output, rebuilt)


def test_restate_after_build_revalidates_affected_books(
    spark, source, rebuilt, edits, output
):
    build_marts(spark, source, output)
    assert collect_rows(
        restate_months(spark, source, edits("true"), output), "book_id", "change"
    ) == [(1, 5)]
    assert_marts_equal(spark, output, rebuilt, books=(1, 2))
    assert_same_rows(
        collect_rows(Warehouse(spark, output).read(BLOCKED_BOOKS), "book_id"),
        [(3,), (4,)],
    )
    assert_same_rows(
        Warehouse(spark, output).read(CHECK_RESULTS),
        run_sql_definition(rebuilt, "dq_gate"),
    )


def test_merge_then_stream_matches_full_rebuild(spark, source, rebuilt, edits, output):
    merge_price_edits(spark, source, edits("edit_id < 3"), output)
    edits_stream = replay_table(spark, source, PRICE_EDITS, batches=1)
    prices_df = read_table(spark, source, PRICES)
    assert_same_rows(
        maintain_price_windows(edits_stream, prices_df, output),
        run_sql_definition(rebuilt, "price_windows"),
    )


def test_edits_are_reapplied_after_prices_are_reloaded(spark, source, edits, output):
    merge_price_edits(spark, source, edits("true"), output)
    with Warehouse(spark, output).release() as release:
        release.write(PRICES, read_table(spark, source, PRICES))
    assert_same_rows(
        merge_price_edits(spark, source, edits("true"), output),
        run_sql_definition(source, "merge_price_edits"),
    )


def test_restate_avoids_shuffling_line_key_and_is_exact_with_saturated_bloom_filter(
    spark, tables, exchanges, monkeypatch, output
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    books = range(1, 41)
    source_dir = tables(
        pasted_lines=[
            make_line(2, day, book=book)
            for book in books
            for day in ("2024-03-05", "2024-04-05")
        ],
        price_rows=[make_price(2, "2.00", book=book) for book in books],
        price_edits=[
            make_edit(book, 3, "5.00", "2024-04-01", book=book) for book in books
        ],
    )
    restated_df = restate_months(
        spark, source_dir, read_table(spark, source_dir, PRICE_EDITS), output
    )
    assert_same_rows(
        collect_rows(restated_df, "book_id", "month", "change"),
        [(book, "2024-04", 3) for book in books],
    )
    snapshot = Warehouse(spark, output).current()
    assert_same_rows(
        collect_rows(snapshot.read(FACT), "month", "revenue"),
        [("2024-03", 2), ("2024-04", 5)] * len(books),
    )
    assert_same_rows(
        collect_rows(snapshot.read(FACT), "line_key"),
        run_sql_definition(source_dir, "fact_sales_lines", "line_key"),
    )
    _, patch_dir = (folder for folder in snapshot.folders() if f"/{FACT}/" in folder)
    assert set(collect_rows(spark.read.parquet(patch_dir), "month")) == {("2024-04",)}
    assert exchanges and not any("line_key" in columns for _, columns in exchanges)
