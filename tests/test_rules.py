"""Test business rules on cases small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr

from depotbooks.functions.cells import parse_decimal
from depotbooks.functions.money import average_money
from depotbooks.operators.components import connected_components
from depotbooks.operators.marts import build_enriched_lines, monthly_summary
from depotbooks.operators.quality import gate
from depotbooks.queries import ingest, models, quality, reconciliation, reports
from depotbooks.sinks.scratch import materialize
from depotbooks.sources import drops
from depotbooks.sources.tables import read_raw
from tests.support import (
    assert_same_rows,
    make_csv_bytes,
    drop,
    make_line,
    make_price,
    make_rep,
    collect_rows,
    run_queries_concurrently,
    summary,
)


def make_summary_row(label, revenue, units=4, north=None, top_rep="Ada"):
    return label, revenue, units, 1, north or revenue, north or revenue, 0, 0, top_rep


@pytest.fixture(scope="module")
def story(spark, tables):
    """Reconcile one book selling four pots a month at 2.00, then 2.50 from 15 July, then 1.50 from September."""
    sale_dates = [f"2024-{month:02}-15" for month in (1, 2, 3, 4, 5, 6, 7, 9, 10)]
    source_dir = tables(
        pasted_lines=[make_line(2, day, qty=4) for day in sale_dates]
        + [make_line(9, "2024-07-15", qty=4)],
        price_rows=[
            make_price(2, "2.00"),
            make_price(3, "2.50", "2024-07-15"),
            make_price(4, "1.50", "2024-09-01"),
        ],
        rep_rows=[make_rep(2)],
        summary_rows=summary(
            make_summary_row("Jan 2024", 8),
            make_summary_row("Feb 2024", 8.005),
            make_summary_row("Mar 2024", 8.006, north=8),
            make_summary_row("Apr 2024", 8, units=5),
            make_summary_row("May 2024", "8.00", north=8),
            make_summary_row("Jun 2024", 80, north=8),
            make_summary_row("Jul 2024", 16, units=8),
            make_summary_row("Aug 2024", 8),
            make_summary_row("Sep 2024", 8),
        ),
    )
    queries = (
        reconciliation.recon_status,
        reconciliation.recon_headline,
        reports.report_evidence,
    )
    return {
        name: future.result().to_pylist()
        for name, future in run_queries_concurrently(spark, source_dir, queries).items()
    }


@pytest.mark.parametrize(
    ("month", "status", "cells", "gap", "repeat_effect", "price_effect"),
    [
        pytest.param(
            "01", "match", 0, 0, 0, 0, id="a region without sales equals a typed zero"
        ),
        pytest.param("02", "match", 0, 0, 0, 0, id="half a cent is no difference"),
        pytest.param(
            "03",
            "unexplained",
            1,
            Decimal("-0.01"),
            0,
            0,
            id="more than half a cent is",
        ),
        pytest.param("04", "explained", 1, 0, 0, 0, id="only revenue needs explaining"),
        pytest.param(
            "05",
            "explained",
            1,
            0,
            0,
            0,
            id="a number stored as text differs without a gap",
        ),
        pytest.param(
            "06", "unexplained", 1, -72, 0, 0, id="a typing slip has no cause"
        ),
        pytest.param(
            "07",
            "explained",
            4,
            -6,
            -8,
            2,
            id="a repeat is valued at the old price only",
        ),
        pytest.param("09", "explained", 3, -2, 0, -2, id="a missed price cut"),
        pytest.param("10", "new", 0, 0, 0, 0, id="a month never typed has no causes"),
    ],
)
def test_monthly_reconciliation_status(
    story, month, status, cells, gap, repeat_effect, price_effect
):
    (row,) = (row for row in story["recon_status"] if row["month"] == f"2024-{month}")
    assert (row["status"], row["differing_cells"], row["revenue_gap"]) == (
        status,
        cells,
        gap,
    )
    assert (row["repeat_effect"], row["price_effect"]) == (repeat_effect, price_effect)


def test_headline_totals_effects_by_sign_and_excludes_months_without_lines(story):
    expected_metrics = {
        "overstated": 10,
        "understated": 2,
        "months_matched": 2,
        "months": 9,
    }
    assert {"scope": "all", "book_id": None, **expected_metrics} in story[
        "recon_headline"
    ]


def test_evidence_lists_duplicate_rows_and_stale_prices(story):
    july_rows = (row for row in story["report_evidence"] if row["month"] == "2024-07")
    assert sorted((row["line_number"], row["evidence"]) for row in july_rows) == [
        (1, "Raw - 2024-07, rows 9-9 repeat earlier lines exactly"),
        (2, "POT Clay pot: 4 sold at 2.00 instead of 2.50"),
    ]


def test_as_of_join_handles_long_price_history(spark, tables):
    sale_dates = [
        date.fromordinal(date(1969, 10, 1).toordinal() + offset).isoformat()
        for offset in range(500)
    ]
    change_offsets = [*range(3, 200), 330, 331]
    source_dir = tables(
        pasted_lines=[make_line(offset, day) for offset, day in enumerate(sale_dates)],
        price_rows=[
            make_price(row, f"{offset}.00", sale_dates[offset])
            for offset in change_offsets
            for row in (offset, offset + 1000)
        ],
    )
    expected = [
        (offset, max((c + 1000 for c in change_offsets if c <= offset), default=None))
        for offset in range(500)
    ]
    assert_same_rows(
        collect_rows(models.price_as_of(spark, source_dir), "source_row", "price_row"),
        expected,
    )


def test_extreme_quantities_and_prices_preserve_precision(spark, tables):
    lines = [make_line(row, invoice=str(row), qty=-(2**31)) for row in (2, 3)] + [
        make_line(4, invoice="3", qty=-(2**31))
    ]
    max_price = "99999999.99"
    source_dir = tables(
        pasted_lines=lines,
        price_rows=[make_price(2, max_price)],
        summary_rows=summary(make_summary_row("Mar 2024", 0)),
    )
    line_revenue = -(2**31) * Decimal(max_price)
    assert collect_rows(
        reconciliation.recon_status(spark, source_dir), "revenue_gap", "repeat_effect"
    ) == [(2 * line_revenue, -line_revenue)]


def test_quality_checks_detect_missing_lines_and_corrupted_summary(spark, tables):
    lines = [make_line(2, book=book) for book in (1, 2, 3, 4)]
    raw = read_raw(
        spark,
        tables(
            pasted_lines=lines,
            price_rows=[make_price(2, "2.00", book=book) for book in (1, 2, 3, 4)],
        ),
    )
    enriched_df = materialize(build_enriched_lines(raw))
    altered_df = monthly_summary(enriched_df).withColumn(
        "revenue", expr("revenue + if(book_id = 2, 0.01, 0)")
    )
    duplicated_df = materialize(altered_df.union(altered_df.filter("book_id = 3")))
    results_df = gate(raw, enriched_df.filter("book_id != 1"), duplicated_df)
    failed_df = results_df.filter(
        "failures > 0 AND test NOT IN ('not_null', 'relationships')"
    )
    assert_same_rows(
        collect_rows(failed_df, "book_id", "test"),
        [(1, "line_accounting"), (2, "summary_adds_up"), (3, "unique")],
    )


def test_average_money_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = [
        ("2.01", 2, "1.01"),
        ("-2.01", 2, "-1.01"),
        ("2009999999.99", 2_000_000_000, "1.00"),
        ("5.00", 0, None),
    ]
    totals_df = spark.createDataFrame(
        [(Decimal(total), n) for total, n, _ in cases], "total decimal(31,2), n bigint"
    )
    assert collect_rows(totals_df, average_money(col("total"), col("n"))) == [
        (mean and Decimal(mean),) for *_, mean in cases
    ]


def test_parse_decimal_rounds_prices_to_cents(spark):
    cases = {
        "3.1800000000000002": "3.18",
        "2.675": "2.68",
        "-0.005": "-0.01",
        "0.00499": "0.00",
        "+.5e1": "5.00",
        "7.": "7.00",
        "1e-999999999": "0.00",
        "1." + "0" * 60 + "1": "1.00",
        "99999999.994": "99999999.99",
        "99999999.995": None,
        "1e999999999": None,
        "1,200": None,
        "on request": None,
        "NaN": None,
    }
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(
            collect_rows(
                input_df, "text", expr(parse_decimal("text", 10, 2)).cast("string")
            )
        )
        == cases
    )


def test_chunked_csv_scan_preserves_record_numbers_and_long_fields(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(drops, "RECORDS_PER_CHUNK", 4)
    customer = 'a "b",\r\n' * 15_000
    records = [
        () if number % 5 == 0 else ("2024-04-02", number, customer)
        for number in range(2, 15)
    ]
    scanned_df = ingest.scan_csv_drops(
        spark, tables(drop_files=[drop(1, make_csv_bytes(*records))])
    ).filter("source_row > 1")
    expected = [(record[1], str(record[1]), True) for record in records if record]
    assert_same_rows(
        collect_rows(scanned_df, "source_row", "cell_b", col("cell_c") == customer),
        expected,
    )


def test_name_grouping_compares_full_names_and_matches_transitively(spark, tables):
    long_name = "Garden supplies " * 130
    groups = [
        [long_name + "x", long_name + "y", long_name],
        ["a" + long_name[1:1000] + "b" + long_name[1001:] + "zz"],
        ["Fern", "FERNS", "fern’s", "fern’", "tern’"],
        ["Fren"],
    ]
    names = [name for group in groups for name in [group[0], *group]]
    source_dir = tables(
        pasted_lines=[make_line(row, customer=name) for row, name in enumerate(names)]
    )
    actual = collect_rows(
        quality.customer_name_groups(spark, source_dir),
        "customer",
        "main_spelling",
        "spellings",
    )
    assert_same_rows(
        actual, [(name, group[0], len(group)) for group in groups for name in group]
    )


def test_connected_components_handles_chain_and_hub_spanning_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain = [i * 617 % 1009 for i in range(1009)]
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(5000, 6000)),
        (7000, 7000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    assert_same_rows(
        components_df,
        [(node, 0) for node in range(1, 1009)]
        + [(node, 5000) for node in (*range(5001, 6000), 9000)],
    )
