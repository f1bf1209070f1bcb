"""Test sketch error bounds and model accuracy on held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

from depotbooks.queries import reports, suggestions
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_line,
    make_price,
    read_rows,
    make_rep,
    collect_rows,
    summary,
)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    rows_by_period = defaultdict(list)
    for row in read_rows(data_dir, "pasted_lines"):
        for period in (row[1], row[1][:4], "all"):
            rows_by_period[period].append(row)
    estimates = collect_rows(reports.approx_distinct_invoices(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in estimates],
        [(period, len(rows)) for period, rows in rows_by_period.items()],
    )
    for period, _, *counts in estimates:
        for estimate, column in zip(counts, (5, 6)):
            exact = len(
                {
                    (row[0], row[column])
                    for row in rows_by_period[period]
                    if row[column] is not None
                }
            )
            assert abs(estimate - exact) <= max(2, 0.03 * exact)


def test_approx_invoice_quantiles_are_within_rank_error(spark, data_dir):
    invoice_totals = defaultdict(lambda: defaultdict(Decimal))
    for month, book, invoice, revenue, is_duplicate in run_sql_definition(
        data_dir, "priced_lines", "month, book_id, invoice, revenue, is_repeat_paste"
    ):
        if invoice is not None and revenue is not None and not is_duplicate:
            invoice_totals[month][book, invoice] += revenue
    estimates = collect_rows(reports.approx_invoice_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in estimates],
        [(month, len(invoices)) for month, invoices in invoice_totals.items()],
    )
    for month, count, *quantiles in estimates:
        values = sorted(invoice_totals[month].values())
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99)):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_forecast_beats_naive_baseline_without_data_leakage(spark, sample_dir, tables):
    forecasts = suggestions.forecast_revenue(spark, sample_dir).collect()
    total_error = sum(abs(row.forecast - float(row.actual)) for row in forecasts)
    assert len(forecasts) >= 100
    assert total_error <= 0.7 * float(
        sum(abs(row.last_known - row.actual) for row in forecasts)
    )

    test_months = {row.month for row in forecasts}
    lines, prices, reps = (
        read_rows(sample_dir, name)
        for name in ("pasted_lines", "price_rows", "rep_rows")
    )
    perturbed_lines = [
        (*row[:8], row[8] * (3 if row[1] in test_months else 1), row[9])
        for row in reversed(lines)
    ]
    perturbed_dir = tables(
        pasted_lines=perturbed_lines, price_rows=prices, rep_rows=reps
    )
    rerun_forecasts = collect_rows(
        suggestions.forecast_revenue(spark, perturbed_dir),
        "book_id",
        "month",
        "forecast",
    )
    assert_same_rows(
        rerun_forecasts, [(row.book_id, row.month, row.forecast) for row in forecasts]
    )


def test_forecast_requires_three_months_and_handles_returns(spark, tables):
    quantities = {
        1: (0, 0, 0, 1, 1, 1),
        2: (5, -9, 1, 1, 1, 1),
        3: (None, 1, 1, 1, 1, 1),
    }
    lines = [
        make_line(2, f"2024-{month:02}-01", qty=qty, book=book)
        for book, monthly_quantities in quantities.items()
        for month, qty in enumerate(monthly_quantities, 1)
        if qty is not None
    ]
    folder = tables(
        pasted_lines=lines,
        price_rows=[make_price(2, "2.00", book=book) for book in quantities],
    )
    forecasts = suggestions.forecast_revenue(spark, folder).collect()
    assert_same_rows(
        [(row.book_id, row.last_known) for row in forecasts], [(1, 0), (2, 2)] * 3
    )
    assert all(-10 < row.forecast <= 0 for row in forecasts)


def test_rep_suggestions_meet_accuracy_threshold(spark, sample_dir):
    test_rows = collect_rows(
        suggestions.suggest_reps(spark, sample_dir).filter("role = 'test'"),
        "rep_code",
        "suggested_rep",
    )
    assert len(test_rows) >= 500
    assert sum(actual == suggested for actual, suggested in test_rows) >= 0.85 * len(
        test_rows
    )


def test_rep_suggestions_train_on_earlier_months_only(spark, tables):
    history = [
        ("Fern Yard", "S2"),
        ("Oak Row", "S1"),
        ("Elm Row", "S1"),
        ("Fern Yard", "S9"),
        (None, None),
    ]
    lines = [
        make_line(row, customer=customer, rep=code)
        for row, (customer, code) in enumerate(history, 2)
    ]
    lines += [
        make_line(row, "2024-04-01", customer="FERN  YARD", qty=row, rep="S3")
        for row in (7, 8)
    ]
    lines += [
        make_line(9, "2024-04-01", customer="FERN  YARD", qty=8, rep="S3"),
        make_line(2, rep=None, book=2),
        make_line(3, book=2),
    ]
    reps = [
        make_rep(2),
        make_rep(3),
        make_rep(4, "S2"),
        make_rep(5, "S3"),
        make_rep(6, None),
        make_rep(2, book=2),
    ]
    folder = tables(pasted_lines=lines, rep_rows=reps)
    actual = collect_rows(
        suggestions.suggest_reps(spark, folder), "source_row", "role", "suggested_rep"
    )
    assert_same_rows(
        actual,
        [
            (5, "repair", "S2"),
            (6, "repair", "S1"),
            (7, "test", "S2"),
            (8, "test", "S2"),
        ],
    )


def test_quantity_outliers_include_injected_typos_but_not_bulk_buyers(spark, tables):
    rng = random.Random(3)
    pack_sizes = {"POT": 6, "HOE": 1, "SEED": 20}
    lines = []
    for row in range(3000):
        product, customer = rng.choice(list(pack_sizes)), rng.choice([None, *range(40)])
        qty = (
            pack_sizes[product]
            * rng.choice((1, 2, 2, 3))
            * (8 if customer == 0 else 1)
            * rng.choice((1,) * 30 + (-1, 0))
        )
        name = None if customer is None else f"Yard {customer}"
        lines.append(
            make_line(row, invoice=str(row), customer=name, product=product, qty=qty)
        )
    typos = {
        5000: ("HOE", 22, 2),
        5001: ("POT", 1200, 12),
        5002: ("SEED", 2, 20),
        5003: ("HOE", 987, None),
    }
    lines += [
        make_line(row, customer="Yard 5", product=product, qty=qty)
        for row, (product, qty, _) in typos.items()
    ]
    lines += [
        make_line(5004, product="RARE", qty=9999),
        make_line(5005, product=None, qty=9999),
    ]
    lines += [
        make_line(5006, product="NEW", qty=30),
        make_line(5007, product=None, qty=2),
    ]
    outliers = dict(
        collect_rows(
            suggestions.odd_quantities(spark, tables(pasted_lines=lines)),
            "source_row",
            "suggested_qty",
        )
    )
    assert outliers.keys() == {*typos, 5004, 5005}
    assert all(
        outliers[row] == expected_qty for row, (*_, expected_qty) in typos.items()
    )


def test_injected_cause_ranks_first_for_each_residual(spark, tables):
    # The three line revenues are 20.50, 143.50 and 1,025.00, for a total of 1,189.00.
    reported_totals = {
        "short_fill": 164,
        "line_left_out": 1045.5,
        "line_added_twice": 1332.5,
        "swapped_digits": 1819,
        "stray_cent": 1189.01,
        "wrong_digit": 1169,
        "shifted_point": 11.89,
        "round_amount": 1209,
        "mistyped_total": 777.77,
        "lookup_order": 580,
        "unpriced_lines": 1189,
        "doubled_rep": 1189,
    }
    books = dict(enumerate(reported_totals))
    start_dates = {
        book: "2025-01-01" if kind == "unpriced_lines" else "2024-01-01"
        for book, kind in books.items()
    }
    out_of_order_price = make_price(2, "1.00", "2025-01-01", book=9)
    folder = tables(
        pasted_lines=[
            make_line(row, qty=qty, book=book)
            for book in books
            for row, qty in enumerate((10, 70, 500), 2)
        ],
        price_rows=[
            make_price(3, "2.05", start_dates[book], book=book) for book in books
        ]
        + [out_of_order_price],
        rep_rows=[make_rep(2, book=book) for book in books] + [make_rep(3, book=11)],
        summary_rows=[
            row
            for book, kind in books.items()
            for row in summary(("Mar 2024", reported_totals[kind]), book=book)
        ],
    )
    top_ranked_df = suggestions.unexplained_line_search(spark, folder).filter(
        "place = 1"
    )
    assert_same_rows(
        collect_rows(top_ranked_df, "book_id", "kind", "left_over"),
        [(book, kind, 0) for book, kind in books.items()],
    )


def test_every_unexplained_month_has_a_candidate_cause(spark, data_dir):
    months = run_sql_definition(
        data_dir, "recon_status", "book_id, month, unexplained, status"
    )
    top_ranked_df = suggestions.unexplained_line_search(spark, data_dir).filter(
        "place = 1"
    )
    unexplained = [row[:3] for row in months if row[3] == "unexplained"]
    assert_same_rows(
        collect_rows(top_ranked_df, "book_id", "month", "unexplained"), unexplained
    )
