"""Reproduces the legacy workbook calculations and uses them to explain the manually reported figures.

The legacy rules include duplicate lines, and take price and region from the first row with a matching code.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, lit, rank

from depotbooks.functions.money import TOLERANCE, to_money, money_or_zero
from depotbooks.layout import BOOK_MONTH_KEY, REGION_COLUMNS, SUMMARY_COLUMNS
from depotbooks.operators.joins import lookup
from depotbooks.operators.marts import (
    priced_lines,
    region_revenue_aggregates,
    with_label_and_average,
)
from depotbooks.operators.pricing import price_first_match
from depotbooks.operators.reported import with_reported_revenue
from depotbooks.operators.reps import count_fact_rows, rep_first_match
from depotbooks.operators.running import row_stripe, running_sum
from depotbooks.sinks.scratch import materialize
from depotbooks.sources.tables import RawTables


def first_match_lines(raw: RawTables) -> DataFrame:
    """Return every raw line with the price, revenue and region that the legacy lookup formulas produced."""
    return rep_first_match(price_first_match(raw.lines, raw.prices), raw.reps)


def legacy_summary(raw: RawTables) -> DataFrame:
    """Build the Summary that the legacy formulas would produce with no data entry errors.

    A region without sales gets 0. The top rep is chosen by code, and a tie goes to the code that appears first.
    """
    by_rep_code = (
        price_first_match(raw.lines, raw.prices)
        .groupBy(*BOOK_MONTH_KEY, "rep_code")
        .agg(
            money_or_zero(F.sum("revenue")).alias("revenue"),
            F.sum("qty").alias("units"),
            F.min("source_row").alias("first_row"),
        )
    )
    totals = (
        rep_first_match(by_rep_code, raw.reps)
        .groupBy(*BOOK_MONTH_KEY)
        .agg(
            to_money(F.sum("revenue")).alias("revenue"),
            F.sum("units").alias("units"),
            *region_revenue_aggregates(),
            expr(
                "min_by(rep_name, struct(-revenue, first_row)) FILTER (WHERE rep_row IS NOT NULL) AS top_rep"
            ),
        )
        .withColumns(
            {column: money_or_zero(column) for column in REGION_COLUMNS.values()}
        )
    )
    invoice_counts = raw.lines.groupBy(*BOOK_MONTH_KEY).agg(
        count_distinct("invoice").alias("invoices")
    )
    return with_label_and_average(
        totals.join(invoice_counts, list(BOOK_MONTH_KEY))
    ).select(*SUMMARY_COLUMNS)


def revenue_bridge(raw: RawTables, summary_rows: DataFrame) -> DataFrame:
    """Split each month's variance between reported and computed revenue into five effects that sum to it exactly.

    Data entry errors bridge reported revenue to the formula total. Lookup order bridges that to all lines valued
    at the earliest price. Duplicates and stale prices follow, and the residual is unpriced lines or join fan-out.
    """
    is_stale = "NOT is_repeat_paste AND unit_price != legacy_price"
    by_rep_code = (
        priced_lines(raw.lines, raw.prices)
        .groupBy(*BOOK_MONTH_KEY, "rep_code")
        .agg(
            _sum_where("qty * first_row_price", "by_formulas"),
            _sum_where("qty * legacy_price", "at_earliest"),
            _sum_where("qty * -legacy_price", "repeat_effect", where="is_repeat_paste"),
            _sum_where(
                "qty * (unit_price - legacy_price)", "price_effect", where=is_stale
            ),
            _sum_where("revenue", "computed", where="NOT is_repeat_paste"),
        )
    )
    by_month = (
        count_fact_rows(by_rep_code, raw.reps)
        .groupBy(*BOOK_MONTH_KEY)
        .agg(
            *(
                _sum_where(name, name)
                for name in ("by_formulas", "at_earliest", "repeat_effect")
            ),
            *(
                _sum_where(f"{name} * fact_rows", name)
                for name in ("price_effect", "computed")
            ),
        )
    )
    return (
        with_reported_revenue(by_month, summary_rows)
        .withColumn("reported", to_money(col("reported")))
        .select(
            *BOOK_MONTH_KEY,
            "reported",
            to_money(expr("by_formulas - reported")).alias("typing_effect"),
            to_money(expr("at_earliest - by_formulas")).alias("lookup_order_effect"),
            "repeat_effect",
            "price_effect",
            to_money(
                expr("computed - at_earliest - repeat_effect - price_effect")
            ).alias("other_effect"),
            "computed",
        )
    )


def incomplete_formula_fills(
    lines: DataFrame, prices: DataFrame, summary_rows: DataFrame
) -> DataFrame:
    """Find months whose reported revenue covers only the leading rows because formulas were not fully filled down."""
    priced = price_first_match(lines, prices).select(
        *BOOK_MONTH_KEY, "source_row", "revenue"
    )
    totals = priced.groupBy(*BOOK_MONTH_KEY).agg(
        _sum_where("revenue", "total"), count("*").alias("lines")
    )
    mismatched_months = with_reported_revenue(totals, summary_rows).filter(
        f"abs(reported - total) > {TOLERANCE}"
    )
    return find_fill_cutoffs(priced, materialize(mismatched_months))


def find_fill_cutoffs(priced: DataFrame, months: DataFrame) -> DataFrame:
    """Find the first row at which each month's running ``revenue`` total matches its reported revenue.

    ``months`` provides each month's ``reported`` revenue, its line count in ``lines`` and their revenue in ``total``.
    """
    candidate_lines = lookup(priced, months, BOOK_MONTH_KEY, "inner").withColumn(
        "line", lit(1)
    )
    running_columns = {"revenue": "revenue_so_far", "line": "lines_so_far"}
    return (
        running_sum(
            candidate_lines,
            BOOK_MONTH_KEY,
            row_stripe(),
            ["source_row"],
            running_columns,
        )
        .withColumn("revenue_so_far", to_money(col("revenue_so_far")))
        .filter(f"abs(reported - revenue_so_far) <= {TOLERANCE}")
        .groupBy(*BOOK_MONTH_KEY, "reported")
        .agg(
            F.min("source_row").alias("last_filled_row"),
            expr("max(lines - lines_so_far) AS missed_lines"),
            to_money(expr("min_by(total - revenue_so_far, source_row)")).alias(
                "missed_revenue"
            ),
        )
    )


def rep_restatement(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare each rep code's monthly revenue and rank under the legacy and corrected rules."""
    priced = priced_lines(lines, prices)
    month_window = Window.partitionBy(*BOOK_MONTH_KEY)
    return (
        priced.filter("rep_code IS NOT NULL")
        .groupBy(*BOOK_MONTH_KEY, "rep_code")
        .agg(
            _sum_where("qty * first_row_price", "old_revenue"),
            _sum_where("revenue", "new_revenue", where="NOT is_repeat_paste"),
        )
        .withColumns(
            {
                "change": to_money(expr("new_revenue - old_revenue")),
                "old_rank": rank().over(month_window.orderBy(desc("old_revenue"))),
                "new_rank": rank().over(month_window.orderBy(desc("new_revenue"))),
            }
        )
    )


def _sum_where(amount_expr: str, alias: str, where: str = "true") -> Column:
    return money_or_zero(expr(f"sum({amount_expr}) FILTER (WHERE {where})")).alias(
        alias
    )
