"""Consolidated head-office reports across all books."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
    xxhash64,
    year,
)

from depotbooks.functions.money import to_money, money_or_zero
from depotbooks.functions.periods import first_day_of_month, year_of
from depotbooks.layout import BOOK_MONTH_KEY, REGION_COLUMNS
from depotbooks.operators.joins import lookup
from depotbooks.operators.marts import (
    aggregate_monthly_metrics,
    rollup_aggregates,
    with_label_and_average,
)
from depotbooks.sinks.scratch import materialize

# 2^14 registers per HyperLogLog sketch give a standard error of about 0.8%.
SKETCH_BITS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 5_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def consolidated_summary(fact: DataFrame) -> DataFrame:
    """Build the monthly Summary across all books, with year-to-date revenue and month-over-month change.

    Invoice numbers and rep names are scoped to a book, so the per-book metrics can be rolled up directly.
    """
    top_rep_expr = "min(struct(-top_rep_revenue, book_id, top_rep)) FILTER (WHERE top_rep IS NOT NULL) AS best"
    monthly_totals = (
        aggregate_monthly_metrics(fact)
        .groupBy("month")
        .agg(count("*").alias("books"), *rollup_aggregates(), expr(top_rep_expr))
    )
    # A copy of each month sorts just before the next month, so January's lag finds December in its year partition.
    day = add_months(first_day_of_month("month"), col("months_on"))
    year_window = Window.partitionBy(year("day")).orderBy("day", desc("months_on"))
    previous_revenue = when(
        lag("day").over(year_window) == col("day"), lag("revenue").over(year_window)
    )
    ytd_revenue = F.sum(when(col("months_on") == 0, col("revenue"))).over(year_window)
    metric_columns = (
        "books",
        "revenue",
        "units",
        "invoices",
        "avg_invoice",
        *REGION_COLUMNS.values(),
    )
    return (
        with_label_and_average(monthly_totals)
        .selectExpr("*", "explode(array(0, 1)) AS months_on")
        .withColumn("day", day)
        .withColumns(
            {
                "year_to_date": money_or_zero(ytd_revenue),
                "change": to_money(col("revenue") - previous_revenue),
            }
        )
        .filter("months_on = 0")
        .selectExpr(
            "month",
            *metric_columns,
            "best.book_id AS top_book_id",
            "best.top_rep",
            "year_to_date",
            "change",
        )
    )


def revenue_rollup(fact: DataFrame) -> DataFrame:
    """Roll up lines, units, revenue and invoices by month, region and category, naming each subtotal in ``level``.

    Sums are rolled up from the finest grain. Each invoice is reduced to one row listing the few groups it has
    lines in, and is counted once per distinct subtotal of those groups.
    """
    group_key = struct("month", "region", "category").alias("finest")
    lines = materialize(fact.select(group_key, "book_id", "invoice", "qty", "revenue"))
    group_totals = lines.groupBy(array("finest").alias("groups")).agg(
        count("*").alias("lines"),
        F.sum("qty").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    invoiced_lines = lines.filter("invoice IS NOT NULL")
    invoices = invoiced_lines.groupBy("book_id", "invoice").agg(
        collect_set("finest").alias("groups")
    )
    subtotals_expr = """array_distinct(flatten(transform(groups, finest -> array(
        struct('category' AS level, finest.month AS month, finest.region AS region, finest.category AS category),
        struct('region' AS level, finest.month AS month, finest.region AS region, string(NULL) AS category),
        struct('month' AS level, finest.month AS month, string(NULL) AS region, string(NULL) AS category),
        struct('all' AS level, string(NULL) AS month, string(NULL) AS region, string(NULL) AS category)))))"""
    return (
        group_totals.unionByName(invoices, allowMissingColumns=True)
        .selectExpr("*", f"inline({subtotals_expr})")
        .groupBy("level", "month", "region", "category")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            to_money(F.sum("revenue")).alias("revenue"),
            count("invoice").alias("invoices"),
        )
    )


def stale_price_ranking(stale_detail: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each year's ``top_n`` catalogue products by absolute revenue misstatement from stale prices."""
    rank_window = Window.partitionBy("year").orderBy(desc("misstated"), "product_code")
    return (
        stale_detail.groupBy(year_of("month").cast("int").alias("year"), "product_code")
        .agg(
            to_money(F.sum(F.abs("revenue_effect"))).alias("misstated"),
            to_money(F.sum("revenue_effect")).alias("net_effect"),
            F.sum("qty").alias("units"),
            count_distinct("book_id").alias("books"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "year", "place", "product_code", "misstated", "net_effect", "units", "books"
        )
    )


def estimate_distinct_counts(lines: DataFrame) -> DataFrame:
    """Estimate distinct invoice and customer counts per month, per year and overall.

    HyperLogLog sketches are built once, per month, then merged for the yearly and overall counts.
    """

    def build_sketch(column: str) -> Column:
        return hll_sketch_agg(
            when(isnotnull(column), xxhash64("book_id", column)), SKETCH_BITS
        )

    def estimate_cardinality(sketch_col: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_col)).alias(sketch_col)

    return (
        lines.groupBy("month")
        .agg(
            count("*").alias("lines"),
            build_sketch("invoice").alias("invoices"),
            build_sketch("customer").alias("customers"),
        )
        .withColumn("period", explode(array("month", year_of("month"), lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("lines").alias("lines"),
            estimate_cardinality("invoices"),
            estimate_cardinality("customers"),
        )
    )


def estimate_invoice_quantiles(priced_lines: DataFrame) -> DataFrame:
    """Estimate the monthly median and upper quantiles of invoice value from deduplicated lines with ``revenue``.

    The sketch stores doubles, which lose cent precision on very large values, so each estimate is snapped to the
    nearest actual invoice value.
    """
    invoice_totals = materialize(
        priced_lines.filter("invoice IS NOT NULL AND unit_price IS NOT NULL")
        .groupBy(*BOOK_MONTH_KEY, "invoice")
        .agg(F.sum("revenue").alias("value"))
        .select("month", "value")
    )
    approx_quantiles = percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    ).alias("estimates")
    nearest_value_exprs = (
        expr(f"min(struct(abs(value - estimates[{index}]), value)).value AS {name}")
        for index, name in enumerate(QUANTILES)
    )
    with_estimates = lookup(
        invoice_totals,
        invoice_totals.groupBy("month").agg(approx_quantiles),
        ["month"],
        "inner",
    )
    return with_estimates.groupBy("month").agg(
        count("*").alias("invoices"), *nearest_value_exprs
    )
