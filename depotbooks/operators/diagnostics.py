"""Diagnostic reports that detail the issues in a book, beyond the pass/fail results of the data quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, min_by

from depotbooks.functions.periods import (
    first_day_of_month,
    extract_month_from_name,
    month_label,
    month_of,
)
from depotbooks.layout import BOOK_MONTH_KEY, DROP_FILE_PATTERN
from depotbooks.operators.marts import priced_lines
from depotbooks.operators.pricing import PRODUCT_KEY, stage_prices
from depotbooks.operators.repeats import real_lines
from depotbooks.operators.reported import reported_rows
from depotbooks.operators.running import preceding_max, row_stripe


def unpriced_lines(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate the deduplicated lines that have no effective price, by product and reason."""
    reason_expr = """CASE WHEN product_code IS NULL THEN 'no_code'
                     WHEN NOT is_listed THEN 'unknown_code'
                     WHEN price_row IS NULL THEN 'before_first_price'
                     ELSE 'blank_price' END AS reason"""
    return (
        priced_lines(lines, prices)
        .filter("unit_price IS NULL AND NOT is_repeat_paste")
        .groupBy(*PRODUCT_KEY, expr(reason_expr))
        .agg(
            count("*").alias("lines"),
            F.sum("qty").alias("units"),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
        )
    )


def price_list_conflicts(prices: DataFrame) -> DataFrame:
    """Find products whose price rows are out of date order, share an effective date or have a null price."""
    staged_prices = stage_prices(prices).filter("product_code IS NOT NULL")
    stats_by_date = (
        preceding_max(
            staged_prices,
            PRODUCT_KEY,
            row_stripe(),
            ["source_row"],
            {"effective_from": "latest_above"},
        )
        .groupBy(*PRODUCT_KEY, "effective_from")
        .agg(
            count("*").alias("versions"),
            expr("count_if(effective_from < latest_above) AS out_of_order"),
            expr("count_if(unit_price IS NULL) AS blank_prices"),
            F.min("source_row").alias("first_row"),
            min_by("unit_price", "source_row").alias("opening_price"),
        )
    )
    return (
        stats_by_date.groupBy(*PRODUCT_KEY)
        .agg(
            F.sum("versions").alias("versions"),
            F.sum("out_of_order").alias("out_of_order"),
            expr("count_if(versions > 1) AS shared_dates"),
            F.sum("blank_prices").alias("blank_prices"),
            min_by("opening_price", "first_row").alias("first_row_price"),
            min_by("opening_price", "effective_from").alias("legacy_price"),
        )
        .filter("out_of_order + shared_dates + blank_prices > 0")
    )


def invoice_conflicts(lines: DataFrame) -> DataFrame:
    """Find invoices whose deduplicated lines repeat a product or have conflicting dates, customers or reps."""
    invoice_key = ("book_id", "invoice")
    value_counts = (
        real_lines(lines)
        .filter("invoice IS NOT NULL")
        .selectExpr(
            *invoice_key,
            "sale_date",
            """stack(4, 'date', string(sale_date), 'customer', customer, 'rep', rep_code, 'product', product_code)
               AS (field, value)""",
        )
        .groupBy(*invoice_key, "field", "value")
        .agg(count("*").alias("uses"), F.min("sale_date").alias("first_sale"))
    )
    return (
        value_counts.filter("value IS NOT NULL AND (field != 'product' OR uses > 1)")
        .groupBy(*invoice_key)
        .agg(
            expr("sum(uses) FILTER (WHERE field = 'date') AS lines"),
            expr("count_if(field = 'date') AS dates"),
            expr("count_if(field = 'customer') AS customers"),
            expr("count_if(field = 'rep') AS reps"),
            expr("count_if(field = 'product') AS doubled_products"),
            F.min("first_sale").alias("first_sale"),
        )
        .filter("dates > 1 OR customers > 1 OR reps > 1 OR doubled_products > 0")
    )


def missing_months(
    lines: DataFrame, summary_rows: DataFrame, drop_files: DataFrame
) -> DataFrame:
    """Find months with no lines between a book's first and last, with a reported-total flag and delivery count."""
    loaded_months = (
        lines.select(*BOOK_MONTH_KEY)
        .distinct()
        .groupBy("book_id")
        .agg(collect_list(first_day_of_month("month")).alias("held"))
    )
    missing_months_expr = "array_except(sequence(array_min(held), array_max(held), INTERVAL 1 MONTH), held)"
    gaps = (
        loaded_months.selectExpr("book_id", f"explode({missing_months_expr}) AS day")
        .withColumn("month", month_of(col("day")))
        .withColumn("label", month_label("month"))
    )
    delivery_counts = drop_files.groupBy(
        "book_id",
        extract_month_from_name(col("file_name"), DROP_FILE_PATTERN).alias("month"),
    ).count()
    return (
        gaps.join(reported_rows(summary_rows), ["book_id", "label"], "left")
        .join(delivery_counts, list(BOOK_MONTH_KEY), "left")
        .selectExpr(
            *BOOK_MONTH_KEY,
            "source_row IS NOT NULL AS is_reported",
            "coalesce(count, 0) AS deliveries",
        )
    )
