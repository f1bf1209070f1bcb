"""Extract the manually entered figures from each book's Summary tab."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by, posexplode

from depotbooks.functions.periods import month_label
from depotbooks.layout import BOOK_MONTH_KEY, MEASURES, SUMMARY_HEADER
from depotbooks.operators.joins import lookup


def summary_headers(summary_rows: DataFrame) -> DataFrame:
    """Find each book's ``header_row``: the first row starting with the nine exact headers, after any title rows."""
    is_header = F.slice("cells.text", 1, len(SUMMARY_HEADER)) == lit(
        list(SUMMARY_HEADER)
    )
    return (
        summary_rows.filter(is_header)
        .groupBy("book_id")
        .agg(F.min("source_row").alias("header_row"))
    )


def books_without_header(books: DataFrame, summary_rows: DataFrame) -> DataFrame:
    """Return the ``books`` that cannot be reconciled because their Summary is missing or has no header."""
    return (
        books.select("book_id")
        .distinct()
        .join(summary_headers(summary_rows), "book_id", "left_anti")
    )


def reported_rows(summary_rows: DataFrame) -> DataFrame:
    """Return the rows below the header with their ``cells``, keeping the last row per book and ``label``."""
    labelled = summary_rows.withColumn("label", expr("get(cells, 0).text")).filter(
        "label != ''"
    )
    return (
        lookup(
            labelled,
            summary_headers(summary_rows),
            ["book_id"],
            "left_semi",
            where="source_row > header_row",
        )
        .groupBy("book_id", "label")
        .agg(
            F.max("source_row").alias("source_row"),
            max_by("cells", "source_row").alias("cells"),
        )
    )


def reported_cells(summary_rows: DataFrame) -> DataFrame:
    """Unpivot the reported figures to eight rows per label, each holding a number, text or neither."""
    return (
        reported_rows(summary_rows)
        .select("*", posexplode(lit(list(MEASURES))).alias("position", "measure"))
        .selectExpr(
            "book_id",
            "label",
            "measure",
            "source_row",
            "get(cells, position + 1).num AS reported_num",
            "get(cells, position + 1).text AS reported_text",
        )
    )


def reported_revenues(summary_rows: DataFrame) -> DataFrame:
    """Return the labels that have a numeric Revenue cell, with its value as ``reported``."""
    revenue_expr = f"get(cells, {SUMMARY_HEADER.index('Revenue')}).num AS reported"
    return (
        reported_rows(summary_rows)
        .selectExpr("book_id", "label", revenue_expr)
        .filter("reported IS NOT NULL")
    )


def with_reported_revenue(months: DataFrame, summary_rows: DataFrame) -> DataFrame:
    """Add the ``reported`` revenue to ``months``, dropping months without a numeric Revenue cell."""
    labelled = months.withColumn("label", month_label("month"))
    return labelled.join(reported_revenues(summary_rows), ["book_id", "label"]).drop(
        "label"
    )


def find_unmatched_periods(lines: DataFrame, summary_rows: DataFrame) -> DataFrame:
    """Find labels that have lines but no Summary row ('new'), or a Summary row but no lines ('reported_only')."""
    computed_periods = (
        lines.select(*BOOK_MONTH_KEY)
        .distinct()
        .join(summary_headers(summary_rows), "book_id", "left_semi")
        .withColumn("label", month_label("month"))
    )
    return (
        computed_periods.join(reported_rows(summary_rows), ["book_id", "label"], "full")
        .filter("month IS NULL OR source_row IS NULL")
        .selectExpr(
            "book_id",
            "label",
            "if(month IS NULL, 'reported_only', 'new') AS side",
            "month",
        )
    )
