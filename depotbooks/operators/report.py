"""Build the user-facing report tables: the Summary with business headers, the Checks and the evidence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, concat_ws, expr, format_number, row_number, when

from depotbooks.functions.money import format_money, money_or_zero, format_signed_money
from depotbooks.layout import (
    BOOK_MONTH_KEY,
    COUNT_COLUMNS,
    EXPORT_KEY_HEADER,
    MEASURES,
    MONEY_COLUMNS,
    SUMMARY_COLUMNS,
    SUMMARY_HEADER,
)
from depotbooks.operators.reconcile import CAUSES_EXPR

# Default notes in the Checks table for months with no identified cause.
NEW_MONTH_NOTE = "First month produced by the pipeline."
NO_CAUSE_NOTE = "Matches the old workbook."


def report_summary(summary: DataFrame) -> DataFrame:
    """Return the monthly summary for reporting, with null amounts (no sales) replaced by 0."""
    return summary.withColumns(
        {column: money_or_zero(column) for column in MONEY_COLUMNS}
    )


def summary_with_headers(summary: DataFrame) -> DataFrame:
    """Return the report summary with its columns renamed to the business headers."""
    sorted_summary = (
        report_summary(summary)
        .select(*SUMMARY_COLUMNS)
        .sortWithinPartitions(*BOOK_MONTH_KEY)
    )
    return sorted_summary.toDF(*EXPORT_KEY_HEADER, *SUMMARY_HEADER)


def display_summary(summary: DataFrame) -> DataFrame:
    """Format the monthly summary as text (integer counts, money to the cent) and number each book's months."""
    formatted_columns = {column: format_money(column) for column in MONEY_COLUMNS}
    formatted_columns |= {column: format_number(column, 0) for column in COUNT_COLUMNS}
    report_row = (
        row_number()
        .over(Window.partitionBy("book_id").orderBy("month"))
        .alias("report_row")
    )
    return (
        report_summary(summary)
        .withColumns(formatted_columns)
        .select(*BOOK_MONTH_KEY, report_row, "month_label", *MEASURES.values())
    )


def report_checks(findings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each month's status, explanation and any ``extra_columns``. Revenue is set only where it differs."""
    default_note = when(col("is_new"), NEW_MONTH_NOTE).otherwise(NO_CAUSE_NOTE)
    return findings.select(
        *BOOK_MONTH_KEY,
        "month_label",
        "status",
        col("revenue_cell.reported_num").alias("revenue_before"),
        col("revenue_cell.reported_text").alias("revenue_before_text"),
        col("revenue_cell.computed_num").alias("revenue_now"),
        expr("if(revenue_gap = 0, NULL, revenue_gap) AS change"),
        when(_explanation_text() == "", default_note)
        .otherwise(_explanation_text())
        .alias("why"),
        *extra_columns,
    )


def overview(findings: DataFrame) -> DataFrame:
    """Return each month's status, signed revenue change and causes as text for console or email output."""
    revenue_change = format_signed_money(col("revenue_gap")).alias("revenue_change")
    return findings.select(
        *BOOK_MONTH_KEY,
        "month_label",
        "status",
        revenue_change,
        _explanation_text().alias("why"),
    )


def report_evidence(findings: DataFrame) -> DataFrame:
    """Explode findings to one row per month, cause and evidence line; a month without causes keeps one empty row."""
    # The duplicates cause comes first and has one evidence line, so a second cause's lines are numbered from 2.
    return (
        findings.selectExpr(
            *BOOK_MONTH_KEY,
            "status",
            f"posexplode_outer({CAUSES_EXPR}) AS (causes_before, cause)",
        )
        .selectExpr("*", "posexplode_outer(cause.evidence) AS (lines_before, evidence)")
        .selectExpr(
            *BOOK_MONTH_KEY,
            "coalesce(causes_before + lines_before, 0) + 1 AS line_number",
            "status",
            "cause.kind",
            "cause.summary",
            "evidence",
        )
    )


def _explanation_text() -> Column:
    return concat_ws(" ", "repeat_summary", "price_summary")
