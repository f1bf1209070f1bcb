"""Reconciles the computed Summary with the reported one and attributes each month's revenue gap to its causes.

``build_month_findings`` returns one wide row per month. The differences, causes, statuses and overall totals are all
derived from it, so none of them rescans the lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from depotbooks.functions.money import MONEY_TYPE, TOLERANCE, to_money
from depotbooks.layout import (
    BOOK_MONTH_KEY,
    COUNT_COLUMNS,
    MEASURES,
    MONEY_COLUMNS,
    SUMMARY_COLUMNS,
)
from depotbooks.operators.causes import (
    CAUSE_BREAKDOWN,
    REPEAT_EVIDENCE,
    REPEAT_SUMMARY,
    REPEATED_PASTE,
    STALE_PRICE,
    STALE_SUMMARY,
)
from depotbooks.operators.marts import build_enriched_lines, aggregate_monthly_metrics
from depotbooks.operators.reported import reported_rows, summary_headers
from depotbooks.sources.tables import RawTables

# Placeholder for an empty cell in comparisons and output.
BLANK = "blank"

# A month's causes as an ordered array of structs with kind, revenue_effect, summary and evidence lines.
CAUSES_EXPR = f"""filter(
    array(
        named_struct('kind', '{REPEATED_PASTE}', 'revenue_effect', repeat_effect,
                     'summary', repeat_summary, 'evidence', repeat_evidence),
        named_struct('kind', '{STALE_PRICE}', 'revenue_effect', price_effect,
                     'summary', price_summary, 'evidence', price_evidence)),
    cause -> cause.summary IS NOT NULL)"""


def compare_summaries(summary: DataFrame, summary_rows: DataFrame) -> DataFrame:
    """Add ``is_new`` (no reported row exists) and an array of cell ``differences`` to each summary row."""
    reported = reported_rows(summary_rows).selectExpr(
        "book_id", "label AS month_label", "cells"
    )
    comparisons = ", ".join(
        _cell_comparison_sql(position, *measure)
        for position, measure in enumerate(MEASURES.items(), 1)
    )
    is_mismatch = f"""coalesce(abs(cell.computed_num - cell.reported_num) > {TOLERANCE},
                           cell.computed_text != cell.reported_text, true)"""
    return summary.join(reported, ["book_id", "month_label"], "left").selectExpr(
        *summary.columns,
        "cells IS NULL AS is_new",
        f"filter(array({comparisons}), cell -> cells IS NOT NULL AND {is_mismatch}) AS differences",
    )


def aggregate_metrics_and_causes(enriched_lines: DataFrame) -> DataFrame:
    """Aggregate the monthly summary and the totals of both causes in a single pass over the enriched lines."""
    return aggregate_monthly_metrics(enriched_lines, CAUSE_BREAKDOWN)


def build_month_findings(
    metrics: DataFrame, summary_rows: DataFrame, all_books: bool = False
) -> DataFrame:
    """Return each reconciled month with its differences, causes, unexplained residual and ``status``.

    ``metrics`` comes from ``aggregate_metrics_and_causes``. A cause is attached only if at least one cell differs;
    otherwise its effect is 0 and its summary is null. Only revenue determines whether the causes explain a month.
    Books without a Summary header are dropped, unless ``all_books`` keeps them with a null status.
    """
    has_duplicates, has_stale_prices = (
        f"size(differences) > 0 AND {count_column} > 0"
        for count_column in ("repeats", "price_groups")
    )
    status = """CASE WHEN header_row IS NULL THEN NULL
                     WHEN is_new THEN 'new'
                     WHEN differing_cells = 0 THEN 'match'
                     WHEN abs(unexplained) < 0.01 THEN 'explained'
                     ELSE 'unexplained' END"""
    return (
        compare_summaries(metrics, summary_rows)
        .join(
            summary_headers(summary_rows), "book_id", "left" if all_books else "inner"
        )
        .selectExpr(
            *SUMMARY_COLUMNS,
            "header_row",
            "is_new",
            "differences",
            "bigint(size(differences)) AS differing_cells",
            "get(filter(differences, cell -> cell.measure = 'Revenue'), 0) AS revenue_cell",
            f"if({has_duplicates}, repeat_effect, 0) AS repeat_effect",
            f"if({has_duplicates}, {REPEAT_SUMMARY}, NULL) AS repeat_summary",
            f"if({has_duplicates}, array({REPEAT_EVIDENCE}), NULL) AS repeat_evidence",
            f"if({has_stale_prices}, price_effect, 0) AS price_effect",
            f"if({has_stale_prices}, {STALE_SUMMARY}, NULL) AS price_summary",
            f"if({has_stale_prices}, price_evidence, NULL) AS price_evidence",
        )
        .selectExpr(
            "*",
            "coalesce(revenue_cell.delta, 0) AS revenue_gap",
            f"CAST(revenue_gap - repeat_effect - price_effect AS {MONEY_TYPE}) AS unexplained",
            f"{status} AS status",
        )
    )


def findings_from_raw(
    raw: RawTables, summary_rows: DataFrame, all_books: bool = False
) -> DataFrame:
    return build_month_findings(
        aggregate_metrics_and_causes(build_enriched_lines(raw)), summary_rows, all_books
    )


def cell_differences(compared: DataFrame) -> DataFrame:
    """Return one row per mismatched cell with both values and, if both are numeric, computed minus reported."""
    return compared.selectExpr(*BOOK_MONTH_KEY, "inline(differences)")


def without_evidence(findings: DataFrame) -> DataFrame:
    """Set the evidence columns to null so that Spark can prune the aggregations that collect them."""
    null_array = lit(None).cast("array<string>")
    return findings.withColumns(
        {"repeat_evidence": null_array, "price_evidence": null_array}
    )


def explode_causes(findings: DataFrame) -> DataFrame:
    """Return one row per month and cause, numbered from 1, with its ``evidence`` lines."""
    return findings.selectExpr(
        *BOOK_MONTH_KEY, f"posexplode({CAUSES_EXPR}) AS (position, cause)"
    ).selectExpr(
        *BOOK_MONTH_KEY,
        "cause.kind",
        "position + 1 AS cause_number",
        "cause.revenue_effect",
        "cause.summary",
        "cause.evidence",
    )


def select_statuses(findings: DataFrame) -> DataFrame:
    """Select each month's revenue gap, its three components and the status."""
    gap_columns = ("revenue_gap", "repeat_effect", "price_effect", "unexplained")
    return findings.select(
        *BOOK_MONTH_KEY, "month_label", "differing_cells", *gap_columns, "status"
    )


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Sum overstated and understated revenue and count months by status, per book (scope 'book') and overall ('all').

    Causes are classified by sign, not kind: a price cut that the legacy workbook missed counts as overstated revenue.
    """
    # Add a placeholder row so that the rollup emits a grand total even if no book was reconciled.
    placeholder_row = findings.sparkSession.sql("SELECT NULL, 0, 0, NULL")
    months = findings.select(
        "book_id", "repeat_effect", "price_effect", "status"
    ).union(placeholder_row)
    totals = months.rollup("book_id").agg(
        expr("if(grouping(book_id) = 1, 'all', 'book') AS scope"),
        to_money(expr("-sum(least(repeat_effect, 0) + least(price_effect, 0))")).alias(
            "overstated"
        ),
        to_money(
            expr("sum(greatest(repeat_effect, 0) + greatest(price_effect, 0))")
        ).alias("understated"),
        expr("count_if(status = 'match') AS months_matched"),
        expr("count(status) AS months"),
        expr("count_if(status = 'unexplained') AS months_unexplained"),
    )
    return totals.filter("months > 0 OR scope = 'all'").selectExpr(
        "scope", "* EXCEPT (scope)"
    )


def _cell_comparison_sql(position: int, heading: str, column: str) -> str:
    """Build the SQL struct that compares a measure's reported and computed values, each either numeric or text."""
    reported_cell = f"get(cells, {position})"
    is_numeric = column in COUNT_COLUMNS + MONEY_COLUMNS
    computed_num = (
        f"CAST({f'coalesce({column}, 0)' if is_numeric else 'NULL'} AS {MONEY_TYPE})"
    )
    computed_text = "string(NULL)" if is_numeric else f"coalesce({column}, '{BLANK}')"
    return f"""named_struct(
        'measure', '{heading}',
        'reported_num', {reported_cell}.num,
        'reported_text', if({reported_cell}.num IS NULL, coalesce({reported_cell}.text, '{BLANK}'), NULL),
        'computed_num', {computed_num},
        'computed_text', {computed_text},
        'delta', CAST({computed_num} - {reported_cell}.num AS {MONEY_TYPE}))"""
