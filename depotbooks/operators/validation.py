"""Validation rules for sales exports, shared by workbook tabs, CSV drops and pre-split rows.

Input rows contain string ``cells``, ``book_id``, ``source``, ``is_drop``, ``source_row``, the source's
``month``, and ``screening``: a source-level status assigned before row validation, or null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, get, lit, when

from depotbooks.functions.cells import (
    parse_date,
    parse_double,
    is_whole_number,
    trim_whitespace,
)
from depotbooks.layout import (
    BOOK_MONTH_KEY,
    LINE_COLUMNS,
    LINE_VALUE_COLUMNS,
    PRODUCTS_TAB,
    REPS_TAB,
    SALES_HEADER,
)
from depotbooks.operators.joins import lookup, only
from depotbooks.sinks.scratch import materialize

_FITS_32_BITS = f"(number BETWEEN {-(2**31)} AND {2**31 - 1})"

# Order matters: the first matching rule is the row's rejection reason.
ROW_RULES = {
    "short_row": f"size(cells) < {len(SALES_HEADER)}",
    "bad_date": "day IS NULL",
    "bad_qty": f"number IS NULL OR NOT {_FITS_32_BITS}",
    "fractional_qty": f"NOT {is_whole_number('qty_text')}",
    "outside_month": "NOT startswith(string(day), month)",
}

SOURCE_KEY = ("book_id", "source", "is_drop")
ERROR_COLUMNS = (*SOURCE_KEY, "source_row", "reason", "cells")

_TEXT_COLUMNS = ("invoice", "customer", "product_code", "rep_code")
_PARSED = f"""struct(
    day AS sale_date,
    int(if({_FITS_32_BITS}, number, NULL)) AS qty,
    CASE WHEN NOT is_data OR screening IS NOT NULL THEN NULL
         {" ".join(f"WHEN {condition} THEN {index}" for index, condition in enumerate(ROW_RULES.values()))}
    END AS broken_rule)"""
_IS_VALID = "is_data AND screening IS NULL AND broken_rule IS NULL"
_BAD_SALES_CELL = """CASE WHEN reason IN ('bad_date', 'outside_month') THEN get(cells, 0)
                          WHEN reason IN ('bad_qty', 'fractional_qty') THEN get(cells, 4) END"""


def validate_rows(exports: DataFrame) -> DataFrame:
    """Add the six typed sales line columns, ``is_header``, ``is_data`` and, for data rows, ``broken_rule``.

    The rule is stored as its index in ``ROW_RULES``, because Spark can aggregate numeric types without a sort.
    """
    cell_exprs = {
        column: trim_whitespace(f"get(cells, {index})")
        for index, column in enumerate(LINE_VALUE_COLUMNS)
    }
    header_condition = " AND ".join(
        f"{expr} <=> '{header}'"
        for expr, header in zip(cell_exprs.values(), SALES_HEADER)
    )
    return (
        exports.selectExpr(
            "*",
            f"source_row <=> 1 AND {header_condition} AS is_header",
            "coalesce(source_row, 0) > 1 AND concat_ws('', cells) != '' AS is_data",
            f"{cell_exprs['sale_date']} AS date_text",
            f"{cell_exprs['qty']} AS qty_text",
        )
        .selectExpr(
            "*",
            f"{parse_date('date_text')} AS day",
            f"{parse_double('qty_text')} AS number",
        )
        # The generator blocks predicate pushdown. Without it, Spark would duplicate all the parsing expressions
        # in any filter on broken_rule.
        .selectExpr(
            *exports.columns, "is_header", "is_data", f"inline_outer(array({_PARSED}))"
        )
        .selectExpr(
            "*",
            *(
                f"nullif({cell_exprs[column]}, '') AS {column}"
                for column in _TEXT_COLUMNS
            ),
        )
    )


def materialize_validated(validated: DataFrame) -> DataFrame:
    """Materialize validated rows so that each file is parsed only once."""
    return materialize(clear_valid_row_cells(validated))


def clear_valid_row_cells(validated: DataFrame) -> DataFrame:
    """Set ``cells`` to null on valid rows, which only need their typed columns."""
    return validated.withColumn("cells", F.expr(f"if({_IS_VALID}, NULL, cells)"))


def summarize_source_validation(
    validated: DataFrame, key_columns: Sequence[str] = SOURCE_KEY
) -> DataFrame:
    """Return one row per source with its name and header ``verdict``, row counts and first invalid row."""
    totals = validated.groupBy(*key_columns, "month", "screening").agg(
        F.expr("bool_or(is_header) AS has_header"),
        F.expr("count_if(is_data) AS data_rows"),
        F.expr("count(broken_rule) AS bad_rows"),
        F.expr("sum(qty) FILTER (WHERE is_data AND broken_rule IS NULL) AS units"),
        F.expr(
            "min(source_row) FILTER (WHERE broken_rule IS NOT NULL) AS first_bad_row"
        ),
        F.expr(
            "min_by(broken_rule, source_row) FILTER (WHERE broken_rule IS NOT NULL) AS broken_rule"
        ),
    )
    return totals.withColumns(
        {
            "verdict": F.expr(
                "coalesce(screening, if(has_header, 'ok', 'bad_header'))"
            ),
            "good_rows": F.expr("data_rows - bad_rows"),
            "first_reason": _rejection_reason(),
        }
    ).drop("screening", "has_header", "broken_rule")


def valid_rows(validated: DataFrame) -> DataFrame:
    """Return the data rows that pass every rule, regardless of their source's header."""
    return validated.filter(_IS_VALID)


def sales_lines(validated: DataFrame) -> DataFrame:
    """Return the valid rows from sources with a valid name and header, as typed sales lines."""
    return _filter_to_valid_sources(valid_rows(validated), validated).select(
        *LINE_COLUMNS
    )


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return invalid rows from sources with a valid name and header, with ``cells``, ``reason`` and ``bad_value``."""
    invalid_rows = _filter_to_valid_sources(
        validated.filter("broken_rule IS NOT NULL"), validated
    )
    return invalid_rows.withColumn("reason", _rejection_reason()).selectExpr(
        *ERROR_COLUMNS, f"{_BAD_SALES_CELL} AS bad_value"
    )


def resolve_month_sources(source_summary: DataFrame) -> DataFrame:
    """Mark each source with valid lines as 'taken', or 'arrives_twice' if it is a drop for a month a tab covers."""
    # The naming convention allows one tab and one drop per month, so each window partition has at most two rows.
    has_tab = bool_or(~col("is_drop")).over(Window.partitionBy(*BOOK_MONTH_KEY))
    outcome = when(col("is_drop") & has_tab, "arrives_twice").otherwise("taken")
    return source_summary.filter("verdict = 'ok' AND good_rows > 0").select(
        *SOURCE_KEY,
        "month",
        col("good_rows").alias("lines"),
        "units",
        outcome.alias("outcome"),
    )


def find_export_errors(validated: DataFrame) -> DataFrame:
    """Return the errors in pre-split exports that reject a book: invalid sources, invalid rows and duplicate months."""
    source_summary = summarize_source_validation(validated)
    return _combine_errors(
        validated,
        source_summary,
        resolve_month_sources(source_summary).filter("outcome != 'taken'"),
    )


def find_file_errors(validated: DataFrame) -> DataFrame:
    """Like ``find_export_errors``, but for tabs and drops read from files. An invalid header is reported on row 1.

    Only an otherwise valid drop is flagged as a duplicate. Any data row in its month's tab counts, valid or not.
    """
    source_summary = summarize_source_validation(validated)
    has_tab = (
        bool_or(~col("is_drop"))
        .over(Window.partitionBy(*BOOK_MONTH_KEY))
        .alias("has_tab")
    )
    non_empty = source_summary.filter("month IS NOT NULL AND data_rows > 0").select(
        "*", has_tab
    )
    errors = _combine_errors(
        validated,
        source_summary,
        non_empty.filter("is_drop AND has_tab AND verdict = 'ok' AND bad_rows = 0"),
    )
    return errors.withColumn(
        "source_row", F.expr("if(reason = 'bad_header', 1, source_row)")
    )


def with_bad_value(errors: DataFrame) -> DataFrame:
    """Add ``bad_value``: the raw text of the invalid cell, or the leading cells of an invalid header or short row."""
    leading_cells = ", ".join(
        f"coalesce(get(cells, {index}), '')" for index in range(len(SALES_HEADER))
    )
    bad_value = f"""CASE WHEN reason IN ('bad_header', 'short_row') THEN concat_ws('|', {leading_cells})
                         WHEN source = '{PRODUCTS_TAB}' THEN get(cells, if(reason = 'bad_price', 3, 4))
                         ELSE nullif({_BAD_SALES_CELL}, '') END"""
    return errors.withColumn("bad_value", F.expr(bad_value))


def find_workbook_errors(validated_grid: DataFrame, books: DataFrame) -> DataFrame:
    """Return errors outside the sales tabs of ``books``: workbook-level errors, missing tabs and invalid price rows.

    ``validated_grid`` is a cell grid with sales rows validated and product values added.
    """
    book_stats = (
        validated_grid.filter("source_row IS NULL")
        .groupBy("book_id")
        .agg(
            count("is_readable").alias("workbooks"),
            bool_and("is_readable").alias("is_readable"),
            *(
                F.expr(f"count_if(source = '{tab}') AS {tab}")
                for tab in (PRODUCTS_TAB, REPS_TAB)
            ),
        )
    )
    workbook_checks = f"""stack(3,
        NULL, CASE WHEN workbooks IS NULL THEN 'no_workbook'
                   WHEN workbooks > 1 THEN 'several_workbooks'
                   WHEN NOT is_readable THEN 'unreadable' END,
        '{PRODUCTS_TAB}', if(is_readable AND {PRODUCTS_TAB} = 0, 'missing_tab', NULL),
        '{REPS_TAB}', if(is_readable AND {REPS_TAB} = 0, 'missing_tab', NULL)) AS (tab, reason)"""
    book_errors = (
        books.join(book_stats, "book_id", "left")
        .selectExpr("book_id", "workbook_name", workbook_checks)
        .filter("reason IS NOT NULL")
        .selectExpr(
            "book_id",
            "coalesce(tab, workbook_name) AS source",
            "false AS is_drop",
            "reason",
        )
    )
    product_errors = (
        validated_grid.filter("problem IS NOT NULL")
        .withColumn("reason", col("problem"))
        .select(*ERROR_COLUMNS)
    )
    return product_errors.unionByName(book_errors, allowMissingColumns=True)


def first_error_per_book(errors: DataFrame) -> DataFrame:
    """Return each invalid book's error count (``faults``) and first error in read order, with tabs before drops."""
    first_error = F.expr(
        "min(struct(is_drop, source, reason = 'arrives_twice', source_row, reason, bad_value)) AS first"
    )
    books = errors.groupBy("book_id").agg(count("*").alias("faults"), first_error)
    location_exprs = ("first.source AS fault_source", "first.source_row AS fault_row")
    return books.selectExpr(
        "book_id", "faults", *location_exprs, "first.reason", "first.bad_value"
    )


def summarize_drop_validation(validated: DataFrame) -> DataFrame:
    """Return one row per delivered file, 'ok' only if every row is valid. Counts are null without a valid header."""
    metrics = ("good_rows", "bad_rows", "first_bad_row", "first_reason", "units")
    return summarize_source_validation(
        validated, ("file_id", "book_id", "source", "arrived_at")
    ).selectExpr(
        "file_id",
        "book_id",
        "source AS file_name",
        "arrived_at",
        "month",
        "if(verdict = 'ok' AND bad_rows > 0, 'bad_row', verdict) AS verdict",
        *(f"if(verdict = 'ok', {metric}, NULL) AS {metric}" for metric in metrics),
    )


def summarize_workbook_validation(validated_grid: DataFrame) -> DataFrame:
    """Return one row per workbook with its validation result and counts of its sales tabs and rows."""
    totals = validated_grid.groupBy("book_id").agg(
        F.expr("bool_and(is_readable) AS is_readable"),
        F.expr("count_if(month IS NOT NULL AND source_row IS NULL) AS sales_tabs"),
        F.expr("count_if(month IS NOT NULL AND is_header) AS headers"),
        F.expr("count_if(month IS NOT NULL AND is_data) AS data_rows"),
        F.expr("count(broken_rule) AS bad_rows"),
        F.expr(
            f"count_if(source IN ('{PRODUCTS_TAB}', '{REPS_TAB}') AND source_row IS NULL) = 2 AS has_lists"
        ),
        F.expr("count(problem) AS bad_products"),
    )
    verdict = """CASE WHEN NOT is_readable THEN 'unreadable'
                      WHEN headers < sales_tabs THEN 'bad_header'
                      WHEN bad_rows > 0 THEN 'bad_row'
                      WHEN NOT has_lists THEN 'missing_tab'
                      WHEN bad_products > 0 THEN 'bad_product'
                      ELSE 'ok' END AS verdict"""
    count_exprs = (
        f"if(is_readable, {column}, NULL) AS {column}"
        for column in ("sales_tabs", "data_rows", "bad_rows")
    )
    return totals.selectExpr("book_id", verdict, *count_exprs)


def _combine_errors(
    validated: DataFrame, source_summary: DataFrame, duplicates: DataFrame
) -> DataFrame:
    invalid_sources = source_summary.filter(
        "verdict NOT IN ('ok', 'skipped', 'ignored')"
    ).selectExpr(*SOURCE_KEY, "verdict AS reason")
    headers = validated.filter(
        "source_row = 1 AND NOT is_header AND screening IS NULL"
    ).select(*SOURCE_KEY, "cells")
    source_errors = lookup(
        invalid_sources.union(duplicates.selectExpr(*SOURCE_KEY, "'arrives_twice'")),
        headers,
        SOURCE_KEY,
    )
    return (
        rejected_rows(validated)
        .select(*ERROR_COLUMNS)
        .unionByName(source_errors, allowMissingColumns=True)
    )


def _filter_to_valid_sources(df: DataFrame, validated: DataFrame) -> DataFrame:
    return only(
        df,
        validated.filter("source_row = 1 AND is_header AND screening IS NULL").select(
            *SOURCE_KEY
        ),
    )


def _rejection_reason() -> Column:
    return get(lit(list(ROW_RULES)), "broken_rule")
