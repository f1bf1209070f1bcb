"""Parses workbook files into a single grid of text cells and extracts a table for each tab."""

import re
from collections.abc import Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from depotbooks.functions.cells import parse_date, parse_decimal, trim_whitespace
from depotbooks.functions.periods import extract_month_from_name
from depotbooks.layout import (
    CELL_COLUMNS,
    PRODUCTS_TAB,
    REPS_TAB,
    SALES_HEADER,
    SALES_TAB_PATTERN,
    SUMMARY_HEADER,
    SUMMARY_TAB,
)
from depotbooks.sources.xlsx import DAY, NUMBER, TEXT, UnreadableWorkbook, Workbook

# Maps each tab name pattern to the number of leading columns that contain data.
SALES_TAB_WIDTHS = {SALES_TAB_PATTERN: len(SALES_HEADER)}
PRODUCT_TAB_WIDTHS = {PRODUCTS_TAB: 5}
REP_TAB_WIDTHS = {REPS_TAB: 3}
SUMMARY_TAB_WIDTHS = {SUMMARY_TAB: len(SUMMARY_HEADER)}
LOADED_TAB_WIDTHS = SALES_TAB_WIDTHS | PRODUCT_TAB_WIDTHS | REP_TAB_WIDTHS

_ROWS_PER_BATCH = 10_000
_GRID_SCHEMA = pa.schema(
    {
        "book_id": pa.int64(),
        "source": pa.string(),
        "source_row": pa.int64(),
        "cells": pa.list_(pa.string()),
        "kinds": pa.string(),
        "is_readable": pa.bool_(),
    }
)


def read_cell_grid(files: DataFrame, tab_widths: Mapping[str, int]) -> DataFrame:
    """Read the non-empty rows of the tabs in ``tab_widths`` from each file's ``content``; ``source`` is the tab name.

    To keep empty and unreadable inputs visible, each file also emits a marker row with a null source and an
    ``is_readable`` flag, and each matching tab emits one with a null row number. Files are parsed on the executors.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in _iter_file_rows(tab_widths, **file)
        )
        for chunk in batched(rows, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=_GRID_SCHEMA)

    return files.select("book_id", "content").mapInArrow(
        parse_batches, from_arrow_schema(_GRID_SCHEMA)
    )


def _iter_file_rows(
    tab_widths: Mapping[str, int], book_id: int, content: bytes
) -> Iterator[tuple]:
    try:
        workbook = Workbook(content)
    except UnreadableWorkbook:
        yield book_id, None, None, None, None, False
        return
    yield book_id, None, None, None, None, True
    matched_tabs = [
        (tab, width)
        for tab in workbook.tabs
        for pattern, width in tab_widths.items()
        if re.fullmatch(pattern, tab)
    ]
    for tab, width in matched_tabs:
        yield book_id, tab, None, None, None, None
        for row in workbook.rows(tab, width):
            yield book_id, tab, *row, None


def grid_to_exports(grid: DataFrame) -> DataFrame:
    """Convert the grid to the input schema for sales validation, marking non-sales tabs as 'skipped'."""
    month = extract_month_from_name(col("source"), SALES_TAB_PATTERN)
    return grid.withColumns(
        {
            "month": month,
            "is_drop": lit(False),
            "screening": when(month.isNull(), "skipped"),
        }
    )


def extract_sales_cells(grid: DataFrame) -> DataFrame:
    """Extract the six export columns from every monthly tab, including headers and without validation."""
    cell_exprs = (
        f"get(cells, {position}) AS {name}"
        for position, name in enumerate(CELL_COLUMNS)
    )
    sales_rows = grid_to_exports(grid).where(
        "month IS NOT NULL AND source_row IS NOT NULL"
    )
    return sales_rows.selectExpr(
        "book_id", "source", "source_row", "month", *cell_exprs
    )


def with_product_values(grid: DataFrame) -> DataFrame:
    """Add ``is_product`` and, for product rows, ``unit_price``, ``effective_from`` and any parsing ``problem``."""
    problem_expr = """CASE WHEN is_product AND effective_from IS NULL THEN 'bad_date'
                      WHEN is_product AND unit_price IS NULL AND get(cells, 3) IS NOT NULL THEN 'bad_price' END"""
    return (
        grid.withColumn(
            "is_product", expr(f"source = '{PRODUCTS_TAB}' AND source_row > 1")
        )
        .selectExpr(
            "*",
            f"if(is_product, {trim_whitespace('get(cells, 3)')}, NULL) AS price_text",
            f"if(is_product, {trim_whitespace('get(cells, 4)')}, NULL) AS start_text",
        )
        .withColumn("unit_price", expr(parse_decimal("price_text", 10, 2)))
        .withColumn("effective_from", expr(parse_date("start_text")))
        .selectExpr("* EXCEPT (price_text, start_text)", f"{problem_expr} AS problem")
    )


def extract_product_rows(typed_grid: DataFrame) -> DataFrame:
    """Extract Products tab rows by column position from the output of ``with_product_values``."""
    return typed_grid.where("is_product").selectExpr(
        "book_id",
        "source_row",
        "get(cells, 0) AS code",
        "get(cells, 1) AS name",
        "get(cells, 2) AS category",
        "unit_price",
        "effective_from",
        "problem",
    )


def rep_rows(grid: DataFrame) -> DataFrame:
    """Extract Reps tab rows by column position."""
    return grid.where(f"source = '{REPS_TAB}' AND source_row > 1").selectExpr(
        "book_id",
        "get(cells, 0) AS rep_code",
        "get(cells, 1) AS name",
        "get(cells, 2) AS region",
        "source_row",
    )


def parse_cell_values(grid: DataFrame) -> DataFrame:
    """Parse each cell in the grid into a struct of ``num``, ``text`` and ``day``, with at most one field set."""
    kind_expr = "substring(kinds, position + 1, 1)"
    parse_expr = f"""transform(cells, (cell, position) -> CASE WHEN cell IS NOT NULL THEN named_struct(
        'num', if({kind_expr} = '{NUMBER}', {parse_decimal("cell", 28, 8)}, NULL),
        'text', if({kind_expr} = '{TEXT}', cell, NULL),
        'day', if({kind_expr} = '{DAY}', try_cast(cell AS date), NULL)) END)"""
    return grid.where("source_row IS NOT NULL").withColumn("cells", expr(parse_expr))


def summary_rows(grid: DataFrame) -> DataFrame:
    """Extract Summary tab rows with their cell values as entered."""
    return parse_cell_values(grid.where(f"source = '{SUMMARY_TAB}'")).select(
        "book_id", "source_row", "cells"
    )
