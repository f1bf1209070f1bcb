"""Helpers for building test inputs and comparing results. All customers, reps and sales in the tests are synthetic."""

import csv
import io
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from depotbooks.layout import SALES_HEADER, SUMMARY_HEADER
from depotbooks.queries.definitions import load_definition
from depotbooks.sinks.xlsx import serialize_workbook
from depotbooks.sources.tables import SCHEMAS


def write_rows(path, table, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder, **rows):
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


def read_rows(folder, table):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    ]


def connect_duckdb(folder):
    """Return an in-process DuckDB connection with the tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection


def run_sql_definition(folder, name, columns="*"):
    return (
        connect_duckdb(folder)
        .execute(f"SELECT {columns} FROM ({load_definition(name)})")
        .fetchall()
    )


def corrupt_parquet_files(folder, unless, named="part-*.parquet"):
    """Corrupt each Parquet file with no row matching the SQL predicate ``unless``, so that reading it fails."""
    run_sql = duckdb.connect().sql
    files = Path(folder).rglob(named)
    unmatched_files = [
        file
        for file in files
        if not run_sql(f"FROM '{file}' WHERE {unless} LIMIT 1").to_arrow_table()
    ]
    for file in unmatched_files:
        file.write_bytes(b"spoilt for the test")
    return len(unmatched_files)


def get_plan_exchanges(df):
    """Return the node type and input column names of each Exchange or BroadcastExchange in the physical plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    matches = re.findall(r"\(\d+\) (\w*Exchange)\s*Input \[\d+\]: (.*)", plan)
    return [
        (node_type, set(re.findall(r"(\w+)#", columns)))
        for node_type, columns in matches
    ]


def collect_rows(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual, expected = (
        Counter(collect_rows(side) if hasattr(side, "collect") else side)
        for side in (actual, expected)
    )
    assert (
        actual == expected
    ), f"surplus: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"


def run_queries_concurrently(spark, folder, queries):
    """Return a completed future per query name. Queries run concurrently because planning dominates on small inputs."""
    with ThreadPoolExecutor(6) as pool:
        return {
            query.__name__: pool.submit(
                lambda query=query: query(spark, folder).toArrow()
            )
            for query in queries
        }


def make_line(
    source_row,
    day="2024-03-05",
    invoice="A-1",
    customer="Fern Yard",
    product="POT",
    qty=1,
    rep="S1",
    book=1,
    source=None,
):
    month = day[:7]
    return (
        book,
        month,
        source or f"Raw - {month}",
        source_row,
        date.fromisoformat(day),
        invoice,
        customer,
        product,
        qty,
        rep,
    )


def make_price(
    source_row, amount, start="2024-01-01", code="POT", name="Clay pot", book=1
):
    return (
        book,
        code,
        name,
        "Pots",
        amount and Decimal(amount),
        date.fromisoformat(start),
        source_row,
    )


def make_rep(source_row, code="S1", name="Ada", region="North", book=1):
    return book, code, name, region, source_row


def make_edit(
    edit_id,
    source_row,
    amount,
    start="2024-01-01",
    code="POT",
    name="Clay pot",
    hour=0,
    cleared=False,
    book=1,
):
    price_fields = (
        code,
        name,
        "Pots",
        amount and Decimal(amount),
        start and date.fromisoformat(start),
    )
    return (
        edit_id,
        book,
        source_row,
        datetime(2026, 1, 1, hour, tzinfo=UTC),
        cleared,
        *price_fields,
    )


def make_summary_cell(value):
    if value is None:
        return None
    field = (
        "text"
        if isinstance(value, str)
        else "day" if isinstance(value, date) else "num"
    )
    return {field: Decimal(str(value)) if field == "num" else value}


def summary(*rows, book=1, top=(("Sales",), SUMMARY_HEADER)):
    """Build a Summary tab: a title, the header, then ``rows`` of numbers, strings, dates and None."""
    return [
        (book, row_number, [make_summary_cell(value) for value in row])
        for row_number, row in enumerate((*top, *rows), 1)
    ]


def make_csv_bytes(*records, header=SALES_HEADER, encoding="utf-8"):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([header, *records])
    return buffer.getvalue().encode(encoding, "replace")


def drop(file_id, content, name="2024-04.csv", hour=0, book=1):
    return file_id, book, name, datetime(2026, 1, 1, hour, tzinfo=UTC), content


def make_workbook(tabs):
    """Build an .xlsx file from a mapping of tab names to rows of numbers, strings and None."""

    def make_row(values):
        cell_types = "".join("t" if isinstance(value, str) else "n" for value in values)
        return {
            "cells": [None if value is None else str(value) for value in values],
            "kinds": cell_types,
        }

    return serialize_workbook(
        [
            {"name": name, "widths": [10], "rows": list(map(make_row, rows))}
            for name, rows in tabs.items()
        ]
    )
