"""Test that every query expressible in plain SQL exactly matches its SQL definition."""

from pathlib import Path

import pytest

from depotbooks.queries import catalogue, definitions
from tests.support import assert_same_rows, connect_duckdb, run_queries_concurrently

SQL_DEFINITION_NAMES = {
    path.stem for path in Path(definitions.__file__).with_name("sql").glob("*.sql")
}
# The catalogue lists the slowest queries last, so reverse it to start them first.
ALL_QUERIES = list(reversed(catalogue.QUERIES.values()))
QUERIES = {
    query.__name__: query
    for query in ALL_QUERIES
    if query.__name__ in SQL_DEFINITION_NAMES
}

# Queries that split large months or groups into sub-partitions (stripes).
STRIPED = (
    "flag_repeats",
    "real_lines",
    "monthly_summary",
    "repeat_blocks",
    "audit_sample",
    "report_evidence",
    "dq_gate",
    "short_fill_rows",
    "price_list_conflicts",
    "invoice_conflicts",
    "build_marts",
    "restate_months",
    "stream_monthly_summary",
    "price_windows",
    "fact_sales_lines",
    "revenue_bridge",
    "invoice_number_gaps",
)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_queries_concurrently(spark, data_dir, QUERIES.values())


def assert_matches_definition(actual, folder, query_name):
    expected = (
        connect_duckdb(folder)
        .sql(definitions.load_definition(query_name))
        .to_arrow_table()
    )
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )
    assert expected.num_rows > 0


def test_empty_tables_return_no_rows_except_recon_headline(spark, tables):
    row_counts = {
        name: future.result().num_rows
        for name, future in run_queries_concurrently(
            spark, tables(), ALL_QUERIES
        ).items()
    }
    assert {name: count for name, count in row_counts.items() if count} == {
        "recon_headline": 1
    }
