"""Test that jobs scale their task count with input size and restore the session configuration."""

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from depotbooks import session
from depotbooks.operators import marts, quality, shards
from depotbooks.queries.quality import dq_gate
from depotbooks.queries.reports import report_from_marts
from depotbooks.sources.tables import read_raw
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_line,
    make_price,
    make_rep,
    summary,
    write_tables,
)

CONFIG_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


@pytest.fixture(autouse=True)
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(session, "LINES_PER_TASK", 20)


@pytest.fixture
def many_books(tmp_path, configure):
    """Write 400 lines across 200 books and configure two shuffle partitions. Book 0 has no reps."""
    configure({"spark.sql.shuffle.partitions": "2"})
    (source_dir := tmp_path / "many books").mkdir()
    return write_tables(
        source_dir,
        pasted_lines=[
            make_line(row, book=book) for book in range(200) for row in (2, 3)
        ],
        price_rows=[make_price(2, "2.00", book=book) for book in range(200)],
        rep_rows=[make_rep(2, book=book) for book in range(1, 200)],
        summary_rows=summary(("Mar 2024", 4)),
    )


@pytest.fixture
def lines_per_task(monkeypatch):
    """Return a list that records how many enriched lines each task wrote for the quality gate."""
    line_counts, original_gate = [], quality.gate

    def record_counts_and_check(raw, enriched_df, summary_df):
        line_counts.extend(
            count
            for _, count in enriched_df.groupBy(input_file_name()).count().collect()
        )
        return original_gate(raw, enriched_df, summary_df)

    monkeypatch.setattr(quality, "gate", record_counts_and_check)
    return line_counts


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        (20, ["4", "1GB", "8m"]),
        (60, ["4", "16777216", "8m"]),
        (201, ["11", "16777216", "8m"]),
    ],
)
def test_task_sizing_only_shrinks_tasks_and_restores_config(
    spark, configure, lines, expected
):
    configure(dict(zip(CONFIG_KEYS, original_values := ["4", "1GB", "8m"])))
    with pytest.raises(InterruptedError), session.tasks_sized_for(spark.range(lines)):
        assert [spark.conf.get(key) for key in CONFIG_KEYS] == expected
        raise InterruptedError("stopped by the test")
    assert [spark.conf.get(key) for key in CONFIG_KEYS] == original_values


def test_shard_count_scales_with_input_file_size(spark, many_books, monkeypatch):
    monkeypatch.setattr(shards, "BYTES_PER_SHARD", 200)
    fact_df = marts.build_sales_fact(read_raw(spark, many_books))
    assert (
        max(
            count
            for _, count in fact_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 50
    )
    assert_same_rows(fact_df, run_sql_definition(many_books, "fact_sales_lines"))


def test_build_task_count_scales_with_line_count(spark, many_books, lines_per_task):
    assert_same_rows(
        report_from_marts(spark, many_books),
        run_sql_definition(many_books, "report_from_marts"),
    )
    assert sum(lines_per_task) == 400 and max(lines_per_task) <= 50


def test_quality_check_task_count_scales_with_line_count(
    spark, many_books, lines_per_task
):
    assert_same_rows(
        dq_gate(spark, many_books), run_sql_definition(many_books, "dq_gate")
    )
    assert sum(lines_per_task) == 400 and max(lines_per_task) <= 50
