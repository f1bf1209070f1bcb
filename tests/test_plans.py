"""Test that physical plans scale to large and skewed inputs."""

import re
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, spark_partition_id

from depotbooks.operators import marts, pricing, quality, repeats
from depotbooks.queries import ingest, models, reconciliation, reports, suggestions
from depotbooks.queries.quality import dq_gate
from depotbooks.sources.tables import read_raw
from tests.support import (
    assert_same_rows,
    get_plan_exchanges,
    make_line,
    make_price,
    make_rep,
    collect_rows,
)


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def skewed_lines(spark):
    """Return 60,000 lines: a third duplicate one line, and another third share its month and product."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 < 2, 1, id % 500) AS book_id",
        "'2024-03' AS month",
        "id AS source_row",
        "DATE '2024-03-05' AS sale_date",
        "string(if(id % 3 = 0, 0, id)) AS invoice",
        "'Fern Yard' AS customer",
        "'POT' AS product_code",
        "1 AS qty",
        "'S1' AS rep_code",
    )


@pytest.mark.parametrize(
    "query",
    [models.fact_sales_lines, models.monthly_summary, reconciliation.recon_status],
)
def test_lines_are_scanned_and_shuffled_once_without_broadcast(
    spark, awkward_dir, configure, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_final_plan(query(spark, awkward_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*sale_date", plan)) == 1
    # Between the last lookup join and the lines scan, the plan lists only operators that process every line.
    lines_subplan = re.search(r"(?s)Join [^\n]*rep_code.*?FileScan", plan)[0]
    assert (lines_subplan.count("Join"), lines_subplan.count("Exchange")) == (2, 1)


@pytest.mark.parametrize(
    "query", [models.real_lines, models.monthly_summary, reconciliation.recon_status]
)
def test_building_a_plan_triggers_no_spark_job(spark, awkward_dir, query):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setJobGroup(query.__name__, "planning")
    query(spark, awkward_dir)
    spark.range(1).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    while not get_job_ids(query.__name__):
        time.sleep(0.05)
    assert len(get_job_ids(query.__name__)) == 1


def test_quality_checks_scan_line_level_data_four_times_after_build(spark, awkward_dir):
    raw = read_raw(spark, awkward_dir)
    enriched_df = quality.materialize_for_checks(raw)
    plan = get_final_plan(
        quality.gate(raw, enriched_df, marts.monthly_summary(enriched_df))
    )
    assert len(re.findall(r"FileScan parquet \[[^\]]*(month|line_key)", plan)) == 4


@pytest.mark.parametrize(
    "query", [reconciliation.recon_status, ingest.check_drops, ingest.parse_sales_rows]
)
def test_plan_avoids_nested_loops_single_partitions_and_python_udfs(
    spark, sample_dir, query
):
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition|Python|MapInArrow",
        get_final_plan(query(spark, sample_dir)),
    )


def test_price_join_splits_skewed_product_without_broadcast(
    spark, skewed_lines, tables, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    prices_df = read_raw(
        spark,
        tables(price_rows=[make_price(2, "2.00", book=book) for book in range(500)]),
    ).prices
    priced_df = pricing.price_as_of(skewed_lines, prices_df)
    assert "skew=true" in get_final_plan(
        priced_df.groupBy(*pricing.PRODUCT_KEY).agg(
            F.sum("revenue"), F.max("source_row")
        )
    )


@pytest.mark.parametrize(
    ("invoice", "repeated"), [("id % 900000", 100_000), ("0", 999_999)]
)
def test_large_month_and_heavy_duplicates_are_spread_across_partitions(
    spark, tables, tmp_path, invoice, repeated
):
    spark.range(1_000_000, numPartitions=1).selectExpr(
        "1L AS book_id",
        "'2024-03' AS month",
        "'2024-03.csv' AS source",
        "id + 2 AS source_row",
        "DATE '2024-03-05' AS sale_date",
        f"string({invoice}) AS invoice",
        "'Fern Yard' AS customer",
        "'POT' AS product_code",
        "1 AS qty",
        "'S1' AS rep_code",
    ).write.parquet(lines_dir := str(tmp_path / "one small file"), compression="zstd")
    raw = read_raw(
        spark, tables(price_rows=[make_price(2, "2.00")], rep_rows=[make_rep(2)])
    )
    raw = raw._replace(lines=spark.read.parquet(lines_dir))
    by_partition = marts.build_enriched_lines(raw).groupBy(spark_partition_id())
    partition_counts = collect_rows(
        by_partition.agg(count("revenue"), count_if("is_repeat_paste"), count("region"))
    )
    _, priced_counts, duplicate_counts, rep_match_counts = zip(*partition_counts)
    assert max(priced_counts) <= 150_000
    assert (sum(priced_counts), sum(duplicate_counts), sum(rep_match_counts)) == (
        1_000_000,
        repeated,
        1_000_000 - repeated,
    )
    assert repeats.deduplicate_with_counts(raw.lines).count() == 1_000_000 - repeated


@pytest.mark.parametrize(
    "query", [models.build_marts, reports.report_from_marts, dq_gate]
)
def test_check_counts_are_repartitioned_before_wide_aggregation(
    spark, tables, exchanges, query
):
    source_dir = tables(
        pasted_lines=[make_line(2)],
        price_rows=[make_price(2, "2.00")],
        rep_rows=[make_rep(2)],
    )
    assert not query(spark, source_dir).isEmpty()
    assert any(
        {quality.STAGED_LINES, quality.STAGED_PRICES, "line_revenue"} <= columns
        for _, columns in exchanges
    )


def test_outlier_detection_shuffles_lines_once_without_estimate_columns(
    spark, awkward_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    exchange_columns = [
        columns
        for _, columns in get_plan_exchanges(
            suggestions.odd_quantities(spark, awkward_dir)
        )
    ]
    assert sum("invoice" in columns for columns in exchange_columns) == 1
    assert not any(
        columns & {"size", "expected", "spread"} for columns in exchange_columns
    )


def test_lines_are_repartitioned_before_counting_duplicates(spark, tables, tiny_limits):
    undated_lines = [(1, None, *make_line(row)[2:]) for row in (4, 44)]
    lines = [
        make_line(30),
        make_line(2),
        make_line(2),
        make_line(9),
        make_line(3, "2024-04-01"),
        make_line(5, "2024-04-01"),
        *undated_lines,
    ]
    deduplicated_df = models.real_lines(spark, tables(pasted_lines=lines))
    assert any(
        "sale_date" in columns for _, columns in get_plan_exchanges(deduplicated_df)
    )
    assert not any(
        "line_key" in columns for _, columns in get_plan_exchanges(deduplicated_df)
    )
    assert_same_rows(
        collect_rows(deduplicated_df, "month", "source_row", "copies"),
        [("2024-03", 2, 4), ("2024-04", 3, 2), (None, 4, 2)],
    )
