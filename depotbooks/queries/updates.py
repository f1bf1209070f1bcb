"""Incremental updates to stored tables, using a batch merge or a replayed stream."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from depotbooks.plans import merge_drops as drop_job
from depotbooks.plans import price_edits as price_job
from depotbooks.plans import refresh
from depotbooks.sinks.files import populate_inbox
from depotbooks.sinks.scratch import new_scratch_path
from depotbooks.sources.tables import (
    DROP_FILES,
    LINES,
    PRICE_EDITS,
    PRICES,
    REPS,
    SUMMARY_ROWS,
    WORKBOOK_FILES,
    read_raw,
    read_table,
)
from depotbooks.streaming.drops import ingest_drops, maintain_drop_ledger
from depotbooks.streaming.feeds import replay_table
from depotbooks.streaming.lines import maintain_monthly_summary, keep_repeat_alerts
from depotbooks.streaming.prices import maintain_price_windows


def merge_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the loaded lines, merge the delivered months into them, and read all lines back."""
    files = read_table(spark, data_dir, DROP_FILES)
    return drop_job.merge_drops(
        spark, data_dir, files, new_scratch_path(spark, "lines")
    )


def merge_price_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the price lists, merge the edits into them, and read them back with each row's merge outcome."""
    edits = read_table(spark, data_dir, PRICE_EDITS)
    return price_job.merge_price_edits(
        spark, data_dir, edits, new_scratch_path(spark, "prices")
    )


def restate_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the marts, apply the price edits to them, and list the months that have a repriced line."""
    edits = read_table(spark, data_dir, PRICE_EDITS)
    return price_job.restate_months(
        spark, data_dir, edits, new_scratch_path(spark, "marts")
    )


def refresh_from_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the books three times: with no drops, with each drop's first delivery, and with its latest."""
    workbooks = read_table(spark, data_dir, WORKBOOK_FILES)
    drops = read_table(spark, data_dir, DROP_FILES)
    output_path = new_scratch_path(spark, "books")
    results = []
    for drop_files, use_first_delivery in (
        (None, False),
        (drops, True),
        (drops, False),
    ):
        inbox = new_scratch_path(spark, "inbox")
        populate_inbox(inbox, workbooks, drop_files, use_first_delivery)
        results.append(
            refresh.refresh_from_inbox(spark, inbox, output_path, run=len(results) + 1)
        )
    return reduce(DataFrame.union, results)


def ingest_new_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries into the stored marts, and return the summary and status of the delivered months."""
    files = replay_table(spark, data_dir, DROP_FILES)
    summary_rows = read_table(spark, data_dir, SUMMARY_ROWS)
    return ingest_drops(
        files, read_raw(spark, data_dir), summary_rows, new_scratch_path(spark, "marts")
    )


def stream_drop_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries into a ledger that records the outcome of each."""
    files = replay_table(spark, data_dir, DROP_FILES)
    return maintain_drop_ledger(
        files, read_table(spark, data_dir, LINES), new_scratch_path(spark, "ledger")
    )


def stream_repeat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines and maintain a table of duplicate alerts."""
    return keep_repeat_alerts(
        replay_table(spark, data_dir, LINES), new_scratch_path(spark, "alerts")
    )


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines and maintain each book's monthly summary."""
    prices = read_table(spark, data_dir, PRICES)
    reps = read_table(spark, data_dir, REPS)
    return maintain_monthly_summary(
        replay_table(spark, data_dir, LINES),
        prices,
        reps,
        new_scratch_path(spark, "summary"),
    )


def stream_price_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the price edits and maintain the effective date ranges of the price lists."""
    edits = replay_table(spark, data_dir, PRICE_EDITS)
    return maintain_price_windows(
        edits, read_table(spark, data_dir, PRICES), new_scratch_path(spark, "windows")
    )
