"""Test that streams interrupted just before and just after a commit still match an uninterrupted run."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from depotbooks.operators.marts import FACT_COLUMNS
from depotbooks.operators.quality import FACT
from depotbooks.plans.merge_drops import REJECTED_DROPS, merge_drops
from depotbooks.plans.price_edits import INVALID_EDITS
from depotbooks.plans.reconcile import STATUSES
from depotbooks.sinks.warehouse import UnmanagedFolderError, Warehouse
from depotbooks.sources.storage import SharedPath
from depotbooks.sources.tables import (
    DROP_FILES,
    LINES,
    PRICE_EDITS,
    SUMMARY_ROWS,
    read_raw,
    read_table,
)
from depotbooks.streaming.drops import ingest_drops, maintain_drop_ledger
from depotbooks.streaming.feeds import read_feed, replay_table
from depotbooks.streaming.lines import maintain_monthly_summary, keep_repeat_alerts
from depotbooks.streaming.prices import maintain_price_windows
from tests.support import (
    assert_same_rows,
    make_csv_bytes,
    drop,
    make_edit,
    make_line,
    make_price,
    make_rep,
    collect_rows,
    corrupt_parquet_files,
    summary,
    write_rows,
)


@pytest.fixture
def feed(spark, tmp_path_factory):
    """Return a factory for streams that emit each list of rows as one micro-batch."""

    def make_stream(table, *batches):
        feed_dir = tmp_path_factory.mktemp("feed")
        for batch_id, rows in enumerate(batches):
            write_rows(feed_dir / f"{batch_id}.parquet", table, rows)
            os.utime(feed_dir / f"{batch_id}.parquet", (1e9 + batch_id, 1e9 + batch_id))
        return read_feed(spark, str(feed_dir), table, files_per_batch=1)

    return make_stream


@pytest.fixture
def with_stops(monkeypatch):
    """Return a runner that fails a job just before its first batch commit, then just after, then lets it finish."""
    original_create_text = SharedPath.create_text
    failure_points = ["after", "before"]

    def create_text_with_failures(path, text):
        is_batch_commit = '"progress": {}' not in text
        failure_point = (
            failure_points.pop() if is_batch_commit and failure_points else None
        )
        if failure_point != "before":
            original_create_text(path, text)
        if failure_point:
            raise InterruptedError("stopped by the test")

    def run_with_restarts(job):
        monkeypatch.setattr(SharedPath, "create_text", create_text_with_failures)
        while failure_points:
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job()
        return job()

    return run_with_restarts


def make_april_csv(qty):
    return make_csv_bytes(("2024-04-02", "A-9", "Fern Yard", "POT", qty, "S1"))


MAY_CSV = make_csv_bytes(("2024-05-02", "A-10", "Fern Yard", "POT", 1, "S1"))
MARCH_CSV = make_csv_bytes(("2024-03-02", "A-2", "Fern Yard", "POT", 1, "S1"))
DELIVERIES = (
    [
        drop(1, make_april_csv(1), hour=2),
        drop(2, MAY_CSV, "2024-05.csv"),
        drop(3, make_april_csv("some"), hour=9),
        drop(4, MARCH_CSV, "2024-03.csv"),
    ],
    [
        drop(5, make_april_csv(5), hour=3),
        drop(6, make_april_csv(6), hour=1),
        drop(7, make_csv_bytes(), "2024-05.csv"),
        drop(8, make_april_csv(8), book=2),
    ],
)


def test_empty_feed_returns_empty_table(feed, output):
    assert keep_repeat_alerts(feed(LINES), output).isEmpty()


def test_job_with_trigger_interval_runs_until_stopped(spark, feed, output):
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            keep_repeat_alerts,
            feed(LINES, [make_line(2), make_line(3)]),
            output,
            every="1 second",
        )
        while not future.done() and not (
            spark.streams.active and spark.streams.active[0].lastProgress
        ):
            time.sleep(0.2)
        assert not future.done()
        spark.streams.active[0].stop()
    assert collect_rows(future.result(), "copies") == [(2,)]


def test_duplicate_alerts_recover_after_restarts(feed, with_stops, output):
    lines_stream = feed(
        LINES,
        [make_line(7), make_line(8), make_line(3, qty=2)],
        [make_line(2), make_line(4, qty=3)],
        [make_line(9, qty=2)],
    )
    alerts_df = with_stops(lambda: keep_repeat_alerts(lines_stream, output))
    assert_same_rows(
        collect_rows(alerts_df, "copies", "first_row", "last_row"),
        [(3, 2, 8), (2, 3, 9)],
    )


def test_monthly_summary_recovers_after_restarts(
    spark, tables, feed, with_stops, output
):
    raw = read_raw(
        spark, tables(price_rows=[make_price(2, "2.00")], rep_rows=[make_rep(2)])
    )
    lines_stream = feed(
        LINES,
        [make_line(7), make_line(2, "2024-04-01")],
        [make_line(2), make_line(3, qty=2)],
        [],
    )
    summary_df = with_stops(
        lambda: maintain_monthly_summary(lines_stream, raw.prices, raw.reps, output)
    )
    assert_same_rows(
        collect_rows(summary_df, "month", "revenue", "invoices", "pasted"),
        [("2024-03", 6, 1, 3), ("2024-04", 2, 1, 1)],
    )


def test_replay_emits_each_line_once_in_three_batches_without_shuffle(
    spark, tables, exchanges, output
):
    lines = [make_line(row) for row in range(2, 62)]
    batches = []
    writer = replay_table(spark, tables(pasted_lines=lines), LINES).writeStream.option(
        "checkpointLocation", output
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.append(collect_rows(batch_df))
    ).trigger(availableNow=True)
    writer.start().awaitTermination()
    assert len(batches) == 3 and all(batches) and not exchanges
    assert_same_rows([row for batch in batches for row in batch], lines)


def test_deduplicates_across_partitions_and_batches_without_shuffling_line_key(
    spark, tables, feed, tiny_limits, exchanges, output
):
    raw = read_raw(
        spark, tables(price_rows=[make_price(2, "2.00")], rep_rows=[make_rep(2)])
    )
    first_batch = [
        make_line(20),
        make_line(30),
        make_line(3, invoice="A-2"),
        make_line(2, "2024-04-01"),
    ]
    second_batch = [
        make_line(2),
        make_line(40, invoice="A-2"),
        make_line(50, invoice="A-2", qty=5),
        make_line(3, "2024-04-01"),
    ]
    summary_df = maintain_monthly_summary(
        feed(LINES, first_batch, second_batch), raw.prices, raw.reps, output
    )
    assert_same_rows(
        collect_rows(summary_df, "month", "revenue", "invoices", "pasted"),
        [("2024-03", 14, 2, 6), ("2024-04", 2, 1, 2)],
    )
    assert exchanges and not any("line_key" in columns for _, columns in exchanges)


def test_late_duplicate_with_earlier_source_row_replaces_existing_line(
    spark, tables, feed, output
):
    # The values differ, but both lines have the same hash because nulls are skipped.
    existing_line = make_line(9, invoice=None, product="POT", qty=3)
    late_line = make_line(2, invoice="POT", product=None, qty=3)
    raw = read_raw(
        spark, tables(price_rows=[make_price(2, "2.00")], rep_rows=[make_rep(2)])
    )
    summary_df = maintain_monthly_summary(
        feed(LINES, [existing_line], [late_line]), raw.prices, raw.reps, output
    )
    assert collect_rows(
        summary_df, "revenue", "units", "invoices", "north", "top_rep", "pasted"
    ) == [(None, 3, 1, None, None, 2)]


@pytest.mark.parametrize("job", ["summary", "windows", "ledger", "ingest"])
def test_single_book_batch_reads_only_affected_partitions(
    spark, tables, tmp_path, output, job
):
    books = {1: "2024-03-05", 2: "2024-01-05", 3: "2024-02-05"}
    lines = [make_line(2, day, book=book) for book, day in books.items()]
    edits = [make_edit(book, 2, "3.00", book=book) for book in books]
    source_dir = tables(
        pasted_lines=lines,
        price_rows=[make_price(2, "2.00", book=book) for book in books],
        rep_rows=[make_rep(2, book=book) for book in books],
        summary_rows=[row for book in books for row in summary(book=book)],
    )
    raw = read_raw(spark, source_dir)
    manual_summary_df = read_table(spark, source_dir, SUMMARY_ROWS)
    drop_inputs = (
        DROP_FILES,
        [drop(book, make_april_csv(1), book=book) for book in books],
        drop(9, make_april_csv(5), hour=1),
    )
    run_job, table, initial_rows, incremental_row = {
        "summary": (
            lambda stream: maintain_monthly_summary(stream, *raw[1:], output),
            LINES,
            lines,
            make_line(3, qty=2),
        ),
        "windows": (
            lambda stream: maintain_price_windows(stream, raw.prices, output),
            PRICE_EDITS,
            edits,
            make_edit(9, 3, "4"),
        ),
        "ledger": (
            lambda stream: maintain_drop_ledger(stream, raw.lines, output),
            *drop_inputs,
        ),
        "ingest": (
            lambda stream: ingest_drops(stream, raw, manual_summary_df, output),
            *drop_inputs,
        ),
    }[job]
    (feed_dir := tmp_path / "feed").mkdir()
    write_rows(feed_dir / "0.parquet", table, initial_rows)
    run_job(read_feed(spark, str(feed_dir), table))
    initial_dirs = Warehouse(spark, output).current().folders()

    assert corrupt_parquet_files(
        output, unless="book_id = 1"
    ) >= 4 and corrupt_parquet_files(source_dir, unless="false", named="*.parquet")
    write_rows(feed_dir / "1.parquet", table, [incremental_row])
    run_job(read_feed(spark, str(feed_dir), table))
    assert len(Warehouse(spark, output).current().folders()) > len(initial_dirs)


def test_price_windows_recover_after_restarts(spark, tables, feed, with_stops, output):
    price_history = [
        make_price(2, "2.00"),
        make_price(3, "3.00", "2024-02-01"),
        make_price(4, "4.00", "2024-03-01"),
    ]
    edits_stream = feed(
        PRICE_EDITS,
        [
            make_edit(1, 3, None, None, hour=5, cleared=True),
            make_edit(2, 2, "9.00", start=None),
        ],
        [
            make_edit(3, 3, "3.50", hour=4),
            make_edit(4, 4, "4.00", "2024-03-01", code="HOE"),
            make_edit(5, 5, "1.00", "2023-06-01"),
        ],
    )
    prices_df = read_raw(spark, tables(price_rows=price_history)).prices
    windows_df = with_stops(
        lambda: maintain_price_windows(edits_stream, prices_df, output)
    )
    expected = [
        (5, "POT", 1, date(2024, 1, 1)),
        (2, "POT", 2, None),
        (4, "HOE", 4, None),
    ]
    assert_same_rows(
        collect_rows(
            windows_df, "source_row", "product_code", "unit_price", "effective_to"
        ),
        expected,
    )
    assert collect_rows(Warehouse(spark, output).read(INVALID_EDITS), "edit_id") == [
        (2,)
    ]


def test_stored_price_list_is_not_broadcast(spark, tables, feed, exchanges, output):
    prices_df = read_raw(spark, tables(price_rows=[make_price(2, "2.00")])).prices
    maintain_price_windows(
        feed(PRICE_EDITS, [make_edit(1, 2, "3.00")], [make_edit(2, 3, "4.00")]),
        prices_df,
        output,
    )
    for column in ("former_code", "earlier", "closing_row"):
        assert {
            exchange_type for exchange_type, columns in exchanges if column in columns
        } == {"Exchange"}


def test_drop_ledger_recovers_after_restarts(spark, tables, feed, with_stops, output):
    files_stream = feed(DROP_FILES, *DELIVERIES)
    lines_df = read_raw(spark, tables(pasted_lines=[make_line(2)])).lines
    ledger_df = with_stops(lambda: maintain_drop_ledger(files_stream, lines_df, output))
    expected_outcomes = (
        "superseded",
        "superseded",
        "bad_row",
        "arrives_twice",
        "accepted",
        "superseded",
        "accepted",
        "waiting",
    )
    assert_same_rows(
        collect_rows(ledger_df, "file_id", "outcome"),
        list(enumerate(expected_outcomes, 1)),
    )
    with pytest.raises(UnmanagedFolderError):
        merge_drops(spark, tables(), files_stream, output)


def test_ingest_recovers_after_restarts(spark, tables, feed, with_stops, output):
    source_dir = tables(
        pasted_lines=[make_line(2)],
        price_rows=[make_price(2, "2.00")],
        rep_rows=[make_rep(2)],
        summary_rows=summary(),
    )
    files_stream = feed(DROP_FILES, *DELIVERIES)
    manual_summary_df = read_table(spark, source_dir, SUMMARY_ROWS)
    months_df = with_stops(
        lambda: ingest_drops(
            files_stream, read_raw(spark, source_dir), manual_summary_df, output
        )
    )
    assert collect_rows(months_df, "month", "revenue", "file_id", "status") == [
        ("2024-04", 10, 5, "new")
    ]
    snapshot = Warehouse(spark, output).current()
    for table in (LINES, FACT):
        assert_same_rows(
            collect_rows(snapshot.read(table), "source", "qty"),
            [("Raw - 2024-03", 1), ("2024-04.csv", 5)],
        )
    assert_same_rows(
        collect_rows(snapshot.read(REJECTED_DROPS), "file_id", "reason"),
        [(3, "bad_row"), (4, "arrives_twice")],
    )


def test_ingest_writes_lines_and_fact_without_extra_shuffle(
    spark, tables, feed, exchanges, output
):
    manual_summary_rows = summary(("Mar 2024", 4))
    source_dir = tables(
        pasted_lines=[make_line(2), make_line(3)],
        price_rows=[make_price(2, "2.00")],
        summary_rows=manual_summary_rows,
    )
    files_stream = feed(DROP_FILES, [drop(1, make_april_csv(5))])
    ingest_drops(
        files_stream,
        read_raw(spark, source_dir),
        read_table(spark, source_dir, SUMMARY_ROWS),
        output,
    )
    exchange_columns = [columns for _, columns in exchanges if "customer" in columns]
    assert exchange_columns and all(
        "shard" in columns and "line_key" not in columns for columns in exchange_columns
    )

    snapshot = Warehouse(spark, output).current()
    assert tuple(snapshot.read(FACT).columns) == FACT_COLUMNS
    assert_same_rows(
        collect_rows(snapshot.read(FACT), "month", "source_row", "revenue"),
        [("2024-03", 2, 2), ("2024-04", 2, 10)],
    )
    assert_same_rows(
        collect_rows(snapshot.read(LINES), "source_row", "file_id"),
        [(2, None), (3, None), (2, 1)],
    )
    assert_same_rows(
        collect_rows(snapshot.read(STATUSES), "repeat_effect", "status"),
        [(-2, "explained"), (0, "new")],
    )
