"""Streaming jobs for pasted lines. There is no watermark, because duplicates count however late they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from depotbooks.layout import BOOK_MONTH_KEY
from depotbooks.operators import increments
from depotbooks.operators.joins import only, prefilter_by_keys
from depotbooks.operators.quality import SUMMARY
from depotbooks.operators.repeats import DEDUP_KEY, count_line_occurrences
from depotbooks.session import run_concurrently
from depotbooks.sinks.partitions import MONTH, Reach
from depotbooks.sinks.scratch import materialize
from depotbooks.sinks.warehouse import Release, Warehouse
from depotbooks.sources.tables import PRICES, REPS
from depotbooks.streaming.batches import apply_batches

REPEAT_ALERTS = "repeat_alerts"
FIRST_COPIES = "first_copies"
REP_TOTALS = "rep_totals"


def keep_repeat_alerts(
    lines: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain and return a table of the duplicated lines in the ``lines`` stream.

    Spark stores three numbers of state per distinct line and emits only the rows updated by each batch.
    """

    def upsert_alerts(release: Release, updates: DataFrame) -> None:
        release.upsert(REPEAT_ALERTS, updates, DEDUP_KEY)

    warehouse = Warehouse(lines.sparkSession, output)
    apply_batches(
        count_line_occurrences(lines).filter("copies > 1"),
        warehouse,
        "repeat_alerts",
        upsert_alerts,
        every,
    )
    return warehouse.read(REPEAT_ALERTS)


def maintain_monthly_summary(
    lines: DataFrame,
    prices: DataFrame,
    reps: DataFrame,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return the monthly summary of the ``lines`` stream, including the raw row count ``pasted``.

    Only a batch's changes to the deduplicated lines are priced, and their sums are added to the stored rep totals.
    Stored lines are read only for the batch's months and book range, to detect previously seen lines and invoices.
    """
    warehouse = Warehouse(lines.sparkSession, output)
    warehouse.claim("monthly_summary")
    if PRICES not in warehouse.current():
        with warehouse.release() as release:
            release.write_all({PRICES: prices, REPS: reps})
    apply_batches(lines, warehouse, "monthly_summary", _add_to_summary, every)
    return warehouse.read(SUMMARY)


def _add_to_summary(release: Release, batch: DataFrame) -> None:
    row_counts = materialize(
        batch.groupBy(*BOOK_MONTH_KEY).agg(count("*").alias("pasted"))
    )
    months = row_counts.select(*BOOK_MONTH_KEY)
    bounds = Reach.of(months)

    def read_or_empty(name: str, template: DataFrame) -> DataFrame:
        return (
            release.read(name, bounds) if name in release else template.filter("false")
        )

    existing_lines = prefilter_by_keys(
        read_or_empty(FIRST_COPIES, batch.withColumn("sign", lit(1))), months
    )
    line_deltas = materialize(increments.compute_line_deltas(batch, existing_lines))
    ref_tables = (release.read(name, bounds) for name in (PRICES, REPS))
    totals = increments.compute_total_deltas(
        row_counts, line_deltas, existing_lines, *ref_tables
    )
    totals = totals.unionByName(only(read_or_empty(REP_TOTALS, totals), months))

    def upsert_summary() -> None:
        updated_totals = release.upsert(
            REP_TOTALS, increments.aggregate_totals(totals), BOOK_MONTH_KEY
        )
        release.upsert(
            SUMMARY,
            increments.build_summary_from_totals(updated_totals),
            BOOK_MONTH_KEY,
        )

    run_concurrently(
        release.spark,
        upsert_summary,
        lambda: release.append(FIRST_COPIES, line_deltas, in_place_by=MONTH),
    )
