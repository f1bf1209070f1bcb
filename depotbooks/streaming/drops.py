"""Streaming jobs for delivered files. There is no lateness cutoff: late-arriving files update the affected data."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from depotbooks.layout import BOOK_MONTH_KEY, SUMMARY_COLUMNS
from depotbooks.operators import deliveries, marts, reconcile, validation
from depotbooks.operators.joins import only
from depotbooks.operators.quality import FACT, SUMMARY
from depotbooks.plans import merge_drops
from depotbooks.plans.merge_drops import LEDGER, LOADED_MONTHS
from depotbooks.plans.reconcile import STATUSES
from depotbooks.session import run_concurrently, tasks_sized_for
from depotbooks.sinks.partitions import Reach
from depotbooks.sinks.scratch import materialize
from depotbooks.sinks.warehouse import Release, Warehouse
from depotbooks.sources.tables import LINES, PRICES, REPS, SUMMARY_ROWS, RawTables
from depotbooks.streaming.batches import apply_batches


def maintain_drop_ledger(
    files: DataFrame, lines: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Record the outcome of each file in the ``files`` stream, given the loaded ``lines``, and return the ledger."""
    warehouse = Warehouse(files.sparkSession, output)
    warehouse.claim("drop_ledger")
    if LOADED_MONTHS not in warehouse.current():
        with warehouse.release() as release:
            release.write(LOADED_MONTHS, deliveries.get_loaded_months(lines))

    def update_ledger(release: Release, batch: DataFrame) -> None:
        validation_results = validation.summarize_drop_validation(
            merge_drops.validate_drops(batch)
        )
        merge_drops.upsert_ledger(release, validation_results, Reach.of(batch))

    apply_batches(files, warehouse, "drop_ledger", update_ledger, every)
    return warehouse.read(LEDGER).selectExpr(
        "file_id", "book_id", "file_name", "outcome", "good_rows AS lines"
    )


def ingest_drops(
    files: DataFrame,
    raw: RawTables,
    summary_rows: DataFrame,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Ingest each file in the ``files`` stream into the lines, fact, summary and status tables.

    The tables are initialized with a full build of ``raw``. After that, only the months a file supplies are rebuilt,
    using just that file and its book's reference tables, since no model has cross-month dependencies. Returns the
    summary of those months.
    """
    warehouse = Warehouse(files.sparkSession, output)
    warehouse.claim("ingest_drops")
    ref_tables = {PRICES: raw.prices, REPS: raw.reps, SUMMARY_ROWS: summary_rows}
    if LOADED_MONTHS not in warehouse.current():
        with warehouse.release() as release, tasks_sized_for(raw.lines):
            tables = merge_drops.build_initial_tables(raw.lines) | ref_tables
            initial_lines = tables.pop(LINES)
            # Batches patch the lines and fact tables without reading them, so skip the shuffle to partition them.
            run_concurrently(
                release.spark,
                lambda: release.write_all(tables),
                lambda: release.write_flat(LINES, initial_lines),
                lambda: _build_marts(release, raw, summary_rows),
            )

    def ingest_batch(release: Release, batch: DataFrame) -> None:
        bounds = Reach.of(batch)
        months, lines = merge_drops.merge_deliveries(release, batch, bounds)
        prices, reps, summaries = (
            only(release.read(name, bounds), months.select("book_id"))
            for name in ref_tables
        )
        with tasks_sized_for(lines):
            _rebuild_months(release, months, RawTables(lines, prices, reps), summaries)

    apply_batches(files, warehouse, "ingest_drops", ingest_batch, every)
    snapshot = warehouse.current()
    month_files = (
        snapshot.read(LEDGER)
        .filter(deliveries.SUPPLIES_MONTH)
        .select(*BOOK_MONTH_KEY, "file_id")
    )
    statuses = snapshot.read(STATUSES).select(*BOOK_MONTH_KEY, "status")
    return (
        snapshot.read(SUMMARY)
        .join(month_files, list(BOOK_MONTH_KEY))
        .join(statuses, list(BOOK_MONTH_KEY), "left")
    )


def _build_marts(release: Release, raw: RawTables, summary_rows: DataFrame) -> None:
    """Run a full build of the fact, summary and status tables from ``raw``."""
    enriched = release.write_unflagged(
        FACT, _build_modelled_lines(raw), "is_repeat_paste", marts.FACT_COLUMNS
    )
    _write_summary_and_statuses(release.write, enriched, summary_rows)


def _rebuild_months(
    release: Release, months: DataFrame, raw: RawTables, summary_rows: DataFrame
) -> None:
    """Overwrite ``months`` in the fact, summary and status tables with rows rebuilt from ``raw``."""
    enriched = materialize(_build_modelled_lines(raw))
    run_concurrently(
        release.spark,
        lambda: _write_summary_and_statuses(
            lambda name, df: release.replace(name, months, df), enriched, summary_rows
        ),
        lambda: release.replace(FACT, months, marts.select_fact_rows(enriched)),
    )


def _build_modelled_lines(raw: RawTables) -> DataFrame:
    """Build enriched lines with only the columns needed for the fact table and the discrepancy causes."""
    return marts.build_enriched_lines(raw).select(
        *marts.FACT_COLUMNS, "is_listed", "legacy_price", "is_repeat_paste"
    )


def _write_summary_and_statuses(
    write_table: Callable[[str, DataFrame], DataFrame],
    enriched: DataFrame,
    summary_rows: DataFrame,
) -> None:
    """Compute the summary and statuses of the ``enriched`` lines and write each with ``write_table(name, df)``."""
    findings = reconcile.build_month_findings(
        reconcile.aggregate_metrics_and_causes(enriched), summary_rows, all_books=True
    )
    # Neither table includes the cause descriptions, so prune them to let Spark skip aggregating them.
    months = materialize(
        findings.select(
            *dict.fromkeys(
                (*SUMMARY_COLUMNS, *reconcile.select_statuses(findings).columns)
            )
        )
    )
    run_concurrently(
        enriched.sparkSession,
        lambda: write_table(SUMMARY, months.select(*SUMMARY_COLUMNS)),
        lambda: write_table(
            STATUSES, reconcile.select_statuses(months.filter("status IS NOT NULL"))
        ),
    )
