"""Build the models, run the data quality checks, and publish marts for the books that pass."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, count, sort_array, struct

from depotbooks.layout import BOOK_MONTH_KEY, SUMMARY_COLUMNS
from depotbooks.operators import marts, quality
from depotbooks.operators.joins import anti_join
from depotbooks.operators.pricing import price_windows
from depotbooks.operators.quality import (
    FACT,
    STAGED_LINES,
    STAGED_PRICES,
    STAGED_REPS,
    SUMMARY,
)
from depotbooks.operators.reconcile import aggregate_metrics_and_causes
from depotbooks.operators.repeats import flag_repeats
from depotbooks.operators.reps import stage_reps
from depotbooks.session import tasks_sized_for
from depotbooks.sinks.scratch import materialize
from depotbooks.sinks.warehouse import DraftRelease, Release, Warehouse
from depotbooks.sources.tables import RawTables, read_raw

CHECK_RESULTS = "check_results"
BLOCKED_BOOKS = "held_back_books"
MONTHLY_METRICS = "month_figures"


def build_marts(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Rebuild the marts in ``output`` from the raw tables in ``source``.

    Returns the published summary with each month's count of published fact rows in ``fact_rows``.
    """
    warehouse = Warehouse(spark, output)
    raw = read_raw(spark, source)
    register_staging_models(raw)
    with warehouse.release() as release:
        publish_marts(release, raw)
    snapshot = warehouse.current()
    fact_counts = (
        snapshot.read(FACT).groupBy(*BOOK_MONTH_KEY).agg(count("*").alias("fact_rows"))
    )
    return snapshot.read(SUMMARY).join(fact_counts, list(BOOK_MONTH_KEY))


def run_checks(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Run the data quality checks on the raw tables in ``source`` and write only the check results."""
    raw = read_raw(spark, source)
    with Warehouse(spark, output).release() as release, tasks_sized_for(raw.lines):
        enriched = quality.materialize_for_checks(raw)
        return release.write(
            CHECK_RESULTS, quality.gate(raw, enriched, marts.monthly_summary(enriched))
        )


def register_staging_models(raw: RawTables) -> dict[str, DataFrame]:
    """Register the three staging models as temporary views and return them keyed by view name."""
    models = {
        STAGED_LINES: flag_repeats(raw.lines),
        STAGED_PRICES: price_windows(raw.prices),
        STAGED_REPS: stage_reps(raw.reps),
    }
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return models


def publish_marts(release: Release | DraftRelease, raw: RawTables) -> None:
    """Run the quality checks, then write the results, the blocked books and the marts for the passing books.

    The build is materialized once in scratch storage, so the published rows are exactly those that were checked.
    Monthly metrics with totals for both discrepancy causes are written alongside the fact and summary tables.
    Reconciliation needs nothing else from the build.
    """
    with tasks_sized_for(raw.lines):
        enriched = materialize(
            marts.build_enriched_lines(raw).drop(
                "price_row", "effective_from", "first_row_price"
            )
        )
        metrics = materialize(aggregate_metrics_and_causes(enriched))
        failures = release.write(
            CHECK_RESULTS, quality.gate(raw, enriched, metrics)
        ).filter("failures > 0")
        _publish_passing_books(release, enriched, metrics, failures)


def _publish_passing_books(
    release: Release | DraftRelease,
    enriched: DataFrame,
    metrics: DataFrame,
    failures: DataFrame,
) -> None:
    tables = {
        FACT: marts.select_fact_rows(enriched),
        SUMMARY: metrics.select(*SUMMARY_COLUMNS),
        MONTHLY_METRICS: metrics,
    }
    passing_tables = {
        name: anti_join(df, failures.select("book_id")) for name, df in tables.items()
    }
    failed_checks = sort_array(
        collect_list(struct("test", "target", "failures"))
    ).alias("failed_checks")
    month_counts = metrics.groupBy("book_id").agg(count("*").alias("months"))
    blocked_books = (
        failures.groupBy("book_id")
        .agg(failed_checks)
        .join(month_counts, "book_id", "left")
        .fillna(0, ["months"])
    )
    release.write_all({**passing_tables, BLOCKED_BOOKS: blocked_books})
