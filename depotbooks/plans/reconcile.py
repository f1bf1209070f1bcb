"""Reconcile the rebuilt Summary against the manually entered one and write the findings."""

from pyspark.sql import DataFrame, SparkSession

from depotbooks.operators import old_rules, reconcile, report
from depotbooks.operators.marts import build_enriched_lines
from depotbooks.operators.reported import books_without_header, reported_cells
from depotbooks.plans.build import MONTHLY_METRICS
from depotbooks.sinks.warehouse import Release, Warehouse
from depotbooks.sources.tables import LINES, SUMMARY_ROWS, read_raw, read_table

FINDINGS = "month_findings"
DIFFERENCES = "cell_differences"
CAUSES = "month_causes"
STATUSES = "month_statuses"
NO_HEADER = "books_without_header"
REPORTED_CELLS = "reported_cells"
LEGACY_SUMMARY = "legacy_summary"


def reconcile_books(
    spark: SparkSession, source: str, output: str, marts: str | None = None
) -> DataFrame:
    """Reconcile the books in ``source``, write the findings and return one row per month.

    An unexplained month is recorded as a finding and does not fail the job. See ``read_monthly_metrics`` for ``marts``.
    """
    metrics = read_monthly_metrics(spark, source, marts)
    summary_rows = read_table(spark, source, SUMMARY_ROWS)
    rejected_books = (
        books_without_header(metrics, summary_rows)
        if marts
        else _find_rejected_books(spark, source)
    )
    with Warehouse(spark, output).release() as release:
        findings = publish_findings(
            release,
            reconcile.build_month_findings(metrics, summary_rows),
            rejected_books,
        )
    return report.overview(findings)


def read_monthly_metrics(
    spark: SparkSession, source: str, marts: str | None
) -> DataFrame:
    """Return the rebuilt monthly metrics with totals for both discrepancy causes.

    If ``marts`` (a build's output path) is given, read the metrics of its published books without scanning any lines.
    Otherwise compute them from the raw tables in ``source``, including books that fail the data quality checks.
    """
    if marts:
        return Warehouse(spark, marts).read(MONTHLY_METRICS)
    return reconcile.aggregate_metrics_and_causes(
        build_enriched_lines(read_raw(spark, source))
    )


def publish_findings(
    release: Release, findings: DataFrame, rejected_books: DataFrame
) -> DataFrame:
    """Write the findings, the three flattened tables derived from them and the books with no Summary header."""
    stored_findings = release.write(FINDINGS, findings)
    release.write_all(
        {
            DIFFERENCES: reconcile.cell_differences(stored_findings),
            CAUSES: reconcile.explode_causes(stored_findings),
            STATUSES: reconcile.select_statuses(stored_findings),
            NO_HEADER: rejected_books,
        }
    )
    return stored_findings


def write_reported_metrics(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the reported metrics in long format and the books with no Summary header. Return the metrics."""
    warehouse = Warehouse(spark, output)
    cells = reported_cells(read_table(spark, source, SUMMARY_ROWS))
    with warehouse.release() as release:
        release.write_all(
            {REPORTED_CELLS: cells, NO_HEADER: _find_rejected_books(spark, source)}
        )
    return warehouse.read(REPORTED_CELLS)


def audit_data_entry(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write each Summary as computed by the legacy formulas and return the reported cells that still differ."""
    with Warehouse(spark, output).release() as release:
        legacy = release.write(
            LEGACY_SUMMARY, old_rules.legacy_summary(read_raw(spark, source))
        )
    return reconcile.cell_differences(
        reconcile.compare_summaries(legacy, read_table(spark, source, SUMMARY_ROWS))
    )


def _find_rejected_books(spark: SparkSession, source: str) -> DataFrame:
    summary_rows = read_table(spark, source, SUMMARY_ROWS)
    books = (
        read_table(spark, source, LINES)
        .select("book_id")
        .union(summary_rows.select("book_id"))
    )
    return books_without_header(books, summary_rows)
