"""Reconcile the reported Summary against the rebuilt one: differences, causes and unexplained residuals."""

from pyspark.sql import DataFrame, SparkSession

from depotbooks.operators import causes, marts, old_rules, reconcile, reported
from depotbooks.plans import reconcile as reconcile_job
from depotbooks.sinks.scratch import new_scratch_path
from depotbooks.sources.tables import (
    LINES,
    PRICES,
    SUMMARY_ROWS,
    read_raw,
    read_table,
    read_tables,
)


def month_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wide row per reconciled month. The reports and most queries in this module derive from it."""
    return reconcile.findings_from_raw(
        read_raw(spark, data_dir), read_table(spark, data_dir, SUMMARY_ROWS)
    )


def scan_reported_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported metrics by label and measure, storing them with the list of books missing a Summary header."""
    return reconcile_job.write_reported_metrics(
        spark, data_dir, new_scratch_path(spark, "reported")
    )


def recon_new_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months that have lines but were never reported, and reported labels that have no lines."""
    return reported.find_unmatched_periods(
        *read_tables(spark, data_dir, LINES, SUMMARY_ROWS)
    )


def recon_cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Summary cells whose reported and rebuilt values differ."""
    summary = marts.monthly_summary(marts.build_sales_fact(read_raw(spark, data_dir)))
    return reconcile.cell_differences(
        reconcile.compare_summaries(summary, read_table(spark, data_dir, SUMMARY_ROWS))
    )


def recon_repeat_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue that duplicates added to each month at the earliest price, with the contributing rows."""
    return causes.repeat_effect(
        marts.priced_lines(*read_tables(spark, data_dir, LINES, PRICES))
    )


def recon_stale_price_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales valued at a stale price instead of the effective price, by month and product."""
    return causes.compute_stale_price_detail(
        marts.build_enriched_lines(read_raw(spark, data_dir))
    )


def recon_stale_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each month's stale prices into one cause, with an evidence line per product and price."""
    return causes.compute_stale_price_effect(
        marts.build_enriched_lines(read_raw(spark, data_dir))
    )


def recon_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the causes (duplicate lines, stale prices) for each month with a Summary mismatch."""
    return reconcile.explode_causes(
        reconcile.without_evidence(month_findings(spark, data_dir))
    ).drop("evidence")


def recon_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's revenue variance into duplicates, stale prices and a residual, and derive its status."""
    return reconcile.select_statuses(month_findings(spark, data_dir))


def recon_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize overstated revenue, understated revenue and matched months, per book and overall."""
    return reconcile.summarize_findings(month_findings(spark, data_dir)).drop(
        "months_unexplained"
    )


def reconcile_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every book, store the findings, and return one row per month."""
    return reconcile_job.reconcile_books(
        spark, data_dir, new_scratch_path(spark, "findings")
    )


def legacy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's Summary using the legacy workbook rules: duplicates included, first-match price lookup."""
    return old_rules.legacy_summary(read_raw(spark, data_dir))


def legacy_summary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the Summary computed with the legacy rules, and list the reported cells that still do not match."""
    return reconcile_job.audit_data_entry(
        spark, data_dir, new_scratch_path(spark, "old-rules")
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between each month's reported and rebuilt revenue into five effects."""
    return old_rules.revenue_bridge(
        read_raw(spark, data_dir), read_table(spark, data_dir, SUMMARY_ROWS)
    )


def short_fill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months whose reported revenue covers only the leading rows, and return the last row covered."""
    return old_rules.incomplete_formula_fills(
        *read_tables(spark, data_dir, LINES, PRICES, SUMMARY_ROWS)
    )


def rep_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rep's monthly revenue and rank before and after the corrections."""
    return old_rules.rep_restatement(*read_tables(spark, data_dir, LINES, PRICES))
