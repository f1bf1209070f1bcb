"""Business reporting queries: per-book reports, the monthly close, and consolidated views for head office."""

from pyspark.sql import DataFrame, SparkSession

from depotbooks.operators import consolidation, report
from depotbooks.operators.marts import priced_lines
from depotbooks.operators.repeats import drop_flagged_duplicates
from depotbooks.plans import close
from depotbooks.plans.build import build_marts
from depotbooks.plans.reconcile import reconcile_books
from depotbooks.plans.report import export_reports, read_reported_months, write_reports
from depotbooks.queries.models import fact_sales_lines, monthly_summary
from depotbooks.queries.reconciliation import month_findings, recon_stale_price_detail
from depotbooks.sinks.files import populate_inbox
from depotbooks.sinks.scratch import new_scratch_path
from depotbooks.sources.tables import (
    DROP_FILES,
    LINES,
    PRICES,
    WORKBOOK_FILES,
    read_table,
    read_tables,
)


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rebuilt Summary with its nine report headers, filling amounts that have no sales with 0."""
    return report.summary_with_headers(monthly_summary(spark, data_dir))


def report_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report's Checks table: each month's status, reported and rebuilt revenue, change and explanation."""
    return report.report_checks(month_findings(spark, data_dir))


def report_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's status with its causes and all supporting evidence lines."""
    return report.report_evidence(month_findings(spark, data_dir))


def report_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the rebuilt Summary as display text."""
    return report.display_summary(monthly_summary(spark, data_dir))


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all Summary and Checks rows as CSV that is safe to open in a spreadsheet, and read them back."""
    return export_reports(spark, data_dir, new_scratch_path(spark, "exports"))


def write_report_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each book's report as a workbook, and read every cell back."""
    return write_reports(spark, data_dir, new_scratch_path(spark, "reports"))


def report_from_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts once, run the reconcile, report and export jobs on them, and return each book's outcome."""
    marts_path = new_scratch_path(spark, "marts")
    output_path = new_scratch_path(spark, "reports")
    build_marts(spark, data_dir, marts_path)
    for job in (reconcile_books, write_reports, export_reports):
        job(spark, data_dir, output_path, marts_path)
    return read_reported_months(spark, marts_path, output_path)


def monthly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the stored workbooks and drops in an inbox and run the full monthly close pipeline."""
    inbox = new_scratch_path(spark, "inbox")
    populate_inbox(
        inbox,
        read_table(spark, data_dir, WORKBOOK_FILES),
        read_table(spark, data_dir, DROP_FILES),
    )
    return close.monthly_close(spark, inbox, new_scratch_path(spark, "close"))


def audit_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored workbooks without their CSV drops, and return a before-and-after summary per book."""
    inbox = new_scratch_path(spark, "inbox")
    populate_inbox(inbox, read_table(spark, data_dir, WORKBOOK_FILES))
    return close.audit_workbooks(spark, inbox, new_scratch_path(spark, "audit"))


def consolidated_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly Summary across all books, with year-to-date totals and month-over-month change."""
    return consolidation.consolidated_summary(fact_sales_lines(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up corrected revenue across all books by month, region and product category, with subtotals."""
    return consolidation.revenue_rollup(fact_sales_lines(spark, data_dir))


def stale_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top twenty products by revenue misstated due to stale prices, across all books."""
    return consolidation.stale_price_ranking(recon_stale_price_detail(spark, data_dir))


def approx_distinct_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoice and customer counts across all books, per month, per year and overall."""
    return consolidation.estimate_distinct_counts(read_table(spark, data_dir, LINES))


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's median, 90th and 99th percentile invoice values across all books."""
    return consolidation.estimate_invoice_quantiles(
        drop_flagged_duplicates(
            priced_lines(*read_tables(spark, data_dir, LINES, PRICES))
        )
    )
