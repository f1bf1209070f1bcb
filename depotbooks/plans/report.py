"""Publish the rebuilt Summary and its Checks for business users, as workbooks or CSV.

Both jobs read the Summary rows from ``source``. If ``marts`` is given, they report on the books published there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from depotbooks.layout import BOOK_MONTH_KEY
from depotbooks.operators import reconcile
from depotbooks.operators.report import report_checks
from depotbooks.plans.build import BLOCKED_BOOKS
from depotbooks.plans.reconcile import CAUSES, NO_HEADER, STATUSES, read_monthly_metrics
from depotbooks.session import run_concurrently
from depotbooks.sinks import report_csv
from depotbooks.sinks.report_workbooks import (
    read_report_workbooks,
    read_report_index,
    write_report_workbooks,
)
from depotbooks.sinks.scratch import materialize
from depotbooks.sinks.warehouse import Snapshot, Warehouse
from depotbooks.sources.tables import SUMMARY_ROWS, read_table

REPORT_WORKBOOKS = "report_workbooks"
SUMMARY_CSV = "summary_csv"
CHECKS_CSV = "checks_csv"


def write_reports(
    spark: SparkSession, source: str, output: str, marts: str | None = None
) -> DataFrame:
    """Overwrite the report workbooks in ``output``, one per reconciled book, and read their cells back."""
    warehouse = Warehouse(spark, output)
    findings = reconcile.build_month_findings(
        read_monthly_metrics(spark, source, marts),
        read_table(spark, source, SUMMARY_ROWS),
    )
    with warehouse.release() as release:
        write_report_workbooks(findings, release.new_folder(REPORT_WORKBOOKS))
    return read_report_workbooks(spark, warehouse.current().folder(REPORT_WORKBOOKS))


def export_reports(
    spark: SparkSession, source: str, output: str, marts: str | None = None
) -> DataFrame:
    """Overwrite both CSV exports in ``output`` and read the Summary back with each month's status and explanation."""
    warehouse = Warehouse(spark, output)
    metrics = read_monthly_metrics(spark, source, marts)
    summary_rows = read_table(spark, source, SUMMARY_ROWS)
    findings = reconcile.build_month_findings(
        metrics, summary_rows, all_books=not marts
    )
    summary = materialize(reconcile.without_evidence(findings))
    checks = report_checks(summary.filter("status IS NOT NULL"))
    with warehouse.release() as release:
        run_concurrently(
            spark,
            lambda: report_csv.write_summary_csv(
                summary, release.new_folder(SUMMARY_CSV)
            ),
            lambda: report_csv.write_checks_csv(checks, release.new_folder(CHECKS_CSV)),
        )
    return _read_exports(warehouse.current())


def read_reported_months(spark: SparkSession, marts: str, output: str) -> DataFrame:
    """Read from ``output`` the reporting outcome of each book that has lines in the ``marts`` build."""
    snapshot = Warehouse(spark, output).current()
    join_keys = list(BOOK_MONTH_KEY)
    evidence_counts = (
        snapshot.read(CAUSES)
        .groupBy(*join_keys)
        .agg(F.sum(size("evidence")).alias("evidence_lines"))
    )
    reported = (
        _read_exports(snapshot)
        .join(
            read_report_index(spark, snapshot.folder(REPORT_WORKBOOKS)),
            "book_id",
            "left_semi",
        )
        .join(snapshot.read(STATUSES).drop("status"), join_keys)
        .join(evidence_counts, join_keys, "left")
        .selectExpr(
            *join_keys,
            "'reported' AS outcome",
            "revenue",
            "units",
            "status",
            "revenue_gap",
            "repeat_effect",
            "price_effect",
            "unexplained",
            "why",
            "zeroifnull(evidence_lines) AS evidence_lines",
        )
    )
    blocked_books = (
        Warehouse(spark, marts)
        .read(BLOCKED_BOOKS)
        .filter("months > 0")
        .selectExpr("book_id", "'held_back'")
    )
    unreported = (
        snapshot.read(NO_HEADER)
        .selectExpr("book_id", "'no_header' AS outcome")
        .union(blocked_books)
    )
    return reported.unionByName(unreported, allowMissingColumns=True)


def _read_exports(snapshot: Snapshot) -> DataFrame:
    summary = report_csv.read_summary_csv(snapshot.spark, snapshot.folder(SUMMARY_CSV))
    checks = report_csv.read_checks_csv(snapshot.spark, snapshot.folder(CHECKS_CSV))
    return summary.join(
        checks.select(*BOOK_MONTH_KEY, "status", "why"), list(BOOK_MONTH_KEY), "left"
    )
