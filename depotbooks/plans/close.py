"""The end-to-end monthly close, from input files to reports, and the one-off audit of legacy workbooks.

A book that fails a stage is excluded from later stages. Processing continues for the other books.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from depotbooks.layout import BOOK_MONTH_KEY
from depotbooks.operators import reconcile, report
from depotbooks.operators.reported import books_without_header
from depotbooks.plans.build import MONTHLY_METRICS, BLOCKED_BOOKS, publish_marts
from depotbooks.plans.extract import LOAD_RESULTS, load_books
from depotbooks.plans.reconcile import FINDINGS, NO_HEADER, publish_findings
from depotbooks.plans.report import REPORT_WORKBOOKS
from depotbooks.sinks.report_workbooks import write_report_workbooks
from depotbooks.sinks.warehouse import DraftRelease, Release, Snapshot, Warehouse
from depotbooks.sources.inbox import list_inbox
from depotbooks.sources.tables import LINES, RAW_TABLE_NAMES, SUMMARY_ROWS, RawTables

HEADLINES = "audit_headlines"
EVIDENCE = "audit_evidence"
DISPLAY_SUMMARY = "audit_display_summary"


def monthly_close(
    spark: SparkSession, inbox: str, output: str, run: str | None = None
) -> DataFrame:
    """Extract, build, reconcile and report. Return each completed book's months and each failed book's stage.

    Each stage overwrites its own tables in a single release, so an interrupted close is safe to rerun.
    Rerunning with the same ``run`` name skips the completed stages. If that run had finished, it restarts from
    the first stage and picks up any files corrected since.
    """
    stages = (
        lambda release: load_books(release, list_inbox(spark, inbox)),
        build_loaded,
        reconcile_built,
        _write_reports,
    )
    warehouse = Warehouse(spark, output)
    last_run, num_completed = warehouse.current().progress("close") or (None, 0)
    if run is None or run != last_run or num_completed == len(stages):
        num_completed = 0
    for stage_number, stage in enumerate(stages[num_completed:], num_completed + 1):
        with warehouse.release() as release:
            stage(release)
            release.note_progress("close", (run, stage_number))
    snapshot = warehouse.current()
    findings = snapshot.read(FINDINGS).join(
        month_sources(snapshot), list(BOOK_MONTH_KEY)
    )
    results = findings.unionByName(get_failed_books(snapshot), allowMissingColumns=True)
    metric_columns = (
        "revenue",
        "units",
        "invoices",
        "top_rep",
        "status",
        "revenue_gap",
        "unexplained",
    )
    return results.select(*BOOK_MONTH_KEY, "stopped_at", "source", *metric_columns)


def audit_workbooks(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Run the close on workbooks only, ignoring drops, and return each book's reconciliation totals.

    ``output`` must be new, empty or contain a previous audit, which is overwritten in a single release.
    """
    warehouse = Warehouse(spark, output)
    warehouse.claim("audit")
    with warehouse.release() as release:
        load_books(release, list_inbox(spark, inbox, with_drops=False))
        build_loaded(release)
        reconcile_built(release)
        findings = release.read(FINDINGS)
        release.write_all(
            {
                HEADLINES: _build_headlines(release),
                EVIDENCE: report.report_evidence(findings),
                DISPLAY_SUMMARY: report.display_summary(findings),
            }
        )
    return warehouse.read(HEADLINES)


def get_failed_books(snapshot: Snapshot | DraftRelease) -> DataFrame:
    """Return the failed books, with the failing stage in ``stopped_at``."""
    rejected = (
        snapshot.read(LOAD_RESULTS)
        .filter("status = 'refused'")
        .selectExpr("book_id", "'extract' AS stopped_at")
    )
    blocked = snapshot.read(BLOCKED_BOOKS).selectExpr("book_id", "'build'")
    return rejected.union(blocked).union(
        snapshot.read(NO_HEADER).selectExpr("book_id", "'reconcile'")
    )


def month_sources(snapshot: Snapshot | DraftRelease) -> DataFrame:
    return snapshot.read(LINES).select(*BOOK_MONTH_KEY, "source").distinct()


def build_loaded(release: Release | DraftRelease) -> None:
    publish_marts(release, RawTables(*map(release.read, RAW_TABLE_NAMES)))


def reconcile_built(release: Release | DraftRelease) -> None:
    summary_rows = release.read(SUMMARY_ROWS)
    built_books = (
        release.read(LOAD_RESULTS)
        .filter("status = 'loaded'")
        .join(release.read(BLOCKED_BOOKS), "book_id", "left_anti")
    )
    findings = reconcile.build_month_findings(
        release.read(MONTHLY_METRICS), summary_rows
    )
    publish_findings(release, findings, books_without_header(built_books, summary_rows))


def _write_reports(release: Release) -> None:
    write_report_workbooks(release.read(FINDINGS), release.new_folder(REPORT_WORKBOOKS))


def _build_headlines(snapshot: Snapshot) -> DataFrame:
    """Return audit totals per book: null for failed books and zero for completed books with no months."""
    metrics = reconcile.summarize_findings(snapshot.read(FINDINGS)).filter(
        "scope = 'book'"
    )
    columns = (
        "overstated",
        "understated",
        "months",
        "months_matched",
        "months_unexplained",
    )
    failed = get_failed_books(snapshot)
    completed = (
        snapshot.read(LOAD_RESULTS)
        .filter("status = 'loaded'")
        .join(failed, "book_id", "left_anti")
    )
    totals = completed.join(metrics, "book_id", "left").select(
        "book_id", *(zeroifnull(c).alias(c) for c in columns)
    )
    return failed.unionByName(totals, allowMissingColumns=True)
