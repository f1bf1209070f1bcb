"""Incrementally close the books whose files have changed. A book with an invalid file keeps its last good report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, sha2

from depotbooks.layout import BOOK_MONTH_KEY
from depotbooks.operators.joins import only, anti_join
from depotbooks.operators.quality import FACT, SUMMARY
from depotbooks.plans.build import CHECK_RESULTS, BLOCKED_BOOKS
from depotbooks.plans.close import (
    build_loaded,
    month_sources,
    reconcile_built,
    get_failed_books,
)
from depotbooks.plans.extract import (
    LOAD_ERRORS,
    LOAD_RESULTS,
    load_books,
    read_tab_rows,
)
from depotbooks.plans.reconcile import (
    CAUSES,
    DIFFERENCES,
    FINDINGS,
    NO_HEADER,
    STATUSES,
)
from depotbooks.plans.report import REPORT_WORKBOOKS
from depotbooks.session import run_concurrently
from depotbooks.sinks.report_workbooks import write_report_workbooks
from depotbooks.sinks.scratch import materialize
from depotbooks.sinks.warehouse import DraftRelease, Release, Snapshot, Warehouse
from depotbooks.sources.drops import is_csv
from depotbooks.sources.inbox import Inbox, list_inbox

SEEN_FILES = "seen_files"
TAB_ROWS = "tab_rows"
BOOK_RUNS = "book_runs"
REPORT_MONTHS = "report_months"
REPORT_FILES = "report_files"

# These record why books failed and are updated on every attempt. Other tables change only when a book succeeds.
_LAST_ATTEMPT_TABLES = (
    LOAD_ERRORS,
    LOAD_RESULTS,
    CHECK_RESULTS,
    BLOCKED_BOOKS,
    NO_HEADER,
)

_FILE_KEY = ["book_id", "is_drop", "file_name"]


def refresh_from_inbox(
    spark: SparkSession, inbox: str, output: str, run: int | None = None
) -> DataFrame:
    """Run the monthly close for books with a new, modified or deleted workbook or CSV drop, in a single release.

    Returns those books with their ``stopped_at`` stage and the months in their current report; ``report_run`` is
    the run that wrote the report. A run that detects no changes publishes nothing and returns no rows. ``run``
    defaults to one more than the last run that processed a book.
    """
    warehouse = Warehouse(spark, output)
    warehouse.claim("refresh")
    before = warehouse.current()
    listed_inbox = list_inbox(spark, inbox)
    is_first_run = BOOK_RUNS not in before
    run = run or (before.progress("refresh") or 0) + 1
    files = _detect_changed_files(before, listed_inbox)
    changed_files = files.filter("NOT digest <=> former_digest")
    books = materialize(changed_files.select("book_id").distinct())
    if is_first_run or not files.isEmpty():
        with warehouse.release() as release:
            existing_files = files.filter("digest IS NOT NULL").drop("former_digest")
            release.replace(SEEN_FILES, files.select(*_FILE_KEY), existing_files)
            if is_first_run or not books.isEmpty():
                _close_books(
                    release,
                    listed_inbox,
                    books,
                    changed_files.filter("NOT is_drop").select("book_id"),
                    run,
                )
                release.note_progress("refresh", run)
    after = warehouse.current()
    processed_books = after.read(BOOK_RUNS).filter(col("run") == run)
    return processed_books.join(after.read(REPORT_MONTHS), "book_id", "left").select(
        "run",
        *BOOK_MONTH_KEY,
        "stopped_at",
        "report_run",
        "source",
        "revenue",
        "units",
        "status",
    )


def _detect_changed_files(before: Snapshot, inbox: Inbox) -> DataFrame:
    """Return added, deleted and modified files with their current and previous content ``digest``.

    Files with an unchanged path, size and modification time are not read. A misnamed folder is treated as a file
    with no book.
    """
    candidates = inbox.listing.filter(expr("is_drop IS NOT TRUE") | is_csv())
    current_files = candidates.selectExpr(
        "book_id",
        "is_drop",
        "coalesce(file_name, path) AS file_name",
        "struct(path, size, modified) AS stamp",
    )
    empty_state = current_files.withColumn("digest", lit("")).filter("false")
    seen_files = before.read(SEEN_FILES) if SEEN_FILES in before else empty_state
    previous_files = seen_files.withColumnsRenamed(
        {"stamp": "former_stamp", "digest": "former_digest"}
    )
    metadata_changes = materialize(
        current_files.unionByName(previous_files, allowMissingColumns=True)
        .groupBy(*_FILE_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("stamp", "former_stamp", "former_digest")
            )
        )
        .filter("NOT stamp <=> former_stamp")
        .drop("former_stamp")
    )
    is_file = expr("stamp.size IS NOT NULL")
    hashed_files = inbox.read(
        metadata_changes.filter(is_file).select("*", "stamp.path")
    ).withColumn("digest", sha2("content", 256))
    deleted_or_misnamed = metadata_changes.filter(~is_file).withColumn(
        "digest", col("stamp.path")
    )
    return materialize(
        deleted_or_misnamed.unionByName(hashed_files.drop("path", "content"))
    )


def _filter_inbox(inbox: Inbox, books: DataFrame) -> Inbox:
    return inbox._replace(listing=only(inbox.listing, books, match_nulls=True))


def _current_tab_rows(
    release: Release, inbox: Inbox, books: DataFrame, changed_workbooks: DataFrame
) -> DataFrame:
    """Return the validated workbook rows for ``books``, invalidating the stored rows of ``changed_workbooks``.

    Most books are reprocessed only because of a CSV drop, so the rows of an unchanged workbook are reused from the
    run that parsed it.
    """
    if TAB_ROWS not in release:
        return release.write(TAB_ROWS, read_tab_rows(_filter_inbox(inbox, books)))
    parsed_books = (
        release.read(TAB_ROWS).filter("is_readable IS NOT NULL").select("book_id")
    )
    books_to_parse = materialize(
        anti_join(books, anti_join(parsed_books, changed_workbooks))
    )
    if not books_to_parse.isEmpty():
        release.replace(
            TAB_ROWS,
            books_to_parse,
            read_tab_rows(_filter_inbox(inbox, books_to_parse)),
        )
    return materialize(only(release.read(TAB_ROWS), books))


def _close_books(
    release: Release,
    inbox: Inbox,
    books: DataFrame,
    changed_workbooks: DataFrame,
    run: int,
) -> None:
    draft = DraftRelease(
        release.spark, read_once=(FACT, SUMMARY, DIFFERENCES, CAUSES, STATUSES)
    )
    load_books(
        draft,
        _filter_inbox(inbox, books),
        lambda: _current_tab_rows(release, inbox, books, changed_workbooks),
    )
    build_loaded(draft)
    reconcile_built(draft)
    # A book whose files were all deleted is never loaded, so it also stops at the extract stage.
    loaded_books = (
        draft.read(LOAD_RESULTS).filter("status = 'loaded'").select("book_id", "status")
    )
    attempts = materialize(
        books.join(get_failed_books(draft), "book_id", "left")
        .join(loaded_books, "book_id", "left")
        .selectExpr(
            "book_id",
            f"{run} AS run",
            "if(status IS NULL, 'extract', stopped_at) AS stopped_at",
        )
    )
    successful_books = attempts.filter("stopped_at IS NULL").select("book_id")

    folder = release.new_folder(REPORT_WORKBOOKS, keep_earlier=True)
    findings = draft.read(FINDINGS)
    report_files = write_report_workbooks(findings, folder).withColumn(
        "path", concat_ws("/", lit(folder), "path")
    )
    report_months = findings.join(
        month_sources(draft), list(BOOK_MONTH_KEY)
    ).selectExpr(
        *BOOK_MONTH_KEY, f"{run} AS report_run", "source", "revenue", "units", "status"
    )
    result_tables = {
        name: only(df, successful_books)
        for name, df in draft.tables.items()
        if name not in _LAST_ATTEMPT_TABLES
    }
    diagnostic_tables = {name: draft.read(name) for name in _LAST_ATTEMPT_TABLES}
    run_concurrently(
        release.spark,
        lambda: release.replace_all(
            successful_books,
            result_tables | {REPORT_MONTHS: report_months, REPORT_FILES: report_files},
        ),
        lambda: release.replace_all(books, diagnostic_tables | {BOOK_RUNS: attempts}),
    )
