"""Runs one of the library's jobs from an input folder to an output folder."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from depotbooks.plans import (
    build,
    close,
    extract,
    merge_drops,
    price_edits,
    reconcile,
    refresh,
    report,
)
from depotbooks.queries.catalogue import QUERIES
from depotbooks.session import start_session
from depotbooks.sinks.warehouse import UnmanagedFolderError, Snapshot, Warehouse
from depotbooks.sources.tables import (
    DROP_FILES,
    LINES,
    PRICE_EDITS,
    PRICES,
    REPS,
    SCHEMAS,
    SHEET_ROWS,
    SUMMARY_ROWS,
    RawTables,
    read_raw,
    read_table,
)
from depotbooks.streaming.drops import ingest_drops, maintain_drop_ledger
from depotbooks.streaming.feeds import read_feed
from depotbooks.streaming.lines import maintain_monthly_summary, keep_repeat_alerts
from depotbooks.streaming.prices import maintain_price_windows

_ARGUMENTS = {
    "name": f"one of {', '.join(QUERIES)}",
    "inbox": "folder with one folder of files per book",
    "source": "folder of input tables, or the output of an earlier job",
    "feed": "Parquet file or folder with the new rows",
    "output": "folder to publish the results in",
    "--run": "a name for this run; a stopped run of the same name goes on where it was",
    "--marts": "output of a build; its published figures are used, and only the Summary rows come from the source",
    "--every": "keep running and look for new files at this interval, such as '5 minutes'",
}


class CommandContext(argparse.Namespace):
    """Parsed CLI arguments, with helpers for reading the tables they refer to."""

    spark: SparkSession

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source, name)

    def raw(self) -> RawTables:
        return read_raw(self.spark, self.source)

    def batch(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.feed)

    def stream(self, table: str) -> DataFrame:
        return read_feed(self.spark, self.feed, table)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="depotbooks", description=__doc__)
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the job's result to print",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="exit with 1 if the output lists a faulty book or file",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        usage: str, description: str, job: Callable[[CommandContext], DataFrame]
    ) -> None:
        name, *arguments = usage.split()
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            extra_kwargs = (
                {"choices": QUERIES, "metavar": argument} if argument == "name" else {}
            )
            subparser.add_argument(argument, help=_ARGUMENTS[argument], **extra_kwargs)

    add_command(
        "close inbox output --run",
        "extract, build, reconcile and report, in that order",
        lambda ctx: close.monthly_close(ctx.spark, ctx.inbox, ctx.output, ctx.run),
    )
    add_command(
        "refresh inbox output",
        "close only the books with new or changed files; a book that stops keeps its last report",
        lambda ctx: refresh.refresh_from_inbox(ctx.spark, ctx.inbox, ctx.output),
    )
    add_command(
        "faults inbox output",
        "list every fault in the files with its place and value, and load nothing",
        lambda ctx: extract.list_load_errors(ctx.spark, ctx.inbox, ctx.output),
    )
    add_command(
        "extract inbox output",
        "load workbooks and drops into the raw tables",
        lambda ctx: extract.extract(ctx.spark, ctx.inbox, ctx.output),
    )
    add_command(
        "load-rows source output",
        "load exports that are already split into cells",
        lambda ctx: extract.load_sheet_rows(ctx.table(SHEET_ROWS), ctx.output),
    )
    add_command(
        "build source output",
        "build and check the marts, and publish the books that pass",
        lambda ctx: build.build_marts(ctx.spark, ctx.source, ctx.output),
    )
    add_command(
        "check source output",
        "run the data checks only",
        lambda ctx: build.run_checks(ctx.spark, ctx.source, ctx.output).filter(
            "failures > 0"
        ),
    )
    add_command(
        "reconcile source output --marts",
        "compare the typed Summaries with the rebuilt ones and explain the gaps",
        lambda ctx: reconcile.reconcile_books(
            ctx.spark, ctx.source, ctx.output, ctx.marts
        ),
    )
    add_command(
        "report source output --marts",
        "write each book's report workbook",
        lambda ctx: report.write_reports(ctx.spark, ctx.source, ctx.output, ctx.marts),
    )
    add_command(
        "export source output --marts",
        "export all Summary and Checks rows as CSV",
        lambda ctx: report.export_reports(ctx.spark, ctx.source, ctx.output, ctx.marts),
    )
    add_command(
        "audit inbox output",
        "give each old workbook its before-and-after headline",
        lambda ctx: close.audit_workbooks(ctx.spark, ctx.inbox, ctx.output),
    )
    add_command(
        "merge-drops source feed output",
        "merge delivered months into the stored lines",
        lambda ctx: merge_drops.merge_drops(
            ctx.spark, ctx.source, ctx.batch(DROP_FILES), ctx.output
        ),
    )
    add_command(
        "merge-prices source feed output",
        "merge edits into the stored price lists",
        lambda ctx: price_edits.merge_price_edits(
            ctx.spark, ctx.source, ctx.batch(PRICE_EDITS), ctx.output
        ),
    )
    add_command(
        "restate source feed output",
        "apply price edits to the stored marts",
        lambda ctx: price_edits.restate_months(
            ctx.spark, ctx.source, ctx.batch(PRICE_EDITS), ctx.output
        ),
    )
    add_command(
        "stream-drops source feed output --every",
        "carry arriving files through to the marts and statuses",
        lambda ctx: ingest_drops(
            ctx.stream(DROP_FILES),
            ctx.raw(),
            ctx.table(SUMMARY_ROWS),
            ctx.output,
            ctx.every,
        ),
    )
    add_command(
        "stream-ledger source feed output --every",
        "keep the ledger of arriving files",
        lambda ctx: maintain_drop_ledger(
            ctx.stream(DROP_FILES), ctx.table(LINES), ctx.output, ctx.every
        ),
    )
    add_command(
        "stream-repeats feed output --every",
        "keep the list of lines that came more than once",
        lambda ctx: keep_repeat_alerts(ctx.stream(LINES), ctx.output, ctx.every),
    )
    add_command(
        "stream-summary source feed output --every",
        "keep the monthly summary of arriving lines",
        lambda ctx: maintain_monthly_summary(
            ctx.stream(LINES), ctx.table(PRICES), ctx.table(REPS), ctx.output, ctx.every
        ),
    )
    add_command(
        "stream-prices source feed output --every",
        "keep the price windows as edits arrive",
        lambda ctx: maintain_price_windows(
            ctx.stream(PRICE_EDITS), ctx.table(PRICES), ctx.output, ctx.every
        ),
    )
    add_command(
        "query name source output",
        "run a ready-made query and publish its result",
        _publish_query,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job. Invalid books and unexplained months are job results, so by default they don't affect the exit code."""
    ctx = build_parser().parse_args(argv, CommandContext())
    ctx.spark = start_session()
    try:
        result_df = ctx.job(ctx)
    except UnmanagedFolderError as error:
        print(error, file=sys.stderr)
        return 1
    if ctx.show:
        result_df.show(ctx.show, truncate=60)
    issue_tables = (
        _find_tables_with_issues(Warehouse(ctx.spark, ctx.output).current())
        if ctx.strict
        else []
    )
    if issue_tables:
        print(
            f"Not everything went through; see {', '.join(issue_tables)}",
            file=sys.stderr,
        )
    return 1 if issue_tables else 0


def _publish_query(ctx: CommandContext) -> DataFrame:
    with Warehouse(ctx.spark, ctx.output).release() as release:
        return release.write(ctx.name, QUERIES[ctx.name](ctx.spark, ctx.source))


def _find_tables_with_issues(snapshot: Snapshot) -> list[str]:
    """Return the names of the published tables that report errors, rejected inputs or failed checks."""
    issue_filters = dict.fromkeys(
        (extract.LOAD_ERRORS, reconcile.NO_HEADER, merge_drops.REJECTED_DROPS), "true"
    )
    issue_filters |= {
        price_edits.INVALID_EDITS: "true",
        build.CHECK_RESULTS: "failures > 0",
    }
    existing_tables = (name for name in issue_filters if name in snapshot)
    return [
        name
        for name in existing_tables
        if not snapshot.read(name).filter(issue_filters[name]).isEmpty()
    ]
