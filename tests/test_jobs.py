"""Test batch job outputs, recovery from interruptions and reruns."""

import os
from pathlib import Path

import pytest

from depotbooks.cli import main
from depotbooks.layout import CHECKS_HEADER, PRICE_COLUMNS, SALES_HEADER, SUMMARY_HEADER
from depotbooks.operators.quality import FACT, SUMMARY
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
from depotbooks.sinks.warehouse import Release, Warehouse
from depotbooks.sources.tables import (
    DROP_FILES,
    LINES,
    PRICE_EDITS,
    SHEET_ROWS,
    read_table,
)
from depotbooks.sources.xlsx import Workbook
from tests import by_hand
from tests.support import (
    assert_same_rows,
    make_csv_bytes,
    run_sql_definition,
    make_line,
    make_price,
    read_rows,
    make_rep,
    collect_rows,
    corrupt_parquet_files,
    summary,
    make_workbook,
)

SALE = ("2024-03-05", "A-1", "Fern Yard", "POT", 4, "S1")
TABS = {
    "Summary": [
        ("Sales",),
        SUMMARY_HEADER,
        ("Mar 2024", 16, 8, 1, 16, 16, 0, 0, "=Ada"),
    ],
    "Products": [("Code",), ("POT", "Clay pot", "Pots", 2, "2024-01-01")],
    "Reps": [("Rep Code",), ("S1", "=Ada", "North")],
    "Raw - 2024-03": [SALES_HEADER, SALE, SALE],
}


def fail(*_, **__):
    raise InterruptedError("stopped by the test")


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


@pytest.fixture
def inbox(tmp_path):
    """Create an inbox: book 1 is valid; 2, 5, 6 and 7 fail to load; 3 fails a quality check; 4 has no Summary header."""
    files = {f"{book}/Sales.xlsx": make_workbook(TABS) for book in (1, 2, 6)} | {
        "1/~$Sales.xlsx": b"lock",
        "1/Thumbs.db": b"pictures",
        "1/incoming/2024-04.csv": make_csv_bytes(("2024-04-01", *SALE[1:])),
        "2/incoming/2024-04.csv": b"",
        "west/3/Sales": make_workbook(TABS | {"Reps": []}),
        "west/4/Sales.xlsx": make_workbook(TABS | {"Summary": []}),
        "5/incoming/2024-04.csv": make_csv_bytes(),
        "6/Sales (2).xlsx": make_workbook(TABS),
        "depot-7/Sales.xlsx": make_workbook(TABS),
    }
    for name, content in files.items():
        (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / name).write_bytes(content)
    return str(tmp_path / "in box")


def test_interrupted_close_resumes_after_last_completed_stage(
    spark, inbox, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(close, "publish_findings", fail)
        close.monthly_close(spark, inbox, output, run="april")
    monkeypatch.setattr(close, "load_books", fail)
    months_df = close.monthly_close(spark, inbox, output, run="april")

    failed_stages = {
        2: "extract",
        3: "build",
        4: "reconcile",
        5: "extract",
        6: "extract",
        None: "extract",
    }
    assert_same_rows(
        months_df,
        [
            (1, "2024-03", None, "Raw - 2024-03", 8, 4, 1, "=Ada", "explained", -8, 0),
            (1, "2024-04", None, "2024-04.csv", 8, 4, 1, "=Ada", "new", 0, 0),
            *(
                (book, None, stage, *[None] * 8)
                for book, stage in failed_stages.items()
            ),
        ],
    )
    published = Warehouse(spark, output).current()
    errors = collect_rows(published.read(extract.LOAD_ERRORS), "book_id", "reason")
    assert_same_rows(
        errors,
        [
            (2, "empty"),
            (5, "no_workbook"),
            (6, "several_workbooks"),
            (None, "bad_folder_name"),
        ],
    )
    assert_same_rows(collect_rows(published.read(FACT), "book_id"), [(1,), (1,), (4,)])
    assert collect_rows(published.read(reconcile.CAUSES), "kind", "evidence") == [
        ("repeated_paste", ["Raw - 2024-03, rows 3-3 repeat earlier lines exactly"])
    ]
    assert published.read(reconcile.DIFFERENCES).count() == 4
    (report_path,) = to_local_path(published.folder(report.REPORT_WORKBOOKS)).rglob(
        "*.xlsx"
    )
    assert [
        cells[:2]
        for _, cells, _ in Workbook(report_path.read_bytes()).rows("Checks", 6)
    ] == [
        ["Month", "Status"],
        ["Mar 2024", "explained"],
        ["Apr 2024", "new"],
    ]


def test_close_reports_invalid_value_and_rerun_loads_corrected_file(
    spark, inbox, output
):
    april_csv = Path(inbox, "2/incoming/2024-04.csv")
    april_csv.write_bytes(make_csv_bytes(("2024-04-01", *SALE[1:4], "12 pcs", "S1")))
    close.monthly_close(spark, inbox, output, run="april")
    errors = dict(
        collect_rows(
            Warehouse(spark, output).read(extract.LOAD_RESULTS), "book_id", "problem"
        )
    )
    assert (errors[2], errors[None]) == (
        '2024-04.csv row 2: bad qty "12 pcs"',
        "depot-7: bad folder name",
    )

    april_csv.write_bytes(make_csv_bytes(("2024-04-01", *SALE[1:4], "12", "S1")))
    months_df = close.monthly_close(spark, inbox, output, run="april").filter(
        "book_id = 2"
    )
    assert_same_rows(
        collect_rows(months_df, "month", "units"), [("2024-03", 4), ("2024-04", 12)]
    )


def test_refresh_processes_only_changed_books_and_keeps_last_successful_report(
    spark, inbox, output, monkeypatch
):
    def run_refresh():
        refreshed_df = refresh.refresh_from_inbox(spark, inbox, output)
        return collect_rows(
            refreshed_df,
            "run",
            "book_id",
            "month",
            "stopped_at",
            "report_run",
            "status",
        )

    assert {book for _, book, *_ in run_refresh()} == {None, 1, 2, 3, 4, 5, 6}
    warehouse = Warehouse(spark, output)
    initial_folders = warehouse.current().folders()
    assert run_refresh() == [] and warehouse.current().folders() == initial_folders

    Path(inbox, "1/incoming/2024-04.csv").write_bytes(b"")
    Path(inbox, "2/incoming/2024-04.csv").write_bytes(
        make_csv_bytes(("2024-04-01", *SALE[1:]))
    )
    Path(inbox, "5/incoming/2024-04.csv").touch()
    Path(inbox, "5/incoming/notes.txt").write_text("not a drop")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "build_loaded", fail)
        run_refresh()
    months = {"2024-03": "explained", "2024-04": "new"}.items()
    retained_rows = [(2, 1, month, "extract", 1, status) for month, status in months]
    assert_same_rows(
        run_refresh(),
        retained_rows + [(2, 2, month, None, 2, status) for month, status in months],
    )

    assert_same_rows(
        collect_rows(warehouse.read(FACT), "book_id"), [(1,), (1,), (2,), (2,)]
    )
    assert_same_rows(
        collect_rows(warehouse.read(extract.LOAD_ERRORS), "book_id"),
        [(1,), (5,), (6,), (None,)],
    )
    report_paths = dict(collect_rows(warehouse.read(refresh.REPORT_FILES)))
    assert report_paths.keys() == {1, 2} and all(
        to_local_path(path).exists() for path in report_paths.values()
    )


def test_refresh_reparses_only_modified_workbooks(spark, tmp_path, output):
    workbook_paths = {
        book: tmp_path / "inbox" / str(book) / "Sales.xlsx" for book in (1, 2, 3)
    }
    for path in workbook_paths.values():
        (path.parent / "incoming").mkdir(parents=True)
        path.write_bytes(make_workbook(TABS))
    refresh.refresh_from_inbox(spark, str(tmp_path / "inbox"), output)

    # Corrupt the workbook but preserve its size and mtime, so the book fails to load if it is parsed again.
    original_stat = workbook_paths[1].stat()
    workbook_paths[1].write_bytes(bytes(original_stat.st_size))
    os.utime(
        workbook_paths[1], ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )
    workbook_paths[2].write_bytes(
        make_workbook(TABS | {"Raw - 2024-03": [SALES_HEADER, (*SALE[:4], 7, "S1")]})
    )
    workbook_paths[3].unlink()
    for path in workbook_paths.values():
        (path.parent / "incoming/2024-04.csv").write_bytes(
            make_csv_bytes(("2024-04-01", *SALE[1:]))
        )
    refreshed_df = refresh.refresh_from_inbox(spark, str(tmp_path / "inbox"), output)
    months = [
        (1, "2024-03", 4),
        (1, "2024-04", 4),
        (2, "2024-03", 7),
        (2, "2024-04", 4),
    ]
    assert_same_rows(
        collect_rows(refreshed_df, "book_id", "month", "units"),
        [*months, (3, "2024-03", 4)],
    )
    outcomes = set(collect_rows(refreshed_df, "book_id", "stopped_at", "report_run"))
    assert outcomes == {(1, None, 2), (2, None, 2), (3, "extract", 1)}
    published = Warehouse(spark, output).current()
    assert_same_rows(
        collect_rows(published.read(FACT), "book_id", "month", "qty"),
        [*months, (3, "2024-03", 4)],
    )
    assert collect_rows(published.read(extract.LOAD_ERRORS), "book_id", "reason") == [
        (3, "no_workbook")
    ]


def test_reconciles_published_marts_without_reading_sales_lines(
    spark, tables, tmp_path, output
):
    def write_source(revenue, **raw_tables):
        return tables(summary_rows=summary(("Mar 2024", revenue)), **raw_tables)

    lines = [make_line(2), make_line(3), make_line(2, book=2)]
    marts_dir = str(tmp_path / "marts")
    source_dir = write_source(
        9,
        pasted_lines=lines,
        price_rows=[make_price(2, "2.00")],
        rep_rows=[make_rep(2)],
    )
    build.build_marts(spark, source_dir, marts_dir)
    assert corrupt_parquet_files(
        source_dir, unless="false", named="*.parquet"
    ) and corrupt_parquet_files(f"{marts_dir}/{FACT}", unless="false")
    assert main(["reconcile", write_source(4), output, "--marts", marts_dir]) == 0
    statuses_df = Warehouse(spark, output).read(reconcile.STATUSES)
    assert collect_rows(statuses_df, "book_id", "repeat_effect", "status") == [
        (1, -2, "explained")
    ]


def test_audit_overwrites_only_its_own_output_directory(spark, inbox, output, capsys):
    assert main(["audit", inbox, inbox]) == 1
    assert "was not made by the audit job" in capsys.readouterr().err
    warehouse = Warehouse(spark, output)
    warehouse.claim("audit")
    with warehouse.release() as previous_release:
        previous_release.write(close.HEADLINES, spark.range(1))
    assert main(["audit", inbox, output]) == 0
    completed_df = warehouse.read(close.HEADLINES).filter("stopped_at IS NULL")
    assert_same_rows(completed_df, [(book, None, 8, 0, 1, 0, 0) for book in (1, 2)])
    assert_same_rows(
        collect_rows(warehouse.read(close.DISPLAY_SUMMARY), "revenue"), [("8.00",)] * 2
    )


def test_downstream_jobs_read_upstream_output(spark, inbox, output):
    assert main(["extract", inbox, output]) == main(["export", output, output]) == 0
    assert main(["--strict", "query", "repeat_blocks", output, output]) == 1
    published = Warehouse(spark, output).current()
    assert_same_rows(
        collect_rows(published.read("repeat_blocks"), "book_id", "first_row"),
        [(1, 3), (3, 3), (4, 3)],
    )

    def read_csv_lines(name):
        return {
            line
            for part in to_local_path(published.folder(name)).glob("*.csv")
            for line in part.read_text().splitlines()
        }

    assert ",".join(("Book", "Period", *CHECKS_HEADER)) in read_csv_lines(
        report.CHECKS_CSV
    )
    assert ",".join(("Book", "Period", *SUMMARY_HEADER)) in read_csv_lines(
        report.SUMMARY_CSV
    )
    assert "1,2024-04,Apr 2024,8.00,4,1,8.00,8.00,0.00,0.00,'=Ada" in read_csv_lines(
        report.SUMMARY_CSV
    )
    march_prefix = "1,2024-03,Mar 2024,explained,16.00,8.00,-8.00,"
    assert any(
        line.startswith(march_prefix) for line in read_csv_lines(report.CHECKS_CSV)
    )


def test_build_replaces_marts_atomically(spark, tables, output, monkeypatch):
    def write_source(amount):
        lines = [make_line(2), make_line(3), make_line(2, book=2)]
        return tables(
            pasted_lines=lines,
            price_rows=[make_price(2, amount)],
            rep_rows=[make_rep(2)],
        )

    def read_revenues():
        return [
            collect_rows(warehouse.read(name), "book_id", "revenue")
            for name in (FACT, SUMMARY)
        ]

    warehouse = Warehouse(spark, output)
    original_write = Release.write
    build.build_marts(spark, write_source("2.00"), output)
    assert collect_rows(warehouse.read(build.BLOCKED_BOOKS), "book_id") == [(2,)]
    assert spark.table("stg_sales_lines").filter("is_repeat_paste").count() == 1
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            Release,
            "write",
            lambda self, name, df: (fail if name == SUMMARY else original_write)(
                self, name, df
            ),
        )
        build.build_marts(spark, write_source("3.00"), output)
    assert read_revenues() == [[(1, 2)]] * 2
    build.build_marts(spark, write_source("4.00"), output)
    assert read_revenues() == [[(1, 4)]] * 2


def test_reconcile_lists_books_without_summary_header(spark, tables, output):
    summary_rows = summary(("Mar 2024", 5)) + summary(
        book=2, top=[("Months", *SUMMARY_HEADER[1:])]
    )
    source_dir = tables(
        pasted_lines=[make_line(2, book=book) for book in (1, 2, 3)],
        summary_rows=summary_rows,
    )
    overview_df = reconcile.reconcile_books(spark, source_dir, output)
    assert collect_rows(overview_df) == [
        (1, "2024-03", "Mar 2024", "unexplained", "-5.00", "")
    ]
    assert_same_rows(Warehouse(spark, output).read(reconcile.NO_HEADER), [(2,), (3,)])


def test_strict_and_lenient_loads_write_expected_lines(spark, awkward_dir, output):
    sheet_rows_df = read_table(spark, awkward_dir, SHEET_ROWS)
    warehouse = Warehouse(spark, output)
    valid_lines = [
        line
        for source in by_hand.read_sheet_exports(awkward_dir)
        for line in source.lines
    ]
    accepted_sources = collect_rows(
        extract.load_valid_rows(sheet_rows_df, output).filter("outcome = 'taken'"),
        "book_id",
        "month",
        "source",
    )
    assert_same_rows(
        warehouse.read(LINES),
        [line for line in valid_lines if line[:3] in accepted_sources],
    )
    error_counts = dict(
        collect_rows(
            extract.load_sheet_rows(sheet_rows_df, output), "book_id", "faults"
        )
    )
    assert_same_rows(
        warehouse.read(LINES),
        [line for line in valid_lines if not error_counts[line[0]]],
    )
    assert warehouse.read(extract.LOAD_ERRORS).count() == sum(error_counts.values())


def test_incremental_merge_matches_full_merge_and_is_idempotent(
    spark, awkward_dir, output
):
    outcomes, lines = by_hand.compute_ledger(awkward_dir)
    files_df = read_table(spark, awkward_dir, DROP_FILES)
    merge_drops.merge_drops(
        spark, awkward_dir, files_df.filter("file_id % 2 = 0"), output
    )
    assert_same_rows(
        merge_drops.merge_drops(spark, awkward_dir, files_df, output), lines
    )
    assert_same_rows(
        merge_drops.merge_drops(spark, awkward_dir, files_df, output), lines
    )
    rejected = [
        entry
        for entry in outcomes.items()
        if entry[1] not in ("accepted", "superseded", "waiting", "ignored")
    ]
    assert_same_rows(
        collect_rows(
            Warehouse(spark, output).read(merge_drops.REJECTED_DROPS),
            "file_id",
            "reason",
        ),
        rejected,
    )


def test_restatement_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, tables, output
):
    edits_df = read_table(spark, awkward_dir, PRICE_EDITS)
    warehouse = Warehouse(spark, output)
    first_run = collect_rows(
        price_edits.restate_months(spark, awkward_dir, edits_df, output)
    )
    assert_same_rows(
        price_edits.restate_months(spark, awkward_dir, edits_df, output), first_run
    )
    merged_prices = run_sql_definition(
        awkward_dir, "merge_price_edits", ", ".join(PRICE_COLUMNS)
    )
    rebuild_dir = tables(
        price_rows=merged_prices,
        **{name: read_rows(awkward_dir, name) for name in ("pasted_lines", "rep_rows")},
    )
    assert_same_rows(warehouse.read("price_rows"), merged_prices)
    assert_same_rows(
        warehouse.read(FACT), run_sql_definition(rebuild_dir, "fact_sales_lines")
    )
    assert_same_rows(
        warehouse.read(SUMMARY), run_sql_definition(rebuild_dir, "monthly_summary")
    )
    invalid_edit_ids = {
        (edit[0],)
        for edit in read_rows(awkward_dir, PRICE_EDITS)
        if not edit[4] and edit[-1] is None
    }
    assert_same_rows(
        collect_rows(warehouse.read(price_edits.INVALID_EDITS), "edit_id"),
        invalid_edit_ids,
    )
