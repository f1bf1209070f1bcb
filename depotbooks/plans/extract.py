"""Load books from files or rows of cells into the typed raw tables. Loading is all-or-nothing per book."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from depotbooks.layout import LINE_COLUMNS, PRICE_COLUMNS
from depotbooks.operators import validation
from depotbooks.operators.joins import only, anti_join
from depotbooks.session import run_concurrently
from depotbooks.sinks.scratch import materialize
from depotbooks.sinks.warehouse import DraftRelease, Release, Warehouse
from depotbooks.sources import drops, sheet_rows, workbooks
from depotbooks.sources.inbox import Inbox, list_inbox
from depotbooks.sources.tables import LINES, PRICES, REPS, SUMMARY_ROWS

LOAD_RESULTS = "load_results"
LOAD_ERRORS = "load_faults"
REJECTED_ROWS = "rejected_rows"
MONTH_CLAIMS = "month_claims"

_ALL_TABS = workbooks.LOADED_TAB_WIDTHS | workbooks.SUMMARY_TAB_WIDTHS
_STATUS = "if(faults IS NULL, 'loaded', 'refused') AS status"
_ERROR_MESSAGE = """fault_source || coalesce(' row ' || fault_row, '') || ': ' || replace(reason, '_', ' ')
    || coalesce(' "' || bad_value || '"', '') AS problem"""


def extract(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Overwrite the raw tables in ``output`` with the books in ``inbox``. Return each book's counts or first error."""
    with Warehouse(spark, output).release() as release:
        return load_books(release, list_inbox(spark, inbox))


def list_load_errors(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Write and return every validation error in ``inbox``, with its cells and ``bad_value``, without loading data."""
    listing = list_inbox(spark, inbox)
    *_, errors = _validate_inbox(
        listing,
        lambda: materialize(read_tab_rows(listing, workbooks.LOADED_TAB_WIDTHS)),
    )
    with Warehouse(spark, output).release() as release:
        return release.write(LOAD_ERRORS, errors)


def inspect_workbooks(grid: DataFrame) -> DataFrame:
    """Validate the sales rows and parse the price rows of a cell grid."""
    return workbooks.with_product_values(
        validation.validate_rows(workbooks.grid_to_exports(grid))
    )


def read_tab_rows(inbox: Inbox, tab_widths: Mapping[str, int] = _ALL_TABS) -> DataFrame:
    """Return the validated rows of the workbooks in ``inbox``, ready to be materialized."""
    return validation.clear_valid_row_cells(
        inspect_workbooks(workbooks.read_cell_grid(inbox.workbooks(), tab_widths))
    )


def load_books(
    release: Release | DraftRelease,
    inbox: Inbox,
    read_tabs: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Validate every file, then write the errors and the raw tables for the error-free books.

    Summary tabs are also loaded, without validation, so that later steps never reopen a workbook. A folder whose
    name is not a book ID is rejected as a row with a null ``book_id``. Callers that materialize the output of
    ``read_tab_rows`` themselves can supply it through ``read_tabs``.
    """
    tabs, exports, validation_errors = _validate_inbox(
        inbox, read_tabs or (lambda: materialize(read_tab_rows(inbox)))
    )
    errors = release.write(LOAD_ERRORS, validation_errors)
    tables = {
        LINES: validation.valid_rows(exports).select(*LINE_COLUMNS),
        PRICES: workbooks.extract_product_rows(tabs).select(*PRICE_COLUMNS),
        REPS: workbooks.rep_rows(tabs),
        SUMMARY_ROWS: workbooks.summary_rows(tabs),
    }
    release.write_all(
        {name: _exclude_invalid_books(df, errors) for name, df in tables.items()}
    )
    count_columns = {"sales_lines": LINES, "products": PRICES, "reps": REPS}
    results = _list_books(inbox).join(
        validation.first_error_per_book(errors), "book_id", "left"
    )
    for column, name in count_columns.items():
        results = results.join(
            release.read(name).groupBy("book_id").agg(count("*").alias(column)),
            "book_id",
            "left",
        )
    folder_errors = errors.filter("book_id IS NULL").selectExpr(
        "1 AS faults", "source AS fault_source", "reason"
    )
    count_exprs = (
        f"if(faults IS NULL, coalesce({column}, 0), NULL) AS {column}"
        for column in count_columns
    )
    results = results.unionByName(folder_errors, allowMissingColumns=True).selectExpr(
        "book_id", _STATUS, *count_exprs, _ERROR_MESSAGE
    )
    return release.write(LOAD_RESULTS, results)


def load_sheet_rows(df: DataFrame, output: str) -> DataFrame:
    """Overwrite the lines and errors in ``output`` from ``df``. Return each book's line count or first error."""
    validated = validation.materialize_validated(validate_sheet_rows(df))
    with Warehouse(df.sparkSession, output).release() as release:
        errors = release.write(
            LOAD_ERRORS,
            validation.with_bad_value(validation.find_export_errors(validated)),
        )
        lines = release.write(
            LINES,
            _exclude_invalid_books(
                validation.valid_rows(validated).select(*LINE_COLUMNS), errors
            ),
        )
        results = (
            df.select("book_id")
            .distinct()
            .join(validation.first_error_per_book(errors), "book_id", "left")
            .join(lines.groupBy("book_id").count(), "book_id", "left")
            .selectExpr(
                "book_id",
                _STATUS,
                "coalesce(count, 0) AS sales_lines",
                "coalesce(faults, 0) AS faults",
                "fault_source",
                "fault_row",
                "reason",
            )
        )
        return release.write(LOAD_RESULTS, results)


def load_valid_rows(df: DataFrame, output: str) -> DataFrame:
    """Load permissively: write all valid lines except those of duplicate drops. Return each source's outcome."""
    validated = validation.materialize_validated(validate_sheet_rows(df))
    with Warehouse(df.sparkSession, output).release() as release:
        outcomes = release.write(
            MONTH_CLAIMS,
            validation.resolve_month_sources(
                validation.summarize_source_validation(validated)
            ),
        )
        accepted_sources = outcomes.filter("outcome = 'taken'").select(
            *validation.SOURCE_KEY
        )
        lines = only(validation.valid_rows(validated), accepted_sources)
        release.write(LINES, lines.select(*LINE_COLUMNS))
    return outcomes


def quarantine_bad_rows(df: DataFrame, output: str) -> DataFrame:
    """Write every invalid row with its raw cells and the rule it violates, so that it can be fixed at source."""
    with Warehouse(df.sparkSession, output).release() as release:
        return release.write(
            REJECTED_ROWS, validation.rejected_rows(validate_sheet_rows(df))
        )


def validate_sheet_rows(df: DataFrame) -> DataFrame:
    return validation.validate_rows(sheet_rows.as_exports(df))


def _validate_inbox(
    inbox: Inbox, read_tabs: Callable[[], DataFrame]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the validated tab rows, the union of sales tab and drop rows, and all errors.

    Each file is read once, and only its validated rows are materialized.
    """
    tabs, drop_rows = run_concurrently(
        inbox.listing.sparkSession,
        read_tabs,
        lambda: validation.materialize_validated(
            validation.validate_rows(drops.as_exports(inbox.drops()))
        ),
    )
    exports = tabs.filter("month IS NOT NULL").unionByName(
        drop_rows, allowMissingColumns=True
    )
    errors = validation.find_file_errors(exports).unionByName(
        validation.find_workbook_errors(tabs, _list_books(inbox))
    )
    folder_errors = inbox.misnamed_folders().selectExpr(
        "path AS source", "'bad_folder_name' AS reason"
    )
    return (
        tabs,
        exports,
        validation.with_bad_value(
            errors.unionByName(folder_errors, allowMissingColumns=True)
        ),
    )


def _list_books(inbox: Inbox) -> DataFrame:
    return (
        inbox.files()
        .groupBy("book_id")
        .agg(expr("min(file_name) FILTER (WHERE NOT is_drop) AS workbook_name"))
    )


def _exclude_invalid_books(df: DataFrame, errors: DataFrame) -> DataFrame:
    return anti_join(df, errors.select("book_id").distinct())
