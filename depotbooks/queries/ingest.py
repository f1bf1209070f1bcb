"""Queries that read, validate and load workbooks, CSV drops and pre-split rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from depotbooks.operators import deliveries, validation
from depotbooks.operators.reps import stage_reps
from depotbooks.plans import extract
from depotbooks.plans.merge_drops import validate_drops
from depotbooks.session import spread
from depotbooks.sinks.files import populate_inbox
from depotbooks.sinks.scratch import new_scratch_path
from depotbooks.sources import drops, workbooks
from depotbooks.sources.tables import DROP_FILES, SHEET_ROWS, WORKBOOK_FILES, read_table


def scan_workbook_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the six export columns of every monthly workbook tab as strings, with tab name and row number."""
    return workbooks.extract_sales_cells(
        _read_workbook_cells(spark, data_dir, workbooks.SALES_TAB_WIDTHS)
    )


def scan_product_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each workbook's price rows into typed columns, with the error for each row that fails to parse."""
    grid = _read_workbook_cells(spark, data_dir, workbooks.PRODUCT_TAB_WIDTHS)
    return workbooks.extract_product_rows(workbooks.with_product_values(grid))


def scan_rep_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each workbook's rep list exactly as entered."""
    grid = _read_workbook_cells(spark, data_dir, workbooks.REP_TAB_WIDTHS)
    return stage_reps(workbooks.rep_rows(grid))


def check_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each workbook can be loaded, and report the reason if it cannot."""
    grid = _read_workbook_cells(spark, data_dir, workbooks.LOADED_TAB_WIDTHS)
    return validation.summarize_workbook_validation(extract.inspect_workbooks(grid))


def decode_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each delivered CSV file and return its text and detected encoding."""
    decoded = drops.decode(
        read_table(spark, data_dir, DROP_FILES).filter(drops.is_csv())
    )
    char_count = length("body").cast("bigint").alias("chars")
    return decoded.select(
        "file_id", "book_id", "encoding", "has_bom", char_count, "body"
    )


def scan_csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered CSV files into records, each with its source file and exact record number."""
    return drops.parse_drop_files(read_table(spark, data_dir, DROP_FILES))


def check_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run name, encoding, empty-file, header and row checks on each delivered file, and report its first bad row."""
    results = validation.summarize_drop_validation(
        validate_drops(read_table(spark, data_dir, DROP_FILES))
    )
    return results.drop("file_name", "arrived_at", "units")


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between successive deliveries of a month's file."""
    validated = validate_drops(
        deliveries.find_redelivered_files(read_table(spark, data_dir, DROP_FILES))
    )
    return deliveries.redelivery_diff(validation.materialize_validated(validated))


def check_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each pre-split source's name and header, and parse its month from the name."""
    validated = extract.validate_sheet_rows(read_table(spark, data_dir, SHEET_ROWS))
    return validation.summarize_source_validation(validated).select(
        "book_id", "source", "month", "verdict", "data_rows"
    )


def parse_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid pre-split rows into typed sales lines, keeping the source and row number for lineage."""
    return validation.sales_lines(
        extract.validate_sheet_rows(read_table(spark, data_dir, SHEET_ROWS))
    )


def reject_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid pre-split rows and return each with the first rule it violates."""
    rejected = extract.quarantine_bad_rows(
        read_table(spark, data_dir, SHEET_ROWS), new_scratch_path(spark, "rejects")
    )
    return rejected.select("book_id", "source", "source_row", "reason", "bad_value")


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tab and drop lines to one table, and flag drops rejected because their month already has a source."""
    source_outcomes = extract.load_valid_rows(
        read_table(spark, data_dir, SHEET_ROWS), new_scratch_path(spark, "lines")
    )
    return source_outcomes.select(
        "book_id", "month", "source", "lines", "units", "outcome"
    )


def load_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each pre-split book in full, or reject it with its first validation error."""
    return extract.load_sheet_rows(
        read_table(spark, data_dir, SHEET_ROWS), new_scratch_path(spark, "lines")
    )


def extract_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the stored workbooks and drops in an inbox and load it, rejecting any book with an invalid file."""
    inbox = new_scratch_path(spark, "inbox")
    populate_inbox(
        inbox,
        read_table(spark, data_dir, WORKBOOK_FILES),
        read_table(spark, data_dir, DROP_FILES),
    )
    return extract.extract(spark, inbox, new_scratch_path(spark, "raw"))


def list_load_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the stored files in an inbox and list every load error with its location and the offending value."""
    inbox = new_scratch_path(spark, "inbox")
    populate_inbox(
        inbox,
        read_table(spark, data_dir, WORKBOOK_FILES),
        read_table(spark, data_dir, DROP_FILES),
    )
    errors = extract.list_load_errors(spark, inbox, new_scratch_path(spark, "faults"))
    return errors.select("book_id", "source", "source_row", "reason", "bad_value")


def _read_workbook_cells(
    spark: SparkSession, data_dir: str, tab_widths: Mapping[str, int]
) -> DataFrame:
    return workbooks.read_cell_grid(
        spread(read_table(spark, data_dir, WORKBOOK_FILES), "book_id"), tab_widths
    )
