"""Data quality checks, and diagnostics for correcting a book manually."""

from pyspark.sql import DataFrame, SparkSession

from depotbooks.operators import (
    copies,
    diagnostics,
    marts,
    numbering,
    quality,
    repeats,
    sampling,
    spellings,
)
from depotbooks.plans import build
from depotbooks.sinks.scratch import new_scratch_path
from depotbooks.sources.tables import (
    DROP_FILES,
    LINES,
    PRICES,
    REPS,
    SUMMARY_ROWS,
    read_raw,
    read_table,
    read_tables,
)


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the models' required columns."""
    return quality.not_null(quality.build_all_models(read_raw(spark, data_dir)))


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rep codes, fact lines and summary months within each book."""
    return quality.unique(quality.build_all_models(read_raw(spark, data_dir)))


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw lines whose product or rep is missing from the book's lookup tables."""
    return quality.relationships(read_raw(spark, data_dir))


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions in the rep lists that have no column in the Summary."""
    return quality.accepted_values(read_table(spark, data_dir, REPS))


def dq_line_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months whose raw line count does not equal the fact line count plus duplicates."""
    raw = read_raw(spark, data_dir)
    return quality.line_accounting(raw.lines, marts.build_enriched_lines(raw))


def dq_summary_adds_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months whose summary does not match the fact lines, or whose regions do not sum to total revenue."""
    models = quality.build_all_models(read_raw(spark, data_dir))
    return quality.summary_adds_up(models[quality.SUMMARY], models[quality.FACT])


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all sixteen checks on every book, store the results, and report which books can be published."""
    return build.run_checks(spark, data_dir, new_scratch_path(spark, "checks"))


def unpriced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products sold without an effective price, with the reason for each."""
    return diagnostics.unpriced_lines(*read_tables(spark, data_dir, LINES, PRICES))


def price_list_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose price rows make a lookup ambiguous."""
    return diagnostics.price_list_conflicts(read_table(spark, data_dir, PRICES))


def invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices with conflicting lines: near-duplicates that exact matching misses."""
    return diagnostics.invoice_conflicts(read_table(spark, data_dir, LINES))


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each book's missing months and flag whether they have a reported total or a delivered file."""
    return diagnostics.missing_months(
        *read_tables(spark, data_dir, LINES, SUMMARY_ROWS, DROP_FILES)
    )


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each book's invoice number sequence, which may indicate missing sales."""
    return numbering.invoice_number_gaps(read_table(spark, data_dir, LINES))


def repeat_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks of duplicate rows and the original rows they were copied from."""
    return repeats.repeat_blocks(read_table(spark, data_dir, LINES))


def cross_book_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that appear in more than one book."""
    return copies.cross_book_copies(read_table(spark, data_dir, LINES))


def copied_book_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group books that are connected by shared lines and must be corrected together."""
    return copies.group_books_by_shared_lines(read_table(spark, data_dir, LINES))


def customer_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer name variant in a book to its likely canonical name."""
    return spellings.customer_name_groups(read_table(spark, data_dir, LINES))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of five priced lines per book and month for manual review."""
    return sampling.audit_sample(*read_tables(spark, data_dir, LINES, PRICES))
