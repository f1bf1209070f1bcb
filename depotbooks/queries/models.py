"""Queries for the staging models, the sales fact table and each book's monthly metrics."""

from pyspark.sql import DataFrame, SparkSession

from depotbooks.layout import BOOK_MONTH_KEY
from depotbooks.operators import marts, old_rules, pricing, repeats, reps
from depotbooks.plans import build
from depotbooks.sinks.scratch import new_scratch_path
from depotbooks.sources.tables import (
    LINES,
    PRICES,
    REPS,
    read_raw,
    read_table,
    read_tables,
)

_LINE_ROW_KEY = (*BOOK_MONTH_KEY, "source_row")


def flag_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each raw line and flag duplicates of an earlier line in the same month."""
    return repeats.flag_repeats(read_table(spark, data_dir, LINES))


def real_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw lines, keeping the first occurrence of each with its occurrence count."""
    return repeats.deduplicate_with_counts(read_table(spark, data_dir, LINES))


def price_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price row with its effective date range."""
    return pricing.price_windows(read_table(spark, data_dir, PRICES))


def earliest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's earliest-dated price, the baseline for valuing duplicates and stale prices."""
    return pricing.earliest_prices(read_table(spark, data_dir, PRICES))


def price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw line's price as of its sale date, along with the matching price row."""
    priced = pricing.price_as_of(*read_tables(spark, data_dir, LINES, PRICES))
    return priced.select(
        *_LINE_ROW_KEY,
        "product_code",
        "sale_date",
        "price_row",
        "effective_from",
        "unit_price"
    )


def stage_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's reps with columns renamed to match the marts."""
    return reps.stage_reps(read_table(spark, data_dir, REPS))


def enrich_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join rep name and region onto each raw line, producing one row per matching entry in the rep list."""
    enriched = reps.enrich_reps(*read_tables(spark, data_dir, LINES, REPS))
    return enriched.select(*_LINE_ROW_KEY, "rep_code", "rep_name", "region")


def first_match_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's price, revenue and region as computed by the legacy workbook's lookup formulas."""
    legacy_lines = old_rules.first_match_lines(read_raw(spark, data_dir))
    return legacy_lines.select(
        *_LINE_ROW_KEY,
        "product_code",
        "rep_code",
        "qty",
        "unit_price",
        "revenue",
        "region"
    )


def fact_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: deduplicated lines priced as of the sale date, with product, rep and lineage."""
    return marts.build_sales_fact(read_raw(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each book's Summary: revenue, units, invoices, average invoice, regions and top rep per month."""
    return marts.monthly_summary(fact_sales_lines(spark, data_dir))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units, distinct invoices and average invoice value by book and month."""
    return marts.monthly_totals(fact_sales_lines(spark, data_dir))


def top_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-revenue rep and their revenue for each book and month."""
    return marts.top_reps(fact_sales_lines(spark, data_dir))


def region_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly revenue into one column per region, plus revenue outside the listed regions."""
    return marts.region_pivot(fact_sales_lines(spark, data_dir))


def revenue_by_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each book's reps by monthly revenue; rank 1 is the month's top rep."""
    return marts.revenue_by_rep(fact_sales_lines(spark, data_dir))


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the models, publish the books that pass, and read their summary back."""
    return build.build_marts(spark, data_dir, new_scratch_path(spark, "marts"))
