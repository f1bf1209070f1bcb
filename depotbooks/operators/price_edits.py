"""Incremental edits to a price list. Each edit is a full row image, and the latest edit per row takes precedence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from depotbooks.functions.money import to_money, money_or_zero
from depotbooks.layout import BOOK_MONTH_KEY
from depotbooks.operators.joins import Lookup, lookup, prefilter_by_keys
from depotbooks.operators.pricing import price_as_of
from depotbooks.operators.repeats import fingerprint
from depotbooks.operators.shards import Shards

PRICE_ROW_KEY = ("book_id", "source_row")

_PRICE_LIST_COLUMNS = ("unit_price", "product_name", "category")

# A price needs an effective date to be placed in the history; a delete does not.
_IS_VALID = "is_cleared OR effective_from IS NOT NULL"


def invalid_edits(edits: DataFrame) -> DataFrame:
    return (
        edits.filter(f"NOT ({_IS_VALID})")
        .distinct()
        .withColumn("reason", lit("no_effective_from"))
    )


def get_latest_edits(
    edits: DataFrame, applied_edits: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the latest valid edit per price row, provided it is newer than the row's entry in ``applied_edits``.

    ``applied_edits`` keeps tombstones, so a late-arriving older edit never restores a deleted row. The result also
    has ``was_loaded``, whether the row existed before any edit, and the row's ``former_code`` if it
    ``is_present`` in ``prices``.
    """
    payload_columns = (
        "is_cleared",
        "code",
        "name",
        "category",
        "unit_price",
        "effective_from",
    )
    latest_edits = (
        edits.filter(_IS_VALID)
        .groupBy(*PRICE_ROW_KEY)
        .agg(F.max(struct("edited_at", "edit_id", *payload_columns)).alias("edit"))
        .select(*PRICE_ROW_KEY, "edit.*")
    )
    previous_edits = applied_edits.selectExpr(
        *PRICE_ROW_KEY, "struct(edited_at, edit_id) AS earlier", "was_loaded"
    )
    existing_rows = prices.selectExpr(
        *PRICE_ROW_KEY, "code AS former_code", "true AS is_present"
    )
    # Force sort-merge joins: both tables compress so well that Spark would underestimate them and broadcast millions of rows.
    return (
        latest_edits.join(previous_edits.hint("merge"), list(PRICE_ROW_KEY), "left")
        .filter("earlier IS NULL OR struct(edited_at, edit_id) > earlier")
        .join(existing_rows.hint("merge"), list(PRICE_ROW_KEY), "left")
        .withColumn("was_loaded", expr("coalesce(was_loaded, is_present, false)"))
        .drop("earlier")
    )


def get_affected_products(latest_edits: DataFrame) -> DataFrame:
    """Return the products whose price history changes: both the new and the previous code of each edited row."""
    stack_expr = "stack(2, code, NOT is_cleared, former_code, is_present) AS (product_code, applies)"
    return (
        latest_edits.selectExpr("book_id", stack_expr)
        .filter("applies")
        .drop("applies")
        .distinct()
    )


def with_change_type(prices: DataFrame, applied_edits: DataFrame) -> DataFrame:
    """Add the ``change`` type ('kept', 'updated' or 'inserted') and applied ``edit_id`` to the merged price list."""
    return prices.join(applied_edits, list(PRICE_ROW_KEY), "left").selectExpr(
        *PRICE_ROW_KEY,
        "code",
        "name",
        "category",
        "unit_price",
        "effective_from",
        "CASE WHEN edit_id IS NULL THEN 'kept' WHEN was_loaded THEN 'updated' ELSE 'inserted' END AS change",
        "edit_id",
    )


def reprice(
    fact: DataFrame, prices: DataFrame, lookup_fn: Lookup = lookup
) -> DataFrame:
    """Recompute the price list columns and revenue of the fact rows from ``prices``."""
    return price_as_of(
        fact.drop("revenue", *_PRICE_LIST_COLUMNS), prices, lookup_fn
    ).select(*fact.columns)


def reprice_months(fact: DataFrame, months: DataFrame, prices: DataFrame) -> DataFrame:
    """Reprice the fact rows of the distinct book ``months``. Rows are shuffled once and stay sharded by book."""
    shards = Shards(prefilter_by_keys(fact, months))
    affected_rows = shards.lookup(
        shards.lines, months.withColumn("is_wanted", lit(True)), BOOK_MONTH_KEY
    ).filter("is_wanted")
    # Fingerprints do not compress, so recomputing them is cheaper than shuffling them.
    return fingerprint(reprice(affected_rows, prices, shards.lookup)).select(
        *fact.columns
    )


def find_stale_months(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Find months with fact rows that ``prices`` would change, and count the lines whose unit price would differ."""
    price_attributes = struct(*_PRICE_LIST_COLUMNS)
    # Count distinct source rows, since a duplicate rep code fans one line out into multiple fact rows.
    repriced_count_expr = "count(DISTINCT if(unit_price <=> former.unit_price, NULL, source_row)) AS repriced_lines"
    changed_rows = reprice(fact.withColumn("former", price_attributes), prices).filter(
        col("former") != price_attributes
    )
    return changed_rows.groupBy(*BOOK_MONTH_KEY).agg(expr(repriced_count_expr))


def build_restatements(
    stale_months: DataFrame, summary_before: DataFrame, summary_after: DataFrame
) -> DataFrame:
    """Compare revenue and top rep between the two summaries for stale months with at least one repriced line."""
    restated = stale_months.filter("repriced_lines > 0")
    for suffix, summary in {"before": summary_before, "after": summary_after}.items():
        metrics = summary.selectExpr(
            *BOOK_MONTH_KEY,
            f"revenue AS revenue_{suffix}",
            f"top_rep AS top_rep_{suffix}",
        )
        restated = restated.join(metrics, list(BOOK_MONTH_KEY))
    change = to_money(
        money_or_zero("revenue_after") - money_or_zero("revenue_before")
    ).alias("change")
    return restated.select(
        *BOOK_MONTH_KEY,
        "repriced_lines",
        "revenue_before",
        "revenue_after",
        change,
        "top_rep_before",
        "top_rep_after",
    )
