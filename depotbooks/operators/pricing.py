"""Price lists as effective-dated dimensions, with as-of and first-match price lookups.

The correct, as-of lookup uses the price effective on the sale date. The legacy workbooks used the first matching row.
Prices are aggregated to one row per product and day before any window function runs, so window partition size
is bounded by the number of days, however often a price was entered.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    first,
    lead,
    min_by,
    row_number,
    struct,
    when,
)

from depotbooks.operators.joins import Lookup, lookup

PRODUCT_KEY = ("book_id", "product_code")
PRICE_WINDOW_COLUMNS = (
    "book_id",
    "source_row",
    "product_code",
    "product_name",
    "category",
    "unit_price",
    "effective_from",
    "effective_to",
)

_PRODUCT_DATE_KEY = (*PRODUCT_KEY, "effective_from")


def stage_prices(prices: DataFrame) -> DataFrame:
    return prices.withColumnsRenamed({"code": "product_code", "name": "product_name"})


def price_windows(prices: DataFrame) -> DataFrame:
    """Add an exclusive ``effective_to`` to every price row. A row superseded on its start date gets an empty interval."""
    staged = stage_prices(prices)
    next_effective_date = lead("effective_from").over(_product_date_window())
    by_date = _aggregate_by_effective_date(
        staged, F.max("source_row").alias("closing_row")
    ).withColumn("next_day", next_effective_date)
    # Force a sort-merge join: by_date is nearly as large as the price list, and a broadcast would collect it on the driver.
    return (
        lookup(staged, by_date.hint("merge"), _PRODUCT_DATE_KEY, match_nulls=True)
        .withColumn(
            "effective_to",
            expr("if(source_row = closing_row, next_day, effective_from)"),
        )
        .select(*PRICE_WINDOW_COLUMNS)
    )


def earliest_prices(prices: DataFrame) -> DataFrame:
    """Return each product's earliest-dated price, the baseline for valuing duplicates and stale prices."""
    return (
        _stage_prices_with_code(prices)
        .groupBy(*PRODUCT_KEY)
        .agg(F.min(struct("effective_from", "source_row", "unit_price")).alias("first"))
        .selectExpr(
            *PRODUCT_KEY,
            "first.unit_price AS legacy_price",
            "first.effective_from",
            "first.source_row",
        )
    )


def price_first_match(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``unit_price`` and ``revenue`` from the first matching row regardless of date, like a spreadsheet lookup."""
    first_prices = (
        _stage_prices_with_code(prices)
        .groupBy(*PRODUCT_KEY)
        .agg(min_by("unit_price", "source_row").alias("unit_price"))
    )
    return lookup(lines, first_prices, PRODUCT_KEY).withColumn(
        "revenue", expr("qty * unit_price")
    )


def price_as_of(
    lines: DataFrame, prices: DataFrame, lookup_fn: Lookup = lookup
) -> DataFrame:
    """As-of join prices on the sale date. Returns exactly one row per line, with nulls if no price is effective yet.

    The effective version supplies ``effective_from``, ``price_row``, ``product_name``, ``category``, ``unit_price``
    and hence ``revenue``. Regardless of date, ``is_listed`` indicates whether the book has a price row for the product,
    ``legacy_price`` is its earliest price and ``first_row_price`` is the price in its first source row.

    A plain range join compares each line with every version of its product, and best sellers tend to have the most
    versions too. Instead, each line joins the single bucket that covers its date, and the number of bits set in
    that bucket's change bitmap up to the sale date gives the position of its version.
    """
    in_bucket_range = "(page_from IS NULL OR sale_date >= page_from) AND (page_to IS NULL OR sale_date < page_to)"
    day_offset = "least(unix_date(sale_date) - 64 * page, 63)"
    change_count = (
        f"if({day_offset} < 0, 0, bit_count(shiftleft(change_days, 63 - {day_offset})))"
    )
    return (
        lookup_fn(
            lines, _build_price_buckets(prices), PRODUCT_KEY, where=in_bucket_range
        )
        .withColumn("price", expr(f"get(versions, {change_count} - 1)"))
        .selectExpr(
            *lines.columns,
            "price.*",
            "qty * price.unit_price AS revenue",
            "page IS NOT NULL AS is_listed",
            "legacy_price",
            "first_row_price",
        )
    )


def _build_price_buckets(prices: DataFrame) -> DataFrame:
    """Group each product's price versions into 64-day buckets (``page``), each with a bitmap of its effective dates.

    A bucket is valid until the next one's first change. The first has no lower bound and the last has no upper bound.
    """
    by_date = _aggregate_by_effective_date(
        _stage_prices_with_code(prices),
        expr(
            "max(struct(effective_from, source_row AS price_row, product_name, category, unit_price)) AS version"
        ),
        expr("min(source_row) AS first_row"),
        expr("min_by(unit_price, source_row) AS first_row_price"),
    )
    buckets = by_date.groupBy(
        *PRODUCT_KEY, expr("shiftright(unix_date(effective_from), 6) AS page")
    ).agg(
        expr("min(effective_from) AS first_change"),
        expr("bit_or(shiftleft(1L, unix_date(effective_from) & 63)) AS change_days"),
        expr("sort_array(collect_list(version)) AS versions"),
        expr("min_by(first_row_price, effective_from) AS legacy_price"),
        expr("min(first_row) AS first_row"),
        expr("min_by(first_row_price, first_row) AS first_row_price"),
    )
    bucket_window = _product_date_window("page")
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return buckets.withColumns(
        {
            "page_from": when(
                row_number().over(bucket_window) > 1, col("first_change")
            ),
            "page_to": lead("first_change").over(bucket_window),
            "legacy_price": first("legacy_price").over(unbounded_window),
            "first_row_price": min_by("first_row_price", "first_row").over(
                unbounded_window
            ),
        }
    )


def _aggregate_by_effective_date(staged: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per product and effective date, then repartition by product."""
    return staged.groupBy(*_PRODUCT_DATE_KEY).agg(*aggregates).repartition(*PRODUCT_KEY)


def _stage_prices_with_code(prices: DataFrame) -> DataFrame:
    return stage_prices(prices).filter("product_code IS NOT NULL")


def _product_date_window(order_column: str = "effective_from") -> WindowSpec:
    return Window.partitionBy(*PRODUCT_KEY).orderBy(order_column)
