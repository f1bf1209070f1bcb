"""Apply corrections to the stored price lists and restate the marts built from the old prices.

Each merge logs the affected products. Each table derived from the prices records the last merge it processed as a
high-water mark, so these jobs and the price window stream can run one after another on a folder in any order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from depotbooks.layout import BOOK_MONTH_KEY, PRICE_COLUMNS
from depotbooks.operators import marts, price_edits
from depotbooks.operators.joins import only, prefilter_by_keys
from depotbooks.operators.price_edits import PRICE_ROW_KEY
from depotbooks.operators.pricing import PRODUCT_KEY
from depotbooks.operators.quality import FACT, SUMMARY
from depotbooks.plans.build import BLOCKED_BOOKS, publish_marts
from depotbooks.session import run_concurrently
from depotbooks.sinks.partitions import BOOK_BUCKET, Reach
from depotbooks.sinks.scratch import materialize
from depotbooks.sinks.warehouse import DraftRelease, Release, Warehouse
from depotbooks.sources.tables import (
    LINES,
    PRICES,
    REPS,
    RawTables,
    read_table,
    read_tables,
)

APPLIED_EDITS = "applied_price_edits"
INVALID_EDITS = "invalid_price_edits"
EDITED_PRODUCTS = "edited_products"
RESTATEMENTS = "restatements"

_APPLIED_COLUMNS = (*PRICE_ROW_KEY, "edited_at", "edit_id", "was_loaded")


def merge_price_edits(
    spark: SparkSession, source: str, edits: DataFrame, output: str
) -> DataFrame:
    """Merge ``edits`` into the prices in ``output``, initialized from ``source``, and return all prices."""
    warehouse = Warehouse(spark, output)
    with warehouse.release() as release:
        get_or_init_prices(release, read_table(spark, source, PRICES))
        apply_edits(release, edits)
    snapshot = warehouse.current()
    return price_edits.with_change_type(
        snapshot.read(PRICES), snapshot.read(APPLIED_EDITS)
    )


def get_or_init_prices(release: Release, initial_prices: DataFrame) -> DataFrame:
    """Return the release's prices with all edits so far, writing ``initial_prices`` only if the table is missing."""
    return (
        release.read(PRICES)
        if PRICES in release
        else release.write(PRICES, initial_prices)
    )


def apply_edits(release: Release, edits: DataFrame) -> None:
    """Upsert the stored prices, quarantine invalid edits, and log the products whose history changed."""
    merge_version = (release.note_on(PRICES) or 0) + 1
    if merge_version == 1:
        # Newly loaded prices have no edits applied, so discard the edit history of any previous load.
        release.withdraw(APPLIED_EDITS)
        merge_version += (
            release.note_on(EDITED_PRODUCTS) if EDITED_PRODUCTS in release else 0
        )
    partitions = Reach.of(edits)
    empty_edits = edits.withColumn("was_loaded", lit(False)).filter("false")
    applied_edits = (
        release.read(APPLIED_EDITS, partitions)
        if APPLIED_EDITS in release
        else empty_edits
    )
    latest_edits = materialize(
        price_edits.get_latest_edits(
            edits, applied_edits, release.read(PRICES, partitions)
        )
    )
    upserts = latest_edits.filter("NOT is_cleared").select(*PRICE_COLUMNS)
    products = price_edits.get_affected_products(latest_edits).withColumn(
        "merge", lit(merge_version)
    )
    run_concurrently(
        release.spark,
        lambda: release.replace(PRICES, latest_edits.select(*PRICE_ROW_KEY), upserts),
        lambda: release.upsert(
            APPLIED_EDITS, latest_edits.select(*_APPLIED_COLUMNS), PRICE_ROW_KEY
        ),
        lambda: release.upsert(
            INVALID_EDITS, price_edits.invalid_edits(edits), ["edit_id"]
        ),
        lambda: release.append(EDITED_PRODUCTS, products),
    )
    release.note(PRICES, merge_version)
    release.note(EDITED_PRODUCTS, merge_version)


def consume_edited_products(release: Release, table: str) -> DataFrame:
    """Return the products edited since the high-water mark of ``table``, and advance the mark.

    The caller must then update ``table``. A full overwrite resets the mark, so all edited products are returned.
    """
    unprocessed = release.read(EDITED_PRODUCTS).filter(
        col("merge") > (release.note_on(table) or 0)
    )
    release.note(table, release.note_on(EDITED_PRODUCTS))
    return materialize(unprocessed.select(*PRODUCT_KEY).distinct())


def restate_months(
    spark: SparkSession, source: str, edits: DataFrame, output: str
) -> DataFrame:
    """Apply ``edits``, refresh the marts in ``output`` and return each month's latest restatement.

    If ``output`` has no marts yet, they are first built from ``source`` with the unedited prices. Marts from a
    quality-checked build are checked again, so an edit can block or unblock a book.
    """
    warehouse = Warehouse(spark, output)
    if FACT not in warehouse.current():
        with warehouse.release() as release:
            fact = marts.build_sales_fact(
                RawTables(*read_tables(spark, source, LINES, PRICES, REPS))
            )
            # Partition the fact table by book bucket, since both the build and price edits operate per book.
            release.write(
                SUMMARY,
                marts.monthly_summary(
                    release.write(FACT, fact, in_place_by=BOOK_BUCKET)
                ),
            )
    with warehouse.release() as release:
        get_or_init_prices(release, read_table(spark, source, PRICES))
        apply_edits(release, edits)
        _restate(release, source, consume_edited_products(release, FACT))
    return warehouse.read(RESTATEMENTS)


def _restate(release: Release, source: str, products: DataFrame) -> None:
    """Reprice the fact table for months in which the price, name or category of any of ``products`` changed."""
    books = products.select("book_id").distinct()
    partitions = Reach.of(products)
    old_summary = release.read(SUMMARY, partitions)
    prices = materialize(only(release.read(PRICES, partitions), books))
    affected_sales = only(
        prefilter_by_keys(release.read(FACT, partitions), products), products
    )
    stale_months = materialize(price_edits.find_stale_months(affected_sales, prices))
    if BLOCKED_BOOKS in release:
        lines, reps = (
            only(table, books)
            for table in read_tables(
                release.spark, source, LINES, REPS, reach=partitions
            )
        )
        draft = DraftRelease(release.spark)
        publish_marts(draft, RawTables(materialize(lines), prices, reps))
        release.replace_all(books, draft.tables)
        new_summary = draft.read(SUMMARY)
    else:
        months = stale_months.select(*BOOK_MONTH_KEY)
        repriced = price_edits.reprice_months(
            release.read(FACT, Reach.of(months)), months, prices
        )
        new_summary = release.replace(
            SUMMARY,
            months,
            marts.monthly_summary(release.replace(FACT, months, repriced)),
        )
    release.upsert(
        RESTATEMENTS,
        price_edits.build_restatements(stale_months, old_summary, new_summary),
        BOOK_MONTH_KEY,
    )
