"""Detect and remove lines pasted more than once within a book and month.

The occurrence with the lowest row number is the original; all others are duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, first, md5, when

from depotbooks.layout import BOOK_MONTH_KEY, LINE_COLUMNS, LINE_VALUE_COLUMNS
from depotbooks.operators.running import row_stripe
from depotbooks.operators.shards import STRIPE_KEY, Shards, Total

DEDUP_KEY = ("line_key", *BOOK_MONTH_KEY)

# Lines are compared on these six values, concatenated in this order with '|'. Nulls are skipped.
_LINE_TEXT = "concat_ws('|', invoice, product_code, qty, sale_date, customer, rep_code)"

# A numeric sort prefix that is equal for duplicates and clusters the lines of a month. Spark's sorter resolves nearly
# every comparison on the prefix alone, and downstream joins and aggregations process one book's few keys at a time.
_SORT_PREFIX = """shiftleft(bigint(hash(book_id)), 40)
    | shiftleft(bigint(hash(month) & 255), 32)
    | shiftrightunsigned(xxhash64(line_text), 32)"""


def line_key() -> Column:
    """Return a line's fingerprint, the MD5 hash of its values."""
    return expr(f"md5({_LINE_TEXT})")


def fingerprint(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line_key", line_key())


def aggregate_by_line_key(lines: DataFrame, **aggregations: Total) -> DataFrame:
    """Compute the named ``aggregations`` per book, month and ``line_key``.

    Most lines are unique, so they are sharded before grouping and hashed only afterwards.
    """
    grouped = Shards(lines, keep_nulls=True).totals(_LINE_TEXT, **aggregations)
    return grouped.select(*BOOK_MONTH_KEY, md5("key").alias("line_key"), *aggregations)


def count_line_occurrences(lines: DataFrame) -> DataFrame:
    """Return the occurrence count and first and last row of each distinct line, for batch or streaming input."""
    return (
        fingerprint(lines)
        .groupBy(*DEDUP_KEY)
        .agg(
            count("*").alias("copies"),
            F.min("source_row").alias("first_row"),
            F.max("source_row").alias("last_row"),
        )
        .select(*BOOK_MONTH_KEY, "line_key", "copies", "first_row", "last_row")
    )


def flag_repeats(lines: DataFrame) -> DataFrame:
    """Add ``line_key`` and ``is_repeat_paste`` to each line without dropping duplicates."""
    return flag_duplicates_in_shards(Shards(lines)).select(
        *lines.columns, "line_key", "is_repeat_paste"
    )


def flag_duplicates_in_shards(shards: Shards) -> DataFrame:
    """Add ``line_key``, ``is_repeat_paste`` and ``original_row`` (the first occurrence) to the sharded lines.

    Duplicates are first detected within each stripe, which fully resolves single-stripe months. For larger months,
    only each stripe's first occurrence is compared across stripes, so a line with millions of duplicates is never
    shuffled to a single task.
    """
    first_per_stripe = _with_first_row_in_stripe(shards.of_long_months()).filter(
        "source_row = original_row"
    )
    first_row = first("source_row").over(
        Window.partitionBy("line_text", *BOOK_MONTH_KEY).orderBy("source_row")
    )
    first_row_mapping = first_per_stripe.select(
        "shard", *BOOK_MONTH_KEY, "original_row", first_row.alias("first_row")
    )
    cross_stripe_duplicates = first_row_mapping.filter("first_row < original_row")
    return (
        shards.join(
            _with_first_row_in_stripe(shards.lines),
            cross_stripe_duplicates,
            [*BOOK_MONTH_KEY, "original_row"],
        )
        .withColumn("original_row", coalesce("first_row", "original_row"))
        .selectExpr("* EXCEPT (first_row, line_text)", "md5(line_text) AS line_key")
        .withColumn(
            "is_repeat_paste", expr("coalesce(source_row > original_row, false)")
        )
    )


def real_lines(lines: DataFrame) -> DataFrame:
    """Return the first occurrence of each line, with its ``line_key``."""
    return drop_flagged_duplicates(flag_repeats(lines))


def drop_flagged_duplicates(flagged: DataFrame) -> DataFrame:
    return flagged.filter("NOT is_repeat_paste").drop("is_repeat_paste")


def deduplicate_with_counts(lines: DataFrame) -> DataFrame:
    """Return the first occurrence of each line, with its ``line_key`` and total occurrence count in ``copies``."""
    line_struct = f"struct(source_row, source, {', '.join(LINE_VALUE_COLUMNS)})"
    counted = aggregate_by_line_key(
        lines, first=(F.min, line_struct), copies=(F.sum, "1")
    )
    return counted.select(*DEDUP_KEY, "first.*", "copies").select(
        *LINE_COLUMNS, "line_key", "copies"
    )


def repeat_blocks(lines: DataFrame) -> DataFrame:
    """Find maximal runs of consecutive duplicate rows whose originals are also consecutive.

    A single block can duplicate an entire month. Runs are therefore found within each stripe first, and only
    those that touch a stripe boundary are merged across stripes.
    """
    single_row_runs = (
        flag_duplicates_in_shards(Shards(lines))
        .filter("is_repeat_paste")
        .selectExpr(
            *BOOK_MONTH_KEY,
            "source_row - original_row AS distance",
            "source_row AS first_row",
            "source_row AS last_row",
            "qty AS units",
        )
    )
    stripe_runs = _merge_adjacent_runs(single_row_runs, row_stripe("first_row"))
    is_inside_stripe = row_stripe("(first_row - 1)") == row_stripe("(last_row + 1)")
    return _merge_adjacent_runs(
        stripe_runs, when(is_inside_stripe, row_stripe("first_row"))
    ).selectExpr(
        *BOOK_MONTH_KEY,
        "first_row",
        "last_row",
        "last_row - first_row + 1 AS lines",
        "units",
        "first_row - distance AS original_row",
    )


def _with_first_row_in_stripe(sharded_lines: DataFrame) -> DataFrame:
    """Add ``line_text`` and ``original_row``, the row of the line's first occurrence within its stripe."""
    # The source column is not needed for ordering. Referencing it makes every consumer of the sharded lines
    # require the same columns, which Spark needs in order to reuse the shuffle exchange.
    duplicate_window = Window.partitionBy(
        expr(_SORT_PREFIX), *STRIPE_KEY, "line_text"
    ).orderBy("source_row", "source")
    # Compare on the text instead of its hash, so the hash is computed only if a downstream step reads it.
    return sharded_lines.withColumn("line_text", expr(_LINE_TEXT)).withColumn(
        "original_row",
        first("source_row").over(
            duplicate_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )


def _merge_adjacent_runs(runs: DataFrame, partition_key: Column) -> DataFrame:
    """Merge contiguous runs that have the same row offset from their originals."""
    keys = (*BOOK_MONTH_KEY, "distance", "within")
    cumulative_rows = F.sum(expr("last_row - first_row + 1")).over(
        Window.partitionBy(*keys).orderBy("first_row")
    )
    return (
        runs.withColumn("within", partition_key)
        .withColumn("rows_skipped", col("last_row") - cumulative_rows)
        .groupBy(*keys, "rows_skipped")
        .agg(
            F.min("first_row").alias("first_row"),
            F.max("last_row").alias("last_row"),
            F.sum("units").alias("units"),
        )
    )
