"""Detects gaps in a book's invoice number sequences, which may indicate sales that were never entered."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, length

# A longer numeric suffix is not a realistic sequence number, and could overflow a 64-bit integer.
MAX_DIGITS = 18

# Each window partition holds the numbers, or number ranges, that differ only in this many digits.
DIGITS_PER_WINDOW = 6

_SERIES_KEY = ("book_id", "series")


def invoice_number_gaps(lines: DataFrame) -> DataFrame:
    """Return each range of missing numbers between two invoices of a series, with the sale dates on either side.

    An invoice's number is its numeric suffix, and its series is the prefix. Gaps are detected within blocks of numbers,
    then between those blocks within larger ones, so a long series is never sorted in a single partition.
    """
    ranges = (
        lines.withColumn("series", expr("trim(TRAILING '0123456789' FROM invoice)"))
        .withColumn("digits", expr("substring(invoice, length(series) + 1)"))
        .filter(length("digits").between(1, MAX_DIGITS))
        .groupBy(*_SERIES_KEY, col("digits").try_cast("bigint").alias("block"))
        .agg(F.min("sale_date").alias("earliest"), F.max("sale_date").alias("latest"))
        .selectExpr(
            *_SERIES_KEY,
            "block",
            "struct(block AS number, earliest AS sale) AS lowest",
            "struct(block AS number, latest AS sale) AS highest",
        )
    )
    gap_candidates = []
    for _ in range(0, MAX_DIGITS, DIGITS_PER_WINDOW):
        ranges = ranges.withColumn("block", expr(f"block div {10**DIGITS_PER_WINDOW}"))
        block_window = Window.partitionBy(*_SERIES_KEY, "block").orderBy("lowest")
        gap_candidates.append(
            ranges.withColumn("below", lag("highest").over(block_window))
        )
        ranges = ranges.groupBy(*_SERIES_KEY, "block").agg(
            F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
        )
    return (
        reduce(DataFrame.union, gap_candidates)
        .selectExpr(
            *_SERIES_KEY,
            "below.number + 1 AS first_missing",
            "lowest.number - 1 AS last_missing",
            "last_missing - below.number AS missing",
            "below.sale AS last_sale_before",
            "lowest.sale AS first_sale_after",
        )
        .filter("missing > 0")
    )
