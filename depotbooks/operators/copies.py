"""Detection of lines duplicated across books, which a consolidated report would double-count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, min_by

from depotbooks.layout import BOOK_MONTH_KEY
from depotbooks.operators.components import connected_components
from depotbooks.operators.joins import lookup
from depotbooks.operators.repeats import DEDUP_KEY, fingerprint
from depotbooks.sinks.scratch import materialize


def cross_book_copies(lines: DataFrame) -> DataFrame:
    """Return the deduplicated, invoiced lines that share a fingerprint with such a line in another book."""
    deduplicated = materialize(
        _filter_cross_book_lines(lines)
        .groupBy(*DEDUP_KEY)
        .agg(
            F.min("source_row").alias("source_row"),
            min_by("invoice", "source_row").alias("invoice"),
        )
        .filter("invoice IS NOT NULL")
    )
    book_counts = deduplicated.groupBy("line_key").agg(
        count_distinct("book_id").alias("books"),
        F.min("book_id").alias("lowest_book_id"),
    )
    return lookup(
        deduplicated, book_counts.filter("books > 1"), ["line_key"], "inner"
    ).select(
        *BOOK_MONTH_KEY, "source_row", "line_key", "invoice", "books", "lowest_book_id"
    )


def group_books_by_shared_lines(lines: DataFrame) -> DataFrame:
    """Assign every book to its connected component in the graph of books that share lines.

    Each book containing a line gets an edge to the lowest ``book_id`` containing it, which yields the same
    components as connecting all pairs.
    """
    edges = materialize(
        _filter_cross_book_lines(lines.filter("invoice IS NOT NULL"))
        .groupBy("book_id", "lowest_book_id")
        .agg(count_distinct("line_key").alias("shared_lines"))
    )
    roots = connected_components(edges, "book_id", "lowest_book_id").toDF(
        "book_id", "root"
    )
    group_sizes = roots.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    shared_line_counts = edges.groupBy("book_id").agg(
        F.sum("shared_lines").alias("shared_lines")
    )
    books = (
        lines.select("book_id")
        .distinct()
        .join(shared_line_counts, "book_id", "left")
        .join(roots, "book_id", "left")
        .withColumn("group_id", coalesce("root", "book_id"))
    )
    return lookup(books, group_sizes, ["group_id"]).selectExpr(
        "book_id",
        "group_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(shared_lines, 0) AS shared_lines",
    )


def _filter_cross_book_lines(lines: DataFrame) -> DataFrame:
    """Keep the few lines whose fingerprint occurs in multiple books, and add the lowest of those book IDs."""
    fingerprinted = fingerprint(lines)
    book_id_ranges = fingerprinted.groupBy("line_key").agg(
        F.min("book_id").alias("lowest_book_id"), F.max("book_id").alias("highest")
    )
    return lookup(
        fingerprinted,
        book_id_ranges.filter("lowest_book_id < highest").drop("highest"),
        ["line_key"],
        "inner",
    )
