"""Table partitioning schemes and partition pruning for incremental reads."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, struct

MONTH = "month"
BOOK_BUCKET = "book_bucket"
BOOK_BUCKETS = 16

# Partition columns for the tables that incremental updates query. Line-level tables are partitioned by month,
# and per-book tables by book bucket. Within a partition, files are sorted by book. Other tables are unpartitioned.
PARTITIONED_BY = {
    **dict.fromkeys(("pasted_lines", "fct_sales_lines"), MONTH),
    **dict.fromkeys(
        (
            "price_rows",
            "rep_rows",
            "summary_rows",
            "applied_price_edits",
            "drop_ledger",
            "loaded_months",
            "rep_totals",
        ),
        BOOK_BUCKET,
    ),
}


def write_partitioned(
    df: DataFrame, partition_col: str, output_dir: str, rebalance: bool = True
) -> None:
    keyed_df = (
        df.withColumn(BOOK_BUCKET, _book_bucket())
        if partition_col == BOOK_BUCKET
        else df
    )
    # Rebalancing avoids small files while still splitting a large partition across many tasks.
    output_df = keyed_df.hint("rebalance", partition_col) if rebalance else keyed_df
    output_df.sortWithinPartitions(partition_col, "book_id").write.partitionBy(
        partition_col
    ).parquet(output_dir, compression="zstd")


@dataclass(frozen=True)
class Reach:
    """Scan bounds for a set of books: their buckets, their months if known, and their book ID ranges."""

    partitions: dict[str, set]
    book_ranges: list[tuple[int, int]]

    @classmethod
    def of(cls, keys_df: DataFrame) -> "Reach":
        """Compute scan bounds for the books or book months in ``keys_df``. Collects one row per bucket."""
        month_aggs = (
            [collect_set(MONTH).alias("months")] if MONTH in keys_df.columns else []
        )
        book_range = struct(F.min("book_id"), F.max("book_id")).alias("books")
        bucket_stats = (
            keys_df.groupBy(_book_bucket().alias("bucket"))
            .agg(book_range, *month_aggs)
            .collect()
        )
        partitions = {BOOK_BUCKET: {row.bucket for row in bucket_stats}}
        if month_aggs:
            partitions[MONTH] = {month for row in bucket_stats for month in row.months}
        return cls(partitions, [tuple(row.books) for row in bucket_stats])

    def narrow(self, df: DataFrame, partition_col: str | None) -> DataFrame:
        """Filter with literal predicates so that Spark can prune partitions and skip row groups."""
        range_predicate = " OR ".join(
            f"book_id BETWEEN {min_id} AND {max_id}"
            for min_id, max_id in self.book_ranges
        )
        filtered_df = df.filter(range_predicate or "false")
        return (
            filtered_df.filter(
                col(partition_col).isin(sorted(self.partitions[partition_col]))
            )
            if partition_col in self.partitions
            else filtered_df
        )


def _book_bucket() -> Column:
    return pmod(F.hash(col("book_id").cast("bigint")), lit(BOOK_BUCKETS))
