"""Streaming sources: a Parquet landing directory, or a replay of a stored table."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from depotbooks.sinks.scratch import new_scratch_path
from depotbooks.sources.tables import DROP_FILES, SCHEMAS, read_table


def read_feed(
    spark: SparkSession, feed_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``feed_dir`` using the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed_dir)
    )


def replay_table(
    spark: SparkSession, source: str, table: str, batches: int = 3
) -> DataFrame:
    """Replay a stored table as ``batches`` micro-batches in no particular order, to backfill a streaming job."""
    df = read_table(spark, source, table)
    feed_dir = new_scratch_path(spark, "feed")
    for batch_index in range(batches):
        batch = df.filter(pmod(F.hash(*df.columns), lit(batches)) == batch_index)
        if table == DROP_FILES:
            # Only rows that hold whole files are expensive enough to process to justify a shuffle.
            batch = batch.repartition(spark.sparkContext.defaultParallelism, "file_id")
        batch.write.mode("append").parquet(feed_dir)
    files = spark.read.schema(df.schema).parquet(feed_dir).inputFiles()
    return read_feed(spark, feed_dir, table, max(ceil(len(files) / batches), 1))
