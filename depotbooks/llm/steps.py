"""Checkpointing and cleanup for jobs whose intermediate tables would total several times the corpus size."""

from pyspark.sql import DataFrame

from depotbooks.sinks.scratch import new_scratch_path

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows can be megabytes in size, so use small row groups and start checking their size at the first row.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
    "compression": "zstd",
}


def compact_partitions(rows: DataFrame) -> DataFrame:
    """Repartition to one partition per core, avoiding small files when tasks reduce wide rows to a narrow result."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


class Step:
    """Materializes ``rows`` as a new table in the shared checkpoint directory so the data survives executor loss.

    Upstream shuffle files are never read again, so Spark is configured to clean them up immediately. The step
    passed as ``replaces`` is deleted after the write succeeds.
    """

    def __init__(self, rows: DataFrame, replaces: "Step | None" = None):
        spark = rows.sparkSession
        self._folder = new_scratch_path(spark, "step")
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            rows.write.options(**_PARQUET_OPTIONS).parquet(self._folder)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder)
        if replaces:
            replaces.discard()

    def discard(self) -> None:
        """Delete this step's table. All downstream results must already be materialized."""
        spark = self.rows.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
