"""Helpers for creating a Spark session, sizing partitions and running independent actions concurrently."""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings do not affect results. The jobs build many plans, so DataFrame debugging is disabled to skip call-site
# capture for every column expression, and the codegen cache is enlarged so streams reuse compiled code across batches.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

LINES_PER_TASK = 300_000

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

# Spark sizes partitions by compressed bytes, but lines expand tenfold or more when sorted or grouped.
_BYTES_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}


def start_session(name: str = "depotbooks") -> SparkSession:
    """Get or create a session for the CLI. The master, memory and checkpoint directory come from ``spark-submit``."""
    return SparkSession.builder.appName(name).config(map=SETTINGS).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))


@contextmanager
def tasks_sized_for(lines: DataFrame) -> Iterator[None]:
    """Scale the partition count with the stored ``lines`` to bound task size for work planned and run in this context.

    A session setting is overridden only if it allows larger tasks than the target, and is restored on exit.
    """
    spark = lines.sparkSession
    num_tasks = ceil(lines.count() / LINES_PER_TASK)
    overrides = {
        key: max_bytes
        for key, max_bytes in _BYTES_PER_TASK.items()
        if num_tasks > 1 and _parse_bytes(spark.conf.get(key)) > max_bytes
    }
    if num_tasks > shuffle_partitions(spark):
        overrides[_SHUFFLE_PARTITIONS_CONF] = num_tasks
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition rows that are small but expensive to process, which Spark would otherwise handle in one task."""
    spark = rows.sparkSession
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark)), *key
    )


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _parse_bytes(size: str) -> int:
    """Parse a Spark size string, such as '134217728b' or '64MB', into a byte count."""
    number, unit = re.match(r"\s*([0-9]+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
