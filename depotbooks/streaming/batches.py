"""Applies each micro-batch of a stream to the published tables exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from depotbooks.sinks.warehouse import Release, Warehouse

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def apply_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[Release, DataFrame], object],
    every: str | None = None,
) -> None:
    """Publish one release per micro-batch until the input is drained, or indefinitely at trigger interval ``every``.

    The batch ID is committed together with the tables. When Spark replays the last batch after a restart, it is
    applied only if its release was never committed. The stream's checkpoint is stored alongside the tables.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = warehouse.current().progress(stream_name)
        if last_batch_id is not None and batch_id <= last_batch_id:
            # A stateful stream must still evaluate a replayed batch to keep its state store up to date.
            batch.write.format("noop").mode("append").save()
            return
        with warehouse.release() as release:
            process_batch(release, batch)
            release.note_progress(stream_name, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(publish_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        query = writer.option(
            "checkpointLocation", f"{warehouse.root}/_streams/{stream_name}"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if warehouse.current().progress(stream_name) is None:
        # No data has arrived yet. Process an empty batch so the tables are still created.
        with warehouse.release() as release:
            process_batch(release, warehouse.spark.createDataFrame([], stream.schema))


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for streams started in this context, unless configured otherwise."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
