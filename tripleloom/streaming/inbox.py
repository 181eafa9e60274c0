"""Streaming file sources for dump and change feed landing directories.

A backlog is processed in micro-batches sized by `spark.tripleloom.stream.bytesPerBatch`, which
defaults to 32 MB of input files per shuffle partition.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tripleloom.changes.feed import FEED_SCHEMA
from tripleloom.operators.frames import union_all
from tripleloom.session import clone_session, shuffle_partitions
from tripleloom.sources.scratch import Staged, temporary_scratch

BYTES_PER_BATCH_KEY = "spark.tripleloom.stream.bytesPerBatch"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Arbitrarily late changes are accepted, so no watermark can evict state. RocksDB keeps it off-heap.
_ROCKSDB_STATE_STORE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_dump_stream(spark: SparkSession, input_dir: str, *dumps: str) -> DataFrame:
    """Stream (dump, value) rows from text files found recursively under `<input_dir>/<dump>`."""
    return union_all(
        _create_stream_reader(spark)
        .text(f"{input_dir}/{dump}")
        .select(lit(dump).alias("dump"), "value")
        for dump in dumps
    )


def read_feed_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream change feed deliveries from Parquet files found recursively under `input_dir`."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        spark = clone_session(spark, _ROCKSDB_STATE_STORE_CONF)
    return _create_stream_reader(spark).schema(FEED_SCHEMA).parquet(input_dir)


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    max_bytes = spark.conf.get(
        BYTES_PER_BATCH_KEY, str((32 << 20) * shuffle_partitions(spark))
    )
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by `change_id`. Only the IDs are kept in the state store."""
    return deliveries.dropDuplicates(["change_id"])


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that stages each micro-batch and calls `handler(batch_df, batch_id)`.

    Staging ensures that stateful operators run exactly once per batch, however often `handler`
    reads it, and tells the optimizer whether the batch is small enough to broadcast in a join with
    a stored table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(stream.sparkSession):
            handler(Staged(batch_df, read_in=stream.sparkSession).rows, batch_id)

    return stream.writeStream.foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Resume from `checkpoint_dir`, process all available data, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
