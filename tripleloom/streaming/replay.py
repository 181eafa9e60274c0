"""Backfill a streaming job from stored tables.

All stored rows are delivered unchanged to an inbox directory in batches. After each batch, the job
resumes from its checkpoint, processes the available data and stops, as it would under a scheduler.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamWriter

from tripleloom.changes.feed import assign_batch_number
from tripleloom.operators.sizes import fixed_partitions
from tripleloom.session import clone_session
from tripleloom.sources.dumps import Dumps
from tripleloom.sources.files import Files
from tripleloom.sources.scratch import scratch_path, temporary_scratch
from tripleloom.streaming.inbox import (
    run_available_now,
    read_dump_stream,
    read_feed_stream,
)

WriterFactory = Callable[[DataFrame], DataStreamWriter]


def replay_dumps(
    dumps: Dumps,
    names: Sequence[str],
    writer_factory: WriterFactory,
    instalments: int = 3,
) -> None:
    """Replay the lines of the dumps in `names` through a streaming job, in arbitrary order."""
    spark, fs = dumps.spark, Files(dumps.spark)
    checkpoint_dir = scratch_path(spark, "progress")
    # One open writer per output partition lets tasks skip buffering and sorting by partition.
    writer_conf = {
        "spark.sql.maxConcurrentOutputFileWriters": str(len(names) * instalments + 1)
    }
    lines = replace(dumps, spark=clone_session(spark, writer_conf)).lines(*names)
    lines = lines.withColumn("instalment", floor(rand(0) * instalments))
    with temporary_scratch(spark):
        staging_dir = scratch_path(spark, "waiting")
        inbox_dir = scratch_path(spark, "inbox")
        lines.write.partitionBy("dump", "instalment").text(staging_dir, "gzip")
        for batch_number in range(instalments):
            for name in names:
                _move_batch_to_inbox(
                    fs,
                    f"{staging_dir}/dump={name}",
                    batch_number,
                    f"{inbox_dir}/{name}",
                )
            run_available_now(
                writer_factory(read_dump_stream(spark, inbox_dir, *names)),
                checkpoint_dir,
            )


def replay_feed(
    feed: DataFrame, writer_factory: WriterFactory, instalments: int = 3
) -> None:
    """Replay the deliveries in `feed` through a streaming job, in publication order."""
    # Each shuffle partition has its own state store, which writes files in every micro-batch.
    shuffle_conf = {"spark.sql.shuffle.partitions": str(fixed_partitions(feed))}
    spark = clone_session(feed.sparkSession, shuffle_conf)
    fs = Files(spark)
    checkpoint_dir = scratch_path(spark, "progress")
    deliveries = feed.withColumn("instalment", assign_batch_number(feed, instalments))
    with temporary_scratch(spark):
        staging_dir = scratch_path(spark, "waiting")
        inbox_dir = scratch_path(spark, "inbox")
        deliveries.write.partitionBy("instalment").parquet(staging_dir)
        for batch_number in range(instalments):
            _move_batch_to_inbox(fs, staging_dir, batch_number, inbox_dir)
            run_available_now(
                writer_factory(read_feed_stream(spark, inbox_dir)), checkpoint_dir
            )


def _move_batch_to_inbox(
    fs: Files, staging_dir: str, batch_number: int, inbox_dir: str
) -> None:
    fs.make_folder(inbox_dir)
    if fs.exists(f"{staging_dir}/instalment={batch_number}"):
        fs.rename(
            f"{staging_dir}/instalment={batch_number}", f"{inbox_dir}/{batch_number}"
        )
