"""Write lines as bzip2 archives, where compression dominates the cost of the write."""

import bz2
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, lit

from tripleloom.sources.files import Files
from tripleloom.sources.single_file import working_folder, writable_by_tasks

# 100 KB blocks sort fastest and are easily large enough to capture the repetition in dump lines.
_BLOCK_SIZE = 1


def write_bzip2(lines: DataFrame, folder: str) -> None:
    """Write the `value` column as bzip2-compressed UTF-8 text. `folder` must not already exist.

    Uses the native C library if tasks can write to the folder through a mounted file system.
    Otherwise falls back to the Hadoop codec, which is several times slower.
    """
    spark = lines.sparkSession
    files = Files(lines.sparkSession)
    files.require_absent([folder])
    lines = lines.select("value")
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * lines.rdd.getNumPartitions() < parallelism:
        lines = lines.repartition(parallelism)
    if files.locate(folder)[1].toUri().getScheme() == "file":
        with working_folder(spark, folder) as working_dir:
            staging_dir = f"{working_dir}/parts"
            files.make_folder(staging_dir)
            local_path = files.locate(staging_dir)[1].toUri().getPath()
            if writable_by_tasks(spark, local_path):
                _compress_in_tasks(lines, local_path)
                return files.rename(staging_dir, folder)
    lines.write.text(folder, "bzip2")


def _compress_in_tasks(lines: DataFrame, folder: str) -> None:
    """Compress each partition, then atomically move it into `folder` so retries are idempotent."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_path = f"{folder}-{uuid.uuid4().hex}"
        with bz2.open(temp_path, "xb", _BLOCK_SIZE) as archive:
            for batch in batches:
                archive.write(b"".join(batch["line"].to_numpy(zero_copy_only=False)))
            size = archive.tell()
        if size:
            os.replace(
                temp_path,
                f"{folder}/part-{TaskContext.get().partitionId():05d}.txt.bz2",
            )
        yield pa.record_batch({"size": [size]})

    line = concat(coalesce("value", lit("")), lit("\n")).cast("binary").alias("line")
    lines.select(line).mapInArrow(compress, "size BIGINT").collect()
