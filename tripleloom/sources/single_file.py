"""Merge a directory's part files into one plain file without a single-task bottleneck.

The file is assembled at a staging path next to the target and renamed only when complete.
"""

import os
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col

from tripleloom.sources.files import Files
from tripleloom.sources.tsv import HEADER_FILE, read_header, read_lines

STAGING_SUFFIX = "-stage"
_CONCAT_CAPABILITY = "fs.capability.paths.concat"
_COPY_BUFFER_BYTES = 1 << 22


def staging_path(target: str) -> str:
    """Return a unique path next to `target` for in-progress output."""
    return f"{target}{STAGING_SUFFIX}-{uuid.uuid4().hex}"


@contextmanager
def working_folder(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a new `staging_path` and delete it recursively on exit."""
    staging_dir = staging_path(target)
    try:
        yield staging_dir
    finally:
        fs, hadoop_path = Files(spark).locate(staging_dir)
        fs.delete(hadoop_path, True)


def require_mergeable(spark: SparkSession, folder: str) -> None:
    """Fail fast if merged files cannot be assembled in `folder`."""
    files = Files(spark)
    fs, hadoop_path = files.locate(folder)
    if not (
        _is_mounted(files, folder)
        or fs.hasPathCapability(hadoop_path, _CONCAT_CAPABILITY)
    ):
        raise OSError(
            f"tasks cannot share files in {folder}: use HDFS or a mounted folder"
        )
    while not fs.exists(hadoop_path):
        hadoop_path = hadoop_path.getParent()
    if not fs.isDirectory(hadoop_path):
        raise NotADirectoryError(f"{hadoop_path.toString()} is no folder")
    if _is_mounted(files, folder):
        _require_shared_mount(spark, hadoop_path.toUri().getPath())


def _require_shared_mount(spark: SparkSession, folder: str) -> None:
    """Verify that `folder` is a writable mount shared with the executors.

    The same path may exist locally on each node, so tasks check a newly created probe directory.
    """
    if not os.access(folder, os.W_OK):
        raise PermissionError(f"{folder} cannot be written to")
    if _runs_in_one_process(spark):
        return
    with working_folder(spark, f"file:{os.path.join(folder, '_probe')}") as probe_dir:
        Files(spark).make_folder(probe_dir)
        if not writable_by_tasks(spark, probe_dir.removeprefix("file:")):
            raise OSError(
                f"executors do not share {folder}: use HDFS or a folder that all mount"
            )


def _runs_in_one_process(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def writable_by_tasks(spark: SparkSession, path: str) -> bool:
    """Run as many tasks as there are cores and return whether all have write access to `path`."""

    def check_write_access(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"writable": [os.access(path, os.W_OK)]}) for _ in batches
        )

    cores = spark.sparkContext.defaultParallelism
    access_df = spark.range(0, cores, 1, cores).mapInArrow(
        check_write_access, "writable BOOLEAN"
    )
    return access_df.agg(bool_and("writable")).first()[0]


def merge_folder(spark: SparkSession, folder: str, target: str) -> None:
    """Write the header and all data lines of `folder` to the new file `target`."""
    files = Files(spark)
    files.require_absent([target])
    require_mergeable(spark, files.locate(target)[1].getParent().toString())
    if not files.exists(f"{folder}/{HEADER_FILE}"):
        raise FileNotFoundError(f"{folder} is no complete tab-separated folder")
    merge_fn = concatenate_blocks
    if _is_mounted(files, target):
        merge_fn = (
            write_at_offsets
            if _is_mounted(files, folder)
            else fetch_and_write_at_offsets
        )
    staging_file = staging_path(target)
    merge_fn(spark, folder, staging_file)
    files.rename(staging_file, target)


def write_at_offsets(spark: SparkSession, folder: str, target: str) -> None:
    """Copy part files in parallel into disjoint byte ranges of `target` on a mounted file system.

    Task retries are idempotent: they write the same bytes at the same offsets.
    """
    files = Files(spark)

    def to_local_path(path: str) -> str:
        return files.locate(path)[1].toUri().getPath()

    parts = files.data_files(folder)
    *offsets, total_bytes = accumulate((part.size for part in parts), initial=0)
    local_target = to_local_path(target)
    files.make_folder(target.rpartition("/")[0])
    with open(local_target, "xb") as target_file:
        target_file.truncate(total_bytes)

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                with open(part["path"], "rb") as source, open(
                    local_target, "r+b"
                ) as sink:
                    sink.seek(part["offset"])
                    shutil.copyfileobj(source, sink, _COPY_BUFFER_BYTES)
                    bytes_copied = sink.tell() - part["offset"]
                yield pa.record_batch({"bytes": [bytes_copied]})

    parts_df = spark.createDataFrame(
        pa.table(
            {"path": [to_local_path(part.path) for part in parts], "offset": offsets}
        )
    )
    bytes_written = (
        parts_df.mapInArrow(copy_parts, "bytes BIGINT").agg(F.sum("bytes")).first()[0]
    )
    if bytes_written != total_bytes:
        raise OSError(f"{folder} changed while it was merged")


def fetch_and_write_at_offsets(spark: SparkSession, folder: str, target: str) -> None:
    """Copy remote part files to the target's mounted file system, then merge them there."""
    with _temporary_copy(spark, folder, target) as staging_dir:
        write_at_offsets(spark, staging_dir, target)


def concatenate_blocks(spark: SparkSession, folder: str, target: str) -> None:
    """Copy part files in parallel, then merge the copies with a metadata-only HDFS concat."""
    files = Files(spark)
    with _temporary_copy(spark, folder, target) as staging_dir:
        part_paths = [part.path for part in files.data_files(staging_dir) if part.size]
        files.concatenate(part_paths, f"{staging_dir}/merged")
        files.rename(f"{staging_dir}/merged", target)


def _is_mounted(files: Files, path: str) -> bool:
    return files.locate(path)[1].toUri().getScheme() == "file"


@contextmanager
def _temporary_copy(spark: SparkSession, folder: str, target: str) -> Iterator[str]:
    """Yield a copy of `folder` on the same file system as `target` and delete it on exit."""
    header = read_header(spark, folder)
    with working_folder(spark, target) as staging_dir:
        read_lines(spark, folder).filter(col("value") != header).write.text(
            staging_dir, "none"
        )
        Files(spark).create(f"{staging_dir}/{HEADER_FILE}", header + "\n")
        yield staging_dir
