"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A staged table is Parquet on shared storage. It cuts lineage, survives the loss of any executor and
gives the optimizer its true size, so Spark broadcasts it only if it really is small.

Each application works in a folder of its own, which goes away when the application ends. Nothing
else in the shared folder is touched.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tripleloom.sources.files import Files

_application_folders: dict[str, str] = {}
_lock = threading.Lock()
_temporary_paths: ContextVar[list[str] | None] = ContextVar(
    "temporary paths", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _create_local_temp_folder()


@cache
def _create_local_temp_folder() -> str:
    """Create a private temporary directory that is deleted when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="tripleloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    with _lock:
        checkpoint_dir = get_checkpoint_folder(spark)
        if checkpoint_dir not in _application_folders:
            app_dir = f"{checkpoint_dir.rstrip('/')}/tripleloom-{uuid.uuid4().hex}"
            fs, hadoop_path = Files(spark).locate(app_dir)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_folders[checkpoint_dir] = hadoop_path.toString()
    path = f"{_application_folders[checkpoint_dir]}/{purpose}-{uuid.uuid4().hex}"
    if (temp_paths := _temporary_paths.get()) is not None:
        temp_paths.append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch paths and staged tables created within this context."""
    temp_paths: list[str] = []
    token = _temporary_paths.set(temp_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        _delete_paths(spark, temp_paths)


def _delete_paths(spark: SparkSession, owned_paths: list[str]) -> None:
    files = Files(spark)
    for fs, hadoop_path in map(files.locate, owned_paths):
        fs.delete(hadoop_path, True)


class Staged:
    """A DataFrame materialized to scratch storage, with metrics observed on write in `measured`.

    `rows` reads the data back using the `read_in` session if given, otherwise the session that
    wrote it. `compression` defaults to the session's codec.
    """

    def __init__(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        read_in: SparkSession | None = None,
        compression: str | None = None,
        **measures: Column,
    ):
        self._spark = read_in or rows.sparkSession
        self._schema = rows.schema
        self._folder = scratch_path(self._spark, "stage")
        observation = Observation()
        if measures:
            rows = rows.observe(
                observation, *(m.alias(name) for name, m in measures.items())
            )
        rows.write.parquet(
            self._folder, partitionBy=partition_by, compression=compression
        )
        self.measured: dict[str, Any] = observation.get if measures else {}

    @cached_property
    def rows(self) -> DataFrame:
        return self.read(self._spark)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self._schema).parquet(self._folder)

    @staticmethod
    def read_all(tables: Sequence["Staged"], spark: SparkSession) -> DataFrame:
        """Read multiple staged tables with the same schema in a single scan."""
        return spark.read.schema(tables[0]._schema).parquet(
            *(table._folder for table in tables)
        )

    def discard(self) -> None:
        """Delete the staged files early. The table must not be read afterwards."""
        _delete_paths(self._spark, [self._folder])


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `rows` once and return a DataFrame that reads the stored result."""
    return Staged(rows, partition_by).rows
