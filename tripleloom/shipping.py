"""Distribute this package to Spark executors."""

import io
import threading
import zipfile
from contextlib import closing
from contextvars import Context
from pathlib import Path

from pyspark.sql import SparkSession

from tripleloom.sources.files import Files
from tripleloom.sources.scratch import scratch_path

_shipped_to: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors, whether or not it is installed on them."""
    context = spark.sparkContext
    with _lock:
        if context.applicationId in _shipped_to:
            return
        package_dir = Path(__file__).resolve().parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        # Use an empty context so the archive outlives any enclosing temporary scratch scope.
        path = Context().run(scratch_path, spark, "library") + ".zip"
        fs, hadoop_path = Files(spark).locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(buffer.getvalue())
        context.addPyFile(hadoop_path.toString())
        _shipped_to.add(context.applicationId)
