"""Directory listings, marker files and renames on any file system that Spark can read."""

from collections.abc import Iterable, Sequence
from contextlib import closing
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    path: str
    name: str
    size: int


class Files:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not cover."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = self._gateway.jvm.org.apache.hadoop.fs.Path

    def locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop file system and the fully qualified path for `path`."""
        hadoop_path = self._path_class(path)
        fs = hadoop_path.getFileSystem(self._configuration)
        return fs, fs.makeQualified(hadoop_path)

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.isDirectory(hadoop_path)

    def matches(self, pattern: str) -> bool:
        """Return whether any file matches a glob pattern."""
        fs, hadoop_path = self.locate(pattern)
        return bool(fs.globStatus(hadoop_path))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        fs, hadoop_path = self.locate(pattern)
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        ]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self.locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def signature(self, path: str) -> str:
        """Fingerprint a file or folder by name and size, which are stable across copies."""
        return f"{self.locate(path)[1].getName()}, {self.size(path)} bytes"

    def require_absent(self, paths: Iterable[str]) -> None:
        """Fail fast with `FileExistsError` if any output path already exists."""
        existing = [path for path in paths if self.exists(path)]
        if existing:
            raise FileExistsError(f"refusing to write over {', '.join(existing)}")

    def children(self, path: str) -> list[FileEntry]:
        """List a folder's entries by name. Returns a file's own entry, or [] for a missing path."""
        fs, hadoop_path = self.locate(path)
        if not fs.exists(hadoop_path):
            return []
        entries = (
            FileEntry(
                status.getPath().toString(), status.getPath().getName(), status.getLen()
            )
            for status in fs.listStatus(hadoop_path)
        )
        return sorted(entries, key=lambda entry: entry.name)

    def data_files(self, path: str) -> list[FileEntry]:
        """List a folder's entries, excluding marker and checksum files."""
        return [
            entry
            for entry in self.children(path)
            if not entry.name.startswith(("_", "."))
        ]

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self.locate(path)
        fs.mkdirs(hadoop_path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. `target` must not already exist."""
        fs, source_path = self.locate(source)
        _, target_path = self.locate(target)
        self.require_absent([target])
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            raise OSError(f"could not rename {source} to {target}")

    def concatenate(self, sources: Sequence[str], target: str) -> None:
        """Concatenate the blocks of `sources` into the new file `target` in the same folder."""
        self.create(target)
        paths = self._gateway.new_array(self._path_class, len(sources))
        for i, source in enumerate(sources):
            paths[i] = self.locate(source)[1]
        fs, hadoop_path = self.locate(target)
        fs.concat(hadoop_path, paths)

    def create(self, path: str, text: str = "") -> None:
        """Write a small file that must not exist yet."""
        fs, hadoop_path = self.locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())

    def read(self, path: str) -> str:
        """Read a small file as text."""
        fs, hadoop_path = self.locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def first_line(self, path: str) -> str | None:
        fs, hadoop_path = self.locate(path)
        io = self._gateway.jvm.java.io
        with closing(fs.open(hadoop_path)) as stream:
            return io.BufferedReader(io.InputStreamReader(stream, "UTF-8")).readLine()
