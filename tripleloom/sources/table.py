"""A versioned Parquet table with exactly-once appends and upserts for recurring jobs.

Each commit writes a new data directory, then a commit marker that references it. Readers use the
markers to find data, so commits are atomic and a failed attempt leaves only an orphaned directory.
Old versions are never rewritten or removed.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from tripleloom.operators.skew import salted_join
from tripleloom.session import shuffle_partitions
from tripleloom.sources.files import Files

_SNAPSHOT = "snapshot"
_DELTA = "delta"
# Partial compaction: a "from<version>" commit supersedes the commits from that version onward.
_MERGED_FROM = "from"
_PARTITION = "partition"


class _Commit(NamedTuple):
    version: int
    kind: str
    folder: str


def hash_bucket(spark: SparkSession, path: str, *columns: str) -> Column:
    """Return a `partition_by` expression that buckets tables under `path` by lookup `columns`.

    The bucket count is set to the session's shuffle partition count on first use and persisted.
    """
    files = Files(spark)
    bucket_count_path = f"{path}/_buckets"
    if not files.exists(bucket_count_path):
        files.create(bucket_count_path, str(shuffle_partitions(spark)))
    return pmod(xxhash64(*columns), int(files.read(bucket_count_path)))


class VersionedTable:
    """A single-writer, merge-on-read table. If `key` is set, commits upsert on that key.

    A commit stores only changed rows. Once there are more than `compact_after` commits, the recent
    ones are compacted to limit the number of directories a reader opens. A large, older commit is
    included only once as much data has been written after it, so each row is rewritten about once
    each time the table doubles in size.

    `partition_by` is an optional integer expression derived from the lookup columns. Each commit
    then has one directory per value, which allows partition pruning on lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        compact_after: int = 32,
        partition_by: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.compact_after = compact_after
        self.partition_by = partition_by
        self.columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, _version BIGINT, _deleted BOOLEAN"
        self._files = Files(spark)

    def next_version(self) -> int:
        commits = self._commits()
        return commits[-1].version + 1 if commits else 0

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version `before`.

        `matching` restricts the result to the given key column values. The filter is applied before
        versions are merged, so looking up a small batch does not shuffle the table.
        """
        return self._merge(self._commits(before), matching).select(self.columns)

    def highest(self, column: str) -> int | None:
        """Return the maximum of a non-decreasing column without merging versions."""
        return self._scan(self._commits(), None).agg(F.max(column)).first()[0]

    def commit(
        self, df: DataFrame, delete: DataFrame | None = None, version: int | None = None
    ) -> None:
        """Write `df` and delete the keys in `delete` that are not also in `df`.

        Streaming jobs pass their batch ID as `version`; already committed versions are skipped.
        """
        commits = self._commits()
        next_version = commits[-1].version + 1 if commits else 0
        version = next_version if version is None else version
        if version < next_version:
            return
        changes = df.select(self.columns).withColumn("_deleted", lit(False))
        if delete is not None:
            tombstones = delete.select(self.key).join(
                df.select(self.key), self.key, "left_anti"
            )
            tombstones = tombstones.withColumn("_deleted", lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        new_commit = self._write(changes, version, _DELTA)
        if len(commits) >= self.compact_after:
            new_commit = self._compact([*commits, new_commit])
        self._files.create(f"{self.path}/_commits/{new_commit.folder}")

    def _compact(self, commits: Sequence[_Commit]) -> _Commit:
        sizes = [self._files.size(f"{self.path}/{commit.folder}") for commit in commits]
        midpoint = len(commits) // 2
        version = commits[-1].version
        start_idx = next(
            (i for i in range(midpoint) if sizes[i] <= sum(sizes[i + 1 :])), midpoint
        )
        if not start_idx:
            return self._write(self._merge(commits), version, _SNAPSHOT)
        recent_df = self._scan(commits[start_idx:], None)
        kind = f"{_MERGED_FROM}{commits[start_idx].version}"
        return self._write(
            self._newest(recent_df) if self.key else recent_df, version, kind
        )

    def _commits(self, before: int | None = None) -> list[_Commit]:
        """List the commits not superseded by compaction, oldest first."""
        commits = []
        for marker in self._files.data_files(f"{self.path}/_commits"):
            version, kind, _ = marker.name.split("-")
            if before is not None and int(version) >= before:
                break
            if kind == _SNAPSHOT:
                commits = []
            elif kind.startswith(_MERGED_FROM):
                commits = [
                    c
                    for c in commits
                    if c.version < int(kind.removeprefix(_MERGED_FROM))
                ]
            commits.append(_Commit(int(version), kind, marker.name))
        return commits

    def _write(self, df: DataFrame, version: int, kind: str) -> _Commit:
        commit = _Commit(version, kind, f"{version:012d}-{kind}-{uuid.uuid4().hex}")
        versioned_df = df.withColumn("_version", lit(version).cast("bigint"))
        writer = versioned_df.write
        if self.partition_by is not None:
            partitioned_df = versioned_df.withColumn(_PARTITION, self.partition_by)
            writer = partitioned_df.hint("rebalance", _PARTITION).write.partitionBy(
                _PARTITION
            )
        writer.parquet(f"{self.path}/{commit.folder}")
        return commit

    def _scan(
        self, commits: Sequence[_Commit], matching: DataFrame | None
    ) -> DataFrame:
        paths = [f"{self.path}/{commit.folder}" for commit in commits]
        if paths and matching is not None and self.partition_by is not None:
            partitions = matching.select(self.partition_by).distinct().collect()
            # Commits written before the table was partitioned have top-level part files.
            child_globs = ",".join(
                ["part-*", *(f"{_PARTITION}={value}" for (value,) in partitions)]
            )
            patterns = [
                f"{commit_dir}/{{{child_globs}}}" for commit_dir in paths if partitions
            ]
            paths = [
                path for pattern in patterns for path in self._files.matching(pattern)
            ]
        reader = self.spark.read.schema(self._stored_schema)
        df = reader.parquet(*paths, recursiveFileLookup=True)
        if not paths:
            return df.limit(0)
        if matching is None:
            return df
        # The full key is unique within a commit, but a join on a partial key may be skewed.
        if matching.columns == self.key:
            return df.join(matching, self.key, "left_semi")
        return salted_join(df, matching, matching.columns, "left_semi")

    def _merge(
        self, commits: Sequence[_Commit], matching: DataFrame | None = None
    ) -> DataFrame:
        if not self.key or len(commits) < 2:
            return self._scan(commits, matching).filter(~col("_deleted"))
        base_df = self._scan(commits[:1], matching)
        delta_df = self._scan(commits[1:], matching)
        unchanged_df = base_df.join(delta_df.select(self.key), self.key, "left_anti")
        if len(commits) > 2:
            delta_df = self._newest(delta_df)
        return unchanged_df.unionByName(delta_df).filter(~col("_deleted"))

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row for each key, including tombstones."""
        row_num = row_number().over(
            Window.partitionBy(self.key).orderBy(desc("_version"))
        )
        return df.withColumn("_age", row_num).filter("_age = 1").drop("_age")
