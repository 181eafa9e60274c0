"""Merge-on-read storage for a release's triples and the change feed.

The release is immutable. A much smaller `decisions` table holds the latest change for each changed
triple. Removals are kept as tombstones, so an older addition that arrives late is ignored. This
makes merges order-independent and idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lit, struct

from tripleloom.changes.feed import ADD, TRIPLE_KEY
from tripleloom.functions.ntriples import TRIPLE_FIELDS, format_triple_line
from tripleloom.operators.screening import KeySet
from tripleloom.operators.sizes import is_broadcastable
from tripleloom.operators.skew import salted_join
from tripleloom.operators.triples import parse_triples
from tripleloom.sources.dumps import Dumps, write_dumps
from tripleloom.sources.scratch import Staged, stage, temporary_scratch
from tripleloom.sources.table import VersionedTable
from tripleloom.vocabulary import DEFAULT_VOCABULARY, DUMPS, Vocabulary

_TRIPLE_TYPE = f"STRUCT<{', '.join(f'{field}: STRING' for field in TRIPLE_KEY)}>"
DECISION_FIELDS = "changed_at TIMESTAMP, change_id BIGINT, op STRING"


def build_triple_key() -> Column:
    """Pack a triple into a struct for use as a null-safe grouping and join key."""
    return struct(*TRIPLE_KEY).alias("triple")


def get_latest_changes(changes: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return the changed_at, change_id and op of the latest change for each key."""
    latest = F.max(struct("changed_at", "change_id", "op")).alias("last")
    return changes.groupBy(*keys).agg(latest).select("*", "last.*").drop("last")


def filter_newer_decisions(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `incoming` decisions newer than any `stored` match, with its op as `previous_op`."""
    previous = stored.select(
        *keys,
        struct("changed_at", "change_id").alias("held"),
        col("op").alias("previous_op"),
    )
    is_newer = col("held").isNull() | (struct("changed_at", "change_id") > col("held"))
    return incoming.join(previous, list(keys), "left").filter(is_newer).drop("held")


def apply_decisions(release: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply `decisions` and return the triples with their latest `change_id` (null if unchanged)."""
    unchanged = salted_join(
        release.select(build_triple_key()), decisions, "triple", "left_anti"
    )
    return _with_additions(unchanged, decisions)


def _with_additions(unchanged: DataFrame, decisions: DataFrame) -> DataFrame:
    added = decisions.filter(col("op") == ADD).select("triple", "change_id")
    return unchanged.unionByName(added, allowMissingColumns=True).select(
        "triple.*", "change_id"
    )


def apply_changes(release: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `changes` to the release's triples in a single query, without persisting anything."""
    return apply_decisions(release, get_latest_changes(changes, [build_triple_key()]))


def write_release(
    triples: DataFrame,
    output_dir: str,
    compression: str = "none",
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> Dumps:
    """Write triples as six text dumps, ready for a full import."""
    lines = triples.select("dump", format_triple_line().alias("value"))
    lines_by_dump = {dump: lines.filter(col("dump") == dump) for dump in DUMPS}
    return write_dumps(lines_by_dump, output_dir, compression, vocabulary)


def write_changed_release(
    dumps: Dumps, changes: DataFrame, output_dir: str, compression: str = "gzip"
) -> Dumps:
    """Apply `changes` to `dumps` and write the deduplicated triples as six text dumps.

    One aggregation both deduplicates and applies the decisions. Only the decisions are staged.
    """
    with temporary_scratch(dumps.spark):
        latest = get_latest_changes(changes, [build_triple_key()])
        decisions = stage(
            latest.select("triple.*", col("op").eqNullSafe(ADD).alias("stays"))
        )

        def build_lines(dump: str) -> DataFrame:
            release = parse_triples(dumps.lines(dump)).withColumn("stays", lit(True))
            combined = release.unionByName(decisions.filter(col("dump") == dump))
            triples = combined.groupBy(*TRIPLE_FIELDS).agg(
                bool_and("stays").alias("stays")
            )
            return triples.filter("stays").select(format_triple_line().alias("value"))

        lines_by_dump = {dump: build_lines(dump) for dump in DUMPS}
        return write_dumps(lines_by_dump, output_dir, compression, dumps.vocabulary)


class TripleStore:
    """A triple store backed by the `release` and `decisions` tables under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._release_path = f"{path}/release"
        self.decisions = VersionedTable(
            spark,
            f"{path}/decisions",
            f"triple {_TRIPLE_TYPE}, {DECISION_FIELDS}",
            ["triple"],
        )

    def load_release(self, triples: DataFrame) -> None:
        """Write the deduplicated triples, partitioned by dump."""
        triples.select(*TRIPLE_KEY).distinct().write.partitionBy("dump").parquet(
            self._release_path
        )

    def merge(self, changes: DataFrame) -> int:
        """Merge valid changes and return the number of triples whose decision was upserted."""
        with temporary_scratch(self.spark):
            incoming = stage(get_latest_changes(changes, [build_triple_key()]))
            stored = self.decisions.read(matching=incoming.select("triple"))
            upserts = Staged(
                filter_newer_decisions(incoming, stored, ["triple"]), triples=count("*")
            )
            if upserts.measured["triples"]:
                self.decisions.commit(upserts.rows)
        return upserts.measured["triples"]

    def triples(self) -> DataFrame:
        """Return the current triples with their latest `change_id` (null if unchanged).

        If the decisions table is too large to broadcast, a hash-based prefilter still avoids
        shuffling nearly all unchanged triples.
        """
        schema = ", ".join(f"{field} STRING" for field in TRIPLE_KEY)
        release = self.spark.read.schema(schema).parquet(self._release_path)
        decisions = self.decisions.read()
        if is_broadcastable(decisions):
            return apply_decisions(release, decisions)
        unchanged = KeySet(decisions, "triple").rows_outside(
            release.select(build_triple_key())
        )
        return _with_additions(unchanged, decisions)
