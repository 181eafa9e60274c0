"""Streaming aggregations over the change feed: edit counts, edit sessions and trending targets."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, window
from pyspark.sql.streaming import DataStreamWriter

from tripleloom.changes.feed import ADD, REMOVE, micros_between, filter_valid_deliveries
from tripleloom.operators.ordering import top_per_group
from tripleloom.operators.rules import import_filter
from tripleloom.sources.scratch import stage
from tripleloom.sources.table import VersionedTable, hash_bucket
from tripleloom.streaming.inbox import for_each_batch, deduplicate_deliveries
from tripleloom.vocabulary import DEFAULT_VOCABULARY, LINKS, Vocabulary


def _op_counts() -> list[Column]:
    op = col("op")
    return [count_if(op == ADD).alias("adds"), count_if(op == REMOVE).alias("removes")]


class HourlyChanges:
    """Counts additions, removals and late changes per dump and hourly event-time window (UTC)."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark,
            path,
            "window_start TIMESTAMP, dump STRING, adds BIGINT, removes BIGINT, late_changes BIGINT",
            ["window_start", "dump"],
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        changes = filter_valid_deliveries(feed).select(
            "change_id", "changed_at", "dump", "op", "late"
        )
        counts = (
            deduplicate_deliveries(changes)
            .groupBy(window("changed_at", "1 hour"), "dump")
            .agg(*_op_counts(), count_if("late").alias("late_changes"))
            .withColumn("window_start", col("window.start"))
        )
        return for_each_batch(counts, self._upsert).outputMode("update")

    def _upsert(self, counts: DataFrame, batch_id: int) -> None:
        self.table.commit(counts, version=batch_id)


class TrendingTargets:
    """Tracks the top `count` targets by added links per 24-hour window, sliding every six hours."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        count: int = 10,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    ):
        self.count = count
        self.vocabulary = vocabulary
        self.table = VersionedTable(
            spark,
            path,
            "window_start TIMESTAMP, position INT, target_uri STRING, adds BIGINT",
            ["window_start", "position"],
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        is_link_addition = import_filter(LINKS, self.vocabulary) & (col("op") == ADD)
        added_links = filter_valid_deliveries(feed).filter(is_link_addition)
        counts = (
            deduplicate_deliveries(
                added_links.select(
                    "change_id", "changed_at", col("object").alias("target_uri")
                )
            )
            .groupBy(window("changed_at", "24 hours", "6 hours"), "target_uri")
            .agg(F.count("*").alias("adds"))
            .select(col("window.start").alias("window_start"), "target_uri", "adds")
        )
        return for_each_batch(counts, self._rank).outputMode("update")

    def _rank(self, counts: DataFrame, batch_id: int) -> None:
        """Update the top N targets for each window in the batch.

        Counts only increase, so only the previous top N and the updated targets need ranking.
        """
        previous_top_n = self.table.read(
            batch_id, counts.select("window_start").distinct()
        )
        candidates = (
            counts.unionByName(previous_top_n.drop("position"))
            .groupBy("window_start", "target_uri")
            .agg(F.max("adds").alias("adds"))
        )
        order_by = [desc("adds"), "target_uri"]
        top_n = top_per_group(candidates, ["window_start"], order_by, self.count)
        self.table.commit(top_n, version=batch_id)


class EditSessions:
    """Sessionizes changes by subject. A gap longer than `gap_minutes` starts a new session."""

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 30):
        self.gap_minutes = gap_minutes
        self.table = VersionedTable(
            spark,
            path,
            "subject STRING, session_start TIMESTAMP, session_end TIMESTAMP, "
            "adds BIGINT, removes BIGINT",
            ["subject", "session_start"],
            partition_by=hash_bucket(spark, path, "subject"),
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        changes = filter_valid_deliveries(feed).select(
            "change_id", "changed_at", "subject", "op"
        )
        return for_each_batch(deduplicate_deliveries(changes), self._merge)

    def _merge(self, changes: DataFrame, batch_id: int) -> None:
        """Merge each subject's changes with its stored sessions that are within the session gap.

        Changes in the same `gap_minutes` tumbling window always belong to one session, so they are
        pre-aggregated. Even for a hot subject, a task then sees at most one row per window.
        """
        partial_sessions = (
            changes.groupBy(
                "subject", window("changed_at", f"{self.gap_minutes} minutes")
            )
            .agg(
                F.min("changed_at").alias("session_start"),
                F.max("changed_at").alias("session_end"),
                *_op_counts(),
            )
            .drop("window")
        )
        gap_micros = self.gap_minutes * 60_000_000
        range_aggs = F.min("changed_at").alias("first"), F.max("changed_at").alias(
            "last"
        )
        time_ranges = stage(changes.groupBy("subject").agg(*range_aggs))
        existing_sessions = stage(
            self.table.read(batch_id, time_ranges.select("subject"))
            .join(time_ranges, "subject")
            .filter(micros_between("session_end", "first") <= gap_micros)
            .filter(micros_between("last", "session_start") <= gap_micros)
            .drop("first", "last")
        )
        window_spec = Window.partitionBy("subject").orderBy(
            "session_start", "session_end"
        )
        prev_end = F.max("session_end").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = micros_between(prev_end, "session_start") > gap_micros
        sessions = (
            partial_sessions.unionByName(existing_sessions)
            .withColumn("after_pause", is_new_session)
            .withColumn("session", count_if("after_pause").over(window_spec))
            .groupBy("subject", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("adds").alias("adds"),
                F.sum("removes").alias("removes"),
            )
        )
        self.table.commit(stage(sessions), delete=existing_sessions, version=batch_id)
