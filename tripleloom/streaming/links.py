"""Streaming jobs that track links from out-of-order add and remove events."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, floor, lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from tripleloom.changes.feed import ADD, HOUR_MICROS, filter_valid_deliveries
from tripleloom.changes.triple_store import (
    DECISION_FIELDS,
    get_latest_changes,
    filter_newer_decisions,
)
from tripleloom.operators.frames import totals
from tripleloom.operators.rules import import_filter
from tripleloom.operators.skew import tiled_join
from tripleloom.session import run_concurrently
from tripleloom.sources.scratch import stage
from tripleloom.sources.table import VersionedTable, hash_bucket
from tripleloom.streaming.inbox import for_each_batch, deduplicate_deliveries
from tripleloom.vocabulary import DEFAULT_VOCABULARY, LINKS, WIKI, Vocabulary

_LINK_KEY_COLUMNS = ["source_uri", "target_uri"]


def _link_columns() -> list[Column]:
    return [col("subject").alias("source_uri"), col("object").alias("target_uri")]


class LinkCounts:
    """Maintains the incoming link count per target in the `counts` table under `output_dir`.

    The `links` table stores the latest change for each link. Duplicate and stale changes are
    dropped by comparing against it, so the job needs no separate deduplication state. Both
    tables are hash-bucketed by key, and each batch reads only the affected buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    ):
        self.vocabulary = vocabulary
        self.links = VersionedTable(
            spark,
            f"{output_dir}/links",
            f"source_uri STRING, target_uri STRING, {DECISION_FIELDS}",
            _LINK_KEY_COLUMNS,
            partition_by=hash_bucket(spark, output_dir, *_LINK_KEY_COLUMNS),
        )
        self.counts = VersionedTable(
            spark,
            f"{output_dir}/counts",
            "target_uri STRING, links_before BIGINT, links_now BIGINT",
            ["target_uri"],
            partition_by=hash_bucket(spark, output_dir, "target_uri"),
        )

    def load(self, links: DataFrame) -> None:
        """Initialize both tables from a release's (start_uri, end_uri) pairs.

        These rows have no timestamp, so any change supersedes them.
        """
        initial_metadata = {
            "changed_at": lit(None).cast("timestamp"),
            "change_id": lit(None).cast("bigint"),
            "op": lit(ADD),
        }
        self.links.commit(
            links.toDF(*_LINK_KEY_COLUMNS).distinct().withColumns(initial_metadata),
            version=0,
        )
        counts = self.links.read(before=1).groupBy("target_uri").count()
        self.counts.commit(
            counts.select("*", "count").toDF(*self.counts.columns), version=0
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        changes = filter_valid_deliveries(feed).filter(
            import_filter(LINKS, self.vocabulary)
        )
        return for_each_batch(
            changes.select(*_link_columns(), "changed_at", "change_id", "op"),
            self._apply,
        )

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        incoming = stage(get_latest_changes(changes, _LINK_KEY_COLUMNS))
        existing = self.links.read(version, incoming.select(_LINK_KEY_COLUMNS))
        upserts = stage(filter_newer_decisions(incoming, existing, _LINK_KEY_COLUMNS))
        is_present = (col("op") == ADD).cast("int")
        was_present = col("previous_op").eqNullSafe(ADD).cast("int")
        counts = totals(
            "target_uri",
            self.counts.read(version, upserts.select("target_uri").distinct()),
            upserts.select("target_uri", (is_present - was_present).alias("links_now")),
        )
        run_concurrently(
            changes.sparkSession,
            partial(self.links.commit, upserts, version=version),
            partial(self.counts.commit, counts, version=version),
        )


class LinksToNewPages:
    """Joins added links to the creation of their target page up to `hours` later.

    Results are appended to the `matches` table under `output_dir`. A stream-stream join would
    keep all events for a hot key in one task's state, so they are buffered in the `events` table
    instead. That table is partitioned into time spans of `hours`, and each batch reads only its
    own and adjacent partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        hours: int = 24,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    ):
        self.longest_wait = hours * HOUR_MICROS
        self.vocabulary = vocabulary
        self.events = VersionedTable(
            spark,
            f"{output_dir}/events",
            "change_id BIGINT, source_uri STRING, target_uri STRING, micros BIGINT, "
            "span BIGINT, is_link BOOLEAN",
            partition_by=col("span"),
        )
        self.matches = VersionedTable(
            spark,
            f"{output_dir}/matches",
            "link_change_id BIGINT, page_change_id BIGINT, source_uri STRING, target_uri STRING, "
            "wait_seconds BIGINT",
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        is_link = import_filter(LINKS, self.vocabulary)
        is_page = import_filter(WIKI, self.vocabulary)
        events = (
            filter_valid_deliveries(feed)
            .filter((col("op") == ADD) & (is_link | is_page))
            .select(
                "change_id",
                *_link_columns(),
                unix_micros("changed_at").alias("micros"),
                is_link.alias("is_link"),
            )
            .withColumn("span", floor(col("micros") / self.longest_wait))
        )
        return for_each_batch(deduplicate_deliveries(events), self._match)

    def _match(self, new_events: DataFrame, batch_id: int) -> None:
        """Append the matches whose link event, page event or both are in this micro-batch."""
        # A page can only match links in the same or the previous time span.
        span = col("span")
        candidate_spans = expr(
            "explode(array(span, span + if(is_link, 1, -1))) AS span"
        )
        buffered_events = self.events.read(
            batch_id, new_events.select("target_uri", candidate_spans).distinct()
        )
        events = stage(
            new_events.withColumn("is_new", lit(True)).unionByName(
                buffered_events.withColumn("is_new", lit(False))
            )
        )
        links = events.filter("is_link").select(
            "target_uri",
            span.alias("span"),
            col("is_new").alias("new_link"),
            col("change_id").alias("link_change_id"),
            col("micros").alias("linked"),
            "source_uri",
        )
        pages = (
            events.filter("NOT is_link")
            .withColumn("span", explode(array(span - 1, span)))
            .withColumn("new_link", explode(lit([True, False])))
            .filter("is_new OR new_link")
            .selectExpr(
                "target_uri",
                "span",
                "new_link",
                "change_id AS page_change_id",
                "micros",
            )
        )
        matches = (
            tiled_join(links, pages, ["target_uri", "span", "new_link"])
            .filter(expr("micros - linked").between(0, self.longest_wait))
            .withColumn("wait_seconds", expr("(micros - linked) div 1000000"))
        )
        run_concurrently(
            new_events.sparkSession,
            partial(self.matches.commit, matches, version=batch_id),
            partial(self.events.commit, new_events, version=batch_id),
        )
