"""Backfills of the streaming jobs from the tables in `data_dir`; each returns its final table.

Output goes to `output_dir`, or to a scratch directory kept for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tripleloom.changes.feed import read_feed
from tripleloom.changes.page_table import PageTable
from tripleloom.graph import load_graph
from tripleloom.operators.frames import count_distinct_row_occurrences, union_all
from tripleloom.sources.dumps import Dumps, read_vocabulary
from tripleloom.sources.files import Files
from tripleloom.sources.scratch import scratch_path
from tripleloom.streaming.activity import EditSessions, HourlyChanges, TrendingTargets
from tripleloom.streaming.dumps import DumpIngest, LinkEncoder, PageUpserts
from tripleloom.streaming.links import LinkCounts, LinksToNewPages
from tripleloom.streaming.replay import replay_dumps, replay_feed
from tripleloom.vocabulary import DUMPS, LABELS, LINKS, PAGE_LINK, WIKI


def stream_ingest_dumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest dump files as a stream and return triple and quarantined line counts per dump."""
    job = DumpIngest(spark, _new_backfill_dir(spark, output_dir))
    replay_dumps(Dumps.find(spark, data_dir), DUMPS, job.writer)
    occurrence_counts = union_all(
        count_distinct_row_occurrences(table.read()).withColumn("outcome", lit(outcome))
        for outcome, table in (("triple", job.triples), ("quarantined", job.quarantine))
    )
    return occurrence_counts.groupBy("dump", "outcome").agg(
        F.sum("count").alias("row_count"), count("*").alias("distinct_rows")
    )


def stream_page_rels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode streamed link lines and return the relationships with their endpoint URIs."""
    pages = load_graph(spark, data_dir).pages
    job = LinkEncoder(
        pages.rows,
        _new_backfill_dir(spark, output_dir),
        read_vocabulary(spark, data_dir),
    )
    replay_dumps(Dumps.find(spark, data_dir), [LINKS], job.writer)
    rels_with_uris = pages.with_uris(job.read(), start_id="start_uri", end_id="end_uri")
    return rels_with_uris.select("start_id", "end_id", "type", "start_uri", "end_uri")


def stream_page_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert pages as their wiki URLs and labels arrive."""
    dumps = Dumps.find(spark, data_dir)
    job = PageUpserts(
        PageTable(spark, _new_backfill_dir(spark, output_dir)), dumps.vocabulary
    )
    replay_dumps(dumps, [WIKI, LABELS], job.writer)
    return job.table.pages()


def stream_change_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count hourly additions, removals and late changes for each dump."""
    job = HourlyChanges(spark, _new_backfill_dir(spark, output_dir))
    replay_feed(read_feed(spark, data_dir), job.writer)
    return job.table.read()


def stream_trending_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top ten resources by links gained in each one-day sliding window."""
    backfill_dir = _new_backfill_dir(spark, output_dir)
    job = TrendingTargets(
        spark, backfill_dir, vocabulary=read_vocabulary(spark, data_dir)
    )
    replay_feed(read_feed(spark, data_dir), job.writer)
    return job.table.read()


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize edits by resource, so each resource can be refreshed once per session."""
    job = EditSessions(spark, _new_backfill_dir(spark, output_dir))
    replay_feed(read_feed(spark, data_dir), job.writer)
    return job.table.read()


def stream_link_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each target's incoming link count in the release and after applying the feed."""
    release = load_graph(spark, data_dir)
    job = LinkCounts(spark, _new_backfill_dir(spark, output_dir), release.vocabulary)
    job.load(release.candidates(PAGE_LINK))
    replay_feed(read_feed(spark, data_dir), job.writer)
    return job.counts.read()


def stream_links_to_new_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join added links to the creation of their target page up to a day later."""
    backfill_dir = _new_backfill_dir(spark, output_dir)
    job = LinksToNewPages(
        spark, backfill_dir, vocabulary=read_vocabulary(spark, data_dir)
    )
    replay_feed(read_feed(spark, data_dir), job.writer)
    return job.matches.read()


def _new_backfill_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return the backfill's output path, which must not exist yet.

    Batch ids start at 0, so a backfill cannot resume a table written by another stream.
    """
    backfill_dir = output_dir or scratch_path(spark, "stream")
    Files(spark).require_absent([backfill_dir])
    return backfill_dir
