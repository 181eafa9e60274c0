"""Run a streaming job by name to incrementally process a landing directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tripleloom.changes.page_table import PageTable
from tripleloom.graph import KnowledgeGraph
from tripleloom.plans.load_set import PAGE_NODES, LoadSet
from tripleloom.streaming.activity import EditSessions, HourlyChanges, TrendingTargets
from tripleloom.streaming.dumps import DumpIngest, LinkEncoder, PageUpserts
from tripleloom.streaming.inbox import (
    run_available_now,
    read_dump_stream,
    read_feed_stream,
)
from tripleloom.streaming.links import LinkCounts, LinksToNewPages
from tripleloom.vocabulary import DUMPS, LABELS, LINKS, PAGE_LINK, WIKI, Vocabulary


@dataclass(frozen=True)
class _Setup:
    spark: SparkSession
    vocabulary: Vocabulary
    release: KnowledgeGraph
    inbox: str
    output: str
    imported: str | None

    def lines(self, *dumps: str) -> DataFrame:
        return read_dump_stream(self.spark, self.inbox, *dumps)

    def feed(self) -> DataFrame:
        return read_feed_stream(self.spark, self.inbox)


def _build_ingest_dumps_writer(setup: _Setup) -> DataStreamWriter:
    return DumpIngest(setup.spark, setup.output).writer(setup.lines(*DUMPS))


def _build_page_nodes_writer(setup: _Setup) -> DataStreamWriter:
    job = PageUpserts(PageTable(setup.spark, setup.output), setup.vocabulary)
    return job.writer(setup.lines(WIKI, LABELS))


def _build_page_rels_writer(setup: _Setup) -> DataStreamWriter:
    if setup.imported is None:
        raise ValueError(
            "links can be encoded only against the pages of a finished import"
        )
    pages = LoadSet(setup.spark, setup.imported).read(PAGE_NODES)
    return LinkEncoder(pages, setup.output, setup.vocabulary).writer(setup.lines(LINKS))


def _build_change_windows_writer(setup: _Setup) -> DataStreamWriter:
    return HourlyChanges(setup.spark, setup.output).writer(setup.feed())


def _build_edit_sessions_writer(setup: _Setup) -> DataStreamWriter:
    return EditSessions(setup.spark, setup.output).writer(setup.feed())


def _build_trending_targets_writer(setup: _Setup) -> DataStreamWriter:
    job = TrendingTargets(setup.spark, setup.output, vocabulary=setup.vocabulary)
    return job.writer(setup.feed())


def _build_link_counts_writer(setup: _Setup) -> DataStreamWriter:
    job = LinkCounts(setup.spark, setup.output, setup.vocabulary)
    job.load(setup.release.candidates(PAGE_LINK))
    return job.writer(setup.feed())


def _build_links_to_new_pages_writer(setup: _Setup) -> DataStreamWriter:
    job = LinksToNewPages(setup.spark, setup.output, vocabulary=setup.vocabulary)
    return job.writer(setup.feed())


JOBS: dict[str, Callable[[_Setup], DataStreamWriter]] = {
    "ingest_dumps": _build_ingest_dumps_writer,
    "page_nodes": _build_page_nodes_writer,
    "page_rels": _build_page_rels_writer,
    "change_windows": _build_change_windows_writer,
    "edit_sessions": _build_edit_sessions_writer,
    "trending_targets": _build_trending_targets_writer,
    "link_counts": _build_link_counts_writer,
    "links_to_new_pages": _build_links_to_new_pages_writer,
}


def follow(
    job_name: str,
    release: KnowledgeGraph,
    input_dir: str,
    output_dir: str,
    import_dir: str | None = None,
) -> None:
    """Process files added to `input_dir` since the last run with the same `output_dir`, then stop.

    `release` provides the vocabulary and the links used to seed the link counts. `page_rels` reads
    page IDs from the completed import in `import_dir`, so they match the IDs in the graph store.
    The checkpoint is stored in `<output_dir>/_progress` to keep it in sync with the output tables.
    """
    setup = _Setup(
        release.spark, release.vocabulary, release, input_dir, output_dir, import_dir
    )
    run_available_now(JOBS[job_name](setup), f"{output_dir}/_progress")
