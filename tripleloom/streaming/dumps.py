"""Streaming import jobs that process dump files as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.streaming import DataStreamWriter

from tripleloom.changes.page_table import PageTable
from tripleloom.graph import KnowledgeGraph
from tripleloom.operators.relationships import ENDPOINT_COLUMNS, candidates, encode
from tripleloom.operators.triples import (
    select_valid_triples,
    classify_lines,
    parse_triples,
    quarantined,
)
from tripleloom.plans.load_set import RELATIONSHIP_LAYOUT
from tripleloom.session import run_concurrently
from tripleloom.sources.dumps import QUARANTINE_SCHEMA, TRIPLE_SCHEMA
from tripleloom.sources.files import Files
from tripleloom.sources.scratch import stage
from tripleloom.sources.single_file import staging_path
from tripleloom.sources.table import VersionedTable
from tripleloom.streaming.inbox import for_each_batch
from tripleloom.vocabulary import DEFAULT_VOCABULARY, PAGE_LINK, Vocabulary


class DumpIngest:
    """Appends incoming lines to the `triples` and `quarantine` tables under `output_dir`."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.triples = VersionedTable(spark, f"{output_dir}/triples", TRIPLE_SCHEMA)
        self.quarantine = VersionedTable(
            spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA
        )

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return for_each_batch(classify_lines(lines), self._append)

    def _append(self, lines: DataFrame, batch_id: int) -> None:
        run_concurrently(
            lines.sparkSession,
            partial(self.triples.commit, select_valid_triples(lines), version=batch_id),
            partial(self.quarantine.commit, quarantined(lines), version=batch_id),
        )


class PageUpserts:
    """Upserts wiki URLs and labels, which may arrive in any order, into a `PageTable`."""

    def __init__(self, table: PageTable, vocabulary: Vocabulary = DEFAULT_VOCABULARY):
        self.table = table
        self.vocabulary = vocabulary

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return for_each_batch(parse_triples(lines), self._upsert)

    def _upsert(self, triples: DataFrame, batch_id: int) -> None:
        page_values = KnowledgeGraph.from_triples(
            triples, self.vocabulary
        ).page_values()
        self.table.offer_values(page_values, batch_id)


class LinkEncoder:
    """Encodes incoming links using IDs from finalized `pages`, writing one directory per batch."""

    def __init__(
        self,
        pages: DataFrame,
        output_dir: str,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    ):
        self.pages = pages.select("uri", "id")
        self.folder = output_dir
        self.vocabulary = vocabulary
        self._files = Files(pages.sparkSession)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        links = candidates(parse_triples(lines), PAGE_LINK, self.vocabulary)
        return for_each_batch(links, self._append)

    def read(self) -> DataFrame:
        """Read (start_id, end_id, type) rows from all completed batches."""
        batch_paths = (entry.path for entry in self._files.data_files(self.folder))
        return RELATIONSHIP_LAYOUT.read(self.pages.sparkSession, *batch_paths)

    def _append(self, links: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id:012d}"
        if self._files.exists(f"{self.folder}/{batch_name}"):
            return
        # Filter the lookup table to this batch's URIs to avoid shuffling all pages for small batches.
        batch_uris = links.select(
            explode(array(*ENDPOINT_COLUMNS)).alias("uri")
        ).distinct()
        lookup_df = stage(self.pages.join(batch_uris, "uri", "left_semi"))
        staging_dir = staging_path(f"{self.folder}/_{batch_name}")
        RELATIONSHIP_LAYOUT.write(
            encode(links, lookup_df, lookup_df, PAGE_LINK.type), staging_dir
        )
        self._files.rename(staging_dir, f"{self.folder}/{batch_name}")
