"""A persistent table of page nodes with stable ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, least, when

from tripleloom.operators.ordering import add_row_numbers
from tripleloom.sources.scratch import stage
from tripleloom.sources.table import VersionedTable, hash_bucket

_VALUE_COLUMNS = ("wiki_url", "title")
KEEP = "keep"


class PageTable:
    """A versioned table of pages (uri, id, wiki_url, title) stored under `path`.

    Pages are soft-deleted by setting both value columns to null. A deleted page's id is therefore
    never assigned to another page, and is restored if the page is reinserted.

    The table is bucketed by URI, and an update reads only the affected buckets. Inserting new
    pages also requires one scan of the id column.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark,
            path,
            "uri STRING, id BIGINT, wiki_url STRING, title STRING",
            ["uri"],
            partition_by=hash_bucket(spark, path, "uri"),
        )

    def load(self, pages: DataFrame) -> None:
        """Initialize the table with imported pages. No-op if it is already initialized."""
        self.table.commit(pages, version=0)

    def pages(self) -> DataFrame:
        return self.table.read().filter(coalesce(*_VALUE_COLUMNS).isNotNull())

    def set_values(self, updates: DataFrame) -> DataFrame:
        """Upsert pages by `uri`, overwriting wiki_url and title; soft-delete if both are null.

        Returns those pages with their id, their old values and the `action` taken.
        """
        return self._apply(self._beside_stored(updates), version=None)

    def offer_values(self, updates: DataFrame, version: int) -> None:
        """Upsert pages, keeping the smallest non-null value of each value column."""
        if version >= self.table.next_version():
            min_values = {name: least(name, f"old_{name}") for name in _VALUE_COLUMNS}
            self._apply(self._beside_stored(updates).withColumns(min_values), version)

    def _beside_stored(self, updates: DataFrame) -> DataFrame:
        stored = self.table.read(matching=updates.select("uri"))
        renamed = stored.withColumnsRenamed(
            {name: f"old_{name}" for name in _VALUE_COLUMNS}
        )
        return updates.join(renamed, "uri", "left")

    def _apply(self, joined: DataFrame, version: int | None) -> DataFrame:
        new = [col(name) for name in _VALUE_COLUMNS]
        old = [col(f"old_{name}") for name in _VALUE_COLUMNS]
        exists_after = coalesce(*new).isNotNull()
        exists_before = coalesce(*old).isNotNull()
        action = (
            when(~exists_before, "insert")
            .when(~exists_after, "delete")
            .when(array(*new) == array(*old), KEEP)
            .otherwise("update")
        )
        actions = stage(
            joined.filter(exists_after | exists_before).withColumn("action", action)
        )
        needs_id = col("id").isNull()
        new_pages = add_row_numbers(actions.filter(needs_id), ["uri"], "id")
        if new_pages.count:
            max_id = self.table.highest("id")
            next_id = 0 if max_id is None else max_id + 1
            assigned = new_pages.rows.withColumn("id", col("id") + next_id)
            actions = actions.filter(~needs_id).unionByName(assigned)
        changed = actions.filter(col("action") != KEEP)
        if new_pages.count or not changed.isEmpty():
            self.table.commit(changed, version=version)
        return actions.select("uri", "id", "action", *new, *old)
