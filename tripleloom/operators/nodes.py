"""Node tables with dense, deterministic ids."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tripleloom.functions.text import category_name, class_name, title_from_name
from tripleloom.operators.ordering import add_row_numbers
from tripleloom.operators.skew import salted_joins
from tripleloom.vocabulary import CATEGORY, ONTOLOGY, Vocabulary

# Functions that derive a name from the URI for nodes without a label triple.
NAME_FROM_URI = {CATEGORY: category_name, ONTOLOGY: class_name}


@dataclass(frozen=True)
class Nodes:
    """The node table for one label. `rows` contains `id`, `uri` and the property columns.

    Ids are assigned from 0 in URI code point order, so they depend only on the set of URIs. The
    smallest URI has the smallest id, which lets analyses use integer ids throughout.
    """

    label: str
    rows: DataFrame
    count: int

    @classmethod
    def numbered(cls, label: str, df: DataFrame) -> "Nodes":
        """Assign ids to the rows of `df`, which must be unique by `uri`."""
        return cls(label, *add_row_numbers(df, ["uri"], "id"))

    def starting_at(self, first_id: int) -> DataFrame:
        """Return (id, label, uri, properties), offset to this label's range of global ids."""
        properties = (
            column for column in self.rows.columns if column not in ("id", "uri")
        )
        node_id = (col("id") + first_id).alias("id")
        return self.rows.select(
            node_id, lit(self.label).alias("label"), "uri", *properties
        )

    def annotated(self, values: DataFrame) -> DataFrame:
        """Left-join each node's id and uri with `values`, leaving nulls for unmatched nodes."""
        return self.rows.select("id", "uri").join(values, "id", "left")

    def with_uris(self, df: DataFrame, **names: str) -> DataFrame:
        """Add URIs for id columns, e.g. `with_uris(links, src="start_uri")`. Nulls stay null."""
        lookups = {
            id_column: self.rows.select(
                col("id").alias(id_column), col("uri").alias(name)
            )
            for id_column, name in names.items()
        }
        return salted_joins(df, lookups, "left")


def with_titles_from_uris(
    label: str, uris: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Deduplicate category or class URIs and add a `title` derived from each `uri`."""
    title = title_from_name(NAME_FROM_URI[label](col("uri")), vocabulary.plus_as_space)
    return uris.distinct().withColumn("title", title)
