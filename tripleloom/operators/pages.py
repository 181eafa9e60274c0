"""Extract pages: resources that have a wiki URL or a title."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tripleloom.functions.text import decode_title
from tripleloom.operators.rules import get_dump_rule
from tripleloom.vocabulary import LABELS, WIKI, Vocabulary


def wiki_links(triples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return (uri, wiki_url) for each triple that links a wiki page to its primary topic."""
    return triples.filter(get_dump_rule(WIKI, vocabulary).accepts()).select(
        col("object").alias("uri"), col("subject").alias("wiki_url")
    )


def in_title_language(vocabulary: Vocabulary) -> Column:
    language = vocabulary.title_language
    return lit(True) if language is None else col("lang").eqNullSafe(language)


def label_title(vocabulary: Vocabulary) -> Column:
    """Decode a label into a title, or null if it is in another language, undecodable or empty."""
    is_valid = in_title_language(vocabulary) & (col("object") != "")
    return when(is_valid, decode_title(col("object"), vocabulary.plus_as_space))


def page_names(triples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return (uri, title) for each label that decodes to a valid title."""
    return (
        triples.filter(get_dump_rule(LABELS, vocabulary).accepts())
        .select(col("subject").alias("uri"), label_title(vocabulary).alias("title"))
        .filter(col("title").isNotNull())
    )


def join_pages(links: DataFrame, names: DataFrame) -> DataFrame:
    """Return one (uri, wiki_url, title) row per page, taking the minimum of conflicting values.

    A single aggregation over the union of both inputs replaces a full outer join and combines
    duplicates before the shuffle.
    """
    combined = links.unionByName(names, allowMissingColumns=True)
    return combined.groupBy("uri").agg(
        F.min("wiki_url").alias("wiki_url"), F.min("title").alias("title")
    )
