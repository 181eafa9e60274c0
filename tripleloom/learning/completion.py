"""Graph completion: link and category prediction, evaluated on held-out relationships.

`held_out` is the fraction of relationships excluded from training, in sixteenths. Pass 0 to
train on all relationships once the model has been validated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tripleloom.graph import KnowledgeGraph
from tripleloom.learning import traits, vectors
from tripleloom.learning.holdout import Evaluation, is_held_out
from tripleloom.learning.suggestions import evaluate, suggest
from tripleloom.operators.relationships import undirected
from tripleloom.session import run_concurrently
from tripleloom.sources.scratch import stage
from tripleloom.vocabulary import CATEGORY_MEMBERSHIP, PAGE_LINK, RelationshipKind


def missing_links(
    graph: KnowledgeGraph, count: int = 10, held_out: int = 2
) -> tuple[DataFrame, Evaluation]:
    """Suggest links based on the link targets of similar pages and on unreciprocated backlinks."""
    (train_df, test_df), _ = run_concurrently(
        graph.spark,
        lambda: _split(graph, PAGE_LINK, held_out),
        lambda: graph.prepare("memberships", "typings"),
    )
    feature_dfs = [
        traits.build_min_hash_features(train_df),
        traits.build_bias_feature(graph.pages.rows),
        graph.memberships.select("page", "category"),
        graph.typings.select("page", "class"),
    ]
    backlinks = train_df.select("item", "page")
    self_loops = graph.pages.rows.select("id", "id")
    suggestions = stage(suggest(train_df, feature_dfs, count, [backlinks], self_loops))
    evaluation = evaluate(suggestions, train_df, test_df, count, self_loops)
    # Join target URIs first: they repeat far more than page URIs and compress better in a shuffle.
    suggestions_with_uris = graph.pages.with_uris(
        suggestions, item="target_uri", page="uri"
    )
    return (
        suggestions_with_uris.select("uri", "position", "target_uri", "score"),
        evaluation,
    )


def missing_categories(
    graph: KnowledgeGraph, count: int = 5, held_out: int = 2
) -> tuple[DataFrame, Evaluation]:
    """Suggest categories based on neighbouring pages and pages with similar categories."""
    (train_df, test_df), neighbours = run_concurrently(
        graph.spark,
        lambda: _split(graph, CATEGORY_MEMBERSHIP, held_out),
        lambda: graph.neighbours,
    )
    feature_dfs = [
        traits.build_min_hash_features(train_df),
        traits.build_bias_feature(graph.pages.rows),
        traits.build_neighbourhood_features(graph.pages.rows, neighbours),
    ]
    suggestions = stage(suggest(train_df, feature_dfs, count))
    evaluation = evaluate(suggestions, train_df, test_df, count)
    suggestions_with_uris = graph.categories.with_uris(suggestions, item="category_uri")
    suggestions_with_uris = graph.pages.with_uris(suggestions_with_uris, page="uri")
    return (
        suggestions_with_uris.select("uri", "position", "category_uri", "score"),
        evaluation,
    )


def page_embeddings(graph: KnowledgeGraph, held_out: int = 2) -> DataFrame:
    """Return (uri, embedding) for each page that is an endpoint of a link in the training set."""
    train_df = _flag_held_out_items(graph, PAGE_LINK, held_out).filter("NOT hidden")
    neighbours = stage(undirected(train_df.selectExpr("page AS src", "item AS dst")))
    return (
        vectors.embed(neighbours)
        .join(graph.pages.rows, "id")
        .select("uri", "embedding")
    )


def _split(
    graph: KnowledgeGraph, kind: RelationshipKind, held_out: int
) -> tuple[DataFrame, DataFrame]:
    """Return train and test sets of (page, item, item_hash).

    Items are link targets or categories.
    """
    # Colocate each page's items so later groupings by page benefit from map-side aggregation.
    partitioned_df = _flag_held_out_items(graph, kind, held_out).repartitionByRange(
        "page", "item"
    )
    pairs = stage(partitioned_df.distinct().sortWithinPartitions("page", "item"))
    return pairs.filter("NOT hidden").drop("hidden"), pairs.filter("hidden").drop(
        "hidden"
    )


def _flag_held_out_items(
    graph: KnowledgeGraph, kind: RelationshipKind, held_out: int
) -> DataFrame:
    """Return (page, item, item_hash, hidden) with duplicates; `hidden` flags held-out rows."""
    page_side, item_side = ("start", "end") if kind == PAGE_LINK else ("end", "start")
    is_test = is_held_out(f"{page_side}_uri", f"{item_side}_uri", sixteenths=held_out)
    edges = graph.numbered_relationships(kind, hidden=is_test)
    if kind == PAGE_LINK:
        edges = edges.filter("start_id <> end_id")
    pairs = edges.select(
        f"{page_side}_id", f"{item_side}_id", xxhash64(f"{item_side}_uri"), "hidden"
    )
    return pairs.toDF("page", "item", "item_hash", "hidden")
