"""Embed pages by random projection (Chen et al., 2019) and cluster them into topics.

Every page starts with a random vector and repeatedly aggregates those of its neighbours, so pages
in the same neighbourhoods get similar embeddings. There is no model to store or broadcast, and the
random vectors are derived from hashes, so the cost is a few passes over the edges.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tripleloom.algorithms.blocks import Blocks
from tripleloom.algorithms.placement import build_placement_steps
from tripleloom.graph import KnowledgeGraph
from tripleloom.learning import smoothing
from tripleloom.learning.kmeans import k_means
from tripleloom.operators.frames import union_all
from tripleloom.operators.ordering import top_per_group
from tripleloom.operators.skew import salted_join
from tripleloom.sources.scratch import stage

# Weight of a feature relative to a neighbour in a page's initial vector.
_FEATURE_WEIGHT = 4
# Vectors make large messages, so partition the graph into smaller blocks.
_WORK_PER_EDGE = 2


def _smooth_embeddings(
    neighbours: DataFrame, features: Sequence[DataFrame], steps: int
) -> DataFrame:
    """Return (id, embedding) after `steps` aggregation rounds, down-weighting high-degree pages.

    Initial vectors sum a sign for each bit of the hashes of a page's neighbours and of its values
    in the (id, value) tables in `features`. Neighbours are first co-located in the same blocks to
    reduce the number of vectors shuffled.
    """
    feature_hashes = union_all(
        table.toDF("id", "value").select(
            "id", xxhash64(lit(seed), "value").alias("bits")
        )
        for seed, table in enumerate([neighbours.limit(0), *features])
    ).withColumn("bits", col("bits").bitwiseAND((1 << smoothing.DIMENSIONS) - 1))
    edges = union_all([neighbours, feature_hashes.selectExpr("id AS dst").distinct()])
    (seed,) = neighbours.sparkSession.range(0, 1, 1, 1).select(xxhash64(lit(0))).first()
    initialize = partial(smoothing.start, seed=seed, feature_weight=_FEATURE_WEIGHT)
    with Blocks(
        edges, symmetric=True, work=_WORK_PER_EDGE * neighbours.count()
    ) as blocks:
        initial_state = blocks.move(
            blocks.pack(feature_hashes), *build_placement_steps(), initialize
        )
        smoothing_steps = [*[smoothing.relay] * steps, smoothing.finish]
        vectors = blocks.unpack(
            initial_state, "id BIGINT, embedding ARRAY<FLOAT>", *smoothing_steps
        )
    initial_state.discard()
    return vectors


def embed(neighbours: DataFrame, steps: int = 3) -> DataFrame:
    """Return (id, embedding) with a unit vector per vertex. `neighbours` must be symmetric."""
    return _smooth_embeddings(neighbours, [], steps)


def cluster_pages(
    graph: KnowledgeGraph, topics: int = 24, categories_per_topic: int = 5
) -> DataFrame:
    """Return (uri, topic, topic_size, typical_categories) for every page.

    Vectors are initialized from categories, classes and neighbours, smoothed over links, and
    clustered with k-means. A page with no categories, classes or neighbours has no topic.
    """
    graph.prepare("neighbours", "memberships", "typings")
    features = [
        graph.memberships.select("page", "category"),
        graph.typings.select("page", "class"),
    ]
    vectors = _smooth_embeddings(graph.neighbours, features, steps=2).toDF(
        "id", "vector"
    )
    names = graph.pages.rows.selectExpr("id", "uri AS name")
    assignments = stage(k_means(vectors, names, topics).toDF("page", "topic"))
    summaries = stage(_describe_topics(graph, assignments, categories_per_topic))
    page_topics = salted_join(assignments, summaries, "topic").withColumnRenamed(
        "page", "id"
    )
    return graph.pages.annotated(page_topics).drop("id")


def _describe_topics(
    graph: KnowledgeGraph, assignments: DataFrame, count: int
) -> DataFrame:
    """Return each topic's size and the top categories that are common in it and rare outside it."""
    topic_category_counts = (
        salted_join(graph.memberships, assignments, "page")
        .groupBy("topic", "category")
        .count()
    )
    category_sizes = graph.memberships.groupBy("category").agg(
        F.count("*").alias("pages")
    )
    order = [expr("count * (count / pages)").desc(), "category"]
    top_categories = top_per_group(
        salted_join(topic_category_counts, category_sizes, "category"),
        ["topic"],
        order,
        count,
    )
    sorted_uris = sort_array(collect_list(struct("position", "uri")))["uri"].alias(
        "uris"
    )
    category_uris = (
        graph.categories.with_uris(top_categories, category="uri")
        .groupBy("topic")
        .agg(sorted_uris)
    )
    topic_sizes = assignments.groupBy("topic").agg(F.count("*").alias("topic_size"))
    return topic_sizes.join(category_uris, "topic", "left").select(
        "topic", "topic_size", coalesce("uris", array()).alias("typical_categories")
    )
