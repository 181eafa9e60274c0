"""Ontology analytics based on the classes assigned to pages.

Most pages share one of a few class chains, so these jobs process distinct class sets (profiles)
weighted by page count instead of processing each page's classes separately.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from tripleloom.functions.shares import meets_min_share
from tripleloom.graph import KnowledgeGraph
from tripleloom.operators.relationships import join_endpoint_attributes
from tripleloom.operators.sets import Profiles, profiles
from tripleloom.operators.skew import salted_join, tiled_join
from tripleloom.session import run_concurrently
from tripleloom.sources.scratch import stage

NO_CLASS = "no class"
# Sentinel profile and class id for untyped pages. Real ids are never negative.
_UNTYPED_CLASS_ID = -1


def class_sizes(graph: KnowledgeGraph) -> DataFrame:
    return graph.typings.groupBy("class").agg(count("*").alias("class_size"))


def class_link_matrix(graph: KnowledgeGraph) -> DataFrame:
    """Return the link count for each class pair and its share of the source class's links."""
    class_profiles, links = run_concurrently(
        graph.spark,
        lambda: profiles(graph.typings, "page", "class"),
        lambda: graph.links,
    )
    profile_links = stage(
        join_endpoint_attributes(
            links, class_profiles.owners.toDF("id", "profile"), "left"
        )
        .fillna(_UNTYPED_CLASS_ID)
        .groupBy("src_profile", "dst_profile")
        .count()
    )
    untyped = graph.spark.range(_UNTYPED_CLASS_ID, _UNTYPED_CLASS_ID + 1, 1, 1).select(
        "id", "id"
    )
    classes = class_profiles.items.select("profile", "class").union(untyped)
    class_to_profile_links = stage(
        tiled_join(profile_links, classes.toDF("src_profile", "from_id"), "src_profile")
        .groupBy("from_id", "dst_profile")
        .agg(F.sum("count").alias("count"))
    )
    class_links = (
        tiled_join(
            class_to_profile_links, classes.toDF("dst_profile", "to_id"), "dst_profile"
        )
        .groupBy("from_id", "to_id")
        .agg(F.sum("count").alias("link_count"))
    )
    outgoing_totals = class_to_profile_links.groupBy("from_id").agg(
        F.sum("count").alias("outgoing")
    )
    with_totals = salted_join(class_links, outgoing_totals, "from_id")
    return (
        graph.classes.with_uris(with_totals, from_id="from_class", to_id="to_class")
        .fillna(NO_CLASS)
        .select(
            "from_class",
            "to_class",
            "link_count",
            expr("link_count / outgoing AS share"),
        )
    )


def class_hierarchy(
    graph: KnowledgeGraph,
    min_shared: int = 5,
    min_confidence: Fraction = Fraction(19, 20),
) -> DataFrame:
    """Infer subclass relationships where nearly all pages of one class also have another class."""
    pairs = _infer_subclasses(
        profiles(graph.typings, "page", "class"), min_shared, min_confidence
    )
    is_equivalent = meets_min_share(
        col("shared"), min_confidence, col("super_size")
    ).alias("equivalent")
    with_uris = graph.classes.with_uris(pairs, sub="subclass", super="superclass")
    return with_uris.select(
        "subclass", "superclass", "shared", "confidence", is_equivalent
    )


def implied_types(
    graph: KnowledgeGraph,
    min_shared: int = 5,
    min_confidence: Fraction = Fraction(19, 20),
) -> DataFrame:
    """Find each page's missing superclasses according to `class_hierarchy`.

    Returns (uri, class_uri, implied_by, confidence), where `implied_by` is the page's class that
    implies the missing one with the highest confidence.
    """
    class_profiles = profiles(graph.typings, "page", "class")
    assigned_classes = class_profiles.items.select("profile", "class")
    pairs = _infer_subclasses(class_profiles, min_shared, min_confidence)
    missing_classes = stage(
        tiled_join(assigned_classes.toDF("profile", "sub"), pairs, "sub")
        .groupBy("profile", "super")
        .agg(F.min(expr("struct(-confidence AS doubt, sub)")).alias("best"))
        .join(
            assigned_classes.toDF("profile", "super"), ["profile", "super"], "left_anti"
        )
        .selectExpr("profile", "super", "best.sub", "-best.doubt AS confidence")
    )
    with_uris = graph.classes.with_uris(
        missing_classes, super="class_uri", sub="implied_by"
    )
    pages = graph.pages.with_uris(
        salted_join(class_profiles.owners, with_uris, "profile"), page="uri"
    )
    return pages.select("uri", "class_uri", "implied_by", "confidence")


def _infer_subclasses(
    class_profiles: Profiles, min_shared: int, min_confidence: Fraction
) -> DataFrame:
    """Infer (sub, sub_size, super, super_size, shared, confidence) from class co-occurrence."""
    sizes = class_profiles.items.groupBy("class").agg(F.sum("owners").alias("size"))
    classes = salted_join(
        class_profiles.items, sizes.filter(col("size") >= min_shared), "class"
    )
    classes = stage(classes.select("profile", "owners", "class", "size"))
    shared = col("shared")
    sub_size = col("sub_size")
    return stage(
        tiled_join(
            classes.toDF("profile", "owners", "sub", "sub_size"),
            classes.drop("owners").toDF("profile", "super", "super_size"),
            "profile",
        )
        .filter("sub <> super")
        .filter(meets_min_share(col("super_size"), min_confidence, sub_size))
        .groupBy("sub", "sub_size", "super", "super_size")
        .agg(F.sum("owners").alias("shared"))
        .filter(
            (shared >= min_shared) & meets_min_share(shared, min_confidence, sub_size)
        )
        .withColumn("confidence", shared / sub_size)
    )


def most_specific_class(graph: KnowledgeGraph) -> DataFrame:
    """Return each page's least frequent class, or null for an untyped page."""
    min_by_size = F.min(struct("class_size", "class")).alias("best")
    rarest_classes = (
        salted_join(graph.typings, class_sizes(graph), "class")
        .groupBy(col("page").alias("id"))
        .agg(count("*").alias("class_count"), min_by_size)
        .select("id", "class_count", "best.*")
    )
    classes = graph.classes.rows.withColumnsRenamed(
        {"id": "class", "uri": "class_uri", "title": "class_title"}
    )
    return (
        graph.pages.annotated(salted_join(rarest_classes, classes, "class"))
        .select("uri", "class_count", "class_uri", "class_title", "class_size")
        .fillna(0, ["class_count"])
    )


def category_class_rules(
    graph: KnowledgeGraph,
    min_support: int = 5,
    min_confidence: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Mine category-to-class association rules and count the untyped pages each would classify."""
    class_profiles, memberships = run_concurrently(
        graph.spark,
        lambda: profiles(graph.typings, "page", "class"),
        lambda: graph.memberships,
    )
    members = salted_join(memberships, class_profiles.owners, "page", "left")
    members = stage(members.groupBy("category", "profile").count())
    is_typed = col("profile").isNotNull()
    support = col("support")
    sizes = members.groupBy("category").agg(
        F.sum(when(is_typed, col("count")).otherwise(0)).alias("typed_pages"),
        F.sum(when(is_typed, 0).otherwise(col("count"))).alias("untyped_pages"),
    )
    frequent_pairs = (
        tiled_join(members.filter(is_typed), class_profiles.items, "profile")
        .groupBy("category", "class")
        .agg(F.sum("count").alias("support"))
        .filter(support >= min_support)
    )
    rules = salted_join(frequent_pairs, sizes, "category")
    rules = stage(
        rules.filter(meets_min_share(support, min_confidence, col("typed_pages")))
    )
    classes = graph.classes.annotated(
        class_sizes(graph).withColumnRenamed("class", "id")
    )
    rules = salted_join(
        rules, classes.toDF("class", "class_uri", "class_size"), "class"
    )
    confidence = support / col("typed_pages")
    return graph.categories.with_uris(rules, category="category_uri").select(
        "category_uri",
        "class_uri",
        support,
        confidence.alias("confidence"),
        (confidence * class_profiles.owners.count() / col("class_size")).alias("lift"),
        "untyped_pages",
    )


def degree_quantiles(
    graph: KnowledgeGraph, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate in-degree percentiles per class, with a relative rank error of 0.1%."""
    graph.prepare("links", "typings")
    degrees = salted_join(
        graph.typings, graph.in_links().toDF("page", "in_links"), "page", "left"
    )
    quantiles = percentile_approx(
        zeroifnull("in_links"), [p / 100 for p in percents], 1000
    )
    by_percent = map_from_arrays(lit(list(percents)), quantiles).alias("by_percent")
    return (
        degrees.groupBy(col("class").alias("id"))
        .agg(count("*").alias("pages"), by_percent)
        .join(graph.classes.rows, "id")
        .select("*", explode("by_percent").alias("percent", "in_links"))
        .select(col("uri").alias("class_uri"), "percent", "pages", "in_links")
    )
