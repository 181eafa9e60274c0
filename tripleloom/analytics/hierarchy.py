"""Analytics for the category hierarchy, which allows multiple parents, cycles and any depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    lit,
    try_element_at,
)

from tripleloom.algorithms.components import condensation, strong_components
from tripleloom.algorithms.traversal import (
    breadth_first_search,
    shortest_path_tree,
    transitive_closure,
)
from tripleloom.graph import KnowledgeGraph
from tripleloom.operators.frames import totals, union_all
from tripleloom.operators.relationships import join_endpoint_attributes
from tripleloom.operators.sets import profiles
from tripleloom.operators.skew import salted_join, salted_joins, tiled_join
from tripleloom.session import run_concurrently
from tripleloom.sources.scratch import Staged, stage
from tripleloom.vocabulary import CATEGORY_MEMBERSHIP, PAGE, SUBCATEGORY

# A node's parents are compared pairwise when it has at most this many.
_MAX_PARENTS_FOR_PAIR_LOOKUP = 16


def category_ancestors(graph: KnowledgeGraph) -> DataFrame:
    """Return each category's ancestors, excluding itself, with the shortest distance to each."""
    closure = transitive_closure(graph.hierarchy)
    with_uris = graph.categories.with_uris(closure, id="uri", origin="ancestor_uri")
    return with_uris.select("uri", "ancestor_uri", "distance")


def category_depths(graph: KnowledgeGraph) -> DataFrame:
    """Return each category's depth, parent, root and breadcrumb path in a shortest-path forest.

    All four are null for a category that is reachable only from cycles, not from any root.
    """
    tree = shortest_path_tree(graph.hierarchy, _find_roots(graph)).join(
        graph.categories.rows, "id"
    )
    paths = _resolve_root_paths(tree.select("id", "via", array("uri").alias("path")))
    return graph.categories.annotated(paths).select(
        "uri",
        (array_size("path") - 1).alias("depth"),
        try_element_at("path", lit(-2)).alias("parent_uri"),
        get("path", 0).alias("root_uri"),
        "path",
    )


def _find_roots(graph: KnowledgeGraph) -> DataFrame:
    children = graph.hierarchy.filter("src <> dst").selectExpr("dst AS id")
    return graph.categories.rows.join(children.distinct(), "id", "left_anti")


def _resolve_root_paths(partial_paths: DataFrame) -> DataFrame:
    """Extend each `path` to its root by pointer doubling, prepending the path of `via` each pass."""
    unresolved_count = count("via")
    staged = Staged(partial_paths, unfinished=unresolved_count)
    while staged.measured["unfinished"]:
        paths, previous = staged.rows, staged
        extended_paths = salted_join(
            paths.filter("via IS NOT NULL"),
            paths.toDF("via", "further", "earlier"),
            "via",
        ).select(
            "id", col("further").alias("via"), concat("earlier", "path").alias("path")
        )
        staged = Staged(
            paths.filter("via IS NULL").unionByName(extended_paths),
            unfinished=unresolved_count,
        )
        previous.discard()
    return staged.rows.drop("via")


def category_cycles(graph: KnowledgeGraph) -> DataFrame:
    """Return the categories that lie on a cycle, labelled by strongly connected component."""
    self_loops = graph.hierarchy.filter("src = dst").select(
        col("src").alias("id"), lit(True).alias("self_loop")
    )
    cyclic_categories = (
        strong_components(graph.hierarchy)
        .join(self_loops, "id", "full")
        .withColumn("component", coalesce("component", "id"))
        .fillna({"size": 1, "self_loop": False})
    )
    with_uris = graph.categories.with_uris(
        cyclic_categories, id="uri", component="group_uri"
    )
    return with_uris.select(
        "uri", "group_uri", col("size").alias("group_size"), "self_loop"
    )


def cycle_closing_edges(graph: KnowledgeGraph) -> DataFrame:
    """Return edges (parent_uri, child_uri, group_uri) whose removal makes the hierarchy acyclic.

    Categories are ordered by depth, then by URI. Every cycle has a self-loop or a backward edge in
    this order. No shortest path from a root uses such an edge, so known depths are preserved.
    """
    edges = graph.hierarchy
    components, depths = run_concurrently(
        graph.spark,
        lambda: strong_components(edges),
        lambda: breadth_first_search(edges, _find_roots(graph)),
    )
    ranked = components.join(depths, "id", "left").selectExpr(
        "id", "component", "struct(distance IS NULL AS unreached, distance, id) AS rank"
    )
    feedback_edges = (
        join_endpoint_attributes(edges, stage(ranked), "left")
        .filter("src = dst OR (src_component = dst_component AND dst_rank < src_rank)")
        .selectExpr("src", "dst", "coalesce(src_component, src) AS group")
    )
    with_uris = graph.categories.with_uris(
        stage(feedback_edges), src="parent_uri", dst="child_uri", group="group_uri"
    )
    return with_uris.select("parent_uri", "child_uri", "group_uri")


def category_rollup(graph: KnowledgeGraph) -> DataFrame:
    """Count each category's descendants, direct pages, and distinct pages including descendants.

    Categories in a strongly connected component have the same totals, so they are rolled up
    together. Pages that belong to exactly the same components are aggregated as one profile.
    """
    graph.prepare("hierarchy", "memberships")
    components, component_edges = condensation(graph.categories.rows, graph.hierarchy)
    members = salted_join(graph.memberships.toDF("id", "page"), components, "id")
    members = members.select("page", "component").distinct()
    closure, page_profiles = run_concurrently(
        graph.spark,
        lambda: transitive_closure(component_edges),
        lambda: profiles(stage(members), "page", "component"),
    )
    sizes = components.filter("id = component").select("component", "size")
    ancestors = closure.select("origin", "id").union(
        sizes.select("component", "component")
    )
    ancestors = ancestors.toDF("top", "component")
    profiles_by_ancestor = tiled_join(
        page_profiles.items, ancestors, "component"
    ).select("top", "profile", "owners")
    component_totals = totals(
        "top",
        salted_join(ancestors, sizes, "component").select("top", "size"),
        profiles_by_ancestor.distinct().selectExpr("top", "owners AS total_pages"),
    )
    direct_counts = (
        graph.memberships.groupBy("category").count().toDF("id", "direct_pages")
    )
    counts = salted_join(
        components.selectExpr("id", "component AS top"), stage(component_totals), "top"
    )
    return graph.categories.annotated(
        counts.join(direct_counts, "id", "left")
    ).selectExpr(
        "uri",
        "size - 1 AS descendants",
        "zeroifnull(direct_pages) AS direct_pages",
        "total_pages",
    )


def page_main_topics(graph: KnowledgeGraph, root: str = "Main_topics") -> DataFrame:
    """Return each page's nearest topic as (uri, topic_uri, distance, nearest_topics, topics).

    Topics are the children of the `root` category. Ties on distance are broken by the smallest
    topic id. Pages unreachable from any topic get a null topic and counts of 0.
    """
    graph.prepare("hierarchy", "memberships")
    root_category = graph.categories.rows.filter(
        col("uri") == graph.vocabulary.category_prefix + root
    )
    children = graph.hierarchy.filter("src <> dst").join(
        stage(root_category.selectExpr("id AS src")), "src"
    )
    topics = children.selectExpr("dst AS topic", "dst AS id")
    descendants = breadth_first_search(graph.hierarchy, topics, apart=["topic"], load=8)
    nearest_topics = (
        tiled_join(
            graph.memberships,
            descendants.withColumnRenamed("id", "category"),
            "category",
        )
        .groupBy(col("page").alias("id"), "topic")
        .agg((F.min("distance") + 1).alias("distance"))
        .groupBy("id", "distance")
        .agg(F.min("topic").alias("topic"), count("*").alias("nearest_topics"))
        .groupBy("id")
        .agg(
            expr("min(struct(distance, topic, nearest_topics)) AS nearest"),
            F.sum("nearest_topics").alias("topics"),
        )
    )
    nearest_topics = stage(nearest_topics.select("id", "nearest.*", "topics"))
    pages = graph.pages.annotated(
        graph.categories.with_uris(nearest_topics, topic="topic_uri")
    )
    count_columns = ["nearest_topics", "topics"]
    return pages.select("uri", "topic_uri", "distance", *count_columns).fillna(
        0, count_columns
    )


def redundant_category_rels(graph: KnowledgeGraph) -> DataFrame:
    """Return transitively redundant edges as (start_uri, end_uri, end_label, copies, via_uri).

    Each strongly connected component is treated as one category, so all these edges can safely be
    dropped at once. An edge is redundant if its end node has another parent, `via_uri`, that is a
    descendant of its start node.
    """
    graph.prepare("pages", "categories")
    relationships = union_all(
        graph.numbered_relationships(kind).withColumn("end_label", lit(kind.end_label))
        for kind in (CATEGORY_MEMBERSHIP, SUBCATEGORY)
    )
    edge_counts = relationships.groupBy(
        "start_uri", "end_uri", "end_label", "start_id", "end_id"
    ).count()
    edges, (components, component_edges) = run_concurrently(
        graph.spark,
        lambda: stage(edge_counts),
        lambda: condensation(graph.categories.rows, graph.hierarchy),
    )
    component_lookups = {
        "start_id": components.selectExpr("id AS start_id", "component AS parent"),
        "end_id": components.selectExpr("id AS end_id", "component AS end_group"),
    }
    # A child is a category component or a page. Pages get negative ids to avoid collisions.
    child = expr(f"if(end_label = '{PAGE}', -1 - end_id, end_group)")
    edges = salted_joins(edges, component_lookups, "left").withColumn("child", child)
    edges = stage(edges.filter("parent <> child"))
    implied_edges = _find_implied_parents(
        stage(edges.select("parent", "child").distinct()), component_edges
    )
    with_uris = graph.categories.with_uris(implied_edges, via="via_uri")
    redundant_edges = salted_join(edges, with_uris, ["parent", "child"])
    return redundant_edges.selectExpr(
        "start_uri", "end_uri", "end_label", "count AS copies", "via_uri"
    )


def _find_implied_parents(parents: DataFrame, dag_edges: DataFrame) -> DataFrame:
    """Return (parent, child, via) where `dag_edges` has a path from `parent` to another parent, `via`.

    For children with few parents, each parent pair is looked up in the transitive closure. For
    those with many, the parents' ancestors are listed instead, which avoids generating every pair.
    """
    closure = transitive_closure(dag_edges).selectExpr("origin AS parent", "id AS via")
    parent_counts = parents.groupBy("child").count().filter("count > 1")
    multi_parent_edges = stage(salted_join(parents, parent_counts, "child"))
    low_degree = multi_parent_edges.filter(
        col("count") <= _MAX_PARENTS_FOR_PAIR_LOOKUP
    ).select("child", "parent")
    high_degree = multi_parent_edges.filter(
        col("count") > _MAX_PARENTS_FOR_PAIR_LOOKUP
    ).select("child", "parent")
    parent_pairs = low_degree.join(low_degree.toDF("child", "via"), "child")
    high_degree_ancestors = tiled_join(high_degree.toDF("child", "via"), closure, "via")
    implied_edges = salted_join(
        parent_pairs, closure, ["parent", "via"], "left_semi"
    ).unionByName(high_degree_ancestors)
    return stage(
        implied_edges.groupBy("parent", "child").agg(F.min("via").alias("via"))
    )
