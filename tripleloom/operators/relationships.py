"""Extract relationships from triples as URI pairs and encode them as node ID pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tripleloom.operators.ordering import position_in_group
from tripleloom.operators.rules import get_dump_rule
from tripleloom.operators.skew import Sampler, salted_joins
from tripleloom.vocabulary import PAGE, RelationshipKind, Vocabulary

ENDPOINT_COLUMNS = ("start_uri", "end_uri")


def endpoint_uris(kind: RelationshipKind) -> dict[str, Column]:
    """Map start_uri and end_uri to the corresponding triple columns.

    Page links run from subject to object. Categories and classes point to their members, which
    reverses the direction of the triple.
    """
    terms = ("subject", "object") if kind.start_label == PAGE else ("object", "subject")
    return dict(zip(ENDPOINT_COLUMNS, map(col, terms), strict=True))


def candidates(
    triples: DataFrame, kind: RelationshipKind, vocabulary: Vocabulary
) -> DataFrame:
    """Return (start_uri, end_uri) for each triple that defines a relationship of `kind`."""
    accepted = triples.filter(get_dump_rule(kind.dump, vocabulary).accepts())
    return accepted.select(
        *(term.alias(name) for name, term in endpoint_uris(kind).items())
    )


def encode(
    pairs: DataFrame,
    start_nodes: DataFrame,
    end_nodes: DataFrame,
    rel_type: str,
    sample: Sampler | None = None,
) -> DataFrame:
    """Return (start_id, end_id, type, start_uri, end_uri) for pairs whose endpoints both exist.

    `start_nodes` and `end_nodes` have columns (uri, id). Duplicates, self-loops and any extra
    columns in `pairs` are preserved.
    """
    lookups = {
        f"{side}_uri": nodes.selectExpr(f"uri AS {side}_uri", f"id AS {side}_id")
        for side, nodes in (("start", start_nodes), ("end", end_nodes))
    }
    encoded = salted_joins(pairs, lookups, sample=sample)
    extra_cols = (column for column in pairs.columns if column not in ENDPOINT_COLUMNS)
    return encoded.select(
        "start_id",
        "end_id",
        lit(rel_type).alias("type"),
        *ENDPOINT_COLUMNS,
        *extra_cols,
    )


def mark_known_ends(
    pairs: DataFrame,
    start_nodes: DataFrame | None,
    end_nodes: DataFrame,
    sample: Sampler | None = None,
) -> DataFrame:
    """Add `has_start` and `has_end` flags: whether each endpoint matches a `uri` in its node table.

    If `start_nodes` is None, `has_start` is always true. End nodes are joined first, so filtering
    for missing ones leaves few rows for the second join.
    """
    lookups = {
        f"{side}_uri": nodes.selectExpr(f"uri AS {side}_uri", f"true AS has_{side}")
        for side, nodes in (("end", end_nodes), ("start", start_nodes))
        if nodes is not None
    }
    if start_nodes is None:
        pairs = pairs.withColumn("has_start", lit(True))
    return salted_joins(pairs, lookups, "left", sample).fillna(
        False, ["has_start", "has_end"]
    )


def join_endpoint_attributes(
    edges: DataFrame, attrs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `attrs`, keyed by `id`, to the edges, adding each column `x` as `src_x` and `dst_x`."""
    lookups = {
        side: attrs.toDF(
            *(side if name == "id" else f"{side}_{name}" for name in attrs.columns)
        )
        for side in ("src", "dst")
    }
    return salted_joins(edges, lookups, how)


def with_degrees(nodes: DataFrame, relationships: DataFrame) -> DataFrame:
    """Add each node's out-degree (`out_rels`) and in-degree (`in_rels`)."""
    endpoints = relationships.select(
        posexplode(array("start_id", "end_id")).alias("side", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        count_if(col("side") == 0).alias("out_rels"),
        count_if(col("side") == 1).alias("in_rels"),
    )
    return nodes.join(degrees, "id", "left").fillna(0, ["out_rels", "in_rels"])


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each (src, dst) edge and its reverse in a single pass, preserving other columns."""
    src, dst = col("src"), col("dst")
    directions = array(struct(src, dst), struct(dst.alias("src"), src.alias("dst")))
    return edges.select(
        inline(directions), *(c for c in edges.columns if c not in ("src", "dst"))
    )


def undirected(edges: DataFrame) -> DataFrame:
    """Deduplicate edges ignoring direction, then return one (src, dst) row per direction."""
    pairs = edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    return symmetrize_edges(pairs.distinct())


def group_members(memberships: DataFrame, block_size: int = 1000) -> DataFrame:
    """Collect (label, uri, member) rows into sorted member arrays of at most `block_size`.

    Large groups are split across rows and tasks, so this scales even to the universal class.
    """
    ranked = position_in_group(memberships, ["label", "uri"], ["member"])
    block_no = expr(f"position div {block_size}").alias("block_no")
    return ranked.groupBy("label", "uri", block_no).agg(
        sort_array(collect_list("member")).alias("members"),
        F.max("group_size").alias("group_size"),
    )


def ungroup_members(blocks: DataFrame) -> DataFrame:
    """Explode the blocks from `group_members` back into (label, uri, member) rows."""
    return blocks.select("label", "uri", explode("members").alias("member"))
