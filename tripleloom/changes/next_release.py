"""Page and relationship updates that advance a loaded graph store to the next release."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, expr, lit, when, xxhash64

from tripleloom.changes.feed import ADD, TRIPLE_KEY
from tripleloom.changes.page_table import KEEP, PageTable
from tripleloom.changes.triple_store import (
    apply_changes,
    get_latest_changes,
    build_triple_key,
)
from tripleloom.graph import KnowledgeGraph
from tripleloom.operators.frames import union_all
from tripleloom.operators.pages import label_title
from tripleloom.operators.relationships import ENDPOINT_COLUMNS, endpoint_uris
from tripleloom.operators.rules import import_filter
from tripleloom.operators.screening import KeySet
from tripleloom.operators.skew import salted_join, salted_joins
from tripleloom.session import run_concurrently
from tripleloom.sources.files import Files
from tripleloom.sources.scratch import stage
from tripleloom.sources.tsv import Field, TsvLayout
from tripleloom.vocabulary import (
    CATEGORIES,
    CATEGORY,
    LABELS,
    ONTOLOGY,
    PAGE,
    RELATIONSHIP_KINDS,
    TYPES,
    WIKI,
    RelationshipKind,
    Vocabulary,
)

# Endpoints are identified by URI because new nodes have no id until the store creates them.
DELTA_LAYOUT = TsvLayout(
    Field("type"), Field("start_uri"), Field("end_uri"), Field("end_label")
)
DELTA_FOLDERS = {"create": "creates", "delete": "deletes"}


def update_pages(
    table: PageTable, release: KnowledgeGraph, changes: DataFrame
) -> DataFrame:
    """Update `table` to match the release plus all `changes`, and return each page's `action`.

    Only affected pages are recomputed. Each is rebuilt from all of its triples, since a page may
    fall back to another title when one is removed.
    """
    page_changes = stage(changes.filter(col("dump").isin(WIKI, LABELS)))
    affected_uris = page_changes.select(_node_uri()).distinct()
    triples = (
        release.triples(WIKI)
        .unionByName(release.triples(LABELS))
        .select("*", _node_uri())
    )
    current = stage(
        apply_changes(
            salted_join(triples, affected_uris, "uri", "left_semi"), page_changes
        )
    )
    values = KnowledgeGraph.from_triples(current, release.vocabulary).page_values()
    actions = table.set_values(stage(affected_uris.join(values, "uri", "left")))
    unaffected_pages = table.pages().join(affected_uris, "uri", "left_anti")
    unchanged_exprs = (
        f"'{KEEP}' AS action",
        "wiki_url AS old_wiki_url",
        "title AS old_title",
    )
    return actions.unionByName(unaffected_pages.selectExpr("*", *unchanged_exprs))


def relationship_delta(
    release: DataFrame, changes: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return the relationships to create or delete (`action`) when applying `changes` to `release`.

    Includes relationships whose triple is unchanged but whose endpoint was added or removed. Both
    releases are resolved together. Hash-based prefilters avoid shuffling nearly all triples that
    are unchanged and have no changed endpoint.
    """
    latest_changes = get_latest_changes(changes, [build_triple_key()])
    decisions = stage(
        latest_changes.select("triple", (col("op") == ADD).alias("after"))
    )
    triples = _flag_before_and_after(stage(release.select(*TRIPLE_KEY)), decisions)
    pair_hash = xxhash64("subject", "object").alias("pair")
    changed_pairs = KeySet(decisions.select("triple.*").select(pair_hash), "pair")
    presence_aggs = [bool_or(flag).alias(flag) for flag in ("before", "after")]
    has_title = import_filter(LABELS, vocabulary) & label_title(vocabulary).isNotNull()
    node_filters = {
        PAGE: import_filter(WIKI, vocabulary) | has_title,
        CATEGORY: import_filter(CATEGORIES, vocabulary),
        ONTOLOGY: import_filter(TYPES, vocabulary),
    }

    def build_nodes(label: str) -> tuple[str, DataFrame]:
        return label, stage(
            triples.filter(node_filters[label]).groupBy(_node_uri()).agg(*presence_aggs)
        )

    nodes = dict(
        run_concurrently(
            triples.sparkSession, *(partial(build_nodes, x) for x in node_filters)
        )
    )
    changed_nodes = {
        x: KeySet(df.filter("before <> after"), "uri") for x, df in nodes.items()
    }
    exists_before = expr("before AND start_before AND end_before")
    exists_after = expr("after AND start_after AND end_after")

    def compute_delta(kind: RelationshipKind) -> DataFrame:
        edges = triples.filter(import_filter(kind.dump, vocabulary)).withColumns(
            endpoint_uris(kind)
        )
        flagged = changed_pairs.mark_suspects(
            edges.select("*", pair_hash), "pair", "is_edited"
        )
        for endpoint, label in zip(ENDPOINT_COLUMNS, kind.labels, strict=True):
            flagged = changed_nodes[label].mark_suspects(
                flagged, endpoint, f"{endpoint}_changed"
            )
        candidates = flagged.filter("is_edited OR start_uri_changed OR end_uri_changed")
        endpoints = {
            f"{side}_uri": nodes[label].toDF(
                f"{side}_uri", f"{side}_before", f"{side}_after"
            )
            for side, label in zip(("start", "end"), kind.labels, strict=True)
        }
        return (
            salted_joins(
                stage(candidates.select(*ENDPOINT_COLUMNS, "before", "after")),
                endpoints,
            )
            .withColumns({"before": exists_before, "after": exists_after})
            .groupBy(*ENDPOINT_COLUMNS)
            .agg(*presence_aggs)
            .filter("before <> after")
            .select(
                lit(kind.type).alias("type"),
                *ENDPOINT_COLUMNS,
                lit(kind.end_label).alias("end_label"),
                expr("if(after, 'create', 'delete') AS action"),
            )
        )

    delta_jobs = (partial(compute_delta, kind) for kind in RELATIONSHIP_KINDS)
    return union_all(run_concurrently(triples.sparkSession, *delta_jobs))


def write_delta(delta: DataFrame, output_dir: str) -> DataFrame:
    """Write `creates` and `deletes` under `output_dir`, and return the delta."""
    paths = {action: f"{output_dir}/{name}" for action, name in DELTA_FOLDERS.items()}
    Files(delta.sparkSession).require_absent(paths.values())
    delta = stage(delta)
    writes = (
        partial(DELTA_LAYOUT.write, delta.filter(col("action") == action), path)
        for action, path in paths.items()
    )
    run_concurrently(delta.sparkSession, *writes)
    return delta


def _node_uri() -> Column:
    """Return a triple's candidate node URI: the subject for labels, otherwise the object."""
    return (
        when(col("dump") == LABELS, col("subject"))
        .otherwise(col("object"))
        .alias("uri")
    )


def _flag_before_and_after(release: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return both releases' triples, including duplicates, with `before` and `after` flags."""
    candidates, unchanged = KeySet(decisions, "triple").split(
        release.select(build_triple_key())
    )
    joined = salted_join(stage(candidates), decisions, "triple", "left")
    flagged = joined.selectExpr(
        "triple.*", "true AS before", "after IS NOT FALSE AS after"
    ).union(
        decisions.filter("after").selectExpr("triple.*", "false AS before", "after")
    )
    return stage(flagged).union(
        unchanged.selectExpr("triple.*", "true AS before", "true AS after")
    )
