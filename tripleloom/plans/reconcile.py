"""Validate a completed import before it is loaded, and reconcile it against the input lines."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, size, split, when

from tripleloom.functions.ntriples import TRIPLE
from tripleloom.graph import AliasResolvedGraph, KnowledgeGraph
from tripleloom.operators.frames import totals_for, union_all
from tripleloom.operators.pages import label_title
from tripleloom.operators.redirects import RESOLVED
from tripleloom.operators.relationships import ENDPOINT_COLUMNS, endpoint_uris
from tripleloom.operators.rules import get_dump_rule
from tripleloom.operators.skew import salted_joins
from tripleloom.plans.importer import STAGES
from tripleloom.plans.landing import StagedDumps
from tripleloom.plans.load_set import OUTPUTS, RELATIONSHIP_OUTPUTS, LoadSet
from tripleloom.session import run_concurrently
from tripleloom.sources import tsv
from tripleloom.sources.dumps import Dumps
from tripleloom.sources.scratch import Staged, stage
from tripleloom.vocabulary import (
    DUMPS,
    LABELS,
    PAGE,
    PAGE_LINK,
    REDIRECTS,
    RELATIONSHIP_KINDS,
    WIKI,
    RelationshipKind,
    Vocabulary,
)

USED = "used"
FOLDED = "folded"


class ReconciliationError(RuntimeError):
    """Raised when the output files are corrupt or do not match the source dumps."""


def reconcile(
    dumps: Dumps, written: LoadSet, distinct: bool = False, fold_redirects: bool = False
) -> DataFrame:
    """Return (dump, fate, line_count), or raise `ReconciliationError` listing all failed checks.

    `distinct` and `fold_redirects` must match the import's options. With `fold_redirects`, a line
    is 'folded' if it sets an alias's title or wiki URL, or links two URIs of the same page.
    """
    staged_dumps = StagedDumps(dumps, [*DUMPS, REDIRECTS] if fold_redirects else DUMPS)
    graph = staged_dumps.graph()
    if fold_redirects:
        graph = AliasResolvedGraph(
            graph, graph.redirect_targets.filter(col("status") == RESOLVED)
        )

    def count_nodes(label: str) -> int:
        return graph.uris(label).count()

    outcome_counts, folder_stats, bad_id_count, *node_counts = run_concurrently(
        dumps.spark,
        lambda: stage(count_line_outcomes(staged_dumps, graph)),
        lambda: inspect_folders(written).collect(),
        partial(_count_bad_ids, written),
        *(partial(count_nodes, step.label) for step in STAGES),
    )
    used_counts = dict(
        outcome_counts.filter(col("fate") == USED)
        .select("dump", "line_count")
        .collect()
    )

    def count_relationships(kind: RelationshipKind) -> int:
        if distinct:
            pairs = _with_outcome(graph.candidates(kind), kind, graph)
            return (
                pairs.filter(col("outcome") == USED)
                .select(*ENDPOINT_COLUMNS)
                .distinct()
                .count()
            )
        return used_counts.get(kind.dump, 0)

    expected_rows = {}
    for step, node_count in zip(STAGES, node_counts, strict=True):
        expected_rows[step.nodes.folder] = node_count
        expected_rows[step.relationships.folder] = sum(
            map(count_relationships, step.kinds)
        )
    staged_dumps.discard()
    errors = list(_validate_folders(written, folder_stats, expected_rows))
    if bad_id_count:
        errors.append(
            f"{bad_id_count} node ids are missing, negative or given more than once"
        )
    if errors:
        raise ReconciliationError("; ".join(errors))
    return outcome_counts


def count_line_outcomes(staged_dumps: StagedDumps, graph: KnowledgeGraph) -> DataFrame:
    """Count each dump's lines by import outcome."""

    def lines_with_outcome(dump: str) -> DataFrame:
        return staged_dumps.lines(dump).withColumn(
            "fate", _line_outcome(dump, graph.vocabulary)
        )

    outcome_dfs = []
    value_outcome = when(col("is_folded") & (col("fate") == USED), FOLDED).otherwise(
        col("fate")
    )
    for dump, page_column in ((WIKI, "object"), (LABELS, "subject")):
        outcome_dfs.append(
            graph.fold(lines_with_outcome(dump), page_column).select(
                "dump", value_outcome.alias("fate")
            )
        )
    for kind in RELATIONSHIP_KINDS:
        lines = lines_with_outcome(kind.dump)
        outcome_dfs.append(lines.filter("fate IS NOT NULL").select("dump", "fate"))
        candidates = (
            lines.filter("fate IS NULL")
            .withColumns(endpoint_uris(kind))
            .select(*ENDPOINT_COLUMNS)
        )
        outcomes = _with_outcome(candidates, kind, graph)
        outcome_dfs.append(
            outcomes.select(lit(kind.dump), "outcome").toDF("dump", "fate")
        )
    return (
        union_all(outcome_dfs)
        .groupBy("dump", "fate")
        .agg(count("*").alias("line_count"))
    )


def _with_outcome(
    pairs: DataFrame, kind: RelationshipKind, graph: KnowledgeGraph
) -> DataFrame:
    """Resolve each candidate pair's endpoints as the import does, and add its `outcome`."""
    page_columns = (
        column
        for column, label in zip(ENDPOINT_COLUMNS, kind.labels, strict=True)
        if label == PAGE
    )
    resolved = graph.fold(
        pairs.withColumn("was_loop", expr("start_uri = end_uri")), *page_columns
    )
    is_redirect_self_loop = lit(kind == PAGE_LINK) & expr(
        "start_uri = end_uri AND NOT was_loop"
    )
    # Compute this flag before the joins so each endpoint column can be pruned after its lookup.
    flagged = graph.mark_known_ends(
        kind, resolved.withColumn("within_a_page", is_redirect_self_loop)
    )
    outcome = when(col("within_a_page"), FOLDED).when(
        expr("has_start AND has_end"), USED
    )
    return flagged.withColumn("outcome", outcome.otherwise("dangling"))


def _line_outcome(dump: str, vocabulary: Vocabulary) -> Column:
    """Classify a line by its content. Null for relationships, which need an endpoint lookup."""
    rule = get_dump_rule(dump, vocabulary)
    outcome = (
        when(col("line_kind") != TRIPLE, col("line_kind"))
        .when(~rule.has_predicate(), "other_predicate")
        .when(~rule.has_object_kind(), "wrong_object")
        .when(rule.is_excluded(), "excluded")
    )
    if dump == LABELS:
        return outcome.when(label_title(vocabulary).isNull(), "no_title").otherwise(
            USED
        )
    return outcome.otherwise(USED) if dump == WIKI else outcome


def inspect_folders(written: LoadSet) -> DataFrame:
    """Count the headers, rows, ragged rows and unresolved relationships in each output folder."""
    line = col("value")
    line_metrics = [
        tsv.read_lines(written.spark, written.folder(output)).select(
            lit(output.folder).alias("folder"),
            (line == written.layout(output).header).cast("int").alias("headers"),
            (line != written.layout(output).header).cast("int").alias("row_count"),
            (size(split(line, "\t")) != len(written.layout(output).fields))
            .cast("int")
            .alias("ragged_rows"),
        )
        for output in OUTPUTS
    ]
    relationships = union_all(
        written.read(output).withColumn("folder", lit(output.folder))
        for output in RELATIONSHIP_OUTPUTS
    )
    unresolved = _find_unresolved_relationships(
        relationships, written.nodes()
    ).selectExpr("folder", "1 AS unresolved")
    return totals_for(
        "folder", (output.folder for output in OUTPUTS), *line_metrics, unresolved
    )


def _find_unresolved_relationships(
    relationships: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Find relationships with an endpoint not in `nodes`. Skips the joins if ids are contiguous."""
    id_metrics = {"count": count("id"), "first": F.min("id"), "last": F.max("id")}
    ids = Staged(nodes.select("id").distinct(), **id_metrics)
    id_count, min_id, max_id = (ids.measured[name] for name in id_metrics)
    if id_count and id_count == max_id - min_id + 1:
        both_in_range = col("start_id").between(min_id, max_id) & col("end_id").between(
            min_id, max_id
        )
        return relationships.filter(~both_in_range.eqNullSafe(True))
    lookups = {
        f"{side}_id": ids.rows.selectExpr(f"id AS {side}_id", f"true AS has_{side}")
        for side in ("start", "end")
    }
    return salted_joins(relationships, lookups, "left").filter(
        "has_start IS NULL OR has_end IS NULL"
    )


def _count_bad_ids(written: LoadSet) -> int:
    id_counts = written.nodes().groupBy("id").count()
    return id_counts.filter(
        (col("count") > 1) | col("id").isNull() | (col("id") < 0)
    ).count()


def _validate_folders(
    written: LoadSet, folder_stats: list[Row], expected_rows: dict[str, int]
) -> Iterator[str]:
    stats_by_folder = {row.folder: row for row in folder_stats}
    for output in OUTPUTS:
        name, row = output.folder, stats_by_folder[output.folder]
        header = tsv.read_header(written.spark, written.folder(output))
        if header != written.layout(output).header or row.headers != 1:
            yield f"{name} does not have its header once, first"
        if row.ragged_rows:
            yield f"{name} has {row.ragged_rows} rows with a wrong number of fields"
        if row.unresolved:
            yield f"{name} has {row.unresolved} rows with an end that is no node"
        if row.row_count != expected_rows[name]:
            yield f"{name} has {row.row_count} rows where the dumps give {expected_rows[name]}"
