"""Build a load set whose pages are enriched with graph analytics results."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tripleloom.algorithms.pages import page_rank, weak_components
from tripleloom.analytics.classes import most_specific_class
from tripleloom.graph import KnowledgeGraph
from tripleloom.operators.frames import totals
from tripleloom.plans.importer import Importer
from tripleloom.plans.load_set import LoadSet
from tripleloom.session import run_concurrently
from tripleloom.sources.dumps import Dumps
from tripleloom.sources.tsv import Field

SCORE_FIELDS = (
    Field("score", "double"),
    Field("in_links", "bigint"),
    Field("out_links", "bigint"),
    Field("component_uri"),
    Field("class_uri", optional=True),
)


def page_scores(graph: KnowledgeGraph) -> DataFrame:
    """Return each page's `uri`, PageRank, in/out degree, connected component and rarest class."""
    analyses = (page_rank, weak_components, most_specific_class)
    results = run_concurrently(
        graph.spark, *(partial(analysis, graph) for analysis in analyses)
    )
    degrees = graph.pages.annotated(
        totals("id", graph.in_links(), graph.out_links())
    ).fillna(0)
    joined = reduce(lambda left, right: left.join(right, "uri"), results, degrees)
    return joined.select("uri", *(field.column for field in SCORE_FIELDS))


def import_with_scores(spark: SparkSession, input_dir: str, output_dir: str) -> LoadSet:
    """Import dumps or a stored triple table, adding the `page_scores` columns after the page title.

    The import and the analyses share one graph, so the input is read and ids are assigned once.
    """
    dumps = Dumps.find(spark, input_dir)
    output = LoadSet(spark, output_dir, dumps.headings, SCORE_FIELDS)
    Importer(dumps, output, page_properties=page_scores).run()
    return output
