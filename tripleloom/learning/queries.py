"""Queries that train and evaluate models on the dumps in `data_dir`.

A fixed subset of the facts is held out from training. The number a model recovers is logged and
written to `output_dir`, or to scratch space that lasts for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession

from tripleloom.graph import load_graph
from tripleloom.learning import classifier, completion, vectors
from tripleloom.sources.scratch import scratch_path


def predict_page_class(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the most likely top-level class of every page, typed or not."""
    predictions, evaluation = classifier.predict_classes(load_graph(spark, data_dir))
    evaluation.report(spark, output_dir or scratch_path(spark, "page-classes"))
    return predictions


def flag_wrong_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class statements that are inconsistent with a page's links and categories."""
    return classifier.flag_wrong_types(load_graph(spark, data_dir))


def predict_missing_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict up to ten missing links for each page."""
    suggestions, evaluation = completion.missing_links(load_graph(spark, data_dir))
    evaluation.report(spark, output_dir or scratch_path(spark, "missing-links"))
    return suggestions


def suggest_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest up to five missing categories for each page."""
    suggestions, evaluation = completion.missing_categories(load_graph(spark, data_dir))
    evaluation.report(spark, output_dir or scratch_path(spark, "missing-categories"))
    return suggestions


def page_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a 32-dimensional embedding for each linked page to Parquet and return the table."""
    embeddings = completion.page_embeddings(load_graph(spark, data_dir))
    path = output_dir or scratch_path(spark, "embeddings")
    embeddings.write.parquet(path)
    return spark.read.schema(embeddings.schema).parquet(path)


def cluster_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each page to a broad topic and list that topic's typical categories."""
    return vectors.cluster_pages(load_graph(spark, data_dir))
