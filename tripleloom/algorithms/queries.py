"""Queries that run the graph algorithms on the page links from the dumps in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from tripleloom.graph import load_graph
