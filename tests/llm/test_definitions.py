"""Tests that reports expressible in SQL match their reference SQL definitions."""

import duckdb
import pytest

from tests.compare import assert_same_rows
from tripleloom.definitions import definition
from tripleloom.llm import queries


def chat_digests(spark, data_dir):
    conversations = queries.read_table(spark, data_dir, "conversations")
    return queries.chat_digests(conversations).drop("formatted_chars")


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_overlap,
        queries.nearest_vectors,
        queries.deduplicated_lines,
        chat_digests,
    ],
)
def test_report_matches_sql_definition(spark, medium_dir, query):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "embeddings", "conversations"):
            conn.sql(f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'")
        expected = conn.sql(definition(query.__name__)).to_arrow_table()
    actual = query(spark, medium_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
