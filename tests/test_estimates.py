"""Test that approximate results stay within their stated error bounds."""

import math

import numpy as np
import pytest
from tests.compare import to_sorted_rows
from tripleloom.analytics.queries import approx_degree_quantiles
from tripleloom.quality.edges import find_heavy_hitters
from tripleloom.quality.queries import approx_distinct_terms, approx_heavy_targets


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("tasks", [8, 150])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tasks):
    target_expr = "if(id % 500 = 0, 'heavy', if(id % 1001 = 1, 'light', string(id)))"
    links = spark.range(0, 2_000_000, 1, tasks).selectExpr(f"{target_expr} AS end_uri")
    assert to_sorted_rows(find_heavy_hitters(links)) == [
        ("heavy", pytest.approx(4000, abs=400), 2_000_000)
    ]
