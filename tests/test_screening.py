"""Test that prefiltered joins match plain joins while most non-matching rows skip the shuffle."""

import pytest

from tests.compare import assert_same_rows, create_df
from tripleloom.operators.screening import KeySet


@pytest.mark.parametrize(
    "max_words", [1000, 3, 1], ids=["ample", "crowded", "saturated"]
)
def test_prefiltered_join_matches_plain_join(strained, max_words):
    rows = [("x", i % 500) for i in range(900)] + [("y", None)]
    rows = create_df(strained, rows, "word string, id int")
    ids = create_df(strained, zip([3, 3, None, *range(0, 900, 15)]), "id long")
    key_set = KeySet(ids, "id", max_words)
    join_condition = rows.id == ids.id
    assert_same_rows(key_set.rows_in(rows), rows.join(ids, join_condition, "left_semi"))
    assert_same_rows(
        key_set.rows_outside(rows), rows.join(ids, join_condition, "left_anti")
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(strained):
    df = strained.range(20_000).selectExpr(
        "id", "struct(string(id) a, string(null) b) AS key"
    )
    candidates_df, unmatched_df = KeySet(df.filter("id % 20 = 0"), "key").split(df)
    assert candidates_df.filter("id % 20 = 0").count() == 1000
    assert candidates_df.count() == 20_000 - unmatched_df.count() < 1400


def test_null_key_is_candidate_when_key_set_contains_null(spark):
    df = create_df(spark, zip([None, 1]), "id long")
    candidates_df, unmatched_df = KeySet(df.filter("id IS NULL"), "id").split(df)
    assert_same_rows(candidates_df, [(None,)])
    assert_same_rows(unmatched_df, [(1,)])
