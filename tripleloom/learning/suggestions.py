"""Suggest items that a page lacks, such as link targets or categories.

The model is a set of association rules of the form "pages with this feature have this item". An
item's score for a page is the highest confidence of any matching rule, with no minimum threshold.

The top items are exact, without evaluating every rule for every page. Anything ranked above an item
in its best rule's list also outscores it. A page therefore only needs to scan each of its lists up
to the number of items requested plus the number of items excluded for it.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, zeroifnull

from tripleloom.learning import rule_lists, traits
from tripleloom.learning.holdout import Evaluation
from tripleloom.operators.bundles import Bundles
from tripleloom.operators.ordering import add_row_numbers, position_in_group
from tripleloom.operators.sets import count_intersection, count_cooccurrences
from tripleloom.operators.skew import salted_join
from tripleloom.sources.scratch import stage


def suggest(
    known: DataFrame,
    feature_tables: Sequence[DataFrame],
    count: int,
    hints: Sequence[DataFrame] = (),
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return each page's top `count` items as (page, item, score, position).

    Pairs in `known` or `excluded` are never suggested. `known` holds distinct (page, item) pairs,
    as does each table in `hints`, which provide direct evidence. Feature IDs in `feature_tables`
    must be non-negative.

    If s of a feature's n pages have an item, the confidence is (s - 1) / (n + 1): one page had to
    have the item for the rule to exist at all, so only the others count as evidence.
    """
    known = known.select("page", "item")
    ineligible = known if excluded is None else known.union(excluded)
    page_features = traits.union_features(feature_tables).selectExpr(
        "page", f"trait * {len(feature_tables)} + kind AS list"
    )
    page_lists, rules = _build_rule_lists(page_features, known)

    bundles = Bundles(known.sparkSession, page_features.count() + ineligible.count())
    by_page = [bundles.deal("follows", page_lists), bundles.deal("taken", ineligible)]
    # No page scans past this limit, so even the longest list is never collected in full.
    truncate_lists = partial(
        rule_lists.heads, length=count + _get_max_pairs_per_page(ineligible)
    )
    top_rules = bundles.pass_on(
        partial(rule_lists.answer, bundles=bundles),
        bundles.pass_on(
            partial(rule_lists.ask, bundles=bundles, count=count), *by_page
        ),
        bundles.deal("rules", rules.select("list", "item", "count"), truncate_lists),
    )
    confidences = {}
    for hint_idx, pairs in enumerate(hints):
        # Score each hint table by its smoothed precision against the known pairs.
        if confidence := count_intersection(pairs, known) / (pairs.count() + 1):
            confidences[f"hints {hint_idx}"] = confidence
            by_page.append(bundles.deal(f"hints {hint_idx}", pairs))
    select_top_items = partial(rule_lists.choose, count=count, hints=confidences)
    schema = "page BIGINT, item BIGINT, score DOUBLE, position INT"
    return bundles.rows(select_top_items, schema, top_rules, *by_page)


def _build_rule_lists(
    page_features: DataFrame, known: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the page-to-list mapping (page, list, pages) and the rules (list, item, count).

    Each feature has its own list. Features held by the same high-degree pages also share a list of
    those pages' items. A page uses the shared list through the least frequent of these features,
    which gives the highest confidence. `pages` is set only for shared lists and is 0 otherwise.
    """
    page_lists = page_features.withColumn("pages", lit(0))
    cooccurrences = count_cooccurrences(page_features, known, "page")
    if cooccurrences.profiles is None:
        return page_lists, stage(cooccurrences.pairs)
    shared_list_id = expr("-1 - profile AS list")
    page_counts = page_features.groupBy("list").agg(F.count("*").alias("pages"))
    profiles = stage(cooccurrences.profiles.join(page_counts, "list"))
    shared_lists = salted_join(page_features, profiles, "list").groupBy(
        "page", shared_list_id
    )
    return (
        page_lists.unionByName(shared_lists.agg(F.min("pages").alias("pages"))),
        stage(
            cooccurrences.pairs.union(
                cooccurrences.by_profile.select(shared_list_id, "item", "count")
            )
        ),
    )


def _get_max_pairs_per_page(pairs: DataFrame) -> int:
    return pairs.groupBy("page").count().agg(F.max("count")).first()[0] or 0


def evaluate(
    suggestions: DataFrame,
    known: DataFrame,
    held_out: DataFrame,
    count: int,
    excluded: DataFrame | None = None,
) -> Evaluation:
    """Count the `held_out` pairs recovered by the suggestions and by a popularity baseline.

    The baseline takes the `count` most popular items that are neither `known` nor `excluded` for a
    page. It is never materialized: its rank cutoff is `count` plus the number of items it skips.
    """
    known = known.select("page", "item")
    held_out = held_out.select("page", "item")
    ineligible = known if excluded is None else known.union(excluded)
    ranks = add_row_numbers(
        known.groupBy("item").count(), [desc("count"), "item"], "rank"
    ).rows
    ranks = stage(
        ranks.filter(col("rank") < count + _get_max_pairs_per_page(ineligible)).drop(
            "count"
        )
    )
    ineligible = salted_join(ineligible, ranks, "item")
    skip_counts = (
        position_in_group(ineligible.select("page", "rank"), ["page"], ["rank"])
        .filter(col("rank") - col("position") < count)
        .groupBy("page")
        .agg(F.count("*").alias("skipped"))
    )
    ranked = salted_join(
        salted_join(held_out, ranks, "item"), skip_counts, "page", "left"
    )
    baseline_hits = ranked.filter(col("rank") < count + zeroifnull("skipped"))
    hits = count_intersection(held_out, suggestions.select("page", "item"))
    return Evaluation(held_out.count(), hits, baseline_hits.count())
