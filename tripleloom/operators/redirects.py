"""Resolve redirects (aliases and former names of pages) to their final targets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from tripleloom.operators.skew import Sampler, salted_join, salted_joins
from tripleloom.sources.scratch import Staged, stage
from tripleloom.vocabulary import HAS_LINK

RESOLVED = "resolved"
BROKEN = "broken"
LOOP = "loop"


def follow_redirects(redirects: DataFrame, pages: DataFrame) -> DataFrame:
    """Return (uri, targets, next_uri, final_uri, hops, status) for each start_uri in `redirects`.

    A URI with multiple targets follows the smallest. Its chain is resolved if it ends at a `uri` in
    `pages`, broken if it ends elsewhere, and a loop if it never terminates.

    Pointer jumping doubles the distance covered in each iteration, so a million hops take twenty
    iterations. Once an iteration completes no new chain, all remaining chains lead into cycles.
    """
    next_hops = stage(
        redirects.groupBy(col("start_uri").alias("uri")).agg(
            count_distinct("end_uri").alias("targets"),
            F.min("end_uri").alias("next_uri"),
        )
    )
    chains = next_hops.selectExpr(
        "uri", "next_uri AS final_uri", "1L AS hops", "false AS ended"
    )
    metrics = {"ended": count_if("ended"), "names": count("*")}
    prev_ended_count, prev_staged = 0, None
    while True:
        successors = chains.toDF(
            "final_uri", "further_uri", "further_hops", "further_ended"
        )
        extended = salted_join(
            chains.filter("NOT ended"), successors, "final_uri", "left"
        ).selectExpr(
            "uri",
            "coalesce(further_uri, final_uri) AS final_uri",
            "hops + zeroifnull(further_hops) AS hops",
            "further_ended IS NOT FALSE AS ended",
        )
        staged = Staged(chains.filter("ended").unionByName(extended), **metrics)
        if prev_staged:
            prev_staged.discard()
        chains, prev_staged = staged.rows, staged
        if staged.measured["ended"] in (prev_ended_count, staged.measured["names"]):
            break
        prev_ended_count = staged.measured["ended"]

    page_lookup = pages.selectExpr("uri AS final_uri", "true AS is_page")
    final_targets = salted_join(
        chains.filter("ended"), page_lookup, "final_uri", "left"
    )
    status = when(col("is_page"), RESOLVED).when(col("ended"), BROKEN).otherwise(LOOP)
    return next_hops.join(final_targets, "uri", "left").select(
        *next_hops.columns, "final_uri", col("hops").cast("int"), status.alias("status")
    )


def redirected_links(
    links: DataFrame,
    pages: DataFrame,
    targets: DataFrame,
    sample: Sampler | None = None,
) -> DataFrame:
    """Return the links (start_uri, end_uri) between `pages` (uri, id) after redirecting end_uri.

    `stated_uri` is the original end_uri. A link's `outcome` is 'direct', 'moved' (redirected from
    one page to another) or 'recovered' (redirected from a URI that is not a page). Redirects are
    merged into the lookup table, so they add no extra joins on the links.
    """
    resolved = targets.filter(col("status") == RESOLVED).select(
        "uri", "final_uri", "hops"
    )
    uri_mapping = pages.join(resolved, "uri", "full").selectExpr(
        "uri AS end_uri",
        "coalesce(final_uri, uri) AS final_uri",
        "zeroifnull(hops) AS hops",
        "if(hops IS NULL, 'direct', if(id IS NULL, 'recovered', 'moved')) AS outcome",
    )
    final_ids = pages.selectExpr("uri AS final_uri", "id AS end_id")
    end_lookup = salted_join(stage(uri_mapping), final_ids, "final_uri")
    lookups = {
        "start_uri": pages.selectExpr("uri AS start_uri", "id AS start_id"),
        "end_uri": stage(end_lookup),
    }
    return salted_joins(links, lookups, sample=sample).selectExpr(
        "start_id",
        "end_id",
        f"'{HAS_LINK}' AS type",
        "start_uri",
        "final_uri AS end_uri",
        "end_uri AS stated_uri",
        "hops",
        "outcome",
    )
