"""Co-citation analysis: find pages that are linked from the same source pages.

Generating all pairs of a page's link targets is quadratic in the length of its adjacency list, so
only short lists are paired directly. Two properties of long lists keep the result exact:

* Pages on exactly the same long lists (a profile) are interchangeable with respect to those lists.
  Overlaps are only needed between profiles, and only a profile's first few pages can win a tie.
* If two profiles share two lists, at least one of them is the longest list of neither profile. A
  profile's longest list is therefore never paired; a single lookup checks whether it is shared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tripleloom.graph import KnowledgeGraph
from tripleloom.operators.ordering import top_per_group
from tripleloom.operators.relationships import (
    join_endpoint_attributes,
    symmetrize_edges,
)
from tripleloom.operators.sets import Profiles, profiles
from tripleloom.operators.skew import rows_per_tile, salted_join, tiled_join
from tripleloom.session import run_concurrently
from tripleloom.sources.scratch import stage

_PROFILE_PAIR = ["low_profile", "high_profile"]


def co_cited_pages(
    graph: KnowledgeGraph, count: int = 5, short_list_limit: int = 64
) -> DataFrame:
    """Return each page's top `count` co-cited pages, requiring at least two shared sources.

    `short_list_limit` only selects how a list is processed; it does not affect the result.
    """
    lengths = stage(graph.out_links().filter("out_links > 1").toDF("list", "length"))
    list_entries = stage(salted_join(graph.links.toDF("list", "page"), lengths, "list"))
    short_list_limit, long_list_profiles = _split_lists_by_length(
        list_entries, lengths, short_list_limit
    )
    short_pairs = _generate_short_list_pairs(
        list_entries.filter(col("length") <= short_list_limit), long_list_profiles
    )
    required_pairs = short_pairs.select(_PROFILE_PAIR).dropna()
    overlaps = _count_profile_overlaps(long_list_profiles, lengths, required_pairs)

    combined_counts = salted_join(short_pairs, overlaps, _PROFILE_PAIR, "left").select(
        "src", "dst", (col("short_lists") + zeroifnull("long_lists")).alias("shared")
    )
    cocitations = (
        symmetrize_edges(combined_counts.filter("shared > 1"))
        .unionByName(_get_top_pairs_by_long_lists(long_list_profiles, overlaps, count))
        .groupBy("src", "dst")
        .agg(F.max("shared").alias("shared_sources"))
    )
    top_pairs = stage(
        top_per_group(cocitations, ["src"], [desc("shared_sources"), "dst"], count)
    )
    with_uris = graph.pages.with_uris(top_pairs, src="uri", dst="related_uri")
    return with_uris.select("uri", "position", "related_uri", "shared_sources")


def _split_lists_by_length(
    list_entries: DataFrame, lengths: DataFrame, short_list_limit: int
) -> tuple[int, Profiles]:
    """Return the maximum short-list length and the page profiles built from longer lists.

    Medium-length lists can fragment the pages of a very long list into many profiles, so the limit
    is increased while pairing the shorter lists directly remains cheaper.
    """
    while True:
        long_list_profiles = profiles(
            list_entries.filter(col("length") > short_list_limit), "page", "list"
        )
        next_limit = 4 * short_list_limit + 4
        profile_pair_counts = long_list_profiles.items.groupBy("list").agg(
            expr("pow(count(*), 2) AS pairs")
        )
        direct_pair_total = lengths.filter(col("length") <= next_limit).agg(
            expr("sum(pow(length, 2))")
        )
        (profile_cost,), (direct_cost,) = run_concurrently(
            list_entries.sparkSession,
            profile_pair_counts.agg(F.sum("pairs") - F.max("pairs")).first,
            direct_pair_total.first,
        )
        if (profile_cost or 0) <= max(
            direct_cost or 0, rows_per_tile(list_entries.sparkSession)
        ):
            return short_list_limit, long_list_profiles
        short_list_limit = next_limit


def _generate_short_list_pairs(
    list_entries: DataFrame, long_list_profiles: Profiles
) -> DataFrame:
    """Generate page pairs (src < dst) from short lists that could share at least two lists overall."""
    entries = sort_array(collect_list(struct("page", "profile"))).alias("entries")
    later_entries = F.slice("entries", col("place") + 2, size("entries"))
    both_on_long_lists = col("a.profile").isNotNull() & col("b.profile").isNotNull()
    return stage(
        salted_join(list_entries, long_list_profiles.owners, "page", "left")
        .groupBy("list")
        .agg(entries)
        .select("entries", posexplode("entries").alias("place", "a"))
        .select("a", explode(later_entries).alias("b"))
        .groupBy(
            col("a.page").alias("src"),
            col("b.page").alias("dst"),
            when(both_on_long_lists, least("a.profile", "b.profile")).alias(
                "low_profile"
            ),
            when(both_on_long_lists, greatest("a.profile", "b.profile")).alias(
                "high_profile"
            ),
        )
        .agg(F.count("*").alias("short_lists"))
        .filter("short_lists > 1 OR low_profile IS NOT NULL")
    )


def _count_profile_overlaps(
    long_list_profiles: Profiles, lengths: DataFrame, required_pairs: DataFrame
) -> DataFrame:
    """Count shared long lists for `required_pairs` and for all profile pairs sharing two or more."""
    lists = salted_join(
        long_list_profiles.items.select("profile", "list"), lengths, "list"
    )
    longest_lists = stage(
        lists.groupBy("profile").agg(expr("max(struct(length, list)) AS longest"))
    )
    other_lists = salted_join(
        long_list_profiles.items, longest_lists, "profile"
    ).filter("list <> longest.list")
    other_lists = stage(other_lists.select("list", "profile"))
    candidate_pairs = (
        tiled_join(
            other_lists.toDF("list", "src"), other_lists.toDF("list", "dst"), "list"
        )
        .filter("src <= dst")
        .unionByName(required_pairs.toDF("src", "dst"), allowMissingColumns=True)
        .groupBy("src", "dst")
        .agg(F.count("list").alias("paired"))
    )
    # The only shared list the self-join can miss is the shorter of the two profiles' longest lists.
    src_is_shorter = col("src_longest") <= col("dst_longest")
    lookups = join_endpoint_attributes(
        stage(candidate_pairs), longest_lists.withColumnRenamed("profile", "id")
    ).withColumns(
        {
            "list": least("src_longest", "dst_longest")["list"],
            "profile": when(src_is_shorter, col("dst")).otherwise(col("src")),
        }
    )
    shared_count = col("paired") + col("owners").isNotNull().cast("int")
    lookup_results = salted_join(
        lookups, long_list_profiles.items, ["profile", "list"], "left"
    )
    overlaps = lookup_results.filter(shared_count > 0).select(
        "src", "dst", shared_count
    )
    return stage(overlaps.toDF(*_PROFILE_PAIR, "long_lists"))


def _get_top_pairs_by_long_lists(
    long_list_profiles: Profiles, overlaps: DataFrame, count: int
) -> DataFrame:
    """Return (src, dst, shared) for each page's top co-cited pages, counting only long lists.

    Short lists can only increase these counts, so no other page that shares only long lists can
    outrank them. Keeps `count + 1` candidates because a page can match itself.
    """
    representatives = top_per_group(
        long_list_profiles.owners, ["profile"], ["page"], count + 1
    )
    profile_pairs = overlaps.filter("long_lists > 1").toDF("src", "dst", "shared")
    related_profiles = symmetrize_edges(profile_pairs).distinct()
    candidates = salted_join(
        related_profiles,
        representatives.select(col("profile").alias("dst"), "page"),
        "dst",
    )
    top_candidates = top_per_group(
        candidates, ["src"], [desc("shared"), "page"], count + 1
    ).select(col("src").alias("profile"), col("page").alias("dst"), "shared")
    pages = long_list_profiles.owners.withColumnRenamed("page", "src")
    return (
        salted_join(pages, top_candidates, "profile")
        .filter("src <> dst")
        .select("src", "dst", "shared")
    )
