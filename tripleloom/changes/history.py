"""Validity periods of triples, for point-in-time reconstruction of the graph."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from tripleloom.changes.feed import ADD, TRIPLE_KEY
from tripleloom.changes.triple_store import build_triple_key
from tripleloom.operators.ordering import with_neighbour
from tripleloom.sources.scratch import stage

_PERIOD_START_COLUMNS = ("opened_by", "valid_from")


def build_validity_periods(release: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per triple and validity period. `changes` must be deduplicated.

    Triples in the release are valid from the start, so their first period has no opening change.
    No step collects all of a triple's changes in one task, so hot keys do not cause skew.
    """
    events = changes.select(
        build_triple_key(),
        struct("changed_at", "change_id").alias("change"),
        (col("op") == ADD).alias("adds"),
    )
    # Repeating the previous operation is a no-op. The remaining changes alternate add and remove.
    events = with_neighbour(
        stage(events), "triple", ["change"], -1, {"earlier": "adds"}
    )
    transitions = events.filter("NOT adds <=> earlier")
    transitions = with_neighbour(
        transitions, "triple", ["change"], 1, {"following": "change"}
    )
    is_add, change = col("adds"), col("change")
    opening = when(is_add, change)
    closing = when(is_add, col("following")).otherwise(change)
    bounds = {
        "opened_by": opening["change_id"],
        "valid_from": opening["changed_at"],
        "closed_by": closing["change_id"],
        "valid_to": closing["changed_at"],
    }
    periods = transitions.withColumns({**bounds, "is_first": col("earlier").isNull()})
    periods = stage(
        periods.filter("is_first OR adds").select("triple.*", *bounds, "is_first")
    )

    # Only the effect of a triple's first change depends on whether it is in the release. A single
    # aggregation checks that and deduplicates the release, so the release is shuffled only once.
    in_release = col("released")
    first_periods = (
        release.select(*TRIPLE_KEY, lit(True).alias("released"))
        .unionByName(periods.filter("is_first"), allowMissingColumns=True)
        .groupBy(*TRIPLE_KEY)
        .agg(
            *(F.max(name).alias(name) for name in bounds),
            bool_or(in_release).alias("released")
        )
        .filter(in_release | col("opened_by").isNotNull())
        .withColumns(
            {
                name: when(in_release.isNull(), col(name))
                for name in _PERIOD_START_COLUMNS
            }
        )
        .drop("released")
    )
    return first_periods.unionByName(periods.filter("NOT is_first").drop("is_first"))


def triples_as_of(periods: DataFrame, as_of: datetime) -> DataFrame:
    """Return the triples present after applying all changes up to and including `as_of`."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= as_of)
    not_ended = col("valid_to").isNull() | (col("valid_to") > as_of)
    return periods.filter(has_started & not_ended).select(*TRIPLE_KEY)
