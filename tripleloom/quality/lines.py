"""Pre-import quality reports on raw lines and triples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    struct,
    when,
)

from tripleloom.functions.ntriples import IRI
from tripleloom.operators.frames import task_group, totals_for
from tripleloom.operators.triples import classify_lines, quarantined
from tripleloom.vocabulary import DUMPS

ALL_DUMPS = "all"
# 2^14 registers: 16 KB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14


def count_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return (dump, value, reason, copies) for each distinct malformed line."""
    malformed = quarantined(classify_lines(lines))
    return malformed.groupBy(malformed.columns).agg(count("*").alias("copies"))


def profile_predicates(triples: DataFrame) -> DataFrame:
    """Return exact counts and the most frequent object per dump, predicate and object kind.

    Subjects and objects are counted in one aggregation, so the dumps are parsed once.
    """
    group_keys = ["dump", "predicate", "object_kind"]
    terms = triples.select(
        *group_keys, posexplode(array("subject", "object")).alias("side", "term")
    )
    term_counts = terms.groupBy(*group_keys, "side", "term").agg(
        count("*").alias("uses")
    )
    is_object = col("side") == 1
    object_frequency = when(is_object, col("uses"))
    return term_counts.groupBy(group_keys).agg(
        F.sum(object_frequency).alias("triples"),
        count_if(~is_object).alias("subjects"),
        count_if(is_object).alias("objects"),
        F.min(when(is_object, struct(-col("uses"), "term")))["term"].alias(
            "top_object"
        ),
        F.max(object_frequency).alias("top_object_triples"),
    )


def estimate_distinct_terms(triples: DataFrame) -> DataFrame:
    """Estimate distinct subject and IRI object counts, per dump and overall, in a single scan.

    Only HyperLogLog sketches are shuffled, and the total is the union of the dumps' sketches.
    """
    iri_object = when(col("object_kind") == IRI, col("object"))
    sketches = triples.groupBy("dump", task_group()).agg(
        count("*").alias("triples"),
        hll_sketch_agg("subject", _SKETCH_BITS).alias("subjects"),
        hll_sketch_agg(iri_object, _SKETCH_BITS).alias("iri_objects"),
    )
    estimates = (
        sketches.withColumn("dump", explode(array("dump", lit(ALL_DUMPS))))
        .groupBy("dump")
        .agg(
            F.sum("triples").alias("triples"),
            hll_sketch_estimate(hll_union_agg("subjects")).alias("subjects"),
            hll_sketch_estimate(hll_union_agg("iri_objects")).alias("iri_objects"),
        )
    )
    return totals_for("dump", (*DUMPS, ALL_DUMPS), estimates)
