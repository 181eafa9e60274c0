"""Remove lines that many documents share, with built-in functions only.

Only the 128-bit hashes of long lines are shuffled. They are partitioned by range and sorted by
document and position, so one pass over the sorted stream meets each line's first holder before all
others. The verdicts come back as one compressed bitmap for each document that loses a line.

The range of a very common hash is cut by document, so no task gets a line that is everywhere. Such
hashes are spotted in a sample, and their holders are then counted exactly.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    desc_nulls_last,
    expr,
    getbit,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    shiftright,
    size,
    split,
    struct,
    translate,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tripleloom.operators.screening import KeySet
from tripleloom.operators.sizes import is_broadcastable
from tripleloom.session import shuffle_partitions
from tripleloom.sources.scratch import Staged, stage

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
# A hash is common from this part of an average partition on, and is then sampled this often.
_HOT_HASHES_PER_PARTITION = 2
_SAMPLES_PER_HOT_HASH = 50


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """(doc_id, text_hash, keep) for each (doc_id, text) that loses a line.

    A line's key is the line without ASCII white space at its ends and with A-Z in lower case. A key
    of at least `min_chars` code points that at least `min_docs` documents hold stays only in the
    one with the largest id, however often it stands there.

    `keep` maps n to 64 bits for the lines from 64 n on, lowest bit first, in which 1 means that the
    line stays. Words of all ones are left out. `text_hash` ties the bitmap to its text.
    """
    occurrences = Staged(_line_occurrences(docs, min_chars), lines=count("*"))
    common = _find_hot_hashes(occurrences.rows, occurrences.measured["lines"])
    is_common = col("holders").isNotNull()
    latest_first = desc_nulls_last("doc_id")
    run = Window.partitionBy("hash", "band")
    streamed = (
        occurrences.rows.join(broadcast(common), "hash", "left")
        .withColumn("band", when(is_common, col("doc_id")))
        .repartitionByRange("hash", "band")
        .sortWithinPartitions("hash", "band", latest_first, "line")
        .withColumn("place", dense_rank().over(run.orderBy(latest_first)))
        .withColumn("places", F.max("place").over(run))
    )
    is_first = when(is_common, expr("doc_id <=> owner")).otherwise(col("place") == 1)
    return (
        streamed.filter(~is_first & (coalesce("holders", "places") >= min_docs))
        .groupBy("doc_id", "text_hash", shiftright("line", 6).alias("word"))
        .agg(expr("~bit_or(shiftleft(1L, line % 64)) AS bits"))
        .groupBy("doc_id", "text_hash")
        .agg(
            expr(
                "map_from_entries(sort_array(collect_list(struct(word, bits)))) AS keep"
            )
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """(document, n_lines, n_dropped, kept_text): each row as a struct, and what stays of its text.

    A null or empty text is one empty line, and is kept as it is unless that line goes.
    """
    lines = _lines(col("document.text"))

    def stays(_: Column, line: Column) -> Column:
        word = try_element_at("keep", shiftright(line, 6))
        return getbit(coalesce(word, lit(-1)), line % 64) == 1

    dropped = expr("aggregate(map_values(keep), 0L, (n, bits) -> n + bit_count(~bits))")
    kept = when(col("keep").isNotNull(), array_join(F.filter(lines, stays), "\n"))
    return _join_bitmaps(docs, bitmaps).select(
        "document",
        size(lines).cast("long").alias("n_lines"),
        zeroifnull(dropped).alias("n_dropped"),
        kept.otherwise(col("document.text")).alias("kept_text"),
    )


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """`apply_bitmaps` with the documents' own `keep_bitmaps`: one row for each row of `docs`.

    Rows that share an id count as one document, and a null id is the smallest. Other columns, of
    any name, travel inside `document`. A table without rows gives none.
    """
    return apply_bitmaps(docs, stage(build_keep_bitmaps(docs, min_chars, min_docs)))


def _join_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """(document, keep). Hardly any text that has no bitmap is shuffled to find that out."""
    whole = docs.select(struct("*").alias("document"), "doc_id")
    is_its = expr("document.doc_id <=> doc_id AND xxhash64(document.text) = text_hash")

    def joined(rows: DataFrame) -> DataFrame:
        return (
            rows.select("document")
            .join(bitmaps, is_its, "left")
            .select("document", "keep")
        )

    if is_broadcastable(bitmaps):
        return joined(whole)
    suspects, intact = KeySet(bitmaps, "doc_id").split(whole)
    return joined(suspects).unionByName(
        intact.select("document"), allowMissingColumns=True
    )


def _lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n", -1)


def _line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """(hash, doc_id, text_hash, line) of the lines that are long enough to go."""
    key = col("key")
    # `lower` is much the faster, but knows more letters than A-Z.
    lowered = when(col("chars") == octet_length(key), lower(key)).otherwise(
        translate(key, string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
        .select(
            "doc_id", "text_hash", posexplode(_lines(col("text"))).alias("line", "key")
        )
        .withColumn("key", btrim(key, lit(_ASCII_WHITESPACE)))
        .withColumn("chars", length(key))
        .filter(col("chars") >= min_chars)
        .select(unhex(md5(lowered)).alias("hash"), "doc_id", "text_hash", "line")
    )


def _find_hot_hashes(occurrences: DataFrame, lines: int) -> DataFrame:
    """(hash, owner, holders), for at most two hashes per partition.

    The sample only steers: a hash that it misses gets the same verdict from the sorted stream.
    """
    most = _HOT_HASHES_PER_PARTITION * shuffle_partitions(occurrences.sparkSession)
    suspects = (
        occurrences.sample(
            min(1.0, _SAMPLES_PER_HOT_HASH * most / max(lines, 1)), seed=0
        )
        .groupBy("hash")
        .count()
        .filter(col("count") >= _SAMPLES_PER_HOT_HASH)
        .orderBy(desc("count"), "hash")
        .limit(most)
    )
    return stage(
        occurrences.join(broadcast(suspects), "hash", "left_semi")
        .select("hash", "doc_id")
        .distinct()
        .groupBy("hash")
        .agg(F.max("doc_id").alias("owner"), count("*").alias("holders"))
    )
