"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. `sf_dir`
is the directory containing `documents.parquet` and `benchmark.parquet`. All stages except the last
preserve the input columns, including extra columns of any name. Every stage processes texts without
truncation and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tripleloom.llm.decontamination import drop_contaminated
from tripleloom.llm.language import filter_by_language, train_language_models
from tripleloom.llm.line_dedup import dedup_lines
from tripleloom.llm.queries import pieces_with_digests, read_table
from tripleloom.llm.simhash import drop_near_duplicates
from tripleloom.session import build_session
from tripleloom.sources.files import Files
from tripleloom.sources.scratch import scratch_path, temporary_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on the labelled documents and drop texts that match none of them.

    Null texts, texts without letters and texts that score about equally for two languages are also
    dropped. Unlabelled documents can still pass. Duplicate rows are evaluated independently.
    """
    return filter_by_language(docs, train_language_models(docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many documents and recompute `n_chars`.

    A shared line is kept only in the last document containing it. No rows are dropped, even if
    their text becomes empty, and null texts stay null. Rows with the same id count as one document.
    """
    updated_document = (
        col("document")
        .withField("text", col("kept_text"))
        .withField("n_chars", length("kept_text").cast("long"))
    )
    return (
        dedup_lines(docs)
        .select(updated_document.alias("document"))
        .select("document.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Null texts and texts without words form one cluster. Rows with the same id are kept or dropped
    together, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts never match and are kept. Duplicate rows are evaluated independently.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into sequences of 2,048 tokens.

    A null or empty text yields only the EOS token. Every row is packed, including duplicates.
    """
    return pieces_with_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        path = scratch_path(spark, stage_name)
        with temporary_scratch(spark):
            stage_fn(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "input", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the placed pieces and their token ids"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    Files(spark).require_absent([args.output])
    run(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
