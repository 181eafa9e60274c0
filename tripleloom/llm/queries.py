"""Auditable reports that run each operator over full tables with its production settings.

The functions take a SparkSession and a directory of Parquet tables: `documents`, `benchmark`,
`labels`, `embeddings` and `pages`. Large outputs, such as ids and texts, are reported as digests.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    expr,
    length,
    sort_array,
    struct,
    when,
)

from tripleloom.llm import chat, vector_search
from tripleloom.llm.arrays import Ragged
from tripleloom.llm.decontamination import find_contamination
from tripleloom.llm.extraction import extract_main_text, train_block_tree
from tripleloom.llm.html_examples import generate_example_pages
from tripleloom.llm.kneser_ney import train_ngram_model
from tripleloom.llm.language import identify_languages, train_language_models
from tripleloom.llm.line_dedup import dedup_lines
from tripleloom.llm.packing import pack_documents
from tripleloom.llm.quality import compute_perplexities, with_keep_flag
from tripleloom.llm.simhash import find_near_duplicate_groups
from tripleloom.llm.token_files import read_token_files, write_token_files
from tripleloom.llm.tokens import Tokenizer
from tripleloom.operators.screening import KeySet
from tripleloom.sources.scratch import scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as ORC token files, read them back and summarize each document."""
    path = scratch_path(spark, "tokens")
    tokenizer = Tokenizer.load(BYTE_VOCABULARY, by_word=True)
    write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer, end_id=0
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", _ids_crc32()
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words and test items each document shares with the benchmark."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    return pieces_with_digests(read_table(spark, data_dir, "documents")).drop("ids")


def pieces_with_digests(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 2,048-token sequences and return pieces with 16-bit `ids` and a checksum."""
    tokenizer = Tokenizer.load(WORD_VOCABULARY, by_word=True)
    checksum = _ids_crc32(tokenizer.id_type)
    return pack_documents(docs, tokenizer, end_id=1).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors of every fiftieth embedding by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector_search.quantize("embedding", 256).alias("vector")
    )
    return vector_search.top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% `held_out` split from training."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 4 <=> 2 AS held_out"
    )
    models = train_language_models(docs.filter("NOT held_out"))
    return identify_languages(docs.drop("lang"), models).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's boilerplate line count and a digest of the remaining lines."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).selectExpr(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        "sha2(coalesce(kept_text, ''), 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity and flag the best 90% in each language.

    The model is trained on all documents that are labeled high quality and not labeled toxic.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    good_labels = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND NOT toxic <=> 1"
    )
    training_docs = KeySet(good_labels, "doc_id").rows_in(docs)
    model = train_ngram_model(
        training_docs, Tokenizer.load(BYTE_VOCABULARY, by_word=True)
    )
    return with_keep_flag(compute_perplexities(docs, model))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as examples, parse them back and hash the turns and trainable text.

    Each digest covers a whole conversation, so the conversation must fit in a single row.
    """
    examples = chat.build_prefix_examples(conversations).select(
        "conv_id",
        length("text").alias("chars"),
        when(col("is_whole"), struct("part", "text")).alias("whole"),
        when(
            expr("loss_end > loss_start"),
            struct("example", chat.extract_trainable_text().alias("text")),
        ).alias("reply"),
    )

    def concat_sorted_text(column: str) -> Column:
        return array_join(sort_array(collect_list(column))["text"], "")

    aggregated = examples.groupBy("conv_id").agg(
        chat.parse_turns(concat_sorted_text("whole")).alias("turns"),
        concat_sorted_text("reply").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    turns_sql = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return aggregated.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({turns_sql}, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping menus, ads and comments."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(
        pages, train_block_tree(generate_example_pages(spark))
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def _ids_crc32(packed_dtype: np.dtype | None = None) -> Column:
    """Compute the CRC-32 of `ids` (an array or packed bytes) as little-endian 32-bit integers."""

    @arrow_udf("long")
    def ids_crc32(ids: pa.Array) -> pa.Array:
        if packed_dtype is None:
            rows = Ragged.of_lists(ids).rows()
        else:
            rows = (row.view(packed_dtype) for row in Ragged.of_bytes(ids).rows())
        return pa.array([zlib.crc32(row.astype("<u4")) for row in rows], pa.int64())

    return ids_crc32("ids").alias("ids_crc32")
