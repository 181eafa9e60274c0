"""Pack tokenized documents into fixed-length training sequences with little padding.

A document is split only if it exceeds the context window. Spark counts the chunks of each length,
and `packing_plan` turns that histogram into layouts. A range sort then assigns row numbers, no
matter how many chunks share a length, and the row number alone determines a chunk's slot.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tripleloom.llm.arrays import Ragged, concat_ranges
from tripleloom.llm.packing_plan import Layout, plan_layouts
from tripleloom.llm.tasks import slice_batches, map_batches
from tripleloom.llm.tokens import Tokenizer
from tripleloom.operators.ordering import add_row_numbers
from tripleloom.sources.scratch import stage


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    window: int = 2048,
    depth: int = 3,
) -> DataFrame:
    """Return (doc_id, start, length, doc_tokens, ids, sequence_id, offset) per document chunk.

    Each `text` is tokenized and `end_id` is appended. A chunk holds `length` tokens from `start`,
    stored as binary `ids` of type `tokenizer.id_type`, and begins at `offset` in its sequence.
    Sequences are numbered from 0 and filled contiguously from offset 0. `depth` limits how many
    chunks the least squares step may combine; remaining chunks are packed with no depth limit.

    Null or empty text yields only `end_id`. Every row is packed, even if its id is null or
    duplicated. Chunks of equal length are assigned in `doc_id` order. Other columns are ignored,
    and empty input gives empty output.
    """
    if min(window, depth) < 1:
        raise ValueError("window and depth must be at least 1")
    raw_chunks = _chunk_documents(docs, tokenizer, end_id, window)
    chunks = stage(raw_chunks.withColumn("piece", monotonically_increasing_id()))
    # Collects at most `window` rows.
    histogram = dict(chunks.groupBy("length").count().collect())
    sort_columns = ["length", "doc_id", "start", "piece"]
    numbered = add_row_numbers(chunks.select(sort_columns), sort_columns, "number").rows
    assignments = _place(
        numbered.select("piece", "number"), plan_layouts(histogram, window, depth)
    )
    return chunks.join(assignments, "piece").drop("piece")


def assemble_sequences(
    chunks: DataFrame, tokenizer: Tokenizer, pad_id: int, window: int = 2048
) -> DataFrame:
    """Concatenate `pack_documents` chunks into (sequence_id, n_tokens, doc_ids, offsets, ids).

    `offsets` holds each chunk's start position, for attention masks. `ids` is padded to `window`
    unless `n_tokens` is a power of two.
    """
    bytes_per_token = tokenizer.id_type.itemsize
    pad_hex = np.array(pad_id, tokenizer.id_type).tobytes().hex()
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concat_expr = "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids))"
    size_expr = (
        f"int(if(bit_count(n_tokens) = 1, n_tokens, {window}) * {bytes_per_token})"
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            f"rpad({concat_expr}, {size_expr}, X'{pad_hex}') AS ids",
        )
    )


def _chunk_documents(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, window: int
) -> DataFrame:
    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids = tokenizer.encode(batch["text"]).with_last(end_id)
            chunk_counts = -(-ids.lengths // window)
            doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * window
            chunks = Ragged(
                ids.values,
                np.append(ids.offsets[doc_indices] + starts, len(ids.values)),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": chunks.lengths,
                    "doc_tokens": ids.lengths[doc_indices],
                    "ids": chunks.as_binaries(),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(texts, tokenize_and_chunk, schema)


def _place(numbered: DataFrame, layouts: list[Layout]) -> DataFrame:
    """Return (piece, sequence_id, offset). Each layout run covers a contiguous row number range."""
    runs, first_sequence = [], 0
    for layout in layouts:
        first_offset = 0
        for length, copies in layout.runs:
            runs.append((length, first_sequence, first_offset, copies, layout.repeat))
            first_offset += length * copies
        first_sequence += layout.repeat
    lengths, sequences, offsets, copies, repeats = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    run_starts = np.cumsum(copies * repeats) - copies * repeats

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_numbers = batch["number"].to_numpy()
            run_index = np.searchsorted(run_starts, row_numbers, "right") - 1
            repeat_index, copy_index = np.divmod(
                row_numbers - run_starts[run_index], copies[run_index]
            )
            yield pa.record_batch(
                {
                    "piece": batch["piece"],
                    "sequence_id": sequences[run_index] + repeat_index,
                    "offset": offsets[run_index] + copy_index * lengths[run_index],
                }
            )

    return map_batches(
        numbered, assign_slots, "piece long, sequence_id long, offset long"
    )
