"""ORC storage for token ids, with stripe-by-stripe reads and pruning by document id.

A directory contains one file per `doc_id` range and a `_shards.json` manifest, which is written
last and records each file's token count. ORC stores the ids as one run-length encoded integer
stream. Each stripe has a row index with the min/max document id of every row group, and a Bloom
filter on those ids. A point lookup therefore decodes one row group, and a miss usually none.

Texts are sorted in a single shuffle and tokenized afterwards, so token ids are never shuffled.
"""

import json
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64

from tripleloom.llm.arrays import Ragged
from tripleloom.llm.tasks import slice_batches, map_batches
from tripleloom.llm.tokens import Tokenizer
from tripleloom.sources.files import Files

_MANIFEST = "_shards.json"
_ENCODED_SCHEMA = "doc_id long, shard_start long, n_tokens long, ids array<int>"
_STORED_SCHEMA = f"{_ENCODED_SCHEMA}, shard int"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int,
    stripe_bytes: int = 32 << 20,
    rows_per_group: int = 1000,
) -> None:
    """Tokenize each (doc_id, text) row, append `end_id` and write to the new directory `path`.

    A null or empty text produces only the end id. Every row is written: null ids sort first, and
    rows with the same id are ordered by text hash. Other columns are ignored. Empty input produces
    an empty dataset.
    """
    spark = docs.sparkSession
    files = Files(spark)
    files.require_absent([path])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in slice_batches(batches):
            ids = tokenizer.encode(batch["text"])
            ids = Ragged(ids.values.astype(np.int32), ids.offsets).with_last(end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard_start": token_offset + ids.offsets[:-1],
                    "n_tokens": ids.lengths,
                    "ids": ids.as_lists(),
                }
            )
            token_offset += len(ids.values)

    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), "text")
    ordered = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    options = {
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": min(rows_per_group, 5000),
        "orc.create.index": True,
        "orc.row.index.stride": rows_per_group,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded = map_batches(ordered, encode, _ENCODED_SCHEMA).withColumn(
        "shard", spark_partition_id()
    )
    encoded.write.options(**options).orc(path, compression="zstd")

    sizes = (
        spark.read.schema(_STORED_SCHEMA)
        .orc(path)
        .groupBy("shard")
        .sum("n_tokens")
        .collect()
    )
    files.create(
        f"{path}/{_MANIFEST}", json.dumps({"end_id": end_id, "shards": sorted(sizes)})
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids), where `start` is the document's global token offset.

    Filters on `doc_id` are pushed down to the ORC indexes. Raises FileNotFoundError if the write
    did not complete.
    """
    files = Files(spark)
    if not files.exists(f"{path}/{_MANIFEST}"):
        raise FileNotFoundError(f"{path} holds no finished token files")
    sizes = dict(json.loads(files.read(f"{path}/{_MANIFEST}"))["shards"])
    offsets = list(accumulate(sizes.values(), initial=0))[:-1]
    shards = pa.table(
        {
            "shard": pa.array(list(sizes), pa.int32()),
            "before": pa.array(offsets, pa.int64()),
        }
    )
    # Safe to broadcast: 12 bytes per file is less than the file listing needed to plan the scan.
    shard_offsets = broadcast(spark.createDataFrame(shards))
    return (
        spark.read.schema(_STORED_SCHEMA)
        .orc(path)
        .join(shard_offsets, "shard")
        .selectExpr("doc_id", "before + shard_start AS start", "n_tokens", "ids")
    )
