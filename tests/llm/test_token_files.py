"""Tests that token ids match the reference tokenizer and round-trip through files in order."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.orc
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, create_df, to_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    get_reference_token_ids,
    generate_text,
)
from tripleloom.llm import queries
from tripleloom.llm.token_files import read_token_files, write_token_files
from tripleloom.llm.tokens import Tokenizer
from tripleloom.session import clone_session


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load(queries.BYTE_VOCABULARY, by_word=True)


@pytest.mark.parametrize("by_word", [True, False])
@pytest.mark.parametrize(
    "vocabulary", [queries.BYTE_VOCABULARY, queries.WORD_VOCABULARY]
)
def test_cached_word_encoding_matches_full_text_encoding(vocabulary, by_word):
    encoder = Tokenizer.load(vocabulary, by_word=by_word)
    rng = random.Random(0)
    fragments = [
        *"aB1.,'é語🙂\x00\n\t\u00a0\u2003\u3000\u0301\u0085",
        " ",
        "\n",
        "'s",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)
    ]
    shared_prefix_texts = [
        f"a {'b' * n}{suffix}"
        for n in range(20, 26)
        for suffix in ("", "c", "d", "\x00")
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *shared_prefix_texts]
    expected = [get_reference_token_ids(encoder, text) for text in texts]
    for _ in range(2):
        assert encoder.encode(pa.array(texts)).as_lists().to_pylist() == expected


def test_edge_case_documents_round_trip_in_doc_id_order(strained, tokenizer, tmp_path):
    rows = [
        *((100 - 7 * i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
        (5, "same"),
        (5, "same"),
    ]
    input_rows = [(doc_id, text, "x", 1) for doc_id, text in [*rows, (None, "no id")]]
    docs_df = create_df(
        strained, input_rows, f"{DOCUMENT_SCHEMA}, ids string, shard int"
    )
    write_token_files(docs_df, f"{tmp_path}/ids", tokenizer, end_id=7)

    sorted_rows = [(None, "no id"), *sorted(rows)]
    token_ids = [
        [*get_reference_token_ids(tokenizer, text), 7] for _, text in sorted_rows
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(sorted_rows, offsets, token_ids)
    ]
    assert_same_rows(read_token_files(strained, f"{tmp_path}/ids"), expected)
    files = sorted(tmp_path.glob("ids/*.orc"))
    stored_doc_ids = [
        doc_id
        for file in files
        for doc_id in pyarrow.orc.read_table(file)[0].to_pylist()
    ]
    assert len(files) > 1 and stored_doc_ids == [doc_id for doc_id, _ in sorted_rows]


def test_stripes_are_read_in_parallel_and_pruned_by_id(spark, tokenizer, tmp_path):
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.maxPartitionBytes": "64k",
    }
    session = clone_session(spark, settings)
    path = f"{tmp_path}/ids"
    docs_df = create_df(
        session, ((2 * i, generate_text(i, 20)) for i in range(12_000)), DOCUMENT_SCHEMA
    )
    write_token_files(docs_df, path, tokenizer, end_id=0, stripe_bytes=200 << 10)
    (file,) = tmp_path.glob("ids/*.orc")
    assert pyarrow.orc.ORCFile(file).nstripes > 2
    partition_ids_df = (
        read_token_files(session, path).selectExpr("spark_partition_id()").distinct()
    )
    assert partition_ids_df.count() > 2

    def count_scanned_rows(doc_id: int) -> int:
        no_aqe_session = clone_session(session, {"spark.sql.adaptive.enabled": "false"})
        lookup_df = read_token_files(no_aqe_session, path).filter(f"doc_id = {doc_id}")
        assert len(lookup_df.collect()) == 1 - doc_id % 2
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(9000) <= 1000
    # This id is within a row group's min/max range, so only the Bloom filter can prune it.
    assert count_scanned_rows(9001) == 0


def test_empty_incomplete_and_existing_output_directories(spark, tokenizer, tmp_path):
    write_token_files(documents(spark, []), f"{tmp_path}/ids", tokenizer, end_id=0)
    assert to_sorted_rows(read_token_files(spark, f"{tmp_path}/ids")) == []
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, ["a"]), f"{tmp_path}/ids", tokenizer, end_id=0
        )
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))


def test_report_includes_checksum_for_every_document(spark, tokenizer, small_dir):
    docs = to_sorted_rows(
        pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    token_ids = [
        np.array([*get_reference_token_ids(tokenizer, text), 0], "<u4")
        for _, text in docs
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc[0], offset, len(ids), zlib.crc32(ids))
        for doc, offset, ids in zip(docs, offsets, token_ids)
    ]
    assert_same_rows(queries.token_files(spark, small_dir), expected)
