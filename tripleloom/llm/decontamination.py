"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: A-Z are lowercased, and a word is a run
of digits, letters and non-ASCII characters. Every window of consecutive words (n-gram) in an item
is a pattern. Each document is scanned once, within its partition, and matches are mapped back to
offsets in the original text.

A benchmark too large for one automaton does not need a full corpus pass per automaton. Its window
hashes first prefilter the corpus to a few candidate texts, and the extra automata scan only those.
"""

import math
import string
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    md5,
    pmod,
    struct,
    xxhash64,
)

from tripleloom.llm.arrays import Ragged, concat_ranges
from tripleloom.llm.hashed import HashedTable
from tripleloom.llm.tasks import slice_batches, map_batches, with_arrow_columns
from tripleloom.operators.frames import union_all
from tripleloom.operators.skew import salted_join
from tripleloom.sources.scratch import Staged, stage

_SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, n_words: long>>"
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)
_SPACE = ord(" ")
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else _SPACE for byte in range(256)
).lower()
# Must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    automaton_bytes: int = 1 << 19,
    screen_windows: int = 1 << 23,
) -> DataFrame:
    """Annotate each document with the overlap between its `text` and `benchmark` (item_id, *fields).

    Each of `fields`, such as a question and its answer, is split into sliding windows of `window`
    words; a shorter field is a single window. These columns are added or overwritten:

    * `n_words`, `n_hit`: the total word count, and the number of words covered by a match.
    * `item_ids`: the ids of the items with a matching window, as sorted strings.
    * `spans`: each run of matched words, with code point offsets [`start`, `end`).

    Null or empty text has no words, in either input. Rows sharing an item id count as one item, and
    a null id becomes ''. Documents are processed independently, including duplicates. An empty
    benchmark gives no hits, and an empty `docs` gives no rows.

    An automaton uses about 500 bytes of worker memory per byte of its items. A benchmark larger
    than `automaton_bytes` is split into batches, with the same result. This costs one extra pass
    over `docs` per `screen_windows` windows, by default about 50 MB of items. Roughly that many
    hashes, at most 13 bytes each, are broadcast at a time.
    """
    if min(window, automaton_bytes, screen_windows) < 1:
        raise ValueError("the window and the sizes must be at least 1")
    text_col = explode(array(*fields)).alias("text")
    items = benchmark.select(expr("coalesce(string(item_id), '') AS item_id"), text_col)
    pattern_batches = (
        _Patterns(batch, window)
        for batch in _collect_in_batches(items, automaton_bytes)
    )
    first_batch = next(pattern_batches, _Patterns([], window))
    input_df = docs.drop("item_ids", "spans")
    null_cols = {
        "item_ids": lit(None).cast("array<string>"),
        "spans": lit(None).cast(_SPANS_TYPE),
    }
    if (second_batch := next(pattern_batches, None)) is None:
        return _scan(input_df.withColumns(null_cols), first_batch)
    candidates_df = _filter_candidate_texts(
        docs.select("text"), items, window, screen_windows
    )
    digest_col = f"digest_{uuid.uuid4().hex}"

    def scan_candidates(patterns: _Patterns) -> DataFrame:
        hits_df = _scan(candidates_df.withColumns(null_cols), patterns).filter(
            "n_hit > 0"
        )
        return stage(
            hits_df.select(md5("text").alias(digest_col), *null_cols).distinct()
        )

    batch_hits = [scan_candidates(second_batch), *map(scan_candidates, pattern_batches)]
    agg_exprs = (flatten(collect_list(name)).alias(name) for name in null_cols)
    prior_hits_df = stage(union_all(batch_hits).groupBy(digest_col).agg(*agg_exprs))
    joined_df = salted_join(
        input_df.withColumn(digest_col, md5("text")), prior_hits_df, digest_col, "left"
    )
    return _scan(joined_df.drop(digest_col), first_batch)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: Any
) -> DataFrame:
    """Return the documents with no `find_contamination` hits, preserving all their columns."""
    packed_df = docs.select("text", struct("*").alias("document"))
    return (
        find_contamination(packed_df, benchmark, **options)
        .filter("n_hit = 0")
        .select("document.*")
    )


def _collect_in_batches(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[list[tuple[str, str]]]:
    """Collect items in batches of at most `max_bytes`. An oversized item gets its own batch."""
    items = items.distinct()
    row_count, total_bytes = items.selectExpr(
        "count(*)", "zeroifnull(sum(octet_length(text) + octet_length(item_id)))"
    ).first()
    if total_bytes <= max_bytes or row_count == 1:
        yield [tuple(item) for item in items.filter("text IS NOT NULL").collect()]
        return
    num_buckets = math.ceil(1.25 * total_bytes / max_bytes)
    bucket_col = pmod(xxhash64(lit(depth), "item_id", "text"), num_buckets)
    for bucket in range(num_buckets):
        yield from filter(
            None,
            _collect_in_batches(
                items.filter(bucket_col == bucket), max_bytes, depth + 1
            ),
        )


def _filter_candidate_texts(
    texts: DataFrame, items: DataFrame, window: int, bucket_size: int
) -> DataFrame:
    """Return texts that match a window hash. False positives are possible, false negatives are not."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in (
            _TokenizedTexts(batch["text"]) for batch in slice_batches(batches)
        ):
            starts, sizes = tokens.windows(window)
            yield pa.record_batch(
                {"hash": tokens.hashes(starts, starts + sizes), "size": sizes}
            )

    windows = map_batches(items.select("text"), hash_windows, "hash long, size long")
    staged_hashes = Staged(windows.distinct(), windows=count("*"))
    num_buckets = staged_hashes.measured["windows"] // bucket_size + 1

    def find_candidates(bucket: int) -> DataFrame:
        bucket_df = staged_hashes.rows.filter(
            pmod(xxhash64("hash"), num_buckets) == bucket
        )
        filter_bc = texts.sparkSession.sparkContext.broadcast(
            _WindowHashFilter(bucket_df.toArrow())
        )
        flagged_df = with_arrow_columns(
            texts, "passes boolean", lambda x: filter_bc.value.test(x), "text"
        )
        candidates_df = stage(flagged_df.filter("passes").select("text").distinct())
        filter_bc.unpersist()
        return candidates_df

    return union_all(map(find_candidates, range(num_buckets)))


def _scan(df: DataFrame, patterns: "_Patterns") -> DataFrame:
    patterns_bc = df.sparkSession.sparkContext.broadcast(patterns)
    inputs = ("text", coalesce("item_ids", array()), coalesce("spans", array()))
    return with_arrow_columns(
        df, _FINDINGS_SCHEMA, lambda *arrays: patterns_bc.value.scan(*arrays), *inputs
    )


class _TokenizedTexts:
    """A batch of texts normalised into one string, ' like this ', with each word's original offsets.

    The string has one character per UTF-8 byte.
    """

    def __init__(self, texts: pa.Array):
        original = Ragged.of_bytes(texts).with_first(_SPACE)
        normalized = np.frombuffer(
            original.values.tobytes().translate(_BYTE_NORMALIZATION_TABLE) + b" ",
            np.uint8,
        )
        in_word = normalized != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._original = original
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.by_text = Ragged(
            self.starts, np.searchsorted(self.starts, original.offsets)
        )
        self.string = " " + normalized[1:][in_word[1:] | in_word[:-1]].tobytes().decode(
            "latin-1"
        )
        # Word i lies between spaces i and i + 1 of the string.
        self.spaces = np.concatenate([[0], np.cumsum(self.ends - self.starts + 1)])

    def windows(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's first word index and size. A shorter text is a single window."""
        lengths = self.by_text.lengths
        sizes = np.minimum(lengths, window)
        counts = np.where(lengths > 0, lengths - sizes + 1, 0)
        return concat_ranges(self.by_text.offsets[:-1], counts), np.repeat(
            sizes, counts
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent rolling hash of each word range [start, end)."""
        prefix_sums, inverse_powers = self._running_hash
        return (
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        ).view(np.int64)

    @cached_property
    def _running_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """The polynomial prefix hash at each space, and the modular inverse of its highest power."""
        data = np.frombuffer(self.string.encode("latin-1"), np.uint8)

        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(data), base, np.uint64))

        prefix_sums = np.cumsum(data * compute_powers(_HASH_BASE))[self.spaces]
        return prefix_sums, compute_powers(pow(_HASH_BASE, -1, 1 << 64))[self.spaces]

    def spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Merge overlapping or adjacent word ranges. Return spans and covered word counts per text."""
        starts, ends = np.sort(starts), np.sort(ends)
        rows = self.by_text.row_of(starts)
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        rows = rows[is_new_span]
        text_starts = self._code_points(self._original.offsets[rows] + 1)
        columns = {
            "start": self._code_points(self.starts[starts]) - text_starts,
            "end": self._code_points(self.ends[ends - 1]) - text_starts,
            "first_word": starts - self.by_text.offsets[rows],
            "n_words": ends - starts,
        }
        offsets = np.searchsorted(rows, np.arange(len(self.by_text.offsets)))
        spans = Ragged(pa.record_batch(columns).to_struct_array(), offsets)
        return spans.as_lists(), Ragged(ends - starts, offsets).sums()

    def _code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self._original.values >> 6 == 2)


class _WindowHashFilter:
    """A prefilter on window (hash, size): much smaller than an automaton, but has false positives."""

    def __init__(self, windows: pa.Table):
        self._sizes = windows["size"].unique().to_pylist()
        self._hashes = HashedTable(
            windows["hash"].to_numpy(), np.ones(len(windows), bool)
        )

    def test(self, texts: pa.Array) -> dict[str, np.ndarray]:
        tokens = _TokenizedTexts(texts)
        is_candidate = np.zeros(len(texts), bool)
        for size in self._sizes:
            starts = np.arange(len(tokens.starts) - size + 1)
            found, _ = self._hashes.find(tokens.hashes(starts, starts + size))
            is_candidate[tokens.by_text.row_of(starts[found])] = True
        return {"passes": is_candidate}


class _Patterns:
    """Benchmark items to match. The automaton is far larger, so each worker builds it once locally."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self._items, self._window = items, window

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        tokens = _TokenizedTexts(
            pa.array([text for _, text in self._items], pa.string())
        )
        spaces = tokens.spaces.tolist()
        ids_by_pattern: dict[tuple[str, int], set[str]] = defaultdict(set)
        starts, sizes = tokens.windows(self._window)
        for start, size, item_idx in zip(
            starts.tolist(), sizes.tolist(), tokens.by_text.row_of(starts)
        ):
            pattern = tokens.string[spaces[start] : spaces[start + size] + 1]
            ids_by_pattern[pattern, size].add(self._items[item_idx][0])
        automaton = ahocorasick.Automaton()
        for (pattern, size), item_ids in ids_by_pattern.items():
            automaton.add_word(pattern, (size, tuple(item_ids)))
        automaton.make_automaton()
        return automaton

    def scan(
        self, texts: pa.Array, prior_item_ids: pa.Array, prior_spans: pa.Array
    ) -> dict[str, Any]:
        """Find matches in `texts` and merge them with the results of earlier passes."""
        tokens = _TokenizedTexts(texts)
        matches = (
            list(self._automaton.iter(tokens.string)) if len(self._automaton) else []
        )
        ends = np.searchsorted(
            tokens.spaces, np.array([end for end, _ in matches], np.int64)
        )
        starts = ends - np.array([size for _, (size, _) in matches], np.int64)
        match_rows = tokens.by_text.row_of(starts)
        valid_indices = np.flatnonzero(match_rows == tokens.by_text.row_of(ends - 1))

        item_ids = [set(prior_ids) for prior_ids in prior_item_ids.to_pylist()]
        for match_idx in valid_indices.tolist():
            item_ids[match_rows[match_idx]].update(matches[match_idx][1][1])

        flat_spans = prior_spans.flatten()
        prior_starts = np.repeat(
            tokens.by_text.offsets[:-1], prior_spans.value_lengths().to_numpy()
        )
        prior_starts += flat_spans.field("first_word").to_numpy()
        spans, n_hit = tokens.spans(
            np.concatenate([starts[valid_indices], prior_starts]),
            np.concatenate(
                [
                    ends[valid_indices],
                    prior_starts + flat_spans.field("n_words").to_numpy(),
                ]
            ),
        )
        return {
            "n_words": tokens.by_text.lengths,
            "n_hit": n_hit,
            "item_ids": [sorted(ids) for ids in item_ids],
            "spans": spans,
        }
