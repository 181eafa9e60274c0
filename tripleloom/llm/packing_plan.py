"""Plan sequence packing from a length histogram: which lengths share a sequence, and how often.

1. Round lengths up to buckets, and enumerate every way to fill the window with a few bucket sizes.
2. Use non-negative least squares (NNLS) to fit each combination's repeat count to the histogram.
3. Round the repeat counts and map buckets back to actual lengths while chunks remain.
4. Pack the remaining chunks with best-fit decreasing.

Run time and plan size depend on the window, not on the number of chunks.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
_STEPS_PER_CELL = 30


class Layout(NamedTuple):
    """A pattern used by `repeat` sequences, given as ordered (length, copies) runs of chunks."""

    runs: tuple[tuple[int, int], ...]
    repeat: int

    @property
    def tokens(self) -> int:
        return sum(length * copies for length, copies in self.runs)


def plan_layouts(
    histogram: Mapping[int, int], window: int, depth: int = 3, n_buckets: int = 256
) -> list[Layout]:
    """Return layouts that together hold exactly `histogram[length]` chunks of each length."""
    bucket_width = math.ceil(window / n_buckets)
    n_buckets = window // bucket_width
    demand = np.zeros(n_buckets + 2)
    for length, count in histogram.items():
        demand[math.ceil(length / bucket_width)] += count
    combinations = np.array(list(full_combinations(n_buckets, depth, n_buckets)))
    repeats = np.rint(fit_repeats(combinations, demand[: n_buckets + 1])).astype(
        np.int64
    )

    remaining = Counter(histogram)
    layouts = [
        layout
        for index in np.flatnonzero(repeats)
        for layout in _allocate_chunks(
            combinations[index].tolist(), int(repeats[index]), bucket_width, remaining
        )
    ]
    return _best_fit_decreasing(layouts, remaining, window)


def full_combinations(
    total: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield all descending tuples of `depth` sizes that sum to `total`. Size 0 is an empty slot."""
    if depth == 1:
        yield (total,)
        return
    for first in range(math.ceil(total / depth), min(total, max_size) + 1):
        yield from (
            (first, *rest)
            for rest in full_combinations(total - first, depth - 1, first)
        )


def fit_repeats(combinations: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts so that the usage of each size best matches its `demand`.

    Residuals are weighted by size, so leftovers tend to be short chunks, which fit anywhere. This
    is the Lawson-Hanson active set method. It selects no more combinations than there are sizes,
    so the rounding error is small.
    """
    sizes = np.arange(len(demand))
    scale = max(demand.max(), 1)
    target = sizes * demand / scale
    selected = np.empty(0, np.int64)
    coeffs = np.empty(0)
    usage = np.empty((0, len(demand)))
    for _ in range(_STEPS_PER_CELL * len(demand)):
        gains = (sizes * (target - coeffs @ usage))[combinations].sum(axis=1)
        gains[selected] = 0
        best = gains.argmax()
        if gains[best] <= _TOLERANCE * len(demand) ** 2:
            break
        selected = np.append(selected, best)
        coeffs = np.append(coeffs, 0)
        usage = np.vstack(
            [usage, sizes * np.bincount(combinations[best], minlength=len(demand))]
        )
        while (
            unconstrained := np.linalg.solve(usage @ usage.T, usage @ target)
        ).min() < 0:
            # Step towards the unconstrained solution until a coefficient reaches 0, then drop it.
            negative = np.flatnonzero(unconstrained < 0)
            steps = coeffs[negative] / (coeffs[negative] - unconstrained[negative])
            keep_mask = np.arange(len(selected)) != negative[steps.argmin()]
            coeffs = np.maximum(coeffs + steps.min() * (unconstrained - coeffs), 0)
            selected = selected[keep_mask]
            coeffs = coeffs[keep_mask]
            usage = usage[keep_mask]
        coeffs = unconstrained
    repeats = np.zeros(len(combinations))
    repeats[selected] = coeffs * scale
    return repeats


def _allocate_chunks(
    combination: list[int], repeat: int, bucket_width: int, remaining: Counter
) -> Iterator[Layout]:
    """Consume chunks from `remaining` for up to `repeat` sequences of this bucket combination."""
    while repeat:
        allocated: Counter = Counter()
        for size in filter(None, combination):
            bucket_lengths = range(size * bucket_width, (size - 1) * bucket_width, -1)
            length = next(
                (
                    length
                    for length in bucket_lengths
                    if remaining[length] > allocated[length]
                ),
                None,
            )
            if length is None:
                return
            allocated[length] += 1
        n_sequences = min(
            repeat,
            *(remaining[length] // copies for length, copies in allocated.items()),
        )
        remaining.subtract(
            {length: copies * n_sequences for length, copies in allocated.items()}
        )
        repeat -= n_sequences
        yield Layout(tuple(allocated.items()), n_sequences)


def _best_fit_decreasing(
    layouts: list[Layout], remaining: Counter, window: int
) -> list[Layout]:
    """Pack `remaining` with best-fit decreasing, batching equal lengths and identical sequences."""
    gaps = sorted((window - layout.tokens, layout) for layout in layouts)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            best_fit = bisect_left(gaps, (length,))
            fits_existing = best_fit < len(gaps)
            gap, layout = (
                gaps.pop(best_fit) if fits_existing else (window, Layout((), count))
            )
            copies = min(gap // length, count)
            n_sequences = min(layout.repeat, count // copies)
            insort(
                gaps,
                (
                    gap - copies * length,
                    Layout((*layout.runs, (length, copies)), n_sequences),
                ),
            )
            if fits_existing and n_sequences < layout.repeat:
                insort(gaps, (gap, Layout(layout.runs, layout.repeat - n_sequences)))
            count -= copies * n_sequences
    return [layout for _, layout in gaps]
