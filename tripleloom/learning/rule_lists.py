"""Per-bundle steps that select each page's top items from ranked rule lists.

Pages request the top rules of their lists. Each list's top rules are sent once per bundle, however
many of its pages use the list. Candidates are generated and pruned there, so none is shuffled.

The tables are `follows` (page, list, pages), `taken` (page, item), `rules` (list, item, count) and
the hints (page, item). In `follows`, a `pages` of 0 stands for the number of pages using the list.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

from tripleloom.algorithms.blocks import find_run_starts
from tripleloom.operators.bundles import (
    Bundle,
    Bundles,
    Columns,
    matches,
    positions_in_runs,
)


def heads(rules: Columns, length: int) -> Columns:
    """Return the top `length` rules of each list, ordered by descending count and then item."""
    rules = rules[:, np.lexsort((rules[1], -rules[2], rules[0]))]
    return rules[:, positions_in_runs(rules[0]) < length]


def ask(bundle: Bundle, bundles: Bundles, count: int) -> Iterator[pa.Table]:
    """Send one request per list with the number of rules needed and this bundle's page count."""
    pages, list_ids, _ = bundle.table("follows", 3)
    list_ids, inverse, page_counts = np.unique(
        list_ids, return_inverse=True, return_counts=True
    )
    limits = np.zeros_like(list_ids)
    np.maximum.at(
        limits,
        inverse,
        _compute_candidate_limits(pages, bundle.table("taken", 2), count),
    )
    requesters = np.full_like(list_ids, bundle.number)
    yield bundles.slices("asked", np.stack([list_ids, requesters, limits, page_counts]))


def answer(bundle: Bundle, bundles: Bundles) -> Iterator[pa.Table]:
    """Send the requested rules, each with the total number of pages that use its list."""
    list_ids, requesters, limits, page_counts = bundle.table("asked", 4)
    rules = heads(bundle.table("rules", 3), limits.max(initial=0))
    starts = find_run_starts(list_ids)
    totals = np.repeat(
        np.add.reduceat(page_counts, starts), np.diff(starts, append=len(list_ids))
    )
    for request_idx, rule_idx in matches(list_ids, rules[0], limits):
        yield bundles.slices(
            "heads",
            np.vstack([rules[:, rule_idx], totals[request_idx]]),
            requesters[request_idx],
        )


def choose(bundle: Bundle, count: int, hints: Mapping[str, float]) -> list[np.ndarray]:
    """Return page, item, score and position arrays for each page's top `count` eligible items."""
    page_ids, list_ids, page_counts = bundle.table("follows", 3)
    excluded = bundle.table("taken", 2)
    rules = bundle.table("heads", 4)
    hint_pairs = {name: bundle.table(name, 2) for name in hints}
    pages = _sorted_unique(
        page_ids, excluded[0], *(pairs[0] for pairs in hint_pairs.values())
    )
    items = _sorted_unique(
        rules[1], excluded[1], *(pairs[1] for pairs in hint_pairs.values())
    )

    def encode_pairs(pairs: Columns) -> np.ndarray:
        return np.searchsorted(pages, pairs[0]) * len(items) + np.searchsorted(
            items, pairs[1]
        )

    excluded_keys = np.append(np.sort(encode_pairs(excluded)), len(pages) * len(items))
    page_offsets = np.searchsorted(pages, page_ids) * len(items)
    item_offsets = np.searchsorted(items, rules[1])
    candidates = [(np.empty(0, np.int64), np.empty(0))]
    candidates += [
        (encode_pairs(x), np.full(x.shape[1], hints[name]))
        for name, x in hint_pairs.items()
    ]
    for row_idx, rule_idx in matches(
        list_ids, rules[0], _compute_candidate_limits(page_ids, excluded, count)
    ):
        scores = (rules[2, rule_idx] - 1) / (
            np.where(page_counts[row_idx], page_counts[row_idx], rules[3, rule_idx]) + 1
        )
        candidates.append(
            _best(
                page_offsets[row_idx] + item_offsets[rule_idx],
                scores,
                excluded_keys,
                len(items),
                count,
            )
        )
    keys, scores = _best(
        *map(np.concatenate, zip(*candidates, strict=True)),
        excluded_keys,
        len(items),
        count
    )
    page_idx, item_idx = np.divmod(keys, len(items))
    return [pages[page_idx], items[item_idx], scores, positions_in_runs(page_idx) + 1]


def _compute_candidate_limits(
    pages: np.ndarray, excluded: Columns, count: int
) -> np.ndarray:
    return (
        count
        + np.searchsorted(excluded[0], pages, "right")
        - np.searchsorted(excluded[0], pages)
    )


def _sorted_unique(*arrays: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(np.concatenate(arrays))
    return sorted_values[find_run_starts(sorted_values)]


def _best(
    keys: np.ndarray,
    scores: np.ndarray,
    excluded_keys: np.ndarray,
    num_items: int,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each page's top `count` eligible keys and their scores, in rank order.

    A key encodes a pair as page * `num_items` + item. Duplicate keys keep their highest score.
    """
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    keys = keys[order[starts]]
    scores = np.maximum.reduceat(scores[order], starts)
    is_eligible = excluded_keys[np.searchsorted(excluded_keys, keys)] != keys
    keys = keys[is_eligible]
    scores = scores[is_eligible]
    order = np.lexsort((-scores, keys // num_items))
    order = order[positions_in_runs(keys // num_items) < count]
    return keys[order], scores[order]
