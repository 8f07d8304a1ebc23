"""Vectorised byte-pair encoding (BPE) merges for a batch of words in one flat symbol array."""

import heapq
from collections.abc import Mapping

import numpy as np

from tallyhouse.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

# Vectorised merging takes one round per merge, so longer words use a heap (same merge order).
LONG_WORD = 256

_NO_PAIR = np.iinfo(np.int32).max
_MERGED_AWAY = -1


class PairTable:
    """Lookup table from a mergeable symbol pair to its rank and merged symbol."""

    def __init__(self, pairs: Mapping[tuple[int, int], tuple[int, int]]) -> None:
        self.pairs = dict(pairs)
        rows = sorted(
            (left << 32 | right, *merge) for (left, right), merge in pairs.items()
        )
        keys, ranks, merged = zip(
            *rows, (np.iinfo(np.int64).max, _NO_PAIR, _MERGED_AWAY)
        )
        self._keys = np.array(keys, np.int64)
        self.ranks = np.array(ranks, np.int64)
        self.merged = np.array(merged, np.int32)
        self.absent = len(rows)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index into ``ranks`` and ``merged``, or ``absent`` if not found."""
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, indices, self.absent)


def merge_words(words: Ragged, table: PairTable) -> Ragged:
    """Merge each word's lowest-ranked pair, leftmost first, until no mergeable pairs remain."""
    symbols = words.values.copy()
    lengths = words.lengths
    for i in np.flatnonzero(lengths > LONG_WORD):
        span = slice(words.offsets[i], words.offsets[i + 1])
        symbols[span] = _merge_with_heap(symbols[span].tolist(), table.pairs)
    is_short = (lengths > 1) & (lengths <= LONG_WORD)
    _merge_in_rounds(symbols, words.offsets[:-1][is_short], lengths[is_short], table)
    return Ragged(symbols, words.offsets).where(symbols != _MERGED_AWAY)


def _merge_in_rounds(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, table: PairTable
) -> None:
    """Apply one merge per unfinished word in each round, updating ``symbols`` in place.

    ``active`` indexes the remaining symbols of unfinished words, and ``pair_ids`` holds the table
    index of the pair each forms with the next symbol. Both are compacted after every round, so
    finished words add no further cost.
    """
    active = concat_ranges(starts, lengths)
    pair_ids = table.find(symbols[active], symbols[np.roll(active, -1)])
    while len(lengths):
        offsets = lengths_to_offsets(lengths)
        pair_ids[offsets[1:] - 1] = table.absent
        rank_position_keys = table.ranks[pair_ids] << 32 | np.arange(len(pair_ids))
        min_keys = np.minimum.reduceat(rank_position_keys, offsets[:-1])
        has_merge = min_keys >> 32 != _NO_PAIR
        left = min_keys[has_merge] & 0xFFFFFFFF

        symbols[active[left]] = merged = table.merged[pair_ids[left]]
        symbols[active[left + 1]] = _MERGED_AWAY
        # Pairs that cross a word boundary are also looked up; the next round discards them.
        pair_ids[left] = table.find(merged, symbols[active.take(left + 2, mode="wrap")])
        pair_ids[left - 1] = table.find(symbols[active[left - 1]], merged)

        keep_mask = np.repeat(has_merge, lengths)
        keep_mask[left + 1] = False
        active = active[keep_mask]
        pair_ids = pair_ids[keep_mask]
        lengths = lengths[has_merge] - 1


def _merge_with_heap(
    symbols: list[int], pairs: Mapping[tuple[int, int], tuple[int, int]]
) -> list[int]:
    end = len(symbols)
    next_index = list(range(1, end + 1))
    prev_index = list(range(-1, end))
    heap: list[tuple[int, int, int]] = []

    def lookup_merge(left: int) -> tuple[int, int] | None:
        in_bounds = left >= 0 and next_index[left] < end
        return (
            pairs.get((symbols[left], symbols[next_index[left]])) if in_bounds else None
        )

    def push_candidate(left: int) -> None:
        if merge := lookup_merge(left):
            heapq.heappush(heap, (merge[0], left, merge[1]))

    for left in range(end):
        push_candidate(left)
    while heap:
        rank, left, merged = heapq.heappop(heap)
        if lookup_merge(left) == (rank, merged):
            right = next_index[left]
            symbols[left], symbols[right] = merged, _MERGED_AWAY
            next_index[left] = next_index[right]
            prev_index[next_index[left]] = left
            push_candidate(prev_index[left])
            push_candidate(left)
    return symbols
