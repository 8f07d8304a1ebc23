"""Minimum bin slack packing of a length histogram (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Running time depends only on the capacity, not on the number of items.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A layout shared by ``windows`` windows, with ``counts[length]`` items of each length."""

    counts: dict[int, int]
    windows: int


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield patterns that pack every item in a histogram of lengths from 1 to ``capacity``.

    Each window takes the longest remaining item, which is the hardest to place, and the multiset
    of other items that minimises slack. The pattern stays optimal while enough items remain, so it
    is repeated until some length has too few. That length's remaining count is then less than fits
    in a window and less than half its previous count, so there are fewer than ``3 * capacity``
    patterns.
    """
    remaining = {length: count for length, count in histogram.items() if count}
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        counts = _solve_subset_sum(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        counts[longest] += 1

        num_windows = min(
            remaining[length] // count for length, count in counts.items()
        )
        for length, count in counts.items():
            remaining[length] -= num_windows * count
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield PackingPattern(dict(sorted(counts.items(), reverse=True)), num_windows)


def _solve_subset_sum(
    lengths: list[int], remaining: Mapping[int, int], capacity: int
) -> Counter:
    """Solve bounded subset sum, returning the counts per length that best fill ``capacity``.

    Bit ``n`` of ``reachable`` is set if some subset sums to ``n``. Long items are tried first and
    backtracking selects an item only when required, which saves short items for the gaps that
    nothing else can fill.
    """
    capacity_mask = (2 << capacity) - 1
    reachable, steps = 1, []
    for length, count in _binary_split_counts(lengths, remaining, capacity):
        steps.append((length, count, reachable))
        reachable |= (reachable << length * count) & capacity_mask
        if reachable >> capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, count, prev_reachable in reversed(steps):
        if not total:
            break
        if not prev_reachable >> total & 1:
            selected[length] += count
            total -= length * count
    return selected


def _binary_split_counts(
    lengths: list[int], remaining: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(length, count)`` groups of the items that fit, longest first.

    Counts are split into 1, 2, 4, ... plus a remainder, so the groups can form any usable count.
    """
    for i in range(bisect_right(lengths, capacity) - 1, -1, -1):
        length = lengths[i]
        usable = min(remaining[length], capacity // length)
        count = 1
        while usable:
            yield length, count
            usable -= count
            count = min(2 * count, usable)
