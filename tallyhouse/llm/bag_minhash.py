"""Word shingle bags, BagMinHash signatures (Ertl, 2018) and exact weighted Jaccard similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    run_offsets,
)
from tallyhouse.llm.words import Words, rolling_hashes

_EMPTY_SLOT = np.iinfo(np.uint64).max

# Target number of points to sample per batch when few processes are still active.
_POINTS_PER_DRAW = 1 << 15


def shingle_bags(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the sorted hashes of each text's word shingles, including duplicates.

    A text with fewer than ``shingle_size`` words, even an empty one, is padded to one shingle.
    """
    word_hashes = Words.of(texts).hashes()
    padded_offsets = lengths_to_offsets(np.maximum(word_hashes.lengths, shingle_size))
    padded = np.full(padded_offsets[-1], GOLDEN_GAMMA)
    padded[concat_ranges(padded_offsets[:-1], word_hashes.lengths)] = word_hashes.values
    counts = np.diff(padded_offsets) - shingle_size + 1
    shingles = mix64(
        rolling_hashes(padded, shingle_size)[concat_ranges(padded_offsets[:-1], counts)]
    )
    bags = Ragged(shingles, lengths_to_offsets(counts))
    for i in range(len(texts)):
        bags.row(i).sort()
    return bags


class _Processes(NamedTuple):
    """Poisson processes, each covering a range of weight levels for one element of a ``bag``.

    The range has ``width`` levels, of which the lowest ``relevant`` are within the element's
    weight. Points arrive at a rate of one per level per unit time. ``time`` is the current point's
    arrival time, and its random value ``point`` selects its slot and seeds subsequent draws.
    """

    bag: np.ndarray
    width: np.ndarray
    relevant: np.ndarray
    time: np.ndarray
    point: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(column[indices] for column in self))

    def split(self) -> "_Processes":
        """Halve each range. One half inherits the current point and the other samples a new one."""
        half = self.width // 2
        in_upper = (mix64(self.point ^ GOLDEN_GAMMA) & 1).astype(bool)
        inherited = (
            self.bag,
            half,
            self.relevant - half * in_upper,
            self.time,
            _reseed_points(self.point),
        )
        point = mix64(~self.point)
        time = self.time + _waiting_times(point) / half
        sampled = self.bag, half, self.relevant - half * ~in_upper, time, point
        return _Processes(*map(np.concatenate, zip(inherited, sampled)))


def compute_signatures(bags: Ragged, num_slots: int) -> np.ndarray:
    """Compute a signature of ``num_slots`` values per bag. Bags must be sorted and non-empty.

    Two bags match in a slot with probability equal to their weighted Jaccard similarity. Each
    weight level of each element is a Poisson process, and a slot keeps the earliest point assigned
    to it. Later points have no effect once all slots are filled, so a bag costs one draw per
    element plus about ``num_slots * ln(num_slots)``, instead of ``num_slots`` per element. To
    vectorise across bags, that cutoff time is estimated, then doubled for the few bags that still
    have an empty slot.
    """
    slots = np.empty((len(bags.lengths), num_slots), np.uint64)
    pending = np.arange(len(slots))
    points_per_slot = np.log(num_slots) + 2
    while len(pending):
        batch = bags if len(pending) == len(slots) else bags.take(pending)
        slots[pending] = _min_points_per_slot(
            batch, num_slots, num_slots * points_per_slot / batch.lengths
        )
        pending = pending[(slots[pending] == _EMPTY_SLOT).any(axis=1)]
        points_per_slot *= 2
    return slots.astype(np.uint32)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into equal-sized LSH bands and hash each band to a 64-bit key."""
    by_band = signatures.reshape(len(signatures), num_bands, -1).astype(np.uint64)
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(by_band.shape[2]):
        keys = mix64(keys + by_band[:, :, row])
    return keys.view(np.int64)


def _min_points_per_slot(
    bags: Ragged, num_slots: int, cutoffs: np.ndarray
) -> np.ndarray:
    """Return each slot's earliest point before its bag's cutoff time.

    Each value packs the arrival time into the high 32 bits and the point ID into the low 32 bits.
    """
    slots = np.full(len(cutoffs) * num_slots, _EMPTY_SLOT, np.uint64)
    bag_ids, time, point = _first_points_per_level(bags, cutoffs)

    def update_slots(bag_ids: np.ndarray, time: np.ndarray, point: np.ndarray) -> None:
        slot = ((point & 0xFFFFFFFF) * np.uint64(num_slots) >> 32).view(np.int64)
        time_bits = time.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
        np.minimum.at(slots, bag_ids * num_slots + slot, time_bits | point & 0xFFFFFFFF)

    update_slots(bag_ids, time, point)
    while len(bag_ids):
        num_draws = min(_POINTS_PER_DRAW // len(bag_ids) + 1, num_slots)
        seeds = (
            point + np.arange(1, num_draws + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        points = mix64(seeds)
        times = _waiting_times(points)
        times[0] += time
        np.cumsum(times, axis=0, out=times)
        before_cutoff = times < cutoffs[bag_ids]
        accepted = np.flatnonzero(before_cutoff)
        update_slots(
            bag_ids[accepted % len(bag_ids)],
            times.ravel()[accepted],
            points.ravel()[accepted],
        )
        active = np.flatnonzero(before_cutoff[-1])
        bag_ids, time, point = bag_ids[active], times[-1][active], seeds[-1][active]
    return slots.reshape(-1, num_slots)


def _first_points_per_level(
    bags: Ragged, cutoffs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the bag ID, time and value of each level's first point, if it precedes the cutoff.

    Levels are grouped into the ranges (0, 1], (1, 2], (2, 4] and so on. A range is split only if it
    has a point before the cutoff, so cost scales with log(weight) and the number of points.
    """
    row_ids = offsets_to_row_ids(bags.offsets)
    runs = run_offsets(bags.values, row_ids)
    bag_ids = row_ids[runs[:-1]]
    elements = bags.values[runs[:-1]]
    weights = np.diff(runs)
    leaves, lower_bound = [], 0
    while len(elements):
        width = np.full(len(elements), max(lower_bound, 1))
        point = mix64(elements + np.uint64(lower_bound))
        processes = _Processes(
            bag_ids, width, weights - lower_bound, _waiting_times(point) / width, point
        )
        while len(processes.bag):
            is_active = (processes.relevant > 0) & (
                processes.time < cutoffs[processes.bag]
            )
            leaf_indices = np.flatnonzero(is_active & (processes.width == 1))
            leaves.append(
                (
                    processes.bag[leaf_indices],
                    processes.time[leaf_indices],
                    processes.point[leaf_indices],
                )
            )
            processes = processes.where(is_active & (processes.width > 1)).split()
        lower_bound = max(2 * lower_bound, 1)
        remaining = np.flatnonzero(weights > lower_bound)
        bag_ids = bag_ids[remaining]
        elements = elements[remaining]
        weights = weights[remaining]
    return tuple(map(np.concatenate, zip(*leaves)))


def _waiting_times(points: np.ndarray) -> np.ndarray:
    """Derive exponential variates from the high 32 bits, which are independent of slot and ID."""
    return -np.log(((points >> 32).view(np.int64) + 0.5) * 2.0**-32)


def _reseed_points(points: np.ndarray) -> np.ndarray:
    """Rehash the high 32 bits to seed later draws, preserving each point's slot and ID."""
    return mix64(points) >> 32 << 32 | points & 0xFFFFFFFF


def merge_similar_clusters(
    bags: Ragged, threshold: float, labels: np.ndarray
) -> np.ndarray:
    """Merge the clusters of any two bags whose exact similarity is at least ``threshold``.

    ``labels`` holds one cluster label per bag, and a merged cluster takes its smallest label.
    Similarity is weighted Jaccard: multiset intersection over multiset union. A bag is skipped if
    even its overlap with all other bags combined is below the threshold.
    """
    sizes = bags.lengths
    bag_ids = offsets_to_row_ids(bags.offsets)
    labels = labels.copy()
    # Convert bags to sets by treating the n-th occurrence of a shingle as a distinct element.
    occurrence = concat_ranges(0, np.diff(run_offsets(bags.values, bag_ids)))
    _, elements, doc_freqs = np.unique(
        bags.values + occurrence.view(np.uint64) * GOLDEN_GAMMA,
        return_inverse=True,
        return_counts=True,
    )
    shared_counts = np.bincount(bag_ids, doc_freqs[elements] > 1)
    candidates = np.flatnonzero(shared_counts / sizes >= threshold)
    if len(candidates) < 2:
        return labels

    diffs, inverted_index = _diff_from_consensus(
        bag_ids, elements, doc_freqs > len(sizes) / 2
    )
    diff_sizes = diffs.lengths
    # Process the bags closest to the consensus first, since they match many others at once.
    candidates = candidates[np.argsort(diff_sizes[candidates], kind="stable")]
    for i, bag_id in enumerate(candidates):
        others = candidates[i:][labels[candidates[i:]] != labels[bag_id]]
        if not len(others):
            break
        diff_overlaps = np.bincount(
            inverted_index.take(diffs.row(bag_id)).values, minlength=len(sizes)
        )
        distances = diff_sizes[bag_id] + diff_sizes[others] - 2 * diff_overlaps[others]
        total_sizes = sizes[bag_id] + sizes[others]
        matches = others[
            (total_sizes - distances) / (total_sizes + distances) >= threshold
        ]
        if len(matches):
            merged_labels = labels[np.append(matches, bag_id)]
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
    return labels


def _diff_from_consensus(
    bag_ids: np.ndarray, elements: np.ndarray, consensus_mask: np.ndarray
) -> tuple[Ragged, Ragged]:
    """Return each set's symmetric difference from the consensus, and an inverted index of these.

    Two sets have the same symmetric difference as their diffs, which are small for near-duplicates.
    """
    consensus = np.flatnonzero(consensus_mask)
    in_consensus = consensus_mask[elements]
    is_missing = np.ones((bag_ids[-1] + 1, len(consensus)), bool)
    is_missing[
        bag_ids[in_consensus], np.cumsum(consensus_mask)[elements[in_consensus]] - 1
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    bag_ids = np.concatenate([bag_ids[~in_consensus], missing_rows])
    elements = np.concatenate([elements[~in_consensus], consensus[missing_cols]])

    def group_by_key(values: np.ndarray, keys: np.ndarray, num_groups: int) -> Ragged:
        return Ragged(
            values[np.argsort(keys)],
            lengths_to_offsets(np.bincount(keys, minlength=num_groups)),
        )

    return group_by_key(elements, bag_ids, len(is_missing)), group_by_key(
        bag_ids, elements, len(consensus_mask)
    )
