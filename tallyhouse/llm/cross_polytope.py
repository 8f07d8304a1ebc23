"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015)."""

import numpy as np

from tallyhouse.llm.arrays import concat_ranges

# Three rounds of random sign flips and Hadamard transforms approximate a random rotation.
_ROUNDS = 3
_MIN_AXES = 16


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform to columns whose length is a power of two."""
    half = len(columns) // 2
    for _ in range(half.bit_length()):
        even = columns[::2]
        odd = columns[1::2]
        columns = np.empty_like(columns)
        np.add(even, odd, out=columns[:half])
        np.subtract(even, odd, out=columns[half:])
    return columns


class CrossPolytopeHash:
    """LSH tables that bucket vectors by their nearest signed axis under two pseudo-rotations."""

    def __init__(self, dims: int, tables: int, seed: int) -> None:
        self.tables = tables
        self._axes = max(1 << (dims - 1).bit_length(), _MIN_AXES)
        self.vertices = 2 * self._axes
        random_bits = (
            np.random.PCG64(seed).random_raw((_ROUNDS, self._axes, 1, tables, 2)) & 1
        )
        self._signs = np.where(random_bits, 1, -1).astype(np.float32) / np.float32(
            self._axes**0.5
        )

    def closeness(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cosine similarity to each signed axis, by table and rotation.

        Vectors must be non-zero.
        """
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        columns = np.zeros((self._axes, len(vectors), 1, 1), np.float32)
        columns[: vectors.shape[1], :, 0, 0] = scaled.T / np.linalg.norm(scaled, axis=1)
        for signs in self._signs:
            columns = hadamard_transform(columns * signs)
        return np.moveaxis(np.concatenate([columns, -columns]), 0, -1)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket ID in each table. Bucket IDs are unique across tables."""
        batch_size = max((1 << 17) // (self.tables * self.vertices), 1)
        batches = (
            vectors[start : start + batch_size]
            for start in range(0, len(vectors), batch_size)
        )
        nearest = np.concatenate(
            [self.closeness(batch).argmax(axis=-1) for batch in batches]
        )
        return self._numbered(nearest[..., :1], nearest[..., 1:])[..., 0]

    def probes(self, query: np.ndarray, probes_per_table: int) -> np.ndarray:
        """Return each table's top buckets by their two axes' summed similarity to the query."""
        similarities = self.closeness(query[None])[0]
        order = np.argsort(-similarities, axis=-1)
        ranked = np.take_along_axis(similarities, order, axis=-1)
        # The axis pair with ranks (i, j) is dominated by i * j - 1 pairs, so most can be pruned.
        pair_counts = np.minimum(
            probes_per_table // np.arange(1, self.vertices + 1), self.vertices
        )
        first_ranks = np.repeat(np.arange(self.vertices), pair_counts)
        second_ranks = concat_ranges(0, pair_counts)
        count = min(probes_per_table, len(first_ranks))
        top_pairs = np.argpartition(
            -ranked[:, 0, first_ranks] - ranked[:, 1, second_ranks], count - 1
        )[:, :count]
        selected = enumerate([first_ranks[top_pairs], second_ranks[top_pairs]])
        axes = (
            np.take_along_axis(order[:, rotation], ranks, 1)
            for rotation, ranks in selected
        )
        return self._numbered(*axes).ravel()

    def probes_to_reach(self, query: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the number of probes per table sufficient for the query to find each target."""
        similarities = self.closeness(query[None])[0]
        axes = self.closeness(targets).argmax(axis=-1)
        probe_counts = np.empty((self.tables, len(targets)), np.int64)
        for table, (first_scores, second_scores) in enumerate(similarities):
            thresholds = (
                first_scores[axes[:, table, 0]]
                + second_scores[axes[:, table, 1]]
                - 1e-6
            )
            num_below = np.searchsorted(
                np.sort(second_scores), thresholds[:, None] - first_scores
            )
            probe_counts[table] = self.vertices**2 - num_below.sum(axis=1)
        return probe_counts.min(axis=0)

    def _numbered(self, first_axes: np.ndarray, second_axes: np.ndarray) -> np.ndarray:
        table_ids = np.arange(self.tables)[:, None]
        return (table_ids * self.vertices + first_axes) * self.vertices + second_axes
