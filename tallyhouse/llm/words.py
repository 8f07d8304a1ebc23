"""Batch word splitting and hashing directly on UTF-8 bytes, without creating Python strings."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Word separators: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """Word ``i`` is ``text.values[starts[i]:ends[i]]``; ``offsets`` groups the words by text."""

    text: Ragged
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: Iterable[int] = WHITE_SPACE) -> "Words":
        """Split texts into words, defined as maximal runs of non-separator bytes."""
        text = Ragged.from_arrow(texts)
        is_word_byte = translate(
            text.values, bytes(b not in separators for b in range(256))
        ).view(bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[text.offsets] = False
        starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        return cls(text, starts, ends, np.searchsorted(starts, text.offsets))

    def hashes(self) -> Ragged:
        """Return a 64-bit hash over all bytes of each word, grouped by text."""
        padded = np.concatenate([self.text.values, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        lengths = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _LOW_BYTES[np.minimum(bytes_left, 8)]
            return mix64(mix64(chunks) + bytes_left.view(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_chunks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        num_tail_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, num_tail_chunks)
        byte_offsets = 8 * concat_ranges(1, num_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        hashes[long_word_idx] += Ragged(
            tail_hashes, lengths_to_offsets(num_tail_chunks)
        ).sums()
        return Ragged(hashes, self.offsets)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_at_word_starts(
    text: Ragged, is_word_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly at word starts, returning the strings and their per-text offsets.

    ``is_word_start`` has one flag for every byte except the very first.
    """
    is_boundary = np.zeros(len(text.values) + 1, bool)
    is_boundary[1:-1] = is_word_start
    is_boundary[text.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(text.values, boundaries).to_strings(), np.searchsorted(
        boundaries, text.offsets
    )


def window_starts(offsets: np.ndarray, width: int) -> Ragged:
    """Return the start index of every sliding window of ``width`` words, grouped by text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return Ragged(concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts))


def rolling_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash every sliding window of ``width`` words, including those that cross text boundaries.

    Each pass combines two windows into one of up to twice the width, giving O(log width) passes.
    Different seeds give independent hashes.
    """
    multipliers = iter(
        mix64(np.arange(64 * seed + 1, 64 * seed + 65, dtype=np.uint64)) | 1
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * next(multipliers)
        combined ^= combined >> 32
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes
