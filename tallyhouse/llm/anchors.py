"""Per-task stages of duplicate substring detection using fixed-size blocks as anchors.

Documents are partitioned into shards, and hashes into the same number of buckets. Each shard and
bucket pair exchanges one message of packed fixed-width records per stage, so a probe costs four
bytes instead of a row.

1. ``send_probes``: each shard emits its reference block hashes and rolling probe hashes.
2. ``match_probes``: each bucket indexes the blocks, looks up the probes, and returns the hits.
3. ``extend_hits``: each shard extends its hits left and right into full-width spans.
4. ``match_spans``: each bucket returns the spans that duplicate an earlier span.
5. ``maximal_repeats``: each shard merges the duplicate spans into maximal repeats.

Shards deduplicate hashes before sending, so even the most frequent passage reaches its bucket at
most once per shard.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    HashSet,
    Ragged,
    mix64,
    offsets_to_row_ids,
    concat_ranges,
    run_start_mask,
    unique_counts,
)
from tallyhouse.llm.tasks import iter_slices
from tallyhouse.llm.words import Words, rolling_hashes, window_starts

MESSAGE_SCHEMA = "recipient int, sender int, records binary, extra binary"

# A 32-bit hash causes occasional false positives, which span matching filters out.
_ANCHOR_DTYPE = np.dtype("<u4")
# Word position within a shard.
_POSITION_DTYPE = np.dtype("<u4")
# Including the bits that select its bucket, a span's fingerprint has more than 96 bits.
_SPAN_DTYPE = np.dtype(
    [("low", "<u4"), ("high", "<u8"), ("place", _POSITION_DTYPE), ("doc", "<i8")]
)


class AnchorSearch(NamedTuple):
    """Search ``shards`` shards for spans of ``width`` words that duplicate an earlier span."""

    width: int
    shards: int

    @property
    def block(self) -> int:
        """The largest block size for which every ``width``-word span contains an aligned block."""
        return (self.width + 1) // 2

    def send_probes(self, shard: int, texts: pa.ChunkedArray) -> pa.Table:
        """Emit the shard's distinct probes in ``records`` and its distinct blocks in ``extra``."""
        probes, blocks = self._probes_and_blocks(texts)
        probes = unique_counts(probes)[0]
        blocks = unique_counts(blocks)[0]
        return self._messages(shard, self._by_bucket(probes), self._by_bucket(blocks))

    def match_probes(self, messages: pa.Table) -> pa.Table:
        """Reply to each shard with its probes that match a block and occur in another shard."""
        probes, senders = _unpack_messages(messages, "records", _ANCHOR_DTYPE)
        blocks, _ = _unpack_messages(messages, "extra", _ANCHOR_DTYPE)
        hits = _find_probe_matches(probes.astype(np.uint64), blocks.astype(np.uint64))
        return self._replies(
            messages, (probes[hits], senders[hits]), (probes[:0], senders[:0])
        )

    def extend_hits(
        self,
        shard: int,
        texts: pa.ChunkedArray,
        doc_ids: np.ndarray,
        messages: pa.Table,
    ) -> pa.Table:
        """Extend hits into spans and emit the first occurrence of each distinct span.

        Each hit is extended ``n`` words to the left, for every ``n`` below the block size, and to
        the right up to the full width. Blocks and probes are extended the same way, so their spans
        match exactly where their texts do, which avoids pairing a probe with every matching block.
        Duplicates within the shard are resolved locally, and their positions are sent in ``extra``.
        """
        anchors, buckets = _unpack_messages(messages, "records", _ANCHOR_DTYPE)
        probes, blocks = self._probes_and_blocks(texts)
        hits = (
            buckets.astype(np.uint64) << 32 | anchors,
            probes[_find_probe_matches(probes, blocks)],
        )
        hit_anchors = HashSet(unique_counts(np.concatenate(hits))[0])

        parts = []
        for doc_offset, word_offset, words in _iter_word_slices(texts):
            hashes = words.hashes()
            starts, anchors = self._anchors(hashes)
            hit_starts = starts.values[hit_anchors.find(anchors)[0]]
            is_candidate = np.zeros(len(hashes.values), bool)
            for left_extension in range(self.block):
                is_candidate[np.maximum(hit_starts - left_extension, 0)] = True
            spans = window_starts(words.offsets, self.width)
            spans = spans.where(is_candidate[spans.values])
            fingerprints = (
                rolling_hashes(hashes.values, self.width, n)[spans.values]
                for n in (1, 2)
            )
            span_doc_ids = doc_ids[doc_offset + offsets_to_row_ids(spans.offsets)]
            parts.append((*fingerprints, word_offset + spans.values, span_doc_ids))

        low, high, positions, span_doc_ids = map(np.concatenate, zip(*parts))
        low = self._with_bucket(low)
        is_first = _first_occurrence_mask(low, high, positions)
        records = np.rec.fromarrays(
            [low & 0xFFFFFFFF, high, positions, span_doc_ids], _SPAN_DTYPE
        )[is_first]
        local_duplicates = positions[~is_first].astype(_POSITION_DTYPE)
        return self._messages(
            shard,
            (records, low[is_first] >> 32),
            (local_duplicates, np.full(len(local_duplicates), shard)),
        )

    def match_spans(self, messages: pa.Table) -> pa.Table:
        """Reply to each shard with the positions of its spans that occur in an earlier document.

        Documents are ordered by ID, with ties broken by the lower shard number.
        """
        spans, senders = _unpack_messages(messages, "records", _SPAN_DTYPE)
        is_duplicate = ~_first_occurrence_mask(
            spans["low"], spans["high"], spans["doc"], senders
        )
        local_duplicates = _unpack_messages(messages, "extra", _POSITION_DTYPE)
        return self._replies(
            messages,
            (spans["place"][is_duplicate], senders[is_duplicate]),
            local_duplicates,
        )

    def maximal_repeats(
        self, texts: pa.ChunkedArray, messages: pa.Table
    ) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
        """Yield each slice's words with the start and exclusive end positions of its repeats."""
        positions = [
            _unpack_messages(messages, column, _POSITION_DTYPE)[0]
            for column in ("records", "extra")
        ]
        duplicate_starts = np.sort(np.concatenate(positions)).astype(np.int64)
        for _, word_offset, words in _iter_word_slices(texts):
            low, high = np.searchsorted(
                duplicate_starts, [word_offset, word_offset + len(words.starts)]
            )
            starts = duplicate_starts[low:high] - word_offset
            is_repeat_start = run_start_mask(
                np.searchsorted(words.offsets, starts, "right")
            )
            is_repeat_start[1:] |= np.diff(starts) > self.width
            yield words, starts[is_repeat_start], starts[
                np.roll(is_repeat_start, -1)
            ] + self.width

    def _anchors(self, hashes: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return the start and the packed bucket ID and hash of each block-sized rolling window."""
        starts = window_starts(hashes.offsets, self.block)
        return starts, self._with_bucket(
            rolling_hashes(hashes.values, self.block)[starts.values]
        )

    def _probes_and_blocks(
        self, texts: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        probes, blocks = [], []
        for _, _, words in _iter_word_slices(texts):
            starts, anchors = self._anchors(words.hashes())
            probes.append(anchors)
            blocks.append(anchors[concat_ranges(0, starts.lengths) % self.block == 0])
        return np.concatenate(probes), np.concatenate(blocks)

    def _with_bucket(self, hashes: np.ndarray) -> np.ndarray:
        """Mix each hash, then keep its low 32 bits and map its high 32 bits to a bucket ID."""
        hashes = mix64(hashes)
        return (
            (hashes >> 32) * np.uint64(self.shards) >> 32
        ) << 32 | hashes & 0xFFFFFFFF

    @staticmethod
    def _by_bucket(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return anchors.astype(_ANCHOR_DTYPE), anchors >> 32

    def _replies(
        self, messages: pa.Table, *payloads: tuple[np.ndarray, np.ndarray]
    ) -> pa.Table:
        return self._messages(messages["recipient"][0].as_py(), *payloads)

    @staticmethod
    def _messages(sender: int, *payloads: tuple[np.ndarray, np.ndarray]) -> pa.Table:
        """Pack the ``records`` and ``extra`` payloads into one row per recipient.

        Each payload is an ``(items, recipient_ids)`` pair.
        """
        recipients = unique_counts(
            np.concatenate(
                [recipient_ids.astype(np.int32) for _, recipient_ids in payloads]
            )
        )[0]
        columns = {
            "recipient": recipients,
            "sender": np.full(len(recipients), sender, np.int32),
        }
        for name, (items, recipient_ids) in zip(("records", "extra"), payloads):
            order = np.argsort(recipient_ids, kind="stable")
            offsets = np.append(
                np.searchsorted(recipient_ids[order], recipients), len(recipient_ids)
            )
            columns[name] = Ragged(items[order], offsets).to_binary()
        return pa.table(columns)


def _iter_word_slices(texts: pa.ChunkedArray) -> Iterator[tuple[int, int, Words]]:
    """Yield the document offset, word offset and words of each slice of a shard."""
    doc_offset = word_offset = 0
    for batch in iter_slices(texts):
        words = Words.of(batch)
        yield doc_offset, word_offset, words
        doc_offset = doc_offset + len(batch)
        word_offset = word_offset + len(words.starts)


def _unpack_messages(
    messages: pa.Table, column: str, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary message column into a flat array of items and the sender of each."""
    items = Ragged.from_arrow(messages[column].combine_chunks(), dtype)
    return items.values, np.repeat(messages["sender"].to_numpy(), items.lengths)


def _find_probe_matches(probes: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return the indices of the probes that match a block and occur more than once."""
    probe_indices, block_indices = HashSet(unique_counts(blocks)[0]).find(probes)
    return probe_indices[np.bincount(block_indices)[block_indices] > 1]


def _first_occurrence_mask(
    low: np.ndarray, high: np.ndarray, *sort_keys: np.ndarray
) -> np.ndarray:
    """Return a mask of the first occurrence of each fingerprint, ordered by ``sort_keys``."""
    order = np.lexsort((*reversed(sort_keys), low, high))
    is_first = np.zeros(len(low), bool)
    is_first[order[run_start_mask(high[order], low[order])]] = True
    return is_first
