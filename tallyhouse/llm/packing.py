"""Pack documents into training sequences with almost no padding, using minimum bin slack.

Only documents longer than a sequence are split. Spark computes a histogram of chunk lengths, the
packing plan is built from it, and each chunk looks up its position using its rank by length. The
whole corpus is therefore packed globally, while the plan's size depends only on the capacity.
"""

from collections.abc import Sequence
from functools import cached_property, partial
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    inline_outer,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from tallyhouse.llm.bin_slack import minimum_slack_patterns
from tallyhouse.llm.tasks import quoted, sanitize_text, with_computed_columns
from tallyhouse.llm.vocabulary import (
    TOKEN_ID,
    TOKENIZER_SLICE_BYTES,
    WordCache,
    read_vocabulary,
)
from tallyhouse.llm.words import WHITE_SPACE, split_at_word_starts, translate
from tallyhouse.operators.ranking import number_rows
from tallyhouse.sources.files import unique_name
from tallyhouse.sources.scratch import materialize

SEQUENCE_CAPACITY = 4096

_OTHER, _SPACE, _LETTER, _MARK = range(4)
_CHAR_CLASS_BYTES = {
    _SPACE: WHITE_SPACE,
    _LETTER: ascii_letters.encode(),
    _MARK: b'!"#$%&()*,./:;?',
}
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            char_class
            for char_class, chars in _CHAR_CLASS_BYTES.items()
            if byte in chars
        ),
        _OTHER,
    )
    for byte in range(256)
)

# A sentinel that rarely occurs in text. A batch that contains it is encoded one word at a time.
_WORD_SEPARATOR = " \x7f "
_WORDS_PER_CALL = 128


class DocumentEncoder:
    """Encode texts as token ids using a ``tokenizers`` file, without special tokens.

    Set ``word_by_word`` only if the tokenizer drops whitespace and always splits on whitespace and
    between a letter and a punctuation mark. Each distinct word is then encoded once, which is
    several times faster.
    """

    def __init__(self, tokenizer_json: bytes, word_by_word: bool) -> None:
        self._definition = tokenizer_json
        self._cache = WordCache(self._encode_words) if word_by_word else None

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids for each text."""
        if self._cache is None:
            return self._encode_whole(texts.to_pylist())
        text = Ragged.from_arrow(texts)
        char_classes = translate(text.values, _BYTE_TO_CHAR_CLASS)
        punct_after_letter = (char_classes[1:] == _MARK) & (
            char_classes[:-1] == _LETTER
        )
        words, offsets = split_at_word_starts(
            text, (char_classes[1:] == _SPACE) | punct_after_letter
        )
        ids_by_word = Ragged.from_arrow(self._cache.results(words), TOKEN_ID)
        return Ragged(ids_by_word.values, ids_by_word.offsets[offsets])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches with a separator after each word, then split the ids on it."""
        word_array = words.to_numpy(zero_copy_only=False)
        batches = (
            word_array[i : i + _WORDS_PER_CALL]
            for i in range(0, len(word_array), _WORDS_PER_CALL)
        )
        ids = self._encode_whole(
            [_WORD_SEPARATOR.join([*batch, ""]) for batch in batches]
        ).values
        separator_ids = self._encode_whole([_WORD_SEPARATOR]).values
        is_separator = np.isin(ids, separator_ids)
        if len(separator_ids) != 1 or is_separator.sum() != len(word_array):
            return self._encode_whole(word_array).to_binary()
        ids_by_word = Ragged(ids, np.append(0, np.flatnonzero(is_separator) + 1))
        return ids_by_word.where(~is_separator).to_binary()

    def _encode_whole(self, texts: Sequence[str]) -> Ragged:
        """Encode one text per call so that ``tokenizers`` uses only the task's own core."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        rows = [np.array(encode([text])[0].ids, TOKEN_ID) for text in texts]
        return Ragged(
            np.concatenate([np.empty(0, TOKEN_ID), *rows]),
            lengths_to_offsets([*map(len, rows)]),
        )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    word_by_word: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split into chunks of up to ``capacity`` ids.

    Returns ``doc_id``, ``doc_tokens`` and each chunk's ``start``, ``length`` and ``ids``
    (little-endian uint32); other columns are ignored. A null or empty text yields one chunk
    containing only ``end_id``. Each row is a document, even if its key is null or duplicated.
    """
    spark = docs.sparkSession
    tokenizer_json = read_vocabulary(spark, tokenizer_path)
    encoder = spark.sparkContext.broadcast(
        DocumentEncoder(tokenizer_json, word_by_word)
    )

    def chunk_batch(texts: pa.Array) -> dict:
        tokens = encoder.value.encode(texts)
        ids = np.insert(tokens.values, tokens.offsets[1:], end_id)
        doc_lengths = tokens.lengths + 1
        chunk_counts = -(-doc_lengths // capacity)
        starts = capacity * concat_ranges(0, chunk_counts)
        chunks = Ragged(
            ids,
            lengths_to_offsets(
                np.minimum(np.repeat(doc_lengths, chunk_counts) - starts, capacity)
            ),
        )
        fields = {"start": starts, "length": chunks.lengths, "ids": chunks.to_binary()}
        chunks_by_doc = Ragged(
            pa.record_batch(fields).to_struct_array(), lengths_to_offsets(chunk_counts)
        )
        return {"doc_tokens": doc_lengths, "pieces": chunks_by_doc.to_lists()}

    texts = docs.select(col(key).alias("doc_id"), sanitize_text(text).alias("text"))
    schema = (
        "doc_tokens long, pieces array<struct<start: long, length: long, ids: binary>>"
    )
    tokenized = with_computed_columns(
        texts, col("text"), chunk_batch, schema, TOKENIZER_SLICE_BYTES
    )
    return tokenized.select("doc_id", "doc_tokens", inline_outer("pieces"))


class PackingPlan:
    """Map each chunk's zero-based global rank by length to a sequence and an offset."""

    def __init__(self, histogram: dict[int, int], capacity: int) -> None:
        runs, sequence_id = [], 0
        for pattern, num_sequences in minimum_slack_patterns(histogram, capacity):
            offset = 0
            for length, count in pattern.items():
                runs.append((length, sequence_id, num_sequences, offset, count))
                offset += length * count
            sequence_id += num_sequences
        table = np.array(sorted(runs), np.int64).reshape(-1, 5)
        (
            self._length,
            self._sequence,
            self._windows,
            self._offset,
            chunks_per_sequence,
        ) = table.T
        self._first_rank = lengths_to_offsets(self._windows * chunks_per_sequence)

    def places(self, ranks: np.ndarray) -> dict[str, np.ndarray]:
        """Return the ``sequence_id`` and ``offset`` of the chunks with the given ranks."""
        run = np.searchsorted(self._first_rank, ranks, "right") - 1
        slot, sequence_index = np.divmod(
            ranks - self._first_rank[run], self._windows[run]
        )
        offset = self._offset[run] + slot * self._length[run]
        return {"sequence_id": self._sequence[run] + sequence_index, "offset": offset}


def assign_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled from offset 0, both without gaps. Chunks of equal
    length are ordered by row hash, so the result is independent of partitioning. Duplicate rows
    each get their own position. Empty input returns an empty DataFrame.
    """
    rank_col = unique_name("rank")
    tiebreak_col = unique_name("tie")
    row_hash = xxhash64(*map(quoted, chunks.columns))
    # The tie-breaker lets any number of identical rows spread across range partitions.
    materialized = materialize(
        chunks.withColumn(tiebreak_col, monotonically_increasing_id())
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan = chunks.sparkSession.sparkContext.broadcast(PackingPlan(histogram, capacity))

    def assign_positions(ranks: pa.Array) -> dict:
        return plan.value.places(ranks.to_numpy())

    ranked, _ = number_rows(materialized, ["length", row_hash, tiebreak_col], rank_col)
    assigned = with_computed_columns(
        ranked, col(rank_col) - 1, assign_positions, "sequence_id long, offset long"
    )
    return assigned.drop(rank_col, tiebreak_col)


def assemble_sequences(
    assigned_chunks: DataFrame,
    pad_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    metadata_cols: Sequence[str] = ("doc_id", "start"),
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    ``ids`` is padded to ``capacity`` unless ``n_tokens`` is a power of two. ``pieces`` holds each
    chunk's ``offset`` and ``length``, which attention masks need, plus the ``metadata_cols``.
    """
    chunk_metadata = struct("offset", "length", *metadata_cols).alias("piece")
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(chunk_metadata, "ids"))).alias("parts"),
    )
    pad_count = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    pad_hex = lit(np.array(pad_id, TOKEN_ID).tobytes().hex())
    unpadded_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    ids = concat(unpadded_ids, unhex(repeat(pad_hex, pad_count.cast("int"))))
    return sequences.select(
        "sequence_id", "n_tokens", ids.alias("ids"), col("parts.piece").alias("pieces")
    )
