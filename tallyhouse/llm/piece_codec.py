"""SentencePiece encoding and decoding with vectorised BPE merges, matching the library's output.

Token ids are stored as ``array<int>`` or, if ``packed``, as a binary of little-endian unsigned
32-bit integers, which is smaller and is the format that training code memory-maps.

All three operators work row by row without a shuffle. They preserve all rows, including duplicates,
and return empty output for empty input. Other columns pass through unless an output column has the
same name. Null text is treated as empty, and text is never truncated.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length, lit, substring, transform

from tallyhouse.llm.arrays import Ragged, lengths_to_offsets, run_offsets
from tallyhouse.llm.piece_model import PieceModel
from tallyhouse.llm.tasks import sanitize_text, with_computed_columns
from tallyhouse.llm.vocabulary import (
    TOKEN_ID,
    TOKENIZER_SLICE_BYTES,
    WordCache,
    read_vocabulary,
)

_BEGIN, _END = "<s>", "</s>"


class PieceCodec:
    """Encode and decode batches of texts. Encoding adds BOS and EOS tokens if ``marked``."""

    def __init__(self, model: PieceModel, marked: bool = True) -> None:
        self._model = model
        self._marks = (
            (model.control_ids[_BEGIN], model.control_ids[_END]) if marked else None
        )
        self._cache = WordCache(self._encode_words)
        # Decode table layout: surface forms, the same forms without their first byte, then U+FFFD.
        stripped = [surface[1:] for surface in model.surfaces]
        self._surfaces = pa.array(
            [*model.surfaces, *stripped, "�".encode()], pa.large_binary()
        )
        self._unreadable = 2 * model.size
        all_ids = np.arange(self._unreadable + 1)
        self._is_high_byte = np.isin(all_ids, model.byte_ids[0x80:])
        self._is_visible = ~np.isin(all_ids, list(model.control_ids.values()))
        self._has_prefix = np.isin(
            all_ids, np.flatnonzero(model.opens_word & model.dummy_prefix)
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids for each text."""
        words, offsets = self._model.split(texts)
        ids_by_word = Ragged.from_arrow(self._cache.results(words), TOKEN_ID)
        ids = ids_by_word.values.astype("<i4")
        offsets = ids_by_word.offsets[offsets]
        if self._marks:
            ids = np.insert(
                ids, np.repeat(offsets, 2)[1:-1], np.tile(self._marks, len(texts))
            )
            offsets = offsets + 2 * np.arange(len(offsets))
        return Ragged(ids, offsets)

    def decode(self, rows: Ragged) -> pa.Array:
        """Decode each row of token ids to text."""
        in_vocabulary = (rows.values >= 0) & (rows.values < self._model.size)
        ids = np.where(in_vocabulary, rows.values, self._unreadable)
        ids[self._broken_bytes(Ragged(ids, rows.offsets))] = self._unreadable

        # Strip the dummy prefix space added during encoding from the first non-control piece.
        visible = np.flatnonzero(self._is_visible[ids])
        bounds = np.searchsorted(visible, rows.offsets)
        first_visible = visible[bounds[:-1][np.diff(bounds) > 0]]
        ids[first_visible[self._has_prefix[ids[first_visible]]]] += self._model.size

        pieces = Ragged.from_arrow(self._surfaces.take(ids))
        return Ragged(pieces.values, pieces.offsets[rows.offsets]).to_strings()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        symbols, offsets = self._model.merge(words)
        code_points = symbols[symbols >= self._model.size] - self._model.size
        fallback_bytes = (
            code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        )
        token_counts = self._model.tokens_per_symbol(symbols)
        ids = np.repeat(symbols, token_counts).astype(TOKEN_ID)
        ids[ids >= self._model.size] = self._model.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return Ragged(ids, lengths_to_offsets(token_counts)[offsets]).to_binary()

    def _broken_bytes(self, rows: Ragged) -> np.ndarray:
        """Return the positions of byte pieces that are not part of a valid UTF-8 sequence."""
        positions = np.flatnonzero(self._is_high_byte[rows.values])
        row_numbers = np.searchsorted(rows.offsets, positions, "right")
        runs = run_offsets(positions - np.arange(len(positions)), row_numbers)
        raw_bytes = Ragged.from_arrow(
            self._surfaces.take(rows.values[positions])
        ).values
        # Delimit runs with NUL. The decode/encode round trip turns each invalid byte into "?".
        delimited = (
            np.insert(raw_bytes, runs[:-1], 0)
            .tobytes()
            .decode(errors="surrogateescape")
        )
        reencoded = np.frombuffer(delimited.encode(errors="replace"), np.uint8)
        return positions[reencoded[reencoded != 0] == ord("?")]


def encode(
    docs: DataFrame,
    model_path: str,
    text: str = "text",
    marked: bool = True,
    packed: bool = False,
) -> DataFrame:
    """Add ``ids``, the token ids of each full text, wrapped in BOS and EOS if ``marked``."""
    codec = _broadcast_codec(docs, model_path, marked)

    def encode_batch(texts: pa.Array) -> dict:
        return {"ids": _ids_column(codec.value.encode(texts), packed)}

    return with_computed_columns(
        docs, sanitize_text(text), encode_batch, _ids_ddl(packed), TOKENIZER_SLICE_BYTES
    )


def decode(rows: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text decoded from each row's packed or unpacked token ids.

    A null ``ids`` value decodes to an empty string. Null elements, out-of-vocabulary ids and byte
    pieces that are not valid UTF-8 each decode to U+FFFD.
    """
    codec = _broadcast_codec(rows, model_path, marked=False)
    if rows.select(ids).dtypes[0][1] == "binary":
        aligned_length = length(ids) - length(ids) % TOKEN_ID.itemsize
        source, dtype = (
            coalesce(substring(ids, lit(1), aligned_length), lit(b"")),
            TOKEN_ID,
        )
    else:
        source, dtype = transform(ids, lambda token: coalesce(token, lit(-1))), np.int64

    def decode_batch(column: pa.Array) -> dict:
        return {"decoded": codec.value.decode(Ragged.from_arrow(column, dtype))}

    return with_computed_columns(rows, source, decode_batch, "decoded string")


def round_trip(
    docs: DataFrame,
    model_path: str,
    text: str = "text",
    marked: bool = True,
    packed: bool = False,
) -> DataFrame:
    """Run ``encode`` and then ``decode`` in a single pass, adding ``ids`` and ``decoded``."""
    codec = _broadcast_codec(docs, model_path, marked)

    def round_trip_batch(texts: pa.Array) -> dict:
        ids = codec.value.encode(texts)
        return {"ids": _ids_column(ids, packed), "decoded": codec.value.decode(ids)}

    schema = f"{_ids_ddl(packed)}, decoded string"
    return with_computed_columns(
        docs, sanitize_text(text), round_trip_batch, schema, TOKENIZER_SLICE_BYTES
    )


def _broadcast_codec(df: DataFrame, model_path: str, marked: bool) -> Broadcast:
    model = PieceModel(read_vocabulary(df.sparkSession, model_path))
    return df.sparkSession.sparkContext.broadcast(PieceCodec(model, marked))


def _ids_ddl(packed: bool) -> str:
    return "ids binary" if packed else "ids array<int>"


def _ids_column(ids: Ragged, packed: bool) -> pa.Array:
    return ids.to_binary() if packed else ids.to_lists()
