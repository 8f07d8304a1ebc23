"""An array-backed SentencePiece BPE model: vocabulary, merge table and pre-tokenization."""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import Ragged, lengths_to_offsets
from tallyhouse.llm.merging import PairTable, merge_words
from tallyhouse.llm.words import split_at_word_starts

SPACE_MARK = "▁"

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECE, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_ALGORITHM, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _TRIM_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_BPE = 2

_CODE_POINTS = 0x110000


class PieceModel:
    """A BPE model with byte fallback and no text normalization. Other models raise ``ValueError``.

    A symbol is a piece id or, for an out-of-vocabulary character, ``size`` plus its code point.
    """

    def __init__(self, serialized: bytes) -> None:
        fields = list(_iter_protobuf_fields(serialized))
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        texts = [piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces]
        vocab_by_type: dict[int, dict[str, int]] = {
            _NORMAL: {},
            _UNKNOWN: {},
            _CONTROL: {},
            _BYTE: {},
        }
        for piece_id, piece in enumerate(pieces):
            vocab_by_type.setdefault(piece.get(_KIND, _NORMAL), {})[
                texts[piece_id]
            ] = piece_id
        normal_vocab = vocab_by_type[_NORMAL]

        checks = {
            "is not a BPE model": trainer.get(_ALGORITHM) != _BPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "maps characters": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "trims spaces": normalizer.get(_TRIM_SPACES, 1),
            "has no piece for a space": " " not in normal_vocab
            or not normalizer.get(_ESCAPE_SPACES, 1),
            "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
            "has pieces that span words": any(
                " " in text.lstrip(" ") for text in normal_vocab
            ),
            "has user-defined or unused pieces": len(vocab_by_type) > 4,
        }
        if errors := [reason for reason, failed in checks.items() if failed]:
            raise ValueError(
                f"Unsupported SentencePiece model: it {' and '.join(errors)}"
            )

        self.size = len(pieces)
        self.dummy_prefix = bool(normalizer.get(_DUMMY_PREFIX, 1))
        self.control_ids = vocab_by_type[_CONTROL]
        self.byte_ids = np.array(
            [vocab_by_type[_BYTE][f"<0x{byte:02X}>"] for byte in range(256)]
        )
        self.opens_word = np.zeros(self.size, bool)
        self.opens_word[
            [piece_id for text, piece_id in normal_vocab.items() if text[0] == " "]
        ] = True

        unk_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        special_surfaces = {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        special_surfaces |= dict.fromkeys(vocab_by_type[_UNKNOWN].values(), unk_surface)
        special_surfaces |= dict.fromkeys(self.control_ids.values(), b"")
        self.surfaces = [
            special_surfaces.get(piece_id, text.encode())
            for piece_id, text in enumerate(texts)
        ]

        char_ids = {
            ord(text): piece_id
            for text, piece_id in normal_vocab.items()
            if len(text) == 1
        }
        self._symbols = np.arange(self.size, self.size + _CODE_POINTS, dtype=np.int32)
        self._symbols[list(char_ids)] = list(char_ids.values())
        scores = [
            struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
        ]
        self._pairs = _build_pair_table(normal_vocab, np.array(scores))

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts before each run of spaces and return the words with per-text offsets.

        No piece spans these boundaries, so each word can be merged independently.
        """
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self.dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        text = Ragged.from_arrow(texts)
        is_space = text.values == ord(" ")
        return split_at_word_starts(text, is_space[1:] > is_space[:-1])

    def merge(self, words: pa.Array) -> Ragged:
        """Apply BPE merges to each word until none apply, and return the resulting symbols."""
        joined = Ragged.from_arrow(words).values.tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        return merge_words(Ragged(self._symbols[code_points], offsets), self._pairs)

    def tokens_per_symbol(self, symbols: np.ndarray) -> np.ndarray:
        """Count one token per piece, and one per UTF-8 byte of an out-of-vocabulary character."""
        return 1 + np.searchsorted([0x80, 0x800, 0x10000], symbols - self.size, "right")


def _build_pair_table(vocab: dict[str, int], scores: np.ndarray) -> PairTable:
    """Build the merge table: pairs that concatenate to a piece, ranked by its score, descending."""
    ranks = np.unique(-scores, return_inverse=True)[1].tolist()
    return PairTable(
        {
            (vocab[text[:split]], vocab[text[split:]]): (ranks[piece_id], piece_id)
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a Protocol Buffers message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = 0
        for index, byte in enumerate(message[position : position + 10]):
            value |= (byte & 0x7F) << 7 * index
            if byte < 0x80:
                position += index + 1
                return value
        raise ValueError("Not a SentencePiece model")

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        elif wire_type in (1, 2, 5):
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[position : position + length]
            position += length
        else:
            raise ValueError("Not a SentencePiece model")
