"""Cheap, overlapping heuristic labelling functions that vote on whether a text is ordinary prose.

They use only word shape and repetition, so no language-specific word lists are needed.
"""

from collections.abc import Callable, Mapping
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import Ragged, offsets_to_row_ids, run_start_mask
from tallyhouse.llm.label_model import ABSTAIN, BAD, GOOD
from tallyhouse.llm.words import Words, rolling_hashes, translate

LOWER, UPPER, DIGIT, STOP, PAUSE, BANG, SYMBOL, NON_ASCII = (
    1 << bit for bit in range(8)
)
LETTER = LOWER | UPPER | NON_ASCII

# ASCII characters in each character class. Quotes, hyphens and parentheses are unclassified.
_CHAR_CLASSES = {
    LOWER: ascii_lowercase,
    UPPER: ascii_uppercase,
    DIGIT: digits,
    STOP: ".?",
    PAUSE: ",;:",
    BANG: "!",
    SYMBOL: "#$%&*+<=>@[\\]^_{|}~",
}
_BYTE_TO_CHAR_CLASS = bytes(
    (
        NON_ASCII
        if byte > 127
        else sum(flag for flag, chars in _CHAR_CLASSES.items() if chr(byte) in chars)
    )
    for byte in range(256)
)


class WordFeatures:
    """Per-word features for a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words.of(texts)
        self.hashes, self.offsets = words.hashes()
        self.text, self.counts = offsets_to_row_ids(self.offsets), np.diff(self.offsets)
        self.lengths = words.ends - words.starts
        char_classes = translate(words.text.values, _BYTE_TO_CHAR_CLASS)
        self.kinds = np.bitwise_or.reduceat(char_classes, words.starts)
        self.last_kinds = char_classes[words.ends - 1]

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words selected by ``mask``, or 0 with no words."""
        return Ragged(mask, self.offsets).sums() / np.maximum(self.counts, 1)

    def has(self, char_classes: int) -> np.ndarray:
        """Return a mask of words containing a character from any of the given classes."""
        return self.kinds & char_classes != 0

    @cached_property
    def is_plain(self) -> np.ndarray:
        """Mask of alphabetic words that are not all uppercase and use only ordinary punctuation."""
        return self.has(LOWER | NON_ASCII) & ~self.has(DIGIT | BANG | SYMBOL)

    @cached_property
    def is_stutter(self) -> np.ndarray:
        """Mask of words that duplicate the previous word."""
        return ~run_start_mask(self.hashes, self.text)

    def repeats(self, ngram_size: int) -> np.ndarray:
        """Return a mask of words that start an n-gram seen earlier in the same text."""
        end_row_ids = self.text[ngram_size - 1 :]
        starts = np.flatnonzero(self.text[: len(end_row_ids)] == end_row_ids)
        # Pack (hash, position) into one key so a single sort groups equal n-grams in text order.
        position_bits = len(self.hashes).bit_length()
        keys = rolling_hashes(self.hashes, ngram_size)[
            starts
        ] << position_bits | starts.view(np.uint64)
        keys.sort()
        starts = (keys & (1 << position_bits) - 1).view(np.int64)
        is_repeat = np.zeros(len(self.hashes), bool)
        is_repeat[starts[~run_start_mask(keys >> position_bits, self.text[starts])]] = (
            True
        )
        return is_repeat


class Labeller(NamedTuple):
    """Votes by comparing the fraction of matching words to the ``good`` and ``bad`` thresholds.

    Abstains between the thresholds and on texts with fewer than ``min_words`` words.
    """

    marks: Callable[[WordFeatures], np.ndarray]
    good: float
    bad: float
    min_words: int = 4

    def vote(self, features: WordFeatures) -> np.ndarray:
        """Return one vote per text."""
        bad_score = (features.share(self.marks(features)) - self.good) / (
            self.bad - self.good
        )
        too_short = features.counts < self.min_words
        return np.select(
            [too_short, bad_score >= 1, bad_score <= 0], [ABSTAIN, BAD, GOOD], ABSTAIN
        )


LABELLERS: Mapping[str, Labeller] = {
    "plain_words": Labeller(lambda words: words.is_plain, 0.85, 0.6, min_words=0),
    "symbols": Labeller(lambda words: words.has(SYMBOL), 0.05, 0.25),
    "odd_endings": Labeller(
        lambda words: words.last_kinds & (BANG | SYMBOL) != 0, 0.05, 0.2
    ),
    "no_letters": Labeller(lambda words: ~words.has(LETTER), 0.1, 0.35, min_words=20),
    "capitals": Labeller(lambda words: words.has(UPPER) > words.has(LOWER), 0.1, 0.4),
    "function_words": Labeller(
        lambda words: words.is_plain & (words.lengths <= 4), 0.15, 0.05, 30
    ),
    "sentences": Labeller(
        lambda words: words.last_kinds & (STOP | PAUSE) != 0, 0.04, 0.02, 50
    ),
    "stutter": Labeller(lambda words: words.is_stutter, 0.08, 0.25, min_words=8),
    "repeated_words": Labeller(lambda words: words.repeats(1), 0.6, 0.85, min_words=8),
    "repeated_pairs": Labeller(lambda words: words.repeats(2), 0.25, 0.5, min_words=8),
    "repeated_phrases": Labeller(lambda words: words.repeats(4), 0.2, 0.5, min_words=8),
}


def apply_labellers(texts: pa.Array, labellers: Mapping[str, Labeller]) -> np.ndarray:
    """Return a vote matrix with one row per text and one column per labeller."""
    features = WordFeatures(texts)
    return np.stack(
        [labeller.vote(features) for labeller in labellers.values()], axis=1
    )
