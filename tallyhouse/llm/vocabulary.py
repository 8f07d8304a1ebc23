"""Shared tokenizer helpers: vocabulary loading and per-word caching."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tallyhouse.sources.files import Folder

# Token ids in binary columns are little-endian unsigned 32-bit integers.
TOKEN_ID = np.dtype("<u4")

# Tokenizers use larger slices than other operators, since they process each distinct word once.
TOKENIZER_SLICE_BYTES = 4 << 20

# The vocabulary is broadcast to every executor, so larger files are rejected.
MAX_VOCABULARY_BYTES = 256 << 20


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from any file system, looking up bare names in ``TOKENIZER_DIR``."""
    if "/" not in path:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Give the full path of {path}, or set TOKENIZER_DIR to its folder"
            )
        path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{path}"
    folder, name = Folder.holding(spark, path)
    if folder.size_of(name) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer's vocabulary")
    return folder.read_bytes(name)


class WordCache:
    """Caches one result per distinct word. The cache resets once it exceeds ``capacity`` bytes."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 64 << 20
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._words = self._results = None

    def results(self, words: pa.Array) -> pa.Array:
        """Return the result for each word in input order, computing only the cache misses."""
        if (
            self._words is None
            or self._words.nbytes + self._results.nbytes > self._capacity
        ):
            self._words = pa.array([], words.type)
            self._results = self._compute(self._words)
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary

        # The cache is the larger side, so build the hash table on the batch and probe it with the cache.
        batch_indices = (
            pc.index_in(self._words, distinct_words)
            .fill_null(len(distinct_words))
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_words) + 1, -1)
        cache_indices[batch_indices] = np.arange(len(batch_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            self._results = pa.concat_arrays([self._results, self._compute(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        return self._results.take(cache_indices[:-1]).take(encoded.indices)
