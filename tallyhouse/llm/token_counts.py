"""Token counting by rank-synchronous BPE merging, without materialising each text's token ids.

The distinct words of a batch are stored in one ragged array. Each round merges the lowest-ranked
pair in all words at once, and a text's count is summed over its words' remaining symbols.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import Ragged
from tallyhouse.llm.piece_model import PieceModel
from tallyhouse.llm.tasks import sanitize_text, with_computed_columns
from tallyhouse.llm.vocabulary import TOKENIZER_SLICE_BYTES, WordCache, read_vocabulary


class TokenCounter:
    """Counts tokens in texts using a SentencePiece model."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._cache = WordCache(self._count_words)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text, excluding BOS and EOS tokens."""
        words, offsets = self._model.split(texts)
        return Ragged(self._cache.results(words).to_numpy(), offsets).sums()

    def _count_words(self, words: pa.Array) -> pa.Array:
        merged_symbols = self._model.merge(words)
        token_counts = self._model.tokens_per_symbol(merged_symbols.values)
        return pa.array(Ragged(token_counts, merged_symbols.offsets).sums())


def count_tokens(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the token count of each text under a SentencePiece BPE model.

    Requires no shuffle. Null or empty texts have 0 tokens, long texts are never truncated, and
    strings such as ``<s>`` are treated as plain text. All rows, including duplicates, and all other
    columns are preserved; an existing ``n_tokens`` is replaced. Empty input gives empty output.
    """
    spark = docs.sparkSession
    model = PieceModel(read_vocabulary(spark, model_path))
    counter = spark.sparkContext.broadcast(TokenCounter(model))

    def count_batch(texts: pa.Array) -> dict:
        return {"n_tokens": counter.value.count(texts)}

    return with_computed_columns(
        docs, sanitize_text(text), count_batch, "n_tokens long", TOKENIZER_SLICE_BYTES
    )
