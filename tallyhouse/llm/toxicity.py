"""A toxicity classifier: FTRL-proximal logistic regression over hashed n-grams and skip-grams."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from tallyhouse.llm import ftrl
from tallyhouse.llm.arrays import GOLDEN_GAMMA, mix64, offsets_to_row_ids
from tallyhouse.llm.tasks import ROW_BYTES, hash_partition_id, sanitize_text
from tallyhouse.llm.words import Words
from tallyhouse.sources.files import unique_name
from tallyhouse.sources.scratch import materialize

THRESHOLD = 0.7
TRAINING = ftrl.TrainingConfig(alpha=1.0, beta=1.0, l1=1.0, one_sided=True, dropout=0.4)

# Maximum number of words skipped between the two words of a skip-bigram feature.
MAX_SKIP = 2

# Log-odds assigned to every text when there is no labelled training data.
_UNTRAINED_BIAS = -5.0

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NON_ASCII_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"


def _hash_word_ngrams(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash unigrams, bigrams and skip-bigrams. A word is a lowercased run of letters and digits."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
    )
    word_hashes, offsets = Words.of(normalised, _ASCII_SEPARATORS).hashes()
    row_ids = offsets_to_row_ids(offsets)
    left_hashes = word_hashes * GOLDEN_GAMMA
    ngrams = [(row_ids, word_hashes)]
    for distance in range(1, MAX_SKIP + 2):
        starts = np.flatnonzero(row_ids[:-distance] == row_ids[distance:])
        skip_salt = np.uint64(distance > 1)
        ngrams.append(
            (
                row_ids[starts],
                mix64(left_hashes[starts] + word_hashes[starts + distance] + skip_salt),
            )
        )
    return ngrams


def _binary_term_frequency(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return 1 per feature regardless of text length, so padding cannot dilute toxic terms."""
    return np.ones(len(counts))


FEATURIZER = ftrl.Featurizer(_hash_word_ngrams, _binary_term_frequency)


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    training: ftrl.TrainingConfig = TRAINING,
    max_labels: int = 200_000,
) -> ftrl.LinearModel:
    """Train the classifier on documents whose ``label`` is 0 or 1.

    The training set is bounded: labels are uniformly downsampled to about ``max_labels`` if there
    are more, and ``training`` limits how much of their text is used. Only that sample is shuffled.

    Features come only from the text, and only n-grams in toxic texts can get a weight. Null texts
    are treated as empty. Identical texts are deduplicated and their labels averaged. With no
    labelled documents, the model classifies everything as non-toxic.
    """
    valid_labels = labels.select(
        col(key).alias("doc"), col(label).cast("double").alias("label")
    )
    valid_labels = valid_labels.where(col("label").isin(0, 1))
    num_buckets = max(math.ceil(valid_labels.count() / max_labels), 1)
    sampled_labels = valid_labels.where(hash_partition_id(num_buckets, "doc") == 0)
    sampled_labels = sampled_labels.groupBy("doc").agg(avg("label").alias("label"))

    texts = docs.select(col(key).alias("doc"), sanitize_text(text).alias("text"))
    texts = texts.withColumns(
        {"digest": xxhash64("text"), "size": octet_length("text")}
    )
    deduplicated = materialize(
        texts.join(broadcast(sampled_labels), "doc")
        .groupBy("digest", "size")
        .agg(F.min("doc").alias("doc"), avg("label").alias("label"))
    )
    (total_bytes,) = deduplicated.agg(F.sum(col("size") + ROW_BYTES)).first()
    examples = texts.join(broadcast(deduplicated), ["doc", "digest", "size"])
    sample = ftrl.Sample.of(examples, total_bytes or 0, training)
    return ftrl.fit(sample, FEATURIZER, training, _UNTRAINED_BIAS)


def with_scores(
    docs: DataFrame,
    model: ftrl.LinearModel,
    text: str = "text",
    output_col: str = "score",
) -> DataFrame:
    """Add or replace ``output_col`` with the toxicity probability of each full text.

    Null or empty texts get the model's base rate. All rows, including duplicates, and all other
    columns are preserved. Empty input gives empty output.
    """
    return ftrl.with_scores(docs, model, FEATURIZER, text, output_col)


def drop_toxic(
    docs: DataFrame,
    model: ftrl.LinearModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    score_col = unique_name("score")
    return (
        with_scores(docs, model, text, score_col)
        .where(col(score_col) < threshold)
        .drop(score_col)
    )
