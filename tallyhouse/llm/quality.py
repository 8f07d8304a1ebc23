"""A weakly supervised document quality classifier that needs no labelled data.

Heuristic labellers vote on every document. Expectation-maximisation estimates their accuracies
from the vote pattern counts, giving each document a probability of being high quality. These soft
labels train a linear model on hashed features, which also scores texts where all labellers abstain.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse.llm import ftrl
from tallyhouse.llm.arrays import Ragged, mix64
from tallyhouse.llm.label_model import LabelModel, fit_label_model
from tallyhouse.llm.labellers import LABELLERS, Labeller, WordFeatures, apply_labellers
from tallyhouse.llm.tasks import ROW_BYTES, sanitize_text, with_computed_columns
from tallyhouse.sources.files import unique_name

THRESHOLD = 0.5
TRAINING_CONFIG = ftrl.TrainingConfig(
    alpha=1.0, beta=0.1, l1=0.1, shard_bytes=8 << 20, max_shards=6
)

# Vote patterns are collected to the driver, and n labellers produce up to 3**n of them.
MAX_LABELLERS = 12

# Log-odds assigned to every text when the scorer has no training data.
_UNTRAINED_BIAS = 2.0


class QualityModel(NamedTuple):
    """The labeller ``names``, the fitted label model and the scorer trained on its soft labels."""

    names: tuple[str, ...]
    label_model: LabelModel
    scorer: ftrl.LinearModel

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each labeller."""
        return dict(zip(self.names, self.label_model.accuracies().tolist()))


def _hash_word_features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return hashed identity, shape and repetition features for each word."""
    words = WordFeatures(texts)
    length_bucket = np.minimum(words.lengths // 4, 5)
    shape = length_bucket << 16 | words.last_kinds.astype(int) << 8 | words.kinds
    repetition = -1 - words.is_stutter - 2 * words.repeats(3)
    features = (
        words.hashes,
        mix64(shape.view(np.uint64)),
        mix64(repetition.view(np.uint64)),
    )
    return [(words.text, hashes) for hashes in features]


def _sqrt_term_frequency(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return square-root term frequencies, so the L2 norm is at most 1 for any text length."""
    return np.sqrt(counts / totals)


FEATURIZER = ftrl.Featurizer(_hash_word_features, _sqrt_term_frequency)


def train(
    docs: DataFrame,
    text: str = "text",
    labellers: Mapping[str, Labeller] = LABELLERS,
    training: ftrl.TrainingConfig = TRAINING_CONFIG,
) -> QualityModel:
    """Fit the label model on all texts, and the scorer on a sample bounded by ``training``.

    The scorer's training texts are deduplicated, and blank texts are ignored. If no texts remain,
    the model accepts every non-blank text.
    """
    if len(labellers) > MAX_LABELLERS:
        raise ValueError(f"At most {MAX_LABELLERS} labellers can be combined")
    texts = docs.select(sanitize_text(text).alias("text")).where(_has_words("text"))
    base3_weights = 3 ** np.arange(len(labellers))

    def encode_votes(column: pa.Array) -> dict:
        sizes = Ragged.from_arrow(column).lengths + ROW_BYTES
        return {
            "pattern": apply_labellers(column, labellers) @ base3_weights,
            "size": sizes,
        }

    votes = with_computed_columns(
        texts, col("text"), encode_votes, "pattern long, size long"
    )
    pattern_stats = votes.groupBy("pattern").agg(count("*"), F.sum("size")).toArrow()
    patterns, doc_counts, sizes = (
        column.to_numpy() for column in pattern_stats.columns
    )
    label_model = fit_label_model(patterns[:, None] // base3_weights % 3, doc_counts)

    def compute_soft_labels(column: pa.Array) -> dict:
        return {"label": label_model.posterior(apply_labellers(column, labellers))}

    sample = ftrl.Sample.of(texts, int(sizes.sum()), training)
    labelled = with_computed_columns(
        sample.rows.distinct(), col("text"), compute_soft_labels, "label double"
    )
    scorer = ftrl.fit(
        sample._replace(rows=labelled), FEATURIZER, training, _UNTRAINED_BIAS
    )
    return QualityModel(tuple(labellers), label_model, scorer)


def with_scores(
    docs: DataFrame, model: QualityModel, text: str = "text", score_col: str = "score"
) -> DataFrame:
    """Add or overwrite ``score_col`` with the probability that each full text is high quality.

    Null, empty and blank texts score 0. All rows, including duplicates, and all other columns are
    preserved. Empty input returns an empty DataFrame.
    """
    scored = ftrl.with_scores(docs, model.scorer, FEATURIZER, text, score_col)
    return scored.withColumn(
        score_col, when(_has_words(text), col(score_col)).otherwise(0.0)
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    score_col = unique_name("score")
    return (
        with_scores(docs, model, text, score_col)
        .where(col(score_col) >= threshold)
        .drop(score_col)
    )


def _has_words(text: str) -> Column:
    return col(text).rlike(r"\S")
