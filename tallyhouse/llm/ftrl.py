"""Sparse logistic regression on hashed text features with FTRL-Proximal (McMahan et al., 2013).

Labelled texts are hash-partitioned into shards, each task fits one model per shard, and Spark
averages the weights. L1 regularisation keeps the model sparse and small enough to broadcast.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tallyhouse.llm.arrays import (
    HashSet,
    Ragged,
    lengths_to_offsets,
    offsets_to_row_ids,
    run_start_mask,
    unique_counts,
)
from tallyhouse.llm.tasks import (
    hash_partition_id,
    ship_library,
    iter_slices,
    sanitize_text,
    with_computed_columns,
)
from tallyhouse.sources.scratch import scratch_tables

# The bias is stored in the row with a null feature.
_WEIGHTS_SCHEMA = "feature long, weight double"

# Additive smoothing for log-count ratios, as a pseudo-count of texts with the mean label.
_PRIOR_TEXTS = 10

# A feature must be this many times as frequent in positive texts to count as informative. Lower
# ratios arise by chance, from features shared by a few long or mislabelled texts.
_CHANCE_RATIO = 2.5


class SparseExamples(NamedTuple):
    """CSR feature matrix: ``columns`` and ``values`` for text ``i`` start at ``offsets[i]``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


class Featurizer(NamedTuple):
    """Converts texts to hashed features.

    ``hashed`` returns groups of (text index, hash) arrays with one entry per feature occurrence.
    ``value`` computes a feature's value from its count in a text and that text's total count.
    """

    hashed: Callable[[pa.Array], list[tuple[np.ndarray, np.ndarray]]]
    value: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def examples(self, texts: pa.Array, vocabulary: HashSet) -> SparseExamples:
        """Vectorise texts into a sparse matrix with one column per vocabulary feature."""
        cells, totals = [], np.zeros(len(texts), np.int64)
        for row_ids, hashes in self.hashed(texts):
            positions, columns = vocabulary.find(hashes)
            cells.append(row_ids[positions] << 32 | columns)
            totals += np.diff(np.searchsorted(row_ids, np.arange(len(texts) + 1)))
        cells, counts = unique_counts(np.concatenate(cells))
        values = self.value(counts, totals[cells >> 32]).astype(np.float32)
        offsets = np.searchsorted(cells, np.arange(len(texts) + 1) << 32)
        return SparseExamples(cells.astype(np.int32), values, offsets)


class TrainingConfig(NamedTuple):
    """FTRL hyperparameters and limits on training data and model size.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. Each
    shard trains for ``epochs`` passes, or more if needed to reach ``min_steps``, on features that
    occur in at least ``min_support`` of its texts. Training reads at most ``max_shards`` shards of
    ``shard_bytes`` each; larger inputs are sampled uniformly. The model keeps at most
    ``max_weights`` weights, chosen by magnitude.

    ``one_sided`` suits a rare class with a few strongly predictive features. It builds the
    vocabulary from positive texts only and scales features by their log-count ratio (Wang and
    Manning, 2012), so discriminative ones are learned fastest. Each step drops a ``dropout``
    fraction of a text's features (Wager et al., 2013) to prevent correlated ones from co-adapting.
    """

    alpha: float
    beta: float
    l1: float
    l2: float = 0.0
    one_sided: bool = False
    dropout: float = 0.0
    epochs: int = 4
    min_steps: int = 10_000
    min_support: int = 2
    shard_bytes: int = 24 << 20
    max_shards: int = 12
    max_weights: int = 1 << 19


class LinearModel(NamedTuple):
    """Sparse linear model: feature ``hashes`` in ascending order, ``weights`` and a ``bias``."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame for storage."""
        return spark.createDataFrame(self.to_table(), _WEIGHTS_SCHEMA)

    def to_table(self) -> pa.Table:
        """Return an Arrow table with one row per weight and a null-feature row for the bias."""
        features = pa.concat_arrays(
            [pa.array(self.hashes.view(np.int64)), pa.nulls(1, pa.int64())]
        )
        return pa.table(
            {"feature": features, "weight": np.append(self.weights, self.bias)}
        )

    @classmethod
    def from_frame(
        cls, weights_df: DataFrame, default_bias: float = 0.0
    ) -> "LinearModel":
        """Load a model from a DataFrame produced by ``to_frame``."""
        table = weights_df.toArrow()
        bias = table["weight"].filter(table["feature"].is_null()).to_pylist() or [
            default_bias
        ]
        hashes, values = (column.to_numpy() for column in table.drop_null().columns)
        order = np.argsort(hashes.view(np.uint64))
        return cls(hashes.view(np.uint64)[order], values[order], bias[0])


class Sample(NamedTuple):
    """Sharded training ``rows``, each with its ``text`` and ``shard`` ID."""

    rows: DataFrame
    shards: int

    @classmethod
    def of(cls, df: DataFrame, total_bytes: int, config: TrainingConfig) -> "Sample":
        """Sample and shard rows by text hash, given the input size in ``total_bytes``."""
        num_buckets = max(math.ceil(total_bytes / config.shard_bytes), 1)
        num_shards = min(num_buckets, config.max_shards)
        sharded_df = df.withColumn("shard", hash_partition_id(num_buckets, "text"))
        return cls(sharded_df.where(col("shard") < num_shards), num_shards)


def fit(
    sample: Sample, featurizer: Featurizer, config: TrainingConfig, default_bias: float
) -> LinearModel:
    """Fit a model to the sample's ``label`` column, which holds probabilities.

    An empty sample yields a model with no weights and ``default_bias``.
    """
    spark = sample.rows.sparkSession
    ship_library(spark)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("text")
        return _fit_texts(
            shard["text"], shard["label"].to_numpy(), featurizer, config
        ).to_table()

    train_df = sample.rows.select("shard", "text", "label")
    by_shard = train_df.repartitionById(sample.shards, "shard").groupBy("shard")
    with scratch_tables(spark, "weights") as materialize:
        weights_df = materialize(by_shard.applyInArrow(fit_shard, _WEIGHTS_SCHEMA))
        num_models = weights_df.where("feature IS NULL").count()
        mean_df = weights_df.groupBy("feature").agg(
            (F.sum("weight") / max(num_models, 1)).alias("weight")
        )
        ranked_df = mean_df.orderBy(isnotnull("feature"), -F.abs("weight"), "feature")
        return LinearModel.from_frame(
            ranked_df.limit(config.max_weights + 1), default_bias
        )


def with_scores(
    df: DataFrame,
    model: LinearModel,
    featurizer: Featurizer,
    text_col: str,
    output_col: str,
) -> DataFrame:
    """Add a column with the predicted probability for each full text, without a shuffle."""
    broadcast_scorer = df.sparkSession.sparkContext.broadcast(
        _Scorer(model, featurizer)
    )

    def score_batch(texts: pa.Array) -> dict:
        return {output_col: broadcast_scorer.value.probabilities(texts)}

    return with_computed_columns(
        df, sanitize_text(text_col), score_batch, f"`{output_col}` double"
    )


class _Scorer:
    def __init__(self, model: LinearModel, featurizer: Featurizer) -> None:
        self._model = model
        self._features = featurizer
        self._known = None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        self._known = self._known or HashSet(self._model.hashes)
        columns, values, offsets = self._features.examples(texts, self._known)
        margins = np.bincount(
            offsets_to_row_ids(offsets),
            self._model.weights[columns] * values,
            len(texts),
        )
        return (1 + np.tanh((margins + self._model.bias) / 2)) / 2


def fit_ftrl_proximal(
    examples: SparseExamples,
    labels: np.ndarray,
    num_features: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Run online FTRL-Proximal updates in seeded random order and return the weights and bias."""
    alpha = config.alpha
    beta = config.beta
    l1 = config.l1
    l2 = config.l2
    # Append a bias column to every example. It is exempt from L1 and dropout.
    offsets = examples.offsets + np.arange(len(labels) + 1)
    columns = np.insert(examples.columns, examples.offsets[1:], num_features)
    values = np.insert(examples.values, examples.offsets[1:], 1)
    gradient_sums = np.zeros(num_features + 1)
    gradient_norms = np.zeros(num_features + 1)

    def compute_weights(sums: np.ndarray, norms: np.ndarray) -> np.ndarray:
        thresholded = sums.clip(-l1, l1) - sums
        thresholded[-1] = -sums[-1]
        return thresholded / ((beta + norms) / alpha + l2)

    rng = np.random.default_rng(0)
    for _ in range(max(config.epochs, math.ceil(config.min_steps / len(labels)))):
        for row_id in rng.permutation(len(labels)).tolist():
            span = slice(offsets[row_id], offsets[row_id + 1])
            active = columns[span].astype(np.intp)
            x = values[span].astype(float)
            if config.dropout:
                keep_mask = rng.random(len(active)) >= config.dropout
                keep_mask[-1] = True
                active, x = active[keep_mask], x[keep_mask]
            sums, norms = gradient_sums[active], gradient_norms[active]
            weights = compute_weights(sums, norms)
            gradient = ((1 + math.tanh(weights @ x / 2)) / 2 - labels[row_id]) * x
            gradient_norms[active] = new_norms = np.sqrt(
                norms * norms + gradient * gradient
            )
            gradient_sums[active] = (
                sums + gradient - (new_norms - norms) / alpha * weights
            )
    weights = compute_weights(gradient_sums, gradient_norms)
    return weights[:-1], float(weights[-1])


def _fit_texts(
    texts: pa.ChunkedArray,
    labels: np.ndarray,
    featurizer: Featurizer,
    config: TrainingConfig,
) -> LinearModel:
    vocabulary_texts = texts.filter(labels > 0) if config.one_sided else texts
    vocabulary = _build_vocabulary(vocabulary_texts, featurizer, config)
    columns, values, offsets = zip(
        *(featurizer.examples(batch, vocabulary) for batch in iter_slices(texts))
    )
    columns = np.concatenate(columns)
    values = np.concatenate(values)
    lengths = np.concatenate([np.diff(batch_offsets) for batch_offsets in offsets])

    scales = np.ones(len(vocabulary.hashes), np.float32)
    if config.one_sided and 0 < (pos_rate := labels.mean()) < 1:
        pos_counts = np.bincount(columns, np.repeat(labels, lengths), len(scales))
        neg_counts = np.bincount(columns, minlength=len(scales)) - pos_counts
        ratios = (pos_counts / pos_rate + _PRIOR_TEXTS) / (
            neg_counts / (1 - pos_rate) + _PRIOR_TEXTS
        )
        scales = np.log(ratios / _CHANCE_RATIO, dtype=np.float32).clip(min=0)

    is_informative = (scales > 0)[columns]
    columns, offsets = Ragged(columns, lengths_to_offsets(lengths)).where(
        is_informative
    )
    examples = SparseExamples(
        columns, values[is_informative] * scales[columns], offsets
    )
    weights, bias = fit_ftrl_proximal(examples, labels, len(scales), config)
    return LinearModel(
        vocabulary.hashes[weights != 0], (weights * scales)[weights != 0], bias
    )


def _build_vocabulary(
    texts: pa.ChunkedArray, featurizer: Featurizer, config: TrainingConfig
) -> HashSet:
    """Return the feature hashes with a document frequency of at least ``min_support``."""
    deduped_hashes = [np.empty(0, np.uint64)]
    for batch in iter_slices(texts):
        for row_ids, hashes in featurizer.hashed(batch):
            order = np.argsort(hashes, kind="stable")
            deduped_hashes.append(
                hashes[order][run_start_mask(hashes[order], row_ids[order])]
            )
    hashes = np.concatenate(deduped_hashes)
    deduped_hashes.clear()
    hashes.sort()
    shifted = hashes[config.min_support - 1 :]
    return HashSet(unique_counts(shifted[shifted == hashes[: len(shifted)]])[0])
