"""Shared model fitting and evaluation utilities."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, exp, greatest, lit

from tallyhouse.functions.literals import complex_literal
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

# Rounding precision for predictions. Further digits only reflect floating-point summation order.
DECIMAL_PLACES = 6

Metrics = dict[str, float | None]


@dataclass(frozen=True)
class Evaluated:
    """Model output and evaluation metrics. Undefined metrics are ``None``."""

    rows: DataFrame
    metrics: Metrics


def log_model_result(model_name: str, rows: DataFrame, metrics: Metrics) -> Evaluated:
    """Log a model's metrics and return them with its output."""
    log.info("%s: %s", model_name, metrics)
    return Evaluated(rows, metrics)


def linear_score(features: Sequence[Column], weights: Sequence[float]) -> Column:
    """Return the weighted sum of features. One array literal lets refits reuse generated code."""
    weight_array = complex_literal([float(value) for value in weights], "array<double>")
    return sum(feature * weight_array[index] for index, feature in enumerate(features))


def fit_probability(
    examples: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return a probability expression over the same features.

    Falls back to the Laplace-smoothed base rate unless the examples contain both classes.
    """
    vector = array_to_vector(array(*features))
    label = col(label_col).cast("int")
    training = materialize(
        examples.select(vector.alias("features"), label.alias("label"))
    )
    row_count, positive_count = training.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    # With few features, the IRLS solver needs far fewer passes over the data than L-BFGS.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1 / row_count, tol=1e-2
    )
    model = regression.fit(training)
    log_odds = linear_score(features, model.coefficients.toArray()) + model.intercept
    return F.round(1 / (1 + exp(-log_odds)), DECIMAL_PLACES)


def fit_least_absolute(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    initial_weights: Sequence[float],
    iterations: int = 6,
) -> list[float]:
    """Fit weights that minimise absolute error, using iteratively reweighted least squares.

    Spark aggregates the normal equations, and only that small system is solved on the driver.
    Weak L2 regularisation towards ``initial_weights`` handles underdetermined systems.
    """
    inputs = [col(name) for name in feature_cols]
    moments = [
        F.sum(x * y / col("error")) for x in inputs for y in (*inputs, col(label_col))
    ]
    weights = prior = np.array(initial_weights, dtype=float)
    for _ in range(iterations):
        error = greatest(
            F.abs(col(label_col) - linear_score(inputs, weights)), lit(1.0)
        )
        sums = examples.withColumn("error", error).agg(*moments).first()
        equations = np.array([value or 0.0 for value in sums]).reshape(len(inputs), -1)
        system = equations[:, :-1] + np.eye(len(inputs)), equations[:, -1] + prior
        weights = np.linalg.lstsq(*system, rcond=None)[0]
    return weights.tolist()


def fit_kmeans(
    points: DataFrame, k: int, weight_col: str, restarts: int = 3
) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the lowest training cost.

    ``points`` should be materialized and have a ``features`` column.
    """

    def fit(seed: int) -> KMeansModel:
        # The block solver fails if there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=k, seed=seed, weightCol=weight_col, maxIter=25, tol=5e-3, solver="row"
        )
        return kmeans.fit(points)

    models = run_concurrently(
        points.sparkSession, *(partial(fit, seed) for seed in range(restarts))
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def probability_metrics(
    scored: DataFrame, probability_col: str, label_col: str
) -> Metrics:
    """Compute the row count, ROC AUC, mean predicted probability and observed positive rate."""
    scored = scored.select(probability_col, col(label_col).cast("double")).toDF(
        "score", "label"
    )
    row_count, mean_score, positive_rate = scored.agg(
        count("*"), avg("score"), avg("label")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    return {
        "rows": row_count,
        "auc": None if positive_rate in (None, 0, 1) else evaluator.evaluate(scored),
        "mean_probability": mean_score,
        "observed_share": positive_rate,
    }
