"""A category classifier trained on buyers' labels, for products the keyword rules miss or mislabel."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, avg, col, count, explode, lit

from tallyhouse.functions.text import words
from tallyhouse.ml.fitting import Evaluated, log_model_result
from tallyhouse.operators.categories import OTHER
from tallyhouse.operators.cleaning import filter_with_stock_code
from tallyhouse.operators.dimensions import canonical_descriptions
from tallyhouse.sources.scratch import materialize

_FEATURES_PER_WORD = 16


def learn_product_categories(
    sales: DataFrame,
    labels: DataFrame,
    smoothing: float = 0.1,
    max_features: int = 2**20,
) -> Evaluated:
    """Predict each product's category from the words in its description using naive Bayes.

    ``held_out`` labels are excluded from training and used to measure ``accuracy``. Words are
    hashed into at most ``max_features`` features, which bounds the model size. Increase it if the
    vocabulary approaches a tenth of that value, to limit hash collisions.
    """
    labels = labels.select("stock_code", col("category").alias("label"), "held_out")
    products = materialize(
        canonical_descriptions(filter_with_stock_code(sales))
        .join(labels, "stock_code", "left")
        .withColumn("words", words("description"))
    )
    train_df = products.where(~col("held_out"))
    if train_df.isEmpty():
        predictions = products.withColumn("predicted_category", lit(OTHER))
    else:
        predictions = fit_category_model(train_df, smoothing, max_features).transform(
            products
        )

    result = predictions.select(
        "stock_code", "description", "label", "held_out", "predicted_category"
    )
    is_correct = (col("predicted_category") == col("label")).cast("double")
    num_held_out, accuracy = (
        result.where("held_out").agg(count("*"), avg(is_correct)).first()
    )
    return log_model_result(
        "Product categories", result, {"held_out": num_held_out, "accuracy": accuracy}
    )


def fit_category_model(
    train_df: DataFrame, smoothing: float, max_features: int
) -> PipelineModel:
    """Fit a pipeline that maps ``words`` to ``predicted_category`` on rows with a ``label``."""
    words_df = train_df.select(explode("words").alias("word"))
    (vocab_size,) = words_df.agg(approx_count_distinct("word")).first()
    num_features = min(
        max_features, 2 ** (_FEATURES_PER_WORD * max(vocab_size, 1)).bit_length()
    )

    indexer = StringIndexer(
        inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(train_df)
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        NaiveBayes(
            labelCol="class",
            smoothing=smoothing,
            probabilityCol="",
            rawPredictionCol="",
        ),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=indexer_model.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(indexer_model.transform(train_df))
