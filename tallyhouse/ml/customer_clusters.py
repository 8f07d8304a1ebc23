"""RFM (recency, frequency, monetary) customer segmentation: a richer view than spend deciles."""

from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    log1p,
)

from tallyhouse.functions.literals import complex_literal
from tallyhouse.functions.money import sum_line_amounts
from tallyhouse.ml.fitting import Evaluated, log_model_result, fit_kmeans
from tallyhouse.operators.cleaning import filter_dated_sales
from tallyhouse.sources.scratch import materialize

MEASURES = ("recency_days", "num_orders", "total_spend")


def compute_rfm(sales: DataFrame) -> DataFrame:
    """Compute recency, order count and spend per customer from dated sales, as of the last date."""
    customers = materialize(
        filter_dated_sales(sales)
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last_sale"),
            count_distinct("invoice").alias("num_orders"),
            sum_line_amounts("revenue").alias("total_spend"),
        )
    )
    recency = datediff(customers.agg(F.max("last_sale")).scalar(), "last_sale")
    return customers.withColumn("recency_days", recency).select(
        "customer_id", *MEASURES
    )


def cluster_customers(
    sales: DataFrame, groups: int = 5, restarts: int = 3
) -> Evaluated:
    """Cluster customers with k-means on log-transformed, standardised RFM features.

    ``cluster_id`` is numbered from 1 by ascending mean spend. The random restart with the lowest
    cost is kept; ``unexplained_share`` is its ratio of within-cluster to total variance.
    """
    customers = compute_rfm(sales)
    num_customers = customers.count()
    if num_customers < 2:
        single_cluster = customers.withColumn("cluster_id", lit(1))
        return log_model_result(
            "Customer clusters", single_cluster, {"unexplained_share": None}
        )

    log_features = array(*(log1p(coalesce(name, lit(0))) for name in MEASURES))
    points = customers.withColumn("logs", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True).fit(
        points
    )
    points = materialize(scaler.transform(points).drop("logs"))

    # Deduplicate feature vectors into weighted points to avoid duplicate initial centroids.
    weighted_points = materialize(
        points.groupBy("features").agg(count("*").alias("customers"))
    )
    best_model = fit_kmeans(weighted_points, groups, "customers", restarts)
    predictions = best_model.transform(points)

    result = predictions.select(
        *customers.columns, _rank_clusters_by_spend(predictions).alias("cluster_id")
    )
    total_sum_squares = (num_customers - 1) * scaler.std.numNonzeros()
    unexplained_share = (
        float(best_model.summary.trainingCost / total_sum_squares)
        if total_sum_squares
        else None
    )
    return log_model_result(
        "Customer clusters", result, {"unexplained_share": unexplained_share}
    )


def _rank_clusters_by_spend(predictions: DataFrame) -> Column:
    """Return the 1-based rank of each row's predicted cluster by ascending mean spend."""
    mean_spend = predictions.groupBy("prediction").agg(avg("total_spend")).collect()
    ranked_clusters = [
        cluster
        for _, cluster in sorted((spend or 0, cluster) for cluster, spend in mean_spend)
    ]
    return array_position(
        complex_literal(ranked_clusters, "array<int>"), col("prediction")
    ).cast("int")
