"""Sketch-based approximations and ML queries. The models log their evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import sketches
from tallyhouse.ml import (
    cancellation_risk,
    categories,
    customer_clusters,
    demand,
    recommendations,
    repurchase,
    themes,
)
from tallyhouse.operators import dimensions
from tallyhouse.queries.starting_points import (
    load_categorized_star,
    create_empty_warehouse,
    load_sales,
    load_star,
)
from tallyhouse.sources import inputs


def approx_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored monthly sketches to distinct orders and customers by month, year and total."""
    monthly_sketches = sketches.monthly_kpi_sketches(load_sales(spark, data_dir))
    stored = create_empty_warehouse(spark).replace_table(
        "monthly_kpi_sketches", monthly_sketches
    )
    return sketches.roll_up_kpi_sketches(stored)


def approx_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign value segments using approximate spend thresholds instead of a global ranking."""
    return sketches.approx_customer_segments(
        dimensions.customer_spend(load_sales(spark, data_dir))
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently ordered products per year, with an error bound."""
    return sketches.approx_frequent_products(load_sales(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles for each customer country."""
    return sketches.approx_order_value_quantiles(load_star(spark, data_dir))


def learn_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category with a model trained on the buyers' labels."""
    labels = inputs.product_labels(spark, data_dir)
    return categories.learn_product_categories(load_sales(spark, data_dir), labels).rows


def discover_product_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new categories and candidate keywords for products that match no rule."""
    return themes.discover_product_themes(load_categorized_star(spark, data_dir)).rows


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units sold per product for the last three months."""
    return demand.forecast_product_demand(load_sales(spark, data_dir)).rows


def forecast_coming_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units per product for the three months after the data ends, for replenishment."""
    return demand.forecast_coming_demand(load_sales(spark, data_dir))


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five clusters by recency, frequency and monetary value (RFM)."""
    return customer_clusters.cluster_customers(load_sales(spark, data_dir)).rows


def predict_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's repurchase probability and actual outcome for the last 90 days."""
    return repurchase.predict_repurchase(load_sales(spark, data_dir)).rows


def predict_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellation risk scores and actual outcomes for recent purchases."""
    return cancellation_risk.predict_cancellations(
        inputs.invoice_lines(spark, data_dir)
    ).rows


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unpurchased products per customer and flag those purchased later."""
    return recommendations.recommend_products(load_sales(spark, data_dir)).rows
