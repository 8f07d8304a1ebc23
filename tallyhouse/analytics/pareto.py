"""ABC (Pareto) classification of products: the top 80% of revenue, the next 15% and the rest.

A product's cumulative share includes all products with equal or higher revenue, so tied products
share a class. The running total is therefore computed over distinct revenue levels, with tied
products aggregated into one row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, substring, when

from tallyhouse.functions.literals import complex_literal
from tallyhouse.functions.money import coalesce_zero, percent, total
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import running_totals
from tallyhouse.operators.star import Star
from tallyhouse.sources.scratch import materialize

# Class labels and the inventory recommendation that the dashboard shows for each.
CLASS_A = "A - Top 80%"
CLASS_B = "B - Next 15%"
CLASS_C = "C - Bottom 5%"
CLASS_RECOMMENDATIONS = {
    CLASS_A: "Focus here — stock management priority",
    CLASS_B: "Monitor — moderate importance",
    CLASS_C: "Evaluate — consider discontinuing slow sellers",
}

UNSOLD = "none"


def classify_revenue_levels(
    products: DataFrame, by: Sequence[str] = (), a: float = 80, b: float = 95
) -> DataFrame:
    """Return the product count, revenue shares and ABC class for each distinct ``revenue`` value.

    A level is class A if its rounded cumulative share is at most ``a``, or else B if at most ``b``.
    """
    levels = products.groupBy(*by, "revenue").agg(
        count("*").alias("sku_count"), total("revenue").alias("level_revenue")
    )
    ranked = running_totals(levels, "level_revenue", [desc("revenue")], by).withColumns(
        {
            "pct_of_total": percent(col("revenue"), col("group_total")),
            "cumulative_pct": percent(col("running_total"), col("group_total")),
        }
    )
    cumulative_pct = col("cumulative_pct")
    abc_class = (
        when(cumulative_pct <= a, CLASS_A)
        .when(cumulative_pct <= b, CLASS_B)
        .otherwise(CLASS_C)
    )
    return ranked.withColumn("abc_class", abc_class).drop(
        "running_total", "group_total"
    )


def with_abc_class(
    products: DataFrame, by: Sequence[str] = (), a: float = 80, b: float = 95
) -> DataFrame:
    """Add ``pct_of_total``, ``cumulative_pct`` and ``abc_class`` based on product ``revenue``."""
    products = materialize(products)
    levels = classify_revenue_levels(products, by, a, b).drop(
        "sku_count", "level_revenue"
    )
    return lookup_join(products, materialize(levels), [*by, "revenue"])


def abc_analysis(
    star: Star, a: float = 80, b: float = 95, limit: int | None = 50
) -> DataFrame:
    """Return the Pareto ranking by descending revenue. Shares are computed before ``limit``."""
    products = materialize(star.product_revenue("stock_code", "description"))
    levels = classify_revenue_levels(products, a=a, b=b)
    sort_keys = [desc("revenue"), "stock_code"]
    if limit is None:
        ranking = lookup_join(products, materialize(levels), ["revenue"])
    else:
        ranking = (
            products.orderBy(*sort_keys).limit(limit).join(levels, "revenue", "left")
        )
    return ranking.orderBy(*sort_keys).select(
        "stock_code",
        "description",
        col("revenue").alias("total_revenue"),
        "pct_of_total",
        "cumulative_pct",
        "abc_class",
    )


def abc_summary(star: Star, a: float = 80, b: float = 95) -> DataFrame:
    """Return the SKU count and revenue per class across the whole catalogue."""
    return (
        classify_revenue_levels(star.product_revenue(), a=a, b=b)
        .groupBy("abc_class")
        .agg(
            F.sum("sku_count").alias("sku_count"),
            total("level_revenue").alias("revenue"),
        )
        .orderBy("abc_class")
    )


def abc_sku_share(star: Star) -> DataFrame:
    """Return ``abc_summary`` with each class's share of SKUs and inventory recommendation."""
    class_summary = materialize(abc_summary(star))
    total_skus = class_summary.agg(F.sum("sku_count")).scalar()
    return class_summary.withColumns(
        {
            "pct_of_skus": percent(col("sku_count"), total_skus, places=1),
            "action": complex_literal(CLASS_RECOMMENDATIONS, "map<string,string>")[
                col("abc_class")
            ],
        }
    )


def pareto_headline(star: Star) -> DataFrame:
    """Return the integer percentage of SKUs earning 80% of revenue; no row if class A is empty."""
    counts = classify_revenue_levels(star.product_revenue()).agg(
        F.sum(when(col("abc_class") == CLASS_A, col("sku_count"))).alias("a_sku_count"),
        F.sum("sku_count").alias("total_skus"),
    )
    class_a_pct = percent(col("a_sku_count"), col("total_skus"), places=0)
    return counts.where(col("a_sku_count") > 0).withColumn(
        "a_sku_pct", class_a_pct.cast("int")
    )


def abc_class_migration(star: Star) -> DataFrame:
    """Count products per ABC class transition for each pair of consecutive years with sales.

    Classes are computed per year and labelled by letter, or ``none`` if unsold in that year.
    """
    yearly_revenue = star.yearly_revenue_by("product_key").where(
        col("product_key").isNotNull()
    )
    current = with_abc_class(yearly_revenue, by=["year"]).select(
        "year",
        "product_key",
        "revenue",
        substring("abc_class", 1, 1).alias("abc_class"),
    )
    previous = current.select(
        (col("year") + 1).alias("year"),
        "product_key",
        col("abc_class").alias("previous_class"),
    )
    comparable_years = (
        current.select("year")
        .distinct()
        .join(previous.select("year").distinct(), "year")
    )
    return (
        current.join(previous, ["year", "product_key"], "full")
        .fillna(UNSOLD, ["previous_class", "abc_class"])
        .groupBy("year", "previous_class", "abc_class")
        .agg(
            count("*").alias("sku_count"),
            coalesce_zero(total("revenue")).alias("revenue"),
        )
        .join(comparable_years, "year")
    )
