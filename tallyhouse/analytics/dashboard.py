"""Sales dashboard datasets, overall and for each year in the year slicer.

Each one aggregates the fact table to a dimension's grain before joining it. This avoids skew: a
high-volume customer or product enters the join as a single row per year.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    when,
    year,
)

from tallyhouse.functions.dates import MONTH_NAMES, month_name
from tallyhouse.functions.money import sum_line_amounts, total
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.star import Star, Years


def kpi_totals(star: Star) -> DataFrame:
    """Return one row with gross revenue and distinct order and customer counts."""
    kpis = star.revenue_by("invoice", "customer_key").agg(*_kpi_card_aggs())
    return kpis.toDF("total_revenue", "total_orders", "total_customers")


def kpis_by_year(star: Star, years: Years = None) -> DataFrame:
    """Return KPIs per year. Distinct order and customer counts are not additive across years."""
    orders = star.yearly_revenue_by("invoice", "customer_key", years=years)
    return orders.groupBy("year").agg(*_kpi_card_aggs()).orderBy("year")


def kpi_cards_by_year(star: Star) -> DataFrame:
    """Return KPIs for each year in the slicer, plus an ``all`` row even when there are no sales."""
    orders = (
        star.facts()
        .groupBy(year("date_key").alias("year"), "invoice", "customer_key")
        .agg(
            count("*").alias("fact_rows"), sum_line_amounts("revenue").alias("revenue")
        )
    )
    placeholder_row = orders.sparkSession.range(1).select(lit(0).alias("fact_rows"))
    slicer_values = array(lit("all"), col("year").cast("string"))
    return (
        orders.unionByName(placeholder_row, allowMissingColumns=True)
        .withColumn("slicer", explode(slicer_values))
        .dropna(subset="slicer")
        .groupBy("slicer")
        .agg(F.sum("fact_rows").alias("fact_rows"), *_kpi_card_aggs())
    )


def monthly_revenue(star: Star, years: Years = None) -> DataFrame:
    """Return revenue for each month with sales, in chronological order."""
    month_label = month_name(col("month_number")).alias("month_name")
    return (
        star.yearly_revenue_by("month_number", years=years)
        .select("year", "month_number", month_label, "revenue")
        .orderBy("year", "month_number")
    )


def seasonality_matrix(star: Star) -> DataFrame:
    """Pivot revenue into a year-by-month matrix. A month without sales is null, not zero."""
    month_columns = (
        total(when(col("month_number") == number, col("revenue"))).alias(
            name[:3].lower()
        )
        for number, name in enumerate(MONTH_NAMES, start=1)
    )
    return (
        star.yearly_revenue_by("month_number")
        .groupBy("year")
        .agg(*month_columns)
        .orderBy("year")
    )


def top_products(star: Star, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue, combining stock codes that share a description."""
    return _lifetime_revenue_by(
        star.product_revenue("description"), "description"
    ).limit(n)


def top_countries(star: Star, n: int = 10) -> DataFrame:
    """Return the top ``n`` customer countries by revenue."""
    return _lifetime_revenue_by(star.customer_revenue("country"), "country").limit(n)


def category_revenue(star: Star) -> DataFrame:
    """Return revenue per product category, excluding sales without a stock code."""
    return _lifetime_revenue_by(
        star.product_revenue("category_bucket"), "category_bucket"
    )


def segment_revenue(star: Star) -> DataFrame:
    """Return revenue and customer count per value segment."""
    return _lifetime_revenue_by(
        star.customer_revenue("customer_segment"),
        "customer_segment",
        _customer_count_agg(),
    )


def top_products_by_year(star: Star, n: int = 10, years: Years = None) -> DataFrame:
    """Return ``top_products`` for each year."""
    return _top_n_per_year(star, "description", n, years)


def top_countries_by_year(star: Star, n: int = 10, years: Years = None) -> DataFrame:
    """Return ``top_countries`` for each year."""
    return _top_n_per_year(star, "country", n, years)


def category_revenue_by_year(star: Star, years: Years = None) -> DataFrame:
    """Return ``category_revenue`` for each year."""
    categories = _yearly_revenue_by(star, "category_bucket", years)
    return categories.orderBy("year", desc("revenue"), "category_bucket")


def segment_revenue_by_year(star: Star, years: Years = None) -> DataFrame:
    """Return yearly revenue and active customer count per lifetime value segment."""
    segments = _yearly_revenue_by(
        star, "customer_segment", years, _customer_count_agg()
    )
    return segments.orderBy("year", desc("revenue"), "customer_segment")


def _revenue_agg() -> Column:
    return total("revenue").alias("revenue")


def _customer_count_agg() -> Column:
    return count("*").alias("num_customers")


def _kpi_card_aggs() -> list[Column]:
    """Return the KPI aggregate expressions for order-level rows.

    Two distinct counts triple the row count, so callers pre-aggregate lines into orders.
    """
    return [
        _revenue_agg(),
        count_distinct("invoice").alias("orders"),
        count_distinct("customer_key").alias("customers"),
    ]


def _lifetime_revenue_by(
    member_revenue: DataFrame, attribute: str, *measures: Column
) -> DataFrame:
    """Sum per-product or per-customer revenue by ``attribute``, sorted by descending revenue."""
    totals = member_revenue.groupBy(attribute).agg(_revenue_agg(), *measures)
    return totals.orderBy(desc("revenue"), attribute)


def _yearly_revenue_by(
    star: Star, attribute: str, years: Years, *measures: Column
) -> DataFrame:
    """Sum revenue by year and ``attribute``, using lifetime attribute values for every year."""
    member_revenue = star.yearly_revenue_of(attribute, years)
    return member_revenue.groupBy("year", attribute).agg(_revenue_agg(), *measures)


def _top_n_per_year(star: Star, attribute: str, n: int, years: Years) -> DataFrame:
    sort_keys = [desc("revenue"), attribute]
    top_rows = top_per_group(
        _yearly_revenue_by(star, attribute, years), ["year"], sort_keys, n
    )
    return top_rows.orderBy("year", "position").drop("position")
