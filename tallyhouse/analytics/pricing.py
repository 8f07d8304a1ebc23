"""Detect price outliers that pass the cleaning rules but are likely data entry errors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.money import line_value
from tallyhouse.operators.cleaning import filter_with_stock_code
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import running_totals
from tallyhouse.sources.scratch import materialize


def median_prices(sales: DataFrame, min_lines: int = 1) -> DataFrame:
    """Compute the exact lower median price for each product with at least ``min_lines`` lines.

    Uses a cumulative count over each product's distinct prices, so no single task has to hold
    all the lines of a high-volume product.
    """
    price_counts = filter_with_stock_code(sales).groupBy("stock_code", "price").count()
    doubled_rank = col("running_total") * 2
    num_lines = col("group_total")
    is_median = (doubled_rank >= num_lines) & (
        doubled_rank - col("count") * 2 < num_lines
    )
    return (
        running_totals(price_counts, "count", ["price"], by=["stock_code"])
        .where(is_median & (num_lines >= min_lines))
        .select("stock_code", col("price").alias("median_price"))
    )


def price_outliers(sales: DataFrame, factor: int = 5, min_lines: int = 10) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their product's median.

    ``revenue_effect`` is the revenue gained or lost relative to selling at the median price.
    """
    price = col("price")
    median = col("median_price")
    medians = materialize(median_prices(sales, min_lines))
    columns = ["invoice", "stock_code", "quantity", "price"]
    return (
        lookup_join(sales.select(*columns), medians, ["stock_code"], "inner")
        .where((price > median * factor) | (price * factor < median))
        .select(
            *columns,
            median,
            line_value(col("quantity"), price - median).alias("revenue_effect")
        )
    )
