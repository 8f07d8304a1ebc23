"""Approximate aggregations with stated error bounds and small shuffles at any input size."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import month_label
from tallyhouse.functions.money import sum_line_amounts, total
from tallyhouse.operators.cleaning import filter_with_stock_code, filter_dated_sales
from tallyhouse.operators.dimensions import HIGH_VALUE, LOW_VALUE, MID_VALUE
from tallyhouse.operators.star import Star
from tallyhouse.sources.scratch import materialize

ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_kpi_sketches(sales: DataFrame, log2_registers: int = 15) -> DataFrame:
    """Build a mergeable KPI summary per month, plus one with null year and month for undated sales.

    Orders and customers are HyperLogLog sketches. At the default size each takes at most 32 KiB
    and has a standard error of 0.6%.
    """
    # Hash invoices first because HLL sketches ignore empty strings.
    return sales.groupBy(
        F.year("invoice_date").alias("year"),
        F.month("invoice_date").alias("month_number"),
    ).agg(
        sum_line_amounts("revenue").alias("revenue"),
        hll_sketch_agg(xxhash64("invoice"), log2_registers).alias("orders"),
        hll_sketch_agg("customer_id", log2_registers).alias("customers"),
    )


def roll_up_kpi_sketches(summaries: DataFrame) -> DataFrame:
    """Merge monthly summaries into KPIs per month, per year and overall (``all``)."""
    month = month_label("year", "month_number")
    year = format_string("%04d", "year")
    is_dated = col("year").isNotNull()
    overall = lit("all")
    periods = when(is_dated, array(month, year, overall)).otherwise(array(overall))
    return (
        summaries.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            total("revenue").alias("revenue"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def approx_customer_segments(
    spend: DataFrame, mid: float = 0.5, high: float = 0.8, rank_error: float = 0.001
) -> DataFrame:
    """Segment customers by two approximate spend quantiles, avoiding a global sort."""
    spend = materialize(spend)
    quantiles = percentile_approx("total_spend", [mid, high], math.ceil(1 / rank_error))
    cutoffs = spend.agg(quantiles).scalar()
    segment = (
        when(col("total_spend") > col("high_cutoff"), HIGH_VALUE)
        .when(col("total_spend") > col("mid_cutoff"), MID_VALUE)
        .otherwise(LOW_VALUE)
    )
    with_cutoffs = spend.withColumns(
        {"mid_cutoff": cutoffs[0], "high_cutoff": cutoffs[1]}
    )
    return with_cutoffs.withColumn("customer_segment", segment)


def approx_frequent_products(
    sales: DataFrame, min_share: float = 0.002, tolerance: float = 0.001
) -> DataFrame:
    """Find products on at least ``min_share`` of each year's lines, using a frequent-items sketch.

    There are no false negatives, no product below ``min_share - tolerance`` is reported, and the
    count error is less than ``tolerance`` times the year's line count. Each task shuffles one
    fixed-size sketch per year.
    """
    # Tracking m items bounds the error at 3.5 / m of the line count, here under half the tolerance.
    max_items_tracked = math.ceil(8 / tolerance)
    threshold = min_share - tolerance / 2
    top_products = call_function(
        "approx_top_k",
        col("stock_code"),
        lit(math.ceil(1 / (min_share - tolerance))),
        lit(max_items_tracked),
    )
    return (
        filter_dated_sales(filter_with_stock_code(sales))
        .groupBy(F.year("invoice_date").alias("year"))
        .agg(top_products.alias("leaders"), count("*").alias("year_lines"))
        .select(
            "year", inline("leaders").alias("stock_code", "approx_lines"), "year_lines"
        )
        .where(col("approx_lines") >= col("year_lines") * threshold)
    )


def approx_order_value_quantiles(
    star: Star,
    quantiles: Mapping[str, float] = ORDER_VALUE_QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate order value quantiles per country. Orders are keyed by customer and invoice."""
    orders = star.revenue_by("customer_key", "invoice")
    estimates = percentile_approx(
        "revenue", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        star.describe(orders, "country", hot_keys=True)
        .groupBy("country")
        .agg(count("*").alias("num_orders"), estimates.alias("estimates"))
        .select(
            "country",
            "num_orders",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )
