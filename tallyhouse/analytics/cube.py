"""Dashboard KPIs, precomputed for every combination of the four slicers.

A plain cube with two distinct counts would expand every sale into 48 rows before the shuffle.
Instead, orders and customers are pre-aggregated into additive counts, and only those are expanded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    last,
    lit,
    row_number,
    struct,
    when,
    year,
)

from tallyhouse.functions.money import sum_line_amounts, total
from tallyhouse.operators.joins import multi_lookup_join
from tallyhouse.operators.star import Star
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

SLICERS = ("year", "country", "category_bucket", "customer_segment")

# Slicers determined by the customer, and sale-level slicers, which may be missing for a sale.
_CUSTOMER_SLICERS = ("country", "customer_segment")
_SALE_SLICERS = ("year", "category_bucket")


def dashboard_cube(star: Star) -> DataFrame:
    """Compute revenue and exact distinct order and customer counts for all 16 grouping sets.

    ``grouped_by`` identifies a row's grouping set. A sale without a date or product is excluded
    only from the sets that group by year or category, whereas a null country forms its own group.
    """
    facts = star.facts().select(
        "invoice",
        "customer_key",
        "product_key",
        year("date_key").alias("year"),
        "revenue",
    )
    products, customers = run_concurrently(
        facts.sparkSession,
        lambda: materialize(star.products("category_bucket")),
        lambda: materialize(star.customers(*_CUSTOMER_SLICERS)),
    )
    invoice_subtotals = materialize(
        multi_lookup_join(facts, {"product_key": products, "customer_key": customers})
        .groupBy("invoice", "customer_key", *SLICERS)
        .agg(sum_line_amounts("revenue").alias("revenue"))
    )
    grouping_label = concat_ws(
        ",", *(when(col(f"by_{name}"), name) for name in SLICERS)
    )
    return (
        _aggregate_customers_and_revenue(invoice_subtotals)
        .unionByName(
            _count_distinct_orders(invoice_subtotals), allowMissingColumns=True
        )
        .groupBy(
            when(grouping_label != "", grouping_label)
            .otherwise("all")
            .alias("grouped_by"),
            *SLICERS,
        )
        .agg(
            total("revenue").alias("revenue"),
            F.sum("orders").alias("orders"),
            F.sum("customers").alias("customers"),
        )
    )


def _grouping_flag_names(slicers: Sequence[str]) -> list[str]:
    return [f"by_{name}" for name in slicers]


def _expand_grouping_sets(df: DataFrame, slicers: Sequence[str]) -> DataFrame:
    """Replicate each row per grouping set, setting rolled-up slicers to null.

    A row with a null sale-level slicer is excluded from the sets that group by that slicer.
    """
    for name, flag_name in zip(slicers, _grouping_flag_names(slicers)):
        df = df.withColumn(flag_name, explode(lit([True, False])))
        df = df.withColumn(name, when(col(flag_name), col(name)))
        if name in _SALE_SLICERS:
            df = df.where(col(flag_name) == col(name).isNotNull())
    return df


def _aggregate_customers_and_revenue(invoice_subtotals: DataFrame) -> DataFrame:
    """Compute partial revenue totals and distinct customer counts for each cube cell.

    A customer has one country and one segment, so distinct counts are additive across those two.
    """
    revenue = total("revenue").alias("revenue")
    cell_keys = [*SLICERS, *_grouping_flag_names(_SALE_SLICERS)]
    cells = (
        _expand_grouping_sets(
            invoice_subtotals.groupBy("customer_key", *SLICERS).agg(revenue),
            _SALE_SLICERS,
        )
        .groupBy("customer_key", *cell_keys)
        .agg(revenue)
        .groupBy(*cell_keys)
        .agg(revenue, count("*").alias("customers"))
    )
    return _expand_grouping_sets(cells, _CUSTOMER_SLICERS)


def _count_distinct_orders(invoice_subtotals: DataFrame) -> DataFrame:
    """Compute partial distinct order counts for each cube cell.

    Nearly all invoices have one year, country and segment, so their counts are additive. When
    category is rolled up, each invoice counts only in its first category. The few reused invoice
    numbers stay in the grouping key so that they count once under any filter. Each window
    partition has at most one row per cube cell, regardless of the invoice's line count.
    """
    invoice_attributes = struct("year", *_CUSTOMER_SLICERS)
    invoice_window = Window.partitionBy("invoice").orderBy(
        "year", *_CUSTOMER_SLICERS, "category_bucket"
    )
    unbounded_window = invoice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_reused = first(invoice_attributes).over(unbounded_window) != last(
        invoice_attributes
    ).over(unbounded_window)
    cells = (
        invoice_subtotals.select("invoice", *SLICERS)
        .distinct()
        .select(
            *SLICERS,
            when(is_reused, col("invoice")).alias("reused"),
            (row_number().over(invoice_window) == 1).alias("is_first"),
        )
        .groupBy("reused", *SLICERS)
        .agg(count("*").alias("invoices"), count_if("is_first").alias("first_invoices"))
    )
    invoice_count = when(col("by_category_bucket"), col("invoices")).otherwise(
        col("first_invoices")
    )
    return (
        _expand_grouping_sets(cells, SLICERS)
        .groupBy("reused", *SLICERS, *_grouping_flag_names(SLICERS))
        .agg(
            when(col("reused").isNull(), F.sum(invoice_count))
            .otherwise(1)
            .alias("orders")
        )
        .drop("reused")
    )
