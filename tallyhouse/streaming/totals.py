"""Incremental aggregations over the live feed.

Each micro-batch is aggregated and merged into the target table, which holds the only copy of the
totals. Late-arriving lines therefore update their original date, and only the affected partitions
are rewritten.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, pmod, when, year
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import schemas
from tallyhouse.functions.dates import month_id, to_utc_date
from tallyhouse.functions.lines import (
    SALE_RULE_COLUMNS,
    is_cancellation,
    is_sale,
    line_revenue,
)
from tallyhouse.functions.money import sum_line_amounts, coalesce_zero, total
from tallyhouse.operators.cleaning import derive_line_measures
from tallyhouse.operators.joins import multi_lookup_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.merges import upsert_aggregates, insert_if_absent
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.streaming.feed import Feed
from tallyhouse.streaming.sink import write_to_warehouse

DAILY_KPIS = "daily_kpis"
LIVE_REVENUE = "live_revenue"
CUSTOMER_SPEND = "customer_spend"

UNKNOWN = "Unknown"


def daily_kpis(
    feed: Feed, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_kpis``: lines, cancellations, revenue, orders and customers per sale date.

    To keep distinct counts exact, each day's invoices and customers are tracked in
    ``daily_orders`` and ``daily_customers``; only previously unseen keys increment a count.
    """
    lines = feed.lines(*SALE_RULE_COLUMNS, "invoice_date")
    return write_to_warehouse(
        lines, warehouse, DAILY_KPIS, _update_daily_kpis, interval
    )


def _update_daily_kpis(change: Transaction, batch: DataFrame) -> None:
    lines = derive_line_measures(batch).withColumnRenamed("invoice_date", "sale_date")

    def insert_and_count_new_keys(key_col: str, measure: str) -> DataFrame:
        keys = ["sale_date", key_col]
        batch_keys = lines.where(is_sale()).select(
            *keys, month_id("sale_date").alias("month")
        )
        inserted_df = insert_if_absent(
            change, f"daily_{measure}", batch_keys, keys, "month"
        )
        return inserted_df.groupBy("sale_date").agg(count("*").alias(measure))

    order_counts, customer_counts = run_concurrently(
        change.spark,
        lambda: insert_and_count_new_keys("invoice", "orders"),
        lambda: insert_and_count_new_keys("customer_id", "customers"),
    )
    increments = materialize(
        lines.withColumn("revenue", when(is_sale(), col("revenue")))
        .groupBy("sale_date")
        .agg(
            count("*").alias("total_lines"),
            count_if(is_cancellation()).alias("cancelled_lines"),
            sum_line_amounts("revenue").alias("revenue"),
        )
        .unionByName(order_counts, allowMissingColumns=True)
        .unionByName(customer_counts, allowMissingColumns=True)
        .withColumn("year", year("sale_date"))
    )
    measures = [
        _sum_or_zero("total_lines"),
        _sum_or_zero("cancelled_lines"),
        _total_or_zero("revenue"),
        _sum_or_zero("orders"),
        _sum_or_zero("customers"),
    ]
    upsert_aggregates(change, DAILY_KPIS, increments, ["sale_date"], "year", measures)


def star_revenue(
    feed: Feed, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``live_revenue`` by UTC posting date, product category and customer segment.

    Category and segment are looked up in the dimension tables and default to ``Unknown`` if the
    product or customer is not there yet.
    """
    lines = feed.lines(*SALE_RULE_COLUMNS, "stock_code")
    return write_to_warehouse(
        lines, warehouse, LIVE_REVENUE, _update_live_revenue, interval
    )


def _update_live_revenue(change: Transaction, lines: DataFrame) -> None:
    # Read from the base snapshot so a concurrent dimension refresh does not cause a write conflict.
    products, customers = map(
        change.base.table, [schemas.DIM_PRODUCT, schemas.DIM_CUSTOMER]
    )
    lookups = {
        "stock_code": products.select("stock_code", "category_bucket"),
        "customer_id": customers.select("customer_id", "customer_segment"),
    }
    posted_date = to_utc_date("posted_at").alias("posted_date")
    revenue = line_revenue()
    sales = lines.where(is_sale()).select(
        *lookups, posted_date, "quantity", revenue.alias("revenue")
    )
    keys = ["posted_date", "category_bucket", "customer_segment"]
    increments = materialize(
        multi_lookup_join(sales, lookups)
        .fillna(UNKNOWN, ["category_bucket", "customer_segment"])
        .groupBy(*keys)
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("total_qty"),
            sum_line_amounts("revenue").alias("revenue"),
        )
        .withColumn("year", year("posted_date"))
    )
    measures = [
        _sum_or_zero("line_count"),
        _sum_or_zero("total_qty"),
        _total_or_zero("revenue"),
    ]
    upsert_aggregates(change, LIVE_REVENUE, increments, keys, "year", measures)


def seed_customer_spend(
    warehouse: Warehouse, sales: DataFrame | None = None, buckets: int = 16
) -> None:
    """Initialize ``customer_spend`` from ``sales`` (default: the sales table) unless it exists.

    The table is hash-partitioned into ``buckets``. With more buckets, a small batch rewrites
    less data.
    """
    with warehouse.change() as change:
        if CUSTOMER_SPEND not in change:
            sales = change.table(schemas.SALES) if sales is None else sales
            change.append(
                CUSTOMER_SPEND,
                _aggregate_spend(sales, buckets, from_feed=False),
                "bucket",
            )
            change.notes["spend_buckets"] = buckets


def customer_spend(
    feed: Feed, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``customer_spend``: lifetime spend, spend from the feed, and last sale date."""
    seed_customer_spend(warehouse)
    lines = feed.lines(*SALE_RULE_COLUMNS, "invoice_date")
    return write_to_warehouse(
        lines, warehouse, CUSTOMER_SPEND, _update_customer_spend, interval
    )


def _update_customer_spend(change: Transaction, lines: DataFrame) -> None:
    sales = derive_line_measures(lines.where(is_sale()))
    increments = _aggregate_spend(sales, change.notes["spend_buckets"], from_feed=True)
    measures = [
        _total_or_zero("total_spend"),
        _total_or_zero("feed_spend"),
        F.max("last_sale_date").alias("last_sale_date"),
    ]
    upsert_aggregates(
        change,
        CUSTOMER_SPEND,
        materialize(increments),
        ["customer_id"],
        "bucket",
        measures,
    )


def _aggregate_spend(sales: DataFrame, buckets: int, from_feed: bool) -> DataFrame:
    spend = sum_line_amounts("revenue")
    return sales.groupBy("customer_id").agg(
        spend.alias("total_spend"),
        coalesce_zero(spend if from_feed else lit(None)).alias("feed_spend"),
        F.max("invoice_date").alias("last_sale_date"),
        pmod(F.hash("customer_id"), lit(buckets)).alias("bucket"),
    )


def _sum_or_zero(name: str) -> Column:
    return coalesce(F.sum(name), lit(0)).alias(name)


def _total_or_zero(name: str) -> Column:
    return coalesce_zero(total(name)).alias(name)
