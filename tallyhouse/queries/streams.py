"""Streaming jobs that process all available input and return their output table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import layers
from tallyhouse.queries.shared_sql import SALE_SQL, TOTAL_SQL, percent_sql, sql
from tallyhouse.queries.starting_points import (
    create_empty_warehouse,
    load_default_rules,
    load_sales,
    unpack_exports,
)
from tallyhouse.session import batched_listing, run_concurrently
from tallyhouse.sources import inputs
from tallyhouse.streaming import cancellations, ingest, totals
from tallyhouse.streaming.feed import Feed

_SALES_TOTAL_SQL = "coalesce(sum(revenue) FILTER (is_sale), 0)::DECIMAL(28,2)"


def _feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed(spark, inputs.invoice_feed_pattern(data_dir))


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV exports into the staging and sales tables and return totals per file."""
    warehouse = create_empty_warehouse(spark)
    exports = unpack_exports(spark, data_dir)
    with batched_listing(spark):
        ingest.load_files(warehouse, exports.folder).awaitTermination()
    return exports.by_file_id(ingest.loaded_files(warehouse.snapshot()))


STREAM_LOAD_FILES_SQL = sql(f"""
    SELECT file_id, count(*) AS staged_rows, count(*) FILTER (is_sale) AS sales_rows,
        {_SALES_TOTAL_SQL} AS revenue
    FROM csv_measured GROUP BY file_id""")


def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, store valid sales with their arrival delay, and quarantine the rest."""
    warehouse = create_empty_warehouse(spark)
    ingest.clean_feed(_feed(spark, data_dir), warehouse).awaitTermination()
    return warehouse.table(ingest.FEED_SALES)


STREAM_CLEAN_SALES_SQL = sql(
    f"""
    SELECT line_id, {SALE_SQL}, (posted_date - day)::INT AS days_late FROM feed WHERE is_sale"""
)


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard KPIs per sale date, updating past dates with late-arriving lines."""
    warehouse = create_empty_warehouse(spark)
    totals.daily_kpis(_feed(spark, data_dir), warehouse).awaitTermination()
    return warehouse.table(totals.DAILY_KPIS).drop("year")


STREAM_DAILY_KPIS_SQL = sql(f"""
    SELECT day AS sale_date, count(*) AS total_lines,
        count(*) FILTER (cancelled) AS cancelled_lines,
        {_SALES_TOTAL_SQL} AS revenue, count(DISTINCT invoice) FILTER (is_sale) AS orders,
        count(DISTINCT customer_id) FILTER (is_sale) AS customers
    FROM feed GROUP BY day""")


def stream_star_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feed revenue by category and segment, using dimensions built from invoice lines."""
    warehouse = create_empty_warehouse(spark)
    sales = load_sales(spark, data_dir)
    with warehouse.change() as txn:
        run_concurrently(
            spark,
            lambda: layers.store_dim_product(
                txn, sales, load_default_rules(spark, data_dir)
            ),
            lambda: layers.store_dim_customer(txn, sales),
        )
    totals.star_revenue(_feed(spark, data_dir), warehouse).awaitTermination()
    return warehouse.table(totals.LIVE_REVENUE).drop("year")


STREAM_STAR_REVENUE_SQL = sql(f"""
    SELECT posted_date, coalesce(category_bucket, 'Unknown') AS category_bucket,
        coalesce(customer_segment, 'Unknown') AS customer_segment, count(*) AS line_count,
        sum(quantity)::BIGINT AS total_qty, {TOTAL_SQL} AS revenue
    FROM feed LEFT JOIN products USING (stock_code) LEFT JOIN buyers USING (customer_id)
    WHERE is_sale GROUP BY 1, 2, 3""")


def stream_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed each customer's lifetime spend from the invoice lines and update it from the feed."""
    warehouse = create_empty_warehouse(spark)
    totals.seed_customer_spend(warehouse, load_sales(spark, data_dir))
    totals.customer_spend(_feed(spark, data_dir), warehouse).awaitTermination()
    return warehouse.table(totals.CUSTOMER_SPEND).drop("bucket")


STREAM_CUSTOMER_SPEND_SQL = sql(f"""
    SELECT customer_id, {TOTAL_SQL} AS total_spend,
        sum(if(line_id IS NULL, 0, revenue))::DECIMAL(28,2) AS feed_spend,
        max(day) AS last_sale_date
    FROM sales_with_feed GROUP BY customer_id""")


def stream_cancellation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a high cancellation rate over a seven-day sliding window."""
    warehouse = create_empty_warehouse(spark)
    cancellations.cancellation_alerts(
        _feed(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.table(cancellations.ALERTS).drop("month")


STREAM_CANCELLATION_ALERTS_SQL = sql(f"""
    SELECT stock_code, posted_date - back::INT AS window_start, count(*) AS total_lines,
        count(*) FILTER (cancelled) AS cancelled_lines,
        {percent_sql("cancelled_lines", "total_lines")} AS cancellation_rate_pct
    FROM (SELECT *, unnest(range(7)) AS back FROM feed WHERE stock_code IS NOT NULL)
    GROUP BY 1, 2 HAVING total_lines >= 10 AND 5 * cancelled_lines >= total_lines""")


def stream_cancellation_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed cancellations to sales from the preceding 30 days on customer and product."""
    warehouse = create_empty_warehouse(spark)
    cancellations.cancellation_matches(
        _feed(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.table(cancellations.MATCHES)


STREAM_CANCELLATION_MATCHES_SQL = sql("""
    SELECT c.line_id AS cancel_line_id, s.line_id AS sale_line_id, customer_id, stock_code,
        (epoch_us(c.posted_at) - epoch_us(s.posted_at)) // 1000000 AS seconds_after
    FROM feed c JOIN feed s USING (customer_id, stock_code)
    WHERE c.cancelled AND s.is_sale
        AND c.posted_at BETWEEN s.posted_at AND s.posted_at + INTERVAL 720 HOUR""")
