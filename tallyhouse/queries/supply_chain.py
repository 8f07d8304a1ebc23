"""Supply-chain analyses: ABC classification, demand, concentration and cancellations."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import cancellations, pareto, planning, supply_chain
from tallyhouse.queries.shared_sql import CUTOFF_SQL, TOTAL_SQL, percent_sql, sql
from tallyhouse.queries.starting_points import load_categorized_star, load_star
from tallyhouse.sources import inputs

_CANCELLED_PCT_SQL = percent_sql("count(*) FILTER (cancelled)", "count(*)")


def abc_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 products by revenue, with their revenue shares and ABC classes."""
    return pareto.abc_analysis(load_star(spark, data_dir))


ABC_ANALYSIS_SQL = sql(
    "SELECT * FROM pareto ORDER BY total_revenue DESC, stock_code LIMIT 50"
)


def abc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU count and revenue per ABC class across the whole catalogue."""
    return pareto.abc_summary(load_star(spark, data_dir))


ABC_SUMMARY_SQL = sql("""
    SELECT abc_class, count(*) AS sku_count, sum(total_revenue)::DECIMAL(28,2) AS revenue
    FROM pareto GROUP BY ALL ORDER BY ALL""")


def abc_sku_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ABC class's share of SKUs and its inventory recommendation."""
    return pareto.abc_sku_share(load_star(spark, data_dir))


ABC_SKU_SHARE_SQL = f"""
    SELECT *, {percent_sql("sku_count", "sum(sku_count) OVER ()", 1)} AS pct_of_skus,
        (MAP {pareto.CLASS_RECOMMENDATIONS})[abc_class] AS action
    FROM ({ABC_SUMMARY_SQL})"""


def pareto_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of SKUs that accounts for 80% of revenue."""
    return pareto.pareto_headline(load_star(spark, data_dir))


PARETO_HEADLINE_SQL = sql(f"""
    SELECT count(*) FILTER (abc_class LIKE 'A%') AS a_sku_count, count(*) AS total_skus,
        ({percent_sql("a_sku_count", "total_skus", 0)})::INT AS a_sku_pct
    FROM pareto HAVING a_sku_count > 0""")


def abc_class_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize year-over-year product transitions between ABC classes."""
    return pareto.abc_class_migration(load_star(spark, data_dir))


ABC_CLASS_MIGRATION_SQL = sql(
    """
    SELECT coalesce(cur.year, prev.year + 1)::INT AS year,
        coalesce(prev.class, 'none') AS previous_class,
        coalesce(cur.class, 'none') AS abc_class, count(*) AS sku_count,
        coalesce(sum(cur.earned), 0)::DECIMAL(28,2) AS revenue
    FROM yearly cur
    FULL JOIN yearly prev ON cur.stock_code = prev.stock_code AND cur.year = prev.year + 1
    WHERE coalesce(cur.year, prev.year + 1)
        IN (SELECT year FROM yearly INTERSECT SELECT year + 1 FROM yearly)
    GROUP BY 1, 2, 3""",
    yearly=f"""
    SELECT *, {percent_sql("sum(earned) OVER (own ORDER BY earned DESC)", "sum(earned) OVER own")}
        AS pct,
        CASE WHEN pct <= 80 THEN 'A' WHEN pct <= 95 THEN 'B' ELSE 'C' END AS class
    FROM (SELECT year(day) AS year, stock_code, sum(revenue) AS earned FROM sales
          WHERE day IS NOT NULL AND stock_code IS NOT NULL GROUP BY ALL)
    WINDOW own AS (PARTITION BY year)""",
)


def slow_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 products with the fewest units sold in the last six months of the data."""
    return supply_chain.slow_movers(load_categorized_star(spark, data_dir))


SLOW_MOVERS_SQL = sql(f"""
    SELECT stock_code, description, category_bucket, sum(quantity)::BIGINT AS total_qty_sold,
        count(DISTINCT invoice) AS num_orders, {TOTAL_SQL} AS total_revenue
    FROM wide WHERE stock_code IS NOT NULL AND date_key >= {CUTOFF_SQL}
    GROUP BY ALL ORDER BY total_qty_sold, stock_code LIMIT 30""")


def discontinue_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all class C products for review, including dead stock omitted by ``slow_movers``."""
    lines = inputs.invoice_lines(spark, data_dir)
    return supply_chain.discontinue_candidates(load_star(spark, data_dir), lines)


DISCONTINUE_CANDIDATES_SQL = sql(
    f"""
    SELECT stock_code, total_revenue, max(day) FILTER (is_sale) AS last_sale_date,
        coalesce(sum(quantity) FILTER (is_sale AND day >= {CUTOFF_SQL}), 0)::BIGINT AS recent_qty,
        count(*) FILTER (is_sale AND day >= {CUTOFF_SQL}) = 0 AS is_dead,
        {_CANCELLED_PCT_SQL} AS cancellation_rate_pct
    FROM pareto JOIN measured USING (stock_code) WHERE abc_class LIKE 'C%' GROUP BY 1, 2"""
)


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, units and revenue per month for seasonal inventory planning."""
    return supply_chain.monthly_seasonality(load_star(spark, data_dir))


MONTHLY_SEASONALITY_SQL = sql(f"""
    SELECT year, month_number, month_name, count(DISTINCT invoice) AS num_orders,
        sum(quantity)::BIGINT AS total_qty, {TOTAL_SQL} AS total_revenue
    FROM sales JOIN calendar ON date_key = day GROUP BY ALL ORDER BY ALL""")


def category_seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's demand per calendar month relative to its monthly average."""
    return supply_chain.category_seasonal_index(load_categorized_star(spark, data_dir))


CATEGORY_SEASONAL_INDEX_SQL = sql(
    """
    SELECT category_bucket, month(start)::INT AS month_number, avg(units) AS avg_qty,
        avg(units) / any_value(overall) AS seasonal_index,
        row_number() OVER (PARTITION BY category_bucket ORDER BY avg(units) DESC, month_number) = 1
            AS is_peak
    FROM series GROUP BY category_bucket, month_number""",
    sold="""
    SELECT category_bucket, date_trunc('month', date_key) AS start, sum(quantity) AS units
    FROM wide WHERE date_key IS NOT NULL AND stock_code IS NOT NULL GROUP BY ALL""",
    series="""
    SELECT category_bucket, start, coalesce(units, 0) AS units,
        avg(coalesce(units, 0)) OVER (PARTITION BY category_bucket) AS overall
    FROM (SELECT DISTINCT category_bucket,
              unnest((SELECT generate_series(min(start), max(start), INTERVAL 1 MONTH) FROM sold))
                  AS start
          FROM sold)
    LEFT JOIN sold USING (category_bucket, start)""",
)


def demand_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ABC class and the coefficient of variation of its monthly demand."""
    return supply_chain.demand_variability(load_star(spark, data_dir))


DEMAND_VARIABILITY_SQL = sql(
    """
    SELECT stock_code, abc_class, count(*)::INT AS months, count(units)::INT AS active_months,
        avg(coalesce(units, 0)) AS mean_qty, stddev_pop(coalesce(units, 0)) / mean_qty AS variation
    FROM (SELECT stock_code,
              unnest(generate_series(min(start), (SELECT max(start) FROM sold), INTERVAL 1 MONTH))
                  AS start
          FROM sold GROUP BY stock_code)
    LEFT JOIN sold USING (stock_code, start) JOIN pareto USING (stock_code) GROUP BY 1, 2""",
    sold="""
    SELECT stock_code, date_trunc('month', day) AS start, sum(quantity) AS units
    FROM sales GROUP BY ALL""",
)


def country_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customer countries by revenue, with their shares of the total."""
    return supply_chain.country_concentration(load_star(spark, data_dir))


COUNTRY_CONCENTRATION_SQL = sql(
    f"""
    SELECT country, count(DISTINCT customer_id) AS num_customers,
        count(DISTINCT invoice) AS num_orders,
        {TOTAL_SQL} AS total_revenue,
        {percent_sql("total_revenue", "SELECT sum(revenue) FROM sales")} AS pct_of_total_revenue
    FROM wide GROUP BY country ORDER BY total_revenue DESC, country NULLS FIRST LIMIT 20"""
)


def product_country_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top customer country and its revenue concentration by country."""
    return supply_chain.product_country_dependence(load_star(spark, data_dir))


PRODUCT_COUNTRY_DEPENDENCE_SQL = sql(f"""
    SELECT stock_code, total_revenue, count(*) AS num_countries,
        first(country ORDER BY earned DESC, country NULLS FIRST) AS top_country,
        {percent_sql("max(earned)", "total_revenue")} AS top_country_pct,
        sum((earned / total_revenue) ** 2) AS concentration
    FROM (SELECT stock_code, country, sum(revenue) AS earned FROM wide GROUP BY ALL)
    JOIN products USING (stock_code) WHERE total_revenue > 0 GROUP BY 1, 2""")


def cancellation_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 products with the highest line cancellation rates."""
    return cancellations.cancellation_by_product(inputs.invoice_lines(spark, data_dir))


CANCELLATION_BY_PRODUCT_SQL = sql(f"""
    SELECT stock_code, description, count(*) AS total_lines,
        count(*) FILTER (cancelled) AS cancelled_lines,
        count(*) FILTER (NOT cancelled) AS completed_lines,
        {_CANCELLED_PCT_SQL} AS cancellation_rate_pct
    FROM measured WHERE stock_code IS NOT NULL GROUP BY 1, 2 HAVING total_lines >= 10
    ORDER BY 6 DESC, stock_code, description NULLS FIRST LIMIT 30""")


def cancellation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall line cancellation rate."""
    return cancellations.cancellation_summary(inputs.invoice_lines(spark, data_dir))


CANCELLATION_SUMMARY_SQL = sql(f"""
    SELECT count(*) AS total_lines, sum(if(cancelled, 1, 0))::BIGINT AS cancelled,
        {_CANCELLED_PCT_SQL} AS cancel_rate
    FROM measured""")


def net_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross revenue, cancelled value and net revenue per month."""
    return cancellations.net_revenue_by_month(inputs.invoice_lines(spark, data_dir))


NET_REVENUE_BY_MONTH_SQL = sql("""
    SELECT year(day)::INT AS year, month(day)::INT AS month_number,
        sum(if(is_sale, revenue, 0))::DECIMAL(28,2) AS gross_revenue,
        sum(if(is_sale, 0, abs(revenue)))::DECIMAL(28,2) AS cancelled_value,
        (gross_revenue - cancelled_value)::DECIMAL(28,2) AS net_revenue
    FROM measured
    WHERE day IS NOT NULL
        AND (is_sale OR cancelled AND customer_id IS NOT NULL AND quantity <> 0 AND price > 0)
    GROUP BY 1, 2 ORDER BY 1, 2""")


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation line to the sale it most likely reverses."""
    return cancellations.match_cancellations(inputs.invoice_lines(spark, data_dir))


MATCH_CANCELLATIONS_SQL = sql(
    """
    SELECT c.invoice, c.stock_code, c.customer_id, c.quantity, c.day AS cancel_date,
        s.invoice AS sale_invoice, s.day AS sale_date, (c.day - s.day)::INT AS days_after
    FROM (SELECT *, row_number() OVER () AS line FROM measured WHERE cancelled) c
    LEFT JOIN sales s
        ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code AND s.day <= c.day
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY s.day DESC, s.invoice DESC) = 1"""
)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split year-over-year category revenue change into assortment, volume and price effects."""
    return planning.revenue_bridge(load_categorized_star(spark, data_dir))


_AGED_SALES_SQL = """
    SELECT *, (SELECT max(day) FROM sales) - day AS age FROM sales WHERE stock_code IS NOT NULL"""

REVENUE_BRIDGE_SQL = sql(
    """
    SELECT category_bucket, sum(coalesce(was, 0))::DECIMAL(28,2) AS previous_revenue,
        sum(if(was IS NULL, cur, 0))::DECIMAL(28,2) AS new_products,
        sum(if(cur IS NULL, -was, 0))::DECIMAL(28,2) AS lost_products,
        sum(coalesce(repriced - was, 0))::DECIMAL(28,2) AS volume_effect,
        sum(coalesce(cur - repriced, 0))::DECIMAL(28,2) AS price_effect,
        sum(coalesce(cur, 0))::DECIMAL(28,2) AS revenue
    FROM compared JOIN products USING (stock_code) GROUP BY 1""",
    aged=_AGED_SALES_SQL,
    compared="""
    SELECT stock_code, sum(revenue) FILTER (age >= 365) AS was,
        sum(revenue) FILTER (age < 365) AS cur,
        ((was * 100)::HUGEINT * sum(quantity) FILTER (age < 365)
            // sum(quantity) FILTER (age >= 365))::BIGINT * 0.01 AS repriced
    FROM aged WHERE age < 730 GROUP BY 1""",
)


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active product's safety stock and reorder point for a four-week lead time."""
    return planning.reorder_points(load_star(spark, data_dir))


REORDER_POINTS_SQL = sql(
    """
    SELECT stock_code, avg(units) AS weekly_qty, stddev_pop(units) AS weekly_deviation,
        ceil(1.6448536269514722 * sqrt(4) * weekly_deviation)::BIGINT AS safety_stock,
        ((sum(units) * 4 + 25) // 26)::BIGINT + safety_stock AS reorder_point
    FROM weekly GROUP BY 1""",
    aged=_AGED_SALES_SQL,
    weekly="""
    SELECT stock_code, week, sum(if(age // 7 = week, quantity, 0)) AS units
    FROM (SELECT *, unnest(range(26)) AS week FROM aged WHERE age < 182) GROUP BY 1, 2""",
)
