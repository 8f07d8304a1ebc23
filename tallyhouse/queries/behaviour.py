"""Queries for customer behaviour over time and product affinity."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import baskets, catalogue, customers
from tallyhouse.queries.shared_sql import TOTAL_SQL, percent_sql, sql, upper_sql
from tallyhouse.queries.starting_points import load_sales


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts by month of first purchase."""
    return customers.cohort_retention(load_sales(spark, data_dir))


COHORT_RETENTION_SQL = sql(
    f"""
    SELECT cohort_month, date_diff('month', cohort_month, day)::INT AS months_since, cohort_size,
        count(DISTINCT customer_id) AS active_customers,
        {percent_sql("active_customers", "cohort_size")} AS retention_pct, {TOTAL_SQL} AS revenue
    FROM sales JOIN cohorts USING (customer_id) WHERE day IS NOT NULL GROUP BY 1, 2, 3""",
    cohorts="""
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(day))::DATE AS cohort_month
          FROM sales GROUP BY 1)""",
)


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of customer countries for point-in-time revenue attribution."""
    return customers.customer_country_history(load_sales(spark, data_dir))


CUSTOMER_COUNTRY_HISTORY_SQL = sql(
    """
    SELECT customer_id, (row_number() OVER own)::INT AS version, country, day AS valid_from,
        lead(day) OVER own AS valid_to, valid_to IS NULL AS is_current
    FROM (SELECT * FROM daily
          QUALIFY country
              IS DISTINCT FROM lag(country) OVER (PARTITION BY customer_id ORDER BY day))
    WINDOW own AS (PARTITION BY customer_id ORDER BY day)""",
    daily="""
    SELECT customer_id, day, country FROM sales WHERE day IS NOT NULL AND country IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number()
        OVER (PARTITION BY customer_id, day ORDER BY count(*) DESC, country) = 1""",
)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are ordered together, to guide stocking and placement."""
    return baskets.products_bought_together(load_sales(spark, data_dir))


_PAIRS_SQL = """
    SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS pair_orders
    FROM contents a JOIN contents b ON a.invoice = b.invoice AND a.stock_code < b.stock_code
    GROUP BY 1, 2 HAVING pair_orders >= 5"""

PRODUCTS_BOUGHT_TOGETHER_SQL = sql(
    """
    SELECT pairs.*, a.orders AS orders_a, b.orders AS orders_b,
        pair_orders * (SELECT count(DISTINCT invoice) FROM contents) / (a.orders * b.orders) AS lift
    FROM pairs JOIN singles a ON a.stock_code = code_a JOIN singles b ON b.stock_code = code_b""",
    pairs=_PAIRS_SQL,
    singles="SELECT stock_code, count(*) AS orders FROM contents GROUP BY 1",
)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products as candidates for bundles."""
    return baskets.frequent_itemsets(load_sales(spark, data_dir))


FREQUENT_ITEMSETS_SQL = sql(
    """
    SELECT stock_codes, len(stock_codes)::INT AS set_size, count(*) AS num_orders
    FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4) GROUP BY stock_codes""",
    sets_1="SELECT invoice, [stock_code] AS stock_codes FROM contents",
    **{
        f"sets_{size}": f"""
        SELECT invoice, list_append(s.stock_codes, stock_code) AS stock_codes
        FROM sets_{size - 1} s JOIN contents USING (invoice) WHERE stock_code > s.stock_codes[-1]
        QUALIFY count(*) OVER (PARTITION BY s.stock_codes, stock_code) >= 20"""
        for size in (2, 3, 4)
    },
)


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by co-purchase PageRank to find low-revenue items that drive other sales."""
    return baskets.copurchase_rank(load_sales(spark, data_dir))


COPURCHASE_RANK_SQL = sql(
    "SELECT nodes.*, score FROM nodes JOIN scores USING (stock_code) WHERE step = 20",
    pairs=_PAIRS_SQL,
    arcs="""
    SELECT unnest([code_a, code_b]) AS stock_code, unnest([code_b, code_a]) AS target, pair_orders
    FROM pairs""",
    nodes="""
    SELECT stock_code, count(*) AS neighbours, sum(pair_orders)::BIGINT AS link_weight
    FROM arcs GROUP BY 1""",
    scores="""
    SELECT 0 AS step, stock_code, count(*) OVER () AS n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, target, n, 0.15 / n + 0.85 * sum(score * pair_orders / link_weight)
    FROM scores JOIN nodes USING (stock_code) JOIN arcs USING (stock_code)
    WHERE step < 20 GROUP BY 1, 2, 3""",
)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes linked by shared descriptions, so a relisted product is counted once."""
    return catalogue.product_families(load_sales(spark, data_dir))


PRODUCT_FAMILIES_SQL = sql(
    """
    SELECT stock_code, family_code, count(*) OVER kin AS family_size,
        (sum(total_revenue) OVER kin)::DECIMAL(28,2) AS family_revenue
    FROM (SELECT stock_code, min(origin) AS family_code FROM reached GROUP BY 1)
    JOIN products USING (stock_code)
    WINDOW kin AS (PARTITION BY family_code)""",
    named=f"""
    SELECT DISTINCT stock_code,
        nullif(regexp_replace(trim({upper_sql("description")}, ' '), ' +', ' ', 'g'), '') AS name
    FROM sales WHERE stock_code IS NOT NULL""",
    reached="""
    SELECT stock_code, stock_code AS origin FROM named
    UNION
    SELECT other.stock_code, origin
    FROM reached JOIN named USING (stock_code) JOIN named other USING (name)""",
)
