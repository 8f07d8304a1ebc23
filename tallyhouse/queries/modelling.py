"""Queries that build the star schema and its intermediate datasets."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.analytics import audits
from tallyhouse.operators import categories, dimensions, ranking, star
from tallyhouse.queries.shared_sql import RULE_MATCHES_SQL, sql
from tallyhouse.queries.starting_points import (
    create_modelled_warehouse,
    load_default_rules,
    load_sales,
    load_star,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources import inputs


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the distinct sale dates."""
    return dimensions.build_dim_date(load_sales(spark, data_dir))


BUILD_DIM_DATE_SQL = sql("SELECT * FROM calendar")


def canonical_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one canonical description per stock code from its spelling variants."""
    return dimensions.canonical_descriptions(load_sales(spark, data_dir))


CANONICAL_DESCRIPTIONS_SQL = sql("SELECT stock_code, description FROM products")


def categorize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each distinct description under every rule set, including user-defined ones."""
    rules = categories.load_rules(inputs.category_rules(spark, data_dir), rule_set=None)
    return categories.categorize_descriptions(
        inputs.invoice_lines(spark, data_dir), rules
    )


CATEGORIZE_PRODUCTS_SQL = sql(f"""
    SELECT d.rule_set, description, min(rule_id) AS rule_id,
        coalesce(arg_min(category, rule_id), 'Other') AS category_bucket
    FROM (SELECT description,
              unnest((SELECT list(DISTINCT rule_set) FROM category_rules)) AS rule_set
          FROM (SELECT DISTINCT description FROM invoice_lines)) d
    LEFT JOIN category_rules r
        ON r.rule_set = d.rule_set AND {RULE_MATCHES_SQL}
    GROUP BY d.rule_set, description""")


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense surrogate keys to invoices, stock codes and customers in natural key order."""
    lines = inputs.invoice_lines(spark, data_dir)

    def build_key_map(name: str) -> DataFrame:
        keys = ranking.assign_surrogate_keys(
            lines.select(name).distinct(), [name], "surrogate_key"
        )
        natural_key = col(name).cast("string").alias("natural_key")
        return keys.select(lit(name).alias("key_name"), "surrogate_key", natural_key)

    key_maps = run_concurrently(
        spark, *(partial(build_key_map, name) for name in _NATURAL_KEYS)
    )
    return reduce(DataFrame.unionByName, key_maps)


_NATURAL_KEYS = ("invoice", "stock_code", "customer_id")

ASSIGN_SURROGATE_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS key_name, row_number() OVER (ORDER BY {name} NULLS FIRST) AS surrogate_key,
        {name}::VARCHAR AS natural_key
    FROM invoice_lines GROUP BY {name}""" for name in _NATURAL_KEYS)


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: key, canonical description and category per stock code."""
    return dimensions.build_dim_product(
        load_sales(spark, data_dir), load_default_rules(spark, data_dir)
    )


BUILD_DIM_PRODUCT_SQL = sql(
    "SELECT product_key, stock_code, description, category_bucket FROM products"
)


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime gross revenue per customer."""
    return dimensions.customer_spend(load_sales(spark, data_dir))


CUSTOMER_SPEND_SQL = sql("SELECT customer_id, total_spend FROM buyers")


def customer_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve a single country per customer, even when their invoice lines conflict."""
    return dimensions.customer_country(load_sales(spark, data_dir))


CUSTOMER_COUNTRY_SQL = sql("SELECT customer_id, country FROM buyers")


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime spend, spend decile and value segment."""
    return dimensions.segment_customers(customer_spend(spark, data_dir))


SEGMENT_CUSTOMERS_SQL = sql(
    "SELECT customer_id, total_spend, spend_decile, customer_segment FROM buyers"
)


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: key, resolved country and value segment."""
    return dimensions.build_dim_customer(load_sales(spark, data_dir))


BUILD_DIM_CUSTOMER_SQL = sql(
    "SELECT customer_key, customer_id, country, customer_segment FROM buyers"
)


def build_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table from valid lines, replacing natural keys with surrogate keys."""
    sales = load_sales(spark, data_dir)
    return dimensions.build_fact_sales(sales, *dimensions.build_dimension_keys(sales))


BUILD_FACT_SALES_SQL = sql(
    "SELECT date_key, product_key, customer_key, invoice, quantity, price, revenue FROM wide"
)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension and fact tables together, and read them back denormalized."""
    tables = create_modelled_warehouse(spark, data_dir).snapshot()
    return star.StoredStar.read(tables).flatten().select(*WIDE_COLUMNS)


WIDE_COLUMNS = (
    *("invoice", "quantity", "price", "revenue"),
    *("date_key", "year", "quarter", "week_number", "is_weekend"),
    *("product_key", *star.PRODUCT_ATTRIBUTES),
    *("customer_key", *star.CUSTOMER_ATTRIBUTES),
)

BUILD_STAR_SCHEMA_SQL = sql(f"SELECT {', '.join(WIDE_COLUMNS)} FROM wide")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each star schema table built from the invoice lines."""
    tables = star.build_star(load_sales(spark, data_dir)).tables()
    return audits.table_row_counts(tables).select("table_name", "row_count")


TABLE_ROW_COUNTS_SQL = sql("""
    SELECT 'dim_date' AS table_name, count(*) AS row_count FROM calendar
    UNION ALL SELECT 'dim_product', count(*) FROM products
    UNION ALL SELECT 'dim_customer', count(*) FROM buyers
    UNION ALL SELECT 'fact_sales', count(*) FROM sales""")


def slice_sales(
    spark: SparkSession, data_dir: str, years: star.Years = (2023, 2025)
) -> DataFrame:
    """Return line-level sales for the selected years, with date and customer attributes."""
    attributes = ["year", "month_number", *star.CUSTOMER_ATTRIBUTES]
    return star.slice_sales(load_star(spark, data_dir), attributes, years)


SLICE_SALES_SQL = sql("""
    SELECT date_key, year, month_number, customer_id, country, customer_segment,
        invoice, quantity, revenue
    FROM wide WHERE year IN (2023, 2025)""")
