"""Build the dimension and fact tables of the star schema from cleaned sales.

The product and customer dimensions are derived from aggregates (*tallies*): line count and revenue
per stock code and description, or per customer and country. Only this step reads the sales. Partial
aggregation combines a hot key's lines before the shuffle, and aggregates of new sales can be merged
incrementally into stored ones.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse.functions.dates import calendar_columns
from tallyhouse.functions.money import sum_line_amounts, total
from tallyhouse.operators.categories import DEFAULT_RULES, Rule, categorize_products
from tallyhouse.operators.cleaning import filter_dated_sales
from tallyhouse.operators.joins import multi_lookup_join
from tallyhouse.operators.ranking import (
    assign_surrogate_keys,
    assign_tiles,
    most_frequent,
)
from tallyhouse.schemas import FACT_COLUMNS
from tallyhouse.session import run_concurrently

HIGH_VALUE = "High Value"
MID_VALUE = "Mid Value"
LOW_VALUE = "Low Value"


def build_dim_date(sales: DataFrame) -> DataFrame:
    """Build the date dimension, one row per sale date. Days without sales are not filled in."""
    dates = (
        filter_dated_sales(sales)
        .select(col("invoice_date").alias("date_key"))
        .distinct()
    )
    return dates.withColumns(calendar_columns("date_key"))


def _aggregate_sales(sales: DataFrame, *keys: Column | str) -> DataFrame:
    return sales.groupBy(*keys).agg(
        count("*").alias("lines"), sum_line_amounts("revenue").alias("revenue")
    )


def product_tallies(sales: DataFrame, *by: Column | str) -> DataFrame:
    """Aggregate line count and revenue by stock code, description and any additional keys."""
    return _aggregate_sales(sales, "stock_code", "description", *by)


def customer_tallies(sales: DataFrame, *by: Column | str) -> DataFrame:
    """Aggregate line count and revenue by customer, country and any additional keys."""
    return _aggregate_sales(sales, "customer_id", "country", *by)


def merge_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Sum several sales aggregates by key, dropping groups with no remaining lines."""
    group_keys = [
        name for name in aggregates[0].columns if name not in ("lines", "revenue")
    ]
    return (
        reduce(DataFrame.unionByName, aggregates)
        .groupBy(*group_keys)
        .agg(F.sum("lines").alias("lines"), total("revenue").alias("revenue"))
        .where(col("lines") > 0)
    )


def negate_aggregates(aggregates: DataFrame) -> DataFrame:
    """Negate line counts and revenue, so that merging the result subtracts these sales."""
    return aggregates.withColumns({"lines": -col("lines"), "revenue": -col("revenue")})


def product_profiles(aggregates: DataFrame) -> DataFrame:
    """Return the most frequent ``description`` and total ``revenue`` per stock code, even null."""
    return aggregates.groupBy("stock_code").agg(
        most_frequent("description", "lines").alias("description"),
        total("revenue").alias("revenue"),
    )


def customer_profiles(aggregates: DataFrame) -> DataFrame:
    """Return each customer's most frequent ``country`` and their ``total_spend``."""
    return aggregates.groupBy("customer_id").agg(
        most_frequent("country", "lines").alias("country"),
        total("revenue").alias("total_spend"),
    )


def canonical_descriptions(sales: DataFrame) -> DataFrame:
    """Return each stock code's most frequent description, by number of sales lines."""
    return product_profiles(product_tallies(sales)).select("stock_code", "description")


def customer_country(sales: DataFrame) -> DataFrame:
    """Return each customer's most frequent country, by number of sales lines."""
    return customer_profiles(customer_tallies(sales)).select("customer_id", "country")


def customer_spend(sales: DataFrame) -> DataFrame:
    """Return each customer's lifetime gross revenue as ``total_spend``."""
    return sales.groupBy("customer_id").agg(
        sum_line_amounts("revenue").alias("total_spend")
    )


def segment_customers(
    spend: DataFrame, num_tiles: int = 10, high: int = 9, mid: int = 6
) -> DataFrame:
    """Add ``spend_decile`` and ``customer_segment`` to a DataFrame with one row per customer.

    ``high`` and ``mid`` are the lowest tiles of the high-value and mid-value segments. Ties are
    broken by customer ID, so equal spends can fall on both sides of a boundary.
    """
    tile = col("spend_decile")
    segment = (
        when(tile >= high, HIGH_VALUE).when(tile >= mid, MID_VALUE).otherwise(LOW_VALUE)
    )
    with_tiles = assign_tiles(
        spend, ["total_spend", "customer_id"], num_tiles, "spend_decile"
    )
    return with_tiles.withColumn("customer_segment", segment)


def _with_surrogate_keys(
    members: DataFrame,
    natural_key: str,
    key_col: str,
    existing: DataFrame | None,
    last_key: int,
) -> DataFrame:
    """Reuse surrogate keys from ``existing`` and assign new ones starting at ``last_key + 1``.

    If ``last_key`` is 0, new keys follow the maximum key in ``existing``.
    """
    if existing is None:
        return assign_surrogate_keys(members, [natural_key], key_col, last_key)
    known_keys = existing.select(key_col, col(natural_key).alias("_known"))
    join_cond = col(natural_key).eqNullSafe(col("_known"))
    unmatched = (
        members.select(natural_key)
        .join(known_keys, join_cond, "left_anti")
        .toDF("_known")
    )
    max_key = last_key or get_max_surrogate_key(existing, key_col)
    all_keys = known_keys.unionByName(
        assign_surrogate_keys(unmatched, ["_known"], key_col, after=max_key)
    )
    return members.join(all_keys, join_cond).select(key_col, *members.columns)


def get_max_surrogate_key(dimension: DataFrame, key_col: str) -> int:
    """Return the maximum surrogate key of a dimension, or 0 if it is empty."""
    return dimension.agg(F.max(key_col)).first()[0] or 0


def build_dim_product_from_aggregates(
    aggregates: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    existing: DataFrame | None = None,
    last_key: int = 0,
) -> DataFrame:
    """Build the product dimension from product aggregates.

    Stock codes in ``existing`` keep their surrogate keys. New keys follow ``last_key``, which
    defaults to the maximum existing key.
    """
    products = product_profiles(aggregates).select("stock_code", "description")
    with_keys = _with_surrogate_keys(
        products, "stock_code", "product_key", existing, last_key
    )
    return categorize_products(with_keys, rules)


def build_dim_customer_from_aggregates(
    aggregates: DataFrame, existing: DataFrame | None = None, last_key: int = 0
) -> DataFrame:
    """Build the customer dimension, assigning keys as in ``build_dim_product_from_aggregates``."""
    customers = segment_customers(customer_profiles(aggregates))
    customers = customers.select("customer_id", "country", "customer_segment")
    return _with_surrogate_keys(
        customers, "customer_id", "customer_key", existing, last_key
    )


def build_dim_product(
    sales: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Build the product dimension: key, description and category per stock code, including null."""
    return build_dim_product_from_aggregates(product_tallies(sales), rules)


def build_dim_customer(sales: DataFrame) -> DataFrame:
    """Build the customer dimension: key, country and value segment per customer with a sale."""
    return build_dim_customer_from_aggregates(customer_tallies(sales))


def build_dimension_keys(sales: DataFrame) -> list[DataFrame]:
    """Build only the product and customer key mappings, which are all the fact table needs."""

    def build_key_mapping(natural_key: str, key_col: str) -> DataFrame:
        return assign_surrogate_keys(
            sales.select(natural_key).distinct(), [natural_key], key_col
        )

    return run_concurrently(
        sales.sparkSession,
        lambda: build_key_mapping("stock_code", "product_key"),
        lambda: build_key_mapping("customer_id", "customer_key"),
    )


def build_fact_sales(
    sales: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    aggregates: Sequence[DataFrame] = (),
) -> DataFrame:
    """Build the fact table with surrogate keys. A missing stock code or date gives a null key.

    Pass the product and customer ``aggregates`` of these sales, if available, to avoid scanning the
    sales for hot keys.
    """
    lookups = {
        "stock_code": dim_product.select("stock_code", "product_key"),
        "customer_id": dim_customer.select("customer_id", "customer_key"),
    }
    lines = sales.select(
        col("invoice_date").alias("date_key"),
        *lookups,
        "invoice",
        "quantity",
        "price",
        "revenue"
    )
    return multi_lookup_join(
        lines, lookups, tallies=dict(zip(lookups, aggregates))
    ).select(*FACT_COLUMNS)
