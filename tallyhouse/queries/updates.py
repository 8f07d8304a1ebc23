"""Jobs that build a table from the invoice lines and then update it incrementally."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.star import StoredStar
from tallyhouse.plans import deliveries, layers, restatements
from tallyhouse.queries.modelling import WIDE_COLUMNS
from tallyhouse.queries.shared_sql import (
    SALE_SQL,
    customers_sql,
    measured_sql,
    products_sql,
    sql,
)
from tallyhouse.queries.starting_points import (
    create_empty_warehouse,
    load_default_rules,
    load_sales,
    create_staged_warehouse,
)
from tallyhouse.schemas import DIM_CUSTOMER, DIM_PRODUCT, SALES, SALES_COLUMNS
from tallyhouse.sources import inputs


def merge_restated_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales table, then merge in corrected, voided and previously missing invoices."""
    warehouse = create_staged_warehouse(spark, data_dir)
    layers.clean(warehouse)
    restatements.merge_restatements(
        warehouse, inputs.invoice_restatements(spark, data_dir)
    )
    return warehouse.table(SALES).select(*SALES_COLUMNS, "revision")


_MERGED_SQL = {
    "latest": """
        SELECT DISTINCT * FROM invoice_restatements
        QUALIFY revision = max(revision) OVER (PARTITION BY invoice)""",
    "restated": measured_sql("latest"),
    "merged": """
        SELECT *, 0 AS revision FROM sales ANTI JOIN invoice_restatements USING (invoice)
        UNION ALL BY NAME
        SELECT * FROM restated
        WHERE is_sale AND invoice NOT IN (SELECT invoice FROM restated WHERE voided)""",
}

MERGE_RESTATED_INVOICES_SQL = sql(
    f"SELECT {SALE_SQL}, revision FROM merged", **_MERGED_SQL
)


def restate_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales table and star schema, restate both, and return the denormalized star."""
    warehouse = create_staged_warehouse(spark, data_dir)
    layers.clean(warehouse)
    layers.model(warehouse, load_default_rules(spark, data_dir))
    restatements.merge_restatements(
        warehouse, inputs.invoice_restatements(spark, data_dir)
    )
    warehouse.free_superseded()
    return StoredStar.read(warehouse.snapshot()).flatten().select(*WIDE_COLUMNS)


def _stable_keys_sql(
    rebuilt: str, previous_dim: str, natural_key: str, key: str
) -> str:
    """Return SQL that preserves a rebuilt dimension's surrogate keys and assigns missing ones."""
    return f"""
        SELECT cur.* EXCLUDE ({key}), coalesce(was.{key}, (SELECT count(*) FROM {previous_dim})
            + row_number() OVER (PARTITION BY was.{key} ORDER BY cur.{key})) AS {key}
        FROM ({rebuilt}) cur
        LEFT JOIN {previous_dim} was ON was.{natural_key} IS NOT DISTINCT FROM cur.{natural_key}"""


RESTATE_STAR_SQL = sql(
    """
    SELECT invoice, quantity, price, revenue, day AS date_key, year(day)::INT AS year,
        quarter(day)::INT AS quarter, strftime(day, '%W')::INT AS week_number,
        (isodow(day) > 5)::INT AS is_weekend, product_key, p.stock_code, p.description,
        category_bucket, customer_key, c.customer_id, c.country, customer_segment
    FROM merged s
    LEFT JOIN kept_products p ON p.stock_code = s.stock_code
    JOIN kept_buyers c ON c.customer_id = s.customer_id""",
    **_MERGED_SQL,
    kept_products=_stable_keys_sql(
        products_sql("merged"), "products", "stock_code", "product_key"
    ),
    kept_buyers=_stable_keys_sql(
        customers_sql("merged"), "buyers", "customer_id", "customer_key"
    ),
)


def upsert_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, upsert the feed with stable keys, and return the changes."""
    warehouse = create_empty_warehouse(spark)
    with warehouse.change() as initial:
        layers.store_dim_product(
            initial, load_sales(spark, data_dir), load_default_rules(spark, data_dir)
        )
    deliveries.apply_delivery(warehouse, inputs.invoice_feed(spark, data_dir))
    return deliveries.product_changes(
        initial.table(DIM_PRODUCT), warehouse.table(DIM_PRODUCT)
    )


UPSERT_DIM_PRODUCT_SQL = sql(
    """
    SELECT row_number() OVER (ORDER BY was.product_key NULLS LAST, cur.product_key) AS product_key,
        cur.stock_code, cur.description, cur.category_bucket,
        CASE WHEN was.product_key IS NULL THEN 'inserted'
            WHEN was.description IS DISTINCT FROM cur.description THEN 'updated'
            ELSE 'unchanged' END AS change_type
    FROM rebuilt cur
    LEFT JOIN products was ON was.stock_code IS NOT DISTINCT FROM cur.stock_code""",
    rebuilt=products_sql("sales_with_feed"),
)


def upsert_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, upsert the feed, and return previous and current segments."""
    warehouse = create_empty_warehouse(spark)
    with warehouse.change() as initial:
        layers.store_dim_customer(initial, load_sales(spark, data_dir))
    deliveries.apply_delivery(warehouse, inputs.invoice_feed(spark, data_dir))
    return deliveries.customer_changes(
        initial.table(DIM_CUSTOMER), warehouse.table(DIM_CUSTOMER)
    )


UPSERT_DIM_CUSTOMER_SQL = sql(
    """
    SELECT row_number() OVER (ORDER BY was.customer_key NULLS LAST, customer_id) AS customer_key,
        customer_id, cur.country, cur.customer_segment, was.customer_segment AS previous_segment
    FROM rebuilt cur LEFT JOIN buyers was USING (customer_id)""",
    rebuilt=customers_sql("sales_with_feed"),
)
