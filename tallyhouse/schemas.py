"""Input table schemas and warehouse table names."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


INVOICE_LINES = StructType(
    _fields(
        invoice=StringType(),
        stock_code=StringType(),
        description=StringType(),
        quantity=LongType(),
        invoice_date=StringType(),
        price=DecimalType(12, 4),
        customer_id=LongType(),
        country=StringType(),
    )
)
EXPORT_RECORDS = StructType(
    INVOICE_LINES.fields
    + _fields(
        source_file=StringType(),
        is_malformed=BooleanType(),
        has_bad_number=BooleanType(),
    )
)
INVOICE_FEED = StructType(
    _fields(line_id=LongType(), posted_at=TimestampType()) + INVOICE_LINES.fields
)
INVOICE_RESTATEMENTS = StructType(
    _fields(
        change_id=LongType(),
        revision=IntegerType(),
        voided=BooleanType(),
        posted_at=TimestampType(),
    )
    + INVOICE_LINES.fields
)
INVOICE_FILES = StructType(
    _fields(file_id=LongType(), file_name=StringType(), csv_bytes=BinaryType())
)
CATEGORY_RULES = StructType(
    _fields(
        rule_id=LongType(),
        rule_set=StringType(),
        keyword=StringType(),
        category=StringType(),
    )
)
PRODUCT_LABELS = StructType(
    _fields(stock_code=StringType(), category=StringType(), held_out=BooleanType())
)
PURCHASE_ORDERS = StructType(
    _fields(
        order_id=LongType(),
        stock_code=StringType(),
        supplier_id=LongType(),
        ordered_on=DateType(),
        promised_on=DateType(),
        ordered_qty=LongType(),
        unit_cost=DecimalType(12, 4),
        received_on=DateType(),
        received_qty=LongType(),
    )
)
STOCK_LOTS = StructType(
    _fields(
        lot_id=LongType(),
        stock_code=StringType(),
        depot=StringType(),
        on_hand=LongType(),
        unit_cost=DecimalType(12, 4),
        best_before=DateType(),
    )
)

LINE_COLUMNS = tuple(INVOICE_LINES.names)
SALES_COLUMNS = (*LINE_COLUMNS, "revenue")
FACT_COLUMNS = (
    "date_key",
    "product_key",
    "customer_key",
    "invoice",
    "quantity",
    "price",
    "revenue",
)

# The three layers of the warehouse: raw lines, valid sales, and the star schema.
STAGING = "stg_retail"
SALES = "ods_retail"
DIM_DATE = "dim_date"
DIM_PRODUCT = "dim_product"
DIM_CUSTOMER = "dim_customer"
FACT_SALES = "fact_sales"
STAR_TABLES = (DIM_DATE, DIM_PRODUCT, DIM_CUSTOMER, FACT_SALES)
CORE_TABLES = (STAGING, SALES, *STAR_TABLES)

# Partition columns for the sales and fact tables.
SALE_MONTH = "sale_month"
SALE_YEAR = "sale_year"

# Auxiliary tables for auditing and incremental updates.
QUARANTINE = "rejected_lines"
MONTHLY_SUMMARY = "monthly_summary"
PRODUCT_TALLIES = "product_tallies"
CUSTOMER_TALLIES = "customer_tallies"
DELIVERED_LINES = "delivered_lines"
RESTATEMENT_LOG = "restatement_log"

# External tables, managed by other systems, that a warehouse can read in place.
ORDERS = "purchase_orders"
LOTS = "stock_lots"
ATTACHABLE = {STAGING: INVOICE_LINES, ORDERS: PURCHASE_ORDERS, LOTS: STOCK_LOTS}
