"""Pipeline steps that write each layer of the warehouse.

The ``store_*`` functions write to a ``Transaction``, so callers control what is committed
together. ``load``, ``clean`` and ``model`` each build a single layer from the previous one.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id, year

from tallyhouse import schemas
from tallyhouse.analytics.audits import table_row_counts
from tallyhouse.analytics.supply_chain import monthly_seasonality
from tallyhouse.functions.dates import month_id
from tallyhouse.operators import dimensions
from tallyhouse.operators.categories import DEFAULT_RULES, Rule
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.operators.star import VirtualStar
from tallyhouse.schemas import SALE_MONTH, SALE_YEAR
from tallyhouse.session import run_concurrently
from tallyhouse.sources.exports import ENCODING, Exports, read_exports
from tallyhouse.sources.warehouse import (
    Transaction,
    Snapshot,
    Warehouse,
    rebalance_for_write,
)

log = logging.getLogger(__name__)

# A task with this many rows produces large enough files even if it writes to every month partition.
LINES_PER_LARGE_TASK = 500_000

# Metadata keys for the highest surrogate key assigned since each dimension's last full rebuild.
LAST_KEY_NOTES = {
    "product_key": "last_product_key",
    "customer_key": "last_customer_key",
}


class RowCountMismatch(RuntimeError):
    """Raised when the staging row count differs from the row count of the exports."""


def sales_rows(lines: DataFrame) -> DataFrame:
    """Clean raw lines into the sales table schema, including lineage columns.

    ``source_file`` is null for lines that did not come from an export, and ``revision`` is 0 for
    lines that were never restated.
    """
    lineage = {"source_file": lit(None).cast("string"), "revision": lit(0)}
    lines = lines.withColumns(
        {name: lineage[name] for name in lineage if name not in lines.columns}
    )
    return clean_sales(lines, keep=list(lineage)).select(
        *schemas.SALES_COLUMNS, *lineage, month_id("invoice_date").alias(SALE_MONTH)
    )


def fact_rows(
    tables: Snapshot, sales: DataFrame, tallies: Sequence[DataFrame] = ()
) -> DataFrame:
    """Build fact table rows from sales, with surrogate keys from the dimensions in ``tables``."""
    products = tables.table(schemas.DIM_PRODUCT)
    customers = tables.table(schemas.DIM_CUSTOMER)
    facts = dimensions.build_fact_sales(sales, products, customers, tallies)
    return facts.withColumn(SALE_YEAR, year("date_key"))


def build_monthly_summary(sales: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue by month for the monthly summary table."""
    return monthly_seasonality(VirtualStar(sales)).drop("month_name")


def report_row_counts(tables: Snapshot, table_names: Sequence[str]) -> dict[str, int]:
    """Log and return the row counts of stored tables."""
    counts_df = table_row_counts({name: tables.table(name) for name in table_names})
    counts = dict(counts_df.select("table_name", "row_count").collect())
    for name in table_names:
        log.info("%s row count: %d", name, counts[name])
    return counts


def store_exports(change: Transaction, exports: Exports) -> None:
    """Overwrite staging with the records from CSV exports and validate the row count."""
    log.info(
        "Read %d rows with the columns %s", exports.row_count, exports.column_names
    )
    if missing_count := len(schemas.LINE_COLUMNS) - len(exports.column_names):
        log.warning(
            "%d staging columns are in no export's header and stay null", missing_count
        )
    change.replace(schemas.STAGING, exports.records)
    stored_count = report_row_counts(change, [schemas.STAGING])[schemas.STAGING]
    if stored_count != exports.row_count:
        raise RowCountMismatch(
            f"Read {exports.row_count} rows but stored {stored_count}"
        )
    change.drop(schemas.DELIVERED_LINES)


def store_lines(change: Transaction, lines: DataFrame) -> None:
    """Overwrite staging with raw lines from an existing table."""
    change.replace(schemas.STAGING, lines.select(*schemas.LINE_COLUMNS))
    change.drop(schemas.DELIVERED_LINES)


def store_sales(change: Transaction, lines: DataFrame) -> None:
    """Rebuild sales from stored raw lines, partitioned by month to limit what corrections rewrite.

    Input with many rows per task is written without a shuffle. Otherwise it is rebalanced first.
    """
    sales = sales_rows(lines)
    if _lines_per_task(lines) < LINES_PER_LARGE_TASK:
        sales = rebalance_for_write(sales, SALE_MONTH)
    change.replace(schemas.SALES, sales, SALE_MONTH)
    change.drop(schemas.RESTATEMENT_LOG)


def _lines_per_task(lines: DataFrame) -> float:
    """Return the mean rows per task. No columns are needed, so Parquet scans read only footers."""
    partition_ids = lines.select(spark_partition_id().alias("task"))
    return partition_ids.agg(count("*") / (F.max("task") + 1)).first()[0] or 0


def store_dim_product(
    change: Transaction, sales: DataFrame, rules: Sequence[Rule]
) -> None:
    """Overwrite the product dimension and save its aggregates and rules for incremental loads."""
    change.replace(schemas.PRODUCT_TALLIES, dimensions.product_tallies(sales))
    aggregates = change.table(schemas.PRODUCT_TALLIES)
    change.replace(
        schemas.DIM_PRODUCT,
        dimensions.build_dim_product_from_aggregates(aggregates, rules),
    )
    change.notes.pop(LAST_KEY_NOTES["product_key"], None)
    store_rules(change, rules)


def store_dim_customer(change: Transaction, sales: DataFrame) -> None:
    """Overwrite the customer dimension and save its aggregates for incremental loads."""
    change.replace(schemas.CUSTOMER_TALLIES, dimensions.customer_tallies(sales))
    aggregates = change.table(schemas.CUSTOMER_TALLIES)
    change.replace(
        schemas.DIM_CUSTOMER, dimensions.build_dim_customer_from_aggregates(aggregates)
    )
    change.notes.pop(LAST_KEY_NOTES["customer_key"], None)


def store_dimensions(
    change: Transaction, sales: DataFrame, rules: Sequence[Rule]
) -> None:
    """Overwrite all three dimensions. Keys are reassigned, so the fact table must be rebuilt."""
    run_concurrently(
        change.spark,
        lambda: store_dim_customer(change, sales),
        lambda: store_dim_product(change, sales, rules),
        lambda: change.replace(schemas.DIM_DATE, dimensions.build_dim_date(sales)),
    )


def store_fact(change: Transaction, sales: DataFrame) -> None:
    """Overwrite the fact table, partitioned by year so the year slicer can prune partitions."""
    aggregates = [
        change.table(schemas.PRODUCT_TALLIES),
        change.table(schemas.CUSTOMER_TALLIES),
    ]
    change.replace(schemas.FACT_SALES, fact_rows(change, sales, aggregates), SALE_YEAR)


def store_monthly_summary(change: Transaction, sales: DataFrame) -> None:
    """Overwrite the optional monthly summary. Once it exists, all other jobs keep it up to date."""
    change.replace(schemas.MONTHLY_SUMMARY, build_monthly_summary(sales))


def store_rules(change: Transaction, rules: Sequence[Rule]) -> None:
    """Save the keyword rules in warehouse metadata so new products are categorized consistently."""
    change.notes["category_rules"] = [list(rule) for rule in rules]


def load_stored_rules(tables: Snapshot) -> list[Rule]:
    """Return the keyword rules used to build these tables, or the defaults if none are stored."""
    return [Rule(*rule) for rule in tables.notes.get("category_rules", DEFAULT_RULES)]


def load(warehouse: Warehouse, path: str, encoding: str = ENCODING) -> Exports:
    """Overwrite staging with the CSV exports at ``path``."""
    exports = read_exports(warehouse.spark, path, encoding)
    with warehouse.change() as change:
        store_exports(change, exports)
    return exports


def attach(warehouse: Warehouse, path: str, name: str = schemas.STAGING) -> None:
    """Register an external Parquet table as staging, purchase orders or stock lots."""
    with warehouse.change() as change:
        change.attach(name, path, schemas.ATTACHABLE[name])
        if name == schemas.STAGING:
            change.drop(schemas.DELIVERED_LINES)


def clean(warehouse: Warehouse) -> dict[str, int]:
    """Rebuild the cleaned sales table from staging and return its row count."""
    with warehouse.change() as change:
        store_sales(change, change.table(schemas.STAGING))
        if schemas.MONTHLY_SUMMARY in change:
            store_monthly_summary(change, change.table(schemas.SALES))
    return report_row_counts(change, [schemas.SALES])


def model(
    warehouse: Warehouse,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sales: DataFrame | None = None,
) -> dict[str, int]:
    """Rebuild the star schema from ``sales`` or the sales table and return the four row counts."""
    with warehouse.change() as change:
        sales = change.table(schemas.SALES) if sales is None else sales
        store_dimensions(change, sales, rules)
        store_fact(change, sales)
    return report_row_counts(change, schemas.STAR_TABLES)
