"""Streaming ingestion and cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, datediff
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import schemas
from tallyhouse.functions.dates import to_utc_date
from tallyhouse.functions.money import sum_line_amounts, coalesce_zero
from tallyhouse.operators.cleaning import clean_sales, rejected_lines
from tallyhouse.plans.increments import add_lines
from tallyhouse.plans.layers import sales_rows
from tallyhouse.session import run_concurrently, opening_files
from tallyhouse.sources.exports import export_lines, parse_exports
from tallyhouse.sources.warehouse import Transaction, Snapshot, Warehouse
from tallyhouse.streaming.feed import Feed, file_reader
from tallyhouse.streaming.sink import write_to_warehouse

FEED_SALES = "feed_sales"
FEED_QUARANTINE = "feed_rejected_lines"


def load_files(
    warehouse: Warehouse,
    landing_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest new CSV exports from ``landing_dir`` into the staging and sales tables.

    The star schema is also updated if it exists. Files are tracked by path and must be fully
    written by the time they appear in the directory.
    """

    def parse_records(batch: DataFrame) -> DataFrame:
        return parse_exports(batch).records

    with warehouse.change() as txn:
        txn.declare(schemas.STAGING, schemas.EXPORT_RECORDS)
        sales = sales_rows(txn.table(schemas.STAGING))
        txn.declare(schemas.SALES, sales.schema, schemas.SALE_MONTH)
    with opening_files(warehouse.spark):
        lines = export_lines(file_reader(warehouse.spark, files_per_batch), landing_dir)
    return write_to_warehouse(
        lines, warehouse, "load_files", add_lines, interval, prepare=parse_records
    )


def loaded_files(snapshot: Snapshot) -> DataFrame:
    """Return the staged row count, sales row count and revenue for each staged ``source_file``."""
    staged_counts = (
        snapshot.table(schemas.STAGING)
        .where(col("source_file").isNotNull())
        .groupBy("source_file")
        .agg(count("*").alias("staged_rows"))
    )
    sales_totals = (
        snapshot.table(schemas.SALES)
        .groupBy("source_file")
        .agg(
            count("*").alias("sales_rows"), sum_line_amounts("revenue").alias("revenue")
        )
    )
    return (
        staged_counts.join(sales_totals, "source_file", "left")
        .fillna(0, ["sales_rows"])
        .withColumn("revenue", coalesce_zero("revenue"))
    )


def clean_feed(
    feed: Feed, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Route each line to ``feed_sales`` or, with rejection reasons, to ``feed_rejected_lines``.

    ``days_late`` is the number of days from a sale's invoice date to its UTC posting date.
    """

    def append_batch(txn: Transaction, lines: DataFrame) -> None:
        days_late = datediff(to_utc_date("posted_at"), "invoice_date")
        sales = clean_sales(lines, keep=["line_id", "posted_at"]).withColumn(
            "days_late", days_late
        )
        run_concurrently(
            txn.spark,
            lambda: txn.append(FEED_SALES, sales.drop("posted_at")),
            lambda: txn.append(FEED_QUARANTINE, rejected_lines(lines)),
        )

    stream = feed.lines(*schemas.LINE_COLUMNS)
    return write_to_warehouse(stream, warehouse, FEED_SALES, append_batch, interval)
