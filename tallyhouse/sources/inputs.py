"""Readers for the input tables, each stored in the data directory as ``<name>.parquet``.

A table can be a single Parquet file or a directory of Parquet files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines. There is no primary key and every column is nullable."""
    return _read(spark, data_dir, "invoice_lines", schemas.INVOICE_LINES)


def invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of CSV exports received from sales offices, one row per file."""
    return _read(spark, data_dir, "invoice_files", schemas.INVOICE_FILES)


def invoice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read newly posted lines, delivered at least once. Duplicates share a ``line_id``."""
    return _read(spark, data_dir, "invoice_feed", schemas.INVOICE_FEED)


def invoice_feed_pattern(data_dir: str) -> str:
    """Return the feed path as a glob, since a file stream rejects a plain single-file path."""
    return f"{data_dir}/{{invoice_feed.parquet}}"


def invoice_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read corrected invoices. Each revision is a full snapshot of the invoice's lines."""
    return _read(spark, data_dir, "invoice_restatements", schemas.INVOICE_RESTATEMENTS)


def category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the keyword rules that map descriptions to categories, grouped in named rule sets."""
    return _read(spark, data_dir, "category_rules", schemas.CATEGORY_RULES)


def product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product category labels assigned manually by buyers."""
    return _read(spark, data_dir, "product_labels", schemas.PRODUCT_LABELS)


def purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read supplier purchase orders. Each covers one product and has at most one delivery."""
    return _read(spark, data_dir, "purchase_orders", schemas.PURCHASE_ORDERS)


def stock_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest inventory snapshot: remaining stock per delivery and depot."""
    return _read(spark, data_dir, "stock_lots", schemas.STOCK_LOTS)
