"""Queries that ingest and clean the CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.analytics import audits
from tallyhouse.operators import cleaning
from tallyhouse.plans import layers
from tallyhouse.queries.shared_sql import LINE_SQL, SALE_SQL, sql
from tallyhouse.queries.starting_points import (
    create_empty_warehouse,
    create_staged_warehouse,
    unpack_exports,
)
from tallyhouse.sources import exports, inputs


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports into the staging schema without storing them, to preview a load."""
    return exports.read_transactions(spark, unpack_exports(spark, data_dir).folder)


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV exports into staging and verify the stored row count."""
    warehouse = create_empty_warehouse(spark)
    layers.load(warehouse, unpack_exports(spark, data_dir).folder)
    return warehouse.table(schemas.STAGING).select(*schemas.LINE_COLUMNS)


READ_TRANSACTIONS_SQL = LOAD_STAGING_SQL = sql(f"SELECT {LINE_SQL} FROM csv_records")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and staged row counts per CSV export, and count corrupt records."""
    warehouse = create_empty_warehouse(spark)
    archive = unpack_exports(spark, data_dir)
    result = layers.load(warehouse, archive.folder)
    return archive.by_file_id(
        audits.audit_load_counts(result.files, warehouse.table(schemas.STAGING))
    )


LOAD_AUDIT_SQL = sql("""
    SELECT file_id, coalesce(column_names, []) AS column_names, count(malformed) AS source_rows,
        source_rows AS stored_rows, true AS matches, count(*) FILTER (malformed) AS malformed_rows,
        count(*) FILTER (bad_number) AS bad_number_rows
    FROM invoice_files LEFT JOIN csv_headers USING (file_id) LEFT JOIN csv_records USING (file_id)
    GROUP BY 1, 2""")


def resent_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate export files that would double-count sales if loaded."""
    return audits.resent_exports(inputs.invoice_files(spark, data_dir))


RESENT_EXPORTS_SQL = """
    SELECT file_id, file_name, octet_length(csv_bytes)::INT AS size_bytes,
        min(file_id) OVER alike AS first_file_id, count(*) OVER alike AS copies
    FROM invoice_files WINDOW alike AS (PARTITION BY csv_bytes) QUALIFY file_id > first_file_id"""


def flag_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ``is_cancelled`` flag to each raw invoice line."""
    return cleaning.flag_cancellations(inputs.invoice_lines(spark, data_dir))


FLAG_CANCELLATIONS_SQL = sql(
    f"SELECT {LINE_SQL}, cancelled AS is_cancelled FROM measured"
)


def filter_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw invoice lines that pass every cleaning rule, unchanged."""
    return cleaning.filter_valid_sales(inputs.invoice_lines(spark, data_dir))


FILTER_VALID_SALES_SQL = sql(f"SELECT {LINE_SQL} FROM sales")


def derive_line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date and signed revenue for each raw invoice line, including cancellations."""
    return cleaning.derive_line_measures(inputs.invoice_lines(spark, data_dir))


DERIVE_LINE_MEASURES_SQL = sql(f"SELECT {SALE_SQL} FROM measured")


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid sales with their date and revenue, and return the stored table."""
    warehouse = create_staged_warehouse(spark, data_dir)
    layers.clean(warehouse)
    return warehouse.table(schemas.SALES).select(*schemas.SALES_COLUMNS)


CLEAN_SALES_SQL = sql(f"SELECT {SALE_SQL} FROM sales")


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected lines and all their rejection reasons to the quarantine table for review."""
    rejected = cleaning.rejected_lines(inputs.invoice_lines(spark, data_dir))
    return create_empty_warehouse(spark).replace_table(schemas.QUARANTINE, rejected)


REASONS_SQL = """
    SELECT *, list_filter([
            if(invoice IS NULL, 'no_invoice', NULL), if(cancelled, 'cancelled', NULL),
            if(customer_id IS NULL, 'no_customer', NULL), if(quantity > 0, NULL, 'bad_quantity'),
            if(price > 0, NULL, 'bad_price')], lambda reason: reason IS NOT NULL) AS reasons
    FROM measured"""

QUARANTINE_REJECTED_LINES_SQL = sql(
    f"SELECT {LINE_SQL}, reasons FROM with_reasons WHERE NOT is_sale",
    with_reasons=REASONS_SQL,
)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input rows, rows rejected by each cleaning rule, and output rows."""
    return audits.cleaning_audit(inputs.invoice_lines(spark, data_dir))


CLEANING_AUDIT_SQL = sql(
    """
    SELECT 'stg_retail row count' AS metric, count(*) AS value FROM invoice_lines
    UNION ALL
    SELECT metric, count(reasons)
    FROM unnest(['no_invoice', 'cancelled', 'no_customer', 'bad_quantity', 'bad_price',
                 'ods_retail row count']) AS metrics(metric)
    LEFT JOIN with_reasons ON metric = coalesce(reasons[1], 'ods_retail row count')
    GROUP BY metric""",
    with_reasons=REASONS_SQL,
)
