"""Setup helpers for the named queries: load inputs as sales, a star schema or a new warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.categories import Rule, load_rules
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.operators.star import VirtualStar
from tallyhouse.plans import layers
from tallyhouse.schemas import STAGING
from tallyhouse.sources import inputs
from tallyhouse.sources.archive import UnpackedArchive, unpack_archive
from tallyhouse.sources.scratch import new_location
from tallyhouse.sources.warehouse import Warehouse


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the invoice lines and return the valid sales."""
    return clean_sales(inputs.invoice_lines(spark, data_dir))


def load_default_rules(spark: SparkSession, data_dir: str) -> list[Rule]:
    """Load the default keyword rules from the category rules table."""
    return load_rules(inputs.category_rules(spark, data_dir))


def load_star(spark: SparkSession, data_dir: str) -> VirtualStar:
    """Load a virtual star schema without the rules table, for reports that need no categories."""
    return VirtualStar(load_sales(spark, data_dir))


def load_categorized_star(spark: SparkSession, data_dir: str) -> VirtualStar:
    """Load a virtual star schema with products categorized by the default rules."""
    return VirtualStar(load_sales(spark, data_dir), load_default_rules(spark, data_dir))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_location(spark, "warehouse"))


def create_staged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with the stored invoice lines attached as its staging table."""
    warehouse = create_empty_warehouse(spark)
    layers.attach(warehouse, inputs.table_path(data_dir, "invoice_lines"))
    return warehouse


def create_modelled_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a staged warehouse, then build and write its star schema."""
    warehouse = create_staged_warehouse(spark, data_dir)
    layers.model(
        warehouse,
        load_default_rules(spark, data_dir),
        clean_sales(warehouse.table(STAGING)),
    )
    return warehouse


def unpack_exports(spark: SparkSession, data_dir: str) -> UnpackedArchive:
    """Extract the archived CSV exports into a new scratch directory."""
    return unpack_archive(
        inputs.invoice_files(spark, data_dir), new_location(spark, "exports")
    )
