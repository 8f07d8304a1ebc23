"""Data quality and reconciliation checks from staging through to the star schema."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    trim,
    when,
)

from tallyhouse.functions.lines import line_revenue, rule_violations
from tallyhouse.functions.literals import complex_literal
from tallyhouse.functions.money import (
    TOTAL_AMOUNT_TYPE,
    sum_line_amounts,
    coalesce_zero,
    total,
)
from tallyhouse.operators.cleaning import filter_valid_sales
from tallyhouse.operators.joins import lookup_join, multi_lookup_join
from tallyhouse.operators.star import StoredStar
from tallyhouse.schemas import LINE_COLUMNS, SALES, STAGING
from tallyhouse.sources.scratch import materialize


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, and its ``total_revenue`` if it has a revenue column."""
    return _union_all(
        table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            total("revenue" if "revenue" in table.columns else lit(None)).alias(
                "total_revenue"
            ),
        )
        for name, table in tables.items()
    )


def audit_load_counts(files: DataFrame, staging: DataFrame) -> DataFrame:
    """Compare each export's source and staging row counts, and count its corrupt records.

    ``files`` is ``Exports.files``, whose counts are taken from the raw lines before parsing.
    """
    staging_counts = staging.groupBy("source_file").agg(
        count("*").alias("stored_rows"),
        count_if("is_malformed").alias("malformed_rows"),
        count_if("has_bad_number").alias("bad_number_rows"),
    )
    return (
        files.join(staging_counts, "source_file", "full")
        .fillna(0)
        .select(
            *files.columns,
            "stored_rows",
            (col("source_rows") == col("stored_rows")).alias("matches"),
            "malformed_rows",
            "bad_number_rows",
        )
    )


def resent_exports(archive: DataFrame) -> DataFrame:
    """Find archived exports byte-identical to an earlier one. Loading them double-counts sales.

    Files are compared by their SHA-256 digests, so their contents are never shuffled.
    """
    digest = sha2("csv_bytes", 256)
    size = octet_length("csv_bytes")
    files = materialize(
        archive.select(
            "file_id", "file_name", size.alias("size_bytes"), digest.alias("digest")
        )
    )
    duplicate_digests = materialize(
        files.groupBy("digest")
        .agg(F.min("file_id").alias("first_file_id"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    return (
        lookup_join(files, duplicate_digests, ["digest"], "inner")
        .where(col("file_id") != col("first_file_id"))
        .drop("digest")
    )


def cleaning_audit(lines: DataFrame) -> DataFrame:
    """Count rows before and after cleaning, and rejected rows by the first rule they violate."""
    input_metric = f"{STAGING} row count"
    output_metric = f"{SALES} row count"
    violations = rule_violations()
    outcome = coalesce(
        *(when(is_violated, rule) for rule, is_violated in violations.items()),
        lit(output_metric),
    )
    counts = lines.select(outcome.alias("fate")).agg(
        count("*").alias(input_metric),
        *(
            count_if(col("fate") == name).alias(name)
            for name in [*violations, output_metric]
        ),
    )
    return counts.unpivot([], None, "metric", "value")


def staging_profile(lines: DataFrame) -> DataFrame:
    """Profile each column's nulls, cardinality, skew and whitespace padding in a single pass."""
    string_columns = [name for name, data_type in lines.dtypes if data_type == "string"]
    value_counts = (
        lines.select(*(col(name).cast("string") for name in lines.columns))
        .unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
    )
    placeholder_rows = lines.sparkSession.range(1).select(
        explode(complex_literal(lines.columns, "array<string>")).alias("column_name"),
        lit(0).alias("rows"),
    )
    value = col("value")
    is_padded = col("column_name").isin(string_columns) & (
        (value == "") | (trim(value) != value)
    )

    def row_count_if(condition: Column) -> Column:
        return when(condition, col("rows")).otherwise(0)

    return (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum(row_count_if(value.isNull())).alias("null_rows"),
            count(value).alias("distinct_values"),
            F.max(row_count_if(value.isNotNull())).alias("top_value_rows"),
            F.sum(row_count_if(is_padded)).alias("padded_rows"),
        )
    )


def duplicate_line_audit(lines: DataFrame) -> DataFrame:
    """Return invoices with exact duplicate sales lines, and the revenue the duplicates add."""
    occurrences = col("copies")
    return (
        filter_valid_sales(lines)
        .groupBy(*LINE_COLUMNS)
        .agg(count("*").alias("copies"))
        .withColumn("value", line_revenue())
        .groupBy("invoice")
        .agg(
            F.sum(occurrences).alias("line_count"),
            total(col("value") * occurrences).alias("revenue"),
            F.sum(occurrences - 1).alias("extra_lines"),
            total(col("value") * (occurrences - 1)).alias("extra_revenue"),
        )
        .where(col("extra_lines") > 0)
    )


class Relationship(NamedTuple):
    """A foreign key relationship from ``facts`` to ``dimension`` on the shared column ``key``."""

    name: str
    facts: DataFrame
    dimension: DataFrame
    key: str


def star_relationships(star: StoredStar) -> list[Relationship]:
    """Return the three fact-to-dimension relationships that a BI tool expects to be many-to-one."""
    return [
        Relationship("date", star.fact_sales, star.dim_date, "date_key"),
        Relationship("product", star.fact_sales, star.dim_product, "product_key"),
        Relationship("customer", star.fact_sales, star.dim_customer, "customer_key"),
    ]


def audit_relationships(relationships: Iterable[Relationship]) -> DataFrame:
    """Count duplicate dimension keys, null foreign keys and orphan fact rows per relationship.

    Both sides are aggregated by key rather than joined, so hot and duplicate keys add no cost.
    """
    return _union_all(map(_audit_relationship, relationships))


def _audit_relationship(link: Relationship) -> DataFrame:
    def select_keys(table: DataFrame, is_fact: bool) -> DataFrame:
        return table.select(col(link.key).alias("key"), lit(is_fact).alias("is_fact"))

    def count_fact_rows(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("facts"))), lit(0))

    has_key = col("key").isNotNull()
    dimension_count = col("members")
    return (
        select_keys(link.facts, is_fact=True)
        .union(select_keys(link.dimension, is_fact=False))
        .groupBy("key")
        .agg(
            count_if("is_fact").alias("facts"),
            count_if(~col("is_fact")).alias("members"),
        )
        .agg(
            lit(link.name).alias("relationship"),
            count_if(has_key & (dimension_count > 1)).alias("duplicate_keys"),
            count_fact_rows(~has_key).alias("null_keys"),
            count_fact_rows(has_key & (dimension_count == 0)).alias("orphan_rows"),
        )
    )


def revenue_reconciliation(sales: DataFrame, star: StoredStar) -> DataFrame:
    """Reconcile dashboard totals by reporting the sales each layer and dimension join retains."""
    dimension_lookups = {
        relationship.key: relationship.dimension.select(
            relationship.key, lit(True).alias(relationship.name)
        )
        for relationship in star_relationships(star)
    }
    joined_facts = multi_lookup_join(
        star.fact_sales.select(*dimension_lookups, "revenue"), dimension_lookups
    )
    scope_filters = {
        "fact": lit(True),
        "with_customer": col("customer"),
        "with_product": col("product"),
        "with_date": col("date"),
        "with_product_and_date": col("product") & col("date"),
    }
    scope_totals = materialize(
        _aggregate_by_scope(sales, {"ods": lit(True)}).union(
            _aggregate_by_scope(joined_facts, scope_filters)
        )
    )
    ods_totals = (
        scope_totals.where(col("scope") == "ods")
        .select(struct("line_count", "revenue"))
        .scalar()
    )
    return scope_totals.withColumns(
        {
            "lost_lines": ods_totals["line_count"] - col("line_count"),
            "lost_revenue": (ods_totals["revenue"] - col("revenue")).cast(
                TOTAL_AMOUNT_TYPE
            ),
        }
    )


def _aggregate_by_scope(
    lines: DataFrame, scope_filters: Mapping[str, Column]
) -> DataFrame:
    """Compute the line count and revenue for each scope's filter in a single pass."""
    revenue_by_scope = {
        scope: when(condition, col("revenue"))
        for scope, condition in scope_filters.items()
    }
    metrics = (
        struct(
            lit(scope).alias("scope"),
            count_if(condition).alias("line_count"),
            coalesce_zero(sum_line_amounts(scope)).alias("revenue"),
        )
        for scope, condition in scope_filters.items()
    )
    aggregated = lines.withColumns(revenue_by_scope).agg(
        array(*metrics).alias("figures")
    )
    return aggregated.select(inline("figures"))
