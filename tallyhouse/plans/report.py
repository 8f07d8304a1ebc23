"""Export all dashboard datasets as a single JSON report.

Each section is a top-ten list or has one row per month, category, segment or class, so the
report grows with the date range rather than the number of sales.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    lit,
    map_from_arrays,
    parse_json,
    posexplode,
    schema_of_variant,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tallyhouse import schemas
from tallyhouse.analytics import dashboard
from tallyhouse.analytics.cancellations import cancellation_summary
from tallyhouse.analytics.pareto import abc_summary
from tallyhouse.functions.money import TOTAL_AMOUNT_TYPE
from tallyhouse.operators.star import StoredStar
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Snapshot


def report_document(star: StoredStar, staging: DataFrame) -> DataFrame:
    """Build a single-row DataFrame with a nested column for each of the report's 14 sections."""
    star = star.summarized(["product_key"], ["customer_key"], ["month_number"])
    cancellations = cancellation_summary(staging)
    revenue_desc = -col("revenue")
    datasets = {
        "kpi": lambda: _to_struct(
            dashboard.kpi_totals(star), "revenue", "orders", "customers"
        ),
        "monthly": lambda: _collect_sorted_array(dashboard.monthly_revenue(star)),
        "topProducts": lambda: _collect_sorted_array(
            dashboard.top_products(star), revenue_desc
        ),
        "countries": lambda: _collect_sorted_array(
            dashboard.top_countries(star), revenue_desc
        ),
        "categories": lambda: _collect_sorted_array(
            dashboard.category_revenue(star), revenue_desc
        ),
        "segments": lambda: _collect_sorted_array(
            dashboard.segment_revenue(star), revenue_desc
        ),
        "abc": lambda: _collect_sorted_array(abc_summary(star)),
        "cancelSummary": lambda: _to_struct(
            cancellations, "total", "cancelled", "rate"
        ),
        "yearlyKpis": lambda: _collect_sorted_array(dashboard.kpis_by_year(star)),
        "topProductsByYear": lambda: _collect_sorted_array(
            dashboard.top_products_by_year(star), revenue_desc
        ),
        "countryByYear": lambda: _collect_sorted_array(
            dashboard.top_countries_by_year(star), revenue_desc
        ),
        "categoryByYear": lambda: _collect_sorted_array(
            dashboard.category_revenue_by_year(star), revenue_desc
        ),
        "segmentByYear": lambda: _collect_sorted_array(
            dashboard.segment_revenue_by_year(star), revenue_desc
        ),
    }

    def build_section(name: str) -> Column:
        return materialize(datasets[name]()).scalar().alias(name)

    spark = staging.sparkSession
    sections = run_concurrently(
        spark, *(partial(build_section, name) for name in datasets)
    )
    yearly_sections = {"monthlyByYear": _group_by_year("monthly")}
    yearly_sections |= {
        name: _group_by_year(name) for name in datasets if name.endswith("ByYear")
    }
    return spark.range(1).select(*sections).withColumns(yearly_sections)


def write_report(snapshot: Snapshot, path: str) -> None:
    """Write the JSON report for a warehouse snapshot to ``path``, overwriting any existing file."""
    document = report_document(
        StoredStar.read(snapshot), snapshot.table(schemas.STAGING)
    )
    (text,) = document.select(
        to_json(struct("*"), {"ignoreNullFields": "false"})
    ).first()
    folder, file_name = Folder.holding(snapshot.spark, path)
    folder.write_text(file_name, text)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Flatten a JSON report to one row per value, for comparing reports or loading downstream.

    ``year_key`` is ``all`` outside the per-year sections, and ``position`` is 1 outside arrays.
    """

    def explode_object(json_object: Column) -> Column:
        return explode(json_object.cast("map<string,variant>"))

    content, value = col("content"), col("value")
    content_array = coalesce(content.try_cast("array<variant>"), array(content))
    rows_by_year = when(
        col("section").endswith("ByYear"),
        content.try_cast("map<string,array<variant>>"),
    ).otherwise(create_map(lit("all"), content_array))
    is_text = schema_of_variant(value) == "STRING"
    return (
        spark.read.text(path, wholetext=True)
        .select(explode_object(parse_json("value")).alias("section", "content"))
        .select("section", explode(rows_by_year).alias("year_key", "rows"))
        .select("section", "year_key", posexplode("rows").alias("index", "row"))
        .select("*", explode_object(col("row")).alias("field", "value"))
        .select(
            "section",
            "year_key",
            (col("index") + 1).alias("position"),
            "field",
            when(is_text, value.cast("string")).alias("text_value"),
            when(~is_text, value.cast(TOTAL_AMOUNT_TYPE)).alias("number_value"),
        )
    )


def _to_struct(df: DataFrame, *field_names: str) -> DataFrame:
    return df.toDF(*field_names).select(struct(*field_names))


def _collect_sorted_array(df: DataFrame, *sort_cols: Column) -> DataFrame:
    """Aggregate all rows into one array, sorted by ``sort_cols`` and then by each column."""
    entries = collect_list(struct(*sort_cols, struct(*df.columns).alias("row")))
    return df.agg(sort_array(entries)["row"])


def _group_by_year(array_col: str) -> Column:
    """Group an array into a map by year. Every sales year is a key, even if it has no entries."""
    years = col("yearlyKpis.year")

    def filter_by_year(year: Column) -> Column:
        year_rows = F.filter(array_col, lambda row: row["year"] == year)
        return transform(year_rows, lambda row: row.dropFields("year"))

    return map_from_arrays(
        years.cast("array<string>"), transform(years, filter_by_year)
    )
