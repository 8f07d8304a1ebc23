"""End-to-end jobs that build, query or export a persisted warehouse."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tallyhouse import schemas
from tallyhouse.analytics.dashboard import kpi_cards_by_year
from tallyhouse.functions.literals import complex_literal
from tallyhouse.operators.dimensions import HIGH_VALUE
from tallyhouse.operators.star import build_star
from tallyhouse.plans import analyses, bi_export, refresh, report
from tallyhouse.plans import sql as warehouse_sql
from tallyhouse.queries import dashboard, supply_chain
from tallyhouse.queries.shared_sql import TOTAL_SQL, sql
from tallyhouse.queries.starting_points import (
    create_modelled_warehouse,
    load_default_rules,
    load_sales,
    create_staged_warehouse,
    unpack_exports,
)
from tallyhouse.sources.scratch import new_location
from tallyhouse.sources.warehouse import Warehouse

COUNTRY_PRODUCTS_SCRIPT = f"file:{Path(__file__).with_name('country_products.sql')}"
PRODUCT_LEDGER_SCRIPT = f"file:{Path(__file__).with_name('product_ledger.sql')}"


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the CSV exports and return row counts for the six core tables."""
    exports = unpack_exports(spark, data_dir)
    location = new_location(spark, "warehouse")
    return refresh.build_warehouse(
        spark, exports.folder, location, load_default_rules(spark, data_dir)
    )


BUILD_WAREHOUSE_SQL = sql(
    f"""
    SELECT 'stg_retail' AS table_name, count(*) AS row_count, NULL AS total_revenue FROM csv_records
    UNION ALL SELECT unnest(['ods_retail', 'fact_sales']), count(*), {TOTAL_SQL} FROM sold
    UNION ALL SELECT 'dim_date', count(DISTINCT day), NULL FROM sold
    UNION ALL SELECT 'dim_product', count(DISTINCT [stock_code]), NULL FROM sold
    UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id), NULL FROM sold""",
    sold="SELECT * FROM csv_measured WHERE is_sale",
)


def run_supply_chain_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, persist the five supply-chain analyses, and summarize their results."""
    return analyses.summarize_results(
        analyses.run_supply_chain_analyses(create_modelled_warehouse(spark, data_dir))
    )


_MONTH_LABEL_SQL = "printf('%04d-%02d', year, month_number)"

RUN_SUPPLY_CHAIN_ANALYSES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS analysis, (row_number() OVER ())::INT AS position, {subject} AS subject,
        {detail} AS detail, {measure}::DECIMAL(28,2) AS measure
    FROM ({getattr(supply_chain, name.upper() + "_SQL")})"""
    for name, subject, detail, measure in [
        ("abc_analysis", "stock_code", "abc_class", "total_revenue"),
        ("slow_movers", "stock_code", "category_bucket", "total_qty_sold"),
        ("monthly_seasonality", _MONTH_LABEL_SQL, "month_name", "total_revenue"),
        ("country_concentration", "country", "NULL", "pct_of_total_revenue"),
        (
            "cancellation_by_product",
            "stock_code",
            "description",
            "cancellation_rate_pct",
        ),
    ]
)


def report_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, write its dashboard as one JSON file, and read each value back."""
    warehouse = create_modelled_warehouse(spark, data_dir)
    path = warehouse.root.path_of("reports/dashboard.json")
    report.write_report(warehouse.snapshot(), path)
    return report.read_report(spark, path)


def _section_sql(
    section: str, query: str, text: str | None, measures: str = "revenue"
) -> str:
    """Return SQL for a report section. ``measures`` lists column names or ``field=column``."""
    year_key = "year::VARCHAR" if section.endswith("ByYear") else "'all'"
    fields = [f"('{text}', {text}, NULL)"] if text else []
    for field, _, column in (measure.partition("=") for measure in measures.split()):
        fields.append(f"('{field}', NULL, {column or field}::DECIMAL(28,2))")
    return f"""
        SELECT '{section}' AS section, {year_key} AS year_key,
            (row_number() OVER (PARTITION BY {year_key} ORDER BY place))::INT AS position,
            unnest([{", ".join(fields)}]
                ::STRUCT(field VARCHAR, text_value VARCHAR, number_value DECIMAL(28,2))[],
                recursive := true)
        FROM (SELECT *, row_number() OVER () AS place FROM ({query}))"""


_CARDS = "revenue=total_revenue orders=total_orders customers=total_customers"
_CANCELLATIONS = "total=total_lines cancelled rate=cancel_rate"
_SEGMENTS = ("customer_segment", "revenue num_customers")

REPORT_DOCUMENT_SQL = " UNION ALL ".join(
    _section_sql(*section)
    for section in [
        ("kpi", dashboard.KPI_TOTALS_SQL, None, _CARDS),
        ("cancelSummary", supply_chain.CANCELLATION_SUMMARY_SQL, None, _CANCELLATIONS),
        (
            "monthly",
            dashboard.MONTHLY_REVENUE_SQL,
            "month_name",
            "year month_number revenue",
        ),
        ("topProducts", dashboard.TOP_PRODUCTS_SQL, "description"),
        ("countries", dashboard.TOP_COUNTRIES_SQL, "country"),
        ("categories", dashboard.CATEGORY_REVENUE_SQL, "category_bucket"),
        ("segments", dashboard.SEGMENT_REVENUE_SQL, *_SEGMENTS),
        ("abc", supply_chain.ABC_SUMMARY_SQL, "abc_class", "sku_count revenue"),
        (
            "yearlyKpis",
            dashboard.KPIS_BY_YEAR_SQL,
            None,
            "year revenue orders customers",
        ),
        (
            "monthlyByYear",
            dashboard.MONTHLY_REVENUE_SQL,
            "month_name",
            "month_number revenue",
        ),
        ("topProductsByYear", dashboard.TOP_PRODUCTS_BY_YEAR_SQL, "description"),
        ("countryByYear", dashboard.TOP_COUNTRIES_BY_YEAR_SQL, "country"),
        ("categoryByYear", dashboard.CATEGORY_REVENUE_BY_YEAR_SQL, "category_bucket"),
        ("segmentByYear", dashboard.SEGMENT_REVENUE_BY_YEAR_SQL, *_SEGMENTS),
    ]
)

_CATEGORY_MIX_QUERY = """
    SELECT quarter, is_weekend, category_bucket,
           count(DISTINCT invoice) AS num_orders, sum(revenue) AS revenue
    FROM fact_sales
    JOIN dim_date USING (date_key)
    JOIN dim_customer USING (customer_key)
    JOIN dim_product USING (product_key)
    WHERE sale_year = :year AND customer_segment = :segment
    GROUP BY ALL"""


def query_warehouse(
    spark: SparkSession, data_dir: str, year: int = 2024, segment: str = HIGH_VALUE
) -> DataFrame:
    """Build a warehouse and query a segment's category mix for a year with parameterized SQL."""
    tables = create_modelled_warehouse(spark, data_dir).snapshot().all_tables()
    tables[schemas.SALES] = load_sales(spark, data_dir)
    args = {"year": year, "segment": segment}
    return warehouse_sql.query_warehouse(spark, tables, _CATEGORY_MIX_QUERY, args)


QUERY_WAREHOUSE_SQL = sql(f"""
    SELECT quarter, is_weekend, category_bucket, count(DISTINCT invoice) AS num_orders,
        {TOTAL_SQL} AS revenue
    FROM wide WHERE year = 2024 AND customer_segment = 'High Value' AND stock_code IS NOT NULL
    GROUP BY ALL""")


def run_sql_script(
    spark: SparkSession, data_dir: str, script: str = COUNTRY_PRODUCTS_SCRIPT
) -> DataFrame:
    """Run a SQL script on the staged invoice lines and return one summary row per statement."""
    statements = [
        {
            "statement_no": result.number,
            "keyword": result.keyword,
            "result_rows": result.row_count,
        }
        for result in warehouse_sql.run_sql_script(
            create_staged_warehouse(spark, data_dir), script
        )
    ]
    row_type = "struct<statement_no:int,keyword:string,result_rows:bigint>"
    return spark.range(1).select(
        inline(complex_literal(statements, f"array<{row_type}>"))
    )


RUN_SQL_SCRIPT_SQL = sql(
    """
    SELECT * FROM (VALUES
        (1, 'DROP', NULL), (2, 'CREATE', NULL), (3, 'SELECT', (SELECT count(*) FROM listings)),
        (4, 'SELECT', (SELECT count(DISTINCT [country]) FROM listings)), (5, 'SELECT', 1)
    ) AS executed(statement_no, keyword, result_rows)""",
    listings="SELECT DISTINCT country, stock_code FROM sales",
)


def fill_table_by_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL script that creates and populates a table, then read it from the warehouse."""
    warehouse = create_staged_warehouse(spark, data_dir)
    warehouse_sql.run_sql_script(warehouse, PRODUCT_LEDGER_SCRIPT)
    return Warehouse(spark, warehouse.root.path).table("product_ledger")


FILL_TABLE_BY_SCRIPT_SQL = sql("""
    SELECT if(is_sale, 'sold', 'cancelled') AS entry, stock_code, count(*) AS line_count,
        sum(quantity)::BIGINT AS total_qty,
        (sum(revenue) FILTER (is_sale))::DECIMAL(28,2) AS revenue
    FROM measured WHERE is_sale OR cancelled GROUP BY 1, 2
    UNION ALL SELECT 'end', NULL, 0, NULL, NULL""")


def publish_bi_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and export the star schema for a BI tool, and return KPIs per year-slicer value."""
    star = build_star(
        load_sales(spark, data_dir),
        load_default_rules(spark, data_dir),
        read_often=True,
    )
    return kpi_cards_by_year(
        bi_export.publish_bi_model(star, new_location(spark, "bi_model"))
    )


PUBLISH_BI_MODEL_SQL = sql(f"""
    SELECT coalesce(year(day)::VARCHAR, 'all') AS slicer, count(*) AS fact_rows,
        {TOTAL_SQL} AS revenue, count(DISTINCT invoice) AS orders,
        count(DISTINCT customer_id) AS customers
    FROM sales GROUP BY ROLLUP (year(day))
    HAVING grouping(year(day)) = 1 OR year(day) IS NOT NULL""")
