"""Queries for the dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import cube, dashboard
from tallyhouse.functions.dates import MONTH_NAMES
from tallyhouse.operators.star import Years
from tallyhouse.queries.shared_sql import TOTAL_SQL, sql
from tallyhouse.queries.starting_points import load_categorized_star, load_star

_CARDS_SQL = f"""
    {TOTAL_SQL} AS revenue, count(DISTINCT invoice) AS orders,
    count(DISTINCT customer_id) AS customers"""
_HAS_PRODUCT_SQL = "stock_code IS NOT NULL"
_CUSTOMERS_SQL = ", count(DISTINCT customer_id) AS num_customers"


def _ranking_sql(
    attribute: str,
    where: str = "true",
    extra: str = "",
    top: int = 0,
    by_year: bool = False,
) -> str:
    year_prefix = "year, " if by_year else ""
    order_by = f"sum(revenue) DESC, {attribute} NULLS FIRST"
    rank_expr = f"row_number() OVER ({'PARTITION BY year' if by_year else ''} ORDER BY {order_by})"
    return sql(
        f"""
        SELECT {year_prefix}{attribute}, {TOTAL_SQL} AS revenue{extra}
        FROM wide WHERE {where} {'AND year IS NOT NULL' if by_year else ''}
        GROUP BY {year_prefix}{attribute}
        {f'QUALIFY {rank_expr} <= {top}' if top else ''} ORDER BY {year_prefix}{order_by}"""
    )


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline cards: gross revenue, orders and customers."""
    return dashboard.kpi_totals(load_star(spark, data_dir))


KPI_TOTALS_SQL = sql(f"""
    SELECT * FROM (SELECT {_CARDS_SQL} FROM sales)
        AS cards(total_revenue, total_orders, total_customers)""")


def kpis_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and customer count for each year in the slicer."""
    return dashboard.kpis_by_year(load_star(spark, data_dir))


KPIS_BY_YEAR_SQL = sql(f"""
    SELECT year, {_CARDS_SQL} FROM sales JOIN calendar ON date_key = day
    GROUP BY ALL ORDER BY ALL""")


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month."""
    return dashboard.monthly_revenue(load_star(spark, data_dir))


MONTHLY_REVENUE_SQL = sql(f"""
    SELECT year, month_number, month_name, {TOTAL_SQL} AS revenue
    FROM sales JOIN calendar ON date_key = day GROUP BY ALL ORDER BY ALL""")


def monthly_revenue_by_year(
    spark: SparkSession, data_dir: str, years: Years = (2022, 2024, 2030)
) -> DataFrame:
    """Return monthly revenue for the selected years. Years without sales produce no rows."""
    return dashboard.monthly_revenue(load_star(spark, data_dir), years)


MONTHLY_REVENUE_BY_YEAR_SQL = f"""
    SELECT * FROM ({MONTHLY_REVENUE_SQL}) WHERE year IN (2022, 2024, 2030) ORDER BY ALL"""


def seasonality_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue into a year-by-month matrix to compare seasonality across years."""
    return dashboard.seasonality_matrix(load_star(spark, data_dir))


_MONTH_COLUMNS_SQL = ", ".join(
    f'(sum(revenue) FILTER (month(day) = {number}))::DECIMAL(28,2) AS "{name[:3].lower()}"'
    for number, name in enumerate(MONTH_NAMES, start=1)
)
SEASONALITY_MATRIX_SQL = sql(f"""
    SELECT year(day)::INT AS year, {_MONTH_COLUMNS_SQL}
    FROM sales WHERE day IS NOT NULL GROUP BY 1 ORDER BY 1""")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 product descriptions by revenue."""
    return dashboard.top_products(load_star(spark, data_dir))


def top_products_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 product descriptions by revenue for each year."""
    return dashboard.top_products_by_year(load_star(spark, data_dir))


TOP_PRODUCTS_SQL = _ranking_sql("description", _HAS_PRODUCT_SQL, top=10)
TOP_PRODUCTS_BY_YEAR_SQL = _ranking_sql(
    "description", _HAS_PRODUCT_SQL, top=10, by_year=True
)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customer countries by revenue."""
    return dashboard.top_countries(load_star(spark, data_dir))


def top_countries_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customer countries by revenue for each year."""
    return dashboard.top_countries_by_year(load_star(spark, data_dir))


TOP_COUNTRIES_SQL = _ranking_sql("country", top=10)
TOP_COUNTRIES_BY_YEAR_SQL = _ranking_sql("country", top=10, by_year=True)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by product category."""
    return dashboard.category_revenue(load_categorized_star(spark, data_dir))


def category_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by year and product category."""
    return dashboard.category_revenue_by_year(load_categorized_star(spark, data_dir))


CATEGORY_REVENUE_SQL = _ranking_sql("category_bucket", _HAS_PRODUCT_SQL)
CATEGORY_REVENUE_BY_YEAR_SQL = _ranking_sql(
    "category_bucket", _HAS_PRODUCT_SQL, by_year=True
)


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and customer count by value segment."""
    return dashboard.segment_revenue(load_star(spark, data_dir))


def segment_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and active customer count by year and lifetime value segment."""
    return dashboard.segment_revenue_by_year(load_star(spark, data_dir))


SEGMENT_REVENUE_SQL = _ranking_sql("customer_segment", extra=_CUSTOMERS_SQL)
SEGMENT_REVENUE_BY_YEAR_SQL = _ranking_sql(
    "customer_segment", extra=_CUSTOMERS_SQL, by_year=True
)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for every filter combination of year, country, category and segment."""
    return cube.dashboard_cube(load_categorized_star(spark, data_dir))


_GROUPED_BY_SQL = ", ".join(
    f"if(grouping({name}) = 0, '{name}', NULL)" for name in cube.SLICERS
)
DASHBOARD_CUBE_SQL = sql(f"""
    SELECT coalesce(nullif(concat_ws(',', {_GROUPED_BY_SQL}), ''), 'all') AS grouped_by,
        year, country, category_bucket, customer_segment, {_CARDS_SQL}
    FROM wide GROUP BY CUBE (year, country, category_bucket, customer_segment)
    HAVING count(*) > 0 AND (grouping(year) = 1 OR year IS NOT NULL)
        AND (grouping(category_bucket) = 1 OR category_bucket IS NOT NULL)""")
