"""Data quality checks on raw invoice lines, the star schema and the keyword rules."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import audits, catalogue, pricing
from tallyhouse.operators.categories import load_rules
from tallyhouse.operators.star import build_star
from tallyhouse.queries.shared_sql import RULE_MATCHES_SQL, TOTAL_SQL, sql
from tallyhouse.queries.starting_points import load_sales, load_star
from tallyhouse.schemas import LINE_COLUMNS
from tallyhouse.sources import inputs


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for nulls, cardinality, padding and skew before a refresh."""
    return audits.staging_profile(inputs.invoice_lines(spark, data_dir))


STAGING_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows,
        count(DISTINCT {name}) AS distinct_values,
        (SELECT coalesce(max(n), 0)
         FROM (SELECT count({name}) AS n FROM invoice_lines GROUP BY {name}))
            AS top_value_rows,
        count(*) FILTER (regexp_matches({name}::VARCHAR, '^$|^ | $')) AS padded_rows
    FROM invoice_lines""" for name in LINE_COLUMNS)


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each invoice's extra revenue from exact duplicate lines, which the warehouse keeps."""
    return audits.duplicate_line_audit(inputs.invoice_lines(spark, data_dir))


DUPLICATE_LINE_AUDIT_SQL = sql(f"""
    SELECT invoice, count(*) AS line_count, {TOTAL_SQL} AS revenue,
        count(*) FILTER (extra) AS extra_lines,
        (sum(revenue) FILTER (extra))::DECIMAL(28,2) AS extra_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(LINE_COLUMNS)}) > 1 AS extra
          FROM sales)
    GROUP BY invoice HAVING bool_or(extra)""")


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts and revenue across warehouse layers and dimension joins."""
    sales = load_sales(spark, data_dir)
    return audits.revenue_reconciliation(sales, build_star(sales, read_often=True))


REVENUE_RECONCILIATION_SQL = sql(
    " UNION ALL ".join(
        f"""
        SELECT '{scope}' AS scope, count(*) FILTER ({condition}) AS line_count,
            coalesce(sum(revenue) FILTER ({condition}), 0)::DECIMAL(28,2) AS revenue,
            count(*) FILTER (NOT ({condition})) AS lost_lines,
            coalesce(sum(revenue) FILTER (NOT ({condition})), 0)::DECIMAL(28,2) AS lost_revenue
        FROM sales"""
        for scope, condition in {
            "ods": "true",
            "fact": "true",
            "with_customer": "true",
            "with_product": "stock_code IS NOT NULL",
            "with_date": "day IS NOT NULL",
            "with_product_and_date": "stock_code IS NOT NULL AND day IS NOT NULL",
        }.items()
    )
)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely pricing errors that pass the cleaning rules and distort revenue."""
    return pricing.price_outliers(load_sales(spark, data_dir))


PRICE_OUTLIERS_SQL = sql("""
    SELECT invoice, stock_code, quantity, price, median_price,
        round(quantity::DECIMAL(19,0) * (price - median_price), 2)::DECIMAL(18,2) AS revenue_effect
    FROM sales
    JOIN (SELECT stock_code, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
          FROM sales GROUP BY stock_code HAVING count(*) >= 10) USING (stock_code)
    WHERE price > 5 * median_price OR 5 * price < median_price""")


def category_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products and revenue categorized per rule, and flag rules shadowed by earlier ones."""
    rules = load_rules(inputs.category_rules(spark, data_dir), rule_set=None)
    return catalogue.category_rule_audit(load_star(spark, data_dir), rules)


CATEGORY_RULE_AUDIT_SQL = sql(f"""
    SELECT rule_id, rule_set, keyword, count(stock_code) AS matched_products,
        count(stock_code) FILTER (decides) AS decided_products,
        coalesce(sum(total_revenue) FILTER (decides), 0)::DECIMAL(28,2) AS decided_revenue,
        matched_products > 0 AND decided_products = 0 AS is_hidden
    FROM (SELECT *, rule_id = min(rule_id) OVER (PARTITION BY rule_set, stock_code) AS decides
          FROM category_rules LEFT JOIN products
              ON stock_code IS NOT NULL AND {RULE_MATCHES_SQL})
    GROUP BY rule_id, rule_set, keyword""")
