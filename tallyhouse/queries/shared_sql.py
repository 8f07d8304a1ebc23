"""DuckDB SQL expressions and CTEs that define the warehouse, used to compose each query."""

import re
from textwrap import dedent

LINE_SQL = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country"
SALE_SQL = LINE_SQL.replace("invoice_date", "day AS invoice_date") + ", revenue"
TOTAL_SQL = "sum(revenue)::DECIMAL(28,2)"
CUTOFF_SQL = """(
    SELECT (date_trunc('month', max(day)) - INTERVAL 6 MONTH)::DATE + (day(max(day)) - 1)::INT
    FROM sales)"""

_ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)?"


def percent_sql(part: str, total: str, scale: int = 2) -> str:
    """Return SQL for a percentage, rounded half-up.

    Uses integer arithmetic in pence because DuckDB divides decimals as floats.
    """
    part = f"(({part}) * 100)::HUGEINT"
    total = f"nullif((({total}) * 100)::HUGEINT, 0)"
    return (
        f"(({part} * {10 ** (scale + 3)} // {total} + 5) // 10)::DOUBLE / {10**scale}"
    )


def upper_sql(expr: str) -> str:
    """Return SQL for full Unicode uppercasing, which DuckDB does not apply to the sharp s."""
    return f"upper(replace({expr}, 'ß', 'ss'))"


RULE_MATCHES_SQL = f"contains({upper_sql('description')}, {upper_sql('keyword')})"


def measured_sql(lines_table: str) -> str:
    """Return SQL that adds ``cancelled``, ``is_sale``, ``day`` and ``revenue`` to raw lines."""
    return f"""
        SELECT *,
            left(invoice, 1) IN ('C', 'c') AS cancelled,
            (NOT cancelled AND customer_id IS NOT NULL AND quantity > 0 AND price > 0) IS TRUE
                AS is_sale,
            CASE WHEN regexp_full_match(invoice_date, '{_ISO_DATE_PATTERN}')
                AND invoice_date >= '0001' THEN try_cast(left(invoice_date, 10) AS DATE) END AS day,
            round(quantity::DECIMAL(19,0) * price, 2)::DECIMAL(18,2) AS revenue
        FROM {lines_table}"""


def products_sql(sales_table: str) -> str:
    """Return SQL for the product dimension, with ``total_revenue`` per stock code."""
    return f"""
        SELECT row_number() OVER (ORDER BY stock_code NULLS FIRST) AS product_key, *,
            coalesce((SELECT arg_min(category, rule_id) FROM category_rules
                      WHERE rule_set = 'default' AND {RULE_MATCHES_SQL}),
                     'Other') AS category_bucket
        FROM (SELECT stock_code, description,
                  (sum(sum(revenue)) OVER (PARTITION BY stock_code))::DECIMAL(28,2) AS total_revenue
              FROM {sales_table} GROUP BY stock_code, description
              QUALIFY row_number() OVER (
                  PARTITION BY stock_code ORDER BY count(*) DESC, description NULLS LAST) = 1)"""


def customers_sql(sales_table: str) -> str:
    """Return SQL for the customer dimension, with ``total_spend`` and ``spend_decile``."""
    return f"""
        SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, *,
            (ntile(10) OVER (ORDER BY total_spend, customer_id))::INT AS spend_decile,
            CASE WHEN spend_decile <= 5 THEN 'Low Value' WHEN spend_decile <= 8 THEN 'Mid Value'
                ELSE 'High Value' END AS customer_segment
        FROM (SELECT customer_id, country,
                  (sum(sum(revenue)) OVER (PARTITION BY customer_id))::DECIMAL(28,2) AS total_spend
              FROM {sales_table} GROUP BY customer_id, country
              QUALIFY row_number() OVER (
                  PARTITION BY customer_id ORDER BY count(*) DESC, country NULLS LAST) = 1)"""


def _field(header_name: str) -> str:
    return f"nullif(fields[list_position(column_names, '{header_name}')], '')"


def _integer_field(header_name: str) -> str:
    return rf"try_cast(regexp_extract({_field(header_name)}, '^(-?\d+)(\.0+)?$', 1) AS BIGINT)"


_ALL_REVENUE = "sum(total_revenue) OVER ()"

# CTEs available to any statement, in dependency order: each may reference earlier entries.
SHARED_SQL = {
    "csv_texts": """
        SELECT file_id, array_to_string(list_transform(
            regexp_extract_all(hex(csv_bytes), '..'), lambda b: chr(('0x' || b)::INT)), '') AS text
        FROM invoice_files""",
    "csv_lines": r"""
        SELECT file_id, number, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
        FROM (SELECT file_id, unnest(found) AS line, generate_subscripts(found, 1) AS number
              FROM (SELECT file_id, regexp_extract_all(text, '[^\r\n]+') AS found
                    FROM csv_texts))""",
    "csv_headers": "SELECT file_id, fields AS column_names FROM csv_lines WHERE number = 1",
    "csv_records": rf"""
        SELECT file_id,
            {_field("Invoice")} AS invoice,
            {_field("StockCode")} AS stock_code,
            {_field("Description")} AS description,
            {_integer_field("Quantity")} AS quantity,
            {_field("InvoiceDate")} AS invoice_date,
            try_cast(regexp_extract({_field("Price")}, '^-?\d+(\.\d+)?$') AS DECIMAL(12,4))
                AS price,
            {_integer_field("Customer ID")} AS customer_id,
            {_field("Country")} AS country,
            len(fields) <> len(column_names) AS malformed,
            quantity IS NULL AND {_field("Quantity")} IS NOT NULL
                OR price IS NULL AND {_field("Price")} IS NOT NULL
                OR customer_id IS NULL AND {_field("Customer ID")} IS NOT NULL AS bad_number
        FROM csv_lines JOIN csv_headers USING (file_id) WHERE number > 1""",
    "csv_measured": measured_sql("csv_records"),
    "posted": """
        SELECT DISTINCT *, make_timestamp(epoch_us(posted_at))::DATE AS posted_date
        FROM invoice_feed""",
    "feed": measured_sql("posted"),
    "measured": measured_sql("invoice_lines"),
    "sales": "SELECT * FROM measured WHERE is_sale",
    "sales_with_feed": "SELECT * FROM sales UNION ALL BY NAME SELECT * FROM feed WHERE is_sale",
    "products": products_sql("sales"),
    "buyers": customers_sql("sales"),
    "calendar": """
        SELECT DISTINCT day AS date_key, day AS full_date, strftime(day, '%W')::INT AS week_number,
            monthname(day) AS month_name, month(day)::INT AS month_number,
            quarter(day)::INT AS quarter, year(day)::INT AS year,
            (isodow(day) > 5)::INT AS is_weekend
        FROM sales WHERE day IS NOT NULL""",
    "wide": """
        SELECT s.invoice, s.quantity, s.price, s.revenue, calendar.*,
            products.* EXCLUDE (total_revenue), buyers.*
        FROM sales s
        LEFT JOIN calendar ON date_key = s.day
        LEFT JOIN products ON products.stock_code = s.stock_code
        JOIN buyers ON buyers.customer_id = s.customer_id""",
    "pareto": f"""
        SELECT stock_code, description, total_revenue,
            {percent_sql("total_revenue", _ALL_REVENUE)} AS pct_of_total,
            {percent_sql("sum(total_revenue) OVER best_first", _ALL_REVENUE)} AS cumulative_pct,
            ['A - Top 80%', 'B - Next 15%', 'C - Bottom 5%'][
                coalesce(1 + (cumulative_pct > 80)::INT + (cumulative_pct > 95)::INT, 3)
            ] AS abc_class
        FROM products WHERE stock_code IS NOT NULL
        WINDOW best_first AS (ORDER BY total_revenue DESC)""",
    "contents": "SELECT DISTINCT invoice, stock_code FROM sales WHERE stock_code IS NOT NULL",
}


def sql(statement: str, **extra_ctes: str) -> str:
    """Prefix ``statement`` with the CTEs it depends on, from ``SHARED_SQL`` or ``extra_ctes``."""
    ctes = {**SHARED_SQL, **extra_ctes}
    required_ctes: list[str] = []
    for name in reversed(ctes):
        downstream_sql = " ".join(
            [statement, *(ctes[cte_name] for cte_name in required_ctes)]
        )
        if re.search(rf"\b(FROM|JOIN) {name}\b", downstream_sql):
            required_ctes.insert(0, name)
    definitions = ",\n".join(
        f"{name} AS ({dedent(ctes[name])})" for name in required_ctes
    )
    return (f"WITH RECURSIVE {definitions}\n" if required_ctes else "") + dedent(
        statement
    ).strip()
