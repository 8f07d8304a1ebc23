"""Tests comparing sketches with exact results on inputs large enough to force approximation."""

import numpy as np
import pytest
from pyspark.sql.functions import date_format, lit

from tallyhouse.analytics import sketches
from tallyhouse.operators.dimensions import customer_spend
from tallyhouse.operators.star import VirtualStar
from tallyhouse.sources.scratch import materialize
from tests.support import make_line, collect_rows, make_sales_df


@pytest.fixture(scope="module")
def sales(spark):
    """Synthetic sales with a skewed customer key, a long tail of products and some null dates."""
    return materialize(
        spark.range(0, 200_000, numPartitions=6).selectExpr(
            "string(id DIV 3) AS invoice",
            "IF(id % 50 = 0, NULL, string(int(pow(300000, rand(1))))) AS stock_code",
            "IF(id % 97 = 0, NULL, DATE'2023-11-01' + int(id DIV 2000)) AS invoice_date",
            "IF(id % 9 < 3, -1, id DIV 3 % 40000) AS customer_id",
            "CASE WHEN customer_id % 5 < 3 THEN 'Norland' END AS country",
            "1L AS quantity",
            "CAST(exp(3 + randn(2)) AS DECIMAL(12, 2)) AS price",
            "CAST(price AS DECIMAL(18, 2)) AS revenue",
        )
    )


@pytest.fixture(scope="module")
def exact(sales):
    period_formats = {"year": "yyyy", "month": "yyyy-MM"}
    period_columns = {
        name: date_format("invoice_date", pattern)
        for name, pattern in period_formats.items()
    }
    return (
        sales.withColumns({**period_columns, "all": lit("all")}).toArrow().to_pandas()
    )


def assert_is_quantile(estimate, values, quantile: float) -> None:
    rank_tolerance = 0.002 * len(values) + 1
    assert (values == estimate).any()
    assert (values < estimate).sum() <= quantile * len(values) + rank_tolerance
    assert (values <= estimate).sum() >= quantile * len(values) - rank_tolerance


def test_rolled_up_distinct_counts_are_within_three_percent(sales, exact):
    kpis = collect_rows(
        sketches.roll_up_kpi_sketches(sketches.monthly_kpi_sketches(sales))
    )
    periods = {
        name: rows
        for grain in ("month", "year", "all")
        for name, rows in exact.groupby(grain)
    }
    assert sorted(period for period, *_ in kpis) == sorted(periods)
    for period, revenue, orders, customers in kpis:
        assert revenue == periods[period].revenue.sum()
        assert orders == pytest.approx(periods[period].invoice.nunique(), rel=0.03)
        assert customers == pytest.approx(
            periods[period].customer_id.nunique(), rel=0.03
        )


def test_empty_invoice_number_counts_as_an_order(spark):
    sketches_df = sketches.monthly_kpi_sketches(
        make_sales_df(spark, [make_line(invoice="", invoice_date="?")])
    )
    assert collect_rows(sketches.roll_up_kpi_sketches(sketches_df)) == [
        ("all", 1, 1, 1)
    ]


def test_frequent_products_include_all_heavy_hitters_and_exclude_rare_items(
    sales, exact
):
    reported = collect_rows(sketches.approx_frequent_products(sales))
    for year, rows in exact.dropna(subset="stock_code").groupby("year"):
        counts = rows.stock_code.value_counts()
        line_count = len(rows)
        estimates = {
            code: (estimate, n) for y, code, estimate, n in reported if y == int(year)
        }
        assert set(counts[counts >= 0.002 * line_count].index) <= set(estimates)
        for code, (estimate, reported_line_count) in estimates.items():
            assert (
                counts[code] >= 0.001 * line_count and reported_line_count == line_count
            )
            assert abs(estimate - counts[code]) <= 0.001 * line_count


def test_segments_use_cutoffs_close_to_exact_quantiles(sales):
    segments = (
        sketches.approx_customer_segments(customer_spend(sales)).toArrow().to_pandas()
    )
    (mid,), (high,) = segments.mid_cutoff.unique(), segments.high_cutoff.unique()
    spend = segments.total_spend
    assert_is_quantile(mid, spend, 0.5)
    assert_is_quantile(high, spend, 0.8)
    expected = np.select(
        [spend > high, spend > mid], ["High Value", "Mid Value"], "Low Value"
    )
    assert (segments.customer_segment == expected).all()


def test_order_value_quantiles_are_within_tolerance(sales, exact):
    estimates = collect_rows(sketches.approx_order_value_quantiles(VirtualStar(sales)))
    assert {country for country, *_ in estimates} == {"Norland", None}
    for country, order_count, *quantiles in estimates:
        country_sales = exact[exact.country.isna() == (country is None)]
        order_values = country_sales.groupby(["invoice", "customer_id"]).revenue.sum()
        assert order_count == len(order_values)
        for estimate, quantile in zip(
            quantiles, sketches.ORDER_VALUE_QUANTILES.values()
        ):
            assert_is_quantile(estimate, order_values, quantile)
