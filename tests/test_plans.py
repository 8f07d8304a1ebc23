"""Physical plan tests for predicate pushdown, column pruning and shuffles."""

import re

import pytest
from tallyhouse.operators.categories import Rule
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.star import StoredStar
from tallyhouse.plans.restatements import merge_restatements
from tallyhouse.queries import dashboard, modelling
from tallyhouse.sources import inputs
from tests.support import make_df, get_physical_plan


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def test_cleaning_pushes_down_filters_and_does_not_shuffle(spark, data_dir):
    plan = get_physical_plan(clean_sales(inputs.invoice_lines(spark, data_dir)))
    (pushed_filters,) = re.findall("PushedFilters: (.*)", plan)
    assert (
        "GreaterThan(quantity,0)" in pushed_filters
        and "IsNotNull(customer_id)" in pushed_filters
    )
    assert "Exchange" not in plan


def test_report_prunes_columns_and_parses_dates_once(spark, data_dir):
    plan = get_physical_plan(dashboard.monthly_revenue_by_year(spark, data_dir))
    (columns,) = re.findall("ReadSchema: (.*)", plan)
    assert not re.search("description|country|stock_code", columns)
    assert plan.count("RLIKE") == 1


def test_customer_spend_is_partially_aggregated_before_shuffle(spark, data_dir):
    plan = get_physical_plan(modelling.customer_spend(spark, data_dir))
    assert plan.index("partial_sum") < plan.index("hashpartitioning(customer_id")


def test_top_n_queries_apply_limit_per_partition(spark, data_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        dashboard.top_products(spark, data_dir)
    )
    assert "row_number(), 10, Partial" in get_physical_plan(
        dashboard.top_products_by_year(spark, data_dir)
    )


def get_scanned_columns(plan: str, table: str) -> list[str]:
    """Return the ``ReadSchema`` of each scan of a warehouse table in the plan."""
    return re.findall(
        rf"Location: .*/tables/{table}/.*\n(?:.+\n)*?ReadSchema: (.*)", plan
    )


def test_salted_join_prunes_unused_columns(spark, data_dir, at_scale):
    lines_df = inputs.invoice_lines(spark, data_dir)
    joined_df = salted_join(
        lines_df, make_df(spark, [("1",)], "invoice string"), ["invoice"], "left_semi"
    )
    read_schemas = re.findall(
        "ReadSchema: (.*)", get_physical_plan(joined_df.select("quantity"))
    )
    assert read_schemas == ["struct<invoice:string,quantity:bigint>"]
