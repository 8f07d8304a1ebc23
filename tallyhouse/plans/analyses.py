"""Run the five supply chain analyses against a single warehouse snapshot."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from tallyhouse import schemas
from tallyhouse.analytics import cancellations, pareto, supply_chain
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.money import TOTAL_AMOUNT_TYPE
from tallyhouse.operators.star import StoredStar
from tallyhouse.plans.layers import report_row_counts
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse


def run_supply_chain_analyses(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write the five results as warehouse tables, log their row counts and return them by name."""
    snapshot = warehouse.snapshot()
    star = StoredStar.read(snapshot)
    staging = snapshot.table(schemas.STAGING)
    analyses = {
        "abc_analysis": partial(pareto.abc_analysis, star),
        "slow_movers": partial(supply_chain.slow_movers, star),
        "monthly_seasonality": partial(supply_chain.monthly_seasonality, star),
        "country_concentration": partial(supply_chain.country_concentration, star),
        "cancellation_by_product": partial(
            cancellations.cancellation_by_product, staging
        ),
    }
    with warehouse.change() as change:

        def write_analysis(name: str) -> None:
            change.replace(name, analyses[name]())

        run_concurrently(
            warehouse.spark, *(partial(write_analysis, name) for name in analyses)
        )
    report_row_counts(change, list(analyses))
    return {name: change.table(name) for name in analyses}


def summarize_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the five results into one DataFrame of rank, subject, detail and primary measure."""
    revenue_desc = -col("total_revenue")
    null_detail = lit(None).cast("string")
    month = month_label("year", "month_number")
    rate = col("cancellation_rate_pct")
    projections = {
        "abc_analysis": ("stock_code", "abc_class", "total_revenue", revenue_desc),
        "slow_movers": (
            "stock_code",
            "category_bucket",
            "total_qty_sold",
            "total_qty_sold",
        ),
        "monthly_seasonality": (month, "month_name", "total_revenue", lit(0)),
        "country_concentration": (
            "country",
            null_detail,
            "pct_of_total_revenue",
            revenue_desc,
        ),
        "cancellation_by_product": ("stock_code", "description", rate, -rate),
    }
    casts = {
        name: col(name).cast(TOTAL_AMOUNT_TYPE) for name in ("measure", "sort_value")
    }
    projected_dfs = (
        results[name]
        .select(*columns)
        .toDF("subject", "detail", "measure", "sort_value")
        .withColumns({"analysis": lit(name), **casts})
        for name, columns in projections.items()
    )
    window = Window.partitionBy("analysis").orderBy("sort_value", "subject", "detail")
    return reduce(DataFrame.unionByName, projected_dfs).select(
        "analysis",
        row_number().over(window).alias("position"),
        "subject",
        "detail",
        "measure",
    )
