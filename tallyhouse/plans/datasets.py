"""Registry for running an analysis or model by name against warehouse tables."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.analytics import (
    audits,
    baskets,
    cancellations,
    catalogue,
    cube,
    customers,
    dashboard,
    pareto,
    planning,
    pricing,
    purchasing,
    sketches,
    stock,
    supply_chain,
)
from tallyhouse.ml import (
    cancellation_risk,
    customer_clusters,
    demand,
    recommendations,
    repurchase,
    themes,
)
from tallyhouse.ml.fitting import Evaluated
from tallyhouse.operators.cleaning import rejected_lines
from tallyhouse.operators.star import StoredStar
from tallyhouse.sources.warehouse import Snapshot

_STAGING_DATASETS = (
    audits.cleaning_audit,
    audits.duplicate_line_audit,
    audits.staging_profile,
    cancellation_risk.predict_cancellations,
    cancellations.cancellation_by_product,
    cancellations.cancellation_summary,
    cancellations.match_cancellations,
    cancellations.net_revenue_by_month,
    rejected_lines,
)
_SALES_DATASETS = (
    baskets.copurchase_rank,
    baskets.frequent_itemsets,
    baskets.products_bought_together,
    catalogue.product_families,
    customer_clusters.cluster_customers,
    customers.cohort_retention,
    customers.customer_country_history,
    demand.forecast_coming_demand,
    demand.forecast_product_demand,
    pricing.price_outliers,
    recommendations.recommend_products,
    repurchase.predict_repurchase,
    sketches.approx_frequent_products,
)
_STAR_DATASETS = (
    cube.dashboard_cube,
    dashboard.category_revenue,
    dashboard.category_revenue_by_year,
    dashboard.kpi_totals,
    dashboard.kpis_by_year,
    dashboard.monthly_revenue,
    dashboard.seasonality_matrix,
    dashboard.segment_revenue,
    dashboard.segment_revenue_by_year,
    dashboard.top_countries,
    dashboard.top_countries_by_year,
    dashboard.top_products,
    dashboard.top_products_by_year,
    pareto.abc_analysis,
    pareto.abc_class_migration,
    pareto.abc_sku_share,
    pareto.abc_summary,
    pareto.pareto_headline,
    planning.reorder_points,
    planning.revenue_bridge,
    sketches.approx_order_value_quantiles,
    supply_chain.category_seasonal_index,
    supply_chain.country_concentration,
    supply_chain.demand_variability,
    supply_chain.monthly_seasonality,
    supply_chain.product_country_dependence,
    supply_chain.slow_movers,
    themes.discover_product_themes,
)

# The inputs of each dataset, in argument order: warehouse tables or the star schema.
_STAR = "star"
_SOURCES = {
    **dict.fromkeys(_STAGING_DATASETS, [schemas.STAGING]),
    **dict.fromkeys(_SALES_DATASETS, [schemas.SALES]),
    **dict.fromkeys(_STAR_DATASETS, [_STAR]),
    planning.replenishment_plan: [_STAR, schemas.LOTS, schemas.ORDERS],
    purchasing.product_margin: [schemas.SALES, schemas.ORDERS],
    purchasing.supplier_scorecard: [schemas.ORDERS],
    stock.expiring_stock: [_STAR, schemas.LOTS],
    stock.stock_cover: [_STAR, schemas.LOTS],
    supply_chain.discontinue_candidates: [_STAR, schemas.STAGING],
}
_COLUMNS = {schemas.STAGING: schemas.LINE_COLUMNS, schemas.SALES: schemas.SALES_COLUMNS}

DATASETS: dict[str, Callable[..., DataFrame | Evaluated]] = {
    dataset.__name__: dataset for dataset in _SOURCES
}


def compute_dataset(tables: Snapshot, name: str, **options: Any) -> DataFrame:
    """Compute one of ``DATASETS`` from its source tables, forwarding ``options`` to it."""

    def read_source(source: str) -> DataFrame | StoredStar:
        if source == _STAR:
            return StoredStar.read(tables)
        return tables.table(source).select(*_COLUMNS.get(source, ["*"]))

    dataset = DATASETS[name]
    result = dataset(*map(read_source, _SOURCES[dataset]), **options)
    return result.rows if isinstance(result, Evaluated) else result
