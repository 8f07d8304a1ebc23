"""Planning analytics: revenue bridge, reorder points and replenishment quantities."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    ceil,
    col,
    datediff,
    floor,
    isnull,
    lit,
    sqrt,
    struct,
    when,
)

from tallyhouse.analytics.purchasing import lead_days
from tallyhouse.functions.money import (
    TOTAL_AMOUNT_TYPE,
    sum_line_amounts,
    coalesce_zero,
    total,
)
from tallyhouse.operators.star import Star
from tallyhouse.sources.scratch import materialize

_DAYS_PER_WEEK = 7


def _days_before_latest_date(star: Star) -> Column:
    return datediff(star.dates().agg(F.max("date_key")).scalar(), "date_key")


def _aggregate_by_period(star: Star, days: int, periods: int) -> DataFrame:
    """Sum units and revenue by product and period for the last ``periods`` periods.

    Each period is ``days`` days long, and period 0 is the most recent.
    """
    return (
        star.dated_facts()
        .where(col("product_key").isNotNull())
        .withColumn("period", floor(_days_before_latest_date(star) / days))
        .where(col("period") < periods)
        .groupBy("product_key", "period")
        .agg(
            F.sum("quantity").alias("units"),
            sum_line_amounts("revenue").alias("revenue"),
        )
    )


def revenue_bridge(star: Star, days: int = 365) -> DataFrame:
    """Decompose each category's revenue change between the last two periods of ``days`` days.

    The four effects sum exactly to the change. Products sold in only one period count toward
    ``new_products`` or ``lost_products``. For the others, ``volume_effect`` is the change in units
    valued at the previous period's average price, and ``price_effect`` is the remainder.
    """

    def period_value(period: int, measure: str) -> Column:
        return F.max(when(col("period") == period, col(measure)))

    product_totals = (
        _aggregate_by_period(star, days, periods=2)
        .groupBy("product_key")
        .agg(
            period_value(1, "revenue").alias("before"),
            period_value(0, "revenue").alias("after"),
            period_value(1, "units").alias("units_before"),
            period_value(0, "units").alias("units_after"),
        )
    )
    prev_revenue = col("before")
    curr_revenue = col("after")
    # Use integer division, rounding down to whole pence, to avoid intermediate decimal rounding.
    pence = call_function(
        "div", prev_revenue * 100 * col("units_after"), col("units_before")
    )
    revenue_at_prev_price = (pence.cast(TOTAL_AMOUNT_TYPE) / 100).cast(
        TOTAL_AMOUNT_TYPE
    )
    amounts = {
        "previous_revenue": prev_revenue,
        "new_products": when(prev_revenue.isNull(), curr_revenue),
        "lost_products": when(curr_revenue.isNull(), -prev_revenue),
        "volume_effect": revenue_at_prev_price - prev_revenue,
        "price_effect": curr_revenue - revenue_at_prev_price,
        "revenue": curr_revenue,
    }
    return (
        star.describe(product_totals, "category_bucket")
        .groupBy("category_bucket")
        .agg(
            *(
                coalesce_zero(total(amount)).alias(name)
                for name, amount in amounts.items()
            )
        )
    )


def reorder_points(
    star: Star,
    lead_weeks: int = 4,
    service_level: float = 0.95,
    history_weeks: int = 26,
) -> DataFrame:
    """Compute the reorder point for each product sold in the last ``history_weeks`` weeks.

    The reorder point is the mean demand over a lead time of ``lead_weeks``, plus the safety stock
    that avoids a stockout with probability ``service_level``, assuming independent weekly demand.
    """
    lead_time = lit(lead_weeks * _DAYS_PER_WEEK)
    safety_stock, reorder_point = _stock_levels(lead_time, service_level, history_weeks)
    return _weekly_demand(star, history_weeks).select(
        "stock_code",
        (col("sold") / history_weeks).alias("weekly_qty"),
        "weekly_deviation",
        safety_stock.alias("safety_stock"),
        reorder_point.alias("reorder_point"),
    )


def replenishment_plan(
    star: Star,
    lots: DataFrame,
    orders: DataFrame,
    review_days: int = 28,
    service_level: float = 0.95,
    history_weeks: int = 26,
) -> DataFrame:
    """Plan orders for products whose stock plus open orders is at or below the reorder point.

    Lead time is the mean over a product's past deliveries, rounded up, so products that were never
    delivered, such as services, are excluded. Lots that expire before a new delivery could arrive
    do not count as stock. ``order_qty`` tops up inventory to cover the lead time plus
    ``review_days``, and is assigned to the supplier of the latest delivery.
    """
    is_open = isnull("received_on") & (col("ordered_qty") > 0)
    delivery = struct("received_on", "order_id", "supplier_id")
    latest_delivery = F.max(when(lead_days().isNotNull(), delivery))
    supply = orders.groupBy("stock_code").agg(
        latest_delivery["supplier_id"].alias("supplier_id"),
        ceil(avg(lead_days())).cast("int").alias("lead_days"),
        F.sum(when(is_open, col("ordered_qty")).otherwise(0)).alias("on_order"),
    )
    supply = materialize(supply.dropna(subset=["stock_code", "lead_days"]))

    lead_time = col("lead_days")
    as_of_date = star.dates().agg(F.max("date_key")).scalar()
    usable_stock = (
        lots.where("on_hand > 0")
        .groupBy("stock_code", "best_before")
        .agg(F.sum("on_hand").alias("on_hand"))
        .join(supply, "stock_code")
        .where(
            isnull("best_before") | (datediff("best_before", as_of_date) >= lead_time)
        )
        .groupBy("stock_code")
        .agg(F.sum("on_hand").alias("usable_stock"))
    )
    stock_position = col("usable_stock") + col("on_order")
    _, reorder_point = _stock_levels(lead_time, service_level, history_weeks)
    _, target_level = _stock_levels(
        lead_time + review_days, service_level, history_weeks
    )
    return (
        _weekly_demand(star, history_weeks)
        .join(supply, "stock_code")
        .join(usable_stock, "stock_code", "left")
        .fillna(0, "usable_stock")
        .where(stock_position <= reorder_point)
        .withColumns(
            {"reorder_point": reorder_point, "order_qty": target_level - stock_position}
        )
        .where("order_qty > 0")
        .select(*supply.columns, "usable_stock", "reorder_point", "order_qty")
    )


def _weekly_demand(star: Star, weeks: int) -> DataFrame:
    """Compute each product's units sold and weekly standard deviation over the last ``weeks``."""
    units = col("units").cast("decimal(19,0)")
    product_totals = (
        _aggregate_by_period(star, _DAYS_PER_WEEK, weeks)
        .groupBy("product_key")
        .agg(F.sum(units).alias("units"), F.sum(units * units).alias("squares"))
    )
    # Weeks with no sales contribute zero to both sums, so they count without zero-filled rows.
    scaled_stddev = sqrt(col("squares") * weeks - col("units") * col("units"))
    metrics = {
        "sold": col("units").cast("double"),
        "weekly_deviation": scaled_stddev / weeks,
    }
    return star.describe(product_totals, "stock_code").withColumns(metrics)


def _stock_levels(
    days: Column, service_level: float, history_weeks: int
) -> tuple[Column, Column]:
    """Return the safety stock and the safety stock plus mean demand for ``days`` days.

    Both expressions reference the output columns of ``_weekly_demand``.
    """
    factor = NormalDist().inv_cdf(service_level) * sqrt(days / _DAYS_PER_WEEK)
    safety_stock = ceil(col("weekly_deviation") * factor)
    mean_demand = ceil(col("sold") * days / (_DAYS_PER_WEEK * history_weeks))
    return safety_stock, mean_demand + safety_stock
