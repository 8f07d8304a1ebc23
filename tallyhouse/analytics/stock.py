"""Inventory analytics based on recent sales velocity: days of cover and expiry risk."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    datediff,
    greatest,
    lag,
    least,
    lit,
    try_divide,
    unix_date,
    when,
)

from tallyhouse.analytics.pareto import with_abc_class
from tallyhouse.functions.dates import months_before
from tallyhouse.functions.money import sum_line_amounts, coalesce_zero, round_to_pence
from tallyhouse.operators.cleaning import filter_with_stock_code
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import running_totals
from tallyhouse.operators.star import Star
from tallyhouse.sources.scratch import materialize


def stock_cover(star: Star, lots: DataFrame, months: int = 6) -> DataFrame:
    """Compute on-hand quantity, stock value and days of cover for each product.

    Returns one row per stock code with stock on hand or a sale in the last ``months`` of the data.
    Expired lots are included. Lots with a null or negative cost count toward ``unvalued_qty``.
    ``days_of_cover`` is null for products with no recent sales, and ``abc_class`` is null for
    products that never sold.
    """
    _, start_date, days = _recent_period(star, months)
    recent_qty = F.sum(when(col("date_key") >= start_date, col("quantity")))
    by_product = star.facts().groupBy("product_key")
    sales = by_product.agg(
        sum_line_amounts("revenue").alias("revenue"), recent_qty.alias("recent_qty")
    )

    units = col("on_hand")
    has_cost = col("unit_cost") >= 0
    inventory = (
        _filter_in_stock(lots)
        .groupBy("stock_code")
        .agg(
            F.sum(units).alias("on_hand"),
            round_to_pence(F.sum(when(has_cost, units * col("unit_cost")))).alias(
                "stock_value"
            ),
            F.sum(when(has_cost, 0).otherwise(units)).alias("unvalued_qty"),
        )
    )
    return (
        with_abc_class(star.describe(sales, "stock_code"))
        .join(inventory, "stock_code", "full")
        .dropna(how="all", subset=["on_hand", "recent_qty"])
        .fillna(0, ["on_hand", "unvalued_qty", "recent_qty"])
        .select(
            "stock_code",
            "abc_class",
            "on_hand",
            coalesce_zero("stock_value").alias("stock_value"),
            "unvalued_qty",
            "recent_qty",
            try_divide(units.cast("double") * days, col("recent_qty")).alias(
                "days_of_cover"
            ),
        )
    )


def expiring_stock(star: Star, lots: DataFrame, months: int = 6) -> DataFrame:
    """Forecast each perishable lot's sales before expiry and the cost of its unsold units.

    Assumes each product keeps selling at its rate over the last ``months`` of the data. Lots are
    consumed first expired, first out (FEFO), with ties broken by ``lot_id``. ``at_risk_value`` is
    null for lots with a null or negative cost. Without any dated sales there is no as-of date, so
    the result is empty.
    """
    as_of_date, start_date, days = _recent_period(star, months)
    recent_sales = (
        star.facts_since(start_date)
        .groupBy("product_key")
        .agg(F.sum("quantity").alias("pace"))
    )
    perishable = _filter_in_stock(lots).where(
        col("best_before").isNotNull() & as_of_date.isNotNull()
    )

    # Unmet demand is lost rather than backordered, so cumulative unsold stock at each expiry date
    # is the running maximum of the excess of cumulative stock over cumulative demand.
    batch_keys = ["stock_code", "best_before"]
    expiry_window = Window.partitionBy("stock_code")
    expiry_window = expiry_window.orderBy("best_before")
    days_to_expiry = greatest(datediff("best_before", as_of_date), lit(0))
    demand = call_function(
        "div", col("pace").cast("decimal(20,0)") * days_to_expiry, days
    )
    excess = F.sum("units").over(expiry_window) - coalesce(demand, lit(0))
    batch_unsold = col("unsold") - lag("unsold", default=0).over(expiry_window)
    batches = materialize(
        perishable.groupBy(*batch_keys)
        .agg(F.sum("on_hand").alias("units"))
        .join(star.describe(recent_sales, "stock_code"), "stock_code", "left")
        .withColumn("excess", greatest(excess, lit(0)))
        .withColumn("unsold", F.max("excess").over(expiry_window))
        .select(*batch_keys, (col("units") - batch_unsold).alias("batch_sold"))
    )

    lot_totals = lookup_join(
        running_totals(perishable, "on_hand", ["lot_id"], batch_keys),
        batches,
        batch_keys,
    )
    cumulative_unsold = greatest(col("running_total") - col("batch_sold"), lit(0))
    at_risk_qty = least(cumulative_unsold, "on_hand")
    cost = col("unit_cost")
    return lot_totals.select(
        "lot_id",
        *batch_keys,
        "on_hand",
        (col("on_hand") - at_risk_qty).alias("expected_sold"),
        at_risk_qty.alias("at_risk_qty"),
        round_to_pence(when(cost >= 0, at_risk_qty * cost)).alias("at_risk_value"),
    )


def _filter_in_stock(lots: DataFrame) -> DataFrame:
    return filter_with_stock_code(lots).where(col("on_hand") > 0).drop("depot")


def _recent_period(star: Star, months: int) -> tuple[Column, Column, Column]:
    """Return the latest sale date, the start of the ``months`` lookback, and its length in days."""
    (max_epoch_day,) = star.dates().agg(unix_date(F.max("date_key"))).first()
    as_of_date = date_from_unix_date(lit(max_epoch_day).cast("int"))
    start_date = months_before(as_of_date, months)
    return as_of_date, start_date, datediff(as_of_date, start_date) + 1
