"""Inventory queries over sales, purchase orders and stock on hand."""

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import planning, purchasing, stock
from tallyhouse.queries.shared_sql import CUTOFF_SQL, TOTAL_SQL, percent_sql, sql
from tallyhouse.queries.starting_points import load_sales, load_star
from tallyhouse.queries.supply_chain import REORDER_POINTS_SQL
from tallyhouse.sources import inputs

_RECENT_SQL = f"""
    SELECT stock_code, sum(quantity)::BIGINT AS recent_qty FROM sales
    WHERE stock_code IS NOT NULL AND day >= {CUTOFF_SQL} GROUP BY stock_code"""
_TODAY_SQL = "(SELECT max(day) FROM sales)"
_RECENT_DAYS_SQL = f"({_TODAY_SQL} - {CUTOFF_SQL} + 1)"


def _cost_sql(units: str, condition: str) -> str:
    cost = f"sum(({units})::DECIMAL(20,0) * unit_cost) FILTER ({condition})"
    return f"round(coalesce({cost}, 0), 2)::DECIMAL(28,2)"


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly gross margin per product using FIFO costing."""
    orders = inputs.purchase_orders(spark, data_dir)
    return purchasing.product_margin(load_sales(spark, data_dir), orders)


_OVERLAP_SQL = (
    "greatest(least(sold, got) - greatest(sold - total_qty, got - received_qty), 0)"
)

PRODUCT_MARGIN_SQL = sql(
    f"""
    SELECT stock_code, month_start, total_qty, revenue,
        (total_qty - coalesce(sum({_OVERLAP_SQL}) FILTER (unit_cost >= 0), 0))::BIGINT
            AS uncosted_qty,
        {_cost_sql(_OVERLAP_SQL, "unit_cost >= 0")} AS cost_of_sales,
        if(uncosted_qty = 0, revenue - cost_of_sales, NULL)::DECIMAL(28,2) AS gross_margin
    FROM monthly LEFT JOIN delivered USING (stock_code) GROUP BY 1, 2, 3, 4""",
    monthly=f"""
    SELECT *, sum(total_qty) OVER (PARTITION BY stock_code ORDER BY month_start) AS sold
    FROM (SELECT stock_code, date_trunc('month', day)::DATE AS month_start,
              sum(quantity)::BIGINT AS total_qty, {TOTAL_SQL} AS revenue
          FROM sales WHERE day IS NOT NULL AND stock_code IS NOT NULL GROUP BY 1, 2)""",
    delivered="""
    SELECT *, sum(received_qty) OVER (PARTITION BY stock_code ORDER BY received_on, order_id) AS got
    FROM purchase_orders WHERE received_on IS NOT NULL AND received_qty > 0""",
)


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inventory value and days of cover for each product."""
    return stock.stock_cover(
        load_star(spark, data_dir), inputs.stock_lots(spark, data_dir)
    )


STOCK_COVER_SQL = sql(
    f"""
    SELECT stock_code, abc_class, coalesce(units, 0) AS on_hand,
        coalesce(worth, 0)::DECIMAL(28,2) AS stock_value, coalesce(unvalued, 0) AS unvalued_qty,
        coalesce(recent.recent_qty, 0) AS recent_qty,
        coalesce(units, 0)::DOUBLE * {_RECENT_DAYS_SQL} / recent.recent_qty AS days_of_cover
    FROM held FULL JOIN recent USING (stock_code) LEFT JOIN pareto USING (stock_code)""",
    recent=_RECENT_SQL,
    held=f"""
    SELECT stock_code, sum(on_hand)::BIGINT AS units,
        {_cost_sql("on_hand", "unit_cost >= 0")} AS worth,
        sum(if(unit_cost >= 0, 0, on_hand))::BIGINT AS unvalued
    FROM stock_lots WHERE stock_code IS NOT NULL AND on_hand > 0 GROUP BY stock_code""",
)


def expiring_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantity and cost expiring unsold per lot at the recent sales rate."""
    return stock.expiring_stock(
        load_star(spark, data_dir), inputs.stock_lots(spark, data_dir)
    )


EXPIRING_STOCK_SQL = sql(
    """
    SELECT lot_id, stock_code, best_before, on_hand, own::BIGINT AS expected_sold,
        on_hand - expected_sold AS at_risk_qty,
        if(unit_cost >= 0, round(at_risk_qty::DECIMAL(20,0) * unit_cost, 2), NULL)::DECIMAL(28,2)
            AS at_risk_value
    FROM queue JOIN served USING (stock_code, turn)""",
    recent=_RECENT_SQL,
    queue=f"""
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY best_before, lot_id) AS turn,
        coalesce(recent_qty, 0)::HUGEINT * greatest(best_before - {_TODAY_SQL}, 0)
            // {_RECENT_DAYS_SQL} AS demand
    FROM stock_lots LEFT JOIN recent USING (stock_code)
    WHERE stock_code IS NOT NULL AND best_before IS NOT NULL AND on_hand > 0
        AND {_TODAY_SQL} IS NOT NULL""",
    served="""
    SELECT stock_code, turn, least(demand, on_hand) AS own, own AS so_far FROM queue WHERE turn = 1
    UNION ALL
    SELECT lot.stock_code, lot.turn, least(demand - so_far, on_hand),
        so_far + least(demand - so_far, on_hand)
    FROM served JOIN queue lot ON lot.stock_code = served.stock_code AND lot.turn = served.turn + 1
    """,
)


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend, actual lead times and on-time in-full (OTIF) rate per supplier."""
    return purchasing.supplier_scorecard(inputs.purchase_orders(spark, data_dir))


SUPPLIER_SCORECARD_SQL = f"""
    SELECT supplier_id, count(*) AS num_orders, count(*) - count(received_on) AS open_orders,
        {_cost_sql("received_qty", "is_paid")} AS spend,
        list_sort(list(lead) FILTER (lead >= 0))[(count(*) FILTER (lead >= 0) + 1) // 2]
            AS median_lead_days,
        list_sort(list(lead) FILTER (lead >= 0))[(9 * count(*) FILTER (lead >= 0) + 9) // 10]
            AS p90_lead_days,
        count(*) FILTER (is_due) AS due_orders,
        {percent_sql("count(*) FILTER (is_due AND was_kept)", "due_orders")} AS on_time_in_full_pct
    FROM (SELECT *, (received_on - ordered_on)::INT AS lead,
              received_on IS NOT NULL AND received_qty > 0 AND unit_cost > 0 AS is_paid,
              ordered_qty > 0 AND promised_on <= max(ordered_on) OVER () AS is_due,
              lead >= 0 AND received_on <= promised_on AND received_qty >= ordered_qty AS was_kept
          FROM purchase_orders)
    GROUP BY supplier_id"""


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan order quantities and suppliers from actual lead times, usable stock and open orders."""
    lots = inputs.stock_lots(spark, data_dir)
    orders = inputs.purchase_orders(spark, data_dir)
    return planning.replenishment_plan(load_star(spark, data_dir), lots, orders)


def _level_sql(days: str) -> str:
    safety_stock = (
        f"ceil(weekly_deviation * {NormalDist().inv_cdf(0.95)} * sqrt({days} / 7))"
    )
    return f"(ceil(round(weekly_qty * 26) * {days} / 182) + {safety_stock})::BIGINT"


REPLENISHMENT_PLAN_SQL = sql(
    f"""
    SELECT * EXCLUDE (wanted), wanted - usable_stock AS order_qty FROM (
        SELECT supply.*, (
                SELECT coalesce(sum(on_hand), 0)::BIGINT FROM stock_lots lot
                WHERE lot.stock_code = supply.stock_code AND on_hand > 0
                    AND coalesce(best_before - {_TODAY_SQL} >= lead_days, true)) AS usable_stock,
            {_level_sql("lead_days")} AS reorder_point,
            {_level_sql("(lead_days + 28)")} - on_order AS wanted
        FROM supply JOIN ({REORDER_POINTS_SQL}) USING (stock_code))
    WHERE usable_stock + on_order <= reorder_point AND wanted > usable_stock""",
    supply="""
    SELECT stock_code,
        last(supplier_id ORDER BY received_on, order_id) FILTER (received_on >= ordered_on)
            AS supplier_id,
        ceil(avg(received_on - ordered_on) FILTER (received_on >= ordered_on))::INT AS lead_days,
        sum(if(received_on IS NULL AND ordered_qty > 0, ordered_qty, 0))::BIGINT AS on_order
    FROM purchase_orders GROUP BY stock_code""",
)
