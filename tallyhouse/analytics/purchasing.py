"""Purchase order analytics: cost of goods sold and supplier performance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    trunc,
    when,
)

from tallyhouse.functions.money import (
    TOTAL_AMOUNT_TYPE,
    sum_line_amounts,
    coalesce_zero,
    percent,
    round_to_pence,
)
from tallyhouse.operators.cleaning import filter_with_stock_code, filter_dated_sales
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import running_totals
from tallyhouse.sources.scratch import materialize


def product_margin(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly revenue, FIFO cost of sales and gross margin for each product.

    The n-th unit sold is matched to the n-th unit delivered, even if the delivery came after the
    sale. A unit with no matching delivery, or with a null or negative unit cost, is uncosted and
    makes that month's ``gross_margin`` null. Months and deliveries are both represented as
    cumulative quantity ranges, so cost is computed from range overlaps rather than per unit.
    """
    month_keys = ["stock_code", "month_start"]
    running_qty = F.sum("total_qty").over(
        Window.partitionBy("stock_code").orderBy("month_start")
    )
    monthly_sales = materialize(
        filter_dated_sales(filter_with_stock_code(sales))
        .groupBy("stock_code", trunc("invoice_date", "month").alias("month_start"))
        .agg(
            F.sum("quantity").alias("total_qty"),
            sum_line_amounts("revenue").alias("revenue"),
        )
        .withColumn("sold_to", running_qty)
        .withColumn("sold_from", col("sold_to") - col("total_qty"))
    )
    # Each array is bounded by the number of months, regardless of the number of deliveries.
    spans = collect_list(struct("month_start", "sold_from", "sold_to")).alias("spans")
    product_spans = materialize(monthly_sales.groupBy("stock_code").agg(spans))

    deliveries = filter_with_stock_code(orders).where(
        "received_on IS NOT NULL AND received_qty > 0"
    )
    sort_keys = ["received_on", "order_id"]
    deliveries = deliveries.select(
        "stock_code", *sort_keys, "received_qty", "unit_cost"
    )
    cost_layers = running_totals(deliveries, "received_qty", sort_keys, ["stock_code"])
    end = col("running_total")
    start = col("running_total") - col("received_qty")
    overlaps = F.filter(
        "spans", lambda span: (span.sold_from < end) & (span.sold_to > start)
    )
    matched_qty = least("sold_to", end) - greatest("sold_from", start)
    costs = (
        lookup_join(
            cost_layers.where("unit_cost >= 0"), product_spans, ["stock_code"], "inner"
        )
        .select("*", inline(overlaps))
        .groupBy(*month_keys)
        .agg(
            F.sum(matched_qty).alias("costed"),
            F.sum(matched_qty * col("unit_cost")).alias("cost"),
        )
    )

    uncosted_qty = col("total_qty") - coalesce("costed", lit(0))
    cost = coalesce_zero(round_to_pence("cost"))
    margin = when(uncosted_qty == 0, col("revenue") - cost).cast(TOTAL_AMOUNT_TYPE)
    return monthly_sales.join(costs, month_keys, "left").select(
        *month_keys,
        "total_qty",
        "revenue",
        uncosted_qty.alias("uncosted_qty"),
        cost.alias("cost_of_sales"),
        margin.alias("gross_margin"),
    )


def lead_days() -> Column:
    """Return the days from order to delivery, or null if negative or either date is missing."""
    days = datediff("received_on", "ordered_on")
    return when(days >= 0, days)


def supplier_scorecard(orders: DataFrame) -> DataFrame:
    """Compute order counts, spend, exact lead-time percentiles and OTIF rate per supplier.

    OTIF is the share of due orders delivered on time and in full. An order is due if it has a
    positive quantity and its promised date is on or before the latest order date. Open orders that
    are due count as late. Orders with a null supplier are grouped into one row. Orders are
    pre-aggregated by supplier and lead time so that large suppliers do not cause skew.
    """
    as_of_date = orders.agg(F.max("ordered_on")).scalar()
    is_open = isnull("received_on")
    units = col("received_qty")
    cost = col("unit_cost")
    is_due = (col("ordered_qty") > 0) & (col("promised_on") <= as_of_date)
    is_otif = (col("received_on") <= col("promised_on")) & (units >= col("ordered_qty"))
    by_lead_time = (
        orders.withColumn("is_due", is_due)
        .groupBy("supplier_id", lead_days().alias("lead"))
        .agg(
            count("*").alias("orders"),
            count(lead_days()).alias("timed"),
            count_if(is_open).alias("open"),
            F.sum(when(~is_open & (units > 0) & (cost > 0), units * cost)).alias(
                "spend"
            ),
            count_if("is_due").alias("due"),
            count_if(col("is_due") & is_otif & lead_days().isNotNull()).alias("kept"),
        )
    )
    supplier_window = Window.partitionBy("supplier_id")
    ranked = by_lead_time.withColumns(
        {
            "reached": F.sum("timed").over(supplier_window.orderBy("lead")),
            "of": F.sum("timed").over(supplier_window),
        }
    )

    def lead_time_percentile(pct: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("of") * pct, col("lead")))

    return ranked.groupBy("supplier_id").agg(
        F.sum("orders").alias("num_orders"),
        F.sum("open").alias("open_orders"),
        coalesce_zero(round_to_pence(F.sum("spend"))).alias("spend"),
        lead_time_percentile(50).alias("median_lead_days"),
        lead_time_percentile(90).alias("p90_lead_days"),
        F.sum("due").alias("due_orders"),
        percent(F.sum("kept"), F.sum("due")).alias("on_time_in_full_pct"),
    )
