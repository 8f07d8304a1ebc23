"""Cancellation analyses. These read the raw lines because cleaning removes cancellations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    last,
    struct,
    when,
)

from tallyhouse.functions.dates import calendar_columns
from tallyhouse.functions.lines import is_cancellation, is_sale, line_date, line_revenue
from tallyhouse.functions.money import (
    TOTAL_AMOUNT_TYPE,
    sum_line_amounts,
    coalesce_zero,
    percent,
)
from tallyhouse.operators.cleaning import filter_with_stock_code, filter_dated_sales
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize


def cancellation_rates(lines: DataFrame, *group_columns: str) -> DataFrame:
    """Count cancelled and completed lines per group. Lines with a null invoice count as neither."""
    counts = lines.groupBy(*group_columns).agg(
        count("*").alias("total_lines"),
        count_if(is_cancellation()).alias("cancelled_lines"),
        count_if(~is_cancellation()).alias("completed_lines"),
    )
    rate = percent(col("cancelled_lines"), col("total_lines"))
    return counts.withColumn("cancellation_rate_pct", rate)


def cancellation_by_product(
    lines: DataFrame, min_lines: int = 10, limit: int = 30
) -> DataFrame:
    """Return the highest cancellation rates by stock code and raw description."""
    return (
        cancellation_rates(filter_with_stock_code(lines), "stock_code", "description")
        .where(col("total_lines") >= min_lines)
        .orderBy(desc("cancellation_rate_pct"), "stock_code", "description")
        .limit(limit)
    )


def cancellation_summary(lines: DataFrame) -> DataFrame:
    """Return one row with the overall cancellation rate, which is null for empty input."""
    return cancellation_rates(lines).select(
        "total_lines",
        when(col("total_lines") > 0, col("cancelled_lines")).alias("cancelled"),
        col("cancellation_rate_pct").alias("cancel_rate"),
    )


def net_revenue_by_month(lines: DataFrame) -> DataFrame:
    """Compute monthly revenue net of cancellations, booking each line in the month it is dated."""
    is_credit = (
        is_cancellation()
        & col("customer_id").isNotNull()
        & (col("quantity") != 0)
        & (col("price") > 0)
    )
    transactions = lines.where(is_sale() | is_credit).select(
        line_date().alias("invoice_date"),
        when(~is_cancellation(), line_revenue()).alias("sale"),
        when(is_cancellation(), F.abs(line_revenue())).alias("credit"),
    )
    gross = col("gross_revenue")
    cancelled = col("cancelled_value")
    return (
        filter_dated_sales(transactions)
        .withColumns(calendar_columns("invoice_date", ["year", "month_number"]))
        .groupBy("year", "month_number")
        .agg(
            coalesce_zero(sum_line_amounts("sale")).alias("gross_revenue"),
            coalesce_zero(sum_line_amounts("credit")).alias("cancelled_value"),
        )
        .withColumn("net_revenue", (gross - cancelled).cast(TOTAL_AMOUNT_TYPE))
        .orderBy("year", "month_number")
    )


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Match each cancellation line to the customer's latest sale of that product as of its date.

    This as-of join avoids pairing individual lines. Both sides are aggregated to one row per
    customer, product and day, so even a hot key's window partition has at most one row per day.
    """
    join_keys = ["customer_id", "stock_code"]
    cancellations = materialize(
        lines.where(is_cancellation()).select(
            "invoice", *join_keys, "quantity", line_date().alias("day")
        )
    )
    sales = lines.where(is_sale()).select(*join_keys, "invoice_date", "invoice")
    cancelled_keys = materialize(cancellations.select(*join_keys).dropna().distinct())
    candidate_sales = lookup_join(sales, cancelled_keys, join_keys, "left_semi")

    timeline = (
        filter_dated_sales(candidate_sales.withColumn("invoice_date", line_date()))
        .withColumnRenamed("invoice_date", "day")
        .unionByName(
            cancellations.select(*join_keys, "day").dropna(), allowMissingColumns=True
        )
        .groupBy(*join_keys, "day")
        .agg(
            F.max("invoice").alias("sale_invoice"),
            bool_or(col("invoice").isNull()).alias("has_cancellation"),
        )
    )
    sale = when(
        col("sale_invoice").isNotNull(),
        struct("sale_invoice", col("day").alias("sale_date")),
    )
    as_of_window = Window.partitionBy(*join_keys).orderBy("day")
    matches = materialize(
        timeline.withColumn("sale", last(sale, ignorenulls=True).over(as_of_window))
        .where("has_cancellation")
        .select(*join_keys, "day", "sale.*")
    )
    return lookup_join(cancellations, matches, [*join_keys, "day"]).select(
        "invoice",
        "stock_code",
        "customer_id",
        "quantity",
        col("day").alias("cancel_date"),
        "sale_invoice",
        "sale_date",
        datediff("day", "sale_date").alias("days_after"),
    )
