"""Customer retention and history. Each window processes at most one row per customer and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lag, lead, row_number, trunc

from tallyhouse.functions.dates import month_index
from tallyhouse.functions.money import sum_line_amounts, percent, total
from tallyhouse.operators.cleaning import filter_dated_sales
from tallyhouse.operators.ranking import most_frequent


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    monthly_activity = (
        filter_dated_sales(sales)
        .groupBy("customer_id", trunc("invoice_date", "month").alias("month"))
        .agg(sum_line_amounts("revenue").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        monthly_activity.groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"), total("revenue").alias("revenue"))
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            percent(col("active_customers"), col("cohort_size")).alias("retention_pct"),
            "revenue",
        )
    )


def customer_country_history(sales: DataFrame) -> DataFrame:
    """Build each customer's country history as a type 2 slowly changing dimension (SCD2).

    Each day uses the most frequent country among its lines. ``valid_to`` is exclusive, and null
    for the current version.
    """
    daily_countries = (
        filter_dated_sales(sales.where(col("country").isNotNull()))
        .groupBy("customer_id", col("invoice_date").alias("valid_from"), "country")
        .agg(count("*").alias("lines"))
        .groupBy("customer_id", "valid_from")
        .agg(most_frequent("country", "lines").alias("country"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    country_changed = ~col("country").eqNullSafe(lag("country").over(customer_window))
    return (
        daily_countries.withColumn("moved", country_changed)
        .where("moved")
        .select(
            "customer_id",
            row_number().over(customer_window).alias("version"),
            "country",
            "valid_from",
            lead("valid_from").over(customer_window).alias("valid_to"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )
