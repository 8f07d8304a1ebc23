"""Predict customer repurchase probability to identify revenue at risk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    log1p,
    sqrt,
    when,
)

from tallyhouse.functions.literals import complex_literal
from tallyhouse.ml.fitting import (
    Evaluated,
    log_model_result,
    fit_probability,
    probability_metrics,
)
from tallyhouse.operators.cleaning import filter_dated_sales
from tallyhouse.sources.scratch import materialize


def predict_repurchase(
    sales: DataFrame, days: int = 90, training_periods: int = 2
) -> Evaluated:
    """Predict which customers repurchase after a cutoff ``days`` before the latest sale.

    The model is trained on ``training_periods`` earlier periods of the same length, all ending on
    or before the cutoff. Sales after the cutoff are used only for evaluation.
    """
    visits = materialize(
        filter_dated_sales(sales).select("customer_id", "invoice_date").distinct()
    )
    latest_date = visits.agg(F.max("invoice_date")).scalar()
    periods = complex_literal(list(range(training_periods + 1)), "array<int>")

    # Days from a visit to each period's cutoff; period 0 is the holdout period.
    age = col("age")
    observed_age = when(age >= 0, age)
    customers = materialize(
        visits.withColumn("period", explode(periods))
        .withColumn(
            "age", datediff(latest_date, "invoice_date") - (col("period") + 1) * days
        )
        .groupBy("period", "customer_id")
        .agg(
            F.min(observed_age).alias("recency_days"),
            F.max(observed_age).alias("tenure_days"),
            count(observed_age).alias("visits"),
            count_if(observed_age < 365).alias("visits_last_year"),
            count_if(observed_age < days).alias("visits_last_period"),
            bool_or(age.between(-days, -1)).alias("bought_again"),
        )
        .where(col("visits") > 0)
    )
    probability = fit_probability(
        customers.where("period > 0"), _features(), "bought_again"
    )
    predictions = customers.where("period = 0").select(
        "customer_id", "recency_days", "bought_again", probability.alias("probability")
    )
    return log_model_result(
        "Repurchase",
        predictions,
        probability_metrics(predictions, "probability", "bought_again"),
    )


def _features() -> list[Column]:
    recency = col("recency_days")
    tenure = col("tenure_days")
    visits_missed = recency * col("visits") / (tenure + 30)
    return [
        sqrt(recency),
        log1p(tenure),
        log1p(visits_missed),
        *map(log1p, ["visits", "visits_last_year", "visits_last_period"]),
    ]
