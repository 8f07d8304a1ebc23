"""Purchase cancellation risk, predicted from product and customer cancellation history."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    exists,
    explode,
    lit,
    log,
    when,
)

from tallyhouse.functions.lines import is_cancellation, is_sale, line_date
from tallyhouse.ml.fitting import (
    Evaluated,
    log_model_result,
    fit_probability,
    probability_metrics,
)
from tallyhouse.operators.cleaning import (
    clean_sales,
    filter_with_stock_code,
    filter_dated_sales,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

# Smoothing strength: at this many lines, an entity's own rate and the global rate weigh equally.
PRIOR_LINES = 30

_PARTIES = ("customer_id", "stock_code")


def predict_cancellations(
    lines: DataFrame,
    within_days: int = 30,
    scored_days: int = 90,
    training_days: int = 90,
) -> Evaluated:
    """Backtest cancellation risk on the last ``scored_days`` of purchases with known outcomes.

    A purchase is keyed by customer, product and sale date, and is labelled ``was_cancelled`` if a
    cancellation followed within ``within_days``. The cutoff is the day before the scoring window.
    The model is trained on the last ``training_days`` whose outcomes were known at the cutoff,
    using history features from before the training window to prevent target leakage.
    """
    (latest_date,) = clean_sales(lines).agg(F.max("invoice_date")).first()
    days_after_cutoff = (
        datediff("invoice_date", lit(latest_date)) + scored_days + within_days
    )
    events = _filter_sales_and_cancellations(lines).withColumn("day", days_after_cutoff)

    # Each selected purchase gets point-in-time history features for its ``as_of`` day.
    day = col("day")
    training_as_of = -within_days - training_days
    is_training = day.between(training_as_of + 1, -within_days)
    as_of = when(is_training, training_as_of).when(day.between(1, scored_days), 0)
    selected_sales = events.withColumn("as_of", as_of).where(
        "NOT is_cancelled AND as_of IS NOT NULL"
    )
    purchases, *histories = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            _label_purchases(selected_sales, events.where("is_cancelled"), within_days)
        ),
        *(
            partial(
                _historical_log_risk_ratios, events, entity_col, [training_as_of, 0]
            )
            for entity_col in _PARTIES
        ),
    )
    for entity_col, history in zip(_PARTIES, histories):
        purchases = lookup_join(purchases, history, [entity_col, "as_of"]).fillna(
            0.0, [f"{entity_col}_record"]
        )

    features = [log("lines"), *(col(f"{entity_col}_record") for entity_col in _PARTIES)]
    risk = fit_probability(
        purchases.where("as_of < 0"), features, "was_cancelled"
    ).alias("risk")
    test_df = purchases.where("as_of = 0")
    predictions = materialize(
        test_df.select(*_PARTIES, "sale_date", "was_cancelled", risk)
    )
    return log_model_result(
        "Cancellation risk",
        predictions,
        probability_metrics(predictions, "risk", "was_cancelled"),
    )


def _filter_sales_and_cancellations(lines: DataFrame) -> DataFrame:
    """Return the sales and cancellations that have a customer, a product and a date."""
    is_eligible = col("customer_id").isNotNull() & (is_sale() | is_cancellation())
    columns = is_cancellation().alias("is_cancelled"), line_date().alias("invoice_date")
    return filter_dated_sales(
        filter_with_stock_code(lines).where(is_eligible).select(*_PARTIES, *columns)
    )


def _label_purchases(
    sales: DataFrame, cancellations: DataFrame, within_days: int
) -> DataFrame:
    # Collect distinct dates per customer and product, so the date range bounds the array size.
    cancel_dates = collect_set("invoice_date").alias("cancel_dates")
    cancellation_lookup = materialize(
        cancellations.groupBy(*_PARTIES).agg(cancel_dates)
    )
    sale_date = col("invoice_date").alias("sale_date")
    purchases = sales.groupBy(*_PARTIES, sale_date, "as_of").agg(
        count("*").alias("lines")
    )
    cancelled_in_window = exists(
        "cancel_dates",
        lambda cancel_date: datediff(cancel_date, "sale_date").between(0, within_days),
    )
    return lookup_join(purchases, cancellation_lookup, _PARTIES).select(
        *purchases.columns,
        coalesce(cancelled_in_window, lit(False)).alias("was_cancelled"),
    )


def _historical_log_risk_ratios(
    events: DataFrame, party: str, days: Sequence[int]
) -> DataFrame:
    """Compute log(smoothed cancellation rate / global rate) per ``party`` value as of each day."""
    counts = materialize(
        events.withColumn("as_of", explode(lit(list(days))))
        .where(col("day") <= col("as_of"))
        .groupBy(party, "as_of")
        .agg(count("*").alias("lines"), count_if("is_cancelled").alias("cancelled"))
    )
    total_lines, total_cancelled = (
        counts.agg(F.sum("lines"), F.sum("cancelled")).fillna(0).first()
    )
    global_rate = (total_cancelled + 1) / (total_lines + 2)
    risk_ratio = (col("cancelled") / global_rate + PRIOR_LINES) / (
        col("lines") + PRIOR_LINES
    )
    return counts.select(party, "as_of", log(risk_ratio).alias(f"{party}_record"))
