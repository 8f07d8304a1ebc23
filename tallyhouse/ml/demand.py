"""Monthly product demand forecasts for inventory planning, backtested on the latest months.

Most products have too few sales for a per-product model, so one global model is used. Each
product's trailing year is normalised to shares of total units sold, which removes shop-wide
seasonality. Its shares for the full year, the last quarter and the same season a year ago are
combined, with weights fitted on all earlier quarters, and multiplied by the shop-level forecast.
"""

from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    lit,
    map_from_arrays,
    sqrt,
    struct,
    when,
)

from tallyhouse.functions.dates import month_index, month_start
from tallyhouse.functions.literals import complex_literal
from tallyhouse.ml.fitting import (
    DECIMAL_PLACES,
    Evaluated,
    log_model_result,
    fit_least_absolute,
    linear_score,
)
from tallyhouse.operators.cleaning import filter_with_stock_code, filter_dated_sales
from tallyhouse.sources.scratch import materialize

HISTORY_MONTHS = 12
LEVELS = ("year_level", "quarter_level", "season_level")

_INITIAL_WEIGHTS = (0.3, 0.3, 0.3)

# Total units across all products, keyed by ``month_index``.
ShopUnits = dict[int, float]


def forecast_product_demand(sales: DataFrame, horizon: int = 3) -> Evaluated:
    """Backtest the demand forecast, holding out the last ``horizon`` months of sales.

    Returns one row per holdout month and product sold in the preceding year. The metrics are the
    total absolute errors of the forecast and of a twelve-month mean baseline.
    """
    forecasts = _forecast(sales, horizon, held_out_months=horizon)
    errors = forecasts.agg(
        F.sum(F.abs(col("forecast_qty") - col("actual_qty"))).alias("forecast_error"),
        F.sum(F.abs(col("baseline_qty") - col("actual_qty"))).alias("baseline_error"),
    )
    return log_model_result("Demand forecast", forecasts, errors.first().asDict())


def forecast_coming_demand(sales: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast the next ``horizon`` months. The last month in ``sales`` should be complete."""
    return _forecast(sales, horizon, held_out_months=0).drop("actual_qty")


def _forecast(sales: DataFrame, horizon: int, held_out_months: int) -> DataFrame:
    if not 1 <= horizon <= HISTORY_MONTHS:
        raise ValueError(f"The horizon must be 1 to {HISTORY_MONTHS} months")
    monthly_sales = materialize(
        filter_dated_sales(filter_with_stock_code(sales))
        .groupBy("stock_code", month_index("invoice_date").alias("month"))
        .agg(F.sum("quantity").alias("units"))
    )
    shop_units = dict(monthly_sales.groupBy("month").agg(F.sum("units")).collect())
    forecast_origin = max(shop_units, default=0) + 1 - held_out_months
    min_origin = min(shop_units, default=0) + HISTORY_MONTHS
    training_origins = range(forecast_origin - horizon, min_origin - 1, -horizon)

    # Training periods use actual shop totals so that past growth does not bias the weights.
    total_units = _lookup_by_month(
        shop_units | _forecast_shop_units(shop_units, forecast_origin, horizon)
    )
    shares = _build_share_history(
        monthly_sales, shop_units, [forecast_origin, *training_origins], horizon
    )
    examples = materialize(
        shares.withColumns({name: col(name) * total_units for name in LEVELS})
    )
    is_forecast = col("origin") == forecast_origin
    training = examples.where(~is_forecast)
    weights = fit_least_absolute(training, LEVELS, "actual_qty", _INITIAL_WEIGHTS)
    forecast = greatest(linear_score([col(name) for name in LEVELS], weights), lit(0.0))
    return examples.where(is_forecast).select(
        "stock_code",
        month_start(col("month")).alias("month_start"),
        "actual_qty",
        "baseline_qty",
        F.round(forecast, DECIMAL_PLACES).alias("forecast_qty"),
    )


def _build_share_history(
    monthly_sales: DataFrame, shop_units: ShopUnits, origins: list[int], horizon: int
) -> DataFrame:
    """Build trailing-year features per product, forecast ``origin`` and target ``month``."""
    origin = col("origin")
    offset = col("offset")
    units = col("units")
    quarter_share = _typical_share(-3, -1)

    def build_target(step: int) -> Column:
        year_ago = step - HISTORY_MONTHS
        # Last year's seasonality is a poor predictor for a product that has since stopped selling.
        season_share = when(
            quarter_share > 0, _typical_share(year_ago - 1, year_ago + 1)
        ).otherwise(0.0)
        return struct(
            (origin + step).alias("month"),
            F.sum(when(offset == step, units).otherwise(0)).alias("actual_qty"),
            season_share.alias("season_level"),
        )

    return (
        monthly_sales.withColumn(
            "root_share", sqrt(units / _lookup_by_month(shop_units))
        )
        .withColumn("origin", explode(complex_literal(origins, "array<int>")))
        .withColumn("offset", col("month") - origin)
        .where(offset.between(-HISTORY_MONTHS, horizon - 1))
        .groupBy("stock_code", origin)
        .agg(
            (F.sum(when(offset < 0, units)) / HISTORY_MONTHS).alias("baseline_qty"),
            _typical_share(-HISTORY_MONTHS, -1).alias("year_level"),
            quarter_share.alias("quarter_level"),
            array(*map(build_target, range(horizon))).alias("targets"),
        )
        .dropna(subset="baseline_qty")
        .select("*", inline("targets"))
        .drop("targets")
    )


def _typical_share(start: int, end: int) -> Column:
    """Aggregate a product's share over month offsets ``start`` to ``end`` from the origin.

    Uses the squared mean of square roots, which, like a median, is robust to a single bulk order.
    """
    start = max(start, -HISTORY_MONTHS)
    end = min(end, -1)
    sqrt_share = when(col("offset").between(start, end), col("root_share")).otherwise(
        0.0
    )
    return F.pow(F.sum(sqrt_share) / (end - start + 1), 2)


def _forecast_shop_units(shop_units: ShopUnits, origin: int, horizon: int) -> ShopUnits:
    """Forecast monthly shop totals as the prior year's units times a damped growth factor.

    The factor is the square root of the last quarter's median year-over-year ratio. Months with
    no prior-year sales fall back to the latest monthly total before ``origin``.
    """
    history = {
        month: units for month, units in sorted(shop_units.items()) if month < origin
    }
    prior_year = {month + HISTORY_MONTHS: units for month, units in history.items()}
    comparable_months = (
        history.keys() & prior_year.keys() & set(range(origin - 3, origin))
    )
    growth = (
        median(
            [history[month] / prior_year[month] for month in comparable_months] or [1]
        )
        ** 0.5
    )
    latest_units = next(reversed(history.values()), 0)
    months = range(origin, origin + horizon)
    return {
        month: prior_year[month] * growth if month in prior_year else latest_units
        for month in months
    }


def _lookup_by_month(shop_units: ShopUnits) -> Column:
    months = complex_literal([*shop_units], "array<int>")
    units = complex_literal([*shop_units.values()], "array<double>")
    return map_from_arrays(months, units)[col("month")]
