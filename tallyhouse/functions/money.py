"""Exact money arithmetic. Decimal sums, unlike float sums, do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    format_string,
    lit,
    raise_error,
    when,
)

LINE_AMOUNT_TYPE = "decimal(18,2)"
TOTAL_AMOUNT_TYPE = "decimal(28,2)"

_BILLION = 10**9


def line_value(quantity: Column, price: Column) -> Column:
    """Multiply quantity by price and round to the nearest penny, with ties away from zero.

    Overflow fails the job, since dropping the value would make every total incorrect.
    """
    amount = F.round(quantity * price, 2)
    message = format_string(
        "A line of %s at %s is too large to be counted", quantity, price
    )
    overflow_error = when(
        quantity.isNotNull() & price.isNotNull(), raise_error(message)
    )
    return coalesce(amount.try_cast(LINE_AMOUNT_TYPE), overflow_error)


def total(amount: Column | str) -> Column:
    """Sum amounts to a fixed decimal type, so repeated aggregation does not widen the precision."""
    return F.sum(amount).cast(TOTAL_AMOUNT_TYPE)


def sum_line_amounts(col_name: str) -> Column:
    """Sum a column of line amounts. Equivalent to ``total``, but about twice as fast.

    Spark stores a high-precision decimal sum as a big integer that it deserializes and serializes
    for every row. This instead sums the high and low nine digits of the pence value as two BIGINTs.
    """
    pence = f"CAST(`{col_name}` * 100 AS BIGINT)"
    high_sum = f"CAST(sum({pence} DIV {_BILLION}) AS DECIMAL(19, 0))"
    low_sum = f"sum({pence} % {_BILLION})"
    return expr(f"({high_sum} * {_BILLION} + {low_sum}) * 0.01").cast(TOTAL_AMOUNT_TYPE)


def round_to_pence(amount: Column | str) -> Column:
    """Round to the nearest penny, with ties away from zero, and cast to ``TOTAL_AMOUNT_TYPE``."""
    return F.round(amount, 2).cast(TOTAL_AMOUNT_TYPE)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0.00 and cast to ``TOTAL_AMOUNT_TYPE``."""
    return coalesce(amount, lit(0)).cast(TOTAL_AMOUNT_TYPE)


def percent(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return a non-negative ``numerator`` as a percentage of ``denominator``, rounded half-up.

    Returns null if ``denominator`` is 0. Rounding uses integer division, so exact ties are not
    affected by floating-point error.
    """
    scale = 10**places
    numerator = numerator.cast(TOTAL_AMOUNT_TYPE)
    denominator = denominator.cast(TOTAL_AMOUNT_TYPE)
    scaled_pct = call_function(
        "div", numerator * (200 * scale) + denominator, denominator * 2
    )
    return when(denominator != 0, scaled_pct / scale)
