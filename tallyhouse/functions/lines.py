"""Row-level business rules for raw invoice lines."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, substring

from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.functions.money import line_value

CANCELLATION_PREFIX = "C"

# Columns needed to validate a line as a sale and compute its revenue.
SALE_RULE_COLUMNS = ("invoice", "quantity", "price", "customer_id")


def is_cancellation(prefix: str = CANCELLATION_PREFIX) -> Column:
    """Check whether the untrimmed invoice starts with ``prefix``, ignoring case.

    Returns null if the invoice is null.
    """
    if not prefix:
        raise ValueError("The cancellation prefix must not be empty")
    char_matches = (
        substring("invoice", position, 1).isin(char.upper(), char.lower())
        for position, char in enumerate(prefix, start=1)
    )
    return reduce(and_, char_matches)


def is_sale() -> Column:
    """Return true if a line passes all cleaning rules, and false or null otherwise."""
    return (
        ~is_cancellation()
        & col("customer_id").isNotNull()
        & (col("quantity") > 0)
        & (col("price") > 0)
    )


def rule_violations() -> dict[str, Column]:
    """Return a predicate for each rejection reason, in reporting order. None evaluates to null."""
    return {
        "no_invoice": col("invoice").isNull(),
        "cancelled": coalesce(is_cancellation(), lit(False)),
        "no_customer": col("customer_id").isNull(),
        "bad_quantity": coalesce(col("quantity") <= 0, lit(True)),
        "bad_price": coalesce(col("price") <= 0, lit(True)),
    }


def line_date() -> Column:
    """Return the date of a raw line, or null if its timestamp string cannot be parsed."""
    return parse_iso_date(col("invoice_date"))


def line_revenue() -> Column:
    """Return the signed revenue of a line."""
    return line_value(col("quantity"), col("price"))
