"""Clean raw invoice lines into valid sales. All steps are shuffle-free and support streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, when, year

from tallyhouse.functions.lines import (
    CANCELLATION_PREFIX,
    is_cancellation,
    is_sale,
    line_date,
    line_revenue,
    rule_violations,
)
from tallyhouse.schemas import SALES_COLUMNS


def flag_cancellations(
    lines: DataFrame, prefix: str = CANCELLATION_PREFIX
) -> DataFrame:
    """Add ``is_cancelled``, which is null for a line without an invoice."""
    return lines.withColumn("is_cancelled", is_cancellation(prefix))


def filter_valid_sales(lines: DataFrame) -> DataFrame:
    """Keep lines that are not cancelled and have a customer and a positive quantity and price."""
    return lines.where(is_sale())


def derive_line_measures(lines: DataFrame) -> DataFrame:
    """Parse ``invoice_date`` as a date (null if unparseable) and add signed ``revenue``."""
    return lines.withColumns({"invoice_date": line_date(), "revenue": line_revenue()})


def clean_sales(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return valid sales with date and revenue, preceded by any extra columns in ``keep``.

    Revenue is gross: lines are not deduplicated, and cancellations are not netted off.
    """
    return derive_line_measures(filter_valid_sales(lines)).select(*keep, *SALES_COLUMNS)


def filter_with_stock_code(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null stock code."""
    return lines.where(col("stock_code").isNotNull())


def filter_dated_sales(
    sales: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Keep sales with a non-null date, optionally restricted to ``years``.

    Spark would push a plain filter below the date parsing and parse every date twice. Using a
    generator blocks predicate pushdown on the date, for both this filter and downstream ones.
    """
    invoice_date = col("invoice_date")
    condition = (
        invoice_date.isNotNull()
        if years is None
        else year(invoice_date).isin(list(years))
    )
    return sales.withColumn(
        "invoice_date", explode(when(condition, array(invoice_date)))
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``clean_sales`` drops, each with all its rejection ``reasons``."""
    reasons = array(
        *(
            when(is_violated, reason)
            for reason, is_violated in rule_violations().items()
        )
    )
    return lines.where(~is_sale().eqNullSafe(True)).withColumn(
        "reasons", array_compact(reasons)
    )
