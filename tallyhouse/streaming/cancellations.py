"""Streaming jobs that alert on cancellation rates and match cancellations to sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    lit,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.analytics.cancellations import cancellation_rates
from tallyhouse.functions.dates import month_id, to_utc_date
from tallyhouse.functions.lines import SALE_RULE_COLUMNS, is_cancellation, is_sale
from tallyhouse.operators.cleaning import filter_with_stock_code
from tallyhouse.operators.joins import lookup_join, many_to_many_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.merges import read_partitions, get_affected_partitions, upsert
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.streaming.feed import Feed
from tallyhouse.streaming.sink import write_to_warehouse

ALERTS = "cancellation_alerts"
MATCHES = "cancellation_matches"
MATCHABLE_LINES = "matchable_lines"

_MICROS_PER_SECOND = 1_000_000
_PURCHASE = ("customer_id", "stock_code")


def cancellation_alerts(
    feed: Feed,
    warehouse: Warehouse,
    interval: str | None = None,
    days: int = 7,
    min_lines: int = 10,
    min_rate_pct: int = 20,
) -> StreamingQuery:
    """Maintain ``cancellation_alerts``: products with a high cancellation rate in a sliding window.

    A window starts at every UTC midnight and is re-evaluated whenever its counts change, so an
    alert is deleted if later lines bring the rate back below the threshold.
    """
    total_lines = col("total_lines")
    cancelled_lines = col("cancelled_lines")
    is_alert = (total_lines >= min_lines) & (
        cancelled_lines * 100 >= total_lines * min_rate_pct
    )
    lines = filter_with_stock_code(feed.lines("invoice", "stock_code"))
    windowed = lines.withColumn("window", window("posted_at", f"{days} days", "1 day"))
    # Counts only increase, so a window that fails this filter has no earlier alert to delete.
    counts = (
        cancellation_rates(windowed, "stock_code", "window")
        .where((total_lines >= min_lines) & (is_alert | (cancelled_lines > 0)))
        .select(
            "stock_code",
            to_utc_date("window.start").alias("window_start"),
            total_lines,
            cancelled_lines,
            "cancellation_rate_pct",
        )
        .withColumn("month", month_id("window_start"))
    )

    def upsert_alerts(txn: Transaction, batch: DataFrame) -> None:
        upsert(
            txn, ALERTS, batch, ["stock_code", "window_start"], "month", keep=is_alert
        )

    return write_to_warehouse(
        counts, warehouse, ALERTS, upsert_alerts, interval, output_mode="update"
    )


def cancellation_matches(
    feed: Feed, warehouse: Warehouse, interval: str | None = None, hours: int = 720
) -> StreamingQuery:
    """Match each cancellation to sales for the same customer and product in the prior ``hours``.

    Lines can arrive out of order with unbounded delay, so a stream-stream join could never evict
    state. Instead, lines are partitioned into time slots as long as the window, and each batch is
    joined only to its own and adjacent slots. A match is appended to ``cancellation_matches`` once
    both of its lines have arrived.
    """
    window_micros = hours * 3600 * _MICROS_PER_SECOND

    def append_matches(txn: Transaction, lines: DataFrame) -> None:
        stored_hours = txn.notes.setdefault("match_hours", hours)
        if stored_hours != hours:
            raise ValueError(f"The stored lines are slotted for {stored_hours} hours")
        new_df = _prepare_match_candidates(lines, window_micros)
        slots_to_read = {
            slot + offset
            for slot in get_affected_partitions(new_df, "slot")
            for offset in (-1, 0, 1)
        }
        existing_df = read_partitions(
            txn, MATCHABLE_LINES, sorted(slots_to_read), like=new_df
        )
        batch_keys = materialize(new_df.select(*_PURCHASE).distinct())
        history_df = materialize(
            lookup_join(existing_df, batch_keys, _PURCHASE, "left_semi")
        )
        matches = _pairs(
            new_df, new_df.unionByName(history_df), window_micros
        ).unionByName(_pairs(history_df, new_df, window_micros))
        run_concurrently(
            txn.spark,
            lambda: txn.append(MATCHES, matches),
            lambda: txn.append(MATCHABLE_LINES, new_df, "slot"),
        )

    stream = feed.lines(*SALE_RULE_COLUMNS, "stock_code")
    return write_to_warehouse(stream, warehouse, MATCHES, append_matches, interval)


def _prepare_match_candidates(lines: DataFrame, window_micros: int) -> DataFrame:
    """Select sales and cancellations with non-null join keys and assign each to a time slot."""
    return (
        lines.where(is_sale() | is_cancellation())
        .select(
            "line_id",
            "customer_id",
            "stock_code",
            is_cancellation().alias("is_cancelled"),
            unix_micros("posted_at").alias("posted"),
            call_function("div", unix_micros("posted_at"), lit(window_micros)).alias(
                "slot"
            ),
        )
        .dropna()
    )


def _pairs(
    cancellation_candidates: DataFrame, sale_candidates: DataFrame, window_micros: int
) -> DataFrame:
    sales = sale_candidates.where(~col("is_cancelled"))
    cancellations = cancellation_candidates.where("is_cancelled").select(
        *_PURCHASE,
        explode(array(col("slot") - 1, "slot")).alias("slot"),
        col("line_id").alias("cancel_line_id"),
        col("posted").alias("cancelled"),
    )
    gap_micros = col("cancelled") - col("posted")
    return (
        many_to_many_join(sales, cancellations, [*_PURCHASE, "slot"], "line_id")
        .where(gap_micros.between(0, window_micros))
        .select(
            "cancel_line_id",
            col("line_id").alias("sale_line_id"),
            *_PURCHASE,
            call_function("div", gap_micros, lit(_MICROS_PER_SECOND)).alias(
                "seconds_after"
            ),
        )
    )
