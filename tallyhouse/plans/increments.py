"""Incrementally apply new and corrected sales to a warehouse's existing derived tables.

Existing surrogate keys are preserved, so stored fact rows remain valid. Apart from those keys,
the result matches a full refresh.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit

from tallyhouse import schemas
from tallyhouse.functions.dates import month_id
from tallyhouse.functions.money import sum_line_amounts, total
from tallyhouse.operators import dimensions
from tallyhouse.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from tallyhouse.plans.layers import (
    LAST_KEY_NOTES,
    fact_rows,
    build_monthly_summary,
    load_stored_rules,
    sales_rows,
)
from tallyhouse.schemas import SALE_MONTH
from tallyhouse.session import run_concurrently
from tallyhouse.sources.merges import get_affected_partitions, semi_join, anti_join
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import (
    Transaction,
    PartitionValue,
    rebalance_for_write,
)

Updates = Mapping[str, Callable[[], None]]


def add_lines(change: Transaction, lines: DataFrame) -> None:
    """Append stored or materialized raw lines without rewriting existing lines or fact rows."""
    sales = sales_rows(lines)
    updates = {
        schemas.STAGING: partial(change.append, schemas.STAGING, lines),
        schemas.SALES: partial(change.append, schemas.SALES, sales),
        schemas.MONTHLY_SUMMARY: partial(_add_to_monthly_summary, change, sales),
        schemas.DIM_DATE: partial(_update_dim_date, change, [], sales),
        **_dimension_updates(change, sales),
    }
    _run_updates(change, updates)
    if schemas.FACT_SALES in change:
        change.append(schemas.FACT_SALES, fact_rows(change, sales))


def replace_invoices(
    change: Transaction, invoices: DataFrame, lines: DataFrame
) -> None:
    """Replace all sales for the materialized ``invoices`` with the valid sales in ``lines``.

    Only partitions that contain one of the invoices are rewritten. Staging is not modified.
    """
    sales = sales_rows(lines)
    needs_shuffle = not fits_broadcast(invoices)
    # The fact and sales tables share the same invoices, so every join can reuse these hot keys.
    hot_keys = (
        find_hot_keys(invoices, ["invoice"], change.table(schemas.SALES))
        if needs_shuffle
        else None
    )

    def join_invoices(df: DataFrame, how: str) -> DataFrame:
        if needs_shuffle:
            return salted_join(df, invoices, ["invoice"], how, hot_keys)
        return df.join(broadcast(invoices), "invoice", how)

    def replace_rows(
        table: str, partitions: Sequence[PartitionValue], new_rows: DataFrame
    ) -> None:
        partition_col = change.tables[table].split_by
        unchanged = join_invoices(change.table(table, partitions), "left_anti")
        # Unchanged rows are read by partition, so only rebalance them if the join shuffled them.
        if needs_shuffle:
            merged = rebalance_for_write(unchanged.unionByName(new_rows), partition_col)
        else:
            merged = unchanged.unionByName(rebalance_for_write(new_rows, partition_col))
        change.replace_splits(table, merged, partitions)

    invoice_months = change.table(schemas.SALES).select("invoice", SALE_MONTH)
    months = get_affected_partitions(
        join_invoices(invoice_months, "left_semi"), SALE_MONTH
    )
    replace_rows(schemas.SALES, months, sales)
    removed = join_invoices(change.base.table(schemas.SALES, months), "left_semi")
    updates = {
        schemas.MONTHLY_SUMMARY: partial(
            _recompute_monthly_summary, change, months, sales
        ),
        schemas.DIM_DATE: partial(_update_dim_date, change, months, sales),
        **_dimension_updates(change, sales, removed),
    }
    _run_updates(change, updates)
    if schemas.FACT_SALES in change:
        years = list({month and month // 100 for month in months})
        replace_rows(schemas.FACT_SALES, years, fact_rows(change, sales))


def _run_updates(change: Transaction, updates: Updates) -> None:
    run_concurrently(
        change.spark, *(update for table, update in updates.items() if table in change)
    )


def _dimension_updates(
    change: Transaction, added: DataFrame, removed: DataFrame | None = None
) -> Updates:
    """Return callbacks that update the product and customer dimensions from stored aggregates.

    Historical sales are not scanned, and only affected products are recomputed. Segments are
    relative, so new sales can change any customer's segment, even one with no new purchases.
    """

    def compute_deltas(aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        if removed is None:
            return aggregate(added)
        return aggregate(added).unionByName(
            dimensions.negate_aggregates(aggregate(removed))
        )

    def update_products() -> None:
        deltas = materialize(compute_deltas(dimensions.product_tallies))
        change.append(schemas.PRODUCT_TALLIES, deltas)
        codes = deltas.select("stock_code").distinct()
        existing = change.table(schemas.DIM_PRODUCT)
        affected = semi_join(
            change.table(schemas.PRODUCT_TALLIES), codes, ["stock_code"]
        )
        aggregates = materialize(dimensions.merge_aggregates(affected))
        rules = load_stored_rules(change)
        max_key = _record_max_key(change, existing, "product_key")
        rebuilt = dimensions.build_dim_product_from_aggregates(
            aggregates, rules, existing, max_key
        )
        unchanged = anti_join(existing, codes, ["stock_code"])
        change.replace(schemas.DIM_PRODUCT, unchanged.unionByName(rebuilt))

    def update_customers() -> None:
        table = schemas.CUSTOMER_TALLIES
        deltas = compute_deltas(dimensions.customer_tallies)
        change.replace(table, dimensions.merge_aggregates(change.table(table), deltas))
        existing = change.table(schemas.DIM_CUSTOMER)
        max_key = _record_max_key(change, existing, "customer_key")
        rebuilt = dimensions.build_dim_customer_from_aggregates(
            change.table(table), existing, max_key
        )
        change.replace(schemas.DIM_CUSTOMER, rebuilt)

    return {
        schemas.DIM_PRODUCT: update_products,
        schemas.DIM_CUSTOMER: update_customers,
    }


def _record_max_key(change: Transaction, dimension: DataFrame, key_col: str) -> int:
    """Record and return the surrogate key high-water mark, so deleted keys are not reused."""
    metadata_key = LAST_KEY_NOTES[key_col]
    change.notes[metadata_key] = max(
        change.notes.get(metadata_key, 0),
        dimensions.get_max_surrogate_key(dimension, key_col),
    )
    return change.notes[metadata_key]


def _update_dim_date(
    change: Transaction, rewritten: Sequence[PartitionValue], added: DataFrame
) -> None:
    """Reload the dates of rewritten months from the sales table and add those of new sales."""
    months = [month for month in rewritten if month]
    existing = change.table(schemas.DIM_DATE).select(
        col("date_key").alias("invoice_date")
    )
    dates = existing.where(~month_id("invoice_date").isin(months)).union(
        added.select("invoice_date")
    )
    if months:
        dates = dates.union(change.table(schemas.SALES, months).select("invoice_date"))
    change.replace(schemas.DIM_DATE, dimensions.build_dim_date(dates))


def _add_to_monthly_summary(change: Transaction, sales: DataFrame) -> None:
    """Add sales to the monthly summary, counting each invoice as an order only once per month."""
    order_keys = [SALE_MONTH, "invoice"]
    orders = materialize(
        sales.dropna(subset=SALE_MONTH)
        .groupBy(*order_keys)
        .agg(
            F.sum("quantity").alias("total_qty"),
            sum_line_amounts("revenue").alias("total_revenue"),
        )
    )
    existing = change.base.table(
        schemas.SALES, get_affected_partitions(orders, SALE_MONTH)
    ).select(*order_keys)
    already_counted = lookup_join(
        existing, orders.select(*order_keys), order_keys, "left_semi"
    ).distinct()
    deltas = (
        orders.withColumn("num_orders", lit(1))
        .unionByName(
            already_counted.withColumn("num_orders", lit(-1)), allowMissingColumns=True
        )
        .withColumn("year", floor(col(SALE_MONTH) / 100).cast("int"))
        .withColumn("month_number", col(SALE_MONTH) % 100)
        .drop(*order_keys)
    )
    summary = (
        change.table(schemas.MONTHLY_SUMMARY)
        .unionByName(deltas)
        .groupBy("year", "month_number")
        .agg(
            F.sum("num_orders").alias("num_orders"),
            F.sum("total_qty").alias("total_qty"),
            total("total_revenue").alias("total_revenue"),
        )
    )
    change.replace(schemas.MONTHLY_SUMMARY, summary)


def _recompute_monthly_summary(
    change: Transaction, rewritten: Sequence[PartitionValue], added: DataFrame
) -> None:
    months = [
        month
        for month in {*rewritten, *get_affected_partitions(added, SALE_MONTH)}
        if month
    ]
    month = col("year") * 100 + col("month_number")
    unchanged = change.table(schemas.MONTHLY_SUMMARY).where(~month.isin(months))
    recomputed = build_monthly_summary(change.table(schemas.SALES, months))
    change.replace(schemas.MONTHLY_SUMMARY, unchanged.unionByName(recomputed))
