"""Market basket analysis. A basket is the set of stock codes sold on one invoice."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    col,
    collect_set,
    concat_ws,
    desc,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from tallyhouse.operators.cleaning import filter_with_stock_code
from tallyhouse.operators.cooccurrence import (
    BLOCK_SIZE,
    Baskets,
    find_oversized_baskets,
    find_frequent_pairs,
    build_baskets,
)
from tallyhouse.operators.graphs import weighted_pagerank
from tallyhouse.operators.joins import (
    choose_join_strategy,
    lookup_join,
    multi_lookup_join,
)
from tallyhouse.operators.ranking import assign_surrogate_keys
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

# The IDs frequently paired with an item are summarised modulo this value to bound the summary size.
_REMAINDERS = 1024


class _BasketData(NamedTuple):
    """Encoded baskets. ``products`` maps each ``stock_code`` to its ``item`` ID in ``baskets``."""

    products: DataFrame
    baskets: Baskets
    invoices: DataFrame


def products_bought_together(
    sales: DataFrame, min_orders: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find product pairs that share at least ``min_orders`` baskets, to stock and store together.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """

    def product_struct(side: str) -> Column:
        code = col(f"stock_code_{side}")
        orders = col(f"count_{side}")
        return struct(code.alias("code"), orders.alias("orders"))

    products, baskets, invoices = _build_baskets(sales, min_orders, block_size)
    pairs, product_counts, basket_count = run_concurrently(
        sales.sparkSession,
        lambda: find_frequent_pairs(baskets, min_orders, block_size).counts,
        lambda: materialize(products.join(baskets.item_counts(), "item")),
        invoices.count,
    )
    product_a = least(*map(product_struct, "ab"))
    product_b = greatest(*map(product_struct, "ab"))
    lift_denominator = col("count_a").cast("double") * col("count_b")
    return _join_item_attributes(pairs, product_counts, "stock_code", "count").select(
        product_a["code"].alias("code_a"),
        product_b["code"].alias("code_b"),
        col("together").alias("pair_orders"),
        product_a["orders"].alias("orders_a"),
        product_b["orders"].alias("orders_b"),
        (col("together") * float(basket_count) / lift_denominator).alias("lift"),
    )


def frequent_itemsets(
    sales: DataFrame,
    min_orders: int = 20,
    max_size: int = 4,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find bundle candidates: itemsets of size 2 to ``max_size`` in ``min_orders`` or more baskets.

    Uses Eclat: an itemset can be frequent only if it is the union of two frequent itemsets that
    differ in one product, so each level mines frequent pairs of the previous level's itemsets.
    FP-growth is not used because it cannot cap the itemset size, so it would never finish on
    twenty identical large orders.
    """
    if max_size < 2:
        raise ValueError("A set of products has at least two")
    products, baskets, _ = _build_baskets(sales, min_orders, block_size)
    itemsets = products.select("item", array("stock_code").alias("stock_codes"))
    results = []
    for size in range(2, max_size + 1):
        pairs = find_frequent_pairs(baskets, min_orders, block_size)
        itemsets = _join_item_attributes(pairs.counts, itemsets, "stock_codes").select(
            "a",
            "b",
            sort_array(array_union("stock_codes_a", "stock_codes_b")).alias(
                "stock_codes"
            ),
            col("together").alias("num_orders"),
        )
        if size < max_size:
            itemsets = assign_surrogate_keys(
                itemsets, [desc("num_orders"), "a", "b"], "item"
            )
            basket_items = _group_itemsets_into_baskets(pairs.stripes, itemsets)
            # Baskets only shrink between levels, so skip the check if none were oversized.
            oversized = (
                None
                if baskets.oversized is None
                else find_oversized_baskets(basket_items, block_size)
            )
            baskets = build_baskets(basket_items, oversized)
        results.append(
            itemsets.select("stock_codes", lit(size).alias("set_size"), "num_orders")
        )
    return reduce(DataFrame.unionByName, results)


def copurchase_rank(
    sales: DataFrame, min_orders: int = 5, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score product centrality with PageRank on the co-purchase graph, weighted by shared baskets.

    A low-revenue product with a high score supports other sales, so discontinue it with caution.
    """
    products, baskets, _ = _build_baskets(sales, min_orders, BLOCK_SIZE)
    edges = find_frequent_pairs(baskets, min_orders).counts.withColumnRenamed(
        "together", "weight"
    )
    ranks = weighted_pagerank(edges, iterations, damping).withColumnRenamed(
        "node", "item"
    )
    return products.join(ranks, "item").select(
        "stock_code", "neighbours", "link_weight", "score"
    )


def _build_baskets(sales: DataFrame, min_orders: int, block_size: int) -> _BasketData:
    """Build one basket per invoice, pruning products with fewer than ``min_orders`` lines."""
    lines = filter_with_stock_code(sales).select(
        col("invoice").alias("basket"), "stock_code"
    )
    candidate_products = (
        lines.groupBy("stock_code").count().where(col("count") >= min_orders)
    )
    ranked_products, oversized = run_concurrently(
        sales.sparkSession,
        lambda: assign_surrogate_keys(
            candidate_products, [desc("count"), "stock_code"], "item"
        ),
        lambda: find_oversized_baskets(lines, block_size),
    )
    products = ranked_products.select("stock_code", "item")
    baskets = build_baskets(
        lookup_join(lines, products, ["stock_code"]).drop("stock_code"), oversized
    )
    invoices = baskets.whole.select("basket")
    if oversized is not None:
        invoices = invoices.union(oversized.select("basket"))
    return _BasketData(products, baskets, invoices)


def _join_item_attributes(
    pairs: DataFrame, items: DataFrame, *columns: str
) -> DataFrame:
    """Add columns of ``items`` for both sides of each pair, suffixed ``_a`` and ``_b``."""
    lookups = {
        side: items.select("item", *columns).toDF(
            side, *(f"{name}_{side}" for name in columns)
        )
        for side in "ab"
    }
    return multi_lookup_join(pairs, lookups, "inner")


def _group_itemsets_into_baskets(stripes: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Group itemsets into next-level baskets keyed by prefix ``a`` and source basket."""
    pairs = itemsets.select("a", "b", "item")
    join = choose_join_strategy(pairs)
    # Pre-filter on the remainder to prune most infrequent pairs before a join that may shuffle.
    remainder = (col("b") % _REMAINDERS).cast("smallint")
    remainder_sets = pairs.groupBy("a").agg(collect_set(remainder).alias("remainders"))
    candidate_pairs = (
        join(stripes, remainder_sets, ["a"], "inner")
        .withColumn("b", explode("partners"))
        .where(array_contains("remainders", remainder))
    )
    matched_pairs = join(
        candidate_pairs.select("basket", "a", "b"), pairs, ["a", "b"], "inner"
    )
    return matched_pairs.select(concat_ws(":", "a", "basket").alias("basket"), "item")
