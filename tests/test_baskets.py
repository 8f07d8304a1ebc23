"""Test market basket analysis against brute-force itemset counts in Python."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.analytics import baskets
from tallyhouse.operators import cooccurrence
from tallyhouse.session import temporary_settings
from tests.support import assert_same_rows, make_df, collect_rows


@pytest.fixture(scope="module")
def orders() -> list[list[str | None]]:
    """Generate small, skewed baskets with duplicates, plus several covering much of the catalogue."""
    rng = random.Random(1)
    codes = [f"P{number}" for number in range(40)]
    weights = [1 / (rank + 1) for rank in range(len(codes))]
    small_baskets = [
        rng.choices(codes, weights, k=rng.randrange(1, 9)) for _ in range(250)
    ]
    large_baskets = [rng.sample(codes, size) for size in (40, 24, 24, 20, 16, 14)]
    return [
        *small_baskets,
        *large_baskets,
        [None],
        ["RARE"],
        ["RARE2", None, "P0"],
        ["P1"] * 30,
    ]


@pytest.fixture
def sales(spark, orders):
    """Yield the baskets as a sales DataFrame, with Arrow batches so small most items span several."""
    rows = [
        (str(invoice), code) for invoice, order in enumerate(orders) for code in order
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "45"}
    ):
        yield make_df(spark, rows, "invoice string, stock_code string")


def count_frequent_itemsets(orders, size: int, min_orders: int) -> dict[tuple, int]:
    deduplicated_baskets = (sorted(set(order) - {None}) for order in orders)
    counts = Counter(
        itemset
        for basket in deduplicated_baskets
        for itemset in combinations(basket, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_orders}


@pytest.mark.parametrize(
    ("min_orders", "block_size"), [(4, 100), (4, 10), (5, 3), (1, 10)]
)
def test_frequent_pairs_match_brute_force(sales, orders, min_orders, block_size):
    support = {
        code: count for (code,), count in count_frequent_itemsets(orders, 1, 1).items()
    }
    basket_count = sum(1 for order in orders if set(order) - {None})
    expected = [
        (
            a,
            b,
            pair_count,
            support[a],
            support[b],
            pair_count * basket_count / (support[a] * support[b]),
        )
        for (a, b), pair_count in count_frequent_itemsets(orders, 2, min_orders).items()
    ]
    assert_same_rows(
        baskets.products_bought_together(sales, min_orders, block_size), expected
    )


@pytest.mark.parametrize("block_size", [100, 6])
def test_frequent_itemsets_match_brute_force(sales, orders, block_size, monkeypatch):
    # Use a small modulus so collisions let infrequent pairs through the first filter.
    monkeypatch.setattr(baskets, "_REMAINDERS", 7)
    expected = [
        (list(itemset), size, count)
        for size in (2, 3, 4)
        for itemset, count in count_frequent_itemsets(orders, size, 5).items()
    ]
    assert {size for _, size, _ in expected} == {2, 3, 4}
    assert_same_rows(
        baskets.frequent_itemsets(sales, 5, block_size=block_size), expected
    )


def test_oversized_basket_is_counted_without_generating_all_pairs(spark):
    oversized_df = spark.range(1, 200_001).select(lit("all").alias("basket"), "id")
    regular_rows = [(str(basket), item) for basket in range(4) for item in (1, 2)]
    items_df = make_df(spark, regular_rows, "basket string, item bigint").union(
        oversized_df
    )

    packed_baskets = cooccurrence.build_baskets(
        items_df, cooccurrence.find_oversized_baskets(items_df)
    )
    pairs = cooccurrence.find_frequent_pairs(packed_baskets, min_count=5)
    assert collect_rows(pairs.counts) == [(2, 1, 5)]
    assert collect_rows(pairs.stripes.agg(F.sum(F.size("partners")))) == [(5,)]
