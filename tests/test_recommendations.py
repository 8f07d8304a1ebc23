"""Tests that recommendations match a brute-force Python reference regardless of partitioning."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import permutations

import pytest

from tallyhouse import session
from tallyhouse.ml import recommendations
from tests.support import assert_same_rows, make_line, recorded_plans, make_sales_df

CUTOFF = date(2025, 6, 2)


@pytest.fixture(scope="module")
def orders() -> list[tuple[int, int, list[str]]]:
    """Synthetic orders as (customer ID, age in days, stock codes).

    The last customer gets only fallback recommendations.
    """
    rng = random.Random(3)
    codes = [f"P{index:02}" for index in range(30)]
    random_orders = [
        (rng.randrange(40), rng.randrange(400), rng.sample(codes, 5))
        for _ in range(140)
    ]
    return [*random_orders, (40, 7, ["ALONE"])]


def rank_by_votes(orders) -> list[tuple[int, int, str]]:
    pair_counts = Counter(
        pair for *_, codes in orders for pair in permutations(codes, 2)
    )
    order_counts = Counter(code for *_, codes in orders for code in codes)
    recency = defaultdict(dict)
    for customer, age_days, codes in sorted(orders, key=lambda order: -order[1]):
        for code in codes:
            recency[code][customer] = 0.5 ** (age_days / 90)

    scores = Counter()
    for (antecedent, consequent), count in pair_counts.items():
        confidence = count / (order_counts[antecedent] + 10)
        if count >= 5 and confidence >= 0.1:
            strength = confidence * round(
                sum(recency[consequent].values()) / len(recency[consequent]), 6
            )
            for customer, weight in recency[antecedent].items():
                scores[customer, consequent] += math.ceil(
                    strength * math.sqrt(weight) * 10**9
                )

    top_products = []
    for customer in {customer for customer, *_ in orders}:
        candidates = [code for code in recency if customer not in recency[code]]
        ranked = sorted(
            (-scores[customer, code], -len(recency[code]), code) for code in candidates
        )
        top_products += [
            (customer, rank, code)
            for rank, (*_, code) in enumerate(ranked[:10], start=1)
        ]
    return top_products


@pytest.mark.parametrize("broadcast_limit", ["-1", "3k"])
def test_scores_are_aggregated_without_shuffling_votes(
    spark, orders, broadcast_limit, monkeypatch
):
    monkeypatch.setitem(vars(session), "ROWS_PER_TASK", 100)
    monkeypatch.setitem(vars(recommendations), "_PURCHASES_PER_PART", 12)
    monkeypatch.setitem(vars(recommendations), "_RULES_PER_LIST", 4)
    lines = [make_line(invoice="last", invoice_date=str(CUTOFF + timedelta(days=90)))]
    for index, (customer, age_days, codes) in enumerate(orders):
        order = {
            "invoice": str(index),
            "invoice_date": str(CUTOFF - timedelta(days=age_days)),
        }
        lines += [
            make_line(**order, customer_id=customer, stock_code=code) for code in codes
        ]

    settings = {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    with session.temporary_settings(spark, settings), recorded_plans() as plans:
        result = recommendations.recommend_products(make_sales_df(spark, lines))
    assert_same_rows(result.rows.drop("is_hit"), rank_by_votes(orders))

    (scoring_plan,) = (plan for _, plan in plans if "sum(vote#" in plan)
    exchanges = re.findall(r"\) Exchange\nInput .*", scoring_plan)
    assert exchanges and not re.search(r"\b(sum|vote)#", "".join(exchanges))
    (num_partitions,) = re.findall(
        r"hashpartitioning\(customer_id#\w+, part#\w+, (\d+)\)", scoring_plan
    )
    assert int(num_partitions) > session.shuffle_partitions(spark)
