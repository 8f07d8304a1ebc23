"""Tests for the per-keyword order context weights used in theme discovery."""

import random
import re

from tallyhouse import session
from tallyhouse.ml import themes
from tallyhouse.operators.cooccurrence import BLOCK_SIZE
from tests.support import (
    assert_same_rows,
    make_df,
    make_line,
    recorded_plans,
    collect_rows,
    make_star,
)

PRODUCT_CATEGORIES = {
    "A": "Other",
    "B": "Other",
    "C": "Other",
    "D": "Kitchen",
    "E": "Kitchen",
    "F": "Garden",
}


def generate_random_lines() -> list[dict]:
    rng = random.Random(4)
    codes = rng.choices([*PRODUCT_CATEGORIES, None], k=300)
    return [
        make_line(invoice=str(rng.randrange(60)), stock_code=code) for code in codes
    ]


def collect_order_contexts(spark, lines: list[dict]) -> list[tuple]:
    products_df = make_df(
        spark,
        [*PRODUCT_CATEGORIES.items()],
        "product_key string, category_bucket string",
    )
    keywords = [("A", "WHISK"), ("B", "WHISK"), ("C", "RAKE")]
    keywords_df = make_df(spark, keywords, "product_key string, keyword string")
    return collect_rows(
        themes._order_context_weights(make_star(spark, lines), products_df, keywords_df)
    )


def test_order_partition_count_scales_with_line_count(spark, at_scale, monkeypatch):
    expected = collect_order_contexts(spark, generate_random_lines())
    monkeypatch.setitem(vars(session), "ROWS_PER_TASK", 30)
    with recorded_plans() as plans:
        assert_same_rows(
            collect_order_contexts(spark, generate_random_lines()), expected
        )
    exchange_pattern = (
        r"\) Exchange\nInput (.*)\nArguments: hashpartitioning\(.*, (\d+)\), (\w+)"
    )
    order_line_shuffles = {
        (int(num_partitions), origin)
        for columns, num_partitions, origin in re.findall(
            exchange_pattern, "".join(plan for _, plan in plans)
        )
        if re.search("invoice#|basket#", columns)
        and re.search("product_key#|context#", columns)
    }
    assert order_line_shuffles == {(10, "REPARTITION_BY_NUM")}


def test_duplicate_lines_exceeding_block_size_do_not_change_weights(spark):
    lines = [make_line(invoice="0", stock_code="A"), *generate_random_lines()]
    with_duplicates = lines + lines[:1] * BLOCK_SIZE
    assert_same_rows(
        collect_order_contexts(spark, with_duplicates),
        collect_order_contexts(spark, lines),
    )
