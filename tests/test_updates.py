"""Tests that refreshes, incremental loads and restatements all match a single full refresh."""

from functools import partial

import pytest

from tallyhouse import schemas
from tallyhouse.operators.star import StoredStar, build_star
from tallyhouse.plans import layers, restatements
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.ingest import load_files
from tests.support import (
    assert_same_rows,
    make_df,
    make_line,
    generate_edge_case_lines,
    collect_rows,
    make_sales_df,
)

HISTORY = generate_edge_case_lines(400, seed=1)


def assert_is_built_from(warehouse: Warehouse, lines: list[dict]) -> None:
    """Assert that the sales, star schema and any summary match a full rebuild from ``lines``.

    Surrogate keys are ignored.
    """
    spark = warehouse.spark
    snapshot = warehouse.snapshot()
    sales_df = materialize(make_sales_df(spark, lines))
    stored_star = StoredStar.read(snapshot)
    expected_star = build_star(sales_df)
    pairs = [
        (snapshot.table(schemas.SALES).select(*sales_df.columns), sales_df),
        (stored_star.flatten(), expected_star.flatten()),
        (stored_star.dim_date, expected_star.dim_date),
        (stored_star.dim_product, expected_star.dim_product),
        (stored_star.dim_customer, expected_star.dim_customer),
    ]
    if schemas.MONTHLY_SUMMARY in snapshot:
        pairs.append(
            (
                snapshot.table(schemas.MONTHLY_SUMMARY),
                layers.build_monthly_summary(sales_df),
            )
        )

    def assert_pair_matches(pair) -> None:
        assert_same_rows(*(df.drop("product_key", "customer_key") for df in pair))

    run_concurrently(spark, *(partial(assert_pair_matches, pair) for pair in pairs))


def get_surrogate_keys(warehouse: Warehouse) -> set[tuple]:
    products = collect_rows(
        warehouse.table(schemas.DIM_PRODUCT), "product_key", "stock_code"
    )
    customers = collect_rows(
        warehouse.table(schemas.DIM_CUSTOMER), "customer_key", "customer_id"
    )
    return {*products, *customers}


def raise_connection_error(*_args):
    raise ConnectionError("made-up failure")


@pytest.mark.parametrize(("large_task", "files"), [(1, 2), (1000, 1)])
def test_only_small_partitions_are_merged_before_writing(
    spark, warehouse, tmp_path, monkeypatch, large_task, files
):
    monkeypatch.setattr(layers, "LINES_PER_LARGE_TASK", large_task)
    make_df(spark, [make_line()] * 10).repartition(2).write.parquet(
        str(tmp_path / "lines")
    )
    layers.attach(warehouse, str(tmp_path / "lines"))
    assert layers.clean(warehouse) == {schemas.SALES: 10}
    assert len(warehouse.table(schemas.SALES).inputFiles()) == files
