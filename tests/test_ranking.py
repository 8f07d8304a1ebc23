"""Tests comparing distributed ranking with Python sorting and single-partition Spark windows."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import ntile, spark_partition_id

from tallyhouse.operators import ranking
from tests.support import assert_same_rows, make_df, collect_rows

pytestmark = pytest.mark.usefixtures("at_scale")


def test_surrogate_keys_follow_code_point_order_with_nulls_first(spark):
    codes = [
        "",
        " 1",
        "100",
        "99",
        "B",
        "a",
        "É",
        "￿",
        "😀",
        *(f"X{n}" for n in range(300)),
    ]
    unsorted_df = make_df(
        spark, [(code,) for code in [*codes[::-1], None]], "code string"
    )
    keys_df = ranking.assign_surrogate_keys(unsorted_df, ["code"], "key", after=10)
    assert_same_rows(keys_df, list(enumerate([None, *sorted(codes)], start=11)))
    assert keys_df.select(spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("size", [0, 1, 8, 12, 20, 137])
def test_assign_tiles_matches_ntile(spark, size):
    df = make_df(
        spark, [(index, index % 4) for index in range(size)], "id int, spend int"
    )
    expected_df = df.withColumn("tile", ntile(10).over(Window.orderBy("spend", "id")))
    assert_same_rows(ranking.assign_tiles(df, ["spend", "id"], 10, "tile"), expected_df)


def test_running_totals_span_range_partitions_of_skewed_group(spark):
    rng = random.Random(1)
    sizes = {"hot": 200, None: 30, "a": 1, "z": 5}
    groups = {
        name: [rng.randrange(100) for _ in range(size)] for name, size in sizes.items()
    }
    expected = [
        (name, step, value, running_total, sum(values))
        for name, values in groups.items()
        for step, (value, running_total) in enumerate(zip(values, accumulate(values)))
    ]
    df = make_df(
        spark, [row[:3] for row in expected[::-1]], "name string, step int, value int"
    )
    assert_same_rows(
        ranking.running_totals(df, "value", ["step"], by=["name"]), expected
    )


def test_most_frequent_counts_nulls_but_prefers_non_null_on_ties(spark):
    value_counts = [
        (1, None, 2),
        (1, "MUG", 1),
        (2, "b", 3),
        (2, "B", 3),
        (3, None, 1),
        (3, "", 1),
    ]
    counts_df = make_df(spark, value_counts, "key int, value string, votes bigint")
    modes_df = counts_df.groupBy("key").agg(ranking.most_frequent("value", "votes"))
    assert dict(collect_rows(modes_df)) == {1: None, 2: "B", 3: ""}
