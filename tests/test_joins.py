"""Test that skew-safe joins match plain joins and broadcast only tables measured to fit."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tallyhouse.operators import joins
from tallyhouse.session import temporary_settings
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_rows


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, at_scale, how):
    keys = [7] * 300 + [None] * 100 + [8] * 90 + list(range(40))
    df = make_df(
        spark, [(key, index % 50) for index, key in enumerate(keys)], "key int, n int"
    )
    labels = [(7, "hot"), (7, "twice"), (None, "null"), (3, "cold"), (99, "unused")]
    lookup_df = make_df(spark, labels, "key bigint, label string")
    assert_same_rows(
        joins.salted_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("identical", [False, True])
def test_lookup_join_distributes_hot_key_across_partitions(spark, at_scale, identical):
    key = when(col("id") % 2 == 0, -1).otherwise(col("id") % 1000).alias("key")
    df = spark.range(0, 60_000, numPartitions=32).select(
        key, *([] if identical else ["id"])
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = joins.lookup_join(
            df, spark.range(-1, 1000).toDF("key"), ["key"], "inner"
        )
        partition_sizes = [
            size
            for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 5


@pytest.mark.parametrize(
    ("setting", "limit"), [("-1", -1), ("512b", 512), ("2MB", 2 * 1024**2)]
)
def test_session_config_overrides_broadcast_limit(spark, setting, limit):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert joins.broadcast_limit(spark) == limit
    assert joins.broadcast_limit(spark) == joins.BROADCAST_BYTES


def test_lookup_table_is_broadcast_only_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    df = make_df(spark, [(1, 1), (2, 1)], "a int, b int")
    lookups = {
        "a": make_df(spark, [(1, "short")], "a int, small string"),
        "b": make_df(spark, [(1, ["long" * 500])], "b int, large array<string>"),
    }
    assert [joins.fits_broadcast(lookup_df) for lookup_df in lookups.values()] == [
        True,
        False,
    ]
    assert "_salt" not in get_physical_plan(joins.lookup_join(df, lookups["a"], ["a"]))

    joined_df = joins.multi_lookup_join(df, lookups)
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df.select("a", "small", F.size("large")), [(1, "short", 1), (2, None, 1)]
    )


def test_many_to_many_join_distributes_high_fanout_key_across_partitions(spark):
    df = spark.range(40_000).select(
        when(col("id") < 400, -1).otherwise(col("id")), "id"
    )
    left_df = df.toDF("key", "left_id")
    right_df = df.toDF("key", "right_id")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = joins.many_to_many_join(left_df, right_df, ["key"], "left_id")
        partition_sizes = [
            size
            for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 400**2 + 39_600
    assert max(partition_sizes) < sum(partition_sizes) / 5
