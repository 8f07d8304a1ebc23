"""Row numbers, ntiles and running totals over tables too large for one task.

A window without a partition key sends every row to a single task. These operators range-partition
the rows instead, compute within each partition, and add an offset for the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tallyhouse.functions.literals import complex_literal
from tallyhouse.sources.scratch import materialize

Ordering = Sequence[Column | str]


def number_rows(
    df: DataFrame, order_by: Ordering, output_col: str
) -> tuple[DataFrame, int]:
    """Add row numbers from 1 in the given order. Return the DataFrame and its row count."""
    # Range bounds are sampled, so checkpoint to give both reads below the same partitioning.
    partitioned = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min(output_col), count("*")).collect()
    )

    offsets, num_rows = {}, 0
    for partition_id, first_id, partition_size in sorted(partition_stats):
        offsets[partition_id] = num_rows + 1 - first_id
        num_rows += partition_size
    offset_list = [
        offsets.get(index, 0) for index in range(max(offsets, default=0) + 1)
    ]
    offset = get(complex_literal(offset_list, "array<bigint>"), "_range")
    return (
        partitioned.withColumn(output_col, col(output_col) + offset).drop("_range"),
        num_rows,
    )


def assign_surrogate_keys(
    df: DataFrame, order_by: Ordering, key_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive surrogate keys from ``after + 1`` in natural-key order, nulls first."""
    numbered, _ = number_rows(df, order_by, key_col)
    return numbered.select((col(key_col) + after).alias(key_col), *df.columns)


def assign_tiles(
    df: DataFrame, order_by: Ordering, num_tiles: int, output_col: str
) -> DataFrame:
    """Add SQL's ``NTILE``: tiles of near-equal size in the given order, larger tiles first."""
    numbered, num_rows = number_rows(df, order_by, output_col)
    tile_size, remainder = divmod(num_rows, num_tiles)
    # Using the wrong tile size can only underestimate the index, so the greater one is correct.
    large_tile_index = floor((col(output_col) - 1) / (tile_size + 1))
    small_tile_index = floor((col(output_col) - 1 - remainder) / max(tile_size, 1))
    tile_index = greatest(large_tile_index, small_tile_index)
    return numbered.withColumn(output_col, tile_index.cast("int") + 1)


def running_totals(
    df: DataFrame, value_col: str, order_by: Ordering, by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``running_total``, including the current row, and ``group_total`` of ``value_col``.

    Rows must be unique on ``by`` and ``order_by``. A large group spans several range partitions.
    """
    # A struct works as a join key even if the grouping columns are null or there are none.
    group_key = struct(lit(True).alias("_any"), *by)
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumns(
            {"_range": spark_partition_id(), "_group": group_key}
        )
    )
    group_window = Window.partitionBy("_group")
    running_subtotal = F.sum("_subtotal").over(group_window.orderBy("_range"))
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.sum(value_col).alias("_subtotal"))
        .select(
            "_group",
            "_range",
            (running_subtotal - col("_subtotal")).alias("_before"),
            F.sum("_subtotal").over(group_window).alias("group_total"),
        )
    )
    partition_window = Window.partitionBy("_group", "_range").orderBy(*order_by)
    return partitioned.join(offsets, ["_group", "_range"]).select(
        *df.columns,
        (col("_before") + F.sum(value_col).over(partition_window)).alias(
            "running_total"
        ),
        "group_total",
    )


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Ordering,
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so no task receives all of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).where(col(output_col) <= n)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate that selects the value with the highest count, given one row per value.

    Unlike ``mode``, this treats null as a regular value. Ties go to the smallest value, with nulls
    last.
    """
    sort_key = struct(
        -col(count_col), col(value_col).isNull(), col(value_col).alias("winner")
    )
    return F.min(sort_key)["winner"]
