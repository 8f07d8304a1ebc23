"""Skew-aware joins for fact-sized tables in which a few hot keys account for most of the rows."""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallyhouse.session import run_concurrently, shuffle_partitions, estimate_partitions
from tallyhouse.sources.scratch import materialize

# Maximum estimated size of a broadcast table, unless the session sets Spark's own threshold.
BROADCAST_BYTES = 64 * 1024 * 1024

# A key is hot if its load exceeds the average task's load divided by this factor.
PORTIONS_PER_TASK = 4

_MIN_HOT_ROWS = 100
_BYTES_PER_VALUE = 16
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)

Join = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, which is negative if broadcasts are disabled."""
    threshold = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold", str(BROADCAST_BYTES)
    )
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table to check whether its estimated size is within the ``broadcast_limit``."""
    max_bytes = broadcast_limit(table.sparkSession)
    if max_bytes < 0:
        return False
    size_aggs = (
        F.sum(octet_length(col(field.name).cast("string")))
        for field in table.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    )
    num_rows, *column_bytes = table.agg(count("*"), *size_aggs).first()
    size_bytes = num_rows * len(table.columns) * _BYTES_PER_VALUE + sum(
        filter(None, column_bytes)
    )
    return size_bytes <= max_bytes


def choose_join_strategy(table: DataFrame, tasks: int | None = None) -> Join:
    """Choose a broadcast or salted join for this table, or any table known to be no larger."""
    return (
        _broadcast_join if fits_broadcast(table) else partial(salted_join, tasks=tasks)
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup table with few rows per key.

    Uses a broadcast join if the table is small enough, and a salted join otherwise. The size check
    scans the table, so pass a stored or materialized one. ``how`` is ``left``, ``inner``,
    ``left_semi`` or ``left_anti``. ``tasks`` is passed to ``salted_join``.
    """
    return choose_join_strategy(table, tasks)(rows, table, on, how)


def multi_lookup_join(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    how: str = "left",
    tallies: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Join several lookup tables as in ``lookup_join``. ``tables`` maps each join key to its table.

    Hot keys and the partition count are derived from each join key's ``tallies``, which give the
    number of ``lines`` per value. Without those, hot keys are detected on the original ``rows``, so
    no join has to run twice.
    """
    size_checks = (partial(fits_broadcast, table) for table in tables.values())
    joined = rows
    for key, can_broadcast in zip(
        tables, run_concurrently(rows.sparkSession, *size_checks)
    ):
        if can_broadcast:
            joined = _broadcast_join(joined, tables[key], [key], how)
        else:
            source_and_weight = (tallies[key], "lines") if tallies else (rows, None)
            tasks = _estimate_join_partitions(tallies[key]) if tallies else None
            hot_keys = find_hot_keys(tables[key], [key], *source_and_weight, tasks)
            joined = salted_join(joined, tables[key], [key], how, hot_keys, tasks)
    return joined


def _estimate_join_partitions(tallies: DataFrame) -> int:
    (num_lines,) = tallies.agg(F.sum("lines")).first()
    return estimate_partitions(tallies.sparkSession, num_lines or 0)


def _broadcast_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    return rows.join(broadcast(table), list(on), how)


class HotKeys(NamedTuple):
    """The join key hash expression, and the number of ``_salts`` for each hot ``_key_hash``."""

    key_hash: Column
    salts: DataFrame

    def salted(self, rows: DataFrame, salt_source: Column) -> DataFrame:
        """Add a ``_salt`` to each row: ``salt_source`` modulo the salt count of its key."""
        salt = pmod(salt_source, col("_salts"))
        return self._with_counts(rows).withColumn("_salt", salt).drop("_salts")

    def copied(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        salts = explode(sequence(lit(0), col("_salts") - 1))
        return self._with_counts(table).withColumn("_salt", salts).drop("_salts")

    def _with_counts(self, df: DataFrame) -> DataFrame:
        joined = df.join(
            broadcast(self.salts), self.key_hash == col("_key_hash"), "left"
        )
        return joined.withColumn("_salts", coalesce("_salts", lit(1))).drop("_key_hash")


def find_hot_keys(
    table: DataFrame,
    on: Sequence[str],
    rows: DataFrame,
    weight: str | None = None,
    tasks: int | None = None,
) -> HotKeys:
    """Find the keys of ``rows`` that would skew a join to ``table``.

    A key's load is its row count, or the sum of the ``weight`` column if given.
    """
    key_hash = _key_hash(rows, table, on)
    load = F.sum(weight) if weight else count("*")
    key_loads = rows.groupBy(key_hash.alias("_key_hash")).agg(load.alias("load"))
    return _allocate_salts(key_hash, key_loads, tasks)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    hot: HotKeys | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``rows`` in proportion to its load.

    Only the rows of ``table`` with a hot key are replicated, once per salt. Pass ``hot`` if the hot
    keys are known from an earlier join or from a cheaper source than ``rows``. Pass ``tasks`` to
    fix the partition count, which controls how many rows each task sorts.
    """
    hot = hot or find_hot_keys(table, on, rows, tasks=tasks)
    # Salt by partition ID: it reads no column and, unlike rand(), is stable across retries.
    salted, replicated = hot.salted(rows, spark_partition_id()), hot.copied(table)
    if tasks:
        salted, replicated = (
            df.repartition(tasks, *on, "_salt") for df in (salted, replicated)
        )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_id: str
) -> DataFrame:
    """Run an inner join, salting each key by its number of output rows rather than input rows.

    Both sides are read twice, so pass stored or materialized DataFrames.
    """
    key_hash = _key_hash(left, right, on)
    tagged_keys = left.select(key_hash, lit(True)).union(
        right.select(key_hash, lit(False))
    )
    pair_count = count_if("is_left").cast("double") * count_if(~col("is_left"))
    grouped = tagged_keys.toDF("_key_hash", "is_left").groupBy("_key_hash")
    hot_keys = _allocate_salts(key_hash, grouped.agg(pair_count.alias("load")))
    # Small inputs can produce many rows, so Spark must neither coalesce partitions nor broadcast.
    salted = hot_keys.salted(left, xxhash64(left_id))
    salted = salted.repartition(shuffle_partitions(left.sparkSession), *on, "_salt")
    return salted.join(hot_keys.copied(right).hint("merge"), [*on, "_salt"]).drop(
        "_salt"
    )


def _key_hash(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join keys after casting to common types, so equal keys match on both sides."""
    key_types = rows.select(*on).union(table.select(*on)).dtypes
    return xxhash64(*(col(key).cast(data_type) for key, data_type in key_types))


def _allocate_salts(
    key_hash: Column, key_loads: DataFrame, tasks: int | None = None
) -> HotKeys:
    """Allocate salts to each hot key in proportion to its share of the total ``load``.

    There are always fewer hot keys than ``max_salts``, regardless of data size.
    """
    max_salts = PORTIONS_PER_TASK * (
        tasks or shuffle_partitions(key_loads.sparkSession)
    )
    # Group all low-load keys under null, so one pass gives both the candidates and the total.
    candidate_key = when(col("load") >= _MIN_HOT_ROWS, col("_key_hash")).alias(
        "_key_hash"
    )
    candidates = materialize(
        key_loads.groupBy(candidate_key).agg(F.sum("load").alias("load"))
    )
    (total_load,) = candidates.agg(F.sum("load")).first()
    num_salts = ceil(col("load") * max_salts / (total_load or 1)).alias("_salts")
    salts = candidates.select("_key_hash", num_salts).where(
        "_key_hash IS NOT NULL AND _salts > 1"
    )
    return HotKeys(key_hash, salts)
