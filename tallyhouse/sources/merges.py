"""Row-level merges into warehouse tables that read and rewrite only the affected partitions.

The source ``df`` of a merge must be stored or materialized and contain ``partition_col``. That
column holds month or bucket numbers, so the partition list stays small at any data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import (
    Transaction,
    PartitionValue,
    rebalance_for_write,
)


def get_affected_partitions(df: DataFrame, partition_col: str) -> list[PartitionValue]:
    """Return the distinct values of ``partition_col``."""
    return [value for (value,) in df.select(partition_col).distinct().collect()]


def read_partitions(
    txn: Transaction, name: str, partitions: Sequence[PartitionValue], like: DataFrame
) -> DataFrame:
    """Read the given partitions, or return an empty copy of ``like`` if the table is missing."""
    return txn.table(name, partitions) if name in txn else like.limit(0)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with a null-safe match in ``right`` on ``keys``."""
    return _null_safe_join(left, right, keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with no null-safe match in ``right`` on ``keys``."""
    return _null_safe_join(left, right, keys, "left_anti")


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(*(col(key).alias(f"_{key}") for key in keys))
    return left.join(
        right_keys, [col(key).eqNullSafe(col(f"_{key}")) for key in keys], how
    )


def insert_if_absent(
    txn: Transaction, name: str, df: DataFrame, keys: Sequence[str], partition_col: str
) -> DataFrame:
    """Insert one row for each key not already in the table, and return the inserted rows."""
    existing_df = read_partitions(
        txn, name, get_affected_partitions(df, partition_col), like=df
    )
    new_df = materialize(anti_join(df.dropDuplicates(list(keys)), existing_df, keys))
    if not new_df.isEmpty():
        txn.append(name, new_df, partition_col)
    return new_df


def upsert(
    txn: Transaction,
    name: str,
    df: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    keep: Column | None = None,
) -> None:
    """Upsert ``df`` into the table on ``keys``. Rows that fail ``keep`` are treated as deletes."""
    partitions = get_affected_partitions(df, partition_col)
    unchanged_df = anti_join(read_partitions(txn, name, partitions, like=df), df, keys)
    merged_df = unchanged_df.unionByName(df if keep is None else df.where(keep))
    txn.replace_splits(
        name, rebalance_for_write(merged_df, partition_col), partitions, partition_col
    )


def upsert_aggregates(
    txn: Transaction,
    name: str,
    df: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    measures: Sequence[Column],
) -> None:
    """Merge ``df`` into the table, re-aggregating rows with the same keys using ``measures``."""
    partitions = get_affected_partitions(df, partition_col)
    combined_df = read_partitions(txn, name, partitions, like=df).unionByName(df)
    merged_df = combined_df.groupBy(*keys, partition_col).agg(*measures)
    txn.replace_splits(
        name, rebalance_for_write(merged_df, partition_col), partitions, partition_col
    )
