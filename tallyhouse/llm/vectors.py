"""Shared vector search helpers: input filtering and exhaustive blockwise search."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, forall, lit, sequence, size
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.tasks import hash_partition_id, ship_library
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.session import shuffle_partitions

# Approximate limits, in vector components, on the index block and query group that a task holds.
BLOCK_COMPONENTS = 1 << 20
QUERY_COMPONENTS = 1 << 19

# The index is replicated for each query group, so groups are not split below this many components
# just to increase parallelism.
_REPLICATION_THRESHOLD = 1 << 14

TileSearch = Callable[[pa.Table, pa.Table], pa.Table]


def filter_finite_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    """Return ``id``, ``vector`` and ``dims`` for non-empty, finite vectors with a non-null key."""
    vectors = df.select(
        col(key_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_vectors = vectors.where(
        col("id").isNotNull() & (size("vector") > 0) & is_finite
    )
    return valid_vectors.withColumn("dims", size("vector"))


def get_block_count(vectors: DataFrame, block_size: int) -> int:
    """Return the number of blocks of ``block_size`` components needed to hold the vectors."""
    (total_components,) = vectors.agg(F.sum("dims")).first()
    return max(math.ceil((total_components or 0) / block_size), 1)


def assign_blocks(vectors: DataFrame, num_blocks: int) -> DataFrame:
    """Hash-partition vectors into blocks by id, so that duplicate vectors do not cause skew."""
    return vectors.withColumn("block", hash_partition_id(num_blocks, "id"))


def column_to_matrix(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    values = table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype).reshape(len(table), -1)


def search_blocks(
    index: DataFrame,
    num_blocks: int,
    queries: DataFrame,
    search: TileSearch,
    schema: pa.Schema,
) -> DataFrame:
    """Run ``search`` on every pair of index ``block`` and query group with matching ``dims``."""
    spark = index.sparkSession
    ship_library(spark)
    max_groups = get_block_count(queries, _REPLICATION_THRESHOLD)
    min_groups = math.ceil(max_groups * _REPLICATION_THRESHOLD / QUERY_COMPONENTS)
    num_groups = max(
        min_groups, min(max_groups, math.ceil(shuffle_partitions(spark) / num_blocks))
    )

    def replicate_to_tiles(
        df: DataFrame, first_tile: Column, num_tiles: int, step: int
    ):
        tile_ids = sequence(first_tile, first_tile + (num_tiles - 1) * step, lit(step))
        tiled = df.withColumn("tile", explode(tile_ids))
        return tiled.repartition(shuffle_partitions(spark), "tile", "dims").groupBy(
            "tile", "dims"
        )

    def search_tile(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        return (
            search(index_rows, query_rows)
            if len(index_rows) and len(query_rows)
            else schema.empty_table()
        )

    index_tiles = replicate_to_tiles(
        index, col("block").cast("long") * num_groups, num_groups, 1
    )
    query_tiles = replicate_to_tiles(
        queries,
        hash_partition_id(num_groups, "id").cast("long"),
        num_blocks,
        num_groups,
    )
    return index_tiles.cogroup(query_tiles).applyInArrow(
        search_tile, from_arrow_schema(schema)
    )


def merge_top_k(matches: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Merge per-block matches into the top ``k`` per query, breaking ties by ascending id."""
    ranked = top_per_group(matches, ["query_id"], [order_by, "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", *matches.columns[1:])
