"""Exact counts of the item pairs that co-occur in at least ``min_count`` baskets.

A self-join on basket would shuffle a row for every pair, although nearly all pairs are rare, and
would be quadratic in the size of the largest basket. Three techniques avoid that:

* Each item is shuffled with one array per basket, a *stripe* of the more frequent items in that
  basket (Lin and Dyer, 2010). The receiving task counts the stripes and prunes infrequent pairs.
* Items are ranked by frequency. Item ``k`` has at most ``1 / k`` of all rows, which determines its
  number of salts without a separate pass to measure skew.
* Each item skips its ``min_count - 1`` largest oversized baskets during candidate generation. A
  frequent pair still co-occurs in another basket, so skipped baskets are only probed for candidate
  pairs. This is the prefix filter of set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006).

An invoice that lists the whole catalogue is therefore counted with one lookup per candidate pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
)

from tallyhouse.operators.joins import PORTIONS_PER_TASK, lookup_join
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.session import run_concurrently, shuffle_partitions, estimate_partitions
from tallyhouse.sources.scratch import materialize

# A basket with more rows than this is oversized. The value affects performance, never results.
BLOCK_SIZE = 2048

# Number of stripe entries that use about as much task memory as one row in an aggregation.
_PARTNERS_PER_ROW = 64


@dataclass(frozen=True)
class Baskets:
    """Sets of items. Item IDs start at 1 and are assigned in descending order of frequency.

    ``whole`` has one row per regular ``basket`` with its sorted ``items``. Oversized baskets stay
    exploded: ``oversized``, if there are any, has one row per ``basket`` and ``item``.
    """

    whole: DataFrame
    oversized: DataFrame | None = None

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the ``count`` of baskets that contain it."""
        items = self.whole.select(explode("items").alias("item"))
        if self.oversized is not None:
            items = items.union(self.oversized.select("item"))
        return items.groupBy("item").count()


@dataclass(frozen=True)
class FrequentPairs:
    """Frequent item pairs and the baskets in which they occur.

    ``counts`` has ``a``, ``b`` and the co-occurrence count ``together`` per pair, with ``a > b``.
    ``stripes`` is a lazy DataFrame of ``basket``, ``a`` and ``partners``. It lists ``b`` once for
    every basket of every frequent pair, and may also include infrequent pairs.
    """

    counts: DataFrame
    stripes: DataFrame


def item_type(max_item_id: int) -> str:
    """Return the element type for shuffled arrays of item IDs up to ``max_item_id``."""
    return "int" if max_item_id < 2**31 else "bigint"


def find_oversized_baskets(
    df: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame | None:
    """Return each ``basket`` over ``block_size`` rows with its ``size``, or ``None`` if none."""
    basket_sizes = df.groupBy("basket").agg(count("*").alias("size"))
    oversized = materialize(basket_sizes.where(col("size") > block_size))
    return None if oversized.isEmpty() else oversized


def build_baskets(
    basket_items: DataFrame, oversized_baskets: DataFrame | None
) -> Baskets:
    """Group ``basket`` and ``item`` rows, given the result of ``find_oversized_baskets``.

    Rows are deduplicated and null items are ignored.
    """
    items = sort_array(collect_set("item")).alias("items")
    # Fix the partition count, since these baskets are expensive to process for their size in bytes.
    num_partitions = shuffle_partitions(basket_items.sparkSession)

    def collect_items(df: DataFrame) -> DataFrame:
        return materialize(
            df.repartition(num_partitions, "basket").groupBy("basket").agg(items)
        )

    if oversized_baskets is None:
        return Baskets(collect_items(basket_items))
    with_size = lookup_join(basket_items, oversized_baskets, ["basket"])
    regular_baskets, oversized_items = run_concurrently(
        basket_items.sparkSession,
        lambda: collect_items(with_size.where(col("size").isNull())),
        lambda: materialize(with_size.dropna().distinct()),
    )
    return Baskets(regular_baskets, oversized_items)


def find_frequent_pairs(
    baskets: Baskets, min_count: int, block_size: int = BLOCK_SIZE
) -> FrequentPairs:
    """Find the item pairs that co-occur in at least ``min_count`` baskets."""
    is_frequent = col("together") >= min_count
    basket_size = size("items").cast("bigint")
    num_pairs, max_item_id = baskets.whole.agg(
        F.sum(basket_size * (basket_size - 1) / 2), F.max(array_max("items"))
    ).first()
    tasks = estimate_partitions(
        baskets.whole.sparkSession, (num_pairs or 0) / _PARTNERS_PER_ROW
    )
    compact_items = col("items").cast(f"array<{item_type(max_item_id or 0)}>")
    stripes = _build_basket_stripes(baskets.whole.withColumn("items", compact_items))
    if baskets.oversized is None:
        counts = _count_cooccurrences(
            stripes.withColumn("unseen", lit(0)), min_count, tasks
        )
        return FrequentPairs(materialize(counts.where(is_frequent)), stripes)

    largest = top_per_group(
        baskets.oversized, ["item"], [desc("size"), "basket"], min_count - 1
    )
    skipped = materialize(largest.select("basket", col("item").alias("a")))
    stripes = stripes.unionByName(
        _build_block_stripes(baskets.oversized, skipped, block_size)
    )
    placeholders = skipped.withColumns({"partners": array(), "unseen": lit(1)})
    with_placeholders = stripes.withColumn("unseen", lit(0)).unionByName(placeholders)
    candidates = materialize(_count_cooccurrences(with_placeholders, min_count, tasks))

    probes = lookup_join(candidates.select("a", "b"), skipped, ["a"], "inner")
    oversized_items = baskets.oversized.select("basket", col("item").alias("b"))
    matches = materialize(
        lookup_join(probes, oversized_items, ["basket", "b"], "left_semi")
    )
    counts = _sum_pair_counts(
        candidates.unionByName(matches.select("a", "b", lit(1).alias("together")))
    )
    return FrequentPairs(
        materialize(counts.where(is_frequent)),
        stripes.unionByName(
            matches.select("basket", "a", array("b").alias("partners"))
        ),
    )


def _build_basket_stripes(regular_baskets: DataFrame) -> DataFrame:
    return (
        regular_baskets.select(
            "basket", "items", posexplode("items").alias("before", "a")
        )
        .where(col("before") > 0)
        .withColumn("a", col("a").cast("bigint"))
        .select("basket", "a", F.slice("items", 1, col("before")).alias("partners"))
    )


def _build_block_stripes(
    oversized: DataFrame, skipped: DataFrame, block_size: int
) -> DataFrame:
    """Build one stripe per item and block of each oversized basket, excluding ``skipped`` rows."""
    block_count = ceil(col("size") / block_size)
    block_id = pmod(F.hash("item"), block_count).alias("block")
    blocks = oversized.groupBy("basket", block_id).agg(
        collect_list("item").alias("items")
    )
    return (
        oversized.withColumnRenamed("item", "a")
        .join(skipped, ["basket", "a"], "left_anti")
        .withColumn("block", explode(sequence(lit(0), block_count - 1)))
        .repartition(shuffle_partitions(oversized.sparkSession), "basket", "block")
        .join(blocks, ["basket", "block"])
        .select(
            "basket",
            "a",
            F.filter("items", lambda item: item < col("a")).alias("partners"),
        )
    )


def _count_cooccurrences(stripes: DataFrame, min_count: int, tasks: int) -> DataFrame:
    """Count a superset of the pairs that can reach ``min_count``.

    Pruning allows for the baskets that ``a`` skipped, which are flagged by ``unseen``.
    """
    max_salts = PORTIONS_PER_TASK * tasks

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            items, item_indices = np.unique(batch["a"].to_numpy(), return_inverse=True)
            thresholds = min_count - np.bincount(
                item_indices, batch["unseen"].to_numpy()
            )
            # Boundary and salted items may span several batches or tasks, so do not prune them.
            thresholds[[0, -1]] = 0
            thresholds[items < max_salts] = 0

            stride = items[-1]
            pair_ids = np.repeat(
                item_indices * stride, batch["partners"].value_lengths().to_numpy()
            )
            pair_ids += batch["partners"].flatten().to_numpy()
            pair_ids, counts = np.unique(pair_ids, return_counts=True)
            mask = counts >= thresholds[pair_ids // stride]
            indices, partners = np.divmod(pair_ids[mask], stride)
            yield pa.record_batch(
                [items[indices], partners, counts[mask]], ["a", "b", "together"]
            )

    salt = pmod(F.hash("basket"), ceil(max_salts / col("a")))
    return _sum_pair_counts(
        stripes.select("a", "partners", "unseen", salt.alias("salt"))
        .repartition(tasks, "a", "salt")
        .drop("salt")
        .sortWithinPartitions("a")
        .mapInArrow(count_pairs, "a bigint, b bigint, together bigint")
    )


def _sum_pair_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("a", "b").agg(F.sum("together").alias("together"))
