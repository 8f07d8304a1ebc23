"""Near-duplicate clustering with BagMinHash: LSH banding, then weighted Jaccard verification.

1. Documents with identical shingle multisets are deduplicated to one representative.
2. The smallest id in each LSH bucket is its leader. Documents with the same leader form a
   *candidate group*, so every candidate pair falls within a group and pairs are never enumerated.
3. Groups are verified against the texts, in bounded-size blocks that each include the leader.
   A task emits one edge per document, regardless of how many pairs are similar.
4. In groups with multiple blocks, documents that are still outside the largest cluster and share
   enough shingles with the rest are verified against every block, so no candidate is dropped.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import Ragged, mix64, lengths_to_offsets, run_offsets
from tallyhouse.llm.bag_minhash import (
    compute_band_keys,
    shingle_bags,
    compute_signatures,
    merge_similar_clusters,
)
from tallyhouse.llm.tasks import (
    hash_partition_id,
    iter_slices,
    rebatch_by_group,
    sanitize_text,
    with_computed_columns,
)
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import find_hot_keys, lookup_join
from tallyhouse.operators.ranking import most_frequent, top_per_group
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.files import unique_name
from tallyhouse.sources.scratch import Store, materialize, scratch_tables

# Fixed per-document overhead, in shingles. Caps the number of short documents in a block.
_DOCUMENT_WEIGHT = 100


class NearDedupConfig(NamedTuple):
    """Similarity threshold, LSH parameters and block size for near-duplicate detection.

    A pair at the threshold shares no band with probability ``(1 - threshold**rows) ** bands``,
    which is 5e-8 for these defaults. A task verifies at most two blocks of ``block_shingles``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 4
    block_shingles: int = 400_000


def cluster_near_duplicates(
    docs: DataFrame,
    config: NearDedupConfig = NearDedupConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``class_id``, the smallest integer ``key`` in each document's near-duplicate cluster.

    Two texts are linked if the weighted Jaccard similarity of their word shingles meets the
    threshold, and clusters are the resulting connected components. Words are split on ASCII
    whitespace and compared without normalization. A text shorter than one shingle matches only
    texts with the same words; null and empty texts form one cluster.

    All rows and other columns are preserved; an existing ``class_id`` is overwritten. Rows with
    the same key are treated as one document with multiple texts. Rows with a null key are not
    clustered and get a null ``class_id``. Empty input returns an empty DataFrame.
    """
    node_col = unique_name("node")
    cluster_col = unique_name("class")
    duplicates = _find_duplicates(docs, config, key, text).toDF(node_col, cluster_col)
    keyed_docs = docs.where(col(key).isNotNull())
    clustered = keyed_docs.join(
        _hint_shuffle_hash(duplicates), col(key) == col(node_col), "left"
    ).withColumn("class_id", coalesce(cluster_col, col(key).cast("long")))
    null_key_docs = docs.where(isnull(key)).withColumn(
        "class_id", lit(None).cast("long")
    )
    return clustered.drop(node_col, cluster_col).union(null_key_docs)


def drop_near_duplicates(
    docs: DataFrame,
    config: NearDedupConfig = NearDedupConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per cluster (see ``cluster_near_duplicates``) and all rows with a null key.

    The row with the smallest key is kept, with ties broken by the smallest text.
    """
    node_col = unique_name("node")
    rank_col = unique_name("turn")
    duplicates = _find_duplicates(docs, config, key, text).select(
        col("doc").alias(node_col)
    )
    keyed_docs = docs.where(col(key).isNotNull())
    canonical = keyed_docs.join(
        _hint_shuffle_hash(duplicates), col(key) == col(node_col), "anti"
    )
    return (
        top_per_group(canonical, [key], [text], 1, rank_col)
        .drop(rank_col)
        .union(docs.where(isnull(key)))
    )


def _find_duplicates(
    docs: DataFrame, config: NearDedupConfig, key: str, text: str
) -> DataFrame:
    """Return ``doc`` and ``class`` for every document except the smallest id in each cluster."""
    texts = docs.select(
        col(key).cast("long").alias("doc"), sanitize_text(text).alias("text")
    )
    texts = texts.where("doc IS NOT NULL")
    with scratch_tables(docs.sparkSession, "near_duplicates") as store:
        sketches = store(_compute_sketches(texts, config))
        exact_dups = store(
            _assign_group_leaders(sketches.select("doc", "bag"), "bag", store).where(
                "doc != leader"
            )
        )
        band_entries = sketches.join(
            _hint_shuffle_hash(exact_dups), ["doc", "bag"], "anti"
        ).select("doc", "size", explode("bands").alias("band"))
        with_leaders = _assign_group_leaders(band_entries, "band", store)
        members = store(
            with_leaders.groupBy("leader", "doc").agg(F.min("size").alias("size"))
        )
        large_groups = store(
            members.groupBy("leader").agg(_block_count(config)).where("blocks > 1")
        )
        members = lookup_join(members, large_groups, ["leader"]).fillna(1, "blocks")

        # This is the only shuffle of all texts. A document is in at most one group per band.
        memberships = collect_list(struct("leader", "blocks")).alias("in")
        groups_by_doc = members.groupBy("doc").agg(memberships)
        candidates = store(texts.join(_hint_shuffle_hash(groups_by_doc), "doc"))
        block_ids = when(col("doc") == col("leader"), _block_indices("blocks"))
        block_ids = block_ids.otherwise(array(hash_partition_id(col("blocks"), "doc")))
        within_blocks = candidates.select("doc", "text", inline("in")).select(
            "leader",
            explode(block_ids).alias("tile"),
            col("doc").alias("class"),
            "text",
        )
        edges = _verify_candidates(within_blocks, config).union(
            exact_dups.select("doc", "leader")
        )
        clusters = connected_components(edges).toDF("doc", "class")
        if large_groups.isEmpty():
            return clusters

        large_group_docs = candidates.where(array_max("in.blocks") > 1).drop("in")
        tiles = _build_cross_cluster_tiles(
            members.where("blocks > 1"), clusters, large_group_docs, config, store
        )
        across_blocks = large_group_docs.join(_hint_shuffle_hash(tiles), "doc").select(
            "leader", explode("tiles").alias("tile"), "class", "text"
        )
        edges = store(_verify_candidates(across_blocks, config))
        if edges.isEmpty():
            return clusters
        return connected_components(edges.union(clusters)).toDF("doc", "class")


def _hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join: ``df`` grows with the corpus, and the other side needs no sort."""
    return df.hint("shuffle_hash")


def _compute_sketches(texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Compute each text's 128-bit ``bag`` fingerprint, its ``size`` and its LSH ``bands`` keys."""

    def sketch_batch(column: pa.Array) -> dict:
        bags = shingle_bags(column, config.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(bags, config.bands * config.rows), config.bands
        )
        fingerprints = np.stack(
            [bags.sums(), Ragged(mix64(bags.values), bags.offsets).sums()], axis=1
        )
        return {
            "bag": Ragged.from_matrix(fingerprints).to_binary(),
            "size": bags.lengths,
            "bands": Ragged.from_matrix(band_keys).to_lists(),
        }

    schema = "bag binary, size long, bands array<long>"
    return with_computed_columns(texts, col("text"), sketch_batch, schema).drop("text")


def _assign_group_leaders(df: DataFrame, group_col: str, store: Store) -> DataFrame:
    """Keep rows in multi-document groups and add each group's smallest ``doc`` as ``leader``."""
    groups = df.groupBy(group_col).agg(
        F.min("doc").alias("leader"),
        F.max("doc").alias("last"),
        count("*").alias("rows"),
    )
    multi_doc_groups = store(groups.where("leader != last").drop("last"))
    hot_keys = find_hot_keys(multi_doc_groups, [group_col], multi_doc_groups, "rows")
    leaders = _hint_shuffle_hash(hot_keys.copied(multi_doc_groups.drop("rows")))
    return (
        hot_keys.salted(df, xxhash64("doc"))
        .join(leaders, [group_col, "_salt"])
        .drop("_salt")
    )


def _block_count(config: NearDedupConfig, name: str = "blocks") -> Column:
    """Return an aggregate expression for the number of blocks needed to hold the documents."""
    return ceil(F.sum(col("size") + _DOCUMENT_WEIGHT) / config.block_shingles).alias(
        name
    )


def _block_indices(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _build_cross_cluster_tiles(
    members: DataFrame,
    clusters: DataFrame,
    texts: DataFrame,
    config: NearDedupConfig,
    store: Store,
) -> DataFrame:
    """Pair each block of a group with each block of the members outside its largest cluster."""
    members = store(members.join(clusters, "doc", "left"))
    members = members.withColumn("class", coalesce("class", "doc"))
    group_stats = store(
        members.groupBy("leader", "class")
        .agg(F.min("size").alias("size"), count("*").alias("docs"))
        .groupBy("leader")
        .agg(
            F.min("size").alias("smallest"),
            most_frequent("class", "docs").alias("main_class"),
        )
    )
    shared_counts = _count_shared_shingles(texts, config)
    # Prune by an upper bound on Jaccard similarity: the best possible match contains all of the
    # document's shared shingles, plus only enough others to reach the smallest member's size.
    min_union_size = col("size") + greatest(col("smallest") - col("shared"), lit(0))
    candidates = store(
        lookup_join(members, group_stats, ["leader"])
        .join(shared_counts, "doc")
        .where(col("shared") / min_union_size >= config.threshold)
        .withColumn("is_outside", col("class") != col("main_class"))
    )
    outer_counts = (
        candidates.where("is_outside")
        .groupBy("leader")
        .agg(_block_count(config, "outer"))
    )
    candidates = lookup_join(candidates, store(outer_counts), ["leader"], "inner")

    block_id = hash_partition_id(col("blocks"), "doc")
    outer_block_id = hash_partition_id(col("outer"), "doc")
    column_tiles = transform(
        _block_indices("outer"), lambda outer: outer * col("blocks") + block_id
    )
    row_start = outer_block_id * col("blocks")
    row_tiles = transform(_block_indices("blocks"), lambda block: row_start + block)
    tiles = when(col("is_outside"), array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    return candidates.select("leader", "doc", "class", tiles.alias("tiles"))


def _count_shared_shingles(texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Count each ``doc``'s shingles that also occur in another input document, as ``shared``."""

    def extract_shingles(column: pa.Array) -> dict:
        bags = shingle_bags(column, config.shingle_words)
        return {"shingles": Ragged(bags.values.view(np.int64), bags.offsets).to_lists()}

    bags = materialize(
        with_computed_columns(
            texts, col("text"), extract_shingles, "shingles array<long>"
        ).drop("text")
    )
    unshared = (
        bags.select("doc", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("doc").alias("doc"),
            F.max("doc").alias("last"),
            count("*").alias("copies"),
        )
        .where("doc = last")
    )
    signed_counts = bags.select("doc", size("shingles").alias("term"))
    signed_counts = signed_counts.union(unshared.select("doc", -col("copies")))
    return signed_counts.groupBy("doc").agg(F.sum("term").alias("shared"))


def _verify_candidates(tiles: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Compare texts within each (``leader``, ``tile``) and emit edges for the merged clusters."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "leader", "tile"):
            chunks = [
                shingle_bags(chunk, config.shingle_words)
                for chunk in iter_slices(batch["text"])
            ]
            sizes = np.concatenate([chunk.lengths for chunk in chunks])
            bags = Ragged(
                np.concatenate([chunk.values for chunk in chunks]),
                lengths_to_offsets(sizes),
            )
            old_ids = batch["class"].to_numpy()
            bounds = run_offsets(batch["leader"].to_numpy(), batch["tile"].to_numpy())
            new_ids = np.concatenate(
                [
                    merge_similar_clusters(
                        bags.take(tile), config.threshold, old_ids[tile]
                    )
                    for tile in map(np.arange, bounds[:-1], bounds[1:])
                ]
            )
            yield pa.record_batch(
                {
                    "doc": old_ids[old_ids != new_ids],
                    "class": new_ids[old_ids != new_ids],
                }
            )

    return (
        tiles.repartition(shuffle_partitions(tiles.sparkSession), "leader", "tile")
        .sortWithinPartitions("leader", "tile")
        .mapInArrow(emit_edges, "doc long, class long")
    )
