"""Approximate nearest neighbour search using multiprobe cross-polytope LSH with exact reranking.

Rows are partitioned into blocks by id, and each block holds a shard of every bucket. Each vector is
therefore stored once regardless of the table count, and skewed buckets are spread across all tasks
without a size cap. The required probe count is data-dependent, so it is tuned against brute force.
"""

import logging
from collections.abc import Iterable
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, exists, lit, xxhash64

from tallyhouse.llm import vectors
from tallyhouse.llm.arrays import Ragged, run_offsets, unique_counts
from tallyhouse.llm.cross_polytope import CrossPolytopeHash
from tallyhouse.llm.tasks import with_computed_columns
from tallyhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


class NeighbourIndex(NamedTuple):
    """An LSH index: a ``table`` of vectors with their block and buckets, plus build parameters."""

    table: DataFrame
    blocks: int
    tables: int
    seed: int


def build_index(
    df: DataFrame,
    num_tables: int = 32,
    seed: int = 1,
    key: str = "vec_id",
    vector: str = "embedding",
    block_components: int = vectors.BLOCK_COMPONENTS,
) -> NeighbourIndex:
    """Build an LSH index by hashing each vector's direction into every hash table.

    Rows are skipped if the key is null, or if the vector is null, empty, all zeros or contains a
    null or non-finite component. Other columns are ignored.
    """

    def assign_buckets(column: pa.Array) -> dict:
        embeddings = Ragged.from_arrow(column, np.float64)
        buckets = np.empty((len(column), num_tables), np.int64)
        for dims in np.unique(embeddings.lengths).tolist():
            indices = np.flatnonzero(embeddings.lengths == dims)
            points = embeddings.take(indices).values.reshape(-1, dims)
            buckets[indices] = CrossPolytopeHash(dims, num_tables, seed).buckets(points)
        return {"buckets": Ragged.from_matrix(buckets).to_lists()}

    valid_df = _filter_nonzero_vectors(df, key, vector)
    hashed_df = materialize(
        with_computed_columns(
            valid_df, col("vector"), assign_buckets, "buckets array<long>"
        )
    )
    num_blocks = vectors.get_block_count(hashed_df, block_components)
    return NeighbourIndex(
        vectors.assign_blocks(hashed_df, num_blocks), num_blocks, num_tables, seed
    )


def probes_for_recall(
    index: NeighbourIndex, k: int = 10, recall: float = 0.98, sample_size: int = 200
) -> int:
    """Estimate the probes per table needed to reach ``recall`` at ``k`` on ``sample_size`` rows.

    Rows are sampled by a hash of the key. Ground-truth neighbours come from a full scan.
    """
    num_tables, seed = index.tables, index.seed
    schema = _MATCH_SCHEMA.append(pa.field("probes", pa.int64()))

    def scan_block(block: pa.Table, query_batch: pa.Table) -> pa.Table:
        points, queries = (
            vectors.column_to_matrix(table, "vector", np.float64)
            for table in (block, query_batch)
        )
        hasher = CrossPolytopeHash(points.shape[1], num_tables, seed)
        matches, neighbours = _rerank(
            block, query_batch, repeat(np.arange(len(block))), k
        )
        required_probes = list(
            map(hasher.probes_to_reach, queries, (points[rows] for rows in neighbours))
        )
        return matches.append_column("probes", [np.concatenate(required_probes)])

    vectors_df = index.table.select("id", "dims", "vector")
    sample_df = materialize(
        vectors_df.orderBy(xxhash64("id", lit(seed)), "id").limit(sample_size)
    )
    matches = vectors.search_blocks(
        index.table.drop("buckets"), index.blocks, sample_df, scan_block, schema
    )
    ground_truth = (
        vectors.merge_top_k(matches, asc("score"), k).select("probes").collect()
    )
    required_probes = np.array([row.probes for row in ground_truth] or [1])
    probes = int(np.quantile(required_probes, recall, method="higher"))
    log.info(
        "%d probes per table reach a recall of %.3f",
        probes,
        np.mean(required_probes <= probes),
    )
    return probes


def nearest_neighbours(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int = 10,
    probes: int | None = None,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision Euclidean distance between the original vectors, with ties
    broken by the smaller key. ``probes`` per table defaults to ``probes_for_recall``. Candidates
    are rows with the query's dimension and a different key. If probing finds fewer than ``k``, the
    query falls back to a full scan, so it returns fewer only when there are no more candidates.

    Invalid queries are skipped as in ``build_index``. Duplicate rows are separate candidates, and
    queries with the same key share one ranking. An empty index or query set gives an empty result.
    """
    num_tables, seed, probes = (
        index.tables,
        index.seed,
        probes or probes_for_recall(index, k),
    )

    def probe_block(block: pa.Table, query_batch: pa.Table) -> pa.Table:
        entries = vectors.column_to_matrix(block, "buckets", np.int64).ravel()
        order = np.argsort(entries)
        bucket_rows = Ragged(order // num_tables, run_offsets(entries[order]))
        bucket_keys = entries[order[bucket_rows.offsets[:-1]]]
        hasher = CrossPolytopeHash(block["dims"][0].as_py(), num_tables, seed)

        def find_candidates(query: np.ndarray) -> np.ndarray:
            probe_keys = hasher.probes(query, probes)
            positions = np.searchsorted(bucket_keys, probe_keys).clip(
                max=len(bucket_keys) - 1
            )
            return unique_counts(
                bucket_rows.take(positions[bucket_keys[positions] == probe_keys]).values
            )[0]

        query_vectors = vectors.column_to_matrix(query_batch, "vector", np.float64)
        return _rerank(block, query_batch, map(find_candidates, query_vectors), k)[0]

    def scan_block(block: pa.Table, query_batch: pa.Table) -> pa.Table:
        return _rerank(block, query_batch, repeat(np.arange(len(block))), k)[0]

    def search(query_df: DataFrame, search_fn: vectors.TileSearch) -> DataFrame:
        matches = vectors.search_blocks(
            index.table, index.blocks, query_df, search_fn, _MATCH_SCHEMA
        )
        return vectors.merge_top_k(matches, asc("score"), k)

    valid_queries = materialize(
        _filter_nonzero_vectors(queries, key, vector).distinct()
    )
    lsh_matches = materialize(search(valid_queries, probe_block))
    complete_ids = lsh_matches.where(col("rank") == k).select("query_id")
    fallback_queries = materialize(
        valid_queries.join(complete_ids, col("id") == col("query_id"), "anti")
    )
    if fallback_queries.isEmpty():
        return lsh_matches
    return lsh_matches.join(complete_ids, "query_id", "semi").union(
        search(fallback_queries, scan_block)
    )


def _filter_nonzero_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    return vectors.filter_finite_vectors(df, key, vector).where(
        exists("vector", lambda x: x != 0)
    )


def _rerank(
    block: pa.Table, query_batch: pa.Table, candidates: Iterable[np.ndarray], k: int
) -> tuple[pa.Table, list[np.ndarray]]:
    """Return each query's ``k`` nearest candidates, as a match table and as row indices."""
    ids = block["id"].to_numpy()
    query_ids = query_batch["id"].to_numpy()
    points, queries = (
        vectors.column_to_matrix(table, "vector", np.float64)
        for table in (block, query_batch)
    )
    neighbours, scores = [], []
    for query_id, query, rows in zip(query_ids, queries, candidates):
        rows = rows[ids[rows] != query_id]
        diffs = points[rows]
        diffs -= query
        distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        if len(rows) > k:
            within_cutoff = distances <= np.partition(distances, k - 1)[k - 1]
            rows, distances = rows[within_cutoff], distances[within_cutoff]
        top_k = np.lexsort((ids[rows], distances))[:k]
        neighbours.append(rows[top_k])
        scores.append(distances[top_k])
    match_query_ids = np.repeat(query_ids, [len(rows) for rows in neighbours])
    return (
        pa.table(
            [match_query_ids, ids[np.concatenate(neighbours)], np.concatenate(scores)],
            _MATCH_SCHEMA,
        ),
        neighbours,
    )
