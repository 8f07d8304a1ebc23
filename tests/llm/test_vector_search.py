"""Test both vector search implementations against brute-force results."""

import math

import numpy as np
import pytest

from tallyhouse.llm import bit_sliced, nearest
from tallyhouse.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from tests.llm.support import with_conflicting_columns

INVALID_EMBEDDINGS = [
    (900, None),
    (901, []),
    (902, [1.0, None, 0.0]),
    (903, [math.nan, 1.0, 0.0]),
    (904, [-math.inf, 1.0, 0.0]),
    (None, [1.0, 1.0, 1.0]),
]


def make_embeddings(spark, rows: list[tuple]):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<float>"
    ).repartition(3)


def enumerate_vectors(vectors: np.ndarray) -> list[tuple]:
    return list(enumerate(vectors.astype(np.float32).tolist()))


def brute_force_top_k(
    rows: list[tuple], queries: list[tuple], k: int, cost_fn, sign: int
) -> list:
    """Return the ``k`` lowest-cost rows for each query, scored as ``sign`` times the cost."""
    results = []
    for query_id, query in sorted(dict(queries).items()):
        candidates = [
            (vec_id, v)
            for vec_id, v in rows
            if vec_id != query_id and len(v) == len(query)
        ]
        ranking = sorted(
            (cost_fn(np.array(query), np.array(v)), vec_id) for vec_id, v in candidates
        )[:k]
        results += [
            (query_id, i + 1, vec_id, sign * cost)
            for i, (cost, vec_id) in enumerate(ranking)
        ]
    return results


def top_k_by_inner_product(rows: list[tuple], queries: list[tuple], k: int) -> list:
    def negative_quantized_dot(a: np.ndarray, b: np.ndarray) -> int:
        return -int(
            np.floor(64 * a).astype(np.int64) @ np.floor(64 * b).astype(np.int64)
        )

    return brute_force_top_k(rows, queries, k, negative_quantized_dot, -1)


def top_k_by_l2_distance(rows: list[tuple], queries: list[tuple], k: int) -> list:
    return brute_force_top_k(
        rows, queries, k, lambda a, b: np.sqrt(np.square(a - b).sum()), 1
    )


def compute_recall(results: list, ground_truth: list) -> float:
    """Return the fraction of ground-truth matches retrieved with exactly the expected score."""
    actual, expected = (
        {(row[0], *row[2:]) for row in rows} for rows in (results, ground_truth)
    )
    return len(actual & expected) / len(ground_truth)


@pytest.mark.parametrize("dims, spread", [(1, 0.02), (7, 0.01), (64, 0.12), (5, 2e6)])
def test_top_k_is_exact_with_ties_and_large_values(spark, dims, spread):
    rows = enumerate_vectors(np.random.default_rng(dims).normal(0, spread, (400, dims)))
    df = make_embeddings(spark, rows)
    index = bit_sliced.build_index(df, block_components=130 * dims)
    results = bit_sliced.top_k(index, df.where("vec_id % 10 = 0"), 20).collect()
    assert sorted(map(tuple, results)) == top_k_by_inner_product(rows, rows[::10], 20)


def test_top_k_handles_edge_case_embeddings(spark):
    rows = [
        (1, [0.0] * 3),
        (2, [1.0, -1.0, 0.5]),
        (2, [1.0, -1.0, 0.5]),
        (-3, [-0.25] * 3),
    ]
    rows += [(4, [1.0, 2.0]), (5, [0.5, 0.5]), (6, [1.0])]
    df = with_conflicting_columns(
        make_embeddings(spark, rows + INVALID_EMBEDDINGS + [(905, [1e30] * 3)])
    )
    results = bit_sliced.top_k(bit_sliced.build_index(df), df, 20).collect()
    assert sorted(map(tuple, results)) == top_k_by_inner_product(rows, rows, 20)


def test_hadamard_transform_is_orthogonal_sign_matrix():
    matrix = hadamard_transform(np.eye(32))
    assert (np.abs(matrix) == 1).all() and (matrix @ matrix.T == 32 * np.eye(32)).all()


def test_predicted_probe_count_reaches_target_bucket():
    query, *targets = np.random.default_rng(0).normal(size=(40, 24))
    hasher = CrossPolytopeHash(24, 4, 0)
    targets = np.array(targets)
    assert hasher.probes(query, 1).tolist() == hasher.buckets(query[None])[0].tolist()
    for buckets, num_probes in zip(
        hasher.buckets(targets), hasher.probes_to_reach(query, targets)
    ):
        assert np.isin(buckets, hasher.probes(query, num_probes)).any()
        assert (
            num_probes <= 2
            or not np.isin(buckets, hasher.probes(query, num_probes - 2)).any()
        )


@pytest.mark.parametrize("shape", ["uniform", "clustered", "unequal lengths"])
def test_nearest_neighbours_meets_target_recall(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 48))
    if shape == "clustered":
        vectors = 0.2 * vectors + vectors[rng.integers(30, size=1500)]
        vectors[::3] = vectors[0]
    if shape == "unequal lengths":
        vectors *= rng.lognormal(0, 1, (1500, 1))
    rows = enumerate_vectors(vectors)
    df = make_embeddings(spark, rows)
    index = nearest.build_index(df, block_components=500 * 48)
    num_probes = nearest.probes_for_recall(index)
    results = nearest.nearest_neighbours(
        index, df.where("vec_id % 50 = 0"), 10, num_probes
    ).collect()
    assert (
        len(results) == 300
        and compute_recall(results, top_k_by_l2_distance(rows, rows[::50], 10)) >= 0.9
    )
    assert num_probes == 1 if shape == "clustered" else num_probes > 10


def test_nearest_neighbours_is_complete_for_edge_cases_with_too_few_candidates(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [-1.0, 0.0, 0.0]), (2, [-1.0, 0.0, 0.0])]
    rows += [
        (3, [0.0, 1.0, 0.0]),
        (-4, [0.0, -1.0, 0.0]),
        (5, [2.0**100] * 3),
        (6, [1.0]),
    ]
    df = with_conflicting_columns(
        make_embeddings(spark, rows + INVALID_EMBEDDINGS + [(905, [0.0] * 3)])
    )
    results = nearest.nearest_neighbours(
        nearest.build_index(df), df, probes=1
    ).collect()
    assert sorted(map(tuple, results)) == top_k_by_l2_distance(rows, rows, 10)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    df = make_embeddings(spark, rows)
    assert bit_sliced.top_k(bit_sliced.build_index(df), df).collect() == []
    assert nearest.nearest_neighbours(nearest.build_index(df), df).collect() == []
