"""Test BagMinHash collision rates and check clusters against an all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.bag_minhash import shingle_bags, compute_signatures
from tallyhouse.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    assert_columns_preserved,
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def count_shingles(text: str | None, shingle_size: int = 5) -> Counter:
    words = tuple((text or "").encode().split())
    return Counter(
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, 1))
    )


def jaccard_similarity(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(rows: list[tuple]) -> dict:
    """Map each document ID to the smallest ID in its near-duplicate cluster."""
    bags = [
        (doc_id, bag := count_shingles(text), bag.total())
        for doc_id, text in rows
        if doc_id is not None
    ]
    clusters = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, bag_a, size_a), (id_b, bag_b, size_b) in itertools.combinations(bags, 2):
        if clusters[id_a] != clusters[id_b] and 5 * min(size_a, size_b) >= 4 * max(
            size_a, size_b
        ):
            if jaccard_similarity(bag_a, bag_b) >= 0.8:
                min_label, max_label = sorted([clusters[id_a], clusters[id_b]])
                clusters = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in clusters.items()
                }
    return clusters


def apply_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "first, second",
    [
        ([1], [2]),
        ([5], [7]),
        ([300, 0, 9], [211, 4, 10]),
        ([1] * 40, [1] * 30 + [0] * 9 + [6]),
    ],
)
def test_signature_collision_rate_matches_weighted_jaccard(first, second):
    texts = [
        " ".join(
            f"w{trial}.{word_id}"
            for word_id, weight in enumerate(weights)
            for _ in range(weight)
        )
        for trial in range(150)
        for weights in (first, second)
    ]
    signatures = compute_signatures(shingle_bags(pa.array(texts), 1), 128)
    expected = jaccard_similarity(
        count_shingles(texts[0], 1), count_shingles(texts[1], 1)
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    variance = expected * (1 - expected) / 128
    assert abs(estimates.mean() - expected) < 4 * np.sqrt(variance / 150)
    assert 0.6 < estimates.var() / variance < 1.5


def test_signatures_are_independent_of_batching():
    texts = pa.array(["", "a " * 99, *(generate_text(n, 20 * n) for n in range(150))])
    batch_signatures = compute_signatures(shingle_bags(texts, 5), 64)
    for index in (0, 1, 3, 80, 151):
        single_signature = compute_signatures(
            shingle_bags(texts[index : index + 1], 5), 64
        )
        assert (single_signature == batch_signatures[index]).all()


@pytest.mark.parametrize("block_shingles", [400_000, 2_000])
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, at_scale, block_shingles
):
    base_text = generate_text(0, 150)
    passage = generate_text(1, 90)
    edit_chain = [generate_text(2, 120)]
    for step in range(12):
        edit_chain.append(apply_edits(edit_chain[-1], 2, step))
    variants = [apply_edits(base_text, 4 - n % 5, n) for n in range(120)]
    near_duplicates = [apply_edits(text, 1, -n) for n, text in enumerate(variants[:40])]
    overlapping_texts = [
        f"{generate_text(100 + n // 2, 25)} {passage} end{n}" for n in range(60)
    ]
    rows = list(
        enumerate(
            variants
            + near_duplicates
            + overlapping_texts
            + edit_chain[::-1]
            + [generate_text(n, 80) for n in range(9)]
        )
    )
    config = NearDedupConfig(block_shingles=block_shingles)
    result = cluster_near_duplicates(make_documents(spark, rows), config)
    assert dict(result.select("doc_id", "class_id").collect()) == brute_force_clusters(
        rows
    )


def test_similarity_is_weighted_and_threshold_is_inclusive(spark):
    texts = ["echo " * (count + 4) for count in (100, 80, 63, 10)]
    result = cluster_near_duplicates(make_documents(spark, texts)).select(
        "doc_id", "class_id"
    )
    assert dict(result.collect()) == {0: 0, 1: 0, 2: 2, 3: 3}


def test_preserves_columns_and_keeps_one_row_per_cluster_for_edge_cases(spark):
    rows = edge_case_rows() + [(2**41, apply_edits(generate_text(0, 60_000), 200, 0))]
    docs = with_conflicting_columns(make_documents(spark, rows))
    expected = brute_force_clusters(rows)
    result = cluster_near_duplicates(docs).collect()
    actual = Counter((row.doc_id, row.class_id) for row in result)
    assert actual == Counter((doc_id, expected[doc_id]) for doc_id, _ in rows)
    assert_columns_preserved(result, "class_id")

    deduplicated_rows = drop_near_duplicates(docs).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [*set(expected.values()), None]
    )
    assert_columns_preserved(deduplicated_rows)


@pytest.mark.parametrize("texts", [[], ["alone"]])
def test_handles_empty_and_single_document_input(spark, texts):
    assert drop_near_duplicates(make_documents(spark, texts)).count() == len(texts)
