"""Test substring deduplication against a brute-force reference that stores every window."""

import random
from collections import Counter

import pytest

from tallyhouse.llm.substring_dedup import remove_repeats
from tests.llm.support import (
    assert_columns_preserved,
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_deduplicate(rows: list[tuple], window: int) -> list[tuple]:
    """Return each row's document ID, original word count and words left after deduplication."""
    seen, results = set(), []
    encoded = ((doc_id, (text or "").encode()) for doc_id, text in rows)
    for doc_id, text in sorted(
        encoded, key=lambda row: (row[0] is None, row[0] or 0, row[1])
    ):
        words, duplicate_positions = tuple(text.split()), set()
        for start in range(len(words) - window + 1):
            if words[start : start + window] in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(words[start : start + window])
        results.append(
            (
                doc_id,
                len(words),
                tuple(w for n, w in enumerate(words) if n not in duplicate_positions),
            )
        )
    return results


def assert_equals_brute_force(result: list, rows: list[tuple], window: int) -> None:
    actual = [
        (row.doc_id, row.n_words, tuple((row.text or "").encode().split()))
        for row in result
    ]
    assert Counter(actual) == Counter(brute_force_deduplicate(rows, window))
    for row, (_, num_words, retained_words) in zip(result, actual):
        assert (
            row.n_removed
            == num_words - len(retained_words)
            == sum(span.length for span in row.repeats)
        )
        assert all(
            a.start + a.length < b.start for a, b in zip(row.repeats, row.repeats[1:])
        )


@pytest.mark.parametrize("window", [1, 2, 7, 12])
def test_matches_brute_force_on_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices(["a", "b"], k=rng.randrange(40))) for _ in range(120)]
    result = remove_repeats(
        make_documents(spark, texts), window, shard_bytes=2000
    ).collect()
    assert_equals_brute_force(result, list(enumerate(texts)), window)


def test_detects_repeats_of_at_least_twenty_words_at_any_offset(spark):
    def make_words(prefix: str, count: int) -> list[str]:
        return [f"{prefix}-{n}" for n in range(count)]

    rows = []
    for length in (19, 20, 21, 55):
        for source_offset in range(11):
            for offset in (source_offset, 0, 3, 9):
                unique_word = f"own{len(rows)}"
                passage = make_words(f"shared{length}.{source_offset}", length)
                text = " ".join(
                    make_words(unique_word, offset)
                    + passage
                    + [unique_word] * (offset % 2)
                )
                rows.append((len(rows), text))
    result = remove_repeats(make_documents(spark, rows)).collect()
    assert_equals_brute_force(result, rows, 20)
    assert Counter(row.n_removed for row in result) == {0: 77, 20: 33, 21: 33, 55: 33}


def test_matches_brute_force_on_edge_cases_and_many_duplicates(spark, at_scale):
    rows = (
        edge_case_rows()
        + [(100 + n, generate_text(7, 50)) for n in range(200)]
        + [(99, "echo " * 500)]
    )
    result = remove_repeats(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    assert_equals_brute_force(result, rows, 20)
    assert_columns_preserved(result, "n_words", "repeats")
    assert {(row.doc_id, row.text) for row in result if not row.n_removed} <= set(rows)


def test_null_keys_avoid_partition_skew_and_keep_shared_passage_once(spark):
    docs = make_documents(
        spark, [(None, f"own{n} {generate_text(0, 30)}") for n in range(300)]
    )
    texts_with_passage = set()
    for shard_bytes in (5_000, 50_000):
        result = remove_repeats(docs, shard_bytes=shard_bytes)
        result = result.selectExpr("*", "spark_partition_id()")
        rows = result.collect()
        assert max(Counter(row[-1] for row in rows).values()) < 120
        texts_with_passage |= {row.text for row in rows if row.n_removed != 30}
    assert len(texts_with_passage) == 1


def test_removing_spans_preserves_remaining_whitespace(spark):
    texts = ["a b c", "x\n\na  b\tc y\n", " w a b c\n", "a b c\nz", "a b c"]
    result = remove_repeats(make_documents(spark, texts), 3).orderBy("doc_id").collect()
    assert [row.text for row in result] == ["a b c", "x\n\ny\n", " w\n", "z", ""]
    assert [tuple(row.repeats[0]) for row in result[1:]] == [
        (1, 3),
        (1, 3),
        (0, 3),
        (0, 3),
    ]


def test_texts_are_shuffled_once(spark):
    result = remove_repeats(make_documents(spark, [generate_text(0, 50)] * 2))
    result.collect()
    plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert plan.count("ReusedExchange [shard") == 2


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_null_or_empty_texts(spark, texts):
    rows = remove_repeats(make_documents(spark, texts)).collect()
    assert [row.n_words for row in rows] == [0] * len(texts)


def test_handles_more_shards_than_tasks(spark):
    texts = [
        f"{generate_text(seed, 30)} {generate_text(100 + seed % 7, 25)}"
        for seed in range(60)
    ]
    deduplicated_df = remove_repeats(
        make_documents(spark, texts), shard_bytes=1000, max_tasks=2
    )
    rows = deduplicated_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert {row.task for row in rows} == {0, 1}
    assert sum(row.n_removed >= 25 for row in rows) == 53
    assert_equals_brute_force(rows, list(enumerate(texts)), 20)
