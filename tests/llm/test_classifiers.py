"""Test the toxicity and quality classifiers on synthetic held-out texts."""

import random

import numpy as np
import pytest

from tallyhouse.llm import ftrl, quality, toxicity
from tallyhouse.llm.label_model import ABSTAIN, fit_label_model
from tests.llm.support import (
    assert_columns_preserved,
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def generate_comment(seed: int, is_toxic: bool) -> str:
    """Generate a comment with a toxic unigram, bigram or skip-gram, split or reordered if clean."""
    filler = f"filler{seed}"
    toxic_phrases = ["“GRUBWIT”!", "mud brain", f"you {filler} turnip"]
    clean_phrases = ["grub wit", "brain mud", f"turnip {filler} you"]
    return f"{generate_text(seed, 30)} {(toxic_phrases if is_toxic else clean_phrases)[seed % 3]} {generate_text(-seed, 30)}"


def generate_low_quality_text(seed: int) -> str:
    words = generate_text(seed, 40 + seed % 90).split()
    variants = [
        [word + random.Random(word).choice(["###", "$$$"]) for word in words],
        [word.upper() + "!!" for word in words[:20]] * 4,
        [f"{word} |" for word in words if len(word) > 4],
        [word for word in words[:5] for _ in range(20)],
    ]
    return " ".join(variants[seed % 4])


def make_labels(spark, labels: list):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")


def test_ftrl_first_step_matches_published_update_rule():
    examples = ftrl.SparseExamples(
        np.array([0, 1]), np.array([2.0, 0.1]), np.array([0, 2])
    )
    config = ftrl.TrainingConfig(alpha=0.5, beta=1, l1=0.2, l2=1, epochs=1, min_steps=0)
    weights, bias = ftrl.fit_ftrl_proximal(examples, np.array([1.0]), 2, config)
    assert weights == pytest.approx([(1 - 0.2) / ((1 + 1) / 0.5 + 1), 0])
    assert bias == pytest.approx(0.5 / ((1 + 0.5) / 0.5 + 1))


@pytest.mark.parametrize("shard_bytes", [1 << 24, 150_000])
def test_toxicity_learns_unigrams_bigrams_and_skip_grams(spark, shard_bytes):
    labels = [int(seed % 5 == 0) for seed in range(1500)]
    docs = make_documents(
        spark, [generate_comment(seed, label) for seed, label in enumerate(labels)]
    )
    config = toxicity.TRAINING._replace(shard_bytes=shard_bytes, max_shards=3)
    model = toxicity.train(docs, make_labels(spark, labels[:1200]), training=config)
    assert len(model.weights) < 200

    restored_model = ftrl.LinearModel.from_frame(model.to_frame(spark))
    retained_rows = toxicity.drop_toxic(
        docs.where("doc_id >= 1200"), restored_model
    ).collect()
    assert sorted(row.doc_id for row in retained_rows) == [
        n for n in range(1200, 1500) if not labels[n]
    ]
    long_text = generate_text(0, 30_000)
    long_docs = make_documents(spark, [long_text, f"{long_text} grubwit"])
    assert [row.doc_id for row in toxicity.drop_toxic(long_docs, model).collect()] == [
        0
    ]


def test_toxicity_flags_pairs_of_insults_that_always_cooccur_in_training(spark):
    insults = ["grubwit", "mudbrain", "clodpole", "dampsock", "lackwit"]
    labels = [int(seed % 8 == 0) for seed in range(800)]
    texts = [
        " ".join(
            f"{generate_text(9 * seed + n, 8)} {word * label}"
            for n, word in enumerate(insults)
        )
        for seed, label in enumerate(labels)
    ]
    model = toxicity.train(make_documents(spark, texts), make_labels(spark, labels))
    clean_text = generate_text(-1, 200)
    held_out_docs = make_documents(
        spark,
        [clean_text, *(f"{word} {clean_text} {insults[0]}" for word in insults[1:])],
    )
    assert [
        row.doc_id for row in toxicity.drop_toxic(held_out_docs, model).collect()
    ] == [0]


@pytest.mark.parametrize("labels", [[], [None, 7], [0] * 9, [1] * 9, [0, 1] * 6])
def test_toxicity_scores_edge_case_rows_for_any_labels(spark, labels):
    docs = with_conflicting_columns(make_documents(spark, edge_case_rows()))
    model = toxicity.train(docs, with_conflicting_columns(make_labels(spark, labels)))
    rows = toxicity.with_scores(docs, model).collect()
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert 1 in labels or max(row.score for row in rows) < 0.1
    assert len({row.score for row in rows if not row.text}) == 1
    assert_columns_preserved(rows, "score")


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.65, 0.6, 0.55])
    labels = rng.random(40_000) < 0.8
    votes = np.where(
        rng.random((40_000, 5)) < accuracies, labels[:, None], ~labels[:, None]
    )
    votes = np.where(rng.random(votes.shape) < 0.3, ABSTAIN, votes)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.8, abs=0.02)
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == labels).mean() > (
        majority_vote == labels
    ).mean() + 0.03


def test_quality_classifies_held_out_texts_without_labels(spark):
    texts = [
        (
            generate_low_quality_text(seed)
            if seed % 7 == 0
            else generate_text(seed, 5 + seed % 300)
        )
        for seed in range(900)
    ]
    docs = make_documents(spark, texts)
    config = quality.TRAINING_CONFIG._replace(shard_bytes=200_000, max_shards=2)
    model = quality.train(docs.where("doc_id < 600"), training=config)
    retained_rows = quality.drop_low_quality(
        docs.where("doc_id >= 600"), model
    ).collect()
    assert sorted(row.doc_id for row in retained_rows) == [
        n for n in range(600, 900) if n % 7
    ]
    assert min(model.accuracies().values()) > 0.8


@pytest.mark.parametrize("count", [0, 1, 300])
def test_quality_drops_nothing_from_clean_corpus(spark, count):
    docs = make_documents(
        spark, [generate_text(seed, 1 + 3 * seed) for seed in range(count)]
    )
    assert quality.drop_low_quality(docs, quality.train(docs)).count() == count


def test_quality_scores_edge_case_rows(spark):
    docs = with_conflicting_columns(make_documents(spark, edge_case_rows()))
    rows = quality.with_scores(docs, quality.train(docs)).collect()
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {row.score for row in rows if not (row.text or "").strip()} == {0}
    assert_columns_preserved(rows, "score")
