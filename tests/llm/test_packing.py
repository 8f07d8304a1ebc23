"""Test sequence packing against the tokenizers library and its plan against exhaustive search."""

import itertools
import math
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import packing
from tallyhouse.llm.bin_slack import minimum_slack_patterns
from tallyhouse.llm.queries import WORD_TOKENIZER_FILE
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_bin_contains_longest_remaining_item_with_minimum_slack(lengths):
    remaining = Counter(lengths)
    for counts, num_bins in minimum_slack_patterns(Counter(lengths), 20):
        for _ in range(num_bins):
            *others, longest = sorted(remaining.elements())
            subsets = (
                c
                for n in range(len(others) + 1)
                for c in itertools.combinations(others, n)
            )
            max_fill = (
                max(total for total in map(sum, subsets) if total + longest <= 20)
                + longest
            )
            assert (
                max(counts) == longest and sum(Counter(counts).elements()) == max_fill
            )
            remaining.subtract(counts)
    assert not any(remaining.values())


def test_plan_size_does_not_grow_with_corpus_size():
    rng = np.random.default_rng(0)
    histogram = {length: int(rng.integers(10**12) / length) for length in range(1, 513)}
    patterns = list(minimum_slack_patterns(histogram, 512))
    total_tokens = sum(length * count for length, count in histogram.items())
    assert len(patterns) < 3 * 512
    assert sum(pattern.windows for pattern in patterns) * 512 < 1.0001 * total_tokens


@pytest.fixture(scope="module")
def definition() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE).read_bytes()


@pytest.fixture(scope="module")
def encoders(definition):
    return packing.DocumentEncoder(
        definition, word_by_word=True
    ), Tokenizer.from_buffer(definition)


FRAGMENTS = [*" \n\v\x7f\x85.,!#'aZ1\u0301Σ", "'s", "'ll", "<|endoftext|>", "word"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_word_by_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference = encoders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected


@pytest.mark.parametrize(
    "tokenizer, word_by_word",
    [(WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_packs_every_token_of_edge_case_rows_exactly_once(
    spark, tokenizer, word_by_word
):
    rows = edge_case_rows() + [(100 + n, generate_text(n, 3 * n)) for n in range(60)]
    capacity = 300
    docs = with_conflicting_columns(make_documents(spark, rows))
    chunks_df = packing.tokenize_and_chunk(docs, tokenizer, 2, capacity, word_by_word)
    assigned_df = packing.assign_to_sequences(chunks_df, capacity)
    sequences = packing.assemble_sequences(assigned_df, 7, capacity).collect()

    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
    )
    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        ids = (*reference.encode(text or "", add_special_tokens=False).ids, 2)
        expected.update(
            (doc_id, start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )
    for sequence in sequences:
        ids, end = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for chunk in sequence.pieces:
            assert chunk.offset == end
            end += chunk.length
            actual[chunk.doc_id, chunk.start, tuple(ids[chunk.offset : end])] += 1
        assert end == sequence.n_tokens <= capacity
        assert ids[end:] == [7] * (0 if end.bit_count() == 1 else capacity - end)
    assert actual == expected
    min_sequences = math.ceil(
        sum(sequence.n_tokens for sequence in sequences) / capacity
    )
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert len(sequences) <= 1.01 * min_sequences


def test_assignments_are_independent_of_partitioning(spark, at_scale):
    chunks_df = spark.range(600).selectExpr(
        "id % 400 AS doc_id", "IF(id % 2 = 0, 9, id % 50) length"
    )
    first, second = (
        packing.assign_to_sequences(chunks_df.repartition(n), 64).collect()
        for n in (1, 7)
    )
    assert sorted(first) == sorted(second)
    assert len({(row.sequence_id, row.offset) for row in first}) == 600


def test_rejects_oversized_chunks(spark):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        packing.assign_to_sequences(spark.range(1, 10).toDF("length"), 8)


def test_empty_input_produces_no_sequences(spark):
    chunks_df = packing.tokenize_and_chunk(
        make_documents(spark, []), WORD_TOKENIZER_FILE, 2
    )
    assert (
        packing.assemble_sequences(packing.assign_to_sequences(chunks_df), 0).collect()
        == []
    )
