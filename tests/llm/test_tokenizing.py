"""Test token counting, encoding and decoding against the sentencepiece library."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import merging, piece_codec
from tallyhouse.llm.arrays import Ragged
from tallyhouse.llm.piece_model import PieceModel
from tallyhouse.llm.queries import PIECE_MODEL_FILE
from tallyhouse.llm.token_counts import TokenCounter, count_tokens
from tallyhouse.llm.vocabulary import WordCache
from tests.llm.support import (
    assert_columns_preserved,
    make_documents,
    edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def serialized() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def library(serialized):
    return sentencepiece.SentencePieceProcessor(model_proto=serialized)


@pytest.fixture(scope="module")
def model(serialized) -> PieceModel:
    return PieceModel(serialized)


@pytest.fixture(scope="module")
def codec(model) -> piece_codec.PieceCodec:
    return piece_codec.PieceCodec(model)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text(" ▁aeinst\n.é語", max_size=400), min_size=1, max_size=6
    )
)
def test_encode_decode_and_count_match_sentencepiece(library, model, codec, texts):
    expected = library.encode(texts, add_bos=True, add_eos=True)
    ids = codec.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == expected
    assert codec.decode(ids).to_pylist() == library.decode(expected)
    assert (TokenCounter(model).count(pa.array(texts)) + 2).tolist() == list(
        map(len, expected)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.just(28705), min_size=1),
        min_size=1,
        max_size=4,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(library, codec, id_lists):
    decoded = codec.decode(Ragged.from_arrow(pa.array(id_lists), np.int64))
    assert decoded.to_pylist() == library.decode(id_lists)


def test_round_based_and_heap_merges_match_for_tied_and_unordered_ranks(monkeypatch):
    rng = random.Random(0)
    pairs = {
        (a, b): (rng.randrange(4), rng.randrange(6)) for a in range(6) for b in range(4)
    }
    words = [[rng.randrange(6) for _ in range(rng.randrange(30))] for _ in range(200)]
    ragged_words = Ragged.from_arrow(pa.array(words), np.int32)
    pair_table = merging.PairTable(pairs)
    round_based_result = merging.merge_words(ragged_words, pair_table).to_lists()
    monkeypatch.setattr(merging, "LONG_WORD", 0)
    assert (
        merging.merge_words(ragged_words, pair_table).to_lists() == round_based_result
    )


def test_full_cache_resets_without_changing_results():
    cache_misses = []

    def compute_lengths(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array([len(word) for word in words.to_pylist()], pa.int64())

    cache = WordCache(compute_lengths, capacity=50)
    for words in (["a", "bb", "a"], ["bb", "c" * 60], ["a"]):
        assert cache.results(pa.array(words)).to_pylist() == list(map(len, words))
    assert cache_misses == ["a", "bb", "c" * 60, "a"]


def test_rejects_unsupported_models(serialized):
    # Append a synthetic trainer spec to the real model to set its model type to unigram.
    with pytest.raises(ValueError, match="not a BPE model"):
        PieceModel(serialized + b"\x12\x02\x18\x01")
    with pytest.raises(ValueError):
        PieceModel(b'{"version": "1.0"}')


def test_counts_tokens_in_edge_case_rows(spark, library):
    docs = with_conflicting_columns(make_documents(spark, edge_case_rows()))
    rows = count_tokens(docs, PIECE_MODEL_FILE).collect()
    assert len(rows) == len(edge_case_rows())
    assert [row.n_tokens for row in rows] == [
        len(library.encode(row.text or "")) for row in rows
    ]
    assert_columns_preserved(rows, "n_tokens")


@pytest.mark.parametrize("packed", [False, True])
def test_encodes_and_decodes_edge_case_rows(spark, library, packed):
    docs = with_conflicting_columns(make_documents(spark, edge_case_rows()))
    encoded_df = piece_codec.encode(docs, PIECE_MODEL_FILE, marked=False, packed=packed)
    rows = piece_codec.decode(encoded_df, PIECE_MODEL_FILE).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist() if packed else row.ids
        assert ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")
    assert_columns_preserved(rows, "ids", "decoded")


def test_decode_handles_null_and_out_of_range_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([264, None, -3, 32000],)], "ids array<int>"
    )
    decoded = [
        row.decoded for row in piece_codec.decode(ids_df, PIECE_MODEL_FILE).collect()
    ]
    assert decoded == ["", "", "a" + "�" * 3]


def test_empty_input_produces_no_rows(spark):
    assert count_tokens(make_documents(spark, []), PIECE_MODEL_FILE).collect() == []
    assert (
        piece_codec.round_trip(make_documents(spark, []), PIECE_MODEL_FILE).collect()
        == []
    )
