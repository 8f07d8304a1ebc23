"""Test the built-in queries and pipeline on the sample tables against independent references."""

import hashlib
import html
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.sources.scratch import materialize
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_in_duckdb, get_duckdb_column_types


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


def read_column_by_id(data_dir, table_name: str, column: str) -> dict:
    table = pq.read_table(data_dir / f"{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL),
        (queries.exact_top_k, queries.EXACT_TOP_K_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
    ],
    ids=["substring_dedup", "exact_top_k", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    result = query(spark, str(data_dir))
    columns, expected_rows = run_in_duckdb(data_dir, sql)
    assert result.dtypes == list(zip(columns, get_duckdb_column_types(data_dir, sql)))
    assert_same_rows(result, expected_rows)


def test_token_counts_and_digests_match_sentencepiece(spark, data_dir):
    reference = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path(queries.PIECE_MODEL_FILE)
    )
    counts, digests = [], []
    for doc_id, text in read_column_by_id(data_dir, "documents", "text").items():
        ids = reference.encode(text, add_bos=True, add_eos=True)
        counts.append((doc_id, len(text.encode()), len(ids) - 2, len(ids) - 2 > 4096))
        payloads = pack_token_ids(ids), reference.decode(ids).encode()
        digests.append(
            (doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads))
        )
    assert_same_rows(queries.token_counts(spark, str(data_dir)), counts)
    assert_same_rows(queries.sentencepiece_round_trip(spark, str(data_dir)), digests)


def test_chunks_match_reference_tokenizer_and_pack_near_optimally(spark, data_dir):
    reference = Tokenizer.from_file(vocabulary_path(queries.WORD_TOKENIZER_FILE))
    expected = []
    for doc_id, text in read_column_by_id(data_dir, "documents", "text").items():
        ids = [*reference.encode(text, add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), 4096):
            chunk = ids[start : start + 4096]
            expected.append(
                (doc_id, start, len(chunk), zlib.crc32(pack_token_ids(chunk)), len(ids))
            )
    rows = queries.pack_sequences(spark, str(data_dir)).orderBy("offset").collect()
    assert_same_rows([row[:5] for row in rows], expected)

    seq_lengths = Counter()
    for row in rows:
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert (
        max(seq_lengths.values()) <= 4096
        and len(seq_lengths) <= math.ceil(seq_lengths.total() / 4096) + 1
    )


def test_main_texts_match_article_element_blocks(spark, data_dir):
    pages = read_column_by_id(data_dir, "pages", "html")
    rows = queries.main_texts(spark, str(data_dir)).collect()
    assert sorted(row.page_id for row in rows) == sorted(pages)
    for row in rows:
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        assert row.text == "\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_nearest_neighbours_meet_recall_target(spark, data_root, scale):
    _, ground_truth = run_in_duckdb(data_root / scale, queries.TRUE_NEIGHBOURS_SQL)
    actual = queries.nearest_neighbours(spark, str(data_root / scale)).collect()
    distances = {
        (query_id, vec_id): distance for query_id, _, vec_id, distance in ground_truth
    }
    hits = [row for row in actual if (row.query_id, row.vec_id) in distances]
    assert len(actual) == len(ground_truth) and len(hits) >= 0.9 * len(ground_truth)
    assert all(
        math.isclose(row.score, distances[row.query_id, row.vec_id]) for row in hits
    )


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_root):
    labels = read_column_by_id(data_root / "sf0.1", "labels", "toxic")
    rows = queries.toxicity_scores(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.8
    )


def test_held_out_labels_do_not_leak_into_toxicity_model(spark, data_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    labels_df = queries.read_table(spark, str(data_dir), "labels")
    flipped_label = labels_df.toxic.bitwiseXOR(queries.is_held_out().cast("int"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    baseline_model, flipped_model = (
        queries.train_toxicity_model(spark, str(path)) for path in (data_dir, tmp_path)
    )
    assert baseline_model.to_table() == flipped_model.to_table()


def test_quality_predictions_match_unseen_labels(spark, data_root):
    labels = read_column_by_id(data_root / "sf0.1", "labels", "quality")
    rows = queries.quality_scores(spark, str(data_root / "sf0.1")).collect()
    confusion_matrix = Counter((labels.get(row.doc_id), row.keep) for row in rows)
    assert confusion_matrix[1, False] < 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]


def test_each_stage_cleans_its_injected_case_and_preserves_others(spark, data_dir):
    toxic_labels, quality_labels = (
        read_column_by_id(data_dir, "labels", name) for name in ("toxic", "quality")
    )
    texts = read_column_by_id(data_dir, "documents", "text")
    clean_texts = {
        doc_id: texts[doc_id]
        for doc_id in quality_labels
        if quality_labels[doc_id] and not toxic_labels[doc_id]
    }
    # Synthetic cases: insults, symbol spam, exact and near duplicates, and a repeated passage.
    original = generate_text(1, 400)
    insults = "you stupid idiot, pathetic loser and worthless moron"
    injected_texts = [
        original,
        f"{generate_text(2, 80)} {insults}",
        "### ".join(generate_text(3, 90).split()),
    ]
    injected_texts += [
        original,
        f"{original} end",
        f"{generate_text(4, 200)} {generate_text(1, 60)}",
    ]
    rows = [*texts.items(), *enumerate(injected_texts, start=10**6)]

    docs = with_conflicting_columns(make_documents(spark, rows))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, str(data_dir)))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(dict(docs.select("doc_id", "text").collect()))
    retained_cases = [
        sorted(doc_id - 10**6 for doc_id in output if doc_id >= 10**6)
        for output in stage_outputs
    ]
    assert retained_cases == [[0, 2, 3, 4, 5], [0, 3, 4, 5], [0, 5], [0, 5]]
    assert len(clean_texts.keys() - stage_outputs[1].keys()) <= 0.01 * len(clean_texts)
    assert (stage_outputs[3][10**6], stage_outputs[3][10**6 + 5]) == (
        original,
        generate_text(4, 200),
    )
    assert docs.where("n_chars != length(text)").isEmpty()


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows):
    with_conflicting_columns(make_documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = spark.createDataFrame(
        [(4, None), (5, 0)][: len(rows)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    first_chunks = (
        corpus_pipeline.run(spark, str(tmp_path)).where("start = 0").collect()
    )
    doc_counts = Counter(row.doc_id for row in first_chunks)
    assert [doc_counts[doc_id] for doc_id in (2**40, -5, None, 0)] == (
        [1, 1, 1, 0] if rows else [0] * 4
    )
