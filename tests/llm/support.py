"""Synthetic test corpora and shared test helpers."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score class_id n_tokens ids decoded n_words repeats start length offset sequence_id doc row "
    "shard size bag label leader class kept id vector dims block tile rank query_id a.b"
).split()

# Synthetic edge cases for tokenizers and word splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "tab\tline\nfeed\r\nvertical\vform\fend",
    "no break em\u0085next\x1cfile",
    "the ▁mark▁ itself",
    "<s>special</s> <unk> <0x41> <|endoftext|>x <|startoftext|>",
    "nul\x00byte 😀 🫠 � ǅ İstanbul ΟΔΟΣ é ́x",
    "日本語の文章には空白がありません。" * 40,
    "it's they'RE 12345 3.14!?",
    " " * 700 + "a" * 3000 + "ab" * 500,
]


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate synthetic sentences from a fixed vocabulary, favoring short words."""
    rng, words = random.Random(seed), []
    for _ in range(num_words):
        word_id = int(vocab_size ** rng.random())
        word = "".join(
            "ta ne ri so lu ka mo di pe gu".split()[int(d)] for d in str(word_id)
        )
        words.append(word + rng.choice(["."] + [","] + [""] * 12))
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows: list, num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs or texts keyed by their index."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    records = [
        (doc_id, text, None, "test", None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA).repartition(num_partitions)


def edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, a very long text, duplicate rows and keys, and null keys."""
    duplicate_row = (-5, generate_text(1, 60))
    extra_rows = [
        (2**40, generate_text(0, 60_000)),
        duplicate_row,
        duplicate_row,
        (-5, generate_text(2, 30)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *extra_rows,
        (None, generate_text(3, 40)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each conflicting column with the sentinel ``"mine"``, plus a mixed-type struct column."""
    mixed_struct = expr(
        "struct(TIMESTAMP'2020-01-01' AS t, map(1.5, X'FF') AS m, parse_json('1') AS v)"
    )
    return df.withColumns(
        {**dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")), "typed": mixed_struct}
    )


def assert_columns_preserved(rows: list, *overwritten: str) -> None:
    """Assert that names are unique and conflicting columns are unchanged, except ``overwritten``."""
    assert rows and len(set(rows[0].__fields__)) == len(rows[0])
    preserved_columns = set(CONFLICTING_COLUMN_NAMES) - set(overwritten)
    assert {row[name] for row in rows for name in preserved_columns} == {"mine"}
