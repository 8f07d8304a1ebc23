"""Substring deduplication using fixed-block anchors.

Each document is split into non-overlapping blocks of half the window size, so every window contains
a complete block. The blocks are indexed and probed with every rolling window of the same size, and
hits are extended to maximal repeats; see ``anchors`` for the individual steps. The texts are
shuffled once, into shards that fit in a task, and later stages shuffle only hashes.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm.anchors import MESSAGE_SCHEMA, AnchorSearch
from tallyhouse.llm.arrays import Ragged, concat_ranges
from tallyhouse.llm.tasks import ROW_BYTES, get_partition_count, quoted, ship_library
from tallyhouse.llm.words import Words

# A task holds one shard in memory at a time, plus hashes of up to tens of times its size.
SHARD_BYTES = 8 << 20

# Spark tracks a shuffle block for each pair of tasks, so the task count is capped. Above the cap,
# a task processes several shards sequentially.
MAX_TASKS = 1 << 15

_RESULT_SCHEMA = "n_words long, n_removed long, repeats array<struct<start: long, length: long>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    window: int = 20,
    key: str = "doc_id",
    text: str = "text",
    report: bool = True,
    shard_bytes: int = SHARD_BYTES,
    max_tasks: int = MAX_TASKS,
) -> DataFrame:
    """Remove every word covered by a span of ``window`` words that has an earlier occurrence.

    Words are split on ASCII whitespace and compared exactly. An occurrence is earlier if it has a
    smaller integer ``key`` or starts earlier in the same text; spans are matched against the
    original input. Duplicates are removed from ``text``, which is otherwise unchanged. ``report``
    adds ``n_words``, ``n_removed`` and ``repeats`` (the ``start`` and ``length`` in words of each
    removed span), replacing any existing columns with those names.

    All rows and other columns are preserved. A null text stays null and has no words; a fully
    duplicated text becomes blank. Null keys sort last. Ties on the key are broken by a hash of the
    text, and the second of two identical rows is a duplicate. Empty input gives empty output.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    spark = docs.sparkSession
    ship_library(spark)
    text_bytes = coalesce(col(text).cast("binary"), lit(b""))
    (total_bytes,) = docs.agg(F.sum(length(text_bytes) + ROW_BYTES)).first()
    search = AnchorSearch(window, get_partition_count(spark, total_bytes, shard_bytes))
    num_tasks = min(search.shards, max_tasks)

    sort_key = coalesce(col(key).cast("long"), lit(np.iinfo(np.int64).max))
    # The text is sent separately as bytes, so the row struct only needs its null flag.
    row_fields = (
        isnull(text) if name == text else quoted(name) for name in docs.columns
    )
    row = struct(*(column.alias(f"c{i}") for i, column in enumerate(row_fields)))
    # Shard by ranges of the tiebreaker hash, so rows that share a key are also evenly distributed.
    tiebreaker = shiftrightunsigned(xxhash64(sort_key, text_bytes), 32)
    shard_id = shiftright(tiebreaker * search.shards, 32).cast("int")
    shards = docs.select(shard_id, sort_key, tiebreaker, text_bytes, row).toDF(
        "shard", "doc", "tie", "text", "row"
    )
    shards = shards.repartitionById(num_tasks, "shard")

    # Timestamps arrive tagged with the session time zone, but must be returned tagged as UTC.
    row_type = to_arrow_type(shards.schema["row"].dataType)

    def group_by_recipient(messages: DataFrame):
        return messages.repartitionById(num_tasks, "recipient").groupBy("recipient")

    def cogroup_with_shards(
        messages: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        return (
            shards.groupBy("shard")
            .cogroup(group_by_recipient(messages))
            .applyInArrow(func, schema)
        )

    def send_probes(rows: pa.Table) -> pa.Table:
        return search.send_probes(rows["shard"][0].as_py(), rows["text"])

    def extend_hits(rows: pa.Table, messages: pa.Table) -> pa.Table:
        rows = _sort_shard(rows)
        shard_id = rows["shard"][0].as_py()
        return search.extend_hits(
            shard_id, rows["text"], rows["doc"].to_numpy(), messages
        )

    def deduplicate_shard(rows: pa.Table, messages: pa.Table) -> pa.Table:
        rows = _sort_shard(rows)
        tables = [
            _remove_duplicate_spans(*repeats)
            for repeats in search.maximal_repeats(rows["text"], messages)
        ]
        return pa.concat_tables(tables).append_column("row", rows["row"].cast(row_type))

    probes = shards.groupBy("shard").applyInArrow(send_probes, MESSAGE_SCHEMA)
    hits = group_by_recipient(probes).applyInArrow(
        lambda messages: search.match_probes(messages), MESSAGE_SCHEMA
    )
    spans = cogroup_with_shards(hits, extend_hits, MESSAGE_SCHEMA)
    duplicates = group_by_recipient(spans).applyInArrow(
        lambda messages: search.match_spans(messages), MESSAGE_SCHEMA
    )
    result = cogroup_with_shards(
        duplicates,
        deduplicate_shard,
        StructType.fromDDL(_RESULT_SCHEMA).add(shards.schema["row"]),
    )

    report_cols = ("n_words", "n_removed", "repeats") if report else ()
    columns = {name: col("row")[f"c{i}"] for i, name in enumerate(docs.columns)}
    columns[text] = when(~columns[text], col("kept").cast("string"))
    doc_cols = (
        column.alias(name)
        for name, column in columns.items()
        if name.lower() not in report_cols
    )
    return result.select(*doc_cols, *report_cols)


def _sort_shard(rows: pa.Table) -> pa.Table:
    """Sort a shard deterministically, so word indices are stable across steps and retries."""
    return rows.sort_by(
        [(name, "ascending") for name in ("doc", "tie", "text")]
    ).combine_chunks()


def _remove_duplicate_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Remove each span and its trailing whitespace (leading whitespace at the end of a text)."""
    doc_idx = np.searchsorted(words.offsets, starts, "right") - 1
    span_offsets = np.searchsorted(starts, words.offsets)
    is_prefix = starts == words.offsets[doc_idx]
    is_suffix = ends == words.offsets[doc_idx + 1]
    byte_starts = np.where(
        is_suffix & ~is_prefix, words.ends[starts - 1], words.starts[starts]
    )
    byte_ends = np.where(
        is_suffix, words.ends[ends - 1], words.starts[ends - is_suffix]
    )
    keep_mask = np.ones(len(words.text.values), bool)
    keep_mask[concat_ranges(byte_starts, byte_ends - byte_starts)] = False

    repeats = pa.record_batch(
        {"start": starts - words.offsets[doc_idx], "length": ends - starts}
    )
    return pa.table(
        {
            "n_words": np.diff(words.offsets),
            "n_removed": Ragged(ends - starts, span_offsets).sums(),
            "repeats": Ragged(repeats.to_struct_array(), span_offsets).to_lists(),
            "kept": words.text.where(keep_mask).to_binary(),
        }
    )
