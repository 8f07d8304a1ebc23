"""Run one corpus operator over Parquet files, and write its full output as Parquet."""

import argparse
import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import bit_sliced, nearest, packing, piece_codec, quality, toxicity
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.near_dedup import NearDedupConfig, drop_near_duplicates
from tallyhouse.llm.substring_dedup import remove_repeats
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.session import build_session


def _drop_toxic(
    docs: DataFrame, labels: str, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    model = toxicity.train(docs, docs.sparkSession.read.parquet(labels))
    return toxicity.drop_toxic(docs, model, threshold)


def _drop_low_quality(
    docs: DataFrame, threshold: float = quality.THRESHOLD
) -> DataFrame:
    return quality.drop_low_quality(docs, quality.train(docs), threshold)


def _drop_near_duplicates(docs: DataFrame, **settings: Any) -> DataFrame:
    return drop_near_duplicates(docs, NearDedupConfig(**settings))


def _pack(
    docs: DataFrame,
    pad_id: int,
    capacity: int = packing.SEQUENCE_CAPACITY,
    **tokenizing: Any
) -> DataFrame:
    chunks = packing.tokenize_and_chunk(docs, capacity=capacity, **tokenizing)
    return packing.assemble_sequences(
        packing.assign_to_sequences(chunks, capacity), pad_id, capacity
    )


def _top_k(rows: DataFrame, queries: str, **options: Any) -> DataFrame:
    queries_df = rows.sparkSession.read.parquet(queries)
    return bit_sliced.top_k(bit_sliced.build_index(rows), queries_df, **options)


def _nearest(rows: DataFrame, queries: str, **options: Any) -> DataFrame:
    queries_df = rows.sparkSession.read.parquet(queries)
    return nearest.nearest_neighbours(nearest.build_index(rows), queries_df, **options)


OPERATORS: dict[str, Callable[..., DataFrame]] = {
    "extract-text": extract_main_text,
    "drop-toxic": _drop_toxic,
    "drop-low-quality": _drop_low_quality,
    "drop-near-duplicates": _drop_near_duplicates,
    "remove-repeats": remove_repeats,
    "count-tokens": count_tokens,
    "encode": piece_codec.encode,
    "decode": piece_codec.decode,
    "pack": _pack,
    "top-k": _top_k,
    "nearest": _nearest,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description=__doc__
    )
    parser.add_argument("operator", choices=OPERATORS)
    parser.add_argument("input", help="Parquet files of pages, documents or vectors")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument(
        "--args", type=json.loads, default={}, help="its parameters as JSON"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    options = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(options.master)
    result = OPERATORS[options.operator](
        spark.read.parquet(options.input), **options.args
    )
    result.write.parquet(options.output)


if __name__ == "__main__":
    main()
