"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns. ``sf_dir`` is a data directory containing the
``documents`` and ``labels`` tables. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm import quality, queries, toxicity
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.substring_dedup import remove_repeats
from tallyhouse.sources.scratch import new_location, scratch_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as non-prose by an unsupervised model fitted to ``docs``.

    Null, empty and blank texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return quality.drop_low_quality(docs, quality.train(docs))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates, and all rows with null ``doc_id``."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages and recompute ``n_chars``. No rows are dropped."""
    deduplicated = remove_repeats(docs, queries.MIN_REPEAT_WORDS, report=False)
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its sequence position. Null text counts as empty."""
    return queries.packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_dedup", keep_one_per_class),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    output_path = new_location(spark, "packed")
    with scratch_tables(spark, "corpus") as store:
        for _, stage in STAGES[:-1]:
            docs = store(stage(spark, docs, sf_dir))
        STAGES[-1][1](spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)
