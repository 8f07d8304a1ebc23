"""Streaming readers for incoming files."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.schemas import INVOICE_FEED

# Approximate micro-batch input size per cluster core when processing a backlog.
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def file_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that accepts files of any age. By default Spark skips old files."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    num_cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * num_cores)


@dataclass(frozen=True)
class Feed:
    """A streaming source of invoice lines, read from a Parquet directory or glob.

    By default there is no watermark and late lines are always accepted, so the state store keeps
    one small key per line, on disk and evenly distributed across the cluster. If the producer
    guarantees a maximum delay such as ``"90 days"``, set ``max_delay`` to add a watermark that
    lets Spark evict older keys and drop lines that arrive later than that.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    max_delay: str | None = None

    def lines(self, *columns: str) -> DataFrame:
        """Return a deduplicated stream with ``line_id``, ``posted_at`` and the given columns.

        Columns are selected up front because Spark cannot prune them through deduplication.
        """
        reader = file_reader(self.spark, self.files_per_batch).schema(INVOICE_FEED)
        raw_lines = reader.parquet(self.path).select("line_id", "posted_at", *columns)
        lines = _deduplicate_within_partitions(raw_lines)
        if self.max_delay is None:
            return lines.dropDuplicates(["line_id"])
        watermarked = lines.withWatermark("posted_at", self.max_delay)
        return watermarked.dropDuplicates(["line_id", "posted_at"])


def _deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch before the shuffle, so a hot ``line_id`` cannot cause skew.

    On a stream, ``dropDuplicates`` does no map-side aggregation.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["line_id"].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema)
