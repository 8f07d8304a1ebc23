"""Extraction from the archive table, which stores each received CSV export as one binary row."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
)

from tallyhouse.session import temporary_settings
from tallyhouse.sources.scratch import materialize

_WRITER_OPTIONS = {
    "maxRecordsPerFile": "1",
    # Each task commits its own files, so the driver does not have to rename them all.
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
}

# Spark's output file names contain the partition ID and a per-task file counter. With one row per
# file, monotonically_increasing_id() encodes the same pair: (partition ID << _ROW_BITS) + counter.
_FILE_NAME = r"/part-(\d+)-[^/]*-c(\d+)\.txt\z"
_ROW_BITS = 33


class UnpackedArchive(NamedTuple):
    """A ``folder`` with one file per export and a row ID (``_place``) to ``file_id`` mapping."""

    folder: str
    places: DataFrame

    def by_file_id(self, files: DataFrame) -> DataFrame:
        """Replace ``source_file`` with a leading ``file_id`` column in a per-file DataFrame."""
        part_id, seq = (
            regexp_extract("source_file", _FILE_NAME, n).cast("long") for n in (1, 2)
        )
        files_with_row_id = files.withColumn(
            "_place", shiftleft(part_id, _ROW_BITS) + seq
        )
        return self.places.join(files_with_row_id, "_place").drop(
            "_place", "source_file"
        )


def unpack_archive(archive: DataFrame, output_dir: str) -> UnpackedArchive:
    """Write each export in a stored archive to its own file in a new directory, without a shuffle.

    File contents are preserved byte for byte, except for an appended newline.
    """
    spark = archive.sparkSession
    # Both scans must use the same partitioning, even if the cluster is resized between them.
    scan_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    with temporary_settings(spark, scan_conf):
        contents = archive.select(col("csv_bytes").cast("string"))
        contents.write.options(**_WRITER_OPTIONS).text(output_dir, compression="none")
        row_ids = archive.select(
            "file_id", monotonically_increasing_id().alias("_place")
        )
        return UnpackedArchive(output_dir, materialize(row_ids))
