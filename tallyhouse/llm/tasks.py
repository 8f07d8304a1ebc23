"""Helpers for running this package's vectorised code in Spark tasks on bounded-size slices."""

import io
import math
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

import tallyhouse
from tallyhouse.llm.arrays import run_offsets
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.files import Folder, unique_name
from tallyhouse.sources.scratch import shared_folder

# Limit the text per slice, since vectorised code needs tens of bytes of memory per input byte.
SLICE_BYTES = 1 << 20

# Per-row overhead added to the content size, so that slices of empty rows are also bounded.
ROW_BYTES = 64


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip, so executors can import it without installing it."""
    package_dir = Path(tallyhouse.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, shared_folder(spark))
    name = f"{unique_name(package_dir.name)}.zip"
    folder.write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.path_of(name))


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def iter_slices(
    array: pa.Array | pa.ChunkedArray, slice_size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Slice texts or lists into about ``slice_size`` bytes or items each, never splitting a row."""
    for chunk in getattr(array, "chunks", [array]):
        if pa.types.is_primitive(chunk.type):
            yield chunk
            continue
        length_fn = (
            pc.list_value_length if pa.types.is_nested(chunk.type) else pc.binary_length
        )
        row_sizes = (
            length_fn(chunk).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
        )
        bounds = run_offsets((np.cumsum(row_sizes) - row_sizes) // slice_size)
        yield from (chunk[start:end] for start, end in zip(bounds[:-1], bounds[1:]))


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[pa.Table]:
    """Rebatch input sorted by integer keys into small tables without splitting any group."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        rows_per_slice = max(len(batch) * SLICE_BYTES // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), rows_per_slice):
            rows = batch[start : start + rows_per_slice]
            last_group_start = run_offsets(*(rows[key].to_numpy() for key in keys))[-2]
            if last_group_start:
                yield pa.Table.from_batches([*buffered, rows[:last_group_start]])
                buffered = []
            buffered.append(rows[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], dict[str, np.ndarray | pa.Array]],
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to slices of ``input_col`` and add the columns in the DDL ``schema``.

    Only ``input_col`` leaves the JVM. Existing columns with the same names are replaced.
    """
    ship_library(df.sparkSession)

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, slice_size):
                yield pa.record_batch(compute(batch_slice)).to_struct_array()

    temp_col = unique_name("computed")
    computed_df = df.withColumn(temp_col, compute_udf(input_col))
    fields = {
        field: col(temp_col)[field]
        for field in computed_df.schema[temp_col].dataType.names
    }
    return computed_df.withColumns(fields).drop(temp_col)


def get_partition_count(
    spark: SparkSession, total_size: int | None, partition_size: int
) -> int:
    """Return the partition count for ``partition_size``, at least the shuffle partition count."""
    return max(shuffle_partitions(spark), math.ceil((total_size or 0) / partition_size))


def hash_partition_id(num_partitions: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a partition id in ``[0, num_partitions)`` that is stable across retries."""
    return pmod(xxhash64(*keys), num_partitions).cast("int")


def quoted(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
