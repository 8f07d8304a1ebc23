"""Partitioned Parquet writes that avoid holding all of a task's rows in memory.

By default each task sorts its rows by the partition column so that only one file is open at a time.
Here it uses concurrent writers, one per partition, and writes rows as they arrive. A task only
falls back to sorting its remaining rows if it needs more writers than fit in its heap.
"""

import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import heap_per_task, temporary_settings

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# An open file buffers a row group and a dictionary per column, and Spark cannot spill either.
_ROW_GROUP_BYTES = 16 * 1024**2
_DICTIONARY_BYTES = 512 * 1024
_HEAP_PER_OPEN_FILE = 24 * 1024**2
_MIN_OPEN_FILES = 6


class _OpenFileLimit:
    """Keeps the open file limit set until all concurrent writes have finished.

    The setting is session-wide, and a write fails if it changes between planning and execution.
    """

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._writes = 0
        self._settings = ExitStack()

    @contextmanager
    def allowed(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            if spark.conf.get(OPEN_FILES_SETTING, None) is None:
                max_files = str(
                    max(heap_per_task(spark) // _HEAP_PER_OPEN_FILE, _MIN_OPEN_FILES)
                )
                self._settings.enter_context(
                    temporary_settings(spark, {OPEN_FILES_SETTING: max_files})
                )
            self._writes += 1
        try:
            yield
        finally:
            with self._lock:
                self._writes -= 1
                if not self._writes:
                    self._settings.close()


_OPEN_FILE_LIMIT = _OpenFileLimit()


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write partitioned Parquet to a new path, respecting any open file limit on the session."""
    parquet_options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.dictionary.page.size": _DICTIONARY_BYTES,
    }
    with _OPEN_FILE_LIMIT.allowed(df.sparkSession):
        df.write.options(**parquet_options).parquet(path, partitionBy=partition_col)
