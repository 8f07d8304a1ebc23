"""Intermediate results, stored in ``spark.checkpoint.dir`` so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local
from tallyhouse.sources.files import TemporaryFolder, unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]

_SETUP_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch directory shared by all nodes in the cluster.

    If none is configured, a local session uses a temporary directory that is deleted on exit.
    That fallback would lose data on a cluster, so the setting is required there.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = sc.getCheckpointDir()
        scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if not scratch_dir:
            if not is_local(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            scratch_dir = tempfile.mkdtemp(prefix="tallyhouse-")
            atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
        if checkpoint_dir is None:
            sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_location(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path for output that must stay readable after a job returns."""
    return f"{shared_folder(spark)}/{unique_name(label)}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to temporary Parquet files and reads it back.

    The files are deleted when the ``with`` block exits. Parquet is slower to write than a
    checkpoint, but is smaller, supports column pruning, and reports its actual size instead of an
    inherited estimate. This pays off for large DataFrames and iterative algorithms.
    """
    with TemporaryFolder(spark, shared_folder(spark), label) as temp_dir:

        def store(frame: DataFrame) -> DataFrame:
            path = temp_dir.path_of(unique_name("table"))
            frame.write.parquet(path)
            return spark.read.schema(frame.schema).parquet(path)

        yield store
