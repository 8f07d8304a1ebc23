"""Tests that partitioned tables are written with concurrent file writers instead of a sort."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest
from pyspark.sql import DataFrameWriter
from tallyhouse.session import temporary_settings
from tests.support import assert_same_rows, make_df

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def open_files(spark, monkeypatch) -> dict[str, int]:
    """Record the per-task file writer limit of the latest write, keyed by partition column."""
    limits = {}
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        limits[options.get("partitionBy")] = int(spark.conf.get(MAX_FILE_WRITERS_KEY))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return limits


def make_mixed_years_df(spark, num_years: int):
    rows = [(2000 + n % num_years if n % 7 else None, n) for n in range(200)]
    return make_df(spark, rows, "year int, n int")


def test_write_with_few_partitions_avoids_sort(spark, warehouse, open_files):
    df = make_mixed_years_df(spark, 4)
    assert_same_rows(warehouse.replace_table("t", df, "year"), df)
    assert open_files["year"] > 5
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None


def test_writes_all_rows_when_partitions_exceed_session_writer_limit(
    spark, warehouse, open_files
):
    df = make_mixed_years_df(spark, 12)
    with temporary_settings(spark, {MAX_FILE_WRITERS_KEY: "3"}):
        assert_same_rows(warehouse.replace_table("t", df, "year"), df)
        assert (open_files["year"], spark.conf.get(MAX_FILE_WRITERS_KEY)) == (3, "3")


def test_failed_write_preserves_writer_limit_for_concurrent_write(
    spark, warehouse, monkeypatch
):
    df = make_mixed_years_df(spark, 3)
    original_parquet = DataFrameWriter.parquet
    first_started, second_started = Event(), Event()

    def simulate_concurrent_writes(writer, path, **options):
        if "/tables/first/" in path:
            first_started.set()
            second_started.wait(60)
            raise OSError("A failure made up for the test")
        second_started.set()
        assert isinstance(first_future.exception(60), OSError)
        assert int(spark.conf.get(MAX_FILE_WRITERS_KEY)) > 4
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", simulate_concurrent_writes)
    with ThreadPoolExecutor() as pool:
        first_future = pool.submit(warehouse.replace_table, "first", df, "year")
        assert first_started.wait(60)
        assert_same_rows(warehouse.replace_table("second", df, "year"), df)
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None
