"""Tests for warehouse table writes, commit visibility and snapshot isolation."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import upper

from tallyhouse.sources import scratch
from tallyhouse.sources.warehouse import WriteConflictError, Warehouse
from tests.support import assert_same_rows, make_df, collect_rows


@pytest.fixture
def yearly(spark):
    return lambda *rows: make_df(spark, list(rows), "year int, label string")


def uri_to_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def test_replace_table_removes_previous_rows_and_partitions(warehouse, yearly):
    warehouse.replace_table("t", yearly((2022, "old"), (2023, "old")), split_by="year")
    new_df = yearly((2023, "new"), (None, "undated"))
    for _ in range(2):
        stored_df = warehouse.replace_table("t", new_df, split_by="year")
    assert stored_df.dtypes == new_df.dtypes
    assert_same_rows(warehouse.table("t"), new_df)


def test_replace_table_supports_self_referencing_query(warehouse, yearly):
    original_df = warehouse.replace_table("t", yearly((2022, "a")))
    warehouse.replace_table("t", original_df.withColumn("label", upper("label")))
    assert collect_rows(warehouse.table("t")) == [(2022, "A")]
    assert collect_rows(original_df) == [(2022, "a")]


def test_failed_transaction_commits_no_writes(warehouse, yearly):
    warehouse.replace_table("first", yearly((2022, "old")))
    with pytest.raises(ZeroDivisionError), warehouse.change() as change:
        change.replace("first", yearly((2022, "new")))
        change.replace("second", yearly((2022, "new")))
        raise ZeroDivisionError
    assert list(warehouse.snapshot().tables) == ["first"]
    assert collect_rows(warehouse.table("first")) == [(2022, "old")]


def test_partition_overwrite_leaves_other_partitions_untouched(warehouse, yearly):
    warehouse.replace_table(
        "t", yearly((2022, "old"), (2023, "old"), (None, "old")), "year"
    )
    old_snapshot = warehouse.snapshot()
    with warehouse.change() as change:
        change.replace_splits("t", yearly((2023, "new"), (2024, "new")), [2023, None])

    assert_same_rows(
        warehouse.table("t"), [(2022, "old"), (2023, "new"), (2024, "new")]
    )
    assert warehouse.snapshot().paths("t", [2022]) == old_snapshot.paths("t", [2022])
    assert sorted(warehouse.unused_folders()) == sorted(
        old_snapshot.paths("t", [2023, None])
    )


def test_vacuum_leaves_only_current_rows_in_table_directory(spark, warehouse, yearly):
    warehouse.replace_table("t", yearly((2021, "old"), (2022, "old")), "year")
    warehouse.replace_table("t", yearly((2022, "kept"), (2023, "old")), "year")
    with warehouse.change() as change:
        change.replace_splits("t", yearly((2023, "new")), [2023])

    assert len(warehouse.free_superseded(keep=1)) == 2
    assert len(warehouse.free_superseded()) == 1
    parquet_df = spark.read.parquet(warehouse.root.path_of("tables/t")).select(
        "year", "label"
    )
    assert_same_rows(parquet_df, [(2022, "kept"), (2023, "new")])
    assert warehouse.unused_folders() == []


def test_vacuum_deletes_only_superseded_writes_from_current_run(
    spark, warehouse, yearly, tmp_path
):
    Warehouse(spark, warehouse.root.path).replace_table("earlier", yearly((1, "a")))
    yearly((1, "a")).write.parquet(str(tmp_path / "outside"))
    with warehouse.draft().change() as draft:
        draft.replace("drafted", yearly((1, "a")))
    with warehouse.change() as change:
        change.attach("attached", str(tmp_path / "outside"), yearly().schema)
        change.tables.update(draft.tables)
    with warehouse.change() as pending_change:
        pending_change.replace("unfinished", yearly((1, "a")))
        files = set(tmp_path.rglob("*"))
        with warehouse.change() as change:
            change.drop("earlier", "attached", "drafted")
        assert warehouse.free_superseded() == []
    assert files <= set(tmp_path.rglob("*"))


def test_reading_partitions_of_unpartitioned_table_raises(warehouse, yearly):
    warehouse.replace_table("t", yearly((2022, "a")))
    with pytest.raises(ValueError, match="not split"):
        warehouse.snapshot().table("t", [2022])


def test_concurrent_writes_to_different_tables_both_commit(warehouse, yearly):
    with warehouse.change() as pending_change:
        pending_change.replace("slow", yearly((1, "a")))
        warehouse.replace_table("quick", yearly((2, "b")))
    assert set(warehouse.snapshot().tables) == {"slow", "quick"}


def test_transaction_fails_if_source_table_is_replaced_concurrently(warehouse, yearly):
    warehouse.replace_table("source", yearly((1, "a")))
    with pytest.raises(
        WriteConflictError, match="source"
    ), warehouse.change() as pending_change:
        pending_change.replace("derived", pending_change.table("source"))
        warehouse.replace_table("source", yearly((2, "b")))
    assert "derived" not in warehouse.snapshot()


def test_attached_files_are_read_in_place_and_never_modified(
    warehouse, yearly, tmp_path
):
    external_dir = tmp_path / "outside"
    yearly((1, "outside")).write.parquet(str(external_dir))
    files = set(external_dir.iterdir())
    with warehouse.change() as change:
        change.attach("t", str(external_dir), yearly().schema)
        change.append("t", yearly((2, "added")))
    assert_same_rows(warehouse.table("t"), [(1, "outside"), (2, "added")])
    assert set(external_dir.iterdir()) == files


def test_compaction_preserves_rows_and_reduces_file_count(warehouse, yearly):
    for label in "abc":
        with warehouse.change() as change:
            change.append("t", yearly((2022, label)), split_by="year")
    warehouse.compact("t")
    assert len(warehouse.table("t").inputFiles()) == 1
    assert_same_rows(warehouse.table("t"), [(2022, label) for label in "abc"])


def test_rejects_path_traversal_in_table_name(warehouse, yearly):
    with pytest.raises(ValueError, match="table name"):
        warehouse.replace_table("../elsewhere", yearly())


def test_scratch_tables_use_configured_directory_and_cleanup_keeps_other_files(
    spark, yearly, tmp_path
):
    scratch.shared_folder(spark)
    (tmp_path / "someone_elses").touch()
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        scratch.CHECKPOINT_SETTING: str(tmp_path),
    }
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    with scratch.scratch_tables(session, "test") as write_scratch_table:
        files = write_scratch_table(yearly((1, "a"))).inputFiles()
        assert all(uri_to_path(file).is_relative_to(tmp_path) for file in files)
    assert [path.name for path in tmp_path.iterdir()] == ["someone_elses"]


def test_cluster_requires_configured_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "a.setting.that.is.unset")
    with pytest.raises(RuntimeError, match="executors share"):
        scratch.shared_folder(spark)
