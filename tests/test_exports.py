"""Loading CSV exports. The damaged records here are made up for the tests."""

from dataclasses import replace

import pytest

from tallyhouse import schemas
from tallyhouse.analytics.audits import audit_load_counts
from tallyhouse.session import temporary_settings
from tallyhouse.sources.archive import unpack_archive
from tests.support import (
    make_df,
    recorded_plans,
    collect_rows,
)


def to_expected_csv_rows(lines: list[dict]) -> list[tuple]:
    """Convert lines to tuples with empty strings as null, since CSV cannot distinguish them."""
    columns = schemas.LINE_COLUMNS
    return [
        tuple(None if row[name] == "" else row[name] for name in columns)
        for row in lines
    ]


def test_unpack_archive_preserves_content_and_ids_in_flat_directory_without_shuffle(
    spark, tmp_path
):
    contents = {-5: bytes(range(256)), **{n * 7 % 31: b"x" * n for n in range(30)}}
    rows = [(file_id, "x.csv", content) for file_id, content in contents.items()]
    make_df(spark, rows, schemas.INVOICE_FILES).repartition(5).write.parquet(
        f"{tmp_path}/archive"
    )
    with recorded_plans() as plans:
        unpacked = unpack_archive(
            spark.read.parquet(f"{tmp_path}/archive"), f"{tmp_path}/files"
        )
    assert plans and not any("Exchange" in plan for _, plan in plans)

    assert all(path.is_file() for path in (tmp_path / "files").iterdir())
    part_files = [
        (str(path), path.read_bytes()) for path in tmp_path.glob("files/part-*")
    ]
    files_df = unpacked.by_file_id(
        make_df(spark, part_files, "source_file string, content binary")
    )
    assert dict(collect_rows(files_df)) == {
        key: value + b"\n" for key, value in contents.items()
    }
