"""Transactional table storage: Parquet directories tracked by a versioned manifest.

Spark's overwrite mode clears a directory before writing, so a failure loses the table, and readers
can see new dimensions with a stale fact table. Here every write goes to a new directory and only
becomes visible once a new manifest references it::

    <location>/tables/<table>/write=<id>/[<column>=<value>/]part-*.parquet
    <location>/manifests/published/<version>.json

``Warehouse.free_superseded`` deletes data that the same run wrote and later replaced. Nothing else
is ever deleted; ``Warehouse.unused_folders`` lists orphans from earlier runs for a retention job.
"""

from __future__ import annotations

import copy
import json
import re
import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import opening_files
from tallyhouse.sources.files import Folder, ManagedFolders
from tallyhouse.sources.writers import write_partitioned

# A value of a table's integer partition column.
PartitionValue = int | None

_PUBLISHED = "published"
_DRAFT = "draft"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Serialize commits across threads, since some file systems let a rename overwrite its target.
_COMMIT_LOCK = threading.Lock()


class WriteConflictError(RuntimeError):
    """Raised when a concurrent writer modified a table that this transaction read or wrote."""


@dataclass(frozen=True)
class StoredTable:
    """A table's entry in the manifest.

    ``folders`` are relative to the warehouse location; ``attached`` is an external path.
    """

    schema: dict
    folders: list[str]
    split_by: str | None = None
    attached: str | None = None

    def folders_of(self, splits: Iterable[PartitionValue]) -> list[str]:
        """Return the directories for the given values of the ``split_by`` partition column."""
        dir_names = {
            f"{self.split_by}={_NULL_PARTITION if value is None else value}"
            for value in splits
        }
        if dir_names and self.split_by is None:
            raise ValueError(
                "This table is not split, so it can only be used as a whole"
            )
        return [
            folder for folder in self.folders if folder.rpartition("/")[2] in dir_names
        ]


class Snapshot:
    """A view of the warehouse at one manifest version, isolated from later commits."""

    def __init__(
        self,
        spark: SparkSession,
        root: Folder,
        version: int,
        tables: dict[str, StoredTable],
        notes: dict[str, Any],
    ) -> None:
        self.spark = spark
        self.root = root
        self.version = version
        self.tables = tables
        self.notes = notes

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def paths(
        self, name: str, splits: Iterable[PartitionValue] | None = None
    ) -> list[str]:
        """Return a table's Parquet paths, optionally limited to the given partitions."""
        if name not in self.tables:
            raise LookupError(f"The warehouse at {self.root.path} has no table {name}")
        entry = self.tables[name]
        folders = entry.folders if splits is None else entry.folders_of(splits)
        return [*filter(None, [entry.attached]), *map(self.root.path_of, folders)]

    def table(
        self, name: str, splits: Iterable[PartitionValue] | None = None
    ) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        paths = self.paths(name, splits)
        schema = StructType.fromJson(self.tables[name].schema)
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema)
        if self.tables[name].split_by:
            reader = reader.option("basePath", self.root.path_of(f"tables/{name}"))
        with opening_files(self.spark):
            return reader.parquet(*paths).to(schema)

    def all_tables(self) -> dict[str, DataFrame]:
        """Read all tables, keyed by name."""
        return {name: self.table(name) for name in self.tables}


class Transaction(Snapshot):
    """A set of writes that commit atomically. Reads see the transaction's own writes."""

    def __init__(self, base: Snapshot, managed_folders: ManagedFolders) -> None:
        super().__init__(
            base.spark, base.root, base.version, dict(base.tables), dict(base.notes)
        )
        self.base = base
        self._writes = managed_folders
        self._read: set[str] = set()

    def table(
        self, name: str, splits: Iterable[PartitionValue] | None = None
    ) -> DataFrame:
        self._read.add(name)
        return super().table(name, splits)

    def declare(
        self, name: str, schema: StructType, split_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(
            name, StoredTable(schema.toNullable().jsonValue(), [], split_by)
        )

    def attach(self, name: str, path: str, schema: StructType) -> None:
        """Create or replace a table backed by external Parquet data, without copying it."""
        absolute_path = Folder(self.spark, path).path
        self.tables[name] = StoredTable(schema.jsonValue(), [], attached=absolute_path)

    def replace(self, name: str, df: DataFrame, split_by: str | None = None) -> None:
        """Overwrite a table with ``df``, optionally partitioned by an integer column."""
        folders = self._write(name, df, split_by)
        self.tables[name] = StoredTable(
            df.schema.toNullable().jsonValue(), folders, split_by
        )

    def append(self, name: str, df: DataFrame, split_by: str | None = None) -> None:
        """Append ``df`` to a table. ``split_by`` only applies if the table has to be created."""
        self.declare(name, df.schema, split_by)
        split_by = self.tables[name].split_by
        self.replace_splits(
            name, rebalance_for_write(df, split_by) if split_by else df, splits=()
        )

    def replace_splits(
        self,
        name: str,
        df: DataFrame,
        splits: Iterable[PartitionValue],
        split_by: str | None = None,
    ) -> None:
        """Drop the given partitions and append ``df``. Other partitions are not rewritten."""
        self.declare(name, df.schema, split_by)
        entry = self.tables[name]
        df = df.to(StructType.fromJson(entry.schema))
        retained_folders = sorted(set(entry.folders) - set(entry.folders_of(splits)))
        folders = retained_folders + self._write(name, df, entry.split_by)
        self.tables[name] = StoredTable(
            entry.schema, folders, entry.split_by, entry.attached
        )

    def drop(self, *names: str) -> None:
        """Drop the given tables if they exist."""
        for name in names:
            self.tables.pop(name, None)

    def manifest_after(self, latest: Snapshot) -> dict:
        """Build the next manifest by rebasing this transaction onto the ``latest`` snapshot."""
        accessed_tables = self._read | _changed_keys(self.base.tables, self.tables)
        if conflicts := accessed_tables & _changed_keys(
            self.base.tables, latest.tables
        ):
            raise WriteConflictError(
                f"Changed by another writer: {', '.join(sorted(conflicts))}"
            )
        tables = _apply_diff(self.base.tables, self.tables, onto=latest.tables)
        return {
            "tables": {name: asdict(entry) for name, entry in tables.items()},
            "notes": _apply_diff(self.base.notes, self.notes, onto=latest.notes),
        }

    def _write(self, name: str, df: DataFrame, split_by: str | None) -> list[str]:
        if not re.fullmatch(r"[A-Za-z]\w*", name):
            raise ValueError(f"Not a valid table name: {name!r}")
        folder = self._writes.new(f"tables/{name}/write=v{self.version + 1}")
        if split_by:
            write_partitioned(df, self.root.path_of(folder), split_by)
            return self.root.subfolders(folder)
        df.write.parquet(self.root.path_of(folder))
        return [folder]


def rebalance_for_write(df: DataFrame, split_by: str | None) -> DataFrame:
    """Rebalance ``df`` for well-sized output files. Large partitions still span multiple tasks."""
    return df.hint("rebalance", split_by) if split_by else df.hint("rebalance")


def _changed_keys(before: dict, after: dict) -> set[str]:
    return {
        key for key in before.keys() | after.keys() if before.get(key) != after.get(key)
    }


def _apply_diff(before: dict, after: dict, onto: dict) -> dict:
    changed = _changed_keys(before, after)
    unchanged = {key: value for key, value in onto.items() if key not in changed}
    return unchanged | {key: value for key, value in after.items() if key in changed}


class Warehouse:
    """Named tables under one location, supporting concurrent readers while one job writes."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.root = Folder(spark, location)
        self._edition = _PUBLISHED
        self._writes = ManagedFolders(self.root)
        # Superseded directories written by this instance, by table: a set per commit, oldest first.
        self._superseded: dict[str, list[set[str]]] = {}

    def draft(self) -> Warehouse:
        """Return the draft edition: separate tables at this location, hidden from readers."""
        return self._as_edition(_DRAFT)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Use a single snapshot for consistent reads across tables."""
        version = self._latest_version()
        if version == 0:
            return Snapshot(self.spark, self.root, 0, {}, {})
        manifest = json.loads(self.root.read_text(self._manifest(version)))
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.root, version, tables, manifest["notes"])

    def table(self, name: str) -> DataFrame:
        """Read the current version of one table."""
        return self.snapshot().table(name)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the ``with`` block exits, or aborts on error."""
        txn = Transaction(self.snapshot(), self._writes)
        yield txn
        if (txn.tables, txn.notes) == (txn.base.tables, txn.base.notes):
            return
        with _COMMIT_LOCK:
            while True:
                latest = self.snapshot()
                manifest_path = self._manifest(latest.version + 1)
                if self.root.create_text(
                    manifest_path, json.dumps(txn.manifest_after(latest))
                ):
                    self._note_superseded(txn)
                    return
                if not self.root.exists(manifest_path):
                    raise OSError(f"Could not write {self.root.path_of(manifest_path)}")

    def replace_table(
        self, name: str, df: DataFrame, split_by: str | None = None
    ) -> DataFrame:
        """Create or replace a table and return a DataFrame that reads the new version.

        All existing rows and partitions are replaced, and ``df`` may be derived from the previous
        version. That version's files remain readable until ``free_superseded`` is called.
        """
        with self.change() as txn:
            txn.replace(name, df, split_by)
        return txn.table(name)

    def compact(self, name: str) -> None:
        """Rewrite a table to compact the small files left by repeated appends."""
        with self.change() as txn:
            df = txn.table(name)
            split_by = txn.tables[name].split_by
            txn.replace(name, rebalance_for_write(df, split_by), split_by)

    def free_superseded(self, keep: int = 0) -> list[str]:
        """Delete data written by this instance that has since been replaced or dropped.

        Each table's last ``keep`` superseded versions are retained for active readers. External
        tables and data written by other runs are never deleted. Returns the deleted paths.
        """
        with _COMMIT_LOCK:
            expired: set[str] = set()
            for versions in self._superseded.values():
                while len(versions) > keep:
                    expired |= versions.pop(0)
            to_delete = sorted(expired and expired - self._used_folders())
            for folder in filter(self._writes.__contains__, to_delete):
                self._writes.remove(folder)
        return [self.root.path_of(folder) for folder in to_delete]

    def unused_folders(self) -> list[str]:
        """List paths of superseded or aborted writes, safe to delete while no job is running."""
        referenced = self._used_folders()
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for table_dir in self.root.subfolders("tables"):
            for write_dir in self.root.subfolders(table_dir):
                candidates += (
                    self.root.subfolders(write_dir)
                    if write_dir in referenced_parents
                    else [write_dir]
                )
        return [
            self.root.path_of(folder)
            for folder in candidates
            if folder not in referenced
        ]

    def _as_edition(self, edition: str) -> Warehouse:
        clone = copy.copy(self)
        clone._edition = edition
        return clone

    def _used_folders(self) -> set[str]:
        snapshots = (
            self._as_edition(edition).snapshot() for edition in (_PUBLISHED, _DRAFT)
        )
        tables = [table for snapshot in snapshots for table in snapshot.tables.values()]
        return {folder for table in tables for folder in table.folders}

    def _note_superseded(self, txn: Transaction) -> None:
        for name, base_entry in txn.base.tables.items():
            current_folders = txn.tables[name].folders if name in txn else ()
            if superseded := {
                f
                for f in set(base_entry.folders).difference(current_folders)
                if f in self._writes
            }:
                self._superseded.setdefault(name, []).append(superseded)

    def _manifest(self, version: int) -> str:
        return f"manifests/{self._edition}/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list every manifest.
        """
        version, step = 0, 1
        while step:
            if self.root.exists(self._manifest(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version
