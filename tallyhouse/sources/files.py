"""File utilities for any file system that Spark is configured to access."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def unique_name(label: str) -> str:
    """Return a unique file or directory name prefixed with ``label``."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        jvm_path = self._hadoop_path(str(path))
        self._fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(jvm_path).toString()

    @classmethod
    def holding(cls, spark: SparkSession, file_path: str) -> tuple[Folder, str]:
        """Split a file path into its parent directory and file name."""
        parent, name = posixpath.split(str(file_path))
        return cls(spark, parent or "."), name

    def path_of(self, name: str) -> str:
        """Return the fully qualified path of an entry in this directory."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._fs.exists(self._entry(name))

    def subfolders(self, name: str) -> list[str]:
        """List the immediate subdirectories of ``name``, relative to this directory."""
        if not self.exists(name):
            return []
        entries = self._fs.listStatus(self._entry(name))
        return sorted(
            f"{name}/{e.getPath().getName()}" for e in entries if e.isDirectory()
        )

    def size_of(self, name: str) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._entry(name)).getLen()

    def read_bytes(self, name: str) -> bytes:
        """Read a small file as bytes."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file as text."""
        return self.read_bytes(name).decode("utf-8-sig")

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write or overwrite a file, creating parent directories as needed."""
        stream = self._fs.create(self._entry(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write or overwrite a UTF-8 file, creating parent directories as needed."""
        self.write_bytes(name, text.encode("utf-8"))

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically via rename. Return ``False`` if it already exists."""
        temp_name = unique_name(name)
        self.write_text(temp_name, text)
        if not self.exists(name) and self._fs.rename(
            self._entry(temp_name), self._entry(name)
        ):
            return True
        self._fs.delete(self._entry(temp_name), False)
        return False

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry within this directory. The destination must not exist."""
        target = self._entry(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._entry(name), target):
            raise OSError(f"Could not move {self.path_of(name)} to {new_name}")

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))


class ManagedFolders:
    """Track this run's uniquely named directories under ``root`` and restrict deletion to them."""

    def __init__(self, root: Folder) -> None:
        self._root, self._names = root, set()

    def new(self, label: str) -> str:
        """Register and return a unique directory name, relative to the root."""
        self._names.add(name := unique_name(label))
        return name

    def __contains__(self, name: str) -> bool:
        """Return whether ``name`` is a managed directory or a direct child of one."""
        return name in self._names or posixpath.dirname(name) in self._names

    def remove(self, name: str) -> None:
        """Delete a managed directory or child. Deleting the last subdirectory drops its parent."""
        if name not in self:
            raise PermissionError(
                f"{self._root.path_of(name)} was not made by this run"
            )
        if name not in self._names and self._root.subfolders(
            posixpath.dirname(name)
        ) == [name]:
            name = posixpath.dirname(name)
        self._root._fs.delete(self._root._entry(name), True)
        self._names.discard(name)


class TemporaryFolder(Folder):
    """A uniquely named directory under ``parent`` that is deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = unique_name(label)
        super().__init__(spark, f"{parent}/{self.name}")

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._hadoop_path(self.path), True)
