"""Basic file operations on the cluster's storage: HDFS, an object store or a local disk."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

SUPERSEDED = "_superseded"
"""Archive folder for replaced output. Parquet and text readers skip underscore-prefixed names."""


@dataclass(frozen=True)
class StoragePath:
    """A path on a Hadoop file system, resolved with the Spark session's credentials."""

    spark: SparkSession
    uri: str

    def __truediv__(self, child: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        """The parent folder."""
        return StoragePath(self.spark, posixpath.dirname(self.uri.rstrip("/")) or ".")

    @property
    def qualified(self) -> str:
        """The fully qualified URI, which resolves to the same location in every process."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._path)

    def children(self) -> list[StoragePath]:
        """Return this folder's entries sorted by name, or an empty list if it does not exist."""
        if not self.exists():
            return []
        names = [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        ]
        return [self / name for name in sorted(names)]

    def files_ending(self, suffix: str) -> Iterator[str]:
        """Recursively yield the relative paths of files whose names end with `suffix`."""
        for entry in self._file_system.listStatus(self._path):
            name = entry.getPath().getName()
            if name.endswith(suffix) and entry.isFile():
                yield name
            elif entry.isDirectory():
                yield from (
                    f"{name}/{file}" for file in (self / name).files_ending(suffix)
                )

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = StoragePath(self.spark, f"{self.uri}.{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: StoragePath) -> None:
        """Move this file or folder to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def set_aside(self) -> None:
        """Claim this path and archive any previous run's output in the sibling `SUPERSEDED` folder.

        Raises:
            FileExistsError: if the path exists but was not claimed by a previous run.
        """
        archive_folder = self._claim()
        if self.exists():
            self.move_to(archive_folder / uuid.uuid4().hex)

    @contextmanager
    def replacement(self) -> Iterator[StoragePath]:
        """Yield a staging path. On success, archive the old output and move the new output here."""
        self._claim()
        with self.parent.temporary_folder("_draft") as staging_folder:
            yield staging_folder / self.name
            self.set_aside()
            (staging_folder / self.name).move_to(self)

    def application_folder(self, prefix: str) -> StoragePath:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self._new_folder(prefix)
        self._file_system.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[StoragePath]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        folder = self._new_folder(prefix)
        try:
            yield folder
        finally:
            self._file_system.delete(folder._path, True)

    def _claim(self) -> StoragePath:
        """Create and return this path's archive folder, which also marks the path as job output."""
        archive_folder = self.parent / SUPERSEDED / self.name
        if self.exists() and not archive_folder.exists():
            raise FileExistsError(
                f"{self.uri} is in the way, and is not an earlier run's output"
            )
        archive_folder.make_folder()
        return archive_folder

    def _new_folder(self, prefix: str) -> StoragePath:
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        return folder

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
