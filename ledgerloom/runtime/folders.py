"""Folder operations on any file system that Spark supports (HDFS, object stores, local disks)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

# File systems with atomic folder renames. Object stores copy the files one by one instead.
_ATOMIC_SCHEMES = ("file", "hdfs", "viewfs")


@dataclass(frozen=True)
class FolderEntry:
    """A file or subfolder in a folder listing."""

    name: str
    is_folder: bool
    size: int


class Folder:
    """Listing, renaming and small-file I/O for one folder. Table data is always read and written by Spark.

    Caller-supplied paths cannot be deleted: only a :class:`ScratchFolder`, returned by :meth:`unique`, supports that.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rpartition("/")[0])

    @property
    def renames_atomically(self) -> bool:
        return self.uri().partition(":")[0] in _ATOMIC_SCHEMES

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports it."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        if not self.exists():
            self._file_system.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        return sorted(status.getPath().getName() for status in self._listing())

    def entries(self) -> list[FolderEntry]:
        """List the folder's entries with their types and sizes."""
        return [
            FolderEntry(
                status.getPath().getName(), status.isDirectory(), status.getLen()
            )
            for status in self._listing()
        ]

    def matching(self, pattern: str) -> list[FolderEntry]:
        """List the files that match a glob pattern, named by their path relative to this folder."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        statuses = (
            self._file_system.globStatus(
                Folder(self.spark, f"{escaped_path}/{pattern}")._location
            )
            or []
        )
        depth = pattern.count("/") + 1
        return [
            FolderEntry(
                "/".join(status.getPath().toString().split("/")[-depth:]),
                False,
                status.getLen(),
            )
            for status in statuses
        ]

    def move_to(self, target: Folder) -> None:
        """Rename to ``target``, whose parent must exist. Never overwrites an existing path."""
        if target.exists():
            raise FileExistsError(f"{target.path} exists already")
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        stream = self._file_system.open((self / name)._location)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file; fails if it exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        _write_and_close(
            self._file_system.create((self / name)._location, False), content
        )

    def replace_text(self, name: str, text: str) -> None:
        """Overwrite a file atomically. Readers see either the old or the new content, never a partial write."""
        target_path = (self / name)._location
        temp_path = self.unique(".draft-")._location
        if not self.renames_atomically:
            # An object store makes an upload visible only once it is complete.
            _write_and_close(self._file_system.create(target_path, True), text.encode())
        elif self.uri().startswith("file:"):
            # Bypass Hadoop's checksum sidecar file, which would need a second rename.
            raw_fs = self._file_system.getRawFileSystem()
            _write_and_close(raw_fs.create(temp_path, False), text.encode())
            if not raw_fs.rename(temp_path, target_path):
                raise OSError(f"could not replace {name} in {self.path}")
        else:
            _write_and_close(self._file_system.create(temp_path, False), text.encode())
            hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
            rename_options = self.spark.sparkContext._gateway.new_array(
                hadoop_fs.Options.Rename, 1
            )
            rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
            file_context = hadoop_fs.FileContext.getFileContext(
                self._file_system.getUri(), self._file_system.getConf()
            )
            file_context.rename(temp_path, target_path, rename_options)

    def unique(self, prefix: str) -> ScratchFolder:
        """Return a uniquely named subfolder without creating it."""
        return ScratchFolder(self, prefix)

    @contextmanager
    def scratch(self) -> Iterator[Folder]:
        """Yield a staging subfolder that is hidden from Spark's table scans, and delete it on exit."""
        folder = self.unique(".staging-")
        try:
            yield folder
        finally:
            folder.remove()

    def _listing(self) -> list:
        statuses = self._file_system.listStatus(self._location) if self.exists() else []
        return list(statuses)

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ScratchFolder(Folder):
    """A randomly named folder. Only this process writes to it, so it is safe to delete."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_parts(self, names: Iterable[str]) -> None:
        """Delete the direct children of this folder that are listed in ``names``."""
        for name in set(names).intersection(self.names()):
            self._file_system.delete((self / name)._location, True)


def _write_and_close(stream, content: bytes) -> None:
    try:
        stream.write(content)
    finally:
        stream.close()
