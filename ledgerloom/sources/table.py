"""Versioned Parquet tables with atomic commits through a pointer file.

::

    <table>/_write=<id>/load_date=2025-03-12/part-*.parquet    data files from one write
    <table>/_versions/0000000007.json                          the folders that make up version 7
    <table>/_batches/<digest>                                  a marker for each batch of an earlier version
    <table>/manifest.txt                                       the current files, for other engines

Each write is staged in a new folder that no version references, so it is invisible to readers. Adding the next
pointer file atomically commits the data together with its batch name. A failed write removes its staging folder.
Committed files are immutable, so readers get snapshot isolation until their version's files are deleted.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.operators.joins import broadcast_if_small, join_group_values
from ledgerloom.operators.layout import cluster_by, without_write_sort
from ledgerloom.runtime.folders import FolderEntry, Folder, ScratchFolder
from ledgerloom.runtime.frames import create_local_df
from ledgerloom.sources.journal import Journal

Partition = date | None

MANIFEST_FILE = "manifest.txt"
SMALL_FILE_BYTES = 32 << 20

_WRITE_COLUMN = "_write"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SMALL_FILES_PER_TARGET = 4
_APPENDS_PER_COMPACTION = 64


@dataclass(frozen=True)
class TableVersion:
    """The contents of a pointer file. ``write`` is the folder this version added; ``folders`` lists all its folders.

    ``batches`` holds batch names with no marker file yet, and ``made_from`` is writer-supplied lineage metadata
    describing the state of the inputs.
    """

    number: int = 0
    write: str = ""
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    batches: list[str] = field(default_factory=list)
    made_from: dict | None = None

    @property
    def partitions(self) -> set[Partition]:
        return set(map(_parse_partition, self.folders))


class Table:
    """A Parquet table, optionally partitioned by a date column. Maintains a manifest if ``listed`` is set.

    Writes are idempotent when given a ``batch`` name: an already committed batch is skipped, which makes retries
    and stream restarts safe. Writes do not shuffle, so pass rows through :meth:`clustered` first unless they are
    already clustered by the partition column. Disable ``sort_writes`` when each write task handles many rows for
    only a few dates.
    """

    def __init__(
        self,
        folder: Folder,
        partition_by: str | None = None,
        listed: bool = False,
        sort_writes: bool = True,
    ):
        self.folder = folder
        self.partition_by = partition_by
        self.listed = listed
        self.sort_writes = sort_writes
        self._versions = Journal(folder / "_versions")
        self._marks = folder / "_batches"
        self._own_writes: dict[ScratchFolder, set[str]] = {}

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, defaulting to the current one. The version number is 0 before the first write."""
        number = self._versions.last_number() if number is None else number
        return (
            TableVersion(**self._versions.record(number)) if number else TableVersion()
        )

    def exists(self) -> bool:
        return self._versions.last_number() > 0

    def has_applied(self, batch: str) -> bool:
        return (
            batch in self.version().batches
            or (self._marks / _batch_marker_name(batch)).exists()
        )

    def partitions(self) -> set[Partition]:
        """Return the current partitions, including empty ones."""
        return self.version().partitions

    def folders_by_partition(self) -> dict[Partition, list[str]]:
        """Return each partition's folders, oldest first. An unpartitioned table uses the single key None."""
        folders = defaultdict(list)
        for folder in self.version().folders:
            folders[_parse_partition(folder)].append(folder)
        return dict(folders)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the current version. If ``partitions`` is given, all others are pruned before file listing."""
        version = self.version()
        if partitions is None:
            return self._scan(version, version.folders)
        requested = set(partitions)
        return self._scan(
            version,
            [
                folder
                for folder in version.folders
                if _parse_partition(folder) in requested
            ],
        )

    def read_last_write(self) -> DataFrame:
        """Read the rows added by the latest commit."""
        version = self.version()
        return self._scan(
            version,
            [folder for folder in version.folders if folder.startswith(version.write)],
        )

    def read_added_since(self, number: int) -> DataFrame | None:
        """Read the rows appended since the given version. Return None if any data was removed or rewritten."""
        base_folders = set(self.version(number).folders)
        version = self.version()
        return (
            self._scan(version, sorted(set(version.folders) - base_folders))
            if base_folders <= set(version.folders)
            else None
        )

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Repartition the rows by this table's partition column."""
        return cluster_by(rows, self.partition_by)

    def overwrite(
        self, rows: DataFrame, batch: str | None = None, made_from: dict | None = None
    ) -> None:
        """Overwrite the entire table."""
        self._publish(rows, batch, made_from, keep=lambda folder: False)

    def overwrite_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[Partition],
        batch: str | None = None,
        made_from: dict | None = None,
    ) -> None:
        """Overwrite only the given partitions. Those with no data in ``rows`` become empty."""
        target_partitions = set(partitions)
        validate = partial(self._cover_exactly, target_partitions)
        self._publish(
            rows,
            batch,
            made_from,
            lambda folder: _parse_partition(folder) not in target_partitions,
            validate,
        )

    def append(
        self,
        rows: DataFrame,
        batch: str | None = None,
        expire_before: date | None = None,
        may_compact: bool = True,
        made_from: dict | None = None,
    ) -> None:
        """Append rows, dropping existing partitions older than ``expire_before`` in the same commit.

        Periodically compacts the table first, so that small batches do not accumulate as small files or bloat the
        pointer file.
        """

        def is_retained(folder: str) -> bool:
            return (
                expire_before is None
                or (_parse_partition(folder) or date.max) >= expire_before
            )

        should_compact = (
            may_compact and self._versions.last_number() % _APPENDS_PER_COMPACTION == 0
        )
        if should_compact and not (batch and self.has_applied(batch)):
            self.compact()
        self._publish(rows, batch, made_from, is_retained)

    def compact(self, small_bytes: int = SMALL_FILE_BYTES) -> None:
        """Compact small files until each partition has at most one file, plus one per ``small_bytes`` of its size.

        Rows are copied unchanged, and per-partition row counts are validated before the new files atomically
        replace the old ones. Folders of large files are not rewritten.
        """
        partition_col = (
            F.col(self.partition_by) if self.partition_by else F.lit(None).cast("date")
        )
        while candidates := self._small_folders(small_bytes):
            version, source_folders = self.version(), {
                folder for sizes in candidates.values() for folder in sizes
            }
            target_bytes = small_bytes * _SMALL_FILES_PER_TARGET
            file_counts = [
                (partition, max(sum(sizes.values()) // target_bytes, 1))
                for partition, sizes in candidates.items()
            ]
            file_counts_df = broadcast_if_small(
                create_local_df(
                    self.folder.spark, file_counts, "_day date, _files bigint"
                ),
                len(file_counts),
            )
            source_df = self._scan(version, sorted(source_folders))
            salt = F.xxhash64("_metadata.file_path", "_metadata.row_index")
            df = join_group_values(
                source_df.withColumns({"_day": partition_col, "_origin": salt}),
                file_counts_df,
                ["_day"],
            )
            df = df.repartition(
                sum(count for _, count in file_counts),
                "_day",
                F.pmod("_origin", "_files"),
            )
            validate = partial(
                self._require_counts,
                dict(source_df.groupBy(partition_col).count().collect()),
                partition_col,
            )
            self._publish(
                df.select(*source_df.columns),
                None,
                version.made_from,
                lambda folder: folder not in source_folders,
                validate,
            )

    def free_replaced(self) -> None:
        """Delete superseded data written by this instance. Any readers of that data must have finished.

        No other data is ever deleted; see :meth:`superseded_folders` for data written by earlier processes.
        """
        if not self.exists():
            return
        version = self.version()
        self._list_files(version)
        for write_folder, folders in list(self._own_writes.items()):
            superseded = folders - set(version.folders)
            folders -= superseded
            if folders:
                write_folder.remove_parts(
                    folder.partition("/")[2] for folder in superseded
                )
            else:
                write_folder.remove()
                del self._own_writes[write_folder]

    def superseded_folders(self) -> list[str]:
        """Return data folders not referenced by the current version, for a retention job to delete between runs."""
        return [
            (self.folder / folder).path
            for folder in sorted(self._stored_folders() - set(self.version().folders))
        ]

    def stored_files(self) -> list[tuple[Partition, str, int]]:
        """Return the partition, path and size of every data file in storage, including unreferenced ones."""
        return [
            (
                _parse_partition(folder),
                (self.folder / folder / file.name).path,
                file.size,
            )
            for folder in sorted(self._stored_folders())
            for file in self._files_in(folder)
        ]

    def _scan(self, version: TableVersion, folders: list[str]) -> DataFrame:
        if not version.number:
            raise FileNotFoundError(
                f"no table has been published at {self.folder.path}"
            )
        schema = StructType.fromJson(version.schema)
        if not folders:
            return create_local_df(self.folder.spark, [], schema)
        columns = list(schema.names)
        reader = self.folder.spark.read.schema(
            schema.add(_WRITE_COLUMN, "string")
        ).option("basePath", self.folder.path)
        return reader.parquet(
            *((self.folder / folder).path for folder in folders)
        ).select(*columns)

    def _publish(
        self,
        rows: DataFrame,
        batch: str | None,
        made_from: dict | None,
        keep: Callable[[str], bool],
        pre_commit: Callable[[Folder], None] = lambda staging: None,
    ) -> None:
        current = self.version()
        if batch and self.has_applied(batch):
            return
        for marker in map(_batch_marker_name, current.batches):
            if not (self._marks / marker).exists():
                self._marks.write_text(marker, "")
        staging = self.folder.unique(f"{_WRITE_COLUMN}=")
        try:
            with (
                nullcontext(rows) if self.sort_writes else without_write_sort(rows)
            ) as output_df:
                output_df.write.parquet(
                    staging.path, partitionBy=self.partition_by, compression="zstd"
                )
            pre_commit(staging)
            new_folders = self._data_folders(staging)
            schema = rows.schema.toNullable().jsonValue()
            folders = [*filter(keep, current.folders), *new_folders]
            version = TableVersion(
                current.number + 1,
                staging.name,
                schema,
                folders,
                [batch] if batch else [],
                made_from,
            )
            self._versions.append(asdict(version), number=version.number)
        except BaseException:
            # Storage may report a failure even though the pointer file was committed.
            if self.version().write != staging.name:
                staging.remove()
            raise
        self._own_writes[staging] = set(new_folders)
        self._list_files(version)

    def _list_files(self, version: TableVersion) -> None:
        """Update the manifest to match ``version``, listing only the folders not already in it."""
        if not self.listed:
            return
        old_manifest = (
            self.folder.read_text(MANIFEST_FILE)
            if (self.folder / MANIFEST_FILE).exists()
            else None
        )
        known_files = defaultdict(list)
        for folder, _, name in (
            line.rpartition("/") for line in (old_manifest or "").splitlines()
        ):
            known_files[folder].append(name)
        file_names = {
            folder: known_files[folder]
            or [file.name for file in self._files_in(folder)]
            for folder in version.folders
        }
        new_manifest = "".join(
            f"{folder}/{name}\n"
            for folder in version.folders
            for name in sorted(file_names[folder])
        )
        if new_manifest != old_manifest:
            self.folder.replace_text(MANIFEST_FILE, new_manifest)

    def _small_folders(self, small_bytes: int) -> dict[Partition, dict[str, int]]:
        """Return compaction candidates as ``{partition: {folder: size in bytes}}``.

        A folder qualifies if its average file size is below ``small_bytes``. A partition is included only if its
        qualifying folders hold more than one file in total.
        """
        candidates = {}
        for partition, folders in self.folders_by_partition().items():
            file_sizes = {
                folder: [file.size for file in self._files_in(folder)]
                for folder in folders
            }
            small_folders = {
                folder: sizes
                for folder, sizes in file_sizes.items()
                if sum(sizes) < small_bytes * len(sizes)
            }
            if sum(map(len, small_folders.values())) > 1:
                candidates[partition] = {
                    folder: sum(sizes) for folder, sizes in small_folders.items()
                }
        return candidates

    def _require_counts(
        self, expected: dict[Partition, int], day: Column, staging: Folder
    ) -> None:
        actual = dict(
            self._scan(self.version(), self._data_folders(staging))
            .groupBy(day)
            .count()
            .collect()
        )
        if mismatched := {
            str(partition) for partition, _ in actual.items() ^ expected.items()
        }:
            raise OSError(
                f"compaction would change the number of rows of {sorted(mismatched)}"
            )

    def _cover_exactly(self, partitions: set[Partition], staging: Folder) -> None:
        written = {_parse_partition(folder) for folder in self._data_folders(staging)}
        if unexpected := written - partitions:
            raise ValueError(
                f"rows fall outside the dates being replaced: {sorted(map(str, unexpected))}"
            )
        for partition in partitions - written:
            (staging / f"{self.partition_by}={partition or _NULL_PARTITION}").create()

    def _stored_folders(self) -> set[str]:
        write_names = [
            name for name in self.folder.names() if name.startswith(f"{_WRITE_COLUMN}=")
        ]
        return {
            folder
            for write_name in write_names
            for folder in self._data_folders(self.folder / write_name)
        }

    def _data_folders(self, write_folder: Folder) -> list[str]:
        if not self.partition_by:
            return [write_folder.name]
        return [
            f"{write_folder.name}/{name}"
            for name in write_folder.names()
            if name.startswith(f"{self.partition_by}=")
        ]

    def _files_in(self, folder: str) -> list[FolderEntry]:
        return (self.folder / folder).matching("part-*.parquet")


def read_manifest_paths(manifest: Folder) -> list[str]:
    """Return a table's current Parquet paths using only its manifest, whose entries are relative to its folder."""
    return [
        (manifest.parent / line).path
        for line in manifest.parent.read_text(manifest.name).splitlines()
    ]


def _parse_partition(folder: str) -> Partition:
    value = folder.partition("/")[2].rpartition("=")[2]
    return None if value in ("", _NULL_PARTITION) else date.fromisoformat(value)


def _batch_marker_name(batch: str) -> str:
    return hashlib.sha256(batch.encode()).hexdigest()
