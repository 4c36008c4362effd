"""Write-once Bronze tables: plain Parquet partitioned by load date, readable by any engine."""

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.feeds import LOAD_DATE, ROW_NUMBER, Feed
from ledgerloom.operators.layout import cluster_by, is_clustered_by
from ledgerloom.runtime.folders import Folder
from ledgerloom.runtime.frames import collect_distinct_dates, create_local_df

_RECEIPT_FILE = "_receipt.json"


@dataclass(frozen=True)
class Receipt:
    """Ingestion metadata stored with each landed file. It is the only evidence that a header-only file was landed."""

    file_name: str
    header: list[str]
    rows: int
    run_id: str

    def write_to(self, folder: Folder) -> None:
        folder.write_text(_RECEIPT_FILE, json.dumps(asdict(self)))


class BronzeTable:
    """The Bronze table that stores the landed files of one feed.

    ``inherited`` holds Bronze rows that were ingested elsewhere before this lake existed. They are part of the
    table and are read in place, so adopting a large history copies no data.

    The receipt is the commit marker: a date is landed once its partition has one. Without ``atomic_renames``, data
    files are moved one by one and the receipt last, so an interrupted load leaves a partition that is ignored.
    """

    def __init__(
        self,
        feed: Feed,
        folder: Folder,
        inherited: DataFrame | None = None,
        atomic_renames: bool | None = None,
    ):
        self.feed = feed
        self.folder = folder
        self.inherited = inherited
        self._atomic_renames = atomic_renames

    def folder_of(self, load_date: date | None) -> Folder:
        """Return the partition folder for a load date, or the table folder for an undated feed."""
        return (
            self.folder / f"{LOAD_DATE}={load_date}" if self.feed.daily else self.folder
        )

    def landed_dates(self) -> list[date | None]:
        """Return the load dates committed in this lake; None represents the file of an undated feed."""
        if not self.feed.daily:
            return [None] if (self.folder / _RECEIPT_FILE).exists() else []
        return _parse_load_dates(
            receipt.name
            for receipt in self.folder.matching(f"{LOAD_DATE}=*/{_RECEIPT_FILE}")
        )

    def unfinished_dates(self) -> list[date | None]:
        """Return the dates that have a folder but no receipt because their load was interrupted."""
        started_dates = (
            _parse_load_dates(self.folder.names())
            if self.feed.daily
            else [None] * self.folder.exists()
        )
        return sorted(set(started_dates) - set(self.landed_dates()))

    def load_dates(self, start: date = date.min, end: date = date.max) -> list[date]:
        """Return a daily feed's load dates within an inclusive range, including inherited ones."""
        dates = {day for day in self.landed_dates() if start <= day <= end}
        if self.inherited is not None:
            in_range = F.col(LOAD_DATE).between(start.isoformat(), end.isoformat())
            dates |= collect_distinct_dates(self.inherited.where(in_range), LOAD_DATE)
        return sorted(dates)

    def already_landed(self, file_names: Iterable[str]) -> set[str]:
        """Return the subset of ``file_names`` that the table already contains."""
        requested = set(file_names)
        found = requested & {
            self.feed.file_name(load_date) for load_date in self.landed_dates()
        }
        if self.inherited is not None and requested - found:
            files_df = self.inherited.select("_source_file").where(
                F.col("_source_file").isin(sorted(requested - found))
            )
            found.update(row[0] for row in files_df.distinct().collect())
        return found

    def receipt(self, load_date: date | None) -> Receipt:
        return Receipt(**json.loads(self.folder_of(load_date).read_text(_RECEIPT_FILE)))

    def extra_columns(self) -> list[str]:
        """Return the landed columns that are not in the feed's schema. Uses receipts to avoid reading Parquet footers."""
        stored_columns = {
            name
            for day in self.landed_dates()
            for name in encode_column_names(self.receipt(day).header)
        }
        return sorted(stored_columns - set(self.feed.columns))

    def promote(
        self, staging_folder: Folder, load_date: date | None, recovery_folder: Folder
    ) -> None:
        """Commit a staged folder and its receipt to the table. Raises FileExistsError if the date is already landed.

        Partial output from an interrupted load of that date is moved under ``recovery_folder`` and kept for inspection.
        """
        target = self.folder_of(load_date)
        if (target / _RECEIPT_FILE).exists():
            raise FileExistsError(f"{target.path} has been landed already")
        if target.exists():
            target.move_to(
                recovery_folder.create().unique(f"{self.feed.file_name(load_date)}-")
            )
        if (
            staging_folder.renames_atomically
            if self._atomic_renames is None
            else self._atomic_renames
        ):
            target.parent.create()
            staging_folder.move_to(target)
        else:
            target.create()
            for name in sorted(staging_folder.names(), key=_RECEIPT_FILE.__eq__):
                self.put_in_place(staging_folder / name, target / name)

    def put_in_place(self, staged_file: Folder, target: Folder) -> None:
        staged_file.move_to(target)

    def read(
        self,
        load_dates: Sequence[date] | None = None,
        extra_columns: Sequence[str] = (),
        clustered: bool = False,
    ) -> DataFrame:
        """Read the feed's columns and any ``extra_columns`` by name. Columns missing from a file are null.

        ``clustered`` co-locates the rows of each load date for a partitioned write. Landed partitions are
        already clustered, so only inherited rows may need a shuffle.
        """
        landed_df = self.read_landed(load_dates, extra_columns)
        if self.inherited is None:
            return landed_df
        inherited_df = self.inherited
        if load_dates is not None:
            inherited_df = inherited_df.where(
                F.col(LOAD_DATE).isin([day.isoformat() for day in load_dates])
            )
        if clustered and not is_clustered_by(inherited_df, LOAD_DATE):
            inherited_df = cluster_by(inherited_df, LOAD_DATE)
        return landed_df.unionByName(inherited_df, allowMissingColumns=True)

    def read_landed(
        self,
        load_dates: Sequence[date] | None = None,
        extra_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read the table like :meth:`read`, but exclude inherited rows."""
        spark = self.folder.spark
        schema = self.feed.bronze_schema(tuple(extra_columns))
        paths = [
            self.folder_of(day).path
            for day in self.landed_dates()
            if load_dates is None or day in load_dates
        ]
        if not paths:
            return create_local_df(spark, [], schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def stream(self) -> DataFrame:
        """Stream a daily feed in complete load dates. Requires atomic renames, as the source tracks data files."""
        return self.folder.spark.readStream.schema(self.feed.bronze_schema()).parquet(
            self.folder.create().path
        )


def encode_column_names(header: Sequence[str]) -> list[str]:
    """Return the Bronze column name for each field in a header.

    Lowercase letters, digits and underscores are kept. Spark is case-insensitive and treats dots specially, so any
    other character is percent-encoded (``Fee`` becomes ``%46ee``). An empty, duplicate or reserved name gets one
    ``~`` suffix per collision. This keeps column names unambiguous within and across files.
    """
    used_names = {"", ROW_NUMBER, LOAD_DATE}
    encoded_names = []
    for name in header:
        encoded = re.sub(
            r"[^a-z0-9_]",
            lambda match: "".join(f"%{byte:02x}" for byte in match[0].encode()),
            name,
        )
        while encoded in used_names:
            encoded += "~"
        used_names.add(encoded)
        encoded_names.append(encoded)
    return encoded_names


def _parse_load_dates(paths: Iterable[str]) -> list[date]:
    matches = (re.match(rf"{LOAD_DATE}=([^/]+)", path) for path in paths)
    return sorted(date.fromisoformat(match[1]) for match in matches if match)
