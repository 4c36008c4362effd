"""Append-only logs for control metadata: table versions, the run log, the watermark and job reports."""

import json
import threading
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from ledgerloom.runtime.folders import Folder
from ledgerloom.runtime.frames import create_local_df


class Journal:
    """A directory of immutable JSON Lines files, numbered from 1 and committed atomically.

    Committing a single small file is atomic even on object stores, where directory renames are not.
    Appends are thread-safe, but only one process may write to a journal at a time.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._numbering = threading.Lock()

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if empty. Uses binary search to avoid listing a long history."""
        low, high = 0, 1
        while self._has(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._has(mid) else (low, mid)
        return low

    def record(self, number: int) -> dict[str, Any]:
        """Return the last record of the given entry."""
        return json.loads(self.folder.read_text(_entry_name(number)).splitlines()[-1])

    def latest(self) -> dict[str, Any] | None:
        """Return the most recently appended record, or None if the journal is empty."""
        number = self.last_number()
        return self.record(number) if number else None

    def append(self, *records: Mapping[str, Any], number: int | None = None) -> None:
        """Append the records as one entry. Raises FileExistsError if ``number`` is given and that entry exists."""
        if not records:
            return
        temp_name = f".draft-{uuid.uuid4().hex}"
        lines = (
            json.dumps(record, default=lambda value: value.isoformat()) + "\n"
            for record in records
        )
        self.folder.write_text(temp_name, "".join(lines))
        with self._numbering:
            (self.folder / temp_name).move_to(
                self.folder / _entry_name(number or self.last_number() + 1)
            )

    def read(self, schema: str) -> DataFrame:
        """Read all records into a DataFrame."""
        spark = self.folder.spark
        if not self._has(1):
            return create_local_df(spark, [], schema)
        return spark.read.schema(schema).json(self.folder.path, mode="FAILFAST")

    def _has(self, number: int) -> bool:
        return (self.folder / _entry_name(number)).exists()


def _entry_name(number: int) -> str:
    return f"{number:010d}.json"
