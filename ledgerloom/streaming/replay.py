"""Replay historical data through a streaming job in chunks, for example to backfill a new job."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.feeds import LOAD_DATE
from ledgerloom.functions.periods import day_literal
from ledgerloom.runtime.folders import Folder
from ledgerloom.runtime.frames import collect_distinct_dates
from ledgerloom.runtime.session import run_concurrently
from ledgerloom.runtime.workspace import get_shared_folder
from ledgerloom.streaming.job import StreamJob

T = TypeVar("T")

NUM_REPLAY_CHUNKS = 3


class ReplaySource:
    """File stream source that replays Bronze rows by complete load date, in ascending order with null dates first."""

    def __init__(
        self, rows: DataFrame, folder: Folder, num_chunks: int = NUM_REPLAY_CHUNKS
    ):
        self._waiting = folder / "waiting"
        self._arrived = (folder / "arrived").create()
        load_dates = sorted(collect_distinct_dates(rows, LOAD_DATE) - {None})
        date_col = F.col(LOAD_DATE)
        date_chunks = split_into_chunks(load_dates, num_chunks)
        predicates = [
            date_col.between(day_literal(dates[0]), day_literal(dates[-1]))
            for dates in date_chunks
        ]
        # Empty input still produces one batch, so that the job creates its tables.
        predicates[:1] = [
            date_col.isNull() | predicates[0] if predicates else date_col.isNull()
        ]
        self._pending = [f"instalment={index}" for index in range(len(predicates))]
        # Use one filtered write per chunk: a single partitioned write would sort all rows in each task.
        writes = (
            partial(rows.where(predicate).write.parquet, (self._waiting / name).path)
            for name, predicate in zip(self._pending, predicates, strict=True)
        )
        run_concurrently(rows.sparkSession, writes)
        reader = rows.sparkSession.readStream.schema(rows.schema)
        self.stream = reader.option("recursiveFileLookup", True).parquet(
            self._arrived.path
        )

    def release(self) -> bool:
        """Move the next chunk into the stream's input directory. Return False if no chunks remain."""
        if not self._pending:
            return False
        name = self._pending.pop(0)
        (self._waiting / name).move_to(self._arrived / name)
        return True


@contextmanager
def replaying(rows: DataFrame) -> Iterator[ReplaySource]:
    """Yield a ``ReplaySource`` backed by a temporary copy of ``rows`` in the shared folder."""
    with get_shared_folder(rows.sparkSession).scratch() as scratch_dir:
        yield ReplaySource(rows, scratch_dir)


def run_replay(job: StreamJob, rows: DataFrame) -> None:
    """Run ``job`` on each chunk of ``rows``, restarting it from its checkpoint between chunks."""
    with replaying(rows) as source:
        while source.release():
            job.catch_up(source.stream)


def split_into_chunks(
    items: Sequence[T], max_chunks: int = NUM_REPLAY_CHUNKS
) -> Iterator[Sequence[T]]:
    """Split a sequence into at most ``max_chunks`` contiguous chunks of similar size."""
    chunk_size = max(math.ceil(len(items) / max_chunks), 1)
    return (
        items[start : start + chunk_size] for start in range(0, len(items), chunk_size)
    )
