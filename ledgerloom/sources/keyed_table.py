"""Merge-on-read tables with one row per key, where an upsert writes only the changed rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import null_safe_semi_join
from ledgerloom.operators.layout import estimate_num_partitions
from ledgerloom.operators.ordered import last_row_per_group
from ledgerloom.runtime.folders import Folder
from ledgerloom.sources.table import Partition, Table

_REVISION = "_revision"
_REVISIONS_PER_COMPACTION = 16


class KeyedTable:
    """Appends new and changed rows; reads return the latest revision per key. A key must never change partition.

    After ``_REVISIONS_PER_COMPACTION`` appends, a date partition is compacted to the latest row per key, which
    bounds read amplification.
    """

    def __init__(self, folder: Folder, keys: Sequence[str], partition_by: str):
        self.keys = list(keys)
        self.stored = Table(folder, partition_by, sort_writes=False)

    def upsert(self, df: DataFrame, batch: str) -> None:
        """Upsert ``df``, whose keys must be unique. Does nothing if the batch was already applied."""
        self.fold(_REVISIONS_PER_COMPACTION)
        revision = F.lit(self.stored.version().number).cast("bigint")
        # Readers assume keys are unique within a folder, which regular file compaction would break.
        self.stored.append(
            self.stored.clustered(df.withColumn(_REVISION, revision)),
            batch,
            may_compact=False,
        )

    def fold(self, min_revisions: int = 2) -> None:
        """Compact partitions written at least ``min_revisions`` times, keeping only the latest row per key."""
        if partitions := self._revised(min_revisions):
            df = self.stored.read(partitions)
            self.stored.overwrite_partitions(
                self.stored.clustered(self._latest(df, estimate_num_partitions(df))),
                partitions,
            )

    def read(
        self,
        partitions: Iterable[Partition] | None = None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read the latest row per key from some or all partitions, filtering to ``keys_df`` before deduplicating."""
        requested = self.stored.partitions() if partitions is None else set(partitions)
        num_partitions = estimate_num_partitions(self.stored.read(requested))
        if keys_df is not None:
            num_partitions = max(num_partitions, estimate_num_partitions(keys_df))

        def scan(dates: set[Partition]) -> DataFrame:
            return (
                self.stored.read(dates)
                if keys_df is None
                else null_safe_semi_join(
                    self.stored.read(dates), keys_df, num_partitions
                )
            )

        revised = requested & self._revised(2)
        df = scan(requested - revised)
        return (
            df.unionByName(self._latest(scan(revised), num_partitions))
            if revised
            else df
        ).drop(_REVISION)

    def _revised(self, min_revisions: int) -> set[Partition]:
        return {
            partition
            for partition, folders in self.stored.folders_by_partition().items()
            if len(folders) >= min_revisions
        }

    def _latest(self, df: DataFrame, num_partitions: int) -> DataFrame:
        # Each key has few revisions, so map-side deduplication before the shuffle is unnecessary.
        return last_row_per_group(
            df.repartition(num_partitions, *self.keys), self.keys, [_REVISION]
        )
