"""Shuffle small fixed-size records (up to one per word) as packed binary blocks instead of individual rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.batches import Columns, rebatch_by_keys, map_batches
from ledgerloom.llm.kernels.ragged import run_offsets

RecordTransform = Callable[[np.ndarray], np.ndarray]

_RECORDS_PER_FLUSH = 1 << 19


@dataclass(frozen=True)
class GroupedRecords:
    """NumPy records of dtype ``layout``, partitioned by their ``group`` field. Each group must fit in task memory."""

    blocks: DataFrame
    layout: np.dtype

    @classmethod
    def of(
        cls,
        df: DataFrame,
        layout: np.dtype,
        map_func: Callable[[Iterator], Iterable],
        combine_func: RecordTransform,
    ) -> GroupedRecords:
        """Convert each partition's batches to record arrays with ``map_func`` and shuffle them by group.

        ``combine_func`` is a map-side combiner that receives about half a million records at a time. It must
        pre-aggregate or redistribute any records that would skew a group.
        """
        blocks = map_batches(
            df,
            lambda batches: _serialize_records(map_func(batches), combine_func),
            "group int, block binary",
        )
        return cls(
            blocks.repartitionById(
                _get_shuffle_partitions(df.sparkSession), "group"
            ).sortWithinPartitions("group"),
            layout,
        )

    def regroup(
        self,
        reduce_func: RecordTransform,
        layout: np.dtype,
        combine_func: RecordTransform,
    ) -> GroupedRecords:
        """Apply ``reduce_func`` to each group and shuffle the resulting records by their new group."""
        read_groups = partial(_deserialize_records, self.layout)
        return GroupedRecords.of(
            self.blocks,
            layout,
            lambda batches: map(reduce_func, read_groups(batches)),
            combine_func,
        )

    def to_rows(
        self, reduce_func: Callable[[np.ndarray], Columns], schema: str
    ) -> DataFrame:
        """Apply ``reduce_func`` to each group and return the results as a DataFrame with ``schema``."""
        read_groups = partial(_deserialize_records, self.layout)
        return map_batches(
            self.blocks, lambda batches: map(reduce_func, read_groups(batches)), schema
        )


def compute_group_count(
    spark: SparkSession, num_records: int, records_per_group: int
) -> int:
    """Return the number of groups for ``num_records``, rounded up so round-robin assignment to tasks is even."""
    return (
        num_records // (records_per_group * _get_shuffle_partitions(spark)) + 1
    ) * _get_shuffle_partitions(spark)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _serialize_records(
    arrays: Iterable[np.ndarray], combine_func: RecordTransform
) -> Iterator[Columns]:
    for records in map(combine_func, _buffer_records(arrays)):
        records = records.take(np.argsort(records["group"], kind="stable"))
        group_starts = run_offsets(records["group"])[:-1]
        # Transpose each block so that the high bytes of small numbers are contiguous and compress well.
        byte_matrix = records.view(np.uint8).reshape(-1, records.itemsize)
        yield {
            "group": records["group"][group_starts],
            "block": [
                block.T.tobytes() for block in np.split(byte_matrix, group_starts[1:])
            ],
        }


def _deserialize_records(layout: np.dtype, batches: Iterator) -> Iterator[np.ndarray]:
    for group in rebatch_by_keys(batches, ["group"]):
        blocks = [
            np.frombuffer(block, np.uint8).reshape(layout.itemsize, -1)
            for block in group["block"].to_pylist()
        ]
        yield np.hstack(blocks).T.ravel().view(layout)


def _buffer_records(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for records in arrays:
        buffer.append(records)
        count += len(records)
        if count >= _RECORDS_PER_FLUSH:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)
