"""Partitioning helpers that limit rows per task and avoid small files in date-partitioned writes."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 400_000
SOURCE_PARTITION_ID = "_part"

_OPEN_FILES_PER_TASK = 32


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Return a partition count that gives at most about ``ROWS_PER_TASK`` rows per task and uses every core.

    Spark sizes partitions by compressed bytes, but a narrow row that compresses to a few bytes takes hundreds in a
    hash table or sort.
    """
    total_rows = sum(df.count() for df in dfs)
    return max(
        math.ceil(total_rows / ROWS_PER_TASK),
        dfs[0].sparkSession.sparkContext.defaultParallelism,
    )


def repartition_by_key_and_source(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition by ``keys`` and the source partition id, which is added as the ``SOURCE_PARTITION_ID`` column.

    Spark's map-side aggregation holds all groups of an input partition in one task. This lets the same partial
    aggregation run in partitions of a controlled size, while a hot key's rows stay spread across tasks.
    """
    return rows.withColumn(SOURCE_PARTITION_ID, F.spark_partition_id()).repartition(
        num_partitions, *keys, SOURCE_PARTITION_ID
    )


def compute_partial_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    num_partitions: int,
) -> DataFrame:
    """Compute ``aggregates`` per key and source partition, for the caller to merge.

    See :func:`repartition_by_key_and_source` for how the rows are distributed.
    """
    return (
        repartition_by_key_and_source(rows, keys, num_partitions)
        .groupBy(*keys, SOURCE_PARTITION_ID)
        .agg(*aggregates)
        .drop(SOURCE_PARTITION_ID)
    )


def cluster_by(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance rows by the date ``column``. Spark splits skewed partitions and coalesces small ones."""
    return rows.hint("rebalance", column)


def is_clustered_by(stored_df: DataFrame, column: str) -> bool:
    """Check whether a stored table can be written partitioned by the date ``column`` without a shuffle.

    This holds if its scan uses more than half the cores and would write at most about twice the minimum number of
    files. The check reads only this column and can save shuffling the whole table.
    """
    tagged_df = stored_df.select(F.spark_partition_id().alias("task"), column)
    distinct_counts = map(
        F.approx_count_distinct, (F.xxhash64("task", column), "task", column)
    )
    num_files, num_partitions, num_dates = tagged_df.agg(*distinct_counts).first()
    num_cores = stored_df.sparkSession.sparkContext.defaultParallelism
    return 2 * num_partitions > num_cores and num_files <= 2 * (
        num_partitions + num_dates
    )


@contextmanager
def without_write_sort(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` in a session where partitioned writes keep one file open per date instead of sorting.

    By default Spark buffers, sorts and may spill all rows of a task, even if they are already clustered by date. With
    concurrent writers, a task sorts its remaining rows only once it hits the open-file limit. The setting is
    session-scoped and must not change for other running writes, so the rows are passed to a separate session.
    """
    spark = rows.sparkSession
    view_name = f"rows_{uuid4().hex}"
    writer_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - writer_session.conf.getAll.items():
        # Application-wide configs cannot be set on a session and do not need copying.
        with suppress(AnalysisException):
            writer_session.conf.set(key, value)
    writer_session.conf.set(
        "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES_PER_TASK
    )
    rows.createGlobalTempView(view_name)
    try:
        yield writer_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
