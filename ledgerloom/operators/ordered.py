"""Window operators over ordered groups: top-N, deduplication and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_group_values
from ledgerloom.operators.layout import (
    SOURCE_PARTITION_ID,
    repartition_by_key_and_source,
)

ROWS_PER_BLOCK = 1 << 16


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so each input task shuffles
    at most ``n`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def last_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``. Null keys also form groups.

    By default each input task sorts all its rows. Setting ``num_partitions`` distributes the sort over that many
    partitions, at the cost of an extra shuffle.
    """
    if num_partitions:
        df = (
            last_row_per_group(
                repartition_by_key_and_source(df, keys, num_partitions),
                [*keys, SOURCE_PARTITION_ID],
                order_by,
            )
            .drop(SOURCE_PARTITION_ID)
            .repartition(num_partitions, *keys)
        )
    return top_n_per_group(
        df, keys, [F.desc(column) for column in order_by], 1, "_rank"
    ).drop("_rank")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    total_col: str,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``total_col``, the cumulative sum of the non-null ``value_col`` per group, including the current row.

    ``order_by`` is any number of coarse-grained columns, such as dates, followed by a row number. Each group is split
    into blocks by row number range. Blocks are summed independently and then offset by the total of the preceding
    blocks, so only the block sums of a large group are processed in a single task.
    """
    *coarse_cols, row_number_col = order_by
    block_keys = [*keys, *coarse_cols, "_block"]
    blocked_df = df.withColumn(
        "_block", F.floor(F.col(row_number_col) / rows_per_block)
    )
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy(*coarse_cols, "_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        blocked_df.groupBy(*block_keys)
        .agg(F.sum(value_col).alias("_block_sum"))
        .select(
            *block_keys,
            F.coalesce(
                F.sum("_block_sum").over(preceding_blocks_window), F.lit(0)
            ).alias("_offset")
        )
    )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(row_number_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        join_group_values(blocked_df, offsets_df, block_keys)
        .withColumn(total_col, F.col("_offset") + F.sum(value_col).over(block_window))
        .drop("_block", "_offset")
    )
