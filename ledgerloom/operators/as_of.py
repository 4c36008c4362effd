"""Backward as-of (point-in-time) join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    as_of_date: Column,
    valid_from_col: str,
    value_cols: Sequence[Column | str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add to each row the ``value_cols`` of the latest version of its key effective on or before ``as_of_date``.

    All values come from the same version, so nulls are not filled from older ones. They are all null if no version
    matches or the key or date is null. ``versions_df`` must have at most one row per key and ``valid_from_col``.

    Both sides are unioned into one timeline per key and the version is forward-filled. This takes one shuffle and
    never matches a row to more than one version. Each key is sorted in a single task, so ``df`` should be aggregated
    to calendar periods or salted with :func:`~ledgerloom.operators.joins.salt_hot_keys`. ``num_partitions`` sets the
    shuffle partition count; by default Spark chooses it.
    """
    changes_df = versions_df.dropna(subset=[*keys, valid_from_col]).select(
        *keys,
        F.col(valid_from_col).alias("_day"),
        F.struct(*value_cols).alias("_version")
    )
    timeline_df = df.withColumn("_day", as_of_date).unionByName(
        changes_df, allowMissingColumns=True
    )
    if num_partitions:
        timeline_df = timeline_df.repartition(num_partitions, *keys)
    is_left_row = F.col("_version").isNull()
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy("_day", is_left_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline_df.withColumn(
            "_current", F.last("_version", ignorenulls=True).over(fill_window)
        )
        .where(is_left_row)
        .select(*df.columns, "_current.*")
    )
