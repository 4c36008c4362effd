"""Skew-resistant joins: size-checked broadcasts, lookups that support AQE skew splitting, and hot-key salting."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerloom.runtime.frames import create_local_df

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20

SALT = "_salt"
ROWS_PER_SALT_BUCKET = 20_000
# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_SALT_BUCKETS_PER_PARTITION = 4


def broadcast_if_small(lookup_df: DataFrame, rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if the row count and string bytes are within limits; otherwise return the input as is.

    Pass ``rows`` to skip the size-check job when the row count is known and the values are short.
    """
    string_bytes = 0
    if rows is None:
        string_cols = [name for name, dtype in lookup_df.dtypes if dtype == "string"]
        row_sizes = lookup_df.select(
            F.octet_length(F.concat_ws("", *string_cols))
        ).take(MAX_BROADCAST_ROWS + 1)
        rows = len(row_sizes)
        string_bytes = sum(size for (size,) in row_sizes)
    return (
        F.broadcast(lookup_df)
        if rows <= MAX_BROADCAST_ROWS and string_bytes <= MAX_BROADCAST_BYTES
        else lookup_df
    )


def join_group_values(
    rows: DataFrame, per_group: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates back to ``rows``. The join is null-safe, matching ``groupBy`` semantics.

    A plain equi-join would reuse the aggregation's partitioning, which prevents adaptive query execution (AQE) from
    splitting skewed partitions. Null-safe keys force a separate shuffle on each side, which AQE can split.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()),
    )
    return rows.join(per_group.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def null_safe_semi_join(
    rows: DataFrame, keys: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all its columns, treating nulls as equal.

    A small ``keys`` table is broadcast to avoid a shuffle. Otherwise ``num_partitions`` sets the shuffle partition
    count. Spark does not split skewed partitions when it is set, so neither side should have a hot key.
    """
    lookup_df = broadcast_if_small(keys)
    if not num_partitions or lookup_df is not keys:
        return join_group_values(rows, lookup_df, keys.columns, "semi")
    # Struct equality is null-safe. Use an inner join because a semi join would be pushed below the repartition.
    key = F.struct(*keys.columns).alias("_key")
    distinct_keys = (
        keys.select(key)
        .repartition(num_partitions, "_key")
        .distinct()
        .hint("shuffle_hash")
    )
    return (
        rows.select("*", key)
        .repartition(num_partitions, "_key")
        .join(distinct_keys, "_key")
        .drop("_key")
    )


def salt_hot_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    id_cols: Sequence[str],
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` column to both join sides so that no (key, salt) pair has much more than one task's share of ``rows``.

    Rows with a hot key, including null, are assigned to salt buckets by hashing ``id_cols``, which keeps task retries
    deterministic. Matching ``lookup_df`` rows are replicated to every bucket. All other keys use a single bucket.
    """
    spark = rows.sparkSession
    key_counts = rows.groupBy(key).count().where(F.col("count") > rows_per_slice)
    hot_key_counts = key_counts.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
    if not hot_key_counts:
        return rows.withColumn(SALT, F.lit(0)), lookup_df.withColumn(SALT, F.lit(0))

    max_buckets = _SALT_BUCKETS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = create_local_df(
        spark,
        [
            (value, min(math.ceil(count / rows_per_slice), max_buckets))
            for value, count in hot_key_counts
        ],
        StructType(
            [
                StructField(key, rows.schema[key].dataType),
                StructField("_slices", IntegerType()),
            ]
        ),
    )
    hot_keys = broadcast_if_small(hot_keys, len(hot_key_counts))
    num_buckets = F.coalesce("_slices", F.lit(1))
    salted_df = join_group_values(rows, hot_keys, [key], "left").withColumn(
        SALT, F.pmod(F.hash(*id_cols), num_buckets)
    )
    replicated_df = lookup_df.join(hot_keys, key, "left").withColumn(
        SALT, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.drop("_slices"), replicated_df.drop("_slices")
