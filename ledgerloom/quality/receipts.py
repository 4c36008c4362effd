"""Reconcile Bronze row counts against ingestion receipts to detect data loss or duplication after landing."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.feeds import Feed
from ledgerloom.quality.checks import raise_on_failures, compare_row_count
from ledgerloom.runtime.frames import create_local_df
from ledgerloom.sources.lake import Lake

RECEIPT_SCHEMA = "feed string, source_file string, rows_written bigint"

_FILE_KEY = ["feed", "source_file"]


def audit_receipts(
    bronze_by_feed: Mapping[Feed, DataFrame], receipts: DataFrame, strict: bool = False
) -> DataFrame:
    """Return the expected and stored row counts and a ``status`` for each file that has rows or receipts.

    The audit is read-only and scans a single Bronze column. A file is UNVERIFIED without a complete set of receipts,
    otherwise OK, LOST (no rows left), SHORT or EXCESS. With ``strict``, any mismatch raises
    :class:`~ledgerloom.quality.checks.DataQualityError` instead.
    """
    stored_counts = (
        df.groupBy(
            F.lit(feed.name).alias("feed"), F.col("_source_file").alias("source_file")
        ).count()
        for feed, df in bronze_by_feed.items()
    )
    expected_counts = receipts.groupBy(*_FILE_KEY).agg(
        F.count("*").alias("receipts"),
        F.when(F.count("rows_written") == F.count("*"), F.sum("rows_written")).alias(
            "expected_rows"
        ),
    )
    stored_rows = F.zeroifnull("count")
    difference = stored_rows - F.col("expected_rows")
    status = (
        F.when(difference.isNull(), "UNVERIFIED")
        .when(difference == 0, "OK")
        .when(stored_rows == 0, "LOST")
    )
    audit_df = expected_counts.join(
        reduce(DataFrame.unionByName, stored_counts), _FILE_KEY, "full"
    ).select(
        *_FILE_KEY,
        F.zeroifnull("receipts").alias("receipts"),
        "expected_rows",
        stored_rows.alias("stored_rows"),
        difference.alias("difference"),
        status.when(difference < 0, "SHORT").otherwise("EXCESS").alias("status"),
    )
    if strict:
        mismatched_df = audit_df.where("difference <> 0").select(
            "source_file", "stored_rows", "expected_rows"
        )
        raise_on_failures(
            compare_row_count(*row) for row in sorted(mismatched_df.collect())
        )
    return audit_df


def audit_lake(lake: Lake, strict: bool = False) -> DataFrame:
    """Run :func:`audit_receipts` on a lake using its stored receipts. Inherited files have no receipts."""
    receipt_rows = [
        (feed.name, receipt.file_name, receipt.rows)
        for feed, table in lake.bronze.items()
        for receipt in map(table.receipt, table.landed_dates())
    ]
    bronze_by_feed = {feed: table.read() for feed, table in lake.bronze.items()}
    return audit_receipts(
        bronze_by_feed,
        create_local_df(lake.spark, receipt_rows, RECEIPT_SCHEMA),
        strict,
    )
