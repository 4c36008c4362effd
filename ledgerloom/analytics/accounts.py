"""Account history reports built from irregularly spaced snapshots.

A snapshot is valid until the account's next one; the latest is valid through ``until``, the last reporting date.
These reports use the validity intervals directly and never expand the history to one row per account and day.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY_TOTAL_TYPE, zero_if_null
from ledgerloom.functions.periods import explode_periods, month_start
from ledgerloom.models.snapshots import (
    account_snapshot_window,
    get_period_end_snapshots,
    build_snapshot_intervals,
    get_snapshots,
)

# A change in any of these columns starts a new version of the account.
SCD_TRACKED_COLUMNS = ("customer_name", "account_status", "credit_limit")


def build_account_scd2(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per run of snapshots with unchanged ``SCD_TRACKED_COLUMNS``."""
    attributes = F.struct(*SCD_TRACKED_COLUMNS)
    starts_version = ~attributes.eqNullSafe(
        F.lag(attributes).over(account_snapshot_window())
    )
    valid_to = F.date_sub(
        F.lead("valid_from").over(Window.partitionBy("account_id").orderBy("version")),
        1,
    )
    return (
        get_snapshots(history)
        .withColumn("starts_version", starts_version)
        .withColumn(
            "version",
            F.count_if("starts_version").over(account_snapshot_window()).cast("int"),
        )
        .groupBy("account_id", "version", *SCD_TRACKED_COLUMNS)
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.count("*").alias("snapshot_count"),
        )
        .withColumn("valid_to", valid_to)
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(
            "account_id",
            "version",
            *SCD_TRACKED_COLUMNS,
            "valid_from",
            "valid_to",
            "is_current",
            "snapshot_count"
        )
    )


def compute_monthly_average_balances(
    history: DataFrame, until: date | None
) -> DataFrame:
    """Compute the average daily balance and the highest balance per account and month."""
    month = F.col("month_start")
    balance = F.col("balance")
    overlap_days = (
        F.datediff(
            F.least("last_day", F.last_day(month)), F.greatest("snapshot_date", month)
        )
        + 1
    )
    known_days = F.sum(F.when(balance.isNotNull(), overlap_days).otherwise(0))
    return (
        build_snapshot_intervals(history, until)
        .withColumn(
            "month_start",
            explode_periods(
                month_start("snapshot_date"), month_start("last_day"), "month"
            ),
        )
        .groupBy("account_id", "month_start")
        .agg(
            F.sum(overlap_days).cast("int").alias("covered_days"),
            known_days.cast("int").alias("known_days"),
            F.try_divide(
                F.sum(balance * overlap_days).cast("double"), known_days
            ).alias("average_balance"),
            F.max(balance).cast(MONEY_TOTAL_TYPE).alias("highest_balance"),
        )
    )


def compute_daily_exposure(history: DataFrame, until: date | None) -> DataFrame:
    """Compute account counts, outstanding balances and credit limits per day and status.

    Each snapshot emits a positive delta on its own date and a negative one on the next snapshot's date. Deltas are
    pre-aggregated by status and day, so each running-total partition has at most one row per calendar day.
    """
    metrics = {
        "accounts": F.lit(1),
        "total_balance": F.coalesce("balance", F.lit(0)),
        "total_limit": F.coalesce("limit", F.lit(0)),
        "unknown_balance_accounts": F.col("current_balance").isNull().cast("int"),
        "over_limit_accounts": F.when(
            F.col("current_balance") > F.col("credit_limit"), 1
        ).otherwise(0),
    }
    # Every interval emits an end event (the latest on the day after ``until``), which bounds each status's date range.
    events = F.stack(
        F.lit(2), "snapshot_date", F.lit(1), F.date_add("last_day", 1), F.lit(-1)
    ).alias("day", "sign")
    by_day = Window.partitionBy("account_status").orderBy("day")
    return (
        build_snapshot_intervals(history, until)
        .select(
            "account_status",
            *(value.alias(name) for name, value in metrics.items()),
            events
        )
        .groupBy("account_status", "day")
        .agg(
            *(
                F.sum(
                    F.when(F.col("sign") > 0, F.col(name)).otherwise(-F.col(name))
                ).alias(name)
                for name in metrics
            )
        )
        .withColumns(
            {
                "next_day": F.lead("day").over(by_day),
                **{name: F.sum(name).over(by_day) for name in metrics},
            }
        )
        .where(F.col("accounts") > 0)
        .withColumn(
            "as_of_date",
            explode_periods(F.col("day"), F.date_sub("next_day", 1), "day"),
        )
        .select("as_of_date", "account_status", *metrics)
    )


def find_limit_breaches(history: DataFrame, until: date | None) -> DataFrame:
    """Find each account's runs of consecutive over-limit snapshots. Ongoing breaches have a null ``end_date``."""
    excess = F.col("balance") - F.col("limit")
    return (
        build_snapshot_intervals(history, until)
        .withColumn("over", F.coalesce(excess > 0, F.lit(False)))
        .withColumn(
            "episode", F.count_if(~F.col("over")).over(account_snapshot_window())
        )
        .where(F.col("over"))
        .groupBy("account_id", "episode")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.max_by("next_date", "snapshot_date").alias("end_date"),
            (F.datediff(F.max("last_day"), F.min("snapshot_date")) + 1).alias(
                "days_over"
            ),
            F.count("*").alias("snapshot_count"),
            F.max(excess).cast(MONEY_TOTAL_TYPE).alias("peak_excess"),
        )
        .drop("episode")
    )


def compute_status_roll_rates(history: DataFrame, until: date | None) -> DataFrame:
    """Compute the account count, opening balance and roll rate for each month-over-month status transition."""
    by_month = Window.partitionBy("account_id").orderBy("month_start")
    by_from_status = Window.partitionBy("month_start", "from_status")
    return (
        get_period_end_snapshots(history, until, "month", "month_start")
        .withColumn(
            "opening", F.lag(F.struct("account_status", "balance")).over(by_month)
        )
        .where(F.col("opening").isNotNull())
        .groupBy(
            "month_start",
            F.col("opening.account_status").alias("from_status"),
            F.col("account_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("accounts"),
            zero_if_null(F.sum("opening.balance")).alias("opening_balance"),
        )
        .withColumn(
            "roll_rate", F.col("accounts") / F.sum("accounts").over(by_from_status)
        )
    )
