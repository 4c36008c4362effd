"""Account snapshots and point-in-time lookups over the account history.

An account has at most one snapshot per day, so a per-account window never holds more rows than there are days.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.feeds import ARRIVAL_ORDER
from ledgerloom.functions.money import check_money_overflow
from ledgerloom.functions.periods import day_literal, explode_periods
from ledgerloom.operators.as_of import as_of_join
from ledgerloom.operators.joins import SALT, salt_hot_keys

# Account statuses used in business logic; they are matched exactly.
ACTIVE, SUSPENDED = "ACTIVE", "SUSPENDED"


def get_snapshots(history: DataFrame) -> DataFrame:
    """Return history rows with an account and date, adding ``snapshot_date`` and decimal ``balance`` and ``limit``."""
    return history.where(
        "account_id IS NOT NULL AND _record_valid_from IS NOT NULL"
    ).withColumns(
        {
            "snapshot_date": F.col("_record_valid_from"),
            "balance": check_money_overflow("_balance_money", "current_balance"),
            "limit": check_money_overflow("_limit_money", "credit_limit"),
        }
    )


def select_amount_columns(history: DataFrame) -> DataFrame:
    """Select only the columns needed for balance and limit lookups, so the history is cheap to store and reuse."""
    amount_cols = ("credit_limit", "current_balance", "_limit_money", "_balance_money")
    return history.select("account_id", "_record_valid_from", *amount_cols)


def account_snapshot_window() -> WindowSpec:
    """Return a window partitioned by account and ordered by ascending snapshot date."""
    return Window.partitionBy("account_id").orderBy("snapshot_date")


def build_snapshot_intervals(history: DataFrame, until: date | None) -> DataFrame:
    """Return snapshots up to ``until`` with their validity intervals.

    ``next_date`` is the account's next snapshot date and ``last_day`` is the inclusive end of the interval. An
    account's latest snapshot has a null ``next_date`` and is valid through ``until``.
    """
    end_date = day_literal(until)
    return (
        get_snapshots(history)
        .where(F.col("snapshot_date") <= end_date)
        .withColumn(
            "next_date", F.lead("snapshot_date").over(account_snapshot_window())
        )
        .withColumn("last_day", F.coalesce(F.date_sub("next_date", 1), end_date))
    )


def get_period_end_snapshots(
    history: DataFrame, until: date | None, unit: str, period_col: str
) -> DataFrame:
    """Return each account's snapshot as of the end of every week or month.

    Periods run from the account's first snapshot through the period containing ``until``. The ``period_col``
    column holds the period's start date.
    """
    # A snapshot is the period-end state up to, but excluding, the period that contains the next snapshot.
    last_period_start = F.trunc(
        F.coalesce(F.date_sub(F.trunc("next_date", unit), 1), "last_day"), unit
    )
    periods = explode_periods(F.trunc("snapshot_date", unit), last_period_start, unit)
    return build_snapshot_intervals(history, until).withColumn(period_col, periods)


def with_account_state(
    periods_df: DataFrame,
    history: DataFrame,
    as_of_date: Column,
    value_cols: Sequence[Column | str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add snapshot ``value_cols`` as of ``as_of_date`` to a DataFrame with one row per account and calendar period."""
    return as_of_join(
        periods_df,
        get_snapshots(history),
        ["account_id"],
        as_of_date,
        "snapshot_date",
        value_cols,
        num_partitions,
    )


def join_transactions_to_snapshots(
    transactions: DataFrame, history: DataFrame, value_cols: Sequence[Column | str]
) -> DataFrame:
    """Add snapshot ``value_cols`` as of each transaction's date, salting hot accounts to avoid skew."""
    salted_transactions, salted_snapshots = salt_hot_keys(
        transactions, get_snapshots(history), "account_id", ARRIVAL_ORDER
    )
    join_keys = ["account_id", SALT]
    return as_of_join(
        salted_transactions,
        salted_snapshots,
        join_keys,
        F.col("transaction_date"),
        "snapshot_date",
        value_cols,
    ).drop(SALT)
