"""Predict which active accounts will be suspended within four weeks."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.feeds import LOAD_DATE
from ledgerloom.functions.periods import day_literal
from ledgerloom.learning.trees import RiskModel
from ledgerloom.models.postings import (
    FEE,
    INTEREST,
    PAYMENT,
    PURCHASE,
    is_transaction_type,
)
from ledgerloom.models.snapshots import ACTIVE, SUSPENDED, get_snapshots
from ledgerloom.operators.layout import estimate_num_partitions

HORIZON_DAYS = 28

# Each transaction type yields two activity features: a recent count and a daily average over the account's history.
_COUNTED_TRANSACTION_TYPES = {
    "purchases": PURCHASE,
    "payments": PAYMENT,
    "fees": FEE,
    "interest": INTEREST,
    "cash": "CASH_ADVANCE",
}
_RECENT_DAYS = 45

FEATURE_COLUMNS = (
    "utilization",
    "utilization_rise",
    "was_suspended_before",
    "days_since_payment",
    *_COUNTED_TRANSACTION_TYPES,
    *(f"daily_{name}" for name in _COUNTED_TRANSACTION_TYPES),
)


def select_training_dates(
    start_date: date, cutoff_date: date, spacing_days: int = 14
) -> list[date]:
    """Return evenly spaced dates, back to ``start_date``, whose four-week label window is complete by ``cutoff_date``.

    The label windows overlap, so every suspension after the earliest date contributes a label.
    """
    return [
        cutoff_date - timedelta(days_ago)
        for days_ago in range(
            HORIZON_DAYS, (cutoff_date - start_date).days + 1, spacing_days
        )
    ]


def build_account_features(
    facts: DataFrame,
    history: DataFrame,
    as_of_dates: Sequence[date],
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` and the ``was_suspended`` label for each account active on each ``as_of`` date.

    Features are point-in-time: they use only snapshots dated and facts loaded on or before the date. The label covers
    the next four weeks. Facts, snapshots and as-of dates are merged into one timeline with at most one row per account
    per day, so extra dates cause no fan-out. By default, ``num_partitions`` scales with the row count of both inputs.
    """
    num_partitions = num_partitions or estimate_num_partitions(facts, history)
    status = F.col("account_status")
    epoch_day = F.unix_date("as_of")
    snapshots = get_snapshots(history).select(
        "account_id",
        F.col("snapshot_date").alias("as_of"),
        status.eqNullSafe(ACTIVE).alias("active"),
        status.eqNullSafe(SUSPENDED).alias("suspended"),
        F.when(
            F.col("credit_limit") >= 1, F.col("current_balance") / F.col("credit_limit")
        ).alias("used"),
    )
    date_spine = snapshots.select("account_id").distinct()
    date_spine = date_spine.withColumns(
        {
            "as_of": F.explode(F.array(*map(day_literal, as_of_dates))),
            "asked": F.lit(True),
        }
    )
    count_exprs = (
        F.count_if(is_transaction_type(txn_type)).alias(name)
        for name, txn_type in _COUNTED_TRANSACTION_TYPES.items()
    )
    activity = facts.select(
        "account_id", F.col(LOAD_DATE).alias("as_of"), "transaction_type"
    )
    activity = (
        activity.repartition(num_partitions, "account_id", "as_of")
        .groupBy("account_id", "as_of")
        .agg(*count_exprs)
    )
    events = snapshots.unionByName(date_spine, allowMissingColumns=True).unionByName(
        activity, allowMissingColumns=True
    )
    timeline = events.repartition(num_partitions, "account_id").groupBy(
        "account_id", "as_of"
    )
    timeline = timeline.agg(*(F.max(name).alias(name) for name in events.columns[2:]))

    def range_window(start: int, end: int = 0) -> WindowSpec:
        return (
            Window.partitionBy("account_id").orderBy(epoch_day).rangeBetween(start, end)
        )

    cumulative_window = range_window(Window.unboundedPreceding)
    lagged_window = range_window(Window.unboundedPreceding, -HORIZON_DAYS)
    utilization = F.last("used", ignorenulls=True).over(cumulative_window)
    has_record = F.col("active").isNotNull() | F.col("payments").isNotNull()
    history_days = (
        epoch_day - F.min(F.when(has_record, epoch_day)).over(cumulative_window) + 1
    )
    days_since_payment = F.coalesce(
        epoch_day
        - F.max(F.when(F.col("payments") > 0, epoch_day)).over(cumulative_window),
        history_days,
    )
    features_df = timeline.select(
        "account_id",
        "as_of",
        utilization.alias("utilization"),
        (utilization - F.last("used", ignorenulls=True).over(lagged_window)).alias(
            "utilization_rise"
        ),
        (F.count_if("suspended").over(cumulative_window) > 0).alias(
            "was_suspended_before"
        ),
        days_since_payment.alias("days_since_payment"),
        *(
            F.zeroifnull(F.sum(name).over(range_window(-_RECENT_DAYS))).alias(name)
            for name in _COUNTED_TRANSACTION_TYPES
        ),
        *(
            (F.zeroifnull(F.sum(name).over(cumulative_window)) / history_days).alias(
                f"daily_{name}"
            )
            for name in _COUNTED_TRANSACTION_TYPES
        ),
        (F.count_if("suspended").over(range_window(1, HORIZON_DAYS)) > 0).alias(
            "was_suspended"
        ),
        (
            F.col("asked") & F.last("active", ignorenulls=True).over(cumulative_window)
        ).alias("wanted"),
    )
    return features_df.where("wanted").drop("wanted")


def fit(training_df: DataFrame) -> RiskModel:
    """Train on account features built for the dates from :func:`select_training_dates`."""
    return RiskModel.fit(
        training_df, FEATURE_COLUMNS, "was_suspended", trees=40, depth=5
    )


def score(model: RiskModel, features_df: DataFrame) -> DataFrame:
    """Add ``risk``, between 0 and 1, to a DataFrame containing ``FEATURE_COLUMNS``."""
    return model.score(features_df, "risk")
