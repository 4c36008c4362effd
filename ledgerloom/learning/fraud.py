"""Fraud scoring model, trained on reviewed transactions."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.feeds import LOAD_DATE
from ledgerloom.functions.casts import has_text
from ledgerloom.learning.features import (
    encode_channel,
    is_amount_multiple_of,
    quantize_log_amount,
)
from ledgerloom.learning.trees import RiskModel
from ledgerloom.models.postings import ONLINE
from ledgerloom.models.verdicts import get_latest_verdicts
from ledgerloom.operators.joins import join_group_values

FEATURE_COLUMNS = (
    "size",
    "is_whole",
    "channel_number",
    "has_merchant",
    "size_above_usual",
    "usual_online_share",
    "load_against_usual",
    "online_in_load",
    "days_since_first_visit",
)


def with_labels(
    transactions: DataFrame, reviews: DataFrame, cutoff_date: date
) -> DataFrame:
    """Add ``known_fraud`` to rows loaded through ``cutoff_date``, using the verdict as of the end of that day (UTC)."""
    cutoff_ts = datetime.combine(cutoff_date + timedelta(1), time(), UTC)
    verdicts = get_latest_verdicts(
        reviews.where(F.col("reviewed_at") < F.lit(cutoff_ts))
    )
    labelled = join_group_values(transactions, verdicts, ["transaction_id"], "left")
    return labelled.withColumn(
        "known_fraud", F.when(F.col(LOAD_DATE) <= cutoff_date, F.col("verdict"))
    ).drop("verdict")


def with_features(df: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add ``FEATURE_COLUMNS`` to ``df``, a subset of the typed ``transactions``.

    Features compare each row with its account's history and never use data from later loads. History is
    pre-aggregated by account and load date, so each window partition has at most one row per day.
    """
    log_amount = quantize_log_amount(100)
    is_online = F.col("channel") == ONLINE
    account_transactions = transactions.where(has_text("account_id"))
    history_window = (
        Window.partitionBy("account_id")
        .orderBy(LOAD_DATE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def historical_mean(sum_col: str, count_col: str) -> Column:
        return F.try_divide(
            F.sum(sum_col).over(history_window), F.sum(count_col).over(history_window)
        )

    account_stats = (
        account_transactions.groupBy("account_id", LOAD_DATE)
        .agg(
            F.count("*").alias("rows"),
            F.count(log_amount).alias("priced"),
            F.sum(log_amount).alias("sizes"),
            F.count_if(is_online).alias("online_in_load"),
        )
        .select(
            "account_id",
            LOAD_DATE,
            "online_in_load",
            historical_mean("sizes", "priced").alias("usual_size"),
            historical_mean("online_in_load", "rows").alias("usual_online_share"),
            (F.col("rows") / F.avg("rows").over(history_window)).alias(
                "load_against_usual"
            ),
        )
    )
    first_visits = account_transactions.groupBy("account_id", "merchant_name").agg(
        F.min(LOAD_DATE).alias("first_visit")
    )
    joined = join_group_values(df, account_stats, ["account_id", LOAD_DATE], "left")
    joined = join_group_values(
        joined, first_visits, ["account_id", "merchant_name"], "left"
    )
    return joined.withColumns(
        {
            "size": log_amount,
            "is_whole": is_amount_multiple_of(1),
            "channel_number": encode_channel(),
            "has_merchant": has_text("merchant_name"),
            "size_above_usual": log_amount - F.col("usual_size"),
            "days_since_first_visit": F.datediff(LOAD_DATE, "first_visit"),
        }
    ).select(*df.columns, *FEATURE_COLUMNS)


def fit(training_df: DataFrame) -> RiskModel:
    """Train on ``FEATURE_COLUMNS``, using the rows with a non-null ``known_fraud`` label."""
    return RiskModel.fit(training_df, FEATURE_COLUMNS, "known_fraud", trees=30, depth=6)


def score(model: RiskModel, features_df: DataFrame) -> DataFrame:
    """Add ``fraud_score``, between 0 and 1, to a DataFrame containing ``FEATURE_COLUMNS``."""
    return model.score(features_df, "fraud_score")
