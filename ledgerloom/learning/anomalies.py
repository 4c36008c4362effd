"""Unsupervised anomaly scoring of each transaction relative to its account.

Each component yields a *surprise*: the negative log-likelihood of the value given the account's other
transactions. Leave-one-out statistics stop an outlier from masking itself, and a weak prior avoids inflated
scores for accounts with few transactions. All components share the same unit, so they can be summed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.feeds import ARRIVAL_ORDER
from ledgerloom.functions.casts import has_text
from ledgerloom.learning.features import (
    CHANNELS,
    encode_channel,
    quantize_log_amount,
    with_known_type,
)
from ledgerloom.models.silver import cast_transactions
from ledgerloom.models.snapshots import ACTIVE, with_account_state
from ledgerloom.operators.joins import join_group_values
from ledgerloom.operators.layout import estimate_num_partitions
from ledgerloom.runtime.folders import Folder
from ledgerloom.runtime.workspace import materialize

# Maps each score component's column to its ``main_reason`` label.
ANOMALY_COMPONENTS = {
    "amount_surprise": "AMOUNT",
    "merchant_surprise": "MERCHANT",
    "channel_surprise": "CHANNEL",
    "timing_surprise": "TIMING",
    "standing_surprise": "STANDING",
}

# Weight of the prior, as a pseudo-count of the account's own transactions.
PRIOR_ROWS = 5
LOG_AMOUNT_SCALE = 100
# Variance floor: a deviation of about 25% is never an outlier, even for an account that always pays the same amount.
_MIN_VARIANCE = (0.25 * LOG_AMOUNT_SCALE) ** 2
# Penalty added if the account was not active that day, and again if the amount alone exceeds its credit limit.
_ACCOUNT_STATUS_SURPRISE = 2.0


def compute_anomaly_scores(
    bronze_transactions: DataFrame,
    codes: DataFrame,
    history: DataFrame,
    scratch: Folder,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per Bronze transaction with its component scores, total ``anomaly_score`` and ``main_reason``.

    A component that cannot be computed because of a missing account or unparseable value contributes zero. The result
    reads from ``scratch``, so write it out before that folder is deleted.

    Transactions are shuffled twice: to join the merchant counts, which are unbounded per account, and to join a single
    row of all other account features. Those are built with ``num_partitions``, which by default scales with the input.
    """
    output_cols = (
        *ARRIVAL_ORDER,
        "transaction_id",
        "account_id",
        "transaction_date",
        "amount",
    )
    # Merchants are only compared within an account, so a hash can replace the long name.
    merchant_hash = F.when(
        has_text("merchant_name"), F.xxhash64("merchant_name")
    ).alias("merchant")
    features = (
        "known_type",
        merchant_hash,
        quantize_log_amount(LOG_AMOUNT_SCALE).alias("size"),
        encode_channel().alias("channel"),
    )
    df = materialize(
        with_known_type(cast_transactions(bronze_transactions), codes).select(
            *output_cols, *features
        ),
        scratch,
    )
    with_account_df = df.where(has_text("account_id"))
    num_partitions = num_partitions or estimate_num_partitions(df, history)
    merchant_counts = (
        with_account_df.where(F.col("merchant").isNotNull())
        .groupBy("account_id", "merchant")
        .count()
    )
    # Referencing the count column lets both consumers of ``merchant_counts`` reuse one shuffle.
    distinct_merchants = merchant_counts.groupBy("account_id").agg(
        F.count_if(F.col("count") > 0).alias("merchants")
    )
    baselines = _collect_account_map(
        _compute_account_baselines(with_account_df, num_partitions),
        ["known_type", "channel"],
        "habits",
    )
    daily_features = _collect_account_map(
        _compute_account_day_features(with_account_df, history, num_partitions),
        ["transaction_date"],
        "days",
    )
    account_features = baselines.join(daily_features, "account_id", "left").join(
        distinct_merchants, "account_id", "left"
    )

    df = join_group_values(
        df,
        merchant_counts.withColumnRenamed("count", "visits"),
        ["account_id", "merchant"],
        "left",
    )
    df = join_group_values(df, account_features, ["account_id"], "left")
    baseline = F.try_element_at("habits", F.struct("known_type", "channel"))
    df = df.withColumns(
        {"habit": baseline, "day": F.try_element_at("days", "transaction_date")}
    )
    df = df.select("*", "habit.*", "day.*")

    account_violations = (
        F.col("account_status") != ACTIVE,
        F.abs("amount") > F.col("credit_limit"),
    )
    log_amount = F.col("size")
    other_count = F.col("account_rows") - 1
    num_merchants = F.col("merchants")
    leave_one_out_moments = (
        F.col("priced") - 1,
        F.col("sizes") - log_amount,
        F.col("squares") - log_amount * log_amount,
    )
    # Compare the merchant's smoothed share of the account's rows with a uniform distribution over its merchants.
    merchant_rarity = categorical_surprise(
        F.col("visits") - 1, other_count, num_merchants
    ) - F.log(num_merchants)
    surprises = {
        "amount_surprise": amount_surprise(
            *leave_one_out_moments, F.col("type_mean"), F.col("type_mean_square")
        ),
        "merchant_surprise": F.greatest(merchant_rarity, F.lit(0.0)),
        "channel_surprise": categorical_surprise(
            F.col("channel_rows") - 1, other_count, len(CHANNELS) + 1
        ),
        "timing_surprise": F.col("timing_surprise"),
        "standing_surprise": sum(
            F.when(violation, _ACCOUNT_STATUS_SURPRISE).otherwise(0.0)
            for violation in account_violations
        ),
    }
    total_score = sum(map(F.col, ANOMALY_COMPONENTS))
    reasons = (
        F.struct(F.col(name).alias("surprise"), F.lit(reason).alias("why"))
        for name, reason in ANOMALY_COMPONENTS.items()
    )
    return df.select(
        *output_cols,
        *(F.zeroifnull(value).alias(name) for name, value in surprises.items())
    ).withColumns(
        {
            "anomaly_score": total_score,
            "main_reason": F.when(total_score > 0, F.greatest(*reasons).why),
        }
    )


def categorical_surprise(
    category_count: Column, total_count: Column, num_categories: Column | int
) -> Column:
    """Return the negative log of a category's smoothed frequency among ``total_count`` other transactions."""
    return -F.log(
        (category_count + PRIOR_ROWS / num_categories) / (total_count + PRIOR_ROWS)
    )


def amount_surprise(
    count: Column,
    sum_values: Column,
    sum_squares: Column,
    prior_mean: Column,
    prior_mean_square: Column,
) -> Column:
    """Score the log amount (``size``) under a Student's t-distribution fitted to ``count`` other amounts."""
    mean = (sum_values + PRIOR_ROWS * prior_mean) / (count + PRIOR_ROWS)
    mean_square = (sum_squares + PRIOR_ROWS * prior_mean_square) / (count + PRIOR_ROWS)
    variance = F.greatest(mean_square - mean**2, F.lit(_MIN_VARIANCE))
    degrees_of_freedom = 8
    return (
        (degrees_of_freedom + 1)
        / 2
        * F.log1p((F.col("size") - mean) ** 2 / variance / degrees_of_freedom)
    )


def _collect_account_map(df: DataFrame, keys: list[str], output_col: str) -> DataFrame:
    """Collect a map per account from ``keys`` to the other columns. The code list or calendar bounds its size."""
    key = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
    entry = F.struct(key, F.struct(*df.drop("account_id", *keys).columns))
    return df.groupBy("account_id").agg(
        F.map_from_entries(F.collect_list(entry)).alias(output_col)
    )


def _compute_account_baselines(df: DataFrame, num_partitions: int) -> DataFrame:
    """Return the account's counts and amount moments, plus global type moments, per account, type and channel."""
    moments = {
        "priced": F.count("size"),
        "sizes": F.sum("size"),
        "squares": F.sum(F.col("size") * F.col("size")),
    }
    group_stats = df.groupBy("account_id", "known_type", "channel").agg(
        F.count("*").alias("rows"),
        *(value.alias(name) for name, value in moments.items())
    )
    mean_square = F.avg(F.col("size") * F.col("size")).alias("type_mean_square")
    type_stats = df.groupBy("known_type").agg(
        F.avg("size").alias("type_mean"), mean_square
    )
    group_stats = join_group_values(
        group_stats, type_stats, ["known_type"]
    ).repartition(num_partitions, "account_id")
    # Each account has one row per type and channel, so these window partitions stay small.
    baselines = group_stats.withColumns(
        {
            "account_rows": F.sum("rows").over(Window.partitionBy("account_id")),
            "channel_rows": F.sum("rows").over(
                Window.partitionBy("account_id", "channel")
            ),
            **{
                name: F.sum(name).over(Window.partitionBy("account_id", "known_type"))
                for name in moments
            },
        }
    )
    return baselines.drop("rows")


def _compute_account_day_features(
    df: DataFrame, history: DataFrame, num_partitions: int
) -> DataFrame:
    """Return status, credit limit and a timing score for weekday rarity and transaction volume, per account and day."""
    account_window = Window.partitionBy("account_id")
    transaction_date = F.col("transaction_date")
    daily_df = (
        df.where(transaction_date.isNotNull())
        .groupBy("account_id", "transaction_date")
        .count()
    )
    daily_df = with_account_state(
        daily_df,
        history,
        transaction_date,
        ["account_status", "credit_limit"],
        num_partitions,
    )
    active_days = F.count("*").over(account_window)
    daily_count = F.col("count")
    same_weekday_count = F.count("*").over(
        Window.partitionBy("account_id", F.weekday(transaction_date))
    )
    weekday_rarity = categorical_surprise(
        same_weekday_count - 1, active_days - 1, 7
    ) - F.log(F.lit(7))
    expected_count = (
        F.sum(daily_count).over(account_window) - daily_count + PRIOR_ROWS
    ) / (active_days - 1 + PRIOR_ROWS)
    burst_score = 2 * F.log(daily_count / expected_count)
    surprise = F.greatest(weekday_rarity, F.lit(0.0)) + F.greatest(
        burst_score, F.lit(0.0)
    )
    return daily_df.withColumn("timing_surprise", surprise).drop("count")
