"""Spending reports: monthly totals, cohort activity, dormant accounts, spend spikes and daily restatements."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.feeds import LOAD_DATE
from ledgerloom.functions.arrays import twice_median
from ledgerloom.functions.money import money_sum
from ledgerloom.functions.periods import day_literal, month_start
from ledgerloom.models.postings import (
    filter_dated_resolvable,
    decimal_signed_amount,
    get_purchases,
)
from ledgerloom.models.snapshots import ACTIVE, get_snapshots


def compute_monthly_totals(facts: DataFrame) -> DataFrame:
    """Compute monthly transaction counts, net amounts and exact active account counts.

    The four grouping sets are type and channel, type only, channel only, and the month total. Facts are
    pre-aggregated by account, month, type and channel, so the grouping sets expand those rows instead of every fact.
    """
    dimensions = ("month_start", "transaction_type", "channel")
    per_account = (
        filter_dated_resolvable(facts)
        .withColumn("month_start", month_start("transaction_date"))
        .groupBy(*dimensions, "account_id")
        .agg(
            F.count("*").alias("transactions"),
            F.sum(decimal_signed_amount()).alias("net"),
        )
    )
    grouping_sets = [
        dimensions,
        ("month_start", "transaction_type"),
        ("month_start", "channel"),
        ("month_start",),
    ]
    level = F.get(
        F.lit(["TYPE_CHANNEL", "TYPE", "CHANNEL", "MONTH"]), F.grouping_id().cast("int")
    )
    metrics = {
        "transaction_count": F.sum("transactions"),
        "net_amount": money_sum("net"),
        "active_accounts": F.count_distinct("account_id"),
    }
    return (
        per_account.groupingSets(grouping_sets, *dimensions)
        .agg(
            level.alias("level"),
            *(value.alias(name) for name, value in metrics.items())
        )
        .select("month_start", "level", "transaction_type", "channel", *metrics)
    )


def compute_daily_restatements(facts: DataFrame) -> DataFrame:
    """Return every version of each day's totals, as shown in the daily mart after each load that changed them."""
    by_load = Window.partitionBy("transaction_date").orderBy(LOAD_DATE)
    return (
        filter_dated_resolvable(facts)
        .groupBy("transaction_date", LOAD_DATE)
        .agg(
            F.count("*").alias("added_transactions"),
            money_sum(decimal_signed_amount()).alias("added_amount"),
        )
        .select(
            "transaction_date",
            LOAD_DATE,
            F.row_number().over(by_load).alias("version"),
            "added_transactions",
            "added_amount",
            F.sum("added_transactions").over(by_load).alias("total_transactions"),
            F.sum("added_amount").over(by_load).alias("total_signed_amount"),
            F.lead(LOAD_DATE).over(by_load).alias("superseded_on"),
        )
    )


def compute_cohort_activity(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Group accounts into cohorts by opening month and compute each cohort's monthly purchasing accounts and spend."""
    account_cohorts = (
        get_snapshots(history)
        .groupBy("account_id")
        .agg(month_start(F.max_by("open_date", "snapshot_date")).alias("cohort_month"))
        .where(F.col("cohort_month").isNotNull())
    )
    cohort_sizes = account_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_accounts")
    )
    activity = (
        get_purchases(facts)
        .groupBy("account_id", month_start("transaction_date").alias("activity_month"))
        .agg(F.sum("spend").alias("spend"))
        .join(account_cohorts, "account_id")
        .where(F.col("activity_month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "activity_month")
        .agg(
            F.count("*").alias("active_accounts"),
            money_sum("spend").alias("total_spend"),
        )
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "activity_month",
        F.months_between("activity_month", "cohort_month")
        .cast("int")
        .alias("months_on_book"),
        "cohort_accounts",
        "active_accounts",
        (F.col("active_accounts") / F.col("cohort_accounts")).alias("active_share"),
        "total_spend",
    )


def find_dormant_accounts(
    facts: DataFrame, history: DataFrame, report_date: date | None, idle_days: int = 60
) -> DataFrame:
    """Find accounts active on ``report_date`` with no purchase for ``idle_days``, with their limit and balance."""
    as_of_date = day_literal(report_date)
    latest_state = F.max_by(
        F.struct("account_status", "credit_limit", "current_balance"), "snapshot_date"
    )
    active_accounts = (
        get_snapshots(history)
        .where(F.col("snapshot_date") <= as_of_date)
        .groupBy("account_id")
        .agg(latest_state.alias("state"), F.min("snapshot_date").alias("first_listed"))
        .where(F.col("state.account_status") == ACTIVE)
    )
    last_purchases = (
        get_purchases(facts)
        .where(F.col("transaction_date") <= as_of_date)
        .groupBy("account_id")
        .agg(F.max("transaction_date").alias("last_purchase_date"))
    )
    return (
        active_accounts.join(last_purchases, "account_id", "left")
        .withColumn(
            "idle_days",
            F.datediff(as_of_date, F.coalesce("last_purchase_date", "first_listed")),
        )
        .where(F.col("idle_days") >= idle_days)
        .select(
            "account_id",
            "last_purchase_date",
            "idle_days",
            "state.credit_limit",
            "state.current_balance",
        )
    )


def detect_spend_spikes(
    facts: DataFrame, window_days: int = 30, min_baseline_days: int = 5, factor: int = 5
) -> DataFrame:
    """Find days on which an account spent more than ``factor`` times its baseline.

    The baseline is the exact median daily spend over the preceding ``window_days``, counting only days with purchases.
    """
    baseline_window = (
        Window.partitionBy("account_id")
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(-window_days, -1)
    )
    doubled_median = F.col("twice_usual")
    day_spend = F.col("day_spend")
    median_spend = doubled_median.cast("double") / 2
    return (
        get_purchases(facts)
        .groupBy("account_id", "transaction_date")
        .agg(
            F.count("*").alias("purchase_count"), money_sum("spend").alias("day_spend")
        )
        .withColumn("baseline", F.collect_list("day_spend").over(baseline_window))
        .where(F.size("baseline") >= min_baseline_days)
        # Wrapping the sort in a generator (explode) evaluates it once instead of inlining it at each use in the filter.
        .withColumn("baseline", F.explode(F.array(F.sort_array("baseline"))))
        .withColumn("twice_usual", twice_median(F.col("baseline")))
        .where((doubled_median > 0) & (day_spend * 2 > doubled_median * factor))
        .select(
            "account_id",
            "transaction_date",
            "purchase_count",
            "day_spend",
            F.size("baseline").alias("baseline_days"),
            median_spend.alias("usual_spend"),
            (day_spend.cast("double") / median_spend).alias("spike_ratio"),
        )
    )
