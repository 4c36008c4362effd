"""Duplicate charge detection, subscription detection and refund matching, keyed on account, merchant and amount."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.feeds import ARRIVAL_ORDER
from ledgerloom.functions.casts import has_text
from ledgerloom.functions.money import MONEY_TOTAL_TYPE
from ledgerloom.functions.periods import day_literal
from ledgerloom.models.postings import (
    REFUND,
    is_transaction_type,
    get_merchant_purchases,
    get_postings,
)
from ledgerloom.operators.joins import join_group_values
from ledgerloom.operators.ordered import with_running_total
from ledgerloom.runtime.workspace import materialize

_CHARGE_KEY = ("account_id", "merchant_name", "spend")


def find_duplicate_charges(facts: DataFrame) -> DataFrame:
    """Find charges repeated on the same day under different transaction ids. A redelivered id counts only once."""
    group_keys = ("account_id", "merchant_name", "transaction_date", "spend")
    return (
        _filter_charges(facts)
        .where(has_text("transaction_id"))
        .select(*group_keys, "transaction_id")
        .distinct()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("charges"),
            F.min("transaction_id").alias("first_transaction_id"),
            F.max("transaction_id").alias("last_transaction_id"),
        )
        .where(F.col("charges") > 1)
        .withColumns(
            {
                "spend": F.col("spend").cast(MONEY_TOTAL_TYPE),
                "excess_spend": (F.col("spend") * (F.col("charges") - 1)).cast(
                    MONEY_TOTAL_TYPE
                ),
            }
        )
    )


def detect_subscriptions(
    facts: DataFrame,
    report_date: date | None,
    gap_days: tuple[int, int] = (26, 35),
    min_charges: int = 3,
) -> DataFrame:
    """Find series of recurring charges with every gap within ``gap_days``, and flag those that may still be active."""
    by_date = Window.partitionBy(*_CHARGE_KEY).orderBy("transaction_date")
    gap = F.datediff("transaction_date", F.lag("transaction_date").over(by_date))
    return (
        _filter_charges(facts)
        .groupBy(*_CHARGE_KEY)
        # Each set holds at most one entry per calendar day. Most charges are one-offs and are filtered out here;
        # the rest need no further shuffle.
        .agg(F.collect_set("transaction_date").alias("dates"))
        .where(F.size("dates") >= min_charges)
        .select(*_CHARGE_KEY, F.explode("dates").alias("transaction_date"))
        .withColumn("breaks_series", ~gap.between(*gap_days))
        .withColumn("series", F.count_if("breaks_series").over(by_date))
        .groupBy(*_CHARGE_KEY, "series")
        .agg(
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            F.count("*").alias("charges"),
        )
        .where(F.col("charges") >= min_charges)
        .withColumn("spend", F.col("spend").cast(MONEY_TOTAL_TYPE))
        .withColumn(
            "still_running",
            F.datediff(day_literal(report_date), "last_date") <= gap_days[1],
        )
        .drop("series")
    )


def match_refunds(facts: DataFrame) -> DataFrame:
    """Match each refund to the latest preceding unmatched charge with the same account, merchant and amount, if any.

    Matching is LIFO: a charge pushes onto a stack and a refund pops from it, so a refund's match is the previous
    event at the same stack depth. Depth is a running total, computed in blocks. Charges sort before refunds within
    a day, so each depth occurs at most twice per day and the final window's partitions are bounded by the number
    of days. Each refund is compared with at most one charge.
    """
    columns = (*_CHARGE_KEY, "transaction_date", *ARRIVAL_ORDER, "transaction_id")
    refunds = materialize(
        get_postings(
            facts.where(is_transaction_type(REFUND) & has_text("merchant_name"))
        )
        .where(F.col("net") > 0)
        .withColumn("spend", F.col("net"))
        .select(*columns, F.lit(True).alias("is_refund"), F.lit(-1).alias("step"))
    )
    charges = _filter_charges(facts).select(
        *columns, F.lit(False).alias("is_refund"), F.lit(1).alias("step")
    )
    candidate_charges = join_group_values(
        charges, refunds.select(*_CHARGE_KEY).distinct(), _CHARGE_KEY, "semi"
    )
    events = materialize(refunds.unionByName(candidate_charges))

    with_depth = with_running_total(
        events,
        _CHARGE_KEY,
        ["transaction_date", "is_refund", *ARRIVAL_ORDER],
        "step",
        "pile",
    )
    stack_depth = F.col("pile") + F.col("is_refund").cast("int")
    by_depth = Window.partitionBy(*_CHARGE_KEY, stack_depth).orderBy(
        "transaction_date", "is_refund"
    )
    charge = F.when(~F.col("is_refund"), F.struct("transaction_id", "transaction_date"))
    return (
        with_depth.withColumn("match", F.lag(charge).over(by_depth))
        .where("is_refund")
        .select(
            "account_id",
            "merchant_name",
            F.col("transaction_id").alias("refund_id"),
            F.col("transaction_date").alias("refund_date"),
            F.col("spend").cast(MONEY_TOTAL_TYPE).alias("refund_amount"),
            F.col("match.transaction_id").alias("purchase_id"),
            F.col("match.transaction_date").alias("purchase_date"),
            F.datediff("transaction_date", "match.transaction_date").alias(
                "days_to_refund"
            ),
        )
    )


def _filter_charges(facts: DataFrame) -> DataFrame:
    return get_merchant_purchases(facts).where(F.col("spend") > 0)
