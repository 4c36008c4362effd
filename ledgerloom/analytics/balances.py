"""Balance reports: ledgers, statements, aging, and reconciliation of reported balances against postings.

Postings are first aggregated by account and day. This benefits from map-side partial aggregation and limits skew,
since even the busiest account is left with at most one row per calendar day.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import (
    MONEY_TOTAL_TYPE,
    money_sum,
    money_sum_if,
    zero_if_null,
)
from ledgerloom.functions.periods import (
    day_literal,
    next_closing_date,
    week_end,
    week_start,
)
from ledgerloom.models.gold import WEEKLY_KEY
from ledgerloom.models.postings import (
    FEE,
    INTEREST,
    PAYMENT,
    PURCHASE,
    get_billable_postings,
    is_transaction_type,
    resolvable,
)
from ledgerloom.models.snapshots import (
    account_snapshot_window,
    get_period_end_snapshots,
    get_snapshots,
    with_account_state,
)

# Maps each statement subtotal column to the transaction type it sums.
STATEMENT_LINE_TYPES = {
    "purchases": PURCHASE,
    "payments": PAYMENT,
    "fees": FEE,
    "interest": INTEREST,
}
# Maps each aging bucket to its inclusive (min, max) age in days.
AGE_BUCKETS = {
    "unpaid_0_30": (0, 30),
    "unpaid_31_60": (31, 60),
    "unpaid_61_90": (61, 90),
    "unpaid_over_90": (91, None),
}

_LAST_CYCLE_DAY = 31
_CENT = Decimal("0.01")


def build_daily_ledger(facts: DataFrame) -> DataFrame:
    """Sum billable debits and credits per account and posting day, with running and trailing 7- and 30-day nets."""
    by_day = Window.partitionBy("account_id").orderBy(F.unix_date("transaction_date"))
    net = F.sum(F.col("debits") + F.col("credits"))

    def trailing_net(days: int) -> Column:
        # Subtracting two running sums costs two additions per row, whereas a sliding frame is re-summed for each row.
        return net.over(by_day) - zero_if_null(
            net.over(by_day.rangeBetween(Window.unboundedPreceding, -days))
        )

    totals = {
        "running_net": net.over(by_day),
        "net_7_days": trailing_net(7),
        "net_30_days": trailing_net(30),
    }
    return _aggregate_daily_postings(get_billable_postings(facts)).withColumns(totals)


def compute_weekly_balances(
    facts: DataFrame, history: DataFrame, until: date | None
) -> DataFrame:
    """Compute each account's weekly closing balance from its first snapshot to ``until``, including inactive weeks."""
    by_week = Window.partitionBy("account_id").orderBy("week_start_date")
    balances = get_period_end_snapshots(
        history, until, "week", "week_start_date"
    ).select(
        *WEEKLY_KEY,
        F.col("balance").cast(MONEY_TOTAL_TYPE).alias("closing_balance"),
        F.datediff(week_end("week_start_date"), "snapshot_date").alias(
            "snapshot_age_days"
        ),
        (F.col("balance") - F.lag("balance").over(by_week))
        .cast(MONEY_TOTAL_TYPE)
        .alias("balance_change"),
    )
    activity = (
        resolvable(facts)
        .groupBy("account_id", week_start("transaction_date").alias("week_start_date"))
        .agg(F.count("*").alias("transaction_count"))
    )
    return balances.join(activity, list(WEEKLY_KEY), "left").fillna(
        0, ["transaction_count"]
    )


def reconcile_balances(
    facts: DataFrame, history: DataFrame, tolerance: Decimal = _CENT
) -> DataFrame:
    """Reconcile the balance change between consecutive snapshots against the billable postings between them.

    Daily posting totals and snapshots are unioned into one timeline per account. The activity between two
    snapshots is the difference of their running totals, which avoids a range join.
    """
    daily_postings = (
        get_billable_postings(facts)
        .groupBy("account_id", F.col("transaction_date").alias("day"))
        .agg(F.count("*").alias("postings"), F.sum("net").alias("net"))
    )
    snapshots = get_snapshots(history).select(
        "account_id", F.col("snapshot_date").alias("day"), "snapshot_date", "balance"
    )
    is_snapshot = F.col("snapshot_date").isNotNull()
    timeline = Window.partitionBy("account_id").orderBy("day", is_snapshot)

    def previous(column: str) -> Column:
        return F.lag(column).over(account_snapshot_window())

    # Debits are negative amounts and increase the balance owed.
    difference = (
        F.col("reported_balance") - F.col("previous_balance") + F.col("net_amount")
    )
    is_matched = F.abs(difference) < tolerance
    status = (
        F.when(difference.isNull(), "UNKNOWN")
        .when(is_matched, "MATCHED")
        .otherwise("BREAK")
    )
    return (
        snapshots.unionByName(daily_postings, allowMissingColumns=True)
        .withColumns(
            {
                "postings": F.zeroifnull(F.sum("postings").over(timeline)),
                "net": zero_if_null(F.sum("net").over(timeline)),
            }
        )
        .where(is_snapshot)
        .select(
            "account_id",
            "snapshot_date",
            previous("snapshot_date").alias("previous_date"),
            previous("balance").cast(MONEY_TOTAL_TYPE).alias("previous_balance"),
            F.col("balance").cast(MONEY_TOTAL_TYPE).alias("reported_balance"),
            (F.col("postings") - previous("postings")).alias("posting_count"),
            (F.col("net") - previous("net")).alias("net_amount"),
        )
        .where(F.col("previous_date").isNotNull())
        .withColumns({"difference": difference, "status": status})
    )


def build_cycle_statements(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate billable postings by account and billing cycle, with the reported balance as of the closing date.

    Uses the billing cycle in effect on the posting date, falling back to month end if it is missing or invalid.
    """
    daily_postings = (
        get_billable_postings(facts)
        .groupBy("account_id", "transaction_date")
        .agg(
            F.count("*").alias("posting_count"),
            F.sum("net").alias("net_amount"),
            *(
                F.sum(F.when(is_transaction_type(txn_type), F.col("net"))).alias(line)
                for line, txn_type in STATEMENT_LINE_TYPES.items()
            ),
        )
    )
    day = F.col("transaction_date")
    cycle_end = F.col("billing_cycle_end")
    cycle_day = F.when(cycle_end.between(1, _LAST_CYCLE_DAY), cycle_end).otherwise(
        _LAST_CYCLE_DAY
    )
    # Both as-of lookups select the same columns, so Spark can reuse a single scan and shuffle of the history.
    state_columns = [
        "billing_cycle_end",
        F.col("balance").cast(MONEY_TOTAL_TYPE).alias("closing_balance"),
    ]
    statements = (
        with_account_state(daily_postings, history, day, state_columns)
        .groupBy(
            "account_id", next_closing_date(day, cycle_day).alias("statement_date")
        )
        .agg(
            F.sum("posting_count").alias("posting_count"),
            *(
                zero_if_null(F.sum(line)).alias(line)
                for line in ("net_amount", *STATEMENT_LINE_TYPES)
            ),
        )
    )
    return with_account_state(
        statements, history, F.col("statement_date"), state_columns
    ).drop("billing_cycle_end")


def compute_unpaid_aging(facts: DataFrame, report_date: date | None) -> DataFrame:
    """Apply each account's credits to its oldest charges first (FIFO) and sum the unpaid amounts by aging bucket.

    Credits are not matched to individual charges. A day's unpaid amount is the excess of cumulative charges over
    total credits, capped at that day's charges.
    """
    as_of_date = day_literal(report_date)
    day = F.col("transaction_date")
    running_window = Window.partitionBy("account_id").orderBy("transaction_date")
    account_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shortfall = -(
        F.sum("debits").over(running_window) + F.sum("credits").over(account_window)
    )
    age = F.datediff(as_of_date, day)
    return (
        _aggregate_daily_postings(get_billable_postings(facts).where(day <= as_of_date))
        .withColumn(
            "unpaid", F.greatest(F.least(shortfall, -F.col("debits")), F.lit(0))
        )
        .groupBy("account_id")
        .agg(
            money_sum(-F.col("debits")).alias("total_charges"),
            money_sum("credits").alias("total_credits"),
            *(
                money_sum_if(
                    (
                        age >= min_age
                        if max_age is None
                        else age.between(min_age, max_age)
                    ),
                    "unpaid",
                ).alias(name)
                for name, (min_age, max_age) in AGE_BUCKETS.items()
            ),
            F.greatest(F.sum("credits") + F.sum("debits"), F.lit(0)).alias(
                "unapplied_credit"
            ),
            F.min(F.when(F.col("unpaid") > 0, day)).alias("oldest_unpaid_date"),
        )
    )


def _aggregate_daily_postings(postings: DataFrame) -> DataFrame:
    return postings.groupBy("account_id", "transaction_date").agg(
        F.count("*").alias("posting_count"),
        money_sum_if(F.col("net") < 0, "net").alias("debits"),
        money_sum_if(F.col("net") > 0, "net").alias("credits"),
    )
