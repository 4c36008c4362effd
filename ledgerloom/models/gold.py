"""Gold layer: the daily mart and the weekly account mart.

Each mart is built in two steps. A single pass over the facts produces additive *totals*, which can be merged across
batches; the mart is then derived from those totals. Full rebuilds, late-data merges and streaming share both steps.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.feeds import LOAD_DATE
from ledgerloom.functions.arrays import format_map
from ledgerloom.functions.money import money_sum
from ledgerloom.functions.periods import week_end, week_start
from ledgerloom.models.postings import (
    FEE,
    IN_STORE,
    INTEREST,
    ONLINE,
    PAYMENT,
    PURCHASE,
    is_transaction_type,
    decimal_signed_amount,
    resolvable,
)
from ledgerloom.models.snapshots import with_account_state
from ledgerloom.operators.layout import compute_partial_aggregates

DAILY_COLUMNS = (
    "transaction_date",
    "total_transactions",
    "total_signed_amount",
    "transactions_by_type",
    "online_transactions",
    "instore_transactions",
    "unresolvable_count",
)
PERIOD_COLUMNS = ("_source_period_start", "_source_period_end")
MART_AUDIT_COLUMNS = ("_computed_at", "_run_id")

WEEKLY_KEY = ("account_id", "week_start_date")
# Maps each sum column of the weekly mart to the transaction type it aggregates.
WEEKLY_SUM_TYPES = {
    "total_payments": PAYMENT,
    "total_fees": FEE,
    "total_interest": INTEREST,
}
WEEKLY_TOTAL_COLUMNS = (
    "total_purchases",
    "_priced_purchases",
    "_purchase_amount",
    *WEEKLY_SUM_TYPES,
)
WEEKLY_COLUMNS = (
    *WEEKLY_KEY,
    "week_end_date",
    "total_purchases",
    "avg_purchase_amount",
    *WEEKLY_SUM_TYPES,
    "closing_balance",
)
# Columns a stored mart needs to support incremental updates.
WEEKLY_STATE_COLUMNS = (*WEEKLY_COLUMNS, "_priced_purchases", "_purchase_amount")

_DAILY_KEY = ("transaction_date", "transaction_type", "_is_resolvable")


def compute_daily_totals(facts: DataFrame) -> DataFrame:
    """Aggregate facts by transaction date, type and resolvability, giving a few rows per day at any input size."""
    return facts.groupBy(*_DAILY_KEY).agg(
        F.count("*").alias("transactions"),
        F.count_if(F.col("channel") == ONLINE).alias("online"),
        F.count_if(F.col("channel") == IN_STORE).alias("in_store"),
        money_sum(decimal_signed_amount()).alias("net"),
        F.max(LOAD_DATE).alias("last_load_date"),
    )


def merge_daily_totals(totals: DataFrame) -> DataFrame:
    """Merge the daily totals of several batches, passed as one unioned DataFrame."""
    return totals.groupBy(*_DAILY_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in ("transactions", "online", "in_store", "net")
        ),
        F.max("last_load_date").alias("last_load_date"),
    )


def build_daily_mart(totals: DataFrame) -> DataFrame:
    """Build the daily mart from daily totals, with one row per date that has a resolvable fact.

    The output has ``DAILY_COLUMNS``, ``PERIOD_COLUMNS`` and ``last_load_date``. Facts with a null date are grouped
    into one row, with null type counts and an unresolvable count of zero.
    """
    is_resolvable = F.col("_is_resolvable")
    has_date = F.col("transaction_date").isNotNull()
    type_count = F.when(
        is_resolvable & F.col("transaction_type").isNotNull(),
        F.struct("transaction_type", "transactions"),
    )
    daily_df = totals.groupBy("transaction_date").agg(
        F.sum(F.when(is_resolvable, F.col("transactions"))).alias("total_transactions"),
        money_sum(F.when(is_resolvable, F.col("net"))).alias("total_signed_amount"),
        F.when(
            has_date, F.map_from_entries(F.sort_array(F.collect_list(type_count)))
        ).alias("transactions_by_type"),
        F.sum(F.when(is_resolvable, F.col("online"))).alias("online_transactions"),
        F.sum(F.when(is_resolvable, F.col("in_store"))).alias("instore_transactions"),
        F.sum(
            F.when(~is_resolvable & has_date, F.col("transactions")).otherwise(0)
        ).alias("unresolvable_count"),
        F.max("last_load_date").alias("last_load_date"),
    )
    # An unpartitioned window is safe here: its input is one row per calendar day, regardless of fact volume.
    global_window = Window.partitionBy()
    return daily_df.where(F.col("total_transactions") > 0).select(
        *DAILY_COLUMNS,
        F.min("transaction_date").over(global_window).alias("_source_period_start"),
        F.max("transaction_date").over(global_window).alias("_source_period_end"),
        "last_load_date",
    )


def build_daily_summary(facts: DataFrame) -> DataFrame:
    """Build the daily mart from facts: transaction counts, exact net amount, and counts by type and channel."""
    return build_daily_mart(compute_daily_totals(facts)).select(
        *DAILY_COLUMNS, *PERIOD_COLUMNS
    )


def with_type_counts_as_text(mart: DataFrame) -> DataFrame:
    """Serialize ``transactions_by_type`` as ``FEE=1,PURCHASE=2`` for consumers that do not support map columns."""
    return mart.withColumn("transactions_by_type", format_map("transactions_by_type"))


def compute_weekly_totals(facts: DataFrame) -> DataFrame:
    """Aggregate resolvable facts into ``WEEKLY_TOTAL_COLUMNS`` per account and week, keeping groups with null keys.

    Facts of other types contribute zero to each ``WEEKLY_SUM_TYPES`` sum, so it is null only if every fact in the
    group has that type and a null amount.
    """
    return _with_week_start(facts).groupBy(*WEEKLY_KEY).agg(*_weekly_aggregates())


def compute_weekly_partial_totals(facts: DataFrame, num_partitions: int) -> DataFrame:
    """Compute partial aggregates that sum to :func:`compute_weekly_totals`, in ``num_partitions`` partitions.

    The output has one or a few rows per account and week.
    """
    return compute_partial_aggregates(
        _with_week_start(facts), WEEKLY_KEY, _weekly_aggregates(), num_partitions
    )


def merge_weekly_totals(
    totals: DataFrame, num_partitions: int, *extra_aggregates: Column
) -> DataFrame:
    """Sum partial totals per account and week in ``num_partitions`` partitions, adding any ``extra_aggregates``."""
    sums = (F.sum(name).alias(name) for name in WEEKLY_TOTAL_COLUMNS)
    return (
        totals.repartition(num_partitions, *WEEKLY_KEY)
        .groupBy(*WEEKLY_KEY)
        .agg(*sums, *extra_aggregates)
    )


def _with_week_start(facts: DataFrame) -> DataFrame:
    return resolvable(facts).withColumn(
        "week_start_date", week_start("transaction_date")
    )


def _weekly_aggregates() -> list[Column]:
    amount = F.col("_signed_amount")
    purchase_amount = F.when(is_transaction_type(PURCHASE), amount)
    return [
        F.count_if(is_transaction_type(PURCHASE)).alias("total_purchases"),
        F.count(purchase_amount).alias("_priced_purchases"),
        F.sum(purchase_amount).alias("_purchase_amount"),
        *(
            F.sum(F.when(is_transaction_type(txn_type), amount).otherwise(0.0)).alias(
                name
            )
            for name, txn_type in WEEKLY_SUM_TYPES.items()
        ),
    ]


def with_closing_balance(
    weekly_df: DataFrame, history: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Add ``week_end_date`` (Sunday) and the reported balance as of that date to each account-week row."""
    week_end_df = weekly_df.withColumn("week_end_date", week_end("week_start_date"))
    closing_balance = F.col("current_balance").alias("closing_balance")
    return with_account_state(
        week_end_df, history, F.col("week_end_date"), [closing_balance], num_partitions
    )


def with_avg_purchase_amount(totals: DataFrame) -> DataFrame:
    """Add the mean signed purchase amount to weekly totals; it is null if no purchase has an amount."""
    return totals.withColumn(
        "avg_purchase_amount", F.try_divide("_purchase_amount", "_priced_purchases")
    )


def build_weekly_mart(
    totals: DataFrame, history: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Build the weekly mart by adding the remaining ``WEEKLY_COLUMNS`` to weekly totals."""
    return with_avg_purchase_amount(
        with_closing_balance(totals, history, num_partitions)
    )


def build_weekly_account_summary(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Build the weekly mart from facts: purchases, payments, fees, interest and closing balance per account."""
    return build_weekly_mart(compute_weekly_totals(facts), history).select(
        *WEEKLY_COLUMNS
    )
