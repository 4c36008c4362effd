"""Entry points that run each report on a directory of exported tables. The report date is the last load date."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import (
    accounts,
    balances,
    charges,
    fraud_graph,
    merchants,
    sketches,
    spending,
)
from ledgerloom.dataset import Dataset
from ledgerloom.feeds import ARRIVAL_ORDER
from ledgerloom.models.silver import cast_transactions
from ledgerloom.models.snapshots import join_transactions_to_snapshots
from ledgerloom.runtime.workspace import create_workspace
from ledgerloom.sources.table import Table


def account_history_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each account's name, status and credit limit."""
    table = Table(create_workspace(spark, "account-versions"))
    table.overwrite(accounts.build_account_scd2(Dataset(spark, data_dir).history))
    return table.read()


def transactions_with_account_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every ingested transaction with its account's status, limit and balance as of the transaction date."""
    dataset = Dataset(spark, data_dir)
    columns = (
        *ARRIVAL_ORDER,
        "transaction_id",
        "account_id",
        "transaction_date",
        "amount",
    )
    state_columns = (
        "snapshot_date",
        "account_status",
        "credit_limit",
        "current_balance",
    )
    return join_transactions_to_snapshots(
        cast_transactions(dataset.transactions).select(*columns),
        dataset.history,
        state_columns,
    )


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's time-weighted average balance per month."""
    dataset = Dataset(spark, data_dir)
    return accounts.compute_monthly_average_balances(
        dataset.history, dataset.last_snapshot_date
    )


def portfolio_daily_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account counts, outstanding balances and credit limits per day and status."""
    dataset = Dataset(spark, data_dir)
    return accounts.compute_daily_exposure(dataset.history, dataset.last_snapshot_date)


def over_limit_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which an account's balance exceeded its credit limit."""
    dataset = Dataset(spark, data_dir)
    return accounts.find_limit_breaches(dataset.history, dataset.last_snapshot_date)


def account_status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month transition rates between account statuses."""
    dataset = Dataset(spark, data_dir)
    return accounts.compute_status_roll_rates(
        dataset.history, dataset.last_snapshot_date
    )


def weekly_balances_all_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's weekly closing balance, including weeks with no transactions."""
    dataset = Dataset(spark, data_dir)
    return balances.compute_weekly_balances(
        dataset.facts, dataset.history, dataset.last_snapshot_date
    )


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the balance change between consecutive snapshots against the postings."""
    dataset = Dataset(spark, data_dir)
    return balances.reconcile_balances(dataset.facts, dataset.history)


def account_daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily debits and credits with running and trailing totals."""
    return balances.build_daily_ledger(Dataset(spark, data_dir).facts)


def billing_cycle_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statement totals per account and billing cycle."""
    dataset = Dataset(spark, data_dir)
    return balances.build_cycle_statements(dataset.facts, dataset.history)


def payment_allocation_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's unpaid charges by aging bucket."""
    dataset = Dataset(spark, data_dir)
    return balances.compute_unpaid_aging(dataset.facts, dataset.last_load_date)


def monthly_type_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals by transaction type and channel, with subtotals."""
    return spending.compute_monthly_totals(Dataset(spark, data_dir).facts)


def daily_summary_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's totals as of every load that changed them."""
    return spending.compute_daily_restatements(Dataset(spark, data_dir).facts)


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly purchase activity per account-opening cohort."""
    dataset = Dataset(spark, data_dir)
    return spending.compute_cohort_activity(dataset.facts, dataset.history)


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active accounts with no purchase for at least 60 days."""
    dataset = Dataset(spark, data_dir)
    return spending.find_dormant_accounts(
        dataset.facts, dataset.history, dataset.last_load_date
    )


def spend_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which an account spent more than five times its trailing median daily spend."""
    return spending.detect_spend_spikes(Dataset(spark, data_dir).facts)


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases charged more than once under different transaction ids."""
    return charges.find_duplicate_charges(Dataset(spark, data_dir).facts)


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monthly subscriptions."""
    dataset = Dataset(spark, data_dir)
    return charges.detect_subscriptions(dataset.facts, dataset.last_load_date)


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the purchase it reverses."""
    return charges.match_refunds(Dataset(spark, data_dir).facts)


def top_merchants_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten merchants by spend."""
    return merchants.rank_top_merchants_by_week(Dataset(spark, data_dir).facts)


def merchant_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each merchant name variant to its canonical name."""
    return merchants.cluster_merchant_names(Dataset(spark, data_dir).transactions)


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account and merchant risk scores propagated from accounts with confirmed fraud."""
    dataset = Dataset(spark, data_dir)
    return fraud_graph.propagate_risk(dataset.facts, dataset.reviews)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HyperLogLog sketches and use them to estimate distinct accounts and merchants per period."""
    table = Table(create_workspace(spark, "daily-sketches"))
    table.overwrite(sketches.build_daily_sketches(Dataset(spark, data_dir).facts))
    return sketches.estimate_active_counts(table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the absolute transaction amount per month and type."""
    return sketches.estimate_amount_quantiles(Dataset(spark, data_dir).facts)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent accounts and merchants in the transaction feed."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).transactions)
