"""Entry points that run the data quality reports on a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.dataset import Dataset
from ledgerloom.feeds import ACCOUNTS, ARRIVAL_ORDER, CODES, LOAD_DATE, TRANSACTIONS
from ledgerloom.quality import (
    checks,
    code_audits,
    feed_audits,
    quarantine,
    receipts,
    tracing,
)
from ledgerloom.runtime.workspace import create_workspace
from ledgerloom.sources.table import Table


def signed_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load dates that have facts without a signed amount, and the cause."""
    return checks.build_signed_amount_report(Dataset(spark, data_dir).facts)


def bronze_receipt_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each landed file's Bronze row count with the count in its receipts."""
    dataset = Dataset(spark, data_dir)
    bronze_by_feed = {
        TRANSACTIONS: dataset.transactions,
        ACCOUNTS: dataset.accounts,
        CODES: dataset.codes,
    }
    return receipts.audit_receipts(bronze_by_feed, dataset.receipts)


def layer_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per load date from Bronze to the daily mart."""
    dataset = Dataset(spark, data_dir)
    return tracing.reconcile_layer_counts(dataset.transactions, dataset.facts)


def gold_lineage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each row of the weekly mart to its source files and runs."""
    dataset = Dataset(spark, data_dir)
    return tracing.build_weekly_lineage(dataset.facts, dataset.history, dataset.tasks)


def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that are missing from the account feed or transacted before their first snapshot."""
    dataset = Dataset(spark, data_dir)
    return tracing.find_orphan_accounts(dataset.transactions, dataset.accounts)


def code_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown, invalid, duplicate and unused transaction codes."""
    dataset = Dataset(spark, data_dir)
    return code_audits.audit_codes(dataset.transactions, dataset.codes)


def code_list_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the account-weeks that would change if the revised code list in the inbox were applied."""
    dataset = Dataset(spark, data_dir)
    return code_audits.compute_code_change_impact(
        dataset.transactions, dataset.codes, dataset.revised_codes
    )


def feed_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dates on which either daily feed is missing or has low volume."""
    dataset = Dataset(spark, data_dir)
    transaction_calendar = feed_audits.build_feed_calendar(
        TRANSACTIONS, dataset.transactions
    )
    return transaction_calendar.unionByName(
        feed_audits.build_feed_calendar(ACCOUNTS, dataset.accounts)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile transaction arrival lag per load date."""
    return feed_audits.profile_late_arrivals(Dataset(spark, data_dir).transactions)


def typing_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values in either daily feed that become null when cast, per file and column."""
    dataset = Dataset(spark, data_dir)
    transaction_failures = feed_audits.profile_cast_failures(
        TRANSACTIONS, dataset.transactions
    )
    return transaction_failures.unionByName(
        feed_audits.profile_cast_failures(ACCOUNTS, dataset.accounts)
    )


def superseded_account_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze account rows that are excluded from the account history."""
    return feed_audits.find_superseded_rows(Dataset(spark, data_dir).accounts)


def transaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid transactions to separate tables, and return the invalid ones with their reasons."""
    dataset = Dataset(spark, data_dir)
    workspace = create_workspace(spark, "quarantine")
    valid_table = Table(workspace / "usable", LOAD_DATE)
    quarantine_table = Table(workspace / "unusable", LOAD_DATE)
    quarantine.quarantine_invalid_rows(
        dataset.transactions, dataset.codes, valid_table, quarantine_table
    )
    return quarantine_table.read().select(
        *ARRIVAL_ORDER, *TRANSACTIONS.columns, "_source_file", "reasons"
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 transactions with a known debit/credit side and 20 without, per load date."""
    dataset = Dataset(spark, data_dir)
    return quarantine.stratified_sample(dataset.transactions, dataset.codes)
