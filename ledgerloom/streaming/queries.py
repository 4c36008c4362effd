"""Entry points that run the streaming jobs on a directory of exported tables.

Each function replays its input in chunks, restarting the job from its checkpoint for every chunk, and returns the
job's final output table.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.dataset import Dataset
from ledgerloom.feeds import LOAD_DATE, TRANSACTIONS
from ledgerloom.models.gold import DAILY_COLUMNS, with_type_counts_as_text
from ledgerloom.models.silver import FACT_COLUMNS, build_account_history
from ledgerloom.models.snapshots import select_amount_columns
from ledgerloom.operators.layout import estimate_num_partitions
from ledgerloom.runtime.workspace import materialize, create_workspace
from ledgerloom.sources.lake import Lake
from ledgerloom.streaming.accounts import AccountChangesJob, BalanceConfirmationsJob
from ledgerloom.streaming.layers import (
    BronzeIngestJob,
    DailyMartJob,
    SilverFactsJob,
    WeeklyMartJob,
)
from ledgerloom.streaming.replay import split_into_chunks, run_replay, replaying
from ledgerloom.streaming.transactions import TransactionDedupJob, LimitAlertsJob


def stream_bronze_landing(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the inbox's transaction files into Bronze as they arrive in a drop folder, in delivery order.

    Rejected files and unrecognized file names are reported in the lake's run log. By default, a new lake is created
    in the shared folder.
    """
    inbox = Dataset(spark, data_dir).inbox
    workspace = create_workspace(spark, "bronze-stream")
    staged_files = inbox.export(workspace / "waiting", inbox.file_names)
    job = BronzeIngestJob(
        Lake(spark, lake_dir or (workspace / "lake").path),
        workspace / "drop",
        [TRANSACTIONS],
    )
    for chunk in split_into_chunks(
        [name for name in inbox.file_names if name in staged_files]
    ):
        staged_files.hand_over(chunk, job.drop_folder)
        job.catch_up(job.arrivals())
    return job.lake.bronze[TRANSACTIONS].read().drop("_ingested_at", "_run_id")


def stream_silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed transactions to the Silver fact table."""
    dataset = Dataset(spark, data_dir)
    job = SilverFactsJob(create_workspace(spark, "silver-stream"), dataset.codes)
    run_replay(job, dataset.transactions)
    return job.table.read().select(*FACT_COLUMNS)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily mart from the transaction stream."""
    dataset = Dataset(spark, data_dir)
    job = DailyMartJob(create_workspace(spark, "daily-stream"), dataset.codes)
    run_replay(job, dataset.transactions)
    return with_type_counts_as_text(job.table.read()).select(*DAILY_COLUMNS)


def stream_weekly_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the weekly account mart from the transaction stream."""
    dataset = Dataset(spark, data_dir)
    job = WeeklyMartJob(
        create_workspace(spark, "weekly-stream"),
        dataset.codes,
        _materialize_history(dataset),
    )
    run_replay(job, dataset.transactions)
    return job.summary.read()


def stream_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of new accounts, status changes and limit changes from the streamed account files."""
    job = AccountChangesJob(create_workspace(spark, "account-changes"))
    run_replay(job, Dataset(spark, data_dir).accounts)
    return job.changes.read()


def stream_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed transactions by id, with a 30-day lookback on load date."""
    job = TransactionDedupJob(create_workspace(spark, "first-deliveries"))
    run_replay(job, Dataset(spark, data_dir).transactions)
    return job.kept.read()


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when an account's daily purchases exceed 25% of its credit limit."""
    dataset = Dataset(spark, data_dir)
    job = LimitAlertsJob(
        create_workspace(spark, "limit-alerts"),
        dataset.codes,
        _materialize_history(dataset),
    )
    run_replay(job, dataset.transactions)
    return job.read()


def stream_balance_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the transaction and account streams to check that a balance update follows activity within three days."""
    dataset = Dataset(spark, data_dir)
    job = BalanceConfirmationsJob(create_workspace(spark, "balance-confirmations"))
    with replaying(
        dataset.transactions.select("account_id", LOAD_DATE)
    ) as activity, replaying(dataset.accounts) as accounts:
        while any([activity.release(), accounts.release()]):
            job.catch_up(job.both_feeds(activity.stream, accounts.stream))
    return job.read()


def _materialize_history(dataset: Dataset) -> DataFrame:
    """Materialize the account history's limits and balances once, as a lookup table for all micro-batches."""
    return materialize(
        select_amount_columns(
            build_account_history(
                dataset.accounts, estimate_num_partitions(dataset.accounts)
            )
        )
    )
