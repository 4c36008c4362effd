"""Test streaming jobs across micro-batch boundaries, restarts and crashes, using synthetic data."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.feeds import ACCOUNTS, TRANSACTIONS
from ledgerloom.plans.bronze import load_transactions
from ledgerloom.plans.run import Run, run_log
from ledgerloom.runtime.workspace import materialize
from ledgerloom.sources.journal import Journal
from ledgerloom.streaming.accounts import AccountChangesJob, BalanceConfirmationsJob
from ledgerloom.streaming.layers import (
    BronzeIngestJob,
    DailyMartJob,
    SilverFactsJob,
    WeeklyMartJob,
)
from ledgerloom.streaming.queries import stream_bronze_landing
from ledgerloom.streaming.transactions import TransactionDedupJob, LimitAlertsJob
from tests import made_up
from tests.compare import collect_sorted_rows
from tests.made_up import day


class BronzeStreamSource:
    """A Parquet streaming source that tests can append Bronze rows to."""

    def __init__(self, folder, feed, df_factory):
        self.path = folder.create().path
        self.spark = folder.spark
        self.build = df_factory
        self.stream = self.spark.readStream.schema(feed.bronze_schema()).parquet(
            self.path
        )

    def add(self, *rows):
        self.build(self.spark, *rows).coalesce(1).write.mode("append").parquet(
            self.path
        )
        return self.stream


@pytest.fixture
def transactions(folder):
    return BronzeStreamSource(
        folder / "transactions", TRANSACTIONS, made_up.transactions
    )


@pytest.fixture
def accounts(folder):
    return BronzeStreamSource(folder / "accounts", ACCOUNTS, made_up.accounts)


@pytest.fixture
def crash_and_recover(monkeypatch):
    """Return a runner that fails a batch after ``fail_after`` commits to any table or journal, then restarts the job."""

    def run(job, stream, fail_after=1):
        original_append, commits = Journal.append, []

        def append_then_fail(*args, **kwargs):
            original_append(*args, **kwargs)
            commits.append(True)
            if len(commits) == fail_after:
                raise OSError("power cut")

        with monkeypatch.context() as patch:
            patch.setattr(Journal, "append", append_then_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                job.catch_up(stream)
        job.catch_up(stream)

    return run


def test_files_are_ingested_through_bronze_to_silver_exactly_once(
    spark, lake, folder, crash_and_recover
):
    bronze_job = BronzeIngestJob(lake, folder / "drop")
    silver_job = SilverFactsJob(folder / "silver", made_up.codes(spark))
    header = "amount,transaction_code\n"
    initial_files = {
        "transactions_2025-01-08.csv": f"{header}1,PUR\nx,PUR\n",
        "transactions_2025-01-09.csv": "a\n1,2\n",
    }
    made_up.drop_folder(bronze_job.drop_folder, initial_files | {"notes.txt": "hello"})
    crash_and_recover(bronze_job, bronze_job.arrivals())
    crash_and_recover(silver_job, lake.bronze[TRANSACTIONS].stream())

    made_up.drop_folder(
        bronze_job.drop_folder, {"transactions_2025-01-07.csv": f"{header}2,PAY\n"}
    )
    os.utime((bronze_job.drop_folder / "transactions_2025-01-07.csv").path, (1e9, 1e9))
    bronze_job.catch_up(bronze_job.arrivals())
    crash_and_recover(silver_job, lake.bronze[TRANSACTIONS].stream(), fail_after=2)

    assert collect_sorted_rows(
        silver_job.table.read(), "load_date", "_signed_amount"
    ) == [
        (date(2025, 1, 7), 2.0),
        (date(2025, 1, 8), None),
        (date(2025, 1, 8), -1.0),
    ]
    assert collect_sorted_rows(silver_job.batch_log()) == [(0, 2, 1), (1, 1, 0)]
    logged_statuses = set(collect_sorted_rows(run_log(lake), "model", "status"))
    assert {
        ("notes.txt", "IGNORED"),
        ("transactions_2025-01-09.csv", "MALFORMED"),
    } <= logged_statuses


def test_stream_started_on_empty_lake_processes_new_data(spark, lake, folder):
    job = SilverFactsJob(folder / "silver", made_up.codes(spark))
    query = job.start(lake.bronze[TRANSACTIONS].stream())
    try:
        source = made_up.drop_folder(
            folder / "drop", {"transactions_2025-01-08.csv": "amount\n1\n"}
        )
        load_transactions(lake, source, date(2025, 1, 8), Run())
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.table.read(), "load_date", "amount") == [
        (date(2025, 1, 8), 1.0)
    ]


def test_marts_are_idempotent_on_batch_replay(
    spark, folder, transactions, crash_and_recover
):
    codes_df = made_up.codes(spark)
    history_df = made_up.history(spark, {"current_balance": "7"})
    daily_job = DailyMartJob(folder / "daily", codes_df)
    weekly_job = WeeklyMartJob(folder / "weekly", codes_df, history_df)
    transactions.add({"transaction_code": "ZZZ"}, {"transaction_date": "2025-01-07"})
    for job in (daily_job, weekly_job):
        job.catch_up(transactions.stream)
    assert collect_sorted_rows(daily_job.table.read(), "transaction_date") == [
        (day("2025-01-07"),)
    ]

    transactions.add({"amount": "30", "loaded": "2026-01-01"})
    for job in (daily_job, weekly_job):
        crash_and_recover(job, transactions.stream)
    assert collect_sorted_rows(
        daily_job.table.read(), "total_signed_amount", "unresolvable_count"
    ) == [(-30, 1), (-10, 0)]
    metric_columns = ("total_purchases", "avg_purchase_amount", "closing_balance")
    assert collect_sorted_rows(weekly_job.summary.read(), *metric_columns) == [
        (2, -20.0, 7.0)
    ]


def test_account_changes_are_detected_across_batches(
    folder, accounts, crash_and_recover
):
    job = AccountChangesJob(folder / "job")
    job.catch_up(accounts.add({"dated": "2025-01-01"}))
    second_batch = (
        {"dated": "2024-12-01", "account_status": "CLOSED"},
        {"dated": "2025-06-01", "credit_limit": "100.00"},
        {"dated": "2025-06-02", "credit_limit": "5"},
        {"dated": "2025-06-02", "account_status": None},
        {"dated": "2025-06-03", "credit_limit": "n/a"},
    )
    crash_and_recover(job, accounts.add(*second_batch))
    assert collect_sorted_rows(
        job.changes.read(), "change_date", "change", "old_limit"
    ) == [
        (day("2025-01-01"), "NEW", None),
        (day("2025-06-02"), "STATUS", 100.0),
        (day("2025-06-03"), "BOTH", 100.0),
    ]
    assert collect_sorted_rows(
        job.passed_over.read(), "snapshot_date", "account_status"
    ) == [(day("2024-12-01"), "CLOSED")]


def test_dedup_state_retains_id_for_thirty_days_after_last_seen(
    folder, transactions, crash_and_recover
):
    def add_transactions(load_date, *ids):
        return transactions.add(
            *({"transaction_id": txn_id, "loaded": load_date} for txn_id in ids)
        )

    job = TransactionDedupJob(folder / "job")
    job.catch_up(add_transactions("2025-01-01", "renewed", "renewed", "silent", "", ""))
    crash_and_recover(job, add_transactions("2025-01-31", "renewed", "new"))
    job.catch_up(add_transactions("2025-02-01", "renewed", "silent", "new"))
    assert [
        (str(load_date), txn_id)
        for load_date, txn_id in collect_sorted_rows(
            job.kept.read(), "load_date", "transaction_id"
        )
    ] == [
        *(("2025-01-01", txn_id) for txn_id in ("", "", "renewed", "silent")),
        ("2025-01-31", "new"),
        ("2025-02-01", "silent"),
    ]
    assert set(collect_sorted_rows(job.seen.read(), "load_date")) == {
        (day("2025-01-31"),),
        (day("2025-02-01"),),
    }


def test_alert_is_emitted_once_in_batch_that_exceeds_threshold(
    spark, folder, transactions, crash_and_recover
):
    job = LimitAlertsJob(
        folder / "job",
        made_up.codes(spark),
        made_up.history(spark, {"credit_limit": "100"}),
    )
    crash_and_recover(job, transactions.add({"amount": "25"}), fail_after=2)
    assert job.alerts.read().count() == 0

    amounts = {"over": "1", "back": "-20"}
    late_rows = (
        {"transaction_id": txn_id, "amount": amount, "loaded": "2025-03-01"}
        for txn_id, amount in amounts.items()
    )
    crash_and_recover(job, transactions.add(*late_rows))
    job.catch_up(transactions.add({"amount": "500", "loaded": "2025-03-02"}))
    assert collect_sorted_rows(job.read()) == [
        ("a", day("2025-01-06"), "over", day("2025-03-01"), 26, 100)
    ]


@pytest.mark.parametrize("ahead", ["transactions", "accounts"])
def test_confirmations_stay_pending_only_while_match_is_possible(
    folder, transactions, accounts, crash_and_recover, ahead
):
    job = BalanceConfirmationsJob(folder / "job")
    stream = job.both_feeds(transactions.stream, accounts.stream)
    feed_writers = {
        "transactions": lambda: transactions.add(
            *({"loaded": f"2025-01-{load_day}"} for load_day in (10, 10, 14, 19))
        ),
        "accounts": lambda: accounts.add(
            *(
                {
                    "dated": f"2025-01-{snapshot_day}",
                    "current_balance": str(snapshot_day),
                }
                for snapshot_day in (12, 13, 18)
            ),
            {"dated": "2025-01-20", "account_id": "other"},
        ),
    }
    feed_writers.pop(ahead)()
    job.catch_up(stream)
    feed_writers.popitem()[1]()
    crash_and_recover(job, stream, fail_after=2)

    expected_finalized = [
        ("a", day("2025-01-10"), 2, day("2025-01-12"), 12.0),
        ("a", day("2025-01-14"), 1, None, None),
    ]
    assert collect_sorted_rows(job.settled.read()) == expected_finalized
    assert collect_sorted_rows(job.read()) == [
        *expected_finalized,
        ("a", day("2025-01-19"), 1, None, None),
    ]
    pending_rows = collect_sorted_rows(job.waiting.read(), "account_id", "load_date")
    assert pending_rows == [("a", day("2025-01-19")), ("other", day("2025-01-20"))]


def test_alert_batch_does_not_shuffle_unrelated_accounts(spark, folder, records_moved):
    account_rows = [
        {"account_id": f"account {i}", "amount": str(20 + i)} for i in range(500)
    ]
    job = LimitAlertsJob(
        folder, made_up.codes(spark), materialize(made_up.history(spark, *account_rows))
    )
    job.process(job.prepare(made_up.transactions(spark, *account_rows)), 0)
    batch_df = job.prepare(
        made_up.transactions(spark, account_rows[0] | {"loaded": "2025-01-07"})
    )
    assert records_moved(lambda: job.process(batch_df, 1)).shuffled < 30
    assert collect_sorted_rows(
        job.alerts.read_last_write(), "account_id", "spend_so_far"
    ) == [("account 0", 40)]


def test_landing_stream_logs_unrecognized_filenames(spark, lake, tmp_path):
    unrecognized_filename = "transactions_2025-01-06.csv.bak"
    tables = made_up.write_tables(
        tmp_path / "tables",
        {"inbox_files": [(unrecognized_filename, "amount", made_up.INGESTED_AT)]},
    )
    assert stream_bronze_landing(spark, tables, lake.root.path).count() == 0
    assert collect_sorted_rows(run_log(lake), "model", "status") == [
        (unrecognized_filename, "IGNORED")
    ]
