"""Test that merges are idempotent, independent of batch order, and limited to the data a batch affects."""

import pytest

from ledgerloom.plans.merges import (
    CurrentAccounts,
    DailySummary,
    LatestTransactions,
    WeeklySummary,
)
from ledgerloom.runtime.workspace import materialize
from tests import made_up
from tests.compare import collect_sorted_rows
from tests.made_up import day


def test_daily_merge_counts_earlier_unresolvable_facts_when_inserting_date(
    spark, folder
):
    summary = DailySummary(folder)
    summary.merge(made_up.facts(spark, {"transaction_code": "ZZZ"}), "first")
    assert summary.mart.read().count() == 0
    for _ in range(2):
        summary.merge(made_up.facts(spark, {"loaded": "2025-02-01"}), "late")
    columns = (
        "total_transactions",
        "transactions_by_type",
        "unresolvable_count",
        "last_load_date",
    )
    assert collect_sorted_rows(summary.mart.read(), *columns) == [
        (1, {"PURCHASE": 1}, 1, day("2025-02-01"))
    ]


def test_weekly_merge_rewrites_only_affected_weeks(spark, folder):
    def make_facts_df(*dates):
        return made_up.facts(
            spark, *({"transaction_date": date_str} for date_str in dates)
        )

    summary = WeeklySummary(folder)
    old_snapshot = {"current_balance": "1"}
    summary.merge(
        make_facts_df("2025-01-06", "2025-01-13", "bad"),
        made_up.history(spark, old_snapshot),
        "start",
    )
    first_week_files = summary.mart.read([day("2025-01-06")]).inputFiles()
    history_df = made_up.history(
        spark, old_snapshot, {"dated": "2025-01-19", "current_balance": "n/a"}
    )
    for _ in range(2):
        summary.merge(
            make_facts_df("2025-01-20", "bad"),
            history_df,
            "late",
            new_snapshots_from=day("2025-01-19"),
        )

    changes_df = summary.read_changes("late")
    assert collect_sorted_rows(
        changes_df, "week_start_date", "total_purchases", "closing_balance", "change"
    ) == [
        (None, 2, None, "UPDATED"),
        (day("2025-01-06"), 1, 1.0, "KEPT"),
        (day("2025-01-13"), 1, None, "UPDATED"),
        (day("2025-01-20"), 1, None, "INSERTED"),
    ]
    assert summary.mart.read([day("2025-01-06")]).inputFiles() == first_week_files


@pytest.mark.parametrize("order", [("old", "new"), ("new", "old", "old")])
def test_account_merge_keeps_entire_latest_snapshot_in_any_batch_order(
    spark, folder, order
):
    batches = {
        "old": {"dated": "2025-01-01", "current_balance": "5"},
        "new": {"dated": "2025-02-01"},
    }
    accounts = CurrentAccounts(folder)
    for attempt, name in enumerate(order):
        accounts.merge(made_up.history(spark, batches[name]), f"attempt-{attempt}")
    assert collect_sorted_rows(
        accounts.read(), "current_balance", "_record_valid_from", "first_seen"
    ) == [(None, day("2025-02-01"), day("2025-01-01"))]


@pytest.mark.parametrize(
    "order",
    [("january", "february", "march", "march"), ("march", "february", "january")],
)
def test_transaction_merge_keeps_latest_delivery_in_any_batch_order(
    spark, folder, order
):
    batches = {
        "january": [{"transaction_id": "x", "amount": "5", "loaded": "2025-01-06"}],
        "february": [{"transaction_id": "y", "loaded": "2025-02-03"}],
        "march": [
            {"transaction_id": txn_id, "amount": None, "loaded": "2025-03-03"}
            for txn_id in ("x", "", None)
        ],
    }
    latest = LatestTransactions(folder)
    for name in order:
        latest.merge(made_up.transactions(spark, *batches[name]), name)
    assert collect_sorted_rows(
        latest.read(),
        "transaction_id",
        "amount",
        "first_load_date",
        "deliveries",
        "amount_changed",
    ) == [
        ("x", None, day("2025-01-06"), 2, True),
        ("y", 10.0, day("2025-02-03"), 1, False),
    ]
    assert latest.unidentified.read().count() == 2
    assert latest.table.stored.superseded_folders() == []


def test_single_account_batch_does_not_shuffle_or_write_other_accounts(
    spark, folder, records_moved
):
    account_rows = [
        {"account_id": f"account {i}", "current_balance": "1"} for i in range(500)
    ]
    summary = WeeklySummary(folder)
    history_df = materialize(made_up.history(spark, *account_rows))
    summary.merge(made_up.facts(spark, *account_rows), history_df, "start")
    batch_df = made_up.facts(
        spark, account_rows[0], account_rows[0] | {"transaction_date": "2025-01-13"}
    )
    assert (
        records_moved(lambda: summary.merge(batch_df, history_df, "small")).shuffled
        < 30
    )
    assert (
        summary.mart.stored.read_last_write().count() == 2
        and summary.read().count() == 501
    )


def test_redelivery_shuffles_and_writes_only_affected_transaction(
    spark, folder, records_moved
):
    latest = LatestTransactions(folder)
    latest.merge(made_up.transactions(spark, *[{}] * 500), "start")
    redelivered_df = made_up.transactions(
        spark, {"amount": "11", "loaded": "2025-01-07"}
    )
    assert records_moved(lambda: latest.merge(redelivered_df, "small")).shuffled < 30
    assert collect_sorted_rows(
        latest.table.stored.read_last_write(), "transaction_id", "amount", "deliveries"
    ) == [("t1", 11.0, 2)]
