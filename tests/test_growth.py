"""Tests that per-task memory use and shuffle volume stay bounded as tables grow. All rows are synthetic."""

from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from ledgerloom.feeds import LOAD_DATE, ROW_NUMBER
from ledgerloom.learning import suspensions
from ledgerloom.learning.anomalies import compute_anomaly_scores
from ledgerloom.models import gold
from ledgerloom.models.silver import build_account_history
from ledgerloom.operators import joins, layout
from ledgerloom.quality.tracing import build_weekly_lineage
from ledgerloom.runtime.workspace import materialize
from ledgerloom.streaming.layers import SilverFactsJob, WeeklyMartJob
from ledgerloom.streaming.replay import ReplaySource
from ledgerloom.streaming.transactions import TransactionDedupJob, LimitAlertsJob
from tests import made_up
from tests.compare import collect_sorted_rows


def make_daily_rows(num_days, per_day=3):
    """Return a transaction for each of `per_day` accounts on `num_days` load dates, with the dates interleaved."""
    dates = [str(date(2025, 1, 1) + timedelta(offset)) for offset in range(num_days)]
    return [
        {
            "loaded": day,
            "transaction_date": day,
            "account_id": str(i),
            "transaction_id": f"{day}/{i}",
        }
        for i in range(per_day)
        for day in dates
    ]


@pytest.mark.parametrize("days", [5, 40])
def test_facts_write_one_file_per_date_without_sorting(
    spark, lake, records_moved, days
):
    facts = materialize(made_up.facts(spark, *make_daily_rows(days)).coalesce(1))
    original_conf = spark.conf.getAll
    table = lake.silver_transactions
    assert records_moved(lambda: table.overwrite(facts)).writers_memory == 0
    assert collect_sorted_rows(
        table.read(), "transaction_id", LOAD_DATE
    ) == collect_sorted_rows(facts, "transaction_id", LOAD_DATE)
    assert len(table.stored_files()) == days
    assert (
        spark.conf.getAll == original_conf
        and spark.getActiveSession().conf.getAll == original_conf
    )


@pytest.fixture
def many_tasks(spark, monkeypatch):
    """Return a task count above the core count, and rows that need that many tasks once one snapshot row is added."""
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 10)
    num_tasks = spark.sparkContext.defaultParallelism + 12
    return num_tasks, make_daily_rows(10, per_day=num_tasks)[1:]


def test_suspension_feature_parallelism_scales_with_row_count(
    spark, many_tasks, records_moved
):
    num_tasks, rows = many_tasks
    facts = made_up.facts(spark, *rows)
    history = made_up.history(spark, {"account_id": "1", "dated": "2025-01-01"})
    features = suspensions.build_account_features(facts, history, [date(2025, 1, 8)])
    assert records_moved(features.collect).reducers.count(num_tasks) >= 1
    assert collect_sorted_rows(features, "account_id", "purchases") == [("1", 8)]


def test_anomaly_scores_shuffle_each_transaction_twice(
    spark, folder, configure, records_moved
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = make_daily_rows(2) * 300
    scores = compute_anomaly_scores(
        made_up.transactions(spark, *rows),
        made_up.codes(spark),
        made_up.history(spark),
        folder,
    )
    assert records_moved(scores.collect).shuffled < 2.5 * len(rows)


def test_replay_stages_batches_without_buffering_rows(spark, folder, records_moved):
    df = made_up.transactions(spark, *make_daily_rows(7))
    df = materialize(
        df.withColumn(LOAD_DATE, F.nullif(LOAD_DATE, F.lit(date(2025, 1, 7))))
    )
    assert records_moved(lambda: ReplaySource(df, folder)).writers_memory == 0
    staged_df = spark.read.parquet((folder / "waiting").path)
    daily_counts = staged_df.groupBy(
        "instalment", F.zeroifnull(F.day(LOAD_DATE)).alias("day")
    ).count()
    assert collect_sorted_rows(daily_counts) == [
        (0, 0, 3),
        (0, 1, 3),
        (0, 2, 3),
        (1, 3, 3),
        (1, 4, 3),
        (2, 5, 3),
        (2, 6, 3),
    ]


def test_lineage_parallelism_scales_with_row_count(spark, many_tasks, records_moved):
    num_tasks, rows = many_tasks
    lineage = build_weekly_lineage(
        materialize(made_up.facts(spark, *rows)),
        materialize(made_up.history(spark, {})),
    )
    assert min(records_moved(lineage.collect).reducers) >= num_tasks
    assert lineage.select(F.sum("fact_rows")).first()[0] == len(rows)


SMALL_TASK_ROWS = 50
NUM_ACCOUNTS = 200


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the per-task and broadcast row limits so that a few hundred rows exceed both."""
    monkeypatch.setattr(layout, "ROWS_PER_TASK", SMALL_TASK_ROWS)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", SMALL_TASK_ROWS)


def materialize_single_file(df):
    return materialize(df.coalesce(1))


def make_single_snapshot_history(spark, **overrides):
    rows = (
        {"account_id": str(i), "dated": "2025-01-01", **overrides}
        for i in range(NUM_ACCOUNTS)
    )
    return materialize_single_file(made_up.history(spark, *rows))


def test_partial_aggregates_spread_skewed_key_across_partitions(spark):
    df = spark.range(0, 800, numPartitions=8).withColumn(
        "key", F.when(F.col("id") >= 0, "busy")
    )
    partial_aggs = layout.compute_partial_aggregates(
        df, ["key"], [F.count("*").alias("rows")], 16
    )
    assert collect_sorted_rows(partial_aggs) == [("busy", 100)] * 8
    assert partial_aggs.select(F.spark_partition_id()).distinct().count() > 3


def test_shuffled_semi_join_matches_null_keys_and_uses_given_partition_count(
    spark, monkeypatch, records_moved
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    df = spark.sql(
        "VALUES (1, 'a', 1), (2, 'a', NULL), (3, NULL, NULL), (4, '', 0), (5, 'a', 0) AS t(id, x, y)"
    )
    keys_df = spark.sql(
        "VALUES ('a', 1), ('a', 1), ('a', NULL), (NULL, NULL), ('b', 0) AS t(x, y)"
    )
    matched_df = joins.null_safe_semi_join(df, keys_df, 3)
    assert records_moved(matched_df.collect).reducers == [3]
    assert collect_sorted_rows(matched_df) == [
        (1, "a", 1),
        (2, "a", None),
        (3, None, None),
    ]


def test_account_history_is_identical_with_small_partitions(spark, records_moved):
    account_ids = [None, *map(str, range(NUM_ACCOUNTS))]
    rows = (
        {"account_id": account_id, "current_balance": balance}
        for balance in "123"
        for account_id in account_ids
    )
    bronze_df = materialize(made_up.accounts(spark, *rows).repartition(2))
    history = build_account_history(bronze_df, 16)
    assert records_moved(history.collect).held_per_task <= SMALL_TASK_ROWS
    assert collect_sorted_rows(history) == collect_sorted_rows(
        build_account_history(bronze_df)
    )


def test_weekly_mart_merges_and_reads_with_bounded_rows_per_task(
    spark, folder, small_tasks, records_moved
):
    history = make_single_snapshot_history(spark)
    rows = make_daily_rows(14, NUM_ACCOUNTS)
    job = WeeklyMartJob(folder, made_up.codes(spark), history)
    batches = [
        [row for row in rows if row["loaded"][-2:] in days]
        for days in (("01", "06"), ("07", "13"))
    ]
    for batch_id, batch in enumerate(batches):
        facts = materialize_single_file(
            job.prepare(made_up.transactions(spark, *batch))
        )
        assert (
            records_moved(partial(job.process, facts, batch_id)).held_per_task
            <= 2 * SMALL_TASK_ROWS
        )
    assert records_moved(job.summary.read().collect).held_per_task <= SMALL_TASK_ROWS
    expected_df = gold.build_weekly_account_summary(
        made_up.facts(spark, *batches[0], *batches[1]), history
    )
    assert collect_sorted_rows(job.summary.read()) == collect_sorted_rows(expected_df)


def test_alerts_aggregate_and_join_limits_in_small_partitions(
    spark, folder, small_tasks, records_moved
):
    job = LimitAlertsJob(
        folder,
        made_up.codes(spark),
        make_single_snapshot_history(spark, credit_limit="100"),
    )
    num_tasks = spark.sparkContext.defaultParallelism + 12
    for batch_id, load_date in enumerate(["2025-01-02", "2025-01-03"]):
        rows = [
            row | {"loaded": load_date}
            for row in make_daily_rows(1, num_tasks * SMALL_TASK_ROWS)
        ]
        rows[0]["amount"] = "20"
        purchases = materialize_single_file(
            job.prepare(made_up.transactions(spark, *rows))
        )
        reducers = records_moved(partial(job.process, purchases, batch_id)).reducers
        # Partial aggregates, totals, the limit lookup and the history filter, plus the state filter after batch 0.
        # A union runs its inputs as one stage, which may also include a few scan tasks.
        assert sum(count // num_tasks for count in reducers) == 4 + batch_id
    assert collect_sorted_rows(job.read(), "account_id", "spend_so_far") == [("0", 40)]


def test_alerts_sum_purchases_across_partitions(spark, folder):
    job = LimitAlertsJob(
        folder, made_up.codes(spark), made_up.history(spark, {"credit_limit": "100"})
    )
    df = made_up.transactions(
        spark, *({"transaction_id": txn_id, "amount": "10"} for txn_id in "abcd")
    )
    job.process(job.prepare(df).repartitionByRange(4, "transaction_id"), 0)
    assert collect_sorted_rows(job.read(), "transaction_id", "spend_so_far") == [
        ("c", 30)
    ]


def test_dedup_parallelism_scales_with_id_count(
    spark, folder, small_tasks, records_moved
):
    job = TransactionDedupJob(folder)
    num_tasks = spark.sparkContext.defaultParallelism + 12
    rows = make_daily_rows(2, num_tasks * SMALL_TASK_ROWS // 2)
    first_batch = materialize_single_file(
        job.prepare(made_up.transactions(spark, *rows))
    )
    assert (
        records_moved(partial(job.process, first_batch, 0)).reducers.count(num_tasks)
        == 2
    )

    next_rows = [
        row | {"loaded": "2025-01-03"}
        for row in (rows[0], *[{"transaction_id": "new"}] * 3)
    ]
    second_batch = materialize(
        job.prepare(made_up.transactions(spark, *next_rows)).repartitionByRange(
            4, ROW_NUMBER
        )
    )
    assert (
        records_moved(partial(job.process, second_batch, 1)).reducers.count(num_tasks)
        == 1
    )
    assert collect_sorted_rows(job.kept.read_last_write(), "transaction_id") == [
        ("new",)
    ]
    assert job.kept.read().count() == len(rows) + 1


def test_streaming_facts_write_one_file_per_date_without_buffering(
    spark, folder, records_moved
):
    job = SilverFactsJob(folder, made_up.codes(spark))
    facts = materialize(job.prepare(made_up.transactions(spark, *make_daily_rows(5))))
    assert records_moved(partial(job.process, facts, 0)).writers_memory == 0
    assert collect_sorted_rows(job.table.read(), *facts.columns) == collect_sorted_rows(
        facts
    )
    assert len(job.table.stored_files()) == 5
