"""Test that physical query plans are suitable for large and skewed tables."""

import inspect
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerloom.analytics import queries as analytics
from ledgerloom.dataset import Dataset
from ledgerloom.feeds import TRANSACTIONS
from ledgerloom.models.gold import build_daily_summary, build_weekly_account_summary
from ledgerloom.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    join_group_values,
)
from ledgerloom.quality import queries as quality
from ledgerloom.quality.tracing import build_weekly_lineage
from ledgerloom.runtime.session import run_concurrently
from ledgerloom.runtime.workspace import materialize


@pytest.fixture
def data(spark, data_dirs, configure):
    """Return the small dataset with auto-broadcast disabled, so joins are planned as if the tables were large."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return Dataset(spark, data_dirs["small"])


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_reports_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, data, plan_of
):
    reports = [
        query
        for module in (analytics, quality)
        for _, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__
    ]
    for df in run_concurrently(
        spark, [lambda query=query: query(spark, data.folder) for query in reports]
    ):
        assert not re.search(
            "Python|InPandas|InArrow|Cartesian|NestedLoop", plan_of(df)
        )


def test_daily_mart_scans_four_columns_once_and_shuffles_only_partial_aggregates(
    data, plan_of
):
    plan = plan_of(build_daily_summary(data.facts))
    (scan,) = (
        line for line in plan.splitlines() if "bronze_transactions.parquet" in line
    )
    assert (
        "struct<transaction_date:string,amount:string,transaction_code:string,channel:string>"
        in scan
    )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert all(
        "partial_" in child_node
        for child_node in re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    )


def test_weekly_mart_from_materialized_silver_has_two_shuffles_and_no_join(
    data, plan_of
):
    plan = plan_of(
        build_weekly_account_summary(materialize(data.facts), materialize(data.history))
    )
    assert plan.count("Exchange") == 2 and "Join" not in plan
    assert "EqualTo(_is_resolvable,true)" in plan and "customer_name" not in plan


def test_lineage_aggregation_reuses_balance_lookup_partitioning(data, plan_of):
    assert (
        plan_of(
            build_weekly_lineage(materialize(data.facts), materialize(data.history))
        ).count("Exchange")
        == 2
    )


def test_account_rows_are_partially_deduplicated_before_shuffle(data, plan_of):
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_of(data.history))


def test_postings_parse_transaction_date_once(spark, data, plan_of):
    plan = plan_of(analytics.account_daily_ledger(spark, data.folder))
    assert plan.count("RLIKE(transaction_date") == 1


@pytest.mark.parametrize(
    "query", [analytics.billing_cycle_statements, analytics.cohort_activity]
)
def test_report_reusing_account_history_scans_it_once(spark, data, plan_of, query):
    report_df = query(spark, data.folder)
    report_df.collect()
    assert plan_of(report_df).count("bronze_accounts.parquet") == 1


def test_load_date_filter_is_pushed_down_to_bronze_scan(data, plan_of):
    plan = plan_of(data.open_lake().bronze[TRANSACTIONS].read([date(2025, 3, 12)]))
    assert "EqualTo(load_date,2025-03-12)" in plan


def test_lookup_above_broadcast_threshold_is_shuffled(spark, data, plan_of):
    def explain_join(num_rows, width=1):
        lookup_df = spark.range(num_rows).withColumn(
            "text", F.repeat(F.lit("x"), width)
        )
        return plan_of(spark.range(10).join(broadcast_if_small(lookup_df), "id"))

    assert "Broadcast" in explain_join(
        MAX_BROADCAST_ROWS
    ) and "Broadcast" not in explain_join(MAX_BROADCAST_ROWS + 1)
    assert "Broadcast" not in explain_join(40_000, width=1_000)


def test_join_group_values_splits_skewed_partition(spark, data, configure, plan_of):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, numPartitions=8).withColumn(
        "key", F.greatest("id", F.lit(55_000))
    )
    joined_df = join_group_values(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    joined_df = joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_frequent_item_sketches_are_merged_in_two_levels(spark, data, plan_of):
    post_shuffle, pre_shuffle = plan_of(
        analytics.approx_heavy_hitters(spark, data.folder)
    ).split("Exchange hashpartitioning(bundle")
    assert (
        "partial_approx_top_k_combine" in post_shuffle
        and "partial_approx_top_k_accumulate" in pre_shuffle
    )
