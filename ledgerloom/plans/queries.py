"""Entry points that run the lake's jobs on a directory of exported tables.

Each call creates a new lake in the shared directory, runs its checks in report-only mode and returns the stored data.
"""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.dataset import Dataset
from ledgerloom.feeds import (
    ACCOUNTS,
    CODES,
    LOAD_DATE,
    TRANSACTIONS,
    Feed,
    FeedFile,
    identify,
)
from ledgerloom.functions.periods import day_literal
from ledgerloom.models.gold import (
    DAILY_COLUMNS,
    PERIOD_COLUMNS,
    MART_AUDIT_COLUMNS,
    WEEKLY_COLUMNS,
    with_type_counts_as_text,
)
from ledgerloom.models.silver import FACT_COLUMNS, HISTORY_COLUMNS
from ledgerloom.models.snapshots import select_amount_columns
from ledgerloom.plans import bronze, gold, loads, merges, silver
from ledgerloom.plans.run import Run, run_log
from ledgerloom.quality.feed_audits import detect_schema_drift
from ledgerloom.quality.inventory import build_fact_inventory, build_lake_inventory
from ledgerloom.runtime.frames import create_local_df
from ledgerloom.runtime.session import run_concurrently
from ledgerloom.runtime.workspace import materialize, create_workspace
from ledgerloom.sources.deliveries import DropFolder
from ledgerloom.sources.lake import Lake


def bronze_transactions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox's valid transaction files into an empty lake."""
    return _ingest_feed(Dataset(spark, data_dir), TRANSACTIONS)


def bronze_accounts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox's valid account files into an empty lake."""
    return _ingest_feed(Dataset(spark, data_dir), ACCOUNTS)


def bronze_codes_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox's code list into an empty lake. Returns no rows if the file is missing or invalid."""
    return _ingest_feed(Dataset(spark, data_dir), CODES)


def bronze_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all pending files into an existing lake and report each outcome, including gaps in the daily files."""
    data = Dataset(spark, data_dir)
    source = _create_drop_folder(data)
    load_dates = _list_load_dates(source)
    expected_files = (
        bronze.daily_file_names(load_dates[0], load_dates[-1]) if load_dates else []
    )
    results = bronze.ingest_files(
        data.open_lake(),
        source,
        [*data.inbox.file_names, *expected_files],
        Run(strict=False),
    )
    return create_local_df(spark, results, bronze.INGEST_RESULT_SCHEMA)


def bronze_schema_drift_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the daily files, each using its own header as the schema, and report when each column was present."""
    lake = _create_empty_lake(spark)
    source = _create_drop_folder(Dataset(spark, data_dir), lambda file: file.feed.daily)
    bronze.ingest_files(lake, source, source.names(), Run(strict=False))
    return detect_schema_drift(lake.bronze[TRANSACTIONS]).unionByName(
        detect_schema_drift(lake.bronze[ACCOUNTS])
    )


def silver_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed account history to Silver."""
    lake = Dataset(spark, data_dir).open_lake()
    silver.store_accounts(lake, Run())
    return lake.silver_accounts.read().select(*HISTORY_COLUMNS)


def silver_transaction_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed code lookup to Silver."""
    lake = Dataset(spark, data_dir).open_lake()
    silver.store_codes(lake, Run())
    return lake.silver_codes.read()


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transaction facts for all load dates to Silver."""
    lake = Dataset(spark, data_dir).open_lake()
    silver.store_facts(lake, Run())
    return lake.silver_transactions.read().select(*FACT_COLUMNS)


def silver_static_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both Silver dimensions and report their row counts and the result of the debit/credit side check."""
    reports = silver.rebuild_dimensions(
        Dataset(spark, data_dir).open_lake(), Run(strict=False)
    )
    return create_local_df(spark, reports, silver.REPORT_SCHEMA)


def silver_partition_rerun(
    spark: SparkSession, data_dir: str, load_date: date | None = None
) -> DataFrame:
    """Write all facts, rerun one load date (default: the latest) with the revised code list, and summarize by date."""
    data = Dataset(spark, data_dir)
    run = Run(strict=False)
    lake = data.open_lake()
    _, codes = run_concurrently(
        spark, [partial(silver.store_facts, lake, run), lambda: data.revised_codes]
    )
    load_date = load_date or max(lake.silver_transactions.partitions(), default=None)
    failures = silver.rebuild_facts(lake, [load_date], run, codes) if load_date else []
    is_rerun = F.col(LOAD_DATE) == day_literal(load_date)
    status_columns = {"rerun": is_rerun, "passed": F.when(is_rerun, not failures)}
    return build_fact_inventory(lake.silver_transactions.read()).withColumns(
        status_columns
    )


def gold_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily mart. The type counts are stored as a map but returned as a string."""
    lake = _create_empty_lake(spark)
    gold.publish_daily(lake, Dataset(spark, data_dir).facts, Run())
    return with_type_counts_as_text(lake.gold_daily.read()).select(
        *DAILY_COLUMNS, *MART_AUDIT_COLUMNS, *PERIOD_COLUMNS
    )


def gold_weekly_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the weekly account mart."""
    data = Dataset(spark, data_dir)
    lake = _create_empty_lake(spark)
    gold.publish_weekly(lake, data.facts, data.history, Run())
    return lake.gold_weekly.read().select(*WEEKLY_COLUMNS, *MART_AUDIT_COLUMNS)


def gold_publish_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver, publish both marts from it, and return the Gold rows of the run log."""
    lake = Dataset(spark, data_dir).open_lake()
    run = Run()
    loads.adopt_bronze(lake, run)
    gold.rebuild_marts(lake, run)
    return run_log(lake).where(F.col("layer") == "GOLD")


def historical_backfill(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 3, 13),
    end: date = date(2025, 3, 24),
) -> DataFrame:
    """Backfill an empty lake from the inbox files in a date range and return the weekly mart."""
    source = _create_drop_folder(
        Dataset(spark, data_dir),
        lambda file: not file.feed.daily or start <= file.load_date <= end,
    )
    lake = _create_empty_lake(spark)
    loads.backfill(lake, source, start, end, Run(strict=False))
    return lake.gold_weekly.read().select(*WEEKLY_COLUMNS)


def backfill_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_at: date = date(2025, 3, 18)
) -> DataFrame:
    """Interrupt a backfill when ``stop_at`` is in Bronze but not Silver, retry twice, and return counts per date.

    The second attempt completes the backfill, and the third is a no-op.
    """
    lake = _create_empty_lake(spark)
    source = _create_drop_folder(Dataset(spark, data_dir))
    load_dates = [stop_at, *_list_load_dates(source)]
    start, end = min(load_dates), max(load_dates)
    interrupted_run = Run(strict=False)
    loads.ingest_date_range(lake, source, start, stop_at, interrupted_run)
    loads.catch_up_silver(lake, start, stop_at - timedelta(1), interrupted_run)
    for retry_run in (Run(strict=False), Run(strict=False)):
        loads.ingest_date_range(lake, source, start, end, retry_run)
        loads.catch_up_silver(lake, start, end, retry_run)

    metric_columns = (
        "transaction_rows",
        "account_rows",
        "fact_rows",
        "total_signed_amount",
    )
    attempt_number = F.when(
        F.array_contains("landed_by", interrupted_run.run_id), 1
    ).otherwise(2)
    return build_lake_inventory(lake).select(
        LOAD_DATE, *metric_columns, attempt_number.alias("landed_in_attempt")
    )


def incremental_next_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental load on a lake that is up to date with Bronze and return the daily mart."""
    data = Dataset(spark, data_dir)
    run = Run(strict=False)
    lake = data.open_lake()
    _, source = run_concurrently(
        spark,
        [
            partial(loads.adopt_bronze, lake, Run()),
            partial(_create_drop_folder, data, lambda file: file.feed.daily),
        ],
    )
    if not loads.load_next_date(lake, source, run):
        gold.rebuild_marts(lake, run)
    return _daily_mart_at_watermark(lake)


def watermark_reset_replay(
    spark: SparkSession, data_dir: str, reset_to: date = date(2025, 2, 2)
) -> DataFrame:
    """Rewind the watermark, replay the later load dates with the revised code list, and return the daily mart."""
    data = Dataset(spark, data_dir)
    run = Run(strict=False)
    lake = data.open_lake()
    _, codes = run_concurrently(
        spark, [partial(loads.adopt_bronze, lake, Run()), lambda: data.revised_codes]
    )
    if reset_to < (lake.watermark() or date.min):
        loads.reset_watermark(lake, reset_to, run, confirm=True)
    if not loads.replay(lake, run, codes):
        gold.rebuild_marts(lake, run)
    return _daily_mart_at_watermark(lake)


def gold_daily_late_merge(
    spark: SparkSession, data_dir: str, late_dates: int = 3
) -> DataFrame:
    """Publish the daily mart without the latest load dates, merge those one at a time, then resubmit the last one."""
    data = Dataset(spark, data_dir)
    summary = merges.DailySummary(create_workspace(spark, "daily-summary"))
    late_load_dates = data.load_dates[-late_dates:]
    summary.merge(
        data.facts.where(
            F.col(LOAD_DATE) < day_literal(min(late_load_dates, default=None))
        ),
        "start",
    )
    for day in [*late_load_dates, *late_load_dates[-1:]]:
        summary.merge(
            data.facts.where(F.col(LOAD_DATE) == day_literal(day)), day.isoformat()
        )
    return with_type_counts_as_text(summary.mart.read())


def gold_weekly_late_merge(
    spark: SparkSession, data_dir: str, late_days: int = 7
) -> DataFrame:
    """Publish the weekly mart as of ``late_days`` ago, merge the remaining data as one batch, and flag the changes."""
    data = Dataset(spark, data_dir)
    summary = merges.WeeklySummary(create_workspace(spark, "weekly-summary"))
    cutoff = data.before_last_load(late_days)
    in_initial_load = _on_or_before(LOAD_DATE, cutoff)
    history = materialize(select_amount_columns(data.history))
    summary.merge(
        data.facts.where(in_initial_load),
        history.where(_on_or_before("_record_valid_from", cutoff)),
        "start",
    )
    summary.merge(
        data.facts.where(~in_initial_load),
        history,
        "late",
        new_snapshots_from=cutoff and cutoff + timedelta(1),
    )
    return summary.read_changes("late")


def accounts_current_upsert(
    spark: SparkSession,
    data_dir: str,
    delayed: tuple[date, date] = (date(2025, 1, 1), date(2025, 1, 31)),
) -> DataFrame:
    """Upsert all snapshots into a current-state table, applying the ``delayed`` date range last (out of order)."""
    history = Dataset(spark, data_dir).history
    accounts = merges.CurrentAccounts(create_workspace(spark, "current-accounts"))
    valid_from, (start, end) = F.col("_record_valid_from"), map(day_literal, delayed)
    for batch_id, in_batch in {
        "earlier": valid_from < start,
        "later": valid_from > end,
        "delayed": valid_from.between(start, end),
    }.items():
        accounts.merge(history.where(in_batch), batch_id)
    return accounts.read()


def transactions_latest_merge(
    spark: SparkSession, data_dir: str, late_days: int = 7
) -> DataFrame:
    """Write the latest record of each transaction as of ``late_days`` ago, then merge the rest as one batch."""
    data = Dataset(spark, data_dir)
    latest_transactions = merges.LatestTransactions(
        create_workspace(spark, "latest-transactions")
    )
    in_initial_load = _on_or_before(LOAD_DATE, data.before_last_load(late_days))
    latest_transactions.merge(data.transactions.where(in_initial_load), "start")
    latest_transactions.merge(data.transactions.where(~in_initial_load), "late")
    return latest_transactions.read()


def _create_empty_lake(spark: SparkSession) -> Lake:
    return Lake(spark, create_workspace(spark, "lake").path)


def _create_drop_folder(
    data: Dataset, wanted: Callable[[FeedFile], bool] = lambda file: True
) -> DropFolder:
    """Export the inbox files that belong to a feed and match the ``wanted`` predicate to a new drop folder."""
    files = filter(None, map(identify, data.inbox.file_names))
    return data.inbox.export(
        create_workspace(data.spark, "drop"),
        [file.name for file in files if wanted(file)],
    )


def _list_load_dates(source: DropFolder) -> list[date]:
    return sorted(
        file.load_date
        for file in map(identify, source.names())
        if file and file.feed.daily
    )


def _ingest_feed(data: Dataset, feed: Feed) -> DataFrame:
    lake = _create_empty_lake(data.spark)
    source = _create_drop_folder(data, lambda file: file.feed is feed)
    bronze.ingest_files(lake, source, source.names(), Run(strict=False))
    return lake.bronze[feed].read()


def _daily_mart_at_watermark(lake: Lake) -> DataFrame:
    mart = with_type_counts_as_text(lake.gold_daily.read())
    return mart.select(
        *DAILY_COLUMNS,
        *PERIOD_COLUMNS,
        day_literal(lake.watermark()).alias("watermark")
    )


def _on_or_before(column: str, cutoff: date | None) -> Column:
    return F.col(column) <= day_literal(cutoff)
