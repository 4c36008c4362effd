"""Entry points that run the lake's maintenance jobs on a directory of exported tables.

Each call creates a new lake in the shared directory, runs its checks in report-only mode and returns the stored data.
"""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.dataset import Dataset
from ledgerloom.feeds import LOAD_DATE, ROW_NUMBER
from ledgerloom.functions.money import money_sum
from ledgerloom.functions.periods import day_literal, week_start
from ledgerloom.models.gold import WEEKLY_COLUMNS, WEEKLY_KEY, WEEKLY_SUM_TYPES
from ledgerloom.models.postings import decimal_signed_amount, resolvable
from ledgerloom.operators.joins import join_group_values
from ledgerloom.plans import bronze, gold, loads, silver
from ledgerloom.plans.run import Run
from ledgerloom.runtime.frames import create_local_df
from ledgerloom.runtime.session import run_concurrently
from ledgerloom.runtime.workspace import create_workspace
from ledgerloom.sources.deliveries import DropFolder
from ledgerloom.sources.table import MANIFEST_FILE, Table, read_manifest_paths


def late_file_catch_up(
    spark: SparkSession,
    data_dir: str,
    days_late: int = 2,
    extra_late_files: Sequence[str] = ("accounts_2025-03-16.csv",),
) -> DataFrame:
    """Load the inbox's on-time daily files, then the late-arriving ones, and report their impact on the weekly mart."""
    data = Dataset(spark, data_dir)
    run = Run(strict=False)
    workspace = create_workspace(spark, "drop")
    lake = data.open_lake()
    delays = data.inbox.days_late()
    drop_dir = (workspace / "arrived").create()
    setup_tasks = [
        partial(loads.adopt_bronze, lake, Run()),
        partial(data.inbox.export, workspace / "waiting", delays),
    ]
    _, staging = run_concurrently(spark, setup_tasks)

    staging.hand_over(
        [
            name
            for name, days in delays.items()
            if days < days_late and name not in extra_late_files
        ],
        drop_dir,
    )
    loads.load_pending_files(lake, DropFolder(drop_dir), run)
    old_balances = lake.gold_weekly.read().select(
        *WEEKLY_KEY, F.struct("closing_balance").alias("before")
    )
    staging.hand_over(staging.names(), drop_dir)
    results = loads.catch_up_late_files(lake, DropFolder(drop_dir), Run(strict=False))

    late_files = [
        name for name, outcome, _ in results if outcome is bronze.IngestOutcome.LANDED
    ]
    late_counts = _count_facts_per_week(
        lake.silver_transactions.read(), F.col("_source_file").isin(late_files)
    )
    mart = join_group_values(lake.gold_weekly.read(), late_counts, WEEKLY_KEY, "left")
    balance_changed = F.col("before").isNotNull() & ~F.col(
        "before.closing_balance"
    ).eqNullSafe(F.col("closing_balance"))
    return join_group_values(mart, old_balances, WEEKLY_KEY, "left").select(
        *WEEKLY_COLUMNS,
        F.zeroifnull("count").alias("late_facts"),
        balance_changed.alias("balance_changed"),
        day_literal(lake.watermark()).alias("watermark"),
    )


def landing_run_withdrawal(
    spark: SparkSession, data_dir: str, bad_date: date = date(2025, 3, 1)
) -> DataFrame:
    """Roll back the runs that ingested transactions for ``bad_date`` and report the impact on each account-week."""
    data = Dataset(spark, data_dir)
    lake = data.open_lake()
    loads.adopt_bronze(lake, Run())
    gold.refresh_marts(lake, Run())
    facts = lake.silver_transactions.read()
    old_balances = lake.gold_weekly.read().select(
        *WEEKLY_KEY, F.col("closing_balance").alias("old_balance")
    )

    bad_runs = (
        data.transactions.where(F.col(LOAD_DATE) == day_literal(bad_date))
        .select("_run_id")
        .distinct()
    )
    loads.roll_back_runs(
        lake, [run_id for (run_id,) in bad_runs.collect()], Run(strict=False)
    )

    rolled_back_counts = _count_facts_per_week(
        facts, F.col("_run_id").isin(lake.withdrawn_runs())
    )
    account_weeks = join_group_values(
        old_balances, rolled_back_counts, WEEKLY_KEY, "left"
    )
    is_updated = F.col("count").isNotNull() | ~F.col("closing_balance").eqNullSafe(
        F.col("old_balance")
    )
    change_type = (
        F.when(F.col("total_purchases").isNull(), "DELETED")
        .when(is_updated, "UPDATED")
        .otherwise("KEPT")
    )
    metric_columns = (
        "total_purchases",
        "avg_purchase_amount",
        *WEEKLY_SUM_TYPES,
        "closing_balance",
    )
    return join_group_values(
        account_weeks, lake.gold_weekly.read(), WEEKLY_KEY, "left"
    ).select(
        *WEEKLY_KEY,
        *metric_columns,
        F.zeroifnull("count").alias("withdrawn_facts"),
        change_type.alias("change"),
    )


def lake_publish_and_expire(
    spark: SparkSession, data_dir: str, days_ago: Sequence[int] = (14, 7, 0)
) -> DataFrame:
    """Publish Silver and Gold as of several dates, then vacuum the superseded files.

    After each run, count each table's rows using only its manifest, as an external query engine would.
    """
    data, report = Dataset(spark, data_dir), []
    lake = data.open_lake()

    def count_rows(paths: list[str]) -> int:
        return (
            spark.read.option("recursiveFileLookup", True).parquet(*paths).count()
            if paths
            else 0
        )

    def collect_table_stats(run_number: int, table_name: str, table: Table) -> tuple:
        location = (table.folder / MANIFEST_FILE).path.removeprefix(
            f"{lake.root.path}/"
        )
        stored_rows = (
            count_rows([path for _, path, _ in table.stored_files()])
            if run_number == len(days_ago)
            else None
        )
        return (
            run_number,
            table_name,
            location,
            count_rows(read_manifest_paths(lake.root / location)),
            stored_rows,
        )

    for run_number, days in enumerate(days_ago, 1):
        run, cutoff = Run(strict=False), data.before_last_load(days)
        as_of_tasks = [
            partial(store_fn, lake, run, until=cutoff)
            for store_fn in (silver.store_facts, silver.store_accounts)
        ]
        run_concurrently(spark, [*as_of_tasks, partial(silver.store_codes, lake, run)])
        gold.rebuild_marts(lake, run)
        if run_number == len(days_ago):
            lake.free_replaced()
        report += run_concurrently(
            spark,
            [
                partial(collect_table_stats, run_number, *item)
                for item in lake.published.items()
            ],
        )
    schema = "run_number int, table_name string, location string, visible_rows bigint, stored_rows bigint"
    return create_local_df(spark, report, schema)


def silver_fact_compaction(
    spark: SparkSession, data_dir: str, num_batches: int = 4
) -> DataFrame:
    """Append the facts in interleaved batches, compact the table, and report row and file statistics per load date."""
    facts = Dataset(spark, data_dir).facts
    table = Table(create_workspace(spark, "facts"), LOAD_DATE)
    batch_col = F.pmod(ROW_NUMBER, F.lit(num_batches))

    def append_batch(batch_number: int) -> None:
        table.append(
            table.clustered(facts.where(batch_col == batch_number)),
            f"batch-{batch_number}",
        )

    def get_file_sizes() -> dict[date, list[int]]:
        sizes = defaultdict(list)
        for day, _, size in table.stored_files():
            sizes[day].append(size)
        return sizes

    for batch_number in range(num_batches):
        append_batch(batch_number)
    sizes_before = get_file_sizes()
    table.compact()
    table.free_replaced()
    append_batch(0)

    file_stats = [
        (day, len(sizes_before[day]), len(sizes), sum(sizes))
        for day, sizes in get_file_sizes().items()
    ]
    file_stats = create_local_df(
        spark,
        file_stats,
        "load_date date, files_before bigint, files_after bigint, bytes_after bigint",
    )
    row_stats = (
        table.read()
        .groupBy(LOAD_DATE)
        .agg(
            F.count_distinct(batch_col).cast("int").alias("batches"),
            F.count("*").alias("fact_rows"),
            money_sum(decimal_signed_amount()).alias("total_signed_amount"),
        )
    )
    return row_stats.join(file_stats, LOAD_DATE)


def _count_facts_per_week(facts: DataFrame, condition: Column) -> DataFrame:
    week = week_start("transaction_date").alias("week_start_date")
    return resolvable(facts.where(condition)).groupBy("account_id", week).count()
