"""Row count reconciliation, lineage and orphan detection across the Bronze, Silver and Gold layers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.feeds import LOAD_DATE
from ledgerloom.functions.casts import file_date
from ledgerloom.functions.periods import week_end, week_start
from ledgerloom.models.gold import WEEKLY_KEY
from ledgerloom.models.postings import resolvable
from ledgerloom.models.silver import cast_transactions
from ledgerloom.models.snapshots import with_account_state
from ledgerloom.operators.layout import estimate_num_partitions


def reconcile_layer_counts(
    bronze_transactions: DataFrame, facts: DataFrame
) -> DataFrame:
    """Count the Bronze rows, Silver facts, and facts that the daily mart counts, reports or drops, per load date.

    The mart reports an unresolvable fact only if its transaction date also has a resolvable fact, from any load date.
    """
    is_resolvable = F.col("_is_resolvable")
    is_date_shown = F.col("date_shown")
    is_date_in_mart = (
        F.bool_or(is_resolvable).over(Window.partitionBy("transaction_date"))
        & F.col("transaction_date").isNotNull()
    )

    def count_facts_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    silver_counts = (
        facts.groupBy(LOAD_DATE, "transaction_date", "_is_resolvable")
        .count()
        .withColumn("date_shown", is_date_in_mart)
        .groupBy(LOAD_DATE)
        .agg(
            F.sum("count").alias("silver_rows"),
            count_facts_where(is_resolvable).alias("counted_rows"),
            count_facts_where(~is_resolvable & is_date_shown).alias("reported_rows"),
            count_facts_where(~is_resolvable & ~is_date_shown).alias("lost_rows"),
        )
    )
    bronze_counts = bronze_transactions.groupBy(LOAD_DATE).agg(
        F.count("*").alias("bronze_rows")
    )
    fanout_rows = (F.col("silver_rows") - F.col("bronze_rows")).alias("multiplied_rows")
    return (
        bronze_counts.join(silver_counts, LOAD_DATE, "left")
        .fillna(0)
        .select(
            LOAD_DATE,
            "bronze_rows",
            "silver_rows",
            fanout_rows,
            "counted_rows",
            "reported_rows",
            "lost_rows",
        )
    )


def build_weekly_lineage(
    facts: DataFrame, history: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the source files and runs of each weekly mart row's transactions and closing balance.

    Accounts are distributed over ``num_partitions`` partitions, by default proportional to the rows in both inputs.
    """
    num_partitions = num_partitions or estimate_num_partitions(facts, history)
    source_key = (*WEEKLY_KEY, "_source_file", "_run_id")
    # Most accounts have only one or two rows per file, so map-side aggregation would buffer nearly every scanned row.
    contributions = (
        resolvable(facts)
        .withColumn("week_start_date", week_start("transaction_date"))
        .repartition(num_partitions, *source_key)
        .groupBy(*source_key)
        .agg(F.count("*").alias("rows"), F.max("_ingested_at").alias("ingested_at"))
    )
    balance_lineage = {
        "balance_date": "snapshot_date",
        "balance_source_file": "_source_file",
        "balance_run_id": "_run_id",
    }
    balance_columns = [
        F.col(column).alias(name) for name, column in balance_lineage.items()
    ]
    aggregations = {
        "fact_rows": F.sum("rows"),
        "source_files": F.size(F.collect_set("_source_file")).cast("bigint"),
        "source_runs": F.size(F.collect_set("_run_id")).cast("bigint"),
        "first_source_file": F.min("_source_file"),
        "last_source_file": F.max("_source_file"),
        "last_ingested_at": F.max("ingested_at"),
    }
    # Each account now has at most one row per week and file. The groupBy reuses the lookup's partitioning by account.
    return (
        with_account_state(
            contributions,
            history,
            week_end("week_start_date"),
            balance_columns,
            num_partitions,
        )
        .groupBy(*WEEKLY_KEY, *balance_lineage)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select(*WEEKLY_KEY, *aggregations, *balance_lineage)
    )


def find_orphan_accounts(
    bronze_transactions: DataFrame, bronze_accounts: DataFrame
) -> DataFrame:
    """Find accounts that have transactions but no snapshot, or transactions dated before their first snapshot."""
    first_snapshots = bronze_accounts.groupBy("account_id").agg(
        F.min(file_date("_source_file")).alias("first_snapshot_date")
    )
    daily_counts = (
        cast_transactions(bronze_transactions)
        .groupBy("account_id", "transaction_date")
        .count()
    )
    never_listed = F.col("first_snapshot_date").isNull()
    transaction_date = F.col("transaction_date")
    is_orphan = never_listed | (transaction_date < F.col("first_snapshot_date"))
    return (
        daily_counts.join(first_snapshots, "account_id", "left")
        .groupBy("account_id")
        .agg(
            F.sum("count").alias("transaction_rows"),
            F.sum(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
            F.min(F.when(is_orphan, transaction_date)).alias("first_orphan_date"),
            F.max(F.when(is_orphan, transaction_date)).alias("last_orphan_date"),
            F.min("first_snapshot_date").alias("first_snapshot_date"),
        )
        .where(F.col("orphan_rows") > 0)
        .withColumn(
            "finding", F.when(never_listed, "NEVER_LISTED").otherwise("LISTED_LATE")
        )
    )
