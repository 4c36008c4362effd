"""Maintain tables incrementally by merging in batches instead of rebuilding them.

Stored and incoming rows with the same key are combined with an associative operation, so the result does not
depend on batch boundaries or order. Merges are idempotent: each batch ID is applied only once.
"""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.feeds import ARRIVAL_ORDER, LOAD_DATE
from ledgerloom.functions.casts import has_text
from ledgerloom.functions.periods import day_literal, week_end, week_start
from ledgerloom.models import gold
from ledgerloom.models.silver import cast_transactions
from ledgerloom.models.snapshots import get_snapshots
from ledgerloom.operators.joins import null_safe_semi_join
from ledgerloom.operators.layout import estimate_num_partitions
from ledgerloom.runtime.folders import Folder
from ledgerloom.runtime.frames import collect_distinct_dates
from ledgerloom.runtime.workspace import materialize, get_shared_folder
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.table import Table


class DailySummary:
    """The daily mart and its underlying totals. The totals also retain dates that have no resolvable facts yet."""

    def __init__(self, folder: Folder):
        self.totals = Table(folder / "totals")
        self.mart = Table(folder / "mart")

    def merge(self, facts_df: DataFrame, batch_id: str) -> None:
        """Merge new facts without rereading earlier ones."""
        if self.mart.has_applied(batch_id):
            return
        totals_df = gold.compute_daily_totals(facts_df)
        if self.totals.exists():
            totals_df = gold.merge_daily_totals(
                self.totals.read().unionByName(totals_df)
            )
        self.totals.overwrite(totals_df, batch_id)
        self.mart.overwrite(gold.build_daily_mart(self.totals.read()), batch_id)


class WeeklySummary:
    """The weekly mart, partitioned by week. A merge upserts only the account-weeks that its batch changes."""

    def __init__(self, folder: Folder):
        self.mart = KeyedTable(folder, gold.WEEKLY_KEY, "week_start_date")

    def merge(
        self,
        facts_df: DataFrame,
        history_df: DataFrame,
        batch_id: str,
        new_snapshots_from: date | None = None,
    ) -> None:
        """Merge new facts, taking closing balances from ``history_df``, the full, up-to-date account history.

        ``new_snapshots_from`` is the earliest date of any snapshot added to the history since the last merge.
        """
        if self.mart.stored.has_applied(batch_id):
            return
        with get_shared_folder(facts_df.sparkSession).scratch() as scratch:
            if self.mart.stored.exists():
                stored_weeks = self.mart.stored.partitions() - {None}
                changed_df = compute_weekly_changes(
                    self.mart.read,
                    stored_weeks,
                    facts_df,
                    history_df,
                    new_snapshots_from,
                    scratch,
                )
            else:
                num_partitions = estimate_num_partitions(facts_df)
                totals_df = gold.merge_weekly_totals(
                    gold.compute_weekly_partial_totals(facts_df, num_partitions),
                    num_partitions,
                )
                num_partitions = max(
                    num_partitions, estimate_num_partitions(history_df)
                )
                changed_df = gold.build_weekly_mart(
                    totals_df, history_df, num_partitions
                ).withColumn("_change", F.lit("INSERTED"))
            self.mart.upsert(changed_df.withColumn("_batch", F.lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        return self.mart.read().select(*gold.WEEKLY_COLUMNS)

    def read_changes(self, batch_id: str) -> DataFrame:
        """Return the mart with each row's change type (INSERTED, UPDATED or KEPT). ``batch_id`` must be the latest batch."""
        change_type = F.when(F.col("_batch") == batch_id, F.col("_change")).otherwise(
            "KEPT"
        )
        return self.mart.read().select(
            *gold.WEEKLY_COLUMNS, change_type.alias("change")
        )


def compute_weekly_changes(
    read_stored_rows: Callable[[set[date | None], DataFrame], DataFrame],
    stored_weeks: Iterable[date],
    facts_df: DataFrame,
    history_df: DataFrame,
    new_snapshots_from: date | None,
    scratch: Folder,
) -> DataFrame:
    """Return the weekly mart rows changed by new facts and snapshots, with ``_change`` set to INSERTED or UPDATED.

    ``read_stored_rows`` returns the stored rows for the given weeks and keys. A stored balance is reused unless its
    account has a new snapshot, so the history is read only for those accounts and for accounts with a new weekly row.
    """
    updates_df = gold.compute_weekly_partial_totals(
        facts_df, estimate_num_partitions(facts_df)
    )
    updates_df = updates_df.withColumns(
        {"has_facts": F.lit(True), "restated": F.lit(False)}
    )
    if new_snapshots_from:
        affected_weeks = [
            str(week) for week in stored_weeks if (new_snapshots_from - week).days < 7
        ]
        restated_df = (
            get_snapshots(history_df)
            .where(F.col("snapshot_date") >= day_literal(new_snapshots_from))
            .groupBy("account_id")
            .agg(week_start(F.min("snapshot_date")).alias("first_week"))
            .withColumn(
                "week_start_date", F.explode(F.lit(affected_weeks).cast("array<date>"))
            )
            .where("week_start_date >= first_week")
            .select(*gold.WEEKLY_KEY, F.lit(True).alias("restated"))
        )
        updates_df = updates_df.unionByName(restated_df, allowMissingColumns=True)
    updates_df = materialize(updates_df, scratch)
    num_partitions = estimate_num_partitions(updates_df)
    stored_df = read_stored_rows(
        collect_distinct_dates(updates_df, "week_start_date"),
        updates_df.select(*gold.WEEKLY_KEY),
    )
    stored_df = stored_df.select(
        *gold.WEEKLY_KEY,
        *gold.WEEKLY_TOTAL_COLUMNS,
        "closing_balance",
        F.lit(True).alias("is_stored"),
    )
    merged_df = gold.merge_weekly_totals(
        stored_df.unionByName(updates_df, allowMissingColumns=True),
        num_partitions,
        *(
            (F.count_if(flag) > 0).alias(flag)
            for flag in ("is_stored", "has_facts", "restated")
        ),
        F.max("closing_balance").alias("old_balance"),
    )
    merged_df = materialize(merged_df.where("is_stored OR has_facts"), scratch)

    can_reuse_balance = F.col("is_stored") & ~F.col("restated")
    reused_balance_columns = {
        "week_end_date": week_end("week_start_date"),
        "closing_balance": F.col("old_balance"),
    }
    num_partitions = max(num_partitions, estimate_num_partitions(history_df))
    affected_history_df = null_safe_semi_join(
        history_df,
        merged_df.where(~can_reuse_balance).select("account_id"),
        num_partitions,
    )
    weekly_df = gold.with_closing_balance(
        merged_df.where(~can_reuse_balance), affected_history_df, num_partitions
    )
    weekly_df = gold.with_avg_purchase_amount(
        weekly_df.unionByName(
            merged_df.where(can_reuse_balance).withColumns(reused_balance_columns)
        )
    )
    change_type = (
        F.when(F.col("is_stored"), "UPDATED").otherwise("INSERTED").alias("_change")
    )
    return weekly_df.where(
        "has_facts OR closing_balance IS DISTINCT FROM old_balance"
    ).select(*gold.WEEKLY_STATE_COLUMNS, change_type)


class CurrentAccounts:
    """One row per account, with all values taken from its latest snapshot, plus the date it was first seen."""

    STATE = (
        "customer_name",
        "account_status",
        "credit_limit",
        "current_balance",
        "_record_valid_from",
    )

    def __init__(self, folder: Folder):
        self.table = Table(folder)

    def merge(self, history_df: DataFrame, batch_id: str) -> None:
        """Merge history rows from any dates. An older snapshot never overwrites a newer one."""
        snapshots_df = get_snapshots(history_df).select(
            "account_id",
            *self.STATE,
            F.col("snapshot_date").alias("first_seen"),
            "_source_file",
        )
        if self.table.exists():
            snapshots_df = snapshots_df.unionByName(self.table.read())
        latest_snapshot = F.max_by(
            F.struct(*self.STATE, "_source_file"), "_record_valid_from"
        )
        accounts_df = snapshots_df.groupBy("account_id").agg(
            latest_snapshot.alias("latest"), F.min("first_seen").alias("first_seen")
        )
        self.table.overwrite(
            accounts_df.select("account_id", "latest.*", "first_seen").select(
                *snapshots_df.columns
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class LatestTransactions:
    """Transactions deduplicated by ID, keeping the latest delivery. Rows without an ID go to the ``unidentified`` table.

    Rows are partitioned by the week in which their ID was first merged. A merge scans the stored IDs, reads full rows
    only for redelivered transactions, and upserts one row per ID in the batch.
    """

    _PAYLOAD = (
        "account_id",
        "transaction_date",
        "amount",
        "_amount_text",
        "transaction_code",
        *ARRIVAL_ORDER,
    )

    def __init__(self, folder: Folder):
        self.table = KeyedTable(folder / "latest", ["transaction_id"], "home_week")
        self.unidentified = Table(folder / "unidentified")

    def merge(self, bronze_df: DataFrame, batch_id: str) -> None:
        """Merge Bronze transactions from any load dates."""
        self.unidentified.append(
            bronze_df.where(~has_text("transaction_id")).hint("rebalance"), batch_id
        )
        if self.table.stored.has_applied(batch_id):
            return
        deliveries_df = cast_transactions(
            bronze_df.where(has_text("transaction_id"))
        ).select(
            "transaction_id",
            *self._PAYLOAD,
            F.col(LOAD_DATE).alias("first_load_date"),
            F.lit(1).cast("bigint").alias("deliveries"),
            F.lit(False).alias("amount_changed"),
            day_literal(None).alias("home_week"),
        )
        with get_shared_folder(deliveries_df.sparkSession).scratch() as scratch:
            if self.table.stored.exists():
                stored_keys_df = self.table.stored.read().select(
                    "transaction_id", "home_week"
                )
                redelivered_df = materialize(
                    null_safe_semi_join(
                        stored_keys_df, deliveries_df.select("transaction_id")
                    ),
                    scratch,
                )
                stored_df = self.table.read(
                    collect_distinct_dates(redelivered_df, "home_week"),
                    redelivered_df.select("transaction_id"),
                )
                deliveries_df = deliveries_df.unionByName(stored_df)
            self.table.upsert(self._combine(deliveries_df), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("_amount_text", "_source_row_number", "home_week")

    def _combine(self, deliveries_df: DataFrame) -> DataFrame:
        # Wrap the amount text in a struct so that min and max include nulls instead of skipping them.
        amount_struct = F.struct("_amount_text")
        deduplicated_df = deliveries_df.groupBy("transaction_id").agg(
            F.max_by(F.struct(*self._PAYLOAD), F.struct(*ARRIVAL_ORDER)).alias("last"),
            F.min("first_load_date").alias("first_load_date"),
            F.sum("deliveries").alias("deliveries"),
            (
                F.bool_or("amount_changed")
                | (F.min(amount_struct) != F.max(amount_struct))
            ).alias("amount_changed"),
            F.coalesce(F.min("home_week"), week_start(F.min("first_load_date"))).alias(
                "home_week"
            ),
        )
        return deduplicated_df.select(
            "transaction_id", "last.*", *deduplicated_df.columns[2:]
        )
