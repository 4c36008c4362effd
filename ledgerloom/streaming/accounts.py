"""Streaming jobs on the account feed: change detection and balance confirmation of transaction activity."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.feeds import LOAD_DATE
from ledgerloom.functions.periods import day_literal
from ledgerloom.models.silver import build_account_history
from ledgerloom.models.snapshots import account_snapshot_window, get_snapshots
from ledgerloom.runtime.folders import Folder
from ledgerloom.runtime.workspace import materialize
from ledgerloom.sources.journal import Journal
from ledgerloom.sources.table import Table
from ledgerloom.streaming.job import StreamJob, batch_name


class AccountChangesJob(StreamJob):
    """Appends new accounts, status changes and credit limit changes to ``changes``.

    Each micro-batch must contain complete file dates. The job's state is the latest status and limit per account.
    A late-arriving snapshot that is not newer than that state goes to ``passed_over``, because subsequent changes
    have already been published.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.changes = Table(folder / "changes")
        self.passed_over = Table(folder / "passed_over")
        self._known = Table(folder / "known")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        columns = ("account_id", "snapshot_date", "account_status", "credit_limit")
        snapshots_df = get_snapshots(build_account_history(batch_df)).select(
            *columns, F.lit(True).alias("arrived")
        )
        if self._known.exists():
            snapshots_df = snapshots_df.unionByName(
                self._known.read().withColumn("arrived", F.lit(False))
            )
        unbounded_window = account_snapshot_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_newer = F.coalesce(F.col("snapshot_date") > F.col("known_on"), F.lit(True))
        snapshots_df = snapshots_df.withColumns(
            {
                "old": F.lag(F.struct("account_status", "credit_limit")).over(
                    account_snapshot_window()
                ),
                "known_on": F.max(
                    F.when(~F.col("arrived"), F.col("snapshot_date"))
                ).over(unbounded_window),
                "is_last": F.lead("snapshot_date")
                .over(account_snapshot_window())
                .isNull(),
            }
        )
        with self.folder.scratch() as scratch:
            snapshots_df = materialize(snapshots_df, scratch)
            self.changes.append(
                _classify_changes(snapshots_df.where(is_newer)), batch_name(batch_id)
            )
            self.passed_over.append(
                snapshots_df.where(F.col("arrived") & ~is_newer).select(*columns),
                batch_name(batch_id),
            )
            self._known.overwrite(
                snapshots_df.where("is_last").select(*columns), batch_name(batch_id)
            )


def _classify_changes(snapshots_df: DataFrame) -> DataFrame:
    status_changed, limit_changed = (
        ~F.col(name).eqNullSafe(F.col("old")[name])
        for name in ("account_status", "credit_limit")
    )
    is_new_account = F.col("old").isNull()
    change_type = (
        F.when(is_new_account, "NEW")
        .when(status_changed & limit_changed, "BOTH")
        .when(status_changed, "STATUS")
        .when(limit_changed, "LIMIT")
    )
    return snapshots_df.select(
        "account_id",
        F.col("snapshot_date").alias("change_date"),
        change_type.alias("change"),
        F.col("old.account_status").alias("old_status"),
        F.col("account_status").alias("new_status"),
        F.col("old.credit_limit").alias("old_limit"),
        F.col("credit_limit").alias("new_limit"),
    ).where(F.col("change").isNotNull())


class BalanceConfirmationsJob(StreamJob):
    """Joins each account's daily activity to its first snapshot on that day or up to ``within_days`` days later.

    Each feed must arrive as complete dates in ascending order, but either may be ahead of the other. Activity
    moves to ``settled`` once it is confirmed or the account feed reaches the end of its confirmation window.
    A snapshot is evicted from state once the transaction feed reaches its date. A watermarked stream-stream join
    is avoided because it would delay the most recent days until later data advanced the watermark.
    """

    _COLUMNS = (
        "account_id",
        LOAD_DATE,
        "transaction_rows",
        "confirmed_on",
        "confirmed_balance",
    )

    def __init__(self, folder: Folder, within_days: int = 3):
        super().__init__(folder)
        self.within_days = within_days
        self.settled = Table(folder / "settled")
        self.waiting = Table(folder / "waiting")
        self._progress = Journal(folder / "progress")

    @staticmethod
    def both_feeds(transactions_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
        """Union the transaction and account feeds into this job's input stream."""
        activity_df = transactions_df.select(
            "account_id", LOAD_DATE, F.lit(True).alias("is_activity")
        )
        return activity_df.unionByName(
            accounts_df.withColumn("is_activity", F.lit(False)),
            allowMissingColumns=True,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.folder.scratch() as scratch:
            events_df = materialize(self._confirm(self._events(batch_df)), scratch)
            load_date = F.col(LOAD_DATE)
            is_activity = F.col("transaction_rows").isNotNull()
            transactions_watermark, accounts_watermark = map(
                day_literal, self._advance(events_df)
            )
            is_expired = F.coalesce(
                F.date_add(load_date, self.within_days) <= accounts_watermark,
                F.lit(False),
            )
            is_settled = is_activity & (F.col("confirmed_on").isNotNull() | is_expired)
            is_retained_snapshot = ~is_activity & F.coalesce(
                load_date > transactions_watermark, F.lit(True)
            )
            self.settled.append(
                events_df.where(is_settled).select(*self._COLUMNS), batch_name(batch_id)
            )
            self.waiting.overwrite(
                events_df.where((is_activity & ~is_settled) | is_retained_snapshot),
                batch_name(batch_id),
            )

    def read(self) -> DataFrame:
        """Return all settled and pending activity. Pending rows have null confirmation columns."""
        pending_df = self.waiting.read().where(F.col("transaction_rows").isNotNull())
        return self.settled.read().unionByName(pending_df.select(*self._COLUMNS))

    def _events(self, batch_df: DataFrame) -> DataFrame:
        """Return new and pending events, with at most one activity row and one snapshot per account and day."""
        activity_df = (
            batch_df.where(F.col("is_activity") & F.col("account_id").isNotNull())
            .groupBy("account_id", LOAD_DATE)
            .agg(F.count("*").alias("transaction_rows"))
        )
        balances_df = get_snapshots(
            build_account_history(batch_df.where(~F.col("is_activity")))
        ).select(
            "account_id", F.col("snapshot_date").alias(LOAD_DATE), "current_balance"
        )
        events_df = activity_df.unionByName(balances_df, allowMissingColumns=True)
        return (
            events_df.unionByName(self.waiting.read().select(*events_df.columns))
            if self.waiting.exists()
            else events_df
        )

    def _confirm(self, events_df: DataFrame) -> DataFrame:
        lookahead_window = (
            Window.partitionBy("account_id")
            .orderBy(F.unix_date(LOAD_DATE))
            .rangeBetween(0, self.within_days)
        )
        snapshot = F.struct(
            F.col(LOAD_DATE).alias("confirmed_on"),
            F.col("current_balance").alias("confirmed_balance"),
        )
        first_snapshot = F.first(
            F.when(F.col("transaction_rows").isNull(), snapshot), ignorenulls=True
        ).over(lookahead_window)
        return events_df.withColumn("report", first_snapshot).select(
            *events_df.columns, "report.*"
        )

    def _advance(self, events_df: DataFrame) -> list[date | None]:
        """Update and return each feed's high watermark date. Taking the maximum makes batch replays idempotent."""
        load_date = F.col(LOAD_DATE)
        is_activity = F.col("transaction_rows").isNotNull()
        max_dates = events_df.agg(
            F.max(F.when(is_activity, load_date)).alias("transactions"),
            F.max(F.when(~is_activity, load_date)).alias("accounts"),
        ).first()
        previous = {
            feed: iso_date and date.fromisoformat(iso_date)
            for feed, iso_date in (self._progress.latest() or {}).items()
        }
        watermarks = {
            feed: max(filter(None, (max_date, previous.get(feed))), default=None)
            for feed, max_date in max_dates.asDict().items()
        }
        self._progress.append(watermarks)
        return [watermarks["transactions"], watermarks["accounts"]]
