"""Streaming jobs on the transaction feed: deduplication and daily spend alerts."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.feeds import ARRIVAL_ORDER, LOAD_DATE, ROW_NUMBER, TRANSACTIONS
from ledgerloom.functions.casts import has_text
from ledgerloom.functions.money import (
    MONEY_TOTAL_TYPE,
    money_sum,
    money_sum_if,
    zero_if_null,
)
from ledgerloom.functions.periods import day_literal, month_start
from ledgerloom.models.postings import get_purchases
from ledgerloom.models.silver import build_transaction_facts
from ledgerloom.models.snapshots import with_account_state
from ledgerloom.operators.joins import null_safe_semi_join, join_group_values
from ledgerloom.operators.layout import (
    compute_partial_aggregates,
    estimate_num_partitions,
)
from ledgerloom.operators.ordered import with_running_total, top_n_per_group
from ledgerloom.runtime.folders import Folder
from ledgerloom.runtime.frames import collect_distinct_dates
from ledgerloom.runtime.workspace import materialize
from ledgerloom.sources.table import Table
from ledgerloom.streaming.job import StreamJob, batch_name

_ACCOUNT_DAY_KEY = ("account_id", "transaction_date")
_DEFAULT_LIMIT_SHARE = Decimal("0.25")


class TransactionDedupJob(StreamJob):
    """Deduplicates transactions by id, looking back ``memory_days`` by load date, and appends them to ``kept``.

    Batches must contain complete load dates in ascending order. The ``seen`` state table holds ids partitioned by
    load date, and expired partitions are dropped whole. Dropped duplicates also count as seen. Spark's built-in
    streaming deduplication would neither keep the first row in file order nor refresh an id's TTL on a duplicate.
    """

    def __init__(self, folder: Folder, memory_days: int = 30):
        super().__init__(folder)
        self.memory_days = memory_days
        self.kept = Table(folder / "kept")
        self.seen = Table(folder / "seen", partition_by=LOAD_DATE, sort_writes=False)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*ARRIVAL_ORDER, *TRANSACTIONS.columns)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.folder.scratch() as scratch_dir:
            id_stats_df = materialize(self._sightings(batch_df), scratch_dir)
            # Duplicates are rare. Materializing them gives the planner their size, which usually avoids shuffling the batch.
            duplicates_df = materialize(
                id_stats_df.where(F.col("remembered") | (F.col("deliveries") > 1)),
                scratch_dir,
            )
            joined_df = join_group_values(
                batch_df, duplicates_df, ["transaction_id", LOAD_DATE], "left"
            )
            is_duplicate = F.coalesce(
                F.col("remembered") | (F.col(ROW_NUMBER) > F.col("first_row")),
                F.lit(False),
            )
            self.kept.append(
                joined_df.where(~is_duplicate).select(*batch_df.columns),
                batch_name(batch_id),
            )
            self._remember(id_stats_df, batch_name(batch_id))

    def _sightings(self, batch_df: DataFrame) -> DataFrame:
        """Return the row count, first row number and seen-within-TTL flag for each id and load date in the batch."""
        group_keys = ["transaction_id", LOAD_DATE]
        num_partitions = estimate_num_partitions(batch_df)
        agg_exprs = [
            F.count("*").alias("deliveries"),
            F.min(ROW_NUMBER).alias("first_row"),
        ]
        id_stats_df = compute_partial_aggregates(
            batch_df.where(has_text("transaction_id")),
            group_keys,
            agg_exprs,
            num_partitions,
        )
        if self.seen.exists():
            seen_df = self.seen.read()
            id_stats_df = id_stats_df.unionByName(seen_df, allowMissingColumns=True)
            num_partitions = max(num_partitions, estimate_num_partitions(seen_df))
        id_stats_df = (
            id_stats_df.repartition(num_partitions, "transaction_id")
            .groupBy(*group_keys)
            .agg(
                F.sum("deliveries").alias("deliveries"),
                F.min("first_row").alias("first_row"),
            )
        )
        days_since_seen = F.datediff(
            LOAD_DATE,
            F.lag(LOAD_DATE).over(
                Window.partitionBy("transaction_id").orderBy(LOAD_DATE)
            ),
        )
        seen_within_ttl = F.coalesce(days_since_seen <= self.memory_days, F.lit(False))
        return id_stats_df.withColumn("remembered", seen_within_ttl).where(
            F.col("deliveries").isNotNull()
        )

    def _remember(self, id_stats_df: DataFrame, batch_label: str) -> None:
        if max_load_date := id_stats_df.select(F.max(LOAD_DATE)).first()[0]:
            cutoff_date = max_load_date - timedelta(self.memory_days)
            recent_ids_df = id_stats_df.where(
                F.col(LOAD_DATE) >= day_literal(cutoff_date)
            ).select("transaction_id", LOAD_DATE)
            self.seen.append(
                self.seen.clustered(recent_ids_df),
                batch_label,
                expire_before=cutoff_date,
            )


class LimitAlertsJob(StreamJob):
    """Appends one row to ``alerts`` when an account's daily purchases first exceed ``limit_share`` of its limit.

    Batches must contain complete load dates in ascending order. Each batch appends its spend per account and day to
    a state table. Later batches read only the month partitions that their purchases fall in, and filter both the
    state and the account history to their own accounts.
    """

    def __init__(
        self,
        folder: Folder,
        codes: DataFrame,
        history: DataFrame,
        limit_share: Decimal = _DEFAULT_LIMIT_SHARE,
    ):
        super().__init__(folder)
        self.codes = codes
        self.history = history
        self.limit_share = limit_share
        self.alerts = Table(folder / "alerts", partition_by="month")
        self._spent = Table(folder / "spent", partition_by="month", sort_writes=False)

    def prepare(self, stream: DataFrame) -> DataFrame:
        purchases_df = get_purchases(build_transaction_facts(stream, self.codes))
        return purchases_df.select(
            *_ACCOUNT_DAY_KEY, *ARRIVAL_ORDER, "transaction_id", "spend"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.folder.scratch() as scratch_dir:
            # The batch is read three times, so materialize it to run the type casts only once.
            batch_df = materialize(batch_df, scratch_dir)
            agg_exprs = [
                money_sum("spend").alias("spent"),
                money_sum_if(F.col("spend") > 0, "spend").alias("greatest_rise"),
            ]
            daily_spend_df = compute_partial_aggregates(
                batch_df, _ACCOUNT_DAY_KEY, agg_exprs, estimate_num_partitions(batch_df)
            )
            daily_spend_df = materialize(
                daily_spend_df.withColumn("month", month_start("transaction_date")),
                scratch_dir,
            )
            # At-risk days are rare. Materializing them gives the planner their size, which usually avoids shuffling full rows.
            at_risk_days_df = materialize(
                self._days_at_risk(daily_spend_df), scratch_dir
            )
            at_risk_df = materialize(
                join_group_values(batch_df, at_risk_days_df, _ACCOUNT_DAY_KEY),
                scratch_dir,
            )
            alerts_df = _find_first_breaches(at_risk_df).withColumn(
                "month", month_start("transaction_date")
            )
            self.alerts.append(self.alerts.clustered(alerts_df), batch_name(batch_id))
            self._spent.append(
                self._spent.clustered(daily_spend_df.drop("greatest_rise")),
                batch_name(batch_id),
            )

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self.alerts.read().drop("month")

    def _days_at_risk(self, daily_spend_df: DataFrame) -> DataFrame:
        """Return the batch's account-days that have no alert yet and could trigger one in some purchase order.

        Only this small subset of rows has to be sorted by arrival. ``daily_spend_df`` holds the batch's partial
        aggregates.
        """
        totals_df = daily_spend_df.select(
            *_ACCOUNT_DAY_KEY,
            "greatest_rise",
            F.lit(0).alias("spent"),
            F.lit(False).alias("alerted"),
        )
        num_partitions = estimate_num_partitions(daily_spend_df)
        if self._spent.exists():
            months = collect_distinct_dates(daily_spend_df, "month")
            prior_spend_df = self._spent.read(months)
            alerted_df = self.alerts.read(months).select(
                *_ACCOUNT_DAY_KEY, F.lit(True).alias("alerted")
            )
            state_df = prior_spend_df.unionByName(alerted_df, allowMissingColumns=True)
            num_partitions = max(
                num_partitions, estimate_num_partitions(prior_spend_df)
            )
            totals_df = totals_df.unionByName(
                null_safe_semi_join(
                    state_df, daily_spend_df.select(*_ACCOUNT_DAY_KEY), num_partitions
                ),
                allowMissingColumns=True,
            )
        totals_df = (
            totals_df.repartition(num_partitions, *_ACCOUNT_DAY_KEY)
            .groupBy(*_ACCOUNT_DAY_KEY)
            .agg(
                *(F.sum(name).alias(name) for name in ("spent", "greatest_rise")),
                F.max("alerted").alias("alerted"),
            )
            .where(~F.col("alerted"))
        )
        num_partitions = max(num_partitions, estimate_num_partitions(self.history))
        history_df = null_safe_semi_join(
            self.history, daily_spend_df.select("account_id"), num_partitions
        )
        return (
            with_account_state(
                totals_df,
                history_df,
                F.col("transaction_date"),
                ["limit"],
                num_partitions,
            )
            .withColumn("threshold", F.floor(F.col("limit") * self.limit_share, 4))
            .where(
                (F.col("limit") > 0)
                & (F.col("spent") + F.col("greatest_rise") > F.col("threshold"))
            )
        )


def _find_first_breaches(at_risk_df: DataFrame) -> DataFrame:
    """Return the first row per account and day, in arrival order, at which the running spend exceeds the threshold."""
    row_spend_df = at_risk_df.groupBy(
        *_ACCOUNT_DAY_KEY,
        *ARRIVAL_ORDER,
        "transaction_id",
        "spent",
        "limit",
        "threshold",
    ).agg(F.sum("spend").alias("spend"))
    breaches_df = (
        with_running_total(
            row_spend_df, _ACCOUNT_DAY_KEY, ARRIVAL_ORDER, "spend", "in_batch"
        )
        .withColumn("spend_so_far", zero_if_null(F.col("spent") + F.col("in_batch")))
        .where(F.col("spend_so_far") > F.col("threshold"))
    )
    credit_limit = F.col("limit").cast(MONEY_TOTAL_TYPE).alias("credit_limit")
    first_breaches_df = top_n_per_group(
        breaches_df, _ACCOUNT_DAY_KEY, ARRIVAL_ORDER, 1, "rank"
    )
    return first_breaches_df.select(
        *_ACCOUNT_DAY_KEY, "transaction_id", LOAD_DATE, "spend_so_far", credit_limit
    )
