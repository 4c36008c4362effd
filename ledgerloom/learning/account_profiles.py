"""Persisted account profiles for incremental scoring. Each new load date is scored, then added to the profiles.

A profile holds counts and sums, with one row per account, feature (the ``trait`` column) and observed value. These
are additive, so an update only appends the new date's aggregates and neither step rereads earlier transactions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.feeds import ARRIVAL_ORDER, LOAD_DATE
from ledgerloom.functions.periods import day_literal
from ledgerloom.learning.anomalies import (
    PRIOR_ROWS,
    LOG_AMOUNT_SCALE,
    amount_surprise,
    categorical_surprise,
)
from ledgerloom.learning.features import CHANNELS, quantize_log_amount, with_known_type
from ledgerloom.models.silver import cast_transactions
from ledgerloom.operators.joins import null_safe_semi_join, join_group_values
from ledgerloom.runtime.folders import Folder
from ledgerloom.runtime.workspace import materialize
from ledgerloom.sources.table import Table

_PROFILE_KEY = ["account_id", "trait", "value"]
_MOMENT_COLUMNS = ["rows", "priced", "sizes", "squares"]
_DATES_PER_BATCH = 16


class AccountProfiles:
    """Stores per-account ``profiles``, global amount statistics in ``types``, and ``scores`` by load date."""

    def __init__(self, folder: Folder, codes: DataFrame):
        self.folder = folder
        self.codes = codes
        self.profiles = Table(folder / "profiles")
        self.types = Table(folder / "types")
        self.scores = Table(folder / "scores", partition_by=LOAD_DATE)

    def learned_until(self) -> date | None:
        """Return the last load date included in the profiles, or None before :meth:`start`."""
        lineage = self.types.version().made_from
        return lineage and date.fromisoformat(lineage["until"])

    def start(self, bronze_transactions: DataFrame, until: date) -> None:
        """Initialize the profiles from rows loaded on or before ``until``. No-op if already initialized."""
        if self.learned_until() is None:
            self._learn(
                self._described(
                    bronze_transactions.where(F.col(LOAD_DATE) <= day_literal(until))
                ),
                until,
            )

    def add_load(self, bronze_transactions: DataFrame, load_date: date) -> None:
        """Save one load date's scores, then update the profiles. Dates must ascend; scored dates are skipped."""
        if self.learned_until() is None:
            raise FileNotFoundError(
                f"no profiles have been saved in {self.folder.path}"
            )
        if load_date <= self.learned_until():
            if not self.scores.has_applied(str(load_date)):
                raise ValueError(
                    f"the profiles already cover {load_date}, so it can no longer be scored against them"
                )
            return
        with self.folder.scratch() as scratch:
            batch_df = bronze_transactions.where(
                F.col(LOAD_DATE) == day_literal(load_date)
            )
            batch_df = materialize(self._described(batch_df), scratch)
            self.scores.append(self._scored(batch_df, scratch), str(load_date))
            self._learn(batch_df, load_date)

    def _described(self, bronze_transactions: DataFrame) -> DataFrame:
        df = with_known_type(cast_transactions(bronze_transactions), self.codes)
        features = (
            value.cast("string").alias(name)
            for name, value in _profile_features().items()
        )
        return df.select(
            *ARRIVAL_ORDER,
            "transaction_id",
            "account_id",
            quantize_log_amount(LOG_AMOUNT_SCALE).alias("size"),
            *features,
        )

    def _learn(self, df: DataFrame, until: date) -> None:
        """Update the profiles. ``types`` holds the watermark and is written last, so an interrupted run can retry."""
        log_amount = F.col("size")
        features = (
            F.struct(F.lit(name).alias("trait"), F.col(name).alias("value"))
            for name in _profile_features()
        )
        moments = (
            F.count("*"),
            F.count(log_amount),
            F.sum(log_amount),
            F.sum(log_amount * log_amount),
        )
        moments = [
            moment.alias(name)
            for moment, name in zip(moments, _MOMENT_COLUMNS, strict=True)
        ]
        # Counting distinct load dates for the other features too would prevent map-side aggregation of their rows.
        load_count = F.count_distinct(
            F.when(F.col("trait") == "account", F.col(LOAD_DATE))
        ).alias("loads")
        unpivoted_df = df.select(
            "account_id", LOAD_DATE, log_amount, F.inline(F.array(*features))
        ).dropna(subset=_PROFILE_KEY)
        self.profiles.append(
            unpivoted_df.groupBy(*_PROFILE_KEY).agg(*moments, load_count), str(until)
        )
        if len(self.profiles.version().folders) >= _DATES_PER_BATCH:
            self.profiles.overwrite(_sum_by_keys(self.profiles.read(), _PROFILE_KEY))

        type_stats = df.groupBy("type").agg(*moments)
        type_stats = (
            _sum_by_keys(type_stats.unionByName(self.types.read()), ["type"])
            if self.types.exists()
            else type_stats
        )
        self.types.overwrite(type_stats, made_from={"until": str(until)})

    def _scored(self, df: DataFrame, scratch: Folder) -> DataFrame:
        batch_counts = df.groupBy("account_id").agg(
            F.count("account_id").alias("rows_in_load")
        )
        profiles = materialize(
            _sum_by_keys(
                null_safe_semi_join(
                    self.profiles.read(), batch_counts.select("account_id")
                ),
                _PROFILE_KEY,
            ),
            scratch,
        )
        for feature in _profile_features():
            feature_stats = profiles.where(F.col("trait") == feature)
            stats_struct = F.struct(*_MOMENT_COLUMNS, "loads")
            feature_stats = feature_stats.select(
                "account_id",
                F.col("value").alias(feature),
                stats_struct.alias(f"by_{feature}"),
            )
            df = df.join(feature_stats, ["account_id", feature], "left")
        type_stats = self.types.read().select(
            "type", F.struct(*_MOMENT_COLUMNS).alias("all")
        )
        df = join_group_values(
            join_group_values(df, batch_counts, ["account_id"]),
            type_stats,
            ["type"],
            "left",
        )

        def get_profile_stat(feature: str, stat: str = "rows") -> Column:
            return F.zeroifnull(F.col(f"by_{feature}")[stat])

        total_count = get_profile_stat("account")
        zero = F.lit(0.0)
        mean, mean_square = (
            F.try_divide(f"all.{name}", "all.priced") for name in ("sizes", "squares")
        )
        expected_batch_count = (total_count + PRIOR_ROWS) / (
            get_profile_stat("account", "loads") + PRIOR_ROWS
        )
        surprises = (
            amount_surprise(
                *(
                    get_profile_stat("type", name)
                    for name in ("priced", "sizes", "squares")
                ),
                mean,
                mean_square,
            ),
            F.log1p(total_count / PRIOR_ROWS) / (get_profile_stat("merchant") + 1),
            categorical_surprise(
                get_profile_stat("channel"), total_count, len(CHANNELS) + 1
            ),
            F.when(
                F.col("weekday").isNotNull(),
                categorical_surprise(get_profile_stat("weekday"), total_count, 7)
                - F.log(F.lit(7)),
            ),
            2 * F.log(F.col("rows_in_load") / expected_batch_count),
        )
        return df.select(
            *ARRIVAL_ORDER,
            "transaction_id",
            "account_id",
            total_count.alias("profile_rows"),
            get_profile_stat("merchant").alias("merchant_rows"),
            get_profile_stat("channel").alias("channel_rows"),
            sum(F.greatest(surprise, zero) for surprise in surprises).alias(
                "anomaly_score"
            ),
        )


def _profile_features() -> dict[str, Column]:
    """Return the features of a typed transaction. ``account`` is constant, so it counts all of an account's rows."""
    return {
        "account": F.lit(""),
        "merchant": F.col("merchant_name"),
        "channel": F.col("channel"),
        "type": F.col("known_type"),
        "weekday": F.weekday("transaction_date"),
    }


def _sum_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.drop(*keys).columns)
    )
