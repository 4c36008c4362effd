"""Weekly purchase spend forecasts per account.

The median minimizes absolute error, and weekly spend is too spiky for a mean, so the forecast is a multiple of
the account's median spend over recent weeks. The lookback and multiplier are selected by backtesting over all
known weeks, separately for each activity tier: the number of weeks with purchases among the last four.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.feeds import LOAD_DATE
from ledgerloom.functions.arrays import twice_median
from ledgerloom.functions.money import money_sum_if
from ledgerloom.functions.periods import day_literal
from ledgerloom.models.postings import get_purchases
from ledgerloom.operators.joins import broadcast_if_small

_LOOKBACK_WEEKS = (4, 6, 8, 12)
_MULTIPLIERS = (0.8, 0.9, 1.0, 1.1)
_TIER_WEEKS = 4
# Fallback for tiers with no backtest data.
_DEFAULT_FORECAST_PARAMS = {"lookback": 8, "multiple": 1.0}


def get_last_full_week(day: date) -> date:
    """Return the Monday of the latest week that ends on or before ``day``."""
    return day - timedelta(day.isoweekday() % 7 + 6)


def build_spend_histories(facts: DataFrame, forecast_week: date) -> DataFrame:
    """Build point-in-time spend history for accounts with a purchase loaded and dated before ``forecast_week``.

    ``forecast_week`` is a Monday. ``spends`` maps weeks ago to the spend known at that date, for weeks with a purchase.
    ``actual_spend`` is the spend in the forecast week, regardless of load date.
    """
    cutoff = day_literal(forecast_week)
    weeks_ago = F.col("weeks_ago")
    is_known = F.col("known")
    weekly_spend = (
        get_purchases(facts)
        .withColumn("weeks_ago", F.ceil(F.datediff(cutoff, "transaction_date") / 7))
        .withColumn("known", (weeks_ago > 0) & (F.col(LOAD_DATE) < cutoff))
        .groupBy("account_id", "weeks_ago", "known")
        .agg(F.sum("spend").alias("spend"))
    )
    spend = F.col("spend").cast("double")
    return (
        weekly_spend.groupBy("account_id", cutoff.alias("week_start_date"))
        .agg(
            F.map_from_entries(
                F.collect_list(F.when(is_known, F.struct(weeks_ago, spend)))
            ).alias("spends"),
            money_sum_if(is_known & (weeks_ago == 1), "spend").alias("previous_spend"),
            money_sum_if(weeks_ago == 0, "spend").alias("actual_spend"),
        )
        .where(F.size("spends") > 0)
    )


def fit(histories: DataFrame) -> DataFrame:
    """Grid search each ``tier`` for the ``lookback`` and ``multiple`` with the lowest error over all known weeks.

    Weeks with no purchase in the longest lookback window are skipped, since every candidate forecasts zero for them.
    """
    candidate_weeks = F.transform(
        F.map_keys("spends"),
        lambda weeks_ago: F.sequence(weeks_ago - max(_LOOKBACK_WEEKS), weeks_ago - 1),
    )
    holdout_week = F.col("held_out")
    backtests = (
        histories.withColumn(
            "held_out", F.explode(F.array_distinct(F.flatten(candidate_weeks)))
        )
        .where(holdout_week > 0)
        .select(
            F.zeroifnull(F.col("spends")[holdout_week]).alias("outcome"),
            _lagged_weekly_spend(holdout_week).alias("weeks"),
        )
        .withColumn("tier", _activity_tier())
        .withColumn("lookback", F.explode(F.lit(list(_LOOKBACK_WEEKS))))
        .withColumn("median", _recent_median_spend())
        .withColumn("multiple", F.explode(F.lit(list(_MULTIPLIERS))))
    )
    # Sum errors in whole cents so that the selected parameters do not depend on row order.
    error_cents = F.rint(
        F.abs(F.col("median") * F.col("multiple") - F.col("outcome")) * 100
    )
    sort_key = F.struct("error", F.abs(F.col("multiple") - 1), "multiple", "lookback")
    return (
        backtests.groupBy("tier", "lookback", "multiple")
        .agg(F.sum(error_cents).alias("error"))
        .groupBy("tier")
        .agg(
            *(F.min_by(name, sort_key).alias(name) for name in _DEFAULT_FORECAST_PARAMS)
        )
    )


def forecast_spend(model: DataFrame, histories: DataFrame) -> DataFrame:
    """Return each account's ``forecast_spend`` along with its previous and actual spend."""
    df = histories.withColumn("weeks", _lagged_weekly_spend(F.lit(0))).withColumn(
        "tier", _activity_tier()
    )
    df = df.join(broadcast_if_small(model, _TIER_WEEKS + 1), "tier", "left")
    forecast = (_recent_median_spend() * F.col("multiple")).alias("forecast_spend")
    return df.fillna(_DEFAULT_FORECAST_PARAMS).select(
        "account_id", "week_start_date", forecast, "previous_spend", "actual_spend"
    )


def errors(forecasts: DataFrame) -> DataFrame:
    """Return a single row comparing the total absolute forecast error with a naive previous-week baseline."""
    forecast_error = F.sum(F.abs(F.col("forecast_spend") - F.col("actual_spend")))
    naive_error = F.sum(F.abs(F.col("previous_spend") - F.col("actual_spend"))).cast(
        "double"
    )
    return forecasts.agg(
        F.count("*").alias("accounts"),
        forecast_error.alias("forecast_error"),
        naive_error.alias("previous_week_error"),
        F.try_divide(forecast_error, naive_error).alias("error_ratio"),
    )


def _lagged_weekly_spend(weeks_ago: Column) -> Column:
    """Return the spend for each week before ``weeks_ago``, most recent first, up to the longest lookback."""
    return F.array(
        *(
            F.zeroifnull(F.col("spends")[weeks_ago + lag])
            for lag in range(1, max(_LOOKBACK_WEEKS) + 1)
        )
    )


def _activity_tier() -> Column:
    return sum((F.col("weeks")[index] != 0).cast("int") for index in range(_TIER_WEEKS))


def _recent_median_spend() -> Column:
    return F.greatest(
        twice_median(F.sort_array(F.slice("weeks", 1, "lookback"))) / 2, F.lit(0.0)
    )
