"""Audits of the Bronze feeds: completeness, late arrivals, cast failures, schema drift and duplicate account rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.feeds import ACCOUNTS, LOAD_DATE, ROW_NUMBER, TRANSACTIONS, Feed
from ledgerloom.functions.arrays import concat_matching_names, twice_median
from ledgerloom.functions.casts import file_date, to_date, to_integer, to_number
from ledgerloom.functions.periods import explode_periods
from ledgerloom.models.silver import ACCOUNT_ROW_ORDER
from ledgerloom.operators.joins import join_group_values
from ledgerloom.runtime.frames import create_local_df
from ledgerloom.sources.bronze_table import BronzeTable, encode_column_names

# The cast function that Silver applies to each typed column, by feed.
TYPED_COLUMNS = {
    TRANSACTIONS: {"transaction_date": to_date, "amount": to_number},
    ACCOUNTS: {
        "credit_limit": to_number,
        "current_balance": to_number,
        "open_date": to_date,
        "billing_cycle_start": to_integer,
        "billing_cycle_end": to_integer,
    },
}

_DRIFT_SCHEMA = (
    "feed string, column_name string, absent_rows bigint, empty_rows bigint, filled_rows bigint,"
    " first_load_date date, last_load_date date"
)


def build_feed_calendar(
    feed: Feed,
    bronze_df: DataFrame,
    baseline_days: int = 14,
    low_volume_ratio: float = 0.5,
) -> DataFrame:
    """Classify each day between a feed's first and last load dates as MISSING, THIN or OK.

    A day is THIN if its row count is below ``low_volume_ratio`` times the median of the preceding non-empty days.
    """
    daily_counts = (
        bronze_df.where(F.col(LOAD_DATE).isNotNull())
        .groupBy(LOAD_DATE)
        .agg(
            F.count_distinct("_source_file").alias("files"), F.count("*").alias("rows")
        )
    )
    # Both windows are unpartitioned, but process at most one row per calendar day.
    day_before_next_load = F.date_sub(
        F.lead(LOAD_DATE).over(Window.orderBy(LOAD_DATE)), 1
    )
    baseline_window = Window.orderBy(F.unix_date("feed_date")).rangeBetween(
        -baseline_days, -1
    )
    has_data = F.col("feed_date") == F.col(LOAD_DATE)
    row_count = F.col("row_count")
    status = (
        F.when(row_count == 0, "MISSING")
        .when(row_count < F.col("usual_rows") * low_volume_ratio, "THIN")
        .otherwise("OK")
    )
    return (
        daily_counts.withColumn("until", F.coalesce(day_before_next_load, LOAD_DATE))
        .withColumn(
            "feed_date", explode_periods(F.col(LOAD_DATE), F.col("until"), "day")
        )
        .withColumn(
            "baseline",
            F.sort_array(
                F.collect_list(F.when(has_data, F.col("rows"))).over(baseline_window)
            ),
        )
        .select(
            F.lit(feed.name).alias("feed"),
            "feed_date",
            F.when(has_data, F.col("files")).otherwise(0).alias("file_count"),
            F.when(has_data, F.col("rows")).otherwise(0).alias("row_count"),
            (twice_median(F.col("baseline")) / 2).alias("usual_rows"),
        )
        .withColumn("status", status)
    )


def profile_late_arrivals(bronze_transactions: DataFrame) -> DataFrame:
    """Report, per load date, the lag in days from transaction date to load date and the number of past dates affected.

    The 99th percentile is exact: it is computed from a histogram with one row per load date and lag.
    """
    lag, row_count = F.col("lag"), F.col("count")
    lag_expr = F.datediff(LOAD_DATE, to_date("transaction_date")).alias("lag")
    load_date_window = Window.partitionBy(LOAD_DATE)
    dated_row_count = F.sum(F.when(lag.isNotNull(), row_count))
    reaches_p99 = (
        dated_row_count.over(load_date_window.orderBy("lag")) * 100
        >= dated_row_count.over(load_date_window) * 99
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    return (
        bronze_transactions.groupBy(LOAD_DATE, lag_expr)
        .count()
        .withColumn("reaches_p99", reaches_p99)
        .groupBy(LOAD_DATE)
        .agg(
            count_rows_where(lag.isNull()).alias("undated_rows"),
            count_rows_where(lag < 0).alias("early_rows"),
            count_rows_where(lag == 0).alias("on_time_rows"),
            count_rows_where(lag > 0).alias("late_rows"),
            F.count_if(lag > 0).alias("past_dates_touched"),
            F.min(F.when(F.col("reaches_p99"), lag)).alias("p99_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def profile_cast_failures(feed: Feed, bronze_df: DataFrame) -> DataFrame:
    """Count null, blank, invalid and valid values per source file and typed column, with the top invalid value."""

    def classify_value(name: str) -> Column:
        raw_value = F.col(name)
        state = (
            F.when(raw_value.isNull(), "null")
            .when(TYPED_COLUMNS[feed][name](name).isNotNull(), "readable")
            .when(F.trim(raw_value) == "", "blank")
            .otherwise("unreadable")
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            state.alias("state"),
            raw_value.alias("text"),
        )

    state, row_count = F.col("state"), F.col("count")
    invalid_value = F.when(state == "unreadable", F.col("text")).alias("lost")
    most_common_invalid = F.min(
        F.when(
            F.col("lost").isNotNull(), F.struct((-row_count).alias("rarity"), "lost")
        )
    ).lost
    return (
        bronze_df.select(
            "_source_file", F.inline(F.array(*map(classify_value, TYPED_COLUMNS[feed])))
        )
        .groupBy("_source_file", "column_name", "state", invalid_value)
        .count()
        .groupBy(F.lit(feed.name).alias("feed"), "_source_file", "column_name")
        .agg(
            *(
                F.sum(F.when(state == name, row_count).otherwise(0)).alias(
                    f"{name}_rows"
                )
                for name in ("null", "blank", "unreadable", "readable")
            ),
            most_common_invalid.alias("commonest_unreadable"),
        )
    )


def detect_schema_drift(table: BronzeTable) -> DataFrame:
    """For each column in a daily feed's ingested files, count absent, empty and filled rows and report when it was seen."""
    column_names = sorted(
        {name for day in table.landed_dates() for name in table.receipt(day).header}
    )
    if not column_names:
        return create_local_df(table.folder.spark, [], _DRIFT_SCHEMA)

    def profile_column(name: str) -> Column:
        raw_value = F.col(encode_column_names([name])[0])
        load_date_if_present = F.when(raw_value.isNotNull(), F.col(LOAD_DATE))
        return F.struct(
            F.lit(table.feed.name).alias("feed"),
            F.lit(name).alias("column_name"),
            F.count_if(raw_value.isNull()).alias("absent_rows"),
            F.count_if(raw_value == "").alias("empty_rows"),
            F.count_if(raw_value != "").alias("filled_rows"),
            F.min(load_date_if_present).alias("first_load_date"),
            F.max(load_date_if_present).alias("last_load_date"),
        )

    merged_df = table.read_landed(extra_columns=table.extra_columns())
    return merged_df.agg(
        F.array(*map(profile_column, column_names)).alias("columns")
    ).select(F.inline("columns"))


def find_superseded_rows(bronze_accounts: DataFrame) -> DataFrame:
    """Return account rows superseded by a later row with the same file date, along with the fields that changed."""
    value_columns = [name for name in ACCOUNTS.columns if name != "account_id"]
    dedup_keys = ["account_id", "file_date"]
    accounts_df = bronze_accounts.withColumn("file_date", file_date("_source_file"))
    latest_df = (
        accounts_df.groupBy(*dedup_keys)
        .agg(
            F.max(F.struct(*ACCOUNT_ROW_ORDER, *value_columns)).alias("winner"),
            F.count("*").alias("rivals"),
        )
        .where(F.col("rivals") > 1)
    )
    latest_row = F.col("winner")
    return (
        join_group_values(accounts_df, latest_df, dedup_keys)
        .where(
            (F.col(ROW_NUMBER) != latest_row[ROW_NUMBER])
            | (F.col("_source_file") != latest_row["_source_file"])
        )
        .select(
            "_source_file",
            ROW_NUMBER,
            *dedup_keys,
            latest_row["_source_file"].alias("winning_file"),
            latest_row[ROW_NUMBER].alias("winning_row_number"),
            concat_matching_names(
                {
                    name: ~F.col(name).eqNullSafe(latest_row[name])
                    for name in value_columns
                }
            ).alias("changed_fields"),
        )
    )
