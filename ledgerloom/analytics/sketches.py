"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.casts import has_text
from ledgerloom.functions.periods import day_literal, month_start, week_start
from ledgerloom.models.postings import filter_dated_resolvable

# HyperLogLog with 2^14 registers has a standard error of 0.8%, and is nearly exact at low cardinalities.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# With this many counters, the error in a frequent item's count is below 0.05% of the total row count.
_FREQUENT_ITEMS_CAPACITY = 6_000
_SKETCHES_PER_MERGE = 512


def build_daily_sketches(facts: DataFrame) -> DataFrame:
    """Count resolvable facts per transaction date and build HyperLogLog sketches of their accounts and merchants."""
    return (
        filter_dated_resolvable(facts)
        .groupBy("transaction_date")
        .agg(
            F.count("*").alias("transaction_count"),
            F.hll_sketch_agg(_null_if_empty("account_id"), _HLL_LG_CONFIG_K).alias(
                "accounts"
            ),
            F.hll_sketch_agg(_null_if_empty("merchant_name"), _HLL_LG_CONFIG_K).alias(
                "merchants"
            ),
        )
    )


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Merge :func:`build_daily_sketches` output into distinct account and merchant estimates.

    Estimates are returned per day, week, month and overall, without rescanning the facts.
    """
    day = F.col("transaction_date")
    period_starts = {
        "DAY": day,
        "WEEK": week_start(day),
        "MONTH": month_start(day),
        "ALL": day_literal(None),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("approx_accounts"),
            F.hll_sketch_estimate(F.hll_union_agg("merchants")).alias(
                "approx_merchants"
            ),
        )
    )


def estimate_amount_quantiles(facts: DataFrame) -> DataFrame:
    """Compute the exact min and max and the approximate p50, p90 and p99 of absolute amounts per month and type."""
    abs_amount = F.abs("_signed_amount")
    quantiles = F.percentile_approx(abs_amount, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        facts.where(
            F.col("transaction_date").isNotNull() & F.col("_signed_amount").isNotNull()
        )
        .groupBy(
            month_start("transaction_date").alias("month_start"), "transaction_type"
        )
        .agg(
            F.count("*").alias("transaction_count"),
            F.min(abs_amount).alias("min_size"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
            F.max(abs_amount).alias("max_size"),
        )
    )


def find_heavy_hitters(
    transactions: DataFrame,
    dimensions: tuple[str, ...] = ("account_id", "merchant_name"),
) -> DataFrame:
    """Find each dimension's heavy hitters in one pass: every value in at least 0.5% of rows, and none below 0.4%.

    Each task builds a frequent-items sketch, and only the sketches are shuffled. They are merged in a two-level tree
    aggregation, first in batches of a few hundred partitions and then globally, so no single task receives them all.
    """
    threshold = 0.0045
    max_items = int(1 / 0.004)

    def build_partial_sketch(dimension: str) -> Column:
        value = _null_if_empty(dimension)
        sketch = F.call_function(
            "approx_top_k_accumulate", value, F.lit(_FREQUENT_ITEMS_CAPACITY)
        )
        return F.struct(sketch.alias("sketch"), F.count(value).alias("rows")).alias(
            dimension
        )

    def estimate_top_items(dimension: str) -> Column:
        sketch = F.call_function(
            "approx_top_k_combine",
            F.col(dimension)["sketch"],
            F.lit(_FREQUENT_ITEMS_CAPACITY),
        )
        top_items = F.call_function("approx_top_k_estimate", sketch, F.lit(max_items))
        total_rows = F.sum(F.col(dimension)["rows"])
        return F.struct(
            F.lit(dimension).alias("dimension"),
            top_items.alias("top"),
            total_rows.alias("total_rows"),
        )

    return (
        transactions.withColumn(
            "bundle", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
        )
        .groupBy("bundle")
        .agg(*map(build_partial_sketch, dimensions))
        .groupBy(F.lit("all"))
        .agg(F.array(*map(estimate_top_items, dimensions)).alias("summaries"))
        .select(F.inline("summaries"))
        .select("dimension", F.inline("top").alias("item", "approx_rows"), "total_rows")
        .where(
            F.col("item").isNotNull()
            & (F.col("approx_rows") >= F.col("total_rows") * threshold)
        )
    )


def _null_if_empty(column: str) -> Column:
    return F.when(has_text(column), F.col(column))
