"""Evaluation of model scores against ground-truth labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.ordered import with_running_total

# Scores within about 0.1% of each other are binned together and ranked in one task.
_BINS_PER_LOG_UNIT = 1024


def ranking_quality(scored: DataFrame, score: str, outcome: str) -> DataFrame:
    """Return a single row with the positive and negative label counts and the ROC AUC. Ties count as half.

    Scores must be non-negative and are compared exactly, however small they are.
    """
    score_counts = (
        scored.where(F.col(outcome).isNotNull())
        .groupBy(F.col(score).alias("level"))
        .agg(
            F.count_if(outcome).alias("positives"),
            F.count_if(~F.col(outcome)).alias("negatives"),
        )
        .withColumn("band", F.floor(F.log("level") * _BINS_PER_LOG_UNIT))
    )
    score_counts = with_running_total(
        score_counts, [], ["band", "level"], "negatives", "negatives_so_far"
    )
    negatives_below = F.col("negatives_so_far") - F.col("negatives") / 2
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return score_counts.withColumn("wins", F.col("positives") * negatives_below).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in ("positives", "negatives")),
        F.try_divide(F.sum("wins"), pair_count).alias("area_under_roc"),
    )
