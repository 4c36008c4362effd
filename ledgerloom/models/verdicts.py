"""Fraud review verdicts per transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.casts import has_text


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_fraud`` value for each reviewed ``transaction_id``, as ``verdict``."""
    return (
        reviews.where(has_text("transaction_id") & F.col("is_fraud").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.max_by("is_fraud", F.struct("reviewed_at", "review_id")).alias("verdict")
        )
    )
