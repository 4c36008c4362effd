"""Predict the type of transactions with an unknown code from their amount, channel and merchant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.casts import has_text
from ledgerloom.learning.features import (
    encode_channel,
    is_amount_multiple_of,
    quantize_log_amount,
)
from ledgerloom.learning.trees import LabelModel
from ledgerloom.runtime.workspace import materialize


def fit(transactions: DataFrame) -> LabelModel:
    """Train on typed transactions with a non-null ``known_type``.

    The features have low cardinality, so one aggregation reduces the data to a few thousand weighted examples. A
    single decision tree is trained on those, and its leaves give the observed class distribution.
    """
    feature_exprs = _feature_expressions()
    labelled = transactions.where(F.col("known_type").isNotNull()).withColumns(
        feature_exprs
    )
    examples = materialize(labelled.groupBy(*feature_exprs, "known_type").count())
    return LabelModel.fit(
        examples, list(feature_exprs), "known_type", weight="count", depth=8
    )


def predict(model: LabelModel, transactions: DataFrame) -> DataFrame:
    """Add the most likely type as ``predicted_type``, with its ``confidence``. Both are null without training data."""
    feature_exprs = _feature_expressions()
    return model.predict(
        transactions.withColumns(feature_exprs), "predicted_type"
    ).drop(*feature_exprs)


def recall_by_type(predictions: DataFrame) -> DataFrame:
    """Compute the row count and recall for each known type."""
    is_correct = F.col("predicted_type").eqNullSafe(F.col("known_type"))
    return (
        predictions.where(F.col("known_type").isNotNull())
        .groupBy("known_type")
        .agg(
            F.count("*").alias("rows"), F.avg(is_correct.cast("double")).alias("recall")
        )
    )


def _feature_expressions() -> dict[str, Column]:
    return {
        "size": quantize_log_amount(16),
        "is_whole": is_amount_multiple_of(1),
        "is_fives": is_amount_multiple_of(5),
        "has_merchant": has_text("merchant_name"),
        "channel_number": encode_channel(),
    }
