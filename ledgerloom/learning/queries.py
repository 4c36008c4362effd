"""Entry points for training and scoring models on a directory of exported tables.

Each call writes its ``model``, its ``scores`` and a ``quality`` report on holdout data under ``output_dir``
(by default, a new directory in the shared workspace) and returns the scores.
"""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.dataset import Dataset
from ledgerloom.feeds import ARRIVAL_ORDER, LOAD_DATE
from ledgerloom.learning import (
    anomalies,
    forecasts,
    fraud,
    recommendations,
    segments,
    suspensions,
    transaction_types,
)
from ledgerloom.learning.account_profiles import AccountProfiles
from ledgerloom.learning.evaluation import ranking_quality
from ledgerloom.learning.features import with_known_type
from ledgerloom.models.postings import get_merchant_purchases
from ledgerloom.models.silver import cast_transactions
from ledgerloom.models.verdicts import get_latest_verdicts
from ledgerloom.operators.joins import join_group_values
from ledgerloom.runtime.folders import Folder
from ledgerloom.runtime.workspace import materialize, create_workspace
from ledgerloom.sources.table import Table

HELD_OUT_DAYS = 28
# Empty tables have no max date, and any placeholder produces the same empty result.
_PLACEHOLDER_DATE = date(2000, 1, 1)


def unresolved_type_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a type for transactions in the last four weeks of loads and for all those with no known type."""
    dataset = Dataset(spark, data_dir)
    folder = _resolve_output_folder(spark, output_dir)
    transactions = with_known_type(
        cast_transactions(dataset.transactions), dataset.codes
    )
    is_holdout = F.col(LOAD_DATE) > _cut(dataset.last_load_date)
    model = transaction_types.fit(transactions.where(~is_holdout))
    model.save(folder / "model")
    predictions = transaction_types.predict(
        model, transactions.where(is_holdout | F.col("known_type").isNull())
    )
    output_cols = (
        *ARRIVAL_ORDER,
        "transaction_code",
        "known_type",
        "predicted_type",
        "confidence",
    )
    return _write_scores(
        folder, predictions.select(*output_cols), transaction_types.recall_by_type
    )


def fraud_score_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a fraud score and any review verdict for each transaction in the last four weeks of loads."""
    dataset = Dataset(spark, data_dir)
    folder = _resolve_output_folder(spark, output_dir)
    transactions = cast_transactions(dataset.transactions)
    cutoff_date = _cut(dataset.last_load_date)
    is_holdout = F.col(LOAD_DATE) > cutoff_date
    key_cols = (*ARRIVAL_ORDER, "transaction_id", "account_id")
    examples = fraud.with_labels(transactions, dataset.reviews, cutoff_date).where(
        is_holdout | F.col("known_fraud").isNotNull()
    )
    with folder.scratch() as scratch:
        features_df = materialize(
            fraud.with_features(examples, transactions).select(
                *key_cols, *fraud.FEATURE_COLUMNS, "known_fraud"
            ),
            scratch,
        )
        model = fraud.fit(features_df)
        model.save(folder / "model")
        scores = _with_review_verdict(
            fraud.score(model, features_df.where(is_holdout)).select(
                *key_cols, "fraud_score"
            ),
            dataset,
        )
        return _write_scores(
            folder,
            scores,
            partial(ranking_quality, score="fraud_score", outcome="verdict"),
        )


def account_suspension_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the suspension risk and actual outcome for each account active four weeks before the last snapshot."""
    dataset = Dataset(spark, data_dir)
    folder = _resolve_output_folder(spark, output_dir)
    cutoff_date = _cut(dataset.last_snapshot_date)
    as_of_dates = [
        cutoff_date,
        *suspensions.select_training_dates(
            dataset.accounts.select(F.min(LOAD_DATE)).first()[0] or cutoff_date,
            cutoff_date,
        ),
    ]
    with folder.scratch() as scratch:
        features_df = materialize(
            suspensions.build_account_features(
                dataset.facts, dataset.history, as_of_dates, dataset.tasks
            ),
            scratch,
        )
        model = suspensions.fit(features_df.where(F.col("as_of") < cutoff_date))
        model.save(folder / "model")
        scores = suspensions.score(
            model, features_df.where(F.col("as_of") == cutoff_date)
        )
        evaluate = partial(ranking_quality, score="risk", outcome="was_suspended")
        return _write_scores(
            folder, scores.select("account_id", "risk", "was_suspended"), evaluate
        )


def account_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster accounts with purchases into five segments. There is no holdout set, so only the model is saved."""
    profiles = materialize(
        segments.build_purchase_profiles(Dataset(spark, data_dir).facts)
    )
    model = segments.Segments.fit(profiles)
    model.save(_resolve_output_folder(spark, output_dir) / "model")
    return model.assign(profiles)


def weekly_spend_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each account's forecast and actual spend for the last full week, along with the previous week's spend."""
    dataset = Dataset(spark, data_dir)
    folder = _resolve_output_folder(spark, output_dir)
    week_start = forecasts.get_last_full_week(
        dataset.last_load_date or _PLACEHOLDER_DATE
    )
    with folder.scratch() as scratch:
        histories = materialize(
            forecasts.build_spend_histories(dataset.facts, week_start), scratch
        )
        model_table = Table(folder / "model")
        model_table.overwrite(forecasts.fit(histories))
        return _write_scores(
            folder,
            forecasts.forecast_spend(model_table.read(), histories),
            forecasts.errors,
        )


def merchant_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend ten new merchants per account and flag those it purchased from in the last four weeks of loads."""
    dataset = Dataset(spark, data_dir)
    folder = _resolve_output_folder(spark, output_dir)
    purchases = get_merchant_purchases(dataset.facts)
    is_holdout = F.col(LOAD_DATE) > _cut(dataset.last_load_date)
    model = recommendations.Recommender.fit(
        purchases.where(~is_holdout), folder / "model"
    )
    return _write_scores(
        folder,
        recommendations.with_outcomes(model.offers(), purchases.where(is_holdout)),
        recommendations.hits,
    )


def transaction_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each transaction against all others in its account, including later ones. Only the scores are saved."""
    dataset = Dataset(spark, data_dir)
    folder = _resolve_output_folder(spark, output_dir)
    scores_table = Table(folder / "scores")
    with folder.scratch() as scratch:
        scores_table.overwrite(
            anomalies.compute_anomaly_scores(
                dataset.transactions,
                dataset.codes,
                dataset.history,
                scratch,
                dataset.tasks,
            )
        )
    return scores_table.read()


def new_load_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_dates: int = 3,
) -> DataFrame:
    """Simulate nightly runs: save account profiles without the latest loads, then score and merge each load in turn."""
    dataset = Dataset(spark, data_dir)
    profiles = AccountProfiles(_resolve_output_folder(spark, output_dir), dataset.codes)
    load_dates = dataset.load_dates[-new_dates:] or [_PLACEHOLDER_DATE]
    profiles.start(dataset.transactions, load_dates[0] - timedelta(1))
    for load_date in load_dates:
        profiles.add_load(dataset.transactions, load_date)
    return _with_review_verdict(profiles.scores.read(), dataset)


def _with_review_verdict(scores: DataFrame, dataset: Dataset) -> DataFrame:
    return join_group_values(
        scores, get_latest_verdicts(dataset.reviews), ["transaction_id"], "left"
    )


def _cut(last_date: date | None) -> date:
    return (last_date or _PLACEHOLDER_DATE) - timedelta(HELD_OUT_DAYS)


def _resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    return Folder(spark, output_dir) if output_dir else create_workspace(spark, "model")


def _write_scores(
    folder: Folder, scores: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    table = Table(folder / "scores")
    table.overwrite(scores)
    Table(folder / "quality").overwrite(evaluate(table.read()))
    return table.read()
