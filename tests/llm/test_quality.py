"""Tests for the factorisation machine and the quality classifier built on it."""

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.kernels.factorisation import FactorisationMachine, Training
from ledgerloom.llm.kernels.sparse import CsrMatrix
from ledgerloom.llm.quality import FeatureExtractor, QualityModel
from ledgerloom.llm.queries import (
    is_held_out,
    quality_scores,
    read_table,
    with_quality_score,
)
from ledgerloom.runtime.frames import create_local_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import make_documents_df


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    features = dict(zip([7, 0, 3, 8], rng.normal(size=4)))
    pairwise_term = sum(
        model.factors[i] @ model.factors[j] * features[i] * features[j]
        for i, j in combinations(features, 2)
    )
    linear_term = sum(model.weights[i] * value for i, value in features.items())
    matrix = CsrMatrix(
        np.array([0, 0, 4]), np.array(list(features)), np.array(list(features.values()))
    )
    assert model.logits(matrix) == pytest.approx(
        [0.3, 0.3 + linear_term + pairwise_term]
    )


def test_training_does_not_collect_examples_to_driver(spark, records_moved):
    rng = np.random.default_rng(0)
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, " ".join(map(str, rng.integers(10**6, size=500))))
            for doc_id in range(2000)
        ],
    )
    labels_df = docs_df.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    extractor = FeatureExtractor(word_buckets=1 << 12)
    assert (
        records_moved(
            lambda: QualityModel.fit(docs_df, labels_df, extractor, Training(steps=5))
        ).collected
        < 1 << 19
    )


def test_learns_interaction_between_word_and_metadata_features(spark):
    cases = [("yes", "a", 1), ("no", None, 1), ("yes", None, 0), ("no", "a", 0)]
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases * 10)]
    docs_df = create_local_df(
        spark, rows, "doc_id long, text string, source string, label int"
    )
    model = QualityModel.fit(
        docs_df,
        docs_df,
        FeatureExtractor(categories=["source"]),
        Training(steps=1500, factor_rate=0.3),
    )
    assert all(
        abs(score - label) < 0.2
        for score, label in collect_sorted_rows(model.score(docs_df), "score", "label")
    )


def test_predicts_held_out_labels(spark, data_dirs):
    scores_df = quality_scores(spark, data_dirs["medium"])
    rows = scores_df.join(
        read_table(spark, data_dirs["medium"], "labels"), "doc_id", "left"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= min_recall
        )


def test_scores_ignore_held_out_labels_language_source_and_row_order(spark, corpus_dir):
    docs_df, labels_df = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "quality",
        F.when(is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality")),
    )
    modified_docs_df = docs_df.withColumns(
        {"lang": F.lit("xx"), "source": F.col("text")}
    ).repartition(3)
    before = dict(
        collect_sorted_rows(with_quality_score(docs_df, labels_df), "doc_id", "score")
    )
    after = dict(
        collect_sorted_rows(
            with_quality_score(modified_docs_df, flipped_labels_df), "doc_id", "score"
        )
    )
    assert after == pytest.approx(before, abs=1e-6) and all(
        0 <= score <= 1 for score in before.values()
    )


def test_accepts_all_documents_without_usable_labels(spark):
    docs_df = make_documents_df(spark, [(1, "text"), (None, None)])
    labels_df = create_local_df(
        spark, [(1, None), (None, 0), (2, 0)], "doc_id long, label int"
    )
    assert collect_sorted_rows(
        QualityModel.fit(docs_df, labels_df).score(docs_df), "score"
    ) == [(1.0,), (1.0,)]
