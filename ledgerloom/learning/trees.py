"""Wrappers for MLlib tree models that add deterministic training, empty-input handling and persistence."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.runtime.folders import Folder

_METADATA_FILE = "model.json"
_EXAMPLES_PER_TASK = 50_000
# Replaces null features. It is lower than any real value, so a tree can isolate missing values with one split.
_MISSING_VALUE_SENTINEL = -1e9


@dataclass(frozen=True)
class _TreeModel:
    """A tree model over the numeric feature columns ``inputs``. ``trees`` is None if there was too little to train on."""

    inputs: list[str]
    trees: Model | None

    stored_as: ClassVar[type]

    def save(self, folder: Folder) -> None:
        """Save the model to a new folder. Metadata is written last, so a partially written model cannot be loaded."""
        if self.trees is not None:
            self.trees.save((folder / "trees").path)
        folder.write_text(
            _METADATA_FILE, json.dumps({**vars(self), "trees": self.trees is not None})
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        metadata = json.loads(folder.read_text(_METADATA_FILE))
        trees = (
            cls.stored_as.load((folder / "trees").path) if metadata["trees"] else None
        )
        return cls(**{**metadata, "trees": trees})


@dataclass(frozen=True)
class RiskModel(_TreeModel):
    """A random forest that estimates the probability of a binary outcome."""

    stored_as = RandomForestRegressionModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        outcome: str,
        trees: int,
        depth: int,
    ) -> RiskModel:
        """Train on rows with a non-null boolean ``outcome``. Keep the key columns in ``df`` to avoid partition skew."""
        examples = df.where(F.col(outcome).isNotNull()).withColumn(
            "label", F.col(outcome).cast("double")
        )
        regressor = RandomForestRegressor(
            numTrees=trees, maxDepth=depth, minInstancesPerNode=3, seed=0
        )
        num_examples = examples.count()
        return cls(
            list(feature_cols),
            (
                regressor.fit(
                    _prepare_training_set(examples, feature_cols, num_examples)
                )
                if num_examples
                else None
            ),
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a score between 0 and 1 as ``output_col``. All scores are 0 if there was no training data."""
        if self.trees is None:
            return df.withColumn(output_col, F.lit(0.0))
        scored = self.trees.transform(df.select("*", _assemble_features(self.inputs)))
        return scored.select(*df.columns, F.col("prediction").alias(output_col))


@dataclass(frozen=True)
class LabelModel(_TreeModel):
    """A decision tree classifier that predicts one of ``labels``."""

    labels: list[str]

    stored_as = DecisionTreeClassificationModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        weight: str,
        depth: int,
    ) -> LabelModel:
        """Train on labelled rows, using the ``weight`` column as the number of examples each row represents."""
        label_counts = dict(df.groupBy(label_col).count().collect())
        labels = sorted(label_counts)
        if len(labels) < 2:
            return cls(list(feature_cols), None, labels)
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(labels)}}
        label_index = (F.array_position(F.lit(labels), F.col(label_col)) - 1.0).alias(
            "label", metadata=label_metadata
        )
        classifier = DecisionTreeClassifier(
            maxDepth=depth, maxBins=256, weightCol=weight, seed=0
        )
        training_df = _prepare_training_set(
            df.select(*feature_cols, weight, label_index),
            feature_cols,
            sum(label_counts.values()),
        )
        return cls(list(feature_cols), classifier.fit(training_df), labels)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the most likely label as ``output_col``, with its ``confidence``. Both are null without training data."""
        if self.trees is None:
            scored = df.withColumn(
                "shares", F.array_repeat(F.lit(1.0), len(self.labels))
            )
        else:
            scored = self.trees.transform(
                df.select("*", _assemble_features(self.inputs))
            )
            scored = scored.withColumn("shares", vector_to_array("probability"))
        confidence = F.array_max("shares")
        label = F.get(
            F.lit(self.labels).cast("array<string>"),
            F.array_position("shares", confidence).cast("int") - 1,
        )
        return scored.select(
            *df.columns, label.alias(output_col), confidence.alias("confidence")
        )


def _assemble_features(feature_cols: Sequence[str]) -> Column:
    values = (
        F.coalesce(F.col(name).cast("double"), F.lit(_MISSING_VALUE_SENTINEL))
        for name in feature_cols
    )
    return array_to_vector(F.array(*values)).alias(
        "features", metadata={"ml_attr": {"num_attrs": len(feature_cols)}}
    )


def _prepare_training_set(
    examples: DataFrame, feature_cols: Sequence[str], num_examples: int
) -> DataFrame:
    """Repartition and sort the examples by all columns, then add the feature vector.

    MLlib trees sample by row position, so this is needed to get the same model regardless of the input's layout.
    """
    num_partitions = math.ceil(num_examples / _EXAMPLES_PER_TASK)
    sorted_df = examples.repartition(
        num_partitions, *examples.columns
    ).sortWithinPartitions(*examples.columns)
    return sorted_df.select("*", _assemble_features(feature_cols))
