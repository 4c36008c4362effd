"""Cluster accounts by purchase frequency, mean spend and online share."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.models.postings import ONLINE, get_purchases
from ledgerloom.runtime.folders import Folder

_METADATA_FILE = "segments.json"
# A standard deviation this small is floating-point noise in a constant feature.
_EPSILON = 1e-12
_MAX_ITERATIONS = 50


def build_purchase_profiles(facts: DataFrame) -> DataFrame:
    """Compute the purchase count, mean spend and online share for each account with at least one purchase."""
    purchase_count = F.count("*")
    return (
        get_purchases(facts)
        .groupBy("account_id")
        .agg(
            purchase_count.alias("purchase_count"),
            (F.sum(F.abs("spend")).cast("double") / purchase_count).alias("mean_spend"),
            (F.count_if(F.col("channel") == ONLINE) / purchase_count).alias(
                "online_share"
            ),
        )
    )


@dataclass(frozen=True)
class Segments:
    """Per-feature means and standard deviations for standardisation, and the centroids in standardised space.

    ``converged`` is false if k-means reached the iteration limit.
    """

    means: list[float]
    spreads: list[float]
    centres: list[list[float]]
    converged: bool = True

    @classmethod
    def fit(cls, profiles: DataFrame, num_segments: int = 5) -> Segments:
        """Fit k-means with up to ``num_segments`` clusters, numbered in ascending order of purchase frequency."""
        means, stddevs = profiles.agg(
            F.array(*map(F.avg, _clustering_features())),
            F.array(*map(F.stddev_pop, _clustering_features())),
        ).first()
        base_model = cls(
            means, [stddev or 0.0 for stddev in stddevs], [[0.0] * len(means)]
        )
        if max(base_model.spreads) <= _EPSILON:
            return base_model
        features_df = profiles.select(
            array_to_vector(F.array(*base_model._point())).alias("features")
        )
        kmeans_model = KMeans(
            k=num_segments, seed=0, initSteps=4, maxIter=_MAX_ITERATIONS, tol=5e-3
        ).fit(features_df)
        centroids = sorted(
            centroid.tolist() for centroid in kmeans_model.clusterCenters()
        )
        return replace(
            base_model,
            centres=centroids,
            converged=kmeans_model.summary.numIter < _MAX_ITERATIONS,
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest centroid."""
        scaled_features = self._point()
        distances = F.array(
            *(
                sum((x - c) * (x - c) for x, c in zip(scaled_features, centroid))
                for centroid in self.centres
            )
        )
        return profiles.withColumn(
            "segment",
            F.array_position(distances, F.array_min(distances)).cast("int") - 1,
        )

    def save(self, folder: Folder) -> None:
        folder.write_text(_METADATA_FILE, json.dumps(asdict(self)))

    @classmethod
    def load(cls, folder: Folder) -> Segments:
        return cls(**json.loads(folder.read_text(_METADATA_FILE)))

    def _point(self) -> list[Column]:
        feature_stats = zip(_clustering_features(), self.means, self.spreads)
        return [
            (feature - mean) / stddev if stddev > _EPSILON else F.lit(0.0)
            for feature, mean, stddev in feature_stats
        ]


def _clustering_features() -> list[Column]:
    return [F.log1p("purchase_count"), F.log1p("mean_spend"), F.col("online_share")]
