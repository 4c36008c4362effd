"""A quality classifier: a factorisation machine over hashed words, text statistics and metadata."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import Columns, map_batches, map_texts, with_derived_columns
from ledgerloom.llm.documents import temp_column_name
from ledgerloom.llm.kernels.factorisation import FactorisationMachine, Training
from ledgerloom.llm.kernels.ragged import (
    from_binary,
    parent_indices,
    concat_ranges,
    to_binary,
)
from ledgerloom.llm.kernels.sparse import CsrMatrix
from ledgerloom.llm.kernels.words import (
    WordSpans,
    byte_membership_mask,
    split_words,
    hash_windows,
)
from ledgerloom.operators.joins import broadcast_if_small

# Character classes, each scaled by a per-word rate that would be high for prose.
_CHARACTER_CLASSES = (
    (ascii_uppercase.encode(), 2.0),
    (digits.encode(), 2.0),
    (b"#$%&*+<=>@\\^_`{|}~", 0.5),
    (b"!?", 0.5),
    (b".", 0.25),
    (b",;:", 0.25),
    (b"\n", 0.25),
)
_NUM_OTHER_STATISTICS = 5
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + _NUM_OTHER_STATISTICS
_STATISTIC_SCALE = 2.0


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts classifier features from a row's full text and the configured metadata columns.

    ``categories`` are hashed directly and ``magnitudes`` are log2-binned before hashing. Null is a distinct value.
    """

    word_buckets: int = 1 << 16
    categories: Sequence[str] = ()
    magnitudes: Sequence[str] = ()
    metadata_buckets: int = 1 << 12

    @property
    def width(self) -> int:
        return self.word_buckets + _NUM_STATISTICS + self.metadata_buckets

    def inputs(self) -> list[Column]:
        values = [(name, F.col(name)) for name in self.categories]
        values += [
            (name, F.floor(F.log2(F.abs(F.col(name).cast("double")) + 1)))
            for name in self.magnitudes
        ]
        buckets = (
            F.pmod(F.xxhash64(F.lit(name), value), F.lit(self.metadata_buckets))
            for name, value in values
        )
        return [F.col("text"), F.array(*buckets).cast("array<long>").alias("metadata")]

    def of(self, batch: pa.RecordBatch) -> CsrMatrix:
        """Build the sparse feature matrix for a batch.

        Words are weighted by the square root of their relative frequency, giving unit L2 norm at any text length.
        """
        words = split_words(pc.ascii_lower(batch["text"]))
        hashes = words.hashes()
        row_offsets = np.arange(len(batch) + 1)
        bag_of_words = CsrMatrix.counting(
            parent_indices(words.counts),
            (hashes % self.word_buckets).view(np.int64),
            len(batch),
        )
        bag_of_words = bag_of_words.with_values(
            np.sqrt(bag_of_words.values / np.repeat(words.counts, bag_of_words.counts))
        )

        statistics = _STATISTIC_SCALE * _compute_text_statistics(
            batch["text"], words, hashes
        ).astype(np.float32)
        columns = self.word_buckets + np.tile(np.arange(_NUM_STATISTICS), len(batch))
        statistic_features = CsrMatrix(
            row_offsets * _NUM_STATISTICS, columns, statistics.ravel()
        )

        columns = (
            self.word_buckets + _NUM_STATISTICS + batch["metadata"].flatten().to_numpy()
        )
        n_metadata = len(self.categories) + len(self.magnitudes)
        return bag_of_words.beside(
            statistic_features.beside(
                CsrMatrix(
                    row_offsets * n_metadata, columns, np.ones(len(columns), np.float32)
                )
            )
        )


@dataclass(frozen=True)
class QualityModel:
    features: FeatureExtractor
    machine: FactorisationMachine = field(repr=False)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        features: FeatureExtractor = FeatureExtractor(),
        training: Training = Training(),
        max_rows: int = 10_000,
    ) -> QualityModel:
        """Train on the ``labels`` (``doc_id``, ``label`` 0 or 1) of at most ``max_rows`` documents, sampled by hash.

        Features are extracted in parallel, training runs in a single task, and only the model is collected to the
        driver. Null labels, null ids and labels with no matching document are ignored; multiple labels for one id are
        averaged. With no training data, every text scores 1, so nothing is rejected without evidence.
        """
        label_col = temp_column_name()
        mean_labels = (
            labels.where(F.col("label").isNotNull())
            .groupBy("doc_id")
            .agg(F.avg("label").alias(label_col))
        )
        sampled_labels = (
            mean_labels.join(docs, "doc_id", "semi")
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_rows)
        )
        examples = docs.join(broadcast_if_small(sampled_labels, max_rows), "doc_id")
        sort_key = F.xxhash64("doc_id", "text").alias("order")

        def extract_features(batch: pa.RecordBatch) -> Columns:
            matrix = features.of(batch)
            columns, values = (
                to_binary(array, matrix.offsets)
                for array in (matrix.columns.astype(np.int32), matrix.values)
            )
            return {
                "order": batch["order"],
                "label": batch["label"],
                "columns": columns,
                "values": values,
            }

        examples = examples.select(
            *features.inputs(), F.col(label_col).alias("label"), sort_key
        )
        examples = map_texts(
            examples,
            extract_features,
            "order long, label double, columns binary, values binary",
        )
        # Limit again, because duplicate ids can make the join return more than max_rows rows.
        examples = examples.orderBy("order").limit(max_rows)
        train = partial(_fit_partition, features.width, training)
        model_params = map_batches(
            examples, train, "bias double, weights binary, factors binary"
        ).toArrow()
        if not len(model_params):
            zeros = np.zeros((features.width, 1), np.float32)
            return cls(features, FactorisationMachine(np.inf, zeros[:, 0], zeros))
        weights, factors = (
            from_binary(model_params[name].combine_chunks(), np.float32)[0]
            for name in ("weights", "factors")
        )
        return cls(
            features,
            FactorisationMachine(
                model_params["bias"][0].as_py(),
                weights,
                factors.reshape(len(weights), -1),
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability of label 1. Needs no shuffle or id; null text is treated as empty."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            return {
                "score": broadcast_model.value.machine.probabilities(
                    broadcast_model.value.features.of(batch)
                )
            }

        return with_derived_columns(
            docs, self.features.inputs(), score_batch, "score double"
        )


def _fit_partition(
    width: int, training: Training, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Fit a factorisation machine to the partition and yield its parameters as one row, or nothing if it is empty."""
    if batches := [batch for batch in batches if len(batch)]:
        examples = pa.concat_batches(batches)
        batches.clear()
        columns, offsets = from_binary(examples["columns"], np.int32)
        matrix = CsrMatrix(
            offsets, columns, from_binary(examples["values"], np.float32)[0]
        )
        model = FactorisationMachine.fit(
            matrix, examples["label"].to_numpy(), width, training
        )
        yield {
            "bias": [model.bias],
            "weights": [model.weights.tobytes()],
            "factors": [model.factors.tobytes()],
        }


def _compute_text_statistics(
    texts: pa.Array, words: WordSpans, hashes: np.ndarray
) -> np.ndarray:
    """Compute per-text features in [0, 1]: character class rates, word and trigram repetition, word and text length."""
    data, byte_offsets = from_binary(texts)
    word_counts = np.maximum(words.counts, 1)

    def rate_per_word(positions, offsets):
        return np.diff(np.searchsorted(positions, offsets)) / word_counts

    char_class_rates = [
        rate_per_word(np.flatnonzero(byte_membership_mask(data, chars)), byte_offsets)
        / scale
        for chars, scale in _CHARACTER_CLASSES
    ]
    consecutive_repeats = np.setdiff1d(
        np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, words.offsets
    )
    trigram_counts = np.maximum(words.counts - 2, 0)
    trigrams = hash_windows(hashes, 3)[
        concat_ranges(words.offsets[:-1], trigram_counts)
    ]
    distinct_counts = CsrMatrix.counting(
        parent_indices(trigram_counts), (trigrams >> 32).view(np.int64), len(texts)
    ).counts
    other_statistics = [
        2 * rate_per_word(consecutive_repeats, words.offsets),
        (trigram_counts - distinct_counts) / word_counts,
        np.diff(byte_offsets) / word_counts / 20,
        np.log(word_counts) / 20,
        4 / word_counts,
    ]
    return np.tanh(np.column_stack(char_class_rates + other_statistics))
