"""Latent semantic analysis (LSA) of passages: TF-IDF weights and a randomised SVD, both aggregated over the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from ledgerloom.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    split_batches_by_text_size,
)
from ledgerloom.llm.kernels.ragged import parent_indices, concat_ranges, segment_sums
from ledgerloom.llm.kernels.sparse import CsrMatrix
from ledgerloom.llm.kernels.words import split_words

_TERM_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_FREQUENCY_HASH_BITS = 20

_VALUES_PER_BLOCK = 1 << 14
_AGGREGATION_FAN_IN = 1024


@dataclass(frozen=True)
class HashedTerms:
    """Term hashes for a batch of texts. Terms are lowercased and split on ASCII punctuation and whitespace."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedTerms:
        words = split_words(pc.utf8_lower(texts), _TERM_SEPARATORS)
        return cls(words.hashes(), words.offsets)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.offsets[text] : self.offsets[text + 1]]

    @property
    def buckets(self) -> np.ndarray:
        """The frequency bucket of each term. Terms with the same leading hash bits share a bucket."""
        return (self.hashes >> 64 - _FREQUENCY_HASH_BITS).view(np.int64)

    def passages(self, size: int, stride: int) -> Passages:
        """Split each text into sliding windows of ``size`` terms, ``stride`` apart. The last window may be shorter."""
        lengths = np.diff(self.offsets)
        counts = np.maximum(lengths - size + stride - 1, 0) // stride + (lengths > 0)
        text_indices = parent_indices(counts)
        starts = concat_ranges(0, counts) * stride
        sizes = np.minimum(lengths[text_indices] - starts, size)
        return Passages(
            text_indices,
            starts,
            sizes,
            concat_ranges(self.offsets[text_indices] + starts, sizes),
        )


@dataclass(frozen=True)
class Passages:
    """Passage p spans ``sizes[p]`` terms from position ``starts[p]`` of text ``texts[p]``.

    ``members`` holds the term indices of all passages, concatenated in order.
    """

    texts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    members: np.ndarray

    def counting(self, term_columns: np.ndarray) -> CsrMatrix:
        return CsrMatrix.counting(
            parent_indices(self.sizes), term_columns[self.members], len(self.sizes)
        )


@dataclass(frozen=True)
class TfIdfVectorizer:
    """Vectorises passages over the sorted term hashes in ``vocabulary``. ``idf`` holds one weight per hash bucket."""

    vocabulary: np.ndarray
    idf: np.ndarray

    @classmethod
    def over(cls, terms: HashedTerms, frequencies: np.ndarray) -> TfIdfVectorizer:
        """Build the vocabulary from ``terms`` and the smoothed IDF weights from the passage ``frequencies``."""
        n_passages = frequencies[-1]
        bucket_frequencies = frequencies[:-1]
        return cls(
            np.unique(terms.hashes),
            np.log1p((n_passages + 1) / (bucket_frequencies + 1)).astype(np.float32),
        )

    @cached_property
    def _listed(self) -> pa.Array:
        return pa.array(self.vocabulary)

    def vectors(self, terms: HashedTerms, passages: Passages) -> CsrMatrix:
        """Return one TF-IDF vector per passage, L2-normalised before out-of-vocabulary terms are dropped."""
        vocab_size = len(self.vocabulary)
        vocab_indices = pc.index_in(terms.hashes, self._listed).fill_null(-1).to_numpy()
        matrix = passages.counting(
            np.where(vocab_indices < 0, vocab_size + terms.buckets, vocab_indices)
        )
        idf = np.concatenate(
            [self.idf[self.vocabulary >> 64 - _FREQUENCY_HASH_BITS], self.idf]
        )
        weights = np.sqrt(matrix.values) * idf[matrix.columns]
        norms = np.sqrt(segment_sums(np.square(weights), matrix.offsets))
        matrix = matrix.with_values(weights).where(matrix.columns < vocab_size)
        return matrix.with_values(matrix.values / np.repeat(norms, matrix.counts))


def compute_passage_frequencies(texts: DataFrame, passage_terms: int) -> np.ndarray:
    """Count the corpus passages containing a term from each hash bucket. The last element is the total passage count."""

    def accumulate_frequencies(total: np.ndarray, terms: HashedTerms) -> None:
        bucket_counts = terms.passages(passage_terms, passage_terms).counting(
            terms.buckets
        )
        np.add.at(total, bucket_counts.columns, np.float32(1))
        total[-1] += len(bucket_counts)

    return tree_aggregate_terms(
        texts, accumulate_frequencies, ((1 << _FREQUENCY_HASH_BITS) + 1,)
    )


def fit_latent_basis(
    texts: DataFrame,
    vectorizer: TfIdfVectorizer,
    passage_terms: int,
    target_vectors: CsrMatrix,
    corpus_weight: float,
    rank: int,
) -> np.ndarray:
    """Return, as columns, the top right singular vectors of A, which stacks ``target_vectors`` and all corpus passages.

    Uses the single-pass randomised SVD of Tropp et al., "Fixed-Rank Approximation of a Positive-Semidefinite
    Matrix from Streaming Data" (2017). Tasks accumulate the sketch Y = A'A Q for a random orthonormal test matrix Q,
    and the result is the left singular vectors of Y (Q'Y)^-1/2. Each task emits only a vocabulary-by-rank matrix.
    Q is sampled from the span of the target vectors, and each corpus passage is weighted by ``corpus_weight``
    relative to a target vector, so that the corpus does not dominate the basis.
    """
    gaussian = np.random.default_rng(0).standard_normal(
        (len(target_vectors), min(rank, len(target_vectors))), np.float32
    )
    term_indices, transposed = target_vectors.transposed()
    test_matrix = np.zeros((len(vectorizer.vocabulary), gaussian.shape[1]), np.float32)
    test_matrix[term_indices] = transposed.times(gaussian)
    test_matrix = np.ascontiguousarray(np.linalg.qr(test_matrix).Q)

    broadcast_state = texts.sparkSession.sparkContext.broadcast(
        (vectorizer, test_matrix)
    )
    sketch = corpus_weight * tree_aggregate_terms(
        texts,
        partial(_accumulate_passages, broadcast_state, passage_terms),
        test_matrix.shape,
    )
    broadcast_state.unpersist()
    _accumulate_gram_product(sketch, target_vectors, test_matrix)

    eigenvalues, eigenvectors = np.linalg.eigh(test_matrix.T @ sketch)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    whitened = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.ascontiguousarray(
        np.linalg.svd(whitened, full_matrices=False).U, np.float32
    )


def tree_aggregate_terms(
    texts: DataFrame,
    accumulate: Callable[[np.ndarray, HashedTerms], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate the terms of every text into an array of ``shape``, which ``accumulate`` updates in place.

    Per-task partial sums are merged block by block in a two-level tree.
    """
    size = int(np.prod(shape))
    schema = "start long, bundle int, numbers binary"

    def compute_partial_sums(batches: Iterator) -> Iterator[Columns]:
        total = np.zeros(size, np.float32)
        for batch in split_batches_by_text_size(batches):
            accumulate(total.reshape(shape), HashedTerms.of(batch["text"]))
        starts = [
            offset
            for offset in range(0, size, _VALUES_PER_BLOCK)
            if total[offset : offset + _VALUES_PER_BLOCK].any()
        ]
        merge_groups = [TaskContext.get().partitionId() // _AGGREGATION_FAN_IN] * len(
            starts
        )
        blocks = [
            total[offset : offset + _VALUES_PER_BLOCK].tobytes() for offset in starts
        ]
        yield {"start": starts, "bundle": merge_groups, "numbers": blocks}

    def sum_blocks(blocks: pa.RecordBatch) -> Columns:
        total = np.sum(
            [
                np.frombuffer(block, np.float32)
                for block in blocks["numbers"].to_pylist()
            ],
            0,
            np.float64,
        )
        return {
            "start": blocks["start"][:1],
            "bundle": [0],
            "numbers": [total.astype(np.float32).tobytes()],
        }

    blocks = map_groups(
        map_batches(texts, compute_partial_sums, schema),
        ["start", "bundle"],
        sum_blocks,
        schema,
    )
    total = np.zeros(size)
    for start, _, block_bytes in map_groups(
        blocks, ["start"], sum_blocks, schema
    ).collect():
        total[start : start + _VALUES_PER_BLOCK] = np.frombuffer(
            block_bytes, np.float32
        )
    return total.reshape(shape)


def _accumulate_passages(
    shared: Broadcast, passage_terms: int, total: np.ndarray, terms: HashedTerms
) -> None:
    vectorizer, test_matrix = shared.value
    _accumulate_gram_product(
        total,
        vectorizer.vectors(terms, terms.passages(passage_terms, passage_terms)),
        test_matrix,
    )


def _accumulate_gram_product(
    total: np.ndarray, matrix: CsrMatrix, test_matrix: np.ndarray
) -> None:
    term_indices, transposed = matrix.transposed()
    total[term_indices] += transposed.times(matrix.times(test_matrix))
