"""Benchmark contamination detection, covering both verbatim and paraphrased matches.

Documents are split into overlapping passages, and each passage is compared with benchmark excerpts by cosine similarity
in a latent semantic space. Excerpts are as long as the minimum quote length, so the rest of the item does not dilute
the similarity. Quotes shared by many documents have a low weight in that space, so every word n-gram is also looked up
by hash. Candidates from either method are verified by comparing the surrounding words with the full item. The benchmark
is broadcast in blocks of bounded size. Each block requires two corpus scans, and no text is shuffled if the benchmark
fits in one block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import Columns, with_derived_columns
from ledgerloom.llm.documents import temp_column_name
from ledgerloom.llm.kernels.ragged import segment_sums
from ledgerloom.llm.kernels.sequences import (
    longest_common_substring_length,
    lcs_length,
    lcs_upper_bounds,
)
from ledgerloom.llm.latent import (
    Passages,
    HashedTerms,
    TfIdfVectorizer,
    fit_latent_basis,
    compute_passage_frequencies,
)
from ledgerloom.llm.quotes import NgramIndex
from ledgerloom.operators.joins import join_group_values
from ledgerloom.runtime.workspace import materialize

_LEAKS_SCHEMA = "array<struct<overlap: double, item_id: long, evidence: string>>"
_PASSAGES_PER_BATCH = 1 << 13
_COSINES_PER_BATCH = 1 << 18
_CANDIDATES_PER_BATCH = 1 << 12


class _BenchmarkIndex(NamedTuple):
    """Search index for one benchmark block.

    Multiplying a projected passage by ``targets`` estimates its cosine similarity to each of the ``excerpts``.
    """

    item_ids: list[int | None]
    items: HashedTerms
    answers: HashedTerms
    excerpts: Passages
    tf_idf: TfIdfVectorizer
    basis: np.ndarray
    targets: np.ndarray
    quotes: list[NgramIndex]


@dataclass(frozen=True)
class ContaminationDetector:
    """Detects benchmark items in documents, ignoring case and ASCII punctuation.

    A passage is a candidate if its cosine similarity is at least ``min_cosine``. An exact match of ``quote_terms``
    consecutive words of an item, or of an entire shorter item, is a candidate regardless of similarity. A candidate's
    *overlap* is the length of the longest common subsequence (LCS) of the item and the words around the passage,
    divided by the item length. Each leak is reported with one of these evidence types:

    - ``copy``: the overlap is at least ``copy_overlap``;
    - ``answer``: the overlap is at least ``answer_overlap`` and the item's answer appears verbatim. If the item has no
      answer, its last ``closing_terms`` words are used instead;
    - ``quote``: ``quote_terms`` consecutive words of the item appear verbatim.

    Null items and items with fewer than ``min_terms`` words are ignored, since short items match by chance.
    ``block_bytes`` is the approximate amount of benchmark text per broadcast.
    """

    passage_terms: int = 32
    rank: int = 192
    min_cosine: float = 0.25
    copy_overlap: float = 0.7
    answer_overlap: float = 0.5
    closing_terms: int = 5
    quote_terms: int = 13
    min_terms: int = 6
    block_bytes: int = 1 << 18

    def mark(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add a ``contaminated`` flag and a ``leaks`` array of (``overlap``, ``item_id``, ``evidence``), descending.

        ``benchmark`` must have ``item_id`` and ``text`` columns and may have ``answer``. Each row is evaluated on its
        own text, so null and duplicate ids do not affect the result. Null and empty texts are never flagged, and an
        empty benchmark flags nothing.
        """
        spark = docs.sparkSession
        texts = docs.select("text")
        frequencies = compute_passage_frequencies(texts, self.passage_terms)
        indexes = (
            spark.sparkContext.broadcast(self._index(texts, frequencies, b))
            for b in self._blocks(benchmark)
        )
        empty_leaks = F.array().cast(_LEAKS_SCHEMA)
        first_index = next(indexes, None)
        marked_df = (
            self._with_leaks(docs, first_index)
            if first_index
            else docs.withColumn("leaks", empty_leaks)
        )

        # Search the remaining blocks one at a time and materialize only their matches.
        hash_col = temp_column_name()
        leaks_col = temp_column_name()
        match_dfs = []
        for index in indexes:
            leaks_df = self._with_leaks(texts, index).select(
                "text", F.explode(F.sort_array("leaks")).alias(leaks_col)
            )
            match_dfs.append(
                materialize(
                    leaks_df.select(F.sha2("text", 256).alias(hash_col), leaks_col)
                )
            )
            index.destroy()
        if match_dfs:
            leaks_by_text = (
                reduce(DataFrame.union, match_dfs)
                .groupBy(hash_col)
                .agg(F.collect_set(leaks_col).alias(leaks_col))
            )
            marked_df = join_group_values(
                marked_df.withColumn(hash_col, F.sha2("text", 256)),
                leaks_by_text,
                [hash_col],
                "left",
            )
            marked_df = marked_df.withColumn(
                "leaks", F.concat("leaks", F.coalesce(leaks_col, empty_leaks))
            ).drop(hash_col, leaks_col)
        return marked_df.withColumns(
            {"contaminated": F.size("leaks") > 0, "leaks": F.sort_array("leaks", False)}
        )

    def _with_leaks(self, df: DataFrame, index: Broadcast) -> DataFrame:
        return with_derived_columns(
            df, ["text"], partial(self._search, index), f"leaks {_LEAKS_SCHEMA}"
        )

    def _blocks(self, benchmark: DataFrame) -> Iterator[pa.RecordBatch]:
        answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
        items = benchmark.select(
            F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
        )
        items = items.distinct()
        total_bytes = (
            items.select(
                F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")))
            ).first()[0]
            or 0
        )
        num_blocks = total_bytes // self.block_bytes + 1
        for block_id in range(num_blocks):
            block = items.where(
                F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks)) == block_id
            ).toArrow()
            for batch in (
                block.sort_by([(name, "ascending") for name in items.columns])
                .combine_chunks()
                .to_batches()
            ):
                if len(
                    batch := batch.filter(
                        np.diff(HashedTerms.of(batch["text"]).offsets) >= self.min_terms
                    )
                ):
                    yield batch

    def _index(
        self, texts: DataFrame, frequencies: np.ndarray, block: pa.RecordBatch
    ) -> _BenchmarkIndex:
        items = HashedTerms.of(block["text"])
        tf_idf = TfIdfVectorizer.over(items, frequencies)
        vectors = tf_idf.vectors(items, self._passages(items))
        corpus_weight = min(len(vectors) / max(frequencies[-1], 1), 1)
        basis = fit_latent_basis(
            texts, tf_idf, self.passage_terms, vectors, corpus_weight, self.rank
        )
        excerpts = items.passages(self.quote_terms, max(self.quote_terms * 2 // 3, 1))
        # Projection is lossy, so divide by the squared projected norm to give an exact copy a cosine of 1.
        projected = tf_idf.vectors(items, excerpts).times(basis)
        targets = projected / np.maximum(
            np.square(projected).sum(axis=1, keepdims=True), 1e-9
        )
        item_ids = block["item_id"].to_pylist()
        answers = HashedTerms.of(block["answer"])
        return _BenchmarkIndex(
            item_ids,
            items,
            answers,
            excerpts,
            tf_idf,
            basis,
            targets.T,
            NgramIndex.of(items, self.quote_terms),
        )

    def _passages(self, terms: HashedTerms) -> Passages:
        return terms.passages(self.passage_terms, self.passage_terms // 2)

    def _search(self, broadcast_index: Broadcast, batch: pa.RecordBatch) -> Columns:
        index = broadcast_index.value
        terms = HashedTerms.of(batch["text"])
        leaks: list[dict[int, tuple]] = [{} for _ in range(len(batch))]
        for row, item, context in self._surroundings(index, terms):
            item_terms = index.items[item].tolist()
            answer = index.answers[item].tolist()
            overlap = lcs_length(item_terms, context) / len(item_terms)
            if evidence := self._evidence(
                item_terms,
                answer or item_terms[-self.closing_terms :],
                context,
                overlap,
            ):
                leaks[row][item] = max(leaks[row].get(item, ()), (overlap, evidence))
        return {
            "leaks": [
                [
                    (score, index.item_ids[item], reason)
                    for item, (score, reason) in row.items()
                ]
                for row in leaks
            ]
        }

    def _surroundings(
        self, index: _BenchmarkIndex, terms: HashedTerms
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (row, item, context words) per candidate, skipping those whose LCS upper bound rules out a leak."""
        items = index.items
        candidates = self._candidates(index, terms)
        while batch := list(islice(candidates, _CANDIDATES_PER_BATCH)):
            rows, item_indices, positions = np.array(batch).T
            lengths = np.diff(items.offsets)[item_indices]
            margins = np.diff(index.answers.offsets)[item_indices]
            margins += self.passage_terms
            row_starts = terms.offsets[rows]
            row_ends = terms.offsets[rows + 1]
            starts, ends = np.clip(
                row_starts + [positions - margins, positions + lengths + margins],
                row_starts,
                row_ends,
            )
            max_lcs = lcs_upper_bounds(
                items.hashes, items.offsets, item_indices, terms.hashes, starts, ends
            )
            may_leak = (max_lcs >= self.quote_terms) | (
                max_lcs / lengths >= min(self.answer_overlap, self.copy_overlap)
            )
            for row, item, start, end in np.column_stack(
                [rows, item_indices, starts, ends]
            )[may_leak].tolist():
                yield row, item, terms.hashes[start:end].tolist()

    def _candidates(
        self, index: _BenchmarkIndex, terms: HashedTerms
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (row, item, estimated word offset of the item in the row) for n-gram matches and similar excerpts."""
        for ngram_index in index.quotes:
            yield from ngram_index.places(terms)
        passages = self._passages(terms)
        vectors = index.tf_idf.vectors(terms, passages)
        # Terms outside the benchmark vocabulary add nothing to the cosine, so prune on the in-vocabulary norm.
        eligible = np.flatnonzero(
            segment_sums(np.square(vectors.values), vectors.offsets)
            >= self.min_cosine**2
        )
        for batch in np.split(
            eligible, range(_PASSAGES_PER_BATCH, len(eligible), _PASSAGES_PER_BATCH)
        ):
            passage_idx, excerpt_idx = self._close_pairs(
                vectors.take(batch).times(index.basis), index.targets
            )
            starts = (
                passages.starts[batch[passage_idx]] - index.excerpts.starts[excerpt_idx]
            )
            candidates = np.column_stack(
                [
                    passages.texts[batch[passage_idx]],
                    index.excerpts.texts[excerpt_idx],
                    starts,
                ]
            )
            yield from set(map(tuple, candidates.tolist()))

    def _close_pairs(
        self, projected: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row and column indices where ``projected @ targets >= min_cosine``, using CPU-cache-sized batches."""
        num_cols = targets.shape[1]
        step = _COSINES_PER_BATCH // num_cols + 1
        starts = range(0, len(projected) or 1, step)
        flat_indices = [
            i * num_cols
            + np.flatnonzero(projected[i : i + step] @ targets >= self.min_cosine)
            for i in starts
        ]
        return np.divmod(np.concatenate(flat_indices), num_cols)

    def _evidence(
        self,
        item_terms: list[int],
        answer: list[int],
        context: list[int],
        overlap: float,
    ) -> str | None:
        if overlap >= self.copy_overlap:
            return "copy"
        if overlap >= self.answer_overlap and longest_common_substring_length(
            answer, context
        ) == len(answer):
            return "answer"
        if (
            round(overlap * len(item_terms)) >= self.quote_terms
            and longest_common_substring_length(item_terms, context) >= self.quote_terms
        ):
            return "quote"
        return None
