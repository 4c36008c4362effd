"""Detect repeated passages with a word-level suffix tree that is partitioned by prefix.

The algorithm follows Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction" (2011):

1. *Partition.* Assign each suffix to the subtree of its shortest prefix that is not a hot key: one word for a rare
   word, more for "of the". Subtrees are packed into groups that fit in task memory.
2. *Prune.* Most suffixes branch off near the root and cannot lie below a deep node. A short *anchor* phrase that is
   unique in the corpus proves this for several adjacent suffixes at once, so their paths are never shuffled.
3. *Build.* Each task sorts the leaves of a group and derives the internal nodes from the common prefixes of adjacent
   leaves. Below a node at window depth, every leaf except the earliest starts a repeat.
4. *Merge.* Repeats at consecutive positions, which suffix links would connect, are merged into maximal passages.

The tree is truncated at window depth, and its edges are labelled with hashes at doubling depths, so leaves have a
small fixed size regardless of repeat length. Two windows are considered equal if all their labels match: 64 bits for
the whole window, plus 16 for each shorter prefix.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import (
    Columns,
    map_texts,
    split_batches_by_text_size,
    with_derived_columns,
)
from ledgerloom.llm.documents import (
    DOCUMENT_KEY,
    select_docs_with_id,
    select_keyed_text,
    join_document_result,
)
from ledgerloom.llm.kernels.ragged import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_binary,
    to_list_array,
)
from ledgerloom.llm.kernels.words import (
    reduce_windows,
    mix64,
    split_words,
    hash_windows,
)
from ledgerloom.llm.records import GroupedRecords, RecordTransform, compute_group_count
from ledgerloom.runtime.workspace import materialize, get_shared_folder

# A run of consecutive ``suffixes`` from ``start``. ``settled`` means the map-side combiner already saw them repeat.
_RUN_DTYPE = np.dtype(
    [
        ("group", "i4"),
        ("settled", "?"),
        ("doc_id", "i8"),
        ("variant", "i4"),
        ("start", "i4"),
        ("suffixes", "i4"),
    ]
)
_ANCHOR_DTYPE = np.dtype([*_RUN_DTYPE.descr, ("anchor", "u8")])

_PROBES_PER_GROUP = 1024
_SUBTREES_PER_GROUP = 4


@dataclass(frozen=True)
class SuffixPartitioner:
    """Assigns each suffix to one of ``groups``. ``crowded`` holds the hashes of hot prefixes to extend, by length."""

    groups: int
    crowded: dict[int, np.ndarray]

    def group_of(self, prefixes: dict[int, np.ndarray]) -> np.ndarray:
        partition_keys = prefixes[max(prefixes)]
        for depth in sorted(self.crowded, reverse=True):
            hot_hashes = self.crowded[depth]
            prefix = prefixes[depth]
            is_hot = np.searchsorted(hot_hashes, prefix, "right") > np.searchsorted(
                hot_hashes, prefix
            )
            partition_keys = np.where(is_hot, partition_keys, prefix)
        return partition_keys % self.groups


@dataclass(frozen=True)
class RepeatedPassageDetector:
    """Finds every run of ``window`` words that also occurs earlier, under a smaller ``doc_id`` or in the same text.

    Words are split on ASCII whitespace and compared without normalization. ``group_suffixes`` controls task memory
    and ``max_prefixes`` limits the broadcast table of hot prefixes; neither affects the result.
    """

    window: int = 20
    group_suffixes: int = 1 << 20
    max_prefixes: int = 1 << 20

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove repeated passages and their trailing whitespace from ``text``, leaving the rest unchanged.

        Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, the maximal passages as zero-based,
        end-exclusive word ranges. Null texts become empty. Rows with a null id are not compared and have nothing
        removed. Different texts with the same id are ordered by hash.
        """
        partitioner = self.partition(docs)
        groups = partitioner.groups
        partitioner_bc = docs.sparkSession.sparkContext.broadcast(partitioner)
        # The map-side combine depends on row order, so sort to keep task retries deterministic.
        anchors = GroupedRecords.of(
            select_docs_with_id(docs).sortWithinPartitions(*DOCUMENT_KEY),
            _ANCHOR_DTYPE,
            lambda batches: (
                self._anchors(batch, groups)
                for batch in split_batches_by_text_size(batches)
            ),
            partial(_combine_anchors, groups=groups),
        )
        # Both joins are outer joins on the same texts, which lets Spark shuffle them only once.
        with_candidates = join_document_result(
            docs,
            _collect_runs_per_document(anchors, _filter_shared_anchors, groups, "runs"),
            "runs",
        )
        leaves = GroupedRecords.of(
            select_keyed_text(with_candidates, "runs").sortWithinPartitions(
                *DOCUMENT_KEY
            ),
            self._leaf,
            lambda batches: (
                self._leaves(batch, partitioner_bc)
                for batch in split_batches_by_text_size(
                    map(_filter_rows_with_runs, batches)
                )
            ),
            partial(_combine_leaves, groups=groups),
        )
        with_repeats = join_document_result(
            docs,
            _collect_runs_per_document(
                leaves, _filter_repeated_leaves, groups, "removed_spans"
            ),
            "removed_spans",
        )
        schema = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
        return with_derived_columns(
            with_repeats,
            ["text", F.col("removed_spans").alias("runs")],
            self._cut,
            schema,
        )

    def partition(self, docs: DataFrame) -> SuffixPartitioner:
        """Build a partitioner, estimating subtree sizes from evenly spaced suffix samples like a range partitioner.

        If there are more than ``max_prefixes`` hot prefixes, the minimum prefix length is raised instead.
        """
        spark = docs.sparkSession
        with get_shared_folder(spark).scratch() as scratch:
            samples = map_texts(
                select_docs_with_id(docs), self._probes, "depth int, prefix long"
            )
            prefix_counts = materialize(
                samples.groupBy("depth", "prefix").count(), scratch
            )
            num_samples = (
                prefix_counts.where("depth = 1").select(F.sum("count")).first()[0] or 0
            )
            groups = compute_group_count(
                spark, num_samples * self._probe_step, self.group_suffixes
            )
            hot_prefixes = prefix_counts.where(
                F.col("count") > num_samples / groups / _SUBTREES_PER_GROUP
            )
            counts_by_depth = dict(
                sorted(hot_prefixes.groupBy("depth").count().collect())
            )
            while sum(counts_by_depth.values()) > self.max_prefixes:
                del counts_by_depth[min(counts_by_depth)]
            table = hot_prefixes.where(
                F.col("depth").isin(list(counts_by_depth))
            ).toArrow()
        prefixes = table["prefix"].to_numpy().view(np.uint64)
        depths = table["depth"].to_numpy()
        return SuffixPartitioner(
            groups,
            {depth: np.sort(prefixes[depths == depth]) for depth in counts_by_depth},
        )

    @property
    def _upper_depths(self) -> list[int]:
        """The depths, in words, at which the tree can branch before reaching window depth."""
        return [1 << level for level in range(max(self.window.bit_length() - 1, 1))]

    @property
    def _leaf(self) -> np.dtype:
        return np.dtype(
            [
                *_RUN_DTYPE.descr,
                ("upper_edges", "u2", (len(self._upper_depths),)),
                ("deep_edge", "u8"),
            ]
        )

    @property
    def _probe_step(self) -> int:
        return max(self.group_suffixes // _PROBES_PER_GROUP, 1)

    def _probes(self, batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        step = self._probe_step
        first_sample = (mix64(batch["doc_id"].to_numpy().view(np.uint64)) % step).view(
            np.int64
        )
        sample_counts = np.maximum(
            (words.counts - self.window - first_sample) // step + 1, 0
        )
        starts = (
            np.repeat(words.offsets[:-1] + first_sample, sample_counts)
            + concat_ranges(0, sample_counts) * step
        )
        hashes = words.hashes()[
            concat_ranges(starts, np.full(len(starts), self.window))
        ]
        prefixes = [
            hash_windows(hashes, depth)[:: self.window] for depth in self._upper_depths
        ]
        return {
            "depth": np.repeat(self._upper_depths, len(starts)),
            "prefix": np.concatenate(prefixes).view(np.int64),
        }

    def _anchors(self, batch: pa.RecordBatch, groups: int) -> np.ndarray:
        """Return one record per run of suffixes sharing an anchor: the leftmost minimum-hash phrase in their window."""
        words = split_words(batch["text"])
        phrase_length = max(self.window * 2 // 5, 1)
        phrase_hashes = hash_windows(words.hashes(), phrase_length)
        sort_keys = phrase_hashes << 32 | np.arange(len(phrase_hashes), dtype=np.uint64)
        starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - self.window + 1, 0)
        )
        minimizers = reduce_windows(
            sort_keys, self.window - phrase_length + 1, np.minimum
        )[starts]
        run_bounds = run_offsets(minimizers)
        starts = starts[run_bounds[:-1]]
        anchors = phrase_hashes[minimizers[run_bounds[:-1]] & 0xFFFFFFFF]
        row_indices = np.searchsorted(words.offsets, starts, "right") - 1
        records = _build_position_records(
            _ANCHOR_DTYPE, batch, row_indices, starts - words.offsets[row_indices]
        )
        records["suffixes"], records["anchor"], records["group"] = (
            np.diff(run_bounds),
            anchors,
            (anchors >> 32) % groups,
        )
        return records

    def _leaves(self, batch: pa.RecordBatch, partitioner_bc: Broadcast) -> np.ndarray:
        words, (row_indices, starts) = split_words(batch["text"]), _expand_run_starts(
            batch
        )
        hashes = words.hashes()
        positions = words.offsets[row_indices] + starts
        prefixes = {
            depth: hash_windows(hashes, depth)[positions]
            for depth in [*self._upper_depths, self.window]
        }
        leaves = _build_position_records(self._leaf, batch, row_indices, starts)
        leaves["upper_edges"] = np.column_stack(
            [prefixes[depth] >> 48 for depth in self._upper_depths]
        )
        leaves["deep_edge"], leaves["group"] = prefixes[
            self.window
        ], partitioner_bc.value.group_of(prefixes)
        return leaves

    def _cut(self, batch: pa.RecordBatch) -> Columns:
        words, (row_indices, starts) = split_words(batch["text"]), _expand_run_starts(
            batch
        )
        merge_bounds = run_offsets(
            row_indices, np.cumsum(np.diff(starts, prepend=0) > self.window)
        )
        row_indices = row_indices[merge_bounds[:-1]]
        start_word = starts[merge_bounds[:-1]]
        end_word = starts[merge_bounds[1:] - 1] + self.window
        span_offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))

        start_byte = words.starts[words.offsets[row_indices] + start_word]
        end_byte = np.minimum(
            np.append(words.starts, len(words.data))[
                words.offsets[row_indices] + end_word
            ],
            words.edges[row_indices + 1],
        )
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[concat_ranges(start_byte, end_byte - start_byte)] = False
        return {
            "text": to_binary(
                words.data[keep_mask],
                words.edges - counts_to_offsets(end_byte - start_byte)[span_offsets],
            ),
            "n_words": words.counts,
            "n_removed": segment_sums(end_word - start_word, span_offsets),
            "removed_spans": to_list_array(
                pa.StructArray.from_arrays([start_word, end_word], ["start", "end"]),
                span_offsets,
            ),
        }


def _find_deepest_nodes(leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaves' sort order in the tree (earliest sibling first) and the offsets of the deepest nodes in it.

    The leaves below any node are contiguous in this order; a node ends where two adjacent leaves share fewer edges.
    """
    edges = [*leaves["upper_edges"].T, leaves["deep_edge"]]
    order = np.lexsort(
        [leaves["start"], leaves["variant"], leaves["doc_id"], *reversed(edges)]
    )
    return order, run_offsets(*(edge[order] for edge in edges))


def _has_earlier_sibling(leaves: np.ndarray) -> np.ndarray:
    order, node_offsets = _find_deepest_nodes(leaves)
    earliest = np.empty_like(order)
    earliest[order] = np.repeat(order[node_offsets[:-1]], np.diff(node_offsets))
    return np.any(
        [leaves[name] != leaves[name][earliest] for name in (*DOCUMENT_KEY, "start")],
        axis=0,
    )


def _combine_leaves(leaves: np.ndarray, groups: int) -> np.ndarray:
    """Build a task-local tree so that only the earliest leaf of each deep node is shuffled to its subtree."""
    is_duplicate = _has_earlier_sibling(leaves)
    duplicates = _partition_by_document(_merge_runs(leaves[is_duplicate]), groups)
    duplicates["settled"], duplicates["upper_edges"], duplicates["deep_edge"] = (
        True,
        0,
        0,
    )
    return np.concatenate([leaves[~is_duplicate], duplicates])


def _filter_repeated_leaves(leaves: np.ndarray) -> np.ndarray:
    is_duplicate = leaves["settled"].copy()
    is_duplicate[~is_duplicate] = _has_earlier_sibling(leaves[~is_duplicate])
    return leaves[is_duplicate]


def _flag_duplicate_anchors(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: records that share an anchor with any other record, and with an earlier record."""
    _, first_index, inverse, counts = np.unique(
        records["anchor"], return_index=True, return_inverse=True, return_counts=True
    )
    return counts[inverse] > 1, first_index[inverse] != np.arange(len(records))


def _combine_anchors(records: np.ndarray, groups: int) -> np.ndarray:
    records["settled"], is_duplicate = _flag_duplicate_anchors(records)
    return np.concatenate(
        [
            records[~is_duplicate],
            _partition_by_document(_merge_runs(records[is_duplicate]), groups),
        ]
    )


def _filter_shared_anchors(records: np.ndarray) -> np.ndarray:
    return records[records["settled"] | _flag_duplicate_anchors(records)[0]]


def _build_position_records(
    layout: np.dtype, batch: pa.RecordBatch, row_indices: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    records = np.zeros(len(row_indices), layout)
    records["start"], records["suffixes"] = starts, 1
    for name in DOCUMENT_KEY:
        records[name] = batch[name].to_numpy()[row_indices]
    return records


def _merge_runs(runs: np.ndarray) -> np.ndarray:
    """Sort runs in document order and merge those that overlap or are adjacent."""
    runs = runs.take(np.lexsort([runs["start"], runs["variant"], runs["doc_id"]]))
    starts = (
        parent_indices(np.diff(run_offsets(runs["doc_id"], runs["variant"]))) << 32
        | runs["start"]
    )
    max_ends = np.maximum.accumulate(starts + runs["suffixes"])
    merge_bounds = run_offsets(np.cumsum(starts > np.roll(max_ends, 1)))
    merged = runs.take(merge_bounds[:-1])
    merged["suffixes"] = max_ends[merge_bounds[1:] - 1] - starts[merge_bounds[:-1]]
    return merged


def _partition_by_document(runs: np.ndarray, groups: int) -> np.ndarray:
    runs["group"] = mix64((runs["doc_id"] ^ runs["variant"]).view(np.uint64)) % groups
    return runs


def _collect_runs_per_document(
    records: GroupedRecords, filter_func: RecordTransform, groups: int, output_col: str
) -> DataFrame:
    """Apply ``filter_func`` to each group and collect the selected runs into ``output_col``, one row per document."""

    def to_columns(runs: np.ndarray) -> Columns:
        runs = _merge_runs(runs)
        doc_offsets = run_offsets(*(runs[key] for key in DOCUMENT_KEY))
        entries = pa.StructArray.from_arrays(
            [runs["start"], runs["suffixes"]], ["start", "suffixes"]
        )
        return {key: runs[key][doc_offsets[:-1]] for key in DOCUMENT_KEY} | {
            output_col: to_list_array(entries, doc_offsets)
        }

    def select_runs(group: np.ndarray) -> np.ndarray:
        return filter_func(group)[list(_RUN_DTYPE.names)].astype(_RUN_DTYPE)

    selected_runs = records.regroup(
        select_runs,
        _RUN_DTYPE,
        lambda runs: _partition_by_document(_merge_runs(runs), groups),
    )
    return selected_runs.to_rows(
        to_columns,
        f"doc_id long, variant int, {output_col} array<struct<start: int, suffixes: int>>",
    )


def _filter_rows_with_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.filter(batch["runs"].is_valid())


def _expand_run_starts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and start position of each suffix in the ``runs`` column."""
    starts, counts = (field.to_numpy() for field in batch["runs"].flatten().flatten())
    row_indices = parent_indices(batch["runs"].value_lengths().fill_null(0).to_numpy())
    return np.repeat(row_indices, counts), concat_ranges(starts, counts)
