"""Shingling, SuperMinHash signatures, LSH banding and exact Jaccard clustering of the sets within one task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.kernels.ragged import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from ledgerloom.llm.kernels.words import GOLDEN_RATIO, mix64, split_words, hash_windows

EMPTY_SLOT = np.iinfo(np.uint64).max
_ELEMENTS_PER_BATCH = 1 << 15


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated hashes of each text's ``width``-word shingles, and the per-text offsets.

    ASCII letters are lowercased. A text shorter than ``width`` words has one shingle, and one without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    padded_starts = words.offsets[:-1] + np.arange(len(texts)) * (width - 1)
    padded = np.zeros(len(words.starts) + len(texts) * (width - 1), np.uint64)
    padded[concat_ranges(padded_starts, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingles = hash_windows(padded, width)[concat_ranges(padded_starts, counts)]
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        shingles[start:end].sort()
    unique_indices = run_offsets(shingles, parent_indices(counts))[:-1]
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def draw_permutation_step(
    elements: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw step ``rank`` of each element's Fisher-Yates shuffle of the slots.

    Returns the swap indices and the candidate slot values: ``rank`` plus a random fraction, in fixed point.
    """
    random_bits = mix64(elements + np.uint64((rank + 1) * int(GOLDEN_RATIO) % 2**64))
    return (
        rank + ((random_bits >> 32) * (num_slots - rank) >> 32).view(np.int64),
        random_bits & 0xFFFFFFFF | rank << 32,
    )


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute a signature of ``num_slots`` values for each set (Ertl, "SuperMinHash", 2017).

    Each element generates its own permutation of the slots and assigns a candidate value in [j, j + 1) to the slot at
    rank j; each slot keeps the minimum. An element that holds the minimum in one slot is thus less likely to hold it in
    another, which reduces variance. Permutations advance one rank at a time and stop early once no slot in their set's
    signature can decrease.
    """
    signatures = np.full((len(offsets) - 1, num_slots), EMPTY_SLOT)
    element_set_ids = parent_indices(np.diff(offsets))
    for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
        active, set_ids = (
            column[start : start + _ELEMENTS_PER_BATCH]
            for column in (elements, element_set_ids)
        )
        batch_signatures = signatures[set_ids[0] : set_ids[-1] + 1]
        set_ids = set_ids - set_ids[0]
        permutations = np.tile(
            np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(active)
        )
        base_offsets = np.arange(len(active)) * num_slots
        for rank in range(num_slots):
            swap_indices, candidates = draw_permutation_step(active, rank, num_slots)
            swap_indices += base_offsets
            np.minimum.at(
                batch_signatures.reshape(-1),
                set_ids * num_slots + permutations[swap_indices],
                candidates,
            )
            permutations[swap_indices] = permutations[base_offsets + rank]
            can_improve = (batch_signatures.max(axis=1) >> 32 > rank)[set_ids]
            if not can_improve.any():
                break
            active = active[can_improve]
            set_ids = set_ids[can_improve]
            base_offsets = base_offsets[can_improve]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and return one hash per band."""
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for column in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys * GOLDEN_RATIO + column)
    return keys.view(np.int64)


def find_spanning_edges(
    elements: np.ndarray, offsets: np.ndarray, groups: np.ndarray, threshold_pct: int
) -> list[tuple]:
    """Return union-find edges between ``groups`` that connect all sets with Jaccard similarity >= ``threshold_pct``%.

    There are fewer edges than sets. A pair is skipped if both sets are already in the same group, or if an upper bound
    on their intersection rules out a match. The bound counts the elements that each shares with any other input set.
    """

    def meets_threshold(intersection, i, others):
        return 100 * intersection >= threshold_pct * (
            sizes[i] + sizes[others] - intersection
        )

    sizes = np.diff(offsets)
    groups = groups.copy()
    edges = []
    _, element_ids, frequencies = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[element_ids] > 1
    element_ids = element_ids[is_shared]
    num_shared = segment_sums(is_shared, offsets)
    starts = counts_to_offsets(num_shared)
    in_current = np.zeros(len(frequencies), bool)
    for i in range(len(sizes) - 1):
        others = i + 1 + np.flatnonzero(groups[i + 1 :] != groups[i])
        others = others[
            meets_threshold(np.minimum(num_shared[i], num_shared[others]), i, others)
        ]
        if len(others):
            current_ids = element_ids[starts[i] : starts[i + 1]]
            in_current[current_ids] = True
            intersection = segment_sums(
                in_current[
                    element_ids[concat_ranges(starts[others], num_shared[others])]
                ],
                counts_to_offsets(num_shared[others]),
            )
            in_current[current_ids] = False
            root, *merged = sorted(
                {groups[i], *groups[others[meets_threshold(intersection, i, others)]]}
            )
            groups[np.isin(groups, merged)] = root
            edges += [(root, group) for group in merged]
    return edges
