"""Bit-parallel longest common subsequence (LCS) and longest common substring algorithms for word sequences."""

from collections import defaultdict
from collections.abc import Hashable, Sequence

import numpy as np

from ledgerloom.llm.kernels.ragged import counts_to_offsets, concat_ranges

_HASH_ALPHABET_SIZE = 1 << 10


def lcs_length(first: Sequence[Hashable], second: Sequence[Hashable]) -> int:
    """Return the length of the longest common subsequence (Crochemore et al., 2001)."""
    masks = _build_position_masks(first)
    all_ones = (1 << len(first)) - 1
    unmatched = all_ones
    for word in second:
        if matches := unmatched & masks.get(word, 0):
            unmatched = (unmatched + matches | unmatched - matches) & all_ones
    return len(first) - unmatched.bit_count()


def lcs_upper_bounds(
    first: np.ndarray,
    offsets: np.ndarray,
    list_ids: np.ndarray,
    second: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """For each i, return an LCS upper bound for list ``list_ids[i]`` of ``first`` and ``second[starts[i]:ends[i]]``.

    This is ``lcs_length`` on word hashes, vectorised across all pairs. It compares only the low bits of each hash and
    sums the results for each 64-word block of a list; both approximations can only overestimate.
    """
    unique_ids, list_ids = np.unique(list_ids, return_inverse=True)
    lengths = np.diff(offsets)[unique_ids]
    block_offsets = counts_to_offsets((lengths + 63) // 64)
    bits = concat_ranges(64 * block_offsets[:-1], lengths).view(np.uint64)
    masks = np.zeros((block_offsets[-1], _HASH_ALPHABET_SIZE), np.uint64)
    np.bitwise_or.at(
        masks,
        (
            bits // 64,
            first[concat_ranges(offsets[unique_ids], lengths)]
            & _HASH_ALPHABET_SIZE - 1,
        ),
        1 << bits % 64,
    )

    # Sort by descending window length so that the pairs still being processed always form a prefix.
    order = np.argsort(starts - ends)
    block_counts = np.diff(block_offsets)[list_ids[order]]
    pair_ids = np.repeat(order, block_counts)
    block_ids = concat_ranges(block_offsets[list_ids[order]], block_counts)
    window_starts = starts[pair_ids]
    window_sizes = (ends - starts)[pair_ids]
    unmatched = ~np.zeros(len(pair_ids), np.uint64)
    for step, num_active in enumerate(
        np.searchsorted(-window_sizes, -np.arange(window_sizes.max(initial=0))).tolist()
    ):
        previous = unmatched[:num_active]
        matches = (
            previous
            & masks[
                block_ids[:num_active],
                second[window_starts[:num_active] + step] & _HASH_ALPHABET_SIZE - 1,
            ]
        )
        unmatched[:num_active] = previous + matches | previous - matches
    return np.bincount(pair_ids, np.bitwise_count(~unmatched), len(list_ids))


def longest_common_substring_length(
    first: Sequence[Hashable], second: Sequence[Hashable]
) -> int:
    """Return the length of the longest run of consecutive words that occurs in both sequences."""
    masks, longest = _build_position_masks(first), 0
    ends_by_length: list[int] = []
    for word in second:
        matches = masks.get(word, 0)
        extended = (ends << 1 & matches for ends in ends_by_length)
        ends_by_length = [matches, *filter(None, extended)] if matches else []
        longest = max(longest, len(ends_by_length))
    return longest


def _build_position_masks(words: Sequence[Hashable]) -> dict[Hashable, int]:
    masks: dict[Hashable, int] = defaultdict(int)
    for position, word in enumerate(words):
        masks[word] |= 1 << position
    return masks
