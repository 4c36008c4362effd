"""Exact word n-gram matching between texts and indexed items, regardless of term frequency."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.kernels.ragged import parent_indices, concat_ranges, run_offsets
from ledgerloom.llm.kernels.words import hash_windows
from ledgerloom.llm.latent import HashedTerms

_MATCHES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class NgramIndex:
    """N-grams of ``width`` terms, sorted by ``hashes``. N-gram i starts at term ``starts[i]`` of item ``items[i]``."""

    width: int
    hashes: np.ndarray
    items: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, items: HashedTerms, ngram_size: int) -> list[NgramIndex]:
        """Build one index per n-gram width. Items shorter than ``ngram_size`` terms are indexed as a single n-gram."""
        lengths, indexes = np.diff(items.offsets), []
        widths = np.minimum(lengths, ngram_size)
        for width in np.unique(widths[widths > 0]).tolist():
            counts = np.where(widths == width, lengths - width + 1, 0)
            item_indices = parent_indices(counts)
            starts = concat_ranges(0, counts)
            hashes = hash_windows(items.hashes, width)[
                items.offsets[item_indices] + starts
            ]
            order = np.argsort(hashes)
            indexes.append(
                cls(width, hashes[order], item_indices[order], starts[order])
            )
        return indexes

    def places(self, terms: HashedTerms) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, start) for n-gram matches; start is the item's implied offset in the text."""
        hashes = hash_windows(terms.hashes, self.width)
        hits = np.flatnonzero(
            pc.is_in(hashes, pa.array(self.hashes)).to_numpy(zero_copy_only=False)
        )
        text_indices = np.searchsorted(terms.offsets, hits, "right") - 1
        lower, upper = (
            np.searchsorted(self.hashes, hashes[hits], side)
            for side in ("left", "right")
        )
        # Ignore n-grams that cross the boundary into the next text.
        counts = np.where(
            hits + self.width <= terms.offsets[text_indices + 1], upper - lower, 0
        )
        for chunk in np.split(
            np.arange(len(hits)),
            run_offsets(np.cumsum(counts) // _MATCHES_PER_BATCH)[1:-1],
        ):
            hit_indices = np.repeat(chunk, counts[chunk])
            ngram_indices = concat_ranges(lower[chunk], counts[chunk])
            starts = (
                hits[hit_indices]
                - terms.offsets[text_indices[hit_indices]]
                - self.starts[ngram_indices]
            )
            yield from set(
                zip(
                    text_indices[hit_indices].tolist(),
                    self.items[ngram_indices].tolist(),
                    starts.tolist(),
                    strict=True,
                )
            )
