"""A minimal compressed sparse row (CSR) matrix with the operations that the models need."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledgerloom.llm.kernels.ragged import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)

# Number of dense rows gathered per batch; they should fit in the CPU cache.
_ENTRIES_PER_BATCH = 1024


@dataclass(frozen=True)
class CsrMatrix:
    """A CSR matrix. Row r is the slice ``offsets[r]:offsets[r + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, num_rows: int
    ) -> CsrMatrix:
        """Build a matrix of (row, column) occurrence counts. Column indices must be below 2**32."""
        keys = np.sort(rows << 32 | columns)
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        offsets = np.searchsorted(keys, np.arange(num_rows + 1) << 32)
        return cls(offsets, keys & 0xFFFFFFFF, np.diff(runs).astype(np.float32))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def with_values(self, values: np.ndarray) -> CsrMatrix:
        return CsrMatrix(
            self.offsets, self.columns, values.astype(np.float32, copy=False)
        )

    def take(self, rows: np.ndarray) -> CsrMatrix:
        counts = self.offsets[rows + 1] - self.offsets[rows]
        entries = concat_ranges(self.offsets[rows], counts)
        return CsrMatrix(
            counts_to_offsets(counts), self.columns[entries], self.values[entries]
        )

    def where(self, mask: np.ndarray) -> CsrMatrix:
        """Keep only the entries selected by ``mask``, preserving the number of rows."""
        entries = np.flatnonzero(mask)
        return CsrMatrix(
            np.searchsorted(entries, self.offsets),
            self.columns[entries],
            self.values[entries],
        )

    def beside(self, other: CsrMatrix) -> CsrMatrix:
        """Append the entries of each row of ``other`` to the corresponding row, without shifting column indices."""
        positions = np.repeat(self.offsets[1:], other.counts)
        columns = np.insert(self.columns, positions, other.columns)
        values = np.insert(self.values, positions, other.values)
        return CsrMatrix(self.offsets + other.offsets, columns, values)

    def transposed(self) -> tuple[np.ndarray, CsrMatrix]:
        """Return the indices of the non-empty columns and the transpose restricted to those columns."""
        keys = np.sort(
            self.columns.astype(np.int64) << 32 | np.arange(len(self.columns))
        )
        columns, order = keys >> 32, keys & 0xFFFFFFFF
        offsets = run_offsets(columns)
        return columns[offsets[:-1]], CsrMatrix(
            offsets, parent_indices(self.counts)[order], self.values[order]
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of entries."""
        product = np.zeros((len(self), dense.shape[1]), dense.dtype)
        order = np.argsort(self.counts)
        sorted_counts = self.counts[order]
        runs = run_offsets(sorted_counts)
        for start, end in zip(runs[:-1], runs[1:], strict=True):
            positions = np.arange(sorted_counts[start])
            batch_size = _ENTRIES_PER_BATCH // (len(positions) + 1) + 1
            for batch_start in range(start, end, batch_size):
                rows = order[batch_start : min(batch_start + batch_size, end)]
                entries = self.offsets[rows, None] + positions
                gathered = dense.take(self.columns[entries], axis=0)
                product[rows] = np.matmul(self.values[entries][:, None], gathered)[:, 0]
        return product
