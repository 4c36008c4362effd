"""A pair of Bloom filters that track hashes seen at least once and at least twice, stored as a table of blocks.

All bits for a hash fall in one 64-bit cell. Filter pairs merge cell by cell: a ``twice`` bit is set if it was set in
either pair, or if the ``once`` bit was set in both. Each task can therefore build a partial pair and shuffle only the
non-empty cells.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import Columns
from ledgerloom.llm.kernels.ragged import concat_ranges, run_offsets, to_list_array
from ledgerloom.llm.records import GroupedRecords, compute_group_count

_HASHES_PER_CELL = 4
_BITS_PER_HASH = 4
_CELLS_PER_BLOCK = 64
_HASHES_PER_GROUP = 1 << 20
_CELL_DTYPE = np.dtype(
    [("group", "i4"), ("cell", "i8"), ("once", "i8"), ("twice", "i8")]
)


@dataclass(frozen=True)
class SeenTwice:
    """Bloom filter of duplicate hashes: the ``bits`` of each non-empty ``block``, and the total number of ``cells``."""

    blocks: DataFrame
    cells: int

    @classmethod
    def of(cls, df: DataFrame, hash_col: Column, expected_rows: int) -> "SeenTwice":
        """Build the filter pair from each row's 64-bit hash, allocating two bytes per expected row in each filter."""
        num_cells = expected_rows // _HASHES_PER_CELL + 1
        num_groups = compute_group_count(
            df.sparkSession, expected_rows, _HASHES_PER_GROUP
        )
        cell_masks = df.select(
            _cell_index(hash_col, num_cells).alias("cell"),
            _bit_mask(hash_col).alias("mask"),
        )
        to_records = partial(map, partial(_init_cells, groups=num_groups))
        return cls(
            GroupedRecords.of(
                cell_masks, _CELL_DTYPE, to_records, _merge_cells
            ).to_rows(_blocks, "block long, bits array<long>"),
            num_cells,
        )

    @property
    def size_in_bytes(self) -> int:
        return 8 * self.cells

    def suspects(self, df: DataFrame, hash_col: Column, broadcast: bool) -> DataFrame:
        """Return the rows whose hash was seen at least twice, plus a few false positives per ten thousand rows."""
        cell_index = _cell_index(hash_col, self.cells)
        mask = _bit_mask(hash_col)
        blocks = F.broadcast(self.blocks) if broadcast else self.blocks.hint("merge")
        in_block = F.col("block") == F.floor(cell_index / _CELLS_PER_BLOCK)
        all_bits_set = (
            F.get("bits", (cell_index % _CELLS_PER_BLOCK).cast("int")).bitwiseAND(mask)
            == mask
        )
        return df.join(blocks, in_block & all_bits_set, "semi")


def _cell_index(hash_col: Column, cells: int) -> Column:
    return F.shiftrightunsigned(hash_col, 6 * _BITS_PER_HASH) % cells


def _bit_mask(hash_col: Column) -> Column:
    bit_positions = (
        F.shiftright(hash_col, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_HASH)
    )
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        (
            F.call_function("shiftleft", F.expr("1L"), position)
            for position in bit_positions
        ),
    )


def _init_cells(marks: pa.RecordBatch, groups: int) -> np.ndarray:
    cells = np.zeros(len(marks), _CELL_DTYPE)
    cells["cell"], cells["once"] = marks["cell"], marks["mask"]
    cells["group"] = cells["cell"] // _CELLS_PER_BLOCK % groups
    return cells


def _merge_cells(cells: np.ndarray) -> np.ndarray:
    """Reduce to one record per cell, sorted by cell index. Each pass merges adjacent pairs of records within a cell."""
    cells = cells.take(np.argsort(cells["cell"]))
    while len(
        right_idx := np.flatnonzero(
            concat_ranges(0, np.diff(run_offsets(cells["cell"]))) % 2
        )
    ):
        once = cells["once"]
        twice = cells["twice"]
        left_idx = right_idx - 1
        twice[left_idx] |= twice[right_idx] | once[left_idx] & once[right_idx]
        once[left_idx] |= once[right_idx]
        cells = np.delete(cells, right_idx)
    return cells


def _blocks(cells: np.ndarray) -> Columns:
    cells = _merge_cells(cells)
    cells = cells[cells["twice"] != 0]
    block_ids, row_idx = np.unique(
        cells["cell"] // _CELLS_PER_BLOCK, return_inverse=True
    )
    bits = np.zeros(len(block_ids) * _CELLS_PER_BLOCK, np.int64)
    bits[row_idx * _CELLS_PER_BLOCK + cells["cell"] % _CELLS_PER_BLOCK] = cells["twice"]
    return {
        "block": block_ids,
        "bits": to_list_array(bits, np.arange(len(block_ids) + 1) * _CELLS_PER_BLOCK),
    }
