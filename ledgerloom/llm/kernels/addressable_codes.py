"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each value is split into bytes, least significant first. Level 0 stores the first byte of every value, level 1 the
second byte of the values that have one, and so on. Each level has a bitmap of continuation bits. The *rank* of a set
bit (the number of set bits before it) is the value's index in the next level. A rank directory stores the cumulative
count every 512 bits.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_WORDS_PER_ENTRY = 8
_BITS_PER_ENTRY = 64 * _WORDS_PER_ENTRY


class AddressableCodes:
    """An encoded sequence of uint32 values. ``arrays`` holds each level's chunks, bitmap and rank directory in order.

    The last level has chunks only. The arrays are never copied, so they may be views of a memory-mapped file.
    """

    def __init__(self, arrays: Sequence[np.ndarray]):
        self.arrays = list(arrays)
        self._chunks = [array.view(np.uint8) for array in arrays[0::3]]
        self._bitmaps = [array.view("<u8") for array in arrays[1::3]]
        self._directories = [array.view("<i8") for array in arrays[2::3]]

    @classmethod
    def of(cls, values: np.ndarray) -> AddressableCodes:
        arrays = [values.astype(np.uint8)]
        while (has_more := values > 0xFF).any():
            bitmap = np.packbits(
                np.pad(has_more, (0, -len(has_more) % _BITS_PER_ENTRY)),
                bitorder="little",
            ).view("<u8")
            popcounts = (
                np.bitwise_count(bitmap)
                .reshape(-1, _WORDS_PER_ENTRY)
                .sum(axis=1, dtype="<i8")
            )
            values = values[has_more] >> 8
            arrays += [
                bitmap,
                np.cumsum(popcounts) - popcounts,
                values.astype(np.uint8),
            ]
        return cls(arrays)

    def __len__(self) -> int:
        return len(self._chunks[0])

    def at(self, indices: Sequence[int]) -> np.ndarray:
        """Decode the values at ``indices``. Each reads a chunk, a directory entry and 64 bitmap bytes per level."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError(f"places must be from 0 to {len(self) - 1}")
        values = self._chunks[0][indices].astype(np.uint32)
        pending = np.arange(len(indices))
        for level, bitmap in enumerate(self._bitmaps):
            has_more = (
                bitmap[indices // 64] >> (indices % 64).astype(np.uint64) & 1 == 1
            )
            pending = pending[has_more]
            indices = self._rank(level, indices[has_more])
            values[pending] |= self._chunks[level + 1][indices].astype(
                np.uint32
            ) << 8 * (level + 1)
        return values

    def between(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """Decode the values in ``[start, end)``, using one rank query per level."""
        values = self._chunks[level][start:end].astype(np.uint32)
        if len(values) and level < len(self._bitmaps):
            bits = np.unpackbits(
                self._bitmaps[level].view(np.uint8)[start // 8 : (end + 7) // 8],
                bitorder="little",
            )
            continued = np.flatnonzero(bits[start % 8 :][: len(values)].view(bool))
            next_start = self._rank(level, np.array([start]))[0]
            values[continued] |= (
                self.between(next_start, next_start + len(continued), level + 1) << 8
            )
        return values

    def _rank(self, level: int, indices: np.ndarray) -> np.ndarray:
        entries, bit_offsets = np.divmod(indices, _BITS_PER_ENTRY)
        words = self._bitmaps[level].reshape(-1, _WORDS_PER_ENTRY)[entries]
        prefix_bits = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_ENTRY), 0, 64
        ).astype(np.uint64)
        popcounts = np.bitwise_count(words) - np.bitwise_count(words >> prefix_bits)
        return self._directories[level][entries] + popcounts.sum(axis=1, dtype=np.int64)
