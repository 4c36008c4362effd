"""Vectorised word splitting and hashing that avoids creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgerloom.llm.kernels.ragged import (
    from_binary,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
    to_binary,
)

WHITE_SPACE = b" \t\n\v\f\r"

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``members``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in members for byte in range(256))), bool
    )


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts.

    Word w is ``data[starts[w]:ends[w]]``. Text t starts at word ``offsets[t]`` and byte ``edges[t]``.
    """

    data: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = to_binary(self.data, bounds)
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2)).view(
            pa.large_string()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunk_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(
            (chunk_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.view(np.uint64) * GOLDEN_RATIO
        )

        long_words = np.flatnonzero(sizes > 8)
        num_extra_chunks = (sizes[long_words] - 1) // 8
        chunk_indices = concat_ranges(1, num_extra_chunks)
        chunk_starts = (
            np.repeat(self.starts[long_words], num_extra_chunks) + 8 * chunk_indices
        )
        chunks = (
            chunk_view[chunk_starts]
            & _LOW_BYTE_MASKS[
                np.minimum(
                    np.repeat(self.ends[long_words], num_extra_chunks) - chunk_starts, 8
                )
            ]
        )
        hashes[long_words] += segment_sums(
            mix64(chunks ^ mix64(chunk_indices.view(np.uint64))),
            counts_to_offsets(num_extra_chunks),
        )
        return hashes


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> WordSpans:
    """Split each text into words, defined as maximal runs of bytes not in ``separators``."""
    data, text_offsets = from_binary(texts)
    in_word = ~byte_membership_mask(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    return WordSpans(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each full sliding window of ``width`` values."""
    return reduce_windows(
        hashes, width, lambda left, right: mix64(left * GOLDEN_RATIO + right)
    )


def reduce_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. The final two halves may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values
