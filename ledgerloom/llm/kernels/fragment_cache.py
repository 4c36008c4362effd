"""Token id cache that avoids re-tokenising repeated words."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_FRAGMENTS_PER_ENCODE_CALL = 4096


class FragmentCache:
    """Caches the token ids that ``encode_fn`` returns for text fragments, in about ``max_bytes`` of Arrow arrays.

    When the cache is full, the newest half is evicted. Frequent words tend to appear early, so they stay cached.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[str]], Sequence[Sequence[int]]],
        max_bytes: int = 64 << 20,
    ):
        self._encode = encode_fn
        self._max_bytes = max_bytes
        self._fragments = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(
        self, fragments: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``fragments``, and ``offsets`` mapped from fragments to tokens."""
        dict_array = fragments.cast(pa.string()).dictionary_encode()
        slots = self._slots(dict_array.dictionary)
        ids = self._ids.take(slots).take(dict_array.indices)
        if self._fragments.nbytes + self._ids.nbytes > self._max_bytes:
            half = len(self._fragments) // 2
            self._fragments, self._ids = self._fragments[:half], self._ids[:half]
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets].astype(np.int64)

    def _slots(self, unique_fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each fragment, encoding and inserting any cache misses."""
        input_indices = (
            pc.index_in(self._fragments, unique_fragments).fill_null(-1).to_numpy()
        )
        slots = np.full(len(unique_fragments), -1)
        slots[input_indices[input_indices >= 0]] = np.flatnonzero(input_indices >= 0)
        misses = unique_fragments.filter(slots < 0)
        slots[slots < 0] = len(self._fragments) + np.arange(len(misses))
        batches = (
            misses[i : i + _FRAGMENTS_PER_ENCODE_CALL].to_pylist()
            for i in range(0, len(misses), _FRAGMENTS_PER_ENCODE_CALL)
        )
        ids = pa.concat_arrays(
            [
                self._ids,
                *(pa.array(self._encode(batch), self._ids.type) for batch in batches),
            ]
        )
        self._fragments, self._ids = pa.concat_arrays([self._fragments, misses]), ids
        return slots


def add_boundary_tokens(
    ids: np.ndarray, offsets: np.ndarray, bos_id: int | None, eos_id: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``bos_id`` and append ``eos_id`` to each token sequence, skipping either if it is None."""
    for token_id, boundary in ((bos_id, slice(-1)), (eos_id, slice(1, None))):
        if token_id is not None:
            ids = np.insert(ids, offsets[boundary], token_id)
            offsets = offsets + np.arange(len(offsets))
    return ids, offsets
