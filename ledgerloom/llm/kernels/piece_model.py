"""Encoding and decoding with a SentencePiece byte-pair encoding (BPE) model."""

from bisect import bisect_left, bisect_right
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from ledgerloom.llm.kernels.fragment_cache import FragmentCache
from ledgerloom.llm.kernels.ragged import from_binary, to_binary

SPACE_MARKER = "▁"
_CACHE_BYTES = 20 << 20
# Python's "surrogateescape" maps each invalid UTF-8 byte to one of these surrogates, which is replaced with U+FFFD.
_SURROGATE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)


class PieceModel:
    """A BPE tokeniser. SentencePiece loads the model and normalises text; this class applies the merges."""

    def __init__(self, model_proto: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model_proto)
        pieces = processor.id_to_piece(list(range(len(processor))))
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        self._ids = {
            piece: i
            for i, piece in enumerate(pieces)
            if not any(check(i) for check in special_checks)
        }
        self._costs = {piece: -processor.get_score(i) for piece, i in self._ids.items()}
        self._byte_ids = {
            int(piece[1:-1], 16): i
            for i, piece in enumerate(pieces)
            if processor.is_byte(i)
        }
        self._cache = FragmentCache(
            lambda fragments: [self.merge(fragment) for fragment in fragments],
            _CACHE_BYTES,
        )

        # A character boundary is a safe split point if no piece contains its byte pair, since no merge can span it.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            self._may_cut[pair] = False

        surfaces = {
            i: piece.replace(SPACE_MARKER, " ").encode()
            for piece, i in self._ids.items()
        }
        surfaces |= {i: bytes([byte]) for byte, i in self._byte_ids.items()}
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self._surfaces = pa.array(
            [surfaces.get(i, b"") for i in range(len(pieces))], pa.large_binary()
        )
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARKER)
        self._has_added_space = np.array(
            [adds_dummy_prefix and piece.startswith(SPACE_MARKER) for piece in pieces]
        )

    def merge(self, fragment: str) -> list[int]:
        """Encode normalised text by repeatedly merging the highest-scoring adjacent pair, leftmost first on ties.

        Candidate merges are kept in a heap of (cost, left index, merged text). Stale entries are skipped when popped.
        """
        costs, symbols = self._costs, [*fragment, ""]
        next_index = list(range(1, len(symbols) + 1))
        prev_index = list(range(-1, len(fragment)))
        pairs = enumerate(map(str.__add__, fragment, fragment[1:]))
        heap = [(costs[pair], left, pair) for left, pair in pairs if pair in costs]
        heapify(heap)
        while heap:
            _, left, merged = heappop(heap)
            right = next_index[left]
            if (
                not symbols[left]
                or not symbols[right]
                or symbols[left] + symbols[right] != merged
            ):
                continue
            symbols[left], symbols[right] = merged, ""
            before = prev_index[left]
            after = next_index[right]
            next_index[left], prev_index[after] = after, left
            if symbols[before] and (pair := symbols[before] + merged) in costs:
                heappush(heap, (costs[pair], before, pair))
            if symbols[after] and (pair := merged + symbols[after]) in costs:
                heappush(heap, (costs[pair], left, pair))

        ids = []
        for symbol in filter(None, symbols):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids += (
                    [self._byte_ids[byte] for byte in symbol.encode()]
                    if self._byte_ids
                    else [self.library.unk_id()]
                )
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty strings."""
        normalised = [
            self.library.normalize(text) for text in pc.fill_null(texts, "").to_pylist()
        ]
        data, text_offsets = from_binary(pa.array(normalised, pa.large_string()))
        splits = np.ones(len(data) + 1, bool)
        splits[1:-1] = self._may_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        splits[text_offsets] = True
        splits = np.flatnonzero(splits)
        ids, offsets = self._cache.encode(
            to_binary(data, splits).view(pa.large_string()),
            np.searchsorted(splits, text_offsets),
        )

        # Without byte fallback, consecutive unknown characters collapse into a single unknown token.
        unk_positions = np.flatnonzero(ids == self.library.unk_id())
        repeated_unks = np.setdiff1d(
            unk_positions[1:][np.diff(unk_positions) == 1], offsets
        )
        return np.delete(ids, repeated_unks), offsets - np.searchsorted(
            repeated_unks, offsets
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each token sequence, dropping control tokens and the leading space added during encoding."""
        data, token_offsets = from_binary(self._surfaces.take(ids))
        text_offsets, data, texts = token_offsets[offsets], data.tobytes(), []
        first_visible = np.searchsorted(token_offsets, text_offsets[:-1], "right") - 1
        # Decode each side of a control token separately, since a character cannot span one.
        control_offsets = token_offsets[1:][
            token_offsets[1:] == token_offsets[:-1]
        ].tolist()
        for start, end, first in zip(
            text_offsets[:-1].tolist(),
            text_offsets[1:].tolist(),
            first_visible.tolist(),
            strict=True,
        ):
            start += int(start < end and self._has_added_space[ids[first]])
            splits = [
                start,
                *control_offsets[
                    bisect_right(control_offsets, start) : bisect_left(
                        control_offsets, end
                    )
                ],
                end,
            ]
            texts.append(
                "".join(
                    _decode_utf8(data[left:right]) for left, right in pairwise(splits)
                )
            )
        return texts


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_SURROGATE_REPLACEMENTS)
