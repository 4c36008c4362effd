"""Store a corpus as binary files of token ids, with random access to any token without decoding its neighbours.

A *token folder* contains ``*.dac`` files and a Parquet ``manifest`` that lists each file with the position of its
first token. Tasks write to unique file names and Spark commits the manifest last, so orphaned files from failed tasks
are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.batches import Columns, map_batches, split_batches_by_text_size
from ledgerloom.llm.documents import select_keyed_text
from ledgerloom.llm.kernels.addressable_codes import AddressableCodes
from ledgerloom.llm.kernels.fragment_cache import FragmentCache, add_boundary_tokens
from ledgerloom.llm.kernels.ragged import (
    counts_to_offsets,
    run_offsets,
    to_binary,
    to_list_array,
)
from ledgerloom.llm.kernels.words import WHITE_SPACE, split_words
from ledgerloom.operators.ordered import with_running_total
from ledgerloom.runtime.folders import Folder
from ledgerloom.runtime.workspace import materialize

_MAGIC = b"TOKDAC01"
_WRITE_RESULT_SCHEMA = (
    "task int, number int, file string, n_documents long, n_tokens long"
)
_TEXT_BYTES_PER_BATCH = 4 << 20
_TOKENS_PER_BATCH = 1 << 20
_TOKENS_PER_RANGE = 1 << 24
_PROBE_TEXT = "It's 12 o'clock, (Déjà vu)!  A-b"
_DELIMITER = "\x01"


class TokenFile:
    """A file of tokens for consecutive documents, where ``doc_ids[i]`` spans ``offsets[i]`` up to ``offsets[i + 1]``.

    The layout is little-endian: eight magic bytes, the section count, each section's size in bytes, then the sections,
    each padded to a multiple of eight bytes. The sections are the document ids, the offsets, the file's distinct token
    ids by descending frequency, and the addressable codes of each token's rank in that list. Documents with a null id
    come last and have offsets only.
    """

    def __init__(self, content: bytes | pa.Buffer):
        content = np.frombuffer(content, np.uint8)
        if content[:8].tobytes() != _MAGIC:
            raise ValueError("not a token file")
        header_size = 16 + 8 * content[8:16].view("<i8")[0]
        sizes = content[16:header_size].view("<i8")
        starts = header_size + counts_to_offsets(sizes + -sizes % 8)
        if starts[-1] != len(content):
            raise ValueError(f"a token file of {starts[-1]} bytes has {len(content)}")
        doc_ids, offsets, symbols, *codes = (
            content[start : start + size]
            for start, size in zip(starts, sizes, strict=False)
        )
        self.offsets = offsets.view("<i8")
        self.doc_ids = doc_ids.view("<i8")
        self._symbols = symbols.view("<u4")
        self._codes = AddressableCodes(codes)

    @classmethod
    def open(cls, uri: str) -> TokenFile:
        """Open a token file. Local files are memory-mapped to load pages on demand; remote files are read in full."""
        filesystem, path = _resolve_filesystem(uri)
        with (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as source:
            return cls(source.read_buffer())

    @staticmethod
    def pack(doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray) -> bytes:
        frequencies = np.zeros(int(token_ids.max(initial=0)) + 1, np.int64)
        np.add.at(frequencies, token_ids, 1)
        symbols = np.argsort(-frequencies, kind="stable")[
            : np.count_nonzero(frequencies)
        ]
        ranks = np.zeros(len(frequencies), token_ids.dtype)
        ranks[symbols] = np.arange(len(symbols))
        codes = AddressableCodes.of(ranks[token_ids])
        sections = [
            doc_ids.astype("<i8"),
            offsets.astype("<i8"),
            symbols.astype("<u4"),
            *codes.arrays,
        ]
        sizes = np.array(
            [len(sections), *(section.nbytes for section in sections)], "<i8"
        )
        return b"".join(
            [
                _MAGIC,
                *(
                    array.tobytes() + bytes(-array.nbytes % 8)
                    for array in [sizes, *sections]
                ),
            ]
        )

    def __len__(self) -> int:
        return len(self._codes)

    def at(self, positions: Sequence[int]) -> np.ndarray:
        """Return the token ids at the given ``positions`` in the file."""
        return self._symbols[self._codes.at(positions)]

    def between(self, start: int, end: int) -> np.ndarray:
        return self._symbols[self._codes.between(start, end)]


def write_tokens(
    docs: DataFrame,
    folder: Folder,
    tokenizer_path: str,
    end_id: int | None,
    tokens_per_file: int = 1 << 25,
) -> None:
    """Tokenize each text with a ``tokenizers`` file, append ``end_id``, and write the token ids in ``doc_id`` order.

    Every row is written as a document, including duplicates. Rows with the same id are ordered by text hash, and
    null ids come last. A new file starts after the document that reaches ``tokens_per_file``.
    Raises ``FileExistsError`` if the folder already has a manifest.
    """
    if (folder / "manifest").exists():
        raise FileExistsError(f"{folder.path} holds tokens already")
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    sort_cols = [F.asc_nulls_last("doc_id"), F.asc("variant")]
    sorted_docs = (
        select_keyed_text(docs)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    write_partition = partial(
        _write_files, folder.create().uri(), tokenizer, end_id, tokens_per_file
    )
    with folder.scratch() as scratch:
        files = materialize(
            map_batches(sorted_docs, write_partition, _WRITE_RESULT_SCHEMA), scratch
        )
        files = with_running_total(files, [], ["task", "number"], "n_tokens", "end")
        manifest = files.select(
            "file",
            (F.col("end") - F.col("n_tokens")).alias("start"),
            "n_tokens",
            "n_documents",
        )
        manifest.write.parquet((folder / "manifest").path)


def read_manifest(folder: Folder) -> DataFrame:
    """Read a token folder's manifest: each ``file`` with its global ``start``, ``n_tokens`` and ``n_documents``."""
    return folder.spark.read.parquet((folder / "manifest").path)


def read_tokens(folder: Folder) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` (little-endian uint32)."""
    num_partitions = int(folder.spark.conf.get("spark.sql.shuffle.partitions"))
    files = read_manifest(folder).repartition(num_partitions, "file")
    return map_batches(
        files,
        partial(_read_files, folder.uri()),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def lookup_tokens(folder: Folder, positions: DataFrame) -> DataFrame:
    """Look up the ``token`` at each global ``position``. Null and out-of-range positions are dropped."""
    start = F.col("start")
    position = F.col("position")
    last_position = start + F.col("n_tokens") - 1
    range_bins = F.sequence(
        F.floor(start / _TOKENS_PER_RANGE), F.floor(last_position / _TOKENS_PER_RANGE)
    )
    files = read_manifest(folder).withColumn("stretch", F.explode(range_bins))
    lookups = positions.select(
        position.cast("long"), F.floor(position / _TOKENS_PER_RANGE).alias("stretch")
    )
    lookups = (
        lookups.join(files, "stretch")
        .where(position.between(start, last_position))
        .sortWithinPartitions(position)
    )
    return map_batches(
        lookups,
        partial(_lookup_token_batches, folder.uri()),
        "position long, token long",
    )


def _write_files(
    uri: str, tokenizer: Broadcast, end_id: int | None, size: int, batches: Iterator
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    for file_index, chunks in groupby(
        _encode_batches(tokenizer, end_id, size, batches), itemgetter(0)
    ):
        _, *columns = zip(*chunks, strict=True)
        doc_ids, token_ids, counts = map(np.concatenate, columns)
        filename = f"{partition_id:06}-{file_index:05}-{uuid.uuid4().hex}.dac"
        filesystem, path = _resolve_filesystem(f"{uri}/{filename}")
        with filesystem.open_output_stream(path) as sink:
            sink.write(TokenFile.pack(doc_ids, token_ids, counts_to_offsets(counts)))
        yield {
            "task": [partition_id],
            "number": [file_index],
            "file": [filename],
            "n_documents": [len(counts)],
            "n_tokens": [len(token_ids)],
        }


def _encode_batches(
    tokenizer: Broadcast, end_id: int | None, tokens_per_file: int, batches: Iterator
) -> Iterator[tuple]:
    """Yield (file index, document ids, token ids, per-document token counts) for each chunk of documents."""
    (cache, separators), total_tokens = _get_cached_encoder(tokenizer.value), 0
    for batch in split_batches_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
        words = split_words(batch["text"], separators)
        token_ids, offsets = add_boundary_tokens(
            *cache.encode(words.strings(), words.offsets), None, end_id
        )
        token_ids = token_ids.astype(np.min_scalar_type(token_ids.max(initial=0)))
        file_indices = (total_tokens + offsets[:-1]) // tokens_per_file
        file_bounds = run_offsets(file_indices)
        total_tokens = total_tokens + len(token_ids)
        for start, end in zip(file_bounds[:-1], file_bounds[1:], strict=True):
            doc_ids = batch["doc_id"][start:end].drop_null().to_numpy()
            chunk_offsets = offsets[start : end + 1]
            yield int(file_indices[start]), doc_ids.copy(), token_ids[
                chunk_offsets[0] : chunk_offsets[-1]
            ], np.diff(chunk_offsets)


def _lookup_token_batches(uri: str, batches: Iterator) -> Iterator[Columns]:
    open_file = lru_cache(1)(TokenFile.open)
    for batch in batches:
        positions = batch["position"].to_numpy()
        file_starts = batch["start"].to_numpy()
        file_bounds = run_offsets(file_starts)
        for start, end in zip(file_bounds[:-1], file_bounds[1:], strict=True):
            file = open_file(f"{uri}/{batch['file'][start]}")
            yield {
                "position": positions[start:end],
                "token": file.at(positions[start:end] - file_starts[start]),
            }


def _read_files(uri: str, batches: Iterator) -> Iterator[Columns]:
    for manifest_row in (row for batch in batches for row in batch.to_pylist()):
        file = TokenFile.open(f"{uri}/{manifest_row['file']}")
        null_ids = pa.nulls(manifest_row["n_documents"] - len(file.doc_ids), pa.int64())
        doc_ids = pa.concat_arrays([pa.array(file.doc_ids), null_ids])
        batch_bounds = run_offsets(file.offsets[1:] // _TOKENS_PER_BATCH)
        for start, end in zip(batch_bounds[:-1], batch_bounds[1:], strict=True):
            offsets = file.offsets[start : end + 1]
            yield {
                "doc_id": doc_ids[start:end],
                "start": manifest_row["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary(
                    file.between(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }


@lru_cache(1)
def _get_cached_encoder(definition: str) -> tuple[FragmentCache, bytes]:
    """Return this worker's encoding cache for a tokenizer and the separator bytes to split texts on.

    Texts are split on whitespace only if the tokenizer ignores it.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts):
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_words(words):
        """Encode all words in one call, separated by a rare delimiter. This is much faster than one call per word."""
        (ids,) = encode([f" {_DELIMITER} ".join(["", *words, ""]).strip(" ")])
        ids = np.array(ids, np.uint32)
        delimiter_positions = np.flatnonzero(ids == delimiter_ids[0])
        if len(delimiter_positions) != len(words) + 1:
            return encode(words)
        return to_list_array(
            np.delete(ids, delimiter_positions),
            delimiter_positions - np.arange(len(delimiter_positions)),
        )

    (delimiter_ids,) = encode([_DELIMITER])
    per_word_ids = [token for ids in encode(_PROBE_TEXT.split()) for token in ids]
    ignores_whitespace = all(
        ids == per_word_ids
        for ids in encode([_PROBE_TEXT.replace(" ", chr(byte)) for byte in WHITE_SPACE])
    )
    has_whitespace_tokens = any(
        len(f".{token}.".split()) > 1
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if has_whitespace_tokens or not ignores_whitespace:
        return FragmentCache(encode), b""
    return (
        FragmentCache(encode_words if len(delimiter_ids) == 1 else encode),
        WHITE_SPACE,
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
