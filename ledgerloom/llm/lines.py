"""Line-level deduplication across documents, for boilerplate such as menus, footers and licence notices."""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import Columns, map_texts
from ledgerloom.llm.bloom import SeenTwice
from ledgerloom.llm.documents import (
    DOCUMENT_KEY,
    select_docs_with_id,
    bind_once,
    text_or_empty,
    join_document_result,
)
from ledgerloom.llm.kernels.ragged import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from ledgerloom.llm.kernels.words import WHITE_SPACE
from ledgerloom.operators.joins import MAX_BROADCAST_BYTES, join_group_values
from ledgerloom.runtime.folders import Folder
from ledgerloom.runtime.workspace import materialize, get_shared_folder

_LINES_SCHEMA = "doc_id long, variant int, number int, key string"


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 10, max_filter_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Remove from ``text`` every line whose key also occurs in a document with a smaller ``doc_id``.

    Text is split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased; keys
    shorter than ``min_chars`` code points are ignored. Adds ``n_lines`` (before removal), ``n_dropped`` and
    ``dropped_lines`` (zero-based line numbers). Null text is treated as one empty line. Rows with a null id are
    excluded from deduplication, and rows that share an id are not deduplicated against each other.

    Bloom filters select the candidate duplicate keys, so only those are shuffled and compared as strings. A filter
    of up to ``max_filter_bytes`` is broadcast. A larger one stays partitioned, and the hashes are shuffled to it.
    """
    with get_shared_folder(docs.sparkSession).scratch() as scratch:
        candidates = materialize(
            _find_candidate_lines(
                select_docs_with_id(docs), min_chars, max_filter_bytes, scratch
            ),
            scratch,
        )
        id_ranges = candidates.groupBy("key").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        duplicates = join_group_values(
            candidates, id_ranges.where("first < last"), ["key"]
        ).where("doc_id > first")
        duplicates = materialize(
            duplicates.groupBy(*DOCUMENT_KEY).agg(
                F.sort_array(F.collect_set("number")).alias("dropped_lines")
            )
        )

    def rebuild_text(all_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), dropped_lines
        )
        return F.array_join(F.transform(retained_indices, lambda i: all_lines[i]), "\n")

    lines = F.split(text_or_empty(), "\n")
    dropped_lines = F.coalesce("dropped_lines", F.array().cast("array<int>"))
    return join_document_result(docs, duplicates, "dropped_lines").withColumns(
        {
            "text": F.when(
                F.size(dropped_lines) > 0, bind_once(lines, rebuild_text)
            ).otherwise(text_or_empty()),
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.size(dropped_lines).cast("long"),
            "dropped_lines": dropped_lines,
        }
    )


def _find_candidate_lines(
    texts: DataFrame, min_chars: int, max_filter_bytes: int, scratch: Folder
) -> DataFrame:
    """Return the lines, with their keys, that the Bloom filters flag as possible duplicates."""
    extract_keys = partial(
        map_texts,
        function=partial(_extract_line_keys, min_chars=min_chars),
        schema=_LINES_SCHEMA,
    )
    hash_col = F.col("hash")
    keys = extract_keys(texts).withColumn("hash", F.xxhash64("key"))
    hashes = materialize(keys.drop("key"), scratch)
    bloom_filter = SeenTwice.of(hashes, hash_col, hashes.count())
    if bloom_filter.size_in_bytes <= max_filter_bytes:
        return bloom_filter.suspects(keys, hash_col, broadcast=True).drop("hash")
    candidates = bloom_filter.suspects(hashes, hash_col, broadcast=False)
    return extract_keys(
        texts.join(
            candidates.groupBy(*DOCUMENT_KEY).agg(
                F.collect_set("number").alias("wanted")
            ),
            list(DOCUMENT_KEY),
        )
    )


def _extract_line_keys(batch: pa.RecordBatch, min_chars: int) -> Columns:
    """Extract line keys of at least ``min_chars``, limited to the line numbers in the ``wanted`` column if present."""
    lines = pc.split_pattern(pc.fill_null(batch["text"], ""), "\n")
    counts = lines.value_lengths().to_numpy()
    lines = lines.flatten()
    row_indices, line_numbers = parent_indices(counts), concat_ranges(0, counts)
    if "wanted" in batch.column_names:
        row_indices, line_numbers = (
            parent_indices(batch["wanted"].value_lengths().to_numpy()),
            batch["wanted"].flatten().to_numpy(),
        )
        lines = lines.take(counts_to_offsets(counts)[row_indices] + line_numbers)
    keys = pc.ascii_lower(pc.ascii_trim(lines, WHITE_SPACE.decode()))
    is_long_enough = pc.utf8_length(keys).to_numpy() >= min_chars
    doc_key_columns = {
        name: batch[name].take(row_indices[is_long_enough]) for name in DOCUMENT_KEY
    }
    return doc_key_columns | {
        "number": line_numbers[is_long_enough],
        "key": keys.filter(is_long_enough),
    }
