"""Read CSV files of any size in parallel, as text, with the exact position of every record.

Spark's CSV reader cannot do this: quoted line breaks need ``multiLine``, which reads a whole file in one task,
and it reports neither record numbers nor unclosed quotes. Files are therefore read as splittable text instead:

1. A split may start inside or outside a quoted field. One pass over its lines computes the state for both cases.
2. One summary row per split, processed in file order, resolves which case applies and the split's record offset.
3. Single-line records are then complete; only the lines of multiline records are shuffled for reassembly.

Each file is distributed across tasks by split, and only per-split and per-file summary rows are collected.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.feeds import ROW_NUMBER
from ledgerloom.functions import csv_text
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.runtime.frames import create_local_df
from ledgerloom.sources.deliveries import Delivery

_SPLIT_KEY = ["file", "part", "block"]
_START_STATES = ("outside", "inside")
_QUOTE_STATE_FIELDS = {
    "open": "boolean",
    "continues": "boolean",
    "ended": "bigint",
    "returns": "bigint",
}


@dataclass(frozen=True)
class CsvProfile:
    """The header, record count and validity of a CSV file.

    A file is malformed if it has no header, a record with more fields than the header, an unclosed quote, invalid
    UTF-8, or a record count that differs from the sender's control count.
    """

    header: tuple[str, ...] = ()
    rows: int = 0
    malformed: bool = True


class CsvScan:
    """The files opened by :func:`scan_csv`, with profiles keyed by file name and records parsed on demand."""

    def __init__(self, deliveries: Sequence[Delivery], lines: DataFrame):
        self._names = [delivery.name for delivery in deliveries]
        self._lines = lines
        self.profiles = dict.fromkeys(self._names, CsvProfile()) | self._profile(
            deliveries
        )

    def rows(self, file_names: Sequence[str], columns: Sequence[str]) -> DataFrame:
        """Parse well-formed files that share a schema into row number, fields named by ``columns``, and file name."""
        file_indexes = [self._names.index(name) for name in file_names]
        records = _assemble_records(
            self._lines.where(F.col("file").isin(file_indexes) & (F.col("record") > 0))
        )
        return records.withColumn(
            "fields", csv_text.parse_fields(F.col("text"))
        ).select(
            F.col("record").alias(ROW_NUMBER),
            *(
                csv_text.field_at("fields", index).alias(column)
                for index, column in enumerate(columns)
            ),
            F.get(F.lit(self._names), "file").alias("_source_file"),
        )

    def _profile(self, deliveries: Sequence[Delivery]) -> dict[str, CsvProfile]:
        stats_by_file, profiles = defaultdict(list), {}
        for stats_row in _compute_file_stats(self._lines).collect():
            stats_by_file[stats_row.file].append(stats_row)
        for file_index, file_stats in stats_by_file.items():
            row_count = max(stats.rows for stats in file_stats)
            control_count = deliveries[file_index].records
            has_valid_quoting = (
                all(stats.closed_cleanly for stats in file_stats)
                if control_count is None
                else row_count == control_count
            )
            if has_valid_quoting and all(stats.intact for stats in file_stats):
                header = next(
                    (stats.header for stats in file_stats if stats.header), None
                ) or self._long_header(file_index)
                has_extra_fields = any(
                    stats.width > len(header) for stats in file_stats
                )
                profiles[self._names[file_index]] = CsvProfile(
                    tuple(header), row_count, has_extra_fields
                )
        return profiles

    def _long_header(self, file_index: int) -> list[str]:
        """Parse the column names of a multiline header."""
        header_df = _assemble_records(
            self._lines.where((F.col("file") == file_index) & (F.col("record") == 0))
        )
        return header_df.select(csv_text.parse_fields(F.col("text"))).first()[0]


@contextmanager
def scan_csv(spark: SparkSession, deliveries: Sequence[Delivery]) -> Iterator[CsvScan]:
    """Yield a :class:`CsvScan` over the files, reading each file once.

    The lines stay persisted until the context exits. This also pins the split boundaries: a lost executor's
    partitions are reread at the same offsets, even if the cluster has been resized.
    """
    lines = _read_lines(spark, deliveries).persist()
    try:
        yield CsvScan(
            deliveries, _assign_record_numbers(lines, _resolve_split_states(lines))
        )
    finally:
        lines.unpersist()


def _read_lines(spark: SparkSession, deliveries: Sequence[Delivery]) -> DataFrame:
    """Read each line with its split key (file, part, block), an increasing position in the split, and its quote state."""
    parts = [
        (file_index, part_index, path)
        for file_index, delivery in enumerate(deliveries)
        for part_index, path in enumerate(delivery.parts)
    ]
    # Spark reports a path as a full URI; its last two segments are enough to identify a part.
    part_lookup = create_local_df(
        spark,
        [
            (file_index, part_index, "/".join(path.split("/")[-2:]))
            for file_index, part_index, path in parts
        ],
        "file int, part int, path_end string",
    )
    path_suffix = F.substring_index("_metadata.file_path", "/", -2)
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for _, _, path in parts]
    lines = spark.read.text(
        escaped_paths, lineSep="\n", recursiveFileLookup=True
    ).select(
        F.when(
            path_suffix.contains("%"),
            F.url_decode(F.replace(path_suffix, F.lit("+"), F.lit("%2B"))),
        )
        .otherwise(path_suffix)
        .alias("path_end"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("text"),
    )
    return (
        _with_quote_state(lines)
        .join(broadcast_if_small(part_lookup, len(parts)), "path_end")
        .drop("path_end")
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add four quote state columns for each possible start state of a split (outside or inside quotes).

    ``open``: the line ends inside quotes. ``continues``: it starts inside quotes. ``ended``: the running count of
    completed records. ``returns``: how many of those hold only a carriage return, and so are blank in a CRLF file.

    A line preserves the quote state, toggles it, or sets it unconditionally. The state after a line is therefore the
    last state set (or the split's start state), inverted once per toggle since then. A window function would have to
    shuffle and sort every line to track this. An Arrow UDF tracks it in scan order instead, and receives only a few
    flags per line, never the text.
    """
    state_columns = {
        f"{name}_if_{start_state}": data_type
        for start_state in _START_STATES
        for name, data_type in _QUOTE_STATE_FIELDS.items()
    }

    def advance_state(state, opens_quote, stays_open, is_blank, is_bare_cr):
        starts_inside, _, record_count, bare_cr_count = state
        toggled = np.logical_xor.accumulate(opens_quote & ~stays_open)
        last_set_index = np.maximum.accumulate(
            np.where(opens_quote == stays_open, np.arange(len(opens_quote)), -1)
        )
        is_open = (
            np.append(opens_quote ^ toggled, starts_inside)[last_set_index] ^ toggled
        )
        record_count = record_count + np.cumsum(~is_open & ~is_blank)
        bare_cr_count = bare_cr_count + np.cumsum(~is_open & is_bare_cr)
        return (
            is_open,
            np.append(starts_inside, is_open[:-1]),
            record_count,
            bare_cr_count,
        )

    def track_quote_state(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        states_by_split = {}
        for batch in batches:
            fields = [field.to_numpy(zero_copy_only=False) for field in batch.flatten()]
            split_keys, flags, chunks = np.column_stack(fields[:2]), fields[2:], []
            for row_indexes in np.split(
                np.arange(len(batch)),
                np.flatnonzero(np.diff(split_keys, axis=0).any(axis=1)) + 1,
            ):
                split_key = tuple(split_keys[row_indexes[0]])
                previous_states = states_by_split.get(
                    split_key, [(False, False, 0, 0), (True, True, 0, 0)]
                )
                line_states = [
                    advance_state(state, *(flag[row_indexes] for flag in flags))
                    for state in previous_states
                ]
                states_by_split = {
                    split_key: [
                        [values[-1] for values in state_arrays]
                        for state_arrays in line_states
                    ]
                }
                chunks.append([*line_states[0], *line_states[1]])
            yield pa.StructArray.from_arrays(
                [np.concatenate(column) for column in zip(*chunks)], list(state_columns)
            )

    text = F.col("text")
    stays_open = ~text.contains('"') | csv_text.has_unclosed_quote(
        F.concat(F.lit('"'), text)
    )
    split_columns = (F.xxhash64("path_end"), "block")
    line_flags = F.struct(
        *split_columns,
        csv_text.has_unclosed_quote(text),
        stays_open,
        csv_text.is_blank(text),
        _is_bare_carriage_return(),
    )
    # The result depends on preceding lines, so mark the UDF nondeterministic to prevent filter pushdown past it.
    quote_state_udf = F.arrow_udf(
        track_quote_state, ", ".join(map(" ".join, state_columns.items()))
    ).asNondeterministic()
    return lines.withColumn("traced", quote_state_udf(line_flags)).select(
        *lines.columns, "traced.*"
    )


def _is_bare_carriage_return() -> Column:
    return F.ltrim("text") == "\r"


def _select_by_start_state(field_name: str) -> Column:
    """Select the variant of a quote state field that matches the split's actual start state."""
    return F.when(F.col("starts_inside"), F.col(f"{field_name}_if_inside")).otherwise(
        F.col(f"{field_name}_if_outside")
    )


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Return one row per split: whether it starts inside quotes, and how many records of its file end before it.

    ``windows`` is true if the file's header ends in CRLF. Only then is a carriage return part of the line terminator.
    """

    def summarize_split(start_state: str) -> Column:
        is_open, record_count, bare_cr_count = (
            F.col(f"{name}_if_{start_state}") for name in ("open", "ended", "returns")
        )
        first_record_is_crlf = F.min_by(
            F.col("text").endswith("\r"), F.when(record_count > 0, F.col("position"))
        )
        return F.struct(
            F.max_by(is_open, "position"),
            F.max(record_count),
            F.max(bare_cr_count),
            first_record_is_crlf,
        ).alias(start_state)

    summaries = lines.groupBy(*_SPLIT_KEY).agg(*map(summarize_split, _START_STATES))
    split_states = []
    for _, splits in groupby(sorted(summaries.collect()), key=lambda split: split.file):
        starts_inside = False
        record_offset = 0
        is_crlf = None
        for split in splits:
            ends_inside, record_count, bare_cr_count, first_record_is_crlf = (
                split.inside if starts_inside else split.outside
            )
            is_crlf = first_record_is_crlf if is_crlf is None else is_crlf
            split_states.append(
                (
                    split.file,
                    split.part,
                    split.block,
                    starts_inside,
                    record_offset,
                    bool(is_crlf),
                )
            )
            starts_inside = ends_inside
            record_offset = (
                record_offset + record_count - (bare_cr_count if is_crlf else 0)
            )
    schema = "file int, part int, block bigint, starts_inside boolean, ended_before bigint, windows boolean"
    return broadcast_if_small(
        create_local_df(lines.sparkSession, split_states, schema), len(split_states)
    )


def _assign_record_numbers(lines: DataFrame, split_states: DataFrame) -> DataFrame:
    """Add each line's record number and drop blank lines between records. The header is record 0."""
    text = F.col("text")
    is_open = _select_by_start_state("open")
    is_crlf = F.col("windows")
    record_count = (
        F.col("ended_before")
        + _select_by_start_state("ended")
        - F.when(is_crlf, _select_by_start_state("returns")).otherwise(0)
    )
    return (
        lines.join(split_states, _SPLIT_KEY)
        .where(
            is_open
            | ~(csv_text.is_blank(text) | (is_crlf & _is_bare_carriage_return()))
        )
        .select(
            *_SPLIT_KEY,
            "position",
            (record_count - (~is_open).cast("int")).alias("record"),
            _select_by_start_state("continues").alias("continues"),
            is_open.alias("is_open"),
            F.when(is_crlf & ~is_open, csv_text.strip_carriage_return(text))
            .otherwise(text)
            .alias("text"),
        )
    )


def _is_fragment() -> Column:
    return F.col("continues") | F.col("is_open")


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Return the full text of each record, concatenating the lines of multiline records."""
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("part", "block", "position", "text"))
    )
    multiline_records = (
        lines.where(_is_fragment())
        .groupBy("file", "record")
        .agg(F.array_join(sorted_lines.text, "\n").alias("text"))
    )
    return (
        lines.where(~_is_fragment())
        .select("file", "record", "text")
        .unionByName(multiline_records)
    )


def _compute_file_stats(lines: DataFrame) -> DataFrame:
    """Compute the last record number, maximum field count and validity flags for each file's header and body.

    A missing quote merges everything up to the next quote into one record, possibly most of the file, so multiline
    records are measured line by line rather than assembled. Without a control count, ``closed_cleanly`` is the only
    way to detect this: text directly after a closing quote suggests that the quote actually opened a later field.
    """
    text = F.col("text")
    single_line_stats = lines.where(~_is_fragment()).select(
        "file",
        "record",
        csv_text.count_fields(text).alias("width"),
        F.is_valid_utf8(text).alias("intact"),
        F.when(F.col("record") == 0, text).alias("header"),
    )
    balanced_text = F.concat_ws(
        "", F.when(F.col("continues"), '"'), text, F.when(F.col("is_open"), '"')
    )
    multiline_stats = (
        lines.where(_is_fragment())
        .groupBy("file", "record")
        .agg(
            (F.sum(csv_text.count_fields(balanced_text) - 1) + 1).alias("width"),
            (F.bool_and(F.is_valid_utf8(text)) & ~F.bool_and("is_open")).alias(
                "intact"
            ),
            F.bool_and(csv_text.has_well_formed_quotes(balanced_text)).alias(
                "closed_cleanly"
            ),
        )
    )
    return (
        single_line_stats.unionByName(multiline_stats, allowMissingColumns=True)
        .groupBy("file", "header")
        .agg(
            F.max("record").alias("rows"),
            F.max("width").alias("width"),
            F.bool_and("intact").alias("intact"),
            (F.count_if(~F.col("closed_cleanly")) == 0).alias("closed_cleanly"),
        )
        .withColumn("header", csv_text.parse_fields(F.col("header")))
    )
