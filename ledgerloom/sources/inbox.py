"""Pending source files staged in two tables: one row per file, and one row per CSV record."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.feeds import AUDIT_COLUMNS, CODES, identify
from ledgerloom.functions import csv_text
from ledgerloom.runtime.folders import Folder
from ledgerloom.runtime.session import run_concurrently
from ledgerloom.sources.deliveries import DropFolder


@dataclass(frozen=True)
class Inbox:
    """``files`` has file_name, header_line and delivered_at; ``records`` has record_id, file_name and record_text."""

    files: DataFrame
    records: DataFrame

    @cached_property
    def file_names(self) -> list[str]:
        """Names of the pending files, ordered by delivery time."""
        return [
            name
            for _, name in sorted(
                self.files.select(F.unix_micros("delivered_at"), "file_name").collect()
            )
        ]

    def days_late(self) -> dict[str, int]:
        """Return the calendar days (UTC) between each daily file's load date and its delivery."""
        delivery_times = self.files.select(
            "file_name", F.unix_seconds("delivered_at")
        ).collect()
        files = (
            (identify(name), datetime.fromtimestamp(seconds, UTC).date())
            for name, seconds in delivery_times
        )
        return {
            file.name: (delivered_on - file.load_date).days
            for file, delivered_on in files
            if file and file.feed.daily
        }

    def export(self, folder: Folder, names: Iterable[str]) -> DropFolder:
        """Export the named files, a subset of ``file_names``, as CSV to a new folder.

        Records are range-partitioned, so a large file is written by many tasks as ordered parts. Each file gets a
        control count, because its content alone cannot distinguish an unclosed quote from a multiline field.
        """
        is_selected = F.col("file_name").isin(list(names))
        headers_df = self.files.select(
            "file_name", F.col("header_line").alias("record_text")
        )
        lines_df = headers_df.unionByName(self.records, allowMissingColumns=True).where(
            is_selected
        )
        sort_cols = ("file_name", F.col("record_id").asc_nulls_first())
        sorted_df = (
            lines_df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .select("file_name", "record_text")
        )
        write_files = partial(
            sorted_df.write.partitionBy("file_name").text, folder.path, lineSep="\n"
        )
        counts_df = (
            self.records.where(is_selected & ~csv_text.is_blank(F.col("record_text")))
            .groupBy("file_name")
            .count()
        )
        counts = dict(
            run_concurrently(folder.spark, [write_files, counts_df.collect])[1]
        )
        drop_folder = DropFolder(folder)
        count_writers = [
            partial(drop_folder.write_control_count, name, counts.get(name, 0))
            for name in drop_folder.names()
        ]
        run_concurrently(folder.spark, count_writers)
        return drop_folder

    def code_list(self) -> DataFrame | None:
        """Parse the pending code list's source columns without ingesting it. Return None if missing or malformed."""
        is_code_list = F.col("file_name") == CODES.file_name()
        is_crlf = F.col("header_line").endswith("\r")
        header_line = csv_text.strip_carriage_return(F.col("header_line"))
        code_file_df = self.files.where(
            is_code_list & ~csv_text.has_unclosed_quote(header_line)
        )
        header = code_file_df.select(
            csv_text.parse_fields(header_line).alias("names"), is_crlf.alias("windows")
        ).first()
        if header is None or set(header.names) & set(AUDIT_COLUMNS):
            return None

        text = (
            csv_text.strip_carriage_return(F.col("record_text"))
            if header.windows
            else F.col("record_text")
        )
        records_df = self.records.where(is_code_list & ~csv_text.is_blank(text))
        records_df = records_df.withColumn("fields", csv_text.parse_fields(text))
        if not records_df.where(
            csv_text.has_unclosed_quote(text) | (F.size("fields") > len(header.names))
        ).isEmpty():
            return None
        null_string = F.lit(None).cast("string")
        return records_df.select(
            *(
                (
                    csv_text.field_at("fields", header.names.index(name))
                    if name in header.names
                    else null_string
                ).alias(name)
                for name in CODES.columns
            )
        )
