"""Ingest CSV files into Bronze, storing every record as strings with source and ingestion-time audit columns."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict
from datetime import date, timedelta
from enum import StrEnum
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.feeds import (
    ACCOUNTS,
    AUDIT_COLUMNS,
    CODES,
    DAILY_FEEDS,
    FEEDS,
    LOAD_DATE,
    TRANSACTIONS,
    Feed,
    FeedFile,
    identify,
)
from ledgerloom.functions.casts import file_date
from ledgerloom.plans.run import Run, RunLogEntry, logged_step, now
from ledgerloom.quality.checks import check_row_counts, raise_on_failures
from ledgerloom.runtime.folders import Folder
from ledgerloom.runtime.session import run_concurrently
from ledgerloom.runtime.workspace import create_workspace
from ledgerloom.sources.bronze_table import Receipt, encode_column_names
from ledgerloom.sources.csv_files import CsvProfile, CsvScan, scan_csv
from ledgerloom.sources.deliveries import Delivery, DropFolder
from ledgerloom.sources.lake import Lake


class IngestOutcome(StrEnum):
    """Ingestion status of a file. If several apply, the first one listed is reported."""

    IGNORED = "IGNORED"
    MISSING = "MISSING"
    MALFORMED = "MALFORMED"
    AUDIT_COLUMN = "AUDIT_COLUMN"
    ALREADY_LANDED = "ALREADY_LANDED"
    HELD_BACK = "HELD_BACK"
    LANDED = "LANDED"

    @property
    def in_bronze(self) -> bool:
        return self in (IngestOutcome.LANDED, IngestOutcome.ALREADY_LANDED)

    @property
    def unsound(self) -> bool:
        return self in (IngestOutcome.MALFORMED, IngestOutcome.AUDIT_COLUMN)


# Maps each rejection to the exception raised by single-file loads and the reason used in its message and the run log.
REJECTION_ERRORS = {
    IngestOutcome.MISSING: (FileNotFoundError, "is not in the drop folder"),
    IngestOutcome.IGNORED: (ValueError, "is not named like the file of any feed"),
    IngestOutcome.MALFORMED: (
        ValueError,
        "lacks a header, is not UTF-8, misses its control count, or has an open quote or too wide a record",
    ),
    IngestOutcome.AUDIT_COLUMN: (ValueError, "names an audit column in its header"),
    IngestOutcome.ALREADY_LANDED: (
        FileExistsError,
        "was landed before, and Bronze is write-once",
    ),
    IngestOutcome.HELD_BACK: (ValueError, "belongs with a file that was refused"),
}

INGEST_RESULT_SCHEMA = "file_name string, outcome string, rows_written bigint"

_BYTES_PER_LANDING = 1 << 40


class IngestResult(NamedTuple):
    """Result of attempting to ingest one file."""

    file_name: str
    outcome: IngestOutcome
    rows_written: int = 0


def load_transactions(lake: Lake, source: DropFolder, load_date: date, run: Run) -> int:
    """Ingest one day's transactions and return the row count. Raises if rejected; see ``REJECTION_ERRORS``."""
    return _load_file(lake, source, TRANSACTIONS.file_name(load_date), run)


def load_accounts(lake: Lake, source: DropFolder, load_date: date, run: Run) -> int:
    """Ingest one day's accounts and return the row count. Raises if rejected; see ``REJECTION_ERRORS``."""
    return _load_file(lake, source, ACCOUNTS.file_name(load_date), run)


def load_transaction_codes(lake: Lake, source: DropFolder, run: Run) -> int:
    """Ingest the code list and return the row count. Raises if rejected; see ``REJECTION_ERRORS``."""
    return _load_file(lake, source, CODES.file_name(), run)


def read_code_list(source: DropFolder) -> DataFrame:
    """Read the drop folder's code list for use as a correction, via a temporary lake because Bronze is write-once."""
    spark = source.folder.spark
    temp_lake = Lake(spark, create_workspace(spark, "code-list").path)
    load_transaction_codes(temp_lake, source, Run())
    return temp_lake.bronze[CODES].read()


def daily_file_names(start: date, end: date) -> list[str]:
    """Return the file names expected from both daily feeds from ``start`` to ``end``, inclusive."""
    days = (start + timedelta(offset) for offset in range((end - start).days + 1))
    return [feed.file_name(day) for day in days for feed in DAILY_FEEDS]


def ingest_files(
    lake: Lake,
    source: DropFolder,
    names: Iterable[str],
    run: Run,
    only_with: str | None = None,
) -> list[IngestResult]:
    """Ingest the named files into Bronze, then log and return the result for each.

    A rejected file writes no data and does not affect the others, unless it is the file named by ``only_with``,
    in which case the others are marked HELD_BACK. A file whose previous ingestion was interrupted is ingested again.

    Files are read in batches of about ``_BYTES_PER_LANDING`` bytes, oldest first. Batching limits cluster resource
    usage and the work lost to an interruption, and does not affect any outcome.
    """
    started_at, names = now(), sorted(set(names))
    outcomes = {
        name: IngestOutcome.MISSING if identify(name) else IngestOutcome.IGNORED
        for name in names
    }
    rows_written = {}
    for deliveries in _group_deliveries(
        source, [name for name in names if name in source and identify(name)], only_with
    ):
        with scan_csv(lake.spark, deliveries) as scan:
            outcomes |= _classify_files(lake, scan.profiles)
            accepted = [
                name
                for name in sorted(scan.profiles)
                if outcomes[name] is IngestOutcome.LANDED
            ]
            if only_with and not outcomes[only_with].in_bronze:
                outcomes |= dict.fromkeys(accepted, IngestOutcome.HELD_BACK)
            elif accepted:
                with logged_step(lake, run, "bronze_write", "BRONZE") as step:
                    rows_written |= _write_files(lake, scan, accepted, run)
                    step.records_written = sum(rows_written[name] for name in accepted)

    results = [
        IngestResult(name, outcomes[name], rows_written.get(name, 0)) for name in names
    ]
    log_entries = (
        RunLogEntry(
            run.run_id,
            name,
            "BRONZE",
            outcome,
            row_count,
            started_at,
            error_message=_rejection_message(name, outcome),
        )
        for name, outcome, row_count in results
    )
    lake.run_log.append(*map(asdict, log_entries))
    return results


def verify_ingested_row_counts(
    lake: Lake, feed: Feed, load_dates: Sequence[date | None]
) -> None:
    """Verify that the Bronze row counts for ``load_dates`` still match their ingestion receipts."""
    table = lake.bronze[feed]
    if receipts := [table.receipt(day) for day in load_dates]:
        expected_counts = {receipt.file_name: receipt.rows for receipt in receipts}
        raise_on_failures(
            check_row_counts(table.read_landed(load_dates), expected_counts)
        )


def _group_deliveries(
    source: DropFolder, names: Iterable[str], priority_name: str | None
) -> Iterable[list[Delivery]]:
    def sort_key(file: FeedFile) -> tuple:
        return (
            file.name != priority_name,
            file.load_date or date.min,
            FEEDS.index(file.feed),
        )

    groups, total_bytes = defaultdict(list), 0
    for delivery in (
        source.delivery(file.name)
        for file in sorted(map(identify, names), key=sort_key)
    ):
        groups[total_bytes // _BYTES_PER_LANDING].append(delivery)
        total_bytes += delivery.size
    return groups.values()


def _load_file(lake: Lake, source: DropFolder, name: str, run: Run) -> int:
    (result,) = ingest_files(lake, source, [name], run)
    if result.outcome in REJECTION_ERRORS:
        raise REJECTION_ERRORS[result.outcome][0](
            _rejection_message(name, result.outcome)
        )
    return result.rows_written


def _rejection_message(name: str, outcome: IngestOutcome) -> str:
    return (
        f"{name} {REJECTION_ERRORS[outcome][1]}" if outcome in REJECTION_ERRORS else ""
    )


def _classify_files(
    lake: Lake, profiles: Mapping[str, CsvProfile]
) -> dict[str, IngestOutcome]:
    """Return the outcome for each scanned file. Here LANDED means the file is eligible to be written."""
    already_ingested = set()
    for feed, table in lake.bronze.items():
        already_ingested |= table.already_landed(
            name for name in profiles if identify(name).feed is feed
        )

    def classify(name: str, profile: CsvProfile) -> IngestOutcome:
        if profile.malformed:
            return IngestOutcome.MALFORMED
        if set(profile.header) & set(AUDIT_COLUMNS):
            return IngestOutcome.AUDIT_COLUMN
        return (
            IngestOutcome.ALREADY_LANDED
            if name in already_ingested
            else IngestOutcome.LANDED
        )

    return {name: classify(name, profile) for name, profile in profiles.items()}


def _write_files(
    lake: Lake, scan: CsvScan, names: Sequence[str], run: Run
) -> dict[str, int]:
    """Stage the files with one write per feed and header, verify the row counts, then promote each folder."""
    files = [identify(name) for name in names]
    files_by_schema = defaultdict(list)
    for file in files:
        files_by_schema[file.feed, scan.profiles[file.name].header].append(file)
    rows_read = {name: scan.profiles[name].rows for name in names}

    with (lake.root / "bronze").scratch() as staging:
        writes = [
            (staging.unique("layout-"), group) for group in files_by_schema.values()
        ]
        run_concurrently(
            lake.spark,
            [
                partial(_stage_files, scan, group, folder, run)
                for folder, group in writes
            ],
        )
        reader = lake.spark.read.schema("_source_file string").option(
            "recursiveFileLookup", True
        )
        raise_on_failures(
            check_row_counts(
                reader.parquet(*(folder.path for folder, _ in writes)), rows_read
            )
        )
        staged_folders = {
            file: _staging_folder_for(folder, file)
            for folder, group in writes
            for file in group
        }
        # Names are sorted, so a streaming reader of the table never sees a later date before an earlier one.
        for file in files:
            lake.bronze[file.feed].promote(
                staged_folders[file], file.load_date, lake.unfinished_landings
            )
    return rows_read


def _stage_files(
    scan: CsvScan, files: Sequence[FeedFile], folder: Folder, run: Run
) -> None:
    """Stage files that share a feed and header, using the header as the schema, and write a receipt for each."""
    header = scan.profiles[files[0].name].header
    df = scan.rows([file.name for file in files], encode_column_names(header))
    df = df.withColumns(
        {"_ingested_at": F.lit(run.started_at), "_run_id": F.lit(run.run_id)}
    )
    if files[0].feed.daily:
        df.withColumn(LOAD_DATE, file_date("_source_file")).write.partitionBy(
            LOAD_DATE
        ).parquet(folder.path)
    else:
        df.write.parquet(folder.path)

    def write_receipt(file: FeedFile) -> None:
        Receipt(
            file.name, list(header), scan.profiles[file.name].rows, run.run_id
        ).write_to(_staging_folder_for(folder, file))

    run_concurrently(folder.spark, [partial(write_receipt, file) for file in files])


def _staging_folder_for(output_folder: Folder, file: FeedFile) -> Folder:
    return (
        output_folder / f"{LOAD_DATE}={file.load_date}"
        if file.feed.daily
        else output_folder
    )
