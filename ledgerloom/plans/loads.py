"""End-to-end loads: backfills, the nightly load, late-arriving files, replays, and rollbacks of bad ingestion runs.

Each load derives its remaining work from the state of the lake and updates the watermark last, so a load that was
interrupted at any point can be resumed by rerunning it.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.feeds import (
    ACCOUNTS,
    CODES,
    FEEDS,
    LOAD_DATE,
    TRANSACTIONS,
    Feed,
    FeedFile,
    identify,
)
from ledgerloom.plans import bronze, gold, silver
from ledgerloom.plans.run import Run, enforce_checks, logged_step
from ledgerloom.quality.checks import CheckResult
from ledgerloom.runtime.frames import collect_distinct_dates
from ledgerloom.runtime.session import run_concurrently
from ledgerloom.sources.deliveries import DropFolder
from ledgerloom.sources.lake import Lake


def backfill(
    lake: Lake, source: DropFolder, start: date, end: date, run: Run
) -> list[bronze.IngestResult]:
    """Load the files dated from ``start`` to ``end``, inclusive, through Bronze, Silver and Gold.

    Each layer batches many dates per scan and write, with the same result as loading day by day.
    """
    results = ingest_date_range(lake, source, start, end, run)
    catch_up_silver(lake, start, end, run)
    gold.refresh_marts(lake, run)
    lake.set_watermark(max(end, lake.watermark() or end), run.run_id)
    return results


def load_next_date(lake: Lake, source: DropFolder, run: Run) -> date | None:
    """Process and return the earliest date after the watermark that has a valid transactions file.

    Also ingests that date's accounts file if it is valid, and the code list if the lake has none yet.
    After a watermark reset, previously processed dates are picked up again and rebuilt from Bronze.
    """

    def try_ingest(day: date) -> bool:
        transactions_file = TRANSACTIONS.file_name(day)
        results = _ingest_new_files(
            lake,
            source,
            _required_file_names(lake, day, day),
            run,
            only_with=transactions_file,
        )
        return any(
            name == transactions_file and outcome.in_bronze
            for name, outcome, _ in results
        )

    watermark = lake.watermark() or date.min
    reprocess_dates = lake.dates_to_redo()
    delivered_dates = {
        file.load_date
        for file in _list_daily_files(source)
        if file.feed is TRANSACTIONS
    }
    for day in sorted(
        day for day in delivered_dates | reprocess_dates if day > watermark
    ):
        if day in reprocess_dates or try_ingest(day):
            catch_up_silver(lake, day, day, run)
            gold.refresh_marts(lake, run)
            lake.set_watermark(day, run.run_id)
            return day
    return None


def load_pending_files(
    lake: Lake, source: DropFolder, run: Run
) -> list[bronze.IngestResult]:
    """Load all pending daily files through all layers and advance the watermark to the latest transactions load date."""
    results = _load_files(lake, source, date.max, run)
    if load_dates := lake.silver_transactions.partitions():
        lake.set_watermark(max(*load_dates, lake.watermark() or date.min), run.run_id)
    return results


def catch_up_late_files(
    lake: Lake, source: DropFolder, run: Run
) -> list[bronze.IngestResult]:
    """Load daily files dated on or before the watermark through all layers, leaving the watermark unchanged."""
    return _load_files(lake, source, lake.watermark(), run) if lake.watermark() else []


def roll_back_runs(lake: Lake, run_ids: Iterable[str], run: Run) -> list[date]:
    """Permanently remove the transactions and account rows ingested by ``run_ids`` from Silver and Gold.

    Bronze and the code list are unaffected. Returns the load dates from which facts were removed.
    """
    lake.withdraw(run_ids, run.run_id)
    facts_table = lake.silver_transactions
    is_rolled_back = F.col("_run_id").isin(lake.withdrawn_runs())
    if load_dates := sorted(
        collect_distinct_dates(facts_table.read().where(is_rolled_back), LOAD_DATE)
    ):
        # Filter Silver instead of rebuilding it, so each date keeps the code list it was originally built with.
        with logged_step(lake, run, "silver_transactions", "SILVER") as step:
            facts_table.overwrite_partitions(
                facts_table.read(load_dates).where(~is_rolled_back), load_dates
            )
            step.records_written = facts_table.read_last_write().count()
    if silver.is_account_history_stale(lake):
        silver.store_accounts(lake, run)
    gold.refresh_marts(lake, run)
    return load_dates


def reset_watermark(
    lake: Lake, load_date: date, run: Run, confirm: bool = False
) -> None:
    """Rewind the watermark so that later dates are rebuilt by the next load that covers them. No table is modified."""
    if not confirm:
        raise ValueError("resetting the watermark must be confirmed")
    if load_date > (lake.watermark() or date.min):
        raise ValueError(
            f"cannot reset the watermark forward to {load_date}: unprocessed dates would be skipped"
        )
    lake.set_watermark(
        load_date,
        run.run_id,
        redo_until=max(lake.silver_transactions.partitions(), default=None),
    )


def replay(lake: Lake, run: Run, codes_df: DataFrame | None = None) -> list[date]:
    """Rebuild facts from Bronze for all load dates after the watermark, refresh both marts, and return those dates.

    ``codes_df`` is an optional corrected code list. It replaces the Silver lookup and also applies to later loads.
    Facts for earlier dates are unchanged.
    """
    if codes_df is not None:
        audit_values = {
            "_source_file": CODES.file_name(),
            "_ingested_at": run.started_at,
            "_run_id": run.run_id,
        }
        lake.corrected_codes.overwrite(
            codes_df.select(
                *CODES.columns, *(F.lit(v).alias(k) for k, v in audit_values.items())
            )
        )
    if silver.is_code_lookup_stale(lake):
        silver.store_codes(lake, run)
    silver.validate_codes(lake, run)
    watermark = lake.watermark() or date.min
    load_dates = [
        day for day in lake.bronze[TRANSACTIONS].load_dates() if day > watermark
    ]
    if load_dates:
        silver.rebuild_facts(lake, load_dates, run)
        if silver.is_account_history_stale(lake):
            silver.store_accounts(lake, run)
        gold.refresh_marts(lake, run)
        lake.set_watermark(load_dates[-1], run.run_id)
    return load_dates


def adopt_bronze(lake: Lake, run: Run) -> None:
    """Bootstrap a lake from existing Bronze: build Silver without validation and set the watermark to its latest date."""
    writers = (silver.store_facts, silver.store_accounts, silver.store_codes)
    run_concurrently(lake.spark, [partial(writer, lake, run) for writer in writers])
    if load_dates := lake.silver_transactions.partitions():
        lake.set_watermark(max(load_dates), run.run_id)


def ingest_date_range(
    lake: Lake, source: DropFolder, start: date, end: date, run: Run
) -> list[bronze.IngestResult]:
    """Ingest the code list and the daily files for a date range, skipping any that are already in Bronze."""
    if start > end:
        raise ValueError(f"the range starts on {start}, after its end on {end}")
    return _ingest_new_files(lake, source, _required_file_names(lake, start, end), run)


def catch_up_silver(lake: Lake, start: date, end: date, run: Run) -> None:
    """Write the facts missing from Silver for a date range, and update the dimensions if Bronze has new files for them.

    The whole range is validated, so a date that failed a strict run cannot bypass validation on a rerun.
    """
    reprocess_dates = {day for day in lake.dates_to_redo() if day <= end}
    _update_silver(
        lake,
        lake.bronze[TRANSACTIONS].load_dates(start, end),
        reprocess_dates,
        run,
        silver.store_accounts,
    )


def _load_files(
    lake: Lake, source: DropFolder, until: date, run: Run
) -> list[bronze.IngestResult]:
    """Load the daily files dated up to ``until``, and resume any partially processed dates in that range."""
    results = _ingest_new_files(
        lake,
        source,
        [file.name for file in _list_daily_files(source) if file.load_date <= until],
        run,
    )
    ingested_files = [
        identify(name)
        for name, outcome, _ in results
        if outcome is bronze.IngestOutcome.LANDED
    ]
    rebuild_dates = {
        file.load_date for file in ingested_files if file.feed is TRANSACTIONS
    } | lake.dates_to_redo()
    unpublished_dates = set(
        lake.bronze[TRANSACTIONS].landed_dates()
    ) - gold.get_published_load_dates(lake)
    unpublished_dates, rebuild_dates = (
        {day for day in days if day <= until}
        for days in (unpublished_dates, rebuild_dates)
    )
    _update_silver(lake, unpublished_dates, rebuild_dates, run, silver.refresh_accounts)
    gold.refresh_marts(lake, run)
    return results


def _update_silver(
    lake: Lake,
    requested_dates: Collection[date],
    rebuild_dates: set[date],
    run: Run,
    update_accounts: Callable[[Lake, Run], int],
) -> None:
    """Write missing ``requested_dates``, all ``rebuild_dates`` and stale dimensions to Silver, then run validation."""
    facts_table = lake.silver_transactions
    dates_to_write = rebuild_dates | set(requested_dates) - facts_table.partitions()
    if silver.is_code_list_new(lake):
        # Facts written before the first code list arrived have no resolved codes, so rebuild all of them.
        dates_to_write |= facts_table.partitions()
    jobs = []
    if dates_to_write or not facts_table.exists():
        _verify_previous_ingests(lake, CODES, run, [None])
        _verify_previous_ingests(lake, TRANSACTIONS, run, dates_to_write)
        jobs.append(partial(silver.store_facts, lake, run, sorted(dates_to_write)))
    if silver.is_account_history_stale(lake):
        _verify_previous_ingests(
            lake, ACCOUNTS, run, silver.get_unprocessed_account_dates(lake)
        )
        jobs.append(partial(update_accounts, lake, run))
    run_concurrently(lake.spark, jobs)
    if silver.is_code_lookup_stale(lake):
        silver.store_codes(lake, run)
    silver.validate_codes(lake, run)
    silver.validate_facts(lake, sorted(rebuild_dates.union(requested_dates)), run)


def _list_daily_files(source: DropFolder) -> list[FeedFile]:
    return [file for file in map(identify, source.names()) if file and file.feed.daily]


def _required_file_names(lake: Lake, start: date, end: date) -> list[str]:
    daily_names = bronze.daily_file_names(start, end)
    return (
        daily_names
        if lake.bronze[CODES].inherited is not None
        else [CODES.file_name(), *daily_names]
    )


def _ingest_new_files(
    lake: Lake,
    source: DropFolder,
    names: Sequence[str],
    run: Run,
    only_with: str | None = None,
) -> list[bronze.IngestResult]:
    """Ingest files without rereading those that were already ingested. An invalid file fails a strict run."""
    already_ingested = {
        feed.file_name(day)
        for feed in FEEDS
        for day in lake.bronze[feed].landed_dates()
    }.intersection(names)
    results = bronze.ingest_files(
        lake,
        source,
        set(names) - already_ingested,
        run,
        None if only_with in already_ingested else only_with,
    )
    failed_checks = [
        CheckResult(f"file refused as {outcome}", name, 1)
        for name, outcome, _ in results
        if outcome.unsound
    ]
    enforce_checks(lake, run, failed_checks)
    return sorted(
        [
            *results,
            *(
                bronze.IngestResult(name, bronze.IngestOutcome.ALREADY_LANDED)
                for name in already_ingested
            ),
        ]
    )


def _verify_previous_ingests(
    lake: Lake, feed: Feed, run: Run, load_dates: Collection[date | None]
) -> None:
    """Verify the row counts of data ingested by other runs before using it, in case it has since been corrupted."""
    table = lake.bronze[feed]
    dates_to_verify = [
        day
        for day in table.landed_dates()
        if day in load_dates and table.receipt(day).run_id != run.run_id
    ]
    bronze.verify_ingested_row_counts(lake, feed, dates_to_verify)
