"""Build Silver tables from Bronze. Rows keep their ingestion audit values, and checks run on the written data."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.feeds import ACCOUNTS, CODES, LOAD_DATE, TRANSACTIONS
from ledgerloom.functions.periods import day_literal
from ledgerloom.models.silver import (
    build_account_history,
    build_code_lookup,
    build_transaction_facts,
)
from ledgerloom.plans.run import Run, enforce_checks, logged_step
from ledgerloom.quality.checks import (
    CheckResult,
    check_code_sides,
    check_signed_amounts,
)
from ledgerloom.runtime.session import run_concurrently
from ledgerloom.sources.lake import Lake

REPORT_SCHEMA = "table_name string, rows_read bigint, rows_written bigint, invalid_rows bigint, passed boolean"


class DimensionReport(NamedTuple):
    """The result of rebuilding one dimension. A table without a check always passes."""

    table_name: str
    rows_read: int
    rows_written: int
    invalid_rows: int = 0
    passed: bool = True


def store_accounts(lake: Lake, run: Run, until: date | None = None) -> int:
    """Overwrite the account history, excluding files dated after ``until``, and return its row count."""
    with logged_step(lake, run, "silver_accounts", "SILVER") as step:
        history = build_account_history(
            _filter_active_rows(lake, lake.bronze[ACCOUNTS].read(), until)
        )
        lake.silver_accounts.overwrite(
            history, made_from=None if until else _get_account_source_state(lake)
        )
        step.records_written = lake.silver_accounts.read().count()
    return step.records_written


def refresh_accounts(lake: Lake, run: Run) -> int:
    """Incrementally update the account history to match :func:`store_accounts`, and return its row count.

    Account rows are deduplicated only within a file date, so files for new dates can simply be appended.
    Any other change, such as a rolled-back run or a second file for an existing date, triggers a full rebuild.
    """
    history_table = lake.silver_accounts
    source_state = _get_account_source_state(lake)
    new_dates = get_unprocessed_account_dates(lake)
    expected_state = source_state | {
        "landed": [
            day
            for day in source_state["landed"]
            if date.fromisoformat(day) not in new_dates
        ]
    }
    is_new_date = F.col("_record_valid_from").isin(
        [day_literal(day) for day in new_dates]
    )
    if (
        history_table.version().made_from != expected_state
        or not history_table.read().where(is_new_date).isEmpty()
    ):
        return store_accounts(lake, run)
    with logged_step(lake, run, "silver_accounts", "SILVER") as step:
        new_rows = build_account_history(
            _filter_active_rows(
                lake, lake.bronze[ACCOUNTS].read_landed(new_dates), None
            )
        )
        history_table.append(new_rows, made_from=source_state)
        step.records_written = history_table.read().count()
    return step.records_written


def store_codes(lake: Lake, run: Run) -> int:
    """Overwrite the code lookup with the active code list and return its row count."""
    with logged_step(lake, run, "silver_transaction_codes", "SILVER") as step:
        lake.silver_codes.overwrite(
            build_code_lookup(lake.codes_in_force()),
            made_from=_get_code_source_state(lake),
        )
        step.records_written = lake.silver_codes.read().count()
    return step.records_written


def is_account_history_stale(lake: Lake) -> bool:
    """Return whether an account file was ingested or a run was rolled back since the history was last written."""
    return lake.silver_accounts.version().made_from != _get_account_source_state(lake)


def get_unprocessed_account_dates(lake: Lake) -> list[date]:
    """Return the dates of ingested account files that are not yet included in the account history."""
    processed_dates = (lake.silver_accounts.version().made_from or {}).get("landed", [])
    return [
        day
        for day in lake.bronze[ACCOUNTS].landed_dates()
        if str(day) not in processed_dates
    ]


def is_code_lookup_stale(lake: Lake) -> bool:
    """Return whether the code list was ingested or corrected since the lookup was last written."""
    return lake.silver_codes.version().made_from != _get_code_source_state(lake)


def is_code_list_new(lake: Lake) -> bool:
    """Return whether the lake has a code list now but had none when the lookup was last written."""
    return any(_get_code_source_state(lake).values()) and not any(
        (lake.silver_codes.version().made_from or {}).values()
    )


def store_facts(
    lake: Lake,
    run: Run,
    load_dates: Sequence[date] | None = None,
    codes: DataFrame | None = None,
    until: date | None = None,
) -> int:
    """Overwrite the ``load_dates`` partitions (default: the whole table) and return the number of facts written.

    Only the matching Bronze partitions are read, and other partitions are left untouched. Rows dated after
    ``until`` are excluded. ``codes`` overrides the active code list for this write only.
    """
    with logged_step(lake, run, "silver_transactions", "SILVER") as step:
        transactions = _filter_active_rows(
            lake, lake.bronze[TRANSACTIONS].read(load_dates, clustered=True), until
        )
        facts = build_transaction_facts(
            transactions, lake.codes_in_force() if codes is None else codes
        )
        if load_dates is None:
            lake.silver_transactions.overwrite(facts)
        else:
            lake.silver_transactions.overwrite_partitions(facts, load_dates)
        step.records_written = lake.silver_transactions.read_last_write().count()
    return step.records_written


def validate_codes(lake: Lake, run: Run) -> CheckResult:
    """Validate the debit/credit sides in the stored code lookup."""
    result = check_code_sides(lake.silver_codes.read())
    enforce_checks(lake, run, [result])
    return result


def validate_facts(
    lake: Lake, load_dates: Sequence[date], run: Run
) -> list[CheckResult]:
    """Check the stored facts for ``load_dates`` for null signed amounts and return one result per failing date."""
    results = check_signed_amounts(lake.silver_transactions.read(load_dates))
    enforce_checks(lake, run, results)
    return results


def rebuild_dimensions(lake: Lake, run: Run) -> list[DimensionReport]:
    """Overwrite the account history and the code lookup, then validate the codes."""
    accounts_written, codes_written, accounts_read, codes_read = run_concurrently(
        lake.spark,
        [
            partial(store_accounts, lake, run),
            partial(store_codes, lake, run),
            lake.bronze[ACCOUNTS].read().count,
            lake.bronze[CODES].read().count,
        ],
    )
    side_check = validate_codes(lake, run)
    return [
        DimensionReport("silver_accounts", accounts_read, accounts_written),
        DimensionReport(
            "silver_transaction_codes",
            codes_read,
            codes_written,
            side_check.count,
            side_check.passed,
        ),
    ]


def rebuild_facts(
    lake: Lake, load_dates: Sequence[date], run: Run, codes: DataFrame | None = None
) -> list[CheckResult]:
    """Overwrite and validate the fact partitions for ``load_dates``, and return one result per failing date."""
    store_facts(lake, run, load_dates, codes)
    return validate_facts(lake, load_dates, run)


def _filter_active_rows(
    lake: Lake, bronze_df: DataFrame, until: date | None
) -> DataFrame:
    """Filter out rows from rolled-back runs and rows with a load date after ``until``."""
    if rolled_back_run_ids := lake.withdrawn_runs():
        bronze_df = bronze_df.where(~F.col("_run_id").isin(rolled_back_run_ids))
    load_date = F.col(LOAD_DATE)
    return (
        bronze_df.where(load_date.isNull() | (load_date <= day_literal(until)))
        if until
        else bronze_df
    )


def _get_account_source_state(lake: Lake) -> dict:
    return {
        "landed": list(map(str, lake.bronze[ACCOUNTS].landed_dates())),
        "withdrawn": lake.withdrawn_runs(),
    }


def _get_code_source_state(lake: Lake) -> dict:
    is_ingested = lake.bronze[CODES].inherited is not None or bool(
        lake.bronze[CODES].landed_dates()
    )
    return {"landed": is_ingested, "correction": lake.corrected_codes.version().number}
