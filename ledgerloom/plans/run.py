"""Context shared by the steps of a run: run ID, start time, strict mode, and the run and check logs."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import DataFrame

from ledgerloom.quality.checks import CheckResult, raise_on_failures
from ledgerloom.sources.lake import Lake

RUN_LOG_SCHEMA = (
    "run_id string, model string, layer string, status string, records_written bigint,"
    " started_at timestamp, completed_at timestamp, error_message string"
)
CHECK_LOG_SCHEMA = "run_id string, subject string, count bigint, fault string"


def now() -> datetime:
    return datetime.now(UTC)


@dataclass(frozen=True)
class Run:
    """A single job run. A strict run aborts on a failed check; a non-strict run logs the failure and continues."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    strict: bool = True
    started_at: datetime = field(default_factory=now)


@dataclass
class RunLogEntry:
    """A row of the run log."""

    run_id: str
    model: str
    layer: str
    status: str = "SUCCESS"
    records_written: int = 0
    started_at: datetime = field(default_factory=now)
    completed_at: datetime = field(default_factory=now)
    error_message: str = ""


@contextmanager
def logged_step(lake: Lake, run: Run, model: str, layer: str) -> Iterator[RunLogEntry]:
    """Append a run log entry on exit. If the block raises, mark it FAILED and include the full error message."""
    entry = RunLogEntry(run.run_id, model, layer)
    try:
        yield entry
    except BaseException as error:
        entry.status, entry.error_message = "FAILED", _format_error(error)
        raise
    finally:
        entry.completed_at = now()
        lake.run_log.append(asdict(entry))


def enforce_checks(lake: Lake, run: Run, results: Sequence[CheckResult]) -> None:
    """Log any failed checks, then raise on them if the run is strict."""
    lake.check_log.append(
        *(
            {"run_id": run.run_id, **asdict(result)}
            for result in results
            if not result.passed
        )
    )
    if run.strict:
        raise_on_failures(results)


def run_log(lake: Lake) -> DataFrame:
    """Return the run log, with one row per attempted file or table write across all runs."""
    return lake.run_log.read(RUN_LOG_SCHEMA)


def read_failed_checks(lake: Lake) -> DataFrame:
    """Return the failed checks from all runs, both strict and non-strict."""
    return lake.check_log.read(CHECK_LOG_SCHEMA)


def _format_error(error: BaseException) -> str:
    """Return the error message with any JVM "Caused by" lines appended, since Spark omits them for some errors."""
    message, cause = str(error).strip() or repr(error), error
    while cause:
        stack_trace = (
            cause._stackTrace if isinstance(cause, CapturedException) else None
        )
        message += "".join(
            f"\n{line}"
            for line in (stack_trace or "").splitlines()
            if "Caused by" in line and line not in message
        )
        cause = cause.__cause__
    return message
