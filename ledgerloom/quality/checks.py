"""Data-quality checks that a run applies to the data it has written."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.feeds import LOAD_DATE
from ledgerloom.models.silver import is_invalid_side


class DataQualityError(AssertionError):
    """Raised when stored data fails a data-quality check."""


@dataclass(frozen=True)
class CheckResult:
    """The number of rows in ``subject`` (a table, load date or file) with the violation described by ``fault``."""

    fault: str
    subject: str
    count: int

    @property
    def passed(self) -> bool:
        return self.count == 0


def raise_on_failures(results: Iterable[CheckResult]) -> None:
    """Raise :class:`DataQualityError` if any check failed, listing each failing subject and its count."""
    failures = [
        f"{result.subject}: {result.count} {result.fault}"
        for result in results
        if not result.passed
    ]
    if failures:
        raise DataQualityError("; ".join(failures))


def check_row_counts(
    bronze_df: DataFrame, expected_counts: Mapping[str, int]
) -> list[CheckResult]:
    """Reconcile the Bronze row count of each source file with the number of records read from it."""
    actual_counts = dict(bronze_df.groupBy("_source_file").count().collect())
    return [
        compare_row_count(
            name, actual_counts.get(name, 0), expected_counts.get(name, 0)
        )
        for name in sorted({*actual_counts, *expected_counts})
    ]


def compare_row_count(file_name: str, rows_stored: int, rows_read: int) -> CheckResult:
    return CheckResult(
        f"row(s) of difference ({rows_stored} stored, {rows_read} read)",
        file_name,
        abs(rows_stored - rows_read),
    )


def check_code_sides(codes: DataFrame) -> CheckResult:
    """Count the codes whose debit/credit side is neither null nor exactly DR or CR."""
    invalid_count = codes.where(is_invalid_side()).count()
    return CheckResult(
        "row(s) with an invalid side", "silver_transaction_codes", invalid_count
    )


def check_signed_amounts(facts: DataFrame) -> list[CheckResult]:
    """Count the facts with a null signed amount and return one result per affected load date."""
    null_counts = (
        facts.where(F.col("_signed_amount").isNull()).groupBy(LOAD_DATE).count()
    )
    return [
        CheckResult("row(s) with a null signed amount", str(day), count)
        for day, count in sorted(null_counts.collect())
    ]


def build_signed_amount_report(facts: DataFrame, strict: bool = False) -> DataFrame:
    """Count null signed amounts per load date, broken down by the first matching cause: code, side or amount.

    If ``strict`` is set, any null signed amount raises :class:`DataQualityError` instead.
    """
    if strict:
        raise_on_failures(check_signed_amounts(facts))
    is_null_signed = F.col("_signed_amount").isNull()
    is_resolvable = F.col("_is_resolvable")
    has_invalid_side = is_invalid_side("_side")
    return facts.groupBy(LOAD_DATE).agg(
        F.count("*").alias("fact_rows"),
        F.count_if(is_null_signed).alias("null_signed_rows"),
        F.count_if(~is_resolvable).alias("unresolvable_rows"),
        F.count_if(has_invalid_side).alias("bad_side_rows"),
        F.count_if(is_null_signed & is_resolvable & ~has_invalid_side).alias(
            "bad_amount_rows"
        ),
        (F.count_if(is_null_signed) == 0).alias("passed"),
    )
