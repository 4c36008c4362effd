"""Exact money arithmetic: amounts are rounded half away from zero to four decimal places, then summed losslessly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,4)"
MONEY_TOTAL_TYPE = "decimal(38,4)"

_UNDERFLOW_THRESHOLD = 1e-5
_OVERFLOW_THRESHOLD = 1e15


def to_money(raw_text: Column, parsed_number: Column) -> Column:
    """Cast ``raw_text`` to the money type, given its parsed double value; null if unparseable or too large.

    The string is cast because a double has 15 digits of precision and the money type has 18. ``parsed_number``
    guards the decimal cast against extreme exponents, which it would expand in full.
    """
    magnitude = F.abs(parsed_number)
    return F.when(magnitude < _UNDERFLOW_THRESHOLD, F.lit(0).cast(MONEY_TYPE)).when(
        magnitude < _OVERFLOW_THRESHOLD, raw_text.try_cast(MONEY_TYPE)
    )


def check_money_overflow(money_col: str, number_col: str) -> Column:
    """Return a :func:`to_money` column, failing the job if a valid number overflowed the money type.

    Casting keeps such rows, but a job that sums the amounts must not silently skip them.
    """
    message = F.concat(
        F.lit(f"amount too large for {MONEY_TYPE}: "), F.col(number_col).cast("string")
    )
    return F.coalesce(
        money_col, F.when(F.col(number_col).isNotNull(), F.raise_error(message))
    )


def money_sum(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum, or null if every amount is null."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null total with zero."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def money_sum_if(condition: Column, amount_col: str) -> Column:
    """Aggregate function: return the exact sum over rows matching ``condition``, or zero if none match."""
    return zero_if_null(F.sum(F.when(condition, F.col(amount_col))))
