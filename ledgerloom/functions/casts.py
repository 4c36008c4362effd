"""Lenient casts for source strings: unparseable values become null and their rows are kept.

Spark's casts accept some invalid values (``5.00d``, ``NaN``, ``2024``, ``yes``) and reject some valid ones
(``2024/01/02``), so each cast is guarded by a format check. A regex costs several times as much as the cast,
so a fast path detects the most common format by checking a few bytes instead.

Each function takes the name of a string column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.feeds import ACCOUNTS

# Accepted formats. Only plain spaces may surround a value, and \d matches ASCII digits only.
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_TIME_PATTERN = (
    r"\d\d?:\d\d(?::\d\d(?:\.\d++)?)?(?: ?(?:Z|UTC|[AP]M|[+-]\d\d(?::?\d\d)?))?"
)
_DATE_PATTERN = rf"\A *+(?!0000)\d{{4}}([-/])\d\d?\1\d\d?(?:[ T]{_TIME_PATTERN})? *+\z"
_FILENAME_DATE_PATTERN = r"0000-\d\d-\d\d|(\d{4}-\d\d-\d\d)"


def to_number(text: str) -> Column:
    """Parse a finite double from digits with an optional sign, decimal point and exponent."""
    value = f"try_cast({text} AS DOUBLE)"
    # Any invalid input the cast accepts starts with whitespace, a sign or 0x, or ends in whitespace or a letter.
    is_fast_path = f"{text} >= '1' AND {_is_digit_sql(text, -1)}"
    is_valid = f"({is_fast_path} OR {text} RLIKE r'{_NUMBER_PATTERN}') AND abs({value}) < double('Infinity')"
    return F.expr(f"CASE WHEN {is_valid} THEN {value} END")


def to_integer(text: str) -> Column:
    """Parse a number and round half away from zero; null if it overflows a 32-bit integer."""
    return F.round(to_number(text)).try_cast("int")


def to_date(text: str) -> Column:
    """Parse a valid ``YYYY-M-D`` or ``YYYY/M/D`` date, ignoring any time after a space or ``T``."""
    is_fast_path = f"octet_length({text}) = 10 AND {_has_date_shape_sql(text, 1)}"
    normalized = f"CASE WHEN {is_fast_path} THEN {text} WHEN {text} RLIKE r'{_DATE_PATTERN}' THEN replace({text}, '/', '-') END"
    return F.expr(f"try_cast({normalized} AS DATE)")


def to_boolean(text: str) -> Column:
    """Parse ``true`` or ``false`` case-insensitively, without trimming; null for anything else."""
    value = F.col(text)
    return F.when(value.rlike(r"(?i)\Atrue\z"), True).when(
        value.rlike(r"(?i)\Afalse\z"), False
    )


def file_date(name: str) -> Column:
    """Extract the first ``YYYY-MM-DD`` from a file name; null if the date is missing or invalid."""
    prefix = f"{ACCOUNTS.name}_"
    start = len(prefix) + 1
    is_fast_path = (
        f"startswith({name}, '{prefix}') AND {_has_date_shape_sql(name, start)}"
    )
    fast_path_date = f"CASE WHEN {is_fast_path} THEN try_cast(string(substring(binary({name}), {start}, 10)) AS DATE) END"
    return F.expr(
        f"coalesce({fast_path_date}, try_cast(regexp_extract({name}, r'{_FILENAME_DATE_PATTERN}') AS DATE))"
    )


def has_text(text: str) -> Column:
    """Check that the string is neither null nor empty. Never returns null."""
    return F.expr(f"{text} IS NOT NULL AND {text} <> ''")


def _byte_at_sql(text: str, position: int) -> str:
    return f"substring(binary({text}), {position}, 1)"


def _is_digit_sql(text: str, position: int, least: int = 0) -> str:
    return f"{_byte_at_sql(text, position)} >= binary('{least}') AND {_byte_at_sql(text, position)} <= binary('9')"


def _has_date_shape_sql(text: str, start: int) -> str:
    """Build a predicate under which Spark's cast accepts the ten bytes from ``start`` only as exact ``YYYY-MM-DD``."""
    has_dashes = " AND ".join(
        f"{_byte_at_sql(text, start + offset)} = binary('-')" for offset in (4, 7)
    )
    return f"{has_dashes} AND {_is_digit_sql(text, start, least=1)} AND {_is_digit_sql(text, start + 9)}"
