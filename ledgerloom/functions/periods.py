"""Calendar arithmetic. Weeks run from Monday to Sunday."""

from calendar import Calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_literal(day: date | None) -> Column:
    """Return a date literal that keeps its type when ``day`` is None, e.g. for an empty table."""
    return F.lit(day and day.isoformat()).cast("date")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def week_end(monday: Column | str) -> Column:
    """Return the Sunday of the week that starts on ``monday``."""
    return F.date_add(monday, 6)


def month_start(day: Column | str) -> Column:
    """Return the first day of the month containing ``day``."""
    return F.trunc(day, "month")


def list_mondays_in_month(month: date) -> list[date]:
    """Return all Mondays in the month containing the given date."""
    return [
        month.replace(day=week[0])
        for week in Calendar().monthdayscalendar(month.year, month.month)
        if week[0]
    ]


def next_closing_date(day: Column, cycle_day: Column) -> Column:
    """Return the first closing date on or after ``day``. Months close on ``cycle_day``, clamped to month end."""

    def get_closing_date(month: Column) -> Column:
        return F.least(F.date_add(month, cycle_day - 1), F.last_day(month))

    current_closing_date = get_closing_date(month_start(day))
    return F.when(day <= current_closing_date, current_closing_date).otherwise(
        get_closing_date(F.add_months(month_start(day), 1))
    )


def explode_periods(start: Column, end: Column, unit: str) -> Column:
    """Generate one row per ``unit`` (day, week or month) from ``start`` to ``end``; no rows if ``end`` is earlier."""
    return F.explode(
        F.when(start <= end, F.sequence(start, end, F.expr(f"interval 1 {unit}")))
    )
