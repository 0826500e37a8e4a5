"""Calendar arithmetic on date columns. Nothing here depends on a time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date_col: str) -> Column:
    """Convert a date to a ``yyyymmdd`` integer key."""
    return F.expr(_date_key(date_col))


def calendar_parts(date_col: str) -> dict[str, Column]:
    """Return the calendar attributes of a date, keyed by column name."""
    return {
        "date_key": date_key(date_col),
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
    }


def month_number(date_col: str) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return F.expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def completed_years(start_date: str, end_date: str) -> Column:
    """Return the whole years between two dates, as for an age, or null if ``end_date`` is earlier.

    Subtracting the dates as ``yyyymmdd`` integers leaves the years in the leading digits. A 29 February
    anniversary therefore falls on 1 March in non-leap years.
    """
    return completed_years_from_key(_date_key(start_date), end_date)


def completed_years_from_key(start_date_key: str, end_date: str) -> Column:
    """Like :func:`completed_years`, but start from a precomputed :func:`date_key` reused across rows."""
    key_diff_sql = f"({_date_key(end_date)} - {start_date_key})"
    return F.expr(f"IF({key_diff_sql} >= 0, int({key_diff_sql} div 10000), NULL)")


def _date_key(date_col: str) -> str:
    return f"(year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col}))"
