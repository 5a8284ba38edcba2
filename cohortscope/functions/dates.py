"""Month dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def valid_month(year: Column | str, month: Column | str) -> Column:
    """True when year and month are present and the month is 1 to 12."""
    return _c(year).isNotNull() & _c(month).between(1, 12)


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of (year, month); NULL for a missing year or month or a month outside 1..12."""
    return F.when(valid_month(year, month), F.make_date(_c(year), _c(month), F.lit(1)))


def parse_date_lenient(col: Column | str) -> Column:
    """Parse ISO dates; text that is not a date becomes NULL instead of failing the job."""
    return F.try_to_date(_c(col), "yyyy-MM-dd")


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole months from one month start to another."""
    return ((F.year(_c(later)) - F.year(_c(earlier))) * 12 + F.month(_c(later)) - F.month(_c(earlier))).cast("int")
