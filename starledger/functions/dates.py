"""Calendar functions: date parts, fiscal year, weekend, holiday and business-day flags.

All of them work on a DateType column and do not depend on the session
time zone. ``utc_date`` and ``hours_between`` read instants as UTC, also
regardless of the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starledger.functions.rules import ColumnOrName, col, flag

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def day_of_week(d: ColumnOrName) -> Column:
    """1 for Sunday to 7 for Saturday."""
    return F.dayofweek(col(d))


def day_name(d: ColumnOrName) -> Column:
    """Full English weekday name, such as Monday."""
    return F.date_format(col(d), "EEEE")


def month_name(d: ColumnOrName) -> Column:
    """Full English month name, such as January."""
    return F.date_format(col(d), "MMMM")


def fiscal_year(d: ColumnOrName, start_month: int = 4) -> Column:
    """The fiscal year starting in ``start_month``, named after the year it starts in."""
    d = col(d)
    return F.when(F.month(d) >= start_month, F.year(d)).otherwise(F.year(d) - 1)


def is_weekend(d: ColumnOrName, days: Sequence[int] = (1, 7)) -> Column:
    """'Y' on the given weekdays (Sunday and Saturday by default), else 'N' (null too)."""
    return flag(F.dayofweek(col(d)).isin(list(days)))


def is_fixed_holiday(d: ColumnOrName, month_days: Sequence[str]) -> Column:
    """'Y' when the date's MM-dd is one of ``month_days``, else 'N' (null too)."""
    return flag(F.date_format(col(d), "MM-dd").isin(list(month_days)))


def business_day(weekend: ColumnOrName, holiday: ColumnOrName) -> Column:
    """'Y' when both flags are 'N'."""
    return flag((col(weekend) == "N") & (col(holiday) == "N"))


def holiday_label(name: ColumnOrName, default: str = "No Holiday") -> Column:
    """A holiday name, with null replaced by ``default``."""
    return F.coalesce(col(name), F.lit(default))


def utc_date(ts: ColumnOrName) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def hours_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(float(MICROS_PER_HOUR))
