"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_start(year) -> Column:
    """1 January of an integer year column."""
    return F.make_date(_col(year), F.lit(1), F.lit(1))


def month_start(year, month) -> Column:
    return F.make_date(_col(year), _col(month) if not isinstance(month, int) else F.lit(month), F.lit(1))


def mmyy_to_date(c) -> Column:
    """Day 1 of month MM of year 2000+YY from 'MMYY' text; null unless valid."""
    t = F.trim(_col(c))
    valid = t.rlike(r"^(0[1-9]|1[0-2])[0-9]{2}$")
    return F.when(
        valid,
        F.make_date(F.lit(2000) + F.substring(t, 3, 2).cast("int"), F.substring(t, 1, 2).cast("int"), F.lit(1)),
    )


def hours_in_month(report_date) -> Column:
    """Calendar hours of the month holding `report_date` (leap years counted)."""
    d = _col(report_date)
    return (F.dayofmonth(F.last_day(d)) * 24).cast("double")


def hours_in_year(year) -> Column:
    y = _col(year)
    return F.datediff(F.make_date(y + 1, F.lit(1), F.lit(1)), F.make_date(y, F.lit(1), F.lit(1))).cast("double") * 24.0


def add_hours(ts, hours) -> Column:
    """Timestamp plus an integer (or column) number of hours, exact (no DST)."""
    h = _col(hours) if not isinstance(hours, int) else F.lit(hours)
    return _col(ts) + F.make_dt_interval(F.lit(0), h.cast("int"), F.lit(0), F.lit(0))


def build_date(year, month=None, day=None, default_month: int = 1, default_day: int = 1) -> Column:
    """Date from year, month and day columns; missing parts default, impossible combinations are null."""
    m = _col(month) if month is not None else F.lit(default_month)
    d = _col(day) if day is not None else F.lit(default_day)
    m = F.coalesce(m.try_cast("int"), F.lit(default_month))
    d = F.coalesce(d.try_cast("int"), F.lit(default_day))
    y = _col(year).try_cast("int")
    month_ok = y.isNotNull() & m.between(1, 12)
    first = F.when(month_ok, F.make_date(y, m, F.lit(1)))
    ok = month_ok & d.between(F.lit(1), F.dayofmonth(F.last_day(first)))
    return F.when(ok, F.make_date(y, m, d))
