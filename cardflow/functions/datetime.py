"""Dates and times of transactions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour at the start of a time text: one or two digits, 0-23, followed by ':'.
HOUR_PREFIX = r"^([01]?[0-9]|2[0-3]):"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def assemble_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Date from its integer parts; null when a part is null or the date does not exist."""
    y, m, d = _col(year), _col(month), _col(day)
    valid_month = y.between(1, 9999) & m.between(1, 12)
    first = F.make_date(y, m, F.lit(1))
    in_month = d.between(1, F.dayofmonth(F.last_day(first)))
    return F.when(valid_month, F.when(in_month, F.date_add(first, d - 1)))


def pad_time(time: Column | str) -> Column:
    """Append ':00' to a time of exactly five characters ('09:15' -> '09:15:00'); keep others."""
    t = _col(time)
    return F.when(F.length(t) == 5, F.concat(t, F.lit(":00"))).otherwise(t)


def hour_of_day(time: Column | str) -> Column:
    """Hour 0-23 from the start of a time text ('9:05' -> 9, '09:15:00' -> 9), else null."""
    t = _col(time)
    return F.when(t.rlike(HOUR_PREFIX), F.regexp_extract(t, HOUR_PREFIX, 1).cast("int"))


def day_name(date: Column | str) -> Column:
    """Full English weekday name of a date: Monday ... Sunday."""
    return F.date_format(_col(date), "EEEE")
