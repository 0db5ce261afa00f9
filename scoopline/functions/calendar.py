"""Calendar parts of a timestamp and the Spanish month and weekday names."""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names, January first.
MONTH_NAMES = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]

# Weekday names, Monday first (Monday is weekday 0).
DAY_NAMES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]


def month_name(month: Column) -> Column:
    """Spanish name of month 1-12; null outside that range or for null."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(month.between(1, 12), F.element_at(names, month.cast("int")))


def day_name(weekday: Column) -> Column:
    """Spanish name of weekday 0-6 (Monday 0)."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.when(weekday.between(0, 6), F.element_at(names, (weekday + 1).cast("int")))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Year, month, month name, ISO week, weekday (Monday 0), day name and hour of ``ts``.

    The week is the ISO 8601 week number while the year stays the calendar year,
    so 2024-12-30 falls in (2024, 1) and 2021-01-01 in (2021, 53).
    """
    weekday = F.weekday(ts)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "month_name": month_name(F.month(ts)),
        "week": F.weekofyear(ts),
        "weekday": weekday,
        "day_name": day_name(weekday),
        "hour": F.hour(ts),
    }


def _within(ts: Column, first: dt.date, last: dt.date) -> Column:
    return ts.between(F.lit(f"{first} 00:00:00").cast("timestamp_ntz"),
                      F.lit(f"{last} 23:59:59.999999").cast("timestamp_ntz"))


def in_year(ts: Column, year: int) -> Column:
    """Whether the wall-clock ``ts`` falls in ``year``, as a range that a scan can use."""
    return _within(ts, dt.date(year, 1, 1), dt.date(year, 12, 31))


def in_week(ts: Column, period: str) -> Column:
    """Whether :func:`period_week` labels ``ts`` as ``period``, as ranges that a scan can use.

    The days of a label may lie apart: 2024-W01 holds 1 to 7 January and 30 and
    31 December 2024. A text that isn't such a label matches nothing.
    """
    if not re.fullmatch(r"[1-9][0-9]{3}-W[0-9]{2}", period):
        return F.lit(False)
    year, week = int(period[:4]), int(period[6:])
    first = dt.date(year, 1, 1).toordinal()
    ranges: list[list[dt.date]] = []
    for day in map(dt.date.fromordinal, range(first, dt.date(year, 12, 31).toordinal() + 1)):
        if day.isocalendar().week != week:
            continue
        if ranges and day.toordinal() == ranges[-1][1].toordinal() + 1:
            ranges[-1][1] = day
        else:
            ranges.append([day, day])
    return reduce(or_, (_within(ts, *r) for r in ranges)) if ranges else F.lit(False)


def period_month(year: Column, month: Column) -> Column:
    """Label 'YYYY-MM'."""
    return F.format_string("%d-%02d", year, month)


def period_week(year: Column, week: Column) -> Column:
    """Label 'YYYY-Www'."""
    return F.format_string("%d-W%02d", year, week)
