"""Calendar helpers: export timestamps, weekdays and teaching weeks.

Semester bounds are exported as epoch milliseconds at midnight in the
university's zone, UTC+8.  They are turned into dates arithmetically, so the
result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIVERSITY_UTC_OFFSET_HOURS = 8
_MS_PER_DAY = 86_400_000

# Weekday names as exported, Monday first; Monday is day 1 and Sunday day 7.
WEEKDAYS = ["MONDAY", "TUESDAY", "WEDNESDAY", "THURSDAY", "FRIDAY", "SATURDAY", "SUNDAY"]


def epoch_ms_to_local_date(ms: Column, offset_hours: int = UNIVERSITY_UTC_OFFSET_HOURS) -> Column:
    """The calendar date of an epoch-millisecond instant at a fixed UTC offset."""
    shifted = ms + F.lit(offset_hours * 3_600_000)
    return F.date_from_unix_date(F.floor(shifted / F.lit(_MS_PER_DAY)).cast("int"))


def day_number(day_name: Column) -> Column:
    """1 for MONDAY through 7 for SUNDAY; null for anything else."""
    expr = F.when(F.lit(False), F.lit(None).cast("int"))
    for number, name in enumerate(WEEKDAYS, start=1):
        expr = expr.when(day_name == name, F.lit(number))
    return expr


def iso_weekday(date: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(date) + 1


def teaching_week(date: Column, begin_date: Column) -> Column:
    """Week 1 is the term's first seven days."""
    return F.floor(F.datediff(date, begin_date) / 7).cast("int") + 1
