"""Teaching-week sets as 63-bit masks.

Week w sets bit w-1, so weeks 1..63 fit a positive 64-bit long and two classes
share a week exactly when the AND of their masks is not zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_WEEK = 63


def _shl(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)


def _shr(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def sorted_weeks(week_list: Column) -> Column:
    """The sorted distinct weeks of a week list."""
    return F.array_sort(F.array_distinct(week_list))


def weeks_valid(week_list: Column) -> Column:
    """True when the list is not empty and every week lies in 1..63."""
    return F.coalesce(
        (F.size(week_list) > 0)
        & F.forall(week_list, lambda w: w.isNotNull() & (w >= 1) & (w <= MAX_WEEK)),
        F.lit(False))


def week_mask(week_list: Column) -> Column:
    """Sum of 2^(w-1) over the distinct weeks, null when the list is not valid."""
    mask = F.aggregate(F.array_distinct(week_list), F.lit(0).cast("long"),
                       lambda acc, w: acc.bitwiseOR(_shl(F.lit(1).cast("long"), w - 1)))
    return F.when(weeks_valid(week_list), mask)


def mask_weeks(mask: Column) -> Column:
    """Decode a mask back to its sorted week list."""
    return F.filter(F.sequence(F.lit(1), F.lit(MAX_WEEK)),
                    lambda w: _shr(mask, w - 1).bitwiseAND(F.lit(1)) == 1)


def has_week(mask: Column, week: Column) -> Column:
    """True when the mask contains the week (weeks outside 1..63 never do)."""
    return ((week >= 1) & (week <= MAX_WEEK)
            & (_shr(mask, week - 1).bitwiseAND(F.lit(1)) == 1))
