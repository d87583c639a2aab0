"""Person names: splitting the exported full name and the display name rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A name made only of ASCII letters and spaces, not empty.
_ENGLISH_NAME = r"\A[A-Za-z ]+\z"


def first_name(full_name: Column) -> Column:
    """The part before the first comma, or the whole name when there is none."""
    return F.split(full_name, ",", 2).getItem(0)


def last_name(full_name: Column) -> Column:
    """Everything after the first comma (later commas kept); null without a comma."""
    parts = F.split(full_name, ",", 2)
    return F.when(F.size(parts) > 1, F.get(parts, 1))


def display_name(first: Column, last: Column) -> Column:
    """first + ' ' + last when both are purely English, else first + last."""
    english = first.rlike(_ENGLISH_NAME) & last.rlike(_ENGLISH_NAME)
    return F.when(english, F.concat(first, F.lit(" "), last)).otherwise(F.concat(first, last))
