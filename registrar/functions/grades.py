"""Grade texts, their typed kind and the stored grade code.

A grade is a mark 0..100, PASS or FAIL.  It is stored as one integer code:
the mark itself, -1 for PASS and -2 for FAIL; an ungraded enrolment is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS_CODE = -1
FAIL_CODE = -2
PASSING_MARK = 60

# One to three ASCII digits and nothing else: the only accepted form of a mark.
_MARK_TEXT = r"\A[0-9]{1,3}\z"


def grade_kind(text: Column) -> Column:
    """MARK, PASS, FAIL, INVALID, or null for a null text."""
    is_mark = text.rlike(_MARK_TEXT) & (text.try_cast("int") <= 100)
    return (F.when(text.isNull(), F.lit(None).cast("string"))
            .when(is_mark, F.lit("MARK"))
            .when(text == "PASS", F.lit("PASS"))
            .when(text == "FAIL", F.lit("FAIL"))
            .otherwise(F.lit("INVALID")))


def grade_mark(text: Column) -> Column:
    """The mark of a MARK text, else null."""
    return F.when(grade_kind(text) == "MARK", text.try_cast("int"))


def grade_code(text: Column) -> Column:
    """The stored code of a grade text: mark, -1 PASS, -2 FAIL, null otherwise."""
    kind = grade_kind(text)
    return (F.when(kind == "MARK", text.try_cast("int"))
            .when(kind == "PASS", F.lit(PASS_CODE))
            .when(kind == "FAIL", F.lit(FAIL_CODE))
            .cast("int"))


def code_kind(code: Column) -> Column:
    """The kind of a stored code: MARK, PASS, FAIL or null when ungraded."""
    return (F.when(code.isNull(), F.lit(None).cast("string"))
            .when(code == PASS_CODE, F.lit("PASS"))
            .when(code == FAIL_CODE, F.lit("FAIL"))
            .otherwise(F.lit("MARK")))


def code_mark(code: Column) -> Column:
    """The mark of a stored code, null for PASS, FAIL and ungraded."""
    return F.when(code >= 0, code)


def code_passes(code: Column) -> Column:
    """True when a stored code is a pass: a mark of 60 or more, or PASS."""
    return (code >= PASSING_MARK) | (code == PASS_CODE)


def kind_fits_course(kind: Column, is_pf_grading: Column) -> Column:
    """True when a grade kind suits the course: PASS/FAIL only on pass/fail courses."""
    return F.when(kind == "MARK", ~is_pf_grading).when(
        kind.isin("PASS", "FAIL"), is_pf_grading).otherwise(F.lit(True))


def grade_strength(code: Column) -> Column:
    """Orders grades of one pair: null < FAIL < PASS, and marks by value."""
    return (F.when(code.isNull(), F.lit(-3))
            .when(code == FAIL_CODE, F.lit(0))
            .when(code == PASS_CODE, F.lit(1))
            .otherwise(code))


def grade_order(grade: Column, code: Column) -> Column:
    """Orders the grade texts of one pair by strength; of texts with the same mark the shorter is better.

    One number holds both, so that the best of each pair is found by hashing, without sorting all grades.
    """
    return grade_strength(code).cast("long") * 2**32 - F.coalesce(F.length(grade), F.lit(0))
