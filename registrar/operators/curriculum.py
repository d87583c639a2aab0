"""How long the way to a course is, following prerequisite trees all the way down."""

from __future__ import annotations

import sys
from collections.abc import Iterable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.operators import ordered
from registrar.operators.snapshot import Snapshot
from registrar.session import checkpoint_dir

# Shipped to the Python workers by value, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 20_000


def tree_value(tokens: Iterable[tuple[str, str]], known: dict[str, int]) -> int:
    """Value of postfix tokens (op, course): the largest term of AND, the smallest of OR."""
    stack = []
    for op, course in tokens:
        if op == "COURSE":
            stack.append(known[course])
        else:
            b, a = stack.pop(), stack.pop()
            stack.append(max(a, b) if op == "AND" else min(a, b))
    return stack[0] if stack else 0


def settle(courses: dict[str, list[tuple[str, str]]], known: dict[str, int]) -> dict[str, int]:
    """Semesters of all ``courses`` (id to postfix tokens) that can be told from those ``known``."""
    known = dict(known)
    waiting, missing, found = {}, {}, {}
    for course, tokens in courses.items():
        missing[course] = {c for op, c in tokens if op == "COURSE" and c not in known}
        for c in missing[course]:
            waiting.setdefault(c, []).append(course)
    ready = [c for c, names in missing.items() if not names]
    while ready:
        course = ready.pop()
        known[course] = found[course] = 1 + tree_value(courses[course], known)
        for pupil in waiting.get(course, ()):
            missing[pupil].discard(course)
            if not missing[pupil]:
                ready.append(pupil)
    return found


def semesters_to_course(snap: Snapshot) -> DataFrame:
    """Fewest semesters in which a new student can pass each course: (course_id, semesters)."""
    return semesters_of(snap.course, snap.prerequisite)


def semesters_of(course: DataFrame, prerequisite: DataFrame) -> DataFrame:
    """``semesters_to_course`` from the two tables that it needs.

    Courses are cut into blocks of neighbouring ids.  In a round each block settles all it can from the
    values found so far, so a chain within a block takes one round, whatever its length, and only
    references between blocks take more.  Settled courses are not looked at again; a round reads the values
    of the courses that open ones name.
    """
    checkpoint_dir(course.sparkSession)
    tokens = prerequisite.groupBy("course_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "op", "prerequisite_id"))).alias("tokens"))
    rows = ordered.numbered(course.select(F.col("id").alias("course_id")).join(tokens, "course_id", "left"), "course_id")
    open_ = rows.select("course_id", "tokens", F.floor(F.col("index") / BLOCK).alias("block"), F.lit(None).cast("int").alias("semesters"))
    done, left = None, open_.count()

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        outside = pdf["semesters"].notna()
        known = dict(zip(pdf["course_id"][outside], pdf["semesters"][outside].astype(int)))
        courses = {r.course_id: [(t["op"], t["prerequisite_id"]) for t in (r.tokens if r.tokens is not None else [])]
                   for r in pdf[~outside].itertuples(index=False)}
        found = settle(courses, known)
        return pd.DataFrame(found.items(), columns=["course_id", "semesters"])

    while left:
        asked = open_
        if done is not None:
            named = open_.select("block", F.explode("tokens.prerequisite_id").alias("course_id")).where("course_id is not null").distinct()
            asked = open_.unionByName(named.join(done, "course_id"), allowMissingColumns=True)
        found = asked.groupBy("block").applyInPandas(solve, "course_id string, semesters int").checkpoint()
        open_ = open_.join(found.select("course_id"), "course_id", "left_anti").checkpoint()
        done = found if done is None else done.unionByName(found).checkpoint()
        before, left = left, open_.count()
        if left == before:
            raise ValueError("prerequisites name courses that are missing or depend on each other")
    return done if done is not None else open_.select("course_id", "semesters")
