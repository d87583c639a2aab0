"""Small hand-made exports for tests.

Every name, id and grade below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from registrar.operators.snapshot import Validation
from registrar.sources.exports import SCHEMAS, from_frames

MONDAY_2024_09_02_UTC8_MS = 1725206400000  # 2024-09-02 00:00 at UTC+8
DAY_MS = 86_400_000


def term(term_id: int, name: str, start_ms: int, days: int = 125) -> tuple:
    return (term_id, name, start_ms, start_ms + days * DAY_MS)


def course(cid: str, name: str, tree: str | None = None, grading: str = "HUNDRED_MARK_SCORE",
           credit: int | None = 3) -> tuple:
    return (cid, name, credit, 48, grading, tree)


def leaf(cid: str) -> str:
    return '{"@type":"Course","courseID":"%s"}' % cid


def node(op: str, *terms: str) -> str:
    return '{"@type":"%s","terms":[%s]}' % (op, ",".join(terms))


def student(sid: int, name: str = "Ada,Stone", major: int | None = 1) -> tuple:
    return (sid, "people.Student", name, dt.date(2023, 8, 15), major)


def instructor(iid: int, name: str = "Alan,Turing") -> tuple:
    return (iid, "people.Instructor", name, None, None)


def section(sid: int, cid: str, term_id: int, name: str = "Group 1", total: int = 30,
            left: int | None = None) -> tuple:
    return (sid, cid, term_id, name, total, total if left is None else left)


def klass(kid: int, sid: int, day: str, begin: int, end: int, weeks=None,
          location: str = "Hall 1-3", teacher: int = 900) -> tuple:
    return (kid, sid, teacher, day, list(range(1, 17)) if weeks is None else weeks, begin, end,
            location)


def exports(spark: SparkSession, **rows) -> object:
    defaults = {
        "departments": [(1, "School of Testing")],
        "majors": [(1, "Testing", 1)],
        "semesters": [term(1, "2024 Fall", MONDAY_2024_09_02_UTC8_MS)],
        "courses": [],
        "major_courses": [],
        "users": [instructor(900)],
        "course_sections": [],
        "section_classes": [],
        "student_grades": [],
        "registration_requests": [],
        "search_requests": [],
        "timetable_requests": [],
    }
    defaults.update(rows)
    frames = {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in defaults.items()}
    return from_frames(spark, **frames)


def validation(spark: SparkSession, **rows) -> Validation:
    return Validation(exports(spark, **rows))
