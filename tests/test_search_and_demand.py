"""Course search against a plain search, and the demand reports against plain counts."""

import json
import os
import random

import pytest

from registrar.operators import prerequisites, reports
from registrar.operators.snapshot import Validation
from tests import builders as b

FLAGS = ("ignore_full", "ignore_conflict", "ignore_passed", "ignore_missing_prerequisites")


def request(number: int, student: int = 1, **changes) -> tuple:
    row = {"request_id": number, "student_id": student, "semester_id": 1, "cid": None, "name": None, "instructor": None, "day_of_week": None,
           "class_time": None, "locations": None, "course_type": "ALL", **dict.fromkeys(FLAGS, False), "page_size": 100, "page_index": 0}
    return tuple((row | changes).values())


@pytest.fixture(scope="module")
def school(spark):
    """Student 1 passed P1, holds section 40 and studies major 1; student 77 doesn't exist."""
    courses = [b.course("P1", "Past"), b.course("N1", "Next", b.leaf("P1")), b.course("F1", "Far", b.leaf("N1")), b.course("H1", "Held"), b.course("X1", "Other")]
    sections = [b.section(10, "P1", 2), b.section(11, "P1", 1), b.section(20, "N1", 1), b.section(30, "F1", 1), b.section(40, "H1", 1),
                b.section(50, "X1", 1, left=0), b.section(51, "X1", 1, "Group 2"), b.section(60, "X1", 1, "No classes")]
    classes = [b.klass(1, 10, "MONDAY", 1, 2), b.klass(2, 11, "MONDAY", 1, 2), b.klass(3, 20, "TUESDAY", 3, 4, location="Lab 7"), b.klass(4, 20, "FRIDAY", 7, 8),
               b.klass(5, 30, "FRIDAY", 3, 4, location="Lab 7"), b.klass(6, 40, "WEDNESDAY", 1, 2), b.klass(7, 50, "WEDNESDAY", 2, 3), b.klass(8, 51, "SUNDAY", 1, 2)]
    return b.validation(
        spark, departments=[(1, "D")], majors=[(1, "M", 1), (2, "N", 1)], semesters=[b.term(2, "Old", b.MONDAY_2024_09_02_UTC8_MS - 364 * b.DAY_MS), b.term(1, "New", b.MONDAY_2024_09_02_UTC8_MS)],
        courses=courses, major_courses=[(1, "N1", "COMPULSORY"), (1, "F1", "ELECTIVE"), (2, "X1", "COMPULSORY")], users=[b.instructor(900, "Alan,Turing"), b.student(1)],
        course_sections=sections, section_classes=classes, student_grades=[(1, 10, "80"), (1, 40, None)]).snapshot


ALL = [30, 40, 20, 11, 50, 51]
CASES = [
    ({}, ALL), ({"student": 77}, ALL), ({"cid": "1"}, ALL), ({"cid": "N"}, [20]), ({"name": "[Group 2"}, [51]), ({"name": "group"}, []),
    ({"instructor": "Alan T"}, ALL), ({"instructor": "AlanTur"}, ALL), ({"instructor": "uring"}, []),
    # Section 20 meets on Friday and in Lab 7, but not in one class.
    ({"day_of_week": "FRIDAY", "locations": ["Lab"]}, [30]), ({"day_of_week": "FRIDAY", "class_time": 7}, [20]), ({"locations": []}, ALL),
    ({"course_type": "MAJOR_COMPULSORY"}, [20]), ({"course_type": "MAJOR_ELECTIVE"}, [30]), ({"course_type": "CROSS_MAJOR"}, [50, 51]), ({"course_type": "PUBLIC"}, [40, 11]),
    ({"ignore_full": True}, [30, 40, 20, 11, 51]), ({"ignore_conflict": True}, [30, 20, 11, 51]), ({"ignore_passed": True}, [30, 40, 20, 50, 51]),
    ({"ignore_missing_prerequisites": True}, [40, 20, 11, 50, 51]),
    *[({"student": 77, flag: True}, found) for flag, found in zip(FLAGS, ([30, 40, 20, 11, 51], ALL, ALL, []))],
    ({"student": 77, "course_type": "MAJOR_COMPULSORY"}, []),
    ({"page_size": 2, "page_index": 1}, [20, 11]), ({"page_size": 4, "page_index": 1}, [50, 51]), ({"page_size": 4, "page_index": 2}, []), ({"page_size": 0}, []),
    ({"page_size": 10, "page_index": 2_000_000_000}, []), ({"semester_id": 5}, []),
]


def test_expected_demand_equals_a_plain_count(spark, data_dir):
    snap = Validation.of(spark, os.path.join(data_dir, "sf0.001")).snapshot
    course_of = {r.id: r.course_id for r in snap.section.collect()}
    passed, taking = set(), set()
    for r in snap.enrollment.collect():
        if r.grade is None:
            taking.add((r.student_id, course_of[r.section_id]))
        elif r.grade >= 60 or r.grade == -1:
            passed.add((r.student_id, course_of[r.section_id]))
    trees = {r.id: json.loads(r.prerequisite) if r.prerequisite else None for r in snap.course.collect()}

    def met(student: int, node: dict | None) -> bool:
        if node is None or "terms" not in node:
            return node is None or (student, node["courseID"]) in passed
        return (all if node["@type"].endswith("And") else any)(met(student, t) for t in node["terms"])

    majors = {}
    for r in snap.major_course.where("is_compulsory").collect():
        majors.setdefault(r.course_id, set()).add(r.major_id)
    students, want = snap.student.collect(), set()
    for course, ids in majors.items():
        need = [s.id for s in students if s.major_id in ids and (s.id, course) not in passed]
        want.add((course, len(need), sum((s, course) in taking for s in need), sum(met(s, trees[course]) for s in need)))
    assert {tuple(r) for r in reports.expected_demand(snap).collect()} == want


def test_only_trees_of_compulsory_courses_are_evaluated(spark, monkeypatch):
    """Both majors' students passed P1, which three courses name; each major has one of them as compulsory."""
    snap = b.validation(
        spark, majors=[(1, "M", 1), (2, "N", 1)], courses=[b.course("P1", "Past"), *(b.course(f"N{i}", f"Next {i}", b.leaf("P1")) for i in range(3))],
        major_courses=[(1, "N1", "COMPULSORY"), (2, "N2", "COMPULSORY"), (2, "N1", "ELECTIVE")], users=[b.instructor(900), b.student(1), b.student(2, major=2)],
        course_sections=[b.section(10, "P1", 1)], section_classes=[], student_grades=[(1, 10, "80"), (2, 10, "90")]).snapshot
    asked, evaluate = [], prerequisites.evaluate

    def recorded(questions, *rest):
        asked.extend(map(tuple, questions.collect()))
        return evaluate(questions, *rest)

    for module in (reports, prerequisites):
        monkeypatch.setattr(module, "evaluate", recorded, raising=False)
    assert sorted(map(tuple, reports.expected_demand(snap).collect())) == [("N1", 1, 0, 1), ("N2", 1, 0, 1)]
    assert sorted(asked) == [(1, "N1"), (2, "N2")]


def test_unmet_demand_counts_students_once(spark, school):
    rng = random.Random(1)
    rows = [(1, rng.choice([11, 20]), "COURSE_IS_FULL") for _ in range(5)] + [(1, 50, "COURSE_IS_FULL"), (1, 51, "SUCCESS"), (1, 30, "ALREADY_PASSED"), (77, 30, "UNKNOWN_ERROR"), (1, 999, "COURSE_NOT_FOUND")]
    found = {r[0]: tuple(r[1:]) for r in reports.unmet_demand(school, spark.createDataFrame(rows, "student_id long, section_id long, verdict string")).collect()}
    assert found == {"P1": (1, 1, 0, 1), "N1": (1, 1, 0, 1), "X1": (1, 1, 1, 0), "F1": (1, 1, 0, 0)}
