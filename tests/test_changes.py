"""Changed snapshots: what removals leave, what jobs write, and streams over any table layout."""

import os

import pytest
from pyspark.sql import functions as F

from registrar.operators import enrollment as E
from registrar.operators import prerequisites as P
from registrar.operators import removal as R
from registrar.operators.snapshot import Validation
from registrar.plans import queries as jobs
from tests import builders as b


def test_deep_trees_and_bad_trees(spark):
    deep = b.leaf("A")
    for _ in range(150):
        deep = b.node("And", deep, b.leaf("B"))
    bad = ['{"@type":"Course","courseID":12}', b.leaf("A") + " x", b.node("Or", '"%s"' % b.leaf("A").replace('"', '\\"')), b.node("And"), "[]", "null"]
    trees = spark.createDataFrame([("deep", deep), *((str(i), t) for i, t in enumerate(bad))], "course_id string, prerequisite string")
    nodes = P.tree_nodes(trees).cache()
    assert nodes.filter("course_id = 'deep'").count() == 301
    assert {r["course_id"] for r in nodes.filter("not valid").collect()} == {str(i) for i in range(len(bad))}
    assert P.flatten(trees.filter("course_id = 'deep'")).count() == 301


@pytest.fixture()
def chained(spark):
    """B needs A, C needs A and D; one student has passed nothing."""
    return b.validation(
        spark, users=[b.instructor(900), b.student(1)],
        courses=[b.course("A", "a"), b.course("D", "d"), b.course("B", "b", b.leaf("A")),
                 b.course("C", "c", b.node("And", b.leaf("A"), b.leaf("D")))],
        course_sections=[b.section(1, "B", 1), b.section(2, "C", 1)]).snapshot


def test_removing_a_course_empties_trees_that_need_only_it(spark, chained):
    requests = spark.createDataFrame([(1, 1, 1), (2, 1, 2)], "request_id long, student_id long, section_id long")
    verdicts = lambda snap: {r["request_id"]: r["verdict"] for r in E.enrollment_verdicts(snap, requests).collect()}
    assert set(verdicts(chained).values()) == {"PREREQUISITES_NOT_FULFILLED"}
    after = R.remove_courses(chained, spark.createDataFrame([("A",)], "id string"))
    assert verdicts(after) == {1: "SUCCESS", 2: "PREREQUISITES_NOT_FULFILLED"}
    trees = {r["id"]: r["prerequisite"] for r in after.course.collect()}
    assert trees["B"] is None and trees["D"] is None and '"A"' not in trees["C"] and '"D"' in trees["C"]


def test_jobs_write_the_tables_they_change(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    snap = Validation.of(spark, folder).snapshot
    held = snap.enrollment.count()
    dropped = jobs.drop_courses(spark, folder, f"{tmp_path}/drop").filter("deleted").count()
    left = spark.read.parquet(f"{tmp_path}/drop/enrollment")
    assert 0 < dropped and held - dropped <= left.count() < held
    graded = jobs.set_grades(spark, folder, f"{tmp_path}/grade").filter("status = 'OK'").count()
    after = spark.read.parquet(f"{tmp_path}/grade/enrollment")
    assert graded and after.count() == held and after.exceptAll(snap.enrollment.select(after.columns)).count() > 0
    granted = jobs.enroll_batch(spark, folder, f"{tmp_path}/enroll").filter("verdict = 'SUCCESS'").count()
    assert spark.read.parquet(f"{tmp_path}/enroll/enrollment").count() == held + granted
    seats = lambda df: df.agg(F.sum("left_capacity")).first()[0]
    assert seats(spark.read.parquet(f"{tmp_path}/enroll/section")) == seats(snap.section) - granted


@pytest.mark.parametrize("kind", ["departments", "majors", "semesters", "courses", "sections", "classes", "users"])
def test_removal_jobs_write_what_is_left(spark, data_dir, tmp_path, kind):
    folder = os.path.join(data_dir, "sf0.001")
    counted = getattr(jobs, f"remove_{kind}")(spark, folder, f"{tmp_path}/left")
    assert counted.filter("status = 'OK'").count() > 0
    gone = {"departments": "department", "majors": "major", "semesters": "semester", "courses": "course",
            "sections": "section", "classes": "section_class", "users": "student"}[kind]
    assert spark.read.schema(getattr(Validation.of(spark, folder).snapshot, gone).schema).parquet(f"{tmp_path}/left/{gone}").count() == 0
