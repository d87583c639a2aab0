"""Cascading removals.

Every foreign key cascades: removing a department removes its majors, their
course links, their students and those students' enrolments; removing a
course removes its sections (with their classes and enrolments), its major
links and its own prerequisite tokens, and turns leaves naming it in other
trees into empty leaves (NONE) that drop out of their operator.  Seats are
never given back.

Each ``*_counts`` job judges every requested id alone against the snapshot:
NOT_FOUND with zero counts for an unknown id, else OK with the number of
clean rows the removal takes with it.  The counts are group-bys joined to the
requests, so a batch of ids is one plan.  Each ``remove_*`` job applies all
found ids together and returns the new snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.operators.prerequisites import without_courses
from registrar.operators.snapshot import Snapshot

OK, NOT_FOUND = "OK", "NOT_FOUND"


def _counts(ids: DataFrame, known: DataFrame, parts: dict[str, DataFrame]) -> DataFrame:
    """ids(id) left-joined to known(id) and to each part(id, n)."""
    out = ids.select("id").distinct().join(known.select("id", F.lit(True).alias("_found")),
                                           "id", "left")
    for name, part in parts.items():
        out = out.join(part.withColumnRenamed("n", name), "id", "left")
    found = F.col("_found").isNotNull()
    return out.select(
        "id", F.when(found, F.lit(OK)).otherwise(F.lit(NOT_FOUND)).alias("status"),
        *[F.when(found, F.coalesce(F.col(name), F.lit(0))).otherwise(F.lit(0))
          .cast("long").alias(name) for name in parts])


def _count_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("n"))


def _student_enrollments(snap: Snapshot) -> DataFrame:
    return snap.enrollment.join(snap.student.select(F.col("id").alias("student_id"),
                                                    "major_id"), "student_id")


def department_counts(snap: Snapshot, ids: DataFrame) -> DataFrame:
    majors = snap.major.select(F.col("id").alias("major_id"), "department_id")
    links = snap.major_course.join(majors, "major_id")
    students = snap.student.select("major_id").join(majors, "major_id")
    enrollments = _student_enrollments(snap).join(majors, "major_id")
    return _counts(ids, snap.department, {
        "majors": _count_by(majors, "department_id"),
        "major_courses": _count_by(links, "department_id"),
        "students": _count_by(students, "department_id"),
        "enrollments": _count_by(enrollments, "department_id")})


def major_counts(snap: Snapshot, ids: DataFrame) -> DataFrame:
    return _counts(ids, snap.major, {
        "major_courses": _count_by(snap.major_course, "major_id"),
        "students": _count_by(snap.student, "major_id"),
        "enrollments": _count_by(_student_enrollments(snap), "major_id")})


def _section_parts(snap: Snapshot, key: str) -> dict[str, DataFrame]:
    sections = snap.section.select(F.col("id").alias("section_id"), key)
    return {"sections": _count_by(sections, key),
            "classes": _count_by(snap.section_class.join(sections, "section_id"), key),
            "enrollments": _count_by(snap.enrollment.join(sections, "section_id"), key)}


def semester_counts(snap: Snapshot, ids: DataFrame) -> DataFrame:
    return _counts(ids, snap.semester, _section_parts(snap, "semester_id"))


def course_counts(snap: Snapshot, ids: DataFrame) -> DataFrame:
    parts = _section_parts(snap, "course_id")
    parts["major_courses"] = _count_by(snap.major_course, "course_id")
    parts["own_tokens"] = _count_by(snap.prerequisite, "course_id")
    parts["pruned_leaves"] = _count_by(
        snap.prerequisite.filter((F.col("op") == "COURSE")
                                 & (F.col("prerequisite_id") != F.col("course_id"))),
        "prerequisite_id")
    return _counts(ids, snap.course, parts)


def section_counts(snap: Snapshot, ids: DataFrame) -> DataFrame:
    return _counts(ids, snap.section, {
        "classes": _count_by(snap.section_class, "section_id"),
        "enrollments": _count_by(snap.enrollment, "section_id")})


def class_counts(snap: Snapshot, ids: DataFrame) -> DataFrame:
    return _counts(ids, snap.section_class, {
        "classes": snap.section_class.select("id", F.lit(1).alias("n"))})


def user_counts(snap: Snapshot, ids: DataFrame) -> DataFrame:
    users = (snap.student.select("id").unionByName(snap.instructor.select("id")).distinct())
    return _counts(ids, users, {
        "students": snap.student.select("id", F.lit(1).alias("n")),
        "enrollments": _count_by(snap.enrollment, "student_id"),
        "instructors": snap.instructor.select("id", F.lit(1).alias("n")),
        "classes": _count_by(snap.section_class, "instructor_id")})


# --- applying removals -----------------------------------------------------------------


def _found_ids(ids: DataFrame, table: DataFrame) -> DataFrame:
    return ids.select("id").distinct().join(table.select("id"), "id", "left_semi")


def _drop(df: DataFrame, key: str, gone: DataFrame) -> DataFrame:
    return df.join(gone.select(F.col("id").alias(key)), key, "left_anti")


def remove_sections(snap: Snapshot, ids: DataFrame) -> Snapshot:
    gone = _found_ids(ids, snap.section)
    return snap.with_tables(
        section=_drop(snap.section, "id", gone),
        section_class=_drop(snap.section_class, "section_id", gone),
        enrollment=_drop(snap.enrollment, "section_id", gone))


def remove_classes(snap: Snapshot, ids: DataFrame) -> Snapshot:
    return snap.with_tables(section_class=_drop(snap.section_class, "id",
                                                _found_ids(ids, snap.section_class)))


def remove_semesters(snap: Snapshot, ids: DataFrame) -> Snapshot:
    gone = _found_ids(ids, snap.semester)
    sections = snap.section.join(gone.select(F.col("id").alias("semester_id")), "semester_id",
                                 "left_semi").select("id")
    return remove_sections(snap, sections).with_tables(
        semester=_drop(snap.semester, "id", gone))


def prune_prerequisites(tokens: DataFrame, removed_courses: DataFrame) -> DataFrame:
    """Drop removed courses' own tokens and turn leaves naming them into NONE.

    A NONE leaf pushes null when the tokens are folded, an operator with one
    null operand returns the other, and a tree left with nothing counts as met.
    """
    gone = removed_courses.select(F.col("id").alias("course_id"))
    kept = tokens.join(gone, "course_id", "left_anti")
    named = gone.select(F.col("course_id").alias("prerequisite_id"), F.lit(True).alias("_gone"))
    return (kept.join(named, "prerequisite_id", "left")
            .select("course_id", "pos",
                    F.when(F.col("_gone").isNotNull(), F.lit("NONE")).otherwise(F.col("op"))
                    .alias("op"),
                    F.when(F.col("_gone").isNull(), F.col("prerequisite_id"))
                    .alias("prerequisite_id")))


def remove_courses(snap: Snapshot, ids: DataFrame) -> Snapshot:
    gone = _found_ids(ids, snap.course)
    sections = snap.section.join(gone.select(F.col("id").alias("course_id")), "course_id",
                                 "left_semi").select("id")
    tokens = prune_prerequisites(snap.prerequisite, gone)
    left = tokens.filter(F.col("op") == "COURSE").select("course_id").distinct()
    return remove_sections(snap, sections).with_tables(
        course=_forget_prerequisites(_drop(snap.course, "id", gone), snap.prerequisite, gone),
        major_course=_drop(snap.major_course, "course_id", gone),
        prerequisite=tokens.join(left, "course_id", "left_semi"))


def _forget_prerequisites(course: DataFrame, tokens: DataFrame, gone: DataFrame) -> DataFrame:
    """Courses whose stored trees name none of the ``gone`` ones; an emptied tree becomes null."""
    if "prerequisite" not in course.columns:
        return course
    leaves = gone.select(F.col("id").alias("prerequisite_id"))
    named = (tokens.join(leaves, "prerequisite_id", "left_semi").groupBy(F.col("course_id").alias("id"))
             .agg(F.collect_set("prerequisite_id").alias("_gone")))
    return (course.join(named, "id", "left")
            .withColumn("prerequisite", without_courses(F.col("prerequisite"), F.col("_gone")))
            .select(course.columns))


def remove_users(snap: Snapshot, ids: DataFrame) -> Snapshot:
    students = _found_ids(ids, snap.student)
    instructors = _found_ids(ids, snap.instructor)
    return snap.with_tables(
        student=_drop(snap.student, "id", students),
        enrollment=_drop(snap.enrollment, "student_id", students),
        instructor=_drop(snap.instructor, "id", instructors),
        section_class=_drop(snap.section_class, "instructor_id", instructors))


def remove_majors(snap: Snapshot, ids: DataFrame) -> Snapshot:
    gone = _found_ids(ids, snap.major)
    students = snap.student.join(gone.select(F.col("id").alias("major_id")), "major_id",
                                 "left_semi").select("id")
    return snap.with_tables(
        major=_drop(snap.major, "id", gone),
        major_course=_drop(snap.major_course, "major_id", gone),
        student=_drop(snap.student, "id", students),
        enrollment=_drop(snap.enrollment, "student_id", students))


def remove_departments(snap: Snapshot, ids: DataFrame) -> Snapshot:
    gone = _found_ids(ids, snap.department)
    majors = snap.major.join(gone.select(F.col("id").alias("department_id")), "department_id",
                             "left_semi").select("id")
    return remove_majors(snap, majors).with_tables(
        department=_drop(snap.department, "id", gone))
