"""Catalogue scans and batch lookups.

Every lookup takes a table of requested keys and answers all of them with one
left join, so an unknown key gives a NOT_FOUND row instead of an error, and
"found but empty" stays distinct from "not found".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions import weeks
from registrar.operators.snapshot import Snapshot

OK = "OK"
NOT_FOUND = "NOT_FOUND"


def _found(flag: str) -> F.Column:
    return F.when(F.col(flag).isNotNull(), F.lit(OK)).otherwise(F.lit(NOT_FOUND))


def list_catalog(snap: Snapshot) -> DataFrame:
    """All clean courses, departments and semesters in one listing."""
    courses = snap.course.select(
        F.lit("course").alias("kind"), F.col("id").cast("string").alias("id"), "name",
        "grading", F.lit(None).cast("date").alias("begin_date"),
        F.lit(None).cast("date").alias("end_date"))
    departments = snap.department.select(
        F.lit("department").alias("kind"), F.col("id").cast("string").alias("id"), "name",
        F.lit(None).cast("string").alias("grading"), F.lit(None).cast("date").alias("begin_date"),
        F.lit(None).cast("date").alias("end_date"))
    semesters = snap.semester.select(
        F.lit("semester").alias("kind"), F.col("id").cast("string").alias("id"), "name",
        F.lit(None).cast("string").alias("grading"), "begin_date", "end_date")
    return courses.unionByName(departments).unionByName(semesters)


def section_full_names(snap: Snapshot) -> DataFrame:
    """Each clean section with its display name ``course name[section name]``."""
    courses = snap.course.select(F.col("id").alias("course_id"), F.col("name").alias("course_name"))
    return (snap.section.join(courses, "course_id")
            .select(F.col("id").alias("section_id"), "course_id", "course_name",
                    F.col("name").alias("section_name"), "full_name"))


def lookup_departments(snap: Snapshot, ids: DataFrame) -> DataFrame:
    """(kind, id, status, name, begin_date, end_date) for requested department ids."""
    found = snap.department.select("id", "name", F.lit(True).alias("_found"))
    return (ids.select("id").distinct().join(found, "id", "left")
            .select(F.lit("department").alias("kind"), "id", _found("_found").alias("status"),
                    "name", F.lit(None).cast("date").alias("begin_date"),
                    F.lit(None).cast("date").alias("end_date")))


def lookup_semesters(snap: Snapshot, ids: DataFrame) -> DataFrame:
    """(kind, id, status, name, begin_date, end_date) for requested semester ids."""
    found = snap.semester.select("id", "name", "begin_date", "end_date",
                                 F.lit(True).alias("_found"))
    return (ids.select("id").distinct().join(found, "id", "left")
            .select(F.lit("semester").alias("kind"), "id", _found("_found").alias("status"),
                    "name", "begin_date", "end_date"))


def majors_with_department(snap: Snapshot, major_ids: DataFrame) -> DataFrame:
    """Each requested major with its department, or NOT_FOUND."""
    majors = (snap.major.join(snap.department.select(F.col("id").alias("department_id"),
                                                     F.col("name").alias("department_name")),
                              "department_id")
              .select(F.col("id").alias("major_id"), "name", "department_id", "department_name",
                      F.lit(True).alias("_found")))
    return (major_ids.select("major_id").distinct().join(majors, "major_id", "left")
            .select("major_id", _found("_found").alias("status"), "name", "department_id",
                    "department_name"))


def _student_majors(snap: Snapshot) -> DataFrame:
    return (snap.student.select(F.col("id").alias("student_id"), "full_name", "enrolled_date",
                                "major_id")
            .join(snap.major.select(F.col("id").alias("major_id"),
                                    F.col("name").alias("major_name"), "department_id"),
                  "major_id")
            .join(snap.department.select(F.col("id").alias("department_id"),
                                         F.col("name").alias("department_name")),
                  "department_id"))


def student_major(snap: Snapshot, student_ids: DataFrame) -> DataFrame:
    """Each requested student's major and department, or NOT_FOUND."""
    found = _student_majors(snap).select("student_id", "major_id", "major_name",
                                         "department_id", "department_name",
                                         F.lit(True).alias("_found"))
    return (student_ids.select("student_id").distinct().join(found, "student_id", "left")
            .select("student_id", _found("_found").alias("status"), "major_id", "major_name",
                    "department_id", "department_name"))


def sections_in_semester(snap: Snapshot, pairs: DataFrame) -> DataFrame:
    """Sections of each requested (course_id, semester_id).

    An unknown course or semester gives one NOT_FOUND row; a known pair without
    sections gives one OK row with null section columns.
    """
    req = (pairs.select("course_id", "semester_id").distinct()
           .join(snap.course.select(F.col("id").alias("course_id"), F.lit(True).alias("_c")),
                 "course_id", "left")
           .join(snap.semester.select(F.col("id").alias("semester_id"), F.lit(True).alias("_s")),
                 "semester_id", "left")
           .withColumn("_ok", F.col("_c").isNotNull() & F.col("_s").isNotNull()))
    sections = snap.section.select("course_id", "semester_id", F.col("id").alias("section_id"),
                                   "name", "total_capacity", "left_capacity")
    r = req.alias("r")
    s = sections.alias("s")
    joined = r.join(s, (F.col("r.course_id") == F.col("s.course_id"))
                    & (F.col("r.semester_id") == F.col("s.semester_id")) & F.col("r._ok"), "left")
    return joined.select(
        F.col("r.course_id").alias("course_id"), F.col("r.semester_id").alias("semester_id"),
        F.when(F.col("r._ok"), F.lit(OK)).otherwise(F.lit(NOT_FOUND)).alias("status"),
        F.col("s.section_id").alias("section_id"), F.col("s.name").alias("name"),
        F.col("s.total_capacity").alias("total_capacity"),
        F.col("s.left_capacity").alias("left_capacity"))


def course_by_section(snap: Snapshot, section_ids: DataFrame) -> DataFrame:
    """The course of each requested section, or NOT_FOUND."""
    found = (snap.section.select(F.col("id").alias("section_id"), "course_id")
             .join(snap.course.select(F.col("id").alias("course_id"), "name", "credit",
                                      "class_hour", "grading"), "course_id")
             .withColumn("_found", F.lit(True)))
    return (section_ids.select("section_id").distinct().join(found, "section_id", "left")
            .select("section_id", _found("_found").alias("status"), "course_id", "name",
                    "credit", "class_hour", "grading"))


def section_by_class(snap: Snapshot, class_ids: DataFrame) -> DataFrame:
    """The section of each requested class meeting, or NOT_FOUND."""
    found = (snap.section_class.select(F.col("id").alias("class_id"), "section_id")
             .join(snap.section.select(F.col("id").alias("section_id"), "name",
                                       "total_capacity", "left_capacity"), "section_id")
             .withColumn("_found", F.lit(True)))
    return (class_ids.select("class_id").distinct().join(found, "class_id", "left")
            .select("class_id", _found("_found").alias("status"), "section_id", "name",
                    "total_capacity", "left_capacity"))


def class_details(snap: Snapshot) -> DataFrame:
    """Clean classes with instructor name and decoded week list."""
    instructors = snap.instructor.select(F.col("id").alias("instructor_id"),
                                         F.col("full_name").alias("instructor_name"))
    return (snap.section_class.join(instructors, "instructor_id", "left")
            .select("section_id", F.col("id").alias("class_id"), "instructor_id",
                    "instructor_name", "day", weeks.mask_weeks(F.col("week_mask")).alias("weeks"),
                    "class_begin", "class_end", "location"))


def section_classes_detail(snap: Snapshot, section_ids: DataFrame) -> DataFrame:
    """Classes of each requested section; a known section without classes gives one
    OK row with null class columns, an unknown one a NOT_FOUND row."""
    req = (section_ids.select("section_id").distinct()
           .join(snap.section.select(F.col("id").alias("section_id"), F.lit(True).alias("_found")),
                 "section_id", "left"))
    r = req.alias("r")
    c = class_details(snap).alias("c")
    joined = r.join(c, (F.col("r.section_id") == F.col("c.section_id")) & F.col("r._found")
                    .isNotNull(), "left")
    return joined.select(
        F.col("r.section_id").alias("section_id"), _found("r._found").alias("status"),
        "c.class_id", "c.instructor_id", "c.instructor_name", "c.day", "c.weeks",
        "c.class_begin", "c.class_end", "c.location")


def course_roster(snap: Snapshot) -> DataFrame:
    """Students enrolled in each (course, semester), once per section they hold."""
    sections = snap.section.select(F.col("id").alias("section_id"), "course_id", "semester_id")
    return (snap.enrollment.select("student_id", "section_id")
            .join(sections, "section_id")
            .join(_student_majors(snap), "student_id")
            .select("course_id", "semester_id", "section_id", "student_id", "full_name",
                    "enrolled_date", "major_id", "major_name", "department_id",
                    "department_name"))


def instructed_sections(snap: Snapshot) -> DataFrame:
    """Each section an instructor teaches in a semester, once."""
    pairs = snap.section_class.select("instructor_id", "section_id").distinct()
    return (pairs.join(snap.section.select(F.col("id").alias("section_id"), "semester_id",
                                           "name", "total_capacity", "left_capacity"),
                       "section_id")
            .select("instructor_id", "semester_id", "section_id", "name", "total_capacity",
                    "left_capacity"))


def all_users(snap: Snapshot) -> DataFrame:
    """Clean students (with major and department) and clean instructors."""
    students = _student_majors(snap).select(
        F.col("student_id").alias("id"), F.lit(True).alias("is_student"), "full_name",
        "enrolled_date", "major_id", "major_name", "department_id", "department_name")
    instructors = snap.instructor.select(
        "id", F.lit(False).alias("is_student"), "full_name",
        F.lit(None).cast("date").alias("enrolled_date"), F.lit(None).cast("int").alias("major_id"),
        F.lit(None).cast("string").alias("major_name"),
        F.lit(None).cast("int").alias("department_id"),
        F.lit(None).cast("string").alias("department_name"))
    return students.unionByName(instructors)


def lookup_users(snap: Snapshot, user_ids: DataFrame) -> DataFrame:
    """Each requested id as a user; the student row wins when the id is both."""
    users = all_users(snap)
    best = (users.groupBy("id")
            .agg(F.max_by(F.struct(*[c for c in users.columns if c != "id"]),
                          F.col("is_student")).alias("u"))
            .select(F.col("id").alias("user_id"), "u.*", F.lit(True).alias("_found")))
    return (user_ids.select("user_id").distinct().join(best, "user_id", "left")
            .select("user_id", _found("_found").alias("status"), "is_student", "full_name",
                    "enrolled_date", "major_id", "major_name", "department_id",
                    "department_name"))
