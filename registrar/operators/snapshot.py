"""The clean snapshot: the eleven validated tables every job reads.

``Validation`` runs the load rules over raw exports and keeps each status
table; ``Snapshot`` is the bundle of clean tables (the OK rows) that the
search, schedule, enrolment and removal jobs take.  A job that changes data
returns a new ``Snapshot``; nothing is updated in place.

Clean table columns:
    department(id, name)
    major(id, name, department_id)
    semester(id, name, begin_date, end_date)
    student(id, first_name, last_name, full_name, enrolled_date, major_id)
    instructor(id, first_name, last_name, full_name)
    course(id, name, credit, class_hour, is_pf_grading, grading, prerequisite)
    prerequisite(course_id, pos, op, prerequisite_id)
    major_course(major_id, course_id, is_compulsory)
    section(id, course_id, semester_id, name, total_capacity, left_capacity, full_name)
    section_class(id, section_id, instructor_id, day, week_mask, class_begin, class_end, location)
    enrollment(student_id, section_id, grade)     grade is the stored code
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators import validate as V
from registrar.session import checkpoint_dir
from registrar.sources.exports import Exports

TABLES = ("department", "major", "semester", "student", "instructor", "course",
          "prerequisite", "major_course", "section", "section_class", "enrollment")


@dataclass(frozen=True)
class Snapshot:
    department: DataFrame
    major: DataFrame
    semester: DataFrame
    student: DataFrame
    instructor: DataFrame
    course: DataFrame
    prerequisite: DataFrame
    major_course: DataFrame
    section: DataFrame
    section_class: DataFrame
    enrollment: DataFrame

    def with_tables(self, **tables: DataFrame) -> "Snapshot":
        """A new snapshot with some tables replaced."""
        return replace(self, **tables)

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    @property
    def spark(self) -> SparkSession:
        return self.section.sparkSession


_VALIDATIONS: dict[tuple[str, str], "Validation"] = {}


class Validation:
    """Status tables of every load rule over one set of raw exports.

    Each status table is checkpointed when first used, so a child table is
    validated against its parents' stored result rather than re-deriving
    them, and later jobs read the stored tables.  ``of`` keeps one validation
    per session and export folder: an export folder is treated as immutable
    (a new export goes to a new folder); :func:`forget` drops a folder.
    """

    def __init__(self, exports: Exports, materialize: bool = True):
        self.exports = exports
        self.materialize = materialize

    @classmethod
    def of(cls, spark: SparkSession, tables_dir: str) -> "Validation":
        key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"))
        found = _VALIDATIONS.get(key)
        if found is None or found.exports.spark is not spark:
            found = cls(Exports(spark, tables_dir))
            _VALIDATIONS[key] = found
        return found

    @staticmethod
    def forget(tables_dir: str | None = None) -> None:
        """Drop remembered validations (of one folder, or all)."""
        for key in list(_VALIDATIONS):
            if tables_dir is None or key[1] == tables_dir.rstrip("/"):
                del _VALIDATIONS[key]

    def _store(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        checkpoint_dir(df.sparkSession)
        return df.checkpoint()

    # statuses, parents first
    @cached_property
    def departments(self) -> DataFrame:
        return self._store(V.load_departments(self.exports.departments))

    @cached_property
    def majors(self) -> DataFrame:
        return self._store(V.load_majors(self.exports.majors, self.clean_department))

    @cached_property
    def semesters(self) -> DataFrame:
        return self._store(V.load_semesters(self.exports.semesters))

    @cached_property
    def split_users(self) -> DataFrame:
        return V.split_users(self.exports.users)

    @cached_property
    def students(self) -> DataFrame:
        return self._store(V.load_students(self.split_users, self.clean_major))

    @cached_property
    def instructors(self) -> DataFrame:
        return self._store(V.load_instructors(self.split_users))

    @cached_property
    def _courses(self) -> tuple[DataFrame, DataFrame]:
        return V.load_courses(self.exports.courses)

    @property
    def courses(self) -> DataFrame:
        return self._courses[0]

    @property
    def tokens(self) -> DataFrame:
        return self._courses[1]

    @cached_property
    def major_courses(self) -> DataFrame:
        return self._store(V.load_major_courses(self.exports.major_courses, self.clean_major,
                                                self.clean_course))

    @cached_property
    def sections(self) -> DataFrame:
        return self._store(V.load_sections(self.exports.course_sections, self.clean_course,
                                           self.clean_semester))

    @cached_property
    def classes(self) -> DataFrame:
        return self._store(V.load_classes(self.exports.section_classes, self.clean_section,
                                          self.clean_instructor))

    @cached_property
    def enrollments(self) -> DataFrame:
        return self._store(V.load_enrollments(self.exports.student_grades, self.clean_student,
                                              self.clean_section, self.clean_course))

    # clean tables
    @staticmethod
    def _ok(df: DataFrame) -> DataFrame:
        return df.filter(F.col("status") == V.OK).drop("status")

    @cached_property
    def clean_department(self) -> DataFrame:
        return self._ok(self.departments)

    @cached_property
    def clean_major(self) -> DataFrame:
        return self._ok(self.majors)

    @cached_property
    def clean_semester(self) -> DataFrame:
        return self._ok(self.semesters)

    @cached_property
    def clean_student(self) -> DataFrame:
        return self._ok(self.students)

    @cached_property
    def clean_instructor(self) -> DataFrame:
        return self._ok(self.instructors)

    @cached_property
    def clean_course(self) -> DataFrame:
        return self._ok(self.courses)

    @cached_property
    def clean_major_course(self) -> DataFrame:
        return (self._ok(self.major_courses)
                .select("major_id", "course_id",
                        (F.col("kind") == "COMPULSORY").alias("is_compulsory")))

    @cached_property
    def clean_section(self) -> DataFrame:
        return self._ok(self.sections)

    @cached_property
    def clean_class(self) -> DataFrame:
        return (self._ok(self.classes)
                .select("id", "section_id", "instructor_id", "day", "week_mask",
                        "class_begin", "class_end", "location"))

    @cached_property
    def clean_enrollment(self) -> DataFrame:
        # Stored once: every job joins enrolments, and the distinct is a shuffle.
        return self._store(self._ok(self.enrollments)
                           .select("student_id", "section_id", F.col("code").alias("grade"))
                           .distinct())

    @cached_property
    def named_section(self) -> DataFrame:
        """Clean sections with their display name, stored once for every job."""
        course = self.clean_course.select(F.col("id").alias("course_id"),
                                          F.col("name").alias("course_name"))
        return self._store(
            self.clean_section.join(course, "course_id")
            .select("id", "course_id", "semester_id", "name", "total_capacity", "left_capacity",
                    F.concat("course_name", F.lit("["), "name", F.lit("]")).alias("full_name")))

    @cached_property
    def snapshot(self) -> Snapshot:
        course = self.clean_course
        section = self.named_section
        return Snapshot(
            department=self.clean_department,
            major=self.clean_major,
            semester=self.clean_semester,
            student=self.clean_student.select("id", "first_name", "last_name", "full_name",
                                              "enrolled_date", "major_id"),
            instructor=self.clean_instructor.select("id", "first_name", "last_name",
                                                    "full_name"),
            course=course.select("id", "name", "credit", "class_hour", "is_pf_grading",
                                 "grading", "prerequisite"),
            prerequisite=self.tokens,
            major_course=self.clean_major_course,
            section=section,
            section_class=self.clean_class,
            enrollment=self.clean_enrollment,
        )


def snapshot_from_exports(spark: SparkSession, tables_dir: str) -> Snapshot:
    """Validate the exports in ``tables_dir`` and return the clean snapshot."""
    return Validation.of(spark, tables_dir).snapshot
