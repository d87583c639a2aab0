"""Raw registration exports, read as Parquet with explicit schemas.

Each export is one Parquet table in a folder.  Reading with a declared schema
keeps types stable across files and lets the scan prune columns and push
filters down; nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEPARTMENTS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])
MAJORS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("department_id", T.IntegerType()),
])
SEMESTERS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("begin", T.LongType()),
    T.StructField("end", T.LongType()),
])
COURSES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("credit", T.IntegerType()),
    T.StructField("class_hour", T.IntegerType()),
    T.StructField("grading", T.StringType()),
    T.StructField("prerequisite", T.StringType()),
])
MAJOR_COURSES = T.StructType([
    T.StructField("major_id", T.IntegerType()),
    T.StructField("course_id", T.StringType()),
    T.StructField("kind", T.StringType()),
])
USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("enrolled_date", T.DateType()),
    T.StructField("major_id", T.IntegerType()),
])
COURSE_SECTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("course_id", T.StringType()),
    T.StructField("semester_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("total_capacity", T.IntegerType()),
    T.StructField("left_capacity", T.IntegerType()),
])
SECTION_CLASSES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("section_id", T.LongType()),
    T.StructField("instructor_id", T.LongType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("week_list", T.ArrayType(T.IntegerType())),
    T.StructField("class_begin", T.IntegerType()),
    T.StructField("class_end", T.IntegerType()),
    T.StructField("location", T.StringType()),
])
STUDENT_GRADES = T.StructType([
    T.StructField("student_id", T.LongType()),
    T.StructField("section_id", T.LongType()),
    T.StructField("grade", T.StringType()),
])
REGISTRATION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("student_id", T.LongType()),
    T.StructField("section_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("grade", T.StringType()),
])
SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("student_id", T.LongType()),
    T.StructField("semester_id", T.IntegerType()),
    T.StructField("cid", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("instructor", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("class_time", T.ShortType()),
    T.StructField("locations", T.ArrayType(T.StringType())),
    T.StructField("course_type", T.StringType()),
    T.StructField("ignore_full", T.BooleanType()),
    T.StructField("ignore_conflict", T.BooleanType()),
    T.StructField("ignore_passed", T.BooleanType()),
    T.StructField("ignore_missing_prerequisites", T.BooleanType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("page_index", T.IntegerType()),
])
TIMETABLE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("student_id", T.LongType()),
    T.StructField("date", T.DateType()),
])

LISTING_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("semester_id", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("page_index", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "majors": MAJORS,
    "semesters": SEMESTERS,
    "courses": COURSES,
    "major_courses": MAJOR_COURSES,
    "users": USERS,
    "course_sections": COURSE_SECTIONS,
    "section_classes": SECTION_CLASSES,
    "student_grades": STUDENT_GRADES,
    "registration_requests": REGISTRATION_REQUESTS,
    "rush_requests": REGISTRATION_REQUESTS,
    "search_requests": SEARCH_REQUESTS,
    "timetable_requests": TIMETABLE_REQUESTS,
    "listing_requests": LISTING_REQUESTS,
}


def read_export(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one export table ``<tables_dir>/<name>.parquet`` with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Exports:
    """The raw exports of one folder, each read on first use."""

    spark: SparkSession
    tables_dir: str

    def table(self, name: str) -> DataFrame:
        return read_export(self.spark, self.tables_dir, name)

    @cached_property
    def departments(self) -> DataFrame:
        return self.table("departments")

    @cached_property
    def majors(self) -> DataFrame:
        return self.table("majors")

    @cached_property
    def semesters(self) -> DataFrame:
        return self.table("semesters")

    @cached_property
    def courses(self) -> DataFrame:
        return self.table("courses")

    @cached_property
    def major_courses(self) -> DataFrame:
        return self.table("major_courses")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def course_sections(self) -> DataFrame:
        return self.table("course_sections")

    @cached_property
    def section_classes(self) -> DataFrame:
        return self.table("section_classes")

    @cached_property
    def student_grades(self) -> DataFrame:
        return self.table("student_grades")

    @cached_property
    def registration_requests(self) -> DataFrame:
        return self.table("registration_requests")

    @cached_property
    def search_requests(self) -> DataFrame:
        return self.table("search_requests")

    @cached_property
    def listing_requests(self) -> DataFrame:
        return self.table("listing_requests")

    @cached_property
    def timetable_requests(self) -> DataFrame:
        return self.table("timetable_requests")


def from_frames(spark: SparkSession, **frames: DataFrame) -> "Exports":
    """Build an :class:`Exports` from DataFrames already in hand (tests, streams)."""
    exports = Exports(spark, "")
    for name, df in frames.items():
        if name not in SCHEMAS:
            raise KeyError(f"unknown export table {name!r}")
        exports.__dict__[name] = df
    return exports
