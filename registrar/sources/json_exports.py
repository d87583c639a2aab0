"""Readers for JSON registration exports in the class-tagged format.

Three shapes occur:

* entity arrays: ``[{"@type": "....Department", "id": 1, "name": "..."}, ...]``
  for departments, majors, semesters, courses and users.  The tag is matched
  on its part after the last dot;
* keyed maps: ``{"<course id>": {"<semester id>": [sections...]}}``,
  ``{"<section id>": [classes...]}``, ``{"<student id>": {"<section id>": grade}}``,
  ``{"<major id>": [course ids]}`` and ``{"<course id>": prerequisite tree}``;
* positional request lists: ``[[args...], ...]`` for searches, enrolments and
  timetables.

A list or enum in an untyped position is written as ``[class name, value]``;
:func:`unwrap` removes that wrapper wherever it may appear.  Each file is one
JSON document read by one task, so a large export should be split over many
files (every file is read and the rows unioned; a key may occur in several).  The readers return tables
with the Parquet export schemas of :mod:`registrar.sources.exports`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from registrar.sources.exports import SCHEMAS

# Part of the class tag after its last dot, for each entity kind.
ENTITY_TAGS = {"department": "Department", "major": "Major", "semester": "Semester",
               "course": "Course", "user": None}
USER_TAGS = ("Student", "Instructor")


def tag_suffix(tag: Column) -> Column:
    return F.substring_index(tag, ".", -1)


def unwrap(json_text: Column) -> Column:
    """``[class name, value]`` -> value (as JSON text); anything else unchanged."""
    wrapped = (json_text.startswith('["')
               & (F.json_array_length(json_text) == 2)
               & F.get_json_object(json_text, "$[0]").rlike(r"\A[A-Za-z_$][\w$.]*\z"))
    return F.when(wrapped, F.get_json_object(json_text, "$[1]")).otherwise(json_text)


def _documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: (value) with the file's whole JSON text."""
    return spark.read.option("wholetext", "true").text(path)


def _array_items(docs: DataFrame) -> DataFrame:
    """(other columns, pos, item) for each element of each document's JSON array, as text."""
    return docs.select(*[c for c in docs.columns if c != "value"],
                       F.posexplode(F.from_json("value", "array<string>")).alias("pos", "item"))


def _documents_in_order(spark: SparkSession, path: str) -> DataFrame:
    """(value, start): each file's text and how many array elements the files before it hold.

    Files follow each other by path.  The running sum sees one short row per file.
    """
    docs = (spark.read.option("wholetext", "true").text(path)
            .select("value", F.col("_metadata.file_path").alias("file")))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = docs.select("file", F.json_array_length("value").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return docs.join(starts, "file").select("value", "start")


def read_entity_exports(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Typed rows of an entity array: department, major, semester, course or user."""
    items = _array_items(_documents(spark, path)).select("item")
    tag = tag_suffix(F.get_json_object("item", "$['@type']"))
    if kind == "user":
        items = items.filter(tag.isin(*USER_TAGS))
    else:
        items = items.filter(tag == ENTITY_TAGS[kind])
    def j(path_: str) -> Column:
        return F.get_json_object("item", path_)

    if kind == "department":
        out = items.select(j("$.id").cast("int").alias("id"), j("$.name").alias("name"))
    elif kind == "major":
        out = items.select(j("$.id").cast("int").alias("id"), j("$.name").alias("name"),
                           j("$.department.id").cast("int").alias("department_id"))
    elif kind == "semester":
        out = items.select(j("$.id").cast("int").alias("id"), j("$.name").alias("name"),
                           j("$.begin").cast("long").alias("begin"),
                           j("$.end").cast("long").alias("end"))
    elif kind == "course":
        out = items.select(j("$.id").alias("id"), j("$.name").alias("name"),
                           j("$.credit").cast("int").alias("credit"),
                           j("$.classHour").cast("int").alias("class_hour"),
                           unwrap(j("$.grading")).alias("grading"),
                           F.lit(None).cast("string").alias("prerequisite"))
    elif kind == "user":
        enrolled = j("$.enrolledDate")
        out = items.select(
            j("$.id").cast("long").alias("id"), j("$['@type']").alias("kind"),
            j("$.fullName").alias("full_name"),
            F.when(enrolled.rlike(r"\A-?[0-9]+\z"),
                   F.date_from_unix_date(enrolled.cast("int")))
            .otherwise(F.to_date(enrolled)).alias("enrolled_date"),
            j("$.major.id").cast("int").alias("major_id"))
    else:
        raise ValueError(f"unknown entity kind {kind!r}")
    return out


def _map_entries(spark: SparkSession, path: str) -> DataFrame:
    """(key, value) for each entry of each file's top-level JSON object, value as text."""
    return _documents(spark, path).select(
        F.explode(F.from_json("value", "map<string,string>")).alias("key", "value"))


def _list_items(json_list: Column) -> Column:
    return F.from_json(unwrap(json_list), "array<string>")


def _grade_text(value: Column) -> Column:
    """A grade map value as grade text: a mark object gives its mark, a wrapped
    enum its value, a plain string itself (values arrive as unquoted text)."""
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(value.startswith("{"), F.get_json_object(value, "$.mark"))
            .otherwise(unwrap(value)))


def normalize_tree(tree: Column) -> Column:
    """Tree JSON with inner ``@class`` tags as ``@type`` and ``XPrerequisite`` as ``X``."""
    renamed = F.regexp_replace(tree, '"@class"', '"@type"')
    return F.regexp_replace(renamed, r'("@type"\s*:\s*"[^"]*?)Prerequisite"', '$1"')


def read_keyed_exports(spark: SparkSession, path: str, kind: str,
                       link_kind: str | None = None) -> DataFrame:
    """Flatten a keyed map export.

    kind: ``sections`` (course -> semester -> sections), ``classes`` (section ->
    classes), ``grades`` (student -> section -> grade), ``major_courses`` (major
    -> course ids, with ``link_kind`` COMPULSORY or ELECTIVE) or
    ``prerequisites`` (course -> tree or null, as (id, prerequisite)).
    """
    entries = _map_entries(spark, path)
    if kind == "sections":
        terms = entries.select(F.col("key").alias("course_id"),
                               F.explode(F.from_json("value", "map<string,string>"))
                               .alias("semester_id", "sections"))
        rows = terms.select("course_id", "semester_id",
                            F.explode(_list_items(F.col("sections"))).alias("s"))
        def j(path_: str) -> Column:
            return F.get_json_object("s", path_)

        return rows.select(j("$.id").cast("long").alias("id"), "course_id",
                           F.col("semester_id").cast("int").alias("semester_id"),
                           j("$.name").alias("name"),
                           j("$.totalCapacity").cast("int").alias("total_capacity"),
                           j("$.leftCapacity").cast("int").alias("left_capacity"))
    if kind == "classes":
        rows = entries.select(F.col("key").cast("long").alias("section_id"),
                              F.explode(_list_items(F.col("value"))).alias("c"))
        def j(path_: str) -> Column:
            return F.get_json_object("c", path_)

        instructor = F.coalesce(j("$.instructor.id"), j("$.instructor"))
        return rows.select(
            j("$.id").cast("long").alias("id"), "section_id",
            instructor.cast("long").alias("instructor_id"),
            unwrap(j("$.dayOfWeek")).alias("day_of_week"),
            F.from_json(unwrap(j("$.weekList")), "array<int>").alias("week_list"),
            j("$.classBegin").cast("int").alias("class_begin"),
            j("$.classEnd").cast("int").alias("class_end"),
            j("$.location").alias("location"))
    if kind == "grades":
        rows = entries.select(F.col("key").cast("long").alias("student_id"),
                              F.explode(F.from_json("value", "map<string,string>"))
                              .alias("section_id", "g"))
        return rows.select("student_id", F.col("section_id").cast("long").alias("section_id"),
                           _grade_text(F.col("g")).alias("grade"))
    if kind == "major_courses":
        if link_kind not in ("COMPULSORY", "ELECTIVE"):
            raise ValueError("link_kind must be COMPULSORY or ELECTIVE")
        return entries.select(F.col("key").cast("int").alias("major_id"),
                              F.explode(_list_items(F.col("value"))).alias("course_id"),
                              F.lit(link_kind).alias("kind"))
    if kind == "prerequisites":
        return entries.select(F.col("key").alias("id"),
                              F.when(F.col("value") != "null", normalize_tree(F.col("value")))
                              .alias("prerequisite"))
    raise ValueError(f"unknown keyed export {kind!r}")


def read_courses(spark: SparkSession, courses_path: str, prerequisites_path: str) -> DataFrame:
    """The course export: entity rows joined with their prerequisite trees."""
    courses = read_entity_exports(spark, courses_path, "course").drop("prerequisite")
    trees = read_keyed_exports(spark, prerequisites_path, "prerequisites")
    return courses.join(trees, "id", "left").select(*SCHEMAS["courses"].fieldNames())


SEARCH_FIELDS = ["student_id", "semester_id", "cid", "name", "instructor", "day_of_week",
                 "class_time", "locations", "course_type", "ignore_full", "ignore_conflict",
                 "ignore_passed", "ignore_missing_prerequisites", "page_size", "page_index"]


def read_request_lists(spark: SparkSession, path: str, kind: str,
                       first_request_id: int = 0) -> DataFrame:
    """Typed request tables from positional argument lists.

    kind: ``search`` (15 arguments), ``enroll`` (student id, section id) or
    ``timetable`` (student id, epoch day).  ``request_id`` (and ``seq`` for
    enrolments) is ``first_request_id`` plus the position in the log, whose files
    follow each other by path.
    """
    items = _array_items(_documents_in_order(spark, path)).select(
        (F.col("start") + F.col("pos")).alias("pos"), F.from_json(unwrap(F.col("item")), "array<string>").alias("a"))
    rid = (F.lit(first_request_id) + F.col("pos")).cast("long")

    def arg(i: int) -> Column:
        return unwrap(F.get(F.col("a"), i))

    def text(i: int) -> Column:
        # Elements arrive as unquoted text for strings and as JSON text otherwise.
        return arg(i)

    if kind == "enroll":
        return items.select(rid.alias("request_id"), rid.alias("seq"),
                            arg(0).cast("long").alias("student_id"),
                            arg(1).cast("long").alias("section_id"))
    if kind == "timetable":
        return items.select(rid.alias("request_id"), arg(0).cast("long").alias("student_id"),
                            F.date_from_unix_date(arg(1).cast("int")).alias("date"))
    if kind == "search":
        schema = SCHEMAS["search_requests"]
        cols = [rid.alias("request_id")]
        for i, name in enumerate(SEARCH_FIELDS):
            dtype = schema[name].dataType
            if isinstance(dtype, T.ArrayType):
                col = F.from_json(arg(i), "array<string>")
            elif isinstance(dtype, T.StringType):
                col = text(i)
            else:
                col = text(i).cast(dtype)
            cols.append(col.alias(name))
        return items.select(*cols)
    raise ValueError(f"unknown request list {kind!r}")
