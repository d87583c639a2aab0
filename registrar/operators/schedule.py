"""Timetables and clashes.

Two class meetings clash when they fall on the same weekday, share a teaching
week and their period ranges overlap, ends included.  Joins between meetings
always carry the weekday (and the student and semester when there is one) as
equality keys, so Spark plans a hash or sort-merge join with the week and
period tests as a residual, never a nested loop.

Catalogue-wide clash searches (a section against every section of its term)
compare blocks of sections, see ``clash_blocks``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions import calendar, weeks
from registrar.functions.clash import clash_names, classes_clash
from registrar.operators import clash_blocks
from registrar.operators.snapshot import Snapshot

SLOT = ["day", "week_mask", "class_begin", "class_end"]


def held_sections(snap: Snapshot) -> DataFrame:
    """(student_id, section_id, course_id, semester_id) for every enrolment, graded or not."""
    sections = snap.section.select(F.col("id").alias("section_id"), "course_id", "semester_id")
    return snap.enrollment.select("student_id", "section_id").join(sections, "section_id")


def class_slots(snap: Snapshot) -> DataFrame:
    """(semester_id, section_id, class_id, day, week_mask, class_begin, class_end)."""
    sections = snap.section.select(F.col("id").alias("section_id"), "semester_id")
    return (snap.section_class.select(F.col("id").alias("class_id"), "section_id", *SLOT)
            .join(sections, "section_id"))


def section_slots(snap: Snapshot) -> DataFrame:
    """(section_id, course_id, semester_id, left_capacity, full_name, slots) of every section.

    Slots are the distinct times of its classes, null without classes.
    """
    slots = (snap.section_class.select("section_id", F.struct(*SLOT).alias("slot"))
             .groupBy("section_id").agg(F.collect_set("slot").alias("slots")))
    return (snap.section.select(F.col("id").alias("section_id"), "course_id", "semester_id",
                                "left_capacity", "full_name").join(slots, "section_id", "left"))


def clean_requests(snap: Snapshot, requests: DataFrame) -> DataFrame:
    """Distinct (student_id, section_id) requests whose student and section are clean,
    with the requested section's course_id and semester_id."""
    students = snap.student.select(F.col("id").alias("student_id")).distinct()
    sections = snap.section.select(F.col("id").alias("section_id"), "course_id", "semester_id")
    return (requests.select("student_id", "section_id").distinct()
            .join(students, "student_id", "left_semi")
            .join(sections, "section_id"))


def course_conflicts(snap: Snapshot, requests: DataFrame) -> DataFrame:
    """Held sections, other than the requested one, of the requested course and term."""
    req = clean_requests(snap, requests)
    held = held_sections(snap).select("student_id", "course_id", "semester_id",
                                      F.col("section_id").alias("held_section_id"))
    return (req.join(held, ["student_id", "course_id", "semester_id"])
            .filter(F.col("held_section_id") != F.col("section_id"))
            .select("student_id", "section_id", "held_section_id"))


def time_conflicts(snap: Snapshot, requests: DataFrame) -> DataFrame:
    """Clashing pairs of a requested section's class and a class of another held
    section of the same term."""
    req = clean_requests(snap, requests)
    slots = class_slots(snap)
    req_classes = req.select("student_id", "section_id", "semester_id").join(
        slots.drop("semester_id"), "section_id")
    held = held_sections(snap).select("student_id", F.col("section_id").alias("held_section_id"))
    held_classes = held.join(
        slots.select(F.col("section_id").alias("held_section_id"),
                     F.col("class_id").alias("held_class_id"), "semester_id",
                     *[F.col(c).alias("h_" + c) for c in SLOT]),
        "held_section_id")
    a = req_classes.alias("a")
    b = held_classes.alias("b")
    cond = ((F.col("a.student_id") == F.col("b.student_id"))
            & (F.col("a.semester_id") == F.col("b.semester_id"))
            & (F.col("a.day") == F.col("b.h_day"))
            & (F.col("a.section_id") != F.col("b.held_section_id"))
            & classes_clash(F.col("a.day"), F.col("a.week_mask"), F.col("a.class_begin"),
                            F.col("a.class_end"), F.col("b.h_day"), F.col("b.h_week_mask"),
                            F.col("b.h_class_begin"), F.col("b.h_class_end")))
    return a.join(b, cond).select(
        F.col("a.student_id").alias("student_id"), F.col("a.section_id").alias("section_id"),
        F.col("a.class_id").alias("class_id"), F.col("b.held_class_id").alias("held_class_id"),
        F.col("b.held_section_id").alias("held_section_id"))


def detect_conflicts(snap: Snapshot, requests: DataFrame) -> DataFrame:
    """Per clean request: whether it clashes by course, by time, or either."""
    req = clean_requests(snap, requests).select("student_id", "section_id")
    by_course = (course_conflicts(snap, requests).select("student_id", "section_id").distinct()
                 .withColumn("course_conflict", F.lit(True)))
    by_time = (time_conflicts(snap, requests).select("student_id", "section_id").distinct()
               .withColumn("time_conflict", F.lit(True)))
    out = (req.join(by_course, ["student_id", "section_id"], "left")
           .join(by_time, ["student_id", "section_id"], "left")
           .select("student_id", "section_id",
                   F.coalesce("course_conflict", F.lit(False)).alias("course_conflict"),
                   F.coalesce("time_conflict", F.lit(False)).alias("time_conflict")))
    return out.withColumn("conflict", F.col("course_conflict") | F.col("time_conflict"))


def holdings(snap: Snapshot, terms: DataFrame) -> DataFrame:
    """(student_id, semester_id, courses, slots) of what students hold in the given terms, if anything."""
    held = (snap.enrollment.select("student_id", "section_id").join(section_slots(snap), "section_id")
            .join(terms, ["student_id", "semester_id"], "left_semi"))
    return held.groupBy("student_id", "semester_id").agg(
        F.collect_set("course_id").alias("courses"), F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots"))


def section_conflicts(snap: Snapshot, section_ids: DataFrame) -> DataFrame:
    """For each requested clean section: the distinct full names of the sections of
    its term with the same course (itself included) or a clashing class."""
    sections = section_slots(snap)
    asked = sections.join(section_ids.select("section_id").distinct(), "section_id", "left_semi").select(
        "semester_id", F.col("section_id").alias("asked"), F.array("course_id").alias("courses"), "slots")
    names = sections.groupBy("semester_id", F.col("full_name").alias("found")).agg(
        F.collect_set("course_id").alias("courses"), F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots"))
    return clash_blocks.compared(asked, names, clash=True).toDF("section_id", "full_name")


def blocked_sections(snap: Snapshot, searches: DataFrame) -> DataFrame:
    """Sections of a searched term that clash with anything the student holds there.

    ``searches`` has (student_id, semester_id).  Sections of a held course and
    sections with a class clashing a held class are blocked; held sections are
    blocked themselves.
    """
    students = snap.student.select(F.col("id").alias("student_id")).distinct()
    terms = snap.semester.select(F.col("id").alias("semester_id"))
    req = (searches.select("student_id", "semester_id").distinct()
           .join(students, "student_id", "left_semi").join(terms, "semester_id", "left_semi"))
    asked = holdings(snap, req).withColumn("asked", F.struct("student_id", "semester_id"))
    sections = section_slots(snap).select("semester_id", F.col("section_id").alias("found"), F.array("course_id").alias("courses"), "slots")
    return (clash_blocks.compared(asked, sections, clash=True)
            .select("asked.student_id", "asked.semester_id", F.col("found").alias("section_id")))


def conflict_course_names(snap: Snapshot, requests: DataFrame) -> DataFrame:
    """Sorted distinct full names of the student's own sections that clash with the
    requested one (same course or clashing class, in its term); empty when none."""
    sections = section_slots(snap)
    students = snap.student.select(F.col("id").alias("student_id")).distinct()
    held = (snap.enrollment.select("student_id", "section_id").join(sections, "section_id")
            .groupBy("student_id", "semester_id")
            .agg(F.collect_list(F.struct("full_name", "course_id", "slots")).alias("held")))
    names = clash_names(F.col("held"), F.col("course_id"), F.col("slots"))
    return (requests.select("student_id", "section_id").distinct()
            .join(students, "student_id", "left_semi").join(sections, "section_id")
            .join(held, ["student_id", "semester_id"], "left")
            .select("student_id", "section_id",
                    F.coalesce(names, F.array().cast("array<string>")).alias("names")))


def semester_days(snap: Snapshot) -> DataFrame:
    """One row per calendar day of each clean term: (date, semester_id, begin_date)."""
    return snap.semester.select(
        F.col("id").alias("semester_id"), "begin_date",
        F.explode(F.sequence("begin_date", "end_date")).alias("date"))


def semester_week(snap: Snapshot, dates: DataFrame) -> DataFrame:
    """The term containing each requested date and its teaching week.

    Terms are expanded to their days, so the lookup is an equality join on the
    date.  If terms overlap, the later start wins, then the lower id.
    """
    days = semester_days(snap)
    found = (dates.select("date").distinct().join(days, "date")
             .groupBy("date")
             .agg(F.max_by(F.struct("semester_id", "begin_date"),
                           F.struct(F.col("begin_date"), -F.col("semester_id"))).alias("t")))
    return (dates.select("date").distinct().join(found, "date", "left")
            .select("date", F.col("t.semester_id").alias("semester_id"),
                    calendar.teaching_week(F.col("date"), F.col("t.begin_date")).alias("week")))


def weekly_timetable(snap: Snapshot, requests: DataFrame) -> DataFrame:
    """The class meetings each (request_id, student_id, date) attends that week."""
    req = requests.select("request_id", "student_id", "date")
    weeks_of = semester_week(snap, req.select("date")).filter(F.col("semester_id").isNotNull())
    req = req.join(weeks_of, "date")
    held = held_sections(snap).select("student_id", "section_id", "semester_id")
    instructors = snap.instructor.select(F.col("id").alias("instructor_id"),
                                         F.col("full_name").alias("instructor_name"))
    sections = snap.section.select(F.col("id").alias("section_id"), "full_name")
    classes = (snap.section_class.select(F.col("id").alias("class_id"), "section_id",
                                         "instructor_id", "day", "week_mask", "class_begin",
                                         "class_end", "location"))
    return (req.join(held, ["student_id", "semester_id"])
            .join(classes, "section_id")
            .filter(weeks.has_week(F.col("week_mask"), F.col("week")))
            .join(sections, "section_id")
            .join(instructors, "instructor_id", "left")
            .select("request_id", "class_id", "day", "full_name", "instructor_name",
                    "class_begin", "class_end", "location"))


ENTRY_FIELDS = ["full_name", "instructor_name", "class_begin", "class_end", "location"]


def timetable_by_day(snap: Snapshot, requests: DataFrame) -> DataFrame:
    """Seven rows per request, Monday to Sunday, each with that day's meetings
    sorted by start period; empty days give an empty list."""
    rows = weekly_timetable(snap, requests)
    order = F.struct("class_begin", "class_end", "full_name", "instructor_name", "location")
    per_day = (rows.select("request_id", "day", order.alias("e")).distinct()
               .groupBy("request_id", "day")
               .agg(F.array_sort(F.collect_list("e")).alias("sorted"))
               .select("request_id", "day",
                       F.transform("sorted", lambda e: F.struct(
                           *[e.getField(c).alias(c) for c in ENTRY_FIELDS])).alias("entries")))
    entry_type = ("array<struct<full_name:string,instructor_name:string,class_begin:int,"
                  "class_end:int,location:string>>")
    days = requests.select("request_id").distinct().select(
        "request_id", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("day"))
    return (days.join(per_day, ["request_id", "day"], "left")
            .select("request_id", "day",
                    F.coalesce("entries", F.array().cast(entry_type)).alias("entries")))
