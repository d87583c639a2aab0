"""Loading a further export into an existing snapshot.

Rows whose key the snapshot already holds are refused (KEY_EXISTS), and so
are departments, majors and semesters whose exact name the snapshot already
uses (NAME_TAKEN).  The remaining rows are validated by the ordinary load
rules together with the snapshot's own rows, written back in export form, so
a new row may reference a parent that is already in the snapshot or arrives
in the same export.  Because new rows never share a key or a unique name with
an existing one, every existing row stays accepted and keeps its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions import calendar, weeks
from registrar.operators.snapshot import Snapshot, Validation
from registrar.plans.importing import row_counts
from registrar.sources.exports import Exports, from_frames

# Export table -> (snapshot table, key columns in the export, name column or None)
KEYS = {
    "departments": ("department", ["id"], "name"),
    "majors": ("major", ["id"], "name"),
    "semesters": ("semester", ["id"], "name"),
    "users": (None, ["id", "kind"], None),
    "courses": ("course", ["id"], None),
    "major_courses": ("major_course", ["major_id", "course_id"], None),
    "course_sections": ("section", ["id"], None),
    "section_classes": ("section_class", ["id"], None),
    "student_grades": ("enrollment", ["student_id", "section_id"], None),
}


def snapshot_as_exports(snap: Snapshot) -> dict[str, DataFrame]:
    """The snapshot's rows in export form (the inverse of validation for clean rows)."""
    day_name = F.element_at(F.array(*[F.lit(d) for d in calendar.WEEKDAYS]), F.col("day"))

    def ms(c):
        return (F.unix_date(c).cast("long") * 86_400_000
                - calendar.UNIVERSITY_UTC_OFFSET_HOURS * 3_600_000)

    grade = (F.when(F.col("grade") == -1, F.lit("PASS")).when(F.col("grade") == -2, F.lit("FAIL"))
             .otherwise(F.col("grade").cast("string")))
    return {
        "departments": snap.department.select("id", "name"),
        "majors": snap.major.select("id", "name", "department_id"),
        "semesters": snap.semester.select("id", "name", ms(F.col("begin_date")).alias("begin"),
                                          ms(F.col("end_date")).alias("end")),
        "users": snap.student.select(
            "id", F.lit("registrar.Student").alias("kind"),
            F.concat("first_name", F.lit(","), "last_name").alias("full_name"),
            "enrolled_date", "major_id").unionByName(snap.instructor.select(
                "id", F.lit("registrar.Instructor").alias("kind"),
                F.concat("first_name", F.lit(","), "last_name").alias("full_name"),
                F.lit(None).cast("date").alias("enrolled_date"),
                F.lit(None).cast("int").alias("major_id"))),
        "courses": snap.course.select("id", "name", "credit", "class_hour", "grading",
                                      "prerequisite"),
        "major_courses": snap.major_course.select(
            "major_id", "course_id",
            F.when(F.col("is_compulsory"), F.lit("COMPULSORY")).otherwise(F.lit("ELECTIVE"))
            .alias("kind")),
        "course_sections": snap.section.select("id", "course_id", "semester_id", "name",
                                               "total_capacity", "left_capacity"),
        "section_classes": snap.section_class.select(
            "id", "section_id", "instructor_id", day_name.alias("day_of_week"),
            weeks.mask_weeks(F.col("week_mask")).alias("week_list"), "class_begin",
            "class_end", "location"),
        "student_grades": snap.enrollment.select("student_id", "section_id",
                                                 grade.alias("grade")),
    }


def incremental_import(snap: Snapshot, further: Exports) -> tuple[Snapshot, DataFrame]:
    """Load ``further`` into ``snap``; return the new snapshot and a report.

    The report has one row per export table: (table, existing, offered,
    key_exists, name_taken, added, refused), where refused counts rows the
    load rules refuse among the offered rows that were not already held.
    """
    spark = snap.spark
    existing = snapshot_as_exports(snap)
    combined, parts = {}, {}
    for table, (_, keys, name_col) in KEYS.items():
        new = getattr(further, table).distinct()
        old = existing[table]
        if table == "users":
            new = new.withColumn("_role", F.substring_index("kind", ".", -1))
            old_keys = old.select("id", F.substring_index("kind", ".", -1).alias("_role"))
            key_cols = ["id", "_role"]
        else:
            old_keys, key_cols = old.select(*keys), keys
        taken = new.join(old_keys.distinct(), key_cols, "left_semi")
        fresh = new.join(old_keys.distinct(), key_cols, "left_anti")
        name_taken = fresh.limit(0)
        if name_col:
            names = old.select(name_col).distinct()
            name_taken = fresh.join(names, name_col, "left_semi")
            fresh = fresh.join(names, name_col, "left_anti")
        if table == "users":
            new, fresh, taken, name_taken = (d.drop("_role")
                                             for d in (new, fresh, taken, name_taken))
        combined[table] = old.unionByName(fresh)
        parts[table] = (new, taken, name_taken)
    for table in ("registration_requests", "search_requests", "timetable_requests"):
        combined[table] = getattr(further, table)
    merged = Validation(from_frames(spark, **combined))
    new_snap = merged.snapshot
    before, after = snap.tables(), new_snap.tables()
    status_of = {"departments": [merged.departments], "majors": [merged.majors],
                 "semesters": [merged.semesters], "courses": [merged.courses],
                 "users": [merged.students, merged.instructors],
                 "major_courses": [merged.major_courses], "course_sections": [merged.sections],
                 "section_classes": [merged.classes], "student_grades": [merged.enrollments]}
    report = None
    for table, (snap_table, _, _) in KEYS.items():
        new, taken, name_taken = parts[table]
        if table == "users":
            old_rows = before["student"].select("id").unionByName(before["instructor"]
                                                                  .select("id"))
            new_rows = after["student"].select("id").unionByName(after["instructor"]
                                                                 .select("id"))
        else:
            old_rows, new_rows = before[snap_table], after[snap_table]
        refused = None
        for status in status_of[table]:
            part = status.filter(F.col("status") != "OK").select(F.lit(1).alias("x"))
            refused = part if refused is None else refused.unionByName(part)
        row = (row_counts(existing=old_rows, offered=new, key_exists=taken,
                       name_taken=name_taken, _after=new_rows, refused=refused)
               .select(F.lit(table).alias("table"), "existing", "offered", "key_exists",
                       "name_taken", (F.col("_after") - F.col("existing")).alias("added"),
                       "refused"))
        report = row if report is None else report.unionByName(row)
    return new_snap, report
