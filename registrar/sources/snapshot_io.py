"""Writing and reading snapshot folders.

A snapshot folder holds one Parquet table per clean table (``department``,
``major`` ... ``enrollment``).  Sections are partitioned by semester so a
term's catalogue is read without scanning the others.  A snapshot is always
written to a new folder, never over one that is being read; writing the same
folder again (a rerun after a stop) replaces each table whole, so rows are
never duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrar.operators.snapshot import TABLES, Snapshot

PARTITIONS = {"section": ["semester_id"]}
# Stated rather than inferred, as a table without rows may have no file to infer them from.
SCHEMAS = {
    "department": "id int, name string",
    "major": "id int, name string, department_id int",
    "semester": "id int, name string, begin_date date, end_date date",
    "student": "id long, first_name string, last_name string, full_name string, enrolled_date date, major_id int",
    "instructor": "id long, first_name string, last_name string, full_name string",
    "course": "id string, name string, credit int, class_hour int, is_pf_grading boolean, grading string, "
              "prerequisite string",
    "prerequisite": "course_id string, pos int, op string, prerequisite_id string",
    "major_course": "major_id int, course_id string, is_compulsory boolean",
    "section": "id long, course_id string, semester_id int, name string, total_capacity int, left_capacity int, "
               "full_name string",
    "section_class": "id long, section_id long, instructor_id long, day int, week_mask long, class_begin int, "
                     "class_end int, location string",
    "enrollment": "student_id long, section_id long, grade int",
}


def write_table(df: DataFrame, folder: str, name: str) -> None:
    writer = df.write.mode("overwrite")
    if name in PARTITIONS:
        writer = writer.partitionBy(*PARTITIONS[name])
    writer.parquet(f"{folder.rstrip('/')}/{name}")


def write_snapshot(snap: Snapshot, folder: str) -> None:
    """Write every clean table of ``snap`` under ``folder``."""
    for name, df in snap.tables().items():
        write_table(df, folder, name)


def read_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Read a snapshot folder written by :func:`write_snapshot`."""
    tables = {}
    for name in TABLES:
        df = spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}")
        tables[name] = df.select(*(part.split()[0] for part in SCHEMAS[name].split(", ")))
    return Snapshot(**tables)
