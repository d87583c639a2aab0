"""Import jobs: refused rows, the snapshot import and fresh dense ids.

``import_snapshot`` validates every export, writes the refused rows with the
rule they break to a quarantine table, writes each clean table to the target
folder and reports kept and refused rows per table.  Rerunning it after a
stop rewrites the same folder table by table, so nothing is duplicated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators import ordered
from registrar.operators.snapshot import Snapshot, Validation
from registrar.session import checkpoint_dir
from registrar.sources.snapshot_io import read_snapshot, write_snapshot, write_table

# Snapshot table, the status attribute of Validation, and the key columns of its rows.
REFUSAL_SOURCES = [
    ("department", "departments", ["id"]),
    ("major", "majors", ["id"]),
    ("semester", "semesters", ["id"]),
    ("student", "students", ["id", "first_name", "last_name", "major_id", "enrolled_date"]),
    ("instructor", "instructors", ["id", "first_name", "last_name"]),
    ("course", "courses", ["id", "name", "credit", "class_hour"]),
    ("major_course", "major_courses", ["major_id", "course_id", "kind"]),
    ("section", "sections", ["id"]),
    ("section_class", "classes", ["id"]),
    ("enrollment", "enrollments", ["student_id", "section_id", "grade"]),
]


def check_integrity(v: Validation) -> DataFrame:
    """Every distinct refused raw row as (table, row_key, rule).

    ``row_key`` joins the row's key values with '|' (null as the empty string).
    """
    parts = []
    for table, attr, keys in REFUSAL_SOURCES:
        status = getattr(v, attr)
        key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
        parts.append(status.filter(F.col("status") != "OK")
                     .select(F.lit(table).alias("table"), key.alias("row_key"),
                             F.col("status").alias("rule")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def row_counts(**frames: DataFrame) -> DataFrame:
    """One row with the row count of each frame, from one aggregation over tagged rows."""
    tagged = None
    for name, df in frames.items():
        part = df.select(F.lit(name).alias("_of"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.agg(*[F.count(F.when(F.col("_of") == name, 1)).cast("long").alias(name)
                        for name in frames])


def import_counts(v: Validation) -> DataFrame:
    """(table, accepted, refused) for every snapshot table."""
    snap = v.snapshot
    refused = {table: getattr(v, attr).filter(F.col("status") != "OK")
               for table, attr, _ in REFUSAL_SOURCES}
    parts = []
    for table, df in snap.tables().items():
        counts = row_counts(accepted=df, refused=refused.get(table, df.limit(0)))
        parts.append(counts.select(F.lit(table).alias("table"), "accepted", "refused"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def import_snapshot(spark: SparkSession, tables_dir: str, target_dir: str) -> DataFrame:
    """Validate the exports of ``tables_dir`` and write the snapshot to ``target_dir``.

    Writes ``<target>/<table>`` for every clean table (sections partitioned by
    semester), ``<target>/_quarantine`` with refused rows and
    ``<target>/_counts`` with the per-table report, which is returned.
    """
    v = Validation.of(spark, tables_dir)
    write_snapshot(v.snapshot, target_dir)
    write_table(check_integrity(v), target_dir, "_quarantine")
    write_table(import_counts(v), target_dir, "_counts")
    return spark.read.parquet(f"{target_dir.rstrip('/')}/_counts")


def new_import_folder(spark: SparkSession) -> str:
    """A fresh folder for a snapshot under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/snapshot-{uuid.uuid4().hex}"


def remap_ids(v: Validation) -> DataFrame:
    """Fresh dense ids 1, 2, 3... per table in ascending order of the old id.

    Covers accepted departments, majors, semesters, sections and classes.  All rows are
    numbered in one order of table and old id, from which each table's first number is
    taken, so the result does not depend on input order or partitioning.
    """
    snap = v.snapshot
    olds = (snap.department.select(F.lit("department").alias("table"),
                                   F.col("id").cast("long").alias("old_id"))
            .unionByName(snap.major.select(F.lit("major").alias("table"),
                                           F.col("id").cast("long").alias("old_id")))
            .unionByName(snap.semester.select(F.lit("semester").alias("table"),
                                              F.col("id").cast("long").alias("old_id")))
            .unionByName(snap.section.select(F.lit("section").alias("table"),
                                             F.col("id").alias("old_id")))
            .unionByName(snap.section_class.select(F.lit("section_class").alias("table"),
                                                   F.col("id").alias("old_id"))))
    placed = ordered.numbered(olds, "table", "old_id")
    first = placed.groupBy("table").agg(F.min("index").alias("first"))
    return placed.join(F.broadcast(first), "table").select(
        "table", "old_id", (F.col("index") - F.col("first") + 1).alias("new_id"))


# Columns that refer to a renumbered table, and that table.
REFERENCES = {
    "department": {"id": "department"},
    "major": {"id": "major", "department_id": "department"},
    "semester": {"id": "semester"},
    "student": {"major_id": "major"},
    "major_course": {"major_id": "major"},
    "section": {"id": "section", "semester_id": "semester"},
    "section_class": {"id": "section_class", "section_id": "section"},
    "enrollment": {"section_id": "section"},
}


def renumber(snap: Snapshot, id_map: DataFrame) -> Snapshot:
    """The snapshot with fresh ids, in the rows that own them and in every reference to them."""
    changed = {}
    for name, columns in REFERENCES.items():
        df = order = getattr(snap, name)
        for column, table in columns.items():
            df = apply_id_map(df, column, id_map, table)
        changed[name] = df.select(*order.columns)
    return snap.with_tables(**changed)


def links(snap: Snapshot) -> DataFrame:
    """Ids and references of eight tables as one table, null where a table lacks the column."""
    kinds = {"id": "long", "department_id": "long", "major_id": "long", "semester_id": "long", "section_id": "long",
             "course_id": "string", "student_id": "long", "instructor_id": "long"}
    out = None
    for name in REFERENCES:
        df = getattr(snap, name)
        part = df.select(F.lit(name).alias("table"), *[
            (F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()])
        out = part if out is None else out.unionByName(part)
    return out


def apply_id_map(df: DataFrame, column: str, id_map: DataFrame, table: str) -> DataFrame:
    """Rewrite ``column`` through the map of ``table``; unmapped ids pass through."""
    m = id_map.filter(F.col("table") == table).select(F.col("old_id").alias("_old"),
                                                      F.col("new_id").alias("_new"))
    return (df.join(m, F.col(column).cast("long") == F.col("_old"), "left")
            .withColumn(column, F.coalesce(F.col("_new"), F.col(column).cast("long"))
                        .cast(df.schema[column].dataType))
            .drop("_old", "_new"))


# --- entry points over an export folder ---------------------------------------------------

def check_integrity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refused export row with the rule it breaks."""
    return check_integrity(Validation.of(spark, tables_dir))


def import_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the folder into a new snapshot folder and report per-table counts."""
    return import_snapshot(spark, tables_dir, new_import_folder(spark))


def remap_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh dense ids for accepted departments, majors, semesters, sections, classes."""
    return remap_ids(Validation.of(spark, tables_dir))


def renumber_snapshot_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Import the folder under fresh ids and write the snapshot to ``target``; return its ids and references.

    ``target`` is a new folder; the default is one beside the checkpoints.
    """
    v = Validation.of(spark, tables_dir)
    target = target or new_import_folder(spark)
    write_snapshot(renumber(v.snapshot, remap_ids(v)), target)
    return links(read_snapshot(spark, target))
