"""Enrolment: verdicts, seat allocation, ordered batches, drops and grades.

The verdict ladder, first match wins:
    COURSE_NOT_FOUND, UNKNOWN_ERROR, ALREADY_ENROLLED, ALREADY_PASSED,
    PREREQUISITES_NOT_FULFILLED, COURSE_CONFLICT_FOUND, COURSE_IS_FULL, SUCCESS.

``enrollment_verdicts`` judges each request alone.  ``enroll_batch`` applies
requests one by one in arrival order, which a single window cannot express:
a success takes a seat from later requests for the section and blocks the
same student's later requests for the same or a clashing section, while a
refusal blocks nothing.  It is solved in rounds over the whole table (see
:func:`enroll_batch`), never by a per-request loop on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.functions import grades as GF
from registrar.functions.clash import sections_clash
from registrar.operators import ordered
from registrar.operators import prerequisites as P
from registrar.operators import schedule as S
from registrar.operators.snapshot import Snapshot
from registrar.session import stored

ENROLL, DROP, SET_GRADE = "ENROLL", "DROP", "SET_GRADE"
LADDER = ["COURSE_NOT_FOUND", "UNKNOWN_ERROR", "ALREADY_ENROLLED", "ALREADY_PASSED",
          "PREREQUISITES_NOT_FULFILLED", "COURSE_CONFLICT_FOUND", "COURSE_IS_FULL", "SUCCESS"]


def one_per_request(log: DataFrame, action: str) -> DataFrame:
    """Rows of one action, one per request id (client retries are exact copies)."""
    return (log.filter(F.col("action") == action)
            .groupBy("request_id")
            .agg(F.min("seq").alias("seq"), F.first("student_id").alias("student_id"),
                 F.first("section_id").alias("section_id"), F.first("grade").alias("grade")))


def _students(snap: Snapshot, sections: DataFrame) -> DataFrame:
    """(student_id, held, passed_courses): one row per clean student, with the sections they hold."""
    section = F.struct("section_id", "course_id", "semester_id", "slots")
    held = (snap.enrollment.join(sections, "section_id").groupBy("student_id")
            .agg(F.collect_list(section).alias("held"),
                 F.collect_set(F.when(GF.code_passes(F.col("grade")), F.col("course_id")))
                 .alias("passed_courses")))
    return (snap.student.select(F.col("id").alias("student_id")).distinct()
            .join(held, "student_id", "left").withColumn("known_student", F.lit(True)))


def _static_checks(snap: Snapshot, requests: DataFrame) -> DataFrame:
    """Requests with the ladder facts that do not change within a batch.

    Adds section/course/semester/left_capacity/slots, and flags known_section,
    known_student, enrolled, passed, prereq_failed, conflict.  A request meets its
    section and its student once each; all flags are then worked out within the row.
    """
    sections = S.section_slots(snap)
    trees = P.course_token_arrays(snap.prerequisite)
    few = trees.count() <= P.DEFAULT_BROADCAST_COURSES
    df = requests.join(sections.withColumn("known_section", F.lit(True)), "section_id", "left")
    if not few:
        df = df.join(trees, "course_id", "left")
    df = df.join(_students(snap, sections), "student_id", "left")
    if few:
        df = df.join(F.broadcast(trees), "course_id", "left")

    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    def conflicts(h: Column) -> Column:
        return ((h.getField("semester_id") == F.col("semester_id"))
                & (h.getField("section_id") != F.col("section_id"))
                & sections_clash(h.getField("course_id"), h.getField("slots"),
                                 F.col("course_id"), F.col("slots")))

    return df.select(
        *requests.columns, "course_id", "semester_id", "left_capacity", "slots",
        flag(F.col("known_section")).alias("known_section"),
        flag(F.col("known_student")).alias("known_student"),
        flag(F.exists("held", lambda h: h.getField("section_id") == F.col("section_id"))).alias("enrolled"),
        flag(F.array_contains("passed_courses", F.col("course_id"))).alias("passed"),
        flag(~P.tree_met(F.col("tokens"), F.col("passed_courses"))).alias("prereq_failed"),
        flag(F.exists("held", conflicts)).alias("conflict"))


def _static_verdict() -> Column:
    return (F.when(~F.col("known_section"), F.lit("COURSE_NOT_FOUND"))
            .when(~F.col("known_student"), F.lit("UNKNOWN_ERROR"))
            .when(F.col("enrolled"), F.lit("ALREADY_ENROLLED"))
            .when(F.col("passed"), F.lit("ALREADY_PASSED"))
            .when(F.col("prereq_failed"), F.lit("PREREQUISITES_NOT_FULFILLED"))
            .when(F.col("conflict"), F.lit("COURSE_CONFLICT_FOUND")))


def _judged_alone(snap: Snapshot, requests: DataFrame) -> DataFrame:
    """Requests with left_capacity of their section and the verdict that each would get alone."""
    verdict = (_static_verdict()
               .when(F.col("left_capacity") <= 0, F.lit("COURSE_IS_FULL"))
               .otherwise(F.lit("SUCCESS")))
    return _static_checks(snap, requests).select(*requests.columns, "left_capacity",
                                                 verdict.alias("verdict"))


def enrollment_verdicts(snap: Snapshot, requests: DataFrame) -> DataFrame:
    """Judge each (request_id, student_id, section_id) alone against the snapshot."""
    return _judged_alone(snap, requests.select("request_id", "student_id", "section_id")).drop("left_capacity")


def allocate_seats(snap: Snapshot, requests: DataFrame) -> DataFrame:
    """First come, first served per section among requests judged SUCCESS or
    COURSE_IS_FULL on their own; a student's own requests do not interact here."""
    judged = _judged_alone(snap, requests.select("request_id", "seq", "student_id", "section_id"))
    eligible, _ = stored(judged.filter(F.col("verdict").isin("SUCCESS", "COURSE_IS_FULL"))
                         .select("request_id", "seq", "section_id", "left_capacity"), "eligible")
    ranked = ordered.rank_within(eligible, "section_id", "seq")
    granted_so_far = F.least(F.col("rank"), F.greatest(F.col("left_capacity"), F.lit(0)))
    return ranked.select(
        "request_id", "section_id", F.col("rank").cast("long").alias("rank"),
        (F.col("rank") <= F.col("left_capacity")).alias("granted"),
        (F.col("left_capacity") - granted_so_far).cast("int").alias("seats_left"))


# --- ordered batches ---------------------------------------------------------------------


@dataclass(frozen=True)
class BatchResult:
    verdicts: DataFrame  # request_id, seq, student_id, section_id, verdict
    snapshot: Snapshot   # enrollment with the added rows, sections with fewer seats
    rounds: int


def _rivals(pending: DataFrame) -> DataFrame:
    """(request_id, rival_id, same_section) where the rival is the same student's
    earlier pending request for the same section, a section of the same course
    and term, or a section with a clashing class in the same term."""
    request = F.struct("request_id", "seq", "section_id", "course_id", "slots")
    mine, other = F.col("mine"), F.col("other")
    same = mine.getField("section_id") == other.getField("section_id")
    clash = sections_clash(*[side.getField(c) for side in (mine, other) for c in ("course_id", "slots")])
    asked = (pending.groupBy("student_id", "semester_id").agg(F.collect_list(request).alias("all"))
             .filter(F.size("all") > 1))
    return (asked.select("all", F.explode("all").alias("mine")).select("mine", F.explode("all").alias("other"))
            .filter((other.getField("seq") < mine.getField("seq")) & clash)
            .select("mine.request_id", F.col("other.request_id").alias("rival_id"), same.alias("same_section")))


def enroll_batch(snap: Snapshot, requests: DataFrame, max_rounds: int = 10_000) -> BatchResult:
    """Apply ENROLL requests (request_id, seq, student_id, section_id) in seq order.

    1. Ladder steps up to COURSE_CONFLICT_FOUND are judged against the
       snapshot; those refusals are final because a batch only adds ungraded
       rows.  The rest are pending.
    2. Each pending request's rivals are the same student's earlier pending
       requests for the same or a clashing section (computed once).
    3. Each round, from the last round's state: an accepted rival refuses the
       request (ALREADY_ENROLLED for the same section, else
       COURSE_CONFLICT_FOUND); a pending rival makes it wait; otherwise, with
       ``a`` accepted and ``p`` pending earlier requests for the section, it is
       COURSE_IS_FULL when a >= seats, SUCCESS when a + p < seats, else waits.
       The earliest pending request is always decided, so rounds end.
    4. A round writes the requests that were open before it.  The next one takes
       those still open and those just accepted, which lower the seats left of
       later requests once; settled requests and their rivals are not met again.
       If ``max_rounds`` is reached the job fails; it never returns partial verdicts.
    """
    spark = snap.spark
    columns = ["request_id", "seq", "student_id", "section_id"]
    checked, _ = stored(_static_checks(snap, requests.select(*columns)).select(
        *columns, "course_id", "semester_id", "left_capacity", "slots", _static_verdict().alias("verdict")), "checked")
    final = checked.filter(F.col("verdict").isNotNull())
    pending = checked.filter(F.col("verdict").isNull())
    rivals, _ = stored(_rivals(pending), "rivals")
    state = pending.select(*columns, "left_capacity", "verdict")
    bounds = ordered.order_bounds(state, "seq")
    settled, rounds = [], 0
    while not state.filter(F.col("verdict").isNull()).isEmpty():
        rounds += 1
        if rounds > max_rounds:
            raise RuntimeError(f"enrolment did not settle within {max_rounds} rounds")
        rivals, _ = stored(
            rivals.select("request_id", "rival_id", "same_section")
            .join(state.select(F.col("request_id").alias("rival_id"), F.col("verdict").alias("rv")), "rival_id")
            .join(state.filter(F.col("verdict").isNull()).select("request_id"), "request_id", "left_semi"), "rivals")
        rival_state = (rivals.groupBy("request_id")
                       .agg(F.max(F.when((F.col("rv") == "SUCCESS") & F.col("same_section"), 1))
                            .alias("acc_same"),
                            F.max(F.when(F.col("rv") == "SUCCESS", 1)).alias("acc_any"),
                            F.max(F.when(F.col("rv").isNull(), 1)).alias("rival_open")))
        flagged = state.withColumn("_acc", F.col("verdict").isNotNull().cast("int")) \
            .withColumn("_open", F.col("verdict").isNull().cast("int"))
        counted = (ordered.running_counts(flagged, "section_id", "seq", ["_acc", "_open"], bounds=bounds)
                   .filter(F.col("verdict").isNull())
                   .withColumn("left_capacity", F.col("left_capacity") - F.col("_acc_before")))
        verdict = (F.when(F.col("acc_same").isNotNull(), F.lit("ALREADY_ENROLLED"))
                   .when(F.col("acc_any").isNotNull(), F.lit("COURSE_CONFLICT_FOUND"))
                   .when(F.col("rival_open").isNotNull(), F.lit(None).cast("string"))
                   .when(F.col("left_capacity") <= 0, F.lit("COURSE_IS_FULL"))
                   .when(F.col("_open_before") < F.col("left_capacity"), F.lit("SUCCESS")))
        judged, path = stored(counted.join(rival_state, "request_id", "left")
                              .select(*columns, "left_capacity", verdict.alias("verdict")), "round")
        settled.append(path)
        state = judged.filter(F.col("verdict").isNull() | (F.col("verdict") == "SUCCESS"))
    state = (spark.read.schema(judged.schema).parquet(*settled) if settled else state).filter(F.col("verdict").isNotNull())
    verdicts = final.select(*columns, "verdict").unionByName(state.select(*columns, "verdict"))
    successes = state.filter(F.col("verdict") == "SUCCESS")
    added = successes.select("student_id", "section_id", F.lit(None).cast("int").alias("grade"))
    taken = successes.groupBy("section_id").agg(F.count(F.lit(1)).alias("_taken"))
    section = (snap.section.join(taken.withColumnRenamed("section_id", "id"), "id", "left")
               .withColumn("left_capacity", (F.col("left_capacity")
                                             - F.coalesce("_taken", F.lit(0))).cast("int"))
               .drop("_taken"))
    new_snap = snap.with_tables(enrollment=snap.enrollment.unionByName(added), section=section)
    return BatchResult(verdicts=verdicts, snapshot=new_snap, rounds=rounds)


def write_batch(result: BatchResult, folder: str) -> None:
    """Write the verdicts and the changed tables (enrollment, section) of a batch."""
    from registrar.sources.snapshot_io import write_table

    write_table(result.verdicts, folder, "verdicts")
    write_table(result.snapshot.enrollment, folder, "enrollment")
    write_table(result.snapshot.section, folder, "section")


# --- drops and grades ------------------------------------------------------------------


def drop_courses(snap: Snapshot, requests: DataFrame) -> tuple[DataFrame, Snapshot]:
    """Judge DROP requests (request_id, student_id, section_id) against the snapshot.

    A graded enrolment is ILLEGAL_STATE; an ungraded one is deleted; an absent
    pair succeeds without change.  Seats are not given back.
    """
    pairs = snap.enrollment.select("student_id", "section_id",
                                   F.col("grade").alias("_grade"), F.lit(True).alias("_held"))
    judged = (requests.select("request_id", "student_id", "section_id")
              .join(pairs, ["student_id", "section_id"], "left")
              .select("request_id", "student_id", "section_id",
                      F.when(F.col("_grade").isNotNull(), F.lit("ILLEGAL_STATE"))
                      .otherwise(F.lit("OK")).alias("status"),
                      (F.col("_held").isNotNull() & F.col("_grade").isNull()).alias("deleted")))
    gone = judged.filter(F.col("deleted")).select("student_id", "section_id").distinct()
    kept = snap.enrollment.join(gone, ["student_id", "section_id"], "left_anti")
    return judged.select("request_id", "status", "deleted"), snap.with_tables(enrollment=kept)


def set_grades(snap: Snapshot, requests: DataFrame) -> tuple[DataFrame, Snapshot]:
    """Judge SET_GRADE requests (request_id, seq, student_id, section_id, grade).

    Refused (INTEGRITY_VIOLATION) when the pair is not enrolled, the grade is
    invalid or missing, or its kind does not suit the course.  Per pair the OK
    request with the highest seq gives the stored grade.
    """
    pairs = (snap.enrollment.select("student_id", "section_id", F.lit(True).alias("_held"))
             .join(snap.section.select(F.col("id").alias("section_id"), "course_id"),
                   "section_id")
             .join(snap.course.select(F.col("id").alias("course_id"), "is_pf_grading"),
                   "course_id"))
    g = F.col("grade")
    judged = (requests.select("request_id", "seq", "student_id", "section_id", "grade")
              .join(pairs, ["student_id", "section_id"], "left")
              .withColumn("_kind", GF.grade_kind(g)))
    ok = (F.col("_held").isNotNull() & F.col("_kind").isNotNull() & (F.col("_kind") != "INVALID")
          & GF.kind_fits_course(F.col("_kind"), F.col("is_pf_grading")))
    judged = judged.select(
        "request_id", "seq", "student_id", "section_id",
        F.when(ok, F.lit("OK")).otherwise(F.lit("INTEGRITY_VIOLATION")).alias("status"),
        F.when(ok, GF.grade_code(g)).alias("code"))
    winners = (judged.filter(F.col("status") == "OK").groupBy("student_id", "section_id")
               .agg(F.max_by("code", "seq").alias("_new")))
    merged = (snap.enrollment.join(winners, ["student_id", "section_id"], "left")
              .select("student_id", "section_id",
                      F.when(F.col("_new").isNotNull(), F.col("_new"))
                      .otherwise(F.col("grade")).cast("int").alias("grade")))
    return judged.select("request_id", "status", "code"), snap.with_tables(enrollment=merged)
