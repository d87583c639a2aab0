"""Jobs over a folder of registration exports.

Each function takes a session and the folder holding the export tables
(``<folder>/<table>.parquet``), validates the exports into a clean snapshot
(once per session and folder) and returns the job's answer as a DataFrame.
The request tables in the folder (registration, search and timetable
requests) drive the jobs that answer requests; catalogue keys drive the
lookups, so every job grows with the data it is given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators import catalog as C
from registrar.operators import curriculum
from registrar.operators import enrollment as E
from registrar.operators import prerequisites as P
from registrar.operators import removal as R
from registrar.operators import reports
from registrar.operators import schedule as S
from registrar.operators import validate as V
from registrar.operators.snapshot import Snapshot, Validation
from registrar.session import checkpoint_dir
from registrar.sources.snapshot_io import SCHEMAS, write_table


def _v(spark: SparkSession, tables_dir: str) -> Validation:
    return Validation.of(spark, tables_dir)


def _enroll_rows(v: Validation) -> DataFrame:
    return E.one_per_request(v.exports.registration_requests, E.ENROLL)


def _enroll_pairs(v: Validation) -> DataFrame:
    return _enroll_rows(v).select("student_id", "section_id")


def _search_terms(v: Validation) -> DataFrame:
    reqs = v.exports.search_requests
    return reqs.select("student_id", "semester_id").unionByName(
        reqs.select("student_id", F.lit(None).cast("int").alias("semester_id"))).distinct()


# --- validation and normalisation --------------------------------------------------------

def load_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department rows with OK or DUPLICATE_NAME."""
    return _v(spark, tables_dir).departments


def load_majors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Major rows with OK, NO_DEPARTMENT or DUPLICATE_NAME."""
    return _v(spark, tables_dir).majors


def load_semesters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Semester rows with UTC+8 dates and OK, ILLEGAL_ARGUMENT or DUPLICATE_NAME."""
    return _v(spark, tables_dir).semesters


def semester_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Semester bounds as UTC+8 dates with week count and start weekday."""
    return V.semester_dates(_v(spark, tables_dir).exports.semesters)


def split_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users routed by type with first and last name split."""
    return _v(spark, tables_dir).split_users


def person_full_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display names of every person with a last name."""
    return V.person_full_names(_v(spark, tables_dir).split_users)


def load_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student rows with OK, BAD_NAME, NO_MAJOR, NO_DATE or DUPLICATE_ID."""
    return _v(spark, tables_dir).students


def load_instructors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instructor rows with OK, BAD_NAME or DUPLICATE_ID."""
    return _v(spark, tables_dir).instructors


def load_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course rows with OK, DUPLICATE_ID, MISSING_FIELD, BAD_TREE or UNKNOWN_PREREQUISITE."""
    return _v(spark, tables_dir).courses.select("id", "name", "credit", "class_hour",
                                                "is_pf_grading", "status")


def flatten_prerequisites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postfix tokens of every accepted course's prerequisite tree."""
    return _v(spark, tables_dir).tokens


def load_major_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Major-course links with OK, BAD_KIND, NO_MAJOR, NO_COURSE or BOTH_KINDS."""
    return _v(spark, tables_dir).major_courses


def load_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section rows with OK, NO_COURSE, NO_SEMESTER or BAD_CAPACITY."""
    return _v(spark, tables_dir).sections.select("id", "course_id", "semester_id",
                                                 "total_capacity", "left_capacity", "status")


def class_week_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week lists of every class as sorted weeks, validity and 63-bit mask."""
    return V.class_week_sets(_v(spark, tables_dir).exports.section_classes)


def load_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class rows with OK, NO_SECTION, NO_INSTRUCTOR, BAD_DAY, BAD_PERIODS or BAD_WEEKS."""
    return _v(spark, tables_dir).classes.select("id", "section_id", "instructor_id", "day",
                                                "class_begin", "class_end", "status")


def normalize_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct grade text with kind, mark and stored code."""
    return V.normalize_grades(_v(spark, tables_dir).exports.student_grades)


def load_enrollments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade rows with OK, NO_STUDENT, NO_SECTION, BAD_GRADE, WRONG_KIND or SUPERSEDED."""
    return _v(spark, tables_dir).enrollments


def section_full_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display names of every clean section."""
    return C.section_full_names(_v(spark, tables_dir).snapshot)


def list_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All clean courses, departments and semesters."""
    return C.list_catalog(_v(spark, tables_dir).snapshot)


# --- grades and prerequisites ------------------------------------------------------------


# --- lookups -----------------------------------------------------------------------------

def lookup_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments named by majors and semesters named by sections, looked up by id."""
    v = _v(spark, tables_dir)
    snap = v.snapshot
    depts = v.exports.majors.select(F.col("department_id").alias("id"))
    terms = v.exports.course_sections.select(F.col("semester_id").alias("id"))
    return C.lookup_departments(snap, depts).unionByName(C.lookup_semesters(snap, terms))


def majors_with_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majors named by users, with their department."""
    v = _v(spark, tables_dir)
    ids = v.exports.users.filter(F.col("major_id").isNotNull()).select("major_id")
    return C.majors_with_department(v.snapshot, ids)


def student_major(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Major and department of every student in the timetable log."""
    v = _v(spark, tables_dir)
    return C.student_major(v.snapshot, v.exports.timetable_requests.select("student_id"))


def sections_in_semester(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections of every exported course in every exported semester.

    The request set is every (course id, semester id) pair; the semester side
    is the small one and is broadcast into the product.
    """
    v = _v(spark, tables_dir)
    courses = v.exports.courses.select(F.col("id").alias("course_id")).distinct()
    terms = v.exports.semesters.select(F.col("id").alias("semester_id")).distinct()
    return C.sections_in_semester(v.snapshot, courses.crossJoin(F.broadcast(terms)))


def course_by_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The course of every section named in the registration log."""
    v = _v(spark, tables_dir)
    return C.course_by_section(v.snapshot, v.exports.registration_requests.select("section_id"))


def section_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The section of every exported class meeting."""
    v = _v(spark, tables_dir)
    return C.section_by_class(v.snapshot, v.exports.section_classes.select(
        F.col("id").alias("class_id")))


def section_classes_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of every section named in the registration log."""
    v = _v(spark, tables_dir)
    return C.section_classes_detail(v.snapshot,
                                    v.exports.registration_requests.select("section_id"))


def course_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students of each course and term with their major and department."""
    return C.course_roster(_v(spark, tables_dir).snapshot)


def instructed_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections each instructor teaches per term."""
    return C.instructed_sections(_v(spark, tables_dir).snapshot)


def all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean student and instructor."""
    return C.all_users(_v(spark, tables_dir).snapshot)


def lookup_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users by every exported id and every searching student id."""
    v = _v(spark, tables_dir)
    ids = (v.exports.users.select(F.col("id").alias("user_id"))
           .unionByName(v.exports.search_requests.select(F.col("student_id").alias("user_id"))))
    return C.lookup_users(v.snapshot, ids)


# --- schedule ----------------------------------------------------------------------------

def course_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held sections of the same course and term as each enrolment request."""
    v = _v(spark, tables_dir)
    return S.course_conflicts(v.snapshot, _enroll_pairs(v))


def time_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clashing class pairs between each requested section and the student's others."""
    v = _v(spark, tables_dir)
    return S.time_conflicts(v.snapshot, _enroll_pairs(v))


def detect_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course, time and overall clash flags of each enrolment request."""
    v = _v(spark, tables_dir)
    return S.detect_conflicts(v.snapshot, _enroll_pairs(v))


def section_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of every section clashing with each section in the registration log."""
    v = _v(spark, tables_dir)
    return S.section_conflicts(v.snapshot, v.exports.registration_requests.select("section_id"))


def blocked_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections each searching student cannot take in the searched term."""
    v = _v(spark, tables_dir)
    return S.blocked_sections(v.snapshot, v.exports.search_requests.select("student_id",
                                                                           "semester_id"))


def conflict_course_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted names of the student's sections clashing with each enrolment request."""
    v = _v(spark, tables_dir)
    return S.conflict_course_names(v.snapshot, _enroll_pairs(v))


def semester_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term and teaching week of every date in the timetable log."""
    v = _v(spark, tables_dir)
    return S.semester_week(v.snapshot, v.exports.timetable_requests.select("date"))


def weekly_timetable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class meetings of each timetable request's week."""
    v = _v(spark, tables_dir)
    return S.weekly_timetable(v.snapshot, v.exports.timetable_requests)


def timetable_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven days of meetings for each timetable request."""
    v = _v(spark, tables_dir)
    return S.timetable_by_day(v.snapshot, v.exports.timetable_requests)


# --- search ------------------------------------------------------------------------------

def _search(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        v = _v(spark, tables_dir)
        return fn(v.snapshot, v.exports.search_requests)
    job.__doc__ = fn.__doc__
    job.__name__ = fn.__name__
    return job


# --- enrolment ---------------------------------------------------------------------------

def enrollment_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each enrolment request judged alone against the snapshot."""
    v = _v(spark, tables_dir)
    return E.enrollment_verdicts(v.snapshot, _enroll_rows(v))


def allocate_seats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-come-first-served seat grants per section."""
    v = _v(spark, tables_dir)
    return E.allocate_seats(v.snapshot, _enroll_rows(v))


def _write_changed(snap: Snapshot, tables: list[str], target: str | None) -> str:
    """Write the changed tables to ``target``, or to a new folder beside the checkpoints; return the folder."""
    folder = target or f"{checkpoint_dir(snap.spark).rstrip('/')}/snapshot-{uuid.uuid4().hex}"
    for name in tables:
        write_table(getattr(snap, name), folder, name)
    return folder.rstrip("/")


def enroll_batch(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Verdicts of the whole enrolment log applied in arrival order.

    Writes the enrolments and sections that the log leaves behind to ``target``.
    """
    v = _v(spark, tables_dir)
    result = E.enroll_batch(v.snapshot, _enroll_rows(v))
    _write_changed(result.snapshot, ["enrollment", "section"], target)
    return result.verdicts.select("request_id", "seq", "verdict")


def drop_courses(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Outcome of every drop request; writes the enrolments that remain to ``target``."""
    v = _v(spark, tables_dir)
    outcome, after = E.drop_courses(v.snapshot, E.one_per_request(v.exports.registration_requests,
                                                                  E.DROP))
    _write_changed(after, ["enrollment"], target)
    return outcome


def set_grades(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Outcome of every grade change; writes the enrolments with their new grades to ``target``."""
    v = _v(spark, tables_dir)
    outcome, after = E.set_grades(v.snapshot, E.one_per_request(v.exports.registration_requests,
                                                                E.SET_GRADE))
    _write_changed(after, ["enrollment"], target)
    return outcome


# --- removals ----------------------------------------------------------------------------

def remove_departments(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """What removing each exported or referenced department would take with it.

    Removes them all together and writes the changed tables to ``target``.
    """
    v = _v(spark, tables_dir)
    ids = (v.exports.departments.select("id")
           .unionByName(v.exports.majors.select(F.col("department_id").alias("id"))))
    ids = ids.select(F.col("id").cast("long").alias("id"))
    _write_changed(R.remove_departments(v.snapshot, ids),
                   ["department", "major", "major_course", "student", "enrollment"], target)
    return R.department_counts(v.snapshot, ids)


def remove_majors(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """What removing each exported or referenced major would take with it.

    Removes them all together and writes the changed tables to ``target``.
    """
    v = _v(spark, tables_dir)
    ids = (v.exports.majors.select("id")
           .unionByName(v.exports.users.select(F.col("major_id").alias("id")))
           .filter(F.col("id").isNotNull()))
    ids = ids.select(F.col("id").cast("long").alias("id"))
    _write_changed(R.remove_majors(v.snapshot, ids),
                   ["major", "major_course", "student", "enrollment"], target)
    return R.major_counts(v.snapshot, ids)


def remove_semesters(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """What removing each exported or referenced semester would take with it.

    Removes them all together and writes the changed tables to ``target``.
    """
    v = _v(spark, tables_dir)
    ids = (v.exports.semesters.select("id")
           .unionByName(v.exports.course_sections.select(F.col("semester_id").alias("id"))))
    ids = ids.select(F.col("id").cast("long").alias("id"))
    _write_changed(R.remove_semesters(v.snapshot, ids),
                   ["semester", "section", "section_class", "enrollment"], target)
    return R.semester_counts(v.snapshot, ids)


def remove_courses(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """What removing each exported or referenced course would take with it.

    Removes them all together and writes the changed tables to ``target``.
    """
    v = _v(spark, tables_dir)
    ids = (v.exports.courses.select("id")
           .unionByName(v.exports.course_sections.select(F.col("course_id").alias("id"))))
    _write_changed(R.remove_courses(v.snapshot, ids),
                   ["course", "prerequisite", "major_course", "section", "section_class", "enrollment"], target)
    return R.course_counts(v.snapshot, ids)


def remove_sections(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """What removing each exported or requested section would take with it.

    Removes them all together and writes the changed tables to ``target``.
    """
    v = _v(spark, tables_dir)
    ids = (v.exports.course_sections.select("id")
           .unionByName(v.exports.registration_requests.select(F.col("section_id").alias("id"))))
    _write_changed(R.remove_sections(v.snapshot, ids),
                   ["section", "section_class", "enrollment"], target)
    return R.section_counts(v.snapshot, ids)


def remove_classes(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Removing each exported class meeting; writes the table that is left to ``target``."""
    v = _v(spark, tables_dir)
    ids = v.exports.section_classes.select("id")
    _write_changed(R.remove_classes(v.snapshot, ids),
                   ["section_class"], target)
    return R.class_counts(v.snapshot, ids)


def remove_users(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """What removing each exported or requesting user would take with it.

    Removes them all together and writes the changed tables to ``target``.
    """
    v = _v(spark, tables_dir)
    ids = (v.exports.users.select("id")
           .unionByName(v.exports.registration_requests.select(F.col("student_id").alias("id"))))
    _write_changed(R.remove_users(v.snapshot, ids),
                   ["student", "instructor", "enrollment", "section_class"], target)
    return R.user_counts(v.snapshot, ids)


def prune_prerequisites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retire the courses that have no section and rewrite the other trees.

    The retired courses' own tokens go; leaves naming them become NONE tokens,
    which drop out of their operator when the tree is evaluated.  Returns the
    rewritten tokens with, per course, whether its tree is now met by a student
    who has passed nothing (true only for a tree that pruned away entirely).
    """
    snap = _v(spark, tables_dir).snapshot
    offered = snap.section.select(F.col("course_id").alias("id")).distinct()
    retired = snap.course.select("id").join(offered, "id", "left_anti")
    tokens = R.prune_prerequisites(snap.prerequisite, retired)
    nothing = tokens.select("course_id").distinct().withColumn(
        "student_id", F.lit(-1).cast("long"))
    empty = spark.createDataFrame([], "student_id long, course_id string")
    met = P.evaluate(nothing, tokens, empty).select("course_id",
                                                    F.col("met").alias("met_with_nothing"))
    return tokens.join(met, "course_id")


# --- reports -----------------------------------------------------------------------------

def list_majors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All majors with their department."""
    return reports.list_majors(_v(spark, tables_dir).snapshot)


def double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class meetings that need the same instructor or room at the same time."""
    return reports.double_bookings(_v(spark, tables_dir).snapshot)


def degree_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each student is through their major, and the credits earned."""
    return reports.degree_progress(_v(spark, tables_dir).snapshot)


def semesters_to_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest semesters that a new student needs to pass each course; validates courses alone."""
    v = _v(spark, tables_dir)
    return curriculum.semesters_of(v.clean_course, v.tokens)


def expected_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many students still need each compulsory course, and how many of them could take it next."""
    return reports.expected_demand(_v(spark, tables_dir).snapshot)
