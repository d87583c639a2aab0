"""Validation of raw exports: one status per row, as the import applies it.

Each ``load_*`` job returns every (distinct) raw row with a ``status``; the
rows with status OK form the clean snapshot table.  Parents are judged before
children, so a child whose parent was refused is refused too.  Rules are
checked in a fixed order and the first failing rule gives the status.

"Lowest id wins" and "duplicate key" checks are a group-by on the key joined
back to the rows, so a key that holds a large share of the rows is combined
map-side instead of being gathered into one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.functions import calendar, grades, names, weeks
from registrar.operators import prerequisites
from registrar.session import checkpoint_dir

OK = "OK"
GRADINGS = ("HUNDRED_MARK_SCORE", "PASS_OR_FAIL")
KINDS = ("COMPULSORY", "ELECTIVE")


def _status(*rules: tuple[Column, str]) -> Column:
    expr = None
    for cond, name in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OK))


def _lowest_per_key(df: DataFrame, key: str, value: str, eligible: Column) -> DataFrame:
    """Add ``_lowest``: the smallest ``value`` among eligible rows sharing ``key``."""
    lowest = (df.filter(eligible).groupBy(key)
              .agg(F.min(value).alias("_lowest")))
    return df.join(lowest, key, "left")


def accepted_ids(status: DataFrame, column: str = "id") -> DataFrame:
    return status.filter(F.col("status") == OK).select(column).distinct()


# --- departments, majors, semesters -------------------------------------------------


def load_departments(departments: DataFrame) -> DataFrame:
    """Names are unique: among rows with one exact name the lowest id is OK."""
    df = _lowest_per_key(departments.select("id", "name"), "name", "id", F.lit(True))
    return df.select("id", "name",
                     _status((F.col("id") > F.col("_lowest"), "DUPLICATE_NAME")).alias("status"))


def load_majors(majors: DataFrame, clean_departments: DataFrame) -> DataFrame:
    """The department must be accepted; then names are unique by lowest id."""
    known = clean_departments.select(F.col("id").alias("department_id"),
                                     F.lit(True).alias("_dept"))
    df = majors.select("id", "name", "department_id").join(known, "department_id", "left")
    df = _lowest_per_key(df, "name", "id", F.col("_dept").isNotNull())
    return df.select(
        "id", "name", "department_id",
        _status((F.col("_dept").isNull(), "NO_DEPARTMENT"),
                (F.col("id") > F.col("_lowest"), "DUPLICATE_NAME")).alias("status"))


def semester_dates(semesters: DataFrame) -> DataFrame:
    """Semester bounds as UTC+8 calendar dates, the week count and start weekday."""
    begin = calendar.epoch_ms_to_local_date(F.col("begin"))
    end = calendar.epoch_ms_to_local_date(F.col("end"))
    df = semesters.select("id", "name", begin.alias("begin_date"), end.alias("end_date"))
    days = F.datediff("end_date", "begin_date") + 1
    return df.select(
        "id", "name", "begin_date", "end_date",
        F.when(F.col("end_date") >= F.col("begin_date"), F.ceil(days / 7).cast("int"))
        .alias("weeks"),
        calendar.iso_weekday(F.col("begin_date")).alias("begin_weekday"))


def load_semesters(semesters: DataFrame) -> DataFrame:
    """A term may not end before it begins; then names are unique by lowest id."""
    df = semester_dates(semesters).select("id", "name", "begin_date", "end_date")
    reversed_ = F.col("end_date") < F.col("begin_date")
    df = _lowest_per_key(df, "name", "id", ~reversed_)
    return df.select(
        "id", "name", "begin_date", "end_date",
        _status((reversed_, "ILLEGAL_ARGUMENT"),
                (F.col("id") > F.col("_lowest"), "DUPLICATE_NAME")).alias("status"))


# --- users ---------------------------------------------------------------------------


def split_users(users: DataFrame) -> DataFrame:
    """Route the user export by type tag and split names at the first comma."""
    role = (F.when(F.col("kind").endswith(".Student"), F.lit("student"))
            .when(F.col("kind").endswith(".Instructor"), F.lit("instructor")))
    is_student = role == "student"
    return (users.select(
        "id", role.alias("role"),
        names.first_name(F.col("full_name")).alias("first_name"),
        names.last_name(F.col("full_name")).alias("last_name"),
        F.when(is_student, F.col("enrolled_date")).alias("enrolled_date"),
        F.when(is_student, F.col("major_id")).alias("major_id"))
        .distinct())


def person_full_names(split: DataFrame) -> DataFrame:
    """Display names of people with a last name, one row per distinct name pair."""
    return (split.filter(F.col("last_name").isNotNull())
            .select("id", "role", "first_name", "last_name").distinct()
            .withColumn("full_name", names.display_name(F.col("first_name"), F.col("last_name"))))


def load_students(split: DataFrame, clean_majors: DataFrame) -> DataFrame:
    """Known major, splittable name, an enrolment date and one row per id."""
    known = clean_majors.select(F.col("id").alias("major_id"), F.lit(True).alias("_major"))
    df = (split.filter(F.col("role") == "student")
          .select("id", "first_name", "last_name", "enrolled_date", "major_id")
          .join(known, "major_id", "left"))
    passing = (F.col("last_name").isNotNull() & F.col("_major").isNotNull()
               & F.col("enrolled_date").isNotNull())
    counts = df.filter(passing).groupBy("id").agg(F.count(F.lit(1)).alias("_rows"))
    df = df.join(counts, "id", "left")
    return df.select(
        "id", "first_name", "last_name",
        names.display_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "enrolled_date", "major_id",
        _status((F.col("last_name").isNull(), "BAD_NAME"),
                (F.col("_major").isNull(), "NO_MAJOR"),
                (F.col("enrolled_date").isNull(), "NO_DATE"),
                (F.col("_rows") > 1, "DUPLICATE_ID")).alias("status"))


def load_instructors(split: DataFrame) -> DataFrame:
    """Splittable name and one row per instructor id."""
    df = (split.filter(F.col("role") == "instructor")
          .select("id", "first_name", "last_name"))
    counts = (df.filter(F.col("last_name").isNotNull()).groupBy("id")
              .agg(F.count(F.lit(1)).alias("_rows")))
    df = df.join(counts, "id", "left")
    return df.select(
        "id", "first_name", "last_name",
        names.display_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        _status((F.col("last_name").isNull(), "BAD_NAME"),
                (F.col("_rows") > 1, "DUPLICATE_ID")).alias("status"))


# --- courses -------------------------------------------------------------------------


def _accept_courses(candidates: DataFrame, edges: DataFrame,
                    steps_per_round: int = 3) -> DataFrame:
    """Least fixpoint of "every course the tree names is accepted".

    ``candidates`` are well-formed courses (course_id, n_leaves); ``edges`` their
    distinct (course_id, prerequisite_id) leaves.  A course is accepted once all
    its leaves are; courses on or above a cycle never are.  One step is a join
    and a group-by over the catalogue; the accepted set only grows, so several
    steps run in one plan per round, each round is checkpointed (which keeps
    the next plan short) and the loop stops when a round accepts nothing new.
    """

    def step(accepted: DataFrame) -> DataFrame:
        satisfied = (edges.join(accepted.withColumnRenamed("course_id", "prerequisite_id"),
                                "prerequisite_id")
                     .groupBy("course_id").agg(F.count(F.lit(1)).alias("n_ok")))
        return (candidates.join(satisfied, "course_id", "left")
                .filter(F.coalesce(F.col("n_ok"), F.lit(0)) == F.col("n_leaves"))
                .select("course_id"))

    accepted = candidates.filter(F.col("n_leaves") == 0).select("course_id")
    size = -1
    while True:
        for _ in range(steps_per_round):
            accepted = step(accepted)
        accepted = accepted.checkpoint()
        new_size = accepted.count()
        if new_size == size:
            return accepted
        size = new_size


def load_courses(courses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate courses with their trees; return (status rows, postfix tokens).

    Status, first match wins: DUPLICATE_ID (rows with one id differ),
    MISSING_FIELD, BAD_TREE, UNKNOWN_PREREQUISITE (a leaf names a course that is
    not accepted, applied until nothing changes, so cycles fail), OK.
    Tokens are those of accepted courses with a tree.  Intermediate tables
    and both results are checkpointed.
    """
    checkpoint_dir(courses.sparkSession)
    rows = courses.distinct()
    per_id = rows.groupBy("id").agg(F.count(F.lit(1)).alias("_versions"))
    rows = rows.join(per_id, "id").checkpoint()
    missing = (F.col("credit").isNull() | F.col("class_hour").isNull()
               | F.col("grading").isNull() | ~F.col("grading").isin(*GRADINGS))
    single = rows.filter(F.col("_versions") == 1)
    trees = single.filter(F.col("prerequisite").isNotNull()).select(
        F.col("id").alias("course_id"), "prerequisite")
    nodes = prerequisites.tree_nodes(trees).checkpoint()
    bad, edges = prerequisites.tree_shape(nodes)
    bad = bad.select("course_id", F.lit(True).alias("_bad_tree")).checkpoint()
    well_formed = (single.filter(~F.coalesce(missing, F.lit(False)))
                   .select(F.col("id").alias("course_id"))
                   .join(bad, "course_id", "left_anti"))
    good_edges = edges.join(well_formed, "course_id", "left_semi").checkpoint()
    n_leaves = good_edges.groupBy("course_id").agg(F.count(F.lit(1)).alias("n_leaves"))
    candidates = (well_formed.join(n_leaves, "course_id", "left")
                  .select("course_id", F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"))
                  .checkpoint())
    accepted = _accept_courses(candidates, good_edges).select(
        "course_id", F.lit(True).alias("_accepted"))
    status_rows = (rows.join(bad.withColumnRenamed("course_id", "id"), "id", "left")
                   .join(accepted.withColumnRenamed("course_id", "id"), "id", "left"))
    status = status_rows.select(
        "id", "name", "credit", "class_hour",
        (F.col("grading") == "PASS_OR_FAIL").alias("is_pf_grading"),
        "grading", "prerequisite",
        _status((F.col("_versions") > 1, "DUPLICATE_ID"),
                (missing, "MISSING_FIELD"),
                (F.col("_bad_tree").isNotNull(), "BAD_TREE"),
                (F.col("_accepted").isNull(), "UNKNOWN_PREREQUISITE")).alias("status")
    ).checkpoint()
    tokens = prerequisites.postfix_tokens(
        nodes.join(accepted.select("course_id"), "course_id", "left_semi")).checkpoint()
    return status, tokens


# --- links, sections, classes ----------------------------------------------------------


def load_major_courses(major_courses: DataFrame, clean_majors: DataFrame,
                       clean_courses: DataFrame) -> DataFrame:
    """Known major and course; a pair is compulsory or elective, never both."""
    majors = clean_majors.select(F.col("id").alias("major_id"), F.lit(True).alias("_major"))
    courses = clean_courses.select(F.col("id").alias("course_id"), F.lit(True).alias("_course"))
    df = (major_courses.select("major_id", "course_id", "kind").distinct()
          .join(majors, "major_id", "left").join(courses, "course_id", "left"))
    passing = (F.col("kind").isin(*KINDS) & F.col("_major").isNotNull()
               & F.col("_course").isNotNull())
    compulsory = (df.filter(passing & (F.col("kind") == "COMPULSORY"))
                  .select("major_id", "course_id", F.lit(True).alias("_compulsory")))
    df = df.join(compulsory, ["major_id", "course_id"], "left")
    return df.select(
        "major_id", "course_id", "kind",
        _status((~F.col("kind").isin(*KINDS), "BAD_KIND"),
                (F.col("_major").isNull(), "NO_MAJOR"),
                (F.col("_course").isNull(), "NO_COURSE"),
                ((F.col("kind") == "ELECTIVE") & F.col("_compulsory").isNotNull(), "BOTH_KINDS"))
        .alias("status"))


def load_sections(course_sections: DataFrame, clean_courses: DataFrame,
                  clean_semesters: DataFrame) -> DataFrame:
    """Known course and semester and sane seat counts."""
    courses = clean_courses.select(F.col("id").alias("course_id"), F.lit(True).alias("_course"))
    semesters = clean_semesters.select(F.col("id").alias("semester_id"),
                                       F.lit(True).alias("_semester"))
    df = (course_sections.join(courses, "course_id", "left")
          .join(semesters, "semester_id", "left"))
    bad_capacity = ((F.col("total_capacity") < 0) | (F.col("left_capacity") < 0)
                    | (F.col("left_capacity") > F.col("total_capacity")))
    return df.select(
        "id", "course_id", "semester_id", "name", "total_capacity", "left_capacity",
        _status((F.col("_course").isNull(), "NO_COURSE"),
                (F.col("_semester").isNull(), "NO_SEMESTER"),
                (bad_capacity, "BAD_CAPACITY")).alias("status"))


def class_week_sets(section_classes: DataFrame) -> DataFrame:
    """Sorted distinct weeks, validity and the 63-bit week mask of each class."""
    wl = F.col("week_list")
    return section_classes.select(
        "id",
        weeks.sorted_weeks(wl).alias("weeks"),
        weeks.weeks_valid(wl).alias("valid"),
        weeks.week_mask(wl).alias("week_mask"))


def load_classes(section_classes: DataFrame, clean_sections: DataFrame,
                 clean_instructors: DataFrame) -> DataFrame:
    """Known section and instructor, a weekday, a period range and weeks 1..63."""
    sections = clean_sections.select(F.col("id").alias("section_id"),
                                     F.lit(True).alias("_section"))
    instructors = clean_instructors.select(F.col("id").alias("instructor_id"),
                                           F.lit(True).alias("_instructor"))
    wl = F.col("week_list")
    df = (section_classes.join(sections, "section_id", "left")
          .join(instructors, "instructor_id", "left"))
    day = calendar.day_number(F.col("day_of_week"))
    return df.select(
        "id", "section_id", "instructor_id", day.alias("day"), "class_begin", "class_end",
        "location", weeks.week_mask(wl).alias("week_mask"),
        _status((F.col("_section").isNull(), "NO_SECTION"),
                (F.col("_instructor").isNull(), "NO_INSTRUCTOR"),
                (day.isNull(), "BAD_DAY"),
                ((F.col("class_begin") < 1) | (F.col("class_begin") > F.col("class_end")),
                 "BAD_PERIODS"),
                (~weeks.weeks_valid(wl), "BAD_WEEKS")).alias("status"))


# --- grades --------------------------------------------------------------------------


def normalize_grades(student_grades: DataFrame) -> DataFrame:
    """Every distinct grade text with its kind, mark and stored code."""
    g = F.col("grade")
    return (student_grades.select("grade").distinct()
            .select("grade", grades.grade_kind(g).alias("kind"),
                    grades.grade_mark(g).alias("mark"), grades.grade_code(g).alias("code")))


def load_enrollments(student_grades: DataFrame, clean_students: DataFrame,
                     clean_sections: DataFrame, clean_courses: DataFrame) -> DataFrame:
    """Known student and section, a grade of the course's kind, best row per pair.

    Imports take no seat.  Among passing rows of one (student, section) pair a
    graded row beats null, a higher mark a lower one and PASS beats FAIL.  Of two texts
    for one mark (75 and 075) the shorter is kept.
    """
    students = clean_students.select(F.col("id").alias("student_id"),
                                     F.lit(True).alias("_student")).distinct()
    sections = (clean_sections.select(F.col("id").alias("section_id"), "course_id")
                .join(clean_courses.select(F.col("id").alias("course_id"), "is_pf_grading"),
                      "course_id")
                .select("section_id", "is_pf_grading", F.lit(True).alias("_section")))
    g = F.col("grade")
    # Texts are read before the shuffle of distinct; after it every rule would read them anew.
    df = (student_grades.select("student_id", "section_id", "grade", grades.grade_kind(g).alias("kind"),
                                grades.grade_code(g).alias("code")).distinct()
          .join(students, "student_id", "left").join(sections, "section_id", "left"))
    bad_grade = F.col("kind") == "INVALID"
    wrong_kind = ~grades.kind_fits_course(F.col("kind"), F.col("is_pf_grading"))
    passing = (F.col("_student").isNotNull() & F.col("_section").isNotNull()
               & ~F.coalesce(bad_grade, F.lit(False)) & ~F.coalesce(wrong_kind, F.lit(False)))
    best = (df.filter(passing).groupBy("student_id", "section_id")
            .agg(F.max(grades.grade_order(g, F.col("code"))).alias("_best")))
    df = df.join(best, ["student_id", "section_id"], "left")
    return df.select(
        "student_id", "section_id", "grade", "code",
        _status((F.col("_student").isNull(), "NO_STUDENT"),
                (F.col("_section").isNull(), "NO_SECTION"),
                (bad_grade, "BAD_GRADE"),
                (wrong_kind, "WRONG_KIND"),
                (grades.grade_order(g, F.col("code")) < F.col("_best"), "SUPERSEDED"))
        .alias("status"))
