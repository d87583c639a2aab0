"""Reports over the clean snapshot that help a registrar's office plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.clash import classes_clash
from registrar.operators.grades import passed_courses
from registrar.operators.prerequisites import evaluate
from registrar.operators.snapshot import Snapshot


def list_majors(snap: Snapshot) -> DataFrame:
    """Every clean major with its department."""
    department = snap.department.select(F.col("id").alias("department_id"),
                                        F.col("name").alias("department_name"))
    return (snap.major.join(department, "department_id")
            .select(F.col("id").alias("major_id"), "name", "department_id", "department_name"))


def double_bookings(snap: Snapshot) -> DataFrame:
    """Pairs of class meetings that need one instructor or one room at the same time.

    Meetings are compared only with those of the same term and day that share the
    instructor or the location, each of which is a join key.
    """
    terms = snap.section.select(F.col("id").alias("section_id"), "semester_id")
    needs = F.explode(F.array(
        F.struct(F.lit(True).alias("person"), F.col("instructor_id").cast("string").alias("what")),
        F.struct(F.lit(False).alias("person"), F.col("location").alias("what")))).alias("need")
    rows = snap.section_class.join(terms, "section_id").select(
        "id", "semester_id", "day", "week_mask", "class_begin", "class_end", needs)
    a, b = rows.alias("a"), rows.alias("b")
    slot = [F.col(f"{side}.{c}") for side in "ab"
            for c in ("day", "week_mask", "class_begin", "class_end")]
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("semester_id", "day", "need")]
    clashes = a.join(b, same[0] & same[1] & same[2] & (F.col("a.id") < F.col("b.id"))
                     & classes_clash(*slot))
    return (clashes.groupBy(F.col("a.id").alias("class_id"), F.col("b.id").alias("other_class_id"))
            .agg(F.bool_or("a.need.person").alias("same_instructor"),
                 F.bool_or(~F.col("a.need.person")).alias("same_location")))


def degree_progress(snap: Snapshot) -> DataFrame:
    """Each student's compulsory and elective courses passed, and the credits earned."""
    needed = (snap.major_course.filter("is_compulsory").groupBy("major_id")
              .agg(F.countDistinct("course_id").alias("compulsory")))
    students = snap.student.select(F.col("id").alias("student_id"), "major_id")
    credit = snap.course.select(F.col("id").alias("course_id"), "credit")
    links = snap.major_course.distinct()
    earned = (passed_courses(snap).join(students, "student_id").join(credit, "course_id")
              .join(links, ["major_id", "course_id"], "left").groupBy("student_id")
              .agg(F.count_if("is_compulsory").alias("compulsory_passed"),
                   F.count_if(~F.col("is_compulsory")).alias("elective_passed"),
                   F.sum("credit").alias("credits")))
    counts = ["compulsory", "compulsory_passed", "elective_passed", "credits"]
    return (students.join(needed, "major_id", "left").join(earned, "student_id", "left")
            .select("student_id", "major_id",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]))


def unmet_demand(snap: Snapshot, judged: DataFrame) -> DataFrame:
    """Students of each course and term who asked for a seat, got one, or only met full sections.

    ``judged`` has student_id, section_id and the verdict of each request; those of unknown
    students or sections don't count.  A student counts once in each column.
    """
    sections = snap.section.select(F.col("id").alias("section_id"), "course_id", "semester_id")
    students = snap.student.select(F.col("id").alias("student_id"))
    got, full = F.col("verdict") == "SUCCESS", F.col("verdict") == "COURSE_IS_FULL"
    return (judged.join(sections, "section_id").join(students, "student_id", "left_semi")
            .groupBy("course_id", "semester_id", "student_id").agg(F.bool_or(got).alias("got"), F.bool_or(full).alias("full"))
            .groupBy("course_id", "semester_id")
            .agg(F.count(F.lit(1)).alias("asked"), F.count_if("got").alias("seated"),
                 F.count_if(F.col("full") & ~F.col("got")).alias("turned_away")))


def expected_demand(snap: Snapshot) -> DataFrame:
    """Students who still need each compulsory course, and those of them taking it or ready for it.

    Students who passed a course are taken off the size of its majors, so students are never paired
    with the courses they have yet to take, except where they passed part of the prerequisites of a course
    that is compulsory for them.
    """
    students = snap.student.select(F.col("id").alias("student_id"), "major_id").distinct()
    links = snap.major_course.where("is_compulsory").select("major_id", "course_id").distinct()
    passed = passed_courses(snap)

    def per_course(pairs: DataFrame, name: str) -> DataFrame:
        """Students of (student_id, course_id) for whose major the course is compulsory."""
        return (pairs.distinct().join(students, "student_id").join(links, ["major_id", "course_id"], "left_semi")
                .groupBy("course_id").agg(F.count(F.lit(1)).alias(name)))

    everyone = (links.join(students.groupBy("major_id").agg(F.count(F.lit(1)).alias("_n")), "major_id", "left")
                .groupBy("course_id").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("all")))
    sections = snap.section.select(F.col("id").alias("section_id"), "course_id")
    taking = snap.enrollment.where("grade is null").join(sections, "section_id").select("student_id", "course_id")
    named = (snap.prerequisite.where("op = 'COURSE'").select("course_id", "prerequisite_id").distinct()
             .join(links, "course_id"))
    asked = (passed.select("student_id", F.col("course_id").alias("prerequisite_id")).join(students, "student_id")
             .join(named, ["major_id", "prerequisite_id"]).select("student_id", "course_id").distinct()
             .join(passed, ["student_id", "course_id"], "left_anti"))
    met = evaluate(asked, snap.prerequisite, passed).where("met")
    trees = snap.prerequisite.select("course_id").distinct().withColumn("has_tree", F.lit(True))
    counts = everyone
    for pairs, name in ((passed, "passed"), (taking.join(passed, ["student_id", "course_id"], "left_anti"), "taking"),
                        (met, "met")):
        counts = counts.join(per_course(pairs, name), "course_id", "left")
    counts = counts.join(trees, "course_id", "left").fillna(0)
    needing = F.col("all") - F.col("passed")
    return counts.select("course_id", needing.alias("needing"), "taking", F.when(F.col("has_tree"), F.col("met")).otherwise(needing).alias("ready"))
