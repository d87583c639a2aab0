import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from registrar.functions import calendar, grades, names, weeks
from registrar.operators.validate import load_enrollments


def test_grade_kinds_and_codes(spark):
    rows = [("0",), ("60",), ("100",), ("101",), ("-1",), (" 75",), ("PASS",), ("FAIL",),
            ("pass",), (None,), ("075",)]
    df = spark.createDataFrame(rows, "grade string")
    out = {r.grade: (r.kind, r.code) for r in df.select(
        "grade", grades.grade_kind(F.col("grade")).alias("kind"),
        grades.grade_code(F.col("grade")).alias("code")).collect()}
    assert out["0"] == ("MARK", 0)
    assert out["100"] == ("MARK", 100)
    assert out["101"] == ("INVALID", None)
    assert out["-1"] == ("INVALID", None)
    assert out[" 75"] == ("INVALID", None)
    assert out["PASS"] == ("PASS", -1)
    assert out["FAIL"] == ("FAIL", -2)
    assert out["pass"] == ("INVALID", None)
    assert out[None] == (None, None)
    assert out["075"] == ("MARK", 75)


def test_pass_rule(spark):
    df = spark.createDataFrame([(59,), (60,), (-1,), (-2,), (None,)], "code int")
    passed = [r.code for r in df.filter(grades.code_passes(F.col("code"))).collect()]
    assert sorted(passed) == [-1, 60]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-2, max_value=66), max_size=8))
def test_week_mask_round_trip(spark, week_list):
    df = spark.createDataFrame([(week_list,)], "w array<int>")
    row = df.select(weeks.weeks_valid(F.col("w")).alias("valid"),
                    weeks.week_mask(F.col("w")).alias("mask")).first()
    expected_valid = bool(week_list) and all(1 <= w <= 63 for w in week_list)
    assert row.valid == expected_valid
    if expected_valid:
        assert row.mask == sum(1 << (w - 1) for w in set(week_list))
        assert row.mask > 0
        back = df.select(weeks.mask_weeks(F.lit(row.mask).cast("long")).alias("b")).first().b
        assert back == sorted(set(week_list))
    else:
        assert row.mask is None


def test_display_names(spark):
    rows = [("Ada", "Stone"), ("张", "三"), ("Jo-Ann", "Lee"), ("Ada ", "Stone"), ("", "X")]
    df = spark.createDataFrame(rows, "f string, l string")
    out = [r.n for r in df.select(names.display_name(F.col("f"), F.col("l")).alias("n"))
           .collect()]
    assert out == ["Ada Stone", "张三", "Jo-AnnLee", "Ada  Stone", "X"]


def test_name_split(spark):
    rows = [("a,b",), ("a,b,c",), ("ab",), (" a , b ",)]
    df = spark.createDataFrame(rows, "n string")
    out = [(r.f, r.l) for r in df.select(names.first_name(F.col("n")).alias("f"),
                                          names.last_name(F.col("n")).alias("l")).collect()]
    assert out == [("a", "b"), ("a", "b,c"), ("ab", None), (" a ", " b ")]


def test_epoch_ms_to_local_date(spark):
    # 2019-09-01T16:00Z is 2019-09-02 at UTC+8.
    df = spark.createDataFrame([(1567353600000,)], "ms long")
    d = df.select(calendar.epoch_ms_to_local_date(F.col("ms")).alias("d")).first().d
    assert d == dt.date(2019, 9, 2)


def test_teaching_week(spark):
    df = spark.createDataFrame([(dt.date(2024, 9, 8),), (dt.date(2024, 9, 9),)], "d date")
    out = [r.w for r in df.select(
        calendar.teaching_week(F.col("d"), F.lit(dt.date(2024, 9, 2))).alias("w")).collect()]
    assert out == [1, 2]


def test_best_grade_of_a_pair_is_found_without_sorting(spark, capsys):
    texts = ["75", "075", "100", "9", None]
    rows = spark.createDataFrame([(1, 10, t) for t in texts] + [(2, 10, "075"), (2, 10, "75"), (3, 20, "FAIL"), (3, 20, "PASS"), (3, 20, None)],
                                 "student_id long, section_id long, grade string")
    students = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    sections = spark.createDataFrame([(10, "A"), (20, "B")], "id long, course_id string")
    courses = spark.createDataFrame([("A", False), ("B", True)], "id string, is_pf_grading boolean")
    judged = load_enrollments(rows, students, sections, courses)
    assert {(r.student_id, r.grade) for r in judged.collect() if r.status == "OK"} == {(1, "100"), (2, "75"), (3, "PASS")}
    capsys.readouterr()
    judged.explain()
    assert "SortAggregate" not in capsys.readouterr().out
