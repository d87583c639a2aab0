"""Deep prerequisite trees, the way to each course, and fresh ids."""

import json
import random

import pytest

from registrar.functions import trees
from registrar.operators import curriculum
from registrar.operators import prerequisites as P
from registrar.plans import importing, queries
from registrar.sources.snapshot_io import read_snapshot, write_snapshot
from tests import builders as b


@pytest.mark.parametrize("text", ['{"a": [1, -2.5e3, true, null, {}], "b\\u00e9": "x\\"y", "a": []}', " [ ] ", '"x"', "0", '{"a":{"b":[[]]}}'])
def test_parse_equals_the_standard_one(text):
    assert trees.parse(text) == json.loads(text)


@pytest.mark.parametrize("text", ["", "{", "[1,]", '{"a"}', '{"a":1,}', "[1 2]", "01", "NaN", "[]]", '{"a":}', "]", "tru", '"x', "{]", "[}"])
def test_parse_refuses_what_is_not_json(text):
    with pytest.raises(ValueError):
        trees.parse(text)


def test_the_way_to_a_course_needs_no_other_table(spark, monkeypatch):
    v = b.validation(spark, courses=[b.course("A", "First"), b.course("B", "Second", b.leaf("A"))])
    monkeypatch.setattr(queries, "_v", lambda *_: v)
    assert sorted(map(tuple, queries.semesters_to_course(spark, "").collect())) == [("A", 1), ("B", 2)]
    assert not {"sections", "classes", "students", "enrollments", "clean_enrollment"} & set(vars(v))


def test_trees_of_any_depth(spark):
    deep = b.leaf("B")
    for i in range(6000):
        deep = b.node("And" if i % 2 else "Or", deep, b.leaf("C")) if i < 3 else b.node("Or", deep)
    v = b.validation(spark, courses=[b.course("A", "Deep", deep), b.course("B", "One"), b.course("C", "Two")])
    assert {r["id"]: r["status"] for r in v.courses.collect()} == dict.fromkeys("ABC", "OK")
    pruned = trees.prune(trees.parse(deep), lambda leaf: leaf["courseID"] == "C")
    assert trees.dump(pruned).count("{") == 6001 and trees.parse(trees.dump(pruned)) is not None
    assert P.tree_nodes(v.clean_course.select("id", "prerequisite").where("prerequisite is not null").withColumnRenamed("id", "course_id")).count() == 6004


def test_semesters_equal_a_recursive_count(spark, monkeypatch):
    monkeypatch.setattr(curriculum, "BLOCK", 7)
    rng, trees_by_id = random.Random(1), {}
    for i in range(40):
        def tree(depth: int) -> str:
            if depth == 0 or rng.random() < 0.4:
                return b.leaf(f"C{rng.randrange(i):02}")
            return b.node(rng.choice(["And", "Or"]), *(tree(depth - 1) for _ in range(rng.randint(1, 3))))
        trees_by_id[f"C{i:02}"] = tree(3) if i and rng.random() < 0.8 else None

    def semesters(course: str) -> int:
        def value(node: dict) -> int:
            if "terms" not in node:
                return semesters(node["courseID"])
            return (max if node["@type"] == "And" else min)(map(value, node["terms"]))
        text = trees_by_id[course]
        return 1 + value(json.loads(text)) if text else 1

    rows = [b.course(i, "x", t) for i, t in trees_by_id.items()]
    rng.shuffle(rows)
    found = curriculum.semesters_to_course(b.validation(spark, courses=rows).snapshot).collect()
    assert {r["course_id"]: r["semesters"] for r in found} == {c: semesters(c) for c in trees_by_id}
    assert len(found) == len(trees_by_id)


def test_a_chain_of_a_thousand_courses():
    chain = {f"C{i}": [("COURSE", f"C{i - 1}")] if i else [] for i in range(1000)}
    assert curriculum.settle(chain, {})["C999"] == 1000


def small_school(spark):
    return b.validation(
        spark, departments=[(7, "Maths"), (3, "Arts")], majors=[(50, "Algebra", 7), (20, "Dance", 3)],
        semesters=[b.term(9, "2024 Fall", b.MONDAY_2024_09_02_UTC8_MS)], courses=[b.course("A", "One")], major_courses=[(50, "A", "COMPULSORY")],
        users=[b.instructor(900), b.student(1, major=50), b.student(2, major=20)], course_sections=[b.section(80, "A", 9), b.section(40, "A", 9, "Group 2")],
        section_classes=[b.klass(600, 80, "MONDAY", 1, 2), b.klass(500, 40, "MONDAY", 1, 2)], student_grades=[(1, 80, "90"), (2, 40, None)])


def test_references_follow_the_new_ids(spark, tmp_path):
    v = small_school(spark)
    write_snapshot(importing.renumber(v.snapshot, importing.remap_ids(v)), str(tmp_path))
    found = {tuple(r) for r in importing.links(read_snapshot(spark, str(tmp_path))).collect()}
    none = None
    assert found == {
        ("department", 1, none, none, none, none, none, none, none), ("department", 2, none, none, none, none, none, none, none),
        ("major", 1, 1, none, none, none, none, none, none), ("major", 2, 2, none, none, none, none, none, none),
        ("semester", 1, none, none, none, none, none, none, none),
        ("student", 1, none, 2, none, none, none, none, none), ("student", 2, none, 1, none, none, none, none, none),
        ("major_course", none, none, 2, none, none, "A", none, none),
        ("section", 1, none, none, 1, none, "A", none, none), ("section", 2, none, none, 1, none, "A", none, none),
        ("section_class", 1, none, none, none, 1, none, none, 900), ("section_class", 2, none, none, none, 2, none, none, 900),
        ("enrollment", none, none, none, none, 2, none, 1, none), ("enrollment", none, none, none, none, 1, none, 2, none)}


def test_a_snapshot_without_rows_can_be_read(spark, tmp_path):
    snap = small_school(spark).snapshot
    write_snapshot(snap.with_tables(section=snap.section.limit(0)), str(tmp_path))
    again = read_snapshot(spark, str(tmp_path))
    assert again.section.count() == 0 and again.section.columns == snap.section.columns and again.student.count() == 2


def test_of_two_texts_for_one_mark_the_shorter_stays(spark):
    v = b.validation(spark, courses=[b.course("A", "One")], users=[b.instructor(900), b.student(1)], course_sections=[b.section(1, "A", 1)],
                     student_grades=[(1, 1, "075"), (1, 1, "75"), (1, 1, "74"), (1, 1, None)])
    assert {r["grade"]: r["status"] for r in v.enrollments.collect()} == {"75": "OK", "075": "SUPERSEDED", "74": "SUPERSEDED", None: "SUPERSEDED"}
