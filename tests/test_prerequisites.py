import random

from pyspark.sql import functions as F

from registrar.operators import prerequisites as P
from tests.builders import course, leaf, node, validation

LEAVES = ["A", "B", "C", "D", "E"]


def random_tree(rng: random.Random, depth: int):
    if depth == 0 or rng.random() < 0.3:
        return ("leaf", rng.choice(LEAVES))
    op = rng.choice(["And", "Or"])
    return (op, [random_tree(rng, depth - 1) for _ in range(rng.randint(1, 3))])


def to_json(tree) -> str:
    if tree[0] == "leaf":
        return leaf(tree[1])
    return node(tree[0], *[to_json(t) for t in tree[1]])


def truth(tree, passed: set) -> bool:
    if tree[0] == "leaf":
        return tree[1] in passed
    values = [truth(t, passed) for t in tree[1]]
    return all(values) if tree[0] == "And" else any(values)


def postfix(tree) -> list:
    if tree[0] == "leaf":
        return [("COURSE", tree[1])]
    out = postfix(tree[1][0])
    for term in tree[1][1:]:
        out += postfix(term) + [(tree[0].upper(), None)]
    return out


def test_flatten_and_evaluate_match_recursive_evaluator(spark):
    rng = random.Random(7)
    trees = {f"T{i}": random_tree(rng, rng.randint(0, 4)) for i in range(40)}
    df = spark.createDataFrame([(cid, to_json(t)) for cid, t in trees.items()],
                               "course_id string, prerequisite string")
    tokens = P.flatten(df)
    got = {}
    for r in tokens.collect():
        got.setdefault(r.course_id, []).append((r.pos, r.op, r.prerequisite_id))
    for cid, tree in trees.items():
        assert [(op, pid) for _, op, pid in sorted(got[cid])] == postfix(tree)
        assert [pos for pos, _, _ in sorted(got[cid])] == list(range(1, len(got[cid]) + 1))
    students = {10 + i: set(rng.sample(LEAVES, rng.randint(0, 5))) for i in range(12)}
    passed = spark.createDataFrame([(s, c) for s, cs in students.items() for c in cs],
                                   "student_id long, course_id string")
    questions = spark.createDataFrame([(s, cid) for s in students for cid in trees],
                                      "student_id long, course_id string")
    met = {(r.student_id, r.course_id): r.met
           for r in P.evaluate(questions, tokens, passed).collect()}
    for s, cs in students.items():
        for cid, tree in trees.items():
            assert met[(s, cid)] == truth(tree, cs), (s, cid)
    # A catalogue too large to broadcast takes the shuffled join; answers are the same.
    shuffled = {(r.student_id, r.course_id): r.met
                for r in P.evaluate(questions, tokens, passed, broadcast_courses=0).collect()}
    assert shuffled == met


def test_pruned_leaves_drop_out(spark):
    # C AND (A OR B) with A removed behaves as C AND B; with all removed it is met.
    tokens = [(1, "COURSE", "C"), (2, "COURSE", "A"), (3, "COURSE", "B"), (4, "OR", None),
              (5, "AND", None)]

    def fold(pruned, passed):
        rows = [(pos, "NONE" if pid in pruned else op, None if pid in pruned else pid)
                for pos, op, pid in tokens]
        values = [(pos, op, (pid in passed) if op == "COURSE" else None)
                  for pos, op, pid in rows]
        df = spark.createDataFrame([(values,)],
                                   "t array<struct<pos:int, op:string, value:boolean>>")
        return df.select(P.fold_postfix(F.col("t")).alias("m")).first().m

    assert fold({"A"}, {"C", "B"}) is True
    assert fold({"A"}, {"C"}) is False
    assert fold({"A"}, {"B"}) is False
    assert fold({"A", "B", "C"}, set()) is True


def test_course_validation_rules(spark):
    v = validation(spark, courses=[
        course("A", "Algebra"),
        course("B", "Biology", leaf("A")),
        course("C", "Chemistry", node("And", leaf("B"), leaf("A"))),
        course("D", "Drawing", leaf("NOPE")),
        course("E", "Economics", leaf("D")),
        course("F", "Finance", node("Or")),
        course("G", "Geology", leaf("H")),
        course("H", "History", leaf("G")),
        course("I", "Italian", None, credit=None),
        course("J", "Japanese", '{"@type":"x.y.Course","courseID":"A"}'),
        course("K", "Korean", "not json"),
        course("L", "Latin"), course("L", "Latin II"),
        course("M", "Music", leaf("L")),
        course("N", "Nursing", leaf("A")), course("N", "Nursing", leaf("A")),
    ])
    status = {r.id: r.status for r in v.courses.collect()}
    assert status["A"] == "OK" and status["B"] == "OK" and status["C"] == "OK"
    assert status["D"] == "UNKNOWN_PREREQUISITE"
    assert status["E"] == "UNKNOWN_PREREQUISITE"
    assert status["F"] == "BAD_TREE"
    assert status["G"] == "UNKNOWN_PREREQUISITE" and status["H"] == "UNKNOWN_PREREQUISITE"
    assert status["I"] == "MISSING_FIELD"
    assert status["J"] == "OK"
    assert status["K"] == "BAD_TREE"
    assert status["L"] == "DUPLICATE_ID"
    assert status["M"] == "UNKNOWN_PREREQUISITE"
    assert status["N"] == "OK"
    assert v.courses.filter(F.col("id") == "N").count() == 1
    tokens = {r.course_id for r in v.tokens.collect()}
    assert tokens == {"B", "C", "J", "N"}
