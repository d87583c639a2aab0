import os

from registrar.operators import enrollment as E
from registrar.operators import schedule as S
from tests.builders import course, klass, section, student, validation


def fold(tokens, passed):
    stack = []
    for _, op, pid in sorted(tokens):
        if op == "COURSE":
            stack.append(pid in passed)
        else:
            b, a = stack.pop(), stack.pop()
            stack.append(a and b if op == "AND" else a or b)
    return stack[-1] if stack else True


def test_order_matters_within_a_batch(spark):
    # X has one seat, Y two; X and Y clash.  u->X, v->X, v->Y, u->Y.
    v = validation(
        spark,
        courses=[course("CX", "Course X"), course("CY", "Course Y")],
        users=[student(1), student(2), (900, "people.Instructor", "Alan,Turing", None, None)],
        course_sections=[section(10, "CX", 1, total=1), section(20, "CY", 1, total=2)],
        section_classes=[klass(100, 10, "MONDAY", 3, 4), klass(200, 20, "MONDAY", 4, 5)])
    snap = v.snapshot
    reqs = spark.createDataFrame([(1, 1, 1, 10), (2, 2, 2, 10), (3, 3, 2, 20), (4, 4, 1, 20)],
                                 "request_id long, seq long, student_id long, section_id long")
    got = {r.request_id: r.verdict for r in E.enroll_batch(snap, reqs).verdicts.collect()}
    assert got == {1: "SUCCESS", 2: "COURSE_IS_FULL", 3: "SUCCESS",
                   4: "COURSE_CONFLICT_FOUND"}


def test_drop_and_grades(spark):
    v = validation(
        spark,
        courses=[course("CX", "Course X"), course("CP", "Pass course", grading="PASS_OR_FAIL")],
        users=[student(1), (900, "people.Instructor", "Alan,Turing", None, None)],
        course_sections=[section(10, "CX", 1), section(11, "CX", 1, "Group 2"),
                         section(30, "CP", 1)],
        section_classes=[klass(100, 10, "MONDAY", 1, 2), klass(110, 11, "TUESDAY", 1, 2),
                         klass(300, 30, "FRIDAY", 1, 2)],
        student_grades=[(1, 10, None), (1, 11, "80"), (1, 30, None)])
    snap = v.snapshot
    drops = spark.createDataFrame([(1, 1, 10), (2, 1, 11), (3, 1, 99)],
                                  "request_id long, student_id long, section_id long")
    judged, after = E.drop_courses(snap, drops)
    assert {r.request_id: (r.status, r.deleted) for r in judged.collect()} == {
        1: ("OK", True), 2: ("ILLEGAL_STATE", False), 3: ("OK", False)}
    assert {r.section_id for r in after.enrollment.collect()} == {11, 30}
    grades = spark.createDataFrame(
        [(1, 1, 1, 10, "90"), (2, 2, 1, 10, "70"), (3, 3, 1, 30, "75"), (4, 4, 1, 30, "PASS"),
         (5, 5, 1, 99, "50"), (6, 6, 1, 11, "101")],
        "request_id long, seq long, student_id long, section_id long, grade string")
    judged, after = E.set_grades(snap, grades)
    assert {r.request_id: (r.status, r.code) for r in judged.collect()} == {
        1: ("OK", 90), 2: ("OK", 70), 3: ("INTEGRITY_VIOLATION", None), 4: ("OK", -1),
        5: ("INTEGRITY_VIOLATION", None), 6: ("INTEGRITY_VIOLATION", None)}
    assert {(r.section_id, r.grade) for r in after.enrollment.collect()} == {
        (10, 70), (11, 80), (30, -1)}


def serial_log_replay(snap, requests):
    """Enrolments, drops and grade changes one at a time, straight from the rules.

    Returns each request's status, what each student then holds, and the seats left.
    """
    sections = {r.id: r for r in snap.section.collect()}
    courses = {r.id: r for r in snap.course.collect()}
    seats = {sid: r.left_capacity for sid, r in sections.items()}
    students = {r.id for r in snap.student.collect()}
    held = {}
    for r in snap.enrollment.collect():
        held.setdefault(r.student_id, {})[r.section_id] = r.grade
    tokens = {}
    for r in snap.prerequisite.collect():
        tokens.setdefault(r.course_id, []).append((r.pos, r.op, r.prerequisite_id))
    classes = {}
    for r in snap.section_class.collect():
        classes.setdefault(r.section_id, []).append(
            (r.day, r.week_mask, r.class_begin, r.class_end))

    def clash(x, y):
        sx, sy = sections[x], sections[y]
        if sx.semester_id != sy.semester_id:
            return False
        if sx.course_id == sy.course_id:
            return True
        return any(a[0] == b[0] and a[1] & b[1] and a[2] <= b[3] and b[2] <= a[3]
                   for a in classes.get(x, []) for b in classes.get(y, []))

    def kind_of(text):
        if text is None:
            return None, None
        if text.isascii() and text.isdigit() and len(text) <= 3 and int(text) <= 100:
            return "MARK", int(text)
        if text in ("PASS", "FAIL"):
            return text, -1 if text == "PASS" else -2
        return "INVALID", None

    out = {}
    for r in sorted(requests, key=lambda q: q.seq):
        u, x = r.student_id, r.section_id
        mine = held.setdefault(u, {})
        if r.action == "ENROLL":
            passed = {sections[s].course_id for s, g in mine.items()
                      if g is not None and (g >= 60 or g == -1)}
            if x not in sections:
                v = "COURSE_NOT_FOUND"
            elif u not in students:
                v = "UNKNOWN_ERROR"
            elif x in mine:
                v = "ALREADY_ENROLLED"
            elif sections[x].course_id in passed:
                v = "ALREADY_PASSED"
            elif not fold(tokens.get(sections[x].course_id, []), passed):
                v = "PREREQUISITES_NOT_FULFILLED"
            elif any(y != x and clash(x, y) for y in mine):
                v = "COURSE_CONFLICT_FOUND"
            elif seats[x] <= 0:
                v = "COURSE_IS_FULL"
            else:
                v = "SUCCESS"
                seats[x] -= 1
                mine[x] = None
        elif r.action == "DROP":
            if x in mine and mine[x] is not None:
                v = "ILLEGAL_STATE"
            else:
                v = "OK"
                mine.pop(x, None)
        else:
            kind, code = kind_of(r.grade)
            fits = x in sections and (
                (kind == "MARK" and not courses[sections[x].course_id].is_pf_grading)
                or (kind in ("PASS", "FAIL") and courses[sections[x].course_id].is_pf_grading))
            if x in mine and fits:
                v = "OK"
                mine[x] = code
            else:
                v = "INTEGRITY_VIOLATION"
        out[r.request_id] = v
    return out, held, seats


def crowd(spark, students: int):
    """A snapshot with one seat in section 10, and a request of each student for it."""
    v = validation(spark, courses=[course("CX", "Course X")], course_sections=[section(10, "CX", 1, total=1)],
                   section_classes=[klass(100, 10, "MONDAY", 3, 4)],
                   users=[(900, "people.Instructor", "Alan,Turing", None, None), *map(student, range(1, students + 1))])
    rows = [(i, i, i, 10) for i in range(1, students + 1)]
    return v.snapshot, spark.createDataFrame(rows, "request_id long, seq long, student_id long, section_id long")


def test_rounds_leave_settled_requests_behind(spark, monkeypatch):
    snap, requests = crowd(spark, 8)
    sizes, keep = [], E.stored

    def stored(df, name):
        table, path = keep(df, name)
        if name == "round":
            sizes.append(table.count())
        return table, path

    monkeypatch.setattr(E, "stored", stored)
    got = {r.request_id: r.verdict for r in E.enroll_batch(snap, requests).verdicts.collect()}
    assert got == {1: "SUCCESS", **dict.fromkeys(range(2, 9), "COURSE_IS_FULL")}
    assert sizes == [8, 7]


def test_seats_are_ranked_from_requests_judged_once(spark):
    snap, requests = crowd(spark, 3)
    seats = E.allocate_seats(snap, requests)
    assert {r.request_id: (r.rank, r.granted, r.seats_left) for r in seats.collect()} == {1: (1, True, 0), 2: (2, False, 0), 3: (3, False, 0)}
    assert seats.inputFiles() and all("/eligible-" in name for name in seats.inputFiles())


def joins(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("Join ")


def test_clash_names_meet_student_and_section_once(spark):
    assert joins(S.conflict_course_names(*crowd(spark, 3))) <= 6


def test_verdicts_meet_student_and_section_once(spark):
    assert joins(E.enrollment_verdicts(*crowd(spark, 3))) <= 7
