"""DuckDB statements of what the jobs return, used to check them.

Each statement runs over the export tables registered as views under their
table names (``departments``, ``majors`` ... ``timetable_requests``).  They
re-state the load rules and the jobs directly in SQL, independently of the
Spark plans, so tests can compare the two on any export folder.
"""

from __future__ import annotations

CLEAN_TABLES = r"""
dept_s AS (
  SELECT id, name,
         CASE WHEN id > min(id) OVER (PARTITION BY name) THEN 'DUPLICATE_NAME' ELSE 'OK' END AS status
  FROM departments),
c_department AS (SELECT id, name FROM dept_s WHERE status = 'OK'),
major_x AS (
  SELECT m.*, (m.department_id IN (SELECT id FROM c_department)) AS has_dept FROM majors m),
major_s AS (
  SELECT id, name, department_id,
         CASE WHEN NOT coalesce(has_dept, false) THEN 'NO_DEPARTMENT'
              WHEN id > (SELECT min(b.id) FROM major_x b WHERE b.name = major_x.name AND b.has_dept)
                THEN 'DUPLICATE_NAME'
              ELSE 'OK' END AS status
  FROM major_x),
c_major AS (SELECT id, name, department_id FROM major_s WHERE status = 'OK'),
sem_d AS (
  SELECT id, name,
         DATE '1970-01-01' + CAST(floor((begin + 28800000) / 86400000) AS INTEGER) AS begin_date,
         DATE '1970-01-01' + CAST(floor(("end" + 28800000) / 86400000) AS INTEGER) AS end_date
  FROM semesters),
sem_s AS (
  SELECT id, name, begin_date, end_date,
         CASE WHEN end_date < begin_date THEN 'ILLEGAL_ARGUMENT'
              WHEN id > (SELECT min(b.id) FROM sem_d b WHERE b.name = sem_d.name
                         AND b.end_date >= b.begin_date) THEN 'DUPLICATE_NAME'
              ELSE 'OK' END AS status
  FROM sem_d),
c_semester AS (SELECT id, name, begin_date, end_date FROM sem_s WHERE status = 'OK'),
split_u AS (
  SELECT DISTINCT id,
         CASE WHEN suffix(kind, '.Student') THEN 'student'
              WHEN suffix(kind, '.Instructor') THEN 'instructor' END AS role,
         CASE WHEN strpos(full_name, ',') > 0 THEN substr(full_name, 1, strpos(full_name, ',') - 1)
              ELSE full_name END AS first_name,
         CASE WHEN strpos(full_name, ',') > 0 THEN substr(full_name, strpos(full_name, ',') + 1) END
           AS last_name,
         CASE WHEN suffix(kind, '.Student') THEN enrolled_date END AS enrolled_date,
         CASE WHEN suffix(kind, '.Student') THEN major_id END AS major_id
  FROM users),
named AS (
  SELECT *, CASE WHEN regexp_full_match(first_name, '[A-Za-z ]+')
                  AND regexp_full_match(last_name, '[A-Za-z ]+')
                 THEN first_name || ' ' || last_name ELSE first_name || last_name END AS full_name
  FROM split_u),
stud_x AS (
  SELECT id, first_name, last_name, full_name, enrolled_date, major_id,
         last_name IS NOT NULL AND major_id IN (SELECT id FROM c_major)
           AND enrolled_date IS NOT NULL AS passing
  FROM named WHERE role = 'student'),
stud_s AS (
  SELECT id, first_name, last_name, full_name, enrolled_date, major_id,
         CASE WHEN last_name IS NULL THEN 'BAD_NAME'
              WHEN major_id IS NULL OR major_id NOT IN (SELECT id FROM c_major) THEN 'NO_MAJOR'
              WHEN enrolled_date IS NULL THEN 'NO_DATE'
              WHEN (SELECT count(*) FROM stud_x b WHERE b.id = stud_x.id AND b.passing) > 1
                THEN 'DUPLICATE_ID'
              ELSE 'OK' END AS status
  FROM stud_x),
c_student AS (SELECT id, first_name, last_name, full_name, enrolled_date, major_id
              FROM stud_s WHERE status = 'OK'),
inst_x AS (SELECT id, first_name, last_name, full_name FROM named WHERE role = 'instructor'),
inst_s AS (
  SELECT id, first_name, last_name, full_name,
         CASE WHEN last_name IS NULL THEN 'BAD_NAME'
              WHEN (SELECT count(*) FROM inst_x b WHERE b.id = inst_x.id
                    AND b.last_name IS NOT NULL) > 1 THEN 'DUPLICATE_ID'
              ELSE 'OK' END AS status
  FROM inst_x),
c_instructor AS (SELECT id, first_name, last_name, full_name FROM inst_s WHERE status = 'OK'),
course_rows AS (
  SELECT DISTINCT * FROM courses),
course_v AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS versions,
         (credit IS NULL OR class_hour IS NULL OR grading IS NULL
          OR grading NOT IN ('HUNDRED_MARK_SCORE', 'PASS_OR_FAIL')) AS missing
  FROM course_rows),
nodes(course_id, path, node) AS (
  SELECT id, []::INTEGER[], prerequisite FROM course_v
  WHERE versions = 1 AND prerequisite IS NOT NULL
  UNION ALL
  SELECT n.course_id, list_append(n.path, CAST(t.i AS INTEGER)),
         CAST(json_extract(n.node, '$.terms[' || t.i || ']') AS VARCHAR)
  FROM nodes n,
       range(CASE WHEN json_valid(n.node)
                   AND regexp_extract(json_extract_string(n.node, '$."@type"'), '[^.]*$')
                       IN ('And', 'Or')
                  THEN CAST(coalesce(json_array_length(n.node, '$.terms'), 0) AS BIGINT)
                  ELSE 0 END) t(i)),
node_info AS (
  SELECT course_id, path,
         CASE WHEN json_valid(node) THEN regexp_extract(json_extract_string(node, '$."@type"'),
                                                        '[^.]*$') END AS type,
         CASE WHEN json_valid(node) THEN json_extract_string(node, '$.courseID') END AS ref,
         CAST(CASE WHEN json_valid(node) THEN coalesce(json_array_length(node, '$.terms'), 0)
              ELSE 0 END AS BIGINT) AS n_terms
  FROM nodes),
node_ok AS (
  SELECT *, coalesce(CASE WHEN type = 'Course' THEN ref IS NOT NULL
                          WHEN type IN ('And', 'Or') THEN n_terms >= 1 END, false) AS valid
  FROM node_info),
bad_tree AS (SELECT DISTINCT course_id FROM node_ok WHERE NOT valid),
well_formed AS (
  SELECT id FROM course_v WHERE versions = 1 AND NOT missing
  AND id NOT IN (SELECT course_id FROM bad_tree)),
edges AS (
  SELECT DISTINCT course_id, ref AS prerequisite_id FROM node_ok
  WHERE type = 'Course' AND course_id IN (SELECT id FROM well_formed)),
reach(course_id, target) AS (
  SELECT course_id, prerequisite_id FROM edges
  UNION
  SELECT r.course_id, e.prerequisite_id FROM reach r JOIN edges e ON e.course_id = r.target),
rejected AS (
  SELECT DISTINCT r.course_id FROM reach r
  WHERE r.target NOT IN (SELECT id FROM well_formed)
     OR EXISTS (SELECT 1 FROM reach c WHERE c.course_id = r.target AND c.target = r.target)),
course_s AS (
  SELECT id, name, credit, class_hour, grading = 'PASS_OR_FAIL' AS is_pf_grading, grading,
         prerequisite,
         CASE WHEN versions > 1 THEN 'DUPLICATE_ID'
              WHEN missing THEN 'MISSING_FIELD'
              WHEN id IN (SELECT course_id FROM bad_tree) THEN 'BAD_TREE'
              WHEN id IN (SELECT course_id FROM rejected) THEN 'UNKNOWN_PREREQUISITE'
              ELSE 'OK' END AS status
  FROM course_v),
c_course AS (SELECT id, name, credit, class_hour, is_pf_grading, grading, prerequisite
             FROM course_s WHERE status = 'OK'),
tokens_raw AS (
  SELECT course_id, path AS k, 'COURSE' AS op, ref AS prerequisite_id FROM node_ok
  WHERE type = 'Course'
  UNION ALL
  SELECT course_id, list_concat(path, [CAST(j.j AS INTEGER), 2147483647]), upper(type), NULL
  FROM node_ok, range(1, n_terms) j(j)
  WHERE type IN ('And', 'Or') AND n_terms >= 2),
c_token AS (
  SELECT course_id, CAST(row_number() OVER (PARTITION BY course_id ORDER BY k) AS INTEGER) AS pos,
         op, prerequisite_id
  FROM tokens_raw WHERE course_id IN (SELECT id FROM c_course)),
mc_rows AS (SELECT DISTINCT major_id, course_id, kind FROM major_courses),
mc_x AS (
  SELECT *, kind IN ('COMPULSORY', 'ELECTIVE') AND major_id IN (SELECT id FROM c_major)
              AND course_id IN (SELECT id FROM c_course) AS passing
  FROM mc_rows),
mc_s AS (
  SELECT major_id, course_id, kind,
         CASE WHEN kind IS NULL OR kind NOT IN ('COMPULSORY', 'ELECTIVE') THEN 'BAD_KIND'
              WHEN major_id NOT IN (SELECT id FROM c_major) THEN 'NO_MAJOR'
              WHEN course_id NOT IN (SELECT id FROM c_course) THEN 'NO_COURSE'
              WHEN kind = 'ELECTIVE' AND EXISTS (
                SELECT 1 FROM mc_x b WHERE b.major_id = mc_x.major_id
                AND b.course_id = mc_x.course_id AND b.kind = 'COMPULSORY' AND b.passing)
                THEN 'BOTH_KINDS'
              ELSE 'OK' END AS status
  FROM mc_x),
c_major_course AS (SELECT major_id, course_id, kind = 'COMPULSORY' AS is_compulsory
                   FROM mc_s WHERE status = 'OK'),
sec_s AS (
  SELECT id, course_id, semester_id, name, total_capacity, left_capacity,
         CASE WHEN course_id NOT IN (SELECT id FROM c_course) THEN 'NO_COURSE'
              WHEN semester_id NOT IN (SELECT id FROM c_semester) THEN 'NO_SEMESTER'
              WHEN total_capacity < 0 OR left_capacity < 0 OR left_capacity > total_capacity
                THEN 'BAD_CAPACITY'
              ELSE 'OK' END AS status
  FROM course_sections),
c_section AS (
  SELECT s.id, s.course_id, s.semester_id, s.name, s.total_capacity, s.left_capacity,
         c.name || '[' || s.name || ']' AS full_name
  FROM sec_s s JOIN c_course c ON c.id = s.course_id WHERE s.status = 'OK'),
weeks_x AS (
  SELECT id, list_sort(list_distinct(week_list)) AS weeks,
         coalesce(len(week_list) > 0 AND list_bool_and(list_transform(
           week_list, lambda w: coalesce(w BETWEEN 1 AND 63, false))), false) AS valid
  FROM section_classes),
week_sets AS (
  SELECT id, weeks, valid,
         CASE WHEN valid THEN CAST(list_sum(list_transform(weeks, lambda w: (1::BIGINT << (w - 1))))
                                   AS BIGINT) END AS week_mask
  FROM weeks_x),
cls_s AS (
  SELECT c.id, c.section_id, c.instructor_id,
         CASE c.day_of_week WHEN 'MONDAY' THEN 1 WHEN 'TUESDAY' THEN 2 WHEN 'WEDNESDAY' THEN 3
           WHEN 'THURSDAY' THEN 4 WHEN 'FRIDAY' THEN 5 WHEN 'SATURDAY' THEN 6
           WHEN 'SUNDAY' THEN 7 END AS day,
         c.class_begin, c.class_end, c.location, w.week_mask, w.weeks,
         CASE WHEN c.section_id NOT IN (SELECT id FROM c_section) THEN 'NO_SECTION'
              WHEN c.instructor_id NOT IN (SELECT id FROM c_instructor) THEN 'NO_INSTRUCTOR'
              WHEN c.day_of_week IS NULL OR c.day_of_week NOT IN ('MONDAY', 'TUESDAY',
                'WEDNESDAY', 'THURSDAY', 'FRIDAY', 'SATURDAY', 'SUNDAY') THEN 'BAD_DAY'
              WHEN c.class_begin < 1 OR c.class_begin > c.class_end THEN 'BAD_PERIODS'
              WHEN NOT w.valid THEN 'BAD_WEEKS'
              ELSE 'OK' END AS status
  FROM section_classes c JOIN week_sets w ON w.id = c.id),
c_class AS (SELECT id, section_id, instructor_id, day, week_mask, weeks, class_begin, class_end,
                   location FROM cls_s WHERE status = 'OK'),
grade_norm AS (
  SELECT DISTINCT grade,
         CASE WHEN grade IS NULL THEN NULL
              WHEN regexp_full_match(grade, '[0-9]{1,3}') AND CAST(grade AS INTEGER) <= 100
                THEN 'MARK'
              WHEN grade = 'PASS' THEN 'PASS' WHEN grade = 'FAIL' THEN 'FAIL'
              ELSE 'INVALID' END AS kind
  FROM student_grades),
grade_codes AS (
  SELECT grade, kind, CASE WHEN kind = 'MARK' THEN CAST(grade AS INTEGER) END AS mark,
         CASE WHEN kind = 'MARK' THEN CAST(grade AS INTEGER) WHEN kind = 'PASS' THEN -1
              WHEN kind = 'FAIL' THEN -2 END AS code
  FROM grade_norm),
enr_x AS (
  SELECT g.student_id, g.section_id, g.grade, k.kind, k.code,
         g.student_id IN (SELECT id FROM c_student) AS known_student,
         s.id IS NOT NULL AS known_section, c.is_pf_grading,
         CASE WHEN k.code IS NULL THEN -3 WHEN k.code = -2 THEN 0 WHEN k.code = -1 THEN 1
              ELSE k.code END AS strength
  FROM (SELECT DISTINCT student_id, section_id, grade FROM student_grades) g
  LEFT JOIN grade_codes k ON k.grade IS NOT DISTINCT FROM g.grade
  LEFT JOIN c_section s ON s.id = g.section_id
  LEFT JOIN c_course c ON c.id = s.course_id),
enr_y AS (
  SELECT *, known_student AND known_section AND coalesce(kind, '') <> 'INVALID'
            AND NOT coalesce((kind = 'MARK' AND is_pf_grading)
                             OR (kind IN ('PASS', 'FAIL') AND NOT is_pf_grading), false)
            AS passing
  FROM enr_x),
enr_s AS (
  SELECT student_id, section_id, grade, code,
         CASE WHEN NOT known_student THEN 'NO_STUDENT'
              WHEN NOT known_section THEN 'NO_SECTION'
              WHEN kind = 'INVALID' THEN 'BAD_GRADE'
              WHEN (kind = 'MARK' AND is_pf_grading) OR (kind IN ('PASS', 'FAIL')
                    AND NOT is_pf_grading) THEN 'WRONG_KIND'
              WHEN (strength, -coalesce(length(grade), 0)) < (
                               SELECT max((b.strength, -coalesce(length(b.grade), 0))) FROM enr_y b
                               WHERE b.student_id = enr_y.student_id
                               AND b.section_id = enr_y.section_id AND b.passing)
                THEN 'SUPERSEDED'
              ELSE 'OK' END AS status
  FROM enr_y),
c_enrollment AS (SELECT DISTINCT student_id, section_id, code AS grade FROM enr_s
                 WHERE status = 'OK'),
passed AS (
  SELECT DISTINCT e.student_id, s.course_id FROM c_enrollment e
  JOIN c_section s ON s.id = e.section_id WHERE e.grade >= 60 OR e.grade = -1),
held AS (
  SELECT e.student_id, e.section_id, s.course_id, s.semester_id
  FROM c_enrollment e JOIN c_section s ON s.id = e.section_id),
slots AS (
  SELECT c.id AS class_id, c.section_id, s.semester_id, c.day, c.week_mask, c.class_begin,
         c.class_end
  FROM c_class c JOIN c_section s ON s.id = c.section_id),
enroll_req AS (
  SELECT DISTINCT r.student_id, r.section_id, s.course_id, s.semester_id
  FROM registration_requests r JOIN c_section s ON s.id = r.section_id
  WHERE r.action = 'ENROLL' AND r.student_id IN (SELECT id FROM c_student))
"""

QUERIES = {
    "load_departments": "SELECT id, name, status FROM dept_s",
    "load_majors": "SELECT id, name, department_id, status FROM major_s",
    "load_semesters": "SELECT id, name, begin_date, end_date, status FROM sem_s",
    "semester_dates": """
        SELECT id, name, begin_date, end_date,
               CASE WHEN end_date >= begin_date
                    THEN CAST(ceil((end_date - begin_date + 1) / 7.0) AS INTEGER) END AS weeks,
               CAST(isodow(begin_date) AS INTEGER) AS begin_weekday
        FROM sem_d""",
    "split_users": """SELECT id, role, first_name, last_name, enrolled_date, major_id
                      FROM split_u""",
    "person_full_names": """SELECT DISTINCT id, role, first_name, last_name, full_name FROM named
                            WHERE last_name IS NOT NULL""",
    "load_students": """SELECT id, first_name, last_name, full_name, enrolled_date, major_id,
                               status FROM stud_s""",
    "load_instructors": "SELECT id, first_name, last_name, full_name, status FROM inst_s",
    "load_courses": "SELECT id, name, credit, class_hour, is_pf_grading, status FROM course_s",
    "flatten_prerequisites": "SELECT course_id, pos, op, prerequisite_id FROM c_token",
    "load_major_courses": "SELECT major_id, course_id, kind, status FROM mc_s",
    "load_sections": """SELECT id, course_id, semester_id, total_capacity, left_capacity, status
                        FROM sec_s""",
    "class_week_sets": "SELECT id, weeks, valid, week_mask FROM week_sets",
    "load_classes": """SELECT id, section_id, instructor_id, day, class_begin, class_end, status
                       FROM cls_s""",
    "normalize_grades": "SELECT grade, kind, mark, code FROM grade_codes",
    "load_enrollments": "SELECT student_id, section_id, grade, code, status FROM enr_s",
    "section_full_names": """
        SELECT s.id AS section_id, s.course_id, c.name AS course_name, s.name AS section_name,
               s.full_name
        FROM c_section s JOIN c_course c ON c.id = s.course_id""",
    "list_catalog": """
        SELECT 'course' AS kind, id, name, grading, NULL::DATE AS begin_date,
               NULL::DATE AS end_date FROM c_course
        UNION ALL
        SELECT 'department', CAST(id AS VARCHAR), name, NULL, NULL, NULL FROM c_department
        UNION ALL
        SELECT 'semester', CAST(id AS VARCHAR), name, NULL, begin_date, end_date
        FROM c_semester""",
    "course_conflicts": """
        SELECT r.student_id, r.section_id, h.section_id AS held_section_id
        FROM enroll_req r JOIN held h ON h.student_id = r.student_id
         AND h.course_id = r.course_id AND h.semester_id = r.semester_id
        WHERE h.section_id <> r.section_id""",
    "time_conflicts": """
        SELECT r.student_id, r.section_id, a.class_id, b.class_id AS held_class_id,
               h.section_id AS held_section_id
        FROM enroll_req r
        JOIN slots a ON a.section_id = r.section_id
        JOIN held h ON h.student_id = r.student_id AND h.semester_id = r.semester_id
                   AND h.section_id <> r.section_id
        JOIN slots b ON b.section_id = h.section_id
        WHERE a.day = b.day AND (a.week_mask & b.week_mask) <> 0
          AND a.class_begin <= b.class_end AND b.class_begin <= a.class_end""",
    "detect_conflicts": """
        , by_course AS (
          SELECT DISTINCT r.student_id, r.section_id
          FROM enroll_req r JOIN held h ON h.student_id = r.student_id
           AND h.course_id = r.course_id AND h.semester_id = r.semester_id
          WHERE h.section_id <> r.section_id),
        by_time AS (
          SELECT DISTINCT r.student_id, r.section_id
          FROM enroll_req r
          JOIN slots a ON a.section_id = r.section_id
          JOIN held h ON h.student_id = r.student_id AND h.semester_id = r.semester_id
                     AND h.section_id <> r.section_id
          JOIN slots b ON b.section_id = h.section_id
          WHERE a.day = b.day AND (a.week_mask & b.week_mask) <> 0
            AND a.class_begin <= b.class_end AND b.class_begin <= a.class_end)
        SELECT r.student_id, r.section_id, c.student_id IS NOT NULL AS course_conflict,
               t.student_id IS NOT NULL AS time_conflict,
               c.student_id IS NOT NULL OR t.student_id IS NOT NULL AS conflict
        FROM (SELECT DISTINCT student_id, section_id FROM enroll_req) r
        LEFT JOIN by_course c ON c.student_id = r.student_id AND c.section_id = r.section_id
        LEFT JOIN by_time t ON t.student_id = r.student_id AND t.section_id = r.section_id""",
    "sections_in_semester": """
        , req AS (SELECT DISTINCT c.id AS course_id, s.id AS semester_id
                  FROM courses c CROSS JOIN semesters s),
        asked AS (
          SELECT course_id, semester_id,
                 course_id IN (SELECT id FROM c_course)
                   AND semester_id IN (SELECT id FROM c_semester) AS found
          FROM req)
        SELECT q.course_id, q.semester_id, CASE WHEN q.found THEN 'OK' ELSE 'NOT_FOUND' END AS status,
               x.id AS section_id, x.name, x.total_capacity, x.left_capacity
        FROM asked q LEFT JOIN c_section x ON q.found AND x.course_id = q.course_id
         AND x.semester_id = q.semester_id""",
    "lookup_users": """
        , everyone AS (
          SELECT st.id, true AS is_student, st.full_name, st.enrolled_date, st.major_id,
                 m.name AS major_name, m.department_id, d.name AS department_name
          FROM c_student st JOIN c_major m ON m.id = st.major_id
          JOIN c_department d ON d.id = m.department_id
          UNION ALL
          SELECT id, false, full_name, NULL, NULL, NULL, NULL, NULL FROM c_instructor),
        picked AS (
          SELECT *, row_number() OVER (PARTITION BY id ORDER BY is_student DESC) AS rn
          FROM everyone),
        ids AS (SELECT id FROM users UNION SELECT student_id FROM search_requests)
        SELECT i.id AS user_id, CASE WHEN p.id IS NULL THEN 'NOT_FOUND' ELSE 'OK' END AS status,
               p.is_student, p.full_name, p.enrolled_date, p.major_id, p.major_name,
               p.department_id, p.department_name
        FROM ids i LEFT JOIN picked p ON p.id = i.id AND p.rn = 1""",
    "weekly_timetable": """
        , hit AS (
          SELECT t.request_id, t.student_id, t.date, s.id AS semester_id, s.begin_date,
                 row_number() OVER (PARTITION BY t.request_id
                                    ORDER BY s.begin_date DESC, s.id) AS rn
          FROM timetable_requests t
          JOIN c_semester s ON t.date BETWEEN s.begin_date AND s.end_date),
        wk AS (
          SELECT request_id, student_id, semester_id,
                 CAST((date - begin_date) // 7 + 1 AS INTEGER) AS week
          FROM hit WHERE rn = 1)
        SELECT w.request_id, c.id AS class_id, c.day, x.full_name, i.full_name AS instructor_name,
               c.class_begin, c.class_end, c.location
        FROM wk w
        JOIN c_student st ON st.id = w.student_id
        JOIN c_enrollment e ON e.student_id = w.student_id
        JOIN c_section x ON x.id = e.section_id AND x.semester_id = w.semester_id
        JOIN c_class c ON c.section_id = x.id AND list_contains(c.weeks, w.week)
        JOIN c_instructor i ON i.id = c.instructor_id""",
    "blocked_sections": """
        , asked AS (
          SELECT DISTINCT student_id, semester_id FROM search_requests
          WHERE student_id IN (SELECT id FROM c_student)
            AND semester_id IN (SELECT id FROM c_semester)),
        mine AS (
          SELECT h.* FROM held h JOIN asked a ON a.student_id = h.student_id
           AND a.semester_id = h.semester_id)
        SELECT m.student_id, m.semester_id, x.id AS section_id
        FROM mine m JOIN c_section x ON x.course_id = m.course_id AND x.semester_id = m.semester_id
        UNION
        SELECT m.student_id, m.semester_id, b.section_id
        FROM mine m JOIN slots a ON a.section_id = m.section_id
        JOIN slots b ON b.semester_id = m.semester_id AND a.day = b.day
         AND (a.week_mask & b.week_mask) <> 0
         AND a.class_begin <= b.class_end AND b.class_begin <= a.class_end""",
    "conflict_course_names": """
        , hits AS (
          SELECT r.student_id, r.section_id, x.full_name
          FROM enroll_req r
          JOIN held h ON h.student_id = r.student_id AND h.semester_id = r.semester_id
          JOIN c_section x ON x.id = h.section_id
          WHERE h.course_id = r.course_id
             OR EXISTS (SELECT 1 FROM slots a JOIN slots b ON a.day = b.day
                          AND (a.week_mask & b.week_mask) <> 0
                          AND a.class_begin <= b.class_end AND b.class_begin <= a.class_end
                        WHERE a.section_id = r.section_id AND b.section_id = h.section_id))
        SELECT r.student_id, r.section_id,
               CASE WHEN count(h.full_name) = 0 THEN CAST([] AS VARCHAR[])
                    ELSE list_sort(list_distinct(list(h.full_name))) END AS names
        FROM (SELECT DISTINCT student_id, section_id FROM enroll_req) r
        LEFT JOIN hits h ON h.student_id = r.student_id AND h.section_id = r.section_id
        GROUP BY r.student_id, r.section_id""",
    "section_conflicts": """
        , asked AS (
          SELECT DISTINCT x.id, x.course_id, x.semester_id
          FROM registration_requests r JOIN c_section x ON x.id = r.section_id)
        SELECT q.id AS section_id, o.full_name
        FROM asked q JOIN c_section o ON o.semester_id = q.semester_id AND o.course_id = q.course_id
        UNION
        SELECT q.id, o.full_name
        FROM asked q JOIN slots a ON a.section_id = q.id
        JOIN slots b ON b.semester_id = q.semester_id AND a.day = b.day
         AND (a.week_mask & b.week_mask) <> 0
         AND a.class_begin <= b.class_end AND b.class_begin <= a.class_end
        JOIN c_section o ON o.id = b.section_id""",
    "semester_week": """
        , d AS (SELECT DISTINCT date FROM timetable_requests),
        hit AS (
          SELECT d.date, s.id, s.begin_date,
                 row_number() OVER (PARTITION BY d.date ORDER BY s.begin_date DESC, s.id) AS rn
          FROM d JOIN c_semester s ON d.date BETWEEN s.begin_date AND s.end_date)
        SELECT d.date, h.id AS semester_id,
               CAST((d.date - h.begin_date) // 7 + 1 AS INTEGER) AS week
        FROM d LEFT JOIN hit h ON h.date = d.date AND h.rn = 1""",
    "course_roster": """
        SELECT s.course_id, s.semester_id, s.id AS section_id, st.id AS student_id, st.full_name,
               st.enrolled_date, st.major_id, m.name AS major_name, m.department_id,
               d.name AS department_name
        FROM c_enrollment e JOIN c_section s ON s.id = e.section_id
        JOIN c_student st ON st.id = e.student_id JOIN c_major m ON m.id = st.major_id
        JOIN c_department d ON d.id = m.department_id""",
    "instructed_sections": """
        SELECT DISTINCT c.instructor_id, s.semester_id, s.id AS section_id, s.name,
               s.total_capacity, s.left_capacity
        FROM c_class c JOIN c_section s ON s.id = c.section_id""",
    "all_users": """
        SELECT st.id, true AS is_student, st.full_name, st.enrolled_date, st.major_id,
               m.name AS major_name, m.department_id, d.name AS department_name
        FROM c_student st JOIN c_major m ON m.id = st.major_id
        JOIN c_department d ON d.id = m.department_id
        UNION ALL
        SELECT id, false, full_name, NULL, NULL, NULL, NULL, NULL FROM c_instructor""",
    "course_by_section": """
        SELECT r.section_id, CASE WHEN s.id IS NULL THEN 'NOT_FOUND' ELSE 'OK' END AS status,
               c.id AS course_id, c.name, c.credit, c.class_hour, c.grading
        FROM (SELECT DISTINCT section_id FROM registration_requests) r
        LEFT JOIN c_section s ON s.id = r.section_id LEFT JOIN c_course c ON c.id = s.course_id""",
    "section_by_class": """
        SELECT k.id AS class_id, CASE WHEN c.id IS NULL THEN 'NOT_FOUND' ELSE 'OK' END AS status,
               s.id AS section_id, s.name, s.total_capacity, s.left_capacity
        FROM section_classes k LEFT JOIN c_class c ON c.id = k.id
        LEFT JOIN c_section s ON s.id = c.section_id""",
    "majors_with_department": """
        SELECT r.major_id, CASE WHEN m.id IS NULL THEN 'NOT_FOUND' ELSE 'OK' END AS status,
               m.name, m.department_id, d.name AS department_name
        FROM (SELECT DISTINCT major_id FROM users WHERE major_id IS NOT NULL) r
        LEFT JOIN c_major m ON m.id = r.major_id LEFT JOIN c_department d ON d.id = m.department_id""",
    "student_major": """
        SELECT r.student_id, CASE WHEN st.id IS NULL THEN 'NOT_FOUND' ELSE 'OK' END AS status,
               m.id AS major_id, m.name AS major_name, d.id AS department_id,
               d.name AS department_name
        FROM (SELECT DISTINCT student_id FROM timetable_requests) r
        LEFT JOIN c_student st ON st.id = r.student_id LEFT JOIN c_major m ON m.id = st.major_id
        LEFT JOIN c_department d ON d.id = m.department_id""",
    "drop_courses": """
        , q AS (SELECT request_id, any_value(student_id) AS student_id,
                       any_value(section_id) AS section_id
                FROM registration_requests WHERE action = 'DROP' GROUP BY request_id)
        SELECT q.request_id,
               CASE WHEN e.grade IS NOT NULL THEN 'ILLEGAL_STATE' ELSE 'OK' END AS status,
               (e.student_id IS NOT NULL AND e.grade IS NULL) AS deleted
        FROM q LEFT JOIN c_enrollment e ON e.student_id = q.student_id
         AND e.section_id = q.section_id""",
    "remove_sections": """
        , ids AS (SELECT id FROM course_sections UNION SELECT section_id FROM registration_requests)
        SELECT ids.id, CASE WHEN s.id IS NULL THEN 'NOT_FOUND' ELSE 'OK' END AS status,
               CASE WHEN s.id IS NULL THEN 0 ELSE (SELECT count(*) FROM c_class c
                    WHERE c.section_id = ids.id) END AS classes,
               CASE WHEN s.id IS NULL THEN 0 ELSE (SELECT count(*) FROM c_enrollment e
                    WHERE e.section_id = ids.id) END AS enrollments
        FROM ids LEFT JOIN c_section s ON s.id = ids.id""",
    "list_majors": """
        SELECT m.id AS major_id, m.name, m.department_id, d.name AS department_name
        FROM c_major m JOIN c_department d ON d.id = m.department_id""",
    "double_bookings": """
        SELECT a.id, b.id, a.instructor_id = b.instructor_id, a.location = b.location
        FROM c_class a JOIN c_section sa ON sa.id = a.section_id
        JOIN c_class b ON b.id > a.id AND b.day = a.day AND (b.week_mask & a.week_mask) <> 0
         AND a.class_begin <= b.class_end AND b.class_begin <= a.class_end
        JOIN c_section sb ON sb.id = b.section_id AND sb.semester_id = sa.semester_id
        WHERE a.instructor_id = b.instructor_id OR a.location = b.location""",
    "degree_progress": """
        SELECT s.id, s.major_id,
               (SELECT count(DISTINCT course_id) FROM c_major_course m
                WHERE m.major_id = s.major_id AND m.is_compulsory),
               (SELECT count(DISTINCT m.course_id) FROM c_major_course m JOIN passed p
                ON p.course_id = m.course_id AND p.student_id = s.id
                WHERE m.major_id = s.major_id AND m.is_compulsory),
               (SELECT count(DISTINCT m.course_id) FROM c_major_course m JOIN passed p
                ON p.course_id = m.course_id AND p.student_id = s.id
                WHERE m.major_id = s.major_id AND NOT m.is_compulsory),
               (SELECT CAST(coalesce(sum(c.credit), 0) AS BIGINT) FROM c_course c JOIN passed p
                ON p.course_id = c.id AND p.student_id = s.id)
        FROM c_student s""",
}


def statement(name: str) -> str:
    body = QUERIES[name].strip()
    if body.startswith(","):
        return "WITH RECURSIVE " + CLEAN_TABLES.strip() + "\n" + body
    return "WITH RECURSIVE " + CLEAN_TABLES.strip() + "\n" + body


def all_sql() -> dict[str, str]:
    return {name: statement(name) for name in QUERIES}
