"""registrar: a Spark engine for university course-registration data.

The package turns raw registration exports (departments, majors, semesters,
users, courses, sections, class meetings, grades and request logs) into a
validated snapshot and answers whole tables of requests against it: course
search, prerequisite checks, timetable conflicts, first-come-first-served
enrolment, transcripts, rosters, weekly timetables, grade updates and
cascading removals.

Layout:
    sources/    reading exports (Parquet, JSON) and writing snapshots
    functions/  column expressions shared by the jobs (grades, weeks, names...)
    operators/  DataFrame-to-DataFrame jobs over a snapshot
    plans/      complete jobs of (spark, tables_dir) used by the command line
    streaming/  Structured Streaming versions of the enrolment jobs
"""

__version__ = "0.1.0"
