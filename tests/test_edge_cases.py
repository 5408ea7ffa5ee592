"""Cases that small example tables do not hold: names differing in case, other time zones,
estimates over many groups, stops between two writes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coursemetrics.operators import pairs, sketches
from coursemetrics.operators.progress_table import ProgressTable
from coursemetrics.plans import exams as exam_jobs
from coursemetrics.sources import readers

EXAMS = ("student_id long, exam_center_id string, subject string, year string, quarter string, "
         "score string, grade string")


def test_pivot_with_subjects_that_differ_in_case_can_be_written(spark, tmp_path):
    rows = [(1, "c", "Math", "2020", "1", "50", "C"), (2, "c", "math", "2020", "1", "70", "B"),
            (3, "c", "Math ", "2020", "1", "90", "A"), (4, "c", "Math", "2021", "1", "10", "F")]
    spark.createDataFrame(rows, EXAMS).write.parquet(str(tmp_path / "exam_results.parquet"))
    pivot = exam_jobs.subject_year_pivot(spark, str(tmp_path))
    pivot.write.parquet(str(tmp_path / "pivot"))
    back = pivot.sparkSession.read.parquet(str(tmp_path / "pivot")).orderBy("year")
    assert back.columns == ["year", "Math", "Math ", "math"]
    assert [tuple(r) for r in back.collect()] == [("2020", 50.0, 90.0, 70.0), ("2021", 10.0, None, None)]
    assert exam_jobs.subject_year_pivot(spark, str(tmp_path), ["math"]).columns == ["year", "math"]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_export_lines_with_an_empty_end_or_bad_ids(spark):
    lines = ["1,2,\r", "1,2,,,", "1,", "", "user,chapter,time", "5,x", "9223372036854775808,1"]
    table = spark.createDataFrame([("s", i, line) for i, line in enumerate(lines)], "shard string, line_no long, line string")
    got = {r.line_no: r.reason for r in readers.parse_export_lines(table).collect()}
    assert got == {0: None, 1: None, 2: "fields", 3: "fields", 4: "user_id,chapter_id", 5: "chapter_id", 6: "user_id"}


def test_export_times_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    line = spark.createDataFrame([("s", 1, "1,2,2025-03-09 02:30:00")], "shard string, line_no long, line string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert readers.parse_export_lines(line).first().viewed_at == dt.datetime(2025, 3, 9, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_small_distinct_counts_are_exact_within_one(spark):
    users = spark.range(3000 * 99).select((F.col("id") / 99).cast("long").alias("chapter_id"), F.col("id").alias("user_id"))
    estimates = sketches.approx_distinct(users, ["chapter_id"], "user_id")
    assert estimates.where(F.abs(F.col("approx") - 99) > 1).count() == 0
    nobody = spark.createDataFrame([(1, None)], "chapter_id long, user_id long")
    assert sketches.approx_distinct(nobody, ["chapter_id"], "user_id").first().approx == 0.0


def test_similar_audiences_are_estimated_closely(spark):
    """Courses 2i and 2i + 1 share 400 of 800 viewers."""
    views = [(i * 10_000 + u + 200 * side, 2 * i + side) for i in range(12) for side in (0, 1) for u in range(600)]
    views = spark.createDataFrame(views, "user_id long, chapter_id long")
    chapters = spark.createDataFrame([(c, c) for c in range(24)], "chapter_id long, course_id long")
    got = {(r.course_a, r.course_b): r.est_jaccard
           for r in pairs.similar_courses_approx(views, chapters, threshold=0.4).collect()}
    assert sorted(got) == [(2 * i, 2 * i + 1) for i in range(12)]
    assert all(abs(j - 0.5) < 0.07 for j in got.values())


@pytest.mark.parametrize("stop", ["before the mark", "never"])
def test_progress_survives_a_stop_before_its_mark(spark, tmp_path, monkeypatch, stop):
    chapters = spark.createDataFrame([(1, 1), (2, 1)], "chapter_id long, course_id long")
    day = lambda d: dt.datetime(2025, 1, d, 12)
    views = spark.createDataFrame([(7, 1, day(1), day(1)), (7, 2, day(2), day(2))],
                                  "user_id long, chapter_id long, viewed_at timestamp_ntz, received_at timestamp_ntz")
    table = ProgressTable(spark, str(tmp_path / "t"), chapters)
    table.apply(views, dt.date(2025, 1, 1))
    if stop != "never":
        monkeypatch.setattr(ProgressTable, "_commit", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            table.apply(views, dt.date(2025, 1, 2))
        monkeypatch.undo()
        assert table.last_committed() == dt.date(2025, 1, 1) and table.read().first().watched == 1
    table.catch_up(views)
    assert table.last_committed() == dt.date(2025, 1, 2) and table.read().first().watched == 2
    assert table.read(dt.date(2025, 1, 1)).first().watched == 1
