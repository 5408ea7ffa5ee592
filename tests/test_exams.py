"""Exam reports on a hand-made file of dirty rows, plus the median and quantile checks."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from coursemetrics.functions.parse import parse_score
from coursemetrics.operators import exams as ex
from coursemetrics.plans import exams as plans

EXAM_SCHEMA = ("student_id long, exam_center_id string, subject string, year string, "
               "quarter string, score string, grade string")

# Made-up exam rows: bad scores, an empty score, odd years, a dotted subject, a NULL subject.
ROWS = [
    (1, "C1", "Math", "2005", "1", "80", "A"),
    (2, "C1", "Math", "2005", "2", "61", "C"),
    (3, "C2", "Math", "2006", "3", "abc", "B"),
    (4, "C2", "Art", "2005", "4", "50", "D"),
    (5, "C2", "Art", "2005", "1", "", None),
    (6, None, "Art", "999", "2", "40", "E"),
    (7, "C3", "B.Sc", "2006", "3", "90", "A+"),
    (8, "C3", None, "2006", "4", "10", "F"),
    (9, "C3", "Math", None, None, "30", "F"),
]


@pytest.fixture()
def exams(spark):
    return spark.createDataFrame(ROWS, EXAM_SCHEMA)


@pytest.mark.parametrize("text,value", [
    ("72", 72.0), (" 67", 67.0), ("71.5", 71.5), ("1e2", 100.0), ("-5", -5.0), ("105", 105.0),
    ("abc", None), ("n/a", None), ("", None), (None, None), ("7O", None), ("--", None),
    ("Infinity", None), ("NaN", None), ("1d", None), ("0x10", None), ("12\r", 12.0), (".5", 0.5),
])
def test_score_parsing(spark, text, value):
    df = spark.createDataFrame([(text,)], "score string")
    assert df.select(parse_score(F.col("score"))).first()[0] == value


def test_averages_order_and_nulls(exams):
    rows = [tuple(r) for r in ex.subject_year_averages_sql(exams).collect()]
    assert rows == [
        ("Math", None, 30.0), ("Art", "2005", 50.0), ("Math", "2005", 70.5),
        (None, "2006", 10.0), ("B.Sc", "2006", 90.0), ("Math", "2006", None), ("Art", "999", 40.0)]
    assert [tuple(r) for r in ex.subject_year_averages(exams).collect()] == rows


def test_pivot_rows_and_columns(exams):
    pivot = ex.subject_year_pivot(exams)
    assert pivot.columns == ["year", "null", "Art", "B.Sc", "Math"]
    assert [tuple(r) for r in pivot.collect()] == [
        (None, None, None, None, 30.0), ("2005", None, 50.0, None, 70.5),
        ("2006", 10.0, None, 90.0, None), ("999", None, 40.0, None, None)]
    given = ex.subject_year_pivot(exams, ["Math", "Art"])
    assert given.columns == ["year", "Math", "Art"]


def test_rollup_levels(exams):
    got = {(r.level, r.subject, r.year): (r.scored, r.avg_score) for r in ex.subject_year_rollup(exams).collect()}
    assert got[("all", None, None)] == (7, pytest.approx(sum([80, 61, 50, 40, 90, 10, 30]) / 7))
    assert got[("subject", None, None)] == (1, 10.0)
    assert got[("subject_year", None, "2006")] == (1, 10.0)
    assert got[("subject", "Math", None)] == (3, pytest.approx(57.0))


def test_clean_table_and_rejects(exams, spark):
    padded = spark.createDataFrame([(10, "C9", " Math ", " 2019", "2", " 67", " B "),
                                    (10, "C9", " Math ", " 2019", "2", " 67", " B "),
                                    (11, "C9", "Math", "2019", "2", "101", "A")], EXAM_SCHEMA)
    clean, rejected = ex.exam_results_clean(exams.unionByName(padded))
    got = sorted(tuple(r) for r in clean.collect())
    assert (10, "C9", "Math", 2019, 2, 67.0, "B") in got
    assert (5, "C2", "Art", 2005, 1, None, None) not in got
    assert len([g for g in got if g[0] == 10]) == 1
    reasons = {r.student_id: r.reason for r in rejected.collect()}
    assert reasons[3] == reasons[11] == "score"
    assert (reasons[6], reasons[8], reasons[9]) == ("year", "subject", "year,quarter")


def test_grade_mismatch_bands(spark):
    rows = [(1, "c", "S", "2020", "1", "90", "A+"), (2, "c", "S", "2020", "1", "89", "A+"),
            (3, "c", "S", "2020", "1", "39", " F "), (4, "c", "S", "2020", "1", "71.5", "C"),
            (5, "c", "S", "2020", "1", "40", None), (6, "c", "S", "2020", "1", "40", "D")]
    got = sorted((r.student_id, r.expected_grade) for r in
                 ex.grade_score_mismatch(spark.createDataFrame(rows, EXAM_SCHEMA)).collect())
    assert got == [(2, "A"), (6, "E")]


def test_histogram_puts_100_in_90(spark):
    rows = [(1, "c", "S", "2020", "1", s, None) for s in ["100", "99.5", "0", "-1", "9.99", "10"]]
    got = sorted((r.bucket, r.rows) for r in ex.score_histogram(spark.createDataFrame(rows, EXAM_SCHEMA)).collect())
    assert got == [(0, 2), (10, 1), (90, 2)]


def test_median_is_exact(spark, small_dir):
    scores = spark.read.parquet(f"{small_dir}/exam_results.parquet") \
        .select("subject", parse_score(F.col("score")).alias("v")).where(F.col("v").isNotNull()).collect()
    by_subject = {}
    for r in scores:
        by_subject.setdefault(r.subject, []).append(r.v)
    got = {r.subject: (r.scored, r.median_score) for r in plans.subject_median_scores(spark, small_dir).collect()}
    assert got == {s: (len(v), statistics.median(v)) for s, v in by_subject.items()}


def test_quantiles_within_rank_tolerance(spark, mid_dir):
    scores = spark.read.parquet(f"{mid_dir}/exam_results.parquet") \
        .select("subject", parse_score(F.col("score")).alias("v")).where(F.col("v").isNotNull()).collect()
    by_subject = {}
    for r in scores:
        by_subject.setdefault(r.subject, []).append(r.v)
    for r in plans.subject_score_quantiles_approx(spark, mid_dir).collect():
        values = sorted(by_subject[r.subject])
        n = len(values)
        assert r.scored == n
        for q, got in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)]:
            tol = -(-n // 100)
            target = q * n
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(p - target) <= tol for p in positions), (r.subject, q)


def test_year_change_uses_previous_year_with_results(spark):
    rows = [(1, "c", "S", "2019", "1", "50", None), (2, "c", "S", "2021", "1", "70", None),
            (3, "c", "S", "2020", "1", "x", None), (4, "c", "S", " 2022", "1", "90", None)]
    got = [tuple(r) for r in ex.subject_year_change(spark.createDataFrame(rows, EXAM_SCHEMA))
           .orderBy("year").collect()]
    assert got == [("S", "2019", 50.0, None, None), ("S", "2021", 70.0, "2019", 20.0)]
