"""Exam reports: means per subject and year as tables, pivots and roll-ups, and checks.

Exam files are read as text, so every field but the student id is a string. Subjects,
years and centres are grouped as exact text (``math`` and ``Math `` stay apart, and NULL is
a group of its own); scores are parsed leniently with ``parse_score`` so bad text becomes
NULL and never fails a job. Repeated rows count again unless a report says otherwise.

Every report is a hash aggregate with map-side partial aggregation. Exact medians are
taken from a per-(subject, value) histogram, so no subject's scores are ever gathered
into one task; per-group rankings use ``row_number() <= k``, which Spark limits within each
task before the shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemetrics.functions.parse import (DECIMAL_PATTERN, EDGE_SPACE_PATTERN, YEAR_PATTERN,
                                           parse_score, trim_space)


def with_score_value(exams: DataFrame, out_col: str = "score_value") -> DataFrame:
    return exams.withColumn(out_col, parse_score(F.col("score")))


def exam_score_parsing(exams: DataFrame) -> DataFrame:
    """(score, score_value): every row's text score and its parsed value."""
    return exams.select("score", parse_score(F.col("score")).alias("score_value"))


SUBJECT_YEAR_AVERAGES_QUERY = """
SELECT subject, year, avg({score}) AS avg_score
FROM {view}
GROUP BY subject, year
ORDER BY year ASC NULLS FIRST, subject ASC NULLS FIRST
"""


def subject_year_averages_sql(exams: DataFrame) -> DataFrame:
    """Mean score per subject and year via SQL over a temp view, ordered by year then subject.

    The view's name is its own, so views that the caller has stay as they are.

    The score is parsed in SQL with the same decimal rule as ``parse_score``.
    """
    view = f"exams_{uuid.uuid4().hex}"
    exams.createOrReplaceTempView(view)
    trimmed = f"regexp_replace(score, '{_sql_escape(EDGE_SPACE_PATTERN)}', '')"
    score = (f"CASE WHEN {trimmed} RLIKE '{_sql_escape(DECIMAL_PATTERN)}' "
             f"THEN try_cast({trimmed} AS DOUBLE) END")
    return exams.sparkSession.sql(SUBJECT_YEAR_AVERAGES_QUERY.format(score=score, view=view))


def _sql_escape(pattern: str) -> str:
    return pattern.replace("\\", "\\\\").replace("'", "\\'")


def subject_year_averages(exams: DataFrame) -> DataFrame:
    """(subject, year, avg_score) through the DataFrame API, ordered like the SQL version."""
    return with_score_value(exams).groupBy("subject", "year") \
        .agg(F.avg("score_value").alias("avg_score")) \
        .orderBy(F.col("year").asc_nulls_first(), F.col("subject").asc_nulls_first())


def subject_year_pivot(exams: DataFrame, subjects: Sequence[str] | None = None) -> DataFrame:
    """One row per year (ordered as text, NULL first) and one mean column per subject.

    Without ``subjects`` Spark discovers the distinct subjects (sorted, NULL giving a column
    named ``null``) in one extra pass; passing them skips that pass.
    """
    grouped = with_score_value(exams).groupBy("year")
    pivoted = grouped.pivot("subject", list(subjects)) if subjects is not None \
        else grouped.pivot("subject")
    return pivoted.agg(F.avg("score_value")).orderBy(F.col("year").asc_nulls_first())


def subject_quarter_pivot(exams: DataFrame, quarters: Sequence[str] = ("1", "2", "3", "4")) -> DataFrame:
    """(subject, q1..q4): mean score per subject in each given quarter, as exact text."""
    pivoted = with_score_value(exams).groupBy("subject").pivot("quarter", list(quarters)) \
        .agg(F.avg("score_value"))
    return pivoted.select("subject", *[F.col(f"`{q}`").alias(f"q{q}") for q in quarters])


def subject_year_stats(exams: DataFrame) -> DataFrame:
    """Count, mean, sample spread and range of parsed scores per subject and year."""
    return with_score_value(exams).groupBy("subject", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.count("score_value").alias("scored"),
        F.avg("score_value").alias("avg_score"), F.min("score_value").alias("min_score"),
        F.max("score_value").alias("max_score"), F.stddev_samp("score_value").alias("stddev_score"))


def subject_year_rollup(exams: DataFrame) -> DataFrame:
    """Means per (subject, year), per subject, and overall, with a ``level`` column.

    ``grouping_id`` tells a rolled-up NULL from a NULL in the data.
    """
    rolled = with_score_value(exams).rollup("subject", "year").agg(
        F.grouping_id().alias("gid"), F.count("score_value").alias("scored"),
        F.avg("score_value").alias("avg_score"))
    level = F.when(F.col("gid") == 0, "subject_year").when(F.col("gid") == 1, "subject") \
        .otherwise("all")
    return rolled.select(level.alias("level"), "subject", "year", "scored", "avg_score")


def subject_year_change(exams: DataFrame) -> DataFrame:
    """Each subject's mean per four-digit year beside its previous year with a mean.

    The window is per subject over its yearly means, a handful of rows per subject.
    """
    means = with_score_value(exams) \
        .where(F.col("subject").isNotNull() & F.col("year").rlike(YEAR_PATTERN)) \
        .groupBy("subject", "year").agg(F.avg("score_value").alias("avg_score")) \
        .where(F.col("avg_score").isNotNull())
    order = Window.partitionBy("subject").orderBy("year")
    return means.select(
        "subject", "year", "avg_score",
        F.lag("year").over(order).alias("prev_year"),
        (F.col("avg_score") - F.lag("avg_score").over(order)).alias("change"))


def score_histogram(exams: DataFrame) -> DataFrame:
    """(subject, bucket, rows): parsed scores from 0 to 100 in bands of ten, 100 in 90."""
    scored = with_score_value(exams).where(F.col("score_value").between(0, 100))
    bucket = F.least(F.floor(F.col("score_value") / 10) * 10, F.lit(90)).cast("int")
    return scored.groupBy("subject", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def grade_distribution(exams: DataFrame) -> DataFrame:
    """(subject, grade, rows, share): grade counts and their share of the subject's rows.

    The share's window runs over the aggregated (subject, grade) rows only.
    """
    counts = exams.groupBy("subject", "grade").agg(F.count(F.lit(1)).alias("rows"))
    per_subject = Window.partitionBy("subject")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(per_subject))


# Grade bands: a score at or above the bound earns the grade; below 40 is F.
DEFAULT_GRADE_BANDS: tuple[tuple[float, str], ...] = (
    (90, "A+"), (80, "A"), (70, "B"), (60, "C"), (50, "D"), (40, "E"))
DEFAULT_LOWEST_GRADE = "F"


def grade_for(score, bands: Sequence[tuple[float, str]] = DEFAULT_GRADE_BANDS,
              lowest: str = DEFAULT_LOWEST_GRADE):
    expr = None
    for bound, grade in sorted(bands, key=lambda b: -b[0]):
        cond = score >= F.lit(bound)
        expr = F.when(cond, grade) if expr is None else expr.when(cond, grade)
    return F.lit(lowest) if expr is None else expr.otherwise(lowest)


def grade_score_mismatch(exams: DataFrame,
                         bands: Sequence[tuple[float, str]] = DEFAULT_GRADE_BANDS,
                         lowest: str = DEFAULT_LOWEST_GRADE) -> DataFrame:
    """Rows with a whole-number score 0..100 whose trimmed grade differs from its band."""
    value = F.col("score_value")
    graded = with_score_value(exams).where(
        value.between(0, 100) & (value == F.floor(value)) & F.col("grade").isNotNull()) \
        .withColumn("expected_grade", grade_for(value, bands, lowest))
    return graded.where(trim_space(F.col("grade")) != F.col("expected_grade")).select(
        "student_id", "subject", "year", "score", "grade", "expected_grade")


def subject_median_scores(exams: DataFrame) -> DataFrame:
    """(subject, scored, median_score): exact median of parsed scores per subject.

    Scores are reduced to a (subject, value, count) histogram first; running counts over
    each subject's distinct values locate the middle value or values. Only the histogram,
    never a subject's full list of scores, reaches a single task.
    """
    hist = with_score_value(exams).where(F.col("score_value").isNotNull()) \
        .groupBy("subject", "score_value").agg(F.count(F.lit(1)).alias("c"))
    per_subject = Window.partitionBy("subject")
    running = Window.partitionBy("subject").orderBy("score_value") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("n", F.sum("c").over(per_subject)) \
        .withColumn("upto", F.sum("c").over(running))
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1

    def covers(pos):
        return (F.col("upto") - F.col("c") < pos) & (pos <= F.col("upto"))

    picked = hist.select(
        "subject", "n",
        F.when(covers(lo), F.col("score_value")).alias("lo_value"),
        F.when(covers(hi), F.col("score_value")).alias("hi_value"))
    return picked.groupBy("subject").agg(
        F.first("n").alias("scored"),
        ((F.max("lo_value") + F.max("hi_value")) / 2).alias("median_score"))


def subject_score_quantiles_approx(exams: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(subject, scored, p25, p50, p75, p90) from Spark's mergeable quantile sketch.

    With ``accuracy`` a, each returned value's rank is within scored / a of the target.
    """
    probs = [0.25, 0.5, 0.75, 0.9]
    q = with_score_value(exams).where(F.col("score_value").isNotNull()).groupBy("subject").agg(
        F.count(F.lit(1)).alias("scored"),
        F.percentile_approx("score_value", probs, accuracy).alias("q"))
    return q.select("subject", "scored", *[F.col("q")[i].alias(name) for i, name in
                                           enumerate(["p25", "p50", "p75", "p90"])])


def top_students_per_subject(exams: DataFrame, k: int = 5) -> DataFrame:
    """(subject, rank, student_id, avg_score): best k students of each subject by mean."""
    means = with_score_value(exams).where(F.col("subject").isNotNull()) \
        .groupBy("subject", "student_id").agg(F.avg("score_value").alias("avg_score")) \
        .where(F.col("avg_score").isNotNull())
    order = Window.partitionBy("subject").orderBy(F.col("avg_score").desc(), F.col("student_id").asc())
    ranked = means.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "subject", F.col("rank").cast("int").alias("rank"), "student_id", "avg_score")


def student_averages(exams: DataFrame) -> DataFrame:
    """(student_id, rows, scored, avg_score, subjects) per student."""
    return with_score_value(exams).groupBy("student_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("score_value").alias("scored"),
        F.avg("score_value").alias("avg_score"), F.count_distinct("subject").alias("subjects"))


def exam_center_averages(exams: DataFrame) -> DataFrame:
    """(exam_center_id, year, rows, students, avg_score) per centre and year."""
    return with_score_value(exams).groupBy("exam_center_id", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("student_id").alias("students"),
        F.avg("score_value").alias("avg_score"))


def validate_exams(exams: DataFrame) -> DataFrame:
    """Distinct raw rows with a ``reason`` column: NULL for a valid row, else the
    names of the columns that fail, joined by commas."""
    raw = exams.distinct()
    subject = trim_space(F.col("subject"))
    year = trim_space(F.col("year"))
    quarter = trim_space(F.col("quarter"))
    score = parse_score(F.col("score"))
    valid = {"subject": subject != "", "year": year.rlike(YEAR_PATTERN),
             "quarter": quarter.isin("1", "2", "3", "4"), "score": score.between(0, 100)}
    failing = F.concat_ws(",", *[F.when(~F.coalesce(ok, F.lit(False)), name) for name, ok in valid.items()])
    return raw.withColumn("reason", F.when(failing != "", failing))


def exam_results_clean(exams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected): typed, normalised valid rows, and invalid raw rows with a reason."""
    checked = validate_exams(exams)
    grade = trim_space(F.col("grade"))
    clean = checked.where(F.col("reason").isNull()).select(
        "student_id", "exam_center_id", trim_space(F.col("subject")).alias("subject"),
        trim_space(F.col("year")).cast("int").alias("year"),
        trim_space(F.col("quarter")).cast("int").alias("quarter"),
        parse_score(F.col("score")).alias("score"),
        F.when(grade != "", grade).alias("grade"))
    rejected = checked.where(F.col("reason").isNotNull())
    return clean, rejected


def exam_center_comparison(exams: DataFrame) -> DataFrame:
    """(exam_center_id, exams, avg_score, expected_score) over the valid exam rows.

    A row's expected score is the mean of its subject and year over all centres, so a centre
    is held against what its own mix of exams would score elsewhere. Rows are first summed per
    centre, subject and year; a NULL centre is a group of its own.
    """
    clean, _ = exam_results_clean(exams)
    sums = clean.groupBy("exam_center_id", "subject", "year").agg(
        F.count(F.lit(1)).alias("exams"), F.sum("score").alias("total"))
    alike = Window.partitionBy("subject", "year")
    expected = F.sum("total").over(alike) / F.sum("exams").over(alike) * F.col("exams")
    return sums.withColumn("expected", expected).groupBy("exam_center_id").agg(
        F.sum("exams").alias("exams"), (F.sum("total") / F.sum("exams")).alias("avg_score"),
        (F.sum("expected") / F.sum("exams")).alias("expected_score"))
