"""Exam report jobs over the exam results table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemetrics.operators import difficulty
from coursemetrics.operators import exams as ex
from coursemetrics.session import case_sensitive
from coursemetrics.tables import EXAM_RESULTS, read_table


def _exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXAM_RESULTS)


def exam_score_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.exam_score_parsing(_exams(spark, tables_dir))


def cast_lenient_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(score, score_value) with the score text cast leniently to double."""
    return exam_score_parsing(spark, tables_dir)


def subject_year_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean per subject and year, asked in SQL over a registered view."""
    return ex.subject_year_averages_sql(_exams(spark, tables_dir))


def avg_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same means through the DataFrame API."""
    return ex.subject_year_averages(_exams(spark, tables_dir))


def sql_over_temp_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.subject_year_averages_sql(_exams(spark, tables_dir))


def sort_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.subject_year_averages(_exams(spark, tables_dir))


def subject_year_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n rows of the ordered subject-year report, as a display would show."""
    return ex.subject_year_averages(_exams(spark, tables_dir)).limit(n)


def limit_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return subject_year_preview(spark, tables_dir, n)


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(year, subject, scores): picked, reordered and renamed columns, duplicates kept."""
    exams = _exams(spark, tables_dir)
    return exams.select("year", "subject", ex.parse_score(F.col("score")).alias("scores"))


def subject_year_pivot(spark: SparkSession, tables_dir: str,
                       subjects: Sequence[str] | None = None) -> DataFrame:
    """One row per year and one mean column per subject, of the given subjects if any.

    Subjects may differ in case alone, so the columns live in a case-sensitive session.
    """
    return ex.subject_year_pivot(_exams(case_sensitive(spark), tables_dir), subjects)


def pivot_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pivot step of the year-by-subject report, over every subject."""
    return subject_year_pivot(spark, tables_dir)


def subject_quarter_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.subject_quarter_pivot(_exams(spark, tables_dir))


def subject_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.subject_year_stats(_exams(spark, tables_dir))


def subject_year_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.subject_year_rollup(_exams(spark, tables_dir))


def subject_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.subject_year_change(_exams(spark, tables_dir))


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.score_histogram(_exams(spark, tables_dir))


def grade_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.grade_distribution(_exams(spark, tables_dir))


def grade_score_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.grade_score_mismatch(_exams(spark, tables_dir))


def subject_median_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.subject_median_scores(_exams(spark, tables_dir))


def subject_score_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.subject_score_quantiles_approx(_exams(spark, tables_dir))


def top_students_per_subject(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return ex.top_students_per_subject(_exams(spark, tables_dir), k)


def student_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.student_averages(_exams(spark, tables_dir))


def exam_center_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.exam_center_averages(_exams(spark, tables_dir))


def exam_results_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed, de-duplicated valid exam rows (the quarantine is ``exam_results_rejected``)."""
    return ex.exam_results_clean(_exams(spark, tables_dir))[0]


def exam_center_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each centre's mean score beside the mean expected from its subjects and years."""
    return ex.exam_center_comparison(_exams(spark, tables_dir))


def exam_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How hard each exam was, allowing for how able its students were."""
    return difficulty.exam_difficulty(_exams(spark, tables_dir))


def exam_results_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.exam_results_clean(_exams(spark, tables_dir))[1]


# --- The same results in SQL over views named after the tables -------------------------

SCORE_SQL = (r"CASE WHEN regexp_full_match(regexp_replace(score, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), "
             r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
             r"THEN TRY_CAST(regexp_replace(score, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END")

PARSED_CTE = f"""
parsed AS (SELECT *, {SCORE_SQL} AS v FROM exam_results)"""

EXAM_SCORE_PARSING_SQL = f"WITH {PARSED_CTE} SELECT score, v AS score_value FROM parsed"

SUBJECT_YEAR_AVERAGES_SQL = f"""
WITH {PARSED_CTE}
SELECT subject, year, avg(v) AS avg_score FROM parsed GROUP BY subject, year
"""

SUBJECT_YEAR_STATS_SQL = f"""
WITH {PARSED_CTE}
SELECT subject, year, count(*) AS rows, count(v) AS scored, avg(v) AS avg_score,
       min(v) AS min_score, max(v) AS max_score, stddev_samp(v) AS stddev_score
FROM parsed GROUP BY subject, year
"""

SUBJECT_YEAR_ROLLUP_SQL = f"""
WITH {PARSED_CTE}
SELECT 'subject_year' AS level, subject, year, count(v) AS scored, avg(v) AS avg_score
FROM parsed GROUP BY subject, year
UNION ALL
SELECT 'subject', subject, NULL, count(v), avg(v) FROM parsed GROUP BY subject
UNION ALL
SELECT 'all', NULL, NULL, count(v), avg(v) FROM parsed
"""

SUBJECT_YEAR_CHANGE_SQL = f"""
WITH {PARSED_CTE}, means AS (
  SELECT subject, year, avg(v) AS avg_score FROM parsed
  WHERE subject IS NOT NULL AND regexp_full_match(year, '[0-9]{{4}}')
  GROUP BY subject, year HAVING avg(v) IS NOT NULL
)
SELECT subject, year, avg_score, lag(year) OVER w AS prev_year,
       avg_score - lag(avg_score) OVER w AS change
FROM means WINDOW w AS (PARTITION BY subject ORDER BY year)
"""

SUBJECT_QUARTER_PIVOT_SQL = f"""
WITH {PARSED_CTE}
SELECT subject, avg(v) FILTER (WHERE quarter = '1') AS q1, avg(v) FILTER (WHERE quarter = '2') AS q2,
       avg(v) FILTER (WHERE quarter = '3') AS q3, avg(v) FILTER (WHERE quarter = '4') AS q4
FROM parsed GROUP BY subject
"""

SCORE_HISTOGRAM_SQL = f"""
WITH {PARSED_CTE}
SELECT subject, CAST(least(floor(v / 10) * 10, 90) AS INTEGER) AS bucket, count(*) AS rows
FROM parsed WHERE v BETWEEN 0 AND 100 GROUP BY ALL
"""

GRADE_DISTRIBUTION_SQL = """
SELECT subject, grade, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY subject) AS share
FROM exam_results GROUP BY subject, grade
"""

GRADE_SCORE_MISMATCH_SQL = rf"""
WITH {PARSED_CTE}, banded AS (
  SELECT *, CASE WHEN v >= 90 THEN 'A+' WHEN v >= 80 THEN 'A' WHEN v >= 70 THEN 'B'
                 WHEN v >= 60 THEN 'C' WHEN v >= 50 THEN 'D' WHEN v >= 40 THEN 'E' ELSE 'F' END AS expected_grade
  FROM parsed WHERE v BETWEEN 0 AND 100 AND v = floor(v) AND grade IS NOT NULL
)
SELECT student_id, subject, year, score, grade, expected_grade FROM banded
WHERE regexp_replace(grade, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') <> expected_grade
"""

SUBJECT_MEDIAN_SCORES_SQL = f"""
WITH {PARSED_CTE}
SELECT subject, count(v) AS scored, median(v) AS median_score FROM parsed
WHERE v IS NOT NULL GROUP BY subject
"""

TOP_STUDENTS_PER_SUBJECT_SQL = f"""
WITH {PARSED_CTE}, means AS (
  SELECT subject, student_id, avg(v) AS avg_score FROM parsed WHERE subject IS NOT NULL
  GROUP BY subject, student_id HAVING avg(v) IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY avg_score DESC, student_id ASC) AS rn
  FROM means
)
SELECT subject, CAST(rn AS INTEGER) AS rank, student_id, avg_score FROM ranked WHERE rn <= 5
"""

STUDENT_AVERAGES_SQL = f"""
WITH {PARSED_CTE}
SELECT student_id, count(*) AS rows, count(v) AS scored, avg(v) AS avg_score,
       count(DISTINCT subject) AS subjects
FROM parsed GROUP BY student_id
"""

EXAM_CENTER_AVERAGES_SQL = f"""
WITH {PARSED_CTE}
SELECT exam_center_id, year, count(*) AS rows, count(DISTINCT student_id) AS students,
       avg(v) AS avg_score
FROM parsed GROUP BY exam_center_id, year
"""

EXAM_RESULTS_CLEAN_SQL = rf"""
WITH raw AS (SELECT DISTINCT * FROM exam_results),
t AS (
  SELECT student_id, exam_center_id,
         regexp_replace(subject, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS subj,
         regexp_replace(year, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS yr,
         regexp_replace(quarter, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS qt,
         {SCORE_SQL} AS v,
         regexp_replace(grade, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS gr
  FROM raw
)
SELECT student_id, exam_center_id, subj AS subject, CAST(yr AS INTEGER) AS year,
       CAST(qt AS INTEGER) AS quarter, v AS score, nullif(gr, '') AS grade
FROM t
WHERE subj IS NOT NULL AND subj <> '' AND regexp_full_match(yr, '[0-9]{{4}}')
  AND qt IN ('1', '2', '3', '4') AND v BETWEEN 0 AND 100
"""

SUBJECT_YEAR_PREVIEW_SQL = f"""
WITH {PARSED_CTE}
SELECT subject, year, avg(v) AS avg_score FROM parsed GROUP BY subject, year
ORDER BY year ASC NULLS FIRST, subject ASC NULLS FIRST LIMIT 20
"""

PROJECT_COLUMNS_SQL = f"""
WITH {PARSED_CTE}
SELECT year, subject, v AS scores FROM parsed
"""

EXAM_CENTER_COMPARISON_SQL = f"""
WITH clean AS ({EXAM_RESULTS_CLEAN_SQL}), expected AS (
  SELECT *, avg(score) OVER (PARTITION BY subject, year) AS e FROM clean
)
SELECT exam_center_id, count(*) AS exams, avg(score) AS avg_score, avg(e) AS expected_score
FROM expected GROUP BY exam_center_id
"""
