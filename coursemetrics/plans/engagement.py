"""Engagement jobs over the course tables: scores, progress, tiers, rankings and history.

Each job takes the session and the folder holding the Parquet tables and returns a lazy
DataFrame. The SQL constants state the same results in plain SQL over views named after
the tables; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemetrics.operators import engagement as eng
from coursemetrics.operators.progress_table import ProgressTable
from coursemetrics.session import scratch_dir
from coursemetrics.sources import readers, writers
from coursemetrics.tables import CHAPTER_VIEWS, COURSE_CHAPTERS, COURSE_TITLES, read_table

# Default moment for the point-in-time score report.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)


def _views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CHAPTER_VIEWS)


def _chapters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COURSE_CHAPTERS)


def _titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COURSE_TITLES)


def course_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(title, course_id, score) for every viewed, titled course."""
    return eng.course_scores(_views(spark, tables_dir), _chapters(spark, tables_dir),
                             _titles(spark, tables_dir))


def course_scores_as_of(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Course scores as they stood at ``as_of``, from views received by then."""
    return eng.course_scores_as_of(_views(spark, tables_dir), _chapters(spark, tables_dir),
                                   _titles(spark, tables_dir), as_of)


def distinct_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eng.distinct_views(_views(spark, tables_dir))


def join_views_chapters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(chapter_id, user_id, course_id) for each distinct viewed pair and catalogue row met."""
    return eng.join_views_chapters(eng.distinct_views(_views(spark, tables_dir)),
                                   _chapters(spark, tables_dir))


def count_watched_chapters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eng.count_watched_chapters(join_views_chapters(spark, tables_dir))


def course_chapter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(course_id, chapter_rows, distinct_chapters) per course of the catalogue."""
    rows = eng.catalogue_rows(_chapters(spark, tables_dir))
    return rows.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("chapter_rows"),
        F.count_distinct("chapter_id").alias("distinct_chapters"))


def count_course_chapters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eng.count_course_chapters(_chapters(spark, tables_dir))


def join_watched_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(course_id, watched, total): each viewer's count beside the course size."""
    watched = count_watched_chapters(spark, tables_dir)
    totals = eng.count_course_chapters(_chapters(spark, tables_dir))
    return eng.join_watched_totals(watched, totals).select("course_id", "watched", "total")


def user_course_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eng.user_course_progress(_views(spark, tables_dir), _chapters(spark, tables_dir))


def completion_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(course_id, ratio) for every viewer and course."""
    return user_course_progress(spark, tables_dir).select("course_id", "ratio")


def bucket_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(course_id, ratio, points) for every viewer and course."""
    return user_course_progress(spark, tables_dir).select("course_id", "ratio", "points")


def sum_course_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(course_id, score) before titles are attached."""
    return eng.sum_course_points(user_course_progress(spark, tables_dir)).select("course_id", "score")


def join_scores_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(course_id, score, title)."""
    scores = sum_course_points(spark, tables_dir)
    return eng.join_scores_titles(scores, _titles(spark, tables_dir)).select(
        "course_id", "score", "title")


def project_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course scores packed into the nested (title, (course_id, score)) record and read back."""
    packed = course_scores(spark, tables_dir).select(
        F.struct(F.col("title").alias("_1"),
                 F.struct(F.col("course_id").alias("_1"), F.col("score").alias("_2")).alias("_2"))
        .alias("record"))
    return packed.select(F.col("record._1").alias("title"),
                         F.col("record._2._1").alias("course_id"),
                         F.col("record._2._2").alias("score"))


def course_score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line): the course scores written as ``(title,(course_id,score))`` text records to a
    folder under the shared checkpoint folder, and read back from it."""
    folder = scratch_dir(spark, "course-score-lines")
    writers.write_lines(writers.course_score_lines(course_scores(spark, tables_dir)), folder)
    return readers.read_text_lines(spark, folder)


def user_course_progress_upsert(spark: SparkSession, tables_dir: str,
                                batches_per_job: int = 92) -> DataFrame:
    """Maintain the progress table day by day in a folder under the shared checkpoint
    folder, applying every received date in order, and return it after the last batch."""
    table = ProgressTable(spark, scratch_dir(spark, "progress-table"), _chapters(spark, tables_dir))
    table.catch_up(_views(spark, tables_dir), batches_per_job)
    return table.read()


def course_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eng.course_tier_counts(user_course_progress(spark, tables_dir))


def course_score_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eng.course_score_ranking(user_course_progress(spark, tables_dir))


def top_viewers_per_course(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return eng.top_viewers_per_course(user_course_progress(spark, tables_dir), k)


def monthly_course_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eng.monthly_course_scores(_views(spark, tables_dir), _chapters(spark, tables_dir))


def course_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eng.course_score_history(_views(spark, tables_dir), _chapters(spark, tables_dir))


def user_course_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eng.user_course_timeline(_views(spark, tables_dir), _chapters(spark, tables_dir))


def time_to_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each course's viewers who complete it within so many days."""
    return eng.time_to_completion(_views(spark, tables_dir), _chapters(spark, tables_dir))


def viewer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eng.viewer_summary(_views(spark, tables_dir), _chapters(spark, tables_dir))


# --- The same results in SQL over views named after the tables -------------------------

PROGRESS_CTE = """
pairs AS (
  SELECT DISTINCT user_id, chapter_id FROM chapter_views
  WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL
), cat AS (
  SELECT chapter_id, course_id FROM course_chapters WHERE course_id IS NOT NULL
), totals AS (
  SELECT course_id, count(*) AS total FROM cat GROUP BY course_id
), watched AS (
  SELECT p.user_id, c.course_id, count(*) AS watched
  FROM pairs p JOIN cat c ON p.chapter_id = c.chapter_id GROUP BY p.user_id, c.course_id
), progress AS (
  SELECT w.user_id, w.course_id, w.watched, t.total,
         CAST(w.watched AS DOUBLE) / t.total AS ratio,
         CAST(CASE WHEN CAST(w.watched AS DOUBLE) / t.total > 0.9 THEN 10
                   WHEN CAST(w.watched AS DOUBLE) / t.total > 0.5 THEN 4
                   WHEN CAST(w.watched AS DOUBLE) / t.total > 0.25 THEN 2 ELSE 0 END AS BIGINT) AS points
  FROM watched w JOIN totals t ON w.course_id = t.course_id
)"""

COURSE_SCORE_LINES_SQL = f"""
WITH {PROGRESS_CTE}, scores AS (
  SELECT course_id, CAST(sum(points) AS BIGINT) AS score FROM progress GROUP BY course_id
)
SELECT '(' || coalesce(t.title, 'null') || ',(' || CAST(s.course_id AS VARCHAR) || ','
       || CAST(s.score AS VARCHAR) || '))' AS line
FROM scores s JOIN course_titles t ON s.course_id = t.course_id
"""

USER_COURSE_PROGRESS_SQL = f"""
WITH {PROGRESS_CTE}
SELECT user_id, course_id, CAST(watched AS BIGINT) AS watched, CAST(total AS BIGINT) AS total,
       ratio, points FROM progress
"""

COURSE_SCORES_SQL = f"""
WITH {PROGRESS_CTE}, scores AS (
  SELECT course_id, CAST(sum(points) AS BIGINT) AS score FROM progress GROUP BY course_id
)
SELECT t.title, s.course_id, s.score FROM scores s JOIN course_titles t ON s.course_id = t.course_id
"""

COURSE_SCORES_AS_OF_SQL = COURSE_SCORES_SQL.replace(
    "WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL",
    "WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL "
    f"AND received_at <= TIMESTAMP '{DEFAULT_AS_OF:%Y-%m-%d %H:%M:%S}'")

DISTINCT_VIEWS_SQL = """
SELECT DISTINCT user_id, chapter_id FROM chapter_views
WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL
"""

COURSE_CHAPTER_COUNTS_SQL = """
SELECT course_id, count(*) AS chapter_rows, count(DISTINCT chapter_id) AS distinct_chapters
FROM course_chapters WHERE course_id IS NOT NULL GROUP BY course_id
"""

COURSE_TIER_COUNTS_SQL = f"""
WITH {PROGRESS_CTE}
SELECT course_id, count(*) AS viewers,
       count(*) FILTER (WHERE points = 10) AS tier_10, count(*) FILTER (WHERE points = 4) AS tier_4,
       count(*) FILTER (WHERE points = 2) AS tier_2, count(*) FILTER (WHERE points = 0) AS tier_0,
       CAST(sum(points) AS BIGINT) AS score
FROM progress GROUP BY course_id
"""

COURSE_SCORE_RANKING_SQL = f"""
WITH {PROGRESS_CTE}, scores AS (
  SELECT course_id, CAST(sum(points) AS BIGINT) AS score FROM progress GROUP BY course_id
)
SELECT course_id, score, CAST(rank() OVER (ORDER BY score DESC) AS INTEGER) AS rank FROM scores
"""

TOP_VIEWERS_PER_COURSE_SQL = f"""
WITH {PROGRESS_CTE}, ranked AS (
  SELECT course_id, user_id, CAST(watched AS BIGINT) AS watched,
         row_number() OVER (PARTITION BY course_id ORDER BY watched DESC, user_id ASC) AS rn
  FROM progress
)
SELECT course_id, CAST(rn AS INTEGER) AS rank, user_id, watched FROM ranked WHERE rn <= 10
"""

MONTHLY_COURSE_SCORES_SQL = """
WITH pairs AS (
  SELECT DISTINCT CAST(date_trunc('month', viewed_at) AS DATE) AS month, user_id, chapter_id
  FROM chapter_views
  WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL AND viewed_at IS NOT NULL
), cat AS (
  SELECT chapter_id, course_id FROM course_chapters WHERE course_id IS NOT NULL
), totals AS (
  SELECT course_id, count(*) AS total FROM cat GROUP BY course_id
), watched AS (
  SELECT p.month, p.user_id, c.course_id, count(*) AS watched
  FROM pairs p JOIN cat c ON p.chapter_id = c.chapter_id GROUP BY ALL
), progress AS (
  SELECT w.month, w.course_id,
         CASE WHEN CAST(w.watched AS DOUBLE) / t.total > 0.9 THEN 10
              WHEN CAST(w.watched AS DOUBLE) / t.total > 0.5 THEN 4
              WHEN CAST(w.watched AS DOUBLE) / t.total > 0.25 THEN 2 ELSE 0 END AS points
  FROM watched w JOIN totals t ON w.course_id = t.course_id
)
SELECT month, course_id, count(*) AS viewers, CAST(sum(points) AS BIGINT) AS score
FROM progress GROUP BY month, course_id
"""

COURSE_SCORE_HISTORY_SQL = """
WITH months AS (
  SELECT CAST(unnest(generate_series(
           CAST(date_trunc('month', min(received_at)) AS DATE),
           CAST(date_trunc('month', max(received_at)) AS DATE), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM chapter_views
), firsts AS (
  SELECT user_id, chapter_id, CAST(date_trunc('month', min(received_at)) AS DATE) AS first_month
  FROM chapter_views WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL
  GROUP BY user_id, chapter_id
), cat AS (
  SELECT chapter_id, course_id FROM course_chapters WHERE course_id IS NOT NULL
), totals AS (
  SELECT course_id, count(*) AS total FROM cat GROUP BY course_id
), watched AS (
  SELECT m.month, f.user_id, c.course_id, count(*) AS watched
  FROM months m JOIN firsts f ON f.first_month <= m.month JOIN cat c ON f.chapter_id = c.chapter_id
  GROUP BY ALL
), progress AS (
  SELECT w.month, w.course_id,
         CASE WHEN CAST(w.watched AS DOUBLE) / t.total > 0.9 THEN 10
              WHEN CAST(w.watched AS DOUBLE) / t.total > 0.5 THEN 4
              WHEN CAST(w.watched AS DOUBLE) / t.total > 0.25 THEN 2 ELSE 0 END AS points
  FROM watched w JOIN totals t ON w.course_id = t.course_id
)
SELECT month, course_id, count(*) AS viewers, CAST(sum(points) AS BIGINT) AS score
FROM progress GROUP BY month, course_id
"""

USER_COURSE_TIMELINE_SQL = """
WITH firsts AS (
  SELECT user_id, chapter_id, min(viewed_at) AS first_at, max(viewed_at) AS last_at
  FROM chapter_views
  WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL AND viewed_at IS NOT NULL
  GROUP BY user_id, chapter_id
), cat AS (
  SELECT chapter_id, course_id FROM course_chapters WHERE course_id IS NOT NULL
), totals AS (
  SELECT course_id, count(*) AS total FROM cat GROUP BY course_id
), met AS (
  SELECT f.user_id, c.course_id, f.first_at, f.last_at, t.total
  FROM firsts f JOIN cat c ON f.chapter_id = c.chapter_id JOIN totals t ON c.course_id = t.course_id
), cum AS (
  SELECT *, count(*) OVER (PARTITION BY user_id, course_id ORDER BY first_at
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS by_then
  FROM met
)
SELECT user_id, course_id, min(first_at) AS first_view, max(last_at) AS last_view,
       count(*) AS watched,
       min(first_at) FILTER (WHERE CAST(by_then AS DOUBLE) / total > 0.9) AS completed_at
FROM cum GROUP BY user_id, course_id
"""

TIME_TO_COMPLETION_SQL = f"""
WITH timeline AS ({USER_COURSE_TIMELINE_SQL}), times AS (
  SELECT course_id, completed_at IS NOT NULL AS done,
         CAST(floor((epoch_us(coalesce(completed_at, last_view)) - epoch_us(first_view)) / 86400e6) AS INTEGER) AS day
  FROM timeline
), days AS (SELECT DISTINCT course_id, day FROM times WHERE done), counted AS (
  SELECT d.course_id, d.day, count(*) AS at_risk, count(*) FILTER (WHERE t.done AND t.day = d.day) AS completed
  FROM days d JOIN times t ON t.course_id = d.course_id AND t.day >= d.day GROUP BY 1, 2
)
SELECT course_id, day, at_risk, completed,
       1 - product(1 - completed / at_risk) OVER (PARTITION BY course_id ORDER BY day) AS completed_share
FROM counted
"""

VIEWER_SUMMARY_SQL = f"""
WITH {PROGRESS_CTE}, activity AS (
  SELECT user_id, count(*) AS views, count(DISTINCT chapter_id) AS chapters,
         min(viewed_at) AS first_view, max(viewed_at) AS last_view
  FROM chapter_views WHERE user_id IS NOT NULL GROUP BY user_id
), per_user AS (
  SELECT user_id, count(*) AS courses_started, count(*) FILTER (WHERE points = 10) AS courses_completed,
         sum(points) AS points FROM progress GROUP BY user_id
)
SELECT a.user_id, a.views, a.chapters, coalesce(p.courses_started, 0) AS courses_started,
       coalesce(p.courses_completed, 0) AS courses_completed,
       CAST(coalesce(p.points, 0) AS BIGINT) AS points, a.first_view, a.last_view
FROM activity a LEFT JOIN per_user p ON a.user_id = p.user_id
"""

JOIN_VIEWS_CHAPTERS_SQL = f"""
WITH {PROGRESS_CTE}
SELECT p.chapter_id, p.user_id, c.course_id FROM pairs p JOIN cat c ON p.chapter_id = c.chapter_id
"""

COUNT_WATCHED_CHAPTERS_SQL = f"""
WITH {PROGRESS_CTE}
SELECT user_id, course_id, watched FROM watched
"""

COUNT_COURSE_CHAPTERS_SQL = f"""
WITH {PROGRESS_CTE}
SELECT course_id, total FROM totals
"""

JOIN_WATCHED_TOTALS_SQL = f"""
WITH {PROGRESS_CTE}
SELECT course_id, watched, total FROM progress
"""

COMPLETION_RATIO_SQL = f"""
WITH {PROGRESS_CTE}
SELECT course_id, ratio FROM progress
"""

BUCKET_POINTS_SQL = f"""
WITH {PROGRESS_CTE}
SELECT course_id, ratio, points FROM progress
"""

SUM_COURSE_POINTS_SQL = f"""
WITH {PROGRESS_CTE}
SELECT course_id, CAST(sum(points) AS BIGINT) AS score FROM progress GROUP BY course_id
"""

JOIN_SCORES_TITLES_SQL = f"""
WITH {PROGRESS_CTE}, scores AS (
  SELECT course_id, CAST(sum(points) AS BIGINT) AS score FROM progress GROUP BY course_id
)
SELECT s.course_id, s.score, t.title FROM scores s JOIN course_titles t ON s.course_id = t.course_id
"""
