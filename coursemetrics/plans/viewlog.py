"""View-log and catalogue jobs: activity reports, export ingest, merging and archiving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemetrics.operators import merge, pairs, routes, sketches
from coursemetrics.operators import viewlog as vl
from coursemetrics.operators import watching
from coursemetrics.operators.audiences import Audiences, periods_ending_daily
from coursemetrics.operators.engagement import user_course_progress
from coursemetrics.session import scratch_dir
from coursemetrics.sources import readers, slices, writers
from coursemetrics.tables import (CHAPTER_VIEWS, COURSE_CHAPTERS, COURSE_TITLES,
                                  SUBTITLE_LINES, VIEW_EXPORT_LINES, read_table)


def _views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CHAPTER_VIEWS)


def _chapters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COURSE_CHAPTERS)


def chapter_view_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vl.chapter_view_stats(_views(spark, tables_dir))


def course_viewer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vl.course_viewer_counts(_views(spark, tables_dir), _chapters(spark, tables_dir))


def daily_active_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vl.daily_active_viewers(_views(spark, tables_dir))


def arrival_lag_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vl.arrival_lag_by_day(_views(spark, tables_dir))


def unknown_chapter_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vl.unknown_chapter_views(_views(spark, tables_dir), _chapters(spark, tables_dir))


def chapter_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vl.chapter_reach(_views(spark, tables_dir), _chapters(spark, tables_dir))


def chapter_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vl.chapter_dropoff(_views(spark, tables_dir), _chapters(spark, tables_dir))


def viewer_retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vl.viewer_retention_by_cohort(_views(spark, tables_dir))


def common_chapter_paths(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Paths from chapter to chapter that a share ``support`` of all viewers take."""
    return routes.common_chapter_paths(_views(spark, tables_dir), support)


def viewer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vl.viewer_sessions(_views(spark, tables_dir))


def course_view_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a course's audience departs sharply from its last four weeks."""
    return watching.course_view_alerts(_views(spark, tables_dir), _chapters(spark, tables_dir))


def course_watch_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, views cut short and seconds watched per course."""
    return watching.course_watch_time(
        _views(spark, tables_dir), read_table(spark, tables_dir, SUBTITLE_LINES), _chapters(spark, tables_dir))


def peak_concurrent_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest number of people who watched each course at the same moment, and when."""
    return watching.peak_concurrent_viewers(
        _views(spark, tables_dir), read_table(spark, tables_dir, SUBTITLE_LINES), _chapters(spark, tables_dir))


def viewers_in_any_period(spark: SparkSession, tables_dir: str, periods=None) -> DataFrame:
    """Distinct viewers of periods, from bitmaps of every day stored under the shared checkpoint folder.

    ``periods`` lists first and last days; by default, the 7, 28 and 365 days that end on each day with
    a view.
    """
    audiences = Audiences(spark, scratch_dir(spark, "audiences"))
    audiences.add(_views(spark, tables_dir), 0)
    return audiences.viewers(periods_ending_daily(audiences.days()) if periods is None else
                             spark.createDataFrame(periods, "first_day date, last_day date"))


def erase_viewer(spark: SparkSession, tables_dir: str, viewers=None, slice_rows: int = 1_000_000) -> DataFrame:
    """Store the daily archive of views and the viewers' progress, erase viewers from both, and return
    the archive.

    ``viewers`` lists user ids; by default, all viewers of whom nothing was received in the last year.
    """
    views, folder = _views(spark, tables_dir), scratch_dir(spark, "viewing-tables")
    archive, progress = f"{folder}/archive", f"{folder}/progress"
    rows = vl.views_with_date(views)
    largest_day = rows.groupBy("view_date").count().agg(F.max("count")).first()[0] or 0
    slices.write_slices(rows, archive, "user_id", ["view_date"], largest_day // slice_rows + 1)
    shares = user_course_progress(views, _chapters(spark, tables_dir))
    slices.write_slices(shares, progress, "user_id", slices=shares.count() // slice_rows + 1)
    gone = (vl.inactive_viewers(views) if viewers is None else
            spark.createDataFrame([(v,) for v in viewers], "user_id bigint"))
    slices.erase(spark, archive, "user_id", gone, ["view_date"])
    slices.erase(spark, progress, "user_id", gone)
    return slices.read_slices(spark, archive).select("view_date", "user_id", "chapter_id", "viewed_at", "received_at")


def views_daily_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the view log, without exact redeliveries, into one folder per UTC viewing
    date under the shared checkpoint folder, and read the archive back."""
    folder = scratch_dir(spark, "views-archive")
    writers.write_daily_partitions(vl.views_with_date(_views(spark, tables_dir)), folder)
    return spark.read.parquet(folder).select(
        "view_date", "user_id", "chapter_id", "viewed_at", "received_at")


def course_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vl.course_families(_chapters(spark, tables_dir))


def catalogue_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vl.catalogue_check(_chapters(spark, tables_dir),
                              read_table(spark, tables_dir, COURSE_TITLES))


def view_export_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.parse_export_lines(read_table(spark, tables_dir, VIEW_EXPORT_LINES))


def view_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(shard, line_no, user_id, chapter_id) for every valid export line."""
    parsed = view_export_parsed(spark, tables_dir)
    return parsed.where(F.col("reason").isNull()).select("shard", "line_no", "user_id", "chapter_id")


def view_export_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(shard, line_no, line, reason) for every export line that does not parse."""
    parsed = view_export_parsed(spark, tables_dir)
    return parsed.where(F.col("reason").isNotNull()).select("shard", "line_no", "line", "reason")


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, chapter_id) of the valid export lines: fields split at commas and parsed."""
    return view_export_ingest(spark, tables_dir).select("user_id", "chapter_id")


def views_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the view log, then the exports, into a merged table under the shared checkpoint
    folder: one row per distinct (user, chapter, viewed_at) event."""
    folder = scratch_dir(spark, "views-merged")
    merge.upsert_events(folder, merge.view_events_from_log(_views(spark, tables_dir)), 0)
    merge.upsert_events(folder, merge.view_events_from_exports(view_export_parsed(spark, tables_dir)), 1)
    return merge.read_merged(spark, folder)


def chapter_viewers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(chapter_id, approx_viewers): HyperLogLog estimate of distinct viewers."""
    views = _views(spark, tables_dir).where(F.col("chapter_id").isNotNull())
    return sketches.approx_distinct(views, ["chapter_id"], "user_id", "approx_viewers")


def course_viewers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(course_id, approx_viewers): HyperLogLog estimate of distinct viewers per course.

    Sketches are built per chapter first, where the view log is partitioned naturally,
    then the chapter's (user) rows meet the catalogue; the per-course estimate merges the
    registers of all its chapters map-side.
    """
    views = _views(spark, tables_dir).where(F.col("chapter_id").isNotNull() & F.col("user_id").isNotNull())
    members = vl.course_memberships(_chapters(spark, tables_dir))
    met = views.select("chapter_id", "user_id").join(members, "chapter_id")
    return sketches.approx_distinct(met, ["course_id"], "user_id", "approx_viewers")


def top_chapters_approx(spark: SparkSession, tables_dir: str, k: int = 20,
                        eps: float = 0.0005) -> DataFrame:
    """(chapter_id, est_views): the most viewed chapters from one pass."""
    views = _views(spark, tables_dir).where(F.col("chapter_id").isNotNull())
    return sketches.top_frequent(views, "chapter_id", k, eps, "chapter_id", "est_views")


def course_co_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.course_co_viewers(_views(spark, tables_dir), _chapters(spark, tables_dir))


def similar_courses_approx(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    return pairs.similar_courses_approx(_views(spark, tables_dir), _chapters(spark, tables_dir),
                                        threshold)


# --- The same results in SQL over views named after the tables -------------------------

COURSE_CO_VIEWERS_SQL = """
WITH members AS (
  SELECT DISTINCT chapter_id, course_id FROM course_chapters WHERE course_id IS NOT NULL
), uc AS (
  SELECT DISTINCT v.user_id, m.course_id FROM chapter_views v JOIN members m USING (chapter_id)
  WHERE v.user_id IS NOT NULL
)
SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS shared_viewers
FROM uc a JOIN uc b ON a.user_id = b.user_id AND a.course_id < b.course_id
GROUP BY 1, 2
"""

CHAPTER_VIEW_STATS_SQL = """
SELECT chapter_id, count(*) AS views, count(DISTINCT user_id) AS viewers,
       min(viewed_at) AS first_viewed_at, max(viewed_at) AS last_viewed_at
FROM chapter_views WHERE chapter_id IS NOT NULL GROUP BY chapter_id
"""

COURSE_VIEWER_COUNTS_SQL = """
WITH members AS (
  SELECT DISTINCT chapter_id, course_id FROM course_chapters WHERE course_id IS NOT NULL
)
SELECT m.course_id, count(DISTINCT v.user_id) AS viewers, count(*) AS views
FROM chapter_views v JOIN members m ON v.chapter_id = m.chapter_id GROUP BY m.course_id
"""

DAILY_ACTIVE_VIEWERS_SQL = """
SELECT CAST(viewed_at AS DATE) AS view_date, count(*) AS views, count(DISTINCT user_id) AS viewers
FROM chapter_views WHERE viewed_at IS NOT NULL GROUP BY 1
"""

ARRIVAL_LAG_BY_DAY_SQL = """
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS rows,
       count(*) FILTER (WHERE viewed_at IS NULL) AS no_time,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(viewed_at) > 3600000000) AS late_rows,
       max((epoch_us(received_at) - epoch_us(viewed_at)) / 1e6) AS max_lag_seconds
FROM chapter_views GROUP BY 1
"""

UNKNOWN_CHAPTER_VIEWS_SQL = """
SELECT chapter_id, count(*) AS views, count(DISTINCT user_id) AS viewers,
       min(received_at) AS first_received_at
FROM chapter_views
WHERE chapter_id IS NOT NULL
  AND chapter_id NOT IN (SELECT chapter_id FROM course_chapters WHERE chapter_id IS NOT NULL)
GROUP BY chapter_id
"""

CHAPTER_REACH_SQL = """
WITH members AS (
  SELECT DISTINCT chapter_id, course_id FROM course_chapters WHERE course_id IS NOT NULL
), viewers AS (
  SELECT chapter_id, count(DISTINCT user_id) AS viewers FROM chapter_views GROUP BY chapter_id
)
SELECT m.course_id, m.chapter_id,
       CAST(row_number() OVER (PARTITION BY m.course_id ORDER BY m.chapter_id) AS INTEGER) AS position,
       coalesce(v.viewers, 0) AS viewers
FROM members m LEFT JOIN viewers v ON m.chapter_id = v.chapter_id
"""

VIEWER_SESSIONS_SQL = """
WITH timed AS (
  SELECT user_id, chapter_id, viewed_at,
         lag(viewed_at) OVER (PARTITION BY user_id ORDER BY viewed_at) AS prev
  FROM chapter_views WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN prev IS NULL OR viewed_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM timed
), numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY viewed_at ROWS UNBOUNDED PRECEDING) AS sid
  FROM flagged
)
SELECT user_id, min(viewed_at) AS session_start, max(viewed_at) AS session_end,
       count(*) AS views, count(DISTINCT chapter_id) AS chapters
FROM numbered GROUP BY user_id, sid
"""

VIEWS_DAILY_ARCHIVE_SQL = """
SELECT DISTINCT CAST(viewed_at AS DATE) AS view_date, user_id, chapter_id, viewed_at, received_at
FROM chapter_views
"""

COURSE_FAMILIES_SQL = """
WITH RECURSIVE members AS (
  SELECT DISTINCT chapter_id, course_id FROM course_chapters WHERE course_id IS NOT NULL
), links AS (
  SELECT DISTINCT a.course_id AS src, b.course_id AS dst
  FROM members a JOIN members b ON a.chapter_id = b.chapter_id
), reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
), fam AS (
  SELECT src AS course_id, min(dst) AS family_id FROM reach GROUP BY src
)
SELECT course_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size FROM fam
"""

CATALOGUE_CHECK_SQL = r"""
WITH titled AS (SELECT DISTINCT course_id FROM course_titles),
courses AS (SELECT DISTINCT course_id FROM course_chapters WHERE course_id IS NOT NULL)
SELECT 'repeated_row' AS "check", course_id, chapter_id, count(*) AS n
FROM course_chapters GROUP BY chapter_id, course_id HAVING count(*) > 1
UNION ALL
SELECT 'shared_chapter', NULL, chapter_id, count(DISTINCT course_id)
FROM course_chapters WHERE course_id IS NOT NULL GROUP BY chapter_id HAVING count(DISTINCT course_id) >= 2
UNION ALL
SELECT DISTINCT 'chapter_without_course', NULL, chapter_id, NULL
FROM course_chapters WHERE course_id IS NULL
UNION ALL
SELECT 'course_without_title', course_id, NULL, NULL
FROM courses WHERE course_id NOT IN (SELECT course_id FROM titled)
UNION ALL
SELECT 'title_without_chapters', course_id, NULL, NULL
FROM titled WHERE course_id NOT IN (SELECT course_id FROM courses)
UNION ALL
SELECT 'several_titles', course_id, NULL, count(*) FROM course_titles GROUP BY course_id HAVING count(*) > 1
UNION ALL
SELECT 'blank_or_padded_title', course_id, NULL, NULL FROM course_titles
WHERE title IS NULL OR title = '' OR regexp_matches(title, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')
"""

VIEW_EXPORT_INGEST_SQL = r"""
WITH f AS (
  SELECT shard, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS fields
  FROM view_export_lines
)
SELECT shard, line_no, TRY_CAST(fields[1] AS BIGINT) AS user_id, TRY_CAST(fields[2] AS BIGINT) AS chapter_id
FROM f
WHERE len(fields) >= 2
  AND regexp_full_match(fields[1], '[+-]?[0-9]+') AND regexp_full_match(fields[2], '[+-]?[0-9]+')
  AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL AND TRY_CAST(fields[2] AS BIGINT) IS NOT NULL
"""

VIEWS_MERGE_SQL = r"""
WITH f AS (
  SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS fields FROM view_export_lines
), exports AS (
  SELECT TRY_CAST(fields[1] AS BIGINT) AS user_id, TRY_CAST(fields[2] AS BIGINT) AS chapter_id,
         TRY_STRPTIME(fields[3], '%Y-%m-%d %H:%M:%S') AS viewed_at
  FROM f
  WHERE len(fields) >= 3
    AND regexp_full_match(fields[1], '[+-]?[0-9]+') AND regexp_full_match(fields[2], '[+-]?[0-9]+')
    AND regexp_full_match(fields[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), events AS (
  SELECT user_id, chapter_id, viewed_at, received_at, false AS from_export FROM chapter_views
  WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL AND viewed_at IS NOT NULL
  UNION ALL
  SELECT user_id, chapter_id, viewed_at, NULL, true FROM exports
  WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL AND viewed_at IS NOT NULL
)
SELECT user_id, chapter_id, viewed_at, min(received_at) AS first_received_at,
       bool_or(from_export) AS in_export
FROM events GROUP BY user_id, chapter_id, viewed_at
"""

SPLIT_FIELDS_SQL = f"""
SELECT user_id, chapter_id FROM ({VIEW_EXPORT_INGEST_SQL})
"""

CHAPTER_DROPOFF_SQL = """
WITH members AS (
  SELECT DISTINCT chapter_id, course_id FROM course_chapters WHERE course_id IS NOT NULL
), positioned AS (
  SELECT course_id, chapter_id,
         CAST(row_number() OVER (PARTITION BY course_id ORDER BY chapter_id) AS INTEGER) AS position
  FROM members
), pairs AS (
  SELECT DISTINCT user_id, chapter_id FROM chapter_views
  WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL
), furthest AS (
  SELECT p.user_id, m.course_id, max(m.position) AS position
  FROM pairs p JOIN positioned m ON p.chapter_id = m.chapter_id GROUP BY 1, 2
), stopped AS (
  SELECT course_id, position, count(*) AS stopped FROM furthest GROUP BY 1, 2
)
SELECT m.course_id, m.chapter_id, m.position,
       CAST(sum(coalesce(s.stopped, 0)) OVER (PARTITION BY m.course_id ORDER BY m.position DESC
                                              ROWS UNBOUNDED PRECEDING) AS BIGINT) AS reached,
       coalesce(s.stopped, 0) AS stopped
FROM positioned m LEFT JOIN stopped s ON m.course_id = s.course_id AND m.position = s.position
"""

VIEWER_RETENTION_BY_COHORT_SQL = """
WITH am AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', viewed_at) AS DATE) AS month
  FROM chapter_views WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL
), cohorts AS (
  SELECT user_id, min(month) AS cohort_month FROM am GROUP BY user_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1
), active AS (
  SELECT c.cohort_month, a.month, count(*) AS active FROM am a JOIN cohorts c USING (user_id) GROUP BY 1, 2
)
SELECT a.cohort_month, a.month,
       CAST(date_diff('month', a.cohort_month, a.month) AS INTEGER) AS months_since,
       s.cohort_size, a.active, a.active / s.cohort_size AS share
FROM active a JOIN sizes s USING (cohort_month)
"""

COURSE_VIEW_ALERTS_SQL = """
WITH members AS (
  SELECT DISTINCT chapter_id, course_id FROM course_chapters WHERE course_id IS NOT NULL
), seen AS (
  SELECT m.course_id, CAST(v.viewed_at AS DATE) AS view_date, count(DISTINCT v.user_id) AS viewers
  FROM chapter_views v JOIN members m USING (chapter_id)
  WHERE v.user_id IS NOT NULL AND v.viewed_at IS NOT NULL GROUP BY 1, 2
), days AS (
  SELECT course_id, CAST(unnest(generate_series(min(view_date), (SELECT max(view_date) FROM seen),
                                                INTERVAL 1 DAY)) AS DATE) AS view_date
  FROM seen GROUP BY course_id
), daily AS (
  SELECT d.course_id, d.view_date, coalesce(s.viewers, 0) AS viewers FROM days d LEFT JOIN seen s
  ON s.course_id = d.course_id AND s.view_date = d.view_date
), judged AS (
  SELECT *, avg(viewers) OVER before AS expected, stddev_samp(viewers) OVER before AS spread,
         count(*) OVER before AS known
  FROM daily WINDOW before AS (PARTITION BY course_id ORDER BY view_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT course_id, view_date, viewers, expected FROM judged
WHERE known = 28 AND abs(viewers - expected) > 3 * greatest(spread, 1)
"""

COURSE_WATCH_TIME_SQL = r"""
WITH ends AS (
  SELECT chapter_id,
         regexp_extract(line, '^\s*\d{2}:\d{2}:\d{2},\d{3} --> (\d{2}:\d{2}:\d{2},\d{3})\s*$', 1) AS clock
  FROM subtitle_lines
), lengths AS (
  SELECT chapter_id, 1000 * max(CAST(clock[1:2] AS BIGINT) * 3600000 + CAST(clock[4:5] AS BIGINT) * 60000
                                + CAST(clock[7:8] AS BIGINT) * 1000 + CAST(clock[10:12] AS BIGINT)) AS length
  FROM ends WHERE clock <> '' GROUP BY chapter_id
), moments AS (
  SELECT user_id, viewed_at, lead(viewed_at) OVER (PARTITION BY user_id ORDER BY viewed_at) AS next_at
  FROM (SELECT DISTINCT user_id, viewed_at FROM chapter_views
        WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL AND viewed_at IS NOT NULL)
), lasted AS (
  SELECT v.chapter_id, l.length, epoch_us(m.next_at) - epoch_us(m.viewed_at) AS gap
  FROM (SELECT DISTINCT user_id, chapter_id, viewed_at FROM chapter_views) v
  JOIN moments m ON v.user_id = m.user_id AND v.viewed_at = m.viewed_at
  JOIN lengths l ON v.chapter_id = l.chapter_id
)
SELECT m.course_id, count(*) AS views, count(*) FILTER (WHERE gap < length) AS cut_short,
       sum(least(gap, length)) / 1e6 AS watched_seconds
FROM lasted JOIN (SELECT DISTINCT chapter_id, course_id FROM course_chapters WHERE course_id IS NOT NULL) m
  USING (chapter_id)
GROUP BY m.course_id
"""

PEAK_CONCURRENT_VIEWERS_SQL = r"""
WITH ends AS (
  SELECT chapter_id,
         regexp_extract(line, '^\s*\d{2}:\d{2}:\d{2},\d{3} --> (\d{2}:\d{2}:\d{2},\d{3})\s*$', 1) AS clock
  FROM subtitle_lines
), lengths AS (
  SELECT chapter_id, max(CAST(clock[1:2] AS BIGINT) * 3600000 + CAST(clock[4:5] AS BIGINT) * 60000
                         + CAST(clock[7:8] AS BIGINT) * 1000 + CAST(clock[10:12] AS BIGINT)) AS length
  FROM ends WHERE clock <> '' GROUP BY chapter_id
), views AS (
  SELECT DISTINCT user_id, chapter_id, viewed_at FROM chapter_views
  WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL AND viewed_at IS NOT NULL
), moments AS (
  SELECT user_id, viewed_at, lead(viewed_at) OVER (PARTITION BY user_id ORDER BY viewed_at) AS next_at
  FROM (SELECT DISTINCT user_id, viewed_at FROM views)
), watched AS (
  SELECT DISTINCT m.course_id, v.user_id, v.viewed_at AS begins,
         least(v.viewed_at + to_milliseconds(l.length), n.next_at) AS ends
  FROM views v JOIN moments n USING (user_id, viewed_at) JOIN lengths l USING (chapter_id)
  JOIN (SELECT DISTINCT chapter_id, course_id FROM course_chapters WHERE course_id IS NOT NULL) m USING (chapter_id)
), counted AS (
  SELECT a.course_id, a.begins, count(DISTINCT b.user_id) AS viewers
  FROM watched a JOIN watched b ON a.course_id = b.course_id AND b.begins <= a.begins AND a.begins < b.ends
  WHERE a.begins < a.ends GROUP BY 1, 2
)
SELECT course_id, max(viewers) AS peak_viewers, arg_min(begins, (-viewers, begins)) AS peak_at
FROM counted GROUP BY course_id
"""

VIEWERS_IN_ANY_PERIOD_SQL = """
WITH seen AS (
  SELECT DISTINCT CAST(viewed_at AS DATE) AS day, user_id FROM chapter_views
  WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL
), periods AS (
  SELECT CAST(day - to_days(n - 1) AS DATE) AS first_day, day AS last_day
  FROM (SELECT DISTINCT day FROM seen), (VALUES (7), (28), (365)) lengths(n)
)
SELECT first_day, last_day, count(DISTINCT user_id) AS viewers
FROM periods JOIN seen ON day BETWEEN first_day AND last_day GROUP BY 1, 2
"""

ERASE_VIEWER_SQL = """
WITH gone AS (
  SELECT user_id FROM chapter_views WHERE user_id IS NOT NULL GROUP BY user_id
  HAVING max(received_at) < (SELECT max(received_at) FROM chapter_views) - INTERVAL 365 DAY
)
SELECT DISTINCT CAST(viewed_at AS DATE) AS view_date, user_id, chapter_id, viewed_at, received_at
FROM chapter_views WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM gone)
"""
