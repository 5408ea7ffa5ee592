"""View-log reports: activity per chapter, course and day, arrival lag, sessions, reach.

All reports are hash aggregates over the view log with map-side partial aggregation;
distinct-viewer counts are exact (``count_distinct``) unless the job's name says approx.
Timestamps are UTC wall-clock values; dates and hours come from the values themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemetrics.functions.calendar import seconds_between
from coursemetrics.functions.parse import EDGE_SPACE_PATTERN
from coursemetrics.session import checkpoint_root


def chapter_view_stats(views: DataFrame) -> DataFrame:
    """(chapter_id, views, viewers, first_viewed_at, last_viewed_at) per known chapter."""
    return views.where(F.col("chapter_id").isNotNull()).groupBy("chapter_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers"),
        F.min("viewed_at").alias("first_viewed_at"), F.max("viewed_at").alias("last_viewed_at"))


def course_memberships(chapters: DataFrame) -> DataFrame:
    """(chapter_id, course_id), once per pair however often the catalogue repeats it."""
    return chapters.where(F.col("course_id").isNotNull()).select("chapter_id", "course_id").distinct()


def course_viewer_counts(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_id, viewers, views): view rows of a course's chapters and their distinct users.

    Views are first reduced to (chapter, user, rows) so the join to courses carries one row
    per viewer of a chapter rather than every view event.
    """
    per_chapter_user = views.where(F.col("chapter_id").isNotNull()) \
        .groupBy("chapter_id", "user_id").agg(F.count(F.lit(1)).alias("rows"))
    met = per_chapter_user.join(course_memberships(chapters), "chapter_id")
    per_course_user = met.groupBy("course_id", "user_id").agg(F.sum("rows").alias("rows"))
    return per_course_user.groupBy("course_id").agg(
        F.count("user_id").alias("viewers"), F.sum("rows").cast("long").alias("views"))


def daily_active_viewers(views: DataFrame) -> DataFrame:
    """(view_date, views, viewers) per UTC calendar day of viewing."""
    return views.where(F.col("viewed_at").isNotNull()) \
        .groupBy(F.to_date("viewed_at").alias("view_date")).agg(
            F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers"))


def arrival_lag_by_day(views: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """(received_date, rows, no_time, late_rows, max_lag_seconds) per UTC day of arrival."""
    lag = seconds_between(F.col("received_at"), F.col("viewed_at"))
    return views.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("viewed_at").isNull(), 1)).alias("no_time"),
        F.count(F.when(lag > F.lit(late_seconds), 1)).alias("late_rows"),
        F.max(lag).alias("max_lag_seconds"))


def unknown_chapter_views(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(chapter_id, views, viewers, first_received_at) for chapters missing from the catalogue.

    Any catalogue row makes a chapter known, even one without a course.
    """
    known = chapters.select("chapter_id").where(F.col("chapter_id").isNotNull()).distinct()
    unknown = views.where(F.col("chapter_id").isNotNull()) \
        .join(known, "chapter_id", "left_anti")
    return unknown.groupBy("chapter_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers"),
        F.min("received_at").alias("first_received_at"))


def chapter_reach(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_id, chapter_id, position, viewers): viewers of each catalogue chapter.

    Positions number a course's distinct chapters in id order; the window runs over the
    catalogue only, which is a fixed-size dimension.
    """
    members = course_memberships(chapters)
    order = Window.partitionBy("course_id").orderBy("chapter_id")
    positioned = members.withColumn("position", F.row_number().over(order).cast("int"))
    viewers = views.where(F.col("chapter_id").isNotNull()).groupBy("chapter_id").agg(
        F.count_distinct("user_id").alias("viewers"))
    return positioned.join(viewers, "chapter_id", "left").select(
        "course_id", "chapter_id", "position",
        F.coalesce("viewers", F.lit(0)).cast("long").alias("viewers"))


def chapter_dropoff(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_id, chapter_id, position, reached, stopped): where viewers stop in a course.

    Chapters are numbered in catalogue id order as in ``chapter_reach``. A viewer's furthest
    position is the highest-numbered chapter of the course they viewed; ``stopped`` counts
    viewers whose furthest position is this chapter, ``reached`` those whose furthest
    position is this chapter or later. Windows run over the catalogue only.
    """
    members = course_memberships(chapters)
    positioned = members.withColumn(
        "position", F.row_number().over(Window.partitionBy("course_id").orderBy("chapter_id")).cast("int"))
    pairs = views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull()) \
        .select("user_id", "chapter_id").distinct()
    furthest = pairs.join(positioned, "chapter_id") \
        .groupBy("user_id", "course_id").agg(F.max("position").alias("position"))
    stopped = furthest.groupBy("course_id", "position").agg(F.count(F.lit(1)).alias("stopped"))
    from_end = Window.partitionBy("course_id").orderBy(F.col("position").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    table = positioned.join(stopped, ["course_id", "position"], "left") \
        .withColumn("stopped", F.coalesce("stopped", F.lit(0)).cast("long"))
    return table.select("course_id", "chapter_id", "position",
                        F.sum("stopped").over(from_end).cast("long").alias("reached"), "stopped")


def viewer_retention_by_cohort(views: DataFrame) -> DataFrame:
    """(cohort_month, month, months_since, cohort_size, active, share) of returning viewers.

    A viewer's cohort is the UTC month of their first view; ``active`` counts the cohort's
    viewers with at least one view in ``month``. Both sides of the join are reduced first,
    to one row per viewer and one row per viewer and month, so a very active viewer adds
    at most one row per month.
    """
    timed = views.where(F.col("user_id").isNotNull() & F.col("viewed_at").isNotNull()) \
        .select("user_id", F.trunc(F.to_date("viewed_at"), "month").alias("month"))
    active_months = timed.distinct()
    cohorts = active_months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = active_months.join(cohorts, "user_id").groupBy("cohort_month", "month") \
        .agg(F.count(F.lit(1)).alias("active"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("share"))


def viewer_sessions(views: DataFrame, gap_seconds: float = 1800.0,
                    chunk_seconds: int = 86400) -> DataFrame:
    """(user_id, session_start, session_end, views, chapters) per viewing session.

    A session is a maximal run of a user's views, in time order, where each view follows
    the previous one by at most the gap. Sessions are found in two steps so that a user
    with a huge share of the log is never handled by one task:

    1. views are cut into (user, day) pieces; within each piece a running sum over
       ``lag`` gaps numbers the segments, and each segment is reduced to its start, end,
       view count and set of chapters;
    2. a user's segments, ordered by start, are joined wherever the gap between one
       segment's end and the next one's start is within the bound. Segments of one user
       are at least a gap apart or a day apart, so there are at most span / gap of them.
    """
    timed = views.where(F.col("user_id").isNotNull() & F.col("viewed_at").isNotNull()) \
        .select("user_id", "chapter_id", "viewed_at",
                F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                         F.col("viewed_at").cast("timestamp_ntz"))
                        / F.lit(chunk_seconds)).alias("chunk"))
    in_piece = Window.partitionBy("user_id", "chunk").orderBy("viewed_at")
    prev = F.lag("viewed_at").over(in_piece)
    opens = F.when(prev.isNull() | (seconds_between(F.col("viewed_at"), prev) > F.lit(gap_seconds)), 1) \
        .otherwise(0)
    marked = timed.withColumn("opens", opens) \
        .withColumn("segment", F.sum("opens").over(in_piece.rowsBetween(Window.unboundedPreceding, 0)))
    segments = marked.groupBy("user_id", "chunk", "segment").agg(
        F.min("viewed_at").alias("seg_start"), F.max("viewed_at").alias("seg_end"),
        F.count(F.lit(1)).alias("seg_views"), F.collect_set("chapter_id").alias("seg_chapters"))
    in_user = Window.partitionBy("user_id").orderBy("seg_start", "chunk", "segment")
    prev_end = F.lag("seg_end").over(in_user)
    joins = F.when(prev_end.isNull() | (seconds_between(F.col("seg_start"), prev_end)
                                        > F.lit(gap_seconds)), 1).otherwise(0)
    numbered = segments.withColumn("opens", joins) \
        .withColumn("session", F.sum("opens").over(in_user.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "session").agg(
        F.min("seg_start").alias("session_start"), F.max("seg_end").alias("session_end"),
        F.sum("seg_views").alias("views"),
        F.size(F.array_distinct(F.flatten(F.collect_list("seg_chapters")))).cast("long")
        .alias("chapters")).drop("session")


def dedupe_view_log(views: DataFrame) -> DataFrame:
    """Rows equal in all four columns kept once; every other row kept, NULLs included."""
    return views.select("user_id", "chapter_id", "viewed_at", "received_at").distinct()


def views_with_date(views: DataFrame) -> DataFrame:
    """(view_date, user_id, chapter_id, viewed_at, received_at) without exact redeliveries."""
    return dedupe_view_log(views).select(
        F.to_date("viewed_at").alias("view_date"), "user_id", "chapter_id", "viewed_at",
        "received_at")


def inactive_viewers(views: DataFrame, days: int = 365) -> DataFrame:
    """(user_id) of viewers whose last row was received over ``days`` days before the last of all."""
    last = views.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max("received_at").alias("last_at"))
    newest = views.agg(F.max("received_at").alias("newest"))
    return last.join(F.broadcast(newest), F.col("last_at") < F.col("newest") - F.make_dt_interval(F.lit(days))) \
        .select("user_id")


def course_families(chapters: DataFrame) -> DataFrame:
    """(course_id, family_id, family_size): connected groups of courses sharing a chapter.

    Label propagation over the bipartite chapter-course graph: every course starts with
    its own id, each round gives every chapter the smallest label of its courses and every
    course the smallest label of its chapters, until no label changes. Each round is two
    aggregations over the catalogue; each round's labels are checkpointed (one row per
    course), so the plan does not grow with the number of rounds.
    Labels only ever decrease, so the loop ends after at most the graph's diameter rounds.
    """
    checkpoint_root(chapters.sparkSession)
    edges = course_memberships(chapters).cache()
    labels = edges.select("course_id").distinct().withColumn("family_id", F.col("course_id"))
    while True:
        chapter_labels = edges.join(labels, "course_id") \
            .groupBy("chapter_id").agg(F.min("family_id").alias("family_id"))
        new_labels = edges.join(chapter_labels, "chapter_id") \
            .groupBy("course_id").agg(F.min("family_id").alias("family_id"))
        new_labels = new_labels.checkpoint()
        changed = new_labels.alias("n").join(labels.alias("o"), "course_id") \
            .where(F.col("n.family_id") != F.col("o.family_id")).limit(1).count()
        labels = new_labels
        if changed == 0:
            break
    sizes = labels.groupBy("family_id").agg(F.count(F.lit(1)).alias("family_size"))
    return labels.join(sizes, "family_id").select("course_id", "family_id", "family_size")


def catalogue_check(chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """(check, course_id, chapter_id, n): one row per defect found in the catalogue."""
    null_long = F.lit(None).cast("long")

    def finding(df, check, course=null_long, chapter=null_long, n=null_long):
        return df.select(F.lit(check).alias("check"), course.alias("course_id"),
                         chapter.alias("chapter_id"), n.cast("long").alias("n"))

    pairs = chapters.groupBy("chapter_id", "course_id").agg(F.count(F.lit(1)).alias("n"))
    repeated = finding(pairs.where(F.col("n") > 1), "repeated_row",
                       F.col("course_id"), F.col("chapter_id"), F.col("n"))
    shared = chapters.where(F.col("course_id").isNotNull()).groupBy("chapter_id") \
        .agg(F.count_distinct("course_id").alias("n")).where(F.col("n") >= 2)
    shared = finding(shared, "shared_chapter", chapter=F.col("chapter_id"), n=F.col("n"))
    no_course = finding(chapters.where(F.col("course_id").isNull()).select("chapter_id").distinct(),
                        "chapter_without_course", chapter=F.col("chapter_id"))
    courses = chapters.where(F.col("course_id").isNotNull()).select("course_id").distinct()
    titled = titles.select("course_id").distinct()
    untitled = finding(courses.join(titled, "course_id", "left_anti"), "course_without_title",
                       course=F.col("course_id"))
    chapterless = finding(titled.join(courses, "course_id", "left_anti"), "title_without_chapters",
                          course=F.col("course_id"))
    several = titles.groupBy("course_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    several = finding(several, "several_titles", course=F.col("course_id"), n=F.col("n"))
    t = F.col("title")
    bad_title = titles.where(t.isNull() | (t == "") | t.rlike(EDGE_SPACE_PATTERN))
    bad_title = finding(bad_title, "blank_or_padded_title", course=F.col("course_id"))
    return repeated.unionByName(shared).unionByName(no_course).unionByName(untitled) \
        .unionByName(chapterless).unionByName(several).unionByName(bad_title)
