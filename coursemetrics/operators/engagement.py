"""Course engagement: how much of each course every viewer watched, and the points it earns.

Definitions used throughout:

* A view counts when both its user and chapter are known; a user's repeated views of one
  chapter count once, whatever their times.
* Each distinct (user, chapter) pair meets every catalogue row listing that chapter under a
  course; a repeated catalogue row counts again, and rows without a course are ignored.
* ``watched(user, course)`` counts those meetings, ``total(course)`` the course's catalogue
  rows, ``ratio = watched / total``, and the points tier follows ``bucket_points``.
* A course's score sums the points of its viewers; titles are attached last by an inner
  join, so untitled courses drop out and a course with two title rows gives two rows.

Plan shape at scale: the only shuffles that carry view-sized data are the (user, chapter)
de-duplication and the (user, course) count, both with map-side partial aggregation, so a
hot chapter or user is collapsed before it crosses the network. The catalogue, its course
sizes and the titles are fixed-size dimensions and are broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemetrics.functions.points import DEFAULT_TIERS, bucket_points, completion_ratio


def known_views(views: DataFrame) -> DataFrame:
    """Views whose user and chapter are both known."""
    return views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())


def distinct_views(views: DataFrame) -> DataFrame:
    """One row per distinct (user_id, chapter_id) with both known; times play no part.

    The projection comes before ``distinct``: views of one chapter at two times collapse.
    """
    return known_views(views).select("user_id", "chapter_id").distinct()


def catalogue_rows(chapters: DataFrame) -> DataFrame:
    """Catalogue rows that name a course: (chapter_id, course_id), repeats kept."""
    return chapters.where(F.col("course_id").isNotNull()).select("chapter_id", "course_id")


def catalogue_multiplicity(chapters: DataFrame) -> DataFrame:
    """(chapter_id, course_id, rows): how many catalogue rows list the chapter under the course."""
    return catalogue_rows(chapters).groupBy("chapter_id", "course_id").agg(
        F.count(F.lit(1)).alias("rows"))


def join_views_chapters(pairs: DataFrame, chapters: DataFrame) -> DataFrame:
    """Inner join of viewed (user, chapter) pairs to catalogue rows; unknown chapters drop out.

    Returns (chapter_id, user_id, course_id), one row per catalogue row met.
    """
    return pairs.join(catalogue_rows(chapters), "chapter_id", "inner") \
        .select("chapter_id", "user_id", "course_id")


def count_watched_chapters(joined: DataFrame) -> DataFrame:
    """(user_id, course_id, watched) from the rows of ``join_views_chapters``."""
    return joined.groupBy("user_id", "course_id").agg(F.count(F.lit(1)).alias("watched"))


def count_course_chapters(chapters: DataFrame) -> DataFrame:
    """(course_id, total): catalogue rows per course, repeats counted, null courses ignored."""
    return catalogue_rows(chapters).groupBy("course_id").agg(F.count(F.lit(1)).alias("total"))


def join_watched_totals(watched: DataFrame, totals: DataFrame) -> DataFrame:
    """Put each course's size beside every viewer's count of it (inner join on course_id)."""
    return watched.join(totals, "course_id", "inner")


def add_points(df: DataFrame, tiers: Sequence[tuple[float, int]] = DEFAULT_TIERS) -> DataFrame:
    """Add ``ratio`` and ``points`` to rows carrying ``watched`` and ``total``."""
    ratio = completion_ratio(F.col("watched"), F.col("total"))
    return df.withColumn("ratio", ratio).withColumn("points", bucket_points(F.col("ratio"), tiers))


def watched_by(views: DataFrame, chapters: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., user_id, course_id, watched) for views already filtered by the caller.

    ``keys`` are extra grouping columns of the views (such as a month); pairs are made
    distinct within each key value. Catalogue repeats are folded into a multiplicity so the
    join emits one row per (pair, course) and ``watched`` sums the multiplicities.
    """
    pairs = known_views(views).select(*keys, "user_id", "chapter_id").distinct()
    catalogue = catalogue_multiplicity(chapters)
    met = pairs.join(catalogue, "chapter_id", "inner")
    return met.groupBy(*keys, "user_id", "course_id").agg(F.sum("rows").alias("watched"))


def user_course_progress(views: DataFrame, chapters: DataFrame,
                         tiers: Sequence[tuple[float, int]] = DEFAULT_TIERS,
                         keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., user_id, course_id, watched, total, ratio, points), one row per viewer and course."""
    watched = watched_by(views, chapters, keys)
    progress = join_watched_totals(watched, count_course_chapters(chapters))
    return add_points(progress, tiers).select(
        *keys, "user_id", "course_id", "watched", "total", "ratio", "points")


def sum_course_points(progress: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., course_id, viewers, score): viewers and the sum of their points per course."""
    return progress.groupBy(*keys, "course_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.sum("points").cast("long").alias("score"))


def join_scores_titles(scores: DataFrame, titles: DataFrame) -> DataFrame:
    """Label scores with titles (inner join): untitled courses drop out, titles stay verbatim."""
    labelled = scores.join(titles.select("course_id", "title"),
                           "course_id", "inner")
    return labelled.select("title", "course_id", "score")


def course_scores(views: DataFrame, chapters: DataFrame, titles: DataFrame,
                  tiers: Sequence[tuple[float, int]] = DEFAULT_TIERS) -> DataFrame:
    """(title, course_id, score): engagement score of every viewed, titled course. Unordered."""
    scores = sum_course_points(user_course_progress(views, chapters, tiers))
    return join_scores_titles(scores.select("course_id", "score"), titles)


def course_scores_as_of(views: DataFrame, chapters: DataFrame, titles: DataFrame, as_of,
                        tiers: Sequence[tuple[float, int]] = DEFAULT_TIERS) -> DataFrame:
    """Course scores over only the views received at or before ``as_of`` (a datetime or
    ``yyyy-MM-dd HH:mm:ss`` text). The filter reaches the Parquet scan as a pushed
    predicate.
    """
    moment = as_of.strftime("%Y-%m-%d %H:%M:%S.%f") if hasattr(as_of, "strftime") else str(as_of)
    # A text literal cast to the column's type: a wall-clock value, free of time zones.
    bound = F.lit(moment).cast(views.schema["received_at"].dataType)
    received = views.where(F.col("received_at") <= bound)
    return course_scores(received, chapters, titles, tiers)


def course_tier_counts(progress: DataFrame) -> DataFrame:
    """Per course: viewers, how many reached each points tier, and the score."""
    def tier(points: int):
        return F.count(F.when(F.col("points") == points, 1)).alias(f"tier_{points}")
    return progress.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("viewers"), tier(10), tier(4), tier(2), tier(0),
        F.sum("points").cast("long").alias("score"))


def course_score_ranking(progress: DataFrame) -> DataFrame:
    """(course_id, score, rank): competition rank by score, equal scores sharing a rank.

    One row per viewed course; the course list is the catalogue, a fixed-size dimension,
    so ranking it in one ordered window is cheap at any log size.
    """
    scores = sum_course_points(progress).select("course_id", "score")
    order = Window.orderBy(F.col("score").desc())
    return scores.withColumn("rank", F.rank().over(order).cast("int"))


def top_viewers_per_course(progress: DataFrame, k: int = 10) -> DataFrame:
    """(course_id, rank, user_id, watched): each course's k viewers with most chapters watched.

    Ties go to the smaller user id. The ``row_number() <= k`` filter lets Spark keep only k
    rows per course in each task before the shuffle, so a huge course never reaches one
    task whole.
    """
    order = Window.partitionBy("course_id").orderBy(F.col("watched").desc(), F.col("user_id").asc())
    ranked = progress.select("course_id", "user_id", "watched") \
        .withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "course_id", F.col("rank").cast("int").alias("rank"), "user_id", "watched")


def monthly_course_scores(views: DataFrame, chapters: DataFrame,
                          tiers: Sequence[tuple[float, int]] = DEFAULT_TIERS) -> DataFrame:
    """(month, course_id, viewers, score), scoring each calendar month of viewing on its own."""
    dated = views.where(F.col("viewed_at").isNotNull()) \
        .withColumn("month", F.trunc(F.to_date("viewed_at"), "month"))
    progress = user_course_progress(dated, chapters, tiers, keys=("month",))
    return sum_course_points(progress, keys=("month",)).select(
        "month", "course_id", "viewers", "score")


def course_score_history(views: DataFrame, chapters: DataFrame,
                         tiers: Sequence[tuple[float, int]] = DEFAULT_TIERS) -> DataFrame:
    """(month, course_id, viewers, score): cumulative scores at the end of every arrival month.

    Incremental formulation: a (user, chapter) pair counts from the month it first arrived,
    so each (user, course) gains ``watched`` in a few months only. Its points change in
    those months; summing the changes per (course, month) and running a cumulative sum over
    the months gives the score as it stood at every month end, without recomputing the
    whole history once per month. Months with no change carry the previous value forward.
    """
    known = known_views(views).withColumn("month", F.trunc(F.to_date("received_at"), "month"))
    first_month = known.groupBy("user_id", "chapter_id").agg(F.min("month").alias("month"))
    catalogue = catalogue_multiplicity(chapters)
    gains = first_month.join(catalogue, "chapter_id", "inner") \
        .groupBy("user_id", "course_id", "month").agg(F.sum("rows").alias("gain"))
    totals = count_course_chapters(chapters)
    per_pair = Window.partitionBy("user_id", "course_id").orderBy("month")
    steps = gains.join(totals, "course_id", "inner") \
        .withColumn("watched", F.sum("gain").over(per_pair.rowsBetween(Window.unboundedPreceding, 0)))
    steps = add_points(steps, tiers)
    steps = steps.withColumn("prev_points", F.coalesce(F.lag("points").over(per_pair), F.lit(0)))
    steps = steps.withColumn("new_viewer", F.when(F.lag("points").over(per_pair).isNull(), 1).otherwise(0))
    deltas = steps.groupBy("course_id", "month").agg(
        F.sum(F.col("points") - F.col("prev_points")).alias("d_score"),
        F.sum("new_viewer").alias("d_viewers"))
    # The last arrival month is one scalar over all rows; each course's months run from
    # its first viewer to it.
    last_month = views.agg(F.trunc(F.to_date(F.max("received_at")), "month")).first()[0]
    starts = deltas.groupBy("course_id").agg(F.min("month").alias("first_month"))
    spine = starts.select("course_id", F.explode(F.sequence(
        F.col("first_month"), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    per_course = Window.partitionBy("course_id").orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, 0)
    filled = spine.join(deltas, ["course_id", "month"], "left").select(
        "month", "course_id",
        F.sum(F.coalesce("d_viewers", F.lit(0))).over(per_course).cast("long").alias("viewers"),
        F.sum(F.coalesce("d_score", F.lit(0))).over(per_course).cast("long").alias("score"))
    return filled


def user_course_timeline(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per viewer and course: first and last view, chapters watched and when it passed 0.9.

    ``completed_at`` is the earliest view time t at which the chapters first viewed up to
    and including t give a ratio strictly above 0.9. Each (user, course) window holds at
    most the course's catalogue rows, a small bounded group.
    """
    timed = known_views(views).where(F.col("viewed_at").isNotNull())
    pairs = timed.groupBy("user_id", "chapter_id").agg(
        F.min("viewed_at").alias("first_at"), F.max("viewed_at").alias("last_at"))
    catalogue = catalogue_multiplicity(chapters)
    totals = count_course_chapters(chapters)
    met = pairs.join(catalogue, "chapter_id", "inner").join(totals, "course_id", "inner")
    upto = Window.partitionBy("user_id", "course_id").orderBy("first_at") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    met = met.withColumn("watched_by_then", F.sum("rows").over(upto))
    passed = completion_ratio(F.col("watched_by_then"), F.col("total")) > F.lit(0.9)
    return met.groupBy("user_id", "course_id").agg(
        F.min("first_at").alias("first_view"), F.max("last_at").alias("last_view"),
        F.sum("rows").cast("long").alias("watched"),
        F.min(F.when(passed, F.col("first_at"))).alias("completed_at"))


def time_to_completion(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_id, day, at_risk, completed, completed_share): the share of a course's viewers who
    complete it within so many days, by the Kaplan-Meier estimator.

    A viewer still under way counts as at risk up to their last view, so recent starters neither lower
    the share nor drop out of it. Viewers are first counted per course and day; after that a course has
    one row per day of the log at most.
    """
    shown = F.coalesce("completed_at", "last_view")
    days = user_course_timeline(views, chapters).groupBy(
        "course_id", F.floor(F.timestamp_diff("SECOND", F.col("first_view"), shown) / 86400).cast("int").alias("day")) \
        .agg(F.count(F.lit(1)).alias("viewers"), F.count("completed_at").alias("completed"))
    later = Window.partitionBy("course_id").orderBy(F.desc("day"))
    upto = Window.partitionBy("course_id").orderBy("day")
    steps = days.withColumn("at_risk", F.sum("viewers").over(later)).where("completed > 0") \
        .withColumn("stay", 1 - F.col("completed") / F.col("at_risk"))
    share = 1 - F.aggregate(F.collect_list("stay").over(upto), F.lit(1.0), lambda product, stay: product * stay)
    return steps.select("course_id", "day", "at_risk", "completed", share.alias("completed_share"))


def viewer_summary(views: DataFrame, chapters: DataFrame,
                   tiers: Sequence[tuple[float, int]] = DEFAULT_TIERS) -> DataFrame:
    """One engagement profile per known user across all courses.

    Two aggregates keyed by user (raw activity, and course progress) joined on user_id;
    both sides hold one row per user, so the join is balanced whatever the skew of views.
    """
    users = views.where(F.col("user_id").isNotNull())
    activity = users.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("chapter_id").alias("chapters"),
        F.min("viewed_at").alias("first_view"), F.max("viewed_at").alias("last_view"))
    progress = user_course_progress(views, chapters, tiers).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("courses_started"),
        F.count(F.when(F.col("points") == 10, 1)).alias("courses_completed"),
        F.sum("points").alias("points"))
    joined = activity.join(progress, "user_id", "left")
    return joined.select(
        "user_id", "views", "chapters",
        F.coalesce("courses_started", F.lit(0)).cast("long").alias("courses_started"),
        F.coalesce("courses_completed", F.lit(0)).cast("long").alias("courses_completed"),
        F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        "first_view", "last_view")
