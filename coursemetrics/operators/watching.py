"""How courses are watched over time: audience alerts and estimated watch time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemetrics.operators.subtitles import chapter_lengths
from coursemetrics.operators.viewlog import course_memberships


def course_view_alerts(views: DataFrame, chapters: DataFrame, days: int = 28,
                       limit: float = 3.0) -> DataFrame:
    """(course_id, view_date, viewers, expected) for days on which a course's audience departs
    from its level over the ``days`` days before.

    ``expected`` is the mean of distinct viewers on those days, those without any counting as
    0. A day is reported when it differs by more than ``limit`` times the sample standard
    deviation, or times 1 where that is smaller. Judging starts ``days`` days after a course's
    first day with viewers and ends with the last day on which any course has some.
    """
    met = views.where(F.col("user_id").isNotNull() & F.col("viewed_at").isNotNull()) \
        .select("chapter_id", "user_id", F.to_date("viewed_at").alias("view_date")).distinct() \
        .join(course_memberships(chapters), "chapter_id")
    seen = met.groupBy("course_id", "view_date").agg(F.count_distinct("user_id").alias("viewers"))
    spans = met.groupBy("course_id").agg(F.min("view_date").alias("first"), F.max("view_date").alias("last"))
    # One row per course, so a single task can find the last day of all.
    every_day = spans.withColumn("end", F.max("last").over(Window.partitionBy(F.lit(0)))).select(
        "course_id", F.explode(F.sequence("first", "end")).alias("view_date"), F.lit(0).alias("viewers"))
    daily = seen.unionByName(every_day).groupBy("course_id", "view_date").agg(F.sum("viewers").alias("viewers"))
    in_course = Window.partitionBy("course_id").orderBy("view_date")
    before = in_course.rowsBetween(-days, -1)
    judged = daily.withColumns({
        "day": F.row_number().over(in_course), "total": F.sum("viewers").over(before),
        "squares": F.sum(F.col("viewers") * F.col("viewers")).over(before)}).where(F.col("day") > days)
    variance = (F.col("squares") - F.col("total") * F.col("total") / days) / (days - 1)
    spread = F.sqrt(F.greatest(variance, F.lit(0.0)))
    return judged.withColumn("expected", F.col("total") / days) \
        .where(F.abs(F.col("viewers") - F.col("expected")) > limit * F.greatest(spread, F.lit(1.0))) \
        .select("course_id", "view_date", "viewers", "expected")


def next_view_times(views: DataFrame) -> DataFrame:
    """(user_id, chapter_id, viewed_at, next_at): distinct views, each with the time of the same
    user's next strictly later view, or NULL for the last.

    Views are ordered within each user's day, and a day's last view takes the first time of the
    user's next active day, so a very active user is spread over tasks. Chapters opened at the
    same moment share a row meanwhile; the catalogue bounds their number.
    """
    moments = views.where(F.col("chapter_id").isNotNull() & F.col("user_id").isNotNull()
                          & F.col("viewed_at").isNotNull()) \
        .groupBy("user_id", F.to_date("viewed_at").alias("day"), "viewed_at") \
        .agg(F.collect_set("chapter_id").alias("chapters"))
    in_day = Window.partitionBy("user_id", "day").orderBy("viewed_at")
    days = moments.groupBy("user_id", "day").agg(F.min("viewed_at").alias("opened"))
    next_day = F.lead("opened").over(Window.partitionBy("user_id").orderBy("day"))
    later = days.select("user_id", "day", next_day.alias("next_day_at"))
    return moments.withColumn("next_at", F.lead("viewed_at").over(in_day)) \
        .join(later, ["user_id", "day"]) \
        .select("user_id", F.explode("chapters").alias("chapter_id"), "viewed_at",
                F.coalesce("next_at", "next_day_at").alias("next_at"))


def course_watch_time(views: DataFrame, lines: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_id, views, cut_short, watched_seconds) per course with a view of known length.

    A view lasts until the user's next one, at most as long as its chapter, whose length is
    the end of its last subtitle. ``cut_short`` counts views that ended before the chapter did.
    """
    length = F.col("length_ms") * 1000
    gap = F.timestamp_diff("MICROSECOND", F.col("viewed_at"), F.col("next_at"))
    per_chapter = next_view_times(views).join(chapter_lengths(lines), "chapter_id") \
        .groupBy("chapter_id").agg(
            F.count(F.lit(1)).alias("views"), F.count(F.when(gap < length, 1)).alias("cut_short"),
            F.sum(F.least(gap, length)).alias("watched"))
    return per_chapter.join(course_memberships(chapters), "chapter_id").groupBy("course_id").agg(
        F.sum("views").alias("views"), F.sum("cut_short").alias("cut_short"),
        (F.sum("watched") / 1e6).alias("watched_seconds"))


def peak_concurrent_viewers(views: DataFrame, lines: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_id, peak_viewers, peak_at): the greatest number of people who watched a course at the
    same moment, and the first such moment.

    A view lasts until the user's next one, at most as long as its chapter; at its end it is over.
    Every moment at which viewers come or go changes the number watching. Changes are summed hour by
    hour; each hour starts with the sum of those before it, so a popular course is spread over tasks.
    """
    length = F.make_dt_interval(secs=F.col("length_ms") / F.lit(1000).cast("decimal(18,6)"))
    end = F.least("next_at", F.col("viewed_at") + length)
    watched = next_view_times(views).join(chapter_lengths(lines), "chapter_id") \
        .select("user_id", "chapter_id", "viewed_at", end.alias("ended_at")).where("ended_at > viewed_at") \
        .join(course_memberships(chapters), "chapter_id") \
        .groupBy("course_id", "user_id", "viewed_at").agg(F.max("ended_at").alias("ended_at"))
    changes = watched.select("course_id", F.inline(F.array(
        F.struct(F.col("viewed_at").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("ended_at").alias("moment"), F.lit(-1).alias("change"))))) \
        .groupBy("course_id", "moment").agg(F.sum("change").alias("change")) \
        .withColumn("hour", F.date_trunc("hour", "moment"))
    running = F.sum("change").over(Window.partitionBy("course_id", "hour").orderBy("moment"))
    hours = changes.withColumn("watching", running).groupBy("course_id", "hour").agg(
        F.sum("change").alias("change"), F.min(F.struct((-F.col("watching")).alias("fewer"), "moment")).alias("peak"))
    before = F.sum("change").over(Window.partitionBy("course_id").orderBy("hour")) - F.col("change")
    peaks = hours.select("course_id", F.struct((F.col("peak.fewer") - before).alias("fewer"), "peak.moment").alias("peak"))
    return peaks.groupBy("course_id").agg(F.min("peak").alias("peak")) \
        .select("course_id", (-F.col("peak.fewer")).alias("peak_viewers"), F.col("peak.moment").alias("peak_at"))
