"""Daily viewers of each course, forecast four weeks ahead.

A course's forecast for a weekday is the mean of the same weekday in all earlier weeks, each week
counting ``decay`` times as much as the one after it: 1 is the plain mean, 0 repeats the last week. How
fast old weeks should fade depends on how steady the audiences are, so the decay is the one that would
have forecast earlier periods of four weeks best.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.operators.engagement import known_views
from coursemetrics.session import stored

HORIZON = 28
DECAYS = (0.0, 0.5, 0.7, 0.8, 0.9, 0.95, 1.0)


def daily_course_viewers(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_id, view_date, viewers): distinct viewers of each course on each day with any."""
    members = chapters.where(F.col("course_id").isNotNull()).select("chapter_id", "course_id").distinct()
    seen = known_views(views).where(F.col("viewed_at").isNotNull()) \
        .select("user_id", "chapter_id", F.to_date("viewed_at").alias("view_date")).distinct()
    return seen.join(members, "chapter_id").select("course_id", "view_date", "user_id").distinct() \
        .groupBy("course_id", "view_date").agg(F.count("*").alias("viewers"))


def weekday_means(daily: DataFrame, starts: Sequence[dt.date], decays: Sequence[float]) -> DataFrame:
    """(start, course_id, weekday, decay, forecast) from the days before each start.

    ``weekday`` counts from the start: 0 is the start's own weekday. Courses without a viewer before a
    start have no rows for it; days without viewers count as 0 from a course's first day on.
    """
    past = daily.withColumn("start", F.explode(F.array(*[F.lit(s) for s in starts]))) \
        .where(F.col("view_date") < F.col("start")) \
        .withColumn("age", F.datediff("start", "view_date") - 1)
    fading = F.explode(F.array(*[F.lit(float(d)) for d in decays])).alias("decay")
    weeks = F.floor(F.max("age") / 7) + 1
    grid = past.groupBy("start", "course_id").agg(weeks.alias("weeks")) \
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday")).select("*", fading)
    sums = past.withColumn("weekday", 6 - F.col("age") % 7).select("*", fading) \
        .groupBy("start", "course_id", "weekday", "decay") \
        .agg(F.sum(F.col("viewers") * F.pow("decay", F.floor(F.col("age") / 7))).alias("total"))
    weight = F.when(F.col("decay") == 1, F.col("weeks")) \
        .otherwise((1 - F.pow("decay", "weeks")) / (1 - F.col("decay")))
    return grid.join(sums, ["start", "course_id", "weekday", "decay"], "left").select(
        "start", "course_id", "weekday", "decay", (F.coalesce("total", F.lit(0.0)) / weight).alias("forecast"))


def best_decay(daily: DataFrame, starts: Sequence[dt.date], decays: Sequence[float] = DECAYS) -> float:
    """The decay with the least squared error over the four weeks from each start, all courses together.

    Without any viewers before the starts there is nothing to compare, and old weeks do not fade.
    """
    actual = daily.withColumn("start", F.explode(F.array(*[F.lit(s) for s in starts]))) \
        .withColumn("ahead", F.datediff("view_date", "start")).where(F.col("ahead").between(0, HORIZON - 1)) \
        .groupBy("start", "course_id", (F.col("ahead") % 7).alias("weekday")) \
        .agg(F.sum("viewers").alias("n"), F.sum(F.col("viewers") * F.col("viewers")).alias("squares"))
    n, squares, f = F.coalesce("n", F.lit(0)), F.coalesce("squares", F.lit(0)), F.col("forecast")
    errors = weekday_means(daily, starts, decays).join(actual, ["start", "course_id", "weekday"], "left") \
        .groupBy("decay").agg(F.sum(HORIZON // 7 * f * f - 2 * f * n + squares).alias("error"))
    best = errors.orderBy("error", F.desc("decay")).first()
    return best["decay"] if best else 1.0


def course_view_forecast(views: DataFrame, chapters: DataFrame, rehearsals: int = 6) -> DataFrame:
    """(course_id, view_date, viewers, forecast) for the last four weeks of the log.

    The forecasts use earlier days only; ``viewers`` is what came true. The decay is chosen on the
    ``rehearsals`` periods of four weeks before. Courses first viewed in the last four weeks are left out.
    """
    daily = stored(daily_course_viewers(views, chapters), "daily-course-viewers")
    last = daily.agg(F.max("view_date")).first()[0] or dt.date(1970, 1, 1)
    start = last - dt.timedelta(days=HORIZON - 1)
    decay = best_decay(daily.where(F.col("view_date") < F.lit(start)),
                       [start - dt.timedelta(days=HORIZON * k) for k in range(1, rehearsals + 1)])
    days = weekday_means(daily, [start], [decay]) \
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(HORIZON // 7 - 1)))) \
        .select("course_id", F.date_add("start", F.col("week") * 7 + F.col("weekday")).alias("view_date"), "forecast")
    return days.join(daily, ["course_id", "view_date"], "left").select(
        "course_id", "view_date", F.coalesce("viewers", F.lit(0)).alias("viewers"), "forecast")
