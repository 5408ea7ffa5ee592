"""Paths that many viewers take from chapter to chapter.

A long path can only be common where every shorter one inside it is. From the places where paths of n
steps are common, a place being a viewer and a step of their route, all paths of up to 2n steps follow at
once: each is made of two common ones that overlap or touch. So the number of rounds grows with the
logarithm of the longest common path, and no route is ever gathered into one row.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemetrics.session import stored


def route_steps(views: DataFrame) -> DataFrame:
    """(user_id, step, chapter_id): each viewer's chapters in order of viewing, numbered from 1.

    Views at the same moment are ordered by chapter, and a chapter several times in a row is one step.
    Steps are found and numbered within each day and the days strung together afterwards, so that a
    very active viewer is spread over many tasks.
    """
    seen = views.select("user_id", "chapter_id", "viewed_at").dropna().distinct() \
        .withColumn("day", F.to_date("viewed_at"))
    days = Window.partitionBy("user_id").orderBy("day")
    in_day = Window.partitionBy("user_id", "day").orderBy("viewed_at", "chapter_id")
    before = seen.groupBy("user_id", "day").agg(F.max(F.struct("viewed_at", "chapter_id")).alias("last")) \
        .select("user_id", "day", F.lag("last.chapter_id").over(days).alias("before"))
    moves = seen.join(before.hint("merge"), ["user_id", "day"]) \
        .withColumn("came_from", F.coalesce(F.lag("chapter_id").over(in_day), "before")) \
        .where(~F.col("came_from").eqNullSafe(F.col("chapter_id")))
    earlier = moves.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("steps")).select(
        "user_id", "day", (F.sum("steps").over(days) - F.col("steps")).alias("earlier"))
    return moves.join(earlier.hint("merge"), ["user_id", "day"]).select(
        "user_id", (F.col("earlier") + F.row_number().over(in_day)).alias("step"), "chapter_id")


def common_chapter_paths(views: DataFrame, support: float = 0.01) -> DataFrame:
    """(path, length, viewers): every run of two or more steps that the routes of at least a share
    ``support`` of all viewers contain.

    ``path`` lists the chapters in order, joined by commas.
    """
    steps = stored(route_steps(views), "routes")
    everyone = steps.agg(F.count_distinct("user_id")).first()[0]
    least = max(1, math.ceil(Fraction(str(support)) * everyone))

    def common(places: DataFrame, *path: str) -> DataFrame:
        counted = places.groupBy(*path).agg(F.count_distinct("user_id").alias("viewers")).where(F.col("viewers") >= least)
        return stored(counted.withColumn("id", F.monotonically_increasing_id()), "common-paths")

    # Places hold the number of their path; only the table of common paths spells them out.
    found = common(steps, "chapter_id")
    places = stored(steps.join(found, "chapter_id").select("user_id", "step", "id"), "path-places")
    paths = found.select("id", F.array("chapter_id").alias("path"))
    length, by_length = 1, []
    while not by_length or not paths.isEmpty():
        # Places are many but take little room in files, from which Spark would take them for small enough
        # to broadcast.
        further = places.withColumn("on", F.explode(F.sequence(F.lit(1), F.lit(length)))).select(
            "user_id", (F.col("step") - F.col("on")).alias("step"), "on", F.col("id").alias("next"))
        longer = places.withColumnRenamed("id", "first").join(further.hint("merge"), ["user_id", "step"])
        found = common(longer, "first", "on", "next")
        spelt = stored(found.join(paths.toDF("first", "head"), "first").join(paths.toDF("next", "tail"), "next").select(
            "id", "on", F.concat("head", F.slice("tail", -F.col("on"), F.col("on"))).alias("path"), "viewers"), "paths")
        by_length.append(spelt.select(F.array_join(F.col("path").cast("array<string>"), ",").alias("path"),
                                      F.size("path").alias("length"), "viewers"))
        doubled = F.col("on") == length
        places = stored(longer.where(doubled).join(found.drop("viewers"), ["first", "on", "next"])
                        .select("user_id", "step", "id"), "path-places")
        paths = spelt.where(doubled).select("id", "path")
        length *= 2
    return reduce(DataFrame.union, by_length)
