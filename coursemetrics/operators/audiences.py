"""Distinct viewers of any period, from stored bitmaps.

Every viewer has a number. For each day, and for each run of 2, 4, ... 512 days that starts at a
multiple of its length, a bitmap tells which numbers viewed something. Any period is made of a few
such spans, so its viewers are counted by joining their bitmaps, without the view log and without
reading a bitmap for every day.

The tables grow by batches. A view that arrives late only adds a bitmap for its day, as the bitmaps
of all batches are joined when they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemetrics.operators.ids import dense_ids
from coursemetrics.sources import snapshots

#: The longest stored spans have 2 to this power days.
LEVELS = 9


def _spans_between(first: Column, last: Column) -> Column:
    """The fewest stored spans (level, span) that make up the days from first to last."""
    def span(level: int, number: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), number.cast("int").alias("span"))

    parts = []
    for level in range(LEVELS):
        begin = F.shiftright(first + ((1 << level) - 1), level)
        end = F.shiftright(last + 1, level)
        parts += [F.when((begin < end) & (F.pmod(begin, F.lit(2)) == 1), span(level, begin)),
                  F.when((begin < end) & (F.pmod(end, F.lit(2)) == 1), span(level, end - 1))]
    begin, end = F.shiftright(first + ((1 << LEVELS) - 1), LEVELS), F.shiftright(last + 1, LEVELS)
    whole = F.when(begin < end, F.transform(F.sequence(begin, F.greatest(begin, end - 1)), lambda n: span(LEVELS, n)))
    return F.array_compact(F.concat(F.array(*parts), F.coalesce(whole, F.array().cast("array<struct<level:int,span:int>>"))))


class Audiences:
    """Stored viewers of every day, in a folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _numbers(self) -> DataFrame:
        return snapshots.read_batches(self.spark, f"{self.path}/viewers", "user_id bigint, number bigint, batch int")

    def _bitmaps(self) -> DataFrame:
        return snapshots.read_batches(self.spark, f"{self.path}/spans",
                                      "level int, span int, bucket bigint, users binary, batch int")

    def add(self, views: DataFrame, batch: int) -> None:
        """Store who viewed on which day. Views without a user or time don't count.

        Batches are numbered from 0. If one stops half-way, running it again mends it.
        """
        seen = views.where(F.col("user_id").isNotNull() & F.col("viewed_at").isNotNull()) \
            .select("user_id", F.unix_date(F.to_date("viewed_at")).alias("day")).distinct()
        before = self._numbers().where(F.col("batch") < batch).select("user_id", "number")
        taken = before.agg(F.max("number")).first()[0]
        fresh = dense_ids(seen.join(before, "user_id", "left_anti"), "user_id")
        snapshots.append_batch(fresh.select("user_id", (F.col("idx") + F.lit(0 if taken is None else taken + 1))
                                            .cast("long").alias("number")), f"{self.path}/viewers", batch)
        numbers = self._numbers().where(F.col("batch") <= batch).select("user_id", "number")
        days = seen.join(numbers, "user_id").groupBy("day", F.bitmap_bucket_number("number").alias("bucket")) \
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("users"))
        spans = days.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))) \
            .groupBy("level", F.expr("day >> level").alias("span"), "bucket").agg(F.bitmap_or_agg("users").alias("users"))
        snapshots.append_batch(spans, f"{self.path}/spans", batch)

    def days(self) -> DataFrame:
        """(day) for every day with a viewer."""
        return self._bitmaps().where("level = 0").select(F.date_from_unix_date("span").alias("day")).distinct()

    def viewers(self, periods: DataFrame) -> DataFrame:
        """(first_day, last_day, viewers) for every different period, given by its first and last
        day, both included. A period without views, or one that ends before it begins, has 0."""
        asked = periods.select("first_day", "last_day").distinct()
        spans = asked.select("*", F.explode(_spans_between(F.unix_date("first_day"), F.unix_date("last_day"))).alias("s")) \
            .select("first_day", "last_day", "s.*")
        counted = spans.join(self._bitmaps(), ["level", "span"]).groupBy("first_day", "last_day", "bucket") \
            .agg(F.bitmap_count(F.bitmap_or_agg("users")).alias("n")) \
            .groupBy(F.col("first_day").alias("f"), F.col("last_day").alias("l")).agg(F.sum("n").alias("n"))
        return asked.join(counted, F.col("first_day").eqNullSafe(F.col("f")) & F.col("last_day").eqNullSafe(F.col("l")), "left") \
            .select("first_day", "last_day", F.coalesce("n", F.lit(0)).cast("long").alias("viewers"))


def periods_ending_daily(days: DataFrame, lengths=(7, 28, 365)) -> DataFrame:
    """(first_day, last_day): for each day the periods of these lengths that end on it."""
    return days.select(F.explode(F.array(*map(F.lit, lengths))).alias("n"), "day") \
        .select(F.date_sub("day", F.col("n") - 1).alias("first_day"), F.col("day").alias("last_day"))
