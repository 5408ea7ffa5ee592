"""A viewer-progress table maintained day by day with upserts.

Batches are UTC dates of ``received_at``, applied in date order. The table lives in a
folder as merge-on-read Parquet:

* ``progress/batch=YYYY-MM-DD`` holds only the (user, course) rows a batch changed, with
  their new watched, total, ratio and points;
* ``pairs/batch=YYYY-MM-DD`` holds the (user, chapter) pairs first seen in that batch;
* ``_commits`` holds a mark for each batch whose rows are complete.

The table as of batch d is, for every (user, course), its row from the latest batch up to
d, which equals the viewer progress over all rows received on or before d. A run picks up
at the first uncommitted batch; batch folders beyond the commit mark are ignored by
readers and rewritten, identically, by the next run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursemetrics.functions.points import DEFAULT_TIERS
from coursemetrics.operators.engagement import (add_points, catalogue_multiplicity,
                                                count_course_chapters, known_views)

KEY = ["user_id", "course_id"]


class ProgressTable:
    """Upsert-maintained (user_id, course_id, watched, total, ratio, points) table."""

    def __init__(self, spark: SparkSession, path: str, chapters: DataFrame, tiers=DEFAULT_TIERS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.chapters = chapters
        self.tiers = tiers

    # -- commit mark -------------------------------------------------------------------
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/_commits")
        return jvm, path, path.getFileSystem(conf)

    def last_committed(self) -> dt.date | None:
        """The last batch date whose rows are complete, or None before the first batch."""
        _, path, fs = self._fs()
        if not fs.exists(path):
            return None
        return max((dt.date.fromisoformat(mark.getPath().getName()) for mark in fs.listStatus(path)),
                   default=None)

    def _commit(self, batch: dt.date) -> None:
        """Add an empty mark named by the date; earlier marks stay, so none is ever missing."""
        jvm, path, fs = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(path, batch.isoformat()), True).close()

    # -- reading -------------------------------------------------------------------------
    def _committed(self, sub: str, upto: dt.date | None) -> DataFrame | None:
        last = self.last_committed()
        if last is None:
            return None
        limit = last if upto is None else min(upto, last)
        table = self.spark.read.parquet(f"{self.path}/{sub}")
        return table.where(F.col("batch") <= F.lit(limit))

    def read(self, as_of: dt.date | None = None) -> DataFrame:
        """The table as of a batch date (default: the last committed batch)."""
        rows = self._committed("progress", as_of)
        if rows is None:
            return self.spark.createDataFrame(
                [], "user_id bigint, course_id bigint, watched bigint, total bigint, "
                    "ratio double, points bigint")
        latest = rows.groupBy(*KEY).agg(F.max_by(F.struct("watched", "total", "ratio", "points"),
                                                 F.col("batch")).alias("r"))
        return latest.select(*KEY, "r.watched", "r.total", "r.ratio", "r.points")

    # -- writing -------------------------------------------------------------------------
    def pending_batches(self, views: DataFrame) -> list[dt.date]:
        """Batch dates present in ``views`` after the commit mark, in order."""
        last = self.last_committed()
        dates = views.select(F.to_date("received_at").alias("batch")).distinct()
        if last is not None:
            dates = dates.where(F.col("batch") > F.lit(last))
        return sorted(r.batch for r in dates.collect() if r.batch is not None)

    def apply(self, views: DataFrame, through: dt.date) -> None:
        """Apply every pending batch up to ``through`` in one job and move the commit mark.

        Each batch's changed rows still land in that batch's own folder, so the table as of
        any batch date is exact.
        """
        last = self.last_committed()
        fresh = known_views(views).withColumn("batch", F.to_date("received_at")) \
            .where(F.col("batch") <= F.lit(through))
        if last is not None:
            fresh = fresh.where(F.col("batch") > F.lit(last))
        firsts = fresh.groupBy("user_id", "chapter_id").agg(F.min("batch").alias("batch"))
        seen = self._committed("pairs", None)
        if seen is not None:
            firsts = firsts.join(seen.select("user_id", "chapter_id"), ["user_id", "chapter_id"],
                                 "left_anti")
        firsts = firsts.cache()
        catalogue = catalogue_multiplicity(self.chapters)
        gains = firsts.join(catalogue, "chapter_id").groupBy(*KEY, "batch") \
            .agg(F.sum("rows").alias("gain"))
        current = self.read()
        base = gains.join(current.select(*KEY, F.col("watched").alias("base")), KEY, "left")
        per_key = Window.partitionBy(*KEY).orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
        steps = base.withColumn("watched", F.coalesce("base", F.lit(0)) + F.sum("gain").over(per_key)) \
            .join(count_course_chapters(self.chapters), "course_id")
        steps = add_points(steps, self.tiers).select(
            *KEY, F.col("watched").cast("long").alias("watched"), F.col("total").cast("long"),
            "ratio", "points", "batch")
        # Range-partitioning by date, then user, gives each writer task a run of dates:
        # few files per date folder, while a large date still spreads over several tasks.
        writer = {"partitionOverwriteMode": "dynamic"}
        steps.repartitionByRange("batch", "user_id").write.mode("overwrite").options(**writer) \
            .partitionBy("batch").parquet(f"{self.path}/progress")
        firsts.repartitionByRange("batch", "user_id").write.mode("overwrite").options(**writer) \
            .partitionBy("batch").parquet(f"{self.path}/pairs")
        firsts.unpersist()
        self._commit(through)

    def catch_up(self, views: DataFrame, batches_per_job: int = 92) -> None:
        """Apply all pending batches in date order, ``batches_per_job`` dates per job."""
        pending = self.pending_batches(views)
        for start in range(0, len(pending), batches_per_job):
            self.apply(views, pending[min(start + batches_per_job, len(pending)) - 1])
