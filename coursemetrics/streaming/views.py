"""Structured Streaming jobs over the view log.

Every job reads an unbounded stream of view rows, keeps its progress and state in a
checkpoint folder, and writes an output table that readers query at any time. After a
stop, starting the same job with the same checkpoint continues from the first
unprocessed input without losing or double counting rows.

Each micro-batch appends what it changed as a folder numbered after its batch id (see
``coursemetrics.sources.snapshots``), so a batch replayed after a failure rewrites the same
folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursemetrics.functions.calendar import hour_start
from coursemetrics.functions.points import DEFAULT_TIERS, bucket_points, completion_ratio
from coursemetrics.operators.engagement import (catalogue_multiplicity, count_course_chapters,
                                                known_views)
from coursemetrics.sources import snapshots


#: State that grows with the log is kept in RocksDB, so that it need not fit in the executors' memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk; the session's own settings stay as they are.

    A stream that continues from a checkpoint keeps the kind of store it began with.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    try:
        for key, value in STATE_STORE.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _start(frame: DataFrame, checkpoint: str, output_mode: str, trigger: dict | None,
           foreach_batch=None, path: str | None = None, query_name: str | None = None
           ) -> StreamingQuery:
    writer = frame.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    return writer.format("parquet").start(path)


# --- course scores -----------------------------------------------------------------------

def start_course_scores_stream(views: DataFrame, chapters: DataFrame, output_path: str,
                               checkpoint: str, trigger: dict | None = None,
                               tiers=DEFAULT_TIERS) -> StreamingQuery:
    """Keep course scores current while view rows arrive.

    Streaming state: the distinct (user, chapter) pairs seen so far (``dropDuplicates``) and,
    per viewer and course, the catalogue rows watched and when each was first met. That list
    is as long as the course at most, and gives a viewer's points both with and without the
    current micro-batch. Each batch appends only the change of score per course, so no batch
    reads earlier ones. Late rows, repeats and batch boundaries cannot change the final answer,
    which equals the batch course scores over all rows.
    """
    totals = count_course_chapters(chapters)
    watched = known_views(views).select("user_id", "chapter_id").dropDuplicates() \
        .join(catalogue_multiplicity(chapters), "chapter_id") \
        .withColumn("batch_at", F.current_timestamp()).groupBy("user_id", "course_id") \
        .agg(F.collect_list(F.struct("batch_at", "rows")).alias("met"))

    def rows_of(met) -> Column:
        return F.aggregate(met, F.lit(0).cast("long"), lambda total, m: total + m["rows"])

    def points(count: str) -> Column:
        return F.when(F.col(count) > 0, bucket_points(completion_ratio(F.col(count), F.col("total")), tiers)) \
            .otherwise(0)

    def apply_batch(updates: DataFrame, batch_id: int) -> None:
        latest = F.array_max("met")["batch_at"]
        moved = updates.select("course_id", rows_of(F.col("met")).alias("after"), rows_of(
            F.filter("met", lambda m: m["batch_at"] < latest)).alias("before")).join(totals, "course_id")
        snapshots.append_batch(moved.groupBy("course_id").agg(
            F.sum(points("after") - points("before")).cast("long").alias("change")), output_path, batch_id,
            lambda rows: rows.groupBy("course_id").agg(F.sum("change").alias("change"), F.max("batch").alias("batch")))

    return _start(watched, checkpoint, "update", trigger, apply_batch)


def read_course_scores(spark, output_path: str, titles: DataFrame) -> DataFrame:
    """The current (title, course_id, score) table kept by the score stream."""
    changes = snapshots.read_batches(spark, output_path, "course_id bigint, change bigint")
    return changes.groupBy("course_id").agg(F.sum("change").alias("score")) \
        .join(titles.select("course_id", "title"), "course_id").select("title", "course_id", "score")


# --- redelivery removal ----------------------------------------------------------------

DEDUP_KEY = ["user_id", "chapter_id", "viewed_at"]


def start_view_stream_dedup(views: DataFrame, output_path: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct view event once, keeping its first arrival.

    Events are keyed by (user_id, chapter_id, viewed_at), NULL equal to NULL. A streaming
    aggregation keeps, per event, the earliest ``received_at`` and the timestamps of the
    first and latest micro-batch that carried it (``current_timestamp`` is fixed per
    micro-batch and restored on replay). An event is new in a batch exactly when both
    timestamps are that batch's; only those rows are appended, each batch to its own
    folder, so a replayed batch rewrites the same rows and no event is written twice.
    """
    seen = views.withColumn("batch_at", F.current_timestamp()).groupBy(*DEDUP_KEY).agg(
        F.min("received_at").alias("received_at"),
        F.min("batch_at").alias("first_batch_at"), F.max("batch_at").alias("last_batch_at"))

    def apply_batch(updates: DataFrame, batch_id: int) -> None:
        fresh = updates.where(F.col("first_batch_at") == F.col("last_batch_at")) \
            .select(*DEDUP_KEY, "received_at")
        snapshots.append_batch(fresh, output_path, batch_id,
                               lambda rows: snapshots.latest_per_key(rows, DEDUP_KEY))

    return _start(seen, checkpoint, "update", trigger, apply_batch)


def read_deduplicated_views(spark, output_path: str, schema) -> DataFrame:
    """All events appended by the redelivery-removal stream."""
    table = snapshots.read_latest_per_key(spark, output_path, DEDUP_KEY, schema)
    return table.select(*DEDUP_KEY, "received_at")


# --- hourly chapter views ---------------------------------------------------------------

HOURLY_KEY = ["window_start", "chapter_id"]


def start_hourly_chapter_views_stream(views: DataFrame, output_path: str, checkpoint: str,
                                      trigger: dict | None = None) -> list[StreamingQuery]:
    """Count views and distinct viewers per chapter and UTC clock hour of viewing.

    Two queries run side by side. Views simply add up, so each micro-batch appends its own counts and
    keeps no state. Viewers are counted when ``dropDuplicates`` first lets them through; the state holds
    them one by one, so no window has its audience in one row. No row is dropped for lateness: a late
    row adds to its (possibly old) window. Readers sum up what the micro-batches added.
    """
    keyed = views.where(F.col("viewed_at").isNotNull() & F.col("chapter_id").isNotNull()) \
        .select(hour_start(F.col("viewed_at")).alias("window_start"), "chapter_id", "user_id")
    counted = {"views": keyed, "viewers": keyed.where(F.col("user_id").isNotNull()).dropDuplicates()}

    def start(name: str, rows: DataFrame) -> StreamingQuery:
        def apply_batch(fresh: DataFrame, batch_id: int) -> None:
            snapshots.append_batch(fresh.groupBy(*HOURLY_KEY).agg(F.count(F.lit(1)).alias(name)),
                                   f"{output_path.rstrip('/')}/{name}", batch_id,
                                   lambda rows: rows.groupBy(*HOURLY_KEY).agg(F.sum(name).alias(name), F.max("batch").alias("batch")))

        return _start(rows, f"{checkpoint.rstrip('/')}/{name}", "append", trigger, apply_batch)

    with state_on_disk(views.sparkSession):
        return [start(name, rows) for name, rows in counted.items()]


def read_hourly_chapter_views(spark, output_path: str) -> DataFrame:
    """The current (window_start, chapter_id, views, viewers) table kept by the two queries."""
    views, viewers = (snapshots.read_batches(
        spark, f"{output_path.rstrip('/')}/{name}", f"window_start timestamp_ntz, chapter_id bigint, {name} bigint")
        .groupBy(*HOURLY_KEY).agg(F.sum(name).alias(name)) for name in ("views", "viewers"))
    return views.join(viewers, HOURLY_KEY, "left").select(
        *HOURLY_KEY, "views", F.coalesce("viewers", F.lit(0).cast("long")).alias("viewers"))


# --- windows closed by a watermark --------------------------------------------------------

def as_instant(ts):
    """A UTC wall-clock timestamp as an instant (event-time watermarks need instants),
    independent of the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ts))


def start_windowed_views_with_watermark(views: DataFrame, output_path: str, checkpoint: str,
                                        lateness: str = "2 hours", trigger: dict | None = None
                                        ) -> StreamingQuery:
    """Hourly view counts per chapter, each window written once after the watermark passes.

    The watermark trails the largest event time seen by ``lateness``; rows older than it
    are dropped, and state for closed windows is freed, so state stays bounded on an
    endless stream. Output: (window_start, window_end, chapter_id, views).
    """
    timed = views.where(F.col("viewed_at").isNotNull() & F.col("chapter_id").isNotNull()) \
        .withColumn("event_time", as_instant(F.col("viewed_at"))) \
        .withWatermark("event_time", lateness)
    counted = timed.groupBy(F.window("event_time", "1 hour"), "chapter_id").agg(
        F.count(F.lit(1)).alias("views"))
    out = counted.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "chapter_id", "views")
    return _start(out, checkpoint, "append", trigger, path=output_path)
