"""Streaming jobs: final outputs equal the batch answers, and restarts neither lose nor
repeat input. Input arrives as files the tests write one after another."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coursemetrics.operators import engagement as eng
from coursemetrics.functions.text import explode_tokens
from coursemetrics.streaming import views as view_streams

ONCE = {"availableNow": True}


def split_into_files(df, order_col, folder, files):
    parts = df.repartitionByRange(files, order_col).withColumn("_p", F.spark_partition_id()).cache()
    for p in range(files):
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(folder)
    parts.unpersist()


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture()
def tables(spark, small_dir):
    return (spark.read.parquet(f"{small_dir}/chapter_views.parquet"),
            spark.read.parquet(f"{small_dir}/course_chapters.parquet"),
            spark.read.parquet(f"{small_dir}/course_titles.parquet"))


def test_course_scores_stream_survives_a_restart(spark, tables, tmp_path):
    views, chapters, titles = tables
    early = views.where(F.col("received_at") < F.lit(dt.datetime(2025, 9, 1)))
    late = views.where(F.col("received_at") >= F.lit(dt.datetime(2025, 9, 1)))
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    split_into_files(early, "received_at", src, 3)
    view_streams.start_course_scores_stream(stream_of(spark, src, views.schema), chapters,
                                            out, ckpt, ONCE).awaitTermination()
    assert sorted_rows(view_streams.read_course_scores(spark, out, titles)) == \
        sorted_rows(eng.course_scores(early, chapters, titles))
    split_into_files(late, "received_at", src, 2)
    view_streams.start_course_scores_stream(stream_of(spark, src, views.schema), chapters,
                                            out, ckpt, ONCE).awaitTermination()
    assert sorted_rows(view_streams.read_course_scores(spark, out, titles)) == \
        sorted_rows(eng.course_scores(views, chapters, titles))


def test_dedup_stream_emits_each_event_once_with_first_arrival(spark, tables, tmp_path):
    views = tables[0]
    doubled = views.unionByName(views.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 DAY")))
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    split_into_files(doubled, "received_at", src, 3)
    view_streams.start_view_stream_dedup(stream_of(spark, src, views.schema), out, ckpt, ONCE).awaitTermination()
    # a second run over the same files emits nothing new
    view_streams.start_view_stream_dedup(stream_of(spark, src, views.schema), out, ckpt, ONCE).awaitTermination()
    want = views.groupBy("user_id", "chapter_id", "viewed_at").agg(F.min("received_at").alias("received_at"))
    got = spark.read.parquet(out).drop("batch")
    assert got.count() == want.count()
    assert sorted_rows(view_streams.read_deduplicated_views(spark, out, views.schema)) == sorted_rows(want)


def test_hourly_stream_counts_late_rows_into_old_windows_after_a_restart(spark, tables, tmp_path):
    views = tables[0]
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    middle = F.lit(dt.datetime(2025, 9, 1))
    for part in (views.where(F.col("received_at") < middle), views.where(F.col("received_at") >= middle)):
        split_into_files(part, "received_at", src, 2)
        for query in view_streams.start_hourly_chapter_views_stream(
                stream_of(spark, src, views.schema), out, ckpt, ONCE):
            query.awaitTermination()
    got = view_streams.read_hourly_chapter_views(spark, out)
    want = views.where(F.col("viewed_at").isNotNull() & F.col("chapter_id").isNotNull()) \
        .groupBy(F.window("viewed_at", "1 hour").start.alias("window_start"), "chapter_id") \
        .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers"))
    assert sorted_rows(got) == sorted_rows(want)


def test_hourly_stream_keeps_nothing_but_viewers_in_its_state(spark, tmp_path):
    # made-up views; one viewer comes twice in an hour
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema, day = "user_id bigint, chapter_id bigint, viewed_at timestamp_ntz", dt.datetime(2025, 3, 1)
    spark.createDataFrame([(1, 7, day), (1, 7, day), (2, 7, day), (None, 7, day)], schema).write.parquet(src)
    queries = view_streams.start_hourly_chapter_views_stream(stream_of(spark, src, schema), out, ckpt, ONCE)
    for query in queries:
        query.awaitTermination()
    kept = [[op["operatorName"] for op in query.lastProgress["stateOperators"]] for query in queries]
    assert kept == [[], ["dedupe"]]
    assert [tuple(r) for r in view_streams.read_hourly_chapter_views(spark, out).collect()] == [(day, 7, 4, 2)]


def test_watermark_stream_drops_only_rows_behind_the_watermark(spark, tmp_path):
    # made-up views: the second file's late row is within the bound, the fourth's is behind it
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = "user_id bigint, chapter_id bigint, viewed_at timestamp_ntz, received_at timestamp_ntz"
    day = dt.datetime(2025, 3, 1)
    for hours in ([1.5, 2.5], [1.6, 6.5], [9.5], [1.7, 12.5]):
        rows = [(1, 7, day + dt.timedelta(hours=h), day) for h in hours]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
    view_streams.start_windowed_views_with_watermark(
        stream_of(spark, src, schema), out, ckpt, trigger=ONCE).awaitTermination()
    got = {(r.hour, r.views) for r in spark.read.parquet(out)
           .select(F.hour("window_start").alias("hour"), "views").collect()}
    assert got == {(1, 2), (2, 1), (6, 1), (9, 1)}
