"""Tables kept on storage: day-by-day progress upserts, event merging, daily archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from coursemetrics.operators import engagement as eng
from coursemetrics.operators import merge
from coursemetrics.operators import viewlog as vl
from coursemetrics.operators.progress_table import ProgressTable
from coursemetrics.sources import readers, writers


def safe_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=safe_key)


PROGRESS_COLS = ["user_id", "course_id", "watched", "total", "ratio", "points"]


def test_progress_table_matches_batch_progress_after_every_batch(spark, small_dir, tmp_path):
    views = spark.read.parquet(f"{small_dir}/chapter_views.parquet")
    chapters = spark.read.parquet(f"{small_dir}/course_chapters.parquet")
    table = ProgressTable(spark, str(tmp_path / "progress"), chapters)
    pending = table.pending_batches(views)
    assert table.last_committed() is None
    # first a few single days, then the rest in larger jobs, as a resumed run would
    for day in pending[:3]:
        table.apply(views, day)
        assert table.last_committed() == day
    table.catch_up(views, batches_per_job=200)
    assert table.last_committed() == pending[-1]
    for day in (pending[1], pending[len(pending) // 2], pending[-1]):
        upto = views.where(F.to_date("received_at") <= F.lit(day))
        assert rows_of(table.read(as_of=day), PROGRESS_COLS) == \
            rows_of(eng.user_course_progress(upto, chapters), PROGRESS_COLS)


def test_progress_table_resumes_without_double_counting(spark, small_dir, tmp_path):
    views = spark.read.parquet(f"{small_dir}/chapter_views.parquet")
    chapters = spark.read.parquet(f"{small_dir}/course_chapters.parquet")
    path = str(tmp_path / "progress")
    first = ProgressTable(spark, path, chapters)
    pending = first.pending_batches(views)
    first.apply(views, pending[len(pending) // 2])
    again = ProgressTable(spark, path, chapters)
    again.catch_up(views)
    again.catch_up(views)
    assert rows_of(again.read(), PROGRESS_COLS) == rows_of(eng.user_course_progress(views, chapters), PROGRESS_COLS)


def test_merging_the_same_batch_twice_changes_nothing(spark, small_dir, tmp_path):
    views = spark.read.parquet(f"{small_dir}/chapter_views.parquet")
    exports = readers.parse_export_lines(spark.read.parquet(f"{small_dir}/view_export_lines.parquet"))
    path = str(tmp_path / "merged")
    merge.upsert_events(path, merge.view_events_from_log(views), 0)
    log_files = {f: f.stat().st_mtime_ns for f in (tmp_path / "merged").rglob("*.parquet")}
    merge.upsert_events(path, merge.view_events_from_exports(exports), 1)
    assert all(f.stat().st_mtime_ns == written for f, written in log_files.items())
    once = rows_of(merge.read_merged(spark, path), merge.EVENT_KEY + ["first_received_at", "in_export"])
    merge.upsert_events(path, merge.view_events_from_exports(exports), 1)
    merge.upsert_events(path, merge.view_events_from_log(views), 2)
    twice = rows_of(merge.read_merged(spark, path), merge.EVENT_KEY + ["first_received_at", "in_export"])
    assert once == twice
    whole = merge.merge_events(merge.view_events_from_log(views)
                               .unionByName(merge.view_events_from_exports(exports)))
    assert once == rows_of(whole, merge.EVENT_KEY + ["first_received_at", "in_export"])


def test_archive_rerun_replaces_only_its_dates(spark, small_dir, tmp_path):
    views = spark.read.parquet(f"{small_dir}/chapter_views.parquet")
    archived = vl.views_with_date(views)
    path = str(tmp_path / "archive")
    writers.write_daily_partitions(archived, path)
    day = archived.where(F.col("view_date").isNotNull()).agg(F.min("view_date")).first()[0]
    one_day = archived.where(F.col("view_date") == F.lit(day)).limit(1)
    writers.write_daily_partitions(one_day, path)
    back = spark.read.parquet(path)
    assert back.where(F.col("view_date") == F.lit(day)).count() == 1
    assert back.where(F.col("view_date") != F.lit(day)).count() == \
        archived.where(F.col("view_date") != F.lit(day)).count()
    assert back.where(F.col("view_date").isNull()).count() == \
        archived.where(F.col("view_date").isNull()).count() > 0
    assert isinstance(day, dt.date)
