"""Engagement scoring: worked fixture, tier edges, catalogue quirks and SQL agreement."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coursemetrics.operators import engagement as eng
from coursemetrics.plans import engagement as plans

VIEW_SCHEMA = "user_id long, chapter_id long, viewed_at timestamp_ntz, received_at timestamp_ntz"
T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def views_df(spark, pairs):
    rows = [(u, c, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i, seconds=5))
            for i, (u, c) in enumerate(pairs)]
    return spark.createDataFrame(rows, VIEW_SCHEMA)


def chapters_df(spark, rows):
    return spark.createDataFrame(rows, "chapter_id long, course_id long")


def titles_df(spark, rows):
    return spark.createDataFrame(rows, "course_id long, title string")


def scores_of(df):
    return sorted((r.course_id, r.score) for r in df.collect())


def test_worked_fixture(spark):
    views = views_df(spark, [(14, 96), (14, 97), (13, 96), (13, 96), (13, 96), (14, 99), (13, 100)])
    chapters = chapters_df(spark, [(96, 1), (97, 1), (98, 1), (99, 2)] + [(c, 3) for c in range(100, 110)])
    titles = titles_df(spark, [(1, "One"), (2, "Two"), (3, "Three")])
    result = eng.course_scores(views, chapters, titles)
    assert scores_of(result) == [(1, 6), (2, 10), (3, 0)]
    progress = {(r.user_id, r.course_id): (r.watched, r.total, r.points)
                for r in eng.user_course_progress(views, chapters).collect()}
    assert progress == {(13, 1): (1, 3, 2), (14, 1): (2, 3, 4), (14, 2): (1, 1, 10), (13, 3): (1, 10, 0)}


@pytest.mark.parametrize("seen,points", [(5, 0), (6, 2), (10, 2), (11, 4), (18, 4), (19, 10)])
def test_tier_edges_are_strict(spark, seen, points):
    chapters = chapters_df(spark, [(c, 1) for c in range(20)])
    views = views_df(spark, [(1, c) for c in range(seen)])
    titles = titles_df(spark, [(1, "Course")])
    assert scores_of(eng.course_scores(views, chapters, titles)) == [(1, points)]


def test_catalogue_quirks(spark):
    # chapter 1 listed twice under course 1; chapter 5 under courses 2 and 3; course 4 untitled
    chapters = chapters_df(spark, [(1, 1), (1, 1), (2, 1), (5, 2), (5, 3), (6, 4), (7, None)])
    titles = titles_df(spark, [(1, "A"), (2, "B"), (3, "C1"), (3, "C2"), (9, "nothing")])
    views = views_df(spark, [(1, 1), (1, 1), (2, 5), (None, 1), (3, None), (4, 99), (5, 6)])
    result = sorted((r.title, r.course_id, r.score) for r in
                    eng.course_scores(views, chapters, titles).collect())
    # user 1: 2 of 3 rows of course 1 -> 4 points; user 2: 1 of 1 in courses 2 and 3 -> 10
    assert result == [("A", 1, 4), ("B", 2, 10), ("C1", 3, 10), ("C2", 3, 10)]


def test_no_views_gives_empty_result(spark):
    views = spark.createDataFrame([], VIEW_SCHEMA)
    chapters = chapters_df(spark, [(1, 1)])
    titles = titles_df(spark, [(1, "A")])
    result = eng.course_scores(views, chapters, titles)
    assert result.columns == ["title", "course_id", "score"]
    assert result.count() == 0


def test_repeating_views_changes_nothing(spark, small_dir):
    base = plans.course_scores(spark, small_dir)
    views = spark.read.parquet(f"{small_dir}/chapter_views.parquet")
    doubled = eng.course_scores(views.unionByName(views).repartition(3),
                                spark.read.parquet(f"{small_dir}/course_chapters.parquet"),
                                spark.read.parquet(f"{small_dir}/course_titles.parquet"))
    assert sorted(map(tuple, base.collect()), key=str) == sorted(map(tuple, doubled.collect()), key=str)


def test_history_never_falls_and_ends_at_full_scores(spark, small_dir):
    history = plans.course_score_history(spark, small_dir)
    rows = sorted((r.course_id, r.month, r.score) for r in history.collect())
    for (c1, _, s1), (c2, _, s2) in zip(rows, rows[1:]):
        if c1 == c2:
            assert s2 >= s1
    last = history.agg(F.max("month")).first()[0]
    final = {r.course_id: r.score for r in history.where(F.col("month") == last).collect()}
    full = {r.course_id: r.score for r in plans.sum_course_points(spark, small_dir).collect()}
    assert final == full


def test_time_to_completion_counts_viewers_under_way(spark):
    """Two finish, after 1 and 3 days; one is last seen on day 2, one on day 0."""
    seen = [(1, 1, 0), (1, 2, 25), (2, 1, 0), (2, 1, 48), (3, 1, 5), (3, 2, 77), (4, 2, 9)]
    views = spark.createDataFrame([(u, c, T0 + dt.timedelta(hours=h), T0) for u, c, h in seen], VIEW_SCHEMA)
    got = eng.time_to_completion(views, chapters_df(spark, [(1, 10), (2, 10), (3, 20)])).orderBy("day").collect()
    assert [tuple(r)[:4] for r in got] == [(10, 1, 3, 1), (10, 3, 1, 1)]
    assert got[0].completed_share == pytest.approx(1 / 3) and got[1].completed_share == 1
