"""Forecasts of daily viewers: by hand, against repeating the last week, and blind to the days forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coursemetrics.operators import forecast

DAILY = "course_id long, view_date date, viewers long"
START = dt.date(2026, 3, 2)


def day(offset):
    return START + dt.timedelta(days=offset)


def test_weekday_means_by_hand(spark):
    # course 1: 8, 4 and 2 viewers on the start's weekday one, two and three weeks before; 6 the day before
    daily = spark.createDataFrame([(1, day(-7), 8), (1, day(-14), 4), (1, day(-21), 2), (1, day(-1), 6),
                                   (2, day(-1), 5), (3, day(0), 9)], DAILY)
    rows = forecast.weekday_means(daily, [START], [0.0, 0.5, 1.0]).collect()
    got = {(r.course_id, r.weekday, r.decay): r.forecast for r in rows}
    assert len(got) == 2 * 7 * 3
    assert got[1, 0, 0.0] == 8
    assert got[1, 0, 0.5] == pytest.approx((8 + 4 / 2 + 2 / 4) / 1.75)
    assert got[1, 0, 1.0] == pytest.approx(14 / 3)
    assert got[1, 6, 1.0] == 2
    assert got[2, 6, 1.0] == 5 and got[2, 0, 1.0] == 0


def test_old_weeks_fade_when_audiences_change(spark):
    starts = [START]
    steady = [(1, day(k), 10 + 5 * (k // 7 % 2)) for k in range(-56, 28)]
    grown = [(1, day(k), 1 if k < -7 else 30) for k in range(-56, 28)]
    assert forecast.best_decay(spark.createDataFrame(steady, DAILY), starts) > 0.5
    assert forecast.best_decay(spark.createDataFrame(grown, DAILY), starts) == 0
    assert forecast.best_decay(spark.createDataFrame([], DAILY), starts) == 1


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_better_than_repeating_the_last_week(spark, request, folder):
    tables = request.getfixturevalue(folder)
    views = spark.read.parquet(f"{tables}/chapter_views.parquet")
    chapters = spark.read.parquet(f"{tables}/course_chapters.parquet")
    rows = forecast.course_view_forecast(views, chapters).collect()
    daily = {(r.course_id, r.view_date): r.viewers
             for r in forecast.daily_course_viewers(views, chapters).collect()}
    last = max(d for _, d in daily)
    first = last - dt.timedelta(days=27)
    assert {(r.course_id, r.view_date) for r in rows} == {
        (c, first + dt.timedelta(days=k)) for c, d in daily if d < first for k in range(28)}
    assert all(r.viewers == daily.get((r.course_id, r.view_date), 0) and r.forecast >= 0 for r in rows)

    def last_week(r):
        back = (r.view_date - first).days // 7 * 7 + 7
        return daily.get((r.course_id, r.view_date - dt.timedelta(days=back)), 0)
    assert sum((r.forecast - r.viewers) ** 2 for r in rows) <= sum((last_week(r) - r.viewers) ** 2 for r in rows)
    # without the other views of the last four weeks, and with rows delivered twice
    known = views.where((F.to_date("viewed_at") < F.lit(first)) | (F.to_date("viewed_at") == F.lit(last)))
    again = forecast.course_view_forecast(known.union(known), chapters.union(chapters)).collect()
    assert {(r.course_id, r.view_date): r.forecast for r in again} == \
        {(r.course_id, r.view_date): r.forecast for r in rows}


def test_no_views_give_no_forecast(spark):
    views = spark.createDataFrame([], "user_id long, chapter_id long, viewed_at timestamp_ntz")
    chapters = spark.createDataFrame([(10, 1)], "chapter_id long, course_id long")
    assert forecast.course_view_forecast(views, chapters).count() == 0
