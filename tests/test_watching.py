"""Watch time and audience alerts on small made-up view logs, with results worked by hand."""

from __future__ import annotations

import datetime as dt
import random

from coursemetrics.operators import watching

VIEWS = "user_id long, chapter_id long, viewed_at timestamp_ntz"
CHAPTERS = "chapter_id long, course_id long"


def test_watch_time_ends_at_the_next_view_or_the_end_of_the_chapter(spark):
    day = dt.datetime(2025, 3, 1, 23, 59)

    def at(seconds):
        return day + dt.timedelta(seconds=seconds)

    # user 1: 30 s of chapter 10, then past midnight all 100 s of it, then chapter 11 without a length
    views = spark.createDataFrame([
        (1, 10, at(0)), (1, 10, at(0)), (1, 10, at(30)), (1, 11, at(500)), (2, 10, at(5)), (None, 10, at(6)),
        (3, 10, at(50)), (3, 11, at(110))], VIEWS)
    lines = spark.createDataFrame([(10, " 00:00:01,000 --> 00:01:40,000\r"), (10, "00:00:00,000 --> 00:00:09,000"),
                                   (11, "at 00:00:01,000 --> 00:01:40,000")], "chapter_id long, line string")
    chapters = spark.createDataFrame([(10, 1), (10, 1), (10, 2), (11, 1)], CHAPTERS)
    rows = watching.course_watch_time(views, lines, chapters).collect()
    assert sorted(map(tuple, rows)) == [(1, 4, 2, 290.0), (2, 4, 2, 290.0)]


def test_alerts_judge_a_day_against_the_four_weeks_before(spark):
    first = dt.datetime(2025, 3, 1, 12)
    # two viewers a day for 28 days, then six, then two again, then none while course 2 has one
    viewers = [2] * 28 + [6, 2, 0]
    rows = [(user, 10, first + dt.timedelta(days=day)) for day, n in enumerate(viewers) for user in range(n)]
    views = spark.createDataFrame(rows + rows[:5] + [(1, 20, first + dt.timedelta(days=30))], VIEWS)
    chapters = spark.createDataFrame([(10, 1), (10, 1), (20, 2)], CHAPTERS)
    found = watching.course_view_alerts(views, chapters).collect()
    assert [tuple(r) for r in found] == [(1, dt.date(2025, 3, 29), 6, 2.0)]


def test_peak_equals_a_count_minute_by_minute(spark):
    """Views invented at whole minutes, so that counting every minute sees every change."""
    rng = random.Random(4)
    start, lengths = dt.datetime(2025, 3, 1, 22), {1: 7, 2: 95, 3: 30, 4: 0}
    courses = {1: [10], 2: [10, 20], 3: [20], 4: [20], 5: [30]}
    views = [(rng.randrange(25), rng.choice([1, 2, 3, 4, 5]), start + dt.timedelta(minutes=rng.randrange(300))) for _ in range(260)]
    present = {}
    for user, chapter, at in set(views):
        later = [t for u, _, t in views if u == user and t > at]
        end = min([at + dt.timedelta(minutes=lengths.get(chapter, 0)), *later])
        while at < end:
            for course in courses[chapter]:
                present.setdefault((course, at), set()).add(user)
            at += dt.timedelta(minutes=1)
    want = {}
    for (course, at), users in sorted(present.items()):
        if len(users) > want.get(course, (0,))[0]:
            want[course] = (len(users), at)
    lines = [(c, f"00:00:00,000 --> {m // 60:02}:{m % 60:02}:00,000") for c, m in lengths.items()]
    got = watching.peak_concurrent_viewers(
        spark.createDataFrame(views + views[:9], "user_id long, chapter_id long, viewed_at timestamp_ntz"),
        spark.createDataFrame(lines, "chapter_id long, line string"),
        spark.createDataFrame([(c, k) for c, ks in courses.items() for k in ks] * 2, "chapter_id long, course_id long"))
    assert {r.course_id: (r.peak_viewers, r.peak_at) for r in got.collect()} == want
    assert set(want) == {10, 20} and want[10][0] > 3
