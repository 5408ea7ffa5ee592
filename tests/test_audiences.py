"""Distinct viewers of periods from stored bitmaps, against a direct count."""

import datetime as dt
import random

from coursemetrics.operators.audiences import Audiences

START = dt.datetime(2023, 12, 20)


def made_up_views(rng, users, days, n):
    """Invented view rows; some lack a user or a time."""
    out = []
    for _ in range(n):
        user = rng.choice([None, rng.choice(users)]) if rng.random() < 0.05 else rng.choice(users)
        at = None if rng.random() < 0.03 else START + dt.timedelta(days=rng.choice(days), seconds=rng.randrange(86400))
        out.append((user, 1, at, at or START))
    return out


def test_any_period_equals_a_direct_count(spark, tmp_path):
    rng = random.Random(1)
    users = [rng.randrange(-2 ** 62, 2 ** 62) for _ in range(300)]
    first = made_up_views(rng, users[:200], range(0, 900, 3), 2500)
    late = made_up_views(rng, users, range(200, 1100), 900)  # later viewers, and earlier days again
    schema = "user_id long, chapter_id long, viewed_at timestamp_ntz, received_at timestamp_ntz"
    audiences = Audiences(spark, str(tmp_path))
    audiences.add(spark.createDataFrame(first, schema), 0)
    for _ in range(2):  # the second time as after a stop half-way
        audiences.add(spark.createDataFrame(late, schema), 1)
    seen = {(r[2].date(), r[0]) for r in first + late if r[0] is not None and r[2]}
    periods = [(START.date() + dt.timedelta(days=a), START.date() + dt.timedelta(days=a + n - 1))
               for a, n in [(rng.randrange(-30, 1120), rng.choice([0, 1, 2, 7, 64, 512, 700, 1200])) for _ in range(60)]]
    want = {(a, b): len({u for day, u in seen if a <= day <= b}) for a, b in periods}
    got = audiences.viewers(spark.createDataFrame(periods + periods[:3], "first_day date, last_day date")).collect()
    assert {(r.first_day, r.last_day): r.viewers for r in got} == want and len(got) == len(want)
    assert {r.day for r in audiences.days().collect()} == {day for day, _ in seen}


def test_no_views(spark, tmp_path):
    audiences = Audiences(spark, str(tmp_path))
    audiences.add(spark.createDataFrame([], "user_id long, viewed_at timestamp_ntz"), 0)
    asked = spark.createDataFrame([(START.date(), START.date())], "first_day date, last_day date")
    assert [tuple(r) for r in audiences.viewers(asked).collect()] == [(START.date(), START.date(), 0)]
