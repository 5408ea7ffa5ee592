"""Common paths against a count over whole routes in plain Python."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from coursemetrics.operators import routes as paths
from coursemetrics.operators.routes import common_chapter_paths

COLUMNS = "user_id long, chapter_id long, viewed_at timestamp_ntz"


def counted(rows, support):
    """Every run of steps of every route, counted once per viewer."""
    routes = defaultdict(list)
    for user, chapter, at in sorted({r for r in rows if None not in r}, key=lambda r: (r[0], r[2], r[1])):
        if not routes[user] or routes[user][-1] != chapter:
            routes[user].append(chapter)
    viewers = defaultdict(set)
    for user, route in routes.items():
        for i in range(len(route)):
            for j in range(i + 2, len(route) + 1):
                viewers[tuple(route[i:j])].add(user)
    return {(",".join(map(str, p)), len(p), len(v)) for p, v in viewers.items() if len(v) * 100 >= support * len(routes)}


@pytest.mark.parametrize("support", [7, 20, 100])
def test_paths_equal_a_count_over_whole_routes(spark, support):
    rng, rows, start = random.Random(5), [], datetime(2025, 3, 1)
    for user in range(100):
        at, chapter = start + timedelta(hours=rng.randrange(48)), rng.randrange(6)
        for _ in range(rng.randrange(1, 25)):
            rows += [(user, chapter, at)] * rng.choice([1, 1, 2])
            chapter = (chapter + 1) % 6 if rng.random() < 0.7 else rng.randrange(6)
            at += timedelta(hours=rng.choice([0, 1, 30]))
    rows += [(user, 90 + i, start + timedelta(days=60 + i)) for user in range(100) for i in range(3)]
    rows += [(None, 1, start), (1, None, start), (1, 1, None)]
    got = common_chapter_paths(spark.createDataFrame(rows, COLUMNS), support / 100)
    assert {tuple(r) for r in got.collect()} == counted(rows, support)


def test_no_views_or_no_common_path(spark):
    assert common_chapter_paths(spark.createDataFrame([], COLUMNS)).collect() == []
    alone = [(user, user, datetime(2025, 1, 1)) for user in range(3)]
    assert common_chapter_paths(spark.createDataFrame(alone, COLUMNS)).collect() == []


def test_tables_with_a_row_per_step_are_never_broadcast(spark, monkeypatch):
    """Repetitive rows take little room in files, so their size there says nothing about memory."""
    plans, store = [], paths.stored

    def stored(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, label)

    monkeypatch.setattr(paths, "stored", stored)
    rows = [(user, chapter, datetime(2025, 1, 1 + chapter)) for user in range(3) for chapter in range(4)]
    assert common_chapter_paths(spark.createDataFrame(rows, COLUMNS)).count() == 6
    joins = [line for plan in plans for line in plan.splitlines() if "Join" in line and "user_id" in line]
    assert joins and not [line for line in joins if "Broadcast" in line]
