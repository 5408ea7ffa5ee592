"""Blocked pair products against brute force, and the bounded-error estimates."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

from pyspark.sql import functions as F

from coursemetrics.operators import pairs
from coursemetrics.operators.engagement import known_views
from coursemetrics.plans import viewlog as plans


def brute_gram(rows):
    by_row = defaultdict(dict)
    for key, item, w in rows:
        by_row[key][item] = by_row[key].get(item, 0.0) + w
    out = defaultdict(float)
    for items in by_row.values():
        for a, b in itertools.combinations(sorted(items), 2):
            out[(a, b)] += items[a] * items[b]
    return {k: v for k, v in out.items() if v != 0}


def test_block_gram_matches_brute_force_across_blocks(spark):
    # made-up sparse matrix: 40 items in blocks of 8, one row key touching every item
    rows = [(k, i, float((k * 7 + i) % 5 + 1)) for k in range(30) for i in range(40) if (k + i) % 3 == 0]
    rows += [(999, i, 1.0) for i in range(40)]
    df = spark.createDataFrame(rows, "key long, item long, w double")
    got = {(r.item_a, r.item_b): r.dot for r in pairs.block_gram(df, "key", "item", "w", block=8).collect()}
    want = brute_gram(rows)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-12)


def test_co_viewers_match_brute_force(spark, small_dir):
    views = spark.read.parquet(f"{small_dir}/chapter_views.parquet")
    chapters = spark.read.parquet(f"{small_dir}/course_chapters.parquet")
    entries = {(r.user_id, r.course_id) for r in pairs.course_viewer_entries(views, chapters).collect()}
    want = brute_gram([(u, c, 1.0) for u, c in entries])
    got = {(r.course_a, r.course_b): r.shared_viewers for r in plans.course_co_viewers(spark, small_dir).collect()}
    assert got == {k: int(v) for k, v in want.items()}


def test_similar_courses_estimates_stay_near_exact_jaccard(spark, mid_dir):
    views = spark.read.parquet(f"{mid_dir}/chapter_views.parquet")
    chapters = spark.read.parquet(f"{mid_dir}/course_chapters.parquet")
    sets = defaultdict(set)
    for r in pairs.course_viewer_entries(views, chapters).collect():
        sets[r.course_id].add(r.user_id)
    exact = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
             for a, b in itertools.combinations(sorted(sets), 2)}
    est = {(r.course_a, r.course_b): r.est_jaccard
           for r in pairs.similar_courses_approx(views, chapters, threshold=0.0).collect()}
    for key, j in exact.items():
        assert abs(est.get(key, 0.0) - j) <= 0.1, key
    listed = {(r.course_a, r.course_b) for r in plans.similar_courses_approx(spark, mid_dir).collect()}
    for key, j in exact.items():
        if j >= 0.6:
            assert key in listed
        if j < 0.4:
            assert key not in listed


def test_distinct_viewer_estimates(spark, mid_dir):
    views = spark.read.parquet(f"{mid_dir}/chapter_views.parquet")
    exact = {r.chapter_id: r.n for r in views.where(F.col("chapter_id").isNotNull())
             .groupBy("chapter_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r.chapter_id: r.approx_viewers for r in plans.chapter_viewers_approx(spark, mid_dir).collect()}
    assert est.keys() == exact.keys()
    within = 0
    for chapter, n in exact.items():
        e = est[chapter]
        if n < 100:
            assert abs(e - n) <= 1
        assert abs(e - n) <= 0.15 * max(n, 1)
        within += abs(e - n) <= 0.05 * max(n, 1)
    assert within >= 0.95 * len(exact)
    courses = plans.course_viewers_approx(spark, mid_dir).collect()
    assert len(courses) == plans.course_viewer_counts(spark, mid_dir).count()


def test_top_chapters_error_bound(spark, mid_dir):
    views = known_views(spark.read.parquet(f"{mid_dir}/chapter_views.parquet")) \
        .unionByName(spark.read.parquet(f"{mid_dir}/chapter_views.parquet").where(F.col("user_id").isNull()
                                                                                   & F.col("chapter_id").isNotNull()))
    counts = {r.chapter_id: r["count"] for r in views.groupBy("chapter_id").count().collect()}
    n = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[19]
    got = plans.top_chapters_approx(spark, mid_dir).collect()
    assert len(got) <= 20
    for r in got:
        assert abs(r.est_views - counts[r.chapter_id]) <= 0.001 * n
        assert counts[r.chapter_id] >= kth - 0.002 * n
    listed = {r.chapter_id for r in got}
    for chapter, c in counts.items():
        if c > kth + 0.002 * n:
            assert chapter in listed
