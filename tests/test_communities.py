"""Communities: planted groups, and results that no single step can better."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from coursemetrics.operators.communities import communities, course_communities

LINKS = "a long, b long, weight long"


def quality(links, group):
    """Modularity, straight from its definition."""
    total = sum(w for _, _, w in links)
    inside = sum(w for a, b, w in links if group[a] == group[b]) / total
    ends = defaultdict(int)
    for a, b, w in links:
        ends[group[a]] += w
        ends[group[b]] += w
    return inside - sum((n / (2 * total)) ** 2 for n in ends.values())


def found(spark, links):
    return {r.node: r.community for r in communities(spark.createDataFrame(links, LINKS)).collect()}


@pytest.mark.parametrize("sets,size", [(2, 5), (10, 6)])
def test_planted_sets_are_found(spark, sets, size):
    links = [(a, b, 10 if a % sets == b % sets else 1) for a, b in combinations(range(sets * size), 2)]
    assert found(spark, links) == {n: n % sets for n in range(sets * size)}


@pytest.mark.parametrize("seed,share,heaviest", [(1, 0.08, 1), (2, 0.3, 50)])
def test_no_single_step_betters_the_result(spark, seed, share, heaviest):
    rng = random.Random(seed)
    links = [(a, b, rng.randint(1, heaviest)) for a, b in combinations(range(45), 2) if rng.random() < share]
    group = found(spark, links)
    assert set(group) == {n for a, b, _ in links for n in (a, b)}
    members = defaultdict(list)
    for node, name in group.items():
        members[name].append(node)
    assert all(min(nodes) == name for name, nodes in members.items())
    best = quality(links, group) + 1e-9
    for node in group:
        assert all(quality(links, group | {node: to}) <= best for to in [*members, -1])
    for a, b in combinations(members, 2):
        assert quality(links, group | {n: a for n in members[b]}) <= best


def test_courses_without_shared_viewers_stay_alone(spark):
    chapters = spark.createDataFrame([(10, 1), (20, 2), (30, 3), (40, None), (10, 1)], "chapter_id long, course_id long")
    views = spark.createDataFrame([(1, 10), (1, 20), (1, 20), (2, 30), (None, 30), (3, 40), (3, 99)],
                                  "user_id long, chapter_id long")
    got = sorted(tuple(r) for r in course_communities(views, chapters).collect())
    assert got == [(1, 1), (2, 1), (3, 3)]
    assert course_communities(views.limit(0), chapters).count() == 0


def test_links_are_worked_out_once(spark):
    rows = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            rows.add(len(part))
            yield part

    links = spark.createDataFrame([(1, 2, 5), (2, 3, 1), (3, 4, 5)], LINKS).mapInPandas(counted, LINKS)
    assert {tuple(r) for r in communities(links).collect()} == {(1, 1), (2, 1), (3, 3), (4, 3)}
    assert rows.value == 3
