"""Shuffled subtitles stand out from ordinary ones."""

import random

import pytest

from coursemetrics.operators.word_order import garbled_subtitles

COLUMNS = "line_id long, course_id long, chapter_id long, line_no int, line string"


def test_shuffled_chapters_rank_first(spark):
    # Invented speech: ten set phrases in any order. Chapters 0 to 4 have their words shuffled.
    rng = random.Random(8)
    words = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(6) for j in range(10)]
    phrases, rows = [words[i * 6:i * 6 + 6] for i in range(10)], []
    for chapter in range(30):
        for no in range(20):
            spoken = [w for _ in range(3) for w in rng.choice(phrases)]
            if chapter < 5:
                rng.shuffle(spoken)
            rows.append((chapter * 100 + no, 1, chapter, no, "  ".join(spoken).title() + "."))
    got = garbled_subtitles(spark.createDataFrame(rows + rows[:50], COLUMNS)).orderBy("disorder", ascending=False).collect()
    assert {r.chapter_id for r in got[:5]} == set(range(5))
    assert {r.pairs for r in got} == {20 * 17}


def test_a_case_worked_by_hand(spark):
    # Pairs: a b, a b, a c. T = 3, a starts 3, b ends 2, c ends 1.
    rows = [(1, 1, 1, 1, "a b"), (2, 1, 1, 2, "A\tb!"), (3, 1, 2, 1, "a 1 c"), (4, 1, 3, 1, "alone"), (5, 1, 4, 1, "")]
    got = {r.chapter_id: r.disorder for r in garbled_subtitles(spark.createDataFrame(rows, COLUMNS), 1.0).collect()}
    assert got == {1: pytest.approx((2 / 3) / ((1 + 2 / 3) / 3)), 2: pytest.approx((1 / 3) / ((1 / 3) / 3))}


def test_no_lines(spark):
    assert garbled_subtitles(spark.createDataFrame([], COLUMNS)).collect() == []
