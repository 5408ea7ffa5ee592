"""Iterative and learned jobs: checked against plain computations and held-out
accuracy."""

from __future__ import annotations

import numpy as np
from coursemetrics.operators import viewlog as vl


def test_course_families_match_union_find(spark):
    # made-up catalogue: 1-2 share chapter 10, 2-3 share 11, 4 alone, 5-6 share 12
    rows = [(10, 1), (10, 2), (11, 2), (11, 3), (13, 4), (12, 5), (12, 6), (14, None), (10, 1)]
    chapters = spark.createDataFrame(rows, "chapter_id long, course_id long")
    got = {r.course_id: (r.family_id, r.family_size) for r in vl.course_families(chapters).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 2), 6: (5, 2)}
