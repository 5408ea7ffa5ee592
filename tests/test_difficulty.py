"""Exam levels against a dense least-squares fit, with exams that different students sat."""

import random

import numpy as np
import pytest

from coursemetrics.operators.difficulty import exam_difficulty

COLUMNS = ("student_id long, exam_center_id string, subject string, year string, quarter string, "
           "score string, grade string")


def fitted(rows, group_of):
    """Levels by a dense fit; each linked group is moved so that its abilities average 0."""
    exams, students = sorted({r[:2] for r in rows}), sorted({r[2] for r in rows})
    table, scores = np.zeros((len(rows), len(exams) + len(students))), np.array([r[3] for r in rows], float)
    for i, (subject, year, student, _) in enumerate(rows):
        table[i, exams.index((subject, year))] = table[i, len(exams) + students.index(student)] = 1
    found = np.linalg.lstsq(table, scores, rcond=None)[0]
    out = {}
    for exam in exams:
        same = [i for i, r in enumerate(rows) if group_of(r[0]) == group_of(exam[0])]
        out[exam] = found[exams.index(exam)] + np.mean([found[len(exams) + students.index(rows[i][2])] for i in same])
    return out


def test_levels_equal_a_dense_fit(spark):
    # Invented results. Able students sit the hard exams; art is linked to nothing else, and the
    # years of music are linked by one student each.
    rng, rows = random.Random(3), set()
    for student in range(120):
        able = student / 4
        for subject, year in rng.sample([(s, y) for s in ("algebra", "biology", "chemistry") for y in (2019, 2020, 2021)], 3):
            hard = {"algebra": 30, "biology": 15, "chemistry": 5}[subject] if able > 10 or rng.random() < 0.2 else None
            if hard is not None:
                rows.add((subject, year, student, min(100, max(0, round(50 + able - hard + rng.gauss(0, 4))))))
    for year in range(2001, 2011):
        rows |= {("music", year, 1000 + year, 40 + year % 7), ("music", year + 1, 1000 + year, 60 + year % 5)}
    rows |= {("art", 2020, 5000 + i, 50 + i) for i in range(5)}
    rows = sorted(rows)
    want = fitted(rows, lambda subject: subject if subject in ("music", "art") else "science")
    raw = [(student, "c", f" {subject}", str(year), "1", str(score), "A") for subject, year, student, score in rows]
    raw += raw[:20] + [(1, "c", "algebra", "2019", "1", "n/a", None), (1, "c", None, "2019", "1", "5", None)]
    got = {(r.subject, r.year): r for r in exam_difficulty(spark.createDataFrame(raw, COLUMNS)).collect()}
    assert set(got) == set(want)
    for exam, row in got.items():
        mine = [r for r in rows if r[:2] == exam]
        assert row.students == len({r[2] for r in mine})
        assert row.avg_score == pytest.approx(np.mean([r[3] for r in mine]))
        assert row.adjusted_score == pytest.approx(want[exam], abs=1e-6)


def test_no_results(spark):
    assert exam_difficulty(spark.createDataFrame([], COLUMNS)).collect() == []
