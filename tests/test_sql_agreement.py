"""Every job that has an SQL statement of its result agrees with it on DuckDB.

Jobs and statements pair up by name: ``plans.<module>.<job>`` and ``<JOB>_SQL``. They run on
the smallest table folder and on the small folder of odd rows (nulls, repeats, repeated
keys).
"""

from __future__ import annotations

import pytest

from coursemetrics.plans import engagement, exams, keywords, viewlog
from tests.conftest import assert_same_rows

SLOW = {"user_course_progress_upsert", "views_daily_archive", "course_score_lines"}


def pairs():
    out = []
    for module in (engagement, exams, keywords, viewlog):
        for name in dir(module):
            if not name.endswith("_SQL") or name == "PROGRESS_CTE":
                continue
            job = name[:-4].lower()
            if hasattr(module, job) and job not in SLOW:
                out.append(pytest.param(module, job, name, id=f"{module.__name__.split('.')[-1]}.{job}"))
    return out


@pytest.mark.parametrize("module,job,sql_name", pairs())
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, module, job, sql_name, which):
    tables_dir = request.getfixturevalue(which)
    df = getattr(module, job)(spark, tables_dir)
    assert_same_rows(df, getattr(module, sql_name), tables_dir)


WRITING_JOBS = {
    "user_course_progress_upsert": (engagement.user_course_progress_upsert,
                                    engagement.USER_COURSE_PROGRESS_SQL),
    "views_daily_archive": (viewlog.views_daily_archive, viewlog.VIEWS_DAILY_ARCHIVE_SQL),
    "course_score_lines": (engagement.course_score_lines, engagement.COURSE_SCORE_LINES_SQL),
}


@pytest.mark.parametrize("job", sorted(WRITING_JOBS))
def test_writing_jobs_match_sql(spark, odd_dir, job):
    run, sql = WRITING_JOBS[job]
    assert_same_rows(run(spark, odd_dir), sql, odd_dir)
