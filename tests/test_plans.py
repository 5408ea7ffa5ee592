"""Physical plans: no cartesian products or nested-loop joins, no row-at-a-time Python in
the table jobs, and filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import inspect

import pytest

from coursemetrics.plans import engagement, exams, keywords, viewlog

# Jobs that write files or loop over Spark jobs build their result while being called;
# their plans are covered by the other suites.
SKIP = {"course_score_lines", "user_course_progress_upsert", "views_daily_archive", "course_families"}


def jobs():
    out = []
    for module in (engagement, exams, keywords, viewlog):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in SKIP:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out.append(pytest.param(fn, id=f"{module.__name__.split('.')[-1]}.{name}"))
    return out


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", jobs())
def test_no_cartesian_or_row_python(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_as_of_filter_reaches_the_scan(spark, small_dir):
    plan = plan_text(engagement.course_scores_as_of(spark, small_dir))
    assert "PushedFilters: [IsNotNull(received_at), LessThanOrEqual(received_at" in plan


def test_course_scores_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(engagement.course_scores(spark, small_dir))
    assert "ReadSchema: struct<user_id:bigint,chapter_id:bigint>" in plan
    assert "viewed_at" not in plan
    assert plan.count("BroadcastHashJoin") == 3
