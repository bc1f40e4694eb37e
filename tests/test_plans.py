"""Physical plans: filters and column selections reach the scans, lookups are
broadcast, rankings use partial limits, and no Python runs per row."""

from __future__ import annotations

import contextlib
import io

from courselens.plans import engagement as E
from courselens.plans import exams as X
from courselens.plans import keywords as K
from courselens.plans import logs as L
from courselens.plans import subscribers as S

from conftest import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _no_python(plan: str):
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_course_scores_plan(spark):
    path = data_dir("sf0.01")
    views = spark.read.parquet(f"{path}/chapter_views.parquet")
    plan = plan_of(
        E.course_scores(views, spark.read.parquet(f"{path}/chapters.parquet"), spark.read.parquet(f"{path}/courses.parquet"))
    )
    _no_python(plan)
    assert "BroadcastHashJoin" in plan
    # Only the two columns the score needs are read from the views.
    assert "ReadSchema: struct<user_id:bigint,chapter_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(chapter_id)]" in plan


def test_chapter_view_counts_pushes_filter(spark):
    plan = plan_of(E.run_chapter_view_counts(spark, data_dir("sf0.01")))
    _no_python(plan)
    assert "PushedFilters: [IsNotNull(chapter_id)]" in plan


def test_keyword_plans(spark):
    path = data_dir("sf0.01")
    lines = spark.read.parquet(f"{path}/subtitle_lines.parquet")
    stop = spark.read.parquet(f"{path}/stopwords.parquet")
    top = plan_of(K.top_keywords(lines, stop))
    _no_python(top)
    assert "TakeOrderedAndProject" in top
    assert "LeftAnti" in top and "BroadcastHashJoin" in top
    by_file = plan_of(K.top_keywords_by_file(lines, stop))
    # A partial per-file limit runs before the shuffle.
    assert "WindowGroupLimit" in by_file and "Partial" in by_file


def test_latest_snapshot_uses_aggregate_not_window(spark):
    plan = plan_of(E.run_viewer_subscription_status(spark, data_dir("sf0.01")))
    _no_python(plan)
    assert "Window" not in plan
    assert "partial_max" in plan


def test_reports_stay_in_generated_code(spark):
    path = data_dir("sf0.01")
    for df in (
        X.run_exam_pass_rates(spark, path),
        X.run_exam_pivot_stats(spark, path),
        L.run_log_month_pivot(spark, path),
        L.run_log_monthly_report(spark, path),
        S.run_churn_rate_by_country(spark, path),
    ):
        plan = plan_of(df)
        _no_python(plan)
        assert "Python" not in plan
