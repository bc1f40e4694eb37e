"""Course engagement reports: hand-worked cases and SQL cross-checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courselens.plans import engagement as E
from courselens.sources.tables import SCHEMAS

from conftest import check_against_sql, data_dir, odd_dir


def _views(spark, pairs):
    rows = [(u, c, None, None, "views-0000.csv") for u, c in pairs]
    return spark.createDataFrame(rows, SCHEMAS["chapter_views"])


def _chapters(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["chapters"])


def _courses(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["courses"])


def test_course_scores_small_case(spark):
    # Pottery has 4 chapters, Knots 2, Astronomy 12 and Baking 1; nobody has opened Baking.
    chapters = _chapters(
        spark,
        [(c, 70) for c in (11, 12, 13, 14, 14)] + [(21, 71), (22, 71)] + [(c, 72) for c in range(31, 43)] + [(51, 73)],
    )
    courses = _courses(spark, [(70, "Pottery"), (71, "Knots"), (72, "Astronomy"), (73, "Baking"), (74, "Unwritten")])
    views = _views(
        spark,
        # Ana sees half of Pottery (4 points) and all of Knots (10).
        [(1, 11), (1, 12), (1, 12), (1, 21), (1, 22)]
        # Bo sees a quarter of Pottery (2), half of Knots (4) and one chapter of Astronomy (0).
        + [(2, 13), (2, 22), (2, 22), (2, 31)]
        # An unknown chapter and one that could not be read count for nothing.
        + [(2, 999), (3, None)],
    )
    got = [tuple(r) for r in E.course_scores(views, chapters, courses).collect()]
    assert got == [
        (74, "Unwritten", -1),
        (70, "Pottery", 6),
        (71, "Knots", 14),
        (73, "Baking", -1),
        (72, "Astronomy", 0),
    ]


def test_score_band_edges(spark):
    # One course of 20 chapters; users see exactly 18, 10 and 5 chapters (0.9, 0.5, 0.25).
    chapters = _chapters(spark, [(c, 1) for c in range(20)])
    pairs = [(1, c) for c in range(18)] + [(2, c) for c in range(10)] + [(3, c) for c in range(5)] + [(4, 0)]
    got = {r.user_id: r.points for r in E.user_course_points(_views(spark, pairs), chapters).collect()}
    assert got == {1: 10, 2: 4, 3: 2, 4: 0}


CASES = [
    (E.run_course_scores, E.COURSE_SCORES_SQL, True),
    (E.run_course_score_ranking, E.COURSE_SCORE_RANKING_SQL, True),
    (E.run_course_engagement_bands, E.COURSE_ENGAGEMENT_BANDS_SQL, False),
    (E.run_user_course_points, E.USER_COURSE_POINTS_SQL, False),
    (E.run_course_scores_by_month, E.COURSE_SCORES_BY_MONTH_SQL, False),
    (E.run_course_scores_by_country, E.COURSE_SCORES_BY_COUNTRY_SQL, False),
    (E.run_course_chapter_counts, E.COURSE_CHAPTER_COUNTS_SQL, False),
    (E.run_chapter_view_counts, E.CHAPTER_VIEW_COUNTS_SQL, False),
    (E.run_distinct_chapter_views, E.DISTINCT_CHAPTER_VIEWS_SQL, False),
    (E.run_viewer_subscription_status, E.VIEWER_SUBSCRIPTION_STATUS_SQL, False),
    (E.run_course_chapter_funnel, E.COURSE_CHAPTER_FUNNEL_SQL, False),
    (E.run_late_view_share, E.LATE_VIEW_SHARE_SQL, False),
    (E.run_daily_active_viewers, E.DAILY_ACTIVE_VIEWERS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, ordered):
    path = odd_dir() if folder == "odd" else data_dir(folder)
    check_against_sql(job(spark, path), path, sql, ordered=ordered)


def test_approx_viewers_within_bound(spark):
    path = data_dir("sf0.01")
    exact = {
        r.course_id: r.n
        for r in E.counted_views(
            spark.read.parquet(f"{path}/chapter_views.parquet"),
            E.chapter_catalogue(spark.read.parquet(f"{path}/chapters.parquet")),
        )
        .groupBy("course_id")
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    approx = {r.course_id: r.viewers for r in E.run_approx_course_viewers(spark, path).collect()}
    assert approx.keys() == exact.keys()
    for course, n in exact.items():
        assert abs(approx[course] - n) <= 0.05 * n
