"""Reports on viewers over time and over courses, against SQL and plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from conftest import assert_same_rows, check_against_sql, data_dir, odd_dir, rows_of

from courselens.plans import viewers as V
from courselens.sources.tables import SCHEMAS

CASES = [
    (V.run_viewer_month_snapshots, V.VIEWER_MONTH_SNAPSHOTS_SQL),
    (V.run_viewer_retention, V.VIEWER_RETENTION_SQL),
    (V.run_courses_watched_together, V.COURSES_WATCHED_TOGETHER_SQL),
    (V.run_continue_watching, V.CONTINUE_WATCHING_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_equals_sql(spark, folder, job, sql):
    path = odd_dir() if folder == "odd" else data_dir(folder)
    check_against_sql(job(spark, path), path, sql)


def views_frame(spark, rows):
    """Made-up views (user, chapter, view time)."""
    return spark.createDataFrame([(*row, dt.datetime(2026, 7, 1), "views-0001.csv") for row in rows], SCHEMAS["chapter_views"])


def random_views(users: int, chapters: int, n: int) -> list[tuple]:
    pick = random.Random(11)
    first = dt.datetime(2024, 11, 1)
    return [
        (pick.randrange(users), pick.choice([None, *range(chapters)]), pick.choice([None, first + dt.timedelta(days=pick.randrange(500))]))
        for _ in range(n)
    ] * 2


def test_snapshots_follow_a_plain_loop(spark):
    rows = random_views(40, 30, 200)
    views = {row for row in rows if None not in row}
    months = {(user, time.year * 12 + time.month - 1) for user, _, time in views}
    latest = max(month for _, month in months)
    counts = Counter((user, time.year * 12 + time.month - 1) for user, _, time in views)
    expected = []
    for user in {user for user, _ in months}:
        total = 0
        for month in range(min(m for u, m in months if u == user), latest + 1):
            total += counts[user, month]
            last_day = dt.date((month + 1) // 12, (month + 1) % 12 + 1, 1) - dt.timedelta(days=1)
            following = counts[user, month + 1] if month < latest else None
            expected.append((user, str(last_day), total, counts[user, month], following))
    assert_same_rows(rows_of(V.viewer_month_snapshots(views_frame(spark, rows))), expected)


@pytest.mark.parametrize("at_once", [3, 2_000])
def test_shared_courses_follow_a_plain_loop(spark, at_once):
    # Viewer 0 watches nearly every course; small slices deal them over several tasks.
    rows = random_views(25, 60, 250) + [(0, chapter, None) for chapter in range(55)]
    chapters = [(chapter, chapter // 2) for chapter in range(58)]
    watched = {(user, chapter // 2) for user, chapter, _ in rows if chapter is not None and chapter < 58}
    viewers = Counter(course for _, course in watched)
    common = Counter(
        pair for user in range(25) for pair in combinations(sorted(course for u, course in watched if u == user), 2)
    )
    expected = [(a, b, n, round(n / (viewers[a] + viewers[b] - n), 6)) for (a, b), n in common.items()]
    catalogue = spark.createDataFrame(chapters + chapters[:5], SCHEMAS["chapters"])
    assert_same_rows(rows_of(V.courses_watched_together(views_frame(spark, rows), catalogue, at_once)), expected)


def test_no_views_give_no_rows(spark):
    views, chapters = views_frame(spark, []), spark.createDataFrame([(1, 1)], SCHEMAS["chapters"])
    assert V.viewer_month_snapshots(views).count() == V.viewer_retention(views).count() == 0
    assert V.courses_watched_together(views, chapters).count() == V.continue_watching(views, chapters).count() == 0
