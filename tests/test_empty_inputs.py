"""Jobs over empty inputs give empty (or all-default) results instead of failing."""

from __future__ import annotations

import tempfile

from courselens.plans import engagement as E
from courselens.plans import houses as H
from courselens.plans import keywords as K
from courselens.plans import logs as L
from courselens.plans import view_loader as V
from courselens.sources.tables import SCHEMAS


def _empty(spark, table):
    return spark.createDataFrame([], SCHEMAS[table])


def test_no_views_scores_every_course_minus_one(spark):
    courses = spark.createDataFrame([(1, "B"), (2, "A")], SCHEMAS["courses"])
    chapters = spark.createDataFrame([(10, 1), (20, 2)], SCHEMAS["chapters"])
    got = [tuple(r) for r in E.course_scores(_empty(spark, "chapter_views"), chapters, courses).collect()]
    assert got == [(1, "B", -1), (2, "A", -1)]


def test_empty_subtitles(spark):
    lines, stop = _empty(spark, "subtitle_lines"), _empty(spark, "stopwords")
    assert K.top_keywords(lines, stop).count() == 0
    assert K.export_keyword_ranking(lines, stop, tempfile.mkdtemp(prefix="export-")).count() == 0


def test_few_words_give_fewer_than_ten(spark):
    lines = spark.createDataFrame([("a.srt", 1, "alpha beta beta")], SCHEMAS["subtitle_lines"])
    got = [tuple(r) for r in K.top_keywords(lines, _empty(spark, "stopwords")).collect()]
    assert got == [(1, "beta", 2), (2, "alpha", 1)]


def test_empty_logs_and_houses(spark):
    logs = _empty(spark, "server_logs")
    assert L.month_pivot(logs).count() == 0
    assert L.level_datetime_sets(logs).count() == 0
    totals = H.price_totals(_empty(spark, "house_sales")).collect()
    assert [tuple(r) for r in totals] == [(0, None)]


def test_empty_shard_load(spark):
    table = tempfile.mkdtemp(prefix="views-table-")
    V.stage_load(_empty(spark, "chapter_views"), table)
    rows = spark.createDataFrame(
        [(1, 2, None, None, "views-0001.csv")], SCHEMAS["chapter_views"]
    )
    V.stage_load(rows, table)
    assert V.quarantined_rows(spark, table).count() == 1
    assert V.publish_views(spark, table).count() == 0
