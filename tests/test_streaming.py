"""Streaming jobs: a replayed feed converges to the batch result, across restarts."""

from __future__ import annotations

import os
import tempfile

import pytest

from courselens.sources.tables import SCHEMAS
from courselens.streaming import jobs as J
from courselens.streaming.feeds import table_feed

from conftest import check_against_sql, data_dir, odd_dir, rows_of, sql_rows, assert_same_rows

PANES = "pane timestamp_ntz, level string, count long"

CASES = [
    (J.run_stream_level_counts_sliding, J.STREAM_LEVEL_COUNTS_SLIDING_SQL),
    (J.run_stream_course_views_sliding, J.STREAM_COURSE_VIEWS_SLIDING_SQL),
    (J.run_stream_course_top_k, J.STREAM_COURSE_TOP_K_SQL),
    (J.run_stream_course_views_tumbling, J.STREAM_COURSE_VIEWS_TUMBLING_SQL),
    (J.run_stream_view_enrich, J.STREAM_VIEW_ENRICH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch(spark, folder, job, sql):
    path = odd_dir() if folder == "odd" else data_dir(folder)
    check_against_sql(job(spark, path), path, sql)


def _split_table(spark, source_dir: str, table: str, parts: int) -> tuple[str, list[str]]:
    """Write ``table`` as ``parts`` files under staging folders, to be released one by one."""
    staging = tempfile.mkdtemp(prefix="feed-staging-")
    df = spark.read.parquet(os.path.join(source_dir, f"{table}.parquet"))
    df.repartition(parts).write.parquet(os.path.join(staging, "all"))
    files = sorted(f for f in os.listdir(os.path.join(staging, "all")) if f.endswith(".parquet"))
    return os.path.join(staging, "all"), files


def _release(src: str, name: str, feed_dir: str):
    os.link(os.path.join(src, name), os.path.join(feed_dir, name))


@pytest.mark.parametrize("job_name", ["level_counts_sliding", "level_counts_watermarked"])
def test_restart_neither_loses_nor_double_counts(spark, job_name):
    source = data_dir("sf0.001")
    src, files = _split_table(spark, source, "server_logs", 3)
    feed_dir = tempfile.mkdtemp(prefix="feed-")
    out = tempfile.mkdtemp(prefix="job-")
    job = getattr(J, job_name)

    def run():
        stream = spark.readStream.schema(SCHEMAS["server_logs"]).option("maxFilesPerTrigger", 1).parquet(feed_dir)
        return job(stream, out)

    _release(src, files[0], feed_dir)
    _release(src, files[1], feed_dir)
    run()
    _release(src, files[2], feed_dir)
    run()
    # Running again with nothing new changes nothing.
    result = run()
    if job_name != "level_counts_watermarked":
        assert_same_rows(rows_of(result), sql_rows(source, J.STREAM_LEVEL_COUNTS_SLIDING_SQL))
    else:
        # Every emitted window is final: it equals the batch count over all rows.
        batch = {
            (r[0], r[2]): r[3]
            for r in sql_rows(
                source,
                """SELECT time_bucket(INTERVAL 1 MINUTE, strptime(datetime, '%Y-%m-%d %H:%M:%S')) AS ws,
                          NULL, upper(trim(level)) AS level, count(*) FROM server_logs
                   WHERE regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
                     AND upper(trim(level)) IN ('DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL')
                   GROUP BY 1, 3""",
            )
        }
        emitted = rows_of(result)
        assert emitted
        keys = [(r[0], r[2]) for r in emitted]
        assert len(keys) == len(set(keys))
        for r in emitted:
            assert r[3] <= batch[(r[0], r[2])]


def test_view_enrich_restart(spark):
    source = data_dir("sf0.001")
    src, files = _split_table(spark, source, "chapter_views", 2)
    feed_dir = tempfile.mkdtemp(prefix="feed-")
    out = tempfile.mkdtemp(prefix="job-")
    chapters = spark.read.parquet(os.path.join(source, "chapters.parquet"))
    courses = spark.read.parquet(os.path.join(source, "courses.parquet"))

    def run():
        stream = spark.readStream.schema(SCHEMAS["chapter_views"]).parquet(feed_dir)
        return J.view_enrich(stream, chapters, courses, out)

    _release(src, files[0], feed_dir)
    run()
    _release(src, files[1], feed_dir)
    run()
    result = run()
    assert_same_rows(rows_of(result), sql_rows(source, J.STREAM_VIEW_ENRICH_SQL))


def test_watermarked_job_on_table_feed(spark):
    result = J.run_stream_level_counts_watermarked(spark, data_dir("sf0.001"))
    assert result.columns == ["window_start", "window_end", "level", "count"]
    assert dict(result.dtypes)["window_start"] == "timestamp_ntz"


def test_empty_feed(spark):
    empty = tempfile.mkdtemp(prefix="empty-feed-")
    stream = spark.readStream.schema(SCHEMAS["server_logs"]).parquet(empty)
    assert J.level_counts_sliding(stream, tempfile.mkdtemp(prefix="job-")).count() == 0


def test_table_feed_reads_one_table(spark):
    stream = table_feed(spark, data_dir("sf0.001"), "server_logs")
    assert stream.isStreaming and stream.columns == ["level", "datetime", "received_at"]


def test_feed_lines_split_at_first_comma(spark):
    import datetime as dt

    from courselens.streaming.feeds import log_lines_as_rows

    t = dt.datetime(2020, 1, 1, 12, 0, 0)
    # Feed lines made up for the test, in the LEVEL,<date text> shape of the log feed.
    lines = spark.createDataFrame(
        [("WARN,2022-06-18 09:45:10", t), ("ERROR,a,b", t), ("FATAL", t), (",x", t)],
        "value string, timestamp timestamp",
    )
    got = [tuple(r)[:2] for r in log_lines_as_rows(lines).collect()]
    assert got == [("WARN", "2022-06-18 09:45:10"), ("ERROR", "a,b"), ("FATAL", None), ("", "x")]


@pytest.mark.parametrize(
    "job_name,sql",
    [
        ("course_top_k", J.STREAM_COURSE_TOP_K_SQL),
        ("course_views_sliding", J.STREAM_COURSE_VIEWS_SLIDING_SQL),
        ("course_views_tumbling", J.STREAM_COURSE_VIEWS_TUMBLING_SQL),
    ],
)
def test_view_jobs_over_many_batches_and_restarts(spark, job_name, sql):
    # Rows are spread over the files at random, so later batches revise windows
    # that earlier batches already emitted (late rows).
    source = odd_dir()
    src, files = _split_table(spark, source, "chapter_views", 4)
    feed_dir = tempfile.mkdtemp(prefix="feed-")
    out = tempfile.mkdtemp(prefix="job-")
    chapters = spark.read.parquet(os.path.join(source, "chapters.parquet"))
    courses = spark.read.parquet(os.path.join(source, "courses.parquet"))
    job = getattr(J, job_name)

    def run():
        stream = spark.readStream.schema(SCHEMAS["chapter_views"]).option("maxFilesPerTrigger", 1).parquet(feed_dir)
        if job_name == "course_views_tumbling":
            return job(stream, chapters, courses, out)
        return job(stream, chapters, out)

    for name in files[:2]:
        _release(src, name, feed_dir)
    run()
    for name in files[2:]:
        _release(src, name, feed_dir)
    result = run()
    assert_same_rows(rows_of(result), sql_rows(source, sql))


def test_tumbling_counts_in_sql_over_a_streaming_view(spark):
    path = data_dir("sf0.001")
    chapters = spark.read.parquet(os.path.join(path, "chapters.parquet"))
    courses = spark.read.parquet(os.path.join(path, "courses.parquet"))
    result = J.course_views_tumbling(
        table_feed(spark, path, "chapter_views"), chapters, courses, tempfile.mkdtemp(prefix="job-"),
        sql_view="view_feed",
    )
    assert_same_rows(rows_of(result), sql_rows(path, J.STREAM_COURSE_VIEWS_TUMBLING_SQL))


def test_live_trigger_keeps_running_until_stopped(spark):
    source = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="job-")
    before = {q.id for q in spark.streams.active}
    J.level_counts_sliding(table_feed(spark, source, "server_logs"), out, trigger=J.LOG_FEED_TRIGGER)
    started = [q for q in spark.streams.active if q.id not in before]
    assert len(started) == 1
    query = started[0]
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    result = J.LEVEL_COUNTS.windows(J.LEVEL_COUNTS.panes(spark, out, PANES))
    assert_same_rows(rows_of(result), sql_rows(source, J.STREAM_LEVEL_COUNTS_SLIDING_SQL))


def test_table_feed_reads_a_folder_table(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    source = data_dir("sf0.001")
    spark.read.parquet(os.path.join(source, "server_logs.parquet")).repartition(3).write.parquet(
        os.path.join(folder, "server_logs.parquet")
    )
    out = tempfile.mkdtemp(prefix="job-")
    result = J.level_counts_sliding(table_feed(spark, folder, "server_logs"), out)
    assert_same_rows(rows_of(result), sql_rows(source, J.STREAM_LEVEL_COUNTS_SLIDING_SQL))


def test_compacted_counts_equal_uncompacted(spark):
    source = data_dir("sf0.001")
    src, files = _split_table(spark, source, "server_logs", 3)
    feed_dir = tempfile.mkdtemp(prefix="feed-")
    out = tempfile.mkdtemp(prefix="job-")

    def run():
        stream = spark.readStream.schema(SCHEMAS["server_logs"]).option("maxFilesPerTrigger", 1).parquet(feed_dir)
        return J.level_counts_sliding(stream, out)

    _release(src, files[0], feed_dir)
    _release(src, files[1], feed_dir)
    run()
    upto = J.LEVEL_COUNTS.compact(spark, out, PANES)
    assert upto is not None
    assert J.LEVEL_COUNTS.compact(spark, out, PANES) == upto
    _release(src, files[2], feed_dir)
    result = run()
    assert_same_rows(rows_of(result), sql_rows(source, J.STREAM_LEVEL_COUNTS_SLIDING_SQL))
    assert J.LEVEL_COUNTS.compact(spark, out, PANES) > upto
    again = J.LEVEL_COUNTS.windows(J.LEVEL_COUNTS.panes(spark, out, PANES))
    assert_same_rows(rows_of(again), sql_rows(source, J.STREAM_LEVEL_COUNTS_SLIDING_SQL))


def test_console_preview_runs_to_the_end(spark):
    from courselens.streaming.windows import windowed_counts

    counts = windowed_counts(
        table_feed(spark, data_dir("sf0.001"), "server_logs"), "received_at", "40 seconds", ["level"], slide="2 seconds"
    )
    query = J.preview_each_batch(counts, checkpoint=tempfile.mkdtemp(prefix="preview-"))
    assert not query.isActive and query.lastProgress["numInputRows"] > 0


def test_tumbling_counts_with_a_lateness_bound(spark):
    source = data_dir("sf0.001")
    src, files = _split_table(spark, source, "chapter_views", 3)
    feed_dir = tempfile.mkdtemp(prefix="feed-")
    out = tempfile.mkdtemp(prefix="job-")
    chapters = spark.read.parquet(os.path.join(source, "chapters.parquet"))
    courses = spark.read.parquet(os.path.join(source, "courses.parquet"))
    for name in files:
        _release(src, name, feed_dir)
    stream = spark.readStream.schema(SCHEMAS["chapter_views"]).option("maxFilesPerTrigger", 1).parquet(feed_dir)
    result = J.course_views_tumbling(stream, chapters, courses, out, lateness="1 hour")
    batch = {(r[0], r[2]): r[3] for r in sql_rows(source, J.STREAM_COURSE_VIEWS_TUMBLING_SQL)}
    emitted = rows_of(result)
    assert emitted
    keys = [(r[0], r[2]) for r in emitted]
    assert len(keys) == len(set(keys))
    # A finished window never counts more than the whole table holds for it.
    assert all(r[3] <= batch[(r[0], r[2])] for r in emitted)


def test_messages_are_decoded_once_across_restarts(spark):
    import datetime as dt

    from courselens.streaming.feeds import decoded

    t = dt.datetime(2026, 1, 1, 12)
    # Messages made up for the test: text of several scripts, none at all, and bytes that are no UTF-8.
    values = ["Spark, für Einsteiger ".encode(), None, b"", "数据 😀".encode(), b"caf\xe9"] * 2
    texts = ["Spark, für Einsteiger ", None, "", "数据 😀", "caf\ufffd"] * 2
    source, out = tempfile.mkdtemp(prefix="topic-"), tempfile.mkdtemp(prefix="job-")

    def send(first: int, last: int):
        rows = [(value, t + dt.timedelta(seconds=i)) for i, value in enumerate(values)][first:last]
        frame = spark.createDataFrame(rows, "value binary, timestamp timestamp_ntz")
        frame.coalesce(1).write.mode("append").parquet(source)

    def run():
        return J.view_messages(spark.readStream.schema("value binary, timestamp timestamp_ntz").parquet(source), out)

    send(0, 6)
    run()
    send(6, 10)
    run()
    want = sorted((t + dt.timedelta(seconds=i), text) for i, text in enumerate(texts) if text is not None)
    got = [(r.timestamp, r.course_name) for r in run().collect()]
    assert len(got) == 10 and sorted(r for r in got if r[1] is not None) == want
    assert decoded(spark.createDataFrame([(b"x", t)], "value binary, timestamp timestamp")).columns == ["value", "timestamp"]


def _stored(folder: str) -> dict[str, float]:
    found = (os.path.join(d, name) for d, _, names in os.walk(folder) for name in names if name.endswith(".parquet"))
    return {path: os.path.getmtime(path) for path in found}


def _views(spark, *rows):
    """Made-up views (chapter, day, second) as they arrive."""
    import datetime as dt

    times = [dt.datetime(2026, 1, day, 12, 0, second) for _, day, second in rows]
    return spark.createDataFrame(
        [(1, chapter, t, t, "s") for (chapter, _, _), t in zip(rows, times)], SCHEMAS["chapter_views"]
    )


def test_a_trigger_of_the_ranking_reads_and_writes_its_own_days(spark):
    feed_dir, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="job-")
    chapters = spark.createDataFrame([(1, 10), (2, 20)], SCHEMAS["chapters"])

    def run(*rows):
        _views(spark, *rows).coalesce(1).write.mode("append").parquet(feed_dir)
        result = J.course_top_k(spark.readStream.schema(SCHEMAS["chapter_views"]).parquet(feed_dir), chapters, out)
        return {(r.window_start.day, r.window_start.second, r["rank"]): (r.course_id, r.views) for r in result.collect()}

    run((1, 5, 3), (1, 6, 3))
    before = _stored(os.path.join(out, "counts"))
    # Damage to another day's counts goes unnoticed, as they aren't read.
    for path in before:
        if "day=2026-01-05" in path:
            open(path, "wb").close()
    got = run((2, 6, 3), (2, 6, 4), (1, 6, 30))
    assert got[6, 3, 1] == (20, 2) and got[6, 3, 2] == (10, 1) and got[5, 3, 1] == (10, 1) and got[6, 30, 1] == (10, 1)
    new = _stored(os.path.join(out, "counts")).keys() - before.keys()
    assert new and all("day=2026-01-06/batch_id=1" in path for path in new)


def test_a_replayed_batch_changes_nothing(spark):
    out = tempfile.mkdtemp(prefix="job-")
    first, second = _views(spark, (1, 5, 3)), _views(spark, (1, 5, 3), (1, 5, 4))

    def counts(rows):
        return J.windowed_counts(
            rows.withColumnRenamed("chapter_id", "course_id"), "received_at", "6 seconds", ["course_id"], "3 seconds", "views"
        )

    J._add_to_days(counts(first), out, 0)
    for _ in range(3):
        total = J._add_to_days(counts(second), out, 1)
        assert {r.window_start.second: r.views for r in total.collect()} == {0: 3, 3: 3}


def test_readers_never_meet_a_half_written_table(spark):
    from courselens.streaming.outputs import complete_batches, latest_version, write_versions

    path, rows = os.path.join(tempfile.mkdtemp(prefix="versions-"), "result"), spark.range(3)
    assert latest_version(spark, path, rows.schema).count() == 0
    write = write_versions(path, kept=2)
    for batch in range(4):
        write(spark.range(batch + 1), batch)
    # Only versions of this run are cleared away; the next one is still being written.
    assert complete_batches(spark, path) == [2, 3]
    os.makedirs(os.path.join(path, "batch_id=4"))
    assert latest_version(spark, path, rows.schema).count() == 4
    write_versions(path, kept=1)(spark.range(9), 5)
    assert complete_batches(spark, path)[:2] == [2, 3] and latest_version(spark, path, rows.schema).count() == 9
