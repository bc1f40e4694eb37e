"""Streaming jobs over the log and view feeds.

Each job takes a streaming DataFrame (a live feed or a replay from
:mod:`courselens.streaming.feeds`), a stable output folder holding its
checkpoint and results, and a trigger.  Re-running a job with the same
folder resumes from its checkpoint: no row is lost or counted twice.

Sinks are written so a replayed micro-batch changes nothing:

* sliding counts are kept as the counts that each batch adds, in a folder of
  its own; readers add them up, and no state is held between batches;
* rankings need the counts so far of the windows that a batch touches, which
  are stored by day;
* complete-mode results are a new version of the whole table each trigger;
* append-mode rows go through Spark's file sink, whose commit log makes
  output exactly-once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from courselens.functions.parsing import parse_datetime
from courselens.plans.engagement import chapter_catalogue
from courselens.plans.logs import LEVELS, normalised_level
from courselens.session import job_dir
from courselens.sources.tables import read_table
from courselens.streaming.feeds import decoded, table_feed
from courselens.streaming.outputs import (
    complete_batches,
    latest_version,
    numbered_folders,
    read_folders,
    write_batches,
    write_versions,
)
from courselens.streaming.windows import rank_within_windows, windowed_counts

# Settings a stateful query keeps for its whole life (they are recorded in its
# checkpoint at first start): state held in RocksDB off the JVM heap, so large
# window state spills to local disk instead of exhausting executor memory,
# with changelog checkpoints so each micro-batch uploads only the keys it
# changed, and without the running row count that costs a read per write.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Number of state partitions for a new query; by default one per core of the
# cluster (Spark's default parallelism), so state spreads over every executor.
STATE_PARTITIONS_CONF = "spark.courselens.streaming.statePartitions"


def state_partitions(spark: SparkSession) -> int:
    """State partitions for a new stateful query: the setting above, else the cluster's cores."""
    configured = spark.conf.get(STATE_PARTITIONS_CONF, None)
    return int(configured) if configured else max(1, spark.sparkContext.defaultParallelism)


# Triggers for live feeds: the log feed is counted every 2 seconds and the view
# feed every 3 seconds.  Replays of exported tables default to processing
# everything available and stopping.
LOG_FEED_TRIGGER = {"processingTime": "2 seconds"}
VIEW_FEED_TRIGGER = {"processingTime": "3 seconds"}
REPLAY_TRIGGER = {"availableNow": True}


def _run(writer, trigger: dict | None, spark: SparkSession | None = None):
    """Start a query with the state settings and, for a one-off trigger, wait for it."""
    trigger = trigger or REPLAY_TRIGGER
    if spark is None:
        query = writer.trigger(**trigger).start()
    else:
        # A streaming query copies the session conf when it starts, so the
        # session's own settings are restored right after.
        conf = {**STATE_CONF, "spark.sql.shuffle.partitions": str(state_partitions(spark))}
        previous = {key: spark.conf.get(key, None) for key in conf}
        for key, value in conf.items():
            spark.conf.set(key, value)
        try:
            query = writer.trigger(**trigger).start()
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A job's output table, or an empty one when the feed has delivered nothing yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def preview_each_batch(
    result: DataFrame,
    output_mode: str = "update",
    rows: int = 10,
    trigger: dict | None = None,
    checkpoint: str | None = None,
):
    """Print the first ``rows`` rows of every micro-batch's result to the console.

    For watching a feed by eye; returns the running query (already finished
    for a one-off trigger).
    """
    writer = (
        result.writeStream.outputMode(output_mode)
        .format("console")
        .option("numRows", rows)
        .option("truncate", False)
    )
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return _run(writer, trigger, result.sparkSession)


# --------------------------------------------------------------------------
# Log feed


@dataclass(frozen=True)
class SlidingCounts:
    """Rows per ``keys`` in windows of ``length`` seconds every ``slide`` seconds, as a job stores them.

    What is stored are counts per pane, a stretch of one slide: each batch
    writes those of its own rows.  A window's count is the sum over its panes
    and over all batches, so late rows count and a batch costs what it brings,
    whatever the age of the stream.
    """

    keys: tuple[str, ...]
    length: int
    slide: int
    name: str = "count"

    def run(self, rows: DataFrame, time_col: str, out_dir: str, trigger: dict | None = None) -> DataFrame:
        """Count the stream ``rows`` into ``out_dir``; return the counts so far."""
        sink = write_batches(f"{out_dir}/panes")

        def write(batch: DataFrame, batch_id: int) -> None:
            sink(self._panes(batch, time_col), batch_id)

        _run(rows.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(write), trigger)
        return self.windows(self.panes(rows.sparkSession, out_dir, self._panes(rows, time_col).schema))

    def _panes(self, rows: DataFrame, time_col: str) -> DataFrame:
        pane = F.window(time_col, f"{self.slide} seconds").start.alias("pane")
        return rows.groupBy(pane, *self.keys).agg(F.count("*").alias(self.name))

    def panes(self, spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
        """The stored counts (pane, keys..., count), which add up."""
        covered = complete_batches(spark, f"{out_dir}/snapshots", "upto")[-1:]
        later = [n for n in complete_batches(spark, f"{out_dir}/panes") if not covered or n > covered[0]]
        paths = [f"{out_dir}/snapshots/upto={n}" for n in covered] + [f"{out_dir}/panes/batch_id={n}" for n in later]
        return read_folders(spark, paths, schema)

    def compact(self, spark: SparkSession, out_dir: str, schema: StructType) -> int | None:
        """Add up the batches so far in one snapshot, from which later reads start; return the last batch in it.

        Nothing is removed; batches that a snapshot covers are no longer read.
        """
        batches = complete_batches(spark, f"{out_dir}/panes")
        if not batches:
            return None
        if batches[-1:] != complete_batches(spark, f"{out_dir}/snapshots", "upto")[-1:]:
            total = self.panes(spark, out_dir, schema).groupBy("pane", *self.keys).agg(F.sum(self.name).alias(self.name))
            # Written over what an earlier attempt left half-done.
            total.write.mode("overwrite").parquet(f"{out_dir}/snapshots/upto={batches[-1]}")
        return batches[-1]

    def windows(self, panes: DataFrame) -> DataFrame:
        """(window_start, window_end, keys..., count) from stored counts."""
        length, slide = (F.make_dt_interval(secs=F.lit(seconds)) for seconds in (self.length, self.slide))
        starts = F.sequence(F.col("pane") - length + slide, "pane", slide)
        return (
            panes.select(F.explode(starts).alias("window_start"), *self.keys, self.name)
            .groupBy("window_start", *self.keys)
            .agg(F.sum(self.name).alias(self.name))
            .select(
                "window_start",
                (F.col("window_start") + length).alias("window_end"),
                *self.keys,
                self.name,
            )
        )


LEVEL_COUNTS = SlidingCounts(("level",), length=40, slide=2)
COURSE_VIEWS = SlidingCounts(("course_id",), length=6, slide=3, name="views")


def level_counts_sliding(logs: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Lines per level (as written) over 40 s of arrival time, every 2 s; late rows still count."""
    return LEVEL_COUNTS.run(logs, "received_at", out_dir, trigger)


def level_counts_watermarked(
    logs: DataFrame, out_dir: str, lateness: str = "10 minutes", trigger: dict | None = None
) -> DataFrame:
    """Per-minute counts of valid lines by normalised level on log time.

    A window is written once the watermark (latest log time seen minus
    ``lateness``) passes its end; rows for windows already written are
    dropped.  State stays bounded by the lateness allowance.
    """
    spark = logs.sparkSession
    level = normalised_level(F.col("level"))
    typed = logs.select(
        level.alias("level"), parse_datetime(F.col("datetime")).cast("timestamp").alias("logged_at")
    ).where(level.isin(*LEVELS) & F.col("logged_at").isNotNull())
    counts = windowed_counts(typed.withWatermark("logged_at", lateness), "logged_at", "1 minute", ["level"])
    out = counts.select(
        F.col("window_start").cast("timestamp_ntz").alias("window_start"),
        F.col("window_end").cast("timestamp_ntz").alias("window_end"),
        "level",
        "count",
    )
    _run(
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .option("path", f"{out_dir}/windows"),
        trigger,
        spark,
    )
    return read_output(spark, f"{out_dir}/windows", out.schema)


# --------------------------------------------------------------------------
# View feed


def views_with_course(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Views of known chapters with their course id (stream-static broadcast join)."""
    known = views.where(F.col("chapter_id").isNotNull())
    return known.join(chapter_catalogue(chapters), "chapter_id")


def course_views_sliding(
    views: DataFrame, chapters: DataFrame, out_dir: str, trigger: dict | None = None
) -> DataFrame:
    """Views per course over 6 s of arrival time, every 3 s; unknown chapters dropped."""
    return COURSE_VIEWS.run(views_with_course(views, chapters), "received_at", out_dir, trigger)


def _add_to_days(counts: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Add a batch's counts (window_start, window_end, course_id, views) to those stored by day; return these days' sums.

    A day's counts are written anew with each batch that touches the day, and
    read from the last batch before.  Other days are neither listed nor read.
    """
    spark = counts.sparkSession
    counts = counts.withColumn("day", F.to_date("window_start"))
    # One row per day touched by this micro-batch.
    days = sorted(r.day for r in counts.select("day").distinct().collect())
    earlier = []
    for day in days:
        before = [n for n in numbered_folders(spark, f"{path}/day={day}") if n < batch_id]
        earlier += [f"{path}/day={day}/batch_id={n}" for n in before[-1:]]
    keys = ["window_start", "window_end", "course_id"]
    stored = counts.select(*keys, "views")
    total = stored.union(read_folders(spark, earlier, stored.schema)).groupBy(*keys).agg(F.sum("views").alias("views"))
    (
        total.withColumns({"day": F.to_date("window_start"), "batch_id": F.lit(batch_id)})
        .hint("rebalance", F.col("day"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "batch_id")
        .parquet(path)
    )
    return read_folders(spark, [f"{path}/day={day}/batch_id={batch_id}" for day in days], stored.schema)


def course_top_k(
    views: DataFrame, chapters: DataFrame, out_dir: str, k: int = 10, trigger: dict | None = None
) -> DataFrame:
    """The ``k`` most viewed courses of each sliding 6 s window, re-ranked as counts change.

    A batch re-ranks only the windows that it touches, from the stored counts
    of their days, so a trigger costs the same however old the stream.
    Rankings are written per batch; the final ranking of a window is the one
    from the latest batch that touched it.
    """
    spark = views.sparkSession
    known = views_with_course(views, chapters)
    sink = write_batches(f"{out_dir}/ranking")

    def counted(rows: DataFrame) -> DataFrame:
        return windowed_counts(rows, "received_at", "6 seconds", ["course_id"], slide="3 seconds", count_name="views")

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = counted(batch).persist()
        try:
            current = _add_to_days(counts, f"{out_dir}/counts", batch_id)
            touched = current.join(counts.select("window_start").distinct(), "window_start", "left_semi")
            ranked = rank_within_windows(touched, "views", "course_id", k)
            sink(ranked.select("window_start", "window_end", "rank", "course_id", "views"), batch_id)
        finally:
            counts.unpersist()

    _run(known.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(write), trigger)
    columns = counted(known).schema
    schema = StructType(
        [columns[c] for c in ("window_start", "window_end")]
        + [StructField("rank", IntegerType())]
        + [columns[c] for c in ("course_id", "views")]
        + [StructField("batch_id", LongType())]
    )
    return latest_rankings(read_output(spark, f"{out_dir}/ranking", schema))


def latest_rankings(rankings: DataFrame) -> DataFrame:
    """Each window's ranking rows from the latest batch that ranked it."""
    latest = rankings.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
    return rankings.join(latest, ["window_start", "batch_id"]).select(
        "window_start", "window_end", "rank", "course_id", "views"
    )


# The tumbling-window count in Spark SQL over a temporary view of the named
# view feed (a streaming view works like a table in SQL).
TUMBLING_VIEWS_SPARK_SQL = """
SELECT w.start AS window_start, w.end AS window_end, course_name, views
FROM (
  SELECT window(received_at, '30 seconds') AS w, course_name, count(*) AS views
  FROM {view}
  GROUP BY window(received_at, '30 seconds'), course_name)
"""


def course_views_tumbling(
    views: DataFrame,
    chapters: DataFrame,
    courses: DataFrame,
    out_dir: str,
    trigger: dict | None = None,
    sql_view: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Views per course title in 30 s tumbling windows; the whole table re-emitted each trigger.

    Views whose chapter or course is unknown count under a NULL name.  With
    ``sql_view`` the named feed is registered under that name and counted by
    :data:`TUMBLING_VIEWS_SPARK_SQL` instead of DataFrame calls.

    Without a watermark every late view still counts and state grows with the
    feed's history.  Passing ``lateness`` (such as ``"10 minutes"``) bounds the
    state instead: each window is written once, when arrival time has moved
    ``lateness`` past its end, and views arriving later are dropped.
    """
    spark = views.sparkSession
    named = enrich_views(views, chapters, courses).withColumnRenamed("title", "course_name")
    if lateness:
        return _tumbling_with_watermark(named, out_dir, lateness, trigger)
    if sql_view:
        named.createOrReplaceTempView(sql_view)
        counts = spark.sql(TUMBLING_VIEWS_SPARK_SQL.format(view=sql_view))
    else:
        counts = windowed_counts(named, "received_at", "30 seconds", ["course_name"], count_name="views")
    _run(
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(write_versions(f"{out_dir}/result")),
        trigger,
        spark,
    )
    return latest_version(spark, f"{out_dir}/result", counts.schema)


def _tumbling_with_watermark(named: DataFrame, out_dir: str, lateness: str, trigger: dict | None) -> DataFrame:
    spark = named.sparkSession
    # Watermarks need a zoned timestamp; the session zone only relabels the wall clock.
    timed = named.withColumn("arrived", F.col("received_at").cast("timestamp")).withWatermark("arrived", lateness)
    counts = windowed_counts(timed, "arrived", "30 seconds", ["course_name"], count_name="views").select(
        F.col("window_start").cast("timestamp_ntz").alias("window_start"),
        F.col("window_end").cast("timestamp_ntz").alias("window_end"),
        "course_name",
        "views",
    )
    _run(
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .option("path", f"{out_dir}/windows"),
        trigger,
        spark,
    )
    return read_output(spark, f"{out_dir}/windows", counts.schema)


def enrich_views(views: DataFrame, chapters: DataFrame, courses: DataFrame) -> DataFrame:
    """Every view with its course id and title (NULL when unknown); never multiplies rows."""
    catalogue = chapter_catalogue(chapters)
    titles = courses.select("course_id", "title").dropDuplicates(["course_id"])
    return (
        views.select("user_id", "chapter_id", "viewed_at", "received_at")
        .join(catalogue, "chapter_id", "left")
        .join(titles, "course_id", "left")
        .select("user_id", "chapter_id", "viewed_at", "received_at", "course_id", "title")
    )


def view_enrich(
    views: DataFrame, chapters: DataFrame, courses: DataFrame, out_dir: str, trigger: dict | None = None
) -> DataFrame:
    """Append every enriched view to a Parquet table, exactly once across restarts."""
    spark = views.sparkSession
    enriched = enrich_views(views, chapters, courses)
    _run(
        enriched.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .option("path", f"{out_dir}/views"),
        trigger,
        spark,
    )
    return read_output(spark, f"{out_dir}/views", enriched.schema)


def view_messages(messages: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Append the course name of every message (value binary, timestamp) to a Parquet table, exactly once across restarts."""
    named = decoded(messages, "course_name")
    _run(
        named.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .option("path", f"{out_dir}/messages"),
        trigger,
    )
    return read_output(messages.sparkSession, f"{out_dir}/messages", named.schema)


# --------------------------------------------------------------------------
# Jobs over a data folder: the exported tables replayed as feeds.


def run_stream_level_counts_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_counts_sliding(table_feed(spark, data_dir, "server_logs"), job_dir(spark, "level_counts_sliding"))


def run_stream_level_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_counts_watermarked(
        table_feed(spark, data_dir, "server_logs"), job_dir(spark, "level_counts_watermarked")
    )


def run_stream_course_views_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_views_sliding(
        table_feed(spark, data_dir, "chapter_views"),
        read_table(spark, data_dir, "chapters"),
        job_dir(spark, "course_views_sliding"),
    )


def run_stream_course_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_top_k(
        table_feed(spark, data_dir, "chapter_views"),
        read_table(spark, data_dir, "chapters"),
        job_dir(spark, "course_top_k"),
    )


def run_stream_course_views_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_views_tumbling(
        table_feed(spark, data_dir, "chapter_views"),
        read_table(spark, data_dir, "chapters"),
        read_table(spark, data_dir, "courses"),
        job_dir(spark, "course_views_tumbling"),
    )


def run_stream_view_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    return view_enrich(
        table_feed(spark, data_dir, "chapter_views"),
        read_table(spark, data_dir, "chapters"),
        read_table(spark, data_dir, "courses"),
        job_dir(spark, "view_enrich"),
    )


# --------------------------------------------------------------------------
# The final results in plain SQL over the exported tables (the batch
# computation every stream must converge to).

STREAM_LEVEL_COUNTS_SLIDING_SQL = """
WITH s AS (
  SELECT level, epoch_us(received_at) AS t FROM server_logs),
w AS (
  SELECT level, (t // 2000000 - k) * 2000000 AS ws
  FROM s, range(0, 20) r(k))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 40000000) AS window_end,
       level, count(*) AS count
FROM w GROUP BY ws, level
"""

_COURSE_VIEWS = """
WITH catalogue AS (SELECT DISTINCT chapter_id, course_id FROM chapters),
v AS (
  SELECT c.course_id, epoch_us(v.received_at) AS t
  FROM chapter_views v JOIN catalogue c ON v.chapter_id = c.chapter_id),
w AS (SELECT course_id, (t // 3000000 - k) * 3000000 AS ws FROM v, range(0, 2) r(k)),
counts AS (
  SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 6000000) AS window_end,
         course_id, count(*) AS views
  FROM w GROUP BY ws, course_id)
"""

STREAM_COURSE_VIEWS_SLIDING_SQL = _COURSE_VIEWS + "SELECT * FROM counts"

STREAM_COURSE_TOP_K_SQL = _COURSE_VIEWS + """
SELECT window_start, window_end, rank, course_id, views FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY views DESC, course_id)
                 AS INTEGER) AS rank
  FROM counts)
WHERE rank <= 10
"""

STREAM_COURSE_VIEWS_TUMBLING_SQL = """
WITH catalogue AS (SELECT DISTINCT chapter_id, course_id FROM chapters),
named AS (
  SELECT t.title AS course_name, epoch_us(v.received_at) // 30000000 * 30000000 AS ws
  FROM chapter_views v
  LEFT JOIN catalogue c ON v.chapter_id = c.chapter_id
  LEFT JOIN courses t ON c.course_id = t.course_id)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 30000000) AS window_end,
       course_name, count(*) AS views
FROM named GROUP BY ws, course_name
"""

STREAM_VIEW_ENRICH_SQL = """
WITH catalogue AS (SELECT DISTINCT chapter_id, course_id FROM chapters)
SELECT v.user_id, v.chapter_id, v.viewed_at, v.received_at, c.course_id, t.title
FROM chapter_views v
LEFT JOIN catalogue c ON v.chapter_id = c.chapter_id
LEFT JOIN courses t ON c.course_id = t.course_id
"""
