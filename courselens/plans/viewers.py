"""Viewers over time and over courses: monthly view counts, retention, shared courses, and what to watch next.

Every report starts from the raw views, in which a viewer may have any number
of rows.  Rows are first combined on the map side to what the report needs, so
a very busy viewer costs no more than their distinct months, courses or
chapters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselens.plans.engagement import chapter_catalogue, counted_views
from courselens.session import job_dir, work_root
from courselens.sources.tables import read_table

# Courses of one viewer that one task pairs with the viewer's others.
COURSES_AT_ONCE = 2_000


def month_index(time: Column) -> Column:
    """Months since the year 0, so that successive months differ by one."""
    return F.year(time) * 12 + F.month(time) - 1


def month_start(index: Column) -> Column:
    """First day of the month numbered ``index``."""
    return F.make_date(F.floor(index / 12).cast("int"), index % 12 + 1, F.lit(1))


def viewer_month_snapshots(views: DataFrame) -> DataFrame:
    """One row per viewer and month from their first view to the latest month of all: what the models learn from.

    Re-sent copies of a view count once.  ``last_month_views`` counts the views
    of the month itself, ``all_time_views`` those up to its end, and
    ``next_month_views`` those of the month after: NULL in the latest month,
    which has no outcome yet.
    """
    identity = ["user_id", "chapter_id", "viewed_at"]
    distinct = views.select(identity).dropna().distinct()
    counts = distinct.groupBy("user_id", month_index(F.col("viewed_at")).alias("month")).agg(F.count("*").alias("views"))
    latest = counts.agg(F.max("month")).scalar()
    # Only months with views pass through the window; the silent ones after each are filled in from it.
    by_month = Window.partitionBy("user_id").orderBy("month")
    filled = counts.select(
        "user_id",
        "month",
        "views",
        F.sum("views").over(by_month).alias("all_time_views"),
        F.lead("month").over(by_month).alias("next_active"),
        F.lead("views").over(by_month).alias("next_views"),
    ).withColumn("latest", latest)
    until = F.coalesce(F.col("next_active") - 1, F.col("latest"))
    shown = filled.withColumn("shown", F.explode(F.sequence("month", until)))
    return shown.select(
        F.col("user_id").alias("customer_id"),
        F.date_format(F.last_day(month_start(F.col("shown"))), "yyyy-MM-dd").alias("observation_date"),
        "all_time_views",
        F.when(F.col("shown") == F.col("month"), F.col("views")).otherwise(0).alias("last_month_views"),
        F.when(F.col("shown") + 1 == F.col("next_active"), F.col("next_views"))
        .when(F.col("shown") < F.col("latest"), 0)
        .alias("next_month_views"),
    )


def viewer_retention(views: DataFrame) -> DataFrame:
    """Of the viewers who started in each month, how many watched again in every later month.

    Months in which none of them came back have a row too, with ``active`` 0.
    """
    month = month_index(F.col("viewed_at"))
    seen = views.where("viewed_at is not null").groupBy("user_id").agg(F.collect_set(month).alias("months"))
    cohorts = seen.select(F.array_min("months").alias("start"), F.explode("months").alias("month"))
    active = cohorts.groupBy("start", "month").agg(F.count("*").alias("active"))
    # From here on there is one row per pair of months.
    size = active.where("start = month").select("start", F.col("active").alias("viewers"))
    latest = active.agg(F.max("month")).scalar()
    calendar = size.withColumn("latest", latest).withColumn("month", F.explode(F.sequence("start", "latest")))
    return calendar.join(active, ["start", "month"], "left").select(
        F.date_format(month_start(F.col("start")), "yyyy-MM").alias("start_month"),
        F.date_format(month_start(F.col("month")), "yyyy-MM").alias("month"),
        "viewers",
        F.coalesce("active", F.lit(0)).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("viewers")).alias("retention"),
    )


def courses_watched_together(views: DataFrame, chapters: DataFrame, at_once: int = COURSES_AT_ONCE) -> DataFrame:
    """Per pair of courses with a common viewer: the number of them, and their share of the viewers of either.

    Pairs are counted within each viewer's courses and added up before they are
    shuffled.  A viewer of more than ``at_once`` courses is dealt over several
    tasks, each of which pairs some of the courses with all.
    """
    work_root(views.sparkSession)  # checkpoints go to the shared work folder
    watched = counted_views(views, chapter_catalogue(chapters)).where("user_id is not null")
    watched = watched.select("user_id", "course_id").distinct().checkpoint()
    busy = watched.groupBy("user_id").agg(F.count("*").alias("courses")).where(F.col("courses") > at_once)
    slices = F.coalesce(F.ceil(F.col("courses") / at_once).cast("int"), F.lit(1))
    dealt = watched.join(busy, "user_id", "left").select("user_id", "course_id", slices.alias("slices"))
    some = dealt.select("user_id", F.pmod(F.hash("course_id"), "slices").alias("slice"), F.col("course_id").alias("course_a"))
    all_ = dealt.select(
        "user_id", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("course_id").alias("course_b")
    )
    pairs = some.join(all_, ["user_id", "slice"]).where("course_a < course_b")
    common = pairs.groupBy("course_a", "course_b").agg(F.count("*").alias("common_viewers"))
    viewers = watched.groupBy("course_id").agg(F.count("*").alias("viewers"))
    for end in ("a", "b"):
        common = common.join(viewers.select(F.col("course_id").alias(f"course_{end}"), F.col("viewers").alias(end)), f"course_{end}")
    either = F.col("a") + F.col("b") - F.col("common_viewers")
    return common.select("course_a", "course_b", "common_viewers", (F.col("common_viewers") / either).alias("similarity"))


def continue_watching(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per viewer, the courses they began but haven't finished, latest first, with the first chapter they haven't seen."""
    catalogue = chapter_catalogue(chapters)
    courses = catalogue.groupBy("course_id").agg(F.collect_set("chapter_id").alias("chapters"))
    begun = counted_views(views, catalogue).groupBy("user_id", "course_id").agg(
        F.collect_set("chapter_id").alias("seen"), F.max("viewed_at").alias("last_viewed_at")
    )
    left = begun.join(courses, "course_id").withColumn("left", F.array_except("chapters", "seen")).where(F.size("left") > 0)
    latest_first = Window.partitionBy("user_id").orderBy(F.desc_nulls_last("last_viewed_at"), "course_id")
    return left.select(
        "user_id",
        F.row_number().over(latest_first).alias("rank"),
        "course_id",
        F.array_min("left").alias("next_chapter_id"),
        F.size("left").cast("long").alias("chapters_left"),
        "last_viewed_at",
    )


# --------------------------------------------------------------------------
# Jobs over a data folder


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chapter_views")


def run_viewer_month_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshots table and return it."""
    path = f"{job_dir(spark, 'viewer_month_snapshots')}/snapshots"
    viewer_month_snapshots(_views(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def run_viewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewer_retention(_views(spark, data_dir))


def run_courses_watched_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return courses_watched_together(_views(spark, data_dir), read_table(spark, data_dir, "chapters"))


def run_continue_watching(spark: SparkSession, data_dir: str) -> DataFrame:
    return continue_watching(_views(spark, data_dir), read_table(spark, data_dir, "chapters"))


# --------------------------------------------------------------------------
# The same reports in plain SQL over the exported tables.

VIEWER_MONTH_SNAPSHOTS_SQL = """
WITH v AS (
  SELECT DISTINCT user_id, chapter_id, viewed_at FROM chapter_views
  WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL AND viewed_at IS NOT NULL),
m AS (SELECT user_id, date_trunc('month', viewed_at) AS month, count(*) AS n FROM v GROUP BY ALL),
latest AS (SELECT max(month) AS latest FROM m),
users AS (SELECT user_id, min(month) AS first FROM m GROUP BY user_id),
calendar AS (
  SELECT user_id, latest, unnest(generate_series(first, latest, INTERVAL 1 MONTH)) AS month FROM users, latest)
SELECT c.user_id AS customer_id, strftime(last_day(c.month), '%Y-%m-%d') AS observation_date,
       CAST(sum(coalesce(m.n, 0)) OVER (PARTITION BY c.user_id ORDER BY c.month) AS BIGINT) AS all_time_views,
       coalesce(m.n, 0) AS last_month_views,
       CASE WHEN c.month < latest THEN lead(coalesce(m.n, 0)) OVER (PARTITION BY c.user_id ORDER BY c.month) END
         AS next_month_views
FROM calendar c LEFT JOIN m ON c.user_id = m.user_id AND c.month = m.month
"""

VIEWER_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT user_id, date_trunc('month', viewed_at) AS month FROM chapter_views WHERE viewed_at IS NOT NULL),
u AS (SELECT user_id, min(month) AS start FROM a GROUP BY user_id),
sizes AS (SELECT start, count(*) AS viewers FROM u GROUP BY start),
calendar AS (
  SELECT start, viewers, unnest(generate_series(start, (SELECT max(month) FROM a), INTERVAL 1 MONTH)) AS month FROM sizes),
active AS (SELECT start, month, count(*) AS active FROM a JOIN u USING (user_id) GROUP BY start, month)
SELECT strftime(start, '%Y-%m') AS start_month, strftime(month, '%Y-%m') AS month, viewers,
       coalesce(active, 0) AS active, coalesce(active, 0) / viewers AS retention
FROM calendar LEFT JOIN active USING (start, month)
"""

_WATCHED_SQL = """
WITH catalogue AS (SELECT DISTINCT chapter_id, course_id FROM chapters),
w AS (
  SELECT DISTINCT user_id, course_id FROM chapter_views JOIN catalogue USING (chapter_id))
"""

COURSES_WATCHED_TOGETHER_SQL = _WATCHED_SQL + """,
sizes AS (SELECT course_id, count(*) AS viewers FROM w GROUP BY course_id),
pairs AS (
  SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS common_viewers
  FROM w a JOIN w b ON a.user_id = b.user_id AND a.course_id < b.course_id GROUP BY ALL)
SELECT course_a, course_b, common_viewers, common_viewers / (a.viewers + b.viewers - common_viewers) AS similarity
FROM pairs JOIN sizes a ON a.course_id = course_a JOIN sizes b ON b.course_id = course_b
"""

CONTINUE_WATCHING_SQL = _WATCHED_SQL + """,
seen AS (SELECT DISTINCT user_id, chapter_id FROM chapter_views),
last AS (
  SELECT user_id, course_id, max(viewed_at) AS last_viewed_at
  FROM chapter_views JOIN catalogue USING (chapter_id) GROUP BY ALL),
unseen AS (
  SELECT w.user_id, w.course_id, min(c.chapter_id) AS next_chapter_id, count(*) AS chapters_left
  FROM w JOIN catalogue c USING (course_id) ANTI JOIN seen s ON s.user_id = w.user_id AND s.chapter_id = c.chapter_id
  GROUP BY ALL)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY last_viewed_at DESC NULLS LAST, course_id) AS INTEGER) AS rank,
       course_id, next_chapter_id, chapters_left, last_viewed_at
FROM unseen JOIN last USING (user_id, course_id)
"""
