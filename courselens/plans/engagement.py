"""Course engagement: how fully viewers watch each course.

A viewer earns points per course from the share of its chapters they have
seen (see :func:`courselens.functions.rules.score_points`); a course's score
is the sum over its viewers.  The same per-viewer points feed monthly,
per-country and funnel reports.

Scale notes.  ``chapter_views`` is the large, skewed table (one free preview
chapter holds about a tenth of all rows); ``chapters`` and ``courses`` are
catalogues.  Spark joins views with the catalogue by the sizes of both,
so the hot chapter never lands in one shuffle partition, and every
aggregation combines on the map side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselens.functions.rules import score_points
from courselens.operators.relational import (
    coalesce_default,
    latest_per_key,
)
from courselens.session import job_dir
from courselens.sources.tables import read_table


# --------------------------------------------------------------------------
# Shared steps


def chapter_catalogue(chapters: DataFrame) -> DataFrame:
    """Distinct (chapter_id, course_id) pairs; repeated catalogue rows count once."""
    return chapters.select("chapter_id", "course_id").where(
        F.col("chapter_id").isNotNull() & F.col("course_id").isNotNull()
    ).distinct()


def course_sizes(catalogue: DataFrame) -> DataFrame:
    """Number of distinct chapters per course, as ``chapters_total``."""
    return catalogue.groupBy("course_id").agg(
        F.count_distinct("chapter_id").alias("chapters_total")
    )


def counted_views(views: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Views of known chapters with their course: (user_id, chapter_id, course_id, ...)."""
    known = views.where(F.col("chapter_id").isNotNull())
    return known.join(catalogue, "chapter_id", "inner")


def points_per_viewer(
    views: DataFrame, chapters: DataFrame, extra_keys: tuple[str, ...] = ()
) -> DataFrame:
    """Per (extra keys..., user, course): chapters seen, course size, share and points.

    ``extra_keys`` are columns of ``views`` (for example a month) that split
    the scoring; repeated (user, chapter) views within a split count once.
    """
    catalogue = chapter_catalogue(chapters)
    seen = (
        counted_views(views.select("user_id", "chapter_id", *extra_keys), catalogue)
        .groupBy(*extra_keys, "user_id", "course_id")
        .agg(F.count_distinct("chapter_id").alias("chapters_seen"))
    )
    share = F.col("chapters_seen") / F.col("chapters_total")
    return (
        seen.join(course_sizes(catalogue), "course_id")
        .withColumn("share", share.cast("double"))
        .withColumn("points", score_points(F.col("share")))
    )


# --------------------------------------------------------------------------
# Reports


def user_course_points(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """One row per viewer and course with a counted view: chapters seen, size, share, points."""
    return points_per_viewer(views, chapters).select(
        "user_id",
        "course_id",
        F.col("chapters_seen").cast("bigint").alias("chapters_seen"),
        F.col("chapters_total").cast("bigint").alias("chapters_total"),
        "share",
        "points",
    )


def course_scores(
    views: DataFrame, chapters: DataFrame, courses: DataFrame, order_by: str = "title"
) -> DataFrame:
    """Score of every titled course; -1 for a course nobody viewed.

    Rows follow ``courses``: courses without a title row are left out, courses
    sharing a title stay separate.  Ordered by title descending (then
    course_id), or by score descending when ``order_by="score"``.
    """
    scores = (
        points_per_viewer(views, chapters)
        .groupBy("course_id")
        .agg(F.sum("points").cast("bigint").alias("score"))
    )
    report = courses.select("course_id", "title").join(scores, "course_id", "left").select(
        "course_id", "title", coalesce_default("score", -1).cast("bigint").alias("score")
    )
    if order_by == "score":
        return report.orderBy(F.desc("score"), F.asc("course_id"))
    return report.orderBy(F.desc("title"), F.asc("course_id"))


def course_engagement_bands(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per course with a counted view, how many viewers earned 0, 2, 4 and 10 points.

    The score of a course is 2, 4 and 10 times the last three counts; the
    spread shows whether it comes from a few devoted viewers or many light ones.
    """
    bands = [0, 2, 4, 10]
    counted = (
        points_per_viewer(views, chapters)
        .groupBy("course_id")
        .pivot("points", bands)
        .agg(F.count(F.lit(1)))
    )
    return counted.select(
        "course_id",
        *[F.coalesce(F.col(str(b)), F.lit(0)).cast("bigint").alias(f"viewers_{b}") for b in bands],
    )


def course_scores_by_month(views: DataFrame, chapters: DataFrame, courses: DataFrame) -> DataFrame:
    """Score per titled course and calendar month (``yyyy-MM``), each month on its own views."""
    monthly = views.where(F.col("viewed_at").isNotNull()).withColumn(
        "month", F.date_format("viewed_at", "yyyy-MM")
    )
    scores = (
        points_per_viewer(monthly, chapters, extra_keys=("month",))
        .groupBy("month", "course_id")
        .agg(F.sum("points").cast("bigint").alias("score"))
    )
    titles = courses.select("course_id", "title")
    return scores.join(titles, "course_id").select("month", "course_id", "title", "score")


def course_chapter_counts(chapters: DataFrame) -> DataFrame:
    """Distinct chapters per course of the catalogue."""
    return (
        chapter_catalogue(chapters)
        .groupBy("course_id")
        .agg(F.count_distinct("chapter_id").cast("bigint").alias("chapters"))
    )


def chapter_view_counts(views: DataFrame) -> DataFrame:
    """Raw views and distinct viewers per chapter id, unknown chapters included."""
    return (
        views.where(F.col("chapter_id").isNotNull())
        .groupBy("chapter_id")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count_distinct("user_id").alias("viewers"),
        )
    )


def distinct_chapter_views(views: DataFrame) -> DataFrame:
    """Distinct (user_id, chapter_id) pairs; repeated and re-sent views removed."""
    return views.where(F.col("chapter_id").isNotNull()).select("user_id", "chapter_id").distinct()


def approx_course_viewers(
    views: DataFrame, chapters: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Estimated distinct viewers per course (HyperLogLog++), as a double.

    The sketch is merged on the map side, so the hot course costs one small
    sketch per partition.  The default 1% standard error keeps estimates well
    inside a 5% bound.
    """
    catalogue = chapter_catalogue(chapters)
    return (
        counted_views(views.select("user_id", "chapter_id"), catalogue)
        .groupBy("course_id")
        .agg(F.approx_count_distinct("user_id", rsd=relative_error).cast("double").alias("viewers"))
    )


def course_chapter_funnel(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Distinct viewers reaching each chapter, chapters numbered by id within their course."""
    catalogue = chapter_catalogue(chapters)
    viewers = (
        counted_views(views.select("user_id", "chapter_id"), catalogue)
        .groupBy("chapter_id")
        .agg(F.count_distinct("user_id").alias("viewers"))
    )
    position = F.row_number().over(Window.partitionBy("course_id").orderBy("chapter_id"))
    return (
        catalogue.withColumn("position", position.cast("int"))
        .join(viewers, "chapter_id", "left")
        .select(
            "course_id",
            "position",
            "chapter_id",
            F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"),
        )
    )


def late_view_share(views: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per shard: rows, rows with a view time, and those received more than an hour late."""
    dated = F.col("viewed_at").isNotNull()
    late = dated & (
        F.col("received_at") > F.col("viewed_at") + F.make_dt_interval(secs=F.lit(late_after_seconds))
    )
    return (
        views.groupBy("shard")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("viewed_at").alias("dated"),
            F.count(F.when(late, 1)).alias("late"),
        )
        .withColumn("late_share", F.try_divide(F.col("late").cast("double"), F.col("dated")))
    )


def daily_active_viewers(views: DataFrame) -> DataFrame:
    """Distinct viewers and raw views per calendar day of viewing."""
    return (
        views.where(F.col("viewed_at").isNotNull())
        .groupBy(F.to_date("viewed_at").alias("day"))
        .agg(F.count_distinct("user_id").alias("viewers"), F.count(F.lit(1)).alias("views"))
    )


def latest_subscription(subscribers: DataFrame) -> DataFrame:
    """Each customer's newest snapshot (greatest ``observation_date``)."""
    return latest_per_key(
        subscribers,
        "customer_id",
        "observation_date",
        ["country", "payment_method_type", "is_cancelled"],
    )


def viewer_subscription_status(views: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Views per viewer with their latest subscription snapshot (NULLs when they have none)."""
    per_viewer = views.groupBy("user_id").agg(F.count(F.lit(1)).alias("views"))
    latest = latest_subscription(subscribers).withColumnRenamed("customer_id", "user_id")
    return per_viewer.join(latest, "user_id", "left").select(
        "user_id", "views", "country", "payment_method_type", "is_cancelled"
    )


def course_scores_by_country(
    views: DataFrame, chapters: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Viewers and summed points per course and the viewer's latest subscription country."""
    points = points_per_viewer(views, chapters).select("user_id", "course_id", "points")
    country = latest_per_key(subscribers, "customer_id", "observation_date", ["country"])
    return (
        points.join(country.withColumnRenamed("customer_id", "user_id"), "user_id", "left")
        .groupBy("course_id", "country")
        .agg(F.count(F.lit(1)).alias("viewers"), F.sum("points").cast("bigint").alias("score"))
    )


# --------------------------------------------------------------------------
# Jobs over a data folder


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chapter_views")


def write_course_report(report: DataFrame, out_dir: str) -> DataFrame:
    """Write the course report as one file in its sort order and return it as written.

    The report has one row per catalogue course, so a single writer is cheap.
    """
    path = f"{out_dir}/course_scores"
    report.coalesce(1).write.mode("errorifexists").parquet(path)
    return report.sparkSession.read.parquet(path)


def run_course_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    report = course_scores(
        _views(spark, data_dir),
        read_table(spark, data_dir, "chapters"),
        read_table(spark, data_dir, "courses"),
    )
    return write_course_report(report, job_dir(spark, "course_scores"))


def run_course_score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_scores(
        _views(spark, data_dir),
        read_table(spark, data_dir, "chapters"),
        read_table(spark, data_dir, "courses"),
        order_by="score",
    )


def run_course_engagement_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_engagement_bands(_views(spark, data_dir), read_table(spark, data_dir, "chapters"))


def run_user_course_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_course_points(_views(spark, data_dir), read_table(spark, data_dir, "chapters"))


def run_course_chapter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_chapter_counts(read_table(spark, data_dir, "chapters"))


def run_chapter_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return chapter_view_counts(_views(spark, data_dir))


def run_distinct_chapter_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_chapter_views(_views(spark, data_dir))


def run_course_scores_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_scores_by_month(
        _views(spark, data_dir),
        read_table(spark, data_dir, "chapters"),
        read_table(spark, data_dir, "courses"),
    )


def run_viewer_subscription_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewer_subscription_status(
        _views(spark, data_dir), read_table(spark, data_dir, "subscribers")
    )


def run_approx_course_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_course_viewers(_views(spark, data_dir), read_table(spark, data_dir, "chapters"))


def run_course_chapter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_chapter_funnel(_views(spark, data_dir), read_table(spark, data_dir, "chapters"))


def run_late_view_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_view_share(_views(spark, data_dir))


def run_daily_active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_active_viewers(_views(spark, data_dir))


def run_course_scores_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_scores_by_country(
        _views(spark, data_dir),
        read_table(spark, data_dir, "chapters"),
        read_table(spark, data_dir, "subscribers"),
    )


# --------------------------------------------------------------------------
# The same reports in plain SQL over tables named after the exports, used to
# cross-check the DataFrame plans.

_POINTS_SQL = """
WITH catalogue AS (SELECT DISTINCT chapter_id, course_id FROM chapters),
sizes AS (SELECT course_id, count(*) AS chapters_total FROM catalogue GROUP BY course_id),
seen AS (
  SELECT v.user_id, c.course_id, count(DISTINCT v.chapter_id) AS chapters_seen
  FROM chapter_views v JOIN catalogue c ON v.chapter_id = c.chapter_id
  GROUP BY v.user_id, c.course_id),
points AS (
  SELECT s.user_id, s.course_id, s.chapters_seen, z.chapters_total,
         s.chapters_seen / z.chapters_total AS share,
         CASE WHEN s.chapters_seen / z.chapters_total >= 0.9 THEN 10
              WHEN s.chapters_seen / z.chapters_total >= 0.5 THEN 4
              WHEN s.chapters_seen / z.chapters_total >= 0.25 THEN 2 ELSE 0 END AS points
  FROM seen s JOIN sizes z ON s.course_id = z.course_id)
"""

COURSE_SCORES_SQL = _POINTS_SQL + """
SELECT c.course_id, c.title, CAST(coalesce(p.score, -1) AS BIGINT) AS score
FROM courses c
LEFT JOIN (SELECT course_id, sum(points) AS score FROM points GROUP BY course_id) p
  ON c.course_id = p.course_id
ORDER BY c.title DESC, c.course_id
"""

COURSE_SCORE_RANKING_SQL = _POINTS_SQL + """
SELECT c.course_id, c.title, CAST(coalesce(p.score, -1) AS BIGINT) AS score
FROM courses c
LEFT JOIN (SELECT course_id, sum(points) AS score FROM points GROUP BY course_id) p
  ON c.course_id = p.course_id
ORDER BY score DESC, c.course_id
"""

USER_COURSE_POINTS_SQL = _POINTS_SQL + """
SELECT user_id, course_id, CAST(chapters_seen AS BIGINT) AS chapters_seen,
       CAST(chapters_total AS BIGINT) AS chapters_total, CAST(share AS DOUBLE) AS share,
       CAST(points AS INTEGER) AS points
FROM points
"""

COURSE_ENGAGEMENT_BANDS_SQL = _POINTS_SQL + """
SELECT course_id,
       count(CASE WHEN points = 0 THEN 1 END) AS viewers_0,
       count(CASE WHEN points = 2 THEN 1 END) AS viewers_2,
       count(CASE WHEN points = 4 THEN 1 END) AS viewers_4,
       count(CASE WHEN points = 10 THEN 1 END) AS viewers_10
FROM points GROUP BY course_id
"""

COURSE_SCORES_BY_COUNTRY_SQL = _POINTS_SQL + """,
latest AS (
  SELECT customer_id, arg_max({'country': country}, observation_date).country AS country
  FROM subscribers GROUP BY customer_id)
SELECT p.course_id, l.country, count(*) AS viewers, CAST(sum(p.points) AS BIGINT) AS score
FROM points p LEFT JOIN latest l ON p.user_id = l.customer_id
GROUP BY p.course_id, l.country
"""

COURSE_SCORES_BY_MONTH_SQL = """
WITH catalogue AS (SELECT DISTINCT chapter_id, course_id FROM chapters),
sizes AS (SELECT course_id, count(*) AS n FROM catalogue GROUP BY course_id),
seen AS (
  SELECT strftime(v.viewed_at, '%Y-%m') AS month, v.user_id, c.course_id,
         count(DISTINCT v.chapter_id) AS k
  FROM chapter_views v JOIN catalogue c ON v.chapter_id = c.chapter_id
  WHERE v.viewed_at IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT s.month, s.course_id, t.title,
       CAST(sum(CASE WHEN s.k / z.n >= 0.9 THEN 10 WHEN s.k / z.n >= 0.5 THEN 4
                     WHEN s.k / z.n >= 0.25 THEN 2 ELSE 0 END) AS BIGINT) AS score
FROM seen s JOIN sizes z ON s.course_id = z.course_id JOIN courses t ON s.course_id = t.course_id
GROUP BY s.month, s.course_id, t.title
"""

COURSE_CHAPTER_COUNTS_SQL = """
SELECT course_id, count(DISTINCT chapter_id) AS chapters FROM chapters GROUP BY course_id
"""

CHAPTER_VIEW_COUNTS_SQL = """
SELECT chapter_id, count(*) AS views, count(DISTINCT user_id) AS viewers
FROM chapter_views WHERE chapter_id IS NOT NULL GROUP BY chapter_id
"""

DISTINCT_CHAPTER_VIEWS_SQL = """
SELECT DISTINCT user_id, chapter_id FROM chapter_views WHERE chapter_id IS NOT NULL
"""

VIEWER_SUBSCRIPTION_STATUS_SQL = """
WITH per_viewer AS (SELECT user_id, count(*) AS views FROM chapter_views GROUP BY user_id),
latest AS (
  SELECT customer_id,
         arg_max({'country': country, 'payment_method_type': payment_method_type,
                  'is_cancelled': is_cancelled}, observation_date) AS s
  FROM subscribers GROUP BY customer_id)
SELECT v.user_id, v.views, l.s.country, l.s.payment_method_type, l.s.is_cancelled
FROM per_viewer v LEFT JOIN latest l ON v.user_id = l.customer_id
"""

COURSE_CHAPTER_FUNNEL_SQL = """
WITH catalogue AS (SELECT DISTINCT chapter_id, course_id FROM chapters),
viewers AS (
  SELECT chapter_id, count(DISTINCT user_id) AS viewers FROM chapter_views
  WHERE chapter_id IS NOT NULL GROUP BY chapter_id)
SELECT c.course_id,
       CAST(row_number() OVER (PARTITION BY c.course_id ORDER BY c.chapter_id) AS INTEGER) AS position,
       c.chapter_id, CAST(coalesce(v.viewers, 0) AS BIGINT) AS viewers
FROM catalogue c LEFT JOIN viewers v ON c.chapter_id = v.chapter_id
"""

LATE_VIEW_SHARE_SQL = """
SELECT shard, count(*) AS rows, count(viewed_at) AS dated,
       count(CASE WHEN viewed_at IS NOT NULL
                   AND received_at > viewed_at + INTERVAL 3600 SECOND THEN 1 END) AS late,
       CASE WHEN count(viewed_at) = 0 THEN NULL
            ELSE count(CASE WHEN viewed_at IS NOT NULL
                             AND received_at > viewed_at + INTERVAL 3600 SECOND THEN 1 END)
                 / count(viewed_at) END AS late_share
FROM chapter_views GROUP BY shard
"""

DAILY_ACTIVE_VIEWERS_SQL = """
SELECT CAST(viewed_at AS DATE) AS day, count(DISTINCT user_id) AS viewers, count(*) AS views
FROM chapter_views WHERE viewed_at IS NOT NULL GROUP BY 1
"""
