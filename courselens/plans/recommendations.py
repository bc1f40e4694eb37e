"""Course recommendations from watched shares, viewing histories and the rating matrix.

A rating is the share of a course a user watched, times 100.  The model is an
explicit-feedback matrix factorisation (alternating least squares) fitted on
all ratings; every user gets the five best-scoring courses, watched ones
included.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselens.ml.features import hash_split_column
from courselens.operators.relational import values_in
from courselens.session import job_dir
from courselens.sources.tables import read_table

# Rows of factors that one task multiplies with each other.
ITEM_BLOCK = 4_096
USER_BLOCK = 16_384
# Blocks of courses while fitting.
ITEM_BLOCKS = 10


def ratings(course_ratings: DataFrame) -> DataFrame:
    """(userId, courseId, rating) with rating = proportionWatched x 100; NULL stays NULL."""
    return course_ratings.select(
        "userId", "courseId", (F.col("proportionWatched") * F.lit(100.0)).alias("rating")
    )


def rating_matrix(course_ratings: DataFrame) -> DataFrame:
    """Summed rating per (user, course) that occurs, in long form."""
    return ratings(course_ratings).groupBy("userId", "courseId").agg(F.sum("rating").alias("rating_sum"))


def rating_matrix_wide(course_ratings: DataFrame, courses: list[int] | None = None) -> DataFrame:
    """The same matrix with one row per user and one column per course (NULL in empty cells)."""
    grouped = ratings(course_ratings).groupBy("userId")
    pivoted = grouped.pivot("courseId", courses) if courses is not None else grouped.pivot("courseId")
    return pivoted.sum("rating")


def default_history_users(course_ratings: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest user ids that have ratings."""
    return course_ratings.select("userId").distinct().orderBy("userId").limit(n)


def viewing_history(course_ratings: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Every rating row of the chosen users (default: the five smallest ids), repeats kept."""
    chosen = users if users is not None else default_history_users(course_ratings)
    return values_in(ratings(course_ratings), "userId", chosen)


def fit_factors(course_ratings: DataFrame, rank: int = 10, max_iter: int = 10, reg_param: float = 0.1, seed: int = 42, blocks: int | None = None):
    """Fit the factorisation on all non-NULL ratings (repeated rows are separate observations).

    Users are dealt into ``blocks`` blocks (default: the cluster's cores),
    which is how many tasks share the fit.  Courses, which are far fewer, stay
    in at most ten, as ratings are dealt by pairs of blocks.
    """
    blocks = blocks or course_ratings.sparkSession.sparkContext.defaultParallelism
    observed = ratings(course_ratings).where(F.col("rating").isNotNull()).select(
        F.col("userId").cast("int").alias("userId"),
        F.col("courseId").cast("int").alias("courseId"),
        F.col("rating").cast("float").alias("rating"),
    )
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        userCol="userId",
        itemCol="courseId",
        ratingCol="rating",
        implicitPrefs=False,
        coldStartStrategy="drop",
        seed=seed,
        numUserBlocks=blocks,
        numItemBlocks=min(blocks, ITEM_BLOCKS),
    )
    return als.fit(observed), observed


def top_courses(model, k: int = 5, item_block: int = ITEM_BLOCK, user_block: int = USER_BLOCK) -> DataFrame:
    """Per user, the ``k`` highest predicted courses: userId, rank, courseId, rating (float).

    Blocks of users meet blocks of courses, one matrix product for each pair of
    blocks, and only each user's best ``k`` leave it.  Ties go to the smaller
    courseId, whatever the block sizes.
    """

    def dealt(factors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        blocks = max(1, -(-factors.count() // size))
        return factors.withColumn(name, F.pmod(F.hash("id"), F.lit(blocks))), blocks

    users, user_blocks = dealt(model.userFactors, user_block, "user_block")
    items, item_blocks = dealt(model.itemFactors, item_block, "item_block")
    users = users.withColumn("item_block", F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1))))
    items = items.withColumn("user_block", F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1))))

    def score(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if not len(users) or not len(items):
            return pd.DataFrame({"userId": [], "courseId": [], "rating": []})
        items = items.sort_values("id")
        # Double precision, so that a rating does not depend on its place in the block.
        left, right = (np.stack(x["features"].to_numpy()).astype(np.float64) for x in (users, items))
        scores = (left @ right.T).astype(np.float32)
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        return pd.DataFrame(
            {
                "userId": np.repeat(users["id"].to_numpy(), order.shape[1]),
                "courseId": items["id"].to_numpy()[order].reshape(-1),
                "rating": np.take_along_axis(scores, order, axis=1).reshape(-1),
            }
        )

    keys = ["user_block", "item_block"]
    best = users.groupBy(*keys).cogroup(items.groupBy(*keys)).applyInPandas(
        score, "userId bigint, courseId bigint, rating float"
    )
    order = Window.partitionBy("userId").orderBy(F.desc("rating"), "courseId")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("userId", "rank", "courseId", "rating")


def recommend(course_ratings: DataFrame, out_dir: str, k: int = 5) -> DataFrame:
    """Fit, save the factors, write and return the top-``k`` recommendations of every user."""
    model, observed = fit_factors(course_ratings)
    model.write().save(f"{out_dir}/als")
    top_courses(model, k).write.mode("errorifexists").parquet(f"{out_dir}/recommendations")
    return course_ratings.sparkSession.read.parquet(f"{out_dir}/recommendations")


def predict_holdout(course_ratings: DataFrame, out_dir: str, holdout: float = 0.2, seed: int = 42) -> DataFrame:
    """Every non-NULL rating with the value predicted by a model that saw only the rows marked 'train'.

    All rows of a user and course fall on the same side.  ``prediction`` is
    NULL where the user or the course has no train row, as the model knows
    nothing of them.  :func:`holdout_errors` of the result are written beside it.
    """
    rated = course_ratings.where("proportionWatched is not null")
    marked = hash_split_column(rated, holdout, seed, ["userId", "courseId"], name="subset")
    model, _ = fit_factors(marked.where("subset = 'train'"), seed=seed)
    model.write().save(f"{out_dir}/als")
    scored = model.setColdStartStrategy("nan").transform(
        marked.select("userId", "courseId", (F.col("proportionWatched") * 100.0).alias("rating"), "subset")
    )
    known = F.when(~F.isnan("prediction"), F.col("prediction"))
    scored.withColumn("prediction", known).write.parquet(f"{out_dir}/predictions")
    predictions = course_ratings.sparkSession.read.parquet(f"{out_dir}/predictions")
    holdout_errors(predictions).write.parquet(f"{out_dir}/errors")
    return predictions


def holdout_errors(predictions: DataFrame) -> DataFrame:
    """Per subset: ratings, those without a prediction, and the root mean squared error on the others.

    ``rmse_of_mean`` is the error on the same ratings of always predicting the mean of the train rows.
    """
    mean = predictions.where("subset = 'train'").agg(F.avg("rating")).scalar()

    def error(of) -> Column:
        return F.sqrt(F.avg(F.when(F.col("prediction").isNotNull(), (F.col("rating") - of) ** 2)))

    return (
        predictions.withColumn("mean", mean)
        .groupBy("subset")
        .agg(
            F.count("*").alias("ratings"),
            F.count_if(F.col("prediction").isNull()).alias("not_predicted"),
            error(F.col("prediction")).alias("rmse"),
            error(F.col("mean")).alias("rmse_of_mean"),
        )
    )


def fit_rmse(model, observed: DataFrame) -> float:
    """Root mean squared error of the fit on the ratings it was fitted on."""
    scored = model.transform(observed.persist(StorageLevel.MEMORY_AND_DISK))
    return scored.agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))).first()[0]


# --------------------------------------------------------------------------
# Jobs over a data folder


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "course_ratings")


def run_course_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend(_ratings(spark, data_dir), job_dir(spark, "course_recommendations"))


def run_recommendation_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_holdout(_ratings(spark, data_dir), job_dir(spark, "recommendation_holdout"))


def run_user_viewing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewing_history(_ratings(spark, data_dir))


def run_user_course_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_matrix(_ratings(spark, data_dir))


def run_user_course_rating_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_matrix_wide(_ratings(spark, data_dir))


# --------------------------------------------------------------------------
# The same reports in plain SQL over the exported table.

USER_VIEWING_HISTORY_SQL = """
SELECT userId, courseId, proportionWatched * 100.0 AS rating FROM course_ratings
WHERE userId IN (SELECT DISTINCT userId FROM course_ratings ORDER BY userId LIMIT 5)
"""

USER_COURSE_RATING_MATRIX_SQL = """
SELECT userId, courseId, sum(proportionWatched * 100.0) AS rating_sum
FROM course_ratings GROUP BY userId, courseId
"""
