"""Gym competitors: gender index, group statistics, a repetitions model and segments.

The clustering vector is (Age, Height, Weight, g, NoOfReps) where g is 1 for
the most frequent gender (ties: smaller text) and 0 for every other value;
the same indicator is the regression's gender term.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselens.ml.features import assembler
from courselens.operators.ranking import rank_all
from courselens.session import job_dir
from courselens.sources.tables import read_table

NUMERIC = ["Age", "Height", "Weight"]


def gender_index(competitors: DataFrame) -> DataFrame:
    """Each gender value with its head count and frequency index (0.0 = most frequent)."""
    counts = (
        competitors.where(F.col("Gender").isNotNull())
        .groupBy("Gender")
        .agg(F.count(F.lit(1)).alias("competitors"))
    )
    ranked = rank_all(counts, [F.desc("competitors"), F.asc("Gender")], rank_col="_rank")
    return ranked.select("Gender", "competitors", (F.col("_rank") - 1).cast("double").alias("idx"))


def stats_by_gender(competitors: DataFrame) -> DataFrame:
    """Head count and mean age, height, weight and repetitions per gender (NULL its own group)."""
    return competitors.groupBy("Gender").agg(
        F.count(F.lit(1)).alias("competitors"),
        F.avg("Age").alias("avg_age"),
        F.avg("Height").alias("avg_height"),
        F.avg("Weight").alias("avg_weight"),
        F.avg("NoOfReps").alias("avg_reps"),
    )


def _usable(competitors: DataFrame) -> DataFrame:
    return competitors.where(F.col("Gender").isNotNull() & F.col("Weight").isNotNull())


def most_frequent_gender(rows: DataFrame) -> str:
    """The gender value with the most rows, ties broken by the smaller text."""
    counts = rows.groupBy("Gender").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("Gender")).first()["Gender"]


def with_gender_indicator(rows: DataFrame, top: str) -> DataFrame:
    """Adds ``g``: 1.0 when Gender is ``top``, else 0.0."""
    return rows.withColumn("g", F.when(F.col("Gender") == F.lit(top), 1.0).otherwise(0.0))


def fitness_regression(competitors: DataFrame, out_dir: str) -> DataFrame:
    """Ordinary least squares of NoOfReps on age, height, weight and the gender indicator.

    Writes a prediction for every row used; returns (term, coefficient) rows.
    """
    rows = _usable(competitors)
    top = most_frequent_gender(rows)
    lr = LinearRegression(
        labelCol="NoOfReps", featuresCol="features", regParam=0.0, solver="normal", fitIntercept=True
    )
    model = Pipeline(stages=[assembler(NUMERIC + ["g"]), lr]).fit(with_gender_indicator(rows, top))
    model.transform(with_gender_indicator(rows, top)).select("CompetitorID", "NoOfReps", "prediction").write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/predictions")
    fitted = model.stages[-1]
    terms = ["intercept", *NUMERIC, f"Gender_{top}"]
    values = [float(fitted.intercept)] + [float(v) for v in fitted.coefficients]
    return competitors.sparkSession.createDataFrame(
        list(zip(terms, values)), "term string, coefficient double"
    )


def cluster_vectors(competitors: DataFrame) -> DataFrame:
    """Rows used for clustering with their unscaled ``features`` vector."""
    rows = _usable(competitors)
    marked = with_gender_indicator(rows, most_frequent_gender(rows))
    return assembler(NUMERIC + ["g", "NoOfReps"]).transform(marked)


def segment(competitors: DataFrame, k: int = 5, seed: int = 1, max_iter: int = 20):
    """Fit k-means on the clustering vectors; return (assigned rows, model)."""
    vectors = cluster_vectors(competitors)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors), model


def competitor_segments(competitors: DataFrame, out_dir: str, k: int = 5) -> DataFrame:
    """Cluster of every competitor used; the fitted centres are saved under ``out_dir``."""
    assigned, model = segment(competitors, k)
    model.write().save(f"{out_dir}/kmeans")
    centres = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    competitors.sparkSession.createDataFrame(centres, "cluster int, centre array<double>").write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/centres")
    return assigned.select("CompetitorID", F.col("cluster").cast("int").alias("cluster"))


def cluster_profile(assigned: DataFrame) -> DataFrame:
    """Size and mean clustering vector of each cluster."""
    coords = vector_to_array("features")
    names = ["age", "height", "weight", "gender_share", "reps"]
    return assigned.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("competitors"),
        *[F.avg(coords[i]).alias(n) for i, n in enumerate(names)],
    )


def silhouette(assigned: DataFrame) -> DataFrame:
    """Mean silhouette of the clustering under squared Euclidean distance, as one row."""
    score = ClusteringEvaluator(
        featuresCol="features", predictionCol="cluster", distanceMeasure="squaredEuclidean"
    ).evaluate(assigned)
    return assigned.sparkSession.createDataFrame([(float(score),)], "silhouette double")


# --------------------------------------------------------------------------
# Jobs over a data folder


def _gym(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gym_competitors")


def run_gender_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return gender_index(_gym(spark, data_dir))


def run_competitor_stats_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats_by_gender(_gym(spark, data_dir))


def run_fitness_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitness_regression(_gym(spark, data_dir), job_dir(spark, "fitness_regression"))


def run_competitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return competitor_segments(_gym(spark, data_dir), job_dir(spark, "competitor_segments"))


def run_competitor_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_profile(segment(_gym(spark, data_dir))[0])


def run_competitor_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    return silhouette(segment(_gym(spark, data_dir))[0])


# --------------------------------------------------------------------------
# The same reports in plain SQL over the exported table.

GENDER_INDEX_SQL = """
SELECT Gender, count(*) AS competitors,
       CAST(row_number() OVER (ORDER BY count(*) DESC, Gender) - 1 AS DOUBLE) AS idx
FROM gym_competitors WHERE Gender IS NOT NULL GROUP BY Gender
"""

COMPETITOR_STATS_BY_GENDER_SQL = """
SELECT Gender, count(*) AS competitors, avg(Age) AS avg_age, avg(Height) AS avg_height,
       avg(Weight) AS avg_weight, avg(NoOfReps) AS avg_reps
FROM gym_competitors GROUP BY Gender
"""
