"""Video subscribers: model inputs, churn rates, a views forecast and a churn model.

Both models use the same rows (active snapshots, missing view counts as 0)
and features (four counts plus one-hot payment method, country and rebill
period), a reproducible 90/10 holdout keyed on (customer_id,
observation_date), and a grid search on a further 90/10 split of training.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselens.functions.rules import no_views_label
from courselens.ml.features import assembler, hash_split, one_hot_stages
from courselens.ml.metrics import accuracy, binary_label_rates, regression_metrics
from courselens.operators.relational import null_to_zero
from courselens.session import job_dir
from courselens.sources.tables import read_table

COUNT_COLUMNS = ["firstSub", "all_time_views", "last_month_views", "next_month_views"]
NUMERIC_FEATURES = ["firstSub", "age", "all_time_views", "last_month_views"]
CATEGORY_FEATURES = ["payment_method_type", "country", "rebill_period_in_months"]
REG_PARAMS = [0.01, 0.1, 0.5, 0.7, 0.9]
ELASTIC_NET_PARAMS = [0.0, 0.5, 1.0]
KEY = ["customer_id", "observation_date"]


def active_snapshots(subscribers: DataFrame) -> DataFrame:
    """Snapshots not cancelled (true and NULL flags dropped), NULL counts set to 0."""
    return null_to_zero(subscribers.where(F.col("is_cancelled") == F.lit(False)), COUNT_COLUMNS)


def model_inputs(subscribers: DataFrame) -> DataFrame:
    """Active snapshots prepared for modelling, without the observation date."""
    return active_snapshots(subscribers).drop("observation_date")


def churn_rate_by_country(subscribers: DataFrame) -> DataFrame:
    """Per country: active snapshots, those with no views next month, and their share."""
    churned = F.coalesce(F.col("next_month_views"), F.lit(0)) == 0
    return (
        subscribers.where(F.col("is_cancelled") == F.lit(False))
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("snapshots"), F.count(F.when(churned, 1)).alias("churned"))
        .withColumn("churn_rate", F.col("churned").cast("double") / F.col("snapshots"))
    )


def _tuned_pipeline(train: DataFrame, estimator, evaluator, seed: int, parallelism: int) -> Pipeline:
    grid = (
        ParamGridBuilder()
        .addGrid(estimator.regParam, REG_PARAMS)
        .addGrid(estimator.elasticNetParam, ELASTIC_NET_PARAMS)
        .build()
    )
    tuner = TrainValidationSplit(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        trainRatio=0.9,
        seed=seed,
        parallelism=parallelism,
    )
    encode, vectors = one_hot_stages(train, CATEGORY_FEATURES)
    return Pipeline(stages=[*encode, assembler(NUMERIC_FEATURES + vectors), tuner])


def _write_params(spark, best, path: str, extra: dict[str, float]) -> None:
    rows = [("reg_param", float(best.getRegParam())), ("elastic_net_param", float(best.getElasticNetParam()))]
    rows += [(k, float(v)) for k, v in extra.items()]
    spark.createDataFrame(rows, "name string, value double").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(path)


def forecast(subscribers: DataFrame, out_dir: str, seed: int = 42, parallelism: int = 8):
    """Fit the tuned views forecast; return (scored training rows, scored holdout rows).

    Saves the model and writes the chosen parameters and the training and
    holdout R-squared and RMSE under ``out_dir``.
    """
    rows = active_snapshots(subscribers)
    train, holdout = hash_split(rows, 0.1, seed, key_cols=KEY)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lr = LinearRegression(labelCol="next_month_views", featuresCol="features")
        evaluator = RegressionEvaluator(labelCol="next_month_views", metricName="r2")
        model = _tuned_pipeline(train, lr, evaluator, seed, parallelism).fit(train)
        model.write().save(f"{out_dir}/model")
        scored_train = model.transform(train).select(*KEY, "next_month_views", "prediction")
        scored_holdout = model.transform(holdout).select(*KEY, "next_month_views", "prediction")
        metrics = forecast_metrics(scored_train, scored_holdout)
        metrics.write.mode("errorifexists").parquet(f"{out_dir}/metrics")
        _write_params(subscribers.sparkSession, model.stages[-1].bestModel, f"{out_dir}/params", {})
        scored_holdout.write.mode("errorifexists").parquet(f"{out_dir}/holdout_predictions")
    finally:
        train.unpersist()
    spark = subscribers.sparkSession
    return scored_train, spark.read.parquet(f"{out_dir}/holdout_predictions")


def forecast_metrics(scored_train: DataFrame, scored_holdout: DataFrame) -> DataFrame:
    """(subset, metric, value) rows: R-squared and RMSE on training and holdout rows."""
    both = scored_train.withColumn("subset", F.lit("train")).unionByName(
        scored_holdout.withColumn("subset", F.lit("holdout"))
    )
    per_subset = regression_metrics(both, "next_month_views", group="subset")
    return per_subset.select(
        "subset",
        F.explode(
            F.array(
                F.struct(F.lit("r2").alias("metric"), F.col("r2").alias("value")),
                F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("value")),
            )
        ).alias("m"),
    ).select("subset", "m.metric", "m.value")


def labelled_snapshots(subscribers: DataFrame) -> DataFrame:
    """Active snapshots with ``label`` 1 where there were no views next month, else 0."""
    return active_snapshots(subscribers).withColumn("label", no_views_label(F.col("next_month_views")))


def _churn_probability() -> Column:
    return vector_to_array("probability")[1].alias("probability")


def fit_churn(train: DataFrame, out_dir: str, seed: int = 42, parallelism: int = 8) -> PipelineModel:
    """Fit the tuned churn model; save it, with its training accuracy and chosen parameters, under ``out_dir``."""
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lr = LogisticRegression(labelCol="label", featuresCol="features", threshold=0.5)
        evaluator = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy")
        model = _tuned_pipeline(train, lr, evaluator, seed, parallelism).fit(train)
        model.write().save(f"{out_dir}/model")
        train_accuracy = accuracy(model.transform(train)).first()["accuracy"]
        _write_params(
            train.sparkSession,
            model.stages[-1].bestModel,
            f"{out_dir}/params",
            {"train_accuracy": train_accuracy if train_accuracy is not None else float("nan")},
        )
    finally:
        train.unpersist()
    return model


def churn(subscribers: DataFrame, out_dir: str, seed: int = 42, parallelism: int = 8) -> DataFrame:
    """Fit the tuned churn model; return holdout rows with label, prediction and probability.

    Label 1 means no views next month.  Saves the model and writes training
    accuracy and the chosen parameters under ``out_dir``.
    """
    train, holdout = hash_split(labelled_snapshots(subscribers), 0.1, seed, key_cols=KEY)
    scored = fit_churn(train, out_dir, seed, parallelism).transform(holdout).select(
        *KEY, "label", F.col("prediction").cast("int").alias("prediction"), _churn_probability()
    )
    scored.write.mode("errorifexists").parquet(f"{out_dir}/holdout_predictions")
    return subscribers.sparkSession.read.parquet(f"{out_dir}/holdout_predictions")


def churn_watchlist(subscribers: DataFrame, out_dir: str) -> DataFrame:
    """Each active subscriber of the latest month with the predicted chance that they watch nothing next month.

    The model learns from the earlier months alone, whose outcomes are known:
    what is recorded as the latest month's outcome has no influence.  Raises
    an error when there is no earlier month to learn from.
    """
    rows = labelled_snapshots(subscribers)
    latest, earliest = rows.agg(F.max("observation_date"), F.min("observation_date")).first()
    if latest == earliest:
        raise ValueError("the watchlist needs active subscribers of at least two months")
    model = fit_churn(rows.where(F.col("observation_date") < latest), out_dir)
    current = rows.where(F.col("observation_date") == latest).drop("label", "next_month_views")
    model.transform(current).select(*KEY, _churn_probability()).write.parquet(f"{out_dir}/watchlist")
    return subscribers.sparkSession.read.parquet(f"{out_dir}/watchlist")


# --------------------------------------------------------------------------
# Jobs over a data folder


def _subs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def run_subscriber_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_inputs(_subs(spark, data_dir))


def run_churn_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_rate_by_country(_subs(spark, data_dir))


def run_viewer_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast(_subs(spark, data_dir), job_dir(spark, "viewer_forecast"))[1]


def run_viewer_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "viewer_forecast")
    forecast(_subs(spark, data_dir), out)
    return spark.read.parquet(f"{out}/metrics")


def run_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn(_subs(spark, data_dir), job_dir(spark, "churn_model"))


def run_churn_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_watchlist(_subs(spark, data_dir), job_dir(spark, "churn_watchlist"))


def run_churn_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return binary_label_rates(churn(_subs(spark, data_dir), job_dir(spark, "churn_model")))


# --------------------------------------------------------------------------
# The same reports in plain SQL over the exported table.

SUBSCRIBER_MODEL_INPUTS_SQL = """
SELECT customer_id, is_cancelled, payment_method_type, country, rebill_period_in_months, age,
       coalesce(firstSub, 0) AS firstSub, coalesce(all_time_views, 0) AS all_time_views,
       coalesce(last_month_views, 0) AS last_month_views,
       coalesce(next_month_views, 0) AS next_month_views
FROM subscribers WHERE is_cancelled = false
"""

CHURN_RATE_BY_COUNTRY_SQL = """
SELECT country, count(*) AS snapshots,
       count(CASE WHEN coalesce(next_month_views, 0) = 0 THEN 1 END) AS churned,
       count(CASE WHEN coalesce(next_month_views, 0) = 0 THEN 1 END) / count(*) AS churn_rate
FROM subscribers WHERE is_cancelled = false GROUP BY country
"""
