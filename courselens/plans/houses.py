"""House sales: correlations, category encodings, price statistics and a tuned price model."""

from __future__ import annotations

from itertools import combinations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselens.ml.features import assembler, feature_names, hash_split, hash_split_column, one_hot_stages
from courselens.ml.metrics import regression_metrics
from courselens.session import job_dir
from courselens.sources.tables import read_table

# Numeric columns kept for modelling once identifiers, dates, locations and
# categorical codes are set aside.
KEPT_COLUMNS = ["price", "bedrooms", "bathrooms", "sqft_living", "floors", "sqft_above", "sqft_basement"]
CATEGORY_COLUMNS = ["condition", "grade", "zipcode"]
REG_PARAMS = [0.01, 0.1, 0.5]
ELASTIC_NET_PARAMS = [0.0, 0.5, 1.0]


def _pairwise_corr(houses: DataFrame, columns: list[str]) -> DataFrame:
    """(col_a, col_b, corr) for every ordered pair, from one aggregation pass.

    corr = covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)), each term
    from Spark's numerically stable streaming aggregates.  NULL counts as 0;
    a constant column gives NULL (``try_divide``) instead of an error.
    """
    filled = houses.select([F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns])
    pairs = list(combinations(columns, 2))
    stats = filled.agg(
        *[F.stddev_samp(c).alias(f"sd|{c}") for c in columns],
        *[F.covar_samp(a, b).alias(f"cov|{a}|{b}") for a, b in pairs],
    )

    def cell(a: str, b: str):
        if a == b:
            value = F.when(F.col(f"`sd|{a}`") > 0, F.lit(1.0))
        else:
            key = f"cov|{a}|{b}" if (a, b) in pairs else f"cov|{b}|{a}"
            value = F.try_divide(F.col(f"`{key}`"), F.col(f"`sd|{a}`") * F.col(f"`sd|{b}`"))
        return F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), value.alias("corr"))

    cells = F.array(*[cell(a, b) for a in columns for b in columns])
    return stats.select(F.explode(cells).alias("c")).select("c.col_a", "c.col_b", "c.corr")


def feature_correlations(houses: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of the kept numeric columns."""
    return _pairwise_corr(houses, KEPT_COLUMNS)


def price_correlations(houses: DataFrame) -> DataFrame:
    """Pearson correlation of each kept column with price."""
    return (
        _pairwise_corr(houses, KEPT_COLUMNS)
        .where(F.col("col_b") == "price")
        .select(F.col("col_a").alias("col"), "corr")
    )


def category_encoding(houses: DataFrame) -> DataFrame:
    """Per categorical column and value: rows, frequency index and one-hot slot.

    Index 0 is the most frequent value, ties broken by the value's text; the
    highest index has no slot (it encodes as all zeros).
    """
    values = houses.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
                    for c in CATEGORY_COLUMNS
                ]
            )
        ).alias("v")
    ).select("v.feature", "v.value").where(F.col("value").isNotNull())
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"))
    by_feature = Window.partitionBy("feature")
    order = Window.partitionBy("feature").orderBy(F.desc("rows"), F.asc("value"))
    indexed = counts.withColumn("idx", (F.row_number().over(order) - 1).cast("int"))
    return indexed.withColumn(
        "slot", F.when(F.col("idx") < F.max("idx").over(by_feature), F.col("idx")).cast("int")
    )


def price_totals(houses: DataFrame) -> DataFrame:
    """Number of sale rows and their total price."""
    return houses.agg(F.count(F.lit(1)).alias("sales"), F.sum("price").alias("total_price"))


def price_per_sqft_by_zipcode(houses: DataFrame) -> DataFrame:
    """Sales, mean price and mean price per square foot (sqft_living > 0) per zipcode."""
    per_sqft = F.when(F.col("sqft_living") > 0, F.col("price") / F.col("sqft_living"))
    return houses.groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg("price").alias("avg_price"),
        F.avg(per_sqft).alias("avg_price_per_sqft"),
    )


def price_square_roots(houses: DataFrame) -> DataFrame:
    """Each sale's price and its square root (NaN for a negative price)."""
    return houses.select("id", "price", F.sqrt("price").alias("price_sqrt"))


def holdout_split(houses: DataFrame, holdout_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """All rows plus ``split`` ('train' or 'holdout'), fixed by each row's content."""
    return hash_split_column(houses, holdout_fraction, seed)


def _model_rows(houses: DataFrame) -> DataFrame:
    return houses.where(F.col("sqft_living") > 0).withColumn(
        "above_share", F.col("sqft_above") / F.col("sqft_living")
    )


def price_model(
    houses: DataFrame,
    out_dir: str,
    seed: int = 42,
    reg_params=REG_PARAMS,
    elastic_net_params=ELASTIC_NET_PARAMS,
    parallelism: int = 9,
) -> DataFrame:
    """Fit the tuned price model; write model, holdout predictions and coefficients.

    Returns one row per metric: train/holdout R-squared and RMSE and the
    chosen regularisation and L1/L2 mix.
    """
    train, holdout = hash_split(_model_rows(houses), 0.2, seed)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        encode, vectors = one_hot_stages(train, CATEGORY_COLUMNS)
        numeric = ["bedrooms", "bathrooms", "sqft_living", "floors", "above_share"]
        lr = LinearRegression(labelCol="price", featuresCol="features")
        grid = (
            ParamGridBuilder()
            .addGrid(lr.regParam, list(reg_params))
            .addGrid(lr.elasticNetParam, list(elastic_net_params))
            .build()
        )
        tuner = TrainValidationSplit(
            estimator=lr,
            estimatorParamMaps=grid,
            evaluator=RegressionEvaluator(labelCol="price", metricName="r2"),
            trainRatio=0.8,
            seed=seed,
            parallelism=parallelism,
        )
        pipeline = Pipeline(stages=[*encode, assembler(numeric + vectors + ["waterfront"]), tuner])
        model = pipeline.fit(train)
        model.write().save(f"{out_dir}/model")
        best = model.stages[-1].bestModel

        scored_train = model.transform(train).withColumn("subset", F.lit("train"))
        scored_holdout = model.transform(holdout).withColumn("subset", F.lit("holdout"))
        scored_holdout.select("id", "price", "prediction").write.mode("errorifexists").parquet(
            f"{out_dir}/holdout_predictions"
        )
        names = ["intercept"] + feature_names(scored_holdout)
        values = [float(best.intercept)] + [float(v) for v in best.coefficients]
        houses.sparkSession.createDataFrame(
            list(zip(names, values)), "feature string, coefficient double"
        ).coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/coefficients")

        metrics = regression_metrics(
            scored_train.select("subset", "price", "prediction").unionByName(
                scored_holdout.select("subset", "price", "prediction")
            ),
            label="price",
            group="subset",
        )
        long = metrics.select(
            F.explode(
                F.array(
                    F.struct(F.concat("subset", F.lit("_r2")).alias("metric"), F.col("r2").alias("value")),
                    F.struct(F.concat("subset", F.lit("_rmse")).alias("metric"), F.col("rmse").alias("value")),
                )
            ).alias("m")
        ).select("m.metric", "m.value")
        params = houses.sparkSession.createDataFrame(
            [("reg_param", float(best.getRegParam())), ("elastic_net_param", float(best.getElasticNetParam()))],
            "metric string, value double",
        )
        long.unionByName(params).write.mode("errorifexists").parquet(f"{out_dir}/metrics")
    finally:
        train.unpersist()
    return houses.sparkSession.read.parquet(f"{out_dir}/metrics")


# --------------------------------------------------------------------------
# Jobs over a data folder


def _houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "house_sales")


def run_house_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_correlations(_houses(spark, data_dir))


def run_house_price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_correlations(_houses(spark, data_dir))


def run_house_category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_encoding(_houses(spark, data_dir))


def run_house_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_split(_houses(spark, data_dir))


def run_house_price_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_totals(_houses(spark, data_dir))


def run_price_per_sqft_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_per_sqft_by_zipcode(_houses(spark, data_dir))


def run_price_square_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_square_roots(_houses(spark, data_dir))


def run_house_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_model(_houses(spark, data_dir), job_dir(spark, "house_price_model"))


# --------------------------------------------------------------------------
# The same reports in plain SQL over the exported table.

HOUSE_FEATURE_CORRELATIONS_SQL = (
    "SELECT a AS col_a, b AS col_b, CASE WHEN a = b THEN (CASE WHEN isnan(c) OR c IS NULL THEN NULL ELSE 1.0 END) "
    "WHEN isnan(c) THEN NULL ELSE c END AS corr FROM ("
    + " UNION ALL ".join(
        f"SELECT '{a}' AS a, '{b}' AS b, corr(coalesce(CAST({a} AS DOUBLE), 0), coalesce(CAST({b} AS DOUBLE), 0)) AS c FROM house_sales"
        for a in KEPT_COLUMNS
        for b in KEPT_COLUMNS
    )
    + ")"
)

HOUSE_PRICE_CORRELATIONS_SQL = (
    "SELECT col_a AS col, corr FROM (" + HOUSE_FEATURE_CORRELATIONS_SQL + ") WHERE col_b = 'price'"
)

HOUSE_CATEGORY_ENCODING_SQL = (
    "WITH v AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value FROM house_sales WHERE {c} IS NOT NULL"
        for c in CATEGORY_COLUMNS
    )
    + """),
counts AS (SELECT feature, value, count(*) AS rows FROM v GROUP BY feature, value),
indexed AS (
  SELECT feature, value, rows,
         CAST(row_number() OVER (PARTITION BY feature ORDER BY rows DESC, value) - 1 AS INTEGER) AS idx
  FROM counts)
SELECT feature, value, rows, idx,
       CASE WHEN idx < max(idx) OVER (PARTITION BY feature) THEN idx END AS slot
FROM indexed
"""
)

HOUSE_PRICE_TOTALS_SQL = "SELECT count(*) AS sales, sum(price) AS total_price FROM house_sales"

PRICE_PER_SQFT_BY_ZIPCODE_SQL = """
SELECT zipcode, count(*) AS sales, avg(price) AS avg_price,
       avg(CASE WHEN sqft_living > 0 THEN price / sqft_living END) AS avg_price_per_sqft
FROM house_sales GROUP BY zipcode
"""

PRICE_SQUARE_ROOTS_SQL = """
SELECT id, price, CASE WHEN price < 0 THEN 'NaN'::DOUBLE ELSE sqrt(price) END AS price_sqrt
FROM house_sales
"""
