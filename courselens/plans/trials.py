"""Free trials: country groups, conversion rates, watch-time quantiles and conversion models.

A trial converts when it made at least one payment.  The models predict
conversion from the country group (as a frequency index, not one-hot),
rebill period, chapters accessed and seconds watched, on a reproducible
90/10 holdout keyed on ``trial_id``.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselens.functions.rules import EUROPE_CODES, converted_label, country_group
from courselens.ml.features import assembler, hash_split
from courselens.ml.metrics import accuracy
from courselens.session import job_dir
from courselens.sources.tables import read_table

FEATURES = ["country_group_idx", "rebill_period", "chapter_access_count", "seconds_watched"]
QUANTILES = (0.5, 0.9, 0.99)


def with_country_group(trials: DataFrame) -> DataFrame:
    """All columns plus ``country_group``."""
    return trials.withColumn("country_group", country_group(F.col("country")))


def country_groups(trials: DataFrame) -> DataFrame:
    """trial_id, country as stored, and its group (US, UK, India, EUROPE, OTHER)."""
    return with_country_group(trials).select("trial_id", "country", "country_group")


def conversion_rates(trials: DataFrame) -> DataFrame:
    """Trials, conversions and conversion rate per (country group, rebill period)."""
    return (
        with_country_group(trials)
        .groupBy("country_group", "rebill_period")
        .agg(
            F.count(F.lit(1)).alias("trials"),
            F.count(F.when(F.col("payments_made") >= 1, 1)).alias("converted"),
        )
        .withColumn("conversion_rate", F.col("converted").cast("double") / F.col("trials"))
    )


def watch_time_quantiles(trials: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of seconds watched per rebill period (rank error about 1/accuracy).

    One mergeable sketch per group and partition, so no group is sorted whole.
    """
    q = [float(x) for x in quantiles]
    sketch = F.percentile_approx("seconds_watched", q, accuracy)
    return (
        trials.groupBy("rebill_period")
        .agg(sketch.alias("values"))
        .select(
            "rebill_period",
            F.explode(F.arrays_zip(F.array(*[F.lit(x) for x in q]).alias("q"), F.col("values").alias("v"))).alias("z"),
        )
        .select("rebill_period", F.col("z.q").alias("q"), F.col("z.v").cast("int").alias("seconds"))
    )


def _labelled(trials: DataFrame) -> DataFrame:
    return with_country_group(trials.where(F.col("country").isNotNull())).withColumn(
        "label", converted_label(F.col("payments_made"))
    )


def _split(trials: DataFrame, seed: int):
    return hash_split(_labelled(trials), 0.1, seed, key_cols=["trial_id"])


def _pipeline(classifier) -> Pipeline:
    indexer = StringIndexer(
        inputCol="country_group", outputCol="country_group_idx", handleInvalid="keep"
    )
    return Pipeline(stages=[indexer, assembler(FEATURES), classifier])


def fit_tree(train: DataFrame, seed: int = 42):
    """Index the country group, assemble the features and fit one depth-3 Gini tree."""
    tree = DecisionTreeClassifier(
        labelCol="label", featuresCol="features", maxDepth=3, maxBins=32, impurity="gini", seed=seed
    )
    return _pipeline(tree).fit(train)


def fit_forest(train: DataFrame, seed: int = 42):
    """As :func:`fit_tree`, with ten depth-3 trees on bootstrap samples."""
    forest = RandomForestClassifier(
        labelCol="label",
        featuresCol="features",
        numTrees=10,
        maxDepth=3,
        maxBins=32,
        impurity="gini",
        bootstrap=True,
        seed=seed,
    )
    return _pipeline(forest).fit(train)


def _scored(model, holdout: DataFrame) -> DataFrame:
    """Holdout predictions; a forest's trees vote, and a tie goes by their class shares."""
    scored, prediction = model.transform(holdout), F.col("prediction")
    trees = getattr(model.stages[-1], "trees", [])
    for i, tree in enumerate(trees):
        tree = tree.copy().setPredictionCol(f"vote_{i}").setRawPredictionCol("").setProbabilityCol("")
        scored = tree.transform(scored)
    if trees:
        ones = sum(F.col(f"vote_{i}") for i in range(len(trees)))
        prediction = F.when(ones * 2 > len(trees), 1).when(ones * 2 < len(trees), 0).otherwise(prediction)
    return scored.select("trial_id", "label", prediction.cast("int").alias("prediction"))


def conversion_tree(trials: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """Holdout predictions of the depth-3 tree; the tree and its accuracy are written."""
    train, holdout = _split(trials, seed)
    model = fit_tree(train, seed)
    model.write().save(f"{out_dir}/tree")
    scored = _scored(model, holdout)
    scored.write.mode("errorifexists").parquet(f"{out_dir}/holdout_predictions")
    result = trials.sparkSession.read.parquet(f"{out_dir}/holdout_predictions")
    accuracy(result).withColumn("model", F.lit("tree")).write.mode("errorifexists").parquet(
        f"{out_dir}/accuracy"
    )
    return result


def conversion_forest(trials: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """Holdout predictions of the 10-tree forest; forest and tree accuracies are written side by side."""
    train, holdout = _split(trials, seed)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        forest = fit_forest(train, seed)
        tree = fit_tree(train, seed)
    finally:
        train.unpersist()
    forest.write().save(f"{out_dir}/forest")
    scored = _scored(forest, holdout)
    scored.write.mode("errorifexists").parquet(f"{out_dir}/holdout_predictions")
    result = trials.sparkSession.read.parquet(f"{out_dir}/holdout_predictions")
    comparison = accuracy(result).withColumn("model", F.lit("forest")).unionByName(
        accuracy(_scored(tree, holdout)).withColumn("model", F.lit("tree"))
    )
    comparison.write.mode("errorifexists").parquet(f"{out_dir}/accuracy")
    return result


_NODE = re.compile(r"^(\s*)(If|Predict)\s*:?\s*\(?(.*?)\)?$")
_CATEGORIES = re.compile(r"\{([\d.,]+)\}")


def tree_rules(trials: DataFrame, seed: int = 42) -> DataFrame:
    """The fitted tree, one row per node: node (pre-order), depth, kind, rule and prediction.

    A split's rule is the condition that leads to the next row; otherwise the
    other branch is taken.  A leaf has the predicted class instead.  Read from
    the model's printed form, with names for features and country groups.  The
    tree has at most 2^4 - 1 nodes, so this runs on the driver.
    """
    model = fit_tree(_split(trials, seed)[0], seed)
    groups = [*model.stages[0].labels, "unknown"]

    def named(match: re.Match) -> str:
        return "{" + ", ".join(groups[int(float(index))] for index in match[1].split(",")) + "}"

    nodes = [match.groups() for line in model.stages[-1].toDebugString.splitlines()[1:] if (match := _NODE.match(line))]
    top = min((len(indent) for indent, _, _ in nodes), default=0)
    rows = []
    for number, (indent, kind, text) in enumerate(nodes):
        for i, name in enumerate(FEATURES):
            text = text.replace(f"feature {i} ", f"{name.removesuffix('_idx')} ")
        leaf = kind == "Predict"
        rule, prediction = (None, int(float(text))) if leaf else (_CATEGORIES.sub(named, text), None)
        rows.append((number, len(indent) - top, "leaf" if leaf else "split", rule, prediction))
    return trials.sparkSession.createDataFrame(rows, "node int, depth int, kind string, rule string, prediction int")


# --------------------------------------------------------------------------
# Jobs over a data folder


def _trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "free_trials")


def run_trial_country_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_groups(_trials(spark, data_dir))


def run_trial_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion_rates(_trials(spark, data_dir))


def run_approx_watch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return watch_time_quantiles(_trials(spark, data_dir))


def run_trial_conversion_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion_tree(_trials(spark, data_dir), job_dir(spark, "trial_conversion_tree"))


def run_trial_conversion_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion_forest(_trials(spark, data_dir), job_dir(spark, "trial_conversion_forest"))


def run_trial_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "trial_conversion_forest")
    conversion_forest(_trials(spark, data_dir), out)
    return spark.read.parquet(f"{out}/accuracy").select("model", "accuracy")


def run_trial_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_rules(_trials(spark, data_dir))


# --------------------------------------------------------------------------
# The same reports in plain SQL over the exported table.

_GROUP_SQL = f"""
CASE WHEN country IS NULL THEN NULL
     WHEN country IN ('US', 'UK') THEN country
     WHEN country = 'IN' THEN 'India'
     WHEN country IN ({", ".join(f"'{c}'" for c in EUROPE_CODES)}) THEN 'EUROPE'
     ELSE 'OTHER' END
"""

TRIAL_COUNTRY_GROUPS_SQL = f"SELECT trial_id, country, {_GROUP_SQL} AS country_group FROM free_trials"

TRIAL_CONVERSION_RATES_SQL = f"""
SELECT {_GROUP_SQL} AS country_group, rebill_period, count(*) AS trials,
       count(CASE WHEN payments_made >= 1 THEN 1 END) AS converted,
       count(CASE WHEN payments_made >= 1 THEN 1 END) / count(*) AS conversion_rate
FROM free_trials GROUP BY 1, 2
"""
