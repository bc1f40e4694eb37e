"""Model quality figures computed as single DataFrame aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(
    predictions: DataFrame, label: str, prediction: str = "prediction", group: str | None = None
) -> DataFrame:
    """R-squared and RMSE (per ``group`` if given) in one pass.

    The total sum of squares comes from ``var_pop`` times n, Spark's
    numerically stable streaming variance, rather than ``sum(y^2) - n*mean^2``.
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    aggs = [
        F.sum((y - p) * (y - p)).alias("sse"),
        (F.var_pop(y) * F.count(y)).alias("sst"),
        F.count(y).alias("n"),
    ]
    grouped = predictions.groupBy(group) if group else predictions.groupBy()
    return grouped.agg(*aggs).select(
        *([group] if group else []),
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("sst"))).alias("r2"),
        F.sqrt(F.try_divide(F.col("sse"), F.col("n"))).alias("rmse"),
    )


def accuracy(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label, as one row ``accuracy``."""
    hit = F.when(F.col(label).cast("double") == F.col(prediction).cast("double"), 1.0).otherwise(0.0)
    return predictions.agg(F.avg(hit).alias("accuracy"))


def binary_label_rates(
    predictions: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Per class c in {0, 1}: true-positive rate, false-positive rate, and recall of class 1.

    tpr(c) = rows labelled c predicted c / rows labelled c;
    fpr(c) = rows not labelled c predicted c / rows not labelled c.
    """
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    counts = predictions.agg(
        *[
            agg.alias(f"{name}{c}")
            for c in (0, 1)
            for name, agg in (
                ("pos", F.count(F.when(y == c, 1))),
                ("tp", F.count(F.when((y == c) & (p == c), 1))),
                ("neg", F.count(F.when(y != c, 1))),
                ("fp", F.count(F.when((y != c) & (p == c), 1))),
            )
        ]
    )

    def rate(num: str, den: str):
        return F.try_divide(F.col(num).cast("double"), F.col(den))

    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("label"),
                rate(f"tp{c}", f"pos{c}").alias("tpr"),
                rate(f"fp{c}", f"neg{c}").alias("fpr"),
                rate("tp1", "pos1").alias("recall"),
            )
            for c in (0, 1)
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select("r.*")
