"""History of subscribers' terms, merged from the monthly exports.

The history has one row per subscriber and unbroken period on the same terms.
Exports may come in any order, alone or together, and more than once: a period
keeps the dates of its exports, so an export that arrives late can extend a
period, join two, or split one that it contradicts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courselens.session import job_dir
from courselens.sources.tables import read_table
from courselens.streaming.outputs import latest_version, numbered_folders

TERMS = ["is_cancelled", "payment_method_type", "country", "rebill_period_in_months"]
PERIOD_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("exports", T.ArrayType(T.StringType())),
        T.StructField("is_cancelled", T.BooleanType()),
        T.StructField("payment_method_type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("rebill_period_in_months", T.IntegerType()),
    ]
)


def merge_exports(periods: DataFrame, snapshots: DataFrame) -> DataFrame | None:
    """``periods`` with the exports in ``snapshots`` that they lack; None if they lack none.

    Rows without a customer or a date are left out.  Of several rows for one
    customer and date, that with the smallest terms counts.
    """
    snapshots = snapshots.where("customer_id is not null and observation_date is not null")
    # One date an export: a few each year.
    known = {r.date for r in periods.select(F.explode("exports").alias("date")).distinct().collect()}
    new = sorted({r.observation_date for r in snapshots.select("observation_date").distinct().collect()} - known)
    if not new:
        return None
    dates = F.array(*map(F.lit, sorted(known | set(new))))
    first, last = F.element_at("exports", 1), F.element_at("exports", -1)

    # A period with a new export inside is taken apart and put together again below.
    inside = F.exists(F.array(*map(F.lit, new)), lambda date: (date > first) & (date < last))
    pieces = F.when(inside, F.transform("exports", lambda date: F.array(date))).otherwise(F.array("exports"))
    kept = periods.select("customer_id", F.explode(pieces).alias("exports"), *TERMS)
    added = (
        snapshots.where(F.col("observation_date").isin(new))
        .groupBy("customer_id", "observation_date")
        .agg(F.min(F.struct(*TERMS)).alias("terms"))
        .select("customer_id", F.array("observation_date").alias("exports"), "terms.*")
    )

    in_order = Window.partitionBy("customer_id").orderBy("first")
    terms = F.struct(*TERMS)
    follows = (F.lag("to").over(in_order) + 1 == F.col("from")) & F.lag(terms).over(in_order).eqNullSafe(terms)
    return (
        kept.unionByName(added)
        .withColumns({"first": first, "from": F.array_position(dates, first), "to": F.array_position(dates, last)})
        .withColumn("starts", (~F.coalesce(follows, F.lit(False))).cast("int"))
        .withColumn("period", F.sum("starts").over(in_order))
        .groupBy("customer_id", "period")
        .agg(F.flatten(F.array_sort(F.collect_list("exports"))).alias("exports"), F.first(terms).alias("terms"))
        .select("customer_id", "exports", "terms.*")
    )


def load_exports(snapshots: DataFrame, table_dir: str) -> DataFrame:
    """Merge the exports in ``snapshots`` into the history under ``table_dir``; return the history.

    Every merge writes a new version, which counts once it is complete.  An
    export that the history has already changes nothing.
    """
    spark = snapshots.sparkSession
    merged = merge_exports(latest_version(spark, table_dir, PERIOD_SCHEMA), snapshots)
    if merged is not None:
        version = max(numbered_folders(spark, table_dir), default=-1) + 1
        merged.write.mode("errorifexists").parquet(f"{table_dir}/batch_id={version}")
    return subscriber_history(spark, table_dir)


def subscriber_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per subscriber and unbroken period on the same terms."""
    return latest_version(spark, table_dir, PERIOD_SCHEMA).select(
        "customer_id",
        F.element_at("exports", 1).alias("valid_from"),
        F.element_at("exports", -1).alias("valid_to"),
        F.size("exports").cast("long").alias("snapshots"),
        *TERMS,
    )


def run_load_subscriber_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all monthly exports into a fresh history."""
    return load_exports(read_table(spark, data_dir, "subscribers"), job_dir(spark, "subscriber_history"))


LOAD_SUBSCRIBER_HISTORY_SQL = """
WITH kept AS (
  SELECT customer_id, observation_date, is_cancelled, payment_method_type, country, rebill_period_in_months
  FROM subscribers WHERE customer_id IS NOT NULL AND observation_date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY customer_id, observation_date
    ORDER BY is_cancelled NULLS FIRST, payment_method_type NULLS FIRST, country NULLS FIRST,
             rebill_period_in_months NULLS FIRST) = 1),
placed AS (SELECT *, dense_rank() OVER (ORDER BY observation_date) AS place FROM kept),
islands AS (
  SELECT *, place - row_number() OVER (
    PARTITION BY customer_id, is_cancelled, payment_method_type, country, rebill_period_in_months
    ORDER BY place) AS island
  FROM placed)
SELECT customer_id, min(observation_date) AS valid_from, max(observation_date) AS valid_to,
       count(*) AS snapshots, is_cancelled, payment_method_type, country, rebill_period_in_months
FROM islands
GROUP BY customer_id, island, is_cancelled, payment_method_type, country, rebill_period_in_months
"""
