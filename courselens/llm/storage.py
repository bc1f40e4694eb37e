"""Intermediate tables in the shared work folder, and readers for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courselens.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    What follows reads the files, so it neither recomputes ``df`` nor depends
    on the executors that made it.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
