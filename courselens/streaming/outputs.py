"""Folders that streaming jobs write, one for each micro-batch, and how they are read.

A batch that is run again after a stop writes its own folder anew, and nothing
else.  The next batch starts only when a folder is complete, so at most the
newest one can be half-written; readers leave it out until Spark's success
marker is there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS = "_SUCCESS"
# Complete tables of one run that stay for readers still at them.
VERSIONS_KEPT = 10


def _file_system(spark: SparkSession, path: str):
    """(file system, location) of ``path``, whatever store it is in."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def numbered_folders(spark: SparkSession, path: str, name: str = "batch_id") -> list[int]:
    """The numbers of the folders ``<name>=<number>`` right under ``path``, in order; a single listing."""
    files, location = _file_system(spark, path)
    found = [f.getPath().getName() for f in files.listStatus(location)] if files.exists(location) else []
    return sorted(int(f.removeprefix(f"{name}=")) for f in found if f.startswith(f"{name}="))


def complete_batches(spark: SparkSession, path: str, name: str = "batch_id") -> list[int]:
    """As :func:`numbered_folders`, without the newest folders that are still being written or were never finished."""
    numbers = numbered_folders(spark, path, name)
    while numbers:
        files, marker = _file_system(spark, f"{path}/{name}={numbers[-1]}/{SUCCESS}")
        if files.exists(marker):
            break
        numbers.pop()
    return numbers


def read_folders(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """The rows of these Parquet folders alone; none without folders."""
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_batches(path: str) -> Callable[[DataFrame, int], None]:
    """A sink that writes each batch to a folder of its own."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def write_versions(path: str, kept: int = VERSIONS_KEPT) -> Callable[[DataFrame, int], None]:
    """A sink for complete tables: each batch is a new version, read by :func:`latest_version`.

    Of the versions that this run wrote itself, only the newest ``kept`` stay.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        version = f"{path}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(version)
        written.append(version)
        while len(written) > kept:
            files, location = _file_system(batch.sparkSession, written.pop(0))
            files.delete(location, True)

    return write


def latest_version(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest complete table that :func:`write_versions` wrote; no rows before the first."""
    return read_folders(spark, [f"{path}/batch_id={n}" for n in complete_batches(spark, path)[-1:]], schema)
