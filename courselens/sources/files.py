"""Readers for the platform's raw file exports (CSV shards and text files).

All readers take explicit schemas: inference costs an extra pass over the
data and silently changes types when an export changes.  Each row keeps the
name of the file it came from where the jobs need it (``shard``,
``file_name``), taken from Spark's hidden ``_metadata`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of one view-export shard, in file order (the shard is the file name).
VIEW_SHARD_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("chapter_id", T.LongType()),
        T.StructField("viewed_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    header: bool = False,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """CSV files (a path, a glob or a list; duplicates across files kept) with a declared schema.

    ``PERMISSIVE`` turns a field that does not parse into NULL so the row can
    be quarantined; ``FAILFAST`` stops the job instead.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", mode)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """CSV with a header and column types inferred from the data.

    Inference reads the files an extra time and types can change between
    exports; prefer :func:`read_csv` with a declared schema for production jobs.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )


def read_view_shards(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Headerless view-export shards as (user_id, chapter_id, viewed_at, received_at, shard)."""
    return read_csv(spark, paths, VIEW_SHARD_SCHEMA).select(
        *VIEW_SHARD_SCHEMA.fieldNames(), F.col("_metadata.file_name").alias("shard")
    )


def read_all_text_csv(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """CSV with a header where every column is read as text (typing happens later, strictly)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_csv(spark, paths, schema, header=True)


def read_text_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Text files as (file_name, line_no, line), one row per line, line numbers from 1.

    Lines end with a line feed, after a carriage return or not.  Spark splits a
    large file over several tasks, each of which knows only where its lines
    stand within the split.  A first pass counts the lines of every split; the
    sum over a file's earlier splits then makes the numbers exact.
    """
    text = spark.read.text(list(paths) if not isinstance(paths, str) else paths, lineSep="\n")
    split = ["path", "start"]
    # Rows of a split follow each other, so their ids do too.
    lines = text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_name").alias("file_name"),
        F.monotonically_increasing_id().alias("id"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    counts = lines.groupBy(*split).agg(F.min("id").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("lines").over(earlier), F.lit(0))
    offsets = counts.select(*split, (before - F.col("first") + 1).alias("offset"))
    return lines.join(offsets, split).select(
        "file_name", (F.col("id") + F.col("offset")).cast("int").alias("line_no"), "line"
    )


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as a text folder, one line per row, in parallel."""
    lines.write.mode("errorifexists").text(path)
