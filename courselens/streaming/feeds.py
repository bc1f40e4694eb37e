"""Streaming sources: exported tables replayed as file streams, and live feeds.

Every feed is normalised to a streaming DataFrame with the table's declared
schema, so the same transformations serve a replay (tests, backfills) and a
live source.  Live feeds need their connector on the cluster: the socket
source is built into Spark; the Kafka source needs the ``spark-sql-kafka``
package.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselens.sources.tables import SCHEMAS, table_path


def table_feed(
    spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Replay an exported table as a stream of its files, with the declared schema.

    A table stored as a folder streams its part files; a table stored as one
    file is picked out of ``data_dir`` by name, since a file stream reads
    folders.  Which of the two it is comes from the table's file listing, so
    it works the same on local and distributed file systems.
    """
    path = table_path(data_dir, table)
    name = os.path.basename(path.rstrip("/"))
    files = spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles()
    single_file = any(f.rstrip("/").endswith("/" + name) for f in files)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if single_file:
        return reader.option("pathGlobFilter", name).parquet(data_dir)
    return reader.parquet(path)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket as (value string, timestamp) with arrival time."""
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
    )


def topic_messages(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest"
) -> DataFrame:
    """The messages of a topic as they were sent: (value binary, timestamp)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .select("value", "timestamp")
    )


def decoded(messages: DataFrame, name: str = "value") -> DataFrame:
    """(``name``, timestamp): the text that each message (value binary, timestamp) encodes in UTF-8.

    A NULL value stays NULL; bytes that are no UTF-8 become the replacement character.
    """
    return messages.select(F.make_valid_utf8(F.col("value").cast("string")).alias(name), "timestamp")


def topic_values(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest"
) -> DataFrame:
    """A message topic as (value string, timestamp), the payload decoded as text."""
    return decoded(topic_messages(spark, bootstrap_servers, topic, starting_offsets))


def log_lines_as_rows(lines: DataFrame) -> DataFrame:
    """``LEVEL,<date text>`` feed lines as (level, datetime, received_at)."""
    return lines.select(
        F.substring_index("value", ",", 1).alias("level"),
        F.when(F.instr("value", ",") > 0, F.expr("substr(value, instr(value, ',') + 1)")).alias("datetime"),
        F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
    )
