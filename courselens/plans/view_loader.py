"""Loading sharded view exports into one de-duplicated views table.

A view is identified by (user_id, chapter_id, viewed_at).  Rows without a
chapter or a view time are quarantined with their shard and a reason.  Among
accepted rows sharing an identity, the table keeps the earliest
``received_at`` and the shard that delivered it (ties: smallest shard name).

Loads are append-only, idempotent and order-free:

* each load stages its rows in new folders named by a time-ordered load id; the
  list of its shards and their days, written last, marks it complete;
* what counts of a shard is its latest complete load, so reloading a shard
  replaces it, and a load that stopped part-way is ignored until it is run
  again;
* publishing merges the rows of those days alone that new loads touch, read from
  the loads that have such rows, into a new folder for each day; the list of
  these days, written last, makes readers use them.  The folders of other days stay as they are and in use.

So a load costs as much as the days that it touches, however long the history.
Earlier versions of a day stay on disk; nothing is removed.  Loads may be
staged side by side, but are published by one job at a time.
"""

from __future__ import annotations

import os
import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courselens.session import job_dir
from courselens.sources.tables import SCHEMAS, read_table

IDENTITY = ["user_id", "chapter_id", "viewed_at"]
STAGED_SCHEMA = SCHEMAS["chapter_views"]
QUARANTINE_SCHEMA = T.StructType(STAGED_SCHEMA.fields + [T.StructField("reason", T.StringType())])
LOADS_SCHEMA = T.StructType(
    [T.StructField("shard", T.StringType()), T.StructField("day", T.DateType()), T.StructField("load", T.StringType())]
)
# A publication lists the loads that it took in, and the days that it went over.
PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("load", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("has_views", T.BooleanType()),
        T.StructField("version", T.StringType()),
    ]
)


def _reason():
    return (
        F.when(F.col("chapter_id").isNull(), F.lit("missing chapter_id"))
        .when(F.col("viewed_at").isNull(), F.lit("missing viewed_at"))
    )


def accepted_views(rows: DataFrame) -> DataFrame:
    """Rows with both a chapter and a view time."""
    return rows.where(_reason().isNull()).select(*STAGED_SCHEMA.fieldNames())


def rejected_views(rows: DataFrame) -> DataFrame:
    """Rows missing a chapter or a view time, with the reason."""
    return rows.withColumn("reason", _reason()).where(F.col("reason").isNotNull()).select(
        *QUARANTINE_SCHEMA.fieldNames()
    )


def merge_views(rows: DataFrame) -> DataFrame:
    """One row per view identity: earliest received_at and the (smallest) shard holding it.

    ``min(struct(received_at, shard))`` combines on the map side, so a view
    re-sent many times costs one partial row per partition.
    """
    first = F.min(F.struct("received_at", "shard")).alias("first")
    return rows.groupBy(*IDENTITY).agg(first).select(
        *IDENTITY, F.col("first.received_at").alias("received_at"), F.col("first.shard").alias("shard")
    )


def new_load_id() -> str:
    """A load id that sorts by time: nanoseconds since the epoch plus a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def stage_load(rows: DataFrame, table_dir: str, load_id: str | None = None) -> str:
    """Stage one load of shard rows under ``table_dir`` in new folders; return its id.

    Accepted and rejected rows are written first and the load's shards and
    days last: a load counts only once they exist, so a load that stopped
    part-way is ignored and simply run again.
    """
    load_id = load_id or new_load_id()
    for frame, sub in ((accepted_views(rows), "staged"), (rejected_views(rows), "quarantine")):
        frame.write.mode("errorifexists").parquet(os.path.join(table_dir, sub, f"load={load_id}"))
    # A shard whose rows were all rejected is listed without a day.
    day = F.when(_reason().isNull(), F.to_date("viewed_at")).alias("day")
    rows.select("shard", day).distinct().coalesce(1).write.mode("errorifexists").parquet(
        os.path.join(table_dir, "loads", f"load={load_id}")
    )
    return load_id


def _read(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """The Parquet files under ``paths``; no rows if there are none."""
    try:
        return spark.read.schema(schema).parquet(*([paths] if isinstance(paths, str) else paths))
    except AnalysisException:
        return spark.createDataFrame([], schema)


def complete_loads(spark: SparkSession, table_dir: str) -> DataFrame:
    """(shard, day, load): which shards, with rows of which days, every complete load carried."""
    return _read(spark, os.path.join(table_dir, "loads"), LOADS_SCHEMA)


def latest_loads(loads: DataFrame) -> DataFrame:
    """(shard, load): the latest of ``loads`` of every shard."""
    return loads.groupBy("shard").agg(F.max("load").alias("load"))


def _rows_of_loads(spark: SparkSession, table_dir: str, sub: str, schema: T.StructType, loads: list[Row]) -> DataFrame:
    """The rows that each (shard, load) brought, read from the folders of these loads alone."""
    if not loads:
        return spark.createDataFrame([], schema)
    parts = [
        _read(spark, os.path.join(table_dir, sub, f"load={name}"), schema).withColumn("load", F.lit(name))
        for name in sorted({load for _, load in loads})
    ]
    wanted = spark.createDataFrame(loads, "shard string, load string")
    return reduce(DataFrame.union, parts).join(wanted, ["shard", "load"], "left_semi").select(*schema.fieldNames())


def quarantined_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rejected rows of every shard with the reason, as of the shard's latest complete load."""
    latest = latest_loads(complete_loads(spark, table_dir)).collect()
    return _rows_of_loads(spark, table_dir, "quarantine", QUARANTINE_SCHEMA, latest)


def views_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The published de-duplicated views: each day as it was last published."""
    published = _read(spark, os.path.join(table_dir, "published"), PUBLISHED_SCHEMA).where("day is not null")
    # One row per day of history.
    latest = published.groupBy("day").agg(F.max(F.struct("version", "has_views")).alias("last")).where("last.has_views")
    paths = [os.path.join(table_dir, "views", f"version={r.last.version}", f"day={r.day}") for r in latest.collect()]
    return _read(spark, sorted(paths), STAGED_SCHEMA) if paths else spark.createDataFrame([], STAGED_SCHEMA)


def _days_to_publish(spark: SparkSession, table_dir: str) -> list[Row]:
    """What new loads touch: (day, current, new), the loads that count for the day and the unpublished ones.

    A reloaded shard also touches the days of its earlier loads.  The day is
    NULL for shards without accepted rows.
    """
    published = _read(spark, os.path.join(table_dir, "published"), PUBLISHED_SCHEMA).select("load").distinct()
    loads = complete_loads(spark, table_dir).join(published.withColumn("known", F.lit(True)), "load", "left")
    shard = Window.partitionBy("shard")
    loads = loads.select(
        "day",
        F.struct("shard", "load").alias("part"),
        (F.col("load") == F.max("load").over(shard)).alias("counts"),
        F.col("known").isNull().alias("new"),
        F.max(F.col("known").isNull()).over(shard).alias("touched"),
    )
    days = loads.groupBy("day").agg(
        F.collect_set(F.when(F.col("counts"), F.col("part"))).alias("current"),
        F.collect_set(F.when(F.col("new"), F.col("part.load"))).alias("new"),
        F.max("touched").alias("touched"),
    )
    return days.where("touched").drop("touched").collect()


def publish_views(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merge the loads staged since the last publication into the views table; return the table."""
    touched = _days_to_publish(spark, table_dir)
    if not touched:
        return views_table(spark, table_dir)
    version = new_load_id()
    filled = [r.day for r in touched if r.day and r.current]
    if filled:
        parts = {tuple(part) for r in touched if r.day for part in r.current}
        staged = _rows_of_loads(spark, table_dir, "staged", STAGED_SCHEMA, sorted(parts))
        day = F.to_date("viewed_at")
        merged = merge_views(staged.where(day.isin(filled))).withColumn("day", day)
        # Rebalanced by day, so that a day makes few files.
        merged.hint("rebalance", F.col("day")).write.mode("errorifexists").partitionBy("day").parquet(
            os.path.join(table_dir, "views", f"version={version}")
        )
    changes = [(load, None, False) for load in sorted({load for r in touched for load in r.new})]
    changes += [(None, r.day, bool(r.current)) for r in touched if r.day]
    spark.createDataFrame(changes, "load string, day date, has_views boolean").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(os.path.join(table_dir, "published", f"version={version}"))
    return views_table(spark, table_dir)


def load_and_publish(rows: DataFrame, table_dir: str) -> DataFrame:
    """Stage a load of shard rows and publish the merged table."""
    stage_load(rows, table_dir)
    return publish_views(rows.sparkSession, table_dir)


def run_load_chapter_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every shard of the exported views table into a fresh views table."""
    return load_and_publish(read_table(spark, data_dir, "chapter_views"), job_dir(spark, "chapter_views"))


LOAD_CHAPTER_VIEWS_SQL = """
SELECT user_id, chapter_id, viewed_at, received_at, shard FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, chapter_id, viewed_at
                               ORDER BY received_at, shard) AS n
  FROM chapter_views WHERE chapter_id IS NOT NULL AND viewed_at IS NOT NULL)
WHERE n = 1
"""
