"""Declared schemas of the platform's exported tables and their readers.

Every table is one Parquet file (or folder) named after the table inside a
data folder.  Reading with a declared schema means a changed export fails
loudly instead of silently re-typing a column, and Catalyst still prunes
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Column names and types of every exported table.
SCHEMAS: dict[str, T.StructType] = {
    "chapter_views": _schema(
        ("user_id", T.LongType()),
        ("chapter_id", T.LongType()),
        ("viewed_at", _NTZ),
        ("received_at", _NTZ),
        ("shard", T.StringType()),
    ),
    "chapters": _schema(("chapter_id", T.LongType()), ("course_id", T.LongType())),
    "courses": _schema(("course_id", T.LongType()), ("title", T.StringType())),
    "subtitle_lines": _schema(
        ("file_name", T.StringType()),
        ("line_no", T.IntegerType()),
        ("line", T.StringType()),
    ),
    "stopwords": _schema(("word", T.StringType())),
    "server_logs": _schema(
        ("level", T.StringType()),
        ("datetime", T.StringType()),
        ("received_at", _NTZ),
    ),
    "exam_results": _schema(
        ("student_id", T.LongType()),
        ("exam_center_id", T.StringType()),
        ("subject", T.StringType()),
        ("year", T.StringType()),
        ("quarter", T.StringType()),
        ("score", T.StringType()),
        ("grade", T.StringType()),
    ),
    "gym_competitors": _schema(
        ("CompetitorID", T.LongType()),
        ("Gender", T.StringType()),
        ("Age", T.IntegerType()),
        ("Height", T.IntegerType()),
        ("Weight", T.IntegerType()),
        ("NoOfReps", T.IntegerType()),
    ),
    "house_sales": _schema(
        ("id", T.LongType()),
        ("date", T.StringType()),
        ("price", T.DoubleType()),
        ("bedrooms", T.IntegerType()),
        ("bathrooms", T.DoubleType()),
        ("sqft_living", T.IntegerType()),
        ("sqft_lot", T.IntegerType()),
        ("floors", T.DoubleType()),
        ("waterfront", T.IntegerType()),
        ("view", T.IntegerType()),
        ("condition", T.IntegerType()),
        ("grade", T.IntegerType()),
        ("sqft_above", T.IntegerType()),
        ("sqft_basement", T.IntegerType()),
        ("yr_built", T.IntegerType()),
        ("yr_renovated", T.IntegerType()),
        ("zipcode", T.IntegerType()),
        ("lat", T.DoubleType()),
        ("long", T.DoubleType()),
        ("sqft_living15", T.IntegerType()),
        ("sqft_lot15", T.IntegerType()),
    ),
    "subscribers": _schema(
        ("customer_id", T.LongType()),
        ("observation_date", T.StringType()),
        ("is_cancelled", T.BooleanType()),
        ("payment_method_type", T.StringType()),
        ("country", T.StringType()),
        ("rebill_period_in_months", T.IntegerType()),
        ("age", T.IntegerType()),
        ("firstSub", T.IntegerType()),
        ("all_time_views", T.IntegerType()),
        ("last_month_views", T.IntegerType()),
        ("next_month_views", T.IntegerType()),
    ),
    "free_trials": _schema(
        ("trial_id", T.LongType()),
        ("country", T.StringType()),
        ("payments_made", T.IntegerType()),
        ("rebill_period", T.IntegerType()),
        ("chapter_access_count", T.IntegerType()),
        ("seconds_watched", T.IntegerType()),
    ),
    "course_ratings": _schema(
        ("userId", T.LongType()),
        ("courseId", T.LongType()),
        ("proportionWatched", T.DoubleType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one exported table from ``data_dir`` with its declared schema.

    A declared column that the files lack raises an error that names it,
    rather than reading as NULL.
    """
    path = table_path(data_dir, name)
    if name not in SCHEMAS:
        return spark.read.parquet(path)
    found = spark.read.parquet(path)
    missing = set(SCHEMAS[name].names) - set(found.columns)
    if missing:
        raise ValueError(f"table {name} lacks the columns {', '.join(sorted(missing))}")
    declared = found.select(*SCHEMAS[name].names)
    # Opened again only if the files' types differ from the declared ones.
    return declared if declared.schema == SCHEMAS[name] else spark.read.schema(SCHEMAS[name]).parquet(path)
