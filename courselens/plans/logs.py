"""Server log reports: validation, level and month counts, pivots and text export.

Raw reports group on the level exactly as written; trend reports use only
rows accepted by :func:`accepted_logs` (known level after trimming and
upper-casing, and a real ``yyyy-MM-dd HH:mm:ss`` time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselens.functions.parsing import month_name, parse_datetime
from courselens.functions.rules import MONTH_NAMES
from courselens.session import job_dir
from courselens.sources.tables import read_table

# Log levels the platform emits.
LEVELS = ("DEBUG", "INFO", "WARN", "ERROR", "FATAL")


def normalised_level(level: Column) -> Column:
    """The level with blanks trimmed, upper-cased."""
    return F.upper(F.trim(level))


def _checked(raw: DataFrame) -> DataFrame:
    level = normalised_level(F.col("level"))
    logged_at = parse_datetime(F.col("datetime"))
    reason = (
        F.when(~level.isin(*LEVELS) | level.isNull(), F.lit("unknown level"))
        .when(logged_at.isNull(), F.lit("bad datetime"))
    )
    return raw.withColumns({"_level": level, "_logged_at": logged_at, "_reason": reason})


def accepted_logs(raw: DataFrame) -> DataFrame:
    """Accepted rows: normalised level, parsed ``logged_at`` and ``received_at``."""
    return (
        _checked(raw)
        .where(F.col("_reason").isNull())
        .select(
            F.col("_level").alias("level"),
            F.col("_logged_at").alias("logged_at"),
            "received_at",
        )
    )


def rejected_logs(raw: DataFrame) -> DataFrame:
    """Rejected rows as exported, with the reason for rejection."""
    return (
        _checked(raw)
        .where(F.col("_reason").isNotNull())
        .select("level", "datetime", "received_at", F.col("_reason").alias("reason"))
    )


def load_server_logs(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted rows as the typed log table and quarantine the rest with a reason."""
    spark = raw.sparkSession
    accepted_logs(raw).write.mode("errorifexists").parquet(f"{out_dir}/server_logs")
    rejected_logs(raw).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/server_logs")


def level_counts(logs: DataFrame) -> DataFrame:
    """Rows per level exactly as written."""
    return logs.groupBy("level").agg(F.count(F.lit(1)).alias("count"))


def level_counts_from_lines(lines: DataFrame, delimiter: str = ":", column: str = "value") -> DataFrame:
    """Counts of raw log lines by their level, the text before the first ``delimiter``.

    For exports that are plain text lines such as ``INFO: player started``
    (read with ``spark.read.text``); a line without the delimiter counts whole.
    """
    level = F.substring_index(F.col(column), delimiter, 1)
    return lines.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("count"))


def level_count_lines(logs: DataFrame) -> DataFrame:
    """``LEVEL: count`` text lines, one per level."""
    return level_counts(logs).select(
        F.format_string("%s: %d", F.col("level"), F.col("count")).alias("line")
    )


def write_level_count_lines(logs: DataFrame, out_dir: str) -> DataFrame:
    """Write the per-level lines as a text folder and return them as read back."""
    path = f"{out_dir}/level_counts"
    level_count_lines(logs).write.mode("errorifexists").text(path)
    return logs.sparkSession.read.text(path).withColumnRenamed("value", "line")


def monthly_report(logs: DataFrame) -> DataFrame:
    """Rows per (level as written, month name), years pooled; December first, NULL month last."""
    month_no = F.month(parse_datetime(F.col("datetime")))
    counted = logs.groupBy("level", month_no.alias("month_no")).agg(
        F.count(F.lit(1)).alias("total")
    )
    name = F.date_format(F.make_date(F.lit(2000), F.col("month_no"), F.lit(1)), "MMMM")
    return counted.orderBy(F.desc_nulls_last("month_no"), F.asc("level")).select(
        "level", name.alias("month"), "total"
    )


# The monthly report in Spark SQL over a named view of the raw log table.
MONTHLY_REPORT_SPARK_SQL = """
SELECT level, date_format(ts, 'MMMM') AS month, count(*) AS total
FROM (
  SELECT level,
         CASE WHEN datetime RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$'
              THEN try_to_timestamp(datetime, 'yyyy-MM-dd HH:mm:ss') END AS ts
  FROM {view})
GROUP BY level, date_format(ts, 'MMMM'), month(ts)
ORDER BY month(ts) DESC NULLS LAST, level
"""


def monthly_report_sql(logs: DataFrame, view: str = "server_logs_raw") -> DataFrame:
    """:func:`monthly_report` written in Spark SQL over a temporary view of ``logs``."""
    logs.createOrReplaceTempView(view)
    return logs.sparkSession.sql(MONTHLY_REPORT_SPARK_SQL.format(view=view))


def month_pivot(logs: DataFrame) -> DataFrame:
    """One row per level with a valid row; a count column per calendar month, 0 when empty."""
    valid = logs.select(
        "level", month_name(parse_datetime(F.col("datetime"))).alias("month")
    ).where(F.col("month").isNotNull())
    pivoted = valid.groupBy("level").pivot("month", MONTH_NAMES).count().na.fill(0, MONTH_NAMES)
    return pivoted.select("level", *[F.col(m).cast("bigint").alias(m) for m in MONTH_NAMES])


def level_datetime_sets(logs: DataFrame) -> DataFrame:
    """Per level as written, the sorted distinct non-NULL date-time texts.

    Pairs are de-duplicated in a shuffle spread over (level, datetime) before
    each level's set is gathered, so repeats never travel to the level's task.
    """
    pairs = logs.select("level", "datetime").distinct()
    return pairs.groupBy("level").agg(
        F.sort_array(F.collect_list("datetime")).alias("datetimes")
    )


def level_year_month_counts(raw: DataFrame) -> DataFrame:
    """Accepted rows per normalised level, year and month number."""
    return (
        accepted_logs(raw)
        .groupBy(
            "level",
            F.year("logged_at").alias("year"),
            F.month("logged_at").alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("total"))
    )


# --------------------------------------------------------------------------
# Jobs over a data folder


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "server_logs")


def run_load_server_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_server_logs(_logs(spark, data_dir), job_dir(spark, "load_server_logs"))


def run_log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_counts(_logs(spark, data_dir))


def run_log_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_report(_logs(spark, data_dir))


def run_log_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_pivot(_logs(spark, data_dir))


def run_log_level_datetime_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_datetime_sets(_logs(spark, data_dir))


def run_log_level_year_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_year_month_counts(_logs(spark, data_dir))


def run_log_level_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_level_count_lines(_logs(spark, data_dir), job_dir(spark, "log_level_count_lines"))


# --------------------------------------------------------------------------
# The same reports in plain SQL over the exported table.

_VALID_TS = (
    "CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END"
)
_LEVEL = "upper(trim(level))"
_ACCEPTED = (
    f"{_LEVEL} IN ('DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL') AND ({_VALID_TS}) IS NOT NULL"
)

LOAD_SERVER_LOGS_SQL = f"""
SELECT {_LEVEL} AS level, {_VALID_TS} AS logged_at, received_at
FROM server_logs WHERE {_ACCEPTED}
"""

LOG_LEVEL_COUNTS_SQL = "SELECT level, count(*) AS count FROM server_logs GROUP BY level"

LOG_LEVEL_COUNT_LINES_SQL = (
    "SELECT level || ': ' || CAST(count(*) AS VARCHAR) AS line FROM server_logs GROUP BY level"
)

LOG_MONTHLY_REPORT_SQL = f"""
SELECT level, monthname(ts) AS month, count(*) AS total
FROM (SELECT level, {_VALID_TS} AS ts FROM server_logs)
GROUP BY level, monthname(ts), month(ts)
ORDER BY month(ts) DESC NULLS LAST, level
"""

LOG_MONTH_PIVOT_SQL = (
    "SELECT level, "
    + ", ".join(
        f"count(CASE WHEN month(ts) = {i} THEN 1 END) AS {m}"
        for i, m in enumerate(MONTH_NAMES, start=1)
    )
    + f" FROM (SELECT level, {_VALID_TS} AS ts FROM server_logs) WHERE ts IS NOT NULL GROUP BY level"
)

LOG_LEVEL_DATETIME_SETS_SQL = """
SELECT level, coalesce(list_sort(list(DISTINCT datetime) FILTER (WHERE datetime IS NOT NULL)), [])
       AS datetimes
FROM server_logs GROUP BY level
"""

LOG_LEVEL_YEAR_MONTH_COUNTS_SQL = f"""
SELECT {_LEVEL} AS level, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       count(*) AS total
FROM (SELECT level, {_VALID_TS} AS ts FROM server_logs) WHERE {_LEVEL} IN ('DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL') AND ts IS NOT NULL
GROUP BY 1, 2, 3
"""
