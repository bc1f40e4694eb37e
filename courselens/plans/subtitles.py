"""Loading subtitle files into one row per spoken cue.

A subtitle file is a series of blocks, divided by empty lines.  A block is a
cue if it starts with a number, then gives the times ``hh:mm:ss,mmm -->
hh:mm:ss,mmm`` and then has at least one line of text.  Any other block is
quarantined whole, so every line that isn't empty ends up in exactly one of the
two tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselens.session import job_dir
from courselens.sources.files import read_text_files
from courselens.sources.tables import read_table

# Lines of one file that are numbered in one task.
STRETCH_LINES = 100_000
NUMBER = r"\A[0-9]{1,9}\z"
_TIME = "[0-9]{2}:[0-5][0-9]:[0-5][0-9],[0-9]{3}"
TIMES = rf"\A{_TIME} --> {_TIME}\z"


def _numbered_blocks(lines: DataFrame, stretch_lines: int) -> DataFrame:
    """Every line that isn't empty with its ``block``: the number of empty lines before it in its file.

    Long files are cut into stretches, which are counted in parallel; the empty
    lines of a file's earlier stretches are then added.
    """
    empty = F.coalesce(F.col("line") == "", F.lit(True))
    marked = lines.select("file_name", "line_no", "line", F.expr(f"line_no div {stretch_lines}").alias("stretch"), empty.alias("empty"))
    earlier = Window.partitionBy("file_name").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        marked.groupBy("file_name", "stretch")
        .agg(F.count_if("empty").alias("n"))
        .select("file_name", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("file_name", "stretch").orderBy("line_no")
    same = F.col("l.file_name").eqNullSafe(F.col("b.file_name")) & F.col("l.stretch").eqNullSafe(F.col("b.stretch"))
    return (
        marked.withColumn("block", F.count_if("empty").over(within))
        .where("not empty")
        .alias("l")
        .join(before.alias("b"), same)
        .select("l.file_name", "line_no", "line", (F.col("block") + F.col("before")).alias("block"))
    )


def _milliseconds(times: Column, start: int) -> Column:
    """The time that starts at this character (from 1), in milliseconds."""
    parts = [(0, 2, 3_600_000), (3, 2, 60_000), (6, 2, 1000), (9, 3, 1)]
    return sum((F.substring(times, start + at, n).try_cast("long") * unit for at, n, unit in parts), F.lit(0))


def subtitle_blocks(lines: DataFrame, stretch_lines: int = STRETCH_LINES) -> DataFrame:
    """One row per block of ``lines`` (file_name, line_no, line), with the ``reason`` if it isn't a cue.

    Null lines count as empty.  ``text`` is what follows the times in a cue, and
    the whole block otherwise.
    """
    blocks = (
        _numbered_blocks(lines, stretch_lines)
        .groupBy("file_name", "block")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
        .select("file_name", F.col("lines")[0]["line_no"].alias("line_no"), F.col("lines.line").alias("lines"))
    )
    number, times = F.get("lines", F.lit(0)), F.get("lines", F.lit(1))
    reason = (
        F.when(~number.rlike(NUMBER), "no cue number")
        .when(~F.coalesce(times.rlike(TIMES), F.lit(False)), "no times")
        .when(F.size("lines") < 3, "no text")
    )
    is_cue = F.col("reason").isNull()
    return blocks.withColumn("reason", reason).select(
        "file_name",
        "line_no",
        F.when(is_cue, number.try_cast("int")).alias("cue"),
        F.when(is_cue, _milliseconds(times, 1)).alias("start_ms"),
        F.when(is_cue, _milliseconds(times, 18)).alias("end_ms"),
        F.array_join(F.when(is_cue, F.slice("lines", 3, F.greatest(F.size("lines"), F.lit(1)))).otherwise(F.col("lines")), "\n").alias("text"),
        "reason",
    )


def load_subtitle_cues(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write cues and quarantined blocks in one pass; return the cues as read back."""
    outcome = F.when(F.col("reason").isNull(), "cue").otherwise("quarantine")
    subtitle_blocks(lines).withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(out_dir)
    return _read_outcome(lines.sparkSession, out_dir, "cue").drop("reason")


def quarantined_blocks(spark: SparkSession, out_dir: str) -> DataFrame:
    """The blocks that aren't cues: file_name, line_no of the first line, text and reason."""
    return _read_outcome(spark, out_dir, "quarantine").select("file_name", "line_no", "text", "reason")


def _read_outcome(spark: SparkSession, out_dir: str, outcome: str) -> DataFrame:
    schema = "file_name string, line_no int, cue int, start_ms bigint, end_ms bigint, text string, reason string, outcome string"
    return spark.read.schema(schema).parquet(out_dir).where(F.col("outcome") == outcome).drop("outcome")


def load_subtitle_files(spark: SparkSession, paths: str | Sequence[str], out_dir: str) -> DataFrame:
    """Load subtitle files of any size from ``paths``."""
    return load_subtitle_cues(read_text_files(spark, paths), out_dir)


def run_load_subtitle_cues(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_subtitle_cues(read_table(spark, data_dir, "subtitle_lines"), job_dir(spark, "subtitle_cues"))


LOAD_SUBTITLE_CUES_SQL = r"""
WITH numbered AS (
  SELECT file_name, line_no, line,
         count(*) FILTER (WHERE coalesce(line, '') = '') OVER (PARTITION BY file_name ORDER BY line_no) AS block
  FROM subtitle_lines),
blocks AS (
  SELECT file_name, min(line_no) AS line_no, list(line ORDER BY line_no, line) AS lines
  FROM numbered WHERE line <> '' GROUP BY file_name, block),
cues AS (
  SELECT *, string_split(replace(replace(lines[2], ' --> ', ':'), ',', ':'), ':') AS t
  FROM blocks
  WHERE regexp_full_match(lines[1], '[0-9]{1,9}') AND len(lines) >= 3
    AND regexp_full_match(lines[2],
      '[0-9]{2}:[0-5][0-9]:[0-5][0-9],[0-9]{3} --> [0-9]{2}:[0-5][0-9]:[0-5][0-9],[0-9]{3}'))
SELECT file_name, line_no, CAST(lines[1] AS INTEGER) AS cue,
       ((t[1]::BIGINT * 60 + t[2]::BIGINT) * 60 + t[3]::BIGINT) * 1000 + t[4]::BIGINT AS start_ms,
       ((t[5]::BIGINT * 60 + t[6]::BIGINT) * 60 + t[7]::BIGINT) * 1000 + t[8]::BIGINT AS end_ms,
       array_to_string(lines[3:], chr(10)) AS text
FROM cues
"""
