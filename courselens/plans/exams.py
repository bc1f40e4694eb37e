"""Exam results: typing the all-text export, score statistics and pass rules.

The export holds every field as text.  Columns are typed with the strict
parsers of :mod:`courselens.functions.parsing`, so a malformed value becomes
NULL instead of failing the job, and reports group on subject and year
exactly as stored (case and blanks are significant).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselens.functions.parsing import parse_double, parse_int, parse_whole
from courselens.functions.rules import exam_passed
from courselens.session import job_dir
from courselens.sources.tables import read_table

EXAM_COLUMNS = ["student_id", "exam_center_id", "subject", "year", "quarter", "score", "grade"]


def typed_exam_results(raw: DataFrame) -> DataFrame:
    """Numeric year, quarter (int) and score (double); unparsable text becomes NULL."""
    return raw.select(
        "student_id",
        "exam_center_id",
        "subject",
        parse_int(F.col("year")).alias("year"),
        parse_int(F.col("quarter")).alias("quarter"),
        parse_double(F.col("score")).alias("score"),
        "grade",
    )


def parse_failures(raw: DataFrame) -> DataFrame:
    """Per typed column, how many non-NULL texts failed to parse (one scan)."""
    checks = {
        "year": parse_int(F.col("year")),
        "quarter": parse_int(F.col("quarter")),
        "score": parse_double(F.col("score")),
    }
    counts = raw.agg(
        *[F.count(F.when(F.col(c).isNotNull() & e.isNull(), 1)).alias(c) for c, e in checks.items()]
    )
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("failed")) for c in checks])
        ).alias("r")
    ).select("r.*")


def load_exam_results(raw: DataFrame, out_dir: str) -> DataFrame:
    """Type the export, write the typed table and the parse-failure report under ``out_dir``."""
    spark = raw.sparkSession
    typed_path, report_path = f"{out_dir}/exam_results", f"{out_dir}/parse_failures"
    typed_exam_results(raw).write.mode("errorifexists").parquet(typed_path)
    parse_failures(raw).coalesce(1).write.mode("errorifexists").parquet(report_path)
    return spark.read.parquet(typed_path)


def subject_year_stats(exams: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of scores per (subject, year), to 2 places."""
    score = parse_double(F.col("score"))
    return exams.groupBy("subject", "year").agg(
        F.round(F.avg(score), 2).alias("avg"),
        F.round(F.stddev_samp(score), 2).alias("stddev"),
    )


def pivot_subject_year_stats(exams: DataFrame, years: Sequence[str] | None = None) -> DataFrame:
    """The same statistics as a table: one row per subject, ``<year>_avg`` and ``<year>_stddev`` columns.

    Passing ``years`` avoids the extra job Spark runs to discover pivot values.
    """
    score = parse_double(F.col("score"))
    grouped = exams.groupBy("subject")
    pivoted = grouped.pivot("year", list(years)) if years is not None else grouped.pivot("year")
    return pivoted.agg(
        F.round(F.avg(score), 2).alias("avg"), F.round(F.stddev_samp(score), 2).alias("stddev")
    )


def with_pass_flag(exams: DataFrame) -> DataFrame:
    """All columns plus ``pass`` under the subject-specific rule."""
    return exams.withColumn("pass", exam_passed(F.col("subject"), F.col("grade")))


def subject_score_stats(exams: DataFrame) -> DataFrame:
    """Highest, lowest and mean whole-number score per subject."""
    whole = parse_whole(F.col("score"))
    return exams.groupBy("subject").agg(
        F.max(whole).alias("max_score"),
        F.min(whole).alias("min_score"),
        F.avg(whole).alias("avg_score"),
    )


def subject_year_counts(exams: DataFrame) -> DataFrame:
    """Sittings per (subject, year) as stored."""
    return exams.groupBy("subject", "year").agg(F.count(F.lit(1)).alias("sittings"))


def pivot_subject_year_counts(exams: DataFrame, years: Sequence[str] | None = None) -> DataFrame:
    """Sittings as a table: one row per subject, one column per year, NULL in empty cells."""
    grouped = exams.groupBy("subject")
    pivoted = grouped.pivot("year", list(years)) if years is not None else grouped.pivot("year")
    return pivoted.count()


def recent_sittings(exams: DataFrame, subject: str = "Math", after_year: int = 2007) -> DataFrame:
    """Sittings of exactly ``subject`` in a readable year after ``after_year``."""
    return exams.where(
        (F.col("subject") == F.lit(subject)) & (parse_int(F.col("year")) > F.lit(after_year))
    )


def recent_years(exams: DataFrame, subject: str = "Math", after_year: int = 2007) -> DataFrame:
    """Distinct years (int) of :func:`recent_sittings`, ascending."""
    return (
        recent_sittings(exams, subject, after_year)
        .select(parse_int(F.col("year")).alias("year"))
        .distinct()
        .orderBy("year")
    )


def pass_rates(exams: DataFrame) -> DataFrame:
    """Sittings, graded, passed and pass rate per (subject, year)."""
    passed = exam_passed(F.col("subject"), F.col("grade"))
    return (
        exams.groupBy("subject", "year")
        .agg(
            F.count(F.lit(1)).alias("sittings"),
            F.count(passed).alias("graded"),
            F.count(F.when(passed, 1)).alias("passed"),
        )
        .withColumn("pass_rate", F.try_divide(F.col("passed").cast("double"), F.col("graded")))
    )


# --------------------------------------------------------------------------
# Jobs over a data folder


def _exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exam_results")


def run_load_exam_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_exam_results(_exams(spark, data_dir), job_dir(spark, "load_exam_results"))


def run_exam_pivot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return subject_year_stats(_exams(spark, data_dir))


def run_exam_pass_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_pass_flag(_exams(spark, data_dir))


def run_exam_subject_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return subject_score_stats(_exams(spark, data_dir))


def run_exam_subject_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return subject_year_counts(_exams(spark, data_dir))


def run_exam_math_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent_sittings(_exams(spark, data_dir))


def run_exam_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent_years(_exams(spark, data_dir))


def run_exam_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return pass_rates(_exams(spark, data_dir))


def run_exam_pivot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_subject_year_stats(_exams(spark, data_dir))


def run_exam_subject_year_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_subject_year_counts(_exams(spark, data_dir))


# --------------------------------------------------------------------------
# The same reports in plain SQL over the exported table.

_INT = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"
_DEC = (
    "CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
    "THEN TRY_CAST({c} AS DOUBLE) END"
)
_PASS = (
    "CASE WHEN grade IS NULL THEN NULL WHEN subject = 'Biology' THEN left(grade, 1) = 'A' "
    "ELSE left(grade, 1) IN ('A', 'B', 'C') END"
)

LOAD_EXAM_RESULTS_SQL = f"""
SELECT student_id, exam_center_id, subject, {_INT.format(c='year')} AS year,
       {_INT.format(c='quarter')} AS quarter, {_DEC.format(c='score')} AS score, grade
FROM exam_results
"""

EXAM_PIVOT_STATS_SQL = f"""
SELECT subject, year,
       CAST(round(CAST(avg({_DEC.format(c='score')}) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg,
       CAST(round(CAST(stddev_samp({_DEC.format(c='score')}) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS stddev
FROM exam_results GROUP BY subject, year
"""

EXAM_PASS_FLAGS_SQL = f"""
SELECT student_id, exam_center_id, subject, year, quarter, score, grade, {_PASS} AS pass
FROM exam_results
"""

EXAM_SUBJECT_SCORE_STATS_SQL = f"""
SELECT subject, max(w) AS max_score, min(w) AS min_score, avg(w) AS avg_score
FROM (SELECT subject, CAST(trunc({_DEC.format(c='score')}) AS INTEGER) AS w FROM exam_results)
GROUP BY subject
"""

EXAM_SUBJECT_YEAR_COUNTS_SQL = """
SELECT subject, year, count(*) AS sittings FROM exam_results GROUP BY subject, year
"""

EXAM_MATH_RECENT_SQL = f"""
SELECT * FROM exam_results WHERE subject = 'Math' AND {_INT.format(c='year')} > 2007
"""

EXAM_YEARS_SQL = f"""
SELECT DISTINCT {_INT.format(c='year')} AS year FROM exam_results
WHERE subject = 'Math' AND {_INT.format(c='year')} > 2007 ORDER BY year
"""

EXAM_PASS_RATES_SQL = f"""
SELECT subject, year, count(*) AS sittings, count(p) AS graded,
       count(CASE WHEN p THEN 1 END) AS passed,
       CASE WHEN count(p) = 0 THEN NULL
            ELSE count(CASE WHEN p THEN 1 END) / count(p) END AS pass_rate
FROM (SELECT subject, year, {_PASS} AS p FROM exam_results)
GROUP BY subject, year
"""
