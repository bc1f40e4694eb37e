"""Exam and server-log reports: odd values and SQL cross-checks."""

from __future__ import annotations

import pytest

from courselens.plans import exams as X
from courselens.plans import logs as L
from courselens.sources.tables import SCHEMAS

from conftest import check_against_sql, data_dir, odd_dir

CASES = [
    (X.run_load_exam_results, X.LOAD_EXAM_RESULTS_SQL, False),
    (X.run_exam_pivot_stats, X.EXAM_PIVOT_STATS_SQL, False),
    (X.run_exam_pass_flags, X.EXAM_PASS_FLAGS_SQL, False),
    (X.run_exam_subject_score_stats, X.EXAM_SUBJECT_SCORE_STATS_SQL, False),
    (X.run_exam_subject_year_counts, X.EXAM_SUBJECT_YEAR_COUNTS_SQL, False),
    (X.run_exam_math_recent, X.EXAM_MATH_RECENT_SQL, False),
    (X.run_exam_years, X.EXAM_YEARS_SQL, True),
    (X.run_exam_pass_rates, X.EXAM_PASS_RATES_SQL, False),
    (L.run_load_server_logs, L.LOAD_SERVER_LOGS_SQL, False),
    (L.run_log_level_counts, L.LOG_LEVEL_COUNTS_SQL, False),
    (L.run_log_level_count_lines, L.LOG_LEVEL_COUNT_LINES_SQL, False),
    (L.run_log_monthly_report, L.LOG_MONTHLY_REPORT_SQL, True),
    (L.run_log_month_pivot, L.LOG_MONTH_PIVOT_SQL, False),
    (L.run_log_level_datetime_sets, L.LOG_LEVEL_DATETIME_SETS_SQL, False),
    (L.run_log_level_year_month_counts, L.LOG_LEVEL_YEAR_MONTH_COUNTS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, ordered):
    path = odd_dir() if folder == "odd" else data_dir(folder)
    check_against_sql(job(spark, path), path, sql, ordered=ordered)


def test_typing_rules(spark):
    raw = spark.createDataFrame(
        [
            (1, "EC1", "Math", "2010", "2", "65.5", "A"),
            (2, "EC1", "Math", "20l0", "x", "absent", "b"),
            (3, "EC1", "Biology", "+2009", " 3", "", None),
            (4, "EC1", "Biology ", "2011", "4", "-7.", "B+"),
        ],
        SCHEMAS["exam_results"],
    )
    typed = [tuple(r) for r in X.typed_exam_results(raw).orderBy("student_id").collect()]
    assert typed == [
        (1, "EC1", "Math", 2010, 2, 65.5, "A"),
        (2, "EC1", "Math", None, None, None, "b"),
        (3, "EC1", "Biology", 2009, None, None, None),
        (4, "EC1", "Biology ", 2011, 4, -7.0, "B+"),
    ]
    failures = {r.column: r.failed for r in X.parse_failures(raw).collect()}
    assert failures == {"year": 1, "quarter": 2, "score": 2}
    flags = {r.student_id: r["pass"] for r in X.with_pass_flag(raw).collect()}
    assert flags == {1: True, 2: False, 3: None, 4: True}


def test_log_validation(spark):
    import datetime as dt

    t = dt.datetime(2020, 1, 1)
    raw = spark.createDataFrame(
        [
            ("warn ", "2021-03-14 22:07:31", t),
            ("INFO", "2021-02-30 01:00:00", t),
            ("INFO", "2021/03/14 22:07:31", t),
            ("TRACE", "2021-03-14 22:07:31", t),
            ("ERROR", None, t),
            ("ERROR", "N/A", t),
            ("FATAL", "2021-03-14 22:07:31\n", t),
        ],
        SCHEMAS["server_logs"],
    )
    accepted = [tuple(r)[:2] for r in L.accepted_logs(raw).collect()]
    assert accepted == [("WARN", dt.datetime(2021, 3, 14, 22, 7, 31))]
    reasons = sorted(r.reason for r in L.rejected_logs(raw).collect())
    assert reasons == ["bad datetime"] * 5 + ["unknown level"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_monthly_report_sql_form_agrees(spark, folder):
    from conftest import rows_of

    path = odd_dir() if folder == "odd" else data_dir(folder)
    logs = spark.read.parquet(f"{path}/server_logs.parquet")
    assert rows_of(L.monthly_report_sql(logs)) == rows_of(L.monthly_report(logs))


def test_sql_functions_agree_with_columns(spark):
    from pyspark.sql import functions as F

    from courselens.functions.parsing import month_number
    from courselens.functions.rules import country_group, exam_passed
    from courselens.functions.sql import register_sql_functions

    register_sql_functions(spark)
    rows = [("Biology", "A-", "GB", "March"), ("Biology", "B", "EL", "Marc"), ("biology", "c", None, None),
            ("Math", None, "IN", "December"), ("Math", "C+", "us", "January")]
    df = spark.createDataFrame(rows, "subject string, grade string, country string, month string")
    df.createOrReplaceTempView("rule_cases")
    by_sql = spark.sql(
        "SELECT exam_passed(subject, grade), country_group(country), month_number(month) FROM rule_cases"
    ).collect()
    by_col = df.select(
        exam_passed(F.col("subject"), F.col("grade")), country_group(F.col("country")), month_number(F.col("month"))
    ).collect()
    assert [tuple(r) for r in by_sql] == [tuple(r) for r in by_col]
    assert [tuple(r) for r in by_col] == [
        (True, "OTHER", 3), (False, "EUROPE", None), (False, None, None), (None, "India", 12), (True, "OTHER", 1)
    ]


def test_wide_tables_carry_the_long_cells(spark):
    from pyspark.sql import functions as F

    path = odd_dir()
    exams = spark.read.parquet(f"{path}/exam_results.parquet")
    wide = X.pivot_subject_year_stats(exams)
    long = {(r.subject, r.year): (r.avg, r.stddev) for r in X.subject_year_stats(exams).collect()}
    years = sorted({y for _, y in long if y is not None})
    cells = {}
    for row in wide.collect():
        for y in years:
            a, s = row[f"{y}_avg"], row[f"{y}_stddev"]
            if a is not None or s is not None:
                cells[(row.subject, y)] = (a, s)
    want = {k: v for k, v in long.items() if k[1] is not None and v != (None, None)}
    assert cells == want
    counts = X.pivot_subject_year_counts(exams)
    total = counts.select(sum(F.coalesce(F.col(f"`{c}`"), F.lit(0)) for c in counts.columns[1:]).alias("n"))
    assert total.groupBy().sum("n").first()[0] == exams.count()


def test_level_counts_from_raw_lines(spark):
    # Log lines made up for the test.
    lines = spark.createDataFrame(
        [("INFO: player started on lesson 12",), ("DEBUG: cache miss: poster image",), ("INFO: subtitle track switched",),
         ("ERROR: payment gateway timed out",), ("INFO: player stopped",), ("disk almost full",)],
        "value string",
    )
    got = {r.level: r["count"] for r in L.level_counts_from_lines(lines).collect()}
    assert got == {"INFO": 3, "DEBUG": 1, "ERROR": 1, "disk almost full": 1}


def test_level_count_lines_are_written_as_text(spark):
    import os
    import tempfile

    path = odd_dir()
    logs = spark.read.parquet(f"{path}/server_logs.parquet")
    out = tempfile.mkdtemp(prefix="lines-")
    L.write_level_count_lines(logs, out)
    written = []
    for name in os.listdir(os.path.join(out, "level_counts")):
        if name.startswith("part-"):
            with open(os.path.join(out, "level_counts", name), encoding="utf-8") as handle:
                written += handle.read().splitlines()
    want = sorted(f"{r.level}: {r['count']}" for r in L.level_counts(logs).collect())
    assert sorted(written) == want
