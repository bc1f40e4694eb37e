"""The business rules as SQL functions, for reports written in Spark SQL.

``register_sql_functions`` defines session-scoped SQL functions whose bodies
are plain SQL expressions, so Catalyst inlines them and they run inside
generated code like any built-in (no Python worker is involved).  They match
the Column forms in :mod:`courselens.functions.rules` and
:mod:`courselens.functions.parsing`.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from courselens.functions.rules import EUROPE_CODES, MONTH_NAMES


def _quoted(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


SQL_FUNCTIONS = {
    "exam_passed": (
        "subject STRING, grade STRING",
        "BOOLEAN",
        "CASE WHEN grade IS NULL THEN NULL "
        "WHEN subject = 'Biology' THEN substr(grade, 1, 1) = 'A' "
        "ELSE substr(grade, 1, 1) IN ('A', 'B', 'C') END",
    ),
    "country_group": (
        "country STRING",
        "STRING",
        "CASE WHEN country IS NULL THEN NULL WHEN country IN ('US', 'UK') THEN country "
        "WHEN country = 'IN' THEN 'India' "
        f"WHEN country IN ({_quoted(EUROPE_CODES)}) THEN 'EUROPE' ELSE 'OTHER' END",
    ),
    "month_number": (
        "name STRING",
        "INT",
        "CASE " + " ".join(f"WHEN name = '{m}' THEN {i}" for i, m in enumerate(MONTH_NAMES, 1)) + " END",
    ),
}


def register_sql_functions(spark: SparkSession) -> None:
    """Define ``exam_passed``, ``country_group`` and ``month_number`` for this session's SQL."""
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}"
        )
