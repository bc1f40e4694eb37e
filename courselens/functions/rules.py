"""Business rules as native Column expressions (no Python UDFs).

Each rule stays inside whole-stage code generation and returns NULL when its
input is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Engagement points per viewer and course: share of the course watched -> points.
SCORE_BANDS = ((0.9, 10), (0.5, 4), (0.25, 2))

# Country codes grouped as EUROPE by the trial-conversion model.
EUROPE_CODES = (
    "AT BE BG CH CY CZ DE DK EE EL ES EU FI FR HR HU IE IS IT LI LT LU LV "
    "MT NL NO PL PT RO SE SI SK"
).split()

# Full English month names, in calendar order.
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()


def score_points(share: Column) -> Column:
    """Points for a watched share: >= 0.9 gives 10, >= 0.5 gives 4, >= 0.25 gives 2, else 0."""
    expr = None
    for bound, points in SCORE_BANDS:
        expr = F.when(share >= bound, points) if expr is None else expr.when(share >= bound, points)
    return expr.otherwise(0).cast("int")


def exam_passed(subject: Column, grade: Column) -> Column:
    """Biology needs a grade starting with A; other subjects accept A, B or C.

    Case-sensitive and untrimmed: only the exact subject ``Biology`` is strict.
    NULL grade gives NULL.
    """
    first = F.substring(grade, 1, 1)
    return (
        F.when(grade.isNull(), F.lit(None).cast("boolean"))
        .when(subject == F.lit("Biology"), first == F.lit("A"))
        .otherwise(first.isin("A", "B", "C"))
    )


def country_group(country: Column) -> Column:
    """US and UK stay, IN becomes India, European codes EUROPE, the rest OTHER; NULL stays NULL."""
    return (
        F.when(country.isNull(), F.lit(None).cast("string"))
        .when(country.isin("US", "UK"), country)
        .when(country == F.lit("IN"), F.lit("India"))
        .when(country.isin(*EUROPE_CODES), F.lit("EUROPE"))
        .otherwise(F.lit("OTHER"))
    )


def converted_label(payments_made: Column) -> Column:
    """1 when the trial made at least one payment, else 0 (NULL gives 0)."""
    return F.when(payments_made >= 1, 1).otherwise(0).cast("int")


def no_views_label(next_month_views: Column) -> Column:
    """1 when there were no views next month (NULL counts as none), else 0."""
    return F.when(next_month_views > 0, 0).otherwise(1).cast("int")
