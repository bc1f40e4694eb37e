"""Strict text-to-value parsing for all-text exports.

Spark runs with ANSI casts, which throw on bad text; exports contain bad
text, so every parse here checks the shape with a regular expression first and
yields NULL for anything else.  Shapes are anchored with ``\\A``/``\\z`` so a
trailing newline never slips through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courselens.functions.rules import MONTH_NAMES

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DATETIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_int(text: Column) -> Column:
    """Integer when the text is an optional sign and decimal digits, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Double when the text is a plain decimal number such as ``65`` or ``65.5``, else NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def parse_whole(text: Column) -> Column:
    """A decimal number truncated toward zero (``65.5`` gives 65), else NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double").try_cast("int"))


def parse_datetime(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` naming a real date and time, as timestamp without zone; else NULL.

    The lenient ``try_to_timestamp`` only decides validity (it rejects
    impossible dates such as February 30); the value itself is parsed as a
    wall-clock time, independent of the session time zone.
    """
    valid = text.rlike(DATETIME_TEXT) & F.try_to_timestamp(text, F.lit(DATETIME_FORMAT)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(text, F.lit(DATETIME_FORMAT)))


def month_name(ts: Column) -> Column:
    """Full English month name of a timestamp (``December``)."""
    return F.date_format(ts, "MMMM")


def month_number(name: Column) -> Column:
    """1 to 12 for a full English month name, NULL for anything else."""
    expr = None
    for number, month in enumerate(MONTH_NAMES, start=1):
        expr = F.when(name == month, number) if expr is None else expr.when(name == month, number)
    return expr.cast("int")
