"""Relational building blocks shared by the jobs.

Each function takes and returns DataFrames so Catalyst sees one plan and picks
every join by the sizes of its sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def latest_per_key(
    df: DataFrame, key: str | Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Keep, per key, the values of the row with the greatest ``order_col``.

    Written as ``max(struct(order, values...))`` rather than a ranking window:
    the aggregate combines on the map side, so a key with many rows costs one
    partial row per partition instead of one task sorting all of them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.max(F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in value_cols]))
    return df.groupBy(*keys).agg(packed.alias("_latest")).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in value_cols]
    )


def coalesce_default(col: str, default) -> Column:
    """The column, or ``default`` where it is NULL (for left-join misses)."""
    return F.coalesce(F.col(col), F.lit(default))


def null_to_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace NULL by 0 in the named columns only; NaN stays NaN."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast(df.schema[c].dataType) for c in cols})


def values_in(df: DataFrame, key: str, wanted: DataFrame, wanted_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``wanted`` (a semi join, one pass)."""
    wanted_key = wanted_key or key
    ids = wanted.select(F.col(wanted_key).alias(key)).distinct()
    return df.join(ids, key, "left_semi")
