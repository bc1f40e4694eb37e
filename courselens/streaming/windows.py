"""Windowed counts and per-window rankings, shared by batch and streaming jobs.

Windows are half-open ``[start, end)`` and aligned to the epoch.  A sliding
window of length L and slide S copies each row into L/S windows before the
partial aggregation collapses them per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.operators.ranking import top_k_per_group


def windowed_counts(
    df: DataFrame,
    time_col: str,
    length: str,
    keys: Sequence[str],
    slide: str | None = None,
    count_name: str = "count",
) -> DataFrame:
    """Rows per (window_start, window_end, keys...) for windows of ``length`` every ``slide``."""
    window = F.window(time_col, length, slide) if slide else F.window(time_col, length)
    counted = df.groupBy(window.alias("w"), *keys).agg(F.count(F.lit(1)).alias(count_name))
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, count_name
    )


def rank_within_windows(
    counts: DataFrame, count_col: str, key_col: str, k: int = 10, rank_col: str = "rank"
) -> DataFrame:
    """Per window, the ``k`` keys with the highest count (ties by key ascending)."""
    return top_k_per_group(
        counts, ["window_start"], [F.desc(count_col), F.asc(key_col)], k, rank_col=rank_col
    )
