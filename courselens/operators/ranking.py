"""Top-k and complete rankings without funnelling rows through one task.

* :func:`top_k` uses ``orderBy().limit()``, which Spark plans as a per-partition
  top-k followed by a merge of k rows per partition.
* :func:`top_k_per_group` filters ``row_number() <= k``; Spark inserts a
  partial group limit before the shuffle, so a hot group ships at most k rows
  per partition.
* :func:`rank_all` numbers every row of a total order.  A global
  ``row_number()`` window would pull all rows into one partition; instead the
  rows are range-partitioned and sorted, materialised once, and each row's
  rank is its partition's offset (from a table of per-partition counts, one
  row per partition) plus its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselens.session import work_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with a 1-based ``rank`` column."""
    head = df.orderBy(*order).limit(k)
    # At most k rows reach this window, so one partition is fine.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Per group, the first ``k`` rows of ``order`` with a 1-based rank."""
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window).cast("int")).where(
        F.col(rank_col) <= k
    )


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Every row numbered 1, 2, 3, ... in ``order`` (which must be a total order).

    The result keeps the sorted partition layout, so writing it partition by
    partition (or through ``coalesce(1)``) emits rows in rank order.
    """
    work_root(df.sparkSession)  # checkpoints go to the shared work folder
    ordered = df.orderBy(*order).checkpoint(eager=True)
    row_id = F.monotonically_increasing_id()
    with_id = ordered.withColumns(
        {
            "_part": F.shiftright(row_id, _POSITION_BITS),
            "_pos": row_id.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
        }
    )
    counts = with_id.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted data: small by construction.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        with_id.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.col("_offset") + F.col("_pos") + F.lit(1))
        .drop("_part", "_pos", "_offset")
    )
