"""Comparing the rows of one key with each other in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.llm.storage import stored

TILE_ROWS = 8_192


def in_tiles(rows: DataFrame, key: str, member: str, most: int = TILE_ROWS) -> DataFrame:
    """``rows`` dealt so that any two rows of one ``key`` stand together in exactly one tile.

    A key with at most ``most`` rows is one tile.  The rows of a longer one are
    dealt by ``member`` into slices, and each two slices, as well as each
    slice alone, make a tile.  Rows with the same number in ``side``, unless it
    is 0, are compared elsewhere.  ``tile`` takes the place of ``key``.
    """
    long = stored(rows.groupBy(key).agg(F.count("*").alias("rows__")).where(F.col("rows__") > most), "long_keys")
    slices = F.coalesce(F.ceil(F.col("rows__") / most).cast("int"), F.lit(1))
    dealt = (
        rows.join(long, key, "left")
        .withColumn("slice__", F.pmod(F.xxhash64(member), slices).cast("int"))
        .withColumn("other__", F.explode(F.sequence(F.lit(0), slices - 1)))
    )
    low, high = F.least("slice__", "other__"), F.greatest("slice__", "other__")
    side = F.when(low == high, 0).when(F.col("slice__") == low, 1).otherwise(2)
    kept = [c for c in rows.columns if c != key]
    return dealt.select(F.xxhash64(key, low, high).alias("tile"), side.alias("side"), *kept)


def over_tiles(tiled: DataFrame, compare, schema: str) -> DataFrame:
    """``compare``, a function from a table to a record batch, over tables of whole tiles, sorted by ``tile``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            tiles = batch["tile"].to_numpy()
            # The last tile may go on in the next batch.
            last = int(np.searchsorted(tiles, tiles[-1]))
            if last or (waiting and waiting[-1]["tile"][-1].as_py() != tiles[0]):
                yield compare(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield compare(pa.Table.from_batches(waiting))

    return tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, schema)
