"""A bitmap of fixed size that tells which keys may be in a set.

It passes every key of the set and a few others by chance, so what it lets
through is a superset of what is wanted.  Its size does not depend on the data,
which makes it safe to send to every task where a join would have to shuffle
whole texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2 MB in all.
SIEVE_BITS = 1 << 24


def sieve(slots: DataFrame) -> np.ndarray:
    """Bitmap of the column ``slot`` of ``slots``, with values from 0 to ``SIEVE_BITS`` - 1."""
    blocks = slots.groupBy(F.expr("slot div 32768").alias("block")).agg(
        F.bitmap_construct_agg(F.expr("slot % 32768")).alias("bits")
    )
    bitmap = np.zeros((SIEVE_BITS // 32768, 4096), np.uint8)
    for block, bits in blocks.collect():
        bitmap[block] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def passes(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Which of the slots are set."""
    return (bitmap[slots >> 3] >> (slots & 7) & 1).astype(bool)
