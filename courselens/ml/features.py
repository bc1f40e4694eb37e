"""Feature preparation shared by the models: reproducible splits and encoders.

Splits hash each row's content (or key) instead of drawing random numbers, so
the same rows land on the same side whatever the partitioning, row order or
number of executors, and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1_000_000


def hash_fraction(cols: Sequence[str], seed: int) -> Column:
    """A number in [0, 1) fixed by the values of ``cols`` and ``seed``."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(_BUCKETS))
    return bucket / F.lit(float(_BUCKETS))


def hash_split_column(
    df: DataFrame,
    holdout_fraction: float,
    seed: int = 42,
    key_cols: Sequence[str] | None = None,
    name: str = "split",
) -> DataFrame:
    """Add ``split`` = 'train' or 'holdout', fixed by the row's key (default: all columns)."""
    cols = list(key_cols) if key_cols else df.columns
    side = F.when(hash_fraction(cols, seed) < F.lit(holdout_fraction), "holdout").otherwise("train")
    return df.withColumn(name, side)


def hash_split(
    df: DataFrame, holdout_fraction: float, seed: int = 42, key_cols: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """(train, holdout) DataFrames from :func:`hash_split_column`."""
    marked = hash_split_column(df, holdout_fraction, seed, key_cols, name="_split")
    train = marked.where(F.col("_split") == "train").drop("_split")
    holdout = marked.where(F.col("_split") == "holdout").drop("_split")
    return train, holdout


def one_hot_stages(train: DataFrame, category_cols: Sequence[str]) -> tuple[list, list[str]]:
    """Index categories by their frequency in ``train`` (ties by text) and one-hot them.

    The least frequent category is all zeros, and categories that ``train``
    lacks share one extra slot, the last.  Returns the stages and the names of
    the vector columns they produce.
    """
    idx, full, vec = ([f"{c}_{end}" for c in category_cols] for end in ("idx", "all", "vec"))
    indexer = StringIndexer(
        inputCols=list(category_cols), outputCols=idx, stringOrderType="frequencyDesc", handleInvalid="keep"
    ).fit(train)
    encoder = OneHotEncoder(inputCols=idx, outputCols=full, dropLast=False)
    slicers = []
    for labels, source, target in zip(indexer.labelsArray, full, vec):
        kept = [slot for slot in range(len(labels) + 1) if slot != len(labels) - 1]
        slicers.append(VectorSlicer(inputCol=source, outputCol=target, indices=kept))
    return [indexer, encoder, *slicers], vec


def assembler(input_cols: Sequence[str], output_col: str = "features") -> VectorAssembler:
    """Concatenate numbers and vectors, in order, into one feature vector."""
    return VectorAssembler(inputCols=list(input_cols), outputCol=output_col)


def feature_names(df: DataFrame, features_col: str = "features") -> list[str]:
    """Slot names of an assembled vector column, from its metadata, in slot order."""
    attrs = df.schema[features_col].metadata.get("ml_attr", {}).get("attrs", {})
    slots = [(a["idx"], a["name"]) for group in attrs.values() for a in group]
    return [name for _, name in sorted(slots)]
