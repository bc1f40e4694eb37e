"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Texts are equal when they are identical without ASCII white space.  A first
scan groups the documents by length and by a hash of the first characters.
Only documents whose (length, prefix) group has other members have their whole
content hashed; all others are unique already.  Which groups have several
members reaches the second scan as a bitmap of fixed size, so no text is ever
shuffled: groups that share a bit by chance merely cost a few extra hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from courselens.llm.sieve import SIEVE_BITS, sieve
from courselens.llm.storage import stored, table
from courselens.llm.words import pieces

WHITE_SPACE = b" \t\n\x0b\x0c\r"
PREFIX_BYTES = 64

DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents),
ranked AS (
    SELECT doc_id, content,
           first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY content) AS group_size
    FROM texts)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM ranked
"""


def content(text: str | None) -> bytes:
    """The text in UTF-8 without ASCII white space; null counts as empty."""
    return (text or "").encode().translate(None, WHITE_SPACE)


def slot(text: bytes) -> int:
    """The bit of the bitmap that stands for this length and prefix."""
    return xxh3_64_intdigest(text[:PREFIX_BYTES], seed=len(text)) % SIEVE_BITS


def _lengths_and_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        texts = [content(text) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([len(t) for t in texts], pa.int64()), pa.array([slot(t) for t in texts], pa.int64())],
            names=["length", "slot"],
        )


def _repeated_slots(rows: DataFrame) -> np.ndarray:
    """Bitmap of the slots whose (length, prefix) group has several members."""
    repeated = (
        rows.select("text")
        .mapInArrow(_lengths_and_prefixes, "length long, slot long")
        .groupBy("length", "slot")
        .count()
        .where("count > 1")
    )
    return sieve(repeated)


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", all_digests: bool = False
) -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the most characters in the original text
    stays, then the smallest id (null first).  Rows that repeat an id are
    members of their own, and exactly one row of a group is kept.  Null and
    white-space texts are equal to the empty text.  Other columns of ``docs``
    are ignored, whatever their names.  ``text_sha256`` is the digest of the
    normalised text: null where it wasn't needed, unless ``all_digests``.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(_repeated_slots(rows))

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            chars, digests, repeated = [], [], []
            for text in batch["text"].to_pylist():
                whole = content(text)
                at = slot(whole)
                repeated.append(bool(shared.value[at >> 3] >> (at & 7) & 1))
                chars.append(len(text or ""))
                digests.append(hashlib.sha256(whole).hexdigest() if repeated[-1] or all_digests else None)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(chars, pa.int64()), pa.array(digests, pa.string()), pa.array(repeated, pa.bool_())],
                names=["id", "chars", "text_sha256", "repeated"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    members = rows.mapInArrow(hashed, f"id {id_type}, chars long, text_sha256 string, repeated boolean")
    members = members.withColumn("row", F.monotonically_increasing_id())
    key = F.when(F.col("repeated"), F.col("text_sha256")).otherwise(F.concat(F.lit("row "), "row"))
    members = stored(members.withColumn("content_key", key), "duplicate_members")
    groups = members.groupBy("content_key").agg(
        F.min(F.struct((-F.col("chars")).alias("fewest"), "id", "row")).alias("first"),
        F.count("*").alias("group_size"),
    )
    return members.join(groups, "content_key").select(
        F.col("id").alias(id_col),
        F.col("first.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    dropped = (
        duplicate_groups(docs, id_col, text_col)
        .where("text_sha256 is not null")
        .groupBy(F.struct(id_col).alias("id__"), F.col("text_sha256").alias("digest__"))
        .agg(F.max("kept").alias("any_kept"), F.count("*").alias("rows__"))
        .where("not any_kept or rows__ > 1")
    )
    # Rows that repeat an id as well as the text are told apart by their order.
    texts = F.coalesce(F.col(text_col), F.lit(""))
    for char in WHITE_SPACE.decode():
        texts = F.replace(texts, F.lit(char), F.lit(""))
    marked = docs.withColumns({"id__": F.struct(id_col), "digest__": F.sha2(texts, 256)}).join(
        dropped, ["id__", "digest__"], "left"
    )
    once = F.row_number().over(Window.partitionBy("id__", "digest__").orderBy("rows__"))
    return marked.where("any_kept is null or any_kept").withColumn("copy__", once).where("copy__ = 1").select(docs.columns)


def run_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate groups of all documents, with a SHA-256 of each normalised text."""
    return duplicate_groups(table(spark, data_dir, "documents"), all_digests=True)
