"""Byte-level BPE encoding of whole texts and decoding back to bytes.

A rank file and a split pattern define the encoding: every match of the
pattern (a pre-token) is encoded on its own.  Texts longer than a chunk are cut
into overlapping chunks, so that one very long text occupies many tasks.  Each
chunk is pre-tokenised from an arbitrary start; what follows the first
boundary that it shares with the chunk before is the same as if the text had
been read from its beginning.  The text is cut at these boundaries and the
pieces are encoded independently.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courselens.llm.storage import table
from courselens.llm.words import pieces

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 1_000


def _schema(df: DataFrame, **more: T.DataType) -> T.StructType:
    return T.StructType([*df.schema.fields, *(T.StructField(name, kind) for name, kind in more.items())])


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks",
        pat_str=pattern,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


def boundaries(text: str, pattern: str, last: bool) -> set[int]:
    """Starts of pre-tokens in ``text`` at which it may be cut.

    A cut never follows white space, whose match depends on what comes after
    it.  Unless the text ends here, the last few characters are left out too:
    their matches could be longer if the text went on.
    """
    import regex

    end = len(text) if last else len(text) - 4
    starts = (match.start() for match in regex.finditer(pattern, text))
    return {start for start in starts if 0 < start <= end and not text[start - 1].isspace()}


def _pretokenise(pattern: str, overlap: int):
    """Adds the possible cuts that a chunk shares with the chunk before (head) and after it (tail)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for chunk, start, total in zip(*(batch[c].to_pylist() for c in ("chunk", "start", "total"))):
                last = start + len(chunk) >= total
                found = sorted(boundaries(chunk, pattern, last))
                heads.append([start + b for b in found if b <= overlap])
                tails.append([start + b for b in found if b >= len(chunk) - overlap])
            cuts = [pa.array(x, pa.list_(pa.int64())) for x in (heads, tails)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *cuts], names=[*batch.schema.names, "head", "tail"]
            )

    return run


def _pieces(long: DataFrame, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """Rows (row, id, piece, text) whose texts, joined by ``piece``, are the long texts."""
    chunks = (
        long.withColumn("total", F.length("text").cast("long"))
        .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(chunk).cast("long"))))
        .select("row", "id", "total", "start", F.expr(f"substring(text, cast(start as int) + 1, {chunk + overlap})").alias("chunk"))
        .repartition("row", "start")
    )
    schema = _schema(chunks, head=T.ArrayType(T.LongType()), tail=T.ArrayType(T.LongType()))
    in_order = Window.partitionBy("row").orderBy("start")
    stitched = (
        chunks.mapInArrow(_pretokenise(pattern, overlap), schema)
        .withColumn("shared", F.array_intersect("head", F.lag("tail").over(in_order)))
        .withColumn("cut", F.when(F.col("start") == 0, F.lit(0).cast("long")).otherwise(F.array_min("shared")))
        # A chunk that never falls into step (one endless word) stays with the chunk before it.
        .withColumn("piece", F.count("cut").over(in_order))
        .groupBy("row", "id", "piece")
        .agg(
            F.min("cut").alias("cut"),
            F.max("total").alias("total"),
            F.array_sort(F.collect_list(F.struct("start", "chunk"))).alias("parts"),
        )
        .withColumn("next", F.coalesce(F.lead("cut").over(Window.partitionBy("row").orderBy("piece")), "total"))
    )
    whole = F.concat(
        F.array_join(F.transform("parts", lambda part: F.substring(part.chunk, 1, chunk)), ""),
        F.expr(f"substring(element_at(parts, -1).chunk, {chunk + 1})"),
    )
    skipped = F.col("cut") - F.col("parts")[0]["start"]
    return stitched.withColumn("joined", whole).select(
        "row", "id", "piece", F.substring("joined", (skipped + 1).cast("int"), (F.col("next") - F.col("cut")).cast("int")).alias("text")
    )


def _with_ids(df: DataFrame, ranks: bytes, pattern: str) -> DataFrame:
    """``df`` with the column text replaced by its token ids, as little-endian unsigned 32-bit integers."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    others = [c for c in df.columns if c != "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(shared.value, pattern).encode_ordinary
        for batch in pieces(batches):
            ids = [np.array(encode(text or ""), "<u4").tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in others), pa.array(ids, pa.binary())], names=[*others, "ids"]
            )

    return df.mapInArrow(run, _schema(df.select(others), ids=T.BinaryType()))


def encode(
    docs: DataFrame,
    ranks: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """One row per input row: the id and ``ids``, its tokens as little-endian unsigned 32-bit integers.

    ``ranks`` is the content of a rank file.  Null and empty texts have no
    tokens; strings that look like special tokens are ordinary text; rows that
    repeat an id are encoded each on its own; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short_ids = _with_ids(rows.where(~long), ranks, pattern)
    pieces = _pieces(rows.withColumn("row", F.monotonically_increasing_id()).where(long), pattern, chunk, overlap)
    long_ids = (
        _with_ids(pieces, ranks, pattern)
        .groupBy("row", "id")
        .agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("parts"))
        .select("id", F.expr("aggregate(parts, X'', (joined, part) -> concat(joined, part.ids))").alias("ids"))
    )
    return short_ids.unionByName(long_ids).withColumnRenamed("id", id_col)


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in a row, and where each id's bytes start."""
    tokens = {int(rank): base64.b64decode(token) for token, rank in (x.split() for x in ranks.splitlines() if x)}
    ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    return np.frombuffer(b"".join(ordered), np.uint8), np.cumsum([0, *map(len, ordered)])


def decode_bytes(ids: np.ndarray, ranks: bytes) -> bytes:
    """The bytes of the tokens ``ids``, concatenated."""
    flat, starts = _token_bytes(ranks)
    sizes = starts[ids + 1] - starts[ids]
    before = np.cumsum(sizes) - sizes
    return flat[np.repeat(starts[ids] - before, sizes) + np.arange(sizes.sum())].tobytes()


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with a column ``bytes``: the decoded text of its column ``ids``, in UTF-8."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = [decode_bytes(np.frombuffer(ids, "<u4").astype(np.int64), shared.value) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "bytes"]
            )

    return encoded.mapInArrow(run, _schema(encoded, bytes=T.BinaryType()))


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file of a tokenizer folder (default: TOKENIZER_DIR), under 1 MB."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; token counts and digests of the ids and of the decoded bytes."""
    ranks = read_ranks()
    return decode(encode(table(spark, data_dir, "documents"), ranks), ranks).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
