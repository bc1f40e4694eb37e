"""Near duplicates by SimHash fingerprints of 64 bits.

Two fingerprints that differ in few bits have most of their eight bytes in
common, each in its place.  An inverted index over bytes and their positions
brings them together.  A list for a single byte would hold a large share of all
fingerprints, so a list stands for three bytes at three positions: those of the
positions that similar fingerprints cannot all miss.  For each pair within a
list the bytes shared over all positions are tallied; pairs that reach the
guaranteed minimum are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselens.llm.components import connected_components
from courselens.llm.storage import stored, table
from courselens.llm.tiles import TILE_ROWS, in_tiles, over_tiles

SHINGLE_WORDS = 4
DIFFERING_BITS = 4
SEED = 42
LISTED_BYTES = 3
SHINGLES_AT_ONCE = 65_536


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The bits set in more than half of the hashes of the text's shingles, repeats included; 0 without words."""
    found = (text or "").encode().lower().split()
    whole = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found]) - 1 if found else np.zeros(0, np.int64)
    starts = np.concatenate([[0], ends[:-1] + 1])
    shingles = max(1, len(found) - words + 1) if found else 0
    starts, ends = starts[:shingles].tolist(), ends[-shingles:].tolist() if shingles else []
    votes = np.zeros(64, np.int64)
    for first in range(0, shingles, SHINGLES_AT_ONCE):
        chunk = slice(first, first + SHINGLES_AT_ONCE)
        hashes = [xxhash.xxh64_intdigest(whole[a:b], SEED) for a, b in zip(starts[chunk], ends[chunk])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, print) of every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), words) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints.view(np.int64))], names=["id", "print"])

    return docs.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(run, "id long, print long")


def _links_in_tiles(differing: int):
    def compare(rows: pa.Table) -> pa.RecordBatch:
        """Links that join what other links of these tiles have not joined yet."""
        tile, side, prints = (rows[c].to_numpy() for c in ("tile", "side", "print"))
        in_bytes = np.ascontiguousarray(prints).view(np.uint8).reshape(-1, 8)
        root = np.arange(len(rows))
        links = [np.zeros((2, 0), np.int64)]
        at, step = np.arange(len(rows)), 0
        while len(at):
            step += 1
            at = at[: np.searchsorted(at, len(rows) - step)]
            at = at[tile[at] == tile[at + step]]
            a = at[(side[at] == 0) | (side[at] != side[at + step])]
            a = a[root[a] != root[a + step]]
            shared = (in_bytes[a] == in_bytes[a + step]).sum(axis=1)
            a = a[shared >= 8 - differing]
            a = a[np.bitwise_count((prints[a] ^ prints[a + step]).view(np.uint64)) <= differing]
            b = a + step
            links.append(np.stack([a, b]))
            while len(a):
                np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
                while (root[root] != root).any():
                    root = root[root]
                apart = root[a] != root[b]
                a, b = a[apart], b[apart]
        a, b = np.concatenate(links, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], names=["a", "b"])

    return compare


def similar_fingerprints(
    prints: DataFrame, differing: int = DIFFERING_BITS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Links (a, b) between distinct fingerprints (print) that differ in at most ``differing`` bits.

    Not every such pair is a link, but each is connected through links.
    """
    # Of this many positions, similar fingerprints agree in three at least.
    positions = LISTED_BYTES + differing
    if positions > 8:
        raise ValueError(f"fingerprints may differ in at most {8 - LISTED_BYTES} bits")
    keys = []
    for chosen in combinations(range(positions), LISTED_BYTES):
        listed = [F.shiftrightunsigned("print", 8 * at).bitwiseAND(F.lit(0xFF)) for at in chosen]
        keys.append(F.xxhash64(F.lit(len(keys)), *listed))
    lists = prints.select("print", F.explode(F.array(*keys)).alias("key"))
    return over_tiles(in_tiles(lists, "key", "print", tile_rows), _links_in_tiles(differing), "a long, b long")


def similar_groups(docs: DataFrame, words: int = SHINGLE_WORDS, differing: int = DIFFERING_BITS) -> DataFrame:
    """One row per input row (doc_id, text): ``fingerprint`` in hexadecimal and ``component_id``.

    Words are runs of characters other than ASCII white space, A to Z in lower
    case; a text of fewer than ``words`` words is one shingle.  Fingerprints
    that differ in at most ``differing`` bits are linked, that of texts without
    words (zero) like any other.  ``component_id`` is the smallest doc_id
    reachable by links.  Rows without a doc_id link with nothing and have no
    component; rows that repeat one are judged each by its own text.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(
        prints.where("id is not null").groupBy("print").agg(F.min("id").alias("first")), "distinct_fingerprints"
    )
    linked = connected_components(similar_fingerprints(distinct, differing)).withColumnRenamed("id", "print")
    placed = distinct.join(linked, "print", "left").select("print", "first", F.coalesce("component", "print").alias("class"))
    smallest = placed.groupBy("class").agg(F.min("first").alias("component_id"))
    classes = stored(placed.join(smallest, "class").select("print", "component_id"), "fingerprint_classes")
    return prints.join(classes, "print", "left").select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def run_similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most four bits."""
    return similar_groups(table(spark, data_dir, "documents"))
