"""Near duplicates: an exact Jaccard join of word-shingle sets, split into light and heavy sets.

Small (light) sets are compared by enumeration: two sets of given sizes are
similar enough exactly when they share a subset of a fixed size, so each
emits its subsets of that size, and sharing one proves the link.  Large
(heavy) sets are found through inverted lists of their rarest shingles: similar
sets must share one of the first few in a common order, rarest first.  The size
at which the second way becomes cheaper is computed from the sizes present.

A list of many near copies is not expanded into all pairs.  Its members are
first compared with the one nearest to what they have in common; only members
that are then still in different components are compared with each other.  So
no link between components is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselens.llm.components import connected_components
from courselens.llm.sieve import SIEVE_BITS, passes, sieve
from courselens.llm.storage import stored, table
from courselens.llm.words import mixed, pieces, sequence_hashes, text_groups, word_hashes

SHINGLE_WORDS = 5
# Similarity as a fraction: 4 of 5 shingles.
SIMILARITY = (4, 5)
# Shingles are counted in this many buckets; a bucket's count orders its shingles.
COUNT_BUCKETS = 1 << 20
COUNTS_AT_ONCE = 1 << 14
LARGEST_LIGHT = 64


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The hashes of each text's shingles, with repeats; a shorter text is one shingle, an empty one has none."""
    for _, group in text_groups(texts):
        hashes, starts = word_hashes(group, lower=True)
        windows = sequence_hashes(hashes, words)
        for begin, end in zip(starts[:-1], starts[1:]):
            if end - begin >= words:
                yield windows[begin : end - words + 1]
            else:
                yield sequence_hashes(hashes[begin:end], end - begin) if end > begin else hashes[:0]


def ordered_set(shingles: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The distinct shingles, those of rare buckets first."""
    bucket = (shingles >> np.uint64(44)).astype(np.int64)
    return np.unique(rarity[bucket].astype(np.uint64) << np.uint64(56) | shingles >> np.uint64(8))


class Similarity:
    """Which overlap a similarity of ``part / whole`` asks of two set sizes."""

    def __init__(self, part: int, whole: int):
        self.part, self.whole = part, whole

    def overlap(self, a: int, b: int) -> int:
        return -(-self.part * (a + b) // (self.part + self.whole))

    def smallest(self, size: int) -> int:
        """Size of the smallest set that can be similar."""
        return -(-self.part * size // self.whole)

    def prefix(self, size: int) -> int:
        """Similar sets share one of this many first shingles."""
        return size - self.smallest(size) + 1

    def partners(self, size: int) -> Iterator[tuple[int, int, int]]:
        """(smaller size, larger size, shared subset's size) for all sizes that can be similar."""
        for other in range(self.smallest(size), size * self.whole // self.part + 1):
            shared = self.overlap(size, other)
            if shared <= min(size, other):
                yield min(size, other), max(size, other), shared

    def subsets(self, size: int) -> int:
        return sum(comb(size, shared) for _, _, shared in self.partners(size))

    def boundary(self, sizes: np.ndarray) -> int:
        """The largest size to enumerate, given how many sets have each size.

        Enumeration costs a row for each subset; the lists cost a row for each
        prefix shingle and, to check a candidate, the whole set.
        """
        gains = [float(n) * (self.prefix(s) + s - self.subsets(s)) if s else 0.0 for s, n in enumerate(sizes)]
        return int(np.argmax(np.cumsum(gains)))


def subset_keys(shingles: np.ndarray, similarity: Similarity, boundary: int) -> np.ndarray:
    """A hash for each subset that proves a link with a set of at most ``boundary`` shingles, or of such a set.

    It is odd if the two sets have the same size.
    """
    scrambled, keys = mixed(shingles), []
    for small, large, shared in similarity.partners(len(shingles)):
        if small > boundary:
            continue
        sums = np.array([scrambled[list(chosen)].sum() for chosen in combinations(range(len(shingles)), shared)], np.uint64)
        tag = np.uint64((small * 1_000_003 + large) * 2 + 1)
        keys.append(mixed(sums + tag) & ~np.uint64(1) | np.uint64(small == large))
    return np.concatenate(keys) if keys else shingles[:0]


def _count_buckets(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """How many shingles fall in each bucket, and how many texts have each small number of shingles."""
    length = COUNT_BUCKETS + LARGEST_LIGHT + 1

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(length, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch["text"], words):
                np.add.at(counts, (shingles >> np.uint64(44)).astype(np.int64), 1)
                if len(shingles) <= LARGEST_LIGHT:
                    counts[COUNT_BUCKETS + len(shingles)] += 1
        firsts = range(0, length, COUNTS_AT_ONCE)
        parts = [zlib.compress(counts[first : first + COUNTS_AT_ONCE].tobytes(), 1) for first in firsts]
        yield pa.RecordBatch.from_pydict({"first": pa.array(firsts, pa.int64()), "counts": parts})

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for first, counts in zip(batch["first"].to_pylist(), batch["counts"]):
                found = np.frombuffer(zlib.decompress(counts.as_py()), np.int64)
                totals[first] = totals[first] + found if first in totals else found
        sums = [zlib.compress(x.tobytes(), 1) for x in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(sums, pa.binary())], names=["first", "counts"])

    # Added up by range of buckets over the executors; one array of fixed size comes back.
    schema = "first long, counts binary"
    total = np.zeros(length, np.int64)
    for first, counts in docs.select("text").mapInArrow(count, schema).repartition("first").mapInArrow(add, schema).collect():
        total[first : first + COUNTS_AT_ONCE] = np.frombuffer(zlib.decompress(counts), np.int64)
    return total[:COUNT_BUCKETS], total[COUNT_BUCKETS:]


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar."""
    left, right = (sets.select(F.col("id").alias(end), F.col("shingles").alias(f"{end}_set")) for end in "ab")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - shared
    return pairs.join(left, "a").join(right, "b").where(shared * similarity.whole >= union * similarity.part).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, similarity: tuple[int, int] = SIMILARITY
) -> DataFrame:
    """One row per input row (doc_id, text): ``n_shingles``, ``component_id`` and ``text_key``, a hash of the text.

    Words are runs of characters other than ASCII white space, A to Z in lower
    case.  Texts whose Jaccard similarity is ``similarity`` or more are linked,
    and ``component_id`` is the smallest doc_id reachable by links.  Texts
    without words link with nothing; rows without a doc_id neither, and have no
    component.  Rows that repeat a doc_id are judged each by its own text.
    """
    level = Similarity(*similarity)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text", F.xxhash64("text").alias("text_key"))
    counts, sizes = _count_buckets(texts, words)
    boundary = level.boundary(sizes)
    context = docs.sparkSession.sparkContext
    rarity = context.broadcast(np.minimum(255, 8 * np.log2(1 + counts)).astype(np.uint8))

    def signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = {"n": [], "print": [], "prefix": [], "subsets": []}
            for shingles in shingle_sets(batch["text"], words):
                chosen = ordered_set(shingles, rarity.value)
                n = len(chosen)
                rows["n"].append(n)
                rows["print"].append(int(mixed(chosen).sum().astype(np.int64)) if n else 0)
                rows["prefix"].append(chosen[: level.prefix(n)].view(np.int64) if n > boundary else [])
                light = 0 < n and level.smallest(n) <= boundary
                rows["subsets"].append(subset_keys(chosen, level, boundary).view(np.int64) if light else [])
            kinds = {"n": pa.int64(), "print": pa.int64(), "prefix": pa.list_(pa.int64()), "subsets": pa.list_(pa.int64())}
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_key"], *(pa.array(rows[c], kind) for c, kind in kinds.items())],
                names=["id", "text_key", *kinds],
            )

    schema = "id long, text_key long, n long, print long, prefix array<long>, subsets array<long>"
    signed = stored(texts.mapInArrow(signatures, schema), "shingle_signatures")
    # Equal sets are one set from here on, known by its smallest id.
    firsts = stored(
        signed.where("n > 0 and id is not null").groupBy("n", "print").agg(F.min("id").alias("first")), "distinct_sets"
    )
    unique = stored(signed.join(firsts.select(F.col("first").alias("id"), "n", "print"), ["id", "n", "print"]), "unique_sets")

    subsets = unique.select("id", "n", F.explode("subsets").alias("key"))
    proven = subsets.groupBy("key").agg(F.min("id").alias("a"), F.min("n").alias("least"), F.max("n").alias("most"), F.count("*").alias("sets"))
    proven = proven.where("sets > 1 and (least < most or key & 1 = 1)").select("key", "a")
    light = subsets.join(proven, "key").select("a", F.col("id").alias("b"))

    lists = unique.select("id", "n", F.posexplode("prefix").alias("place", "shingle"))
    repeated = lists.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1").select("shingle")
    lists = stored(lists.join(repeated, "shingle"), "inverted_lists")
    # The member with the fewest rarer shingles is nearest to what a list has in common.
    pivots = lists.groupBy("shingle").agg(F.min(F.struct("place", "id", "n")).alias("pivot"))

    def whole_sets(pairs: DataFrame) -> DataFrame:
        """(id, shingles) of the documents in ``pairs``, and of a few more."""
        ends = pairs.select("a").union(pairs.select("b")).distinct()
        wanted = context.broadcast(sieve(ends.select(F.pmod(F.xxhash64("a"), F.lit(SIEVE_BITS)).alias("slot"))))

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches):
                batch = batch.filter(pa.array(passes(wanted.value, batch["slot"].to_numpy())))
                sets = [ordered_set(x, rarity.value).view(np.int64) for x in shingle_sets(batch["text"], words)]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"]
                )

        slots = texts.where("id is not null").drop("text_key").withColumn("slot", F.pmod(F.xxhash64("id"), F.lit(SIEVE_BITS)))
        return stored(slots.mapInArrow(run, "id long, shingles array<long>"), "shingle_sets")

    def fits(n: Column, place: Column, other_n: Column, other_place: Column) -> Column:
        """Whether sets that first meet at these places can still be similar."""
        left = F.least(n - place, other_n - other_place)
        return left * (level.part + level.whole) >= (n + other_n) * level.part

    near_pivot = lists.join(pivots, "shingle").where(
        (F.col("id") != F.col("pivot.id")) & fits(F.col("n"), F.col("place"), F.col("pivot.n"), F.col("pivot.place"))
    )
    pairs = stored(
        near_pivot.select(F.least("id", "pivot.id").alias("a"), F.greatest("id", "pivot.id").alias("b")).distinct(),
        "pivot_pairs",
    )
    links = stored(light.where("a <> b").union(_verified(pairs, whole_sets(pairs), level)), "near_links")
    groups = connected_components(links)

    # What the pivots left in different components.
    placed = lists.join(groups, "id", "left").select(
        "shingle", "id", "n", "place", F.coalesce("component", "id").alias("component")
    )
    mixed_lists = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = stored(placed.join(mixed_lists.where("low < high").select("shingle"), "shingle"), "mixed_lists")
    x, y = placed.alias("x"), placed.alias("y")
    crossing = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") < F.col("y.component"))
    rest = x.join(y, crossing & fits(F.col("x.n"), F.col("x.place"), F.col("y.n"), F.col("y.place"))).select(
        F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")
    )
    pairs = stored(rest.distinct(), "crossing_pairs")
    more = stored(_verified(pairs, whole_sets(pairs), level), "near_links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    classes = firsts.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "n", "print", F.coalesce("component", "first").alias("component")
    )
    return signed.join(classes, ["n", "print"], "left").select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        "text_key",
    )


def without_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, similarity: tuple[int, int] = SIMILARITY
) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, of each group of near duplicates.

    Rows without a doc_id stay, and so do rows of a doc_id that stands for
    several texts with near duplicates, as it doesn't tell which is meant.
    """
    later = near_duplicate_groups(docs, words, similarity).where("component_id < doc_id")
    keys = later.groupBy("doc_id").agg(F.min("text_key").alias("text_key"), F.max("text_key").alias("other_key"))
    dropped = keys.where(F.col("text_key").eqNullSafe(F.col("other_key"))).alias("x")
    same_row = (F.col("d.doc_id") == F.col("x.doc_id")) & (F.xxhash64("d.text") == F.col("x.text_key"))
    return docs.alias("d").join(dropped, same_row, "left_anti")


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90 % or more of their three-word shingles."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), words=3, similarity=(9, 10))
