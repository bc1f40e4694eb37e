"""Nearest neighbours by cosine, through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under one
leaf.  A query goes through the tree best bin first: a priority queue holds the
branches not taken yet, and the most similar one is opened next.  How many leaves
are visited is calibrated on a few hundred queries whose true neighbours among all
vectors are known, widening until the wanted share of them is found.  Neighbouring
leaves are searched together in blocks of bounded size, and a leaf with very many
vectors is spread over several blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselens.llm.storage import stored, table

NEIGHBOURS = 5
# Vectors that the tree is fitted on, at most.
SAMPLE_VECTORS = 20_000
# Vectors compared with all others to find out how many leaves to visit.
CALIBRATION_QUERIES = 300
RECALL = 0.98
BRANCHES = 8
LEAF_SAMPLES = 50
BLOCK_VECTORS = 4_000
BLOCK_QUERIES = 2_000
QUERIES_AT_ONCE = 200


@dataclass
class Node:
    """An inner node has centres and children; a leaf has a number."""

    leaf: int = -1
    centres: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _cluster(x: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: unit centres and each row's nearest one."""
    distinct = np.unique(x, axis=0)
    centres = distinct[random.permutation(len(distinct))[:BRANCHES]]
    for _ in range(12):
        nearest = (x @ centres.T).argmax(axis=1)
        sums = np.array([x[nearest == i].sum(axis=0) if (nearest == i).any() else centres[i] for i in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centres)
    return centres, (x @ centres.T).argmax(axis=1)


class Tree:
    def __init__(self, sample: np.ndarray, seed: int = 3):
        self.leaves = 0
        self.random = np.random.Generator(np.random.PCG64(seed))
        self.root = self._grow(sample)
        self.visits = 1

    def _grow(self, x: np.ndarray) -> Node:
        if len(x) > LEAF_SAMPLES:
            centres, nearest = _cluster(x, self.random)
            if len(np.unique(nearest)) > 1:
                return Node(centres=centres, children=[self._grow(x[nearest == i]) for i in range(len(centres))])
        self.leaves += 1
        return Node(leaf=self.leaves - 1)

    def file(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        leaf, queue = np.zeros(len(x), np.int32), [(self.root, np.arange(len(x)))]
        while queue:
            node, rows = queue.pop()
            if node.centres is None:
                leaf[rows] = node.leaf
            elif len(rows):
                nearest = (x[rows] @ node.centres.T).argmax(axis=1)
                queue += [(child, rows[nearest == i]) for i, child in enumerate(node.children)]
        return leaf

    def in_order(self, query: np.ndarray) -> Iterator[int]:
        """The leaves, best bin first."""
        queue, pushed = [(0.0, 0, self.root)], 0
        while queue:
            node = heapq.heappop(queue)[2]
            if node.centres is None:
                yield node.leaf
                continue
            for closeness, child in zip(node.centres @ query, node.children):
                pushed += 1
                heapq.heappush(queue, (-closeness, pushed, child))

    def calibrate(self, queries: np.ndarray, neighbour_leaves: list[list[int]], recall: float) -> None:
        """Widen the visits until the wanted share of the queries' true neighbours is in a visited leaf."""
        needed = []
        for query, leaves in zip(queries, neighbour_leaves):
            place = {leaf: i + 1 for i, leaf in enumerate(self.in_order(query))}
            needed += [place[leaf] for leaf in leaves]
        if needed:
            self.visits = int(np.quantile(needed, recall, method="higher"))

    def visited(self, query: np.ndarray, counts: dict[int, int], k: int) -> list[int]:
        """The leaves that the query visits: more than calibrated if they hold too few vectors."""
        leaves, candidates = [], 0
        for leaf in self.in_order(query):
            if len(leaves) >= self.visits and candidates > k:
                break
            leaves.append(leaf)
            candidates += counts.get(leaf, 0)
        return leaves


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(-1, width)


def nearest_in_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, offered: np.ndarray, k: int
) -> Iterator[tuple[int, int, float]]:
    """(query id, vector id, cosine) of each query's ``k`` nearest, ties to the smaller id.

    ``offered`` tells for each query which of the vectors it is compared with.
    """
    size, query_size = (np.sqrt((x * x).sum(axis=1)) for x in (vectors, queries))
    rough = np.where(offered, (queries / query_size[:, None]) @ (vectors / size[:, None]).T, -2)
    for i, query_id in enumerate(query_ids):
        row = np.where(ids == query_id, -2, rough[i])
        limit = np.partition(row, -k)[-k] if len(row) > k else -2
        near = np.flatnonzero((row >= limit - 1e-9) & (row > -2))
        # Summed row by row, so that equal vectors get exactly equal scores.
        score = (vectors[near] * queries[i]).sum(axis=1) / (size[near] * query_size[i])
        for j in np.lexsort((ids[near], -score))[:k]:
            yield int(query_id), int(ids[near[j]]), float(score[j])


def _neighbour_leaves(filed: DataFrame, queries: np.ndarray, query_ids: np.ndarray, k: int) -> list[list[int]]:
    """The leaves of each query's ``k`` nearest among all vectors, by comparing it with every one of them."""
    shared = filed.sparkSession.sparkContext.broadcast((queries, query_ids))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, query_ids = shared.value
        best = np.full((len(queries), k), -2.0)
        leaves = np.zeros((len(queries), k), np.int32)
        for batch in batches:
            closeness = queries @ _unit(_matrix(batch["x"], queries.shape[1])).T
            closeness[query_ids[:, None] == batch["id"].to_numpy()] = -2
            best = np.hstack([best, closeness])
            leaves = np.hstack([leaves, np.broadcast_to(batch["leaf"].to_numpy(), closeness.shape)])
            nearest = np.argpartition(-best, k - 1, axis=1)[:, :k]
            best, leaves = np.take_along_axis(best, nearest, 1), np.take_along_axis(leaves, nearest, 1)
        query, place = np.nonzero(best > -2)
        yield pa.RecordBatch.from_pydict(
            {"query": query.astype(np.int32), "closeness": best[query, place], "leaf": leaves[query, place]}
        )

    found = filed.mapInArrow(compare, "query int, closeness double, leaf int")
    nearest = Window.partitionBy("query").orderBy(F.desc("closeness"), "leaf")
    result: list[list[int]] = [[] for _ in queries]
    # At most k rows a query.
    for query, leaf in found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k).select("query", "leaf").collect():
        result[query].append(leaf)
    return result


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """For each query its ``k`` nearest vectors: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and embedding; a query is no candidate for itself,
    and a repeated query id is searched once.  Rows that repeat a vec_id are
    candidates each for itself.  Vectors that are null or zero, hold null or
    non-finite components, or have fewer or more components than most, take no
    part.  With at most ``k`` candidates all are returned.
    """

    def usable(rows: DataFrame) -> DataFrame:
        x = F.col("embedding").cast("array<double>")
        fine = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) & F.exists(x, lambda v: v != 0)
        return rows.select(F.col("vec_id").cast("long").alias("id"), x.alias("x")).where(fine & F.col("id").isNotNull())

    spark = vectors.sparkSession
    vectors, queries = usable(vectors), usable(queries).dropDuplicates(["id"])
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).toPandas()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = int(sample.x.map(len).mode()[0])
    sample = sample[sample.x.map(len) == width]
    points = _unit(np.array(list(sample.x), float))
    tree = Tree(points)
    unvisited = spark.sparkContext.broadcast(tree)

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(unvisited.value.file(_unit(_matrix(batch["x"], width))), pa.int32()))

    filed = vectors.where(F.size("x") == width).mapInArrow(file, "id long, x array<double>, leaf int")
    filed = stored(filed, "filed_vectors")
    asked_first = slice(0, CALIBRATION_QUERIES)
    known = _neighbour_leaves(filed, points[asked_first], sample.id.to_numpy()[asked_first], k)
    tree.calibrate(points[asked_first], known, recall)

    # Leaves are numbered along the tree.  Laid end to end in that order, they are cut into blocks.
    counts = dict(map(tuple, filed.groupBy("leaf").count().collect()))  # one row a leaf
    spans, before = {}, 0
    for leaf in sorted(counts):
        spans[leaf] = (before // BLOCK_VECTORS, (before + counts[leaf] - 1) // BLOCK_VECTORS)
        before += counts[leaf]
    calibrated = spark.sparkContext.broadcast((tree, counts, spans))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = calibrated.value[2]
        for batch in batches:
            first, last = np.array([spans[leaf] for leaf in batch["leaf"].to_pylist()], np.int64).reshape(-1, 2).T
            yield batch.drop_columns("turn").append_column("block", pa.array(first + batch["turn"].to_numpy() % (last - first + 1)))

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, counts, spans = calibrated.value
        for batch in batches:
            for row, query in enumerate(_unit(_matrix(batch["x"], width))):
                blocks: dict[int, list[int]] = {}
                for leaf in tree.visited(query, counts, k):
                    for block in range(spans[leaf][0], spans[leaf][1] + 1) if leaf in spans else ():
                        blocks.setdefault(block, []).append(leaf)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch["id"][row].as_py()] * len(blocks), pa.int64()),
                        batch["x"].take(pa.array([row] * len(blocks), pa.int64())),
                        pa.array(blocks.values(), pa.list_(pa.int32())),
                        pa.array(blocks, pa.int64()),
                    ],
                    names=["id", "x", "leaves", "block"],
                )

    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    asked = (
        queries.where(F.size("x") == width)
        .mapInArrow(visit, "id long, x array<double>, leaves array<int>, block long")
        .withColumn("query_part", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int"))
    )
    offered = (
        filed.withColumn("turn", F.shiftrightunsigned(F.xxhash64("id", "x"), 1))
        .mapInArrow(place, "id long, x array<double>, leaf int, block long")
        .withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    )

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(offered):
            vectors, ids, leaves = _matrix(offered["x"], width), offered["id"].to_numpy(), offered["leaf"].to_numpy()
            for first in range(0, len(asked), QUERIES_AT_ONCE):
                some = asked.slice(first, QUERIES_AT_ONCE)
                visited = np.array([np.isin(leaves, wanted) for wanted in some["leaves"].to_pylist()])
                found += nearest_in_block(_matrix(some["x"], width), some["id"].to_numpy(), vectors, ids, visited, k)
        kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table([pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds.values())], names=[*kinds])

    keys = ["block", "query_part"]
    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
