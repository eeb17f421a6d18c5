"""Approximate nearest neighbours by inner product: a forest of random-projection trees.

Trees are fitted on a bounded sample and then hold every vector. A query opens leaves of all trees through
one priority queue, nearest borders first, and the vectors in opened leaves are ranked by their exact inner
product. How many leaves a query opens is measured on the sample, so that ``RECALL`` of the true neighbours
there lie in opened leaves. Sampled neighbours lie further away than those among all vectors, so the share
found among all is not smaller.

Inner products depend on lengths too. Vectors get one more coordinate that makes all of them equally long,
which turns the largest inner product into the smallest distance and leaves the order as it is.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from servicelake.llm.documents import store
from servicelake.sources.tables import read_table

NEIGHBOURS = 20
EVERY = 20           # one vector in so many is a query
TREES = 4
RECALL = 0.97        # share of neighbours in opened leaves, measured on the sample
SAMPLE = 50_000      # vectors that the trees are fitted on
SAMPLE_BYTES = 64 << 20  # of very long vectors, fewer are sampled
PROBES = 256         # sampled queries that set the number of leaves to open
LEAF = 1_024         # vectors per leaf aimed at
LEAST_SAMPLED = 16   # sampled vectors per leaf at least; beyond SAMPLE * LEAF / 16 vectors, leaves grow
BLOCK = 4_096        # vectors or queries that meet in one task at once


@dataclass
class Forest:
    """Trees over vectors of one length. A child below 0 is leaf ``-1 - child``; leaves count from ``first``."""

    first: int
    reach: float
    normals: np.ndarray
    borders: np.ndarray
    children: np.ndarray
    roots: list[int]
    leaves: int
    sample: np.ndarray
    opened: int = 1

    @classmethod
    def fit(cls, sample: np.ndarray, total: int, reach: float, first: int, trees: int, rng) -> "Forest":
        """Trees whose borders halve the sample, each across the line between two of its points."""
        points, size = _level(sample, reach), max(LEAST_SAMPLED, LEAF * len(sample) // max(total, 1))
        normals, borders, children, leaves = [], [], [], 0

        def grow(rows: np.ndarray) -> int:
            nonlocal leaves
            if len(rows) > size:
                a, b = points[rng.choice(rows, 2, replace=False)]
                across = points[rows] @ (a - b)
                border = np.median(across)
                above = across > border
                if above.any():
                    node = len(normals)
                    length = np.linalg.norm(a - b)
                    normals.append((a - b) / length)
                    borders.append(border / length)
                    children.append(None)
                    children[node] = grow(rows[~above]), grow(rows[above])
                    return node
            leaves += 1
            return -leaves

        roots = [grow(np.arange(len(points))) for _ in range(trees)]
        width = points.shape[1]
        return cls(first, reach, np.reshape(normals, (-1, width)), np.array(borders), np.reshape(children, (-1, 2)).astype(int), roots, leaves, sample)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        points = _level(vectors, self.reach)
        out = np.empty((len(points), len(self.roots)), np.int64)
        for tree, root in enumerate(self.roots):
            at = np.full(len(points), root)
            while (inner := np.flatnonzero(at >= 0)).size:
                node = at[inner]
                above = np.einsum("ij,ij->i", points[inner], self.normals[node]) > self.borders[node]
                at[inner] = self.children[node, above.astype(int)]
            out[:, tree] = self.first - 1 - at
        return out

    def search(self, queries: np.ndarray, leaves: int) -> list[list[int]]:
        """The first ``leaves`` leaves that each query opens, over all trees together."""
        found = []
        for margins in queries @ self.normals[:, :-1].T - self.borders:
            queue, opened = [(0.0, root) for root in self.roots], []
            heapify(queue)
            while queue and len(opened) < leaves:
                behind, node = heappop(queue)  # distance to the farthest border crossed so far
                if node < 0:
                    opened.append(self.first - 1 - node)
                else:
                    below, above = self.children[node].tolist()
                    heappush(queue, (max(behind, margins[node]), below))
                    heappush(queue, (max(behind, -margins[node]), above))
            found.append(opened)
        return found

    def least(self, queries: np.ndarray, leaves: list[list[int]], k: int) -> np.ndarray:
        """A product that the ``k`` nearest found reach: as many sampled vectors in a query's leaves do, the query itself aside."""
        out, places = np.full(len(queries), -np.inf), self.places(self.sample) - self.first
        for row, (query, opened) in enumerate(zip(queries, leaves)):
            met = np.zeros(self.leaves, bool)
            met[np.array(opened) - self.first] = True
            near = (self.sample @ query)[met[places].any(axis=1)]
            if len(near) > k:
                out[row] = np.partition(near, -k - 1)[-k - 1]
        return out

    def measure(self, k: int, recall: float, rng) -> None:
        """Set how many leaves to open for ``recall`` of each probe's ``k`` nearest sampled vectors."""
        sample = self.sample
        probes = rng.choice(len(sample), min(PROBES, len(sample)), replace=False)
        near = sample[probes] @ sample.T
        near[np.arange(len(probes)), probes] = -np.inf
        nearest = np.argsort(-near, axis=1)[:, :min(k, len(sample) - 1)]
        if not nearest.size:
            return
        places, turns = self.places(sample) - self.first, []
        for order, wanted in zip(self.search(sample[probes], self.leaves), nearest):
            turn = np.empty(self.leaves, int)
            turn[np.array(order) - self.first] = np.arange(self.leaves)
            turns.append(turn[places[wanted]].min(axis=1))
        self.opened = int(np.quantile(np.concatenate(turns), recall, method="higher")) + 1


def _level(vectors: np.ndarray, reach: float) -> np.ndarray:
    """Vectors with one more coordinate, which makes all of them ``reach`` long."""
    rest = np.sqrt(np.maximum(reach ** 2 - np.einsum("ij,ij->i", vectors, vectors), 0))
    return np.column_stack([vectors, rest])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1 if len(column) else 0)


def _leaves_of(forests, k: int = 0):
    """Add ``leaves``: the one of each tree that holds a vector, or those that it opens as a query for ``k`` others.

    ``least`` is a product that all nearest vectors found will reach."""
    def run(batches):
        for batch in batches:
            lengths = pc.list_value_length(batch.column(1))
            for n in lengths.unique().to_pylist():
                part, forest = batch.filter(pc.equal(lengths, n)), forests.value.get(n)
                least = np.full(part.num_rows, -np.inf)
                if forest is None:  # a length too rare for the sample is one leaf, numbered below 0
                    leaves = [[-n]] * part.num_rows
                elif k:
                    queries = _matrix(part.column(1))
                    leaves = forest.search(queries, forest.opened)
                    least = forest.least(queries, leaves, k)
                else:
                    leaves = forest.places(_matrix(part.column(1))).tolist()
                yield pa.record_batch([*part.columns, pa.array(least), pa.array(leaves, pa.list_(pa.int64()))], names=["vec_id", "v", "least", "leaves"])
    return run


def _rank(k: int):
    """The ``k`` nearest vectors of a leaf for each query that opened it."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def run(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, vectors = table.column("vec_id").to_numpy(), _matrix(table.column("v").combine_chunks())
        asking, held = np.flatnonzero(asks), np.flatnonzero(~asks)
        held = held[np.argsort(ids[held])]
        reached = table.column("least").to_numpy()
        out = []
        for start in range(0, len(asking), 256) if len(held) else ():
            rows = asking[start:start + 256]
            near = vectors[rows] @ vectors[held].T
            near[ids[rows][:, None] == ids[held][None]] = -np.inf
            least = reached[rows]
            if len(held) > k:
                least = np.maximum(least, np.partition(near, -k, axis=1)[:, -k])
            # products in bulk round differently from place to place, so near ties stay in
            rounding = 1e-9 * np.linalg.norm(vectors[rows], axis=1) * np.linalg.norm(vectors[held], axis=1).max()
            near[near < (least - rounding)[:, None]] = -np.inf
            i, j = np.nonzero(near > -np.inf)
            score = (vectors[rows[i]] * vectors[held[j]]).sum(axis=1)
            order = np.lexsort((j, -score, i))
            i, j, score = i[order], j[order], score[order]
            keep = np.arange(len(i)) - np.searchsorted(i, i) < k
            out.append(pa.table([ids[rows[i[keep]]], ids[held[j[keep]]], score[keep]], schema=schema))
        return pa.concat_tables(out) if out else schema.empty_table()
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """``vectors(vec_id, embedding)``, ``queries(vec_id, embedding)`` -> ``(query_id, rank, vec_id, score)``.

    Each query gets the ``k`` nearest vectors found, its own id left out: largest inner product first, ties to the
    smaller id. Vectors that are null, empty or zero, or hold null or non-finite parts, take no part, nor do rows
    without an id. A query meets only vectors of its own length. Ids are unique; other columns are ignored."""
    spark, v = vectors.sparkSession, F.col("v")
    magnitude = F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x)  # null parts make it null, others not finite

    def sound(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
        return rows.withColumn("squared", magnitude).where("vec_id IS NOT NULL AND squared > 0 AND squared < double('infinity')")

    # of equal vectors only the first k + 1 can be among the k nearest of any query
    copy = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    held = store(sound(vectors).withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    lengths = {r.n: r for r in held.groupBy(F.size("v").alias("n")).agg(F.count(F.lit(1)).alias("total"), F.max("squared").alias("squared"))
               .orderBy(F.desc("total")).limit(64).collect()}
    total = sum(r.total for r in lengths.values())
    rng, forests, first = np.random.default_rng(3), {}, 0
    sample = held.select("v").sample(min(1.0, SAMPLE / max(total, 1)), seed=1).limit(SAMPLE).toArrow()["v"].combine_chunks()
    for n in lengths:
        points = _matrix(sample.filter(pc.equal(pc.list_value_length(sample), n)).slice(0, SAMPLE_BYTES // (8 * n)))
        if len(points):
            forest = Forest.fit(points, lengths[n].total, float(np.sqrt(lengths[n].squared)), first, trees, rng)
            forest.measure(k, recall, rng)
            forests[n], first = forest, first + forest.leaves
    forests = spark.sparkContext.broadcast(forests)

    in_leaves = "vec_id long, v array<double>, least double, leaves array<long>"
    opened = store(sound(queries).select("vec_id", "v").mapInArrow(_leaves_of(forests, k), in_leaves), "opened-leaves")
    placed = held.select("vec_id", "v").mapInArrow(_leaves_of(forests), in_leaves)
    spread = lambda rows: rows.select("vec_id", "v", "least", F.explode("leaves").alias("leaf"))
    blocks = lambda rows, name: spread(rows).groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name))
    # at most one row per leaf, and the trees' size does not depend on the number of vectors
    sizes = store(blocks(placed, "held_blocks").join(blocks(opened, "query_blocks"), "leaf"), "leaf-sizes")

    def dealt(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        """Rows of a leaf in blocks, each block beside every block of the other kind."""
        beside = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        return spread(rows).join(sizes, "leaf").select(
            "leaf", F.pmod(F.xxhash64("vec_id"), own).alias(own), beside.alias(other), F.lit(asks).alias("asks"), "vec_id", "v", "least")

    met = dealt(placed, "held_blocks", "query_blocks", False).unionByName(dealt(opened, "query_blocks", "held_blocks", True))
    near = met.groupBy("leaf", "held_blocks", "query_blocks").applyInArrow(_rank(k), "query_id long, vec_id long, score double")
    # a vector found in several trees has one rank, as its score is the same in each
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).dropDuplicates(["query_id", "rank"]).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % EVERY == 0))
