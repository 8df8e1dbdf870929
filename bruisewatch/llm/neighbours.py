"""Nearest vectors by inner product, through low-dimensional random projections.

The vectors are lengthened by one component so that the largest inner product is the
smallest distance. A Gaussian projection of a difference has, over the squared distance,
a chi-square distribution. So each block of vectors keeps its projections in a kd-tree;
a search visits the leaves in the order of their projected distance, computes the real
measure there, and stops once a vector further out would beat the k-th best found only
with a small probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Dimensions of the projections (even), and the chance to keep a true neighbour at the limit of the search.
PROJECTED = 16
CONFIDENCE = 0.97
LEAF = 64
#: Leaves visited between two tests.
VISITED = 8
#: Vectors in one tree, and queries that search it in one task.
BLOCK = 8192
QUERIES = 65536

FOUND = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()),
                      T.StructField("score", T.DoubleType())])


def chi_square_limit(dimensions: int, share: float) -> float:
    """The value below which a chi-square variable of an even number of degrees of freedom stays with this probability."""
    low, high = 0.0, 40.0 * dimensions
    for _ in range(80):
        x = (low + high) / 4
        above = math.exp(-x) * sum(x**k / math.factorial(k) for k in range(dimensions // 2))
        low, high = (2 * x, high) if 1 - above < share else (low, 2 * x)
    return high


class Tree:
    """A kd-tree over the projections of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, seed: int = 11) -> None:
        self.ids, self.vectors, self.longest = ids, vectors, longest
        self.axes = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, PROJECTED))
        rest = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
        points = vectors @ self.axes[:-1] + rest[:, None] * self.axes[-1]
        self.leaves: list[np.ndarray] = []
        parts = [np.arange(len(ids))]
        while parts:
            part = parts.pop()
            if len(part) <= LEAF:
                self.leaves.append(part)
                continue
            values = points[part][:, np.ptp(points[part], axis=0).argmax()]
            order = np.argpartition(values, len(part) // 2)
            parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
        self.low = np.stack([points[leaf].min(axis=0) for leaf in self.leaves])
        self.high = np.stack([points[leaf].max(axis=0) for leaf in self.leaves])

    def nearest(self, query_id: int, query: np.ndarray, k: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the k best vectors found, best first, equal ones by id."""
        largest = np.abs(query).max()
        direction = query / largest
        length = math.sqrt(direction @ direction)
        scaled = direction * (self.longest / length)
        point = scaled @ self.axes[:-1]
        outside = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        distance = np.einsum("ij,ij->i", outside, outside)
        order = np.argsort(distance, kind="stable")
        ids, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        for at in range(0, len(order), VISITED):
            if len(ids) == k:
                kth = max(2 * self.longest * (self.longest - scores[-1] / largest / length), 0.0)
                if distance[order[at]] >= limit * kth:
                    break
            rows = np.concatenate([self.leaves[leaf] for leaf in order[at : at + VISITED]])
            rows = rows[self.ids[rows] != query_id]
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, np.einsum("ij,j->i", self.vectors[rows], query)])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and no component null, infinite or not a number."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """For each row for which ``is_query`` holds the ``k`` other rows with the largest inner product that were found.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in
    double precision; equal scores are ranked by id. Rows without id or usable vector take
    no part, nor do vectors of another length than most. Of rows with one id the smallest
    vector counts.
    """
    rows = (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                           is_query.alias("asks"))
            .where(F.col("id").isNotNull() & usable(F.col("vector")))
            .groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.count_if("asks").alias("queries"), F.sqrt(F.max(length)).alias("longest"))
    most = sizes.orderBy(F.desc("n"), "size").limit(1).collect()
    size, count, queries, longest = most[0] if most else (0, 0, 0, 0.0)
    blocks, groups = max(1, -(-count // BLOCK)), max(1, -(-queries // QUERIES))
    limit = chi_square_limit(PROJECTED, CONFIDENCE)

    rows = rows.where(F.size("vector") == size)
    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    stored = rows.select(own(blocks).cast("int").alias("block"), every(groups).alias("query_group"), F.lit(False).alias("asks"), "id", "vector")
    asked = rows.where("asks").select(every(blocks).alias("block"), own(groups).cast("int").alias("query_group"), "asks", "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, held, tree = None, [], [], None
        for batch in batches:
            matrix = batch.column("vector").flatten().to_numpy().reshape(-1, size)
            numbers, asks = batch.column("id").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cells = batch.column("block").to_numpy().astype(np.int64) * groups + batch.column("query_group").to_numpy()
            borders = np.flatnonzero(np.diff(cells * 2 + asks)) + 1
            for a, b in zip([0, *borders], [*borders, len(numbers)], strict=True):
                if a == b:
                    continue
                if cells[a] != cell:
                    cell, ids, held, tree = cells[a], [], [], None
                if not asks[a]:
                    ids.append(numbers[a:b])
                    held.append(matrix[a:b])
                    continue
                if not ids:
                    continue
                tree = tree or Tree(np.concatenate(ids), np.concatenate(held), longest)
                found = [(q, *tree.nearest(q, v, k, limit)) for q, v in zip(numbers[a:b], matrix[a:b], strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([q for q, _, _ in found], [len(x) for _, x, _ in found]), pa.int64()),
                    pa.array(np.concatenate([x for _, x, _ in found]), pa.int64()),
                    pa.array(np.concatenate([x for _, _, x in found]), pa.float64())], names=FOUND.names)

    found = (stored.unionByName(asked).repartition(blocks * groups, "block", "query_group")
             .sortWithinPartitions("block", "query_group", "asks").mapInArrow(search, FOUND))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
