"""Near-duplicate vectors of one label, found by range searches in a flat neighbour graph.

Vectors are dealt to clusters, those near a border to more than one. Each cluster builds its own
graph: a vector's neighbours are the nearest ones at several densities, robustly pruned so
that they lie in different directions, and some of the vectors that chose it. The lists that a
vector got in several clusters are united. A search starts at its cluster's
medoid, follows the most similar vectors, and then expands everything within reach of the
wanted similarity. Since each searched vector is itself in the graph, meeting it audits the
search; one that missed it goes on from there. Similarities are verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bruisewatch.llm.components import connected_components, union
from bruisewatch.llm.neighbours import usable

#: Vectors in one graph, and searches that run side by side.
BLOCK, SEARCHES = 8192, 512
#: Vectors read to the driver to choose cluster centres from, the most centres, and how far apart they are.
SAMPLE, CENTRES, APART = 8192, 1024, 0.7
#: A vector also joins each cluster whose centre is at most so much further than its own.
BORDER = 0.1
#: Neighbours chosen by a vector, candidates at each density, and the densities.
DEGREE, CANDIDATES, DENSITIES = 24, 24, (1, 8, 64)
#: A candidate goes if it is so many times nearer to a chosen neighbour than to the vector.
PRUNED = 1.2
#: Vectors that a vector leads to directly of those to which it is nearest.
FAN = 8
#: Steps of a search, vectors expanded in each, and how far below the wanted similarity it still expands.
STEPS, BEAM, REACH = 10, 8, 0.02
UNSEEN = np.float32(-2)


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, however long or short they are."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def build_graph(vectors: np.ndarray, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Edges between the rows of unit ``vectors``: from, to."""
    vectors = vectors.astype(np.float32)
    n = len(vectors)
    order = np.random.default_rng(seed).permutation(n)
    froms, tos, nearest = [], [], np.zeros(n, dtype=np.int64)
    for start in range(0, n, SEARCHES):
        rows = np.arange(start, min(start + SEARCHES, n))
        pool = []
        for density in DENSITIES:
            some = order[: max(n // density, min(n, CANDIDATES + 1))]
            similar = vectors[rows] @ vectors[some].T
            similar[rows[:, None] == some] = UNSEEN
            k = min(CANDIDATES, len(some))
            pool.append(some[np.argpartition(-similar, k - 1, axis=1)[:, :k]])
        pool = np.sort(np.concatenate(pool, axis=1), axis=1)
        similar = np.einsum("ijk,ik->ij", vectors[pool], vectors[rows])
        similar[pool == rows[:, None]] = UNSEEN
        similar[:, 1:][pool[:, 1:] == pool[:, :-1]] = UNSEEN
        best = np.argsort(-similar, axis=1)
        pool, similar = np.take_along_axis(pool, best, 1), np.take_along_axis(similar, best, 1)
        between = 2 - 2 * np.matmul(vectors[pool], vectors[pool].transpose(0, 2, 1))
        distance = 2 - 2 * similar
        alive = similar > UNSEEN
        chosen = np.zeros_like(alive)
        for k in range(pool.shape[1]):
            chosen[:, k] = alive[:, k] & (chosen.sum(axis=1) < DEGREE)
            alive &= ~(chosen[:, k : k + 1] & (PRUNED**2 * between[:, k] <= distance))
        row, k = np.nonzero(chosen)
        froms.append(rows[row])
        tos.append(pool[row, k])
        nearest[rows] = pool[:, 0]
    a, b = np.concatenate(froms), np.concatenate(tos)

    def ranked(to: np.ndarray, chose: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edges in the order of their ends, and the place of each among those with its end."""
        at = np.lexsort((order[chose], to))
        return at, np.arange(len(at)) - np.searchsorted(to[at], to[at])

    at, rank = ranked(b, a)
    back = at[rank < DEGREE]
    # Each vector can be reached from its nearest one: a vector that is nearest to many has them in a tree.
    child, rank = ranked(nearest, np.arange(n))
    parent = np.where(rank < FAN, nearest[child], child[np.arange(n) - rank + np.maximum(rank // FAN - 1, 0)])
    edges = np.unique(np.concatenate([a * n + b, b[back] * n + a[back], parent * n + child]))
    return edges // n, edges % n


class Graph:
    """The vectors of a cluster and their united lists of neighbours."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, counts: np.ndarray, neighbours: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.copies, self.exact = ids, copies, vectors
        self.vectors = np.concatenate([vectors, np.zeros((1, vectors.shape[1]))]).astype(np.float32)
        place = order[np.minimum(np.searchsorted(ids, neighbours, sorter=order), len(ids) - 1)]
        known = ids[place] == neighbours  # lists of other clusters also name vectors that are not here
        row = np.repeat(np.arange(len(ids)), counts)[known]
        column = np.arange(len(row)) - np.searchsorted(row, row)
        self.lists = np.full((len(ids), column.max(initial=0) + 1), len(ids), dtype=np.int32)
        self.lists[row, column] = place[known]
        self.medoid = int((self.vectors[:-1] @ self.vectors[:-1].mean(axis=0)).argmax())
        self.searched = self.missed = 0

    def within(self, queries: np.ndarray, own: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a vector at least so similar. ``own`` is each query's place here, or the number of vectors."""
        n, asked = len(self.ids), queries.astype(np.float32)
        score = np.full((len(queries), n + 1), UNSEEN)
        waiting = score.copy()

        def see(row: np.ndarray, node: np.ndarray) -> None:
            found = np.einsum("ij,ij->i", asked[row], self.vectors[node])
            score[row, node] = waiting[row, node] = found

        def expand(row: np.ndarray, node: np.ndarray) -> None:
            waiting[row, node] = UNSEEN
            fresh = np.zeros(score.shape, dtype=bool)
            fresh[row[:, None], self.lists[node]] = True
            fresh[:, n] = False
            see(*np.nonzero(fresh & (score == UNSEEN)))

        active = np.arange(len(queries))
        see(active, np.full(len(queries), self.medoid))
        for _ in range(STEPS):
            active = active[score[active, own[active]] == UNSEEN]
            if not len(active):
                break
            beam = np.argpartition(-waiting[active], min(BEAM, n), axis=1)[:, :BEAM]
            row, node = np.repeat(active, beam.shape[1]), beam.ravel()
            open_ = waiting[row, node] > UNSEEN
            expand(row[open_], node[open_])
        lost = np.flatnonzero((own < n) & (score[np.arange(len(queries)), own] == UNSEEN))
        self.searched, self.missed = self.searched + int((own < n).sum()), self.missed + len(lost)
        see(lost, own[lost])
        while True:
            row, node = np.nonzero(waiting >= similarity - REACH)
            if not len(row):
                break
            expand(row[: 1 << 16], node[: 1 << 16])
        row, node = np.nonzero(score[:, :n] >= similarity - 1e-4)
        exact = np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", queries[row[k : k + 65536]], self.exact[node[k : k + 65536]])
                                               for k in range(0, len(row), 65536))])
        good = (exact >= similarity) & (node != own[row])
        return row[good], node[good]


def choose_centres(sample: np.ndarray) -> np.ndarray:
    """Vectors of the sample that lie apart, so that many near copies give one centre."""
    if not len(sample):
        return sample.reshape(0, 0)
    sample = unit(sample)
    kept = sample[:1]
    for vector in sample[1:]:
        if len(kept) < CENTRES and (kept @ vector).max() < 1 - APART**2 / 2:
            kept = np.concatenate([kept, vector[None]])
    return kept


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("vector")
    return unit(values.flatten().to_numpy().reshape(len(values), -1))


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, bool, pa.RecordBatch]]:
    """Runs of rows of one cell and kind, each with whether a new cell begins and whether its rows only ask."""
    cell = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("cell", "asks")), strict=True))
        cuts = [0, *(k for k in range(1, len(keys)) if keys[k] != keys[k - 1]), len(keys)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield keys[start][0] != cell, keys[start][1], batch.slice(start, end - start)
            cell = keys[start][0]


def _dealt(members: DataFrame, *columns: str) -> DataFrame:
    return (members.select("cell", "asks", "id", "vector", *columns).repartition("cell")
            .sortWithinPartitions("cell", "asks"))


LISTS = "id long, neighbours array<long>"
FOUND = T.StructType([T.StructField(n, T.LongType()) for n in ("id", "links", "root")])


def _built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The neighbours of each cell's vectors."""
    held: list[pa.RecordBatch] = []

    def lists() -> pa.RecordBatch:
        ids = np.concatenate([b.column("id").to_numpy() for b in held])
        a, b = build_graph(np.concatenate([_matrix(b) for b in held])) if len(ids) > 1 else (np.zeros(0, np.int64),) * 2
        borders = np.searchsorted(a, np.arange(len(ids) + 1))
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(ids[b]))],
                                          names=["id", "neighbours"])

    for new, _, rows in _cells(batches):
        if new and held:
            yield lists()
            held = []
        held.append(rows)
    if held:
        yield lists()


def _searcher(similarity: float):
    """Links counted and components joined in each cell."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        graph: Graph | None = None

        def answers(ids: np.ndarray, vectors: np.ndarray, own: np.ndarray) -> Iterator[pa.RecordBatch]:
            for k in range(0, len(ids), SEARCHES):
                row, node = graph.within(vectors[k : k + SEARCHES], own[k : k + SEARCHES], similarity)
                some = ids[k : k + SEARCHES]
                links = np.bincount(row, weights=graph.copies[node], minlength=len(some)).astype(np.int64)
                nodes, roots = union(some[row], graph.ids[node])
                apart = nodes != roots
                counted, joined = links > 0, int(apart.sum())
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([some[counted], nodes[apart]])), pa.array(np.concatenate([links[counted], np.zeros(joined, np.int64)])),
                    pa.array([None] * int(counted.sum()) + roots[apart].tolist(), pa.int64())], names=FOUND.names)

        def complete() -> Iterator[pa.RecordBatch]:
            nonlocal graph
            ids, copies = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in ("id", "copies"))
            vectors = np.concatenate([_matrix(b) for b in held])
            lists = [b.column("neighbours") for b in held]
            graph = Graph(ids, copies, vectors, np.concatenate([np.asarray(x.value_lengths()) for x in lists]),
                          np.concatenate([x.flatten().to_numpy() for x in lists]))
            home = np.flatnonzero(np.concatenate([b.column("home").to_numpy(zero_copy_only=False) for b in held]))
            yield from answers(ids[home], vectors[home], home)

        for new, asks, rows in _cells(batches):
            if new and held:
                yield from complete()
            if new:
                held, graph = [], None
            if not asks:
                held.append(rows)
                continue
            if held:
                yield from complete()
                held = []
            if graph is not None:
                yield from answers(rows.column("id").to_numpy(), _matrix(rows), np.full(rows.num_rows, len(graph.ids)))
        if held:
            yield from complete()

    return search


def similar_vectors(vectors: DataFrame, similarity: float = 0.98, key: str = "vec_id", vector: str = "embedding",
                    label: str = "label") -> DataFrame:
    """For each row how many others with its label are at least so similar by cosine, and its group.

    Returns ``id``, ``n_links`` and ``component``, the smallest id reachable by links. Rows without id,
    label or usable vector (null, zero, or with null or non-finite components) link with
    nothing and are their own component, as are vectors of different lengths to each other. Each of several
    equal rows counts. Other columns are left out.

    Equal vectors are searched once. Searches are approximate: a link is missed where two
    similar vectors share no cluster or no path of similar vectors joins them.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    takes_part = F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector"))

    def digest(value: Column) -> Column:
        return F.struct(F.xxhash64(value, "label").alias("x"), F.xxhash64("label", value, F.lit(1)).alias("y"))

    rows = rows.select("id", "label", F.when(takes_part, F.col("vector")).alias("vector")).withColumn("same", digest(F.col("vector")))
    kinds = (rows.where(F.col("vector").isNotNull()).groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                                                                      F.first("label").alias("label"), F.first("vector").alias("vector"))
             .withColumn("size", F.size("vector")).checkpoint())

    sizes = kinds.groupBy("label", "size").agg(F.count("*").alias("n"))
    usual = kinds.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    usual = usual["size"] if usual else 0
    sample = kinds.where(F.col("size") == usual).orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").collect()
    centres = choose_centres(np.array([r["vector"] for r in sample], dtype=float)).astype(np.float32)

    def cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = -(-2 * batch.column("n").to_numpy() // BLOCK)
            size = batch.column("size").to_numpy()
            split = (wanted > 2) & (size == usual)
            row, centre = np.arange(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64)
            home = np.ones(batch.num_rows, dtype=bool)
            if split.any():
                some = np.flatnonzero(split)
                similar = unit(np.stack(batch.column("vector").take(pa.array(some)).to_numpy(zero_copy_only=False))).astype(np.float32) @ centres.T
                distance = np.sqrt(np.maximum(2 - 2 * similar, 0))
                distance[np.arange(len(centres)) >= wanted[some][:, None]] = np.inf
                own = distance.argmin(axis=1)
                r, c = np.nonzero(distance <= distance.min(axis=1, keepdims=True) + BORDER)
                rest = np.flatnonzero(~split)
                row, centre = np.concatenate([rest, some[r]]), np.concatenate([np.zeros(len(rest), dtype=np.int64), c])
                home = np.concatenate([np.ones(len(rest), dtype=bool), c == own[r]])
            kept = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*(kept.column(c) for c in columns), pa.array(centre), pa.array(home)], names=schema.names)

    columns = ["id", "copies", "label", "size", "vector"]
    schema = T.StructType([*(kinds.schema[c] for c in columns), T.StructField("centre", T.LongType()), T.StructField("home", T.BooleanType())])
    members = kinds.join(sizes, ["label", "size"]).select(*columns, "n").mapInArrow(cluster, schema).checkpoint()

    # A cluster that centres can't split, such as very many near copies, is dealt to several graphs; its vectors search all.
    place = ["label", "size", "centre"]
    parts = members.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    placed = members.join(parts, place).withColumn("part", part)
    inside = placed.select("id", "copies", "vector", "home", F.struct(*place, "part").alias("cell"), F.lit(False).alias("asks"))
    lists = (_dealt(inside).mapInArrow(_built, LISTS).groupBy("id")
             .agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")))
    elsewhere = (placed.where("home AND parts > 1").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
                 .where("other <> part").select("id", "copies", "vector", "home", F.struct(*place, F.col("other").alias("part")).alias("cell"),
                                                F.lit(True).alias("asks"), F.array().cast("array<long>").alias("neighbours")))
    found = (_dealt(inside.join(lists, "id").unionByName(elsewhere), "copies", "home", "neighbours")
             .mapInArrow(_searcher(similarity), FOUND).checkpoint())

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where(F.col("root").isNotNull()).select("id", "root")).toDF("id", "component")
    judged = (kinds.select("same", "id", "copies").join(links, "id", "left").join(groups, "id", "left")
              .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    return (rows.select("id", F.when(F.col("vector").isNotNull(), F.col("same")).alias("same")).join(judged, "same", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component")))
