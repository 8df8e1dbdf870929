"""Exact search for similar sets of shingles among candidates that were found cheaply.

Candidates come as clusters: all similar pairs lie inside one. A cluster is searched in
cells of bounded size. In each, an inverted index answers which sets share enough
shingles with a given one (a T-occurrence search): the few longest lists are put aside,
the short ones are merged, and what occurs often enough there is looked up in the long
ones by binary search (DivideSkip). Where the sets of a cell are few or share most of
their shingles, bitmaps of them are compared instead, which gives the same sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bruisewatch.llm.components import forest
from bruisewatch.llm.text_arrays import laid_out

#: Shingles that the index of one cell holds.
CELL_SHINGLES = 1 << 17
#: The cost of a lookup in a long list against that of merging it.
SKIP_WEIGHT = 0.003
#: Bits in the bitmaps of one cell. Comparing a set with this many takes as long as looking it up in an index.
BITS = 1 << 24


def distinct(values: np.ndarray) -> np.ndarray:
    """The values in ascending order, each once; for short arrays much sooner than ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]]


class Index:
    """An inverted index of sets of 64-bit shingles with the united sets' roots."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        shingles = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(shingles, kind="stable")
        shingles, self.owner = shingles[order], owner[order]
        first = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        self.shingles, self.bounds = shingles[first], np.append(first, len(shingles))
        self.places = np.repeat(np.arange(len(first)), np.diff(self.bounds)) * len(sets) + self.owner

    def similar(self, shingles: np.ndarray, percent: int, skip: Callable[[int], bool]) -> list[int]:
        """The sets whose similarity to this one is at least ``percent``, but for those to ``skip``."""
        size = len(shingles)
        needed = -(-percent * size // 100)
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        at = at[self.shingles[at] == shingles]
        if len(at) < needed:
            return []
        lengths = self.bounds[at + 1] - self.bounds[at]
        at = at[np.argsort(lengths, kind="stable")]
        aside = min(needed - 1, int(needed / (SKIP_WEIGHT * log2(lengths.max() + 1) + 1)))
        short, long = at[: len(at) - aside], at[len(at) - aside :]
        merged = np.sort(self.owner[laid_out(self.bounds[short], self.bounds[short + 1] - self.bounds[short])], kind="stable")
        first = np.flatnonzero(np.concatenate([[True], merged[1:] != merged[:-1]])) if len(merged) else np.zeros(0, dtype=np.int64)
        others, shared = merged[first], np.diff(np.append(first, len(merged)))
        sizes = self.sizes[others]
        likely = (shared >= needed - aside) & (percent * np.maximum(size, sizes) <= 100 * np.minimum(size, sizes))
        likely[likely] = [not skip(other) for other in others[likely].tolist()]
        others, shared = others[likely], shared[likely]
        if not len(others):
            return []
        if len(long):
            wanted = long[:, None] * len(self.sizes) + others
            place = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
            shared = shared + (self.places[place] == wanted).sum(axis=0)
        return others[100 * shared >= percent * (size + self.sizes[others] - shared)].tolist()


class Bitmaps:
    """Sets of 64-bit shingles as rows of bits, one for each shingle of all: quick for few sets, or those that share most."""

    def __init__(self, sets: list[np.ndarray], shingles: np.ndarray) -> None:
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        self.shingles = shingles
        self.rows = np.stack([self._row(np.searchsorted(shingles, s)) for s in sets])

    def _row(self, at: np.ndarray) -> np.ndarray:
        row = np.zeros(-(-len(self.shingles) // 64) * 64, dtype=bool)
        row[at] = True
        return np.packbits(row).view(np.uint64)

    def similar(self, shingles: np.ndarray, percent: int, skip: Callable[[int], bool]) -> list[int]:
        """The sets whose similarity to this one is at least ``percent``, but for those to ``skip``."""
        size = len(shingles)
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        at = at[self.shingles[at] == shingles]
        if 100 * len(at) < percent * size:
            return []
        others = np.flatnonzero(percent * np.maximum(size, self.sizes) <= 100 * np.minimum(size, self.sizes))
        shared = np.bitwise_count(self.rows[others] & self._row(at)).sum(axis=1, dtype=np.int64)
        others = others[100 * shared >= percent * (size + self.sizes[others] - shared)]
        return [other for other in others.tolist() if not skip(other)]


def searchable(sets: list[np.ndarray]) -> Index | Bitmaps:
    """The sets in the form that is searched sooner."""
    shingles = distinct(np.concatenate(sets))
    return Bitmaps(sets, shingles) if len(sets) * len(shingles) <= BITS else Index(sets)


def _search_cell(ids: np.ndarray, sets: list[np.ndarray], asked: Iterator[tuple[int, np.ndarray]], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a cell, and those that are asked with them."""
    index = searchable(sets)
    root = list(range(len(sets)))

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    links = []
    for k, shingles in enumerate(sets[1:], 1):
        for other in index.similar(shingles, percent, lambda other, k=k: other >= k or top(other) == top(k)):
            if top(other) != top(k):
                root[max(top(other), top(k))] = min(top(other), top(k))
                links.append((int(ids[k]), int(ids[other])))
    for number, shingles in asked:
        met: set[int] = set()
        for other in index.similar(shingles, percent, lambda other: False):
            if top(other) not in met:
                met.add(top(other))
                links.append((number, int(ids[other])))
    return links


def with_cells(members: DataFrame) -> DataFrame:
    """Adds ``cells``, how many cells the cluster of each member needs. ``members`` has ``cluster`` and ``size``, in shingles."""
    cells = members.groupBy("cluster").agg(F.greatest(F.ceil(F.sum("size") / CELL_SHINGLES), F.lit(1)).cast("int").alias("cells"))
    return members.join(cells, "cluster")


def link_clusters(members: DataFrame, percent: int, shingles: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Links between the members of each cluster that connect every similar pair.

    ``members`` has ``cluster``, ``cells``, ``id`` and ``text``; ``shingles`` gives the
    texts' hashes and offsets. Sets are similar where 100 times the shared shingles are at
    least ``percent`` times all. Every member is indexed in one cell of its cluster and
    looked up in half of the others, so each pair meets and no task holds a large cluster.
    """
    own = F.pmod(F.xxhash64("id"), "cells").cast("int")
    dealt = (members.withColumn("step", F.explode(F.sequence(F.lit(0), F.floor(F.col("cells") / 2).cast("int"))))
             .select("cluster", F.pmod(own + F.col("step"), "cells").alias("cell"), (F.col("step") > 0).alias("asks"), "id", "text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[tuple[int, int], bool, int, np.ndarray]]:
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    part = batch.slice(at, 256)
                    hashes, offsets = shingles(part.column("text"))
                    keys = zip(part.column("cluster").to_pylist(), part.column("cell").to_pylist(), strict=True)
                    for k, (key, asks, number) in enumerate(zip(keys, part.column("asks").to_pylist(), part.column("id").to_pylist(), strict=True)):
                        yield key, asks, number, distinct(hashes[offsets[k] : offsets[k + 1]])

        out: list[tuple[int, int]] = []
        for _, cell in groupby(rows(), key=lambda row: row[0]):
            ids, sets, first = [], [], None
            for _, asks, number, found in cell:
                if asks:
                    first = (number, found)
                    break
                ids.append(number)
                sets.append(found)
            if not ids:
                continue

            def asked(first=first, cell=cell) -> Iterator[tuple[int, np.ndarray]]:
                if first:
                    yield first
                    yield from ((number, found) for _, _, number, found in cell)

            out += _search_cell(np.array(ids), sets, asked(), percent)
            if len(out) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out, strict=True)], names=["a", "b"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out, strict=True)], names=["a", "b"])

    return dealt.repartition("cluster", "cell").sortWithinPartitions("cluster", "cell", "asks").mapInArrow(
        lambda batches: forest(search(batches)), "a long, b long")


def meeting(keys: DataFrame) -> DataFrame:
    """Links between ids that share a key. ``keys`` has ``key`` and ``id``; a key's ids are linked in a row, not in pairs."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, number = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            key = np.concatenate([key[-1:], batch.column("key").to_numpy()])
            number = np.concatenate([number[-1:], batch.column("id").to_numpy()])
            together = np.flatnonzero((key[1:] == key[:-1]) & (number[1:] != number[:-1]))
            pairs = np.unique(np.stack([number[together + 1], number[together]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    return keys.repartition("key").sortWithinPartitions("key", "id").mapInArrow(
        lambda batches: forest(link(batches)), "a long, b long")
