"""Connected components of links that no single task or driver could hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that a task gathers before it reduces them.
GATHERED = 1 << 20


def union(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of these links and the smallest node that each is connected to."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = index[: len(a)], index[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        merged = root.copy()
        np.minimum.at(merged, root[x], low)
        np.minimum.at(merged, root[y], low)
        while not np.array_equal(merged, merged[merged]):
            merged = merged[merged]
        if np.array_equal(merged, root):
            return nodes, nodes[root]
        root = merged


def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces a task's links by one for each node, to the smallest node that it is connected to there."""
    a, b, waiting = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), []
    size = 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= GATHERED:
            a, b = union(*(np.concatenate([old, *(w.column(k).to_numpy() for w in waiting)]) for k, old in enumerate((a, b))))
            waiting, size = [], 0
    a, b = union(*(np.concatenate([old, *(w.column(k).to_numpy() for w in waiting)]) for k, old in enumerate((a, b))))
    apart = a != b
    yield pa.RecordBatch.from_arrays([pa.array(a[apart]), pa.array(b[apart])], names=["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest connected id, for every node that links to another.

    ``links`` has two columns of 64-bit ids; the tasks that find many
    reduce them with :func:`forest` first. Every round ties the neighbours of a node to its
    smallest one, first the larger neighbours and then the smaller, until nothing changes.
    Each round is checkpointed.
    """
    links = links.toDF("a", "b").dropna().where("a <> b").checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = links.union(links.select("b", "a")).distinct()
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        links = (larger.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least).distinct().checkpoint())
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
