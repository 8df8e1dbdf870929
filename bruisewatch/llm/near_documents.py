"""Groups of nearly equal documents: an exact join on the Jaccard similarity of word shingles.

Two sets that are similar enough differ in few shingles. Dealt by hash into more parts
than that, they agree in at least one part. So documents that share the signature of one
of their fullest parts become candidates, no similar pair is missed, and a part says far
more than one shingle would: common passages bring few documents together. The candidates
are then searched exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bruisewatch.llm.components import connected_components
from bruisewatch.llm.frames import free_name
from bruisewatch.llm.similar_sets import link_clusters, meeting, with_cells
from bruisewatch.llm.text_arrays import blocks, buffer_of, mix, shingles
from bruisewatch.session import run_dir

_SALT = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=4)
def size_classes(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Least size and number of parts for each class of set sizes.

    Similar sets are in one class or in two that follow each other. There are more parts
    than shingles in which similar sets of a class can differ.
    """
    least = [1]
    while least[-1] < 1 << 40:
        least.append(max(2 * least[-1], least[-1] * 100 // percent + 1))
    largest = np.array(least[1:], dtype=np.int64) - 1
    differ = 2 * largest * (100 - percent) // (100 + percent)
    return np.array(least, dtype=np.int64), differ + 2 + differ // 5


def signatures(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of the sets' fullest parts, and the set of each.

    If a set differs from similar ones in n shingles at most, its n + 1 fullest parts are
    enough: no more than n parts disagree, so the fullest part that agrees is among those of
    both sets.
    """
    least, parts_of = size_classes(percent)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    if not sizes.sum():
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    marks = mix(every ^ _SALT)
    made, owners = [], []
    for further in (0, 1):
        kind = np.searchsorted(least, np.maximum(sizes, 1), side="right") - 1 + further
        largest = np.minimum(sizes * 100 // percent, least[kind + 1] - 1)  # of the similar sets in this class
        differ = (sizes + largest) * (100 - percent) // (100 + percent)
        parts = np.where((largest >= least[kind]) & (differ > 0), parts_of[kind], 0)  # without a difference only equal sets are similar
        base = np.cumsum(parts) - parts
        held = parts[owner] > 0
        at = (base[owner[held]] + (every[held] >> np.uint64(20)).astype(np.int64) % parts[owner[held]])
        total = np.zeros(parts.sum(), dtype=np.uint64)
        np.add.at(total, at, marks[held])
        of = np.repeat(np.arange(len(sets)), parts)
        fullest = np.lexsort((-np.bincount(at, minlength=len(total)), of))
        wanted = fullest[np.arange(len(total)) - base[of] <= differ[of]]
        of = of[wanted]
        number = (wanted - base[of]).astype(np.uint64)
        made.append(mix(mix(total[wanted]) ^ (number << np.uint64(16) | kind[of].astype(np.uint64))))
        owners.append(of)
    return np.concatenate(made), np.concatenate(owners)


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    """Blocks of rows with the set of each text and the number that tells sets apart."""
    for batch in batches:
        for block in blocks(batch, "text"):
            hashes, offsets = shingles(*buffer_of(block.column("text")), words)
            sets = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield block, sets, np.array([mix(np.array([mix(s).sum(dtype=np.uint64) + np.uint64(len(s))]))[0] for s in sets], dtype=np.uint64).view(np.int64)


def _described(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for block, sets, numbers in _sets(batches, words):
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        yield pa.RecordBatch.from_arrays([block.column("doc"), block.column("text_id"), pa.array(sizes), pa.array(numbers, mask=sizes == 0)],
                                         names=["doc", "text_id", "n_shingles", "set_id"])


def _signed(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for _, sets, numbers in _sets(batches, words):
        new = []  # copies within a task are signed once
        for k, number in enumerate(numbers.tolist()):
            if number not in seen:
                seen.add(number)
                new.append(k)
        keys, owner = signatures([sets[k] for k in new], percent)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(numbers[new][owner])], names=["key", "id"])


def near_duplicates(documents: DataFrame, words: int = 3, percent: int = 90, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The component of each document in the graph of similar pairs: ``key``, ``n_shingles`` and ``component_id``.

    A document's set holds its distinct runs of ``words`` lower-cased words; with fewer
    words, all of them as one. Two documents are linked where 100 times the shared
    shingles are at least ``percent`` times all. ``component_id`` is the smallest
    id that links lead to. Documents without words are linked with nothing. Repeated rows
    stay, and rows without an id get the component of their text, if any other has one.
    Of rows that share an id but not the text, each is linked by its own text.
    Sets are told apart by 64-bit hashes.
    """
    work = run_dir(documents.sparkSession, "near_duplicates")
    texts = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"), F.xxhash64(text).alias("text_id"))
    texts.mapInArrow(lambda batches: _described(batches, words),
                     "doc long, text_id long, n_shingles long, set_id long").write.parquet(f"{work}/sets")
    sets = documents.sparkSession.read.parquet(f"{work}/sets")

    # Signatures take more room than the texts, so they are made where they are moved and never stored.
    keys = texts.select("text").mapInArrow(lambda batches: _signed(batches, words, percent), "key long, id long")
    candidates = connected_components(meeting(keys))
    named = F.when(F.col("doc").isNotNull(), F.struct("doc", "text_id"))
    first = sets.where("set_id is not null").groupBy("set_id").agg(
        F.min(named).alias("first"), F.max("n_shingles").alias("size")).select("set_id", "first.*", "size")
    found = with_cells(first.join(candidates, F.col("set_id") == F.col("id")).withColumnRenamed("component", "cluster"))
    members = texts.join(found.select("doc", "text_id", "cluster", "cells", "id"), ["doc", "text_id"]).select("cluster", "cells", "id", "text")
    linked = connected_components(link_clusters(members, percent, lambda part: shingles(*buffer_of(part), words)))

    groups = first.join(linked, F.col("set_id") == F.col("id"), "left").select("set_id", "doc", F.coalesce("component", "set_id").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("doc").alias("smallest"))
    named = groups.join(smallest, "component").select("set_id", "smallest")
    return sets.join(named, "set_id", "left").select(
        F.col("doc").alias(key), "n_shingles", F.coalesce("smallest", "doc").alias("component_id"))


def one_of_each(documents: DataFrame, words: int = 3, percent: int = 90, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that are nearly equal to one with a smaller id, with their columns unchanged.

    Of rows with the same id and text, or without an id and with the same text, one stays.
    Otherwise rows without an id stay, and so do documents without words.
    """
    spark, work = documents.sparkSession, run_dir(documents.sparkSession, "one_of_each")
    groups = near_duplicates(documents, words, percent, key, text)
    groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("id")).distinct().write.parquet(f"{work}/others")
    number, digest = free_name(documents, "repeated_id"), free_name(documents, "repeated_text")
    (documents.groupBy(F.col(key).alias(number), F.xxhash64(text).alias(digest)).count().where("count > 1")
     .select(number, digest).write.parquet(f"{work}/repeated"))

    # Both are read from files, so that Spark knows their size and spares the texts a shuffle where they are small.
    others, repeated = spark.read.parquet(f"{work}/others"), spark.read.parquet(f"{work}/repeated")
    kept = documents.join(others.withColumnRenamed("id", number), F.col(key) == F.col(number), "left_anti")
    again = F.col(key).eqNullSafe(F.col(number)) & (F.xxhash64(text) == F.col(digest))
    return kept.join(repeated, again, "left_anti").unionByName(kept.join(repeated, again, "left_semi").dropDuplicates([key, text]))
