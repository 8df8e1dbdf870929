"""Removing lines that other lines repeat, also with small changes.

Lines are sets of character shingles. Their MinHash signatures, cut into many short
bands, bring lines together that may be similar; exact Jaccard similarity decides; and
united links give groups, of which one line stays in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bruisewatch.llm.components import connected_components, forest, union
from bruisewatch.llm.frames import free_name, let, lower_ascii
from bruisewatch.llm.similar_sets import link_clusters, with_cells
from bruisewatch.llm.text_arrays import blocks, buffer_of, laid_out, mix
from bruisewatch.session import run_dir

CHARACTERS = 5
#: Lines that are 80 % similar share a band with a probability of 99.7 %, those of 90 % with nearly 1.
BANDS = 8
BAND_ROWS = 3
#: Values in a signature, of which one bit each is kept, and how many bits of two signatures must agree. Lines that are
#: 80 % similar and share a band have 115 in common, and 99.9 % of them at least 105; those of 50 % have 97, others 66.
VALUES = 128
ALIKE = 105
#: Lines with a common band key that one task compares each with each; more are dealt out in parts of this size.
COMPARED = 1 << 15
#: Lines with a common band key that are compared together with those of other keys.
FEW = 32
#: Pairs of signatures that are compared at once: little enough for a core's cache.
TILE = 1 << 15
#: Rows that a task gathers before it compares them.
HELD = 1 << 17
#: Text whose lines are signed together: little enough for a core's cache.
SIGNED_BYTES = 1 << 18

#: The columns that hold a signature's bits.
SKETCH = ("sketch", "sketch_rest")

_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def character_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``CHARACTERS`` characters of each text, A-Z lower-cased, and their n + 1 offsets.

    A text with fewer characters, but not none, gives all of them as one shingle.
    """
    data, offsets = buffer_of(texts)
    letters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    letters += np.uint64(32) * ((letters > 64) & (letters < 91))
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    borders = before[offsets]
    lengths = np.diff(borders)
    letters = np.concatenate([letters, np.zeros(CHARACTERS - 1, dtype=np.uint64)])
    runs = letters[: len(letters) - CHARACTERS + 1].copy()
    for k in range(1, CHARACTERS):
        high = runs >> np.uint64(9)
        runs <<= np.uint64(12)
        runs += high
        runs += letters[k : k + len(runs)]
    for size in range(1, CHARACTERS):
        at = borders[:-1][lengths == size]
        whole = np.full(len(at), size, dtype=np.uint64)
        for k in range(size):
            whole = mix(whole + letters[at + k])
        runs[at] = whole
    counts = np.where(lengths < CHARACTERS, np.minimum(lengths, 1), lengths - CHARACTERS + 1)
    kept = np.ones(len(runs), dtype=bool)
    kept[laid_out(borders[:-1] + counts, lengths - counts)] = False  # these would go on in the next text
    return mix(runs[kept]), np.concatenate([[0], np.cumsum(counts)])


def band_keys(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of band keys for each set, and a row with a bit of each value of its signature. Every set must have a shingle."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    mixed, least = np.empty_like(short), np.empty((VALUES, len(offsets) - 1), dtype=np.uint32)
    for k, factor in enumerate(_FACTORS):
        np.bitwise_xor(short, np.uint32(factor >> np.uint64(32)), out=mixed)
        mixed *= np.uint32(factor & np.uint64(0xFFFFFFFF))
        np.minimum.reduceat(mixed, offsets[:-1], out=least[k])
    keys = np.zeros((BANDS, len(offsets) - 1), dtype=np.uint64)
    for row in range(BAND_ROWS):
        at = np.arange(row, BANDS * BAND_ROWS, BAND_ROWS)
        keys = mix(keys + mix(least[at] + at.astype(np.uint64)[:, None]))
    sketch = np.packbits(least >> np.uint32(9) & np.uint32(1), axis=0, bitorder="little")
    return np.ascontiguousarray(keys.T).view(np.int64), np.ascontiguousarray(sketch.T).view(np.int64)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gives the first of equal lines in a task its band keys and sketch, and drops the text."""
    seen: set[int] = set()
    for batch in batches:
        for block in blocks(batch, "value", SIGNED_BYTES):
            new = []
            for k, number in enumerate(block.column("id").to_pylist()):
                if number not in seen:
                    seen.add(number)
                    new.append(k)
            counts, sketches = np.zeros(block.num_rows, dtype=np.int32), np.zeros((block.num_rows, VALUES // 64), dtype=np.int64)
            keys = np.zeros(0, dtype=np.int64)
            if new:
                keys, sketches[new] = band_keys(*character_shingles(block.column("value").take(pa.array(new))))
                counts[new] = BANDS
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([block.column(c) for c in ("doc", "line", "id", "size")] + [
                *(pa.array(half, mask=counts == 0) for half in sketches.T), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))],
                names=["doc", "line", "id", "size", *SKETCH, "keys"])


def _look_alike(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether each sketch of ``first`` looks like each of ``second``. Both have a row for each 64 values."""
    differ = np.bitwise_count(first[0][:, None] ^ second[0])
    for one, other in zip(first[1:], second[1:], strict=True):
        differ += np.bitwise_count(one[:, None] ^ other)
    return differ <= VALUES - ALIKE


def _groups(sketch: np.ndarray) -> np.ndarray:
    """For each sketch the first one that it is connected to by sketches that look alike."""
    count = sketch.shape[1]
    group = np.arange(count)
    rows = max(1, TILE // count)
    for start in range(0, count - 1, rows):
        found = _look_alike(sketch[:, start : start + rows], sketch[:, start:])
        found &= group[start : start + rows, None] != group[start:]
        one, other = np.divmod(np.flatnonzero(found), count - start)
        if len(one):
            nodes, roots = union(group[start + one], group[start + other])
            new = np.arange(count)
            new[nodes] = roots
            group = new[group]
    return group


def _alike(batches: Iterator[pa.RecordBatch], compared: int) -> Iterator[pa.RecordBatch]:
    """Links lines that share a band key and whose signatures look alike. The rows come in the order of their keys.

    A key of more than ``compared`` lines comes out itself, as ``a``, with the number of parts to compare it in.
    """
    crowded: dict[int, int] = {}

    def link(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        start = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
        count = np.diff(np.append(start, rows.shape[1]))
        crowd = count > compared
        crowd[0] |= int(rows[0, 0]) in crowded
        for key, size in zip(rows[0, start[crowd]].tolist(), count[crowd].tolist(), strict=True):
            crowded[key] = crowded.get(key, 0) + size
        number, sketch = rows[1], rows[2:].view(np.uint64)
        few = (count <= FEW) & ~crowd
        end = np.repeat(np.where(few, start + count, 0), count)
        pairs, at, distance = [], np.flatnonzero(end > np.arange(len(end)) + 1), 1
        while len(at):
            alike = at[np.bitwise_count(sketch[:, at] ^ sketch[:, at + distance]).sum(axis=0) <= VALUES - ALIKE]
            pairs.append((number[alike + distance], number[alike]))
            distance += 1
            at = at[at + distance < end[at]]
        for first, size in zip(start[~few & ~crowd].tolist(), count[~few & ~crowd].tolist(), strict=True):
            pairs.append((number[first : first + size], number[first + _groups(sketch[:, first : first + size])]))
        if pairs:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*pairs, strict=True)], names=["a", "b"])

    def links() -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(np.stack([batch.column(c).to_numpy() for c in ("key", "id", *SKETCH)]))
                size += batch.num_rows
                if size < HELD:
                    continue
            rows = np.concatenate([np.zeros((2 + len(SKETCH), 0), dtype=np.int64), *held], axis=1)
            if not rows.shape[1]:
                continue
            rows = rows[:, np.concatenate([[True], (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])])]
            whole = rows.shape[1]
            if batch is not None:  # the last key's rows may go on in the next batch
                whole = int(np.searchsorted(rows[0], rows[0, -1]))
                if rows.shape[1] - whole > compared:
                    key = int(rows[0, -1])
                    crowded[key] = crowded.get(key, 0) + rows.shape[1] - 1 - whole
                    rows = np.delete(rows, np.s_[whole:-1], axis=1)
            if whole:
                yield from link(rows[:, :whole])
            held, size = [rows[:, whole:]], 0

    for batch in forest(links()):
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.nulls(batch.num_rows, pa.int32())], names=["a", "b", "parts"])
    yield pa.RecordBatch.from_arrays([pa.array(list(crowded), pa.int64()), pa.nulls(len(crowded), pa.int64()), pa.array(
        [-(-size // compared) for size in crowded.values()], pa.int32())], names=["a", "b", "parts"])


def _alike_in_part(rows: pa.Table) -> pa.Table:
    """Links the lines of one part of a crowded key with each other and with those that ask, where signatures look alike."""
    asks = rows.column("asks").to_numpy()
    number, sketch = rows.column("id").to_numpy(), np.stack([rows.column(c).to_numpy() for c in SKETCH]).view(np.uint64)
    own, own_sketch, number, sketch = number[~asks], sketch[:, ~asks], number[asks], sketch[:, asks]
    pairs = [(own[:0], own[:0])]
    if len(own):
        group = _groups(own_sketch)
        pairs.append((own, own[group]))
        order = np.argsort(group, kind="stable")
        heads, starts = np.unique(group[order], return_index=True)
        step = max(1, TILE // len(own))
        for start in range(0, len(number), step):
            found = np.logical_or.reduceat(_look_alike(sketch[:, start : start + step], own_sketch[:, order]), starts, axis=1)
            one, other = np.nonzero(found)
            pairs.append((number[start + one], own[heads[other]]))
    return pa.table([np.concatenate(side) for side in zip(*pairs, strict=True)], names=["a", "b"])


def alike_lines(keyed: DataFrame, compared: int = COMPARED) -> DataFrame:
    """Links between lines that connect all that share a ``key`` and whose signatures look alike.

    ``keyed`` has ``key``, ``id`` and the columns of ``SKETCH``. A key of more than
    ``compared`` lines is cut into parts. Each is compared with itself and half of the
    others, so every pair meets and no task compares a crowded key alone.
    """
    links = keyed.repartition("key").sortWithinPartitions("key", "id").mapInArrow(
        lambda batches: _alike(batches, compared), "a long, b long, parts int").checkpoint()
    crowded = links.where("b is null").select(F.col("a").alias("key"), "parts")
    links = links.where("b is not null").select("a", "b")
    if crowded.isEmpty():
        return links
    own = F.pmod(F.xxhash64("id"), "parts").cast("int")
    dealt = (keyed.join(F.broadcast(crowded), "key").dropDuplicates(["key", "id"])
             .withColumn("step", F.explode(F.sequence(F.lit(0), F.floor(F.col("parts") / 2).cast("int"))))
             .select("key", F.pmod(own + F.col("step"), "parts").alias("part"), (F.col("step") > 0).alias("asks"), "id", *SKETCH))
    return links.union(dealt.groupBy("key", "part").applyInArrow(_alike_in_part, "a long, b long"))


def _line_id(line: Column) -> Column:
    return F.xxhash64(lower_ascii(line))


def repeated_lines(documents: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The lines of each document that repeat a line elsewhere: ``key`` and ``lines``, their positions from 0.

    Lines whose character shingles are at least ``percent`` similar are linked, and of all
    lines that links connect, the first by id and position isn't a repeat. Lines of fewer
    characters than a shingle repeat only equal ones, and blank lines, which part
    paragraphs, repeat nothing. Documents without repeats, or without an id, have no row;
    rows that share an id count as one document.
    """
    work = run_dir(documents.sparkSession, "repeated_lines")
    texts = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).dropna()
    (texts.select("doc", F.posexplode(F.split("text", "\n")).alias("line", "value"))
     .where(F.col("value").rlike(r"\S")).withColumn("size", F.greatest(F.length("value") - CHARACTERS + 1, F.lit(1)))
     .withColumn("id", _line_id(F.col("value")))
     .mapInArrow(_keyed, "doc long, line int, id long, size int, sketch long, sketch_rest long, keys array<long>").write.parquet(f"{work}/lines"))
    lines = documents.sparkSession.read.parquet(f"{work}/lines")

    keyed = lines.where("sketch is not null").select(F.explode("keys").alias("key"), "id", *SKETCH)
    candidates = connected_components(alike_lines(keyed))
    first = lines.groupBy("id").agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("copies"), F.max("size").alias("size"))
    found = with_cells(first.join(candidates, "id").withColumnRenamed("component", "cluster").checkpoint())
    wanted = found.groupBy("first.doc").agg(F.collect_list(F.struct("first.line", "id", "cluster", "cells")).alias("wanted"))
    members = (texts.join(wanted, "doc")
               .select(F.explode(let(F.split("text", "\n"), lambda parts: F.transform("wanted", lambda w: F.struct(
                   w["cluster"].alias("cluster"), w["cells"].alias("cells"), w["id"].alias("id"),
                   F.get(parts, w["line"]).alias("text"))))).alias("member"))
               .select("member.*").where(F.col("id") == _line_id(F.col("text"))))
    linked = connected_components(link_clusters(members, percent, character_shingles))

    groups = first.join(linked, "id", "left").where("copies > 1 or component is not null").select(
        "id", "first", F.coalesce("component", "id").alias("component")).checkpoint()
    kept = groups.groupBy("component").agg(F.min("first").alias("kept"))
    return (lines.join(groups.join(kept, "component").select("id", "kept"), "id").where(F.struct("doc", "line") != F.col("kept"))
            .groupBy(F.col("doc").alias(key)).agg(F.sort_array(F.collect_set("line")).alias("lines")))


def without_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", **rule: int) -> DataFrame:
    """The documents without the lines that repeat others, with their columns unchanged.

    A document of which nothing but white space is left goes, since other documents have
    all of it. Documents that were empty before stay.
    """
    repeats, number = free_name(documents, "repeats"), free_name(documents, "repeats_key")
    found = repeated_lines(documents, key=key, text=text, **rule).toDF(number, repeats)
    left = let(F.split(text, "\n"), lambda parts: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), repeats), lambda k: F.get(parts, k)), "\n"))
    return (documents.join(found, F.col(key) == F.col(number), "left")
            .withColumn(text, F.when(F.col(repeats).isNull(), F.col(text)).otherwise(left))
            .where(F.col(repeats).isNull() | F.col(text).rlike(r"\S")).select(documents.columns))
