"""Packing documents into training sequences of a fixed number of tokens.

Every task packs the documents that it reads, some tens of MB at a time: first each piece
into the fullest sequence that still holds it, then by local search. Exchanges that make
a fuller sequence fuller and a lighter one lighter raise the sum of squared fills, until
the lightest sequences are empty and go.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bruisewatch.llm.frames import free_name
from bruisewatch.llm.text_arrays import blocks
from bruisewatch.llm.tokens import encode

#: Text encoded at once, and ids that a task holds to pack them together: about 1 and 64 MB. Larger blocks take
#: several hundred MB to encode and save no time.
ENCODE_BYTES = 1 << 20
PACK_IDS = 16 << 20

PIECE = T.StructType([
    T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType()),
    T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Puts the pieces, longest first, each into the fullest sequence that has room."""
    sequences: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r: some sequence has room for r more tokens
    for k in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[k])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            sequences[at].append(k)
        else:
            at, room = len(sequences), size
            sequences.append([k])
        left = room - need
        if left:
            by_room[left].append(at)
            rooms |= 1 << left
    return sequences


def _pairs(pieces: list[int], lengths: list[int]) -> dict[int, tuple[int, int]]:
    """Two of the pieces for each length that two can have together."""
    by_length: dict[int, list[int]] = {}
    for k in pieces:
        by_length.setdefault(lengths[k], []).append(k)
    return {a + b: (by_length[a][0], by_length[b][0]) for a, b in combinations(by_length, 2)} | {
        2 * a: (same[0], same[1]) for a, same in by_length.items() if len(same) > 1}


def _exchange(bins: list[list[int]], lengths: list[int], fill: list[int], size: int) -> None:
    """One pass from the fullest underfull sequence to the lightest.

    Each takes from lighter ones what fills it best: one piece or two of the same sequence,
    for none, one or two of its own.
    """
    order = sorted((b for b in range(len(bins)) if 0 < fill[b] < size), key=lambda b: -fill[b])
    pool = sorted((lengths[k], k, b) for b in order for k in bins[b])
    places = {b: place for place, b in enumerate(order)}
    paired: list[set[int]] = [set() for _ in order]
    by_pair: list[list[int]] = [[] for _ in range(size + 1)]  # places of the sequences with two pieces of this length together
    pairs = 0  # bit n: some sequence has two pieces of n tokens together

    def list_pairs(place: int, found: set[int]) -> None:
        nonlocal pairs
        for both in paired[place] - found:
            del by_pair[both][bisect_left(by_pair[both], place)]
            if not by_pair[both]:
                pairs ^= 1 << both
        for both in found - paired[place]:
            insort(by_pair[both], place)
            pairs |= 1 << both
        paired[place] = found

    for place, b in enumerate(order):
        list_pairs(place, set(_pairs(bins[b], lengths)))
    for place, taker in enumerate(order):
        list_pairs(place, set())
        for k in bins[taker]:
            del pool[bisect_left(pool, (lengths[k], k, taker))]
        while 0 < fill[taker] < size:
            room = size - fill[taker]
            gain, give, take = 0, (), ()
            owns = {0: ()} | {lengths[k]: (k,) for k in bins[taker]}
            for held, own in (owns | {n: own for n, own in _pairs(bins[taker], lengths).items() if n not in owns}).items():
                at = bisect_right(pool, (held + room, len(lengths), 0)) - 1
                if at >= 0 and pool[at][0] - held > gain:
                    gain, give, take = pool[at][0] - held, own, (pool[at],)
                both = (pairs & ((2 << held + room) - 1)).bit_length() - 1
                if both - held > gain:
                    giver = order[by_pair[both][-1]]
                    gain, give, take = both - held, own, tuple((lengths[k], k, giver) for k in _pairs(bins[giver], lengths)[both])
                if gain == room:
                    break
            if not gain or fill[take[0][2]] > fill[taker]:
                break
            giver = take[0][2]
            for item in take:
                del pool[bisect_left(pool, item)]
                bins[giver].remove(item[1])
                bins[taker].append(item[1])
            for own in give:
                bins[taker].remove(own)
                bins[giver].append(own)
                insort(pool, (lengths[own], own, giver))
            list_pairs(places[giver], set(_pairs(bins[giver], lengths)))
            fill[taker] += gain
            fill[giver] -= gain


def pack(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Divides pieces, given by their lengths from 1 to ``size``, into few sequences of ``size`` tokens at most."""
    bins = best_fit(lengths, size)
    least = -(-int(lengths.sum()) // size)
    plain = lengths.tolist()
    while len(bins) > least:
        fill = [sum(plain[k] for k in b) for b in bins]
        before = sum(f * f for f in fill)
        _exchange(bins, plain, fill, size)
        bins = [b for b in bins if b]
        if sum(f * f for f in fill) == before:
            break
    return bins


def cut(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts texts of more than ``size`` ids into pieces of ``size``, the first of which may be shorter.

    Returns the text of each piece, its number in the text, and the pieces' n + 1 offsets.
    """
    lengths = np.diff(offsets)
    pieces = -(-lengths // size)
    text = np.repeat(np.arange(len(lengths)), pieces)
    number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    ends = offsets[1:][text] - (pieces[text] - 1 - number) * size
    return text, number, np.concatenate([offsets[:1], ends])


def pack_documents(documents: DataFrame, ranks: bytes, size: int = 2048, separator: int = 0, text: str = "text",
                   keep: tuple[str, ...] = ("doc_id",), output: str = "packed") -> DataFrame:
    """Encodes every text, ends it with the ``separator`` id and packs all into sequences of ``size`` ids at most.

    ``ranks`` is the content of the vocabulary's rank file. Returns a row for each piece:
    the columns ``keep`` and a struct with ``piece``, its number in the document; ``start``,
    the document's ids before it; its ``ids`` as little-endian unsigned 32-bit numbers; its
    ``sequence_id``; and its ``offset`` there.
    Only longer documents are cut. A null text is packed as an empty one.
    """
    keep = list(keep)
    task = free_name(documents, "reading_task")
    schema = T.StructType([documents.schema[c] for c in keep] + [T.StructField(output, PIECE)])

    def packed(held: list[pa.RecordBatch], lengths: list[np.ndarray], task_number: int, begun: int) -> tuple[list[pa.RecordBatch], int]:
        every = np.concatenate(lengths)
        sequence, offset = np.zeros(len(every), dtype=np.int64), np.zeros(len(every), dtype=np.int64)
        for number, members in enumerate(bins := pack(every, size)):
            sequence[members] = (task_number << 40) + begun + number
            offset[members] = np.cumsum(every[members]) - every[members]
        out, at = [], 0
        for batch in held:
            here = slice(at, at := at + batch.num_rows)
            columns = [batch.column(c) for c in ("piece", "start", "ids")] + [pa.array(sequence[here]), pa.array(offset[here])]
            out.append(pa.RecordBatch.from_arrays([*(batch.column(f"kept {c}") for c in keep),
                                                   pa.StructArray.from_arrays(columns, names=PIECE.names)], names=[*keep, output]))
        return out, begun + len(bins)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        lengths: list[np.ndarray] = []
        number, begun = 0, 0
        for batch in batches:
            for block in blocks(batch, text, ENCODE_BYTES):
                number = block.column(task)[0].as_py()
                ids, offsets = encode(block.column(text), ranks)
                ids = np.insert(ids, offsets[1:], separator)
                offsets = offsets + np.arange(len(offsets))
                owner, piece, ends = cut(offsets, size)
                columns = {f"kept {c}": block.column(c).take(pa.array(owner)) for c in keep}
                stored = pa.Array.from_buffers(pa.binary(), len(piece), [
                    None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                columns |= {"piece": pa.array(piece, pa.int32()), "start": pa.array(ends[:-1] - offsets[owner]), "ids": stored}
                held.append(pa.RecordBatch.from_pydict(columns))
                lengths.append(np.diff(ends))
                if sum(x.sum() for x in lengths) >= PACK_IDS:
                    out, begun = packed(held, lengths, number, begun)
                    yield from out
                    held, lengths = [], []
        if held:
            yield from packed(held, lengths, number, begun)[0]

    return documents.select(*keep, *([] if text in keep else [text]), F.spark_partition_id().alias(task)).mapInArrow(run, schema)
