"""Whole-batch text handling: words, lines and their hashes as numpy arrays.

A batch of texts is one buffer of UTF-8 bytes with offsets. Everything here works
on that buffer at once, so no Python object is made per word. Hashes are 64-bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once: more takes more memory in every worker and no less time.
BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; n is a power of two."""
    out = np.ones(n, dtype=np.uint64)
    filled = 1
    while filled < n:
        out[filled : 2 * filled] = out[:filled] * np.uint64(pow(base, filled, 1 << 64))
        filled *= 2
    return out


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every bit depends on all input bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes and their n + 1 offsets; null texts are empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type):
        kind = np.int64
    else:
        kind = np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows of about ``size`` bytes of text, a row at least."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(lengths.astype(np.int64)) // size
    cuts = np.flatnonzero(np.diff(block)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; a run never crosses into the next text."""
    if not len(inside):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = offsets[(offsets > 0) & (offsets < len(inside))]
    first[borders] = inside[borders]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[borders - 1] = inside[borders - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span: equal bytes give equal hashes wherever they stand."""
    size = 1 << max(10, int(len(data) + 1).bit_length())
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, size)[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, size)[starts])


def laid_out(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions first[0], first[0] + 1, ... of each run, one run after another."""
    ends = np.cumsum(lengths)
    return np.repeat(first - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``words`` white-space words of each text, and their n + 1 offsets.

    A-Z are lower-cased. A text with fewer words, but not none, gives its whole
    sequence as one shingle.
    """
    data = LOWER_ASCII[data]
    starts, ends = spans(~WHITE_SPACE[data], offsets)
    hashes = span_hashes(data, starts, ends)
    first = np.searchsorted(starts, offsets)
    count = np.diff(first)
    made = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    out_offsets = np.concatenate([[0], np.cumsum(made)])
    text = np.repeat(np.arange(len(made)), made)
    at = first[text] + np.arange(out_offsets[-1]) - out_offsets[text]
    length = np.minimum(count[text], words)
    hashes = np.concatenate([hashes, np.zeros(words, dtype=np.uint64)])
    out = length.astype(np.uint64)
    for k in range(words):
        out = np.where(k < length, mix(out * np.uint64(_BASE) + hashes[at + k]), out)
    return out, out_offsets
