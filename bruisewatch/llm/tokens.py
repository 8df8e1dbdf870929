"""Token ids of texts by a byte-level BPE vocabulary, with each distinct word encoded once.

A blank that a visible character follows always begins a new token, so texts can be cut
there and the cuts encoded alone. Web text repeats its words: only the distinct ones of a
block are encoded, all in one call, and their ids are then laid out for every text.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from bruisewatch.llm.text_arrays import BLOCK_BYTES, WHITE_SPACE, buffer_of, laid_out, span_hashes

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

#: Bytes that surely begin a character which is no white space.
_VISIBLE = ~WHITE_SPACE
_VISIBLE[128:192] = False
_VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The vocabulary in a rank file's content, and the number of bytes of each of its tokens."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    end = max(table.values()) + 1
    sizes = np.zeros(end + 1, dtype=np.int64)
    sizes[list(table.values())] = [len(token) for token in table]
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: end}), sizes


def encode(texts: pa.Array, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, one after another, and their n + 1 offsets; none for null and empty texts."""
    coder, sizes = encoding(ranks)
    data, offsets = buffer_of(texts)
    special = END_OF_TEXT.encode() in data.tobytes()
    if special or not len(data):
        ids = [coder.encode(t, allowed_special="all") if t else [] for t in texts.to_pylist()]
        return (np.concatenate([np.array(x, dtype=np.int32) for x in ids] or [np.zeros(0, dtype=np.int32)]),
                np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)]).astype(np.int64))

    cut = np.zeros(len(data), dtype=bool)
    cut[:-1] = (data[:-1] == 32) & _VISIBLE[data[1:]]
    heads = np.unique(offsets[:-1][np.diff(offsets) > 0])
    cut[offsets[1:][(offsets[1:] > 0)] - 1] = False
    cut[heads] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))
    hashes = np.empty(len(starts), dtype=np.uint64)
    for a in range(0, len(data), BLOCK_BYTES):  # by the block that a piece starts in
        low, high = np.searchsorted(starts, [a, a + BLOCK_BYTES])
        if low < high:
            hashes[low:high] = span_hashes(data[starts[low] : ends[high - 1]], starts[low:high] - starts[low], ends[low:high] - starts[low])
    is_head = np.zeros(len(starts), dtype=bool)
    is_head[np.searchsorted(starts, heads)] = True
    hashes = (hashes & ~np.uint64(1)) | is_head
    _, where, which = np.unique(hashes, return_index=True, return_inverse=True)

    counts = np.zeros(len(where), dtype=np.int64)
    alone = np.flatnonzero(is_head[where])  # without a blank before it a piece would join the one it follows
    joined = np.flatnonzero(~is_head[where])
    lengths = (ends - starts)[where[joined]]
    text = data[laid_out(starts[where[joined]], lengths)].tobytes().decode()
    made = [coder.encode_to_numpy(text).astype(np.int32)] if text else [np.zeros(0, dtype=np.int32)]
    token_ends = np.cumsum(sizes[made[0]])
    counts[joined] = np.diff(np.searchsorted(token_ends, np.concatenate([[0], np.cumsum(lengths)]), side="right"))
    for k in alone:
        piece = coder.encode_ordinary(data[starts[where[k]] : ends[where[k]]].tobytes().decode())
        made.append(np.array(piece, dtype=np.int32))
        counts[k] = len(piece)
    first = np.zeros(len(where), dtype=np.int64)
    order = np.concatenate([joined, alone])
    first[order] = np.cumsum(counts[order]) - counts[order]

    each = counts[which]
    ids = np.concatenate(made)[laid_out(first[which], each)]
    total = np.concatenate([[0], np.cumsum(each)])
    return ids, total[np.searchsorted(starts, offsets)]
