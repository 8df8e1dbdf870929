"""Document quality from the quality of its lines, by a linear-chain conditional random field.

Each line is good or bad. What speaks for either is its own form and that of the lines
beside it; how lines follow each other is learned too. The probability that a line is
good comes from the forward-backward pass over the whole document, and the document's
quality is their mean, weighted by length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from bruisewatch.llm.frames import with_text_result
from bruisewatch.llm.text_arrays import LOWER_ASCII, WHITE_SPACE, buffer_of, span_hashes, spans

STEPS = 150
STEP = 0.1
DECAY = 1e-4
LIMIT = 30.0


def _bytes_in(characters: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(characters)] = True
    return out


_CLASSES = [
    _bytes_in(bytes(range(65, 91))),
    _bytes_in(bytes(range(97, 123)) + bytes(range(128, 256))),
    _bytes_in(b"0123456789"),
    _bytes_in(b".,;:'\"()-"),
    _bytes_in(b"!?"),
    _bytes_in(b"#$%&*+/<=>@[\\]^_`{|}~"),
]
FEATURES = len(_CLASSES) + 6

LINES = T.StructType([T.StructField("lengths", T.ArrayType(T.IntegerType())),
                      T.StructField("features", T.ArrayType(T.FloatType()))])


@dataclass(frozen=True)
class QualityModel:
    """``weights`` of the features of a line and its neighbours, ``steps`` from state to state (bad, good), and the share of good texts."""

    weights: np.ndarray
    steps: np.ndarray
    prior: float


def describe_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features and byte length of each line that isn't blank, and the n + 1 offsets of the texts among the lines."""
    data, offsets = buffer_of(texts)
    if not len(data):
        return np.zeros((0, FEATURES), dtype=np.float32), np.zeros(0, dtype=np.int64), np.zeros(len(texts) + 1, dtype=np.int64)
    starts, ends = spans((data != 10) & (data != 13), offsets)
    word_starts, word_ends = spans(~WHITE_SPACE[data], offsets)
    first = np.searchsorted(word_starts, np.append(starts, len(data)))
    full = np.diff(first) > 0
    starts, ends, first = starts[full], ends[full], np.append(first[:-1][full], len(word_starts))
    if not len(starts):
        return np.zeros((0, FEATURES), dtype=np.float32), np.zeros(0, dtype=np.int64), np.zeros(len(texts) + 1, dtype=np.int64)
    length, words = ends - starts, np.diff(first)
    hashes = span_hashes(LOWER_ASCII[data], word_starts, word_ends)
    repeats = np.zeros(len(hashes), dtype=np.int64)
    repeats[1:] = hashes[1:] == hashes[:-1]
    repeats[first[:-1]] = 0
    shares = [np.add.reduceat(c[data].astype(np.int32), starts) / length for c in _CLASSES]
    last = data[word_ends[first[1:] - 1] - 1]
    columns = [*shares, np.add.reduceat(repeats, first[:-1]) / words, np.log1p(length) / 8, np.log1p(words) / 6,
               np.minimum(length / words, 40) / 10, np.isin(last, list(b".!?")), np.ones(len(starts))]
    return np.stack(columns, axis=1).astype(np.float32), length, np.searchsorted(starts, offsets)


def _with_neighbours(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each line's features, then those of the line before and after it; zeros where there is none."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    borders = offsets[(offsets > 0) & (offsets < len(features))]
    before[borders], after[borders - 1] = 0, 0
    return np.concatenate([features, before, after], axis=1)


def marginals(scores: np.ndarray, offsets: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each line is good, and the expected number of steps between states.

    ``scores`` are the lines' log-odds by their features alone. Runs over the k-th lines
    of all texts at once.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = offsets[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    alive = np.searchsorted(-lengths, -np.arange(longest + 1), side="left")  # texts with more than k lines
    local = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -LIMIT, LIMIT))], axis=1)
    move = np.exp(steps)
    forward, backward, expected = np.ones_like(local), np.ones_like(local), np.zeros((2, 2))
    for k in range(longest):
        at = begin[: alive[k]] + k
        here = local[at] if k == 0 else (forward[at - 1] @ move) * local[at]
        forward[at] = here / here.sum(axis=1, keepdims=True)
    for k in range(longest - 1, 0, -1):
        at = begin[: alive[k]] + k
        ahead = local[at] * backward[at]
        here = ahead @ move.T
        backward[at - 1] = here / here.sum(axis=1, keepdims=True)
        pairs = forward[at - 1][:, :, None] * move * ahead[:, None, :]
        expected += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), expected


def fit_quality(features: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fits the field to texts whose lines all have the text's label, 0 or 1."""
    x = _with_neighbours(features, offsets)
    lines = np.diff(offsets)
    y = np.repeat(labels, lines)
    after = np.maximum(lines - 1, 0)
    counted = np.diag([after[labels == 0].sum(), after[labels == 1].sum()])
    parameters = [np.zeros(x.shape[1]), np.zeros((2, 2))]
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    for step in range(1, STEPS + 1 if len(x) else 1):
        good, expected = marginals(x @ parameters[0], offsets, parameters[1])
        slopes = [x.T @ (good - y) / len(x) + DECAY * parameters[0], (expected - counted) / len(x) + 0.01 * parameters[1]]
        for p, slope, mean, square in zip(parameters, slopes, means, squares, strict=True):  # Adam
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            p -= STEP * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return QualityModel(parameters[0], parameters[1], float((labels.sum() + 1) / (len(labels) + 2)))


def quality(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """The share of each text that stands in good lines; without lines, the share of good texts in the labels."""
    features, length, offsets = describe_lines(texts)
    good, _ = marginals(_with_neighbours(features, offsets) @ model.weights, offsets, model.steps)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    total = np.bincount(owner, weights=length, minlength=len(texts))
    held = np.bincount(owner, weights=length * good, minlength=len(texts))
    return np.where(total > 0, held / np.maximum(total, 1), model.prior)


def learn_quality(labelled: DataFrame, text: str = "text", label: str = "quality") -> QualityModel:
    """Fits the field to a bounded set of labelled texts, whose line features the driver collects."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        features, length, offsets = describe_lines(texts)
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(length, pa.int32())),
                pa.ListArray.from_arrays(pa.array(offsets * FEATURES, pa.int32()), pa.array(features.ravel()))]

    table = with_text_result(labelled.dropna(subset=[text, label]), text, "lines", LINES, compute, [label]).select(
        label, "lines.*").toArrow()
    lengths = table.column("lengths").combine_chunks()
    offsets = np.concatenate([[0], np.cumsum(np.diff(lengths.offsets.to_numpy()))]).astype(np.int64)
    features = table.column("features").combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    return fit_quality(features, offsets, table.column(label).to_numpy().astype(np.int64))


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text", output: str = "quality_found",
                  keep: list[str] | None = None) -> DataFrame:
    """Adds a struct with the ``score`` of each text, from 0 to 1."""
    return with_text_result(documents, text, output, T.StructType([T.StructField("score", T.DoubleType())]),
                            lambda texts: [pa.array(quality(texts, model))], keep)
