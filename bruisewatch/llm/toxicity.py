"""Toxicity of texts by a factorization machine over hashed terms.

Besides a weight for each term the machine learns a short vector for each, and the
product of two terms' vectors is the weight of their meeting in one text. So it marks an
insult together with a second one or with the group it is aimed at, where either alone
is harmless. It looks at the terms whose presence says most about the labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from bruisewatch.llm.frames import with_text_result
from bruisewatch.llm.text_arrays import LOWER_ASCII, buffer_of, span_hashes, spans

SLOT_BITS = 20
#: Terms that the machine knows, and the length of their vectors.
TERMS = 2048
FACTORS = 8
#: A term must stand in this many labelled texts.
LEAST_TEXTS = 3
EPOCHS = 30
BATCH = 512
STEP = 0.02
DECAY = 2e-4

#: ASCII letters and all bytes of characters beyond ASCII.
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[65:91] = _IN_WORD[97:123] = _IN_WORD[128:] = True

TERM_COUNTS = T.StructType([T.StructField("slots", T.ArrayType(T.IntegerType())),
                            T.StructField("counts", T.ArrayType(T.IntegerType()))])


@dataclass(frozen=True)
class ToxicityModel:
    """``term_of`` has the machine's term for each slot, or -1."""

    term_of: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every word, and the n + 1 offsets of the texts among them."""
    data, offsets = buffer_of(texts)
    starts, ends = spans(_IN_WORD[data], offsets)
    hashes = span_hashes(LOWER_ASCII[data], starts, ends)
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64), np.searchsorted(starts, offsets)


def _counted(text: np.ndarray, term: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of each text and how often each stands in it."""
    keys, counts = np.unique(text * terms + term, return_counts=True)
    return keys // terms, keys % terms, counts


def term_counts(documents: DataFrame, text: str = "text", output: str = "terms", keep: list[str] | None = None) -> DataFrame:
    """Adds a struct with the ``slots`` of each text's distinct words and their ``counts``."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        slots, offsets = _slots(texts)
        owner, slot, counts = _counted(np.repeat(np.arange(len(texts)), np.diff(offsets)), slots, 1 << SLOT_BITS)
        borders = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
        return [pa.ListArray.from_arrays(borders, pa.array(x, pa.int32())) for x in (slot, counts)]

    return with_text_result(documents, text, output, TERM_COUNTS, compute, keep)


def _presence(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, 2).astype(np.float32)


def _interactions(x: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sums = x @ vectors
    return 0.5 * ((sums**2).sum(axis=1) - (x**2) @ (vectors**2).sum(axis=1)), sums


def fit_toxicity(owner: np.ndarray, slots: np.ndarray, counts: np.ndarray, labels: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Fits the machine to labelled texts, given as (text, slot, count) triples and a label, 0 or 1, for each text."""
    size, positive = len(labels), labels.sum()
    seen = np.bincount(slots, minlength=1 << SLOT_BITS)
    toxic = np.bincount(slots, weights=labels[owner], minlength=1 << SLOT_BITS)
    rate = (positive + 1) / (size + 2)
    gain = np.where(seen >= LEAST_TEXTS, (toxic - seen * rate) ** 2 / (np.maximum(seen, 1) * rate * (1 - rate)), 0)
    chosen = np.argsort(-gain, kind="stable")[:TERMS]
    chosen = chosen[gain[chosen] > 0]
    term_of = np.full(1 << SLOT_BITS, -1, dtype=np.int32)
    term_of[chosen] = np.arange(len(chosen))

    held = term_of[slots] >= 0
    owner, term, value = owner[held], term_of[slots[held]], _presence(counts[held])
    order = np.argsort(owner, kind="stable")
    owner, term, value = owner[order], term[order], value[order]
    first = np.searchsorted(owner, np.arange(size + 1))

    rng = np.random.default_rng(seed)
    shapes = [(1,), (len(chosen),), (len(chosen), FACTORS)]
    parameters = [np.full(1, np.log(rate / (1 - rate)), dtype=np.float32), np.zeros(shapes[1], dtype=np.float32),
                  rng.normal(0, 0.05, shapes[2]).astype(np.float32)]
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    step = 0
    for _ in range(EPOCHS if size else 0):
        shuffled = rng.permutation(size)
        for k in range(0, size, BATCH):
            rows = shuffled[k : k + BATCH]
            lengths = first[rows + 1] - first[rows]
            at = np.repeat(first[rows] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            x = np.zeros((len(rows), len(chosen)), dtype=np.float32)
            x[np.repeat(np.arange(len(rows)), lengths), term[at]] = value[at]
            bias, weights, vectors = parameters
            pairs, sums = _interactions(x, vectors)
            error = (1 / (1 + np.exp(-np.clip(bias + x @ weights + pairs, -30, 30))) - labels[rows]).astype(np.float32) / len(rows)
            slopes = [error.sum(keepdims=True), x.T @ error + DECAY * weights,
                      x.T @ (error[:, None] * sums) - vectors * ((x**2).T @ error)[:, None] + DECAY * vectors]
            step += 1
            for p, slope, mean, square in zip(parameters, slopes, means, squares, strict=True):  # Adam
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                p -= STEP * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(term_of, float(parameters[0][0]), parameters[1], parameters[2])


def toxicity(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The probability that each text is toxic."""
    slots, offsets = _slots(texts)
    term = model.term_of[slots]
    held = term >= 0
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))[held]
    owner, term, counts = _counted(owner, term[held].astype(np.int64), max(1, len(model.weights)))
    value = _presence(counts)
    linear = np.bincount(owner, weights=value * model.weights[term], minlength=len(texts))
    pairs = np.zeros(len(texts))
    for factor in model.vectors.T:
        part = value * factor[term]
        pairs += np.bincount(owner, weights=part, minlength=len(texts)) ** 2 - np.bincount(owner, weights=part**2, minlength=len(texts))
    return 1 / (1 + np.exp(-np.clip(model.bias + linear + pairs / 2, -30, 30)))


def learn_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fits the machine to a bounded set of labelled texts, whose term counts the driver collects."""
    table = term_counts(labelled.dropna(subset=[text, label]), text, keep=[label]).select(label, "terms.*").toArrow()
    lists = table.column("slots").combine_chunks()
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    counts = table.column("counts").combine_chunks().flatten().to_numpy()
    return fit_toxicity(owner, lists.flatten().to_numpy(), counts, table.column(label).to_numpy().astype(np.float64))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity",
                   keep: list[str] | None = None) -> DataFrame:
    """Adds a struct with the ``score`` of each text, from 0 to 1; null and empty texts have the score of no terms."""
    return with_text_result(documents, text, output, T.StructType([T.StructField("score", T.DoubleType())]),
                            lambda texts: [pa.array(toxicity(texts, model))], keep)
