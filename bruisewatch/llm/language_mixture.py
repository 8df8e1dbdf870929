"""Which languages a text is written in, and how much of it in each.

Every language is a distribution of hashed byte trigrams, learned from labelled texts.
A document is a mixture: each word is written in one of its languages. Expectation-
maximisation estimates the shares from the words' likelihoods. A language is added to
the document's set only while that raises the penalised likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bruisewatch.llm.frames import free_name, with_text_result
from bruisewatch.llm.text_arrays import LOWER_ASCII, blocks, buffer_of, spans

SLOTS = 1 << 15
SMOOTHING = 0.05
#: Log-likelihood that each further language has to add, for every doubling of the words.
PENALTY = 3.0
FIRST_STEPS = 6
SET_STEPS = 4
UNDETERMINED = "und"

#: ASCII letters and all bytes of characters beyond ASCII.
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[65:91] = _IN_WORD[97:123] = _IN_WORD[128:] = True

RESULT = T.StructType([
    T.StructField("language", T.StringType()), T.StructField("share", T.DoubleType()),
    T.StructField("languages", T.ArrayType(T.StringType())), T.StructField("shares", T.ArrayType(T.DoubleType()))])


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods of the hashed trigrams, a row for each language."""

    languages: list[str]
    weights: np.ndarray


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slot of the trigram around each byte of a word; where each word begins among them; words before each text."""
    data, offsets = buffer_of(texts)
    inside = _IN_WORD[data]
    starts, ends = spans(inside, offsets)
    data = np.where(inside, LOWER_ASCII[data], np.uint8(32)).astype(np.uint32)
    padded = np.concatenate([[32], data, [32]]).astype(np.uint32)
    codes = (padded[:-2] << np.uint32(16)) | (padded[1:-1] << np.uint32(8)) | padded[2:]
    codes *= np.uint32(0x9E3779B1)
    slots = (codes >> np.uint32(32 - 15))[inside]
    lengths = ends - starts
    return slots, np.cumsum(lengths) - lengths, np.searchsorted(starts, offsets)


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Counts the trigrams of all labelled texts; rows without text or language teach nothing."""
    counts = T.StructType([T.StructField("language", T.StringType()), T.StructField("slot", T.IntegerType()),
                           T.StructField("n", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for block in blocks(batch, "text"):
                slots, begins, first = _trigrams(block.column("text"))
                borders = np.append(begins, len(slots))[first]
                for name, a, b in zip(block.column("language").to_pylist(), borders[:-1], borders[1:], strict=True):
                    total = seen.setdefault(name, np.zeros(SLOTS, dtype=np.int64))
                    if b - a < SLOTS // 8:
                        np.add.at(total, slots[a:b], 1)
                    else:
                        total += np.bincount(slots[a:b], minlength=SLOTS)
        for name, total in seen.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()),
                                              pa.array(total[at])], names=counts.names)

    rows = (labelled.select(F.col(text).alias("text"), F.col(language).cast("string").alias("language")).dropna()
            .mapInArrow(count, counts).groupBy("language", "slot").agg(F.sum("n").alias("n")))
    table = rows.toArrow()  # as many rows as languages and slots at most
    names = sorted(set(table.column("language").to_pylist()))
    totals = np.zeros((SLOTS, len(names)))
    column = {name: k for k, name in enumerate(names)}
    at = np.array([column[name] for name in table.column("language").to_pylist()], dtype=np.int64)
    totals[table.column("slot").to_numpy(), at] = table.column("n").to_numpy()
    weights = np.log((totals + SMOOTHING) / (totals.sum(axis=0) + SMOOTHING * SLOTS))
    return LanguageModel(names, np.ascontiguousarray(weights.T, dtype=np.float32))


def _climb(likelihood: np.ndarray, shares: np.ndarray, words: np.ndarray, first: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of the shares of each text, and the log-likelihood that they reach.

    Arrays have a row for each language; ``words`` and ``first`` are the number of words
    of each text and where they begin.
    """
    for step in range(steps + 1):
        blame = np.repeat(shares, words, axis=1)
        blame *= likelihood
        total = blame.sum(axis=0)
        if step < steps:
            blame /= total
            shares = np.add.reduceat(blame, first, axis=1) / words.astype(np.float32)
    return shares, np.add.reduceat(np.log(np.maximum(total, np.float32(1e-30))), first)


def mixtures(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """A row of shares for each text, summing to 1 over its languages; zeros for a text without words."""
    out = np.zeros((len(texts), len(model.languages)))
    slots, begins, offsets = _trigrams(texts)
    words = np.diff(offsets)
    full = np.flatnonzero(words)
    if not len(full) or not model.languages:
        return out
    words, first = words[full], offsets[full]
    scores = np.stack([np.add.reduceat(column[slots], begins) for column in model.weights])
    likelihood = np.maximum(np.exp(scores - scores.max(axis=0)), np.float32(1e-20))

    even = np.full((len(model.languages), len(full)), 1 / len(model.languages), dtype=np.float32)
    shares, _ = _climb(likelihood, even, words, first, FIRST_STEPS)
    rank = np.argsort(np.argsort(-shares, axis=0, kind="stable"), axis=0)
    best = (rank == 0).astype(np.float32)
    _, reached = _climb(likelihood, best, words, first, 0)
    for size in range(2, len(model.languages) + 1):
        tried = np.where(rank < size, np.maximum(shares, np.float32(1e-6)), np.float32(0))
        tried, fit = _climb(likelihood, tried / tried.sum(axis=0), words, first, SET_STEPS)
        fit = fit - PENALTY * (size - 1) * np.log2(words + 1)
        better = fit > reached
        if not better.any():
            break
        best, reached = np.where(better, tried, best), np.maximum(fit, reached)
    out[full] = best.T
    return out


def detect_languages(documents: DataFrame, model: LanguageModel, text: str = "text", output: str = "detected",
                     keep: list[str] | None = None) -> DataFrame:
    """Adds a struct with each text's main ``language``, its ``share``, and all its ``languages`` with ``shares``.

    A text that is null or has no letter is ``und`` with share 0 and no languages.
    """
    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))

    def compute(texts: pa.Array) -> list[pa.Array]:
        shares = mixtures(texts, model)
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        top = np.where(shares.any(axis=1), shares.argmax(axis=1) if shares.shape[1] else 0, len(model.languages))
        order = np.argsort(-shares, axis=1, kind="stable")
        ranked = np.take_along_axis(shares, order, axis=1)
        held = ranked > 0
        ends = np.concatenate([[0], np.cumsum(held.sum(axis=1))]).astype(np.int32)
        return [pa.array(names[top], pa.string()), pa.array(shares.max(axis=1, initial=0)),
                pa.ListArray.from_arrays(ends, pa.array(names[order[held]], pa.string())),
                pa.ListArray.from_arrays(ends, pa.array(ranked[held]))]

    judged = free_name(documents, "lettered_text")
    keep = documents.columns if keep is None else keep
    return with_text_result(documents.withColumn(judged, lettered), judged, output, RESULT, compute, keep)
