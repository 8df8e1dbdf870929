"""Which tokens of two vocabularies cover the same bytes, in texts of any length.

Both tokenizations of a text end at the end; wherever else both end at the same byte, they
cut it into groups. Long texts are cut into byte ranges that separate tasks encode. A range
gives a fragment: the tokens before the first common end and those after the last stay
open, the groups between are closed. Fragments compose associatively, so a tree of small
joins makes a whole text of them. The two vocabularies need not allow a cut at the same
place, so a range may hold more of one tokenization than of the other.
"""

from __future__ import annotations

import itertools
import pickle
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bruisewatch.llm.text_arrays import blocks, buffer_of, laid_out
from bruisewatch.llm.tokens import END_OF_TEXT, encode, encoding

#: Characters in a range of a long text; shorter texts are encoded whole.
RANGE = 1 << 15
#: Text whose links are looked up together.
BLOCK_BYTES = 1 << 20
#: Text of a block that is encoded at once: its arrays take about a hundred times this room.
PART_BYTES = 1 << 18
#: Fragments that one step joins.
FAN = 16
#: How sentencepiece writes a blank.
BLANK = "▁"
LOW = (1 << 32) - 1


class Pieces:
    """A sentencepiece vocabulary whose tokens spell a text byte by byte."""

    def __init__(self, model: bytes) -> None:
        self.coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.coder.id_to_piece(k) for k in range(self.coder.get_piece_size())]
        spelled = [bytes([int(name[3:5], 16)]) if self.coder.is_byte(k) else name.replace(BLANK, " ").encode()
                   for k, name in enumerate(names)]
        self.sizes = np.array([len(s) for s in spelled], dtype=np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        #: Neighbouring characters that some token holds together.
        self.joined = {pair for name in names for pair in itertools.pairwise(name)}

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.bytes[laid_out(self.first[ids], self.sizes[ids])]

    def apart(self, before: str, after: str) -> bool:
        """Whether no token reaches from one character into the next."""
        return (before.replace(" ", BLANK), after.replace(" ", BLANK)) not in self.joined


@lru_cache(maxsize=2)
def pieces(model: bytes) -> Pieces:
    return Pieces(model)


@dataclass
class Tokens:
    """Consecutive tokens of both vocabularies and the byte at which each ends."""

    a: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    a_ends: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    b: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    b_ends: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate([getattr(self, f), getattr(other, f)]) for f in ("a", "a_ends", "b", "b_ends")))

    def between(self, start: int, end: int) -> Tokens:
        """The tokens that end after ``start`` and not after ``end``."""
        (a, c), (b, d) = (np.searchsorted(ends, [start, end], side="right") for ends in (self.a_ends, self.b_ends))
        return Tokens(self.a[a:c], self.a_ends[a:c], self.b[b:d], self.b_ends[b:d])

    def common(self) -> np.ndarray:
        return np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Overlapping tokens, as ``a << 32 | b``, and the byte at which each overlap ends."""
        ends = np.sort(np.concatenate([self.a_ends, self.b_ends]), kind="stable")  # merges two rising lists
        ends = ends[np.diff(ends, prepend=-1) > 0]
        return self.a[np.searchsorted(self.a_ends, ends)] << 32 | self.b[np.searchsorted(self.b_ends, ends)], ends

    def written(self, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The groups as the bytes of ``a,a|b;a|b,b;`` and the place at which each group ends there."""
        last_a, last_b = np.searchsorted(self.a_ends, common), np.searchsorted(self.b_ends, common)
        ids = np.zeros(len(self.a) + len(self.b), dtype=np.int64)
        signs = np.full(len(ids), ord(","), dtype=np.uint8)
        in_a, in_b = np.searchsorted(common, self.a_ends), np.searchsorted(common, self.b_ends)
        at_a = np.arange(len(self.a)) + np.concatenate([[0], last_b + 1])[in_a]
        at_b = np.arange(len(self.b)) + (last_a + 1)[in_b]
        ids[at_a], ids[at_b] = self.a, self.b
        signs[at_a[last_a]], signs[at_b[last_b]] = ord("|"), ord(";")
        digits = 1 + sum((ids >= 10**k).astype(np.int64) for k in range(1, 10))
        ends = np.cumsum(digits + 1)
        out = np.zeros(ends[-1] if len(ends) else 0, dtype=np.uint8)
        out[ends - 1] = signs
        for k in range(int(digits.max(initial=0))):
            has = digits > k
            out[ends[has] - 2 - k] = ord("0") + ids[has] // 10**k % 10
        return out, ends[at_b[last_b]]


@dataclass
class Fragment:
    """A byte range of a text: open tokens, closed groups, open tokens; without a common end all are in ``head``."""

    head: Tokens = field(default_factory=Tokens)
    tail: Tokens = field(default_factory=Tokens)
    closed: bool = False
    groups: int = 0
    sizes: tuple[int, int] = (0, 0)
    text: bytes = b""
    links: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    exact: bool = True

    @classmethod
    def of(cls, tokens: Tokens, exact: bool = True) -> Fragment:
        common = tokens.common()
        if not len(common):
            return cls(head=tokens, exact=exact)
        inner = tokens.between(common[0], common[-1])
        made = cls(tokens.between(-1, common[0]), tokens.between(common[-1], np.iinfo(np.int64).max), True, exact=exact)
        return made.with_groups(inner, common[1:])

    def with_groups(self, tokens: Tokens, common: np.ndarray) -> Fragment:
        if len(common):
            self.groups += len(common)
            self.sizes = self.sizes[0] + len(tokens.a), self.sizes[1] + len(tokens.b)
            self.text += tokens.written(common)[0].tobytes()
            self.links = np.concatenate([self.links, tokens.links()[0]])
        return self

    def __add__(self, other: Fragment) -> Fragment:
        exact = self.exact and other.exact
        between = (self.tail if self.closed else self.head) + other.head
        if not self.closed:
            out = Fragment.of(between, exact)
            if not other.closed:
                return out
        else:
            common = between.common()
            inner = between.between(-1, common[-1]) if len(common) else Tokens()
            rest = between.between(common[-1], np.iinfo(np.int64).max) if len(common) else between
            out = Fragment(self.head, rest, True, self.groups, self.sizes, self.text, self.links, exact).with_groups(inner, common)
            if not other.closed:
                return out
        out.tail = other.tail
        out.groups += other.groups
        out.sizes = out.sizes[0] + other.sizes[0], out.sizes[1] + other.sizes[1]
        out.text += other.text
        out.links = np.concatenate([out.links, other.links])
        return out


#: Before the first byte both tokenizations end.
BEGINNING = Fragment(closed=True)


def _long_text_ranges(text: str, vocabulary: Pieces) -> Iterator[tuple[str, str, int, int]]:
    """For each range the text to encode by either vocabulary and the bytes before it.

    The first vocabulary never joins a letter and what follows it unless that is a letter;
    the second joins no characters that none of its tokens has together.
    """
    text = f" {text}"
    starts, done = [0, 0], [0, 0]
    while min(starts) < len(text):
        ends = []
        for which, start in enumerate(starts):
            at = max(max(starts) + RANGE if start < len(text) else len(text), 1)
            while at < len(text) and not (text[at - 1].isalpha() and not text[at].isalpha() if which == 0
                                          else vocabulary.apart(text[at - 1], text[at])):
                at += 1
            ends.append(min(at, len(text)))
        parts = [text[s:e] for s, e in zip(starts, ends, strict=True)]
        yield parts[0], parts[1], done[0], done[1]
        done = [d + len(p.encode()) for d, p in zip(done, parts, strict=True)]
        starts = ends


def _fragment(a_text: str, b_text: str, a_start: int, b_start: int, ranks: bytes, model: bytes) -> Fragment:
    coder, sizes = encoding(ranks)
    vocabulary = pieces(model)
    a = np.array(coder.encode_ordinary(a_text), dtype=np.int64)
    # The coder puts a blank before each text. A line end keeps it apart from the range's own text, and both go.
    cut = len(vocabulary.coder.encode("\n"))
    b = np.array(vocabulary.coder.encode(f"\n{b_text}")[cut:], dtype=np.int64)
    exact = np.array_equal(vocabulary.spell(b), np.frombuffer(b_text.encode(), dtype=np.uint8))
    return Fragment.of(Tokens(a, a_start + np.cumsum(sizes[a]), b, b_start + np.cumsum(vocabulary.sizes[b])), exact)


def _sum(table: pa.Table) -> Fragment:
    """The fragments of a text's neighbouring parts as one."""
    return reduce(lambda x, y: x + y, (pickle.loads(f.as_py()) for f in table.sort_by("part").column("fragment")))


ALIGNED = T.StructType([
    *[T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_groups", "n_links")], T.StructField("groups", T.BinaryType()),
    T.StructField("block", T.LongType()), T.StructField("steps", T.ArrayType(T.IntegerType())),
    T.StructField("times", T.ArrayType(T.IntegerType())), T.StructField("pairs", T.ArrayType(T.LongType())),
    T.StructField("totals", T.ArrayType(T.LongType()))])
_LISTS = (pa.int32(), pa.int32(), pa.int64(), pa.int64())


def _looked_up(links: np.ndarray, borders: np.ndarray) -> list[pa.Array]:
    """Each text's links as places in the block's list of pairs; that list stands in the first text's row."""
    texts = len(borders) - 1
    pairs, which, totals = np.unique(links, return_inverse=True, return_counts=True)
    text = np.repeat(np.arange(texts), np.diff(borders))
    uses, times = np.unique(text * max(len(pairs), 1) + which, return_counts=True)
    cuts = np.searchsorted(uses, np.arange(texts + 1) * max(len(pairs), 1))
    places = uses % max(len(pairs), 1)
    steps = np.diff(places, prepend=0)  # rising places as differences, which take less room
    heads = cuts[:-1][np.diff(cuts) > 0]
    steps[heads] = places[heads]
    first = np.minimum(np.arange(texts + 1), 1) * len(pairs)
    found = [pa.ListArray.from_arrays(pa.array(o, pa.int32()), pa.array(v, t)) for o, v, t in
             zip((cuts, cuts, first, first), (steps, times, pairs, totals), _LISTS, strict=True)]
    return [pa.array(np.full(texts, uuid.uuid4().int >> 65, dtype=np.int64)), *found]


def _whole_texts(texts: pa.Array, ranks: bytes, model: bytes) -> tuple[list[pa.Array], np.ndarray]:
    """Aligns some texts at once, as the end of each is a common end: numbers and groups of each text, and all links."""
    vocabulary = pieces(model)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    listed = [t if t and BLANK not in t else "" for t in texts.to_pylist()]
    found = vocabulary.coder.encode(listed, num_threads=1)
    b = np.concatenate([np.zeros(0, dtype=np.int64), *(np.array(ids, dtype=np.int64) for ids in found)])
    b_counts = np.array([len(ids) for ids in found], dtype=np.int64)
    data, offsets = buffer_of(pa.array([f" {t}" if t else "" for t in listed], pa.large_string()))
    if not np.array_equal(vocabulary.spell(b), data):  # a text that the vocabulary can't spell has no tokens
        bad = [k for k, ids in enumerate(found) if listed[k] and vocabulary.spell(np.array(ids, dtype=np.int64)).tobytes() != f" {listed[k]}".encode()]
        for k in bad:
            listed[k] = ""
        return _whole_texts(pa.array(listed), ranks, model)
    spaced = pa.array([f" {t}" if t else "" for t in listed])
    coder, sizes = encoding(ranks)
    if any(END_OF_TEXT in t for t in listed):
        each = [coder.encode_ordinary(t) if t else [] for t in spaced.to_pylist()]
        a = np.concatenate([np.zeros(0, dtype=np.int64), *(np.array(ids, dtype=np.int64) for ids in each)])
        a_counts = np.array([len(ids) for ids in each], dtype=np.int64)
    else:
        a, a_offsets = encode(spaced, ranks)
        a, a_counts = a.astype(np.int64), np.diff(a_offsets)

    tokens = Tokens(a, np.cumsum(sizes[a]), b, np.cumsum(vocabulary.sizes[b]))
    common = tokens.common()
    text, places = tokens.written(common)
    links, ends = tokens.links()
    at = np.searchsorted(common, offsets, side="right")
    written = np.concatenate([[0], places])[at]
    borders = np.searchsorted(ends, offsets, side="right")
    # The last group's sign is left out: the next text's groups begin after it.
    groups = [text[s : max(e - 1, s)].tobytes() for s, e in zip(written[:-1], written[1:], strict=True)]
    return [*(pa.array(c, pa.int64()) for c in (a_counts, b_counts, np.diff(at), np.diff(borders))), pa.array(groups, pa.binary())], links


def _block(block: pa.RecordBatch, ranks: bytes, model: bytes) -> list[pa.Array]:
    """Aligns a block of texts part by part and looks up the links of all."""
    made, links = zip(*(_whole_texts(part.column("text"), ranks, model) for part in blocks(block, "text", PART_BYTES)), strict=True)
    columns = [pa.concat_arrays(c) for c in zip(*made, strict=True)]
    return [*columns, *_looked_up(np.concatenate(links), np.concatenate([[0], np.cumsum(columns[3].to_numpy())]))]


def align_tokens(documents: DataFrame, ranks: bytes, model: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each document's tokens in a byte-level vocabulary (a) and a sentencepiece one (b), cut where both end.

    Returns the columns in ``keep`` (all but the text by default) and a struct ``aligned``: ``n_a`` and
    ``n_b`` tokens, ``n_groups``, ``n_links`` pairs of overlapping tokens, the ``groups`` as
    text such as ``5,7|9;2|3,4``, and the links' pairs for :func:`rate_links`. ``ranks`` and
    ``model`` are the contents of the vocabularies' files. A blank is put before each text.

    Texts that are null or empty, or that the second vocabulary can't spell exactly, have no
    tokens. Special tokens inside texts are plain text. Rows with equal ids
    are aligned each on their own. ``keep`` may not name a column ``aligned``.
    """
    keep = [c for c in documents.columns if c != text] if keep is None else keep
    rows = documents.select(F.struct(*[F.col(c) for c in keep], F.lit(0).alias("_")).alias("kept"), F.col(text).alias("text"))
    long = F.coalesce(F.char_length("text") > RANGE, F.lit(False)) & ~F.contains("text", F.lit(BLANK))
    schema = T.StructType([rows.schema["kept"], T.StructField("aligned", ALIGNED)])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", BLOCK_BYTES):
                made = pa.StructArray.from_arrays(_block(block, ranks, model), names=ALIGNED.names)
                yield pa.RecordBatch.from_arrays([block.column("kept"), made], names=schema.names)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, value in zip(batch.column("number").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for part, (a, b, a_start, b_start) in enumerate(_long_text_ranges(value, pieces(model))):
                    yield pa.RecordBatch.from_pydict({"number": [number], "part": [part], "a": [a], "b": [b], "a_start": [a_start], "b_start": [b_start]})

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):  # a fragment takes several times its text's room
                made = pickle.dumps(_fragment(*(batch.column(c)[k].as_py() for c in ("a", "b", "a_start", "b_start")), ranks, model))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(k, 1) for c in ("number", "part")), pa.array([made], pa.binary())],
                                                 names=["number", "part", "fragment"])

    def joined(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table({"number": [key[0].as_py()], "part": [key[1].as_py()], "fragment": [pickle.dumps(_sum(table))]})

    def finished(key: tuple, table: pa.Table) -> pa.Table:
        total = BEGINNING + _sum(table)
        if not total.exact:
            total = BEGINNING
        made = [*(pa.array([n], pa.int64()) for n in (*total.sizes, total.groups, len(total.links))),
                pa.array([total.text[:-1]], pa.binary()), *_looked_up(total.links, np.array([0, len(total.links)]))]
        return pa.table({"number": [key[0].as_py()], "aligned": pa.StructArray.from_arrays(made, names=ALIGNED.names)})

    # The numbers tie the ranges of a text together, so they are fixed by a checkpoint.
    numbered = rows.where(long).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    cut = (numbered.select("number", "text").mapInArrow(ranges, "number long, part long, a string, b string, a_start long, b_start long")
           .repartition("number", "part"))
    parts = cut.mapInArrow(fragments, "number long, part long, fragment binary").checkpoint()
    left = parts.agg(F.max("part")).first()[0] or 0
    while left >= FAN:
        parts = (parts.withColumn("next", F.floor(F.col("part") / FAN)).groupBy("number", "next")
                 .applyInArrow(joined, "number long, part long, fragment binary"))
        left //= FAN
    # The last step also finishes the texts: another one in the same task would take a second Python worker.
    texts = parts.groupBy("number").applyInArrow(finished, T.StructType([parts.schema["number"], schema["aligned"]]))
    long_ones = numbered.select("number", "kept").join(texts, "number").select("kept", "aligned")
    both = rows.where(~long).mapInArrow(whole, schema).unionByName(long_ones)
    return both.select(*[F.col("kept")[c].alias(c) for c in keep], "aligned")


RATED = T.StructType([T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])


def rate_links(aligned: DataFrame, keep: list[str]) -> DataFrame:
    """Adds to the columns in ``keep`` how well each document's links agree with the corpus.

    ``aligned`` has what :func:`align_tokens` returned, read from a written table. A pair of ids counts
    as often as it is linked in all documents. ``count_sum`` adds these counts over a document's
    links; ``n_best`` is the number of links whose pair counts most among those
    of its second id, ties included. Documents without links have zeros.

    Pairs are counted and looked up once for each block of documents that was aligned together.
    """
    pair = F.col("found.pairs")
    blocks_pairs = aligned.where(F.size("aligned.pairs") > 0).select("aligned.block", F.posexplode(
        F.arrays_zip("aligned.pairs", "aligned.totals")).alias("place", "found"))
    counts = blocks_pairs.groupBy(pair.alias("pair")).agg(F.sum("found.totals").alias("n")).checkpoint()
    second = F.col("pair").bitwiseAND(F.lit(LOW))
    most = counts.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    rated = counts.withColumn("second", second).join(most, "second").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    entry = F.struct("place", "n", "best")
    answers = (blocks_pairs.select("block", "place", pair.alias("pair")).join(rated, "pair").groupBy("block")
               .agg(F.sort_array(F.collect_list(entry)).alias("answers")))

    kept = F.struct(*[F.col(c) for c in keep], F.lit(0).alias("_")).alias("kept")
    documents = aligned.select("aligned.block", kept, "aligned.steps", "aligned.times")
    nothing = F.array().cast("array<int>")
    both = answers.select(
        "block", F.lit(None).cast(documents.schema["kept"].dataType).alias("kept"), nothing.alias("steps"), nothing.alias("times"),
        F.col("answers.n").alias("n"), F.col("answers.best").alias("best")).unionByName(documents, allowMissingColumns=True)
    schema = T.StructType([documents.schema["kept"], T.StructField("rated", RATED)])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = best = np.zeros(0, dtype=np.int64)
        for batch in batches:
            rows, out = [], []
            asks = pc.is_null(batch.column("n")).to_numpy(zero_copy_only=False)
            for k in range(batch.num_rows):
                if not asks[k]:
                    n = batch.column("n")[k].values.to_numpy()
                    best = batch.column("best")[k].values.to_numpy(zero_copy_only=False).astype(np.int64)
                    continue
                places = np.cumsum(batch.column("steps")[k].values.to_numpy())
                times = batch.column("times")[k].values.to_numpy().astype(np.int64)
                rows.append(k)
                out.append((int(times @ best[places]), int(times @ n[places])) if len(places) else (0, 0))
            made = pa.StructArray.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in range(2)], names=RATED.names)
            yield pa.RecordBatch.from_arrays([batch.column("kept").take(pa.array(rows, pa.int64())), made], names=schema.names)

    found = (both.repartition("block").sortWithinPartitions("block", F.col("n").isNull())
             .select("kept", "steps", "times", "n", "best").mapInArrow(look_up, schema))
    return found.select(*[F.col("kept")[c].alias(c) for c in keep], "rated.n_best", "rated.count_sum")
