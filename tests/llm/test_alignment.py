"""Aligned tokens of small made-up texts against a plain comparison of every pair of tokens."""

import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from bruisewatch.llm import alignment, jobs

WORDS = ["hello", "world,", "Straße", "naïve", "it's", "  ", "\n\n", "今日は。元気", "ﬁ", "a\tb", "<s>", "<|endoftext|>", "42nd", "é", "ñandú!", "xxxxxxxxxx", "🙂"]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def tokens(text):
    """Ids, starts and ends of the tokens of both vocabularies, by their own libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = [chr(c) for c in (*range(33, 127), *range(161, 173), *range(174, 256))]  # how the vocabulary shows bytes
    hidden = [c for c in range(256) if chr(c) not in shown]
    byte = {c: ord(c) for c in shown} | {chr(256 + k): c for k, c in enumerate(hidden)}
    spelled_a = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids]
    spelled_b = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
                 for i in b.encode(text) for p in [b.id_to_piece(i)]]
    if any(b"".join(s for _, s in side) != f" {text}".encode() for side in (spelled_a, spelled_b)):
        return [], []
    placed = []
    for side in (spelled_a, spelled_b):
        ends = np.cumsum([len(s) for _, s in side])
        placed.append([(i, e - len(s), e) for (i, s), e in zip(side, ends, strict=True)])
    return placed


def plain_rows(texts):
    links, rows = {}, {}
    for key, text in texts:
        a, b = tokens(text) if text else ([], [])
        links[key] = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append("|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in (a, b)))
            start = end
        rows[key] = len(a), len(b), len(groups), len(links[key]), ";".join(groups).encode()
    count = Counter(link for found in links.values() for link in found)
    most = defaultdict(int)
    for (_, j), n in count.items():
        most[j] = max(most[j], n)
    return {k: (*row, sum(count[x] == most[x[1]] for x in links[k]), sum(count[x] for x in links[k])) for k, row in rows.items()}


def found_rows(spark, texts, path):
    frame = spark.createDataFrame([(k, t, "x") for k, t in texts], "doc_id long, text string, block string")
    made = alignment.align_tokens(frame, jobs.vocabulary(), jobs.vocabulary(name="piece_bpe_32k.model"))
    made.write.parquet(path)
    written = spark.read.schema(made.schema).parquet(path)
    rated = {r.doc_id: (r.n_best, r.count_sum) for r in alignment.rate_links(written, ["doc_id", "block"]).collect()}
    return {r.doc_id: (*r.aligned[:4], bytes(r.aligned.groups), *rated[r.doc_id]) for r in written.collect()}


def test_alignment_equals_a_comparison_of_all_tokens(spark, tmp_path):
    texts = [(k, prose(k, k % 40 + 1)) for k in range(60)]
    texts += [(100, None), (101, ""), (102, " "), (103, "has ▁ inside"), (104, "hello"), (105, "hello"), (106, "\n"), (107, "   lead and trail   ")]
    assert found_rows(spark, texts, str(tmp_path / "made")) == plain_rows(texts)


def test_ranges_of_long_texts_join_to_the_whole(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alignment, "RANGE", 40)
    monkeypatch.setattr(alignment, "FAN", 3)
    texts = [(k, prose(k, 120)) for k in range(5)] + [(5, "今日は元気です。" * 30), (6, "short"), (7, "x" * 300), (8, "1,5" * 90), (9, "a ▁" * 50)]
    assert found_rows(spark, texts, str(tmp_path / "made")) == plain_rows(texts)


@pytest.mark.parametrize("seed", range(20))
def test_fragments_compose_in_any_order(seed):
    draw = random.Random(seed)
    ends = [sorted({*draw.sample(range(1, 60), 20), 60}) for _ in range(2)]
    whole = alignment.Tokens(*(np.array(x) for e in ends for x in (range(len(e)), e)))
    cuts = [0, *sorted(draw.sample(range(1, 60), 5)), 60]
    other = [0, *sorted(draw.sample(range(1, 60), 5)), 60]  # the second tokenization is cut at other places
    parts = []
    for k in range(6):
        a, b = whole.between(cuts[k], cuts[k + 1]), whole.between(other[k], other[k + 1])
        parts.append(alignment.Fragment.of(alignment.Tokens(a.a, a.a_ends, b.b, b.b_ends)))
    while len(parts) > 1:
        at = draw.randrange(len(parts) - 1)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    joined, direct = alignment.BEGINNING + parts[0], alignment.BEGINNING + alignment.Fragment.of(whole)
    assert (joined.text, joined.groups, joined.sizes) == (direct.text, direct.groups, direct.sizes)
    assert sorted(joined.links) == sorted(direct.links) == sorted(whole.links()[0])


def test_a_block_is_encoded_in_small_parts(monkeypatch):
    made_up = pa.array([None, "", *(prose(k, 300) for k in range(600))])
    block = pa.RecordBatch.from_arrays([made_up], names=["text"])
    vocabularies = jobs.vocabulary(), jobs.vocabulary(name="piece_bpe_32k.model")
    in_parts = alignment._block(block, *vocabularies)  # loads the vocabularies, which are not to be counted
    tracemalloc.start()
    alignment._block(block, *vocabularies)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 * block.nbytes

    monkeypatch.setattr(alignment, "PART_BYTES", 2 * block.nbytes)
    at_once = alignment._block(block, *vocabularies)
    number = alignment.ALIGNED.names.index("block")  # drawn anew for each block
    assert [a.equals(b) for k, (a, b) in enumerate(zip(in_parts, at_once, strict=True)) if k != number] == [True] * 9


def test_no_documents(spark, tmp_path):
    assert found_rows(spark, [], str(tmp_path / "made")) == {}
