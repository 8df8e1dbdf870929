"""Text operators on small rows made up for the tests, against brute force, round trips or held-out labels."""

import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bruisewatch.llm import (
    components,
    decontamination,
    fuzzy_lines,
    jobs,
    language_mixture,
    line_quality,
    near_documents,
    neighbours,
    packing,
    similar_sets,
    tokens,
    toxicity,
    url_rules,
    warc,
)

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("ban", "der", "fil", "gos", "hum", "jat", "vek", "zur")]
DOCUMENT = "doc_id long, text string, detected int, size int"


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts):
    """Rows with two further columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, text, 1, None) for k, text in texts], DOCUMENT)


def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_url_rules_prefer_the_longest(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
                                   ("net", "/pri", "block")], "host string, path string, verdict string")
    urls = {1: "http://a.example.com/en/1", 2: "https://WWW.example.com/en/?q", 3: "http://notexample.com/en/1", 4: "http://x.net/private#a",
            5: None, 6: "example.com/en/", 7: "http://example.com", 8: "http://x.net/en/pri", 9: "http://a.example.com/en/1"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {1: ("a.example.com", "example.com/en/", "block"), 2: ("www.example.com", "www.example.com/en/", "allow"),
                   3: ("notexample.com", "com/", "allow"), 4: ("x.net", "net/pri", "block"), 5: ("", None, "allow"), 6: ("", None, "allow"),
                   7: ("example.com", None, "allow"), 8: ("x.net", None, "allow"), 9: ("a.example.com", "example.com/en/", "block")}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_archives_give_back_long_and_awkward_payloads(spark, tmp_path):
    payloads = {"a": "short", "b": "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 9, "c": "é" * 5000, "d": None, "e": "", "f": "0\r\n\r\n"}
    rows = spark.createDataFrame(list(payloads.items()), "id string, html string").union(
        spark.createDataFrame([("a", "short")], "id string, html string"))
    warc.write_archives(rows, str(tmp_path / "w"), F.concat(F.lit("urn:x:"), "id"), F.lit(None), F.col("html"),
                        F.when(F.col("id") == "e", F.lit("urn:x:d")), F.sha1(F.coalesce("html", F.lit("")).cast("binary")), segment_bytes=700)
    assert warc.read_records(spark, str(tmp_path / "w")).where("record_type = 'continuation'").count() > 10
    got = {r.record_id[6:]: r for r in warc.read_pages(spark, str(tmp_path / "w")).collect()}
    assert sorted(got) == sorted(payloads)
    assert got["e"].payload is None and got["e"].refers_to == "urn:x:d"
    for name in "abcdf":
        want = (payloads[name] or "").encode()
        assert bytes(got[name].payload) == want and got[name].payload_digest == hashlib.sha1(want).hexdigest()


def test_blocks_may_end_in_line_breaks(spark, tmp_path):
    blocks = {f"urn:x:{k}": b"HTTP/1.1 200 OK\r\n\r\npage" + b"\r\n" * k for k in (1, 0, 2, 3, 4, 5)} | {"urn:x:only": b"\r\n", "urn:x:last": b"a\r\n"}
    records = [b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <%b>\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
               % (name.encode(), len(block), block) for name, block in blocks.items()]
    with gzip.open(tmp_path / "made.warc.gz", "wb") as file:
        file.write(b"".join(records))
    assert {r.record_id: bytes(r.block) for r in warc.read_records(spark, str(tmp_path)).collect()} == blocks


def test_segments_may_be_cut_after_a_line_end(spark, tmp_path):
    html = "<p>line</p>\r\n" * 300
    rows = spark.createDataFrame([(str(k), "x" * k + html) for k in range(13)], "id string, html string")
    warc.write_archives(rows, str(tmp_path / "w"), F.concat(F.lit("urn:x:"), "id"), F.lit(None), F.col("html"),
                        F.lit(None), F.sha1(F.col("html").cast("binary")), segment_bytes=700)
    got = {r.record_id[6:]: r.payload for r in warc.read_pages(spark, str(tmp_path / "w")).collect()}
    assert got == {r.id: r.html.encode() for r in rows.collect()}


def test_repeated_pages_and_pages_without_an_id_are_all_reported(spark, tmp_path):
    rows = [(1, "short"), (1, "short"), (None, "short"), (None, "short"), (2, "x" * 2000), (2, "x" * 2000), (3, "x" * 2000),
            (None, "y" * 3000), (None, "y" * 3000), (4, None)]
    spark.createDataFrame([(k, "http://a.example/", html) for k, html in rows], "page_id long, url string, html string").repartition(
        3).write.parquet(str(tmp_path / "pages.parquet"))
    got = jobs.archive_pages(spark, str(tmp_path)).collect()
    assert sorted((r.page_id or 0, r.payload_bytes) for r in got) == sorted((k or 0, len(html or "")) for k, html in rows)
    assert sorted((r.page_id or 0, r.refers_to) for r in got if r.record_type == "revisit") == [(0, None), (2, 3), (2, 3)]


def test_broken_chunks_have_no_payload():
    assert warc.unchunked(warc.chunked(b"abc" * 9000)) == b"abc" * 9000
    assert warc.unchunked(b"5\r\nabc\r\n0\r\n\r\n") is None and warc.unchunked(b"zz\r\n") is None


def test_contamination_by_windows_and_short_items(spark):
    item = prose(1, 20)
    benchmark = spark.createDataFrame([(7, item), (12, item), (3, "only three words"), (4, "..."), (5, None)], "item_id long, text string")
    texts = {1: prose(2, 50) + " " + item.upper().replace(" ", ", "), 2: prose(3, 900) + " " + " ".join(item.split()[:13]),
             3: prose(4), 4: None, 5: "", 6: "Only... three/words!", 7: " ".join(item.split()[:12]), 8: "École only three word"}
    found = decontamination.find_contamination(documents(spark, texts.items()), benchmark)
    got = {r.doc_id: (r.contamination.n_words, len(r.contamination.hit_words), r.contamination.contaminated) for r in found.collect()}
    assert got == {1: (70, 20, True), 2: (913, 13, False), 3: (60, 0, False), 4: (0, 0, False), 5: (0, 0, False), 6: (3, 3, True),
                   7: (12, 0, False), 8: (4, 0, False)}
    items = decontamination.contaminating_items(found, benchmark, "doc_id", F.col("contamination.windows")).collect()
    assert {r.doc_id: r["items"] for r in items} == {1: ["12", "7"], 2: ["12", "7"], 6: ["3"]}
    kept = decontamination.remove_contamination(documents(spark, texts.items()), benchmark)
    assert kept.columns == ["doc_id", "text", "detected", "size"] and {r.doc_id for r in kept.collect()} == {2, 3, 4, 5, 7, 8}
    cut = decontamination.remove_contamination(documents(spark, texts.items()), benchmark, spans=True).collect()
    assert {r.doc_id: r.text.strip() for r in cut if r.doc_id in (1, 6)} == {1: prose(2, 50), 6: ""}
    assert decontamination.find_contamination(documents(spark, [(1, "a")]), benchmark.limit(0)).first().contamination.n_words == 1


def test_benchmark_windows_are_fetched_in_parts(spark, monkeypatch):
    benchmark = spark.createDataFrame([(k, prose(k, 40)) for k in range(10)], "item_id long, text string")
    docs = documents(spark, [(k, f"{prose(50 + k)} {prose(k, 40)}") for k in range(12)])
    windows = decontamination.benchmark_windows(benchmark)

    def found():
        rows = decontamination.find_contamination(docs, benchmark).collect()
        return {r.doc_id: (sorted(r.contamination.hit_words), sorted(r.contamination.windows)) for r in rows}

    at_once = found()
    monkeypatch.setattr(decontamination, "SET_WINDOWS", 100)
    table, parts = decontamination.window_parts(windows)
    sizes = {r.part: r["count"] for r in table.groupBy("part").count().collect()}
    assert parts == 3 and sorted(sizes) == [0, 1, 2] and sum(sizes.values()) == 280 and max(sizes.values()) < 130
    assert found() == at_once and len(at_once[9][0]) == 40 and not at_once[10][0]


def brute_components(sets, percent):
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_equal_brute_force(spark):
    rng, texts, number = random.Random(5), {}, 0
    for group in range(6):
        words = prose(group, rng.choice([4, 30, 90, 200])).split()
        for _ in range(6):  # a chain of small edits
            texts[number] = " ".join(words)
            number += 1
            words[rng.randrange(len(words))] = rng.choice(WORDS)
    texts |= {100: None, 101: " \t", 102: "One", 103: "one", 104: texts[3], 105: "one two"}

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))}

    want = brute_components({k: shingles(t) for k, t in texts.items()}, 90)
    got = near_documents.near_duplicates(documents(spark, texts.items())).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(shingles(t)), want[k]) for k, t in texts.items()}
    assert near_documents.near_duplicates(documents(spark, texts.items()).limit(0)).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 90, 95])
def test_similar_sets_share_one_of_few_signatures(percent):
    rng = np.random.default_rng(percent)
    for size in rng.integers(1, 400, 300).tolist():
        first = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        lost = int(rng.integers(0, size * (100 - percent) // 100 + 1))
        added = rng.integers(0, 1 << 63, (100 * (size - lost) // percent - size), dtype=np.uint64)  # as many as similar sets can have
        keys, owner = near_documents.signatures([np.unique(first), np.unique(np.concatenate([first[lost:], added]))], percent)
        assert not lost + len(added) or set(keys[owner == 0]) & set(keys[owner == 1])
        assert (owner == 0).sum() <= 2 * (1 + size * (100 - percent) * (100 + percent) // (percent * (100 + percent)))


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_bitmaps_and_index_find_the_same_sets(percent):
    rng = np.random.default_rng(percent)
    first = rng.integers(0, 1 << 63, 120, dtype=np.uint64)
    sets = [np.unique(np.concatenate([first[rng.random(120) < share], rng.integers(0, 1 << 63, more, dtype=np.uint64)]))
            for share, more in zip(rng.uniform(0.6, 1, 80), rng.integers(1, 20, 80), strict=True)]
    index, bitmaps = similar_sets.Index(sets), similar_sets.Bitmaps(sets, np.unique(np.concatenate(sets)))
    for asked in [*sets, first, first[:1], rng.integers(0, 1 << 63, 9, dtype=np.uint64)]:
        mine, sizes = set(asked.tolist()), [len(set(asked.tolist()) | set(s.tolist())) for s in sets]
        want = [k for k, s in enumerate(sets) if k % 7 and 100 * len(mine & set(s.tolist())) >= percent * sizes[k]]
        assert sorted(index.similar(np.unique(asked), percent, lambda k: k % 7 == 0)) == want
        assert bitmaps.similar(np.unique(asked), percent, lambda k: k % 7 == 0) == want


def test_texts_that_share_an_id_are_linked_apart(spark):
    a, b = prose(1), prose(2)
    rows = [(3, a + " ka"), (5, a), (5, b), (7, b + " lo")]
    got = {(r.doc_id, r.component_id) for r in near_documents.near_duplicates(documents(spark, rows)).collect()}
    assert got == {(3, 3), (5, 3), (5, 5), (7, 5)}


def test_one_of_repeated_rows_stays(spark):
    a, b, c = prose(1), prose(2), prose(3)
    rows = [(1, a), (1, a), (2, a + " ka"), (None, b), (None, b), (4, c), (5, None), (5, None), (6, "")]
    kept = near_documents.one_of_each(documents(spark, rows))
    assert kept.columns == documents(spark, rows).columns
    assert sorted(((r.doc_id or 0), r.text) for r in kept.where("text is not null").collect()) == [(0, b), (1, a), (4, c), (6, "")]
    assert kept.where("text is null").count() == 1
    assert near_documents.one_of_each(documents(spark, rows).limit(0)).count() == 0


def test_one_of_similar_lines_stays(spark):
    line = prose(1, 30)
    texts = {1: f"{line}\nfirst of its kind", 2: f"own words here\n\n{line[:-3]}xyz", 3: line, 4: None, 5: "", 6: "first of its kind\nlast"}
    kept = fuzzy_lines.without_repeated_lines(documents(spark, texts.items()))
    assert kept.columns == ["doc_id", "text", "detected", "size"]
    assert {r.doc_id: r.text for r in kept.collect()} == {1: texts[1], 2: "own words here\n", 4: None, 5: "", 6: "last"}


def test_a_changed_character_keeps_lines_similar(spark):
    lines = {k: prose(k, 9) for k in range(20)}
    lines |= {100 + k: f"{line[:25]}#{line[26:]}" for k, line in lines.items()}
    sets = {k: {line[at : at + 5] for at in range(len(line) - 4)} for k, line in lines.items()}
    want = {k for k, first in brute_components(sets, 80).items() if k != first}
    assert len(want) > 15
    assert {r.doc_id for r in fuzzy_lines.repeated_lines(documents(spark, lines.items())).collect()} == want


@pytest.mark.parametrize("compared", [50, 1 << 15])
def test_only_alike_lines_of_a_crowded_key_are_linked(spark, compared):
    rng = np.random.default_rng(3)
    sketches = rng.integers(-(1 << 63), 1 << 63, (400, 2))
    for k in range(0, 300, 3):  # two that look like the one before, the second only by way of the first
        sketches[k + 1] = sketches[k] ^ [(1 << 20) - 1, 0]
        sketches[k + 2] = sketches[k + 1] ^ [0, (1 << 20) - 1]
    rows = [(key, k, *sketches[k].tolist()) for key, members in ((7, range(380)), (8, range(0, 30, 2)), (9, range(370, 400))) for k in members]
    keyed = spark.createDataFrame(rows + rows[:100], "key long, id long, sketch long, sketch_rest long")
    got = {r.id: r.component for r in components.connected_components(fuzzy_lines.alike_lines(keyed, compared)).collect()}
    assert got == {k: k - k % 3 for k in range(300)}
    assert fuzzy_lines.alike_lines(keyed.limit(0), compared).count() == 0


def test_short_lines_repeat_equal_ones(spark):
    texts = {1: "Menu\n\n目次\nOK\n \nab", 2: "menu\n\n目次\n \nabc", 3: "目次\nOk\n", 4: "目", 5: "x"}
    got = fuzzy_lines.repeated_lines(documents(spark, texts.items())).collect()
    assert {r.doc_id: r.lines for r in got} == {2: [0, 2], 3: [0, 1]}


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(400), 400)
    links = spark.createDataFrame(list(zip(order[:-1], order[1:], strict=True)) + [(900, 901), (902, 902)], "a long, b long").repartition(7)
    got = {r.id: r.component for r in components.connected_components(links).collect()}
    assert got == {k: 0 for k in range(400)} | {900: 900, 901: 900}


def test_languages_and_their_shares(spark):
    english, german = ("the cat and the dog with this house", "der Hund und die Katze mit diesem Haus für über")
    rows = spark.createDataFrame([(english, "en"), (german, "de"), (None, "en"), ("x", None)], "text string, lang string")
    model = language_mixture.learn_languages(rows)
    texts = {1: english, 2: german.upper(), 3: f"{english} {english} {german}", 4: None, 5: "12 -- !", 6: ""}
    found = {r.doc_id: r.found for r in language_mixture.detect_languages(documents(spark, texts.items()), model, output="found").collect()}
    assert [found[k].language for k in range(1, 7)] == ["en", "de", "en", "und", "und", "und"]
    assert sorted(found[3].languages) == ["de", "en"] and 0.5 < found[3].share < 0.8 and found[4].share == 0


def test_pairs_of_insults_are_toxic_where_one_is_not():
    rng = random.Random(3)
    insults = ["blorg", "snarf", "quonk"]  # made-up words
    texts, labels = [], []
    for k in range(1500):
        held = rng.sample(insults, k % 3)
        texts.append(" ".join(rng.sample(prose(k, 30).split() + held, 30 + len(held))))
        labels.append(float(len(held) == 2))
    slots, offsets = toxicity._slots(pa.array(texts[:1000]))
    triples = toxicity._counted(np.repeat(np.arange(1000), np.diff(offsets)), slots, 1 << toxicity.SLOT_BITS)
    model = toxicity.fit_toxicity(*triples, np.array(labels[:1000]))
    score = toxicity.toxicity(pa.array([*texts[1000:], None, ""]), model)
    assert ((score[:500] >= 0.5) == np.array(labels[1000:])).mean() > 0.95 and np.isfinite(score).all()


def test_quality_and_marginals():
    scores, steps = np.array([0.5, -1.0, 2.0]), np.array([[0.7, -0.2], [0.1, 0.4]])
    good, _ = line_quality.marginals(scores, np.array([0, 3]), steps)
    weights = {y: np.exp(sum(s * v for s, v in zip(scores, y, strict=True)) + steps[y[0], y[1]] + steps[y[1], y[2]])
               for y in np.ndindex(2, 2, 2)}
    assert np.allclose(good, [sum(w for y, w in weights.items() if y[k]) / sum(weights.values()) for k in range(3)])
    texts = [(prose(k).capitalize() + ".\n") * 3 if k % 2 else (prose(k).upper() + "!! $$\n") * 3 for k in range(200)]
    features, _, offsets = line_quality.describe_lines(pa.array(texts[:100]))
    model = line_quality.fit_quality(features, offsets, np.arange(100) % 2)
    score = line_quality.quality(pa.array([*texts[100:], None, "\n \n"]), model)
    assert ((score[:100] >= 0.5) == np.arange(100) % 2).all() and np.allclose(score[100:], model.prior)


def test_token_ids_equal_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    coder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", " ", "  a", "a  b", "\n\nX y  z", "don't  stop 's", "  x", "é é", "a  b 　c", "a \n b", "\U0001f600 \U0001f600", prose(1, 900)]
    for rows in (texts, [*texts, "x <|endoftext|> y"]):
        ids, offsets = tokens.encode(pa.array(rows), vocabulary())
        assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == [
            e.ids for e in coder.encode_batch(rows, add_special_tokens=False)]


def test_local_search_fills_what_best_fit_leaves():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3] * 20)  # best fit alone needs more
    packed = packing.pack(lengths, 10)
    assert sorted(k for b in packed for k in b) == list(range(len(lengths))) and max(lengths[b].sum() for b in packed) <= 10
    assert len(packed) <= len(packing.best_fit(lengths, 10))
    bins = [[0, 1], [2, 3, 4]]
    packing._exchange(bins, [5, 3, 2, 2, 2], [8, 6], 10)
    assert sorted(sum([5, 3, 2, 2, 2][k] for k in b) for b in bins) == [4, 10]


def test_any_lighter_sequence_gives_two_pieces_for_one():
    bins = [[0, 1], [2, 3], *([k] for k in range(4, 24))]  # 6 and 3 of 10 tokens; only the second has pieces that fill them up
    lengths = [6, 3, 5, 2, *[6] * 20]
    packing._exchange(bins, lengths, [sum(lengths[k] for k in b) for b in bins], 10)
    assert [sorted(lengths[k] for k in b) for b in bins[:2]] == [[2, 3, 5], [6]]


def test_local_search_goes_on_while_it_helps():
    lengths = np.random.default_rng(1).integers(400, 1000, 300)
    packed = packing.pack(lengths, 2048)
    fill = [int(lengths[b].sum()) for b in packed]
    before = sum(f * f for f in fill)
    packing._exchange(packed, lengths.tolist(), fill, 2048)
    assert sum(f * f for f in fill) == before and len(packed) < 110


def test_sequences_have_no_gaps_and_hold_every_id(spark):
    texts = {1: prose(1, 4000), 2: None, 3: "", 4: prose(4, 10), 5: prose(5, 300)}
    rows = packing.pack_documents(documents(spark, texts.items()), vocabulary(), size=512).select("doc_id", "packed.*").collect()
    for number, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == number), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4")
        assert ids.tolist() == [*tokens.encode(pa.array([text], pa.string()), vocabulary())[0].tolist(), 0]
        assert all(len(r.ids) == 4 * 512 for r in pieces[1:]) and [r.piece for r in pieces] == list(range(len(pieces)))
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += len(r.ids) // 4
        assert end <= 512


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 16)) * rng.uniform(0.5, 2, size=(900, 1))
    vectors[7] = vectors[40]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for query in range(0, 900, 20):
        scores = np.einsum("ij,j->i", vectors, vectors[query])
        best = [k for k in np.lexsort((np.arange(900), -scores)) if k != query][:10]
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11)) and all(abs(r.score - scores[r.vec_id]) < 1e-12 for r in mine)
        hits += len({r.vec_id for r in mine} & set(best))
    assert hits >= 0.9 * 450 and len(got) == 450
    assert neighbours.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_neighbours_of_tiny_vectors(spark):
    vectors = [(0, [1e-170, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [-1.0, 0.0])]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(frame, F.col("vec_id") == 0, k=3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 1e-170), (2, 0.0), (3, -1e-170)]


def write_tables(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_contaminated_rows_keep_their_own_items(spark, tmp_path):
    passages = [" ".join(random.Random(k).sample(WORDS, 20)) for k in range(2)]
    folder = write_tables(
        spark, tmp_path, benchmark=([("b", passages[0]), ("a", passages[0]), ("c", passages[1])], "item_id string, text string"),
        documents=([(None, passages[0]), (1, passages[0]), (1, passages[1]), (2, None), (3, prose(9))], "doc_id long, text string"))
    got = [(r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in jobs.benchmark_contamination(spark, folder).collect()]
    both, one, none = (hashlib.sha256(x).hexdigest() for x in (b"a,b", b"c", b""))
    want = [(None, 20, 20, 2, both, True), (1, 20, 20, 2, both, True), (1, 20, 20, 1, one, True), (2, 0, 0, 0, none, False), (3, 60, 0, 0, none, False)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_labels_of_held_out_documents_are_never_learned(spark, tmp_path):
    """Held-out documents have the opposite label, so learning from them would turn the scores."""
    rows, labels = [], []
    for k in range(400):
        held = zlib.crc32(str(k).encode()) % 4 == 2
        bad = k % 2 == 1
        rows.append((k, prose(k, 30) + (" zorgh mukka" if bad else "")))
        labels.append((k, int(bad != held)))
    folder = write_tables(spark, tmp_path, documents=(rows, "doc_id long, text string"), labels=(labels, "doc_id long, toxic int"))
    drawn = jobs.labelled_sample(spark, folder, "toxic", 1000).collect()
    assert len(drawn) == sum(zlib.crc32(str(k).encode()) % 4 != 2 for k in range(400))
    assert all(("zorgh" in r.text) == bool(r.toxic) for r in drawn)
    scored = jobs.document_toxicity(spark, folder).collect()
    assert len(scored) == 400
    for r in scored:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert r.predicted == int(r.score >= 0.3)
    unseen = [r.predicted == r.doc_id % 2 for r in scored if r.held_out]
    assert sum(unseen) > 0.8 * len(unseen)
