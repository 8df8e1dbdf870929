"""Near-duplicate vectors made up for the tests, against a comparison of all pairs."""

import numpy as np
import pytest

from bruisewatch.llm import vector_graph

SCHEMA = "vec_id long, embedding array<float>, label int, cell string"


def plain_groups(rows, similarity=0.98):
    """Links and the smallest reachable id of each row, by all pairs."""
    def usable(v):
        return v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)

    part = [k for k, (i, v, label) in enumerate(rows) if i is not None and label is not None and usable(v)]
    links = {k: set() for k in range(len(rows))}
    for k in part:
        for j in part:
            if j != k and rows[j][2] == rows[k][2] and len(rows[j][1]) == len(rows[k][1]):
                a, b = (np.array(rows[x][1], dtype=float) / np.abs(np.array(rows[x][1], dtype=float)).max() for x in (j, k))
                if a @ b / np.sqrt((a @ a) * (b @ b)) >= similarity:
                    links[k].add(j)
    found = []
    for k, (i, *_) in enumerate(rows):
        seen, waiting = {k}, [k]
        while waiting:
            new = links[waiting.pop()] - seen
            seen |= new
            waiting += new
        found.append((i, len(links[k]), i if i is None else min(rows[x][0] for x in seen)))
    return found


def made_up(seed, groups=25, copies=12, alone=150, size=16):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(groups, size))
    near = np.repeat(centres, copies, axis=0)
    near += draw.normal(size=near.shape) * 0.09 * np.linalg.norm(near, axis=1, keepdims=True) / np.sqrt(size)
    vectors = np.concatenate([near, draw.normal(size=(alone, size))]).astype(np.float32)
    order = draw.permutation(len(vectors))
    return [(int(k), vectors[k].tolist(), int(k) // copies % 3) for k in order]


def found_groups(spark, rows):
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    return [tuple(r) for r in vector_graph.similar_vectors(frame).collect()]


def by_id(found):
    return sorted(found, key=lambda r: (r[0] is not None, r))


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = made_up(1)
    rows += [(9000, None, 0), (9001, [0.0] * 16, 0), (9002, [float("nan")] * 16, 0), (9003, rows[0][1], None), (None, rows[0][1], rows[0][2])]
    rows += [(9004, rows[0][1], rows[0][2]), (9004, rows[0][1], rows[0][2]), (9005, [x * 1e-30 for x in rows[0][1]], rows[0][2])]
    rows += [(9006, [1.0, 2.0], 0), (9007, [2.0, 4.0], 0), (9008, [None, 1.0], 0), (9009, [], 0)]
    assert by_id(found_groups(spark, rows)) == by_id(plain_groups(rows))


def test_links_across_clusters_and_graphs(spark, monkeypatch):
    """With small graphs the searches still find at least 0.95 of the links and never a wrong one."""
    monkeypatch.setattr(vector_graph, "BLOCK", 60)
    rows = made_up(2) + [(k, r, 1) for k, r in enumerate((np.ones((200, 16)) + np.random.default_rng(3).normal(size=(200, 16)) * 0.05).tolist(), 5000)]
    want = {i: (n, c) for i, n, c in plain_groups(rows)}
    got = {i: (n, c) for i, n, c in found_groups(spark, rows)}
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.95 * sum(n for n, _ in want.values())
    assert sum(got[i][1] == want[i][1] for i in want) >= 0.95 * len(want)


@pytest.mark.parametrize("n", [1, 2, 5, 3000])
def test_every_vector_is_reached_through_the_graph(n):
    draw = np.random.default_rng(n)
    vectors = vector_graph.unit(np.concatenate([draw.normal(size=(n - n // 2, 32)), np.ones((n // 2, 32)) + draw.normal(size=(n // 2, 32)) * 0.05]))
    a, b = vector_graph.build_graph(vectors) if n > 1 else (np.zeros(0, int),) * 2
    graph = vector_graph.Graph(np.arange(n), np.ones(n, dtype=int), vectors, np.bincount(a, minlength=n), b)
    asked = np.arange(min(n, 500))
    row, node = graph.within(vectors[asked], asked, 0.98)
    similar = vectors[asked] @ vectors.T
    similar[asked, asked] = 0
    assert sorted(zip(row, node, strict=True)) == sorted(zip(*np.nonzero(similar >= 0.98), strict=True))
    assert graph.lists.shape[1] <= 4 * vector_graph.DEGREE and graph.missed <= 0.1 * n


def test_no_vectors(spark):
    assert found_groups(spark, []) == []
