"""Exact copies, hard negatives and whitening against plain versions, on small rows made up for the tests."""

import math
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from haneul.llm import exact_copies, hard_negatives, whitening

ROW = "vec_id long, embedding array<float>, label int"


def fixed(vector):
    return [math.floor(256 * c) for c in np.float32(vector).astype(float).tolist()]


def vectors(n, dims, seed, copies=0):
    rng = np.random.default_rng(seed)
    rows = [(i, rng.normal(0, 0.4, dims).astype("f4").tolist(), int(rng.integers(3))) for i in range(n)]
    rows += [(n + i, rows[3][1], int(rng.integers(3))) for i in range(copies)]
    bad = [(-1, None, 1), (-2, [None] * dims, 1), (-3, [math.nan] * dims, 0), (-4, [math.inf] * dims, 2)]
    return rows, bad


def test_exact_copies_equal_a_dictionary(spark):
    rng = random.Random(1)
    start = "the same opening of many texts, longer than any first stretch of bytes " * 20
    texts = [None, "", "É", "é", "ABC", "abc", "a" * 64, "A" * 64, "a" * 65, "a" * 1088, "a" * 1089, start + "x", start + "X", start + "y"]
    rows = [(i, t if t is None or rng.random() < 0.5 else t.upper().replace("É", "É"), 1, "x") for i, t in enumerate(texts * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int, stretch string")
    groups = defaultdict(list)
    for i, text, _, _ in rows:
        groups["".join(c.lower() if c < "\x80" else c for c in text or "")].append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    got = exact_copies.exact_copies(docs)
    assert sorted(got.columns) == ["doc_id", "group_size", "keep_id", "kept", "stretch", "text"]
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in got.collect()} == want


def test_exact_copies_with_missing_and_repeated_ids(spark):
    rows = [(None, "a"), (1, "A"), (None, "b"), (None, "b"), (2, "c"), (2, "c"), (2, "d"), (2, "d e")]
    got = exact_copies.exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r["text"], r["keep_id"] or 0) for r in got if r["kept"])
    assert len(got) == len(rows) and kept == [("A", 1), ("b", 0), ("c", 2), ("d", 2), ("d e", 2)]
    assert exact_copies.exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_negatives(rows, anchors, k=5):
    found = set()
    x = {i: np.array(fixed(v)) for i, v, _ in rows}
    label = {i: c for i, _, c in rows}
    for a in anchors:
        scored = sorted((-int(x[a] @ x[i]), i) for i in x if i != a)
        for ps, p in [s for s in scored if label[s[1]] == label[a]][:k]:
            fit = [(-s, i) for s, i in scored if label[i] != label[a] and -80 * ps <= -100 * s <= -100 * ps]
            found |= {(a, p, r + 1, i, -ps, s) for r, (s, i) in enumerate(fit[:k])}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    rows, bad = vectors(600, 3, 5, copies=300)
    frame = spark.createDataFrame(rows + bad + rows[:50] + [(None, rows[0][1], 1), (5000, rows[0][1], None)], ROW)
    got = hard_negatives.hard_negatives(frame, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(plain_negatives(rows, [r[0] for r in rows if r[0] % 20 == 0]))
    assert hard_negatives.hard_negatives(spark.createDataFrame([], ROW), F.col("vec_id") == 0).count() == 0


def test_boxes_without_wanted_scores_stay_closed():
    points = np.random.default_rng(2).integers(-100, 100, (20_000, 2))
    tree = hard_negatives.Tree(points)
    assert sorted(tree.order.tolist()) == list(range(20_000))
    opened = []
    leaves = tree.leaves

    def counted(*args):
        for leaf in leaves(*args):
            opened.append(leaf)
            yield leaf

    tree.leaves = counted
    anchor = np.array([70, -30])
    best = hard_negatives.best_rows(tree, tree.order, np.ones(20_000, bool), anchor, [(-math.inf, math.inf), (1000, 1100)], 5)
    scores = sorted((-int(points[i] @ anchor), i) for i in range(20_000))
    assert best == [scores[:5], [s for s in scores if -1100 <= s[0] <= -1000][:5]]
    assert len(opened) < 40


def test_whitening_equals_a_plain_version(spark):
    rows, bad = vectors(300, 6, 9, copies=200)
    got = whitening.whiten(spark.createDataFrame(rows + bad, ROW)).collect()
    x = {i: fixed(v) for i, v, _ in rows}
    fit = np.array(sorted(set(map(tuple, x.values()))))
    n, total = len(fit), fit.sum(axis=0)
    variance, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(rows) and {r["n"] for r in got} == {n}
    for r in got:
        v, e = axes[:, -r["component"]], variance[-r["component"]]
        assert r["deviation"] == sum((n * a - int(b)) ** 2 for a, b in zip(x[r["vec_id"]], total))
        assert math.isclose(abs(r["whitened"]), abs((x[r["vec_id"]] - total / n) @ v) / math.sqrt(e), abs_tol=1e-9)
        assert math.isclose(r["explained"], e / variance.sum(), rel_tol=1e-9) and r["identity_error"] < 1e-9


def test_whitening_of_few_and_weighted_vectors(spark):
    def of(rows, **more):
        return whitening.whiten(spark.createDataFrame(rows, ROW), **more).collect()

    assert of([]) == [] and of([(1, [0.5, 1.0], 0), (2, [0.5, 1.0], 0)]) == []
    short = of([(1, [1.0], 0), (2, [0.0, 0.0], 0), (2, [0.0, 0.0], 0)])
    assert sorted((r["vec_id"], r["component"], round(abs(r["whitened"]), 9)) for r in short) == [(1, 1, 1.0), (2, 1, 1.0), (2, 1, 1.0)]
    weighted = of([(1, [1.0], 0), (2, [0.0], 0), (3, [0.0], 0), (4, [0.0], 0)], weigh_copies=True)
    assert {r["n"] for r in weighted} == {4} and math.isclose(sum(r["whitened"] ** 2 for r in weighted), 4)
