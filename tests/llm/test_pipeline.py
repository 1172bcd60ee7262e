"""The corpus pipeline and its stages, on documents made up for the tests."""

import random

import numpy as np
import pandas as pd

import corpus_pipeline
from haneul.llm import jaccard, stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string"


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9))) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x") for i, t in rows], SCHEMA)


def test_a_common_phrase_brings_no_texts_together():
    rng = np.random.default_rng(3)
    common, roots = rng.integers(0, 1 << 63, 20).astype(np.uint64), {}
    largest = {}
    for i in range(3000):
        own = rng.integers(0, 1 << 63, int(rng.integers(180, 300))).astype(np.uint64)
        for part in jaccard._parts(np.unique(np.concatenate([common, own])), 80, 100).tolist():
            roots.setdefault(part, []).append(i)
    for holders in roots.values():
        largest[len(holders)] = largest.get(len(holders), 0) + 1
    assert max(largest) <= 3


def test_similar_sets_share_a_part():
    rng = np.random.default_rng(4)
    for over in (80, 90):
        for size in (5, 6, 8, 10, 13, 20, 30, 45, 60, 100, 150, 300, 600):
            for _ in range(300):
                other = size - int(rng.integers(0, size * (100 - over) // 100 + 1))
                shared = -(-over * (size + other) // (over + 100))
                if shared > other or shared == size == other:
                    continue
                both = rng.integers(0, 1 << 63, shared).astype(np.uint64)
                a, b = (np.unique(np.concatenate([both, rng.integers(0, 1 << 63, n - shared).astype(np.uint64)])) for n in (size, other))
                assert np.intersect1d(jaccard._parts(a, over, 100), jaccard._parts(b, over, 100)).size, (over, size, other)


def test_stages_judge_rows_not_ids(spark, tmp_path):
    passage = prose(99, 40)
    pd.DataFrame({"item_id": ["i"], "text": [passage]}).to_parquet(tmp_path / "benchmark.parquet")
    clean, dirty = prose(1), f"{prose(2, 20)}  {passage}\n{prose(3, 20)}"
    rows = [(1, clean), (1, dirty), (None, dirty + " x"), (2, None), (2, "")]
    got = stages.cut_benchmark_passages(spark, frame(spark, rows), str(tmp_path))
    want = [(1, clean), (1, f"{prose(2, 20)} {prose(3, 20)}"), (None, f"{prose(2, 20)} {prose(3, 20)} x"), (2, None), (2, "")]
    assert got.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert sorted(((r["doc_id"], r["text"], r["n_chars"]) for r in got.collect()), key=str) == sorted(((i, t, len(t or "")) for i, t in want), key=str)


def test_one_document_of_each_group_stays(spark):
    base = prose(5, 200)
    near = [(i, f"{base} {prose(i, 3)}") for i in range(10, 14)]
    rows = [*near, (None, base), (7, base), (7, base), (7, prose(6)), (None, prose(8)), (None, prose(8)), (8, None)]
    got = stages.keep_one_of_each_group(spark, frame(spark, rows), "").collect()
    texts = [r["text"] for r in got]
    assert sum(t is not None and t.startswith(base) for t in texts) == 1
    assert sorted(t for t in texts if t and not t.startswith(base)) == sorted([prose(6), prose(8)]) and None in texts


def test_pipeline_packs_what_it_keeps(spark, sf_dir):
    small = sf_dir.replace("sf0.01", "sf0.001")
    pieces = corpus_pipeline.run(spark, small).toPandas()
    assert (pieces.groupby("sequence_id").length.sum() <= 4096).all() and 0 < pieces.doc_id.nunique() <= spark.read.parquet(f"{small}/documents.parquet").count()
