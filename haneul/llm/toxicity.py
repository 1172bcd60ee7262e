"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram counts once a text. Its value is the log ratio of how often toxic and other texts hold
it (naive Bayes), and a logistic regression weighs these values. N-grams share a fixed number of
buckets by hash; of these the classifier keeps the ones that tell the classes apart best.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haneul.session import checkpoint_dir

BUCKET_BITS = 20
ORDERS = (4, 5)
TRAINING_TASKS = 8


def _grams(text: str) -> np.ndarray:
    """Buckets of all n-grams of a text, lower-cased, with a space before and after it."""
    chars = np.frombuffer(f" {text} ".lower().encode("utf-32-le", "replace"), dtype="<u4")
    found, h = [], chars
    for n in range(2, max(ORDERS) + 1):
        if len(h) < 2:
            break
        h = h[:-1] * np.uint32(0x01000193) + chars[n - 1:]
        if n in ORDERS:
            mixed = (h ^ (h >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * n)
            found.append(mixed >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    """``slot`` gives the place of each bucket among the kept features, from 1; 0 for the others."""

    slot: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        hits = self.slot[_grams(text or "")]
        return float(1 / (1 + np.exp(-self.bias - self.weights[np.unique(hits[hits > 0])].sum())))


def _fit(rows: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray, penalty: float, toxic_weight: float) -> tuple[np.ndarray, float]:
    """Logistic regression over present features, each of the value ``ratio``, by accelerated gradient steps."""
    weight = np.where(toxic > 0, toxic_weight, 1.0) / len(rows)
    size = np.array([len(r) for r in rows])
    doc, feature = np.repeat(np.arange(len(rows)), size), np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)
    value = ratio[feature]
    w, b, vw, vb = np.zeros(len(ratio)), 0.0, np.zeros(len(ratio)), 0.0
    scale = 4 / toxic_weight / max(1.0, np.bincount(doc, value**2, len(rows)).max(initial=0))
    for step in range(400):
        aw, ab = w + 0.9 * vw, b + 0.9 * vb
        p = 1 / (1 + np.exp(-np.clip(np.bincount(doc, value * aw[feature], len(rows)) + ab, -30, 30)))
        miss = (p - toxic) * weight
        gw = np.bincount(feature, miss[doc] * value, len(ratio)) + penalty * aw / len(rows)
        vw, vb = 0.9 * vw - 8 * scale * gw, 0.9 * vb - miss.sum() / toxic_weight
        w, b = w + vw, b + vb
    return w * ratio, b


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, features: int = 4000, penalty: float = 0.3,
                   toxic_weight: float = 3.0) -> ToxicityModel:
    """Fits the classifier on at most ``sample`` rows of ``labels`` (doc_id, toxic), chosen by a hash of the id.

    ``toxic_weight`` makes up for how rare toxic rows are. Rows without a label, or whose document is missing, are left out. Without any toxic row every text
    gets the share of toxic labels as its score.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    known = labels.select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic")).where("toxic is not null")
    chosen = F.broadcast(known.orderBy(F.xxhash64("labelled"), "labelled").limit(sample))
    texts = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled")).select("toxic", "text")

    def grams(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(
                    [np.unique(_grams(t or "")).astype("<u4").tobytes() for t in part.column(1).to_pylist()], pa.binary())], names=["toxic", "grams"])

    rows = texts.mapInArrow(grams, "toxic int, grams binary").repartition(TRAINING_TASKS).checkpoint()

    def count(batches):
        totals = np.zeros((2, 1 << BUCKET_BITS), dtype="<u4")
        docs_seen = np.zeros(2, dtype=np.int64)
        for batch in batches:
            for toxic, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[int(toxic == 1)][np.frombuffer(ids.as_buffer(), "<u4")] += 1
                docs_seen[int(toxic == 1)] += 1
        yield pa.RecordBatch.from_arrays([pa.array([totals.tobytes()], pa.binary()), pa.array([docs_seen.tolist()], pa.list_(pa.int64()))], names=["totals", "seen"])

    def choose(batches):
        totals, seen = np.zeros((2, 1 << BUCKET_BITS)), np.zeros(2)
        for batch in batches:
            for part, docs_seen in zip(batch.column(0), batch.column(1).to_pylist()):
                totals += np.frombuffer(part.as_buffer(), "<u4").reshape(2, -1)
                seen += docs_seen
        rate = (totals + 1) / (seen[:, None] + 2)
        ratio = np.log(rate[1] / rate[0])
        worth = np.abs(ratio) * np.sqrt(totals.sum(axis=0)) * (totals.sum(axis=0) >= 3)
        best = np.sort(np.argsort(-worth, kind="stable")[:features])
        best = best[worth[best] > 0]
        slot = np.zeros(1 << BUCKET_BITS, dtype="<u2")
        slot[best] = np.arange(1, len(best) + 1)
        yield pa.RecordBatch.from_arrays([pa.array([slot.tobytes()], pa.binary()), pa.array([ratio[best].astype("<f8").tobytes()], pa.binary())], names=["slot", "ratio"])

    # The sample is bounded, so one task can hold it; the driver only gets the features and their weights.
    counts = rows.mapInArrow(count, "totals binary, seen array<long>").repartition(1)
    chosen_features = counts.mapInArrow(choose, "slot binary, ratio binary").first()
    slot, ratio = np.frombuffer(chosen_features["slot"], "<u2"), np.frombuffer(chosen_features["ratio"], "<f8")
    shared = spark.sparkContext.broadcast(slot)

    def kept(batches):
        for batch in batches:
            found = [shared.value[np.frombuffer(ids.as_buffer(), "<u4")] for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([np.unique(f[f > 0]).astype("<u2").tobytes() for f in found], pa.binary())], names=["toxic", "hits"])

    def fit(batches):
        known = sorted((toxic == 1, hits) for batch in batches for toxic, hits in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        if known and known[-1][0]:
            weights, bias = _fit([np.frombuffer(hits, "<u2") - 1 for _, hits in known], np.array([toxic for toxic, _ in known], dtype=float), ratio, penalty, toxic_weight)
            yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()), pa.array([float(bias)], pa.float64())], names=["weights", "bias"])

    fitted = rows.mapInArrow(kept, "toxic int, hits binary").repartition(1).mapInArrow(fit, "weights binary, bias double").first()
    if fitted is None:
        return ToxicityModel(np.zeros_like(slot), np.zeros(1), -30.0)
    return ToxicityModel(slot, np.concatenate([[0.0], np.frombuffer(fitted["weights"])]), fitted["bias"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely toxic) of every document, from its whole text; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([shared.value.score(t) for t in part.column(1).to_pylist()], pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
