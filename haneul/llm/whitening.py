"""Whitening of embeddings: rotated to their principal components and scaled to unit variance.

Rows with identical vectors form one weighted row, so that a vector is read once however often it is stored: the
covariance is a weighted sum over distinct vectors, each of them is whitened once, and the result is joined back.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haneul.llm.vectors import fixed_point, matrix
from haneul.session import checkpoint_dir


def _covariance(rows: DataFrame, column: str, centre: np.ndarray, total: int) -> np.ndarray:
    """Weighted covariance of a list column around ``centre``. Tasks send one matrix each, summed by Spark."""
    def multiply(batches):
        sums = np.zeros((len(centre), len(centre)))
        for batch in batches:
            away = matrix(batch.column(1)) - centre if batch.num_rows else np.zeros((0, len(centre)))
            sums += (away * batch.column(0).to_numpy()[:, None]).T @ away
        yield pa.RecordBatch.from_arrays([pa.array([sums.ravel()], pa.list_(pa.float64()))], names=["sums"])

    parts = rows.select("weight", column).mapInArrow(multiply, "sums array<double>")
    cells = parts.select(F.posexplode("sums").alias("cell", "value")).groupBy("cell").agg(F.sum("value")).collect()
    out = np.zeros(len(centre) ** 2)
    for cell, value in cells:
        out[cell] = value
    return out.reshape(len(centre), len(centre)) / total


def _square_sums(away: np.ndarray, peak: int) -> list[int | None]:
    """Sums of squares of whole numbers up to ``peak``, exact; null if too large for a long."""
    if peak * peak * max(1, away.shape[1]) >= 1 << 63:
        sums = (away.astype(object) ** 2).sum(axis=1).tolist()
        return [s if s < 1 << 63 else None for s in sums]
    return (away * away).sum(axis=1).tolist()


def whiten(vectors: DataFrame, components: int = 4, weigh_copies: bool = False) -> DataFrame:
    """For every row of ``vectors`` (vec_id, embedding) its first whitened components, one row each.

    Vectors are taken in whole 256ths. Every distinct vector counts once in the mean and the covariance or, with
    ``weigh_copies``, as often as it is stored. Returns vec_id, component (from 1, by falling variance), n (sum of the counts), deviation
    (squared distance from the mean, times n squared), whitened, explained (share of the total variance) and identity_error (largest
    entry of the whitened covariance minus the identity).

    Rows whose vector is null or has a null or non-finite component are left out; repeated rows each give their own. Directions without
    variance have no component, so that a table of one distinct vector gives no rows. A deviation beyond a long is null.
    """
    spark = vectors.sparkSession
    folder = f"{checkpoint_dir(spark)}/whitening-{uuid.uuid4().hex}"
    rows = fixed_point(vectors.select("vec_id", "embedding"), "embedding").select("vec_id", "x")
    counted = rows.groupBy("x").agg(F.count("*").alias("copies"))
    counted.select("x", (F.col("copies") if weigh_copies else F.lit(1)).cast("long").alias("weight")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    n = distinct.agg(F.sum("weight")).first()[0] or 0
    sums = distinct.select("weight", F.posexplode("x").alias("i", "value")).groupBy("i").agg(F.sum(F.col("weight") * F.col("value")), F.max(F.abs("value"))).orderBy("i").collect()
    totals, peak = np.array([s[1] for s in sums], dtype=np.int64), max((s[2] for s in sums), default=0)
    covariance = _covariance(distinct, "x", totals / max(n, 1), max(n, 1))
    variance, axes = np.linalg.eigh(covariance) if len(sums) else (np.zeros(0), np.zeros((0, 0)))
    first = [i for i in np.argsort(-variance, kind="stable")[:components] if variance[i] > 1e-12 * variance.sum()]
    scaled = axes[:, first] / np.sqrt(variance[first])
    explained = (variance[first] / max(variance.sum(), 1e-300)).tolist()

    def project(batches):
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(0))
                exact = x.astype(object) if 2 * n * peak >= 1 << 63 else x
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), batch.column(1), pa.array(_square_sums(n * exact - totals, 2 * n * peak), pa.int64()),
                    pa.array(list((x - totals / n) @ scaled), pa.list_(pa.float64()))], names=["x", "weight", "deviation", "whitened"])

    distinct.mapInArrow(project, "x array<long>, weight long, deviation long, whitened array<double>").write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    error = np.abs(_covariance(whitened, "whitened", np.zeros(len(first)), max(n, 1)) - np.eye(len(first))).max(initial=0.0)
    return (rows.join(whitened, "x").select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("i")).alias("explained"), F.lit(float(error)).alias("identity_error")))
