"""Embedding vectors as whole numbers, so that sums and products are exact and alike on every machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fixed_point(vectors: DataFrame, column: str, scale: int = 256) -> DataFrame:
    """``vectors`` with x, the components of ``column`` times ``scale``, rounded down.

    Leaves out rows whose vector is null or has a null or non-finite component. Shorter vectors count as ending in zeros.
    """
    value = F.col(column).cast("array<double>")
    unfit = F.exists(value, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    fit = vectors.where(F.col(column).isNotNull() & ~unfit)
    dims = fit.agg(F.max(F.size(column))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size(column))
    return fit.withColumn("x", F.concat(F.transform(value, lambda c: F.floor(c * scale)), zeros))


def matrix(rows) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix of whole numbers."""
    flat = rows.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(rows), -1) if len(rows) else flat.reshape(0, 0)
