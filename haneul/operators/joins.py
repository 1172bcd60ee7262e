"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (station list, per-station summary) shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it small.

    Beyond the limit the frame is returned unmarked, and the join falls back to a shuffle join
    (which adaptive execution may still turn into a broadcast from runtime sizes, or split when
    a key is skewed). ``df`` should be cheap to count: a small table scan or a small aggregate.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
