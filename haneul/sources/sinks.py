"""Writing results: whole tables, CSV datasets and per-period CSV folders.

Every writer replaces exactly what it names, so reruns are idempotent: a table is replaced as a
whole, a dataset folder as a whole, and a period folder only for the periods being written
(dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haneul.sources.versions import commit, current_version, find_table, write_partitions, write_version


def replace_table(df: DataFrame, name: str, partition_by=None) -> str:
    """Create or fully replace a table from a DataFrame; returns the table name.

    The rows go to a new folder first. If writing them fails, the table stays as it was; results read from the
    table before remain readable.
    """
    commit(df.sparkSession, {name: write_version(df, name, partition_by)})
    return name


def write_dataset_csv(df: DataFrame, path: str) -> str:
    """Replace a whole dataset folder with headed UTF-8 CSV (no byte-order mark).

    Nulls are written as empty fields; text is quoted only where it contains a separator or
    a quote.
    """
    (df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
       .option("emptyValue", "").option("nullValue", "").option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def write_period_csv(df: DataFrame, path: str, period_col: str = "period") -> str:
    """Write one headed CSV folder per period (``<path>/<period_col>=<value>``).

    A rerun replaces only the folders of the periods it writes; other periods stay.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .option("header", True).option("encoding", "UTF-8")
       .option("emptyValue", "").option("nullValue", "").option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .partitionBy(period_col).csv(path))
    return path


def upsert_table(updates: DataFrame, name: str, keys, order_cols, partition_col: str, rows_for_key) -> DataFrame:
    """Merge ``updates`` into the partitioned table ``name``: per key the row that
    ``rows_for_key(frame, keys, order_cols)`` picks wins, and only partitions the updates touch
    are rewritten, in new folders, so a failed write leaves the table as it was and earlier results stay readable.
    ``partition_col`` must be a function of the key, so a key always lives in one partition. A rerun with the same
    updates changes nothing. Rows without a partition value are kept like any others. A large partition is written
    by several tasks."""
    spark = updates.sparkSession
    if not find_table(spark, name):
        replace_table(rows_for_key(updates, keys, order_cols).hint("rebalance", partition_col), name, [partition_col])
        return current_version(spark, name).read(spark)
    touched = updates.select(F.col(partition_col).alias("_touched")).distinct()
    current = spark.table(name)
    existing = current.join(touched, F.col(partition_col).eqNullSafe(F.col("_touched")), "left_semi")
    merged = rows_for_key(existing.unionByName(updates.select(*current.columns)), keys, order_cols)
    commit(spark, {name: write_partitions(merged.hint("rebalance", partition_col), name)})
    return current_version(spark, name).read(spark)
