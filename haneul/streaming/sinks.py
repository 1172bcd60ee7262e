"""Exactly-once micro-batch sinks for ``foreachBatch``.

A micro-batch can be replayed after a failure, with the same rows. Every sink here writes a
batch so that a replay replaces what the failed attempt wrote instead of adding to it:

* ``write_batch_folder`` gives each batch its own folder, overwritten whole on replay;
* ``upsert_partitions`` rewrites only the partitions a batch touches, from a checkpointed merge
  of the old partition contents and the batch's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Hadoop path exists (any file system the session can reach)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_batch_folder(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> str:
    """Write a batch's rows to ``<root>/batch_id=<n>``, replacing that folder on replay."""
    path = f"{root}/batch_id={batch_id}"
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def read_batches(spark: SparkSession, root: str, schema=None, before: int | None = None) -> DataFrame | None:
    """All rows written by ``write_batch_folder`` under ``root`` (optionally only batches before
    ``before``), or None when nothing was written yet."""
    if not path_exists(spark, root):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(root)
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df.drop("batch_id")


def touched_partitions(df: DataFrame, partition_col: str) -> list:
    """The distinct partition values a batch touches (one small value per partition), used as a
    literal filter so the read of the existing dataset is pruned to those partitions."""
    return [r[0] for r in df.select(partition_col).distinct().collect()]


def upsert_partitions(updates: DataFrame, path: str, keys, partition_col: str | None) -> None:
    """Merge ``updates`` into the Parquet dataset at ``path``, partitioned by ``partition_col``:
    rows with an updated key are replaced, and only partitions the updates touch are rewritten
    (the whole dataset when ``partition_col`` is None, for small tables).

    The merged partitions are checkpointed before the write, so the write never reads the
    files it is replacing.
    """
    from haneul.session import checkpoint_dir
    spark = updates.sparkSession
    checkpoint_dir(spark)
    keys = list(keys)
    merged = updates
    if path_exists(spark, path):
        existing = spark.read.parquet(path)
        if partition_col:
            existing = existing.filter(F.col(partition_col).isin(touched_partitions(updates, partition_col)))
        # Aliases keep the two sides apart even when the updates were derived from this dataset.
        e, u = existing.alias("_e"), updates.alias("_u")
        cond = None
        for k in keys:
            c = F.col(f"_e.{k}").eqNullSafe(F.col(f"_u.{k}"))
            cond = c if cond is None else cond & c
        kept = e.join(u, cond, "left_anti").select(*[F.col(f"_e.{c}").alias(c) for c in existing.columns])
        merged = kept.unionByName(updates.select(*existing.columns))
    writer = merged.checkpoint().write.mode("overwrite")
    if partition_col:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_col)
    writer.parquet(path)
