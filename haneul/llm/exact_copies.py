"""Exact copies among documents, found by splitting them by successive bytes.

All documents start as one group. Each step splits every group by the next stretch of bytes, until its documents
are alone or their texts have ended; those that end together are equal, byte for byte. Stretches get longer at
each step, so that long copies take few steps, and a document that is alone after the first stretch, as most are,
never has the rest of its text compared or moved.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haneul.session import checkpoint_dir

FIRST_BYTES, GROWTH, MOST_BYTES = 64, 16, 1 << 20
# Groups that a step may send to every task, in bytes. More are joined by a shuffle.
BROADCAST_BYTES = 32 << 20


def folded(text: str | Column) -> Column:
    """A text's UTF-8 bytes with A-Z in lower case. Null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase).cast("binary")


def exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with keep_id (doc_id of the copy that stays), group_size (documents with that text) and kept.

    Texts are equal if they differ at most in the case of A-Z. The largest doc_id stays. A null text equals an empty one.
    A row without a doc_id stays only if all its copies lack one too; their keep_id is null. Of rows that repeat
    both the doc_id and the text, one stays. Columns of ``docs`` named like the results are replaced.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/exact-copies-{uuid.uuid4().hex}"
    docs = docs.drop("keep_id", "group_size", "kept")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.lit(0).cast("long").alias("part"))
    settled, start, width = [], 0, FIRST_BYTES
    while True:
        end = start + width
        text = folded("doc.text")
        rows = rows.select("doc", "part", F.length(text).alias("length"), F.substring(text, start + 1, width).alias("stretch"))
        shared = (rows.groupBy("part", "length", "stretch").agg(F.count("*").alias("group_size"), F.max("doc.doc_id").alias("keep_id"))
                  .where("group_size > 1").withColumn("next", F.monotonically_increasing_id()))
        shared.write.parquet(f"{folder}/groups-{start}")
        shared = spark.read.parquet(f"{folder}/groups-{start}")
        size, longest = shared.agg(F.sum(F.length("stretch") + 64), F.max("length")).first()
        if (size or 0) <= BROADCAST_BYTES:
            shared = F.broadcast(shared)
        split = rows.join(shared, ["part", "length", "stretch"], "left")
        settled.append(split.where(F.col("next").isNull() | (F.col("length") <= end)).withColumn("step", F.lit(start)))
        if (longest or 0) <= end:
            break
        split.where(F.col("next").isNotNull() & (F.col("length") > end)).select("doc", F.col("next").alias("part")).write.parquet(f"{folder}/rows-{end}")
        rows = spark.read.parquet(f"{folder}/rows-{end}")
        start, width = end, min(width * GROWTH, MOST_BYTES)

    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    alone, stays = F.col("next").isNull(), F.col("doc.doc_id").eqNullSafe(F.col("keep_id"))
    if docs.groupBy("doc_id").count().where("count > 1").limit(1).count():
        same_row = Window.partitionBy("step", "next", "doc.doc_id").orderBy("length")
        found = found.withColumn("place", F.row_number().over(same_row))
        stays = stays & (F.col("place") == 1)
    return found.select("doc.*", F.when(alone, F.col("doc.doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), (alone | stays).alias("kept"))
