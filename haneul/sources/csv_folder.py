"""Reading a folder of delivered CSV files as lines, so real files feed the same loads as the
delivered-lines table.

Spark cuts large files into splits, so one file's lines may come from many tasks. Each split counts its lines; the counts of
the splits before it, summed up, say where its own numbers start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haneul.session import run_folder


def scan_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the ``.csv`` files directly inside a folder: file_path, line_no (1 = header), line, arrived_at
    (the file's modification time) and line_id (unique per line). Other files are ignored, as are byte-order marks.

    The lines are copied once, so that their numbers hold even if files change or splits are cut differently later.
    """
    files = spark.read.option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(folder)
    lines = files.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.monotonically_increasing_id().alias("line_id"), F.regexp_replace("value", "\r$", "").alias("line"))
    copy = run_folder(spark, "scanned_lines")
    lines.write.parquet(copy)
    lines = spark.read.parquet(copy)

    # A task reads its splits one after the other, so within a split ids rise by one from line to line.
    splits = lines.groupBy("file_path", "split").agg(F.min("line_id").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_path").orderBy("split")) - F.col("n")
    numbered = lines.join(splits.select("file_path", "split", (before - F.col("first") + 1).alias("shift")), ["file_path", "split"])
    return numbered.select("line_id", "file_path", (F.col("line_id") + F.col("shift")).cast("int").alias("line_no"), "line", "arrived_at")
