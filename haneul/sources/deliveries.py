"""Delivered CSV files, held as one row per line (file_path, line_no, line, arrived_at, line_id).

A delivery is all lines sharing a path and an arrival time. Files are recognised by path:
``landing/<batch>/<feed>/<name>``, with the feed the third segment and only ``.csv`` names
counted. Line 1 of a file is its header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haneul.functions.text import csv_fields, strip_bom


def path_feed(path) -> Column:
    """The third '/'-separated segment of a path, lower-cased."""
    p = F.col(path) if isinstance(path, str) else path
    return F.lower(F.get(F.split(p, "/"), 2))


def csv_lines(lines: DataFrame, feed: str | None = None) -> DataFrame:
    """Lines of ``.csv`` files, with their feed; only the given feed when one is named."""
    out = lines.filter(F.col("file_path").endswith(".csv")).withColumn("feed", path_feed("file_path"))
    if feed is not None:
        out = out.filter(F.col("feed") == feed.lower())
    return out


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery: file_path, arrived_at, its smallest line_id and its line count."""
    return lines.groupBy("file_path", "arrived_at").agg(
        F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("lines"))


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Only the lines of each path's latest delivery.

    The latest arrival per path is a small grouped aggregate, joined back on (path, arrival);
    a file with very many lines is never gathered into one task.
    """
    latest = lines.groupBy("file_path").agg(F.max("arrived_at").alias("arrived_at"))
    return lines.join(latest, ["file_path", "arrived_at"], "left_semi")


def earliest_deliveries(lines: DataFrame) -> DataFrame:
    """Only the lines of each path's earliest delivery."""
    first = lines.groupBy("file_path").agg(F.min("arrived_at").alias("arrived_at"))
    return lines.join(first, ["file_path", "arrived_at"], "left_semi")


def with_headers(lines: DataFrame, delivery_keys=("file_path", "arrived_at")) -> DataFrame:
    """Data lines (line_no > 1) with ``fields`` and their delivery's ``header`` text and
    ``header_fields`` (BOM removed, split like the data)."""
    keys = list(delivery_keys)
    headers = lines.filter(F.col("line_no") == 1).select(
        *keys, strip_bom("line").alias("header")).withColumn("header_fields", csv_fields("header"))
    # One header row per delivery: if a delivery repeats line 1, keep one deterministically.
    headers = headers.groupBy(*keys).agg(F.min_by(F.struct("header", "header_fields"), "header").alias("_h")) \
        .select(*keys, "_h.header", "_h.header_fields")
    data = lines.filter(F.col("line_no") > 1).withColumn("fields", csv_fields("line"))
    return data.join(headers, keys, "left")
