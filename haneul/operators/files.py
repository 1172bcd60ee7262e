"""Delivered-file operations: merging a feed by column name, header drift, repeated deliveries
and upserts keyed by station and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haneul.functions.text import csv_fields, strip_bom
from haneul.operators.marine import latest_row_per_key
from haneul.schemas import SAFE_NAMES, SURFACE_SCHEMA
from haneul.sources.deliveries import csv_lines, deliveries, latest_deliveries, with_headers
from haneul.sources.loads import bind_positional


def header_drift_report(lines: DataFrame) -> DataFrame:
    """Distinct headers per feed among the latest deliveries of ``.csv`` files."""
    heads = latest_deliveries(csv_lines(lines)).filter(F.col("line_no") == 1) \
        .select("feed", "file_path", strip_bom("line").alias("header")).distinct()
    return heads.groupBy("feed", "header").agg(
        F.countDistinct("file_path").alias("files"), F.min("file_path").alias("first_file"),
    ).withColumn("columns", F.size(F.split("header", ",", -1)).cast("int"))


def merged_columns(lines: DataFrame, feed: str) -> list[str]:
    """Union of the header names of a feed's files, in order of first appearance over files
    sorted by path. Only the distinct headers (a handful) reach the driver."""
    files = latest_deliveries(csv_lines(lines, feed)).filter(F.col("line_no") == 1) \
        .select("file_path", strip_bom("line").alias("header"))
    firsts = files.groupBy("header").agg(F.min("file_path").alias("first_file")) \
        .select("first_file", csv_fields("header").alias("names")).orderBy("first_file").collect()
    names: list[str] = []
    for r in firsts:
        for n in r["names"]:
            if n not in names:
                names.append(n)
    return names


def merge_feed(lines: DataFrame, feed: str) -> DataFrame:
    """All delivered ``.csv`` files of one feed, unioned by column name.

    Absent columns and missing trailing fields become ''; a line with more fields than its
    header is left out. For the marine feed TM_KST is cut to its first eight characters. No
    value is null, repeated rows stay, and codes such as -99 stay.
    """
    names = merged_columns(lines, feed)
    data = with_headers(latest_deliveries(csv_lines(lines, feed)))
    data = data.filter(F.size("fields") <= F.size("header_fields"))
    cols = []
    for n in names:
        idx = F.array_position(F.col("header_fields"), n).cast("int")
        value = F.coalesce(F.when(idx > 0, F.get(F.col("fields"), idx - 1)), F.lit(""))
        if feed.lower() == "marine" and n == "TM_KST":
            value = F.substring(value, 1, 8)
        cols.append(value.alias(SAFE_NAMES.get(n, n)))
    return data.select(*cols)


def duplicate_file_deliveries(lines: DataFrame) -> DataFrame:
    """Paths delivered more than once, and whether every delivery had the same lines.

    Exact without hashing: a path's deliveries are all the same exactly when every distinct
    (line_no, line) pair occurs in every delivery and all deliveries have equal line counts.
    """
    per_delivery = deliveries(lines)
    per_path = per_delivery.groupBy("file_path").agg(
        F.count(F.lit(1)).cast("int").alias("deliveries"),
        F.min("arrived_at").alias("first_arrived"), F.max("arrived_at").alias("last_arrived"),
        F.min("lines").alias("_min_lines"), F.max("lines").alias("_max_lines"),
    ).filter(F.col("deliveries") >= 2)
    pair_spread = lines.groupBy("file_path", "line_no", "line").agg(
        F.countDistinct("arrived_at").alias("_in"))
    coverage = pair_spread.groupBy("file_path").agg(F.min("_in").alias("_least_coverage"))
    out = per_path.join(coverage, "file_path")
    same = (F.col("_least_coverage") == F.col("deliveries")) & (F.col("_min_lines") == F.col("_max_lines"))
    return out.select("file_path", "deliveries", "first_arrived", "last_arrived", same.alias("same_content"))


def surface_upsert_rows(lines: DataFrame) -> DataFrame:
    """Accepted land lines of every delivery with their apply order (arrival, first line id,
    line number), typed as in the land load."""
    surface = csv_lines(lines, "surface")
    order = deliveries(surface).select("file_path", "arrived_at", "first_line_id")
    data = surface.filter(F.col("line_no") > 1).join(order, ["file_path", "arrived_at"]) \
        .withColumn("fields", csv_fields("line"))
    bound = bind_positional(data, SURFACE_SCHEMA).filter(F.col("_reason").isNull())
    return bound.select(*SURFACE_SCHEMA.fieldNames(),
                        F.struct("arrived_at", "first_line_id", "line_no").alias("applied"))


def surface_upsert(lines: DataFrame) -> DataFrame:
    """One row per (stn, tm): the values of the last applied delivered line."""
    rows = surface_upsert_rows(lines)
    best = rows.groupBy("stn", "tm").agg(F.max_by(F.struct(*SURFACE_SCHEMA.fieldNames()), "applied").alias("_b"))
    return best.select("_b.*")


def apply_upsert(current: DataFrame | None, updates: DataFrame, keys, order_cols) -> DataFrame:
    """Merge ``updates`` into ``current`` by key, the greatest ``order_cols`` winning; a rerun
    with the same updates changes nothing."""
    combined = updates if current is None else current.unionByName(updates)
    return latest_row_per_key(combined, keys, order_cols)


_LATEST_CSV = """
WITH f AS (SELECT *, lower(split_part(file_path, '/', 3)) AS feed FROM file_lines WHERE file_path LIKE '%.csv'),
latest AS (SELECT file_path AS lp, max(arrived_at) AS la FROM f GROUP BY 1)
SELECT f.* FROM f JOIN latest ON f.file_path = latest.lp AND f.arrived_at = latest.la
"""

# DuckDB SQL stating the header drift report over the table file_lines.
HEADER_DRIFT_REPORT_SQL = f"""
WITH h AS (SELECT DISTINCT feed, file_path,
                  CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS header
           FROM ({_LATEST_CSV}) WHERE line_no = 1)
SELECT feed, header, count(DISTINCT file_path) AS files, min(file_path) AS first_file,
       CAST(len(string_split(header, ',')) AS INTEGER) AS columns
FROM h GROUP BY 1, 2
"""

# DuckDB SQL stating the repeated deliveries over the table file_lines.
DUPLICATE_FILE_DELIVERIES_SQL = """
WITH d AS (SELECT file_path, arrived_at, list_sort(list((line_no, line))) AS content FROM file_lines GROUP BY 1, 2)
SELECT file_path, CAST(count(*) AS INTEGER) AS deliveries, min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived,
       count(DISTINCT content) = 1 AS same_content
FROM d GROUP BY file_path HAVING count(*) >= 2
"""
