"""Ingest jobs over delivered CSV lines: typed loads, rejects, the merged feed, header drift,
repeated deliveries and keyed upserts."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haneul.operators import analytics as analytics_ops
from haneul.operators import files as ops
from haneul.plans.analytics import write_land_analytics
from haneul.schemas import ANNUAL_LABELS, ANNUAL_TABLE, LOADED_TABLES, MARINE_OBS_COLUMNS, ORIGINAL_NAMES, SURFACE_SCHEMA
from haneul.session import output_root
from haneul.sources import loads
from haneul.sources.sinks import upsert_table, write_dataset_csv
from haneul.sources.tables import read_table
from haneul.sources.versions import commit

SURFACE_KEYED_TABLE = "raw_data.surface_kor_keyed"
MARINE_KEYED_TABLE = "raw_data.marine_kor_keyed"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_lines")


def _load(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Replaces the feed's table and its table of rejected lines together; returns the accepted rows."""
    table = LOADED_TABLES[feed]
    commit(spark, loads.write_load(_lines(spark, data_dir), feed, table))
    return spark.table(table)


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed land station table from delivered station lists; ``raw_data.station_surface_kor_rejects`` takes the lines that do not fit."""
    return _load(spark, data_dir, "station")


def load_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 56-column land table from delivered daily files; ``raw_data.surface_kor_rejects`` takes the lines that do not fit."""
    return _load(spark, data_dir, "surface")


def load_marine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 13-column marine table from delivered snapshot files; ``raw_data.marine_kor_rejects`` takes the lines that do not fit."""
    return _load(spark, data_dir, "marine")


def land_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the station and land tables and both land analytics tables from delivered files; returns the yearly temperatures.

    All of them change together. If any step fails, every table stays as it was.
    """
    lines = _lines(spark, data_dir)
    written = {}
    for feed in ("station", "surface"):
        written |= loads.write_load(lines, feed, LOADED_TABLES[feed])
    stations, surface = (written[LOADED_TABLES[feed]].read(spark) for feed in ("station", "surface"))
    written |= write_land_analytics(surface, stations)
    commit(spark, written)
    return analytics_ops.order_by_time(analytics_ops.from_labels(spark.table(ANNUAL_TABLE), ANNUAL_LABELS), "year")


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines the typed loads set aside, with reasons."""
    return loads.load_rejects(_lines(spark, data_dir))


def merge_feed(spark: SparkSession, data_dir: str, feed: str = "marine", out_dir: str | None = None) -> DataFrame:
    """One feed's files unioned by column name; also replaces the merged CSV dataset
    (``<output root>/merged_<feed>``, original header names, UTF-8 without byte-order mark)."""
    merged = ops.merge_feed(_lines(spark, data_dir), feed)
    target = out_dir or f"{output_root(spark)}/merged_{feed.lower()}"
    write_dataset_csv(merged.select(*[F.col(c).alias(ORIGINAL_NAMES.get(c, c)) for c in merged.columns]), target)
    return merged


def preview_merged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five merged marine rows ordered by all columns."""
    merged = ops.merge_feed(_lines(spark, data_dir), "marine")
    out = analytics_ops.preview_rows(merged, merged.columns, 5)
    return out.select(F.col("position").cast("int"), *merged.columns)


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct CSV headers per feed."""
    return ops.header_drift_report(_lines(spark, data_dir))


def duplicate_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths delivered more than once and whether their content changed."""
    return ops.duplicate_file_deliveries(_lines(spark, data_dir))


def _keyed_table(name: str, data_dir: str) -> str:
    """Each data folder has a keyed table of its own."""
    return f"{name}_{zlib.crc32(data_dir.rstrip('/').encode()):08x}"


def surface_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert delivered land lines into a station-day table; the last applied delivery wins.

    The table is partitioned by month and keeps each row's apply order, so a later run rewrites
    only the months it touches, merges correctly, and a rerun with the same deliveries changes
    nothing.
    """
    table = table or _keyed_table(SURFACE_KEYED_TABLE, data_dir)
    updates = ops.surface_upsert_rows(_lines(spark, data_dir)).withColumn("month", F.date_format("tm", "yyyy-MM"))
    return upsert_table(updates, table, ["stn", "tm"], ["applied"], "month", ops.latest_row_per_key).select(*SURFACE_SCHEMA.fieldNames())


def marine_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert marine observations by (station, minute); the latest received version wins.

    The table is partitioned by observation month, and only the months the input touches are
    rewritten."""
    table = table or _keyed_table(MARINE_KEYED_TABLE, data_dir)
    updates = read_table(spark, data_dir, "marine_obs").withColumn("month", F.date_format("tm_kst", "yyyy-MM"))
    return upsert_table(updates, table, ["stn_id", "tm_kst"], ["received_at"], "month", ops.latest_row_per_key).select(*MARINE_OBS_COLUMNS)
