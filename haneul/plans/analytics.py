"""Jobs building the three analytics tables from a data folder.

Each job computes its table, replaces the saved table (under the Korean display labels the
dashboards use) and returns the saved rows under internal column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haneul.operators import analytics as ops
from haneul.schemas import ANNUAL_LABELS, ANNUAL_TABLE, MARINE_DAILY_LABELS, MARINE_DAILY_TABLE, SURFACE_DAILY_LABELS, SURFACE_DAILY_TABLE
from haneul.sources.sinks import replace_table
from haneul.sources.tables import read_table
from haneul.sources.versions import Version, write_version


def _save_labelled(df: DataFrame, labels: dict, table: str, order_key: str) -> DataFrame:
    replace_table(ops.select_and_label(df, labels), table)
    saved = df.sparkSession.table(table)
    return ops.order_by_time(ops.from_labels(saved, labels), order_key)


def write_land_analytics(surface: DataFrame, stations: DataFrame) -> dict[str, Version]:
    """Writes the next versions of the daily and the yearly land table, not current until they are committed."""
    tables = {SURFACE_DAILY_TABLE: ops.select_and_label(ops.surface_daily(surface, stations), SURFACE_DAILY_LABELS),
              ANNUAL_TABLE: ops.select_and_label(ops.annual_temperature(surface, stations), ANNUAL_LABELS)}
    return {name: write_version(rows, name) for name, rows in tables.items()}


def surface_daily(spark: SparkSession, data_dir: str, save: bool = True) -> DataFrame:
    """Daily land table with station name and position (``analytics.surface_kor_daily_analytics``)."""
    df = ops.surface_daily(read_table(spark, data_dir, "surface_obs"), read_table(spark, data_dir, "land_stations"))
    return _save_labelled(df, SURFACE_DAILY_LABELS, SURFACE_DAILY_TABLE, "obs_date") if save else ops.order_by_time(df, "obs_date")


def marine_daily(spark: SparkSession, data_dir: str, save: bool = True) -> DataFrame:
    """Daily marine table (``analytics.marine_kor_daily_analytics``)."""
    df = ops.marine_daily(read_table(spark, data_dir, "marine_obs"))
    return _save_labelled(df, MARINE_DAILY_LABELS, MARINE_DAILY_TABLE, "obs_date") if save else ops.order_by_time(df, "obs_date")


def annual_temperature(spark: SparkSession, data_dir: str, save: bool = True) -> DataFrame:
    """Yearly temperature means and changes (``analytics.surface_kor_annualy_temperature``)."""
    df = ops.annual_temperature(read_table(spark, data_dir, "surface_obs"), read_table(spark, data_dir, "land_stations"))
    return _save_labelled(df, ANNUAL_LABELS, ANNUAL_TABLE, "year") if save else df
