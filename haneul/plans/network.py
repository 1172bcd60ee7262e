"""Jobs that compare or combine land stations: the temperature grid, the neighbour check, moved stations and river basins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haneul.operators import network as ops
from haneul.session import checkpoint_dir
from haneul.sources.tables import read_table


def daily_temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's mean temperature on a half-degree grid."""
    return ops.daily_temperature_grid(read_table(spark, data_dir, "surface_obs"), read_table(spark, data_dir, "land_stations"))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure of each station's daily anomaly from its neighbours'."""
    return ops.neighbour_temperature_check(read_table(spark, data_dir, "surface_obs"), read_table(spark, data_dir, "land_stations"))


def station_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose listed position changed, with the distance moved."""
    return ops.station_relocations(read_table(spark, data_dir, "station_reports"))


def basin_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean rainfall of every river basin."""
    return ops.basin_rainfall(read_table(spark, data_dir, "surface_obs"), read_table(spark, data_dir, "station_reports"))


def relocation_temperature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift of each moved station's temperature against its neighbours'."""
    checkpoint_dir(spark)
    return ops.relocation_temperature_shift(*(read_table(spark, data_dir, t) for t in ("station_reports", "surface_obs", "land_stations")))
