"""Climate jobs over the land observation table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haneul.operators import climate as ops
from haneul.sources.tables import read_table


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "surface_obs")


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-term monthly mean temperatures per station."""
    return ops.monthly_climatology(_obs(spark, data_dir))


def temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperature minus the station's long-term mean for the month."""
    return ops.temperature_anomaly(_obs(spark, data_dir))


def rolling_7day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day mean temperature per station and day."""
    return ops.rolling_7day_temperature(_obs(spark, data_dir))


def heat_wave_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more days at 33 C or above."""
    return ops.heat_wave_spells(_obs(spark, data_dir))


def cold_wave_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of two or more days at -12 C or below."""
    return ops.cold_wave_spells(_obs(spark, data_dir))


def frost_days_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frost and ice days per station and year."""
    return ops.frost_days_per_year(_obs(spark, data_dir))


def growing_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growing degree days above 10 C per station and year."""
    return ops.growing_degree_days(_obs(spark, data_dir))


def annual_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly 9-to-9 rainfall total, wet days and wettest day per station."""
    return ops.annual_precipitation(_obs(spark, data_dir))


def station_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record temperatures per station with their days."""
    return ops.station_extremes(_obs(spark, data_dir))


def top_hottest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hottest station-days on record."""
    return ops.top_hottest_days(_obs(spark, data_dir))


def daily_network_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hottest station of each day."""
    return ops.daily_network_extremes(_obs(spark, data_dir))


def annual_temperature_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly temperature means and changes per station."""
    return ops.annual_temperature_by_station(_obs(spark, data_dir))


def station_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warming rate per station in degrees per decade."""
    return ops.station_warming_trend(_obs(spark, data_dir))


def gap_fill_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated daily mean temperature for short reporting gaps."""
    return ops.gap_fill_interpolation(_obs(spark, data_dir))


def rain_event_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive wet days per station with their total and peak rainfall."""
    return ops.rain_event_spells(_obs(spark, data_dir))


def rainfall_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rainfall exceeded once in 10, 50 and 100 years per station."""
    return ops.rainfall_return_levels(_obs(spark, data_dir))


def warm_days_cold_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusually warm days and cold nights per station and year."""
    return ops.warm_days_cold_nights(_obs(spark, data_dir))
