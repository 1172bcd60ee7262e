"""Marine jobs over the marine observation table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haneul.operators import marine as ops
from haneul.session import checkpoint_dir
from haneul.sources.tables import read_table


def _marine(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "marine_obs")


def marine_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean sea state per station."""
    return ops.marine_daily_means(_marine(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind direction and speed distribution per station."""
    return ops.wind_rose(_marine(spark, data_dir))


def sea_air_temperature_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sea-minus-air temperature per station."""
    return ops.sea_air_temperature_gap(_marine(spark, data_dir))


def daily_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact stations, rows and distinct rows per day."""
    return ops.daily_reporting_stations(_marine(spark, data_dir))


def approx_distinct_stations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated stations per day."""
    return ops.approx_distinct_stations_per_day(_marine(spark, data_dir))


def late_marine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delays per station."""
    return ops.late_marine_rows(_marine(spark, data_dir))


def implausible_marine_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings outside physically possible ranges."""
    return ops.implausible_marine_values(_marine(spark, data_dir))


def marine_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each station's reported name and position."""
    from haneul.operators.sequence import station_versions
    return station_versions(_marine(spark, data_dir))


def sea_temperature_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sudden sea-surface temperature changes between consecutive readings."""
    from haneul.operators.sequence import sea_temperature_jumps as jumps
    return jumps(_marine(spark, data_dir))


def marine_monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-term monthly sea state per buoy."""
    return ops.marine_monthly_climatology(_marine(spark, data_dir))


def rough_sea_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of strong wind or high waves at each marine station."""
    return ops.rough_sea_episodes(read_table(spark, data_dir, "marine_obs"))


def regional_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storms: rough-sea episodes of nearby stations joined together."""
    checkpoint_dir(spark)
    return ops.regional_storms(_marine(spark, data_dir))
