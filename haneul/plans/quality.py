"""Data-quality jobs over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haneul.operators import quality as ops
from haneul.sources.tables import read_table
from haneul.sources.versions import commit, write_sides

CLEAN_TABLE = "raw_data.surface_kor_clean"


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, missing-value codes and usable values per land measure."""
    return ops.missing_value_profile(read_table(spark, data_dir, "surface_obs"))


def orphan_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation station ids absent from the station list."""
    return ops.orphan_station_ids(read_table(spark, data_dir, "surface_obs"),
                                  read_table(spark, data_dir, "land_stations"))


def station_list_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems in the land station list."""
    return ops.station_list_issues(read_table(spark, data_dir, "land_stations"))


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting completeness per station and year."""
    return ops.station_completeness(read_table(spark, data_dir, "surface_obs"))


def station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-day gaps per station."""
    return ops.station_gaps(read_table(spark, data_dir, "surface_obs"))


def surface_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days stored more than once."""
    return ops.surface_exact_duplicates(read_table(spark, data_dir, "surface_obs"))


def buoy_list_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems in the buoy station list."""
    return ops.buoy_list_issues(read_table(spark, data_dir, "buoy_stations"))


def fetch_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch attempts per feed and outcome."""
    return ops.fetch_error_counts(read_table(spark, data_dir, "report_fetches"))


def clean_land_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land observations ready for analysis: codes emptied, repeated rows removed. Contradictory rows go to ``raw_data.surface_kor_quarantine``.

    Both tables are written in one pass and change together.
    """
    obs = read_table(spark, data_dir, "surface_obs")
    cleaned = ops.cleaned_observations(obs)
    commit(spark, write_sides(cleaned, ~cleaned["contradictory"], {CLEAN_TABLE: obs.columns, "raw_data.surface_kor_quarantine": obs.columns}))
    return spark.table(CLEAN_TABLE)
