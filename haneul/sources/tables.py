"""Reading the weather tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Reads are lazy, so the
columns a job selects and the filters it applies reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "land_stations", "buoy_stations", "surface_obs", "marine_obs", "backfill_runs",
    "report_fetches", "file_lines", "object_listings",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def register_tables(spark: SparkSession, data_dir: str, names=TABLES) -> list[str]:
    """Register the folder's tables as temporary views under their own names."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return list(names)
