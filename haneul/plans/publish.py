"""Publishing jobs: change-only sync, per-day CSV export, the year-partitioned land table and
ad-hoc SQL over the registered tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haneul.functions.periods import day_key
from haneul.operators import analytics as analytics_ops
from haneul.operators import publish as ops
from haneul.schemas import ANNUAL_LABELS, MARINE_DAILY_LABELS, SURFACE_COLUMNS, SURFACE_DAILY_LABELS
from haneul.session import output_root
from haneul.sources.sinks import replace_table, write_period_csv as write_period_folders
from haneul.sources.tables import read_table
from haneul.sources.versions import add_batch, commit, current_version, find_table, write_partitions, write_version

SENT_FILES_TABLE = "raw_data.sent_files"
YEAR_TABLE = "raw_data.surface_kor_by_year"


def publish_changed_files(spark: SparkSession, data_dir: str, sent_table: str = SENT_FILES_TABLE) -> DataFrame:
    """Plan the sync of local files to the remote store and record the files it sends.

    The listings are checked first. Only uploaded and replaced files are added to the record; what it holds already stays untouched.
    """
    listings = read_table(spark, data_dir, "object_listings")
    ops.validate_listings(listings)
    plan = ops.sync_plan(listings)
    sent = {sent_table: write_version(ops.sent_files(listings, plan), sent_table)}
    if find_table(spark, sent_table):
        add_batch(spark, uuid.uuid4().hex, sent)
    else:
        commit(spark, sent)
    return plan


def publish_changed(spark: SparkSession, data_dir: str, target: str | None = None, manifest: str = "raw_data.published_months") -> DataFrame:
    """Publish the land observations by month, writing only the months that are new or changed since the last run; returns what was done with each."""
    months = read_table(spark, data_dir, "surface_obs").withColumn("month", F.date_format("tm", "yyyy-MM"))
    return ops.publish_changed_partitions(months, "month", target or f"{output_root(spark)}/published/surface", manifest)


def write_period_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write land observations as one headed CSV folder per day (``period=yyyyMMdd``), replacing
    only the days written, and return the number of lines written per day."""
    obs = read_table(spark, data_dir, "surface_obs")
    target = out_dir or f"{output_root(spark)}/period_csv/surface"
    rows = obs.select(day_key("tm").alias("tm"), *SURFACE_COLUMNS[1:]).withColumn("period", F.col("tm"))
    # Rows are grouped by day before writing, so a day folder gets one file; adaptive execution
    # splits a day that is unusually large and packs small days together.
    write_period_folders(rows.hint("rebalance", "period"), target)
    return obs.groupBy(day_key("tm").alias("period")).agg(F.count(F.lit(1)).alias("rows"))


def year_partitioned_land_table(spark: SparkSession, data_dir: str, table: str = YEAR_TABLE,
                                years: list[int] | None = None) -> DataFrame:
    """Store the land table partitioned by year. A full load replaces the table; loading
    chosen ``years`` replaces only their partitions.

    Returns the stored row count of each year.
    """
    obs = read_table(spark, data_dir, "surface_obs")
    rows = obs.withColumn("year", F.year("tm"))
    if years:
        rows = rows.filter(F.col("year").isin(*years))
    rows = rows.hint("rebalance", "year")
    if years and find_table(spark, table):
        commit(spark, {table: write_partitions(rows, table)})
    else:
        replace_table(rows, table, ["year"])
    return current_version(spark, table).read(spark).groupBy("year").agg(F.count(F.lit(1)).alias("rows")).orderBy("year")


def register_adhoc_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the station and observation tables and the three analytics tables, under their display labels, for SQL."""
    tables = {t: read_table(spark, data_dir, t) for t in ("land_stations", "buoy_stations", "surface_obs", "marine_obs")}
    surface, stations = tables["surface_obs"], tables["land_stations"]
    views = tables | {
        "surface_kor_daily_analytics": analytics_ops.select_and_label(analytics_ops.surface_daily(surface, stations), SURFACE_DAILY_LABELS),
        "marine_kor_daily_analytics": analytics_ops.select_and_label(analytics_ops.marine_daily(tables["marine_obs"]), MARINE_DAILY_LABELS),
        "surface_kor_annualy_temperature": analytics_ops.select_and_label(analytics_ops.annual_temperature(surface, stations), ANNUAL_LABELS)}
    for name, rows in views.items():
        rows.createOrReplaceTempView(name)
    return list(views)


# A user's question in the dashboards' terms: yearly mean temperature per region.
DEFAULT_ADHOC_SQL = """
SELECT YEAR("관측시각") AS year, "지역" AS region, COUNT(*) AS days, ROUND(AVG("평균기온"), 2) AS mean_temp
FROM surface_kor_daily_analytics
WHERE "평균기온" > -99
GROUP BY 1, 2
"""


def run_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run SQL text with double-quoted identifiers, so "기온" names a column rather than being
    a string literal; the session setting is restored afterwards."""
    key = "spark.sql.ansi.doubleQuotedIdentifiers"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        return spark.sql(text)
    finally:
        spark.conf.set(key, before)


def adhoc_sql(spark: SparkSession, data_dir: str, text: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """Run a user's SQL over the registered tables and return its rows."""
    register_adhoc_views(spark, data_dir)
    return run_sql(spark, text)


# DuckDB SQL stating the rows written per day over the table surface_obs.
WRITE_PERIOD_CSV_SQL = "SELECT strftime(tm, '%Y%m%d') AS period, count(*) AS rows FROM surface_obs GROUP BY 1"

# DuckDB SQL stating the rows stored per year over the table surface_obs.
YEAR_PARTITIONED_LAND_TABLE_SQL = "SELECT CAST(year(tm) AS INTEGER) AS year, count(*) AS rows FROM surface_obs GROUP BY 1"
