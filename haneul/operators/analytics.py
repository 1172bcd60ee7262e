"""The analytics tables: daily land and marine tables and the yearly temperature trend.

* ``station_left_join`` adds station name and position to each observation.
* ``surface_daily`` and ``marine_daily`` select, rename and order the daily tables.
* ``annual_temperature`` averages daily highest, mean and lowest temperature per year and
  takes each mean's change from the previous listed year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haneul.functions.values import round2, round_or_zero
from haneul.operators.joins import broadcast_if_small

TEMPERATURE_FLOOR = -20.0


def station_left_join(obs: DataFrame, stations: DataFrame, obs_key: str = "stn",
                      station_key: str = "stn_id", columns=("stn_ko", "lon_degree", "lat_degree")) -> DataFrame:
    """Left join observations to the station list.

    Unknown stations keep their rows with null station columns; a station listed twice repeats
    the observation. The station list is broadcast after a size check.
    """
    dim = stations.select(F.col(station_key).alias("_stn_key"), *columns)
    dim = broadcast_if_small(dim)
    return obs.join(dim, obs[obs_key] == dim["_stn_key"], "left").drop("_stn_key")


def select_and_label(df: DataFrame, labels: dict) -> DataFrame:
    """Select columns and rename them to display labels, in the order given."""
    return df.select(*[F.col(c).alias(label) for c, label in labels.items()])


def from_labels(df: DataFrame, labels: dict) -> DataFrame:
    """Undo ``select_and_label``: display labels back to internal names."""
    return df.select(*[F.col(f"`{label}`").alias(c) for c, label in labels.items()])


def order_by_time(df: DataFrame, key: str) -> DataFrame:
    """Ascending by a date or year column, nulls last; ties in any order."""
    return df.orderBy(F.col(key).asc_nulls_last())


def preview_rows(df: DataFrame, keys, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a fixed order, numbered from 1 (a top-k, so only the k rows move)."""
    keys = list(keys)
    ranked = df.orderBy(*[F.col(k).asc() for k in keys]).limit(n)
    w = Window.orderBy(*[F.col(k).asc() for k in keys])
    return ranked.withColumn("position", F.row_number().over(w))


def surface_daily(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily temperature, humidity and 9-to-9 rainfall with station name and position.

    Values pass unchanged, missing-value codes included; rainfall is ``rn_d99``.
    """
    joined = station_left_join(obs.select("tm", "stn", "ta_avg", "ta_max", "ta_min", "hm_avg", "rn_d99"), stations)
    out = joined.select(
        F.col("tm").alias("obs_date"), F.col("stn").cast("bigint").alias("station"), "stn_ko",
        "lon_degree", "lat_degree", "ta_avg", "ta_max", "ta_min", "hm_avg", "rn_d99",
    )
    return out


def marine_daily(marine: DataFrame) -> DataFrame:
    """Daily marine table: one row per observation, with its calendar date (no zone change)."""
    out = marine.select(
        F.to_date("tm_kst").alias("obs_date"), F.col("stn_id").cast("bigint").alias("stn_id"),
        "stn_ko", "lon_deg", "lat_deg", "tw_c", "ta_c", "hm_percent",
    )
    return out


def temperature_floor(df: DataFrame, floor: float = TEMPERATURE_FLOOR,
                      columns=("ta_max", "ta_avg", "ta_min")) -> DataFrame:
    """Keep rows whose temperatures are all at or above ``floor``; a null in any drops the row."""
    cond: Column = F.lit(True)
    for c in columns:
        # A comparison with null is null, which the filter drops; written plainly it reaches
        # the Parquet scan as a pushed filter.
        cond = cond & (F.col(c) >= floor)
    return df.filter(cond)


def year_over_year(df: DataFrame, means: dict, order_key: str = "year", partition=None) -> DataFrame:
    """Round each mean and add its change from the previous row, taken on unrounded means and
    rounded afterwards; the first row's change is 0. ``means`` maps mean column -> change column.
    Meant for frames with one row per year (and partition), so each window stays small."""
    w = Window.orderBy(order_key) if partition is None else Window.partitionBy(*partition).orderBy(order_key)
    cols = []
    for mean, change in means.items():
        cols.append(round_or_zero(F.col(mean) - F.lag(mean).over(w)).alias(change))
    keys = ([*partition] if partition else []) + [order_key]
    return df.select(*keys, *[round2(m).alias(m) for m in means], *cols)


def annual_temperature(obs: DataFrame, stations: DataFrame, floor: float = TEMPERATURE_FLOOR) -> DataFrame:
    """Yearly mean of daily highest, mean and lowest temperature with year-over-year changes.

    The input is the daily land table (observations left-joined to the station list), so a
    station listed twice counts its rows twice. Rather than join every observation, rows are
    first summed per station and year, and each sum is weighted by how many times the station is
    listed (once when unlisted); the averages are the same, and the join sees only the small
    per-station-year aggregate.
    """
    kept = temperature_floor(obs.select("tm", "stn", "ta_max", "ta_avg", "ta_min"), floor)
    per_station = kept.groupBy("stn", F.year("tm").alias("year")).agg(
        F.sum("ta_max").alias("s_max"), F.sum("ta_avg").alias("s_avg"), F.sum("ta_min").alias("s_min"),
        F.count(F.lit(1)).alias("n"),
    )
    listings = stations.groupBy(F.col("stn_id").alias("_stn_key")).agg(F.count(F.lit(1)).alias("copies"))
    weighted = per_station.join(broadcast_if_small(listings), F.col("stn") == F.col("_stn_key"), "left") \
        .withColumn("w", F.coalesce("copies", F.lit(1)))
    yearly = weighted.groupBy("year").agg(
        (F.sum(F.col("s_max") * F.col("w")) / F.sum(F.col("n") * F.col("w"))).alias("ta_max_mean"),
        (F.sum(F.col("s_avg") * F.col("w")) / F.sum(F.col("n") * F.col("w"))).alias("ta_avg_mean"),
        (F.sum(F.col("s_min") * F.col("w")) / F.sum(F.col("n") * F.col("w"))).alias("ta_min_mean"),
    )
    out = year_over_year(yearly, {
        "ta_max_mean": "ta_max_change", "ta_avg_mean": "ta_avg_change", "ta_min_mean": "ta_min_change",
    })
    return out.select(F.col("year").cast("int").alias("year"), *out.columns[1:]).orderBy("year")


# DuckDB SQL stating the flagship result over the tables surface_obs and land_stations.
ANNUAL_TEMPERATURE_SQL = """
WITH daily AS (
    SELECT a.tm, a.ta_max, a.ta_avg, a.ta_min
    FROM surface_obs a LEFT JOIN land_stations b ON a.stn = b.stn_id
), yearly AS (
    SELECT year(tm) AS year, avg(ta_max) AS hi, avg(ta_avg) AS av, avg(ta_min) AS lo
    FROM daily
    WHERE ta_max >= -20 AND ta_avg >= -20 AND ta_min >= -20
    GROUP BY 1
)
SELECT CAST(year AS INTEGER) AS year,
       round(CAST(hi AS DECIMAL(38,9)), 2) AS ta_max_mean, round(CAST(av AS DECIMAL(38,9)), 2) AS ta_avg_mean, round(CAST(lo AS DECIMAL(38,9)), 2) AS ta_min_mean,
       coalesce(round(CAST(hi - lag(hi) OVER (ORDER BY year) AS DECIMAL(38,9)), 2), 0) AS ta_max_change,
       coalesce(round(CAST(av - lag(av) OVER (ORDER BY year) AS DECIMAL(38,9)), 2), 0) AS ta_avg_change,
       coalesce(round(CAST(lo - lag(lo) OVER (ORDER BY year) AS DECIMAL(38,9)), 2), 0) AS ta_min_change
FROM yearly ORDER BY year
"""

# DuckDB SQL stating the daily land table.
SURFACE_DAILY_SQL = """
SELECT a.tm AS obs_date, a.stn AS station, b.stn_ko, b.lon_degree, b.lat_degree,
       a.ta_avg, a.ta_max, a.ta_min, a.hm_avg, a.rn_d99
FROM surface_obs a LEFT JOIN land_stations b ON a.stn = b.stn_id
ORDER BY a.tm
"""

# DuckDB SQL stating the daily marine table.
MARINE_DAILY_SQL = """
SELECT CAST(tm_kst AS DATE) AS obs_date, stn_id, stn_ko, lon_deg, lat_deg, tw_c, ta_c, hm_percent
FROM marine_obs ORDER BY 1
"""
