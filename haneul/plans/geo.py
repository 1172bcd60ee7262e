"""Geography jobs: nearest land station of each buoy, land-sea temperature contrast and groups of
neighbouring stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haneul.functions.values import valid_temperature
from haneul.operators import geo
from haneul.sources.tables import read_table

CONTRAST_RADIUS_KM = 50.0
GROUP_LINK_KM = 25.0


def _land_points(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "land_stations").select(
        F.col("stn_id").alias("land_id"), F.col("lon_degree").alias("r_lon"), F.col("lat_degree").alias("r_lat")).distinct()


def _buoy_points(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "buoy_stations").select(
        F.col("stn_id").alias("buoy_id"), F.col("lon_degree").alias("lon"), F.col("lat_degree").alias("lat")).distinct()


def nearest_land_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct buoy position with its nearest land station and the distance in km."""
    buoys = _buoy_points(spark, data_dir)
    found = geo.nearest(buoys, _land_points(spark, data_dir), ["buoy_id", "lon", "lat"], "land_id")
    out = buoys.join(found, ["buoy_id", "lon", "lat"], "left")
    return out.select("buoy_id", F.col("lon").alias("buoy_lon"), F.col("lat").alias("buoy_lat"),
                      F.col("land_id").alias("nearest_stn"), "distance_km")


def buoy_land_pairs(spark: SparkSession, data_dir: str, km: float = CONTRAST_RADIUS_KM) -> DataFrame:
    """Each buoy id with its nearest land station id over all listed positions of both, kept
    when within ``km`` (ties to the smaller land id)."""
    close = geo.pairs_within(_buoy_points(spark, data_dir), _land_points(spark, data_dir), km)
    best = close.groupBy("buoy_id").agg(F.min(F.struct("distance_km", "land_id")).alias("_b"))
    return best.select("buoy_id", F.col("_b.land_id").alias("stn"), F.col("_b.distance_km").alias("distance_km"))


def land_sea_contrast(spark: SparkSession, data_dir: str, km: float = CONTRAST_RADIUS_KM) -> DataFrame:
    """Daily land minus sea air temperature for each buoy and its nearest land station within
    ``km``. Both sides are reduced to daily means before the (small) pair table joins them."""
    pairs = buoy_land_pairs(spark, data_dir, km)
    marine = read_table(spark, data_dir, "marine_obs")
    sea = marine.filter(F.col("ta_c").between(-40, 45)).groupBy(
        F.col("stn_id").alias("buoy_id"), F.to_date("tm_kst").alias("day")).agg(F.avg("ta_c").alias("sea_air"))
    obs = read_table(spark, data_dir, "surface_obs")
    land = obs.groupBy("stn", F.col("tm").alias("day")).agg(F.avg(valid_temperature("ta_avg")).alias("land_air")) \
        .filter(F.col("land_air").isNotNull())
    out = sea.join(pairs.select("buoy_id", "stn"), "buoy_id").join(land, ["stn", "day"])
    return out.select("buoy_id", "stn", "day", "sea_air", "land_air",
                      (F.col("land_air") - F.col("sea_air")).alias("contrast"))


def coastal_station_groups(spark: SparkSession, data_dir: str, km: float = GROUP_LINK_KM) -> DataFrame:
    """Land and buoy stations grouped by chains of neighbours at most ``km`` apart."""
    land = read_table(spark, data_dir, "land_stations").select(
        F.lit("land").alias("kind"), "stn_id", F.col("lon_degree").alias("lon"), F.col("lat_degree").alias("lat"))
    buoy = read_table(spark, data_dir, "buoy_stations").select(
        F.lit("buoy").alias("kind"), "stn_id", F.col("lon_degree").alias("lon"), F.col("lat_degree").alias("lat"))
    points = land.unionByName(buoy).withColumn("node", F.concat_ws(":", "kind", F.col("stn_id").cast("string"))).distinct()
    nodes = points.select("node", "kind", "stn_id").distinct()
    right = points.select(F.col("node").alias("r_node"), F.col("lon").alias("r_lon"), F.col("lat").alias("r_lat"))
    links = geo.pairs_within(points.select("node", "lon", "lat"), right, km) \
        .filter(F.col("node") < F.col("r_node")).select(F.col("node").alias("src"), F.col("r_node").alias("dst")).distinct()
    labels = geo.connected_components(nodes.select("node"), links)
    sized = labels.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    out = nodes.join(labels, "node").join(sized, "label")
    return out.select("kind", F.col("stn_id").cast("bigint").alias("stn_id"), F.col("label").alias("group_key"), "group_size")


_GC = """2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians({la2} - {la1}) / 2), 2)
      + cos(radians({la1})) * cos(radians({la2})) * pow(sin(radians({lo2} - {lo1}) / 2), 2))))"""

# DuckDB SQL stating the nearest land station of each buoy position (brute force over all pairs).
NEAREST_LAND_STATION_SQL = f"""
WITH b AS (SELECT DISTINCT stn_id, lon_degree, lat_degree FROM buoy_stations),
l AS (SELECT DISTINCT stn_id, lon_degree, lat_degree FROM land_stations WHERE lon_degree IS NOT NULL AND lat_degree IS NOT NULL),
d AS (SELECT b.stn_id AS bid, b.lon_degree AS blon, b.lat_degree AS blat, l.stn_id AS lid,
             {_GC.format(lo1='b.lon_degree', la1='b.lat_degree', lo2='l.lon_degree', la2='l.lat_degree')} AS km
      FROM b, l WHERE b.lon_degree IS NOT NULL AND b.lat_degree IS NOT NULL),
best AS (SELECT bid, blon, blat, min((km, lid)) AS m FROM d GROUP BY 1, 2, 3)
SELECT b.stn_id AS buoy_id, b.lon_degree AS buoy_lon, b.lat_degree AS buoy_lat, best.m[2] AS nearest_stn, best.m[1] AS distance_km
FROM b LEFT JOIN best ON b.stn_id = best.bid AND b.lon_degree = best.blon AND b.lat_degree = best.blat
"""

# DuckDB SQL stating the land-sea contrast (brute force over all position pairs).
LAND_SEA_CONTRAST_SQL = f"""
WITH d AS (SELECT b.stn_id AS bid, l.stn_id AS lid,
                  {_GC.format(lo1='b.lon_degree', la1='b.lat_degree', lo2='l.lon_degree', la2='l.lat_degree')} AS km
           FROM buoy_stations b, land_stations l),
p AS (SELECT bid, min((km, lid))[2] AS lid FROM d WHERE km <= 50 GROUP BY bid),
s AS (SELECT stn_id, CAST(tm_kst AS DATE) AS day, avg(ta_c) AS sea_air FROM marine_obs WHERE ta_c BETWEEN -40 AND 45 GROUP BY 1, 2),
g AS (SELECT stn, tm AS day, avg(ta_avg) AS land_air FROM surface_obs WHERE ta_avg > -99 GROUP BY 1, 2)
SELECT p.bid AS buoy_id, p.lid AS stn, s.day, s.sea_air, g.land_air, g.land_air - s.sea_air AS contrast
FROM p JOIN s ON s.stn_id = p.bid JOIN g ON g.stn = p.lid AND g.day = s.day
"""
