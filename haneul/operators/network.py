"""Temperatures across the network of land stations: a daily grid, a comparison with neighbours, and moved stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haneul.functions.geo import great_circle_km
from haneul.functions.text import parse_double, parse_int
from haneul.functions.values import valid_temperature
from haneul.operators.geo import pairs_within
from haneul.operators.joins import broadcast_if_small
from haneul.sources.reports import parse_station_reports

# West, east, south and north edge of the temperature grid, in half degrees.
GRID_EDGES = (249, 262, 66, 77)
REACH_KM = 100.0


def day_means(obs: DataFrame) -> DataFrame:
    """One row per station and day with a valid daily mean temperature: stn, tm, day_mean."""
    return obs.groupBy(F.col("stn").cast("bigint").alias("stn"), "tm").agg(F.avg(valid_temperature("ta_avg")).alias("day_mean")).filter("day_mean is not null")


def grid_points(spark: SparkSession, edges=GRID_EDGES) -> DataFrame:
    """lon and lat of every half-degree point within the edges."""
    west, east, south, north = edges
    columns = east - west + 1
    points = spark.range(columns * (north - south + 1))
    return points.select(((F.col("id") % columns + west) / 2).alias("lon"), (F.floor(F.col("id") / columns) + south).cast("double").alias("half")) \
        .select("lon", (F.col("half") / 2).alias("lat"))


def daily_temperature_grid(obs: DataFrame, stations: DataFrame, km: float = REACH_KM) -> DataFrame:
    """Each day's mean temperature on a half-degree grid, from stations at most ``km`` away weighted by 1 / distance squared.

    A station listed at several positions stands at their average; distances below 1 km count as 1 km. Which stations
    reach a grid point, and their weights, are worked out once in a small table. Daily means are then joined to it, so that
    no day compares stations with grid points again.
    """
    places = stations.filter("lon_degree is not null and lat_degree is not null").select("stn_id", "lon_degree", "lat_degree").distinct() \
        .groupBy(F.col("stn_id").alias("stn")).agg(F.avg("lon_degree").alias("r_lon"), F.avg("lat_degree").alias("r_lat"))
    near = pairs_within(grid_points(obs.sparkSession), places, km)
    weights = near.select("stn", "lon", "lat", (1 / F.pow(F.greatest("distance_km", F.lit(1.0)), 2)).alias("weight"))
    used = day_means(obs).join(broadcast_if_small(weights), "stn")
    out = used.groupBy("lon", "lat", "tm").agg(
        (F.sum(F.col("day_mean") * F.col("weight")) / F.sum("weight")).alias("ta"), F.count(F.lit(1)).cast("int").alias("stations"),
        F.min("day_mean").alias("least"), F.max("day_mean").alias("most"))
    # Rounding must not carry the mean of equal values past them.
    return out.select("lon", "lat", "tm", F.greatest("least", F.least("most", "ta")).alias("ta"), "stations")


def neighbour_temperature_check(obs: DataFrame, stations: DataFrame, km: float = REACH_KM) -> DataFrame:
    """How far each station's daily temperature anomaly lies from the average of its neighbours' on the same day.

    An anomaly is the departure from the station's average for the calendar month. Neighbours are other listed stations with some position
    at most ``km`` from one of its own. Every anomaly is sent to the station itself and to its neighbours, and one grouping by station and day brings them together.
    """
    by_month = Window.partitionBy("stn", F.month("tm"))
    anomalies = day_means(obs).select("stn", "tm", (F.col("day_mean") - F.avg("day_mean").over(by_month)).alias("anomaly"))
    places = stations.select(F.col("stn_id").alias("to"), F.col("lon_degree").alias("lon"), F.col("lat_degree").alias("lat")).distinct()
    others = places.select(F.col("to").alias("stn"), F.col("lon").alias("r_lon"), F.col("lat").alias("r_lat"))
    near = pairs_within(places, others, km).filter(F.col("to") != F.col("stn")).groupBy("stn").agg(F.collect_set("to").alias("near"))
    sent = anomalies.join(broadcast_if_small(near), "stn").select("tm", "anomaly", "stn", F.explode(F.concat("near", F.array("stn"))).alias("to"))
    own = F.col("to") == F.col("stn")
    out = sent.groupBy(F.col("to").alias("stn"), "tm").agg(
        F.max(F.when(own, F.col("anomaly"))).alias("anomaly"), F.count(F.when(~own, 1)).cast("int").alias("neighbours"),
        F.avg(F.when(~own, F.col("anomaly"))).alias("neighbour_anomaly"))
    return out.filter("anomaly is not null and neighbours > 0").withColumn("departure", F.col("anomaly") - F.col("neighbour_anomaly"))


def listed_positions(reports: DataFrame) -> DataFrame:
    """The last usable position of each station in every successfully fetched station list.

    Short lines, ids that are no whole numbers and positions that are no numbers are ignored.
    """
    good = reports.filter((F.col("status_code") == 200) & F.col("body").isNotNull()).withColumn("network", F.upper(F.trim("network")))
    rows = parse_station_reports(good, keys=("report_id", "network", "fetched_at"), network=None)[0]
    typed = rows.select("report_id", "network", "fetched_at", "line_no", parse_int("STN_ID").cast("bigint").alias("stn_id"),
                        parse_double("LON_degee").alias("lon"), parse_double("LAT_degree").alias("lat")).dropna()
    return typed.groupBy("report_id", "network", "fetched_at", "stn_id").agg(F.max_by(F.struct("lon", "lat"), "line_no").alias("at"))


def station_relocations(reports: DataFrame) -> DataFrame:
    """Stations listed elsewhere than in the latest earlier list of their network that names them, with the distance moved.

    Lists that leave a station out are skipped over, so a station missing for a while is still compared.
    """
    earlier = Window.partitionBy("network", "stn_id").orderBy("fetched_at", "report_id")
    seen = listed_positions(reports).select("*", F.lag("at").over(earlier).alias("old"), F.lag("fetched_at").over(earlier).alias("previous_at"))
    return seen.filter("old is not null and old <> at").select(
        "report_id", "network", "stn_id", "previous_at", F.col("fetched_at").alias("seen_at"), F.col("old.lon").alias("old_lon"), F.col("old.lat").alias("old_lat"),
        F.col("at.lon").alias("new_lon"), F.col("at.lat").alias("new_lat"), great_circle_km("old.lon", "old.lat", "at.lon", "at.lat").alias("distance_km"))


def relocation_temperature_shift(reports: DataFrame, obs: DataFrame, stations: DataFrame, days: int = 365) -> DataFrame:
    """How far each move of a station shifted its temperature against its neighbours'.

    Compares the average departure (see ``neighbour_temperature_check``) of the ``days`` days up to the last list with the old position
    with that of the ``days`` days from the first list with the new one. Days without a departure are skipped.
    """
    moves = station_relocations(reports).select("report_id", "stn_id", "previous_at", "seen_at", "distance_km").checkpoint()
    spans = moves.select("report_id", "stn_id", F.to_date("previous_at").alias("left_on"), F.to_date("seen_at").alias("came_on"))
    departures = neighbour_temperature_check(obs, stations).select("stn", F.to_date("tm").alias("day"), "departure")
    old = F.col("day").between(F.date_sub("left_on", days - 1), F.col("left_on"))
    new = F.col("day").between(F.col("came_on"), F.date_add("came_on", days - 1))
    compared = departures.join(broadcast_if_small(spans), (F.col("stn") == F.col("stn_id")) & (old | new)).groupBy("report_id", "stn_id").agg(
        F.count_if(old).alias("days_before"), F.count_if(new).alias("days_after"),
        F.avg(F.when(old, F.col("departure"))).alias("before"), F.avg(F.when(new, F.col("departure"))).alias("after"))
    return moves.join(compared, ["report_id", "stn_id"], "left").select(
        *moves.columns, *(F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("days_before", "days_after")), "before", "after", (F.col("after") - F.col("before")).alias("shift"))


def basin_rainfall(obs: DataFrame, reports: DataFrame) -> DataFrame:
    """Daily mean rainfall of every river basin, each of its stations weighted equally.

    A station belongs to the basin that the automatic network's latest list with a line for it names.
    """
    lists = reports.filter((F.upper(F.trim("network")) == "AWS") & (F.col("status_code") == 200) & F.col("body").isNotNull())
    lines = parse_station_reports(lists, keys=("report_id", "fetched_at"), network=None)[0]
    basins = lines.groupBy(parse_int("STN_ID").cast("bigint").alias("stn")).agg(F.max_by("BASIN", F.struct("fetched_at", "report_id", "line_no")).alias("basin"))
    days = obs.filter("rn_d99 >= 0").groupBy("stn", "tm").agg(F.max("rn_d99").alias("rain"))
    return days.join(broadcast_if_small(basins.filter("stn is not null")), "stn").groupBy("basin", "tm").agg(F.avg("rain").alias("rain"), F.count(F.lit(1)).cast("int").alias("stations"))


_KM = """2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))"""
_DAYS = "SELECT stn, tm, avg(ta_avg) AS day_mean FROM surface_obs WHERE ta_avg > -99 GROUP BY 1, 2"

# DuckDB SQL stating the temperature grid, by comparing all stations with all grid points.
DAILY_TEMPERATURE_GRID_SQL = f"""
WITH a AS (SELECT x / 2.0 AS lon, y / 2.0 AS lat FROM range(249, 263) r(x), range(66, 78) s(y)),
b AS (SELECT stn_id, avg(lon) AS lon, avg(lat) AS lat FROM (
        SELECT DISTINCT stn_id, lon_degree AS lon, lat_degree AS lat FROM land_stations WHERE lon_degree IS NOT NULL AND lat_degree IS NOT NULL) GROUP BY 1),
w AS (SELECT a.lon, a.lat, stn_id, {_KM} AS km FROM a, b)
SELECT CAST(lon AS DOUBLE) AS lon, CAST(lat AS DOUBLE) AS lat, tm, sum(day_mean / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS ta, CAST(count(*) AS INTEGER) AS stations
FROM w JOIN ({_DAYS}) ON stn = stn_id WHERE km <= 100 GROUP BY ALL
"""

# DuckDB SQL stating the comparison with neighbours, by comparing all stations with each other.
NEIGHBOUR_TEMPERATURE_CHECK_SQL = f"""
WITH p AS (SELECT DISTINCT stn_id, CAST(lon_degree AS DOUBLE) AS lon, CAST(lat_degree AS DOUBLE) AS lat FROM land_stations),
n AS (SELECT DISTINCT a.stn_id AS stn, b.stn_id AS other FROM p a, p b WHERE a.stn_id <> b.stn_id AND {_KM} <= 100),
m AS (SELECT stn, tm, day_mean - avg(day_mean) OVER (PARTITION BY stn, month(tm)) AS anomaly FROM ({_DAYS}))
SELECT m.stn, m.tm, any_value(m.anomaly) AS anomaly, CAST(count(*) AS INTEGER) AS neighbours, avg(o.anomaly) AS neighbour_anomaly, any_value(m.anomaly) - avg(o.anomaly) AS departure
FROM m JOIN n ON n.stn = m.stn JOIN m o ON o.stn = n.other AND o.tm = m.tm GROUP BY 1, 2
"""
