"""Marine observation summaries.

One mooring can report minute by minute and hold a large share of all rows, so nothing here
groups a station's whole history into one task: statistics are grouped aggregates (combined
map-side before the shuffle), and sequence work runs on (station, day) slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haneul.functions.geo import great_circle_km
from haneul.functions.values import usable_marine, within
from haneul.operators.geo import connected_components, with_cell, with_neighbour_cells
from haneul.schemas import MARINE_OBS_COLUMNS

MARINE_MEASURES = ["wh_m", "wd_deg", "ws_m_s", "ws_gst", "tw_c", "ta_c", "pa_hpa", "hm_percent"]

# Physically possible ranges (inclusive) of marine measures.
PLAUSIBLE_RANGES = {
    "wd_deg": (0.0, 360.0), "tw_c": (-3.0, 40.0), "ta_c": (-40.0, 45.0), "pa_hpa": (850.0, 1100.0),
    "hm_percent": (0.0, 100.0), "wh_m": (0.0, 25.0), "ws_m_s": (0.0, 75.0), "ws_gst": (0.0, 75.0),
}


def distinct_rows(marine: DataFrame) -> DataFrame:
    """Rows reduced to one per distinct combination of all columns."""
    return marine.dropDuplicates()


def marine_daily_means(marine: DataFrame) -> DataFrame:
    """Daily mean sea state per station, after repeated deliveries are reduced to one row."""
    rows = distinct_rows(marine)
    measures = ["wh_m", "ws_m_s", "tw_c", "ta_c", "pa_hpa", "hm_percent"]
    return rows.groupBy(F.col("stn_id").cast("bigint").alias("stn_id"), F.to_date("tm_kst").alias("day")).agg(
        F.count(F.lit(1)).alias("obs"), *[F.avg(usable_marine(m)).alias(m) for m in measures],
    )


def wind_rose(marine: DataFrame) -> DataFrame:
    """Counts by 16 direction sectors and five speed classes per station, with shares."""
    ok = marine.filter(F.col("wd_deg").between(0, 360) & F.col("ws_m_s").between(0, 75))
    sector = F.floor(F.pmod(F.col("wd_deg") + 11.25, F.lit(360.0)) / 22.5).cast("int")
    ws = F.col("ws_m_s")
    speed = (F.when(ws < 2, 0).when(ws < 5, 1).when(ws < 10, 2).when(ws < 15, 3).otherwise(4)).cast("int")
    counts = ok.groupBy(F.col("stn_id").cast("bigint").alias("stn_id"), sector.alias("sector"),
                        speed.alias("speed_class")).agg(F.count(F.lit(1)).alias("obs"))
    # At most 80 rows per station, so a per-station window is cheap here.
    total = F.sum("obs").over(Window.partitionBy("stn_id"))
    return counts.withColumn("share", F.col("obs") / total)


def sea_air_temperature_gap(marine: DataFrame) -> DataFrame:
    """Monthly mean of sea-surface minus air temperature per station (plausible pairs only)."""
    ok = marine.filter(F.col("tw_c").between(-3, 40) & F.col("ta_c").between(-40, 45))
    return ok.groupBy(F.col("stn_id").cast("bigint").alias("stn_id"), F.year("tm_kst").alias("year"),
                      F.month("tm_kst").alias("month")).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(F.col("tw_c") - F.col("ta_c")).alias("mean_gap"))


def daily_reporting_stations(marine: DataFrame) -> DataFrame:
    """Exact distinct stations, rows and distinct rows per day.

    Rows are first grouped by all columns (one shuffle); the day totals then come from that
    reduced table, so the distinct-row count costs no second pass over the raw rows.
    """
    per_row = marine.groupBy(*MARINE_OBS_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(F.to_date("tm_kst").alias("day")).agg(
        F.countDistinct("stn_id").alias("stations"),
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def approx_distinct_stations_per_day(marine: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct stations per day from mergeable HyperLogLog sketches.

    A sketch holds a fixed 2^k registers whatever the row count, and small sets are held
    exactly, so small days are counted exactly and large ones within about 1%.
    """
    return marine.groupBy(F.to_date("tm_kst").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("stn_id", lg_config_k)).alias("stations_est"),
        F.count(F.lit(1)).alias("rows"),
    )


def late_marine_rows(marine: DataFrame, late_minutes: int = 1440) -> DataFrame:
    """How late rows arrive after observation, per station."""
    lag = F.floor(F.timestamp_diff("SECOND", F.col("tm_kst"), F.col("received_at")) / 60).cast("bigint")
    return marine.groupBy(F.col("stn_id").cast("bigint").alias("stn_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag > late_minutes, 1)).alias("late_rows"),
        F.max(lag).alias("max_lag_minutes"),
        F.count(F.when(F.minute("tm_kst") != 0, 1)).alias("early_stamped"),
    )


def implausible_marine_values(marine: DataFrame) -> DataFrame:
    """One row per observation and broken range rule; -99 codes and nulls are never flagged."""
    pairs = ", ".join(f"'{m}', {m}" for m in PLAUSIBLE_RANGES)
    long = marine.select(
        F.col("stn_id").cast("bigint").alias("stn_id"), "tm_kst", "received_at",
        F.expr(f"stack({len(PLAUSIBLE_RANGES)}, {pairs}) AS (measure, value)"),
    )
    broken = None
    for m, (lo, hi) in PLAUSIBLE_RANGES.items():
        rule = (F.col("measure") == m) & ~F.col("value").between(lo, hi)
        broken = rule if broken is None else broken | rule
    return long.filter(F.col("value").isNotNull() & (F.col("value") != -99.0) & broken)


def latest_row_per_key(df: DataFrame, keys, order_cols) -> DataFrame:
    """For each key, the row that is greatest by ``order_cols`` then by every other column left
    to right (nulls lowest). A grouped ``max_by`` over a struct: partial aggregation keeps one
    candidate per key per partition, so even a very hot key never gathers its rows in one task."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in rest if c not in order_cols])
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in rest]), ordering).alias("_best"))
    return best.select(*keys, "_best.*").select(*df.columns)


def marine_upsert(marine: DataFrame) -> DataFrame:
    """One current row per (station, minute): the latest received version wins."""
    return latest_row_per_key(marine, ["stn_id", "tm_kst"], ["received_at"])


def latest_marine_state(marine: DataFrame) -> DataFrame:
    """The latest reading of every station: greatest observation minute, then latest arrival."""
    return latest_row_per_key(marine, ["stn_id"], ["tm_kst", "received_at"])


# --- DuckDB SQL stating the results above over the table marine_obs -------------------------

MARINE_DAILY_MEANS_SQL = """
WITH d AS (SELECT DISTINCT * FROM marine_obs)
SELECT stn_id, CAST(tm_kst AS DATE) AS day, count(*) AS obs,
       avg(CASE WHEN wh_m <> -99 THEN wh_m END) AS wh_m, avg(CASE WHEN ws_m_s <> -99 THEN ws_m_s END) AS ws_m_s,
       avg(CASE WHEN tw_c <> -99 THEN tw_c END) AS tw_c, avg(CASE WHEN ta_c <> -99 THEN ta_c END) AS ta_c,
       avg(CASE WHEN pa_hpa <> -99 THEN pa_hpa END) AS pa_hpa,
       avg(CASE WHEN hm_percent <> -99 THEN hm_percent END) AS hm_percent
FROM d GROUP BY 1, 2
"""

WIND_ROSE_SQL = """
WITH k AS (SELECT stn_id, CAST(floor(((wd_deg + 11.25) % 360) / 22.5) AS INTEGER) AS sector,
                  CAST(CASE WHEN ws_m_s < 2 THEN 0 WHEN ws_m_s < 5 THEN 1 WHEN ws_m_s < 10 THEN 2
                            WHEN ws_m_s < 15 THEN 3 ELSE 4 END AS INTEGER) AS speed_class
           FROM marine_obs WHERE wd_deg BETWEEN 0 AND 360 AND ws_m_s BETWEEN 0 AND 75),
c AS (SELECT stn_id, sector, speed_class, count(*) AS obs FROM k GROUP BY 1, 2, 3)
SELECT *, obs / sum(obs) OVER (PARTITION BY stn_id) AS share FROM c
"""

SEA_AIR_TEMPERATURE_GAP_SQL = """
SELECT stn_id, CAST(year(tm_kst) AS INTEGER) AS year, CAST(month(tm_kst) AS INTEGER) AS month,
       count(*) AS pairs, avg(tw_c - ta_c) AS mean_gap
FROM marine_obs WHERE tw_c BETWEEN -3 AND 40 AND ta_c BETWEEN -40 AND 45 GROUP BY 1, 2, 3
"""

DAILY_REPORTING_STATIONS_SQL = """
SELECT a.day, a.stations, a.rows, b.distinct_rows FROM
  (SELECT CAST(tm_kst AS DATE) AS day, count(DISTINCT stn_id) AS stations, count(*) AS rows FROM marine_obs GROUP BY 1) a
  JOIN (SELECT CAST(tm_kst AS DATE) AS day, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM marine_obs) GROUP BY 1) b
  USING (day)
"""

LATE_MARINE_ROWS_SQL = """
WITH l AS (SELECT stn_id, tm_kst, CAST(floor(epoch(received_at - tm_kst) / 60) AS BIGINT) AS lag FROM marine_obs)
SELECT stn_id, count(*) AS rows, count(*) FILTER (WHERE lag > 1440) AS late_rows, max(lag) AS max_lag_minutes,
       count(*) FILTER (WHERE minute(tm_kst) <> 0) AS early_stamped
FROM l GROUP BY stn_id
"""

IMPLAUSIBLE_MARINE_VALUES_SQL = """
WITH u AS (UNPIVOT (SELECT stn_id, tm_kst, received_at, wd_deg, tw_c, ta_c, pa_hpa, hm_percent, wh_m, ws_m_s, ws_gst
                    FROM marine_obs)
           ON wd_deg, tw_c, ta_c, pa_hpa, hm_percent, wh_m, ws_m_s, ws_gst INTO NAME measure VALUE value)
SELECT stn_id, tm_kst, received_at, measure, value FROM u
WHERE value IS NOT NULL AND value <> -99 AND (
   (measure = 'wd_deg' AND value NOT BETWEEN 0 AND 360) OR (measure = 'tw_c' AND value NOT BETWEEN -3 AND 40)
OR (measure = 'ta_c' AND value NOT BETWEEN -40 AND 45) OR (measure = 'pa_hpa' AND value NOT BETWEEN 850 AND 1100)
OR (measure = 'hm_percent' AND value NOT BETWEEN 0 AND 100) OR (measure = 'wh_m' AND value NOT BETWEEN 0 AND 25)
OR (measure IN ('ws_m_s', 'ws_gst') AND value NOT BETWEEN 0 AND 75))
"""

MARINE_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY stn_id, tm_kst ORDER BY received_at DESC,
        stn_ko DESC NULLS LAST, lon_deg DESC NULLS LAST, lat_deg DESC NULLS LAST, wh_m DESC NULLS LAST,
        wd_deg DESC NULLS LAST, ws_m_s DESC NULLS LAST, ws_gst DESC NULLS LAST, tw_c DESC NULLS LAST,
        ta_c DESC NULLS LAST, pa_hpa DESC NULLS LAST, hm_percent DESC NULLS LAST, tp DESC NULLS LAST) AS rn
  FROM marine_obs) WHERE rn = 1
"""

LATEST_MARINE_STATE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY stn_id ORDER BY tm_kst DESC, received_at DESC,
        stn_ko DESC NULLS LAST, lon_deg DESC NULLS LAST, lat_deg DESC NULLS LAST, wh_m DESC NULLS LAST,
        wd_deg DESC NULLS LAST, ws_m_s DESC NULLS LAST, ws_gst DESC NULLS LAST, tw_c DESC NULLS LAST,
        ta_c DESC NULLS LAST, pa_hpa DESC NULLS LAST, hm_percent DESC NULLS LAST, tp DESC NULLS LAST) AS rn
  FROM marine_obs) WHERE rn = 1
"""


def marine_monthly_climatology(marine: DataFrame) -> DataFrame:
    """Long-term monthly means per buoy over all years: plausible sea and air temperature and
    wave height, after repeated deliveries are reduced to one row."""
    rows = distinct_rows(marine)
    return rows.groupBy(F.col("stn_id").cast("bigint").alias("stn_id"), F.month("tm_kst").alias("month")).agg(
        F.count(F.lit(1)).alias("obs"),
        F.avg(within("tw_c", -3.0, 40.0)).alias("tw_mean"),
        F.avg(within("ta_c", -40.0, 45.0)).alias("ta_mean"),
        F.avg(within("wh_m", 0.0, 25.0)).alias("wh_mean"),
    )


MARINE_MONTHLY_CLIMATOLOGY_SQL = """
SELECT stn_id, CAST(month(tm_kst) AS INTEGER) AS month, count(*) AS obs,
       avg(CASE WHEN tw_c BETWEEN -3 AND 40 THEN tw_c END) AS tw_mean,
       avg(CASE WHEN ta_c BETWEEN -40 AND 45 THEN ta_c END) AS ta_mean,
       avg(CASE WHEN wh_m BETWEEN 0 AND 25 THEN wh_m END) AS wh_mean
FROM (SELECT DISTINCT * FROM marine_obs) GROUP BY 1, 2
"""

def rough_sea_episodes(marine: DataFrame, calm: str = "6 hours") -> DataFrame:
    """Episodes of strong wind (14 m/s or more) or high waves (3 m or more) at each station, ended by more than ``calm`` without either.

    Repeated readings of a minute count once. Readings are first combined per minute, so that a station reporting all the time moves little data.
    """
    wind, wave = within("ws_m_s", 0, 75), within("wh_m", 0, 25)
    minutes = marine.filter(F.col("ws_m_s").between(14, 75) | F.col("wh_m").between(3, 25)) \
        .groupBy("stn_id", "tm_kst").agg(F.max(wind).alias("wind"), F.max(wave).alias("wave"))
    sessions = minutes.groupBy("stn_id", F.session_window("tm_kst", f"{calm} 1 microsecond")).agg(
        F.min("tm_kst").alias("start_at"), F.max("tm_kst").alias("end_at"), F.count(F.lit(1)).alias("readings"), F.max("wind").alias("max_wind"), F.max("wave").alias("max_wave"))
    return sessions.drop("session_window")


# DuckDB SQL stating the episodes of rough sea over the table marine_obs.
ROUGH_SEA_EPISODES_SQL = """
WITH r AS (SELECT stn_id, tm_kst, max(CASE WHEN ws_m_s BETWEEN 0 AND 75 THEN ws_m_s END) AS wind, max(CASE WHEN wh_m BETWEEN 0 AND 25 THEN wh_m END) AS wave
           FROM marine_obs WHERE ws_m_s BETWEEN 14 AND 75 OR wh_m BETWEEN 3 AND 25 GROUP BY 1, 2),
b AS (SELECT *, coalesce(tm_kst - lag(tm_kst) OVER w > INTERVAL 6 HOUR, true) AS begins FROM r WINDOW w AS (PARTITION BY stn_id ORDER BY tm_kst)),
e AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY stn_id ORDER BY tm_kst) AS episode FROM b)
SELECT stn_id, min(tm_kst) AS start_at, max(tm_kst) AS end_at, count(*) AS readings, max(wind) AS max_wind, max(wave) AS max_wave FROM e GROUP BY stn_id, episode
"""


def regional_storms(marine: DataFrame, km: float = 100.0, calm_hours: int = 6) -> DataFrame:
    """Rough-sea episodes of nearby stations joined into storms, with duration, stations and greatest wind and waves.

    Episodes of two stations belong together if at most ``calm_hours`` lie between them and some place of one is at most ``km`` from one of
    the other, directly or through further episodes. Only episodes in neighbouring cells on a common day are compared.
    """
    episodes = rough_sea_episodes(marine, f"{calm_hours} hours").checkpoint()
    rough = marine.filter((F.col("ws_m_s").between(14, 75) | F.col("wh_m").between(3, 25)) & F.col("lon_deg").isNotNull() & F.col("lat_deg").isNotNull())
    at = rough.select(F.col("stn_id").alias("stn"), F.to_date("tm_kst").alias("day"), "tm_kst", F.col("lon_deg").alias("lon"), F.col("lat_deg").alias("lat")).distinct()
    by_day = episodes.select("stn_id", "start_at", "end_at", F.explode(F.sequence(F.to_date("start_at"), F.to_date("end_at"))).alias("on"))
    places = by_day.join(at, (F.col("stn_id") == F.col("stn")) & (F.col("on") == F.col("day")) & F.col("tm_kst").between(F.col("start_at"), F.col("end_at"))) \
        .select("stn_id", "start_at", "end_at", "lon", "lat").distinct()
    calm = F.make_dt_interval(hours=F.lit(calm_hours))
    cells = places.withColumn("day", F.explode(F.sequence(F.to_date("start_at"), F.to_date(F.col("end_at") + calm)))).checkpoint()
    left = with_neighbour_cells(cells, "lon", "lat", km)
    right = with_cell(cells, "lon", "lat", km).select("day", "cx", "cy", "cz", *(F.col(c).alias(f"r_{c}") for c in places.columns))
    # Both episodes of a pair find each other; the later one's find is enough.
    linked = left.join(right, ["day", "cx", "cy", "cz"]).filter(
        (F.col("stn_id") != F.col("r_stn_id")) & (F.struct("start_at", "stn_id") > F.struct("r_start_at", "r_stn_id")) & (F.col("r_start_at") <= F.col("end_at") + calm) & (F.col("start_at") <= F.col("r_end_at") + calm)
        & (great_circle_km("lon", "lat", "r_lon", "r_lat") <= km))
    links = linked.select(F.struct("start_at", "stn_id").alias("src"), F.struct(F.col("r_start_at").alias("start_at"), F.col("r_stn_id").alias("stn_id")).alias("dst")).distinct().checkpoint()
    storms = connected_components(links.select(F.col("src").alias("node")).union(links.select("dst")).distinct(), links)
    return episodes.join(storms, F.struct("start_at", "stn_id") == F.col("node")).groupBy("label").agg(
        F.max("end_at").alias("end_at"), F.count_distinct("stn_id").alias("stations"), F.count(F.lit(1)).alias("episodes"), F.max("max_wind").alias("max_wind"), F.max("max_wave").alias("max_wave")) \
        .select("label.start_at", F.col("label.stn_id").alias("first_stn"), "end_at", "stations", "episodes", "max_wind", "max_wave")


# DuckDB SQL stating the storms, by comparing all episodes with each other.
REGIONAL_STORMS_SQL = f"""
WITH RECURSIVE e AS MATERIALIZED ({ROUGH_SEA_EPISODES_SQL}),
p AS MATERIALIZED (SELECT DISTINCT e.stn_id, start_at, end_at, lon_deg AS lon, lat_deg AS lat FROM e JOIN marine_obs o ON o.stn_id = e.stn_id AND tm_kst BETWEEN start_at AND end_at
      WHERE (ws_m_s BETWEEN 14 AND 75 OR wh_m BETWEEN 3 AND 25) AND lon_deg IS NOT NULL AND lat_deg IS NOT NULL),
l AS MATERIALIZED (SELECT DISTINCT a.stn_id AS s, a.start_at AS t, b.stn_id AS s2, b.start_at AS t2 FROM p a JOIN p b ON a.stn_id <> b.stn_id
      AND b.start_at <= a.end_at + INTERVAL 6 HOUR AND a.start_at <= b.end_at + INTERVAL 6 HOUR
      WHERE 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 100),
r AS (SELECT s, t, s AS s0, t AS t0 FROM l UNION SELECT l.s2, l.t2, s0, t0 FROM r JOIN l USING (s, t)),
g AS (SELECT s, t, min((t0, s0)) AS storm FROM r GROUP BY 1, 2)
SELECT min(start_at) AS start_at, arg_min(stn_id, (start_at, stn_id)) AS first_stn, max(end_at) AS end_at, count(DISTINCT stn_id) AS stations, count(*) AS episodes,
       max(max_wind) AS max_wind, max(max_wave) AS max_wave FROM e JOIN g ON s = stn_id AND t = start_at GROUP BY storm
"""
