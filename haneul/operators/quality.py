"""Data-quality checks on observations, station lists and fetch attempts."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from haneul.functions.periods import normalized_feed
from haneul.functions.values import is_coded
from haneul.schemas import SURFACE_MEASURES


def missing_value_profile(obs: DataFrame, measures=SURFACE_MEASURES) -> DataFrame:
    """Per numeric measure: rows, nulls, missing-value codes (<= -99) and usable values.

    One scan and one global aggregate compute every count; the result is then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in measures:
        aggs.append(F.count(F.when(F.col(m).isNull(), 1)).alias(f"{m}__nulls"))
        aggs.append(F.count(F.when(F.col(m) <= -99.0, 1)).alias(f"{m}__coded"))
    wide = obs.agg(*aggs)
    stacked = ", ".join(f"'{m}', `{m}__nulls`, `{m}__coded`" for m in measures)
    long = wide.select("rows", F.expr(f"stack({len(measures)}, {stacked}) AS (column, nulls, coded)"))
    return long.select("column", "rows", "nulls", "coded",
                       (F.col("rows") - F.col("nulls") - F.col("coded")).alias("usable"))


def orphan_station_ids(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Observation station ids missing from the station list, with rows and day range.

    Observations are aggregated per station first, so the anti-join sees one row per station.
    """
    per_station = obs.groupBy("stn").agg(
        F.count(F.lit(1)).alias("rows"), F.min("tm").alias("first_day"), F.max("tm").alias("last_day"))
    known = stations.select(F.col("stn_id").alias("stn")).distinct()
    return per_station.join(known, "stn", "left_anti").select(
        F.col("stn").cast("bigint").alias("stn"), "rows", "first_day", "last_day")


HEIGHTS = ("ht_m", "ht_pa_m", "ht_ta_m", "ht_wd_m", "ht_rn_m")


def station_list_issues(stations: DataFrame) -> DataFrame:
    """Problems of the land station list: one row per station row, problem and offending column.

    Ids listed more than once, codes of another form, names padded with white space and missing heights. A null code or name is no problem.
    """
    def issue(found, problem: str, detail):
        return F.when(found, F.struct(F.lit(problem).alias("problem"), detail.cast("string").alias("detail")))

    copies = F.count(F.lit(1)).over(Window.partitionBy("stn_id"))
    codes = {"fct_id": r"^11[A-Z][0-9]{5,}$", "law_id": r"^[0-9]{10}$"}
    issues = [issue(F.col("copies") > 1, "repeated_id", F.col("copies")),
              *[issue(~F.col(c).rlike(form), "shifted_codes", F.col(c)) for c, form in codes.items()],
              *[issue(F.col(c).rlike(r"^\s|\s$"), "padded_name", F.col(c)) for c in ("stn_en", "stn_ko")],
              *[issue(F.col(c).isNull(), "missing_height", F.lit(c)) for c in HEIGHTS]]
    found = stations.withColumn("copies", copies).select(F.col("stn_id").cast("bigint").alias("stn_id"), F.explode(F.array_compact(F.array(*issues))).alias("i"))
    return found.select("stn_id", "i.problem", "i.detail")


# Pairs of a lower and a higher value that a sound land observation never has the wrong way round.
ORDERED = (("ta_min", "ta_avg"), ("ta_avg", "ta_max"), ("ta_min", "ta_max"), ("hm_min", "hm_avg"), ("ps_min", "ps_avg"), ("ps_avg", "ps_max"), ("ps_min", "ps_max"))


def cleaned_observations(obs: DataFrame) -> DataFrame:
    """Distinct land observations with missing-value codes emptied, and ``contradictory``: whether a lowest, mean or highest value is out of order."""
    emptied = [F.when(is_coded(f.name), None).otherwise(F.col(f.name)).alias(f.name) if f.dataType == DoubleType() else F.col(f.name) for f in obs.schema]
    out_of_order = [F.coalesce(F.col(low) > F.col(high), F.lit(False)) for low, high in ORDERED]
    return obs.select(*emptied).distinct().withColumn("contradictory", reduce(operator.or_, out_of_order))


def station_completeness(obs: DataFrame) -> DataFrame:
    """Share of days in each year for which a station reported a valid daily mean."""
    days = obs.groupBy("stn", "tm").agg(
        F.max(F.when(F.col("ta_avg") > -99.0, 1).otherwise(0)).alias("_valid"))
    year = F.year("tm")
    out = days.groupBy(F.col("stn").cast("bigint").alias("stn"), year.alias("year")).agg(
        F.count(F.lit(1)).cast("int").alias("days_reported"),
        F.sum("_valid").cast("int").alias("days_valid"),
    )
    leap = ((F.col("year") % 4 == 0) & (F.col("year") % 100 != 0)) | (F.col("year") % 400 == 0)
    out = out.withColumn("days_in_year", F.when(leap, 366).otherwise(365).cast("int"))
    return out.withColumn("share", F.col("days_valid") / F.col("days_in_year"))


def station_gaps(obs: DataFrame) -> DataFrame:
    """Runs of missing days between consecutive reported days of each station."""
    days = obs.select("stn", "tm").distinct()
    w = Window.partitionBy("stn").orderBy("tm")
    nxt = days.withColumn("_next", F.lead("tm").over(w))
    gaps = nxt.filter(F.datediff("_next", "tm") > 1)
    return gaps.select(
        F.col("stn").cast("bigint").alias("stn"), F.date_add("tm", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"), (F.datediff("_next", "tm") - 1).cast("int").alias("gap_days"))


def surface_exact_duplicates(obs: DataFrame) -> DataFrame:
    """Station-days stored more than once: copies, and how many distinct versions among them."""
    versions = obs.groupBy(*obs.columns).agg(F.count(F.lit(1)).alias("_n"))
    out = versions.groupBy("stn", "tm").agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return out.filter(F.col("copies") > 1).select(
        F.col("stn").cast("bigint").alias("stn"), "tm", "copies", "versions")


def buoy_list_issues(buoys: DataFrame) -> DataFrame:
    """Buoy ids listed more than once or lacking an English name."""
    rows = buoys.groupBy("stn_id").agg(
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.max(F.coalesce(F.trim(F.col("stn_en")).rlike(r"^-*$"), F.lit(True))).alias("no_english"),
    )
    versions = buoys.groupBy(*buoys.columns).count().groupBy("stn_id").agg(
        F.count(F.lit(1)).cast("int").alias("versions"))
    positions = buoys.select("stn_id", "lon_degree", "lat_degree").distinct().groupBy("stn_id").agg(
        F.count(F.lit(1)).cast("int").alias("positions"))
    out = rows.join(versions, "stn_id").join(positions, "stn_id")
    return out.filter((F.col("rows") > 1) | F.col("no_english")).select(
        F.col("stn_id").cast("bigint").alias("stn_id"), "rows", "versions", "positions", "no_english")


def fetch_outcome(status, body):
    status = F.col(status) if isinstance(status, str) else status
    body = F.col(body) if isinstance(body, str) else body
    return (F.when((status == 200) & body.isNotNull(), "ok")
             .when(status == 200, "empty")
             .when(status.isNull(), "timeout")
             .otherwise(F.concat(F.lit("http_"), status.cast("string"))))


def fetch_error_counts(fetches: DataFrame) -> DataFrame:
    """Fetch attempts and distinct periods per feed and outcome."""
    return fetches.groupBy(normalized_feed("feed").alias("feed"),
                           fetch_outcome("status_code", "body").alias("outcome")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.countDistinct("run_id", "period").alias("periods"))


# --- DuckDB SQL stating the results above -----------------------------------------------------

ORPHAN_STATION_IDS_SQL = """
SELECT stn, count(*) AS rows, min(tm) AS first_day, max(tm) AS last_day FROM surface_obs
WHERE stn NOT IN (SELECT stn_id FROM land_stations WHERE stn_id IS NOT NULL) GROUP BY stn
"""

STATION_COMPLETENESS_SQL = """
WITH d AS (SELECT stn, tm, year(tm) AS y, max(CASE WHEN ta_avg > -99 THEN 1 ELSE 0 END) AS v
           FROM surface_obs GROUP BY 1, 2),
e AS (SELECT stn, y, CAST(count(*) AS INTEGER) AS days_reported, CAST(sum(v) AS INTEGER) AS days_valid,
             CASE WHEN (y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0 THEN 366 ELSE 365 END AS days_in_year
      FROM d GROUP BY 1, 2)
SELECT stn, CAST(y AS INTEGER) AS year, days_reported, days_valid, CAST(days_in_year AS INTEGER) AS days_in_year,
       days_valid / days_in_year AS share FROM e
"""

STATION_GAPS_SQL = """
WITH d AS (SELECT DISTINCT stn, tm FROM surface_obs),
n AS (SELECT stn, tm, lead(tm) OVER (PARTITION BY stn ORDER BY tm) AS nx FROM d)
SELECT stn, CAST(tm + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(nx - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(date_diff('day', tm, nx) - 1 AS INTEGER) AS gap_days
FROM n WHERE date_diff('day', tm, nx) > 1
"""

SURFACE_EXACT_DUPLICATES_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM surface_obs GROUP BY ALL)
SELECT stn, tm, sum(n) AS copies, count(*) AS versions FROM v GROUP BY 1, 2 HAVING sum(n) > 1
"""

FETCH_ERROR_COUNTS_SQL = """
SELECT lower(trim(feed)) AS feed,
       CASE WHEN status_code = 200 AND body IS NOT NULL THEN 'ok' WHEN status_code = 200 THEN 'empty'
            WHEN status_code IS NULL THEN 'timeout' ELSE 'http_' || CAST(status_code AS VARCHAR) END AS outcome,
       count(*) AS attempts, count(DISTINCT (run_id, period)) AS periods
FROM report_fetches GROUP BY 1, 2
"""

BUOY_LIST_ISSUES_SQL = """
WITH r AS (SELECT stn_id, CAST(count(*) AS INTEGER) AS rows,
                  bool_or(coalesce(regexp_full_match(trim(stn_en), '-*'), true)) AS no_english
           FROM buoy_stations GROUP BY 1),
v AS (SELECT stn_id, CAST(count(*) AS INTEGER) AS versions FROM (SELECT DISTINCT * FROM buoy_stations) GROUP BY 1),
p AS (SELECT stn_id, CAST(count(*) AS INTEGER) AS positions
      FROM (SELECT DISTINCT stn_id, lon_degree, lat_degree FROM buoy_stations) GROUP BY 1)
SELECT stn_id, rows, versions, positions, no_english FROM r JOIN v USING (stn_id) JOIN p USING (stn_id)
WHERE rows > 1 OR no_english
"""

# DuckDB SQL stating the missing-value profile over the table surface_obs.
MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS "column", count(*) AS rows, count(*) FILTER (WHERE {m} IS NULL) AS nulls,
       count(*) FILTER (WHERE {m} <= -99) AS coded,
       count(*) - count(*) FILTER (WHERE {m} IS NULL) - count(*) FILTER (WHERE {m} <= -99) AS usable
FROM surface_obs""" for m in SURFACE_MEASURES)

# DuckDB SQL stating the station list problems over the table land_stations.
STATION_LIST_ISSUES_SQL = """
WITH s AS (SELECT *, CAST(count(*) OVER (PARTITION BY stn_id) AS VARCHAR) AS copies FROM land_stations)
SELECT stn_id, 'repeated_id' AS problem, copies AS detail FROM s WHERE copies <> '1'
UNION ALL SELECT stn_id, 'shifted_codes', fct_id FROM s WHERE NOT regexp_full_match(fct_id, '11[A-Z][0-9]{5,}')
UNION ALL SELECT stn_id, 'shifted_codes', law_id FROM s WHERE NOT regexp_full_match(law_id, '[0-9]{10}')
UNION ALL SELECT stn_id, 'padded_name', name FROM (SELECT stn_id, unnest([stn_en, stn_ko]) AS name FROM s) WHERE regexp_matches(name, '^\\s|\\s$')
UNION ALL SELECT stn_id, 'missing_height', h[1] FROM (SELECT stn_id, unnest([('ht_m', ht_m), ('ht_pa_m', ht_pa_m), ('ht_ta_m', ht_ta_m), ('ht_wd_m', ht_wd_m), ('ht_rn_m', ht_rn_m)]) AS h FROM s)
          WHERE h[2] IS NULL
"""
