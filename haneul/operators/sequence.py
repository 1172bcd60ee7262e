"""Ordered work per key that splits hot keys into time buckets.

A station that reports every minute can hold a large share of all rows, so a window over a
station's whole history would put them in one task. Here windows run per (key, bucket), for
instance per station-day, and the rows at bucket edges are stitched through a small per-bucket
summary (one row per key and bucket) whose own windows run per key over buckets only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(df: DataFrame, key: str, bucket: Column, order, prev_cols, next_cols) -> DataFrame:
    """Add ``prev_<c>`` (the previous row's value, in ``order`` within ``key``) for each c in
    ``prev_cols`` and ``next_<c>`` for each c in ``next_cols``, across bucket boundaries."""
    order = list(order)
    d = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    part = Window.partitionBy(key, "_bucket")
    d = d.select(
        "*",
        *[F.lag(c).over(w).alias(f"_p_{c}") for c in prev_cols],
        *[F.lead(c).over(w).alias(f"_n_{c}") for c in next_cols],
        F.row_number().over(w).alias("_rn"), F.count(F.lit(1)).over(part).alias("_cnt"),
    )
    ordering = F.struct(*[F.col(c) for c in order])
    summary = df.withColumn("_bucket", bucket).groupBy(key, "_bucket").agg(
        F.min_by(F.struct(*[F.col(c) for c in next_cols]), ordering).alias("_first"),
        F.max_by(F.struct(*[F.col(c) for c in prev_cols]), ordering).alias("_last"),
    )
    wb = Window.partitionBy(key).orderBy("_bucket")
    edges = summary.select(key, "_bucket", F.lag("_last").over(wb).alias("_prev_last"),
                           F.lead("_first").over(wb).alias("_next_first"))
    j = d.join(edges, [key, "_bucket"])
    out = j.select(
        *df.columns,
        *[F.when(F.col("_rn") == 1, F.col(f"_prev_last.{c}")).otherwise(F.col(f"_p_{c}")).alias(f"prev_{c}")
          for c in prev_cols],
        *[F.when(F.col("_rn") == F.col("_cnt"), F.col(f"_next_first.{c}")).otherwise(F.col(f"_n_{c}")).alias(f"next_{c}")
          for c in next_cols],
        "_bucket",
    )
    return out


def running_count(df: DataFrame, key: str, order, flag: str, out: str = "run_id") -> DataFrame:
    """Number of rows with ``flag`` true at or before each row within ``key`` (in ``order``),
    computed per bucket (``_bucket`` column) plus the totals of the key's earlier buckets."""
    order = list(order)
    w = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("_local", F.sum(F.col(flag).cast("long")).over(w))
    totals = df.groupBy(key, "_bucket").agg(F.sum(F.col(flag).cast("long")).alias("_tot"))
    wb = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_bucket", F.coalesce(F.sum("_tot").over(wb), F.lit(0)).alias("_offset"))
    return local.join(offsets, [key, "_bucket"]).withColumn(out, F.col("_offset") + F.col("_local")) \
        .drop("_local", "_offset")


def station_versions(marine: DataFrame) -> DataFrame:
    """Slowly changing history of each station's name and position as reported.

    Rows are ordered by observation minute, arrival, then name and position; a version is a
    maximal run of rows with the same (stn_ko, lon_deg, lat_deg). Windows run per station-day.
    """
    attrs = ["stn_ko", "lon_deg", "lat_deg"]
    order = ["tm_kst", "received_at", *attrs]
    # Exact repeats have no order among themselves, so they count as one row with a number of copies.
    rows = marine.groupBy("stn_id", *order).agg(F.count(F.lit(1)).alias("_copies"))
    n = with_neighbours(rows, "stn_id", F.to_date("tm_kst"), order, attrs, ["tm_kst"])
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(a).eqNullSafe(F.col(f"prev_{a}"))
    # A row starts a version when its attributes differ from the previous row's; the first row
    # of a station has no previous row, so it starts one too (unless all its attributes are null,
    # in which case it still forms a group of its own, numbered 0).
    numbered = running_count(n.withColumn("_change", ~same), "stn_id", order, "_change", "_version")
    ordering = F.struct(*[F.col(c) for c in order])
    versions = numbered.groupBy("stn_id", "_version").agg(
        F.min_by(F.struct(*attrs, F.col("tm_kst").alias("valid_from")), ordering).alias("_f"),
        F.max_by(F.col("next_tm_kst"), ordering).alias("valid_to"),
        F.sum("_copies").alias("rows"),
    )
    return versions.select(F.col("stn_id").cast("bigint").alias("stn_id"), "_f.stn_ko", "_f.lon_deg", "_f.lat_deg",
                           "_f.valid_from", "valid_to", "rows")


def sea_temperature_jumps(marine: DataFrame, max_gap_hours: int = 3, min_jump: float = 5.0) -> DataFrame:
    """Consecutive plausible sea-temperature readings of a station at most ``max_gap_hours``
    apart whose values differ by more than ``min_jump``.

    Readings are reduced to one per (station, minute) (the greatest value). Windows run per
    station-day; readings in the last ``max_gap_hours`` of a day are copied into the next day as
    context, which is all a first reading of a day can pair with.
    """
    readings = marine.filter(F.col("tw_c").between(-3, 40)).groupBy("stn_id", "tm_kst") \
        .agg(F.max("tw_c").alias("tw_c"))
    own = readings.withColumn("_day", F.to_date("tm_kst")).withColumn("_context", F.lit(False))
    late = readings.filter(F.hour("tm_kst") >= 24 - max_gap_hours) \
        .withColumn("_day", F.date_add(F.to_date("tm_kst"), 1)).withColumn("_context", F.lit(True))
    both = own.unionByName(late)
    w = Window.partitionBy("stn_id", "_day").orderBy("tm_kst")
    paired = both.select("stn_id", "tm_kst", "tw_c", "_context",
                         F.lag("tm_kst").over(w).alias("prev_tm"), F.lag("tw_c").over(w).alias("prev_tw"))
    gap_ok = F.col("prev_tm") >= F.col("tm_kst") - F.expr(f"INTERVAL {max_gap_hours} HOURS")
    hits = paired.filter(~F.col("_context") & F.col("prev_tm").isNotNull() & gap_ok
                         & (F.abs(F.col("tw_c") - F.col("prev_tw")) > min_jump))
    return hits.select(F.col("stn_id").cast("bigint").alias("stn_id"), "prev_tm", "tm_kst", "prev_tw", "tw_c",
                       (F.col("tw_c") - F.col("prev_tw")).alias("jump"))


# DuckDB SQL stating the jump alerts over the table marine_obs.
SEA_TEMPERATURE_JUMPS_SQL = """
WITH r AS (SELECT stn_id, tm_kst, max(tw_c) AS tw_c FROM marine_obs WHERE tw_c BETWEEN -3 AND 40 GROUP BY 1, 2),
p AS (SELECT stn_id, tm_kst, tw_c, lag(tm_kst) OVER w AS prev_tm, lag(tw_c) OVER w AS prev_tw
      FROM r WINDOW w AS (PARTITION BY stn_id ORDER BY tm_kst))
SELECT stn_id, prev_tm, tm_kst, prev_tw, tw_c, tw_c - prev_tw AS jump FROM p
WHERE prev_tm IS NOT NULL AND tm_kst - prev_tm <= INTERVAL 3 HOUR AND abs(tw_c - prev_tw) > 5
"""

# DuckDB SQL stating the station history over the table marine_obs.
MARINE_STATION_HISTORY_SQL = """
WITH o AS (SELECT stn_id, tm_kst, received_at, stn_ko, lon_deg, lat_deg,
                  row_number() OVER (PARTITION BY stn_id ORDER BY tm_kst, received_at, stn_ko NULLS FIRST, lon_deg NULLS FIRST, lat_deg NULLS FIRST) AS rn
           FROM marine_obs),
f AS (SELECT *, CASE WHEN lag(rn) OVER w IS NULL THEN 1
                     WHEN (stn_ko IS NOT DISTINCT FROM lag(stn_ko) OVER w) AND (lon_deg IS NOT DISTINCT FROM lag(lon_deg) OVER w)
                          AND (lat_deg IS NOT DISTINCT FROM lag(lat_deg) OVER w) THEN 0 ELSE 1 END AS chg
      FROM o WINDOW w AS (PARTITION BY stn_id ORDER BY rn)),
v AS (SELECT *, sum(chg) OVER (PARTITION BY stn_id ORDER BY rn) AS ver FROM f),
g AS (SELECT stn_id, ver, arg_min(stn_ko, rn) AS stn_ko, arg_min(lon_deg, rn) AS lon_deg, arg_min(lat_deg, rn) AS lat_deg,
             min(tm_kst) AS valid_from, count(*) AS rows FROM v GROUP BY 1, 2)
SELECT stn_id, stn_ko, lon_deg, lat_deg, valid_from, lead(valid_from) OVER (PARTITION BY stn_id ORDER BY ver) AS valid_to, rows
FROM g
"""
