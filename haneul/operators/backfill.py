"""Backfill planning: request calendars, request addresses, and where each run must resume.

A backfill run names a feed and an inclusive range typed by a person. Land and station feeds
request one period per day; the marine feed requests one snapshot per day at the start's time
of day. A run is accepted up to (not including) its first period that never succeeded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haneul.functions.periods import (
    day_key,
    minute_key,
    normalized_feed,
    parse_day_bound,
    parse_minute_bound,
)
from haneul.sources.deliveries import csv_lines

# Address of the report service; the access key is added at fetch time and never stored.
DEFAULT_BASE_URL = "https://obs-api.example.net/typ01/"

# Report endpoint of each feed.
ENDPOINTS = {"surface": "sfc_daily.php", "marine": "sea_obs.php", "station": "stn_info.php"}

DAILY_FEEDS = ("surface", "station")
SNAPSHOT_FEEDS = ("marine",)


def daily_calendar(runs: DataFrame) -> DataFrame:
    """One row per day of each land or station run, both ends included: run_id, period
    (yyyyMMdd), seq (1 for the start day). Unreadable or reversed ranges give no rows."""
    r = runs.filter(normalized_feed("feed").isin(*DAILY_FEEDS)).select(
        "run_id", parse_day_bound("start_text").alias("s"), parse_day_bound("end_text").alias("e"))
    r = r.filter(F.col("s") <= F.col("e"))
    days = r.select("run_id", F.posexplode(F.sequence("s", "e", F.expr("INTERVAL 1 DAY"))).alias("k", "d"))
    return days.select("run_id", day_key("d").alias("period"), (F.col("k") + 1).cast("int").alias("seq"))


def snapshot_calendar(runs: DataFrame) -> DataFrame:
    """One marine snapshot per day at the start's hour and minute while not after the end:
    run_id, period (yyyyMMddHHmm), seq."""
    r = runs.filter(normalized_feed("feed").isin(*SNAPSHOT_FEEDS)).select(
        "run_id", parse_minute_bound("start_text").alias("s"), parse_minute_bound("end_text").alias("e"))
    r = r.filter(F.col("s") <= F.col("e"))
    snaps = r.select("run_id", F.posexplode(F.sequence("s", "e", F.expr("INTERVAL 1 DAY"))).alias("k", "t"))
    return snaps.select("run_id", minute_key("t").alias("period"), (F.col("k") + 1).cast("int").alias("seq"))


def request_calendar(runs: DataFrame) -> DataFrame:
    """Both calendars together, with each run's normalised feed."""
    feeds = runs.select("run_id", normalized_feed("feed").alias("feed"))
    cal = daily_calendar(runs).unionByName(snapshot_calendar(runs))
    return cal.join(feeds, "run_id")


def request_url(feed: Column, period: Column, stn_filter: Column, network: Column,
                base_url: str = DEFAULT_BASE_URL) -> Column:
    """Request address of one period. Parts left out are skipped by ``concat_ws``."""
    endpoint = F.lit(None).cast("string")
    for name, ep in ENDPOINTS.items():
        endpoint = F.when(feed == name, F.lit(ep)).otherwise(endpoint)
    parts = F.concat_ws(
        "&",
        F.when(feed != "station", F.concat(F.lit("tm="), period)),
        F.when(stn_filter.isNotNull() & (stn_filter != ""), F.concat(F.lit("stn="), stn_filter)),
        F.when(feed == "station", F.concat(F.lit("inf="), F.coalesce(network, F.lit("SFC")))),
        F.lit("disp=1"), F.lit("help=1"),
    )
    return F.concat(F.lit(base_url), endpoint, F.lit("?"), parts)


def request_urls(runs: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The address of every planned period of every run (no access key)."""
    cal = request_calendar(runs).join(runs.select("run_id", "stn_filter", "network"), "run_id")
    return cal.select("run_id", "period", request_url(
        F.col("feed"), F.col("period"), F.col("stn_filter"), F.col("network"), base_url).alias("url"))


def successful_periods(fetches: DataFrame) -> DataFrame:
    """(run_id, period) pairs with at least one attempt that returned 200 and a body."""
    ok = (F.col("status_code") == 200) & F.col("body").isNotNull()
    return fetches.filter(ok).select("run_id", "period").distinct()


def accepted_calendar(runs: DataFrame, fetches: DataFrame) -> DataFrame:
    """Calendar rows with ``ok`` (the period succeeded) and ``accepted`` (it comes before the
    run's first period that did not succeed)."""
    cal = request_calendar(runs)
    done = successful_periods(fetches).withColumn("ok", F.lit(True))
    marked = cal.join(done, ["run_id", "period"], "left").withColumn("ok", F.coalesce("ok", F.lit(False)))
    first_fail = marked.groupBy("run_id").agg(F.min(F.when(~F.col("ok"), F.col("seq"))).alias("first_fail"))
    out = marked.join(first_fail, "run_id")
    return out.withColumn("accepted", F.col("first_fail").isNull() | (F.col("seq") < F.col("first_fail")))


def resume_backfill(runs: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per run: planned periods, accepted periods and the period a restart resumes from."""
    marked = accepted_calendar(runs, fetches)
    per_run = marked.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("periods"),
        F.count(F.when(F.col("accepted"), 1)).cast("int").alias("accepted"),
        F.min_by("period", F.when(~F.col("ok"), F.col("seq"))).alias("resume_period"),
    )
    base = runs.select("run_id", normalized_feed("feed").alias("feed"))
    return base.join(per_run, "run_id", "left").select(
        "run_id", "feed", F.coalesce("periods", F.lit(0)).cast("int").alias("periods"),
        F.coalesce("accepted", F.lit(0)).cast("int").alias("accepted"), "resume_period")


def chosen_attempts(fetches: DataFrame, keys=("run_id", "period")) -> DataFrame:
    """Per key, the successful attempt with the latest request time, then the largest id: its keys, requested_at and fetch_id.

    Report bodies take no part; ``with_bodies`` adds them to the attempts that remain in the end.
    """
    ok = fetches.filter((F.col("status_code") == 200) & F.col("body").isNotNull())
    return ok.groupBy(*keys).agg(F.max(F.struct("requested_at", "fetch_id")).alias("_a")).select(*keys, "_a.*")


def with_bodies(attempts: DataFrame, fetches: DataFrame) -> DataFrame:
    """``attempts`` with the body of each."""
    return attempts.join(fetches.select("fetch_id", "body"), "fetch_id")


def accepted_attempts(runs: DataFrame, fetches: DataFrame, feed: str) -> DataFrame:
    """The chosen attempt of every accepted period of the runs of one feed."""
    marked = accepted_calendar(runs, fetches).filter((F.col("feed") == feed) & F.col("accepted"))
    return marked.select("run_id", "period", "seq").join(chosen_attempts(fetches), ["run_id", "period"])


def latest_of_period(attempts: DataFrame) -> DataFrame:
    """Of attempts for one period by several runs, the latest."""
    latest = attempts.groupBy("period").agg(F.max(F.struct("requested_at", "fetch_id", "run_id")).alias("_a"))
    return latest.select("period", "_a.run_id", "_a.fetch_id")


def covered_days(lines: DataFrame) -> DataFrame:
    """feed and day of every delivered daily land or marine file, by its name."""
    paths = csv_lines(lines).filter(F.col("feed").isin("surface", "marine")).select("feed", "file_path").distinct()
    key = F.regexp_extract("file_path", r"([0-9]+)\.csv$", 1)
    named = F.element_at(F.split("file_path", "/"), -1) == F.concat(key, F.lit(".csv"))
    day = F.when(F.col("feed") == "surface", F.when(F.length(key) == 8, parse_day_bound(key))) \
        .otherwise(F.when(F.length(key) == 12, F.to_date(parse_minute_bound(key))))
    return paths.filter(named).select("feed", day.alias("day")).filter("day is not null").distinct()


def missing_file_backfills(lines: DataFrame, snapshot: str = "1400") -> DataFrame:
    """Backfill ranges for the days without a file between a feed's first and last delivered ones.

    One row per run of such days: feed, start_text and end_text as a backfill takes them (marine bounds end in the
    time of the daily ``snapshot``), and requests, its number of days.
    """
    following = F.lead("day").over(Window.partitionBy("feed").orderBy("day"))
    gaps = covered_days(lines).withColumn("next", following).filter(F.datediff("next", "day") > 1)
    time = F.when(F.col("feed") == "marine", F.lit(snapshot)).otherwise(F.lit(""))
    return gaps.select("feed", F.concat(day_key(F.date_add("day", 1)), time).alias("start_text"),
                       F.concat(day_key(F.date_sub("next", 1)), time).alias("end_text"), (F.datediff("next", "day") - 1).cast("int").alias("requests"))


def trace_requested_days(runs: DataFrame, fetches: DataFrame, lines: DataFrame, surface: DataFrame, marine: DataFrame) -> DataFrame:
    """How far each day got that a land or marine backfill requested: fetched, accepted, delivered, loaded.

    One row per feed and day, with the runs that planned it. Each of the four is judged by itself. Every input is cut
    down to its days before they are joined.
    """
    planned = accepted_calendar(runs, fetches).filter(F.col("feed").isin("surface", "marine"))
    days = planned.groupBy("feed", F.to_date(F.substring("period", 1, 8), "yyyyMMdd").alias("day")).agg(
        F.countDistinct("run_id").cast("int").alias("runs"), F.bool_or("ok").alias("fetched"), F.bool_or("accepted").alias("accepted"))
    loaded = surface.select(F.lit("surface").alias("feed"), F.col("tm").alias("day")).distinct() \
        .unionByName(marine.select(F.lit("marine").alias("feed"), F.to_date("tm_kst").alias("day")).distinct())
    return (days.join(covered_days(lines).withColumn("delivered", F.lit(True)), ["feed", "day"], "left")
            .join(loaded.withColumn("loaded", F.lit(True)), ["feed", "day"], "left")
            .select("feed", "day", "runs", "fetched", "accepted", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("delivered", "loaded")]))


# --- DuckDB SQL stating the calendars ----------------------------------------------------------

_DAY_BOUND = """CASE WHEN contains(trim({c}), '-') THEN
      CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_STRPTIME(trim({c}), '%Y-%m-%d') END
    ELSE CASE WHEN regexp_full_match(trim({c}), '[0-9]{{8}}') THEN TRY_STRPTIME(trim({c}), '%Y%m%d') END END"""

DAILY_CALENDAR_SQL = f"""
WITH r AS (SELECT run_id, CAST({_DAY_BOUND.format(c='start_text')} AS DATE) AS s,
                  CAST({_DAY_BOUND.format(c='end_text')} AS DATE) AS e
           FROM backfill_runs WHERE lower(trim(feed)) IN ('surface', 'station'))
SELECT run_id, strftime(d, '%Y%m%d') AS period, CAST(date_diff('day', s, d) + 1 AS INTEGER) AS seq
FROM r, LATERAL (SELECT unnest(generate_series(s, e, INTERVAL 1 DAY)) AS d)
WHERE s <= e
"""

_MINUTE_BOUND = """CASE WHEN contains(trim({c}), '-') THEN
      CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}') THEN TRY_STRPTIME(trim({c}), '%Y-%m-%d %H:%M') END
    ELSE CASE WHEN regexp_full_match(trim({c}), '[0-9]{{12}}') THEN TRY_STRPTIME(trim({c}), '%Y%m%d%H%M') END END"""

SNAPSHOT_CALENDAR_SQL = f"""
WITH r AS (SELECT run_id, {_MINUTE_BOUND.format(c='start_text')} AS s, {_MINUTE_BOUND.format(c='end_text')} AS e
           FROM backfill_runs WHERE lower(trim(feed)) = 'marine')
SELECT run_id, strftime(t, '%Y%m%d%H%M') AS period, CAST(date_diff('day', s, t) + 1 AS INTEGER) AS seq
FROM r, LATERAL (SELECT unnest(generate_series(s, e, INTERVAL 1 DAY)) AS t)
WHERE s <= e
"""

_CALENDAR = f"""
SELECT c.*, lower(trim(b.feed)) AS feed, b.stn_filter, b.network FROM (
  SELECT * FROM ({DAILY_CALENDAR_SQL}) UNION ALL SELECT * FROM ({SNAPSHOT_CALENDAR_SQL})) c
  JOIN backfill_runs b USING (run_id)
"""

REQUEST_URLS_SQL = f"""
SELECT run_id, period,
       'https://obs-api.example.net/typ01/' ||
       CASE feed WHEN 'surface' THEN 'sfc_daily.php' WHEN 'marine' THEN 'sea_obs.php' ELSE 'stn_info.php' END || '?' ||
       concat_ws('&', CASE WHEN feed <> 'station' THEN 'tm=' || period END,
                 CASE WHEN stn_filter IS NOT NULL AND stn_filter <> '' THEN 'stn=' || stn_filter END,
                 CASE WHEN feed = 'station' THEN 'inf=' || coalesce(network, 'SFC') END, 'disp=1', 'help=1') AS url
FROM ({_CALENDAR})
"""

RESUME_BACKFILL_SQL = f"""
WITH cal AS ({_CALENDAR}),
ok AS (SELECT DISTINCT run_id AS ok_run, period AS ok_period FROM report_fetches WHERE status_code = 200 AND body IS NOT NULL),
m AS (SELECT cal.run_id, cal.period, cal.seq, ok.ok_run IS NOT NULL AS good
      FROM cal LEFT JOIN ok ON cal.run_id = ok.ok_run AND cal.period = ok.ok_period),
f AS (SELECT run_id, count(*) AS periods, min(CASE WHEN NOT good THEN seq END) AS ff FROM m GROUP BY run_id)
SELECT r.run_id, lower(trim(r.feed)) AS feed, CAST(coalesce(f.periods, 0) AS INTEGER) AS periods,
       CAST(coalesce(CASE WHEN f.ff IS NULL THEN f.periods ELSE f.ff - 1 END, 0) AS INTEGER) AS accepted,
       m.period AS resume_period
FROM backfill_runs r LEFT JOIN f ON r.run_id = f.run_id LEFT JOIN m ON m.run_id = f.run_id AND m.seq = f.ff
"""

SUCCESS_PREFIX_SQL = f"""
WITH cal AS ({_CALENDAR}),
ok AS (SELECT DISTINCT run_id AS ok_run, period AS ok_period FROM report_fetches WHERE status_code = 200 AND body IS NOT NULL),
m AS (SELECT cal.*, ok.ok_run IS NOT NULL AS good FROM cal LEFT JOIN ok ON cal.run_id = ok.ok_run AND cal.period = ok.ok_period),
f AS (SELECT run_id, min(CASE WHEN NOT good THEN seq END) AS ff FROM m GROUP BY run_id)
SELECT m.run_id, m.feed, m.period, m.seq FROM m JOIN f USING (run_id) WHERE f.ff IS NULL OR m.seq < f.ff
"""

_COVERED_DAYS = """
SELECT DISTINCT lower(split_part(file_path, '/', 3)) AS feed,
       CAST(try_strptime(left(regexp_extract(file_path, '/([0-9]+)\\.csv$', 1), 8), '%Y%m%d') AS DATE) AS day
FROM file_lines
WHERE (lower(split_part(file_path, '/', 3)) = 'surface' AND regexp_matches(file_path, '/[0-9]{8}\\.csv$'))
   OR (lower(split_part(file_path, '/', 3)) = 'marine' AND try_strptime(regexp_extract(file_path, '/([0-9]{12})\\.csv$', 1), '%Y%m%d%H%M') IS NOT NULL)
"""

# DuckDB SQL stating the ranges of days without a delivered file over the table file_lines.
MISSING_FILE_BACKFILLS_SQL = f"""
WITH gaps AS (SELECT feed, day, lead(day) OVER (PARTITION BY feed ORDER BY day) AS next FROM ({_COVERED_DAYS}) WHERE day IS NOT NULL)
SELECT feed, strftime(day + 1, '%Y%m%d') || t.at AS start_text, strftime(next - 1, '%Y%m%d') || t.at AS end_text, CAST(next - day - 1 AS INTEGER) AS requests
FROM gaps, LATERAL (SELECT CASE feed WHEN 'marine' THEN '1400' ELSE '' END AS at) t WHERE next - day > 1
"""

# DuckDB SQL stating how far each requested day got.
TRACE_REQUESTED_DAYS_SQL = f"""
WITH cal AS ({_CALENDAR}),
ok AS (SELECT DISTINCT run_id AS ok_run, period AS ok_period FROM report_fetches WHERE status_code = 200 AND body IS NOT NULL),
m AS (SELECT cal.*, ok.ok_run IS NOT NULL AS good FROM cal LEFT JOIN ok ON cal.run_id = ok.ok_run AND cal.period = ok.ok_period WHERE feed <> 'station'),
f AS (SELECT *, min(CASE WHEN NOT good THEN seq END) OVER (PARTITION BY run_id) AS ff FROM m),
d AS (SELECT feed, CAST(strptime(left(period, 8), '%Y%m%d') AS DATE) AS day, CAST(count(DISTINCT run_id) AS INTEGER) AS runs,
             bool_or(good) AS fetched, bool_or(ff IS NULL OR seq < ff) AS accepted FROM f GROUP BY 1, 2),
covered AS ({_COVERED_DAYS})
SELECT *, EXISTS (SELECT 1 FROM covered c WHERE c.feed = d.feed AND c.day = d.day) AS delivered,
       CASE feed WHEN 'surface' THEN day IN (SELECT tm FROM surface_obs) ELSE day IN (SELECT CAST(tm_kst AS DATE) FROM marine_obs) END AS loaded
FROM d
"""
