"""Hand-computed cases for the rules of the analytics, calendars, loads and publish plan."""

import datetime as dt

from pyspark.sql import functions as F

from haneul.operators import analytics, backfill, publish
from haneul.schemas import SURFACE_COLUMNS
from haneul.sources import loads

D = dt.date


def _obs(spark, rows):
    return spark.createDataFrame(rows, "tm date, stn bigint, ta_max double, ta_avg double, ta_min double")


def test_annual_temperature_rules(spark):
    rows = [
        (D(2020, 1, 1), 1, 10.0, 5.0, 0.0),
        (D(2020, 7, 1), 1, 30.0, 25.0, 20.0),
        (D(2020, 12, 1), 1, -99.0, 1.0, -3.0),    # one missing code drops the whole row
        (D(2021, 1, 1), 1, -5.0, -10.0, -20.0),   # the boundary is kept
        (D(2021, 1, 2), 1, -6.0, -12.0, -20.1),   # a real cold day is dropped
        (D(2021, 7, 1), 1, 31.0, 26.0, 22.0),
        (D(2022, 1, 1), 1, 3.0, None, -2.0),      # a null drops the row, so 2022 disappears
        (D(2023, 7, 1), 1, 20.0, 15.0, 10.0),     # compared with 2021
    ]
    stations = spark.createDataFrame([(1, "가람", 127.0, 37.0)], "stn_id bigint, stn_ko string, lon_degree double, lat_degree double")
    got = [tuple(r) for r in analytics.annual_temperature(_obs(spark, rows), stations).collect()]
    assert got == [(2020, 20.0, 15.0, 10.0, 0.0, 0.0, 0.0), (2021, 13.0, 8.0, 1.0, -7.0, -7.0, -9.0),
                   (2023, 20.0, 15.0, 10.0, 7.0, 7.0, 9.0)]


def test_changes_use_unrounded_means(spark):
    rows = [(D(2020, 1, 1), 1, 10.004, 10.004, 10.004), (D(2021, 1, 1), 1, 10.016, 10.016, 10.016)]
    stations = spark.createDataFrame([], "stn_id bigint, stn_ko string, lon_degree double, lat_degree double")
    got = analytics.annual_temperature(_obs(spark, rows), stations).collect()
    assert (got[0].ta_max_mean, got[1].ta_max_mean, got[1].ta_max_change) == (10.0, 10.02, 0.01)


def test_station_listed_twice_counts_twice_and_unknown_stays(spark):
    obs = _obs(spark, [(D(2020, 1, 1), 1, 10.0, 10.0, 10.0), (D(2020, 1, 2), 2, 0.0, 0.0, 0.0)])
    stations = spark.createDataFrame([(1, "a", 1.0, 1.0), (1, "a2", 1.5, 1.0)],
                                     "stn_id bigint, stn_ko string, lon_degree double, lat_degree double")
    full = obs.withColumn("hm_avg", F.lit(50.0)).withColumn("rn_d99", F.lit(0.0))
    daily = analytics.surface_daily(full, stations).collect()
    assert len(daily) == 3 and sum(1 for r in daily if r.stn_ko is None) == 1
    # Station 1 counts twice: (10 + 10 + 0) / 3.
    got = analytics.annual_temperature(obs, stations).collect()
    assert round(got[0].ta_max_mean, 2) == 6.67


def _runs(spark, rows):
    return spark.createDataFrame(rows, "run_id bigint, feed string, start_text string, end_text string, "
                                       "stn_filter string, network string, created_at timestamp_ntz")


def test_calendars(spark):
    now = dt.datetime(2024, 1, 1)
    runs = _runs(spark, [
        (1, " Surface ", "2020-02-28", "20200301", None, None, now),
        (2, "surface", "2020-03-01", "2020-02-28", None, None, now),          # reversed
        (3, "station", "2020-02-30", "2020-03-01", None, None, now),          # impossible date
        (4, "MARINE", "202001011400", "2020-01-03 13:59", "22190", None, now),
        (5, "marine", "2020-01-01 14:00", None, None, None, now),            # null end
    ])
    days = sorted((r.run_id, r.period, r.seq) for r in backfill.daily_calendar(runs).collect())
    assert days == [(1, "20200228", 1), (1, "20200229", 2), (1, "20200301", 3)]
    snaps = sorted((r.run_id, r.period, r.seq) for r in backfill.snapshot_calendar(runs).collect())
    assert snaps == [(4, "202001011400", 1), (4, "202001021400", 2)]
    urls = {(r.run_id, r.period): r.url for r in backfill.request_urls(runs).collect()}
    assert urls[(4, "202001011400")] == "https://obs-api.example.net/typ01/sea_obs.php?tm=202001011400&stn=22190&disp=1&help=1"
    assert urls[(1, "20200228")] == "https://obs-api.example.net/typ01/sfc_daily.php?tm=20200228&disp=1&help=1"


def test_first_failure_gives_prefix_and_resume_point(spark):
    now = dt.datetime(2024, 1, 1)
    runs = _runs(spark, [(1, "surface", "20200101", "20200104", None, None, now),
                         (2, "station", "20200101", "20200101", None, None, now)])
    fetches = spark.createDataFrame([
        (1, 1, "surface", "20200101", "u", now, 200, "x", None),
        (2, 1, "surface", "20200102", "u", now, 200, "x", None),
        (3, 1, "surface", "20200103", "u", now, 503, None, "HTTP 503"),
        (4, 1, "surface", "20200103", "u", now, 200, None, None),        # 200 without a body is no success
        (5, 1, "surface", "20200104", "u", now, 200, "x", None),
        (6, 2, "station", "20200101", "u", now, 200, "x", None),
    ], "fetch_id bigint, run_id bigint, feed string, period string, url string, requested_at timestamp_ntz, "
       "status_code int, body string, error string")
    got = {r.run_id: (r.feed, r.periods, r.accepted, r.resume_period) for r in backfill.resume_backfill(runs, fetches).collect()}
    assert got == {1: ("surface", 4, 2, "20200103"), 2: ("station", 1, 1, None)}


def _lines(spark, path, lines, arrived=dt.datetime(2024, 1, 1)):
    return [(i, path, n + 1, text, arrived) for i, (n, text) in enumerate(enumerate(lines))]


def test_tolerant_land_load(spark):
    header = ",".join(c.upper() for c in SURFACE_COLUMNS)
    filler = ",".join(["1.0"] * 54)

    def line(tm, stn, tail=filler):
        return f"{tm},{stn},{tail}"
    texts = [
        "﻿" + header,
        line("20200101", "1"),                    # accepted
        line("20200102", "x"),                    # not an integer
        "20200103,3",                             # too few fields
        line("20200104", "4") + ",9",             # too many fields
        line("20200231", "5"),                    # no such date
        line("20200106", "6", ",".join([""] * 54)),   # empty fields are nulls
        line("202001071400", "7"),                # a minute key, not a day
        line("20200108", "8.0"),                  # decimal point in an integer
        line("20200109", "9", ",".join(["-99.0"] * 54)),  # codes are kept
    ]
    rows = _lines(spark, "landing/b1/surface/20200101.csv", texts)
    df = spark.createDataFrame(rows, "line_id bigint, file_path string, line_no int, line string, arrived_at timestamp_ntz")
    accepted, rejected = loads.load_surface(df)
    assert sorted(r.stn for r in accepted.collect()) == [1, 6, 9]
    reasons = {r.line_no: r.reason for r in rejected.collect()}
    assert reasons == {3: "type", 4: "field_count", 5: "field_count", 6: "type", 8: "type", 9: "type"}
    assert accepted.count() + rejected.count() == len(texts) - 1


def test_marine_load_binds_by_header_and_quotes(spark):
    texts = ["﻿TM_KST,STN_ID,STN_KO,LON_deg,LAT_deg,WH_m,WD_deg,WS_m/s,TW_C,TA_C,PA_hPa,HM_%",
             '202001011400,22190,"가람, 부이",127.5,37.1,1.0,90,3.0,15.5,10.0,1013.0,-99']
    df = spark.createDataFrame(_lines(spark, "landing/b1/marine/202001011400.csv", texts),
                               "line_id bigint, file_path string, line_no int, line string, arrived_at timestamp_ntz")
    accepted, rejected = loads.load_marine(df)
    r = accepted.collect()[0]
    assert (r.tm_kst, r.stn_id, r.stn_ko, r.ws_gst, r.tw_c, r.hm_percent) == (D(2020, 1, 1), 22190, "가람, 부이", None, 15.5, -99.0)
    assert rejected.count() == 0


def test_sync_plan(spark):
    now = dt.datetime(2024, 1, 1)
    rows = [(1, "local", "a", 10, now, "e1"), (2, "local", "b", 20, now, "e2"), (3, "local", "c", 30, now, "e3"),
            (4, "remote", "a", 10, now, "x1"), (5, "remote", "b", 25, now, "e2"), (6, "remote", "d", 5, now, None),
            (7, "local", "B", 1, now, None)]
    listings = spark.createDataFrame(rows, "listing_id bigint, side string, object_key string, size_bytes bigint, "
                                           "modified_at timestamp_ntz, etag string")
    got = {r.object_key: (r.action, r.local_size, r.remote_size) for r in publish.sync_plan(listings).collect()}
    assert got == {"a": ("skip", 10, 10), "b": ("replace", 20, 25), "c": ("upload", 30, None), "B": ("upload", 1, None)}
    after = {r.object_key: r.size_bytes for r in publish.published_listing(listings, publish.sync_plan(listings)).collect()}
    assert after == {"a": 10, "b": 20, "c": 30, "d": 5, "B": 1}
