"""The backfill jobs against a plain reading of the accepted reports, and the laws that tie their results together."""

import datetime
from collections import Counter

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from haneul.operators import backfill as ops
from haneul.plans import backfill
from haneul.schemas import LOADED_TABLES, SURFACE_SCHEMA
from haneul.sources.reports import MARINE_NAMES, STATION_NAMES, SURFACE_NAMES
from tests.compare import assert_same_rows, duck, rows_of

JOBS = {"surface": backfill.surface_backfill, "marine": backfill.marine_backfill, "station": backfill.station_list_refresh}


def accepted(data_dir, feed):
    """(run_id, period, network, requested_at, fetch_id, body) of the reports that the runs of a feed use."""
    fetches = pd.read_parquet(f"{data_dir}/report_fetches.parquet")
    good = fetches[(fetches.status_code == 200) & fetches.body.notna()].sort_values(["requested_at", "fetch_id"])
    runs = pd.read_parquet(f"{data_dir}/backfill_runs.parquet").set_index("run_id")
    if feed == "station":
        latest = good.groupby("run_id").tail(1)
        return [(a.run_id, a.period, runs.network[a.run_id], a.requested_at, a.fetch_id, a.body) for a in latest.itertuples()
                if a.run_id in runs.index and runs.feed[a.run_id].strip().lower() == feed]
    latest = {(a.run_id, a.period): a for a in good.itertuples()}
    prefix = duck(data_dir).execute(ops.SUCCESS_PREFIX_SQL).fetchall()
    return [(r, p, None, latest[r, p].requested_at, latest[r, p].fetch_id, latest[r, p].body) for r, f, p, _ in prefix if f == feed]


def data_lines(feed, body):
    """(line_no, line, values, expected) of a report's data lines."""
    lines = [x.removesuffix("\r") for x in body.removeprefix("﻿").split("\n")]
    comments = [x for x in lines if ("#" in x if feed == "station" else x.startswith("#"))]
    if feed == "surface":
        names = len(comments[4:-6])
    else:
        names = min(len(comments[i].lstrip("# ").split()) for i in (-3, -2))
    for i, line in enumerate(lines):
        if line and line not in comments:
            values = {"surface": lambda: line.split(","), "marine": lambda: line.replace(",", "").split()[1:-1], "station": line.split}[feed]()
            yield i + 1, line, values, names


@pytest.mark.parametrize("feed", JOBS)
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_rows_and_rejects_equal_a_plain_reading(spark, sf_dir, odd_dir, feed, folder):
    data_dir = sf_dir if folder == "sf" else odd_dir
    rows, rejects = [], []
    for run, period, network, _, _, body in accepted(data_dir, feed):
        for no, line, values, names in data_lines(feed, body):
            if len(values) < names:
                rejects.append((run, period, no, line, len(values), names))
                continue
            if feed == "station":
                extra = len(values) - names
                values = values[:11] + [" ".join(values[11:12 + extra])] + values[12 + extra:]
                values[14] = values[14] if network and network.strip().upper() != "SFC" else None
            wanted = {"surface": SURFACE_NAMES, "marine": MARINE_NAMES, "station": STATION_NAMES}[feed]
            rows.append((run, *([] if feed == "station" else [period]), no, *values[:len(wanted)]))
    got = rows_of(JOBS[feed](spark, data_dir))
    assert Counter(got) == Counter(rows)
    assert Counter(rows_of(spark.table(f"raw_data.{feed}_backfill_rejects"))) == Counter(rejects)
    resume = {r["run_id"]: r["resume_period"] for r in spark.table(f"raw_data.{feed}_backfill_resume").collect()}
    want = {r["run_id"]: r["resume_period"] for r in backfill.resume_backfill(spark, data_dir).where(F.col("feed") == feed).collect()}
    assert resume == want


def test_backfill_rejects_of_all_feeds(spark, sf_dir):
    want = [(feed, run, period, no, line, len(values), names) for feed in JOBS for run, period, _, _, _, body in accepted(sf_dir, feed)
            for no, line, values, names in data_lines(feed, body) if len(values) < names]
    assert Counter(rows_of(backfill.backfill_rejects(spark, sf_dir))) == Counter(want)


def test_earlier_backfill_results_stay_readable(spark, odd_dir, sf_dir):
    before = backfill.surface_backfill(spark, odd_dir)
    n = before.count()
    backfill.surface_backfill(spark, sf_dir)
    assert before.count() == n


def test_missing_days_are_requested_once(spark, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/file_lines.parquet")
    ranges = ops.missing_file_backfills(lines)
    runs = ranges.withColumn("run_id", F.monotonically_increasing_id())
    planned = ops.request_calendar(runs).select("feed", F.substring("period", 1, 8)).collect()
    covered = {}
    for feed, day in ops.covered_days(lines).collect():
        covered.setdefault(feed, set()).add(day)
    want = [(feed, f"{day:%Y%m%d}") for feed, days in covered.items()
            for day in (min(days) + datetime.timedelta(i) for i in range((max(days) - min(days)).days)) if day not in days]
    assert sorted(map(tuple, planned)) == sorted(want) and len(covered) == 2


def test_replay_uses_the_latest_report_of_each_day(spark, sf_dir, odd_dir):
    for data_dir in (sf_dir, odd_dir):
        latest = {}
        for report in accepted(data_dir, "surface"):
            latest[report[1]] = max(latest.get(report[1], report), report, key=lambda r: r[3:5])
        texts = [(period, no, values) for period, *_, body in [r[1:] for r in latest.values()] for no, _, values, names in data_lines("surface", body) if len(values) >= names]
        got = [rows_of(backfill.replay_land_reports(spark, data_dir)) for _ in range(2)]
        surface, rejects = spark.table(LOADED_TABLES["surface"]), spark.table(f"{LOADED_TABLES['surface']}_rejects")
        assert surface.columns == SURFACE_SCHEMA.fieldNames()
        assert surface.count() + rejects.where("reason = 'type'").count() == len(texts)
        con = duckdb.connect()
        con.register("s", surface.select("tm", "stn", "ta_avg", "ta_max", "ta_min", "hm_avg", "rn_d99").toPandas())
        want = con.execute(f"""SELECT CAST(tm AS DATE), CAST(stn AS INTEGER), stn_ko, lon_degree, lat_degree, ta_avg, ta_max, ta_min, hm_avg, rn_d99
                               FROM s LEFT JOIN '{data_dir}/land_stations.parquet' ON stn = stn_id""").fetchall()
        assert_same_rows(got[0], want)
        assert_same_rows(got[1], want)
