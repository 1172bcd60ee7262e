"""Checks on physical plans: pushed filters and pruned columns at the scan, a broadcast station
join, day-bucketed windows for marine sequences, and no Python evaluation in the SQL jobs."""

import contextlib
import io

import pytest

from haneul.plans import analytics, backfill, climate, geo, ingest, marine, quality
from haneul.operators import sequence
from haneul.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_prunes_and_pushes_filters(spark, sf_dir):
    p = plan(analytics.annual_temperature(spark, sf_dir, save=False))
    scan = [line for line in p.splitlines() if "ReadSchema: struct<tm:date,stn:bigint" in line]
    assert scan and "ws_avg" not in scan[0]
    pushed = " ".join(line for line in p.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(ta_max,-20.0)" in pushed


def test_station_join_is_broadcast(spark, sf_dir):
    assert "BroadcastHashJoin LeftOuter" in plan(analytics.surface_daily(spark, sf_dir, save=False))


def test_marine_sequences_window_per_station_day(spark, sf_dir):
    p = plan(sequence.station_versions(read_table(spark, sf_dir, "marine_obs")))
    lag_specs = [line for line in p.splitlines() if line.startswith("Arguments") and "lag(stn_ko" in line]
    assert lag_specs and all("_bucket" in line for line in lag_specs)


@pytest.mark.parametrize("job", [
    climate.rolling_7day_temperature, climate.heat_wave_spells, climate.temperature_anomaly, marine.marine_daily_means,
    marine.marine_station_history, marine.sea_temperature_jumps, quality.missing_value_profile,
    ingest.load_rejects, ingest.header_drift_report, backfill.resume_backfill, backfill.report_layout_check,
    geo.land_sea_contrast,
])
def test_no_python_in_sql_jobs(spark, sf_dir, job):
    p = plan(job(spark, sf_dir))
    assert not any(node in p for node in PYTHON_NODES)
