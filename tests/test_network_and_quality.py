"""Moved stations, basins, cleaned observations, list issues, publishing, samples and large CSV files, on small rows made up for the tests and on whole tables."""

import datetime
import math
import os

import duckdb
import pandas as pd
import pytest

from haneul.operators import network, quality
from haneul.operators.publish import publish_changed_partitions
from haneul.plans import network as network_jobs
from haneul.plans import publish, quality as quality_jobs
from haneul.sources.csv_folder import scan_csv_folder
from haneul.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of

DAY = datetime.datetime(2024, 1, 1)
REPORTS = "report_id long, network string, fetched_at timestamp_ntz, status_code int, body string"


def station_list(*stations):
    """A made-up station list: (id, lon, lat, basin) per line."""
    names = "STN_ID LON_degee LAT_degree STN_SP HT PA TA WD RN STN_AD STN_KO STN_EN FCT_ID LAW_ID BASIN"
    lines = [f"{i} {lon} {lat} 1 1 1 1 1 1 a 가 Ga Gun 11A 1 {basin}" for i, lon, lat, basin in stations]
    return "\n".join(["# list", f"# {names}", "# " + " ".join(["-"] * 15), "#", *lines, "short line"])


def test_moved_stations_are_compared_with_the_last_list_that_names_them(spark):
    a, b, c = station_list((1, 128.5, 37.0, "x"), (2, 127, 36, "x"), ("q", 1, 1, "x")), station_list((2, "127.0000", 36, "x")), station_list((1, 128.5, 37.1, "x"), (1, 128.5, 37.2, "x"), (2, 127, 36, "x"))
    rows = [(1, "SFC", DAY, 200, a), (2, "sfc ", DAY, 200, b), (3, "AWS", DAY, 200, c), (4, "SFC", DAY + datetime.timedelta(1), 200, c), (5, "SFC", DAY, None, c), (6, "SFC", DAY, 200, None)]
    got = network.station_relocations(spark.createDataFrame(rows, REPORTS)).collect()
    assert [tuple(r)[:9] for r in got] == [(4, "SFC", 1, DAY, DAY + datetime.timedelta(1), 128.5, 37.0, 128.5, 37.2)]
    assert math.isclose(got[0]["distance_km"], 6371 * math.radians(0.2), rel_tol=1e-9)


def test_moved_stations_of_whole_tables(spark, sf_dir, odd_dir):
    for data_dir in (sf_dir, odd_dir):
        last, want = {}, []
        seen = network.listed_positions(read_table(spark, data_dir, "station_reports")).collect()
        for r in sorted(seen, key=lambda r: (r["fetched_at"], r["report_id"])):
            key = r["network"], r["stn_id"]
            if key in last and last[key] != r["at"]:
                want.append((r["report_id"], r["stn_id"], *last[key], *r["at"]))
            last[key] = r["at"]
        got = network_jobs.station_relocations(spark, data_dir)
        assert_same_rows(rows_of(got.select("report_id", "stn_id", "old_lon", "old_lat", "new_lon", "new_lat")), want)
        assert want and got.where("distance_km <= 0").count() == 0


def test_shifts_of_moved_stations_of_whole_tables(spark, sf_dir, odd_dir):
    for data_dir in (sf_dir, odd_dir):
        departures = {}
        for r in network_jobs.neighbour_temperature_check(spark, data_dir).collect():
            departures.setdefault(r["stn"], []).append((r["tm"], r["departure"]))
        want = []
        for r in network_jobs.station_relocations(spark, data_dir).collect():
            old, new = r["previous_at"].date(), r["seen_at"].date()
            before = [d for day, d in departures.get(r["stn_id"], ()) if 0 <= (old - day).days < 365]
            after = [d for day, d in departures.get(r["stn_id"], ()) if 0 <= (day - new).days < 365]
            means = [sum(x) / len(x) if x else None for x in (before, after)]
            want.append((r["report_id"], r["stn_id"], r["previous_at"], r["seen_at"], r["distance_km"], len(before), len(after), *means,
                         None if None in means else means[1] - means[0]))
        assert want
        assert_same_rows(rows_of(network_jobs.relocation_temperature_shift(spark, data_dir)), want)


def test_basins_follow_the_latest_list(spark):
    lists = [(1, "aws", DAY, 200, station_list((1, 1, 1, "Han"), (2, 1, 1, "Han"))), (2, "AWS", DAY + datetime.timedelta(1), 200, station_list((2, 1, 1, "Geum"))),
             (3, "SFC", DAY + datetime.timedelta(2), 200, station_list((1, 1, 1, "Nakdong")))]
    obs = [(1, DAY, 4.0), (1, DAY, 2.0), (2, DAY, 1.0), (1, DAY + datetime.timedelta(1), -99.0), (3, DAY, 9.0), (2, DAY, None)]
    got = network.basin_rainfall(spark.createDataFrame(obs, "stn long, tm timestamp_ntz, rn_d99 double"), spark.createDataFrame(lists, REPORTS))
    assert sorted(map(tuple, got.collect())) == [("Geum", DAY, 1.0, 1), ("Han", DAY, 4.0, 1)]


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_cleaned_and_quarantined_rows_are_all_distinct_rows(spark, sf_dir, odd_dir, folder):
    data_dir = sf_dir if folder == "sf" else odd_dir
    got, quarantine = quality_jobs.clean_land_table(spark, data_dir), spark.table("raw_data.surface_kor_quarantine")
    con = duckdb.connect()
    source = f"'{data_dir}/surface_obs.parquet'"
    columns = [(c[0], c[1]) for c in con.execute(f"DESCRIBE SELECT * FROM {source}").fetchall()]
    emptied = ", ".join(f"CASE WHEN {c} > -99 THEN {c} END AS {c}" if t == "DOUBLE" else c for c, t in columns)
    con.execute(f"CREATE TABLE t AS SELECT DISTINCT {emptied} FROM {source}")
    wrong = "coalesce(ta_min > ta_avg, false) OR coalesce(ta_avg > ta_max, false) OR coalesce(ta_min > ta_max, false) OR coalesce(hm_min > hm_avg, false) OR " \
            "coalesce(ps_min > ps_avg, false) OR coalesce(ps_avg > ps_max, false) OR coalesce(ps_min > ps_max, false)"
    assert_same_rows(rows_of(got), con.execute(f"SELECT * FROM t WHERE NOT ({wrong})").fetchall())
    assert_same_rows(rows_of(quarantine), con.execute(f"SELECT * FROM t WHERE {wrong}").fetchall())
    again = quality.cleaned_observations(got)
    assert again.count() == again.where("not contradictory").count() == got.count()


def test_every_problem_of_a_station_is_listed(spark):
    row = (1, "11A00101", None, "Seoul ", "서울", None, None, 1.0, None, 2.0)
    shifted = (2, "Gun", "11B20201", None, None, 1.0, 1.0, 1.0, 1.0, 1.0)
    stations = spark.createDataFrame([row, shifted, shifted], "stn_id long, fct_id string, law_id string, stn_en string, stn_ko string, "
                                     "ht_m double, ht_pa_m double, ht_ta_m double, ht_wd_m double, ht_rn_m double")
    want = [(1, "padded_name", "Seoul "), *[(1, "missing_height", h) for h in ("ht_m", "ht_pa_m", "ht_wd_m")],
            *[(2, "repeated_id", "2"), (2, "shifted_codes", "Gun"), (2, "shifted_codes", "11B20201")] * 2]
    assert sorted(rows_of(quality.station_list_issues(stations))) == sorted(want)


def test_only_changed_partitions_are_written(spark, tmp_path):
    target = f"{tmp_path}/target"

    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(target) for f in names if f.endswith(".parquet")}

    def run(rows):
        plan = publish_changed_partitions(spark.createDataFrame(rows, "part string, v int"), "part", target, "raw_data.test_manifest")
        return {r["object_key"]: r["action"] for r in plan.collect()}

    assert run([("a", 1), ("b", 1), ("c", 1)]) == dict.fromkeys("abc", "upload")
    before = files()
    assert run([("a", 1), ("b", 2), ("d", None)]) == {"a": "skip", "b": "replace", "d": "upload"}
    after = files()
    assert {p: t for p, t in before.items() if "part=b" not in p}.items() <= after.items() and not any("part=b" in p for p in before.keys() & after.keys())
    assert sorted(map(tuple, spark.read.parquet(target).select("part", "v").dropna("all").collect()), key=str) == [("a", 1), ("b", 2), ("c", 1), ("d", None)]
    assert run([("a", 1), ("b", 2), ("d", None)]) == dict.fromkeys("abd", "skip") and files() == after


def test_publishing_adds_only_sent_files_to_the_record(spark, sf_dir):
    plan = publish.publish_changed_files(spark, sf_dir, "raw_data.sent_test")
    sent = {r["object_key"] for r in plan.collect() if r["action"] != "skip"}
    assert {r["object_key"] for r in spark.table("raw_data.sent_test").collect()} == sent
    publish.publish_changed_files(spark, sf_dir, "raw_data.sent_test")
    assert spark.table("raw_data.sent_test").count() == 2 * len(sent)


def test_a_file_read_by_many_tasks_keeps_its_line_numbers(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    texts = {"a.csv": [f"{i},값 {i}" + "x" * (i % 50) for i in range(3000)], "b.csv": ["", "one", "", "two"], "empty.csv": []}
    for name, lines in texts.items():
        (folder / name).write_bytes("".join(x + ("\r\n" if name == "b.csv" else "\n") for x in lines).encode())
    small = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        assert spark.read.text(str(folder / "a.csv")).rdd.getNumPartitions() > 4
        got = scan_csv_folder(spark, str(folder)).toPandas()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", small)
    assert got.line_id.is_unique
    for name, lines in texts.items():
        mine = got[got.file_path.str.endswith(name)].sort_values("line_no")
        assert list(zip(mine.line_no, mine.line)) == [(i + 1, x) for i, x in enumerate(lines)]


def test_all_analytics_tables_can_be_queried(spark, sf_dir):
    got = publish.adhoc_sql(spark, sf_dir, 'SELECT (SELECT COUNT(*) FROM marine_kor_daily_analytics WHERE "해수면 온도" > -99) AS m, "최고기온 변화량" AS c FROM surface_kor_annualy_temperature')
    marine = pd.read_parquet(f"{sf_dir}/marine_obs.parquet", columns=["tw_c"])
    assert {r["m"] for r in got.collect()} == {int((marine.tw_c > -99).sum())} and got.columns == ["m", "c"]
