"""Geography and models: exact answers against brute force, and learned models against held-out
data with a known signal (made up for the tests)."""

import datetime as dt
import math
import random
import re

from pyspark.sql import functions as F

from haneul.operators import geo
from haneul.plans import geo as geo_jobs
from haneul.plans import marine as marine_jobs


def _gc(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))


def _points(n, seed, lon=(120, 135), lat=(30, 42)):
    rnd = random.Random(seed)
    return [(i, rnd.uniform(*lon), rnd.uniform(*lat)) for i in range(n)]


def test_nearest_matches_brute_force_across_scales(spark):
    # Left points spread from dense to far away (one near the antimeridian, one near a pole).
    left = _points(40, 1) + [(100, 179.9, 10.0), (101, -60.0, 89.0), (102, 0.0, -45.0)]
    right = _points(25, 2) + [(50, -179.95, 10.2)]
    l = spark.createDataFrame(left, "id long, lon double, lat double")
    r = spark.createDataFrame(right, "rid long, r_lon double, r_lat double")
    got = {x.id: (x.rid, x.distance_km) for x in geo.nearest(l, r, ["id"], "rid").collect()}
    for i, lo, la in left:
        best = min((_gc(lo, la, b, c), j) for j, b, c in right)
        assert got[i][0] == best[1] and abs(got[i][1] - best[0]) < 1e-6


def test_pairs_within_matches_brute_force(spark):
    pts = _points(60, 3, lon=(126, 128), lat=(35, 37))
    l = spark.createDataFrame(pts, "id long, lon double, lat double")
    r = spark.createDataFrame(pts, "rid long, r_lon double, r_lat double")
    got = {(x.id, x.rid) for x in geo.pairs_within(l, r, 25.0).collect()}
    want = {(i, j) for i, a, b in pts for j, c, d in pts if _gc(a, b, c, d) <= 25.0}
    assert got == want


def test_connected_components_chain(spark):
    nodes = spark.createDataFrame([(f"n{i:02d}",) for i in range(12)], "node string")
    chain = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(0, 7)] + [("n09", "n10")]
    labels = {r.node: r.label for r in geo.connected_components(nodes, spark.createDataFrame(chain, "src string, dst string")).collect()}
    assert {labels[f"n{i:02d}"] for i in range(8)} == {"n00"}
    assert labels["n10"] == "n09" and labels["n11"] == "n11" and labels["n08"] == "n08"


def largest_size_estimate(df, capsys):
    """Digits of the largest size that the plan of ``df`` estimates for any of its steps."""
    capsys.readouterr()
    df.explain("cost")
    return max(int(digits or 0) for digits in re.findall(r"sizeInBytes=[\d.]+(?:E\+(\d+))? ", capsys.readouterr().out))


def test_station_chain_keeps_plans_small(spark, tmp_path, capsys):
    # Made-up stations 20 km apart along a meridian, with ids in no order along it.
    at = spark.range(900).select((F.col("id") * 389 % 907).alias("stn_id"), F.lit(127.0).alias("lon_degree"), (F.col("id") * 0.18 - 80).alias("lat_degree"))
    at.filter("stn_id % 2 = 0").write.parquet(f"{tmp_path}/land_stations.parquet")
    at.filter("stn_id % 2 = 1").write.parquet(f"{tmp_path}/buoy_stations.parquet")
    groups = geo_jobs.coastal_station_groups(spark, str(tmp_path))
    assert [tuple(r) for r in groups.groupBy("group_key", "group_size").count().collect()] == [("buoy:1", 900, 900)]
    assert largest_size_estimate(groups, capsys) < 200


def test_storm_of_many_episodes_keeps_plans_small(spark, tmp_path, capsys):
    # Made-up readings: every five hours strong wind at the next of 300 stations, one or the other side of a strait.
    n = F.col("id")
    spark.range(300).select(
        (n * 389 % 907).alias("stn_id"), F.expr("timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(0, int(id) * 5)").alias("tm_kst"),
        F.lit(20.0).alias("ws_m_s"), F.lit(1.0).alias("wh_m"), (127 + n % 2 * 0.5).cast("double").alias("lon_deg"), F.lit(34.0).alias("lat_deg"),
    ).write.parquet(f"{tmp_path}/marine_obs.parquet")
    storms = marine_jobs.regional_storms(spark, str(tmp_path))
    assert [(r.first_stn, r.end_at - r.start_at, r.stations, r.episodes) for r in storms.collect()] == [(0, dt.timedelta(hours=299 * 5), 300, 300)]
    assert largest_size_estimate(storms, capsys) < 200


def test_coastal_groups_and_nearest_on_tables(spark, sf_dir):
    groups = geo_jobs.coastal_station_groups(spark, sf_dir).collect()
    by_key = {}
    for g in groups:
        by_key.setdefault(g.group_key, []).append(g)
    for key, members in by_key.items():
        assert len(members) == members[0].group_size
        assert key == min(f"{m.kind}:{m.stn_id}" for m in members)
    near = geo_jobs.nearest_land_station(spark, sf_dir).collect()
    assert all(r.distance_km is None or r.distance_km >= 0 for r in near)
