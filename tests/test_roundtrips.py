"""Round trips through files and tables: per-day CSV folders, the year-partitioned table, and
upserts that a rerun leaves unchanged."""

import os

from pyspark.sql import functions as F

from haneul.operators import marine as marine_ops
from haneul.plans import ingest, publish
from haneul.schemas import SURFACE_SCHEMA
from haneul.sources import loads
from haneul.sources.tables import read_table

from .compare import assert_same_rows, rows_of


def test_period_csv_round_trip_and_partial_rerun(spark, sf_dir, scratch):
    out = f"{scratch}/period_csv"
    counts = {r.period: r.rows for r in publish.write_period_csv(spark, sf_dir, out).collect()}
    obs = read_table(spark, sf_dir, "surface_obs")
    assert sum(counts.values()) == obs.count()
    days = sorted(os.listdir(out))
    assert all(d.startswith("period=") for d in days if not d.startswith("_") and not d.startswith("."))
    back = spark.read.option("header", True).schema(
        "tm string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SURFACE_SCHEMA.fields[1:])
    ).csv(out).select(F.to_date("tm", "yyyyMMdd").alias("tm"), *[c for c in obs.columns if c != "tm"])
    assert_same_rows(rows_of(back.select(*obs.columns)), rows_of(obs.withColumn("stn", F.col("stn").cast("int"))))
    # A rerun over a single day replaces that day only.
    first_day = min(counts)
    one = obs.filter(F.date_format("tm", "yyyyMMdd") == first_day).limit(1)
    from haneul.sources.sinks import write_period_csv
    write_period_csv(one.select(F.date_format("tm", "yyyyMMdd").alias("tm"), *obs.columns[1:])
                     .withColumn("period", F.col("tm")), out)
    again = spark.read.option("header", True).csv(out)
    assert again.filter(F.col("period") == first_day).count() == 1
    assert again.count() == obs.count() - counts[first_day] + 1


def test_year_partitioned_reload_replaces_only_those_years(spark, sf_dir):
    table = "raw_data.test_surface_by_year"
    full = {r.year: r.rows for r in publish.year_partitioned_land_table(spark, sf_dir, table).collect()}
    year = sorted(full)[len(full) // 2]
    again = {r.year: r.rows for r in publish.year_partitioned_land_table(spark, sf_dir, table, years=[year]).collect()}
    assert again == full
    obs = read_table(spark, sf_dir, "surface_obs")
    stored = spark.table(table).drop("year").select(*obs.columns)
    assert_same_rows(rows_of(stored.withColumn("stn", F.col("stn").cast("bigint"))), rows_of(obs))


def test_upserts_are_idempotent(spark, sf_dir):
    first = rows_of(ingest.marine_upsert(spark, sf_dir, table="raw_data.test_marine_keyed"))
    second = rows_of(ingest.marine_upsert(spark, sf_dir, table="raw_data.test_marine_keyed"))
    assert_same_rows(first, second)
    assert_same_rows(first, rows_of(marine_ops.marine_upsert(read_table(spark, sf_dir, "marine_obs"))))
    s1 = rows_of(ingest.surface_upsert(spark, sf_dir, table="raw_data.test_surface_keyed"))
    s2 = rows_of(ingest.surface_upsert(spark, sf_dir, table="raw_data.test_surface_keyed"))
    assert_same_rows(s1, s2)
    keys = [(r[1], r[0]) for r in s1]
    assert len(keys) == len(set(keys))


def test_load_accepted_plus_rejected_equals_input(spark, odd_dir):
    lines = read_table(spark, odd_dir, "file_lines")
    from haneul.sources.deliveries import csv_lines, latest_deliveries
    for feed, fn in (("surface", loads.load_surface), ("station", loads.load_stations), ("marine", loads.load_marine)):
        acc, rej = fn(lines)
        data = latest_deliveries(csv_lines(lines, feed)).filter(F.col("line_no") > 1).count()
        assert acc.count() + rej.count() == data
