"""Loads that keep what they set aside, the land refresh, and ingest into a lasting table across failures."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from haneul.operators import analytics as ops
from haneul.plans import ingest
from haneul.schemas import ANNUAL_TABLE, LOADED_TABLES, SURFACE_DAILY_TABLE
from haneul.sources import loads
from haneul.sources.deliveries import csv_lines, earliest_deliveries, latest_deliveries
from haneul.sources.tables import read_table
from haneul.streaming import ingest as stream_ingest
from tests.compare import assert_same_rows, rows_of

LAND_TABLES = [LOADED_TABLES["station"], LOADED_TABLES["surface"], f"{LOADED_TABLES['station']}_rejects", f"{LOADED_TABLES['surface']}_rejects",
               SURFACE_DAILY_TABLE, ANNUAL_TABLE]


@pytest.mark.parametrize("feed", ["surface", "station", "marine"])
def test_saved_rows_and_rejects_are_all_data_lines(spark, odd_dir, feed):
    lines = read_table(spark, odd_dir, "file_lines")
    job = {"surface": ingest.load_surface, "station": ingest.load_stations, "marine": ingest.load_marine}[feed]
    accepted, rejects = job(spark, odd_dir), spark.table(f"{LOADED_TABLES[feed]}_rejects")
    want = loads.load_feed(lines, feed)
    assert_same_rows(rows_of(accepted), rows_of(want[0]))
    assert_same_rows(rows_of(rejects), rows_of(want[1]))
    assert accepted.count() + rejects.count() == latest_deliveries(csv_lines(lines, feed)).where("line_no > 1").count()


def test_land_refresh_equals_its_steps_and_can_be_repeated(spark, sf_dir):
    lines = read_table(spark, sf_dir, "file_lines")
    got = [rows_of(ingest.land_refresh(spark, sf_dir)) for _ in range(2)]
    stations, surface = loads.load_stations(lines)[0], loads.load_surface(lines)[0]
    # The yearly table stated over the joined daily table, station listings counted each time.
    daily = ops.surface_daily(surface, stations)
    yearly = ops.temperature_floor(daily).groupBy(F.year("obs_date").cast("int").alias("year")).agg(*[F.avg(c).alias(c) for c in ("ta_max", "ta_avg", "ta_min")])
    want = ops.year_over_year(yearly, {"ta_max": "a", "ta_avg": "b", "ta_min": "c"})
    assert_same_rows(got[0], rows_of(want), abs_tol=0.0101)
    assert got[0] == got[1]
    assert spark.table(SURFACE_DAILY_TABLE).count() == daily.count()


def test_a_failure_in_the_last_table_leaves_all_as_they_were(spark, sf_dir, odd_dir, monkeypatch):
    ingest.land_refresh(spark, odd_dir)
    before = [spark.table(t).count() for t in LAND_TABLES]
    yearly = ops.annual_temperature
    monkeypatch.setattr(ops, "annual_temperature", lambda *a: yearly(*a).withColumn("year", F.raise_error(F.lit("stopped")).cast("int")))
    with pytest.raises(PySparkException):
        ingest.land_refresh(spark, sf_dir)
    assert [spark.table(t).count() for t in LAND_TABLES] == before


def test_ingest_goes_on_after_a_stop_between_batches(spark, sf_dir, tmp_path, monkeypatch):
    lines = read_table(spark, sf_dir, "file_lines").where("lower(file_path) like '%/marine/%'")
    for i, day in enumerate(lines.selectExpr("approx_percentile(unix_micros(cast(arrived_at as timestamp)), array(0.4, 0.7, 1.0))").first()[0]):
        t = F.unix_micros(F.col("arrived_at").cast("timestamp"))
        part = lines.where((t <= day) if not i else (t > last) & (t <= day if i < 2 else F.lit(True)))
        part.coalesce(1).write.parquet(f"{tmp_path}/in/wave={i}")
        last = day

    def run():
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in/wave=*")
        return stream_ingest.ingest_files(stream, "marine", f"{tmp_path}/state", f"{tmp_path}/checkpoint")

    add = stream_ingest.add_batch

    def stopped_after_adding(spark, batch, rows):
        add(spark, batch, rows)
        raise RuntimeError("stopped")

    monkeypatch.setattr(stream_ingest, "add_batch", stopped_after_adding)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.setattr(stream_ingest, "add_batch", add)
    want = loads.load_marine(earliest_deliveries(lines))
    assert_same_rows(rows_of(run()), rows_of(want[0]))
    assert_same_rows(rows_of(spark.table("raw_data.marine_kor_rejects")), rows_of(want[1]))
