"""Saved tables and files keep every row, across sessions, repeated runs and odd texts."""

import datetime

from pyspark.sql import functions as F

from haneul.functions.text import csv_fields, parse_double
from haneul.operators.files import latest_row_per_key
from haneul.operators.sequence import station_versions
from haneul.sources.sinks import replace_table, upsert_table, write_dataset_csv
from tests.compare import rows_of


def test_csv_fields_keep_an_empty_first_field_and_quotes(spark):
    # Lines made up for the test.
    lines = {',"a,b",c': ["", "a,b", "c"], ',a,"b"': ["", "a", "b"], '"x""y",,': ['x"y', "", ""], '""': [""], 'a, b ': ["a", " b "]}
    got = spark.createDataFrame([(x,) for x in lines], "line string").select("line", csv_fields("line").alias("f")).collect()
    assert {r["line"]: r["f"] for r in got} == lines


def test_only_plain_numbers_are_numbers(spark):
    texts = {"1.5": 1.5, "-99": -99.0, ".5": 0.5, "2e3": 2000.0, "1d": None, "1.0f": None, " 1.5 ": None, "": None, "NaN": None}
    got = spark.createDataFrame([(x,) for x in texts], "t string").select("t", parse_double("t").alias("v")).collect()
    assert {r["t"]: r["v"] for r in got} == texts


def test_csv_files_keep_texts_unchanged(spark, tmp_path):
    rows = [(" padded ", 'a "quoted", text'), ("x", "y")]
    path = write_dataset_csv(spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "out"))
    back = spark.read.option("header", True).option("escape", '"').csv(path)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_tables_survive_a_catalog_that_forgot_them(spark):
    replace_table(spark.range(3), "raw_data.forgotten")
    spark.sql("DROP TABLE raw_data.forgotten")  # what the end of a session does; the folder stays
    replace_table(spark.range(5), "raw_data.forgotten")
    assert spark.table("raw_data.forgotten").count() == 5


def test_upserts_keep_undated_rows_in_a_later_session(spark):
    schema = "k int, v int, month string"
    for row in ((1, 1, None), (2, 1, "2020-01"), (3, 1, None), (2, 2, "2020-01")):
        upsert_table(spark.createDataFrame([row], schema), "raw_data.undated", ["k"], ["v"], "month", latest_row_per_key)
        spark.sql("DROP TABLE raw_data.undated")
    got = upsert_table(spark.createDataFrame([(4, 1, "2020-02")], schema), "raw_data.undated", ["k"], ["v"], "month", latest_row_per_key)
    assert sorted(rows_of(got.select("k", "v"))) == [(1, 1), (2, 2), (3, 1), (4, 1)]


def test_station_history_does_not_depend_on_row_order(spark):
    t = datetime.datetime(2024, 1, 1)
    rows = [(1, t, "a", 1.0, 1.0, t)] * 3 + [(1, t, "b", 1.0, 1.0, t)] * 2
    frame = spark.createDataFrame(rows, "stn_id long, tm_kst timestamp_ntz, stn_ko string, lon_deg double, lat_deg double, received_at timestamp_ntz")
    got = [sorted((r["stn_ko"], r["rows"]) for r in station_versions(f).collect()) for f in (frame, frame.repartition(5), frame.orderBy(F.desc("stn_ko")))]
    assert got == [[("a", 3), ("b", 2)]] * 3
