"""Streaming jobs fed in two waves with a restart from the same checkpoint; the final results
must equal the batch answer over all rows. The observation rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from haneul.operators import marine as marine_ops
from haneul.operators import sequence
from haneul.schemas import MARINE_OBS_COLUMNS
from haneul.sources import loads
from haneul.sources.deliveries import earliest_deliveries
from haneul.streaming import ingest, marine

from .compare import assert_same_rows, rows_of

T = dt.datetime
SCHEMA = ("tm_kst timestamp_ntz, stn_id bigint, stn_ko string, lon_deg double, lat_deg double, wh_m double, "
          "wd_deg double, ws_m_s double, ws_gst double, tw_c double, ta_c double, pa_hpa double, hm_percent double, "
          "tp string, received_at timestamp_ntz")


def _row(tm, stn, tw, received, ws=3.0, gust=5.0, name="가람"):
    return (tm, stn, name, 127.0, 37.0, 1.0, 90.0, ws, gust, tw, 10.0, 1010.0, -99.0, "B", received)


def _waves():
    a = [_row(T(2020, 1, 1, 23, m), 22190, 10.0 + (6 if m == 30 else 0), T(2020, 1, 2)) for m in range(0, 60, 10)]
    a += [_row(T(2020, 1, 2, 0, 5), 22190, 10.0, T(2020, 1, 2)), _row(T(2020, 1, 1, 14, 0), 1, 15.0, T(2020, 1, 2))]
    a += [_row(T(2020, 1, 1, 14, 0), 1, 15.0, T(2020, 1, 2, 1))]               # exact repeat, later arrival
    b = [_row(T(2020, 1, 1, 14, 0), 1, 16.0, T(2020, 2, 1)),                    # corrected repeat
         _row(T(2020, 1, 1, 23, 35), 22190, 3.0, T(2020, 2, 1)),                # late reading between two others
         _row(T(2019, 12, 31, 14, 0), 1, 15.5, T(2020, 2, 1), gust=None),       # late, older minute
         _row(T(2020, 1, 1, 14, 0), 1, 15.0, T(2020, 2, 2)),                    # another repeat
         _row(T(2020, 1, 3, 14, 0), 2, 40.5, T(2020, 2, 2), ws=80.0)]           # implausible values
    return a, b


def _stage(spark, rows, path):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


@pytest.fixture()
def waves(spark, tmp_path):
    a, b = _waves()
    root = str(tmp_path / "input")
    _stage(spark, a, f"{root}/wave=0")

    def stream():
        return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/wave=*")

    def second():
        _stage(spark, b, f"{root}/wave=1")
    return stream, second, spark.createDataFrame(a + b, SCHEMA), tmp_path


def _twice(run, waves):
    stream, second, _, tmp = waves
    run(stream(), str(tmp / "out"), str(tmp / "ck"))
    second()
    return run(stream(), str(tmp / "out"), str(tmp / "ck"))


def test_hourly_windows_count_late_rows(spark, waves):
    got = _twice(marine.hourly_windows, waves)
    allrows = waves[2]
    tw = F.when(F.col("tw_c").between(-3, 40), F.col("tw_c"))
    ws = F.when(F.col("ws_m_s").between(0, 75), F.col("ws_m_s"))
    want = allrows.groupBy("stn_id", F.date_trunc("hour", "tm_kst").alias("w")).agg(
        F.count(F.lit(1)), F.avg(tw), F.max(ws))
    assert_same_rows(rows_of(got), rows_of(want))


def test_first_received_copy_kept_once(spark, waves):
    got = _twice(marine.first_received, waves)
    keys = [c for c in MARINE_OBS_COLUMNS if c != "received_at"]
    want = waves[2].groupBy(*keys).agg(F.min("received_at").alias("received_at"))
    assert_same_rows(rows_of(got), rows_of(want.select(*MARINE_OBS_COLUMNS)))


def test_latest_state_not_replaced_by_older_minute(spark, waves):
    got = _twice(marine.latest_state, waves)
    assert_same_rows(rows_of(got), rows_of(marine_ops.latest_marine_state(waves[2])))


def test_jump_alerts_follow_late_rows(spark, waves):
    stream, second, allrows, tmp = waves
    first = rows_of(marine.jump_alerts(stream(), str(tmp / "out"), str(tmp / "ck")))
    assert len(first) == 2          # 23:20 -> 23:30 and 23:30 -> 23:40 jump by 6
    second()
    got = marine.jump_alerts(stream(), str(tmp / "out"), str(tmp / "ck"))
    assert_same_rows(rows_of(got), rows_of(sequence.sea_temperature_jumps(allrows)))


def test_file_ingest_takes_each_path_once(spark, tmp_path):
    header = "TM_KST,STN_ID,STN_KO,LON_deg,LAT_deg,WH_m,WD_deg,WS_m/s,WS_GST,TW_C,TA_C,PA_hPa,HM_%"
    good = "202001011400,1,가람,127.0,37.0,1.0,90,3.0,5.0,15.0,10.0,1010.0,-99"
    p1, p2 = "landing/b1/marine/202001011400.csv", "landing/b2/marine/202001021400.csv"
    lines_schema = "line_id bigint, file_path string, line_no int, line string, arrived_at timestamp_ntz"
    a = [(1, p1, 1, "﻿" + header, T(2020, 1, 2)), (2, p1, 2, good, T(2020, 1, 2)), (3, p1, 3, "bad,line", T(2020, 1, 2)),
         (4, "landing/b1/marine/notes.txt", 1, "x", T(2020, 1, 2))]
    b = [(5, p1, 1, header, T(2020, 1, 5)), (6, p1, 2, good.replace("15.0", "99.0"), T(2020, 1, 5)),   # redelivery: ignored
         (7, p2, 1, header, T(2020, 1, 5)), (8, p2, 2, good.replace("202001011400", "202001021400"), T(2020, 1, 5))]
    root = str(tmp_path / "in")
    spark.createDataFrame(a, lines_schema).coalesce(1).write.parquet(f"{root}/wave=0")

    def stream():
        return spark.readStream.schema(lines_schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/wave=*")
    ingest.ingest_files(stream(), "marine", str(tmp_path / "out"), str(tmp_path / "ck"))
    spark.createDataFrame(b, lines_schema).coalesce(1).write.parquet(f"{root}/wave=1")
    got = ingest.ingest_files(stream(), "marine", str(tmp_path / "out"), str(tmp_path / "ck"))
    allrows = spark.createDataFrame(a + b, lines_schema)
    want = loads.load_marine(earliest_deliveries(allrows))[0]
    assert_same_rows(rows_of(got), rows_of(want))
    assert sorted(r.tw_c for r in got.collect()) == [15.0, 15.0]
    rejects = spark.table("raw_data.marine_kor_rejects")
    assert [(r.line_no, r.reason) for r in rejects.collect()] == [(3, "field_count")]


def test_file_ingest_keeps_later_lines_of_a_delivery(spark, tmp_path):
    # Made-up rows; the header of this file names its columns in another order.
    header = "STN_ID,TM_KST,STN_KO,LON_deg,LAT_deg,WH_m,WD_deg,WS_m/s,WS_GST,TW_C,TA_C,PA_hPa,HM_%"
    path, schema = "landing/b1/marine/202001011400.csv", "line_id bigint, file_path string, line_no int, line string, arrived_at timestamp_ntz"
    rows = [(i, path, i, header if i == 1 else f"{i},202001011400,가람,127.0,37.0,1.0,90,3.0,5.0,15.0,10.0,1010.0,-99", T(2020, 1, 2)) for i in range(1, 5)]
    root = str(tmp_path / "in")
    for wave, part in enumerate((rows[:2], rows[2:3], rows[3:])):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{root}/wave={wave}")
        stream = spark.readStream.schema(schema).parquet(f"{root}/wave=*")
        got = ingest.ingest_files(stream, "marine", str(tmp_path / "out"), str(tmp_path / "ck"))
    assert sorted(r.stn_id for r in got.collect()) == [2, 3, 4]
    assert spark.table("raw_data.marine_kor_rejects").count() == 0
