"""Reading a folder of CSV files as numbered lines: a round trip through files Spark writes
(rows made up for the test), with a non-CSV file that must be ignored."""

from pyspark.sql import functions as F

from haneul.functions.text import csv_fields, strip_bom
from haneul.sources.csv_folder import scan_csv_folder
from haneul.sources.sinks import write_dataset_csv

from .compare import assert_same_rows, rows_of


def test_scan_round_trip(spark, tmp_path):
    rows = [("20200101", "1", "가람, 부이", "-99"), ("20200102", "2", "나루", ""), ("20200102", "2", "나루", "")]
    df = spark.createDataFrame(rows, "TM_KST string, STN_ID string, STN_KO string, HM_pct string")
    folder = str(tmp_path / "merged")
    write_dataset_csv(df.coalesce(1), folder)
    (tmp_path / "merged" / "notes.txt").write_text("not a csv\n")
    lines = scan_csv_folder(spark, folder)
    assert lines.filter(~F.col("file_path").endswith(".csv")).count() == 0
    header = lines.filter(F.col("line_no") == 1).select(strip_bom("line").alias("h")).collect()
    assert [h.h for h in header] == ["TM_KST,STN_ID,STN_KO,HM_pct"]
    data = lines.filter(F.col("line_no") > 1).select(csv_fields("line").alias("f"))
    got = [tuple(r.f) for r in data.collect()]
    assert_same_rows(got, [tuple(v if v is not None else "" for v in r) for r in rows])
