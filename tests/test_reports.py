"""Report parsing on small hand-made report bodies (made up for these tests)."""

from haneul.sources import reports as rp

SURFACE = "\n".join([
    "#p1", "#p2", "#p3", "#----",
    "#  1. TM : day", "#  2. STN : id", "#  3. TA_AVG : mean (C)",
    "#----", "#h1", "#h2", "#h3", "#h4",
    "20200101,108,1.5,=",
    "20200101,112,-99.0,=",
    "20200101,113",
    "#end",
]) + "\n"

STATION = "\r\n".join([
    "#p1",
    "# STN LON STN STN FCT BASIN",
    "# ID degee KO EN ID -----",
    " 1 127.5 가람 Garam 11A1 7",
    " 2 128.5 나루군 Naru Gun 11B2 8",
    " 3 129.5",
    "#end",
]) + "\r\n"

MARINE = "﻿" + "\n".join([
    "#p1", "#p2", "#p3", "#p4", "#p5",
    "# 1. TP : kind", "# 2. TW : sea temperature (C)",
    "# TM STN STN TW", "# KST ID KO C",
    "B, 202001011400, 1, 가람, 13.3, =",
    "C, 202001011358, 2, 나루, -99.0, =",
    "#end",
]) + "\n"


def _reports(spark, body, feed="surface", network=None):
    return spark.createDataFrame([(1, 10, "20200101", feed, network, body)],
                                 "run_id bigint, fetch_id bigint, period string, feed string, network string, body string")


def test_surface_report(spark):
    rows, rejects = rp.parse_surface_reports(_reports(spark, SURFACE))
    got = [(r.line_no, r.TM, r.STN, r.TA_AVG, r.WS_AVG) for r in rows.orderBy("line_no").collect()]
    assert got == [(13, "20200101", "108", "1.5", None), (14, "20200101", "112", "-99.0", None)]
    assert [(r.line_no, r.line) for r in rejects.collect()] == [(15, "20200101,113")]


def test_station_report_folds_split_names(spark):
    rows, rejects = rp.parse_station_reports(_reports(spark, STATION, "station", "SFC"))
    got = {r.STN_ID: (r.LON_degee, r.STN_EN, r.FCT_ID, r.BASIN) for r in rows.collect()}
    assert got == {"1": ("127.5", "Garam", "11A1", None), "2": ("128.5", "Naru Gun", "11B2", None)}
    assert rejects.count() == 1
    strict, _ = rp.parse_station_reports(_reports(spark, STATION, "station", "AWS"), fold_names=False)
    row2 = [r for r in strict.collect() if r.STN_ID == "2"][0]
    assert (row2.STN_EN, row2.FCT_ID, row2.BASIN) == ("Naru", "Gun", "11B2")


def test_marine_report(spark):
    rows, rejects = rp.parse_marine_reports(_reports(spark, MARINE, "marine"))
    got = [(r.TM_KST, r.STN_ID, r.STN_KO, r.TW_C, r.WH_m) for r in rows.orderBy("line_no").collect()]
    assert got == [("202001011400", "1", "가람", "13.3", None), ("202001011358", "2", "나루", "-99.0", None)]
    assert rejects.count() == 0


def test_field_dictionary(spark):
    df = _reports(spark, SURFACE).unionByName(_reports(spark, MARINE, "marine"))
    got = sorted(tuple(r) for r in rp.field_dictionary(df).collect())
    assert got == [("marine", 1, "TP", "kind"), ("marine", 2, "TW", "sea temperature (C)"),
                   ("surface", 1, "TM", "day"), ("surface", 2, "STN", "id"), ("surface", 3, "TA_AVG", "mean (C)")]


def test_layout_check(spark):
    df = _reports(spark, SURFACE).unionByName(_reports(spark, MARINE, "marine")) \
        .unionByName(_reports(spark, STATION, "station"))
    got = {r.feed: (r.has_bom, r.comment_lines, r.data_lines, r.header_fields, r.short_lines)
           for r in rp.layout_check(df).collect()}
    assert got == {"surface": (False, 13, 3, 3, 1), "marine": (True, 10, 2, 4, 0), "station": (False, 4, 3, 6, 1)}
