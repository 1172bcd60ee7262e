"""The typed loads, rejects, merged feed and delivery checks against a plain-Python reading of the
same rules over the delivered lines."""

import csv
import datetime as dt
import re

import pandas as pd
import pytest

from haneul.operators import files
from haneul.schemas import MARINE_HEADER_TO_COLUMN, SAFE_NAMES, STATION_SCHEMA, SURFACE_SCHEMA
from haneul.sources import loads
from haneul.sources.tables import read_table

from .compare import assert_same_rows, rows_of

BOM = "﻿"


def _fields(line):
    return next(csv.reader([line])) if line != "" else [""]


def _int(s):
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        raise ValueError(s)
    v = int(s)
    if not -2**31 <= v < 2**31:
        raise ValueError(s)
    return v


def _date(s):
    if not re.fullmatch(r"[0-9]{8}", s):
        raise ValueError(s)
    return dt.datetime.strptime(s, "%Y%m%d").date()


def _double(s):
    return float(s)


def _parse(schema, names, values):
    out = []
    for field, v in zip(schema.fields, values):
        if v is None or v == "":
            out.append(None)
            continue
        t = field.dataType.typeName()
        out.append(_int(v) if t == "integer" else _date(v) if t == "date" else _double(v) if t == "double" else v)
    return tuple(out)


def _latest_files(data_dir, feed, which="latest"):
    df = pd.read_parquet(f"{data_dir}/file_lines.parquet")
    df = df[df.file_path.str.endswith(".csv")]
    df = df[df.file_path.str.split("/").str[2].str.lower() == feed]
    pick = df.groupby("file_path").arrived_at.transform("max" if which == "latest" else "min")
    df = df[df.arrived_at == pick].sort_values(["file_path", "line_no"])
    for path, g in df.groupby("file_path"):
        header = g[g.line_no == 1].line.iloc[0]
        yield path, header[1:] if header.startswith(BOM) else header, g[g.line_no > 1]


def brute_load(data_dir, feed, which="latest"):
    accepted, rejected = [], []
    schema = {"surface": SURFACE_SCHEMA, "station": STATION_SCHEMA}.get(feed)
    for path, header, data in _latest_files(data_dir, feed, which):
        head = _fields(header)
        for r in data.itertuples():
            f = _fields(r.line)
            if feed == "marine":
                if len(f) != len(head):
                    rejected.append((feed, path, r.line_no, r.line, "field_count"))
                    continue
                by_name = dict(zip(head, f))
                vals = [by_name.get(h) for h in MARINE_HEADER_TO_COLUMN]
                if vals[0] is not None:
                    vals[0] = vals[0][:8]
                from haneul.schemas import MARINE_SCHEMA
                try:
                    accepted.append(_parse(MARINE_SCHEMA, None, vals))
                except ValueError:
                    rejected.append((feed, path, r.line_no, r.line, "type"))
                continue
            if len(f) != len(schema.fields):
                rejected.append((feed, path, r.line_no, r.line, "field_count"))
                continue
            try:
                accepted.append(_parse(schema, None, f))
            except ValueError:
                rejected.append((feed, path, r.line_no, r.line, "type"))
    return accepted, rejected


@pytest.mark.parametrize("feed", ["surface", "station", "marine"])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_loads_match_plain_python(spark, sf_dir, odd_dir, feed, folder):
    data_dir = sf_dir if folder == "sf" else odd_dir
    lines = read_table(spark, data_dir, "file_lines")
    acc, rej = {"surface": loads.load_surface, "station": loads.load_stations, "marine": loads.load_marine}[feed](lines)
    want_acc, want_rej = brute_load(data_dir, feed)
    assert_same_rows(rows_of(acc), want_acc)
    assert_same_rows(rows_of(rej), want_rej)


def test_merge_feed_matches_plain_python(spark, sf_dir):
    lines = read_table(spark, sf_dir, "file_lines")
    got = files.merge_feed(lines, "marine")
    names = []
    parsed = []
    for path, header, data in _latest_files(sf_dir, "marine"):
        head = _fields(header)
        parsed.append((head, data))
    firsts = {}
    for path, header, _ in _latest_files(sf_dir, "marine"):
        firsts.setdefault(header, path)
    for header in sorted(firsts, key=firsts.get):
        for n in _fields(header):
            if n not in names:
                names.append(n)
    assert got.columns == [SAFE_NAMES.get(n, n) for n in names]
    want = []
    for head, data in parsed:
        for r in data.itertuples():
            f = _fields(r.line)
            if len(f) > len(head):
                continue
            by_name = dict(zip(head, f))
            row = [by_name.get(n, "") or "" for n in names]
            row[names.index("TM_KST")] = row[names.index("TM_KST")][:8]
            want.append(tuple(row))
    assert_same_rows(rows_of(got), want)


def test_delivery_checks(spark, sf_dir):
    lines = read_table(spark, sf_dir, "file_lines")
    df = pd.read_parquet(f"{sf_dir}/file_lines.parquet")
    want = []
    for path, g in df.groupby("file_path"):
        deliveries = {a: set(zip(x.line_no, x.line)) for a, x in g.groupby("arrived_at")}
        if len(deliveries) >= 2:
            sets = list(deliveries.values())
            same = all(s == sets[0] for s in sets) and len(set(g.groupby("arrived_at").size())) == 1
            want.append((path, len(deliveries), min(deliveries).to_pydatetime(), max(deliveries).to_pydatetime(), same))
    assert_same_rows(rows_of(files.duplicate_file_deliveries(lines)), want)
    drift = {(r.feed, r.header): (r.files, r.first_file, r.columns) for r in files.header_drift_report(lines).collect()}
    expect = {}
    for feed in ("surface", "station", "marine"):
        for path, header, _ in _latest_files(sf_dir, feed):
            n, first, cols = expect.get((feed, header), (0, path, len(header.split(","))))
            expect[(feed, header)] = (n + 1, min(first, path), cols)
    assert drift == expect
