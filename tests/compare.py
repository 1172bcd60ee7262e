"""Result comparison for tests: Spark rows against DuckDB rows, as multisets."""

import datetime
import decimal
import math

import duckdb

TABLES = ("land_stations", "buoy_stations", "surface_obs", "marine_obs", "backfill_runs",
          "report_fetches", "file_lines", "object_listings")


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):+.4f}"))
        elif isinstance(v, (datetime.date, datetime.datetime)):
            out.append((1, v.isoformat()))
        else:
            out.append((1, str(v)))
    return out


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(got, want, rel=1e-6, abs_tol=1e-6):
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"width {len(g)} != {len(w)}"
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), \
                    f"row {i}: {g} != {w}"
            else:
                assert a == b, f"row {i}: {g} != {w}"
