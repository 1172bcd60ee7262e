"""Fetching planned requests with an in-process transport (made up for the test), then deciding
the accepted prefix and the resume point from what came back."""

import datetime as dt

from pyspark.sql import functions as F

from haneul.operators import backfill
from haneul.sources.fetch import HttpTransport, fetch_reports


class FlakyTransport:
    """Answers 200 with a tiny report, except 503 for addresses of the listed days."""

    def __init__(self, failing_days):
        self.failing_days = set(failing_days)

    def __call__(self, urls):
        out = []
        for u in urls:
            if any(f"tm={d}" in u for d in self.failing_days):
                out.append((503, None, "HTTP 503"))
            else:
                out.append((200, "#p\n20200101,1,=\n", None))
        return out


def test_fetch_then_resume(spark):
    now = dt.datetime(2024, 1, 1)
    runs = spark.createDataFrame([(1, "surface", "20200101", "20200104", None, None, now)],
                                 "run_id bigint, feed string, start_text string, end_text string, stn_filter string, "
                                 "network string, created_at timestamp_ntz")
    requests = backfill.request_urls(runs).withColumn("feed", F.lit("surface"))
    fetched = fetch_reports(requests.select("run_id", "feed", "period", "url"), FlakyTransport(["20200103"]), 3)
    rows = {r.period: (r.status_code, r.body is not None) for r in fetched.collect()}
    assert rows == {"20200101": (200, True), "20200102": (200, True), "20200103": (503, False), "20200104": (200, True)}
    attempts = fetched.withColumn("fetch_id", F.monotonically_increasing_id())
    got = backfill.resume_backfill(runs, attempts).collect()[0]
    assert (got.periods, got.accepted, got.resume_period) == (4, 2, "20200103")


def test_access_key_is_added_only_at_request_time():
    t = HttpTransport(key="made-up-key")
    url = "https://obs-api.example.net/typ01/sfc_daily.php?tm=20200101&disp=1&help=1"
    assert t._address(url).endswith("&authKey=made-up-key")
    assert "authKey" not in url
