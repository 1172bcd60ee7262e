"""Fetching reports for planned requests, in parallel on the executors.

Requests are rows (run_id, feed, period, url). They are spread over ``parallelism`` partitions,
which caps how many requests run at once, and each partition calls a transport on its batch of
addresses with ``mapInPandas``. A transport takes a list of addresses and returns one
(status_code, body, error) per address, at once or one after another; a failure never raises, it comes back as an error with
a null or non-200 status. Fetching has side effects and Spark may rerun a task, so callers save
the fetched rows before parsing them.
"""

from __future__ import annotations

import datetime
import time
import urllib.error
import urllib.request

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

FETCH_FIELDS = [
    StructField("requested_at", TimestampNTZType()),
    StructField("status_code", IntegerType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
]


class HttpTransport:
    """Plain HTTP GET with a timeout and bounded retries.

    ``key`` is appended to each address as ``authKey`` at request time only; it is never part
    of a stored row. ``charset`` decodes the body (reports may be EUC-KR).
    """

    def __init__(self, key: str | None = None, timeout: float = 30.0, retries: int = 2,
                 backoff: float = 1.0, charset: str = "utf-8"):
        self.key, self.timeout, self.retries, self.backoff, self.charset = key, timeout, retries, backoff, charset

    def _address(self, url: str) -> str:
        return url if not self.key else f"{url}&authKey={self.key}"

    def fetch_one(self, url: str):
        last_error = None
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(self._address(url), timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode(self.charset, errors="replace"), None
            except urllib.error.HTTPError as e:
                body = e.read().decode(self.charset, errors="replace") if e.fp else None
                if e.code < 500:
                    return e.code, body, f"HTTP {e.code}"
                last_error = (e.code, body, f"HTTP {e.code}")
            except Exception as e:  # time-outs, refused connections, bad addresses
                last_error = (None, None, type(e).__name__)
            time.sleep(self.backoff * (attempt + 1))
        return last_error

    def __call__(self, urls):
        return (self.fetch_one(u) for u in urls)


def fetch_reports(requests: DataFrame, transport, parallelism: int = 8) -> DataFrame:
    """Fetch every request's report: request columns plus requested_at, status_code, body and
    error. ``parallelism`` bounds the number of concurrent requests."""
    schema = StructType(list(requests.schema.fields) + FETCH_FIELDS)

    def run(batches):
        for pdf in batches:
            stamps, results = [datetime.datetime.now()], []
            for result in transport(pdf["url"].tolist()):
                results.append(result)
                stamps.append(datetime.datetime.now())
            stamps.pop()  # each address is asked for when the one before has its answer
            out = pdf.copy()
            out["requested_at"] = pd.to_datetime(pd.Series(stamps, dtype="object"))
            out["status_code"] = pd.array([r[0] for r in results], dtype="Int32")
            out["body"] = [r[1] for r in results]
            out["error"] = [r[2] for r in results]
            yield out

    return requests.repartition(parallelism).mapInPandas(run, schema)
