"""Backfill bounds and period keys.

Bounds are typed by people, so each is read by its own format: text containing '-' is dashed
(``yyyy-MM-dd``, marine ``yyyy-MM-dd HH:mm``), other text is compact (``yyyyMMdd``, marine
``yyyyMMddHHmm``). Impossible dates and any other text read as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_feed(c) -> Column:
    """Feed name trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))


def parse_day_bound(c) -> Column:
    """A day bound as a date, or null when unreadable."""
    t = F.trim(_col(c))
    dashed = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
    compact = F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))
    return F.when(t.contains("-"), dashed).otherwise(compact)


def parse_minute_bound(c) -> Column:
    """A marine bound as a zone-free minute timestamp, or null when unreadable."""
    t = F.trim(_col(c))
    dashed = F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm")),
    )
    compact = F.when(t.rlike(r"^[0-9]{12}$"), F.try_to_timestamp(t, F.lit("yyyyMMddHHmm")))
    return F.when(t.contains("-"), dashed).otherwise(compact).cast("timestamp_ntz")


def day_key(c) -> Column:
    """A date as compact yyyyMMdd text."""
    return F.date_format(_col(c), "yyyyMMdd")


def minute_key(c) -> Column:
    """A timestamp as compact yyyyMMddHHmm text."""
    return F.date_format(_col(c), "yyyyMMddHHmm")


def timestamp_to_day_key(c) -> Column:
    """Cut a yyyyMMddHHmm key (or any value's text) to its first eight characters."""
    return F.substring(_col(c).cast("string"), 1, 8)
