"""Validity rules for measured values, and rounding.

Missing measurements arrive as codes (-99, -99.0, land temperatures also -99.9) rather than
nulls, so every statistic first decides which values are usable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_CODE = -99.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_temperature(c) -> Column:
    """A land temperature is usable when present and above the missing-value codes."""
    c = _col(c)
    return c.isNotNull() & (c > MISSING_CODE)


def valid_temperature(c) -> Column:
    """The temperature when usable, else null (so aggregates skip it)."""
    c = _col(c)
    return F.when(is_valid_temperature(c), c)


def is_coded(c) -> Column:
    """Land values at or below -99 are missing-value codes."""
    return _col(c) <= MISSING_CODE


def usable_marine(c) -> Column:
    """A marine measure when present and not the -99 code, else null."""
    c = _col(c)
    return F.when(c.isNotNull() & (c != MISSING_CODE), c)


def within(c, low: float, high: float) -> Column:
    """The value when inside [low, high], else null."""
    c = _col(c)
    return F.when(c.between(low, high), c)


def round2(c) -> Column:
    """Round half-up to two places.

    The value is first snapped to nine decimals, so a mean that is exactly x.xx5 in decimal
    rounds up even when its binary value falls a hair below (which depends on summation order).
    """
    return F.round(_col(c).cast("decimal(38,9)"), 2).cast("double")


def round_or_zero(c) -> Column:
    """Round half-up to two places; a null becomes 0."""
    return F.coalesce(round2(c), F.lit(0.0))


def calendar_year(c) -> Column:
    return F.year(_col(c))
