"""Typed loads of delivered CSV lines, with rejected lines set aside.

Each data line is split into fields once; every field is then parsed by its column type with
built-in expressions. A line is rejected whole, with reason ``field_count`` when it has the wrong
number of fields and ``type`` when a non-empty field does not parse. Accepted plus rejected lines
always equal the input lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StructType

from haneul.functions.text import csv_fields, parse_compact_date, parse_double, parse_int
from haneul.schemas import MARINE_HEADER_TO_COLUMN, MARINE_SCHEMA, STATION_SCHEMA, SURFACE_SCHEMA
from haneul.sources.deliveries import csv_lines, latest_deliveries, with_headers
from haneul.sources.versions import Version, write_sides

REJECT_COLUMNS = ["feed", "file_path", "line_no", "line", "reason"]


def _parse(raw: Column, dtype) -> Column:
    """Parse one text field; '' is null; a non-empty field that fails is null too (flagged apart)."""
    text = F.when(raw != "", raw)
    if isinstance(dtype, IntegerType):
        return parse_int(text)
    if isinstance(dtype, DoubleType):
        return parse_double(text)
    if isinstance(dtype, DateType):
        return parse_compact_date(text)
    return text


def _bind(df: DataFrame, raws: dict, schema: StructType, count_ok: Column, raw_override: dict | None = None) -> DataFrame:
    """Add typed columns and a ``_reason`` (null when accepted) to ``df``.

    ``raws`` maps column name -> raw text expression; ``raw_override`` gives, per column, a
    function from the raw field to the text that is parsed (for instance a cut timestamp).
    Fields are extracted and parsed in one projection and checked in the next; each parsed
    value is used twice there, so the optimizer keeps the projections apart and every field is
    parsed once.
    """
    raw_override = raw_override or {}
    names = [f.name for f in schema.fields]
    step = df.select("*", count_ok.alias("_count_ok"), *[raws[n].alias(f"_raw_{n}") for n in names])
    typed = []
    for field in schema.fields:
        src = F.col(f"_raw_{field.name}")
        if field.name in raw_override:
            src = raw_override[field.name](src)
        typed.append(_parse(src, field.dataType).alias(field.name))
    step = step.select(*df.columns, "_count_ok", *[f"_raw_{n}" for n in names], *typed)
    any_failure = F.lit(False)
    for n in names:
        any_failure = any_failure | (F.coalesce(F.col(f"_raw_{n}") != "", F.lit(False)) & F.col(n).isNull())
    reason = F.when(~F.col("_count_ok"), "field_count").when(any_failure, "type")
    return step.select(*df.columns, *names, reason.alias("_reason"))


def bind_positional(data: DataFrame, schema: StructType) -> DataFrame:
    """Bind ``fields`` by position to ``schema``; the field count must equal the width."""
    n = len(schema.fields)
    raws = {f.name: F.get(F.col("fields"), i) for i, f in enumerate(schema.fields)}
    return _bind(data, raws, schema, F.size("fields") == n)


def bind_by_header(data: DataFrame, schema: StructType, header_to_column: dict,
                   cut_day_column: str | None = None) -> DataFrame:
    """Bind ``fields`` through each file's ``header_fields``; absent columns are null.

    The field count must equal the header's. ``cut_day_column`` names a column read from its
    first eight characters (a minute key cut to its day).
    """
    col_to_header = {v: k for k, v in header_to_column.items()}
    raws = {}
    for f in schema.fields:
        idx = F.array_position(F.col("header_fields"), col_to_header[f.name])
        raws[f.name] = F.when(idx > 0, F.try_element_at(F.col("fields"), idx.cast("int")))
    override = {}
    if cut_day_column:
        override[cut_day_column] = lambda raw: F.substring(raw, 1, 8)
    count_ok = F.coalesce(F.size("fields") == F.size("header_fields"), F.lit(False))
    return _bind(data, raws, schema, count_ok, override)


SCHEMAS = {"station": STATION_SCHEMA, "surface": SURFACE_SCHEMA, "marine": MARINE_SCHEMA}


def bound_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Every data line of the latest deliveries of one feed's CSV files, with its typed columns and the ``_reason``
    for setting it aside, null for accepted lines.

    Marine fields bind through each file's own header, so reordered or missing columns load right; others bind by position.
    """
    latest = latest_deliveries(csv_lines(lines, feed))
    if feed == "marine":
        return bind_by_header(with_headers(latest), MARINE_SCHEMA, MARINE_HEADER_TO_COLUMN, "tm_kst")
    return bind_positional(latest.filter(F.col("line_no") > 1).withColumn("fields", csv_fields("line")), SCHEMAS[feed])


def load_feed(lines: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected lines) of one feed."""
    bound = bound_lines(lines, feed)
    accepted = bound.filter(F.col("_reason").isNull()).select(*SCHEMAS[feed].fieldNames())
    rejected = bound.filter(F.col("_reason").isNotNull()).select(
        F.lit(feed).alias("feed"), "file_path", "line_no", "line", F.col("_reason").alias("reason"))
    return accepted, rejected


def write_load(lines: DataFrame, feed: str, table: str) -> dict[str, Version]:
    """Writes accepted rows and rejected lines of one feed side by side, in one pass over its lines.

    Returns the new versions of ``table`` and of ``<table>_rejects``. Together they hold every data line; commit them to make them current.
    """
    accepted = F.col("_reason").isNull()
    rejected = {"feed": F.lit(feed), "file_path": F.col("file_path"), "line_no": F.col("line_no"), "line": F.col("line"), "reason": F.col("_reason")}
    names = SCHEMAS[feed].fieldNames()
    sides = bound_lines(lines, feed).select(*names, *[F.when(~accepted, c).alias(n) for n, c in rejected.items()])
    return write_sides(sides, F.col("reason").isNull(), {table: names, f"{table}_rejects": REJECT_COLUMNS})


def load_stations(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Station lists -> (typed 14-column rows, rejected lines)."""
    return load_feed(lines, "station")


def load_surface(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily land files -> (typed 56-column rows, rejected lines)."""
    return load_feed(lines, "surface")


def load_marine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Marine snapshot files -> (typed 13-column rows, rejected lines)."""
    return load_feed(lines, "marine")


def load_rejects(lines: DataFrame) -> DataFrame:
    """Every delivered line the three typed loads set aside, with its reason."""
    parts = [load_feed(lines, feed)[1] for feed in SCHEMAS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])

