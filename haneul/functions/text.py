"""Text helpers: tokenisers, CSV field splitting, byte-order marks, typed parsing of fields.

Everything here is a built-in Spark expression, so it runs inside whole-stage code generation
with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"

# One CSV field after a separator: a double-quoted field (quotes doubled inside) that ends at a
# comma or the end of the line, or any run of non-comma characters.
_CSV_FIELD = r',("(?:[^"]|"")*"(?=,|$)|[^,]*)'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(c) -> Column:
    """Drop a leading U+FEFF."""
    return F.regexp_replace(_col(c), "^" + BOM, "")


def whitespace_tokens(c) -> Column:
    """Tokens separated by runs of white space, with no empty tokens at either end."""
    return F.regexp_extract_all(_col(c), F.lit(r"(\S+)"), 1)


def comma_tokens(c) -> Column:
    """Fields split at every comma, untrimmed."""
    return F.split(_col(c), ",", -1)


def csv_fields(c) -> Column:
    """Fields of one CSV line: split on commas, with optional double quotes around a field
    that may enclose commas. Quotes are removed and doubled quotes undone.

    Lines without a quote take a plain split; only quoted lines pay for the field pattern.
    """
    c = _col(c)
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_CSV_FIELD), 1), _unquote)
    return F.when(c.contains('"'), quoted).otherwise(F.split(c, ",", -1))


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(F.regexp_extract(f, r'^"(.*)"$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(f)


def strip_comment(c) -> Column:
    """A comment line without its leading '#' characters and white space."""
    return F.regexp_replace(_col(c), r"^[#\s]+", "")


def report_lines(body) -> Column:
    """Lines of a report body: BOM dropped, split at newlines, trailing carriage returns
    removed, and a final empty piece after the last newline ignored."""
    text = strip_bom(body)
    parts = F.split(text, "\n", -1)
    parts = F.transform(parts, lambda s: F.regexp_replace(s, "\r$", ""))
    return F.when(
        F.element_at(parts, -1) == "",
        F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))),
    ).otherwise(parts)


# --- typed parsing of delivered fields --------------------------------------------------------

def parse_int(c) -> Column:
    """An optional sign and digits only; anything else (a decimal point, a prefix) is null."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("int"))


def parse_double(c) -> Column:
    """A plain decimal number, with an exponent if need be; anything else (a type suffix, padding) is null."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), c.try_cast("double"))


def parse_compact_date(c) -> Column:
    """Strict yyyyMMdd: exactly eight digits naming a real day."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))
