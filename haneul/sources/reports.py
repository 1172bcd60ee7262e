"""Parsing fetched report bodies into rows, as Spark expressions (no Python on executors).

A report is annotated text: comment lines carry the layout and the other lines carry values.
Array functions work per report; lines are then exploded so per-line work runs in parallel.

* Land reports: comments start with '#'; the names are the second token of each numbered
  dictionary comment (the 5th comment through the 7th-from-last); values are comma separated.
* Marine reports: comments start with '#'; names join the tokens of the third-last and
  second-last comment as NAME_UNIT; values are separated by a comma and a space, after a leading
  platform letter and before a trailing terminator.
* Station lists: comments are lines containing '#'; names as for marine, but a unit containing
  '-' leaves the bare name; values are separated by white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haneul.functions.text import BOM, report_lines, strip_comment, whitespace_tokens

SURFACE_NAMES = [
    "TM", "STN", "WS_AVG", "WR_DAY", "WD_MAX", "WS_MAX", "WS_MAX_TM", "WD_INS", "WS_INS", "WS_INS_TM",
    "TA_AVG", "TA_MAX", "TA_MAX_TM", "TA_MIN", "TA_MIN_TM", "TD_AVG", "TS_AVG", "TG_MIN", "HM_AVG",
    "HM_MIN", "HM_MIN_TM", "PV_AVG", "EV_S", "EV_L", "FG_DUR", "PA_AVG", "PS_AVG", "PS_MAX",
    "PS_MAX_TM", "PS_MIN", "PS_MIN_TM", "CA_TOT", "SS_DAY", "SS_DUR", "SS_CMB", "SI_DAY", "SI_60M_MAX",
    "SI_60M_MAX_TM", "RN_DAY", "RN_D99", "RN_DUR", "RN_60M_MAX", "RN_60M_MAX_TM", "RN_10M_MAX",
    "RN_10M_MAX_TM", "RN_POW_MAX", "RN_POW_MAX_TM", "SD_NEW", "SD_NEW_TM", "SD_MAX", "SD_MAX_TM",
    "TE_05", "TE_10", "TE_15", "TE_30", "TE_50",
]
MARINE_NAMES = ["TM_KST", "STN_ID", "STN_KO", "LON_deg", "LAT_deg", "WH_m", "WD_deg", "WS_m/s", "WS_GST",
                "TW_C", "TA_C", "PA_hPa", "HM_%"]
STATION_NAMES = ["STN_ID", "LON_degee", "LAT_degree", "STN_SP", "HT_m", "HT_PA_m", "HT_TA_m", "HT_WD_m",
                 "HT_RN_m", "STN_AD", "STN_KO", "STN_EN", "FCT_ID", "LAW_ID", "BASIN"]

# Offsets of the land feed's field dictionary among its comments (Python-style: c[4:-6]).
SURFACE_DICT_FIRST, SURFACE_DICT_FROM_END = 5, 7
# Offsets of the marine feed's field dictionary among its comments (c[5:-3]).
MARINE_DICT_FIRST, MARINE_DICT_FROM_END = 6, 4


def has_bom(body) -> Column:
    return (F.col(body) if isinstance(body, str) else body).startswith(BOM)


def comment_slice(comments: Column, first: int, from_end: int) -> Column:
    """Comments from the ``first``-th through the ``from_end``-th from last (1-based), empty
    when there are too few."""
    length = F.greatest(F.size(comments) - (first - 1) - (from_end - 1), F.lit(0))
    return F.when(length > 0, F.slice(comments, first, length)).otherwise(F.array().cast("array<string>"))


def exploded_lines(reports: DataFrame, body: str = "body") -> DataFrame:
    """One row per line of each report: ``line_no`` (1-based) and ``text``; report columns kept."""
    return reports.select("*", F.posexplode(report_lines(F.col(body))).alias("_pos", "text")) \
        .withColumn("line_no", (F.col("_pos") + 1).cast("int")).drop("_pos")


def surface_names(body) -> Column:
    """Field names of a land report: second token of each dictionary comment."""
    lines = report_lines(body)
    comments = F.filter(lines, lambda s: s.startswith("#"))
    dictionary = comment_slice(comments, SURFACE_DICT_FIRST, SURFACE_DICT_FROM_END)
    return F.transform(dictionary, lambda s: F.get(whitespace_tokens(F.regexp_replace(s, "^#+", "")), 1))


def paired_names(body, comment_rule: str, drop_dash_units: bool) -> Column:
    """NAME_UNIT names from the third-last and second-last comments, cut to the shorter list."""
    lines = report_lines(body)
    if comment_rule == "contains":
        comments = F.filter(lines, lambda s: s.contains("#"))
    else:
        comments = F.filter(lines, lambda s: s.startswith("#"))
    comments = F.transform(comments, strip_comment)
    names = whitespace_tokens(F.try_element_at(comments, F.lit(-3)))
    units = whitespace_tokens(F.try_element_at(comments, F.lit(-2)))
    n = F.least(F.size(names), F.size(units))
    names, units = F.slice(names, 1, n), F.slice(units, 1, n)

    def join(a, b):
        joined = F.concat(a, F.lit("_"), b)
        return F.when(b.contains("-"), a).otherwise(joined) if drop_dash_units else joined
    return F.when(n > 0, F.zip_with(names, units, join)).otherwise(F.array().cast("array<string>"))


def _named_columns(names_col: str, values_col: str, wanted, rename=None) -> list[Column]:
    rename = rename or {}
    out = []
    for name in wanted:
        idx = F.array_position(F.col(names_col), name).cast("int")
        out.append(F.when(idx > 0, F.element_at(F.col(values_col), idx)).alias(rename.get(name, name)))
    return out


def _short_lines(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Lines with too few fields: as they came, with the fields found and the fields expected."""
    return lines.select(*keys, "line_no", F.col("text").alias("line"), F.size("values").alias("fields"), F.size("names").alias("expected"))


def parse_surface_reports(reports: DataFrame, keys=("run_id", "period"), delimiter: str = ",", keep_line: bool = False):
    """Land reports -> (rows of text values named by the report's dictionary, short lines).

    Data lines are split on ``delimiter`` untrimmed; surplus fields are dropped and a line with
    fewer fields than names is set aside. ``keep_line`` adds the line itself to the rows.
    """
    keys = list(keys)
    with_names = reports.select(*keys, "body", surface_names(F.col("body")).alias("names"))
    lines = exploded_lines(with_names).filter(~F.col("text").startswith("#") & (F.col("text") != ""))
    lines = lines.withColumn("values", F.split("text", delimiter, -1))
    short = F.size("values") < F.size("names")
    line = [F.col("text").alias("line")] if keep_line else []
    rows = lines.filter(~short).select(*keys, "line_no", *line, *_named_columns("names", "values", SURFACE_NAMES))
    rejects = _short_lines(lines.filter(short), keys)
    return rows, rejects


def parse_marine_reports(reports: DataFrame, keys=("run_id", "period")):
    """Marine reports -> (rows of 13 text values, short lines). Commas are deleted, tokens split
    on white space and the first (platform) and last (terminator) tokens dropped."""
    keys = list(keys)
    with_names = reports.select(*keys, "body", paired_names(F.col("body"), "starts", False).alias("names"))
    lines = exploded_lines(with_names).filter(~F.col("text").startswith("#") & (F.col("text") != ""))
    tokens = whitespace_tokens(F.regexp_replace("text", ",", ""))
    lines = lines.withColumn("values", F.slice(tokens, 2, F.greatest(F.size(tokens) - 2, F.lit(0))))
    short = F.size("values") < F.size("names")
    rename = {"WS_m/s": "WS_m_s", "HM_%": "HM_pct"}
    rows = lines.filter(~short).select(*keys, "line_no", *_named_columns("names", "values", MARINE_NAMES, rename))
    rejects = _short_lines(lines.filter(short), keys)
    return rows, rejects


def parse_station_reports(reports: DataFrame, keys=("run_id",), network: str | None = "network",
                          fold_names: bool = True):
    """Station lists -> (rows of 15 text values, short lines).

    A line with more tokens than names has a space inside its English name: the surplus is
    folded into STN_EN (``fold_names=False`` keeps the plain positional shift instead). BASIN is
    null for the SFC network.
    """
    keys = list(keys)
    cols = [*keys, "body"] + ([network] if network else [])
    with_names = reports.select(*cols, paired_names(F.col("body"), "contains", True).alias("names"))
    lines = exploded_lines(with_names).filter(~F.col("text").contains("#") & (F.col("text") != ""))
    tok = whitespace_tokens(F.col("text"))
    t, k = F.size(tok), F.size("names")
    p = F.array_position(F.col("names"), "STN_EN").cast("int")
    extra = t - k
    folded = F.concat(
        F.slice(tok, 1, F.greatest(p - 1, F.lit(0))),
        F.array(F.array_join(F.slice(tok, p, extra + 1), " ")),
        F.slice(tok, p + extra + 1, F.greatest(k - p, F.lit(0))),
    )
    values = F.when(F.lit(fold_names) & (extra > 0) & (p > 0), folded).otherwise(tok)
    lines = lines.withColumn("values", values)
    short = t < k
    rows = lines.filter(~short).select(*keys, "line_no", *([network] if network else []),
                                       *_named_columns("names", "values", STATION_NAMES))
    if network:
        sfc = F.col(network).isNull() | (F.upper(F.trim(F.col(network))) == "SFC")
        rows = rows.withColumn("BASIN", F.when(~sfc, F.col("BASIN"))).drop(network)
    rejects = _short_lines(lines.filter(short), keys)
    return rows, rejects


def field_dictionary(reports: DataFrame, feed_col: str = "feed") -> DataFrame:
    """Position, name and description of each documented field of land and marine reports."""
    lines = report_lines(F.col("body"))
    comments = F.filter(lines, lambda s: s.startswith("#"))
    stripped = F.transform(comments, strip_comment)
    entries = (F.when(F.col(feed_col) == "surface",
                      comment_slice(comments, SURFACE_DICT_FIRST, SURFACE_DICT_FROM_END))
                .when(F.col(feed_col) == "marine",
                      comment_slice(stripped, MARINE_DICT_FIRST, MARINE_DICT_FROM_END)))
    ex = reports.select(F.col(feed_col).alias("feed"), F.explode(entries).alias("entry"))
    e = strip_comment(F.col("entry"))
    out = ex.select(
        "feed",
        F.regexp_extract(e, r"^([0-9]+)\.", 1).try_cast("int").alias("position"),
        F.trim(F.regexp_extract(e, r"^[0-9]+\.([^:]*):", 1)).alias("name"),
        F.trim(F.regexp_extract(e, r"^[^:]*:(.*)$", 1)).alias("description"),
    )
    return out.distinct()


def layout_check(reports: DataFrame, feed_col: str = "feed") -> DataFrame:
    """Line counts, header width and short data lines of each report, before parsing."""
    feed = F.col("feed")

    def is_comment(s):
        return F.when(feed == "station", s.contains("#")).otherwise(s.startswith("#"))

    def fields(s):
        return (F.when(feed == "surface", F.size(F.split(s, ",", -1)))
                 .when(feed == "marine", F.size(whitespace_tokens(F.regexp_replace(s, ",", ""))) - 2)
                 .otherwise(F.size(whitespace_tokens(s))))

    base = reports.select("fetch_id", F.col(feed_col).alias("feed"), has_bom("body").alias("has_bom"),
                          report_lines(F.col("body")).alias("lines"))
    split = base.select("fetch_id", "feed", "has_bom",
                        F.filter("lines", is_comment).alias("comments"),
                        F.filter("lines", lambda s: ~is_comment(s) & (s != "")).alias("data"))
    third_last = whitespace_tokens(strip_comment(F.try_element_at(F.col("comments"), F.lit(-3))))
    header_fields = F.when(
        feed == "surface",
        F.greatest(F.size("comments") - (SURFACE_DICT_FIRST - 1) - (SURFACE_DICT_FROM_END - 1), F.lit(0)),
    ).otherwise(F.coalesce(F.size(third_last), F.lit(0)))
    sized = split.withColumn("header_fields", header_fields.cast("int"))
    return sized.select(
        "fetch_id", "feed", "has_bom", F.size("comments").cast("int").alias("comment_lines"),
        F.size("data").cast("int").alias("data_lines"), "header_fields",
        F.size(F.filter("data", lambda s: fields(s) < F.col("header_fields"))).cast("int").alias("short_lines"),
    )
