"""Each step of the weather workflow as a job over the tables of a data folder.

The end-to-end jobs compose these steps; running one alone shows its intermediate result (for
inspection, debugging and testing) over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haneul.functions.periods import (
    day_key,
    minute_key,
    normalized_feed,
    parse_day_bound,
    parse_minute_bound,
    timestamp_to_day_key as day_key_of,
)
from haneul.functions.text import comma_tokens, report_lines, whitespace_tokens
from haneul.operators import analytics, backfill
from haneul.operators import files as file_ops
from haneul.schemas import STATION_SCHEMA, SURFACE_DAILY_LABELS
from haneul.session import output_root
from haneul.sources import loads
from haneul.sources import reports as rp
from haneul.sources.csv_folder import scan_csv_folder as scan_folder
from haneul.sources.sinks import replace_table as replace, write_dataset_csv as write_dataset
from haneul.sources.tables import read_table


def _ok_reports(spark, data_dir, feeds) -> DataFrame:
    f = read_table(spark, data_dir, "report_fetches")
    return f.filter((F.col("status_code") == 200) & F.col("body").isNotNull()) \
        .withColumn("feed", normalized_feed("feed")).filter(F.col("feed").isin(*feeds))


# --- sources and sinks ---------------------------------------------------------------------------

def parse_surface_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every successfully fetched land report parsed into text rows."""
    return rp.parse_surface_reports(_ok_reports(spark, data_dir, ["surface"]), keys=("fetch_id", "run_id", "period"))[0]


def parse_station_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every successfully fetched station list parsed into text rows (BASIN kept only off SFC)."""
    runs = read_table(spark, data_dir, "backfill_runs").select("run_id", "network")
    reports = _ok_reports(spark, data_dir, ["station"]).join(runs, "run_id", "left")
    return rp.parse_station_reports(reports, keys=("fetch_id", "run_id"))[0]


def parse_marine_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every successfully fetched marine report parsed into text rows."""
    return rp.parse_marine_reports(_ok_reports(spark, data_dir, ["marine"]), keys=("fetch_id", "run_id", "period"))[0]


def scan_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged marine feed as a CSV folder, then read every ``.csv`` in it back as lines."""
    merged = file_ops.merge_feed(read_table(spark, data_dir, "file_lines"), "marine")
    folder = f"{output_root(spark)}/scanned/merged_marine"
    write_dataset(merged, folder)
    return scan_folder(spark, folder)


def write_dataset_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the station dataset as headed UTF-8 CSV and read it back as text."""
    stations, _ = loads.load_stations(read_table(spark, data_dir, "file_lines"))
    folder = f"{output_root(spark)}/datasets/station_surface_kor"
    write_dataset(stations, folder)
    return spark.read.option("header", True).csv(folder)


def load_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered land lines bound by position to the typed 56-column schema (accepted rows)."""
    return loads.load_surface(read_table(spark, data_dir, "file_lines"))[0]


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or fully replace the typed station table from the station list."""
    stations = read_table(spark, data_dir, "land_stations").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in STATION_SCHEMA.fields])
    return spark.table(replace(stations, "raw_data.station_surface_kor"))


# --- projections and predicates ------------------------------------------------------------------

def split_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every fetched report with whether each is a comment (station lists: contains
    '#'; other feeds: starts with '#')."""
    reports = _ok_reports(spark, data_dir, ["surface", "marine", "station"])
    lines = rp.exploded_lines(reports.select("fetch_id", "feed", "body")).drop("body")
    comment = F.when(F.col("feed") == "station", F.col("text").contains("#")).otherwise(F.col("text").startswith("#"))
    return lines.select("fetch_id", "feed", "line_no", comment.alias("is_comment"), "text")


def header_from_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names of each land report, from its numbered field dictionary."""
    reports = _ok_reports(spark, data_dir, ["surface"])
    return reports.select("fetch_id", F.posexplode(rp.surface_names(F.col("body"))).alias("pos", "name")) \
        .select("fetch_id", (F.col("pos") + 1).alias("position"), "name")


def header_from_two_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names of each marine report and station list, joined from a name and a unit row."""
    reports = _ok_reports(spark, data_dir, ["marine", "station"])
    names = F.when(F.col("feed") == "station", rp.paired_names(F.col("body"), "contains", True)) \
        .otherwise(rp.paired_names(F.col("body"), "starts", False))
    return reports.select("fetch_id", "feed", F.posexplode(names).alias("pos", "name")) \
        .select("fetch_id", "feed", (F.col("pos") + 1).alias("position"), "name")


def tokens_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each land report value paired with its column name by position (surplus values dropped),
    in long form: fetch_id, line_no, name, value."""
    reports = _ok_reports(spark, data_dir, ["surface"]).select("fetch_id", "body")
    named = reports.select("fetch_id", "body", rp.surface_names(F.col("body")).alias("names"))
    lines = rp.exploded_lines(named).filter(~F.col("text").startswith("#") & (F.col("text") != ""))
    values = comma_tokens("text")
    pairs = F.arrays_zip(F.col("names").alias("name"), F.slice(values, 1, F.size("names")).alias("value"))
    return lines.filter(F.size(values) >= F.size("names")).select(
        "fetch_id", "line_no", F.explode(pairs).alias("p")).select("fetch_id", "line_no", "p.name", "p.value")


def drop_network_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station rows with BASIN kept only for networks other than SFC."""
    return parse_station_reports(spark, data_dir)


def select_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily land table under the Korean display labels."""
    daily = analytics.surface_daily(read_table(spark, data_dir, "surface_obs"), read_table(spark, data_dir, "land_stations"))
    return analytics.select_and_label(daily, SURFACE_DAILY_LABELS)


def temperature_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily land rows whose highest, mean and lowest temperatures are all at least -20 C."""
    daily = analytics.surface_daily(read_table(spark, data_dir, "surface_obs"), read_table(spark, data_dir, "land_stations"))
    return analytics.temperature_floor(daily)


# --- joins, aggregates, windows, sorts, sets -----------------------------------------------------

def station_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every land observation with its station's name and position (null when unlisted)."""
    return analytics.station_left_join(read_table(spark, data_dir, "surface_obs"), read_table(spark, data_dir, "land_stations"))


def yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded yearly means of the floored daily land table, with the rows behind each."""
    daily = analytics.surface_daily(read_table(spark, data_dir, "surface_obs"), read_table(spark, data_dir, "land_stations"))
    kept = analytics.temperature_floor(daily)
    return kept.groupBy(F.year("obs_date").alias("year")).agg(
        F.avg("ta_max").alias("ta_max_mean"), F.avg("ta_avg").alias("ta_avg_mean"),
        F.avg("ta_min").alias("ta_min_mean"), F.count(F.lit(1)).alias("rows"))


def success_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted periods of every run: those before its first period that never succeeded."""
    marked = backfill.accepted_calendar(read_table(spark, data_dir, "backfill_runs"),
                                        read_table(spark, data_dir, "report_fetches"))
    return marked.filter("accepted").select("run_id", "feed", "period", "seq")


def year_over_year_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each yearly mean's change from the previous listed year."""
    out = analytics.annual_temperature(read_table(spark, data_dir, "surface_obs"), read_table(spark, data_dir, "land_stations"))
    return out.select("year", "ta_max_change", "ta_avg_change", "ta_min_change")


def order_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily marine table in ascending date order."""
    return analytics.marine_daily(read_table(spark, data_dir, "marine_obs"))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marine files appended by column name (absent columns empty, repeats kept)."""
    return file_ops.merge_feed(read_table(spark, data_dir, "file_lines"), "marine")


# --- scalar functions ----------------------------------------------------------------------------

def timestamp_to_day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marine minute keys and the day keys cut from them."""
    m = read_table(spark, data_dir, "marine_obs").select("stn_id", minute_key("tm_kst").alias("tm_key"))
    return m.withColumn("day_key", day_key_of("tm_key"))


def blank_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land observations as export text: nulls become empty text, codes stay."""
    obs = read_table(spark, data_dir, "surface_obs")
    return obs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in obs.columns])


def parse_period_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bounds read each by its own format and written compactly (null when unreadable)."""
    runs = read_table(spark, data_dir, "backfill_runs")
    marine = normalized_feed("feed") == "marine"
    return runs.select(
        "run_id", normalized_feed("feed").alias("feed"), "start_text", "end_text",
        F.when(marine, minute_key(parse_minute_bound("start_text"))).otherwise(day_key(parse_day_bound("start_text"))).alias("start_key"),
        F.when(marine, minute_key(parse_minute_bound("end_text"))).otherwise(day_key(parse_day_bound("end_text"))).alias("end_key"),
    )


def calendar_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar year of every land observation day."""
    return read_table(spark, data_dir, "surface_obs").select("stn", "tm", F.year("tm").alias("year"))


def round_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means rounded half-up to two places, with rounded changes that start at 0."""
    return analytics.annual_temperature(read_table(spark, data_dir, "surface_obs"), read_table(spark, data_dir, "land_stations"))


def tokenize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-line tokens of every report by its feed's rule: land on commas, marine on white space
    after deleting commas (platform and terminator dropped), station lists on white space."""
    reports = _ok_reports(spark, data_dir, ["surface", "marine", "station"]).select("fetch_id", "feed", "body")
    lines = reports.select("fetch_id", "feed", F.posexplode(report_lines(F.col("body"))).alias("pos", "text"))
    comment = F.when(F.col("feed") == "station", F.col("text").contains("#")).otherwise(F.col("text").startswith("#"))
    data = lines.filter(~comment & (F.col("text") != ""))
    marine_tok = whitespace_tokens(F.regexp_replace("text", ",", ""))
    tokens = (F.when(F.col("feed") == "surface", comma_tokens("text"))
               .when(F.col("feed") == "marine", F.slice(marine_tok, 2, F.greatest(F.size(marine_tok) - 2, F.lit(0))))
               .otherwise(whitespace_tokens("text")))
    return data.select("fetch_id", "feed", (F.col("pos") + 1).alias("line_no"), tokens.alias("tokens"))


# --- DuckDB SQL stating some step results --------------------------------------------------------

CALENDAR_YEAR_SQL = "SELECT stn, tm, CAST(year(tm) AS INTEGER) AS year FROM surface_obs"

STATION_LEFT_JOIN_SQL = """
SELECT a.*, b.stn_ko, b.lon_degree, b.lat_degree FROM surface_obs a LEFT JOIN land_stations b ON a.stn = b.stn_id
"""

TEMPERATURE_FLOOR_SQL = """
SELECT a.tm AS obs_date, a.stn AS station, b.stn_ko, b.lon_degree, b.lat_degree, a.ta_avg, a.ta_max, a.ta_min, a.hm_avg, a.rn_d99
FROM surface_obs a LEFT JOIN land_stations b ON a.stn = b.stn_id
WHERE a.ta_max >= -20 AND a.ta_avg >= -20 AND a.ta_min >= -20
"""

YEARLY_MEANS_SQL = """
SELECT CAST(year(a.tm) AS INTEGER) AS year, avg(a.ta_max) AS ta_max_mean, avg(a.ta_avg) AS ta_avg_mean,
       avg(a.ta_min) AS ta_min_mean, count(*) AS rows
FROM surface_obs a LEFT JOIN land_stations b ON a.stn = b.stn_id
WHERE a.ta_max >= -20 AND a.ta_avg >= -20 AND a.ta_min >= -20 GROUP BY 1
"""

TIMESTAMP_TO_DAY_KEY_SQL = """
SELECT stn_id, strftime(tm_kst, '%Y%m%d%H%M') AS tm_key, substr(strftime(tm_kst, '%Y%m%d%H%M'), 1, 8) AS day_key FROM marine_obs
"""
