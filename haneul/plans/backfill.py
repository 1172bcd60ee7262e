"""Backfill jobs: request planning, resume points, and turning fetched reports into rows.

Fetching has side effects and Spark may recompute a stage, so the jobs that parse reports first
save the chosen raw reports (Parquet under the output root) and parse that saved copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haneul.functions.periods import normalized_feed
from haneul.operators import analytics
from haneul.operators import backfill as ops
from haneul.plans.analytics import write_land_analytics
from haneul.schemas import LOADED_TABLES, ORIGINAL_NAMES, SURFACE_DAILY_LABELS, SURFACE_DAILY_TABLE, SURFACE_SCHEMA
from haneul.session import output_root, run_folder
from haneul.sources import reports as rp
from haneul.sources.loads import bind_positional
from haneul.sources.sinks import write_dataset_csv, write_period_csv
from haneul.sources.tables import read_table
from haneul.sources.versions import commit, write_version


def _runs(spark, data_dir):
    return read_table(spark, data_dir, "backfill_runs")


def _fetches(spark, data_dir):
    return read_table(spark, data_dir, "report_fetches")


def daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """One request per day for land and station runs."""
    return ops.daily_calendar(_runs(spark, data_dir))


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """One snapshot request per day for marine runs."""
    return ops.snapshot_calendar(_runs(spark, data_dir))


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request address of every planned period."""
    return ops.request_urls(_runs(spark, data_dir))


def resume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned and accepted periods and the resume point of every run."""
    return ops.resume_backfill(_runs(spark, data_dir), _fetches(spark, data_dir))


def field_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documented fields of land and marine reports."""
    f = _fetches(spark, data_dir)
    ok = f.filter((F.col("status_code") == 200) & F.col("body").isNotNull()) \
        .withColumn("feed", normalized_feed("feed")).filter(F.col("feed").isin("surface", "marine"))
    return rp.field_dictionary(ok)


def report_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout of every successfully fetched report."""
    f = _fetches(spark, data_dir)
    ok = f.filter((F.col("status_code") == 200) & F.col("body").isNotNull()) \
        .withColumn("feed", normalized_feed("feed"))
    return rp.layout_check(ok)


def save_raw_reports(spark: SparkSession, reports: DataFrame, name: str) -> DataFrame:
    """Write the chosen raw reports once, to a folder of this run, and read that copy back for parsing."""
    path = run_folder(spark, f"raw_reports/{name}")
    reports.write.parquet(path)
    return spark.read.parquet(path)


def parsed_backfill(spark: SparkSession, data_dir: str, feed: str) -> tuple[DataFrame, DataFrame]:
    """(rows, lines with too few fields) of the reports that one feed's runs accept, from a saved copy of them.

    Land and marine runs accept one report per period before their first failed one; a station-list run its latest list.
    """
    runs, fetches = _runs(spark, data_dir), _fetches(spark, data_dir)
    if feed == "station":
        chosen = ops.chosen_attempts(fetches, keys=("run_id",)).join(fetches.select("fetch_id", "period"), "fetch_id")
        attempts = chosen.join(runs.filter(normalized_feed("feed") == feed).select("run_id", "network"), "run_id")
    else:
        attempts = ops.accepted_attempts(runs, fetches, feed)
    saved = save_raw_reports(spark, ops.with_bodies(attempts, fetches), feed)
    parse = {"surface": rp.parse_surface_reports, "marine": rp.parse_marine_reports, "station": rp.parse_station_reports}[feed]
    return parse(saved, keys=("run_id", "period"))


def save_outcome(spark: SparkSession, data_dir: str, feed: str, rejects: DataFrame) -> None:
    """Replaces ``raw_data.<feed>_backfill_rejects`` and ``raw_data.<feed>_backfill_resume``, where each run has to go on."""
    resume = resume_backfill(spark, data_dir).filter(F.col("feed") == feed)
    tables = {f"raw_data.{feed}_backfill_rejects": rejects, f"raw_data.{feed}_backfill_resume": resume}
    commit(spark, {name: write_version(rows, name) for name, rows in tables.items()})


def surface_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every accepted day of the land backfill runs; also writes one CSV folder per day and saves the outcome."""
    rows, rejects = parsed_backfill(spark, data_dir, "surface")
    write_period_csv(rows.drop("run_id", "line_no").hint("rebalance", "period"), f"{output_root(spark)}/backfill_csv/surface")
    save_outcome(spark, data_dir, "surface", rejects)
    return rows


def marine_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every accepted snapshot of the marine backfill runs; also writes one CSV folder per snapshot, headed by the
    original names, and saves the outcome."""
    rows, rejects = parsed_backfill(spark, data_dir, "marine")
    out = rows.drop("run_id", "line_no")
    out = out.select(*[F.col(c).alias(ORIGINAL_NAMES.get(c, c)) for c in out.columns])
    write_period_csv(out.hint("rebalance", "period"), f"{output_root(spark)}/backfill_csv/marine")
    save_outcome(spark, data_dir, "marine", rejects)
    return rows


def station_list_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station rows parsed from the latest successful station-list report of each run; replaces the station dataset CSV."""
    rows, rejects = parsed_backfill(spark, data_dir, "station")
    rows = rows.drop("period")
    write_dataset_csv(rows.drop("run_id", "line_no"), f"{output_root(spark)}/stations/stn_SFC_info")
    save_outcome(spark, data_dir, "station", rejects)
    return rows


def backfill_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report line that the three backfills set aside for having too few fields."""
    parts = [parsed_backfill(spark, data_dir, feed)[1].select(F.lit(feed).alias("feed"), "*") for feed in ("surface", "marine", "station")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def missing_file_backfills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfills that would fetch every day missing among the delivered daily files."""
    return ops.missing_file_backfills(read_table(spark, data_dir, "file_lines"))


def trace_requested_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every requested day got on its way into the observation tables."""
    return ops.trace_requested_days(_runs(spark, data_dir), _fetches(spark, data_dir), *[
        read_table(spark, data_dir, t) for t in ("file_lines", "surface_obs", "marine_obs")])


def replay_land_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the land table and both land analytics tables from fetched reports, without asking the service again.

    The latest accepted report of a day stands for it. Also replaces that day's CSV folder. All tables change together, with
    ``raw_data.surface_kor_rejects`` for lines that do not fit (their file_path is the report's day). Returns the daily table.
    """
    fetches = _fetches(spark, data_dir)
    attempts = ops.latest_of_period(ops.accepted_attempts(_runs(spark, data_dir), fetches, "surface"))
    texts, short = rp.parse_surface_reports(save_raw_reports(spark, ops.with_bodies(attempts, fetches), "replay"), keys=("period",), keep_line=True)
    write_period_csv(texts.drop("line_no", "line").hint("rebalance", "period"), f"{output_root(spark)}/backfill_csv/surface")

    bound = bind_positional(texts.select("period", "line_no", "line", F.array(*rp.SURFACE_NAMES).alias("fields")), SURFACE_SCHEMA)
    failed = bound.filter("_reason is not null").select("period", "line_no", "line", F.col("_reason").alias("reason"))
    rejects = failed.unionByName(short.select("period", "line_no", "line", F.lit("field_count").alias("reason")))
    table = LOADED_TABLES["surface"]
    written = {table: write_version(bound.filter("_reason is null").select(*SURFACE_SCHEMA.fieldNames()), table),
               f"{table}_rejects": write_version(rejects.select(F.lit("surface").alias("feed"), F.col("period").alias("file_path"), "line_no", "line", "reason"), table)}
    written |= write_land_analytics(written[table].read(spark), read_table(spark, data_dir, "land_stations"))
    commit(spark, written)
    daily = analytics.from_labels(spark.table(SURFACE_DAILY_TABLE), SURFACE_DAILY_LABELS)
    return analytics.order_by_time(daily.withColumn("station", F.col("station").cast("int")), "obs_date")


def planned_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every planned request: run_id, feed, period and address."""
    runs = _runs(spark, data_dir)
    urls = ops.request_urls(runs)
    feeds = runs.select("run_id", normalized_feed("feed").alias("feed"))
    return urls.join(feeds, "run_id").select("run_id", "feed", "period", "url")


def fetch_planned_reports(spark: SparkSession, data_dir: str, transport, parallelism: int = 8,
                          out_dir: str | None = None) -> DataFrame:
    """Fetch the report of every planned request and save the raw results (Parquet) before
    anything parses them; returns the saved rows. A failure is a row with its status and error.

    A run's periods after its first failure are still fetched here (they run in parallel); the
    resume point decides what is accepted.
    """
    from haneul.sources.fetch import fetch_reports
    fetched = fetch_reports(planned_requests(spark, data_dir), transport, parallelism)
    path = out_dir or f"{output_root(spark)}/fetched_reports"
    fetched.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
