"""Continuously maintained marine results on Structured Streaming.

Inputs are streams of marine observation rows in arrival order. Results are kept in Parquet
datasets, to which every micro-batch adds so that repeating it changes nothing (see
``haneul.streaming.sinks``), and the stream's progress in its checkpoint. So a restart resumes
without losing or double-counting rows.

* ``hourly_windows``: per station and event-time hour, every row counted however late.
* ``first_received``: repeated deliveries dropped, the first-received copy kept.
* ``latest_state``: the latest reading of each station.
* ``jump_alerts``: sudden sea-temperature changes, recomputed for the days a batch touches.
* ``watermarked_hourly``: hourly means that close once the watermark passes, late rows dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haneul.operators.marine import latest_marine_state
from haneul.operators.sequence import sea_temperature_jumps
from haneul.schemas import MARINE_OBS_COLUMNS
from haneul.streaming.sinks import path_exists, read_batches, touched_partitions, upsert_partitions, write_batch_folder


def _run(writer, checkpoint: str):
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _greatest_wind():
    return F.max(F.when(F.col("ws_m_s").between(0, 75), F.col("ws_m_s"))).alias("ws_max")


def _maintained(marine_stream: DataFrame, partial, combined, out_path: str, checkpoint: str) -> DataFrame:
    """Results that grow with the stream and need every late row.

    Each micro-batch saves its ``partial`` result in a folder of its own, which a replay of the batch replaces; nothing
    saved is ever rewritten and the stream keeps no state. Reading gives all partial results ``combined``.
    """
    spark = marine_stream.sparkSession
    _run(marine_stream.writeStream.foreachBatch(lambda batch, batch_id: write_batch_folder(partial(batch), out_path, batch_id)), checkpoint)
    saved = read_batches(spark, out_path)
    return combined(partial(spark.createDataFrame([], marine_stream.schema)) if saved is None else saved)


def hourly_windows(marine_stream: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Hourly windows of observation time per station; every row counts once, however late."""
    def partial(rows):
        tw = F.when(F.col("tw_c").between(-3, 40), F.col("tw_c"))
        return (rows.groupBy(F.col("stn_id").cast("bigint").alias("stn_id"), F.window("tm_kst", "1 hour").alias("w"))
                .agg(F.count(F.lit(1)).alias("obs"), F.sum(tw).alias("tw_sum"), F.count(tw).alias("tw_count"), _greatest_wind())
                .withColumn("window_start", F.col("w.start")).drop("w"))

    def combined(parts):
        return parts.groupBy("stn_id", "window_start").agg(
            F.sum("obs").alias("obs"), F.try_divide(F.sum("tw_sum"), F.sum("tw_count")).alias("tw_mean"), F.max("ws_max").alias("ws_max"))

    return _maintained(marine_stream, partial, combined, out_path, checkpoint)


READING_KEYS = [c for c in MARINE_OBS_COLUMNS if c != "received_at"]


def first_received(marine_stream: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """One row per distinct reading (all columns but received_at, nulls equal) with its least
    received_at, however often it is delivered."""
    def firsts(rows):
        return rows.groupBy(*READING_KEYS).agg(F.min("received_at").alias("received_at")).select(*MARINE_OBS_COLUMNS)

    return _maintained(marine_stream, firsts, firsts, out_path, checkpoint)


def latest_state(marine_stream: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """The latest reading of every station: greatest observation minute, then arrival, then the
    other columns left to right. A late row with an older minute never replaces a newer one."""
    return _maintained(marine_stream, latest_marine_state, latest_marine_state, out_path, checkpoint)


def jump_alerts(marine_stream: DataFrame, out_root: str, checkpoint: str, max_gap_hours: int = 3) -> DataFrame:
    """Sea-temperature jump alerts kept equal to the batch result over all rows received.

    Each batch merges its readings (greatest value per station and minute) into a readings store
    partitioned by day, then recomputes the alerts of the days it touched and of the following
    days (a late reading can change which readings are consecutive) from those days and the day
    before. Every recomputed day is rewritten, with a marker row so an emptied day is cleared.
    """
    readings_path, alerts_path = f"{out_root}/readings", f"{out_root}/alerts"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.filter(F.col("tw_c").between(-3, 40)).groupBy("stn_id", "tm_kst").agg(F.max("tw_c").alias("tw_c"))
        new = new.withColumn("obs_day", F.to_date("tm_kst"))
        from haneul.session import checkpoint_dir
        checkpoint_dir(spark)
        if path_exists(spark, readings_path):
            old = spark.read.parquet(readings_path).filter(F.col("obs_day").isin(touched_partitions(new, "obs_day")))
            new = old.select(*new.columns).unionByName(new).groupBy("stn_id", "tm_kst", "obs_day") \
                .agg(F.max("tw_c").alias("tw_c"))
        # Materialised before the store is rewritten, since it was read from the store.
        new = new.checkpoint()
        upsert_partitions(new.select("stn_id", "tm_kst", "tw_c", "obs_day"), readings_path, ["stn_id", "tm_kst"], "obs_day")
        touched = new.select("obs_day").distinct()
        days = touched.unionByName(touched.select(F.date_add("obs_day", 1).alias("obs_day"))).distinct()
        context = days.unionByName(days.select(F.date_sub("obs_day", 1).alias("obs_day"))).distinct()
        readings = spark.read.parquet(readings_path).filter(F.col("obs_day").isin(touched_partitions(context, "obs_day")))
        alerts = sea_temperature_jumps(readings.select("stn_id", "tm_kst", "tw_c"), max_gap_hours) \
            .withColumn("obs_day", F.to_date("tm_kst")).join(days, "obs_day", "left_semi")
        markers = days.select(F.lit(None).cast("bigint").alias("stn_id"), F.lit(None).cast("timestamp_ntz").alias("prev_tm"),
                              F.lit(None).cast("timestamp_ntz").alias("tm_kst"), F.lit(None).cast("double").alias("prev_tw"),
                              F.lit(None).cast("double").alias("tw_c"), F.lit(None).cast("double").alias("jump"), "obs_day")
        out = alerts.select(*markers.columns).unionByName(markers)
        (out.checkpoint().write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("obs_day").parquet(alerts_path))

    _run(marine_stream.writeStream.foreachBatch(sink), checkpoint)
    spark = marine_stream.sparkSession
    cols = ["stn_id", "prev_tm", "tm_kst", "prev_tw", "tw_c", "jump"]
    if not path_exists(spark, alerts_path):
        return spark.createDataFrame([], "stn_id bigint, prev_tm timestamp_ntz, tm_kst timestamp_ntz, "
                                         "prev_tw double, tw_c double, jump double")
    return spark.read.parquet(alerts_path).filter(F.col("stn_id").isNotNull()).select(*cols)


def event_time(c) -> "F.Column":
    """A zone-free local timestamp as a TIMESTAMP that reads the same wall-clock time in UTC,
    since watermarks need TIMESTAMP. Hour windows on it fall on the local hours."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c), F.lit("UTC"))


def watermarked_hourly(marine_stream: DataFrame, out_path: str, checkpoint: str, delay: str = "6 hours") -> DataFrame:
    """Hourly per-station means of observation time, closed once the event-time watermark
    (greatest observation minute seen minus ``delay``) passes the hour; rows older than the
    watermark are dropped and the state of closed hours is freed. Closed hours are appended to
    a Parquet file sink, which records each batch once."""
    timed = marine_stream.withColumn("_event", event_time("tm_kst")).withWatermark("_event", delay)
    agg = timed.groupBy("stn_id", F.window("_event", "1 hour").alias("w")).agg(
        F.date_trunc("hour", F.min("tm_kst")).alias("window_start"), F.count(F.lit(1)).alias("obs"),
        F.avg(F.when(F.col("tw_c").between(-3, 40), F.col("tw_c"))).alias("tw_mean"), _greatest_wind())
    out = agg.select(F.col("stn_id").cast("bigint").alias("stn_id"), "window_start", "obs", "tw_mean", "ws_max")
    _run(out.writeStream.outputMode("append").format("parquet").option("path", out_path), checkpoint)
    return marine_stream.sparkSession.read.parquet(out_path)


# DuckDB SQL stating the final result of the hourly windows over the table marine_obs.
HOURLY_WINDOWS_SQL = """
SELECT stn_id, time_bucket(INTERVAL 1 HOUR, tm_kst) AS window_start, count(*) AS obs,
       avg(CASE WHEN tw_c BETWEEN -3 AND 40 THEN tw_c END) AS tw_mean,
       max(CASE WHEN ws_m_s BETWEEN 0 AND 75 THEN ws_m_s END) AS ws_max
FROM marine_obs GROUP BY 1, 2
"""

# DuckDB SQL stating the final result of first-received de-duplication over the table marine_obs.
FIRST_RECEIVED_SQL = """
SELECT tm_kst, stn_id, stn_ko, lon_deg, lat_deg, wh_m, wd_deg, ws_m_s, ws_gst, tw_c, ta_c, pa_hpa, hm_percent, tp,
       min(received_at) AS received_at
FROM marine_obs GROUP BY ALL
"""
