"""Incremental ingest of delivered CSV files into a lasting table, on Structured Streaming.

The input is a stream of delivered lines (file_path, line_no, line, arrived_at, line_id) in
arrival order; a delivery is all lines sharing a path and an arrival time. Each path is taken
once, at its earliest delivery, and loaded exactly as the batch loads load one file. The lines of
that delivery may arrive over several micro-batches, its header first.

The first micro-batch of a checkpoint starts the table anew and every later one adds its rows under the batch's number,
once. So a run stopped at any point goes on without repeating or missing a file. Rejected lines go to ``<table>_rejects`` in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haneul.schemas import LOADED_TABLES
from haneul.sources.deliveries import csv_lines, earliest_deliveries
from haneul.sources.loads import write_load
from haneul.sources.versions import add_batch, commit
from haneul.streaming.sinks import read_batches, write_batch_folder


def start_file_ingest(lines_stream: DataFrame, feed: str, state: str, checkpoint: str, table: str | None = None):
    """Start ingesting one feed's files from ``lines_stream`` into ``table``; processes what is available and
    stops. ``state`` keeps the paths taken so far and their headers."""
    feed = feed.lower()
    table = table or LOADED_TABLES[feed]
    spark = lines_stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        lines = csv_lines(batch, feed)
        taken = read_batches(spark, f"{state}/taken", before=batch_id)
        if taken is None:
            first = loaded = earliest_deliveries(lines).persist()
        else:
            taken = taken.distinct()
            later = lines.join(taken, ["file_path", "arrived_at"], "left_semi")
            first = earliest_deliveries(lines.join(taken, "file_path", "left_anti")).unionByName(later).persist()
            # Later lines of a delivery are read by the header that came before them.
            headers = read_batches(spark, f"{state}/headers", before=batch_id)
            loaded = first.unionByName(headers.join(later.select("file_path").distinct(), "file_path", "left_semi"))
        written = write_load(loaded, feed, table)
        write_batch_folder(first.filter(F.col("line_no") == 1), f"{state}/headers", batch_id)
        write_batch_folder(first.select("file_path", "arrived_at").distinct(), f"{state}/taken", batch_id)
        if batch_id:
            add_batch(spark, str(batch_id), written)
        else:
            commit(spark, written)
        first.unpersist()
        batch.unpersist()

    return (lines_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def ingest_files(lines_stream: DataFrame, feed: str, state: str, checkpoint: str, table: str | None = None) -> DataFrame:
    """Run ``start_file_ingest`` to completion and return the table as it is then."""
    start_file_ingest(lines_stream, feed, state, checkpoint, table).awaitTermination()
    return lines_stream.sparkSession.table(table or LOADED_TABLES[feed.lower()])
