"""Publishing only what changed.

A listing names files on two sides, ``local`` and ``remote``. Each local key is planned as
``upload`` (absent remotely), ``skip`` (same size) or ``replace`` (different size); keys found
only remotely are never touched. On Spark the same plan drives a dynamic partition overwrite:
only the partitions that are new or changed are written, and every other target partition stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haneul.operators.marine import latest_row_per_key
from haneul.sources.versions import commit, current_version, write_version

SIDES = ("local", "remote")


class ListingError(ValueError):
    """The listings are not fit to plan from; nothing was written."""


def validate_listings(listings: DataFrame) -> None:
    """Refuse listings with unknown sides, missing keys or negative sizes, before any write."""
    bad = listings.filter(
        ~F.col("side").isin(*SIDES) | F.col("object_key").isNull() | F.col("size_bytes").isNull()
        | (F.col("size_bytes") < 0)
    ).limit(1).count()
    if bad:
        raise ListingError("listings contain rows with an unknown side, a missing key or a bad size")


def current_listing(listings: DataFrame, side: str) -> DataFrame:
    """One row per key of one side: the latest modified, then the largest listing id."""
    rows = listings.filter(F.col("side") == side).select("object_key", "modified_at", "listing_id", "size_bytes", "etag")
    return latest_row_per_key(rows, ["object_key"], ["modified_at", "listing_id"])


def sync_plan(listings: DataFrame, compare_etag: bool = False) -> DataFrame:
    """Per local key: the action and the sizes compared. Keys match exactly (case and spaces).

    With ``compare_etag`` a same-size file with a different content hash is also replaced.
    """
    local = current_listing(listings, "local").select(
        "object_key", F.col("size_bytes").alias("local_size"), F.col("etag").alias("_local_etag"))
    remote = current_listing(listings, "remote").select(
        "object_key", F.col("size_bytes").alias("remote_size"), F.col("etag").alias("_remote_etag"))
    joined = local.join(remote, "object_key", "left")
    changed = F.col("local_size") != F.col("remote_size")
    if compare_etag:
        changed = changed | ~F.col("_local_etag").eqNullSafe(F.col("_remote_etag"))
    action = F.when(F.col("remote_size").isNull(), "upload").when(changed, "replace").otherwise("skip")
    return joined.select("object_key", action.alias("action"), "local_size", "remote_size")


def sent_files(listings: DataFrame, plan: DataFrame) -> DataFrame:
    """The local entries that the plan uploads or replaces."""
    return current_listing(listings, "local").join(plan.filter(F.col("action") != "skip"), "object_key", "left_semi")


def published_listing(listings: DataFrame, plan: DataFrame) -> DataFrame:
    """The remote listing after publishing: uploaded and replaced keys take their local row,
    every other remote key (skipped or remote-only) stays as it was."""
    local = current_listing(listings, "local")
    remote = current_listing(listings, "remote")
    moved = plan.filter(F.col("action").isin("upload", "replace")).select("object_key")
    sent = local.join(moved, "object_key", "left_semi")
    kept = remote.join(moved, "object_key", "left_anti")
    return kept.unionByName(sent)


def partition_listing(rows: DataFrame, partition_col: str, side: str) -> DataFrame:
    """One entry per partition, as a listing of files: its number of rows as size, and a hash of all its rows, in any order, as etag."""
    values = [F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns]).cast("decimal(38,0)")]
    return rows.groupBy(F.col(partition_col).cast("string").alias("object_key")).agg(F.count(F.lit(1)).alias("size_bytes"), F.sum(values[0]).cast("string").alias("etag")) \
        .select(F.lit(side).alias("side"), "*", F.lit(None).cast("timestamp_ntz").alias("modified_at"), F.lit(0).cast("bigint").alias("listing_id"))


def publish_changed_partitions(source: DataFrame, partition_col: str, target_path: str, manifest: str) -> DataFrame:
    """Bring the Parquet dataset at ``target_path`` up to date with ``source`` by writing only partitions that are new or changed.

    The table ``manifest`` lists what was published before. Partitions with the same rows, and those that only the target has, keep their
    files untouched. A run that fails before the manifest changes is repeated in full by the next one. Returns the plan.
    """
    spark = source.sparkSession
    local = partition_listing(source, partition_col, "local")
    known = current_version(spark, manifest)
    remote = known.read(spark) if known else local.limit(0)
    listings = local.unionByName(remote.withColumn("side", F.lit("remote")))
    plan = write_version(sync_plan(listings, compare_etag=True), f"{manifest}_plan")
    planned = plan.read(spark)
    moved = planned.filter(F.col("action") != "skip").select("object_key")
    changed = source.join(F.broadcast(moved) if moved.count() < 100_000 else moved, source[partition_col].cast("string") == F.col("object_key"), "left_semi")
    (changed.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(target_path))
    commit(spark, {f"{manifest}_plan": plan, manifest: write_version(published_listing(listings, planned), manifest)})
    return planned


# DuckDB SQL stating the publish plan over the table object_listings.
PUBLISH_CHANGED_FILES_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY side, object_key ORDER BY modified_at DESC, listing_id DESC) AS rn
                 FROM object_listings) WHERE rn = 1),
l AS (SELECT object_key, size_bytes FROM cur WHERE side = 'local'),
r AS (SELECT object_key, size_bytes FROM cur WHERE side = 'remote')
SELECT l.object_key,
       CASE WHEN r.object_key IS NULL THEN 'upload' WHEN l.size_bytes = r.size_bytes THEN 'skip' ELSE 'replace' END AS action,
       l.size_bytes AS local_size, r.size_bytes AS remote_size
FROM l LEFT JOIN r ON l.object_key = r.object_key
"""
