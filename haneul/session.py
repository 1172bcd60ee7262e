"""Session settings and the shared folders jobs write to.

Jobs never pick a machine-local folder on their own: checkpoints go to the folder the cluster
names in ``spark.checkpoint.dir`` and exported files go under ``spark.haneul.output.dir`` or, when that
is unset, the session's warehouse folder. Both are shared storage on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects: adaptive execution re-plans joins and partition counts from
# runtime statistics, splits skewed shuffle partitions, and times stay zone-free.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "haneul",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    The number of shuffle partitions stays the cluster's own unless given.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: the one the cluster names in ``spark.checkpoint.dir``, else
    the SparkContext's current one, else ``checkpoints`` under the output root (shared storage).

    Also makes it the SparkContext's checkpoint folder, so ``DataFrame.checkpoint()`` works.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = f"{output_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write exported files and stream state."""
    root = spark.conf.get("spark.haneul.output.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        root = root.rstrip("/") + "/haneul_exports"
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the output root for one run of a job."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"
