"""Saved tables: what a failed or repeated write leaves behind."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from haneul.sources.sinks import replace_table
from haneul.sources.versions import add_batch, commit, current_version, find_table, write_partitions, write_version


def failing(spark):
    return spark.range(100, numPartitions=4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))


def test_a_failed_replacement_leaves_the_table(spark):
    replace_table(spark.range(5), "raw_data.kept")
    with pytest.raises(PySparkException):
        replace_table(failing(spark), "raw_data.kept")
    assert spark.table("raw_data.kept").count() == 5


def test_earlier_results_stay_readable(spark):
    replace_table(spark.range(5), "raw_data.read_before")
    before = spark.table("raw_data.read_before")
    replace_table(spark.range(9).select(F.col("id").cast("string").alias("other")), "raw_data.read_before")
    assert (before.count(), before.columns, spark.table("raw_data.read_before").count()) == (5, ["id"], 9)


def test_tables_change_together(spark):
    def both():
        return spark.table("raw_data.first").count(), spark.table("analytics.second").count()

    commit(spark, {n: write_version(spark.range(2), n) for n in ("raw_data.first", "analytics.second")})
    with pytest.raises(PySparkException):
        commit(spark, {"raw_data.first": write_version(spark.range(7), "raw_data.first"), "analytics.second": write_version(failing(spark), "analytics.second")})
    assert both() == (2, 2)
    commit(spark, {n: write_version(spark.range(7), n) for n in ("raw_data.first", "analytics.second")})
    assert both() == (7, 7)


def test_a_batch_is_added_once(spark):
    replace_table(spark.range(3), "raw_data.growing")
    for batch, rows in (("1", spark.range(3, 5)), ("1", spark.range(3, 5)), ("2", spark.range(5, 6))):
        add_batch(spark, batch, {"raw_data.growing": write_version(rows, "raw_data.growing")})
    assert sorted(r[0] for r in spark.table("raw_data.growing").collect()) == list(range(6))
    assert current_version(spark, "raw_data.growing").read(spark).count() == 6


def test_partitions_are_replaced_without_touching_what_was_saved(spark):
    def rows(first, last, version):
        ids = spark.range(first, last)
        return ids.select("id", F.lit(version).alias("v"), F.when(F.col("id") > 0, F.concat(F.lit("it's 1/"), F.col("id") % 3)).alias("part"))

    def saved(frame):
        return sorted((r["id"], r["v"]) for r in frame.collect())

    name = "raw_data.by_part"
    replace_table(rows(0, 6, 1), name, ["part"])
    before = current_version(spark, name).read(spark)
    with pytest.raises(PySparkException):
        commit(spark, {name: write_partitions(failing(spark).selectExpr("id", "2 AS v", "'x' AS part"), name)})
    assert saved(spark.table(name)) == [(i, 1) for i in range(6)]
    # Both writers start from the same state and replace different partitions.
    one, other = write_partitions(rows(0, 1, 2), name), write_partitions(rows(4, 5, 2), name)
    commit(spark, {name: one})
    commit(spark, {name: other})
    want = [(0, 2), (2, 1), (3, 1), (4, 2), (5, 1)]
    assert saved(spark.table(name)) == saved(current_version(spark, name).read(spark)) == want
    assert saved(before) == [(i, 1) for i in range(6)]
    commit(spark, {name: write_partitions(rows(0, 0, 3), name)})
    assert saved(spark.table(name).where("part IS NULL")) == [(0, 2)] and saved(spark.table(name)) == want


def test_another_session_finds_a_table(spark):
    replace_table(spark.range(4).withColumn("part", F.col("id") % 2), "raw_data.shared", ["part"])
    spark.sql("DROP TABLE raw_data.shared")  # the catalog of a new session is empty
    assert find_table(spark, "raw_data.shared") and spark.table("raw_data.shared").where("part = 1").count() == 2
    assert not find_table(spark, "raw_data.never_saved")
