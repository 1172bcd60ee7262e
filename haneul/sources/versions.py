"""Saved tables as versions, so that a failed write never harms what was saved before.

A save writes its rows to a new folder. Only when all of them are there does a commit make that folder the table's
current version. One commit may name several tables, which then change together or not at all. Commits are numbered files in
``<warehouse>/_commits``; each lists the current version of every saved table, and the highest number counts. Of two writers of
one number the second starts again from what the first has written.

A version may also replace single partitions of a table. Its other partitions then stay in the folders of earlier versions.

Earlier versions stay on disk, so that results read from them remain readable. Remove them once nobody does.
Spark looks up the partitions of a catalog table only when a query runs, so ``spark.table`` on a partitioned table follows later
commits; ``Version.read`` always gives the rows of that version.
The warehouse needs a file system that renames in one step and refuses to rename onto an existing name, as HDFS does.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"  # what Spark names the folder of rows without a partition value


class Version(NamedTuple):
    """Rows written for a table: their folder, their schema as JSON and the columns they are partitioned by.

    ``partitions`` gives the folder of each partition where they don't all lie in ``path``.
    """

    path: str
    schema: str
    partition_by: list[str]
    partitions: dict[str, str] | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        schema = StructType.fromJson(json.loads(self.schema))
        reader = spark.read.schema(schema)
        if self.partitions is not None:
            roots = {folder.rpartition("/")[0] for folder in self.partitions.values()}
            parts = [reader.option("basePath", root).parquet(*[f for f in self.partitions.values() if f.rpartition("/")[0] == root]) for root in sorted(roots)]
            return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], schema))
        return (reader if self.partition_by else reader.option("recursiveFileLookup", True)).parquet(self.path)


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def _files(spark: SparkSession, path: str):
    """The Hadoop path and the file system it lies in."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Renames a file or folder in one step; False if the target exists already."""
    jvm, (here, fs), (there, _) = spark.sparkContext._jvm, _files(spark, source), _files(spark, target)
    fs.mkdirs(there.getParent())
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = jvm.java.lang.reflect.Array.newInstance(jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename"), 0)
    try:
        context.rename(here, there, options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for the next version of a table."""
    database, _, table = name.rpartition(".")
    return f"{_warehouse(spark)}/{database or 'default'}.db/{table}/{uuid.uuid4().hex}"


def write_version(df: DataFrame, name: str, partition_by=None) -> Version:
    """Writes the rows of a table's next version. The table stays as it is until ``commit``."""
    path = new_folder(df.sparkSession, name)
    df.write.partitionBy(*(partition_by or [])).parquet(path)
    return Version(path, df.schema.json(), list(partition_by or []))


def write_partitions(df: DataFrame, name: str) -> Version:
    """Writes new versions of those partitions of a saved table that ``df`` has rows for; the table has one partition column.

    On ``commit`` all others stay as they are then, so writers of different partitions don't disturb each other.
    """
    current = current_version(df.sparkSession, name)
    columns = StructType.fromJson(json.loads(current.schema)).fieldNames()
    written = write_version(df.select(*columns), name, current.partition_by)
    return written._replace(schema=current.schema, partitions=_partitions(df.sparkSession, written))


def _partitions(spark: SparkSession, version: Version) -> dict[str, str]:
    """The folder of each partition by its ``column=value`` name."""
    if version.partitions is not None:
        return version.partitions
    folder, fs = _files(spark, version.path)
    names = [f.getPath().getName() for f in fs.listStatus(folder) if f.isDirectory()]
    return {name: f"{version.path}/{name}" for name in names if "=" in name}


def _latest(spark: SparkSession) -> tuple[int, dict[str, Version]]:
    folder, fs = _files(spark, f"{_warehouse(spark)}/_commits")
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith("_")]
    if not numbers:
        return 0, {}
    stream = fs.open(_files(spark, f"{_warehouse(spark)}/_commits/{max(numbers):012}.json")[0])
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return max(numbers), {name: Version(*v) for name, v in json.loads(text).items()}


def commit(spark: SparkSession, versions: dict[str, Version]) -> None:
    """Makes all the given versions current, in one step."""
    log = f"{_warehouse(spark)}/_commits"
    while True:
        number, tables = _latest(spark)
        changed = {name: v if v.partitions is None or name not in tables else v._replace(partitions=_partitions(spark, tables[name]) | v.partitions)
                   for name, v in versions.items()}
        draft = f"{log}/_{uuid.uuid4().hex}"
        path, fs = _files(spark, draft)
        stream = fs.create(path)
        stream.write(bytearray(json.dumps(tables | changed, ensure_ascii=False).encode()))
        stream.close()
        if move(spark, draft, f"{log}/{number + 1:012}.json"):
            break
        fs.delete(path, False)
    for name, version in changed.items():
        _register(spark, name, version)


def current_version(spark: SparkSession, name: str) -> Version | None:
    """The committed version of a table, whichever session wrote it, or None."""
    return _latest(spark)[1].get(name)


def find_table(spark: SparkSession, name: str) -> bool:
    """True if a table has been saved; this session's catalog then shows its current version."""
    version = current_version(spark, name)
    if version:
        _register(spark, name, version)
    return version is not None


def _register(spark: SparkSession, name: str, version: Version) -> None:
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.', 1)[0]}`")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in StructType.fromJson(json.loads(version.schema)))
    layout = f"PARTITIONED BY ({', '.join(version.partition_by)})" if version.partition_by else "OPTIONS (recursiveFileLookup 'true')"
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {layout} LOCATION '{version.path}'")
    if version.partitions:
        parts = []
        for part, folder in version.partitions.items():
            column, _, value = part.partition("=")
            value = "null" if value == NULL_PARTITION else "'{}'".format(unquote(value).replace("\\", "\\\\").replace("'", "\\'"))
            parts.append(f"PARTITION (`{column}` = {value}) LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(parts)}")
    elif version.partition_by and version.partitions is None:
        spark.catalog.recoverPartitions(name)


def add_batch(spark: SparkSession, batch: str, rows: dict[str, Version]) -> None:
    """Adds the rows of one batch to saved, unpartitioned tables, each only if it has no batch of that name yet.

    A batch is moved into a table's folder whole, so readers see all of it or nothing, and repeating a batch changes nothing.
    """
    for name, written in rows.items():
        current = current_version(spark, name)
        if not move(spark, written.path, f"{current.path}/batch-{batch}"):
            path, fs = _files(spark, written.path)
            fs.delete(path, True)
        _register(spark, name, current)


def write_sides(df: DataFrame, first: Column, sides: dict[str, list[str]]) -> dict[str, Version]:
    """Writes the next versions of two tables in one pass over ``df``.

    ``sides`` names the tables and their columns. Rows for which ``first`` is true go to the first, all others to the second.
    """
    spark, (name, *_) = df.sparkSession, sides
    folder = new_folder(spark, name)
    df.withColumn("side", F.when(first, 0).otherwise(1)).write.partitionBy("side").parquet(folder)
    written = {}
    for side, (name, columns) in enumerate(sides.items()):
        written[name] = Version(f"{folder}/side={side}", df.select(*columns).schema.json(), [])
        path, fs = _files(spark, written[name].path)
        fs.mkdirs(path)  # a side without rows has no folder yet
    return written
