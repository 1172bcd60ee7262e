"""A compact store of token ids: Parquet rows of patched frame-of-reference blocks.

A *segment* (one row) holds whole documents in ascending order of their ids. Its token ids are cut
into blocks of ``BLOCK`` values. A block keeps the distance of each value from the block's minimum,
packed at the width that a given share of the values needs; the few larger ones ("exceptions") are
listed after it. ``block_starts`` gives the byte where each block begins, so one block can be read
without the others.

Block layout, little-endian: minimum (4 bytes), width in bits (1), number of values (4), number of
exceptions (4), packed values, exception positions (2 each), exception distances (4 each).
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haneul.llm.tokens import encoder
from haneul.operators.joins import broadcast_if_small

BLOCK = 4096
SEGMENT_IDS = 65_536
HEAD = struct.Struct("<IBII")
SCHEMA = pa.schema([("shard", pa.int32()), ("segment", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("lengths", pa.list_(pa.int64())), ("block_starts", pa.list_(pa.int64())), ("blocks", pa.binary())])


def pack_block(ids: np.ndarray, share: float) -> bytes:
    """One block of at most ``BLOCK`` unsigned 32-bit ids, at a width that fits ``share`` of them."""
    low = ids.min()
    far = ids - low
    at = min(len(far) - 1, int(share * len(far)))
    width = int(np.partition(far, at)[at]).bit_length()
    out = np.flatnonzero(far >> np.uint32(width)) if width < 32 else np.empty(0, dtype=np.int64)
    bits = np.unpackbits(far.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little") if width else far[:0]
    return b"".join((HEAD.pack(int(low), width, len(ids), len(out)), np.packbits(bits, bitorder="little").tobytes() if width else b"",
                     out.astype("<u2").tobytes(), far[out].astype("<u4").tobytes()))


def unpack_block(data: bytes, at: int) -> np.ndarray:
    """The ids of the block that begins at byte ``at``."""
    low, width, n, exceptions = HEAD.unpack_from(data, at)
    at += HEAD.size
    size = -(-n * width // 8)
    far = np.zeros((n, 4), dtype=np.uint8)
    if width:
        bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * width, bitorder="little").reshape(n, width)
        packed = np.packbits(bits, axis=1, bitorder="little")
        far[:, :packed.shape[1]] = packed
    far = far.view("<u4").ravel()
    at += size
    far[np.frombuffer(data, "<u2", exceptions, at)] = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
    return far + np.uint32(low)


def write_token_store(docs: DataFrame, path: str, definition: str, end_id: int, share: float = 0.98) -> None:
    """Encodes every text, ends it with ``end_id``, and writes the ids in ascending order of doc_id to the new folder ``path``.

    A null or empty text is the end id alone. Documents with equal or null ids are kept, nulls first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    last = np.array([end_id], dtype="<u4").tobytes()

    def write(batches):
        tokens, shard = encoder(shared.value), TaskContext.get().partitionId()
        doc_ids, lengths, data, size, segment, first = [], [], [], 0, 0, 0

        def row():
            ids = np.frombuffer(b"".join(data), dtype="<u4")
            blocks = [pack_block(ids[i:i + BLOCK], share) for i in range(0, len(ids), BLOCK)]
            starts = np.cumsum([0, *map(len, blocks)])[:-1].tolist()
            values = [shard, segment, first, doc_ids, lengths, starts, b"".join(blocks)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, SCHEMA)], schema=SCHEMA)

        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = tokens.ids(text) + last
                    doc_ids.append(doc_id)
                    lengths.append(len(ids) // 4)
                    data.append(ids)
                    size += len(ids) // 4
                    if size >= SEGMENT_IDS:
                        yield row()
                        segment, first = segment + 1, first + size
                        doc_ids, lengths, data, size = [], [], [], 0
        if data:
            yield row()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "shard int, segment int, first long, doc_ids array<long>, lengths array<long>, "
                              "block_starts array<long>, blocks binary").write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: doc_id, shard, start (ids before it in its shard), n_tokens, ids (little-endian unsigned 32-bit)."""
    schema = pa.schema([("doc_id", pa.int64()), ("shard", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def read(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = np.concatenate([unpack_block(row["blocks"], at) for at in row["block_starts"]]).tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(starts + row["first"], pa.int64()),
                    pa.array(row["lengths"], pa.int64()), pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())], schema=schema)

    stored = spark.read.parquet(path)
    return stored.mapInArrow(read, "doc_id long, shard int, start long, n_tokens long, ids binary")


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """Ids before each shard of a store (shard, before): one row for each task that wrote."""
    sizes = spark.read.parquet(path).select("shard", F.expr("aggregate(lengths, 0L, (a, x) -> a + x)").alias("n")).groupBy("shard").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    return broadcast_if_small(sizes.select("shard", F.coalesce(before, F.lit(0)).alias("before")))
