"""Packing documents into as few fixed-length sequences as possible.

Only the lengths decide who shares a sequence, and there are at most ``capacity`` different ones.
So the plan is made from a histogram of lengths, whose size does not grow with the data, and every
piece then finds its place from its rank among the pieces of its own length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haneul.llm.tokens import encoder
from haneul.session import checkpoint_dir

# Pieces of one length are ranked in shares of about this many rows, and in this many shares at least.
ROWS_PER_SHARE, LEAST_SHARES = 250_000, 64


def cut_documents(docs: DataFrame, definition: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of every document, ``end_id`` last, cut into pieces of at most ``capacity``.

    Returns doc_id, piece (from 0), start (ids of the document before it), length, and ids
    (little-endian unsigned 32-bit integers). A null or empty text is the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    last = np.array([end_id], dtype="<u4").tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches):
        tokens = encoder(shared.value)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = tokens.ids(text) + last
                    rows += [(doc_id, i, i * capacity, len(x) // 4, x) for i, at in enumerate(range(0, len(ids), 4 * capacity))
                             for x in [ids[at:at + 4 * capacity]]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


class _Plan:
    """Sequences filled so far. A run places equal pieces: those of one length from a rank on, so many in each sequence."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences, self.runs = capacity, 0, []
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.ranked = np.zeros(capacity + 1, dtype=np.int64)

    def put(self, length: int, n: int, first: int, each: int, offset: int) -> None:
        self.runs.append((length, int(self.ranked[length]), first, each, offset))
        self.ranked[length] += n
        self.left[length] -= n

    def largest(self, most: int) -> int:
        """The largest remaining length up to ``most``, or 0."""
        found = np.flatnonzero(self.left[1:most + 1])
        return int(found[-1]) + 1 if len(found) else 0

    def reduce(self) -> None:
        """Fixes sequences that no other content of theirs can beat.

        With a piece of length j in a sequence, one more piece k is at least as good as any other
        filling when k fills the rest exactly, or when k is the largest that fits and no two pieces
        fit together. Fixing {j, k} then never costs a sequence, for as many pairs as there are.
        """
        for j in range(self.capacity, 0, -1):
            while n := int(self.left[j]):
                room = self.capacity - j
                self.left[j] -= 1  # what else remains beside one such piece
                k = self.largest(room)
                small = np.flatnonzero(self.left)[:2]
                pair = sum(small) if len(small) > 1 and self.left[small[0]] == 1 else 2 * small[0] if len(small) and self.left[small[0]] > 1 else room + 1
                self.left[j] += 1
                if k == 0:
                    self.put(j, n, self.sequences, 1, 0)
                    self.sequences += n
                elif k == room or pair > room:
                    times = n // 2 if j == k else min(n, int(self.left[k]))
                    if j == k:
                        self.put(j, 2 * times, self.sequences, 2, 0)
                    else:
                        self.put(j, times, self.sequences, 1, 0)
                        self.put(k, times, self.sequences, 1, j)
                    self.sequences += times
                else:
                    break

    def best_fit(self) -> None:
        """Places the rest, longest first, each where it leaves the least room."""
        rooms: dict[int, list[tuple[int, int]]] = {}
        has_room = np.zeros(self.capacity + 1, dtype=bool)

        def keep(room: int, first: int, n: int) -> None:
            if room and n:
                rooms.setdefault(room, []).append((first, n))
                has_room[room] = True

        for length in range(self.capacity, 0, -1):
            while n := int(self.left[length]):
                fits = np.flatnonzero(has_room[length:])
                if len(fits):
                    room = int(fits[0]) + length
                    first, there = rooms[room].pop()
                    has_room[room] = bool(rooms[room])
                else:
                    room, first = self.capacity, self.sequences
                    there = -(-n // (room // length))
                    self.sequences += there
                each = room // length
                full = min(there, n // each)
                if full:
                    self.put(length, full * each, first, each, self.capacity - room)
                    keep(room - each * length, first, full)
                    keep(room, first + full, there - full)
                else:
                    self.put(length, n, first, n, self.capacity - room)
                    keep(room - n * length, first, 1)
                    keep(room, first + 1, there - 1)


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Runs (length, first rank, first sequence, pieces in each, offset), sorted, and the number of sequences."""
    plan = _Plan(counts, capacity)
    plan.reduce()
    plan.best_fit()
    return np.array(sorted(plan.runs), dtype=np.int64).reshape(-1, 5), plan.sequences


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Gives every row a sequence and a place in it: adds sequence_id and offset (columns of these names are replaced).

    ``length`` says how much room a row takes. Rows without a length from 1 to ``capacity`` get no
    sequence (null). Repeated rows are packed one by one. Offsets have no gaps.
    """
    spark = pieces.sparkSession
    checkpoint_dir(spark)
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*kept).alias("kept"), F.col(length).cast("long").alias("size"),
                         F.monotonically_increasing_id().alias("row")).checkpoint()
    sizes = rows.where(F.col("size").between(1, capacity)).groupBy("size").count()
    counts = {r["size"]: r["count"] for r in sizes.collect()}
    runs, _ = plan_sequences(counts, capacity)
    shares = LEAST_SHARES + max(counts.values(), default=0) // ROWS_PER_SHARE
    shared = spark.sparkContext.broadcast(runs)

    rows = rows.withColumn("share", F.pmod("row", F.lit(shares)))
    before = Window.partitionBy("size").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    bases = (rows.groupBy("size", "share").count()
             .select("size", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")))
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("size", "share").orderBy("row")) - 1)

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table = shared.value
        s, r = size.fillna(0).to_numpy(np.int64), rank.to_numpy(np.int64)
        top = np.int64(1) << 48
        at = np.searchsorted(table[:, 0] * top + table[:, 1], s * top + r, side="right") - 1
        _, start, first, each, offset = table[at].T if len(table) else np.ones((5, len(s)), dtype=np.int64)
        k = r - start
        return pd.DataFrame({"sequence_id": first + k // each, "offset": offset + k % each * s})

    placed = (ranked.join(bases, (ranked["size"].eqNullSafe(bases["size"])) & (ranked["share"] == bases["share"]))
              .select("kept", F.when(ranked["size"].between(1, capacity), place(ranked["size"], F.col("rank") + F.col("base"))).alias("place")))
    return placed.select("kept.*", "place.sequence_id", "place.offset")
