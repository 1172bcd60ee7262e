"""Finding benchmark passages in documents by winnowing.

Every run of ``k`` words has a hash. Of each ``span - k + 1`` neighbouring hashes, the smallest (the
last of equal ones) is a fingerprint. Two texts that share ``span`` words in a row therefore share a
fingerprint inside them. Fingerprints of documents and items are joined, and each match is extended
word by word over the ``span`` words around it. Items shorter than ``span`` words are looked up whole.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haneul.llm.words import BASE, WordHashes, mix
from haneul.operators.joins import broadcast_if_small
from haneul.session import checkpoint_dir

SPAN, GRAM = 10, 5
# A filter of this many bits drops document fingerprints that no item has before they are shuffled.
FILTER_BITS = 22
# ASCII letters in lower case, digits and all bytes beyond ASCII are kept; the rest separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# The same words in a text.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _runs(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` words."""
    h = np.zeros(max(0, len(words) - n + 1), dtype=np.uint64)
    for i in range(n):
        h = h * BASE + words[i:i + len(h)]
    return mix(h)


def fingerprints(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's fingerprints; none for a text shorter than ``SPAN`` words."""
    grams, width = _runs(words, GRAM), SPAN - GRAM + 1
    if len(grams) < width:
        return np.empty(0, np.int64), grams[:0]
    at = np.arange(len(grams) - width + 1)
    low = np.minimum.reduce([grams[i:i + len(at)] for i in range(width)])
    chosen = at.copy()
    for i in range(width):
        same = grams[i:i + len(at)] == low
        chosen[same] = at[same] + i
    chosen = np.unique(chosen)
    return chosen, grams[chosen]


def _keys(words: np.ndarray, short: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, number of words and hash of everything to look up in a document: fingerprints, and runs as long as a short item."""
    at, h = fingerprints(words)
    parts = [(at, np.zeros(len(at), np.int64), h)]
    for n in short:
        h = _runs(words, n) + np.uint64(n)
        parts.append((np.arange(len(h)), np.full(len(h), n), h))
    return tuple(np.concatenate(p) for p in zip(*parts))


def _around(words: np.ndarray, at: int, beyond: int) -> bytes:
    """The words that any span over the fingerprint at ``at`` can hold, with ``beyond`` past the text's ends."""
    first, size = at - (SPAN - GRAM), 2 * SPAN - GRAM
    out = np.full(size, beyond, dtype=np.uint64)
    a, b = max(0, first), min(len(words), first + size)
    out[a - first:b - first] = words[a:b]
    return out.tobytes()


def _item_keys(items: DataFrame) -> DataFrame:
    """hash, item_id, item_n (words of a short item, or 0), item_around: one row for each fingerprint or short item."""
    schema = pa.schema([("hash", pa.int64()), ("item_id", pa.string()), ("item_n", pa.int32()), ("item_around", pa.binary())])

    def read(batches):
        hashes = WordHashes(WORD_BYTES)
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = hashes(text)
                n = len(words) if len(words) < SPAN else 0
                at, h = (np.zeros(1, np.int64), _runs(words, n) + np.uint64(n)) if n else fingerprints(words)
                rows += [(x, item, n, b"" if n else _around(words, i, beyond=1)) for i, x in zip(at.tolist(), h.view(np.int64).tolist())]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        read, "hash long, item_id string, item_n int, item_around binary")


def benchmark_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents with the benchmark passages they hold.

    Returns doc_id, n_words, hits: an array of item_id, start (first word, from 0) and length, one for
    each stretch of ``SPAN`` equal words or each whole short item. A document without hits has an empty
    array. Null and empty texts have no words. Items of equal text are all reported; rows of equal doc_id
    and number of words count as one document.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    keys = _item_keys(items).distinct().checkpoint()
    short = tuple(r["item_n"] for r in keys.where("item_n > 0").select("item_n").distinct().collect())
    wanted = np.zeros(1 << FILTER_BITS, dtype=bool)
    for row in keys.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).cast("int").alias("bit")).distinct().toLocalIterator():
        wanted[row["bit"]] = True
    shared = spark.sparkContext.broadcast(np.packbits(wanted))
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("found", pa.list_(pa.struct(
        [("hash", pa.int64()), ("start", pa.int32()), ("n", pa.int32()), ("around", pa.binary())])))])

    def read(batches):
        hashes, wanted = WordHashes(WORD_BYTES), np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part, n_words, found = batch.slice(i, 500), [], []
                for text in part.column(1).to_pylist():
                    words = hashes(text)
                    at, n, h = _keys(words, short)
                    hit = np.flatnonzero(wanted[(h >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
                    n_words.append(len(words))
                    found.append([{"hash": a, "start": b, "n": c, "around": b"" if c else _around(words, b, beyond=0)}
                                  for a, b, c in zip(h[hit].view(np.int64).tolist(), at[hit].tolist(), n[hit].tolist())])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n_words, pa.int64()), pa.array(found, schema.field("found").type)], schema=schema)

    scanned = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        read, "doc_id long, n_words long, found array<struct<hash:long,start:int,n:int,around:binary>>")
    each = scanned.select("doc_id", "n_words", F.explode_outer("found").alias("f"))
    # Documents without candidates get a key of their own, so that they spread over all tasks.
    each = each.withColumn("key", F.coalesce("f.hash", F.xxhash64("doc_id")))
    joined = each.join(keys, (F.col("key") == F.col("hash")) & (F.col("f.n") == F.col("item_n")), "left")

    def words(column: str, i: int) -> Column:
        return F.substring(column, 8 * i + 1, 8 * SPAN)

    whole = F.array(F.struct("item_id", F.col("f.start").alias("start"), F.col("f.n").alias("length")))
    spans = F.array_compact(F.array(*(
        F.when(words("f.around", i) == words("item_around", i),
               F.struct("item_id", (F.col("f.start") - (SPAN - GRAM) + i).alias("start"), F.lit(SPAN).alias("length")))
        for i in range(SPAN - GRAM + 1))))
    hits = joined.select("doc_id", "n_words", F.when(F.col("item_n") > 0, whole).when(F.col("item_n") == 0, spans).alias("hits"))
    return hits.groupBy("doc_id", "n_words").agg(F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"))


def cut_hits(docs: DataFrame, hits: DataFrame, row: Column | None = None) -> DataFrame:
    """``docs`` without the words that ``hits`` (see ``benchmark_hits``) name, and with ``was_cut``: whether anything was.

    One space takes the place of a cut passage and of the white space around it; all other text stays, as do documents without hits.
    ``row`` is what the doc_id of ``hits`` stands for, the doc_id of ``docs`` if not given.
    """
    @F.pandas_udf("string")
    def cut(text: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for t, stretches in zip(text, found):
            if stretches is not None:
                gone = {i for s in stretches for i in range(s["start"], s["start"] + s["length"])}
                parts, at, last = [], 0, -2
                for i, word in enumerate(WORD.finditer(t)):
                    if i not in gone:
                        continue
                    if last < i - 1:
                        parts.append(t[at:word.start()])
                    at, last = word.end(), i
                parts.append(t[at:])
                t = " ".join([parts[0].rstrip(), *[p.strip() for p in parts[1:-1]], parts[-1].lstrip()])
            out.append(t)
        return pd.Series(out)

    wanted = hits.where(F.size("hits") > 0).select(F.col("doc_id").alias("_row"), F.transform(
        "hits", lambda h: F.struct(h["start"].alias("start"), h["length"].alias("length"))).alias("_hits"))
    joined = docs.join(broadcast_if_small(wanted.checkpoint()), (F.col("doc_id") if row is None else row) == F.col("_row"), "left")
    return joined.withColumn("text", cut("text", "_hits")).withColumn("was_cut", F.col("_hits").isNotNull()).drop("_row", "_hits")
