"""Documents linked by the Jaccard similarity of their word n-grams.

1. Documents with equal n-gram sets form one class, of which one represents all.
2. A set is dealt by hash into one part more than two similar sets of its size can differ in. So two
   similar sets have an equal part, and classes that share one come into the same neighbourhood.
   Frequent n-grams alone bring nobody together.
3. Inside a neighbourhood, each set searches an inverted index for others with the required overlap
   (T-occurrence): the short lists of its n-grams are merged, and only sets found often enough there
   are looked up in the long lists (DivideSkip). Large neighbourhoods are searched block against block.

Similarity limits are fractions ``over / under``, compared in whole numbers.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haneul.llm.graph import connected
from haneul.llm.words import BASE, WordHashes, mix
from haneul.operators.joins import broadcast_if_small
from haneul.session import checkpoint_dir

SPACES = bytes(32 if b in (9, 10, 11, 12, 13, 32) else b + 32 if 65 <= b <= 90 else b for b in range(256))
# N-grams that one search holds on either side.
BLOCK_GRAMS = 1_000_000
# Ways to deal a small set into parts, as long as some part is too small to count.
MOST_DEALS = 10


class GramSets:
    """Sorted hashes of a text's distinct word n-grams."""

    def __init__(self, n: int):
        self.n, self.hashes = n, WordHashes(SPACES)

    def __call__(self, text: str | None) -> np.ndarray:
        h = self.hashes(text)
        if not len(h):
            return h
        n = min(self.n, len(h))
        grams = np.full(len(h) - n + 1, n, dtype=np.uint64)
        for i in range(n):
            grams = mix(grams * BASE + h[i:i + len(grams)])
        return np.unique(grams)


def _size_class(size: int, over: int, under: int) -> tuple[int, int]:
    """The class of a set size and its largest size. Similar sets lie in one class or in neighbouring ones."""
    number, top = 0, 1
    while top < size:
        number, top = number + 1, max(top + 1, top * under // over)
    return number, top


def _deals(parts: int, most: int) -> tuple[int, int]:
    """How often to deal a set of up to ``most`` n-grams, and the fewest n-grams with which a part counts.

    Two similar sets always have equal parts, about a third of all. They miss each other only if every equal part of every deal
    is too small. With few or small parts more deals keep that below one pair in a hundred million.
    """
    size = most / parts
    if size < 4:
        return MOST_DEALS, 1 if size < 3 else 2
    return min(MOST_DEALS, -(-(50 if size < 8 else 33) // parts)), 3


def _parts(grams: np.ndarray, over: int, under: int) -> np.ndarray:
    """Hashes of the parts of a set, dealt for pairs whose larger set is in its own or the next size class.

    Parts of one or two n-grams do not count where that can be avoided, or a common phrase would tie unrelated texts together.
    """
    if not len(grams):
        return np.empty(0, np.int64)
    number, top = _size_class(len(grams), over, under)
    sums_of, out = mix(grams ^ BASE), []
    for c, most in ((number, top), (number + 1, max(top + 1, top * under // over))):
        differ = 2 * most * (under - over) // (under + over)
        if not differ:
            continue
        deals, least = _deals(differ + 1, most)
        for deal in range(deals):
            label = mix(np.array([c * MOST_DEALS + deal + 1], dtype=np.uint64))
            part = (mix(grams + label) % np.uint64(differ + 1)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            present, first, size = np.unique(part[order], return_index=True, return_counts=True)
            told = size >= least
            sums = np.add.reduceat(sums_of[order], first)[told]
            out.append(mix(sums + mix(present[told].astype(np.uint64) * BASE + label)))
            if told.sum() > differ:  # every part counts, and one of them is equal
                break
    return np.concatenate(out).view(np.int64) if out else np.empty(0, np.int64)


def _sharing(posted: DataFrame) -> DataFrame:
    """Ties each doc_id to the lowest one (``low``) that has a part in common with it.

    Rows are sorted by part over all tasks and moved only once. The holders of a very common part may
    fill several tasks: each ties its own, and the parts at the borders of tasks are tied afterwards.
    """
    def tie(batches):
        part = low = None

        def rows(ids, lows, parts):
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids, lows, parts)], names=["doc_id", "low", "part"])

        for batch in batches:
            if not batch.num_rows:
                continue
            parts, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if part is None:
                part, low = parts[0], ids[0]
                yield rows([low], [None], [part])
            begins = np.concatenate([[parts[0] != part], parts[1:] != parts[:-1]])
            begun = np.maximum.accumulate(np.where(begins, np.arange(len(parts)), -1))
            lows = np.where(begun < 0, low, ids[begun])
            part, low = parts[-1], lows[-1]
            pairs = np.unique(np.stack([ids, lows], axis=1)[ids != lows], axis=0)
            yield rows(pairs[:, 0], pairs[:, 1], [None] * len(pairs))
        if part is not None:
            yield rows([low], [None], [part])

    ordered = posted.select("part", "doc_id").repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")
    tied = ordered.mapInArrow(tie, "doc_id long, low long, part long").distinct().checkpoint()
    borders = tied.where("part is not null").select("part", "doc_id")
    across = borders.join(borders.groupBy("part").agg(F.min("doc_id").alias("low")), "part").where("doc_id <> low")
    return tied.where("part is null").select("doc_id", "low").union(across.select("doc_id", "low")).distinct()


def search(left: list[np.ndarray], right: list[np.ndarray], over: int, under: int) -> list[np.ndarray]:
    """For each set of ``left`` the places in ``right`` of all sets at least ``over / under`` similar to it."""
    sizes = np.array([len(s) for s in right])
    grams, inverse = np.unique(np.concatenate(right), return_inverse=True)
    order = np.argsort(inverse, kind="stable")
    holders = np.repeat(np.arange(len(right)), sizes)[order]
    ends = np.cumsum(np.bincount(inverse, minlength=len(grams)))
    starts = np.concatenate([[0], ends[:-1]])
    found = []
    for wanted in left:
        at = np.searchsorted(grams, wanted)
        at = at[(at < len(grams)) & (grams[np.minimum(at, len(grams) - 1)] == wanted)]
        least = -(-over * len(wanted) // under)  # overlap with the smallest set that can be similar
        if len(at) < least or not least:
            found.append(np.empty(0, np.int64))
            continue
        length = ends[at] - starts[at]
        at = at[np.argsort(length, kind="stable")]
        long = min(least - 1, int(least / (0.01 * np.log2(max(2, length.max())) + 1)))
        short, aside = at[:len(at) - long], at[len(at) - long:]
        span = ends[short] - starts[short]
        merged = holders[np.repeat(starts[short] - np.concatenate([[0], np.cumsum(span)[:-1]]), span) + np.arange(span.sum())]
        count = np.bincount(merged, minlength=len(right))
        candidates = np.flatnonzero(count >= least - long)
        overlap = count[candidates]
        need = -(-over * (len(wanted) + sizes[candidates]) // (over + under))
        for i, gram in enumerate(aside):
            alive = overlap + (len(aside) - i) >= need
            candidates, overlap, need = candidates[alive], overlap[alive], need[alive]
            if not len(candidates):
                break
            listed = holders[starts[gram]:ends[gram]]
            place = np.minimum(np.searchsorted(listed, candidates), len(listed) - 1)
            overlap = overlap + (listed[place] == candidates)
        found.append(candidates[overlap >= need])
    return found


def similar_documents(docs: DataFrame, n: int = 5, over: int = 80, under: int = 100) -> DataFrame:
    """Groups documents linked by n-gram sets at least ``over / under`` similar, directly or through others.

    Returns doc_id, n_shingles (size of its set), component_id (smallest doc_id reachable by links, its
    own included) and n_links (documents it is linked with). Words are separated by ASCII white space,
    A-Z in lower case. A text of fewer than ``n`` words has one n-gram of all its words; one without
    words, or a null, has none and no links.

    A row with a null doc_id counts as a copy of the documents with the same n-grams and has their
    component_id. If there are none, its component_id is null and it is linked with its own copies only.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def describe(batches):
        sets = GramSets(n)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                found = [sets(t) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in found], pa.int64()),
                    pa.array([hashlib.md5(s.tobytes()).digest() if len(s) else None for s in found], pa.binary()),
                    pa.array([_parts(s, over, under) for s in found], pa.list_(pa.int64()))], names=["doc_id", "n", "key", "parts"])

    path = f"{checkpoint_dir(spark)}/gram-sets-{uuid.uuid4().hex}"
    texts.mapInArrow(describe, "doc_id long, n long, key binary, parts array<long>").write.mode("error").parquet(path)
    described = spark.read.parquet(path)
    classes = (described.where("n > 0").groupBy("key").agg(F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"), F.count("*").alias("copies"))
               .select("key", "first.*", "copies").checkpoint())

    posted = described.where("doc_id is not null").select(F.explode("parts").alias("part"), "doc_id")
    of_class = described.join(classes.select("key", F.col("doc_id").alias("a")), "key").select("doc_id", "a")
    near = connected(_sharing(posted).join(of_class, "doc_id")
                     .join(of_class.select(F.col("doc_id").alias("low"), F.col("a").alias("b")), "low").select("a", "b"))

    members = classes.join(near, F.col("doc_id") == F.col("node")).select("doc_id", "n", "copies", F.col("component").alias("area"))
    areas = members.groupBy("area").agg(F.sum("n").alias("grams")).withColumn("blocks", F.ceil(F.col("grams") / BLOCK_GRAMS))
    members = members.join(areas, "area").checkpoint()
    total = members.where("blocks = 1").agg(F.sum("n")).first()[0] or 0
    tasks = 1 + total // BLOCK_GRAMS
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    # Small neighbourhoods share a search; in a large one, each block meets itself and every other block.
    meetings = F.when(F.col("blocks") == 1, F.array(F.struct(
        F.pmod(F.xxhash64("area"), F.lit(tasks)).alias("search"), F.lit(-1).cast("long").alias("x"), F.lit(-1).cast("long").alias("y"), F.lit(0).cast("long").alias("side")))).otherwise(
        F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
            F.col("area").alias("search"), F.least(block, other).alias("x"), F.greatest(block, other).alias("y"), block.alias("side"))))
    routed = texts.join(broadcast_if_small(members.select("doc_id", "copies", meetings.alias("meetings"))), "doc_id")

    def sets_of(batches):
        sets = GramSets(n)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), part.column(3), pa.array(
                    [sets(t).tobytes() for t in part.column(1).to_pylist()], pa.binary())], names=["doc_id", "copies", "meetings", "grams"])

    kind = "array<struct<search:long,x:long,y:long,side:long>>"
    sets = routed.select("doc_id", "text", "copies", "meetings").mapInArrow(sets_of, f"doc_id long, copies long, meetings {kind}, grams binary")
    sets = sets.select("doc_id", "copies", "grams", F.explode("meetings").alias("m")).select("doc_id", "copies", "grams", "m.*")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", ignore_index=True)
        same = rows["x"][0] == rows["y"][0]
        left = np.arange(len(rows)) if same else np.flatnonzero(rows["side"] == rows["x"])
        right = left if same else np.flatnonzero(rows["side"] == rows["y"])
        links, root = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        if len(left) and len(right):
            grams = [np.frombuffer(g, np.uint64) for g in rows["grams"]]
            copies = rows["copies"].to_numpy()

            def top(i: int) -> int:
                while root[i] != i:
                    root[i] = i = root[root[i]]
                return i

            for i, found in zip(left.tolist(), search([grams[i] for i in left], [grams[i] for i in right], over, under)):
                others = right[found]
                others = others[others != i]
                links[i] += copies[others].sum()
                if not same:
                    links[others] += copies[i]
                for j in others.tolist():
                    a, b = top(i), top(j)
                    root[max(a, b)] = min(a, b)
            root = np.array([top(i) for i in range(len(rows))])
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[root], "links": links})

    links = sets.groupBy("search", "x", "y").applyInPandas(link, "a long, b long, links long").checkpoint()
    groups = connected(links.select("a", "b"))
    partners = links.groupBy("a").agg(F.sum("links").alias("links"))
    labelled = (classes.join(groups, classes["doc_id"] == groups["node"], "left").join(partners, classes["doc_id"] == partners["a"], "left")
                .select("key", F.coalesce("component", "doc_id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (described.join(labelled, "key", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"), F.coalesce("links", F.lit(0)).alias("n_links")))
