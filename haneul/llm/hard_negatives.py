"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives do.

Vectors are packed into R-trees in sort-tile-recursive order: Spark cuts them into slabs by the first component, and
each slab is tiled by the other components. A node's bounding box gives, component by component, an interval for the
inner product of any row inside with a given anchor. A queue opens the most promising boxes first and leaves out those that lie outside the
wanted scores or strictly below the last of the best rows found.
"""

from __future__ import annotations

import heapq
import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haneul.llm.vectors import fixed_point, matrix
from haneul.session import checkpoint_dir

# Rows of one tree, and anchors that search it in one task.
TREE_ROWS, ANCHORS = 8_000, 5_000
LEAF, FANOUT = 128, 8


class Tree:
    """An R-tree over the rows of ``points``, which it reorders: row i of the tree is row ``order[i]``."""

    def __init__(self, points: np.ndarray):
        self.order = np.concatenate(self._tiles(points, np.arange(len(points)), 0))
        self.points = points[self.order]
        starts = np.arange(0, len(points), LEAF)
        self.lows, self.highs = [np.minimum.reduceat(self.points, starts)], [np.maximum.reduceat(self.points, starts)]
        while len(self.lows[-1]) > 1:
            starts = np.arange(0, len(self.lows[-1]), FANOUT)
            self.lows.append(np.minimum.reduceat(self.lows[-1], starts))
            self.highs.append(np.maximum.reduceat(self.highs[-1], starts))

    def _tiles(self, points: np.ndarray, rows: np.ndarray, axis: int) -> list[np.ndarray]:
        leaves, axes = -(-len(rows) // LEAF), points.shape[1] - axis
        if leaves < 2 or not axes:
            return [rows]
        slabs = max(2, math.ceil(leaves ** (1 / axes)))
        rows, width = rows[np.argsort(points[rows, axis], kind="stable")], -(-leaves // slabs) * LEAF
        return [tile for i in range(0, len(rows), width) for tile in self._tiles(points, rows[i:i + width], axis + 1)]

    def leaves(self, anchor: np.ndarray, wanted):
        """The rows (a slice) of each leaf, by falling upper bound of their scores; ``wanted(low, high)`` is asked just before a box is opened."""
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        queue = [(-math.inf, -math.inf, len(self.lows) - 1, 0)]
        while queue:
            high, low, level, node = heapq.heappop(queue)
            if not wanted(low, -high):
                continue
            if not level:
                yield slice(node * LEAF, (node + 1) * LEAF)
                continue
            inner = slice(node * FANOUT, (node + 1) * FANOUT)
            lows, highs = self.lows[level - 1][inner], self.highs[level - 1][inner]
            for i, (most, least) in enumerate(zip((highs @ up + lows @ down).tolist(), (lows @ up + highs @ down).tolist())):
                heapq.heappush(queue, (-most, least, level - 1, inner.start + i))


def best_rows(tree: Tree, ids: np.ndarray, fit: np.ndarray, anchor: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[list[tuple]]:
    """For each window of scores (lowest, highest) its best ``k`` rows as (-score, id), among those that are ``fit``. Ties go to the smaller id."""
    best: list[list[tuple]] = [[] for _ in windows]
    floors = [low for low, _ in windows]

    def wanted(low: float, high: float) -> bool:
        return any(high >= floor and low <= top for floor, (_, top) in zip(floors, windows))

    for rows in tree.leaves(anchor, wanted):
        scores = tree.points[rows] @ anchor
        hit = np.flatnonzero(fit[rows] & (scores >= min(floors)))
        found = [(-s, i) for s, i in zip(scores[hit].tolist(), ids[rows][hit].tolist())]
        for w, (_, top) in enumerate(windows):
            fresh = [f for f in found if floors[w] <= -f[0] <= top]
            if fresh:
                best[w] = heapq.nsmallest(k, best[w] + fresh)
                if len(best[w]) == k:
                    floors[w] = max(floors[w], -best[w][-1][0])
    return best


def _search(packed: DataFrame, asking: DataFrame, trees: int, blocks: int, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows of every tree for each anchor of ``asking`` (vec_id, label, x, windows of id, lowest and highest score)."""
    schema = pa.schema([("anchor_id", pa.int64()), ("window_id", pa.int64()), ("found_id", pa.int64()), ("score", pa.int64())])

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if anchors.num_rows and rows.num_rows:
            points, asked = matrix(rows["x"].combine_chunks()), matrix(anchors["x"].combine_chunks())
            peak = max(int(np.abs(points).max(initial=0)), int(np.abs(asked).max(initial=0)))
            # Products of doubles are exact, and much faster, as long as sums stay below 2^53.
            kind = np.float64 if peak * peak * max(1, points.shape[1]) < 1 << 53 else np.int64
            tree = Tree(points.astype(kind))
            ids, labels = (rows[c].to_numpy()[tree.order] for c in ("vec_id", "label"))
            for one, vector in zip(anchors.select(["vec_id", "label", "windows"]).to_pylist(), asked.astype(kind)):
                fit = (labels == one["label"]) & (ids != one["vec_id"]) if same_label else labels != one["label"]
                windows = [(-math.inf if w["low"] is None else w["low"], math.inf if w["high"] is None else w["high"]) for w in one["windows"]]
                for window, best in zip(one["windows"], best_rows(tree, ids, fit, vector, windows, k)):
                    out += [{"anchor_id": one["vec_id"], "window_id": window["id"], "found_id": i, "score": int(-s)} for s, i in best]
        return pa.Table.from_pylist(out, schema=schema)

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    left = asking.withColumn("block", block).withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
    right = packed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = left.groupBy("tree", "block").cogroup(right.groupBy("tree", "block")).applyInArrow(
        search, "anchor_id long, window_id long, found_id long, score long")
    order = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, k: int = 5, least: int = 80, most: int = 100) -> DataFrame:
    """For every anchor and each of its first ``k`` positives, the first ``k`` negatives that score ``least`` to ``most`` percent of the positive.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` chooses the anchors among its rows. A score is the inner product with
    the anchor, in whole 256ths. Positives are other rows of the anchor's label, negatives rows of other labels; high scores come first, ties by vec_id.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows without a vec_id, a label or a whole, finite vector take no part. Of rows that share a vec_id, the one with the largest label, then vector, does.
    """
    spark = vectors.sparkSession
    folder = f"{checkpoint_dir(spark)}/hard-negatives-{uuid.uuid4().hex}"
    rows = fixed_point(vectors.where("vec_id is not null and label is not null"), "embedding")
    rows = (rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max(F.struct(F.col("label").cast("long").alias("label"), "x", is_anchor.alias("asks"))).alias("row"))
            .select("vec_id", "row.*"))
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    n, asks = rows.agg(F.count("*"), F.count_if("asks")).first()
    slabs = rows.repartitionByRange(1 + n // TREE_ROWS, F.get("x", F.lit(0)), "vec_id")
    slabs.withColumn("tree", F.spark_partition_id()).write.parquet(f"{folder}/packed")
    packed = spark.read.parquet(f"{folder}/packed")
    trees, blocks = 1 + (packed.agg(F.max("tree")).first()[0] or 0), 1 + asks // ANCHORS

    anchors, rows = spark.read.parquet(f"{folder}/packed").where("asks").select("vec_id", "label", "x"), packed.select("tree", "vec_id", "label", "x")
    any_score = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(None).cast("long").alias("low"), F.lit(None).cast("long").alias("high")))
    _search(rows, anchors.withColumn("windows", any_score), trees, blocks, True, k).write.parquet(f"{folder}/positives")
    positives = spark.read.parquet(f"{folder}/positives").select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))

    # Whole scores between the two shares: rounded up below, down above.
    window = F.struct(F.col("positive_id").alias("id"), (-F.floor(-least * F.col("positive_score") / 100)).alias("low"), F.floor(most * F.col("positive_score") / 100).alias("high"))
    windows = positives.select("anchor_id", window.alias("w")).where("w.low <= w.high").groupBy("anchor_id").agg(F.collect_list("w").alias("windows"))
    asking = anchors.join(windows, anchors["vec_id"] == windows["anchor_id"]).select("vec_id", "label", "x", "windows")
    found = _search(rows, asking, trees, blocks, False, k).withColumnRenamed("window_id", "positive_id")
    return found.join(positives, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
