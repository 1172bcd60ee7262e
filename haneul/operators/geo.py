"""Station geography without cross joins: neighbours within a distance, nearest neighbours and
chains of neighbours.

Positions are placed on a 3-D grid by their point on the sphere (x, y, z in km). The straight
chord between two points is never longer than their great-circle distance, and the distance
grows with the chord, so:

* every point within great-circle distance ``r`` of a point lies in one of the 27 grid cells of
  side ``r`` around it (an equi-join on cell keys finds all candidates, exactly);
* the nearest point by chord is the nearest by great-circle distance, and a nearest candidate
  found among the 27 cells of side ``s`` is final when its chord is at most ``s``.

Nearest-neighbour search tries cells of growing size and sends only unresolved points to the
next size. There are no latitude bands, so it works at any latitude and across the antimeridian.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haneul.functions.geo import EARTH_RADIUS_KM, great_circle_km

# Cell sides (km) tried by the nearest-neighbour search; the last exceeds the Earth's diameter,
# so every point is resolved there.
NEAREST_CELL_SIDES_KM = (25.0, 100.0, 400.0, 1600.0, 6400.0, 25600.0)

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _xyz(lon: Column, lat: Column):
    phi, lmb = F.radians(lat), F.radians(lon)
    return (F.lit(EARTH_RADIUS_KM) * F.cos(phi) * F.cos(lmb),
            F.lit(EARTH_RADIUS_KM) * F.cos(phi) * F.sin(lmb),
            F.lit(EARTH_RADIUS_KM) * F.sin(phi))


def with_cell(df: DataFrame, lon: str, lat: str, side_km: float, prefix: str = "") -> DataFrame:
    """Add the grid cell (``cx``, ``cy``, ``cz``) of each position for cells of ``side_km``."""
    x, y, z = _xyz(F.col(lon), F.col(lat))
    return df.withColumns({
        f"{prefix}cx": F.floor(x / side_km), f"{prefix}cy": F.floor(y / side_km), f"{prefix}cz": F.floor(z / side_km),
    })


def with_neighbour_cells(df: DataFrame, lon: str, lat: str, side_km: float) -> DataFrame:
    """One row per position and each of the 27 cells around its own."""
    cells = with_cell(df, lon, lat, side_km, "_own_")
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c")) for a, b, c in _OFFSETS])
    ex = cells.withColumn("_o", F.explode(offsets))
    return ex.withColumns({
        "cx": F.col("_own_cx") + F.col("_o.a"), "cy": F.col("_own_cy") + F.col("_o.b"),
        "cz": F.col("_own_cz") + F.col("_o.c"),
    }).drop("_o", "_own_cx", "_own_cy", "_own_cz")


def pairs_within(left: DataFrame, right: DataFrame, km: float, left_pos=("lon", "lat"),
                 right_pos=("r_lon", "r_lat")) -> DataFrame:
    """All (left, right) row pairs at most ``km`` apart, with ``distance_km``.

    Column names of the two sides must differ. Left rows are expanded to the 27 cells around
    them and equi-joined to right rows on their cell.
    """
    l = with_neighbour_cells(left.filter(F.col(left_pos[0]).isNotNull() & F.col(left_pos[1]).isNotNull()),
                             left_pos[0], left_pos[1], km)
    r = with_cell(right.filter(F.col(right_pos[0]).isNotNull() & F.col(right_pos[1]).isNotNull()),
                  right_pos[0], right_pos[1], km)
    joined = l.join(r, ["cx", "cy", "cz"]).drop("cx", "cy", "cz")
    d = great_circle_km(F.col(left_pos[0]), F.col(left_pos[1]), F.col(right_pos[0]), F.col(right_pos[1]))
    return joined.withColumn("distance_km", d).filter(F.col("distance_km") <= km)


def _chord_of(distance_km: Column) -> Column:
    return F.lit(2 * EARTH_RADIUS_KM) * F.sin(distance_km / (2 * EARTH_RADIUS_KM))


def nearest(left: DataFrame, right: DataFrame, left_key, right_id: str, left_pos=("lon", "lat"),
            right_pos=("r_lon", "r_lat"), sides=NEAREST_CELL_SIDES_KM) -> DataFrame:
    """For each left row (identified by ``left_key`` columns), the right row at least distance,
    ties to the smallest ``right_id``. Returns left_key columns, ``right_id`` and ``distance_km``.
    Left rows without a position, or with no right rows at all, are absent.

    Each cell size resolves what it can; its (small) results are checkpointed so the next size
    starts from the unresolved rows alone, and the search stops once none is left.
    """
    from haneul.session import checkpoint_dir
    checkpoint_dir(left.sparkSession)
    left_key = list(left_key)
    pending = left.select(*left_key, *left_pos).filter(
        F.col(left_pos[0]).isNotNull() & F.col(left_pos[1]).isNotNull()).dropDuplicates(left_key)
    right = right.select(right_id, *right_pos).filter(F.col(right_pos[0]).isNotNull() & F.col(right_pos[1]).isNotNull())
    parts = []
    for i, side in enumerate(sides):
        l = with_neighbour_cells(pending, left_pos[0], left_pos[1], side)
        r = with_cell(right, right_pos[0], right_pos[1], side)
        cand = l.join(r, ["cx", "cy", "cz"]).withColumn(
            "distance_km", great_circle_km(F.col(left_pos[0]), F.col(left_pos[1]), F.col(right_pos[0]), F.col(right_pos[1])))
        best = cand.groupBy(*left_key).agg(F.min(F.struct("distance_km", right_id)).alias("_b"))
        best = best.select(*left_key, F.col(f"_b.{right_id}").alias(right_id), F.col("_b.distance_km").alias("distance_km"))
        last = i == len(sides) - 1
        done = (best if last else best.filter(_chord_of(F.col("distance_km")) <= side)).checkpoint()
        parts.append(done)
        if last:
            break
        pending = pending.join(done.select(*left_key), left_key, "left_anti").checkpoint()
        if pending.limit(1).count() == 0:
            break
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    return found


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node key reachable through ``edges``.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` (taken both ways). Each
    round ties every node's larger neighbours, then its smaller ones, to the smallest node next
    to it, which keeps components whole, never adds edges and shortens long chains quickly;
    rounds stop when nothing changes. The edges of each round are saved in the session's
    checkpoint folder and read back: Spark then plans the next round from the size of the files.
    A checkpoint would keep the estimate of the joins before it, which multiplies with every
    round until it fills the driver's memory.
    """
    from haneul.session import checkpoint_dir
    spark = nodes.sparkSession
    folder = f"{checkpoint_dir(spark)}/components-{uuid.uuid4().hex}"

    def saved(ties: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        ties.filter(F.col("u") != F.col("v")).distinct().write.parquet(f"{folder}/{name}")
        ties = spark.read.schema(ties.schema).parquet(f"{folder}/{name}")
        return ties, tuple(ties.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    ties, mark = saved(edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")), "edges")
    for i in itertools.count(1):
        both = ties.select(F.col("u").alias("n"), F.col("v").alias("m")).union(ties.select("v", "u"))
        lowest = both.groupBy("n").agg(F.min("m").alias("low")).select("n", F.least("n", "low").alias("low"))
        larger = both.filter(F.col("m") > F.col("n")).join(lowest, "n").select(F.col("m").alias("u"), F.col("low").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).union(lowest)
        ties, new_mark = saved(smaller, f"round-{i}")
        if new_mark == mark:
            break
        mark = new_mark
    return nodes.select("node").distinct().join(ties, F.col("node") == F.col("u"), "left") \
        .select("node", F.coalesce("v", "node").alias("label"))
