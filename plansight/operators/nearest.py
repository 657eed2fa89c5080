"""The nearest targets of many points on a sphere.

Targets lie in nested cells, each a quarter as wide as the one around it.  The
search goes from coarse to fine: of the cells that are left for a point, those
stay that may hold one of its ``k`` nearest targets, judged by the box around each
cell's targets and their number.  So a point far from everything costs no more
than one in a town, and no point meets all targets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plansight.functions.geo import haversine_km
from plansight.session import Scratch, materialize

#: Steps from the whole sphere down to cells 0.8 km wide.
LEVELS = 7
_AXES = ("x", "y", "z")


def _positions(lat: str, lon: str) -> dict[str, Column]:
    """Coordinates in space, where cells need no care at poles and date line."""
    p, l = F.radians(lat), F.radians(lon)
    return {"x": F.cos(p) * F.cos(l), "y": F.cos(p) * F.sin(l), "z": F.sin(p)}


def _cell() -> Column:
    """Number of the smallest cell; six bits less give the cell around it."""
    steps = [F.least(F.floor((F.col(a) + 1) / 2 * 4 ** LEVELS), F.lit(4 ** LEVELS - 1)).cast("long") for a in _AXES]
    digits = [F.shiftleft(F.shiftright(step, 2 * level).bitwiseAND(F.lit(3)), 6 * level + 2 * axis)
              for level in range(LEVELS) for axis, step in enumerate(steps)]
    return reduce(Column.__add__, digits)


def _cells(finest: DataFrame, level: int) -> DataFrame:
    """Cells of one level with the box around their targets and their number."""
    return finest.groupBy(F.shiftright("cell", 6 * (LEVELS - level)).alias("inner")).agg(
        F.sum("n").alias("n"), *[F.min(f"{a}0").alias(f"{a}0") for a in _AXES], *[F.max(f"{a}1").alias(f"{a}1") for a in _AXES])


def nearest(points: DataFrame, targets: DataFrame, order: str, k: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """(lat, lon, rank, ``order``, km, ``keep`` ...): for each distinct point its
    ``k`` nearest targets, however far away, ranked from 1.

    Both tables have ``lat`` and ``lon`` in degrees; rows where one is NULL or
    NaN take no part.  Targets equally far away are ranked by ``order``."""
    spark = points.sparkSession
    known = lambda df: df.where(~(F.col("lat").isNull() | F.col("lon").isNull() | F.isnan("lat") | F.isnan("lon")))
    # Of targets at one place only the first k can be among the nearest.
    place = F.row_number().over(Window.partitionBy("lat", "lon").orderBy(order))
    with Scratch(spark, "nearest") as scratch:
        placed = scratch.table(known(targets).select("lat", "lon", order, *keep).withColumn("place", place).where(F.col("place") <= k)
                               .drop("place").withColumns(_positions("lat", "lon")).withColumn("cell", _cell()))
        finest = scratch.table(placed.groupBy("cell").agg(
            F.count(F.lit(1)).alias("n"), *[f(a).alias(f"{a}{i}") for a in _AXES for i, f in enumerate((F.min, F.max))]))
        left = known(points).select("lat", "lon").distinct().withColumns(_positions("lat", "lon")).withColumn("cell", F.lit(0).cast("long"))
        point = Window.partitionBy("lat", "lon")
        for level in range(1, LEVELS + 1):
            cells = _cells(finest, level)
            square = lambda parts: reduce(Column.__add__, [part * part for part in parts])
            nearest_corner = square(F.greatest(F.col(f"{a}0") - F.col(a), F.col(a) - F.col(f"{a}1"), F.lit(0.0)) for a in _AXES)
            farthest_corner = square(F.greatest(F.col(a) - F.col(f"{a}0"), F.col(f"{a}1") - F.col(a)) for a in _AXES)
            # The k nearest are no farther than the cells that hold k targets at least.
            closer = (left.join(cells, F.col("cell") == F.shiftright("inner", 6))
                      .withColumns({"low": nearest_corner, "high": farthest_corner})
                      .withColumn("held", F.sum("n").over(point.orderBy("high", "inner").rowsBetween(Window.unboundedPreceding, 0)))
                      .withColumn("limit", F.min(F.when(F.col("held") >= k, F.col("high"))).over(point))
                      .where(F.col("limit").isNull() | (F.col("low") <= F.col("limit") * (1 + 1e-9) + 1e-15))
                      .select("lat", "lon", *_AXES, F.col("inner").alias("cell")))
            # Written, so that no task holds the sorted rows of all levels at once.
            left = scratch.table(closer)
        there = placed.select("cell", F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), order, *keep)
        ranked = left.select("lat", "lon", "cell").join(there, "cell").withColumn("km", haversine_km("lat", "lon", "to_lat", "to_lon"))
        return materialize(ranked.withColumn("rank", F.row_number().over(point.orderBy("km", order))).where(F.col("rank") <= k)
                           .select("lat", "lon", "rank", order, "km", *keep), "nearest")
