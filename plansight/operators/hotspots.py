"""Places where rows crowd together on a sphere (density-based clusters).

Rows at one point are counted once with their number, so a crowded building
costs one point.  Points are dealt into cells as wide as the search distance;
only points in touching cells are compared.  Chains of crowded points are then
followed as connected components.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plansight.functions.geo import EARTH_RADIUS_KM, haversine_km
from plansight.operators.graph import components
from plansight.session import Scratch, materialize


def _cell(km: float) -> dict[str, Column]:
    """Steps along three axes through the earth's centre, ``km`` wide: a straight
    line is never longer than the way over the surface."""
    p, l = F.radians("lat"), F.radians("lon")
    width = km / EARTH_RADIUS_KM * (1 + 1e-9)
    return {name: F.floor(axis / width) for name, axis in
            {"x": F.cos(p) * F.cos(l), "y": F.cos(p) * F.sin(l), "z": F.sin(p)}.items()}


def hotspots(rows: DataFrame, name: str, km: float, least: int) -> DataFrame:
    """(``name``, hotspot, central) for every row that belongs to a hotspot.

    ``rows`` has unique values of ``name``, and ``lat`` and ``lon`` in degrees;
    rows where one is NULL or NaN take no part.  A row is central if ``least``
    rows, itself included, lie within ``km``.  Central rows within that distance
    share a hotspot, named after the smallest of them; any other row joins the
    nearest central one within reach, of several the one with the smallest name."""
    spark = rows.sparkSession
    with Scratch(spark, "hotspots") as scratch:
        placed = scratch.table(rows.where(~(F.col("lat").isNull() | F.col("lon").isNull() | F.isnan("lat") | F.isnan("lon")))
                               .select(name, "lat", "lon"))
        # A point goes by the smallest name there, so the smallest point of a chain names it.
        points = scratch.table(placed.groupBy("lat", "lon").agg(F.min(name).alias("point"), F.count(F.lit(1)).alias("n"))
                               .withColumns(_cell(km)))
        around = reduce(lambda df, axis: df.withColumn(axis, F.explode(F.array(*[F.col(axis) + i for i in (-1, 0, 1)]))), "xyz", points)
        other = points.select("x", "y", "z", F.col("point").alias("other"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
        near = scratch.table(around.join(other, ["x", "y", "z"]).withColumn("km", haversine_km("lat", "lon", "_lat", "_lon"))
                             .where(F.col("km") <= km).select("point", "n", "other", "km"))
        central = scratch.table(near.groupBy("other").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("other"))
        reached = scratch.table(near.join(central, "other").select("point", "other", "km"))
        is_central = central.select(F.col("other").alias("point"), F.lit(True).alias("central"))
        chains = components(reached.join(is_central, "point").select("point", "other"))
        joined = (reached.groupBy("point").agg(F.min(F.struct("km", "other")).alias("best"))
                  .join(is_central, "point", "left")
                  .select("point", F.coalesce("central", F.lit(False)).alias("central"),
                          F.when(F.col("central"), F.col("point")).otherwise(F.col("best.other")).alias("node")))
        named = joined.join(chains, "node", "left").select("point", "central", F.coalesce("component", "node").alias("hotspot"))
        where = points.select("lat", "lon", "point").join(named, "point")
        return materialize(placed.join(where, ["lat", "lon"]).select(name, "hotspot", "central"), "hotspots")
