"""Groups of members that keep turning up at the same places.

A group is a set of members to which nobody can be added without losing a
place that all of them share (a closed item set).  Each such set of places is
the overlap of the places of some members.  So the search starts from every
member's places and overlaps what it found last with each member's again, until
nothing new turns up.  Members with the very same places are one, however many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plansight.session import Scratch, materialize


def _set() -> Column:
    """A set of places is known by their number and the combined hashes of all of them."""
    return F.struct(F.count(F.lit(1)).alias("n"), F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))


def _telling(sets: DataFrame, common: DataFrame, least: int) -> DataFrame:
    """``sets`` without the ``least - 1`` commonest places of each.  Two sets that
    share ``least`` places still share one here, and places where nearly everybody
    was bring nobody together."""
    if least < 2:
        return sets.select("id", "place")
    by_size = Window.partitionBy("id").orderBy(F.desc("visits"), "place")
    top = sets.select("id", "place").join(common, "place").withColumn("nth", F.row_number().over(by_size)).where(F.col("nth") < least)
    return sets.select("id", "place").join(top.select("id", "place"), ["id", "place"], "left_anti")


def groups(visits: DataFrame, least: int) -> DataFrame:
    """(members, n_places): every group of two or more members that share
    ``least`` places or more; members in ascending order.

    ``visits`` has the columns member and place; repeats do not matter, and
    rows with a null take no part."""
    spark = visits.sparkSession
    with Scratch(spark, "groups") as scratch:
        own = scratch.table(visits.select("member", "place").dropna().distinct().withColumns(
            {"h1": F.xxhash64("place"), "h2": F.xxhash64(F.lit(1), "place")}))
        members = scratch.table(own.groupBy("member").agg(_set().alias("id")).where(F.col("id.n") >= least))
        one = members.groupBy("id").agg(F.min("member").alias("member"))
        base = scratch.table(own.join(one, "member").select("id", "place", "h1", "h2"))
        common = scratch.table(base.groupBy("place").agg(F.count(F.lit(1)).alias("visits")))
        told = scratch.table(_telling(base, common, least).select(F.col("id").alias("other"), "place"))
        theirs = base.select(F.col("id").alias("other"), "place")
        known = one.select("id")
        within = one.select("id", F.col("id").alias("other"))
        new = base
        while True:
            pairs = _telling(new, common, least).join(told, "place").where("id <> other").select("id", "other").distinct()
            shared = scratch.table(pairs.join(new, "id").join(theirs, ["other", "place"]).groupBy("id", "other")
                                   .agg(_set().alias("both")).where(F.col("both.n") >= least))
            within = within.union(shared.where("both = id").select("id", "other"))
            found = scratch.table(shared.join(known.select(F.col("id").alias("both")), "both", "left_anti")
                                  .groupBy("both").agg(F.min(F.struct("id", "other")).alias("of"))
                                  .select("both", "of.id", "of.other"))
            if found.isEmpty():
                break
            known = known.union(found.select("both"))
            new = scratch.table(found.join(new, "id").join(theirs, ["other", "place"])
                                .select(F.col("both").alias("id"), "place", "h1", "h2"))
        names = members.select(F.col("id").alias("other"), "member")
        return materialize(within.join(names, "other").groupBy("id").agg(F.sort_array(F.collect_list("member")).alias("members"))
                           .where(F.size("members") > 1).select("members", F.col("id.n").alias("n_places")), "groups")
