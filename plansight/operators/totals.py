"""Totals of saved comments that are kept up day by day.

Numbers of distinct things cannot be added up, so each day stores sketches of them
(HyperLogLog), which can be merged.  A new day is added from its own rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^14 registers: a standard error of 0.8 %.
PRECISION = 14
_SKETCHES = ("comments", "applications", "commenters")
_SCHEMA = "council STRING, stance STRING, saved_rows LONG, " + ", ".join(f"{s} BINARY" for s in _SKETCHES) + ", day DATE"


def stored_totals(spark, path: str) -> DataFrame:
    """The totals of each day, council and stance below ``path``."""
    return spark.read.option("basePath", path).schema(_SCHEMA).parquet(path)


def add_days(comments: DataFrame, day, commenter, path: str) -> None:
    """Store the totals of the days that ``comments`` holds.

    ``day`` is the date of a row and ``commenter`` its key, NULL for none.  Each day
    has its own folder, which is written anew if the day is added again."""
    def sketch(name, *parts):
        # A struct of texts as one text: lengths keep ('a', 'bc') and ('ab', 'c') apart.
        whole = F.concat(*[x for p in parts for x in (F.length(p).cast("string"), F.lit(":"), p)])
        return F.hll_sketch_agg(whole, PRECISION).alias(name)

    rows = comments.withColumns({"day": day, "commenter": commenter}).groupBy("day", "council", "stance").agg(
        F.count(F.lit(1)).alias("saved_rows"),
        sketch("comments", F.col("council"), F.col("app_id"), F.col("comment_text")),
        sketch("applications", F.col("council"), F.col("app_id")), F.hll_sketch_agg("commenter", PRECISION).alias("commenters"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def rolled_up(days: DataFrame) -> DataFrame:
    """(council, stance, saved_rows, comments, applications, commenters) at every
    level; council or stance is NULL where a row covers all of them."""
    merged = days.groupingSets([["council", "stance"], ["council"], ["stance"], []], "council", "stance").agg(
        F.sum("saved_rows").alias("saved_rows"),
        *[F.hll_sketch_estimate(F.hll_union_agg(name)).cast("double").alias(name) for name in _SKETCHES])
    return merged.where("saved_rows > 0")
