"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plansight.sources.tables import table_path

#: Rows of a small table that may be sent to every task (a few MB).
BROADCAST_ROWS = 100_000


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of tables."""
    return spark.read.parquet(table_path(root, name))


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores added until ``df`` has no such column."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A written table, marked for broadcast if it has at most ``rows`` rows;
    a larger one is left to a shuffled join."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and 0x09 to 0x0D."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
