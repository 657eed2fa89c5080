"""Readers for the crawl tables.

Every table is read with its declared schema, never inferred, so a file
with an unexpected type fails at the scan rather than deep inside a job.
Filters and projections applied by callers reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plansight import schemas
from plansight.session import materialize

#: CSV with values as they are: no trimming, quotes doubled in quoted fields.
CSV_READ = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder of tables (``name.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one crawl table from ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """The council registry from the CSV file that the crawler keeps.

    (council, url, row_pos): one row per record after the header 'council,url',
    numbered from 0 in file order.  Values keep their spaces, case, commas and
    line breaks; an empty field is NULL.  ``path`` names one file, or a folder
    with one.  Quoted line breaks keep Spark from splitting it, so its rows
    arrive in order in one partition; a registry has a row per council."""
    rows = spark.read.options(**CSV_READ).schema("council STRING, url STRING").csv(path)
    return rows.select(F.nullif("council", F.lit("")).alias("council"), F.nullif("url", F.lit("")).alias("url"),
                       F.monotonically_increasing_id().alias("row_pos"))


#: Repeated rows that may be sent to every task, 16 bytes each.
BROADCAST_REPEATS = 1_000_000


def once_per_id(rows: DataFrame, row_id: str) -> DataFrame:
    """The first row of each ``row_id`` of a table read from Parquet files.

    Only ids and row positions are grouped.  The repeated rows, seldom many, are
    then left out of the scan, so wide columns are shuffled only if more rows than
    ``BROADCAST_REPEATS`` repeat others."""
    placed = rows.withColumns({"_file": F.xxhash64("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    first = placed.groupBy(row_id).agg(F.min(F.struct("_file", "_row")).alias("_first"), F.count(F.lit(1)).alias("_copies"))
    repeats = materialize(placed.select(row_id, "_file", "_row").join(first.where("_copies > 1").select(
        F.col(row_id).alias("_id"), "_first"), F.col(row_id).eqNullSafe(F.col("_id"))).where(
        F.struct("_file", "_row") != F.col("_first")).select("_file", "_row"), "repeated_rows")
    few = repeats.limit(BROADCAST_REPEATS + 1).count() <= BROADCAST_REPEATS
    return placed.join(F.broadcast(repeats) if few else repeats, ["_file", "_row"], "left_anti").select(*rows.columns)


class Tables:
    """The crawl tables in one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def exists(self, name: str) -> bool:
        return os.path.exists(table_path(self.root, name))

    @property
    def councils(self) -> DataFrame:
        return self._read("councils")

    @property
    def searches(self) -> DataFrame:
        return self._read("searches")

    @property
    def page_snapshots(self) -> DataFrame:
        return self._read("page_snapshots")

    @property
    def comment_requests(self) -> DataFrame:
        return self._read("comment_requests")

    @property
    def comment_store(self) -> DataFrame:
        return self._read("comment_store")

    @property
    def url_lists(self) -> DataFrame:
        return self._read("url_lists")

    @property
    def addresses(self) -> DataFrame:
        return self._read("addresses")

    @property
    def coordinate_pairs(self) -> DataFrame:
        return self._read("coordinate_pairs")

    @property
    def postcode_points(self) -> DataFrame:
        return self._read("postcode_points")

    def snapshots(self, kind: str, *columns: str) -> DataFrame:
        """Snapshots of one page kind, exact spelling, restricted to ``columns``.

        The kind filter is pushed to the Parquet scan; only the listed
        columns are read.
        """
        df = self.page_snapshots.where(F.col("page_kind") == F.lit(kind))
        return df.select(*columns) if columns else df
