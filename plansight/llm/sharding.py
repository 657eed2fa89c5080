"""Shuffled, even shards without a shuffle.

Rows have global numbers: files in path order, rows in file order.  A
Feistel network permutes the numbers 0 to n - 1; numbers that it sends
outside that range are sent through again until they fall inside ("cycle
walking").  Position p of the permutation is slot ``p // shards`` of shard
``p % shards``.  So every shard has the same number of rows, give or take
one, and the place of a row, or the row at a place, can be computed without
reading anything.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plansight.llm.rows import free_names, small
from plansight.llm.text_arrays import mix
from plansight.session import materialize, ship_package

ROUNDS = 4


def _network(x: np.ndarray, half: int, seed: int, rounds: range) -> np.ndarray:
    """The Feistel rounds over two halves of ``half`` bits each; the same
    rounds in reverse order undo them when the halves are swapped."""
    low = np.uint64((1 << half) - 1)
    left, right = x >> np.uint64(half), x & low
    for i in rounds:
        key = np.uint64((seed * ROUNDS + i) * 0x9E3779B97F4A7C15 % (1 << 64))
        left, right = right, left ^ (mix(right + key) & low)
    return (left << np.uint64(half)) | right


def _walk(x: np.ndarray, n: int, seed: int, back: bool) -> np.ndarray:
    half = max(1, -(-(n - 1).bit_length() // 2))
    swap = lambda v: ((v & np.uint64((1 << half) - 1)) << np.uint64(half)) | (v >> np.uint64(half))
    step = ((lambda v: swap(_network(swap(v), half, seed, range(ROUNDS - 1, -1, -1)))) if back
            else (lambda v: _network(v, half, seed, range(ROUNDS))))
    x = step(np.asarray(x).astype(np.uint64))
    while (outside := x >= np.uint64(n)).any():
        x[outside] = step(x[outside])
    return x.astype(np.int64)


def positions(numbers: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Place of each row number in the shuffled order of n rows."""
    return _walk(numbers, n, seed, back=False)


def numbers_at(places: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Row number at each place of the shuffled order: undoes ``positions``."""
    return _walk(places, n, seed, back=True)


def _files(table: DataFrame) -> DataFrame:
    return table.groupBy(F.col("_metadata.file_path").alias("path")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_metadata.row_index").alias("last"))


def row_numbers(table: DataFrame, name: str) -> tuple[DataFrame, int]:
    """``table`` with the global number of each row in column ``name``, and
    the number of rows.

    A table read whole from Parquet files is numbered as it lies; any other
    frame is written first."""
    try:
        files = materialize(_files(table), "file_rows")
        whole = files.where("last + 1 <> rows").isEmpty()
    except AnalysisException:
        whole = False
    if not whole:
        table = materialize(table, "numbered")
        files = materialize(_files(table), "file_rows")
    total = files.agg(F.sum("rows")).first()[0] or 0
    # One row per file.
    before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    path, first = free_names(table, "path", "first")
    starts = materialize(files.select(
        F.col("path").alias(path), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias(first)), "file_rows")
    rows = table.select("*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(name))
    return rows.join(small(starts), path).select(
        *[F.col(f"`{c}`") for c in table.columns], (F.col(first) + F.col(name)).alias(name)), total


def shard(table: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """``table`` with int column ``shard`` and long column ``slot``.

    Shard sizes differ by one row at most and slots count from 0 without
    gaps.  Every row has its own place, whatever it holds, so nulls, ties and
    repeated rows need no rule.  Columns of these names are replaced.  Reruns
    over the same files agree."""
    ship_package(table.sparkSession)
    table = table.drop("shard", "slot") if {"shard", "slot"} & set(table.columns) else table
    (number,) = free_names(table, "number")
    rows, total = row_numbers(table, number)

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(positions(numbers.to_numpy(), total, seed))

    return rows.withColumn(number, place(number)).select(
        *[F.col(f"`{c}`") for c in table.columns],
        (F.col(number) % shards).cast("int").alias("shard"),
        F.floor(F.col(number) / shards).cast("long").alias("slot"))
