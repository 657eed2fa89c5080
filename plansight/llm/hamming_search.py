"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into 16-bit segments, and each segment has its own lookup
table.  A search looks up all segment values within a radius that grows one
bit at a time (Norouzi, Punjani and Fleet, 2012).  Once ``s`` of ``m``
segments have been searched to radius ``r`` and the others to ``r - 1``,
every code within distance ``m * r + s - 1`` has been seen, so the search
ends when the k-th verified distance is no larger than that.

The rows are dealt into blocks, each with its own tables; the best of all
blocks are merged.  Of equal codes only the smallest ids can be among the
k nearest, so a code that very many rows share takes no more room than k
others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plansight.session import materialize, ship_package

SEGMENT_BITS = 16
BLOCK_CODES, BLOCK_QUERIES = 16_384, 16_384


def sign_codes(vectors: DataFrame, vec_id: str, vector: str, bits: int) -> DataFrame:
    """(vec_id, code): bit i is set where component i is above zero.

    Vectors that are null or not of length ``bits`` have no code and are left
    out; a null or NaN component gives an unset bit."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().fill_null(0).to_numpy(zero_copy_only=False)
            signs = values.reshape(-1, bits) > 0
            padded = np.zeros((len(signs), -(-bits // 64) * 64), bool)
            padded[:, :bits] = signs
            codes = [row.tobytes() for row in np.packbits(padded, axis=1, bitorder="little")]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.binary())], ["vec_id", "code"])

    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.where(F.size("vector") == bits).mapInArrow(
        pack, rows.select("vec_id").schema.add("code", "binary"))


def _masks() -> list[np.ndarray]:
    """All 16-bit values with r bits set, for r from 0 to 16."""
    return [np.array([sum(1 << i for i in c) for c in combinations(range(SEGMENT_BITS), r)], np.uint16)
            for r in range(SEGMENT_BITS + 1)]


class SegmentTables:
    """Lookup tables from each segment's value to the codes that have it."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        segments = codes.view(np.uint16)
        self.order = [np.argsort(s, kind="stable") for s in segments.T]
        self.start = [np.concatenate([[0], np.cumsum(np.bincount(s, minlength=1 << SEGMENT_BITS))])
                      for s in segments.T]

    def search(self, query: np.ndarray, k: int, masks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Rows at most as far as the k-th nearest, and their distances."""
        seen = np.zeros(len(self.codes), bool)
        rows, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        parts = query.view(np.uint16)
        for radius in range(SEGMENT_BITS + 1):
            for s, part in enumerate(parts):
                keys = (masks[radius] ^ part).astype(np.int64)
                first, last = self.start[s][keys], self.start[s][keys + 1]
                first, length = first[last > first], (last - first)[last > first]
                if len(first):
                    at = np.repeat(first - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
                    new = self.order[s][at]
                    new = new[~seen[new]]
                    seen[new] = True
                    rows = np.concatenate([rows, new])
                    distances = np.concatenate([distances, np.bitwise_count(self.codes[new] ^ query).sum(axis=1, dtype=np.int64)])
                covered = len(parts) * radius + s
                if len(rows) >= k:
                    kth = np.partition(distances, k - 1)[k - 1]
                    if kth <= covered:
                        return rows[distances <= kth], distances[distances <= kth]
        return rows, distances


def _first(rows: DataFrame, k: int, by: str, *order: str | Column) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= k)


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, neighbour_id, distance): the k nearest rows of each query.

    Both tables are (vec_id, code) with codes of one length, a multiple of 8
    bytes.  A query's own id is not among its neighbours; equal distances go
    by id.  Fewer than k rows are returned only if there are fewer."""
    spark = codes.sparkSession
    ship_package(spark)
    wanted = k + 1  # the query itself may be among them
    index = materialize(_first(codes.where("vec_id IS NOT NULL").distinct(), wanted, "code", "vec_id")
                        .select("vec_id", "code"), "hamming_codes")
    asked = materialize(queries.select("code").distinct(), "hamming_queries")
    code_blocks = index.count() // BLOCK_CODES + 1
    query_blocks = asked.count() // BLOCK_QUERIES + 1

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {"code": [], "vec_id": [], "distance": []}
        if len(left) and len(right):
            words = lambda column: np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)
            tables, masks = SegmentTables(words(left.column("code"))), _masks()
            ids = left.column("vec_id").to_numpy()
            for code, query in zip(right.column("code"), words(right.column("code"))):
                rows, distances = tables.search(query, wanted, masks)
                best = np.lexsort((ids[rows], distances))[:wanted]
                found["code"] += [code.as_py()] * len(best)
                found["vec_id"] += ids[rows[best]].tolist()
                found["distance"] += distances[best].tolist()
        return pa.table(found, pa.schema([("code", pa.binary()), ("vec_id", pa.int64()), ("distance", pa.int32())]))

    # Every block of queries meets every block of codes once.
    left = index.select("*", F.pmod(F.xxhash64("code"), F.lit(code_blocks)).alias("block"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("part"))
    right = asked.select("*", F.pmod(F.xxhash64("code"), F.lit(query_blocks)).alias("part"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(code_blocks - 1).cast("long"))).alias("block"))
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(
        search, "code binary, vec_id long, distance int")
    best = _first(found, wanted, "code", "distance", "vec_id").drop("rank")
    pairs = queries.where("vec_id IS NOT NULL").distinct().withColumnRenamed("vec_id", "query_id").join(best, "code")
    return _first(pairs.where("query_id <> vec_id"), k, "query_id", "distance", "vec_id").select(
        "query_id", "rank", F.col("vec_id").alias("neighbour_id"), "distance")
