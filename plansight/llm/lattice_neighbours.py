"""Near-duplicate vectors by hashing to the E8 lattice.

A few random projections each take a unit vector to eight dimensions, where the
nearest points of the E8 lattice are its cells (Jegou et al., Query adaptative
locality sensitive hashing, 2008).  Two vectors meet in every cell that is among
the nearest of both, and there their cosine is computed in double precision.
With the defaults, a pair of cosine 0.98 meets with probability 0.9998 and
unrelated vectors with about 0.0005.

Equal vectors are compared as one.  A cell is never expanded into its pairs:
each vector gets a number of links and one link to the smallest of its cluster,
both summed up inside the task.  A pair that meets in several cells counts in
the smallest one.  Cells with very many vectors are cut into blocks, and every
two blocks of a cell meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plansight.llm.rows import free_names, small
from plansight.llm.text_arrays import mix
from plansight.llm.vectors import is_finite, matrix
from plansight.operators.graph import components
from plansight.session import Scratch, materialize, ship_package

COSINE = 0.98
#: Projections, cells of each vector under every one, and lattice cells per unit of length.
TABLES, CELLS, FINENESS = 3, 4, 1.0
#: Vectors of a cell that are compared in one block.
BLOCK_ROWS = 2048
#: Whole-number steps, so that every task finds the same cells for a vector.
_STEPS, _WEIGHT_STEPS = 1 << 20, 1 << 10
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _roots() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of 1 or -1, or eight of 1/2
    or -1/2 with an even number of minus signs."""
    whole = np.zeros((112, 8))
    for row, ((i, j), (a, b)) in zip(whole, product(combinations(range(8), 2), product((1, -1), repeat=2))):
        row[[i, j]] = a, b
    halves = np.array(list(product((0.5, -0.5), repeat=8)))
    return np.concatenate([whole, halves[(halves < 0).sum(axis=1) % 2 == 0]])


ROOTS = _roots()


def _even_point(y: np.ndarray) -> np.ndarray:
    """The nearest whole-numbered points whose entries have an even sum."""
    point = np.rint(y)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    away = y[odd] - point[odd]
    worst = np.abs(away).argmax(axis=1)
    point[odd, worst] += np.where(away[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def lattice_points(y: np.ndarray, count: int) -> np.ndarray:
    """Of each row of eight numbers the nearest point of E8 and, of that point's
    240 neighbours, the ``count - 1`` nearest to the row."""
    a, b = _even_point(y), _even_point(y - 0.5) + 0.5
    nearest = np.where((((y - a) ** 2).sum(axis=1) <= ((y - b) ** 2).sum(axis=1))[:, None], a, b)
    found = [nearest[:, None]]
    if count > 1:
        # All roots are equally long, so the nearest one has the largest product.
        order = np.argpartition(-((y - nearest) @ ROOTS.T), range(count - 1), axis=1)[:, :count - 1]
        found.append(nearest[:, None] + ROOTS[order])
    return np.concatenate(found, axis=1)


@cache
def _projections(dimensions: int, tables: int, fineness: float) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(240)
    weights = np.rint(draw.normal(size=(dimensions, tables * 8)) * fineness * _WEIGHT_STEPS)
    return weights, draw.random(tables * 8)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Column by column, so that rounding does not depend on the other rows.
    length = np.zeros(len(vectors))
    largest = np.abs(vectors).max(axis=1)
    vectors = vectors / largest[:, None]
    for column in vectors.T:
        length += column * column
    return vectors / np.sqrt(length)[:, None]


def cells(units: np.ndarray, group: np.ndarray, tables: int = TABLES, count: int = CELLS,
          fineness: float = FINENESS) -> np.ndarray:
    """``tables * count`` cell names of each unit vector.  Vectors of different
    ``group`` numbers share none."""
    weights, shift = _projections(units.shape[1], tables, fineness)
    # Products of whole numbers below 2^53 add up exactly in any order.
    y = np.rint(units * _STEPS) @ weights / (_STEPS * _WEIGHT_STEPS) + shift
    found = []
    for table in range(tables):
        points = (2 * lattice_points(y[:, 8 * table:8 * table + 8], count)).astype(np.int64).view(np.uint64)
        name = np.broadcast_to((group.astype(np.int64).view(np.uint64) * _ODD + np.uint64(table))[:, None], points.shape[:2])
        for entry in range(8):
            name = mix(name * _ODD + points[:, :, entry])
        found.append(name.view(np.int64))
    return np.concatenate(found, axis=1)


def _smallest_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links the first row reachable."""
    label = np.arange(len(linked))
    while True:
        new = np.where(linked, label[None, :], len(label)).min(axis=1)
        new = np.minimum(label, new)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def links_in_block(cell: int, ids: np.ndarray, units: np.ndarray, groups: np.ndarray, copies: np.ndarray, first: np.ndarray,
                   cosine: float, form: tuple[int, int, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of one cell that have a link there: their ids, copies of other
    vectors linked to them, and the smallest id of their cluster.

    ``first`` marks the rows of the first of two blocks; only pairs of one row
    from each count then.  With one block all rows are marked."""
    close = units @ units.T >= cosine
    np.fill_diagonal(close, False)
    if not first.all():
        close &= first[:, None] != first[None, :]
    busy = np.flatnonzero(close.any(axis=1))
    if not len(busy):
        return ids[:0], copies[:0], ids[:0]
    busy = busy[np.argsort(ids[busy])]
    close = close[np.ix_(busy, busy)]
    own = cells(units[busy], groups[busy], *form)
    # Pairs that also meet in a smaller cell count there.
    row, column = np.nonzero(own < cell)
    names, number, often = np.unique(own[row, column], return_inverse=True, return_counts=True)
    shared = np.flatnonzero(often > 1)
    for low in range(0, len(shared), 1024):
        part = shared[low:low + 1024]
        at = np.searchsorted(part, number)
        hit = part[np.minimum(at, len(part) - 1)] == number
        member = np.zeros((len(busy), len(part)), np.float32)
        member[row[hit], at[hit]] = 1
        close &= member @ member.T == 0
    counts = close @ copies[busy]
    left = counts > 0
    return ids[busy][left], counts[left], ids[busy][_smallest_linked(close)][left]


_FOUND = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("peer", pa.int64())])


def _compare(dimensions: int, cosine: float, form: tuple[int, int, float]):
    """Links of the blocks in partitions sorted by (cell, i, j)."""
    def work(table: pa.Table) -> pa.RecordBatch:
        cell, i, j, own = (table.column(c).to_numpy() for c in ("cell", "i", "j", "own"))
        starts = np.flatnonzero(np.concatenate([[True], (cell[1:] != cell[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])]))
        sizes = np.diff(np.append(starts, len(cell)))
        ids, group, copies = (table.column(c).to_numpy() for c in ("id", "group", "copies"))
        keep = np.repeat(sizes > 1, sizes)
        units = np.zeros((len(cell), dimensions))
        if keep.any():
            units[keep] = _unit(matrix(table.column("vector").filter(pa.array(keep)), dimensions).astype(np.float64))
        found = []
        for low, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            rows = slice(low, low + size)
            # Within one block every row is marked.
            first = own[rows] == i[low] if i[low] != j[low] else np.ones(size, bool)
            found.append(links_in_block(cell[low], ids[rows], units[rows], group[rows], copies[rows], first, cosine, form))
        columns = [np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in range(3)]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], schema=_FOUND)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if waiting is not None:
                table = pa.concat_tables([waiting, table])
            # The last block may go on in the next batch.
            same = np.ones(table.num_rows, bool)
            for name in ("cell", "i", "j"):
                values = table.column(name).to_numpy()
                same &= values == values[-1] if len(values) else True
            cut = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
            if cut:
                yield work(table.slice(0, cut).combine_chunks())
            waiting = table.slice(cut)
        if waiting is not None and waiting.num_rows:
            yield work(waiting.combine_chunks())

    return stream


def _links(vectors: DataFrame, dimensions: int, cosine: float, form: tuple[int, int, float]) -> DataFrame:
    """(id, links, peer) of distinct vectors (id, group, copies, vector) of one length."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _unit(matrix(batch.column(1), dimensions).astype(np.float64))
            names = np.sort(cells(units, batch.column(2).to_numpy(), *form), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.FixedSizeListArray.from_arrays(pa.array(names.ravel()), names.shape[1]).cast(pa.list_(pa.int64()))],
                ["id", "cells"])

    def placed():
        return vectors.select("id", "vector", "group").mapInArrow(place, "id long, cells array<long>").select(
            "id", F.explode("cells").alias("cell"))

    with Scratch(vectors.sparkSession, "lattice_cells") as scratch:
        inside = scratch.table(placed())
        sizes = inside.groupBy("cell").count().where("count > 1")
        full = scratch.table(sizes.select("cell", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")))
        # Vectors alone in a cell go no further; blocks of a large cell meet two by two.
        own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
        met = inside.join(full, "cell").withColumn("own", own).select(
            "cell", "id", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
            "cell", "id", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        return materialize(met.join(vectors, "id").repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j")
                           .mapInArrow(_compare(dimensions, cosine, form), "id long, links long, peer long"), "lattice_links")


def near_duplicate_vectors(rows: DataFrame, vec_id: str, vector: str, label: str, cosine: float = COSINE,
                           tables: int = TABLES, count: int = CELLS, fineness: float = FINENESS) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row for each input row.

    Rows are linked if their labels are equal and not null and the cosine of
    their vectors is at least ``cosine``.  n_links counts the other rows that a
    row is linked to; component_id is the smallest id reachable by links; kept is
    true for the rows with that id.  Vectors that are null, empty or all zero, or
    have null or non-finite entries, link with nothing, and neither do vectors of
    different lengths.  Rows may repeat an id: each counts.  A null id names a
    component only if no other is there.

    In tables of billions of rows, raise ``fineness`` to keep cells small, and
    with it ``tables`` or ``count``."""
    spark = rows.sparkSession
    ship_package(spark)
    v, l = F.col(f"`{vector}`"), F.col(f"`{label}`")
    usable = l.isNotNull() & is_finite(f"`{vector}`") & F.exists(v, lambda c: c != 0)
    # Two hashes of 64 bits stand for label and vector.
    keyed = rows.select(F.col(f"`{vec_id}`").alias("vec_id"), v.alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"),
                        F.xxhash64(F.lit(1), l, v).alias("k1"), F.xxhash64(F.lit(2), l, v).alias("k2"), F.xxhash64(l).alias("group"))
    with Scratch(spark, "lattice") as scratch:
        distinct = scratch.table(
            keyed.where("usable").groupBy("k1", "k2").agg(
                F.min("vec_id").alias("name"), F.count(F.lit(1)).alias("copies"), F.first("group").alias("group"),
                F.first("vector").alias("vector")).withColumn("id", F.monotonically_increasing_id()))
        lengths = [r[0] for r in distinct.select(F.size("vector")).distinct().collect()]
        links = None
        for length in lengths:
            same = distinct.where(F.size("vector") == length).select("id", "group", "copies", "vector")
            found = _links(same, length, cosine, (tables, count, fineness))
            links = found if links is None else links.union(found)
        if links is None:
            return rows.select(F.col(f"`{vec_id}`").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
                               F.col(f"`{vec_id}`").alias("component_id"), F.lit(True).alias("kept"))
        clusters = components(links.select("id", "peer"))
        named = distinct.select("id", "name", "copies", "k1", "k2").join(
            links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(
            clusters.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
        smallest = named.groupBy("component").agg(F.min("name").alias("component_id"))
        known = named.join(smallest, "component").select(
            "k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id", F.lit(True).alias("usable"))
        out = keyed.select("vec_id", "usable", "k1", "k2").join(known, ["usable", "k1", "k2"], "left").select(
            "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        return materialize(out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))), "lattice")
