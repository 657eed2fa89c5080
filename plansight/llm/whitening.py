"""Whitened vectors: uncorrelated components of variance one.

Vectors are whole numbers, so sums and the covariance are exact whatever the
order in which tasks add them up.  The eigenvectors of the covariance are first
found in single precision and then corrected by a few matrix multiplications in
extended precision (Ogita and Aishima, Iterative refinement for symmetric
eigenvalue decomposition, 2018 and 2019).  Eigenvalues too close to be told
apart that way are separated by an eigenvalue problem of their own.

What reaches the driver has the size of the covariance matrix, not of the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plansight.llm.vectors import matrix
from plansight.session import materialize, ship_package

#: Numbers are multiplied in digits of this many bits, so that products add up exactly.
DIGIT_BITS = 20
#: Vectors whose products are summed as 53-bit numbers, and as 64-bit ones.
_BLOCK_ROWS, _SUM_ROWS = 1 << 12, 1 << 22
_ROUNDS = 12
#: Eigenvalues nearer than this, as a share of the matrix, are separated on their own.
CLOSE = 1e-7


class Moments(NamedTuple):
    """Number of vectors, their sum, and n * n times their covariance, exact."""
    n: int
    sums: list[int]
    scatter: np.ndarray


class Components(NamedTuple):
    """Variances in falling order, their unit directions as columns, and the
    variance of all directions together."""
    variances: np.ndarray
    directions: np.ndarray
    total: float


def digits(values: np.ndarray) -> list[np.ndarray]:
    """64-bit numbers as digits from -2^19 to 2^19 - 1, lowest first."""
    half, found = 1 << (DIGIT_BITS - 1), []
    while not found or values.any():
        low = ((values + half) & (2 * half - 1)) - half
        found.append(low.astype(np.float64))
        values = (values - low) >> DIGIT_BITS
    return found


def _sums(vectors: DataFrame, dimensions: int) -> tuple[int, list[int]]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(0), dimensions)
            for place, digit in enumerate(digits(x)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(dimensions)), pa.array(np.full(dimensions, place)), pa.array(digit.sum(axis=0).astype(np.int64))],
                    ["at", "place", "part"])

    rows = vectors.mapInArrow(add, "at long, place long, part long").groupBy("at", "place").agg(
        F.sum(F.col("part").cast("decimal(38,0)"))).collect()
    sums = [0] * dimensions
    for at, place, part in rows:
        sums[at] += int(part) << DIGIT_BITS * place
    return vectors.count(), sums


def moments(vectors: DataFrame, dimensions: int) -> Moments:
    """Of a table with one column of arrays of ``dimensions`` whole numbers."""
    ship_package(vectors.sparkSession)
    n, sums = _sums(vectors, dimensions)
    if n == 0:
        return Moments(0, sums, np.zeros((dimensions, dimensions), object))
    # Rounded, so that differences from it are whole numbers; the rest is made up for below.
    middle = np.array([s // n for s in sums], np.int64)
    i, j = np.triu_indices(dimensions)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = {}, 0

        def tables():
            for place, part in found.items():
                yield pa.RecordBatch.from_arrays([
                    pa.array(i * dimensions + j), pa.array(np.full(len(i), place)), pa.array(part[i, j])], ["at", "place", "part"])

        for batch in batches:
            x = matrix(batch.column(0), dimensions) - middle
            for low in range(0, len(x), _BLOCK_ROWS):
                parts = digits(x[low:low + _BLOCK_ROWS])
                for a, left in enumerate(parts):
                    for b, right in enumerate(parts):
                        found[a + b] = found.get(a + b, 0) + (left.T @ right).astype(np.int64)
                rows += len(parts) * min(_BLOCK_ROWS, len(x) - low)
                if rows > _SUM_ROWS:
                    yield from tables()
                    found, rows = {}, 0
        yield from tables()

    cells = vectors.mapInArrow(multiply, "at long, place long, part long").groupBy("at", "place").agg(
        F.sum(F.col("part").cast("decimal(38,0)"))).collect()
    products = np.zeros(dimensions * dimensions, object)
    for at, place, part in cells:
        products[at] += int(part) << DIGIT_BITS * place
    upper = np.triu(products.reshape(dimensions, dimensions))
    rest = np.array([s - n * int(m) for s, m in zip(sums, middle)], object)
    return Moments(n, sums, n * (upper + np.triu(upper, 1).T) - np.outer(rest, rest))


def _extended(whole: np.ndarray) -> np.ndarray:
    """Python's whole numbers in extended precision."""
    high = whole.astype(np.float64)
    low = (whole - np.vectorize(int, otypes=[object])(high)).astype(np.float64)
    return high.astype(np.longdouble) + low


def _clusters(near: np.ndarray) -> Iterator[np.ndarray]:
    """Runs of eigenvalues, given in order, each near the next one."""
    links = np.flatnonzero(~np.diagonal(near, 1)) + 1
    yield from (run for run in np.split(np.arange(len(near)), links) if len(run) > 1)


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors, as columns, of a
    symmetric matrix in extended precision whose entries are about one at most."""
    _, start = np.linalg.eigh(a.astype(np.float32))
    x = start[:, ::-1].astype(np.longdouble)
    one, size = np.eye(len(a), dtype=np.longdouble), np.sqrt((a * a).sum())
    enough = 8 * len(a) * np.finfo(np.longdouble).eps
    for _ in range(_ROUNDS):
        r, s = one - x.T @ x, x.T @ a @ x
        # Rounding must not make them unsymmetrical: small gaps would magnify that.
        r, s = (r + r.T) / 2, (s + s.T) / 2
        values = np.diagonal(s) / (1 - np.diagonal(r))
        error = np.sqrt(((s - np.diag(values)) ** 2).sum()) + size * np.sqrt((r * r).sum())
        gap = values[None, :] - values[:, None]
        near = np.abs(gap) <= max(2 * error, CLOSE * size)
        x = x + x @ np.where(near, r / 2, (s + values[None, :] * r) / np.where(near, 1, gap))
        if error <= enough * size:
            break
        for run in _clusters(near):
            # Without their mean, the small differences of the cluster keep all their digits.
            part = x[:, run].T @ a @ x[:, run]
            part = part - np.trace(part) / len(run) * np.eye(len(run), dtype=np.longdouble)
            scale = np.abs(part).max()
            if scale > 0:
                _, turn = np.linalg.eigh((part / scale).astype(np.float64))
                turn = turn[:, ::-1].astype(np.longdouble)
                x[:, run] = x[:, run] @ (turn @ (3 * np.eye(len(run), dtype=np.longdouble) - turn.T @ turn)) / 2
    values = np.diagonal(x.T @ a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order] / np.sqrt((x * x).sum(axis=0))[order]


def principal_components(found: Moments) -> Components:
    """Directions of the largest variance; the largest entry of each is positive."""
    total = int(np.trace(found.scatter)) if len(found.scatter) else 0
    if total == 0:
        return Components(np.zeros(len(found.sums)), np.eye(len(found.sums)), 0.0)
    values, x = eigenvectors(_extended(found.scatter) / np.longdouble(total))
    x = x * np.sign(x[np.abs(x).argmax(axis=0), np.arange(x.shape[1])])
    scale = total / found.n ** 2
    return Components(np.maximum(values.astype(float), 0) * scale, x.astype(float), scale)


def whiten(vectors: DataFrame, vec_id: str, vector: str, components: int = 8) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error):
    a row for each vector and each of its first ``components`` components.

    ``vector`` is an array of whole numbers (long, at most 2^52 in size) without
    nulls.  Null and empty vectors are left out, and so are vectors of another
    length than most have (of equally frequent lengths, the largest counts).
    Repeated ids and vectors are rows of their own.

    deviation is the sum of (n * x - sum) ** 2 over all dimensions, exact, or
    null where it passes 64 bits.  whitened is null for components along which
    nothing varies.  identity_error is the largest difference between the
    covariance of whitened and the identity matrix."""
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{vector}`").alias("x")).where(F.size("x") > 0)
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimensions = lengths["size"] if lengths else 1
    rows = rows.where(F.size("x") == dimensions)
    found = moments(rows.select("x"), dimensions)
    n, sums = found.n, np.array(found.sums, object)
    parts = principal_components(found)
    kept = min(components, dimensions)
    # Below this share of the total, a variance is only rounding.
    real = parts.variances[:kept] > parts.total * dimensions * 1e-17
    turn = parts.directions[:, :kept] / np.sqrt(np.where(real, parts.variances[:kept], 1))
    wrapped = np.array([s % (1 << 64) for s in found.sums], np.uint64).view(np.int64)
    means = np.array([divmod(int(s), max(n, 1)) for s in sums], object).reshape(-1, 2)
    whole, rest = means[:, 0].astype(np.int64), (means[:, 1] / max(n, 1)).astype(float)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), dimensions)
            centred = (x - whole) - rest
            # Exact modulo 2^64, and so wherever the true value fits.
            spread = x * np.int64(n) - wrapped
            deviation = (spread * spread).sum(axis=1)
            fits = (((centred * n) ** 2).sum(axis=1) < 1.5 * 2.0 ** 63) & (deviation >= 0)
            white = centred @ turn
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation, mask=~fits),
                 *[pa.array(white[:, k], mask=np.full(len(x), not real[k])) for k in range(kept)]],
                ["vec_id", "deviation", *names])

    names = [f"w{k}" for k in range(kept)]
    id_type = rows.schema["vec_id"].dataType.simpleString()
    white = materialize(rows.mapInArrow(
        project, f"vec_id {id_type}, deviation long, " + ", ".join(f"{name} double" for name in names)), "whitened")
    used = [name for name, varies in zip(names, real) if varies]
    pairs = [(a, b) for i, a in enumerate(used) for b in used[i:]]
    covariance = white.agg(F.count(F.lit(1)), *[F.covar_pop(a, b) for a, b in pairs]).first()[1:]
    error = max((abs(c - (a == b)) for (a, b), c in zip(pairs, covariance) if c is not None), default=None)
    explained = [float(v / parts.total) if parts.total else None for v in parts.variances[:kept]]
    one = lambda k: F.struct(F.lit(k + 1).alias("component"), F.col(names[k]).alias("whitened"),
                             F.lit(explained[k]).cast("double").alias("explained"))
    return white.select("vec_id", "deviation", F.explode(F.array(*map(one, range(kept)))).alias("c")).select(
        "vec_id", "c.component", F.lit(n).cast("long").alias("n"), "deviation", "c.whitened", "c.explained",
        F.lit(error).cast("double").alias("identity_error"))
