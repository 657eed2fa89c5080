"""Whitening and near-duplicate vectors against NumPy over all rows."""

import math

import numpy as np
import pytest

from plansight.llm import jobs, lattice_neighbours, whitening


def usable(vector, zero=True):
    return vector is not None and all(c is not None and math.isfinite(c) for c in vector) and (zero or any(vector))


def test_whitened_embeddings(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        rows = [r for r in jobs.read(spark, root, "embeddings").orderBy("vec_id").collect() if usable(r["embedding"])]
        x = np.array([[math.floor(1024 * c) + 100_000 for c in r["embedding"]] for r in rows])
        n, sums = len(x), x.sum(axis=0)
        centred = x - sums / n
        values, axes = np.linalg.eigh(centred.T @ centred / n)
        want = centred @ axes[:, :-9:-1] / np.sqrt(values[:-9:-1])
        got = jobs.whitened_embeddings(spark, root).toPandas().sort_values(["vec_id", "component"])
        assert got.component.tolist() == list(range(1, 9)) * n and set(got.n) == {n}
        assert got.vec_id.tolist() == [r["vec_id"] for r in rows for _ in range(8)]
        assert (got.deviation.to_numpy().reshape(n, 8) == ((n * x - sums) ** 2).sum(axis=1)[:, None]).all()
        white = got.whitened.to_numpy().reshape(n, 8)
        signs = np.sign((white * want).sum(axis=0))
        assert np.abs(white * signs - want).max() < 1e-9
        assert np.allclose(got.explained.to_numpy().reshape(n, 8), values[:-9:-1] / values.sum(), rtol=1e-9)
        assert got.identity_error.nunique() == 1 and got.identity_error.max() < 1e-9


def test_whitening_odd_rows(spark):
    """Made-up vectors: nulls, other lengths, repeated ids, a constant dimension, entries near 2^50."""
    rows = [(1, [1, 5, 0]), (1, [1, 5, 0]), (2, [4, 5, -7]), (None, [0, 5, 1 << 50]), (3, None), (4, []), (5, [1, 2])]
    made = spark.createDataFrame([(*r, 0) for r in rows], "id LONG, `v.x` ARRAY<LONG>, component INT")
    got = whitening.whiten(made, "id", "v.x").collect()
    assert sorted((r["vec_id"] or 0, r["component"]) for r in got) == sorted((i, k) for i in (0, 1, 1, 2) for k in (1, 2, 3))
    assert all(r["deviation"] is None for r in got)
    assert {r["whitened"] for r in got if r["component"] == 3} == {None}
    assert max(r["identity_error"] for r in got) < 1e-6
    assert whitening.whiten(made.where("false"), "id", "v.x").count() == 0
    (one,) = {(r["deviation"], r["whitened"], r["explained"]) for r in whitening.whiten(made.where("id = 2"), "id", "v.x").collect()}
    assert one == (0, None, None)


@pytest.mark.parametrize("gap", [1e-3, 1e-9, 1e-13, 0])
def test_close_eigenvalues(gap):
    """Three eigenvalues ``gap`` apart: single precision cannot tell them from each other."""
    turn, _ = np.linalg.qr(np.random.default_rng(3).normal(size=(12, 12)))
    turn = turn.astype(np.longdouble)
    for _ in range(3):
        turn = turn @ (3 * np.eye(12, dtype=np.longdouble) - turn.T @ turn) / 2
    values = np.array([1, 0.5 + 2 * gap, 0.5 + gap, 0.5, *np.linspace(0.4, 0.1, 8)], np.longdouble)
    found, axes = whitening.eigenvectors((turn * values) @ turn.T)
    assert np.abs(found - values).max() < 1e-17
    assert np.abs(axes.T @ axes - np.eye(12)).max() < 1e-17
    overlap = np.abs(axes.T @ turn)
    alone = [0, *range(4, 12)] if gap == 0 else range(12)
    assert all(abs(overlap[i, i] - 1) < 1e-9 for i in alone)


def plain_links(ids, vectors, labels, cosine=0.98):
    """(vec_id, n_links, component_id) from all pairs."""
    good = [usable(v, zero=False) and l is not None for v, l in zip(vectors, labels)]
    scaled = [np.array(v, float) / max(map(abs, v)) if g else None for v, g in zip(vectors, good)]
    units = [v if v is None else v / np.linalg.norm(v) for v in scaled]
    links = [[j for j in range(len(ids)) if j != i and good[i] and good[j] and labels[i] == labels[j]
              and len(units[i]) == len(units[j]) and units[i] @ units[j] >= cosine] for i in range(len(ids))]
    smallest, changed = list(ids), True
    while changed:
        new = [min([smallest[i], *(smallest[j] for j in links[i])]) for i in range(len(ids))]
        smallest, changed = new, new != smallest
    return sorted((i, len(l), s) for i, l, s in zip(ids, links, smallest))


def test_near_duplicate_embeddings(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        rows = jobs.read(spark, root, "embeddings").collect()
        got = jobs.near_duplicate_embeddings(spark, root).collect()
        assert sorted(tuple(r)[:3] for r in got) == plain_links(*zip(*((r["vec_id"], r["embedding"], r["label"]) for r in rows)))


def test_groups_of_near_and_equal_vectors(spark, monkeypatch):
    """Made-up groups around a few centres, each larger than a block; chains; odd vectors."""
    draw = np.random.default_rng(8)
    rows, centres = [], draw.normal(size=(3, 16))
    for i in range(360):
        centre = centres[i % 3] * draw.choice([0.1, 1, 30])
        rows.append((centre + draw.normal(size=16) * np.linalg.norm(centre) * draw.choice([0.005, 0.03, 0.2]) / 4, i % 2))
    rows += [(rows[5][0], 1)] * 40 + [(np.array([np.cos(t), np.sin(t), 0]), 7) for t in np.arange(0, 2, 0.15)]
    rows = [([float(c) for c in v], l) for v, l in rows] + [
        (None, 1), ([], 1), ([0.0] * 16, 1), ([1.0, None], 1), ([float("nan"), 1.0], 1), ([float("inf"), 1.0], 1), ([1.0, 2.0], None),
        ([1e-300, 2e-300], 2), ([1e300, 2e300], 2)]
    order = draw.permutation(len(rows)).tolist()
    made = spark.createDataFrame([(i, *r, 0) for i, r in zip(order, rows)], "vec_id LONG, v ARRAY<DOUBLE>, label INT, cell INT")
    monkeypatch.setattr(lattice_neighbours, "BLOCK_ROWS", 30)
    got = lattice_neighbours.near_duplicate_vectors(made, "vec_id", "v", "label").collect()
    assert sorted(tuple(r)[:3] for r in got) == plain_links(order, *zip(*rows))
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
    assert lattice_neighbours.near_duplicate_vectors(made.where("false"), "vec_id", "v", "label").count() == 0


def test_lattice_points():
    """Nearest points of the lattice: half or whole entries, even sums, no neighbour closer."""
    y = np.random.default_rng(2).normal(size=(500, 8)) * 3
    points = lattice_neighbours.lattice_points(y, 4)
    assert len(np.unique(lattice_neighbours.ROOTS, axis=0)) == 240
    assert (2 * points % 2 == 2 * points[..., :1] % 2).all() and (points.sum(axis=2) % 2 == 0).all()
    away = np.linalg.norm(points - y[:, None], axis=2)
    others = np.linalg.norm(points[:, :1] + lattice_neighbours.ROOTS - y[:, None], axis=2)
    assert (away[:, 0] <= others.min(axis=1) + 1e-12).all() and away[:, 0].max() <= 1 + 1e-12
    assert np.allclose(np.sort(away[:, 1:], axis=1), np.sort(others, axis=1)[:, :3])
