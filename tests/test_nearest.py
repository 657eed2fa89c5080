"""The nearest targets against a comparison with every target."""

import math
import random
from collections import defaultdict

import pytest

from plansight.operators import nearest as module
from plansight.operators.nearest import nearest
from plansight.plans import addresses, applications
from plansight.sources.tables import Tables


def km(a, b):
    (p1, l1), (p2, l2) = ((math.radians(x) for x in point) for point in (a, b))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    h = min(max(h, 0.0), 1.0)
    return 6371 * 2 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def known(point):
    return all(x is not None and not math.isnan(x) for x in point)


def check(got, point, targets, k):
    """``got`` is [(rank, name, km)]; places equally far but for rounding may swap."""
    want = sorted((km(point, place), name) for name, place in targets)[:k]
    got = sorted(got)
    assert [g[0] for g in got] == list(range(1, len(want) + 1))
    for (_, name, far), (best, expected) in zip(got, want):
        assert far == pytest.approx(best, abs=1e-6)
        assert name == expected or far == pytest.approx(km(point, dict(targets)[expected]), abs=1e-6)


def test_nearest_applications(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        points = {r["postcode"]: (r["lat"], r["lon"]) for r in Tables(spark, root).postcode_points.collect()}
        where = lambda code: points.get(None if code is None else (s := "".join(code.split()))[:-3] + " " + s[-3:], (None, None))
        records = applications.summary_details_join(spark, root).select("url", "reference", "address")
        coded = records.withColumn("postcode", addresses.tx.postcode_extract("address")).collect()
        targets = [(r["url"], where(r["postcode"])) for r in coded if known(where(r["postcode"]))]
        references = {r["url"]: r["reference"] for r in coded}
        found = defaultdict(list)
        for r in addresses.nearest_applications(spark, root).collect():
            assert r["reference"] == references[r["url"]]
            found[r["pos"]].append((r["rank"], r["url"], r["km"]))
        wanted = {r["pos"]: where(r["postcode"]) for r in addresses.postcode_extract(spark, root).collect()}
        assert set(found) == {pos for pos, point in wanted.items() if known(point)}
        for pos, got in found.items():
            check(got, wanted[pos], targets, 5)


@pytest.mark.parametrize("count", [0, 3, 400])
def test_far_and_crowded_places(spark, count):
    """Made-up places: a crowd, poles, the date line, places out of range and shared ones."""
    rng = random.Random(count)
    crowd = [(rng.gauss(51.5, 0.05), rng.gauss(-0.1, 0.05)) for _ in range(count)]
    odd = [(90.0, 0.0), (-90.0, 7.0), (0.0, 180.0), (0.0, -180.0), (91.5, 20.0), (None, 1.0), (float("nan"), 1.0), (-33.9, 151.2)]
    places = [*crowd, *odd, *([crowd[0]] * 9 if crowd else [])] if count != 3 else crowd
    names = [f"t{i:04d}" for i in rng.sample(range(len(places)), len(places))]
    points = [*odd, *[(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)], *crowd[:40], *crowd[:40]]
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    got = defaultdict(list)
    for r in nearest(frame(points, "lat DOUBLE, lon DOUBLE"), frame([(n, *p) for n, p in zip(names, places)], "name STRING, lat DOUBLE, lon DOUBLE"),
                     "name", 5).collect():
        got[r["lat"], r["lon"]].append((r["rank"], r["name"], r["km"]))
    targets = [(n, p) for n, p in zip(names, places) if known(p)]
    assert set(got) == ({p for p in points if known(p)} if targets else set())
    for point, found in got.items():
        check(found, point, targets, 5)


def test_each_task_sorts_few_levels(spark, monkeypatch):
    """A task that went through all levels at once would hold the sorted rows of each (made-up places)."""
    windows = []
    for owner, name in ((module.Scratch, "table"), (module, "materialize")):
        def write(*args, plain=getattr(owner, name)):
            df = next(a for a in args if hasattr(a, "toDF"))
            windows.append(df._jdf.queryExecution().optimizedPlan().toString().count("Window ["))
            return plain(*args)
        monkeypatch.setattr(owner, name, write)
    places = spark.range(30).selectExpr("CAST(id AS STRING) AS name", "CAST(id AS DOUBLE) AS lat", "CAST(-id AS DOUBLE) AS lon")
    assert nearest(places.drop("name"), places, "name", 2).count() == 60
    assert 0 < max(windows) <= 2
