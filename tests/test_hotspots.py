"""Hotspots against a comparison of all pairs of places."""

import math
import random
from collections import defaultdict

import pytest

from plansight.operators.addresses import locate
from plansight.operators.hotspots import hotspots
from plansight.plans import addresses, applications
from plansight.functions import text as tx
from plansight.sources.tables import Tables


def km(a, b):
    (p1, l1), (p2, l2) = ((math.radians(x) for x in point) for point in (a, b))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    h = min(max(h, 0.0), 1.0)
    return 6371 * 2 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def expected(rows, reach, least):
    at = defaultdict(list)
    for name, lat, lon in rows:
        if lat is not None and lon is not None and not math.isnan(lat) and not math.isnan(lon):
            at[lat, lon].append(name)
    near = {a: [b for b in at if abs(a[0] - b[0]) < 1 and km(a, b) <= reach or a == b] for a in at}
    central = {a for a in at if sum(len(at[b]) for b in near[a]) >= least}
    spot = {}
    for start in central:
        if start not in spot:
            chain, todo = {start}, [start]
            while todo:
                new = [b for b in near[todo.pop()] if b in central and b not in chain]
                chain.update(new)
                todo += new
            spot |= dict.fromkeys(chain, min(min(at[a]) for a in chain))
    out = {}
    for a, names in at.items():
        reached = [(km(a, b), min(at[b]), b) for b in near[a] if b in central]
        if reached:
            out |= {n: (spot[a if a in central else min(reached)[2]], a in central) for n in names}
    return out


def found(df):
    return {r[0]: (r["hotspot"], r["central"]) for r in df.collect()}


@pytest.mark.parametrize("count", [0, 4, 600])
def test_made_up_places(spark, count):
    """Made-up places: towns, a chain, shared points, the date line and places without a point."""
    rng = random.Random(count)
    towns = [(51 + t / 10, -0.2) for t in range(5)]
    points = [(t[0] + rng.gauss(0, 0.006), t[1] + rng.gauss(0, 0.01)) for t in (rng.choice(towns) for _ in range(count))]
    if count > 10:
        points += [(40 + i * 0.003, 5.0) for i in range(30) for _ in range(4)] + [(0.0, 179.999), (0.0, -179.999)] * 6
        points += [(None, 1.0), (float("nan"), 2.0), (91.5, 20.0), *([(10.0, 10.0)] * 12), (10.003, 10.0)]
    rows = [(f"u{i:05d}", *p) for i, p in zip(rng.sample(range(len(points)), len(points)), points)]
    got = found(hotspots(spark.createDataFrame(rows, "name STRING, lat DOUBLE, lon DOUBLE"), "name", 0.5, 10))
    assert got == expected(rows, 0.5, 10)
    assert count < 10 or len({h for h, _ in got.values()}) > 3


def test_development_hotspots(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        records = applications.summary_details_join(spark, root).select("url", tx.postcode_extract("address").alias("postcode"))
        rows = [tuple(r) for r in locate(records, "postcode", Tables(spark, root).postcode_points).select("url", "lat", "lon").collect()]
        assert found(addresses.development_hotspots(spark, root)) == expected(rows, 0.5, 10)
        # Wider and smaller hotspots, for tables where hardly any place is crowded.
        assert found(addresses.development_hotspots(spark, root, 3.0, 3)) == expected(rows, 3.0, 3)
