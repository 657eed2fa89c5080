"""Address, postcode, distance and flag rules as Spark expressions."""

import math

import pytest
from pyspark.sql import functions as F

from plansight.functions import geo
from plansight.functions import text as tx
from plansight.operators import addresses as ops
from plansight.plans import crawl

# (address, postcode, street, city, cleaned_address, starts with a postcode)
ADDRESS_CASES = [
    ("123 Main St, London SW1A 1AA", "SW1A 1AA", "123 Main St", None, "123 Main St, London SW1A 1AA", False),
    ("123 Main Street, Westminster, London SW1A 1AA", "SW1A 1AA", "123 Main Street", "Westminster",
     "123 Main Street, Westminster, London SW1A 1AA", False),
    ("Flat 2,10 High Rd ,London,e130ag", "E13 0AG", "Flat 2", "London", "Flat 2, 10 High Rd, London, e130ag", False),
    ("1 Mill Ln\nLondon\nSE5 8UH", "SE5 8UH", "1 Mill Ln", "London", "1 Mill Ln London SE5 8UH", False),
    (" ,1  Mill Ln,,London, ", None, "1  Mill Ln", None, "1 Mill Ln, , London", False),
    ("E13  0AG", None, "E13  0AG", None, "E13 0AG", False),
    ("E13\t0AG", "E13\t 0AG", "E13\t0AG", None, "E13 0AG", True),
    ("E13\xa00AG", "E13\xa0 0AG", "E13\xa00AG", None, "E13 0AG", True),
    ("Unit B1 2nd Floor, London, SW9 6DE", "B1 2ND", "Unit B1 2nd Floor", "London",
     "Unit B1 2nd Floor, London, SW9 6DE", False),
    (" sw9 6de junk", "SW9 6DE", "sw9 6de junk", None, "sw9 6de junk", True),
    ("GIR 0AA", None, "GIR 0AA", None, "GIR 0AA", False),
    (" , ", None, None, None, "", False),
    ("", None, None, None, "", False),
    (None, None, None, None, "", False),
    ("a,,b", None, "a", None, "a, , b", False),
]


def test_address_rules(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(ADDRESS_CASES)], "pos BIGINT, address STRING")
    out = ops.address_enrich(df).withColumn("valid", tx.postcode_validate("address"))
    got = {r["pos"]: r for r in out.collect()}
    for i, (address, postcode, street, city, cleaned, valid) in enumerate(ADDRESS_CASES):
        r = got[i]
        assert (r["postcode"], r["street"], r["city"], r["cleaned_address"], r["valid"]) == (
            postcode, street, city, cleaned, valid), address


def test_address_dedup_keeps_first_spelling(spark):
    values = ["1 Mill Ln ,London", "1 MILL LN, LONDON", "", None, " , ", "2 Mill Ln"]
    df = spark.createDataFrame(list(enumerate(values)), "pos BIGINT, address STRING")
    got = sorted((r["pos"], r["address"]) for r in ops.address_dedup(df).collect())
    assert got == [(0, "1 Mill Ln ,London"), (5, "2 Mill Ln")]


DISTANCES = [
    ((0, 0, 0, 0), 0.0),
    ((0, 0, 0, 1), 111.194927),
    ((0, 179.5, 0, -179.5), 111.194927),
    ((0, 0, 90, 0), 10007.543398),
    ((0, 0, 0, 180), 20015.086796),
    ((51.5074, -0.1278, 48.8566, 2.3522), 343.556060),
]


def test_haversine(spark):
    rows = [(float(a), float(b), float(c), float(d)) for (a, b, c, d), _ in DISTANCES]
    rows += [(None, 0.0, 0.0, 0.0), (float("nan"), 0.0, 0.0, 0.0), (91.5, 0.0, -91.5, 180.0)]
    df = spark.createDataFrame(rows, "lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE")
    got = [r[0] for r in df.select(geo.haversine_km("lat1", "lon1", "lat2", "lon2")).collect()]
    for (_, want), km in zip(DISTANCES, got):
        assert round(km, 6) == pytest.approx(want, abs=1e-6)
    assert got[len(DISTANCES)] is None and got[len(DISTANCES) + 1] is None
    assert not math.isnan(got[-1])


def test_missing_flag(spark):
    df = spark.createDataFrame([(None,), ("",), (" \t",), ("0",), ("False",), ("None",), ("NaN",)], "v STRING")
    assert [r[0] for r in df.select(tx.is_blank("v")).collect()] == [True, True, True, False, False, False, False]


def test_rate_limit_flag(spark):
    pages = ["<h1>Too Many Requests</h1>", "<!-- rate limit -->", "a moderate limit", "rate-limit", "429", None]
    df = spark.createDataFrame([(p,) for p in pages], "html STRING")
    assert [r[0] for r in df.select(crawl.rate_limited()).collect()] == [True, True, True, False, False, False]
