"""Misspelt texts against a comparison of all pairs."""

import random

from plansight.operators.misspellings import misspelt_pairs
from plansight.plans import addresses


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_pairs(rows, edits=2):
    digits = lambda s: [c for c in s if c in "0123456789"]
    return {(min(i, j), max(i, j), d) for n, (i, a) in enumerate(rows) for j, b in rows[:n]
            if abs(len(a) - len(b)) <= edits and digits(a) == digits(b) and 0 < (d := distance(a, b)) <= edits}


def test_no_pair_is_missed(spark):
    """Made-up short texts of few letters, digits and characters beyond 16 bits."""
    rng = random.Random(4)
    for edits in (1, 2, 3):
        texts = {"".join(rng.choice("ab1😀é") for _ in range(rng.randrange(13))) for _ in range(700)} | {"", "a", "aa"}
        rows = list(enumerate(sorted(texts)))
        got = misspelt_pairs(spark.createDataFrame(rows, "id LONG, text STRING"), "id", "text", edits).collect()
        assert len(got) == len(set(got)) > 100
        assert set(map(tuple, got)) == plain_pairs(rows, edits)


def test_misspelt_addresses(spark, sf001, odd_dir, tmp_path):
    for root in (sf001, odd_dir):
        keys = addresses.address_dedup(spark, root).withColumn("key", addresses.tx.lower_key(addresses.tx.address_clean("address")))
        rows = [(r["pos"], r["key"]) for r in keys.collect()]
        assert {tuple(r) for r in addresses.misspelt_addresses(spark, root).collect()} == plain_pairs(rows)
    # Slips of the pen, made up for the test.
    slips = [(1, "12 High Street, Leeds LS1 4AB"), (2, "12 Hihg Street , leeds LS1 4AB"), (3, "12 High Stret, Leeds LS1 4AB"),
             (4, "13 High Street, Leeds LS1 4AB"), (5, "12 HIGH STREET,Leeds LS1 4AB"), (6, None), (7, " , ")]
    spark.createDataFrame(slips, "pos LONG, address STRING").write.parquet(str(tmp_path / "addresses.parquet"))
    assert {tuple(r) for r in addresses.misspelt_addresses(spark, str(tmp_path)).collect()} == {(1, 2, 2), (1, 3, 1)}
