"""Commenter groups against every overlap of applications."""

import random
from collections import defaultdict

import pytest

from plansight.functions import text as tx
from plansight.operators.groups import groups
from plansight.plans import comments


def overlaps(visits, least):
    """Every set of members that places share, by overlapping places one by one."""
    at = defaultdict(set)
    for member, place in visits:
        if member is not None and place is not None:
            at[place].add(member)
    found = set()
    for members in map(frozenset, at.values()):
        found |= {members} | {members & other for other in found}
    count = {f: sum(f <= members for members in at.values()) for f in found if len(f) > 1}
    return {(tuple(sorted(f)), n) for f, n in count.items() if n >= least}


def as_set(df):
    rows = [(tuple(r[0]), r[1]) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("least", [1, 2, 3])
def test_made_up_visits(spark, least):
    """Made-up members: a crowd that is always together, a place where all are, and chance meetings."""
    rng = random.Random(least)
    visits = [(f"m{rng.randrange(14):02d}", f"p{rng.randrange(12):02d}") for _ in range(70)]
    visits += [(f"crowd{i:02d}", f"p{p:02d}") for i in range(40) for p in (1, 4, 7, 8)]
    visits += [(m, "everywhere") for m, _ in visits] + [(None, "p01"), ("m01", None), visits[0]]
    assert as_set(groups(spark.createDataFrame(visits, "member STRING, place STRING"), least)) == overlaps(visits, least)


def test_no_visits(spark):
    assert groups(spark.createDataFrame([], "member STRING, place STRING"), 3).count() == 0


def test_commenter_groups(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        rows = comments.application_comments(spark, root).select(
            comments.commenter_key("address").alias("key"), "app_id", tx.ustrip("council").alias("council")).collect()
        visits = {(r["key"], (r["app_id"], r["council"].lower())) for r in rows if r["key"] not in ("", "none")}
        often = defaultdict(int)
        for key, _ in visits:
            often[key] += 1
        assert as_set(comments.commenter_groups(spark, root)) == overlaps({v for v in visits if often[v[0]] >= 3}, 3)
