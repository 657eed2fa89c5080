"""The page walk helper with tiny blocks, against a sequential walk.

Small block sizes make one key span many blocks, so the running sums cross
block edges and the per-key cut meets pages in every block."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plansight.operators import walk

SCHEMA = "key string, page_no int, ends boolean, v int"


def sequential(rows):
    """Per (key, page): reached by walking 1, 2, … and the sum of v over
    all captured pages with a smaller number."""
    by_key = {}
    for key, page, ends, v in rows:
        by_key.setdefault(key, {})[page] = (bool(ends), v or 0)
    out = {}
    for key, pages in by_key.items():
        reached, p = set(), 1
        while p in pages:
            reached.add(p)
            if pages[p][0]:
                break
            p += 1
        for page in pages:
            before = sum(v for q, (_e, v) in pages.items() if q < page)
            out[(key, page)] = (page in reached, before)
    return out


def run(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = walk.walk_pages(df, ["key"], F.col("ends"), F.col("v"), "before").collect()
    return {(r["key"], r["page_no"]): (r["reached"], r["before"]) for r in got}


def test_hot_key_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(walk, "BLOCK", 3)
    rows = [("hot", p, p == 40, p % 7) for p in range(1, 61)]
    rows += [("gap", p, False, 1) for p in (1, 2, 3, 5, 6)]
    rows += [("late", p, None, None) for p in (2, 3)]
    rows += [("one", 1, True, 5), ("one", 2, False, 5)]
    assert run(spark, rows) == sequential(rows)


page_sets = st.dictionaries(
    st.integers(min_value=1, max_value=30),
    st.tuples(st.one_of(st.none(), st.booleans()), st.one_of(st.none(), st.integers(0, 5))),
    max_size=25,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.sampled_from(["a", "b", "c"]), page_sets, min_size=1), st.integers(1, 5))
def test_matches_sequential_walk(spark, keys, block):
    walk.BLOCK, saved = block, walk.BLOCK
    try:
        rows = [(k, p, e, v) for k, pages in keys.items() for p, (e, v) in pages.items()]
        if rows:
            assert run(spark, rows) == sequential(rows)
    finally:
        walk.BLOCK = saved
