"""Near-duplicate texts and connected components against exhaustive
versions: all pairs for the texts, union-find for the components."""

import itertools
import random

from pyspark.sql import functions as F

from plansight.operators import graph, similarity


def shingle_set(text, k=5):
    w = text.lower().split()
    return {" ".join(w[i:i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else None


def made_up_letters(seed=11):
    """Made-up objection letters: a few templates, each sent with small edits."""
    rng = random.Random(seed)
    vocab = ("proposal harm light privacy parking traffic noise height design garden tree road school "
             "heritage street scale bulk massing overlooking loss amenity neighbours window wall fence").split()
    rows = []
    for t in range(4):
        base = rng.choices(vocab, k=60)
        for v in range(6):
            words = list(base)
            for _ in range(rng.choice([0, 1, 2, 8])):
                words[rng.randrange(len(words))] = rng.choice(vocab)
            rows.append(("c1" if t < 3 else "c2", f"id{t}_{v}", " ".join(words)))
    rows += [("c1", f"short{i}", "too tall") for i in range(2)]
    return rows


def test_near_duplicates_find_every_close_pair(spark):
    rows = made_up_letters()
    df = spark.createDataFrame(rows, "council STRING, text_id STRING, comment_text STRING").dropDuplicates(
        ["council", "comment_text"])
    kept = [(r["council"], r["text_id"], r["comment_text"]) for r in df.collect()]
    want = set()
    for (ga, ia, ta), (gb, ib, tb) in itertools.combinations(kept, 2):
        sa, sb = shingle_set(ta), shingle_set(tb)
        if ga == gb and sa and sb and len(sa & sb) / len(sa | sb) >= 0.8:
            want.add((ga, min(ia, ib), max(ia, ib)))
    assert want, "the made-up letters must contain close pairs"
    got = {(r[0], r[1], r[2]) for r in similarity.near_duplicates(
        df, "council", "text_id", "comment_text", threshold=0.8).collect()}
    assert got <= want
    assert len(got) >= 0.9 * len(want)


def test_near_duplicates_write_words_once(spark, monkeypatch):
    """Tables written on the way hold the words of the made-up letters, not every word five times."""
    written, write = [], similarity.materialize
    monkeypatch.setattr(similarity, "materialize", lambda df, job: written.append(write(df, job)) or written[-1])
    df = spark.createDataFrame(made_up_letters(), "council STRING, text_id STRING, comment_text STRING")
    assert similarity.near_duplicates(df, "council", "text_id", "comment_text").count()
    stored = sum(len(str(value)) for table in written for r in table.collect() for value in r if isinstance(value, list))
    assert stored < 2 * df.agg(F.sum(F.length("comment_text"))).first()[0]


def test_components_match_union_find(spark):
    rng = random.Random(2)
    edges = [(f"app{rng.randrange(40)}", f"addr{rng.randrange(30)}") for _ in range(45)]
    nodes = sorted({f"app{i}" for i in range(50)})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_via = {}
    for n, v in edges:
        by_via.setdefault(v, []).append(n)
    for members in by_via.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    got = graph.bipartite_components(
        spark.createDataFrame([(n,) for n in nodes], "node STRING"),
        spark.createDataFrame(edges, "node STRING, via STRING"),
    )
    assert {r["node"]: r["component"] for r in got.collect()} == want
