"""Precedents, search plans and opinions against plain Python over all records."""

import math
import os
import random
from collections import Counter, defaultdict

import pytest
import regex

from plansight.functions import text as tx
from plansight.operators import precedents as operator
from plansight.operators.precedents import precedents
from plansight.operators.search import resolve_searches
from plansight.plans import addresses, applications, comments
from plansight.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def scored(undecided, decided, k):
    """{(council, url, rank): (precedent, decision, score)} by scoring every pair."""
    words = lambda text: [w.lower() for w in regex.findall(r"\p{L}+", text or "")]
    past, out = defaultdict(list), {}
    for council, url, text, decision in decided:
        if words(text):
            past[council].append((url, decision, Counter(words(text))))
    holding = {c: Counter(w for *_, bag in rows for w in bag) for c, rows in past.items()}
    usual = {c: sum(bag.total() for *_, bag in rows) / len(rows) for c, rows in past.items()}
    for council, url, text in undecided:
        asked, found = sorted(set(words(text))), []
        for other, decision, bag in past[council]:
            shared = [w for w in asked if w in bag]
            if shared:
                n, size = holding[council], len(past[council])
                found.append((-round(sum(math.log(1 + (size - n[w] + 0.5) / (n[w] + 0.5)) * 2.2 * bag[w]
                                         / (bag[w] + 0.3 + 0.9 * bag.total() / usual[council]) for w in shared), 6), other, decision))
        out |= {(council, url, i): (other, decision, -score) for i, (score, other, decision) in enumerate(sorted(found)[:k], 1)}
    return out


def check(df, want):
    got = {(r["council"], r["url"], r["rank"]): (r["precedent_url"], r["decision"], r["score"]) for r in df.collect()}
    assert got.keys() == want.keys()
    for key, (url, decision, score) in want.items():
        assert got[key][:2] == (url, decision) and got[key][2] == pytest.approx(score, abs=2e-6), key


def test_made_up_proposals(spark):
    """Made-up proposals of common and rare words, with repeats, ties and texts without words."""
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]
    text = lambda: " ".join(vocabulary[min(int(rng.expovariate(0.08)), 99)] for _ in range(rng.randint(1, 25)))
    decided = [(rng.choice("AB"), f"p{i:04d}", text(), rng.choice(["Yes", "No"])) for i in range(700)]
    decided += [("A", f"same{i}", "Ak bl, CM", "No") for i in range(9)] + [("A", "x", None, "No"), ("A", "y", "12 34", "No"), ("C", "z", "ak", "No")]
    undecided = [(rng.choice("ABD"), f"q{i:03d}", text()) for i in range(120)] + [("A", "r", "cm AK bl"), ("A", "s", "9"), ("A", "t", None), ("C", "u", "ak zz")]
    frame = lambda rows, more="": spark.createDataFrame(rows, "council STRING, url STRING, description STRING" + more)
    check(precedents(frame(undecided), frame(decided, ", decision STRING"), 5), scored(undecided, decided, 5))
    assert precedents(frame([]), frame(decided, ", decision STRING"), 5).count() == 0
    assert precedents(frame(undecided), frame([], ", decision STRING"), 5).count() == 0


def test_many_blocks(spark, monkeypatch):
    """Made-up proposals of a few common words, compared in many small blocks; only
    the best of each block leave its task."""
    monkeypatch.setattr(operator, "BLOCK_WORDS", 400)
    rng, sent = random.Random(6), []
    text = lambda: " ".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9)))
    decided = [("A", f"p{i:04d}", text(), "Yes") for i in range(900)]
    undecided = [("A", f"q{i:03d}", text()) for i in range(150)]
    frame = lambda rows, more="": spark.createDataFrame(rows, "council STRING, url STRING, description STRING" + more)

    class Scratch(operator.Scratch):
        def table(self, df):
            out = super().table(df)
            sent.append(out.count())
            return out

    monkeypatch.setattr(operator, "Scratch", Scratch)
    check(precedents(frame(undecided), frame(decided, ", decision STRING"), 5), scored(undecided, decided, 5))
    assert max(sent) <= len(decided)


def test_decision_precedents(spark, root):
    rows = {(r["council"], r["url"]): r for r in applications.enriched_applications(spark, root).collect()}.values()
    want = scored([(r["council"], r["url"], r["description"]) for r in rows if r["decision"] is None and r["decision_date"] is None],
                  [(r["council"], r["url"], r["description"], r["decision"]) for r in rows if r["decision"] is not None], 5)
    assert want
    check(applications.decision_precedents(spark, root), want)


def test_address_search_plan(spark, root):
    t = Tables(spark, root)
    code = lambda c: tx.postcode_spaced(tx.postcode_extract(c)).alias("code")
    handled = defaultdict(Counter)
    for r in applications.enriched_applications(spark, root).select("council", "url", code("address")).distinct().collect():
        if r["code"]:
            handled[r["code"].split(" ")[0]][r["council"]] += 1
    done = {tuple(r) for r in resolve_searches(t.searches, t.councils).select(code("postcode"), "council").collect()}
    want = {}
    for postcode, n in Counter(r[0] for r in t.addresses.select(code("address")).collect() if r[0]).items():
        councils = handled[postcode.split(" ")[0]]
        council = min(councils, key=lambda c: (-councils[c], c)) if councils else None
        if (postcode, council) not in done:
            want[postcode] = council, n
    rows = addresses.address_search_plan(spark, root).collect()
    assert {r["postcode"]: (r["council"], r["n_addresses"]) for r in rows} == want and len(rows) == len(want)


def test_opinion_by_decision(spark, root):
    records = {(r["council"], r["url"]): r["decision"] for r in applications.search_application_records(spark, root).collect()
               if r["reference"] is not None and r["decision"] is not None}
    said = defaultdict(Counter)
    for r in comments.search_comments(spark, root).collect():
        said[r["council"], r["application_url"]][r["stance"].strip()] += 1
    want = defaultdict(lambda: [0] * 6)
    for key, decision in records.items():
        against, support = said[key]["Objects"] if key in said else 0, said[key]["Supports"] if key in said else 0
        commented = key in said and said[key].total() > 0
        for i, x in enumerate((1, commented, against, support, against > support, support > against)):
            want[decision][i] += x
    assert {r[0]: list(r)[1:] for r in comments.opinion_by_decision(spark, root).collect()} == dict(want)
