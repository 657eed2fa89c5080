"""Phrase counts and scores against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from plansight.llm import jobs, phrases


def plain_collocations(rows, least=10, first=2000):
    """{(lang, rank, phrase, a, l, r, n, score)} of rows (lang, text), phrase by phrase."""
    counts, n, found = defaultdict(Counter), Counter(), set()
    lower = {c: c + 32 for c in range(65, 91)}
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        cover = Counter()
        for p, a in often.items():
            if len(p) == 3:
                for inner in (p[:2], p[1:]):
                    cover[inner] = max(cover[inner], a)
        ranked = []
        for p, a in often.items():
            if not cover[p] or 100 * cover[p] < 50 * a:
                score, _, l, r = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        found |= {(lang, i + 1, p.decode(), -a, l, r, n[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:first])}
    return found


def test_job_equals_plain_count(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        docs = jobs.read(spark, root, "documents").select("lang", "text").collect()
        assert {tuple(r) for r in jobs.document_phrases(spark, root).collect()} == plain_collocations([tuple(r) for r in docs])


@pytest.fixture(scope="module")
def odd_texts(spark):
    """Made-up texts with stops, tabs, repeats, nulls and a long one without any stop."""
    rng = random.Random(5)
    word = lambda: rng.choice(["New", "york", "río", "the", "of", "a\x00b", "-", "City"]) + rng.choice(["", "", "s", "1"])
    texts = [" ".join(word() + rng.choice(["", "", "", ",", ".", "\t", "\n", "\r\n"]) for _ in range(rng.randrange(1, 200))) for _ in range(150)]
    texts += [None, "", " ", "...", "one", texts[0], texts[0], " ".join(word() for _ in range(50_000))]
    return [(rng.choice(["en", "fr", None]), text) for text in texts]


def test_odd_texts(spark, odd_texts):
    docs = spark.createDataFrame([(*r, 1, "x") for r in odd_texts], "lang STRING, text STRING, count INT, phrase STRING")
    got = [tuple(r) for r in phrases.collocations(docs, first=40).collect()]
    assert set(got) == plain_collocations(odd_texts, first=40) and len(got) == len(set(got)) > 80
    assert phrases.collocations(docs.where("false")).count() == 0


def test_full_tries_write_runs(spark, odd_texts, monkeypatch):
    """Leaves that burst and tries without room change no count."""
    docs = spark.createDataFrame(odd_texts, "lang STRING, text STRING")
    whole = {tuple(r) for r in phrases.phrase_counts(docs, least=1).collect()}
    assert {tuple(r) for r in phrases.phrase_counts(docs, least=1, room=500).collect()} == whole
    monkeypatch.setattr(phrases, "BURST", 50)
    keys = np.random.default_rng(1).integers(1, 40, size=(3, 20_000))
    trie = phrases.Trie(21, 3)
    packed = keys[0] << 42 | keys[1] << 21 | keys[2]
    for part in np.array_split(packed, 50):
        trie.add(part)
    assert len(trie.leaves) > 20 and (np.diff(trie.starts) > 0).all()
    taken = [trie.take(room) for room in (9_000, 100, 0)]
    total = Counter()
    for names, counts in taken:
        total.update(dict(zip(names.tolist(), counts.tolist())))
    assert total == Counter(packed.tolist())


def test_merge_keeps_phrases_of_one_place_apart():
    """Hashes that agree in their highest bits are told apart by the others."""
    near = np.array([[5, 5, 5], [1, 2, 3], [7, 7, 7]], np.uint64)
    found, counts = phrases.merge([near, near[:, ::-1].copy(), near[:, 1:2]], [np.array([1, 2, 3]), np.array([10, 20, 30]), np.array([100])])
    assert dict(zip(found[1].tolist(), counts.tolist())) == {1: 31, 2: 122, 3: 13}
