"""The columns of the corpus jobs against plain Python over all documents."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from plansight.llm import jobs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def documents(spark, root):
    return [(r["doc_id"], r["text"] or "", r["source"]) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]


def test_shards(spark, root, documents):
    got = jobs.document_shards(spark, root).collect()
    body = [text.encode() for _, text, _ in documents]
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter(
        (doc_id, len(b) + 1, zlib.crc32(b)) for (doc_id, _, _), b in zip(documents, body))
    slots = defaultdict(list)
    for r in got:
        assert r["law"] == "rows" and r["grown_shard"] is None
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_repeated_lines(spark, root, documents):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for doc_id, text, _ in documents:
        for line in text.split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(doc_id)
    keeper = {line: max(ids) for line, ids in holders.items() if len(ids) >= 5}
    want = Counter()
    for doc_id, text, _ in documents:
        lines = text.split("\n")
        kept = [line for line in lines if keeper.get(key(line), doc_id) == doc_id]
        want[doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()] += 1
    assert keeper and Counter(map(tuple, jobs.documents_without_repeated_lines(spark, root).collect())) == want


def plain_targets(sizes):
    """Targets by giving out what full sources leave again and again."""
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, total = {}, sum(sizes.values())
    while True:
        open_ = {s: w for s, w in weights.items() if s not in full}
        share = (total - sum(full.values())) / sum(open_.values()) if open_ else 0
        above = {s: 3.0 * sizes[s] for s, w in open_.items() if share * w > 3 * sizes[s]}
        if not above:
            return full | {s: share * w for s, w in open_.items()}
        full |= above


def test_mix(spark, root, documents):
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text))
    sizes, source_of = Counter(), {}
    for doc_id, text, source in documents:
        sizes[source] += words(text)
        source_of[doc_id] = source
    got = jobs.document_mix(spark, root).collect()
    assert Counter((r["doc_id"], r["size"]) for r in got) == Counter((doc_id, words(text)) for doc_id, text, _ in documents)
    targets, taken, largest = plain_targets(sizes), Counter(), Counter()
    for r in got:
        source = source_of[r["doc_id"]]
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(targets[source])
        assert r["taken"] <= 3 * r["size"] and r["taken"] % max(r["size"], 1) == 0
        taken[source] += r["taken"]
        largest[source] = max(largest[source], r["size"])
    # Whole documents are taken, so a mix can end half a document before or after its target.
    assert all(abs(taken[s] - targets[s]) <= largest[s] / 2 + 1e-6 for s in sizes)
