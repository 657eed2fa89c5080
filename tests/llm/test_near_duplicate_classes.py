"""Classes of near-duplicates against a comparison of all pairs of texts."""

import numpy as np

from plansight.llm import jobs, near_duplicates
from plansight.llm.text_arrays import text_bytes, words


def plain_classes(docs, idf):
    """{doc_id: smallest id of its class} from all pairs that share a shingle."""
    import pyarrow as pa
    texts = {}
    for r in docs:
        texts.setdefault(r["text"] or "", []).append(r["doc_id"])
    bags = [near_duplicates.shingle_weights(words(*text_bytes(pa.array([t])))[0], idf) for t in texts]
    names = [min(ids) for ids in texts.values()]
    holders = {}
    for i, (keys, _) in enumerate(bags):
        for key in keys.tolist():
            holders.setdefault(key, []).append(i)
    pairs = {(a, b) for held in holders.values() for n, b in enumerate(held) for a in held[:n]}
    links = [(a, b) for a, b in pairs if near_duplicates.similarity(bags[a], bags[b]) >= near_duplicates.SIMILARITY]
    smallest, before = list(names), None
    while before != smallest:
        before = list(smallest)
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return {i: c for ids, c in zip(texts.values(), smallest) for i in ids}


def test_classes_of_given_documents(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        docs = jobs.read(spark, root, "documents")
        idf = near_duplicates.inverse_document_frequencies(docs, "text")
        got = {r["doc_id"]: r["class_id"] for r in jobs.near_duplicate_documents(spark, root).collect()}
        assert got == plain_classes(docs.select("doc_id", "text").collect(), idf)


def test_large_group_of_edited_copies(spark):
    """Made-up copies of one text, each with its own edits, about as far apart as the threshold."""
    draw = np.random.default_rng(6)
    base = [f"w{n}" for n in draw.integers(0, 5000, 200)]
    rows = [(i, " ".join(w if draw.random() > 0.012 else f"x{i}{w}" for w in base)) for i in range(400)]
    rows += [(1000 + i, " ".join(f"w{n}" for n in draw.integers(0, 5000, 100))) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    idf = near_duplicates.inverse_document_frequencies(docs, "text")
    want = plain_classes(docs.collect(), idf)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    # Also texts whose only links are to texts that never led a group.
    assert got == want
    assert all(got[i] == i for i in got if i >= 1000)


def test_large_groups_in_small_blocks(spark, monkeypatch):
    """Made-up copies of one text: those that never meet a leader are still compared, across blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(near_duplicates, "LEADERS", 1)
    draw = np.random.default_rng(11)
    base = [f"w{n}" for n in draw.integers(0, 5000, 150)]
    rows = [(i, " ".join(w if draw.random() > 0.014 else f"x{i}{w}" for w in base)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    want = plain_classes(docs.collect(), near_duplicates.inverse_document_frequencies(docs, "text"))
    assert 1 < len(set(want.values())) < 150
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()} == want


def test_chains_of_edited_texts(spark):
    """Made-up texts, each like the ones before and after it only: every chain is one class."""
    draw = np.random.default_rng(8)
    rows = []
    for chain in range(20):
        text = [f"w{n}" for n in draw.integers(0, 5000, 60)]
        for step in range(8):
            text[7 * step] = f"x{step}"
            rows.append((100 * chain + step, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: i - i % 100 for i, _ in rows}
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(r["doc_id"] for r in kept) == list(range(0, 2000, 100))
