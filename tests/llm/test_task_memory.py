"""What tasks hold while they work on texts, in bytes for each byte of text."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from plansight.llm import context_tree, phrases


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of frequent and rare words, 6 MB together."""
    names, rng = np.array([f"w{i}" for i in range(50_000)]), np.random.default_rng(1)
    return pa.array([" ".join(names[(50_000 * rng.random(500) ** 3).astype(int)]) for _ in range(2000)])


def held(texts, work) -> float:
    tracemalloc.start()
    try:
        for _ in work():
            pass
        return tracemalloc.get_traced_memory()[1] / sum(map(len, texts.to_pylist()))
    finally:
        tracemalloc.stop()


def test_phrases(texts):
    def count():
        counter = phrases.Counter(3, 4, phrases.ROOM)
        yield from counter.add("en", texts)
        yield from counter.runs(0)

    assert held(texts, count) < 20


def test_sequences(texts):
    data, offsets = context_tree.text_bytes(texts)
    assert held(texts, lambda: context_tree._chunk_items(data, offsets, np.ones(len(texts), np.int64), 8)) < 19
