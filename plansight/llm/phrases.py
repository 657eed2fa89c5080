"""Phrases whose words stand together more often than chance.

All phrases of two to three words are counted in one pass.  Each task keeps a
trie of word numbers whose leaves are hash tables; a leaf that grows too large
bursts into several, each for a range of next words (HAT-trie, Askitis and Sinha,
2007).  When the trie is full, whole subtrees leave it as runs in the order of
the phrases.  Runs are dealt by the first two words of the phrase, so that all
counts of a phrase come together in one part, where they are merged and added up.

In the runs a word is a 64-bit hash; spellings come from the counts of single
words.  What is scored after that are only the frequent phrases: every part of a
frequent phrase is frequent itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plansight.llm.rows import small
from plansight.llm.text_arrays import BLANK, LOWER, blocks, mix, release_memory, text_bytes, words
from plansight.session import Scratch, materialize, ship_package

#: Phrases that a leaf holds before it bursts, and into how many leaves.
BURST, FAN = 1 << 16, 8
#: Phrases and words that a task holds; beyond that it writes runs.
ROOM, VOCABULARY = 2 << 20, 1 << 19
#: Bytes of text whose phrases are merged in one part.
PART_BYTES = 4 << 20
#: Bytes of text that are cut into words at once: arrays over them take many times as much.
PIECE = 1 << 20

_STOPS = np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)
#: A to Z as a to z, and every byte that ends a piece of text as a line end.
_PLAIN = LOWER.copy()
_PLAIN[_STOPS] = 10
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Leaf:
    """Phrases of one range with their counts.  New ones are hashed together
    with the others once there are as many again."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.counts, self.new, self.waiting = keys, counts, [], 0

    def add(self, keys: np.ndarray) -> None:
        self.new.append(keys)
        self.waiting += len(keys)

    def settle(self) -> None:
        # Imported where tasks run: the driver has no use for its memory.
        import pandas as pd

        if self.waiting:
            number, keys = pd.factorize(np.concatenate([self.keys, *self.new]))
            weights = np.ones(len(number))
            weights[:len(self.keys)] = self.counts
            self.keys, self.counts = keys, np.bincount(number, weights).astype(np.int64)
            self.new, self.waiting = [], 0


class Trie:
    """Counts of phrases, each a whole number with ``bits`` bits for each word.

    The leaves are kept in order with the first phrase that each may hold."""

    def __init__(self, bits: int, length: int):
        self.levels = [bits * (length - depth) for depth in (1, 2) if depth <= length]
        self.starts, self.leaves = np.zeros(1, np.int64), [Leaf(np.zeros(0, np.int64), np.zeros(0, np.int64))]

    def add(self, keys: np.ndarray) -> None:
        """Add phrases, repeats included."""
        keys = np.sort(keys)
        cuts = np.append(np.searchsorted(keys, self.starts), len(keys))
        full = []
        for at in np.flatnonzero(np.diff(cuts)):
            leaf = self.leaves[at]
            leaf.add(keys[cuts[at]:cuts[at + 1]])
            if leaf.waiting > max(BURST, len(leaf.keys)):
                leaf.settle()
                if len(leaf.keys) > BURST:
                    full.append(at)
        for at in reversed(full):
            self._burst(at)

    def _burst(self, at: int) -> None:
        leaf = self.leaves[at]
        order = np.argsort(leaf.keys)
        keys, counts = leaf.keys[order], leaf.counts[order]
        for level in self.levels:
            edges = np.flatnonzero(np.diff(keys >> level)) + 1
            if len(edges):
                # Phrases with the same next word stay together.
                near = np.searchsorted(edges, np.arange(1, FAN) * len(keys) // FAN)
                cuts = np.unique(edges[np.minimum(near, len(edges) - 1)])
                self.leaves[at:at + 1] = [Leaf(*part) for part in zip(np.split(keys, cuts), np.split(counts, cuts))]
                self.starts = np.insert(self.starts, at + 1, keys[cuts] >> level << level)
                return

    def size(self) -> int:
        return sum(len(leaf.keys) + leaf.waiting for leaf in self.leaves)

    def take(self, room: int) -> tuple[np.ndarray, np.ndarray]:
        """Phrases and counts of whole leaves, which are empty afterwards: those
        whose phrases repeat least go first, until ``room`` phrases are left."""
        for leaf in self.leaves:
            leaf.settle()
        left, taken = self.size(), [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for leaf in sorted(self.leaves, key=lambda x: x.counts.sum() / max(len(x.counts), 1)):
            if left <= room:
                break
            left -= len(leaf.keys)
            taken.append((leaf.keys, leaf.counts))
            leaf.keys, leaf.counts = taken[0]
        return tuple(np.concatenate(part) for part in zip(*taken))


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in lower case, about a million bytes at once, with the start and end
    of every word.  Phrases end with the piece that they are in, so long texts can
    be cut there."""
    whole, offsets = text_bytes(texts)
    for lo, hi in blocks(offsets, PIECE):
        data = _PLAIN[np.insert(whole[offsets[lo]:offsets[hi]], offsets[lo + 1:hi] - offsets[lo], 10)]
        ends = np.append(np.flatnonzero(data == 10) + 1, len(data))
        low = 0
        while low < len(data):
            at = max(np.searchsorted(ends, low + PIECE, side="right") - 1, np.searchsorted(ends, low, side="right"))
            part = data[low:int(ends[at])]
            low += len(part)
            ink = np.concatenate([[False], ~BLANK[part], [False]])
            edges = np.flatnonzero(ink[1:] != ink[:-1])
            if len(edges):
                yield part, edges[::2], edges[1::2]


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    langs, texts = batch.columns
    for name in pc.unique(langs).to_pylist():
        yield name, texts.filter(pc.equal(langs, name))


class Numbers:
    """Numbers from 1 for the words of one task, by their hash."""

    def __init__(self):
        self.known, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.known)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of distinct hashes in order; new ones get the next numbers."""
        place = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = place < len(self)
        new[inside] = self.known[place[inside]] != hashes[inside]
        fresh = np.arange(len(self) + 1, len(self) + 1 + np.count_nonzero(new))
        self.known = np.insert(self.known, place[new], hashes[new])
        self.numbers = np.insert(self.numbers, place[new], fresh)
        return self.numbers[np.searchsorted(self.known, hashes)]

    def hashes(self) -> np.ndarray:
        """The hash of each number, with a 0 for number 0."""
        found = np.zeros(len(self) + 1, np.uint64)
        found[self.numbers] = self.known
        return found


class Tally:
    """Words of one language with their counts.  New ones are added up with the
    others once there are as many again."""

    def __init__(self):
        self.parts, self.held, self.waiting = [], 0, 0

    def add(self, hashes: np.ndarray, counts: np.ndarray, spellings: pa.Array) -> None:
        self.parts.append((hashes, counts, spellings))
        self.waiting += len(hashes)
        if self.waiting > max(self.held, BURST):
            self.settle()

    def settle(self) -> None:
        if self.waiting:
            hashes, counts, spellings = zip(*self.parts)
            hashes, first, where = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
            counts = np.bincount(where, np.concatenate(counts)).astype(np.int64)
            self.parts = [(hashes, counts, pa.concat_arrays(spellings).take(pa.array(first)))]
            self.held, self.waiting = len(hashes), 0


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, hash, word, count) of all words of a table (lang, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Tally] = {}

        def table():
            for lang, own in found.items():
                own.settle()
                for hashes, counts, spellings in own.parts:
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang, len(hashes)), pa.array(hashes.view(np.int64)), spellings.cast(pa.string()), pa.array(counts)],
                        ["lang", "hash", "word", "count"])

        for batch in batches:
            for lang, own in _by_language(batch):
                for data, starts, ends in _blocks(own):
                    hashes, first, counts = np.unique(words(data, np.array([0, len(data)]))[0], return_index=True, return_counts=True)
                    body = data.tobytes()
                    found.setdefault(lang, Tally()).add(hashes, counts, pa.array(
                        [body[low:high] for low, high in zip(starts[first].tolist(), ends[first].tolist())], pa.binary()))
            if sum(own.held for own in found.values()) > VOCABULARY:
                yield from table()
                found = {}
        yield from table()
        found = {}
        release_memory()

    return texts.mapInArrow(count, "lang string, hash long, word string, count long").groupBy("lang", "hash").agg(
        F.min("word").alias("word"), F.sum("count").alias("count"))


_RUN = pa.schema([("lang", pa.string()), ("part", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())])


def _order(hashes: np.ndarray, length: int) -> np.ndarray:
    """Of phrases, a column each, a number that runs in the order of their words."""
    bits, found = 64 // length, np.zeros(hashes.shape[1], np.uint64)
    for word in hashes:
        found = found << np.uint64(bits) | word >> np.uint64(64 - bits)
    return found


class Counter:
    """Phrases of two to ``length`` words in the texts of one task."""

    def __init__(self, length: int, parts: int, room: int):
        self.length, self.parts, self.room, self.bits = length, parts, room, 63 // length
        self.words, self.tries = Numbers(), {}

    def add(self, lang: str, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        """Count the phrases of some texts; give the runs that had to leave."""
        for data, starts, _ in _blocks(texts):
            piece = np.cumsum(data == 10)[starts]
            hashes, where = np.unique(words(data, np.array([0, len(data)]))[0], return_inverse=True)
            if len(self.words) + len(hashes) >= min(VOCABULARY, 1 << self.bits):
                yield from self.runs(0)
            number = self.words.of(hashes)[where]
            keys, found = number << self.bits * (self.length - 1), []
            for more in range(1, min(self.length, len(number))):
                keys = keys[:-1] | number[more:] << self.bits * (self.length - 1 - more)
                found.append(keys[piece[more:] == piece[:-more]])
            if found:
                self.tries.setdefault(lang, Trie(self.bits, self.length)).add(np.concatenate(found))
            if sum(trie.size() for trie in self.tries.values()) > self.room:
                yield from self.runs(self.room // 2)

    def runs(self, room: int) -> Iterator[pa.RecordBatch]:
        """Phrases in order, leaving ``room`` of them in the tries; with no room
        the vocabulary starts again as well."""
        known, mask = self.words.hashes(), (1 << self.bits) - 1
        share = room / max(sum(trie.size() for trie in self.tries.values()), 1)
        for lang, trie in self.tries.items():
            whole = trie.take(int(trie.size() * share))
            for low in range(0, len(whole[0]), ROOM // 4):
                keys, counts = (x[low:low + ROOM // 4] for x in whole)
                hashes = np.stack([known[keys >> self.bits * i & mask] for i in reversed(range(self.length))])
                part = (mix(hashes[0] * _ODD + hashes[1]) % np.uint64(self.parts)).astype(np.int64)
                order = np.lexsort((_order(hashes, self.length), part))
                cuts = np.flatnonzero(np.diff(part[order])) + 1
                for rows in np.split(order, cuts):
                    yield pa.RecordBatch.from_arrays([pa.array(x, form.type) for x, form in zip(
                        ([lang], [part[rows[0]]], [hashes[:, rows].tobytes()], [counts[rows].tobytes()]), _RUN)], schema=_RUN)
        if room == 0:
            self.words, self.tries = Numbers(), {}


def merge(runs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One run of distinct phrases from several, with their counts added up."""
    phrases, counts = np.concatenate(runs, axis=1), np.concatenate(counts)
    place = _order(phrases, len(phrases))
    # A stable sort merges what is in order already.
    order = np.argsort(place, kind="stable")
    phrases, counts, place = phrases[:, order], counts[order], place[order]
    same, other = place[1:] == place[:-1], (phrases[:, 1:] != phrases[:, :-1]).any(axis=0)
    if (same & other).any():
        # Few different phrases have the same place; only these are compared in full.
        group = np.concatenate([[0], np.cumsum(~same)])
        mixed = np.flatnonzero(np.isin(group, group[1:][same & other]))
        again = mixed[np.lexsort((*phrases[:, mixed], group[mixed]))]
        phrases[:, mixed], counts[mixed] = phrases[:, again], counts[again]
        other = (phrases[:, 1:] != phrases[:, :-1]).any(axis=0)
    starts = np.flatnonzero(np.concatenate([[True], other]))
    return phrases[:, starts], np.add.reduceat(counts, starts)


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", length: int = 3, least: int = 10,
                  room: int = ROOM) -> DataFrame:
    """(lang, phrase, count) of all phrases of up to ``length`` words that occur
    at least ``least`` times, and for each language the empty phrase with its
    number of words.

    A to Z count as lower case.  Words stand between blanks and tabs; phrases do
    not go across . , ; : ! ? or a line end.  A null language is 'und', a null
    text is empty."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(length, parts, room)
        for batch in batches:
            for name, own in _by_language(batch):
                yield from counter.add(name, own)
        yield from counter.runs(0)
        release_memory()

    def add_up(table: pa.Table) -> pa.Table:
        runs = [np.frombuffer(x.as_py(), np.uint64).reshape(length, -1) for x in table.column("words")]
        phrases, counts = merge(runs, [np.frombuffer(x.as_py(), np.int64) for x in table.column("counts")])
        often = counts >= least
        return pa.table({"lang": pa.repeat(table.column("lang")[0], int(often.sum())), "count": counts[often],
                         **{f"w{i}": word[often].view(np.int64) for i, word in enumerate(phrases)}})

    names = [f"w{i}" for i in range(length)]
    with Scratch(spark, "phrase_counts") as scratch:
        single = scratch.table(word_counts(texts))
        often = single.where(F.col("count") >= least)
        spelling = small(scratch.table(often.select("lang", "hash", "word")))
        found = texts.mapInArrow(count, "lang string, part long, words binary, counts binary").groupBy("lang", "part").applyInArrow(
            lambda runs: release_memory(add_up(runs)), "lang string, count long, " + ", ".join(f"{name} long" for name in names))
        found = scratch.table(found)
        for name in names:
            found = found.join(spelling.select("lang", F.col("hash").alias(name), F.col("word").alias(f"{name}_word")), ["lang", name], "left")
        return materialize(
            found.select("lang", F.concat_ws(" ", *[f"{name}_word" for name in names]).alias("phrase"), "count")
            .union(often.select("lang", "word", "count"))
            .union(single.groupBy("lang").agg(F.lit(""), F.sum("count"))), "phrase_counts")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", length: int = 3, least: int = 10,
                 first: int = 2000, covered: int = 50) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``first`` phrases
    of two to ``length`` words whose words attract each other most.

    a, l and r count the phrase and the two parts that it falls into where they
    attract each other least, n all words of the language.  score is a * a of
    l * r in millionths, rounded down.  A phrase is left out if a longer frequent
    one that holds it has at least ``covered`` percent of its count.  Equal scores
    are ranked by count, then by phrase.  See :func:`phrase_counts` for words."""
    found = phrase_counts(docs, text, lang, length, least)
    counts = found.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    part = lambda low, size: F.concat_ws(" ", F.slice("words", low, size))
    size = F.size("words")
    cuts = counts.where(size > 1).select(
        "lang", "phrase", F.col("count").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, size).alias("right"))
    known = small(found)
    side = lambda name, short: known.select("lang", F.col("phrase").alias(name), F.col("count").alias(short))
    scored = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr("CAST(a AS DECIMAL(19, 0)) * a * 1000000 DIV (CAST(l AS DECIMAL(19, 0)) * r)")).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    inner = counts.where(size > 2).select("lang", "count", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("size")).select(
        "lang", "count", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    longer = inner.select("lang", part(F.col("at"), F.col("size")).alias("phrase"), "count").groupBy("lang", "phrase").agg(
        F.max("count").alias("longer"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True))).select(
        "lang", "phrase", "a", "least.l", "least.r", "least.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    totals = found.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return materialize(best.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"), "phrases")
