"""Near-duplicate texts by weighted MinHash.

Every text is a bag of five-word shingles.  A shingle weighs its count in
the text times the mean inverse document frequency of its words, so text
made of common phrases weighs less.  Improved consistent weighted sampling
(Ioffe, 2010) draws samples that two texts share with a probability equal
to their weighted Jaccard similarity; samples are grouped into bands, and
texts that share a band are candidates.

Large groups are not expanded into pairs.  Each band value has a leader, the
text that meets most others over all bands, and every member is compared with
it.  Those that it does not link choose a new leader among themselves, and so on
for ``LEADERS`` rounds.  The links so far join most texts into classes.  Then all
candidates that are still in different classes are compared, block by block inside
tasks, so no link that would join two classes is left out.  Each comparison computes
the weighted Jaccard similarity of the two whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plansight.llm.rows import free_names
from plansight.llm.text_arrays import blocks, mix, text_bytes, words
from plansight.operators.graph import components
from plansight.session import Scratch, materialize, ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 14 bands of 4 samples: a pair of similarity 0.8 shares a band with
#: probability 0.9994, one of 0.3 with 0.11.
BANDS, BAND_SAMPLES = 14, 4
#: Samples of two texts that may differ, of 56; 10.5 do at a similarity of 0.8.
MOST_DIFFERING = 22
#: Rounds in which the texts of one band value choose a leader, before the rest
#: is compared in full.
LEADERS = 6
#: Shingles of texts that a task keeps for further comparisons, 16 bytes each.
KNOWN_SHINGLES = 2_000_000
#: Texts of one band value, and their bytes, that a task holds to compare others with.
BLOCK_TEXTS, BLOCK_TEXT_BYTES = 2048, 8 << 20
_DIGEST = ("s0", "s1", "s2", "s3")
#: Words are counted in this many hashed features.
FEATURES = 1 << 18

_random = np.random.default_rng(20140601)
_POINTS = 1 << 16
_r = _random.gamma(2, 1, _POINTS)
_R, _PER_R = _r.astype(np.float32), (1 / _r).astype(np.float32)
_BETA = _random.random(_POINTS).astype(np.float32)
_C = (np.log(_random.gamma(2, 1, _POINTS)) - _r).astype(np.float32)
_SEEDS = _random.integers(1 << 62, size=BANDS * BAND_SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_weights(hashes: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of one text, sorted, and their TF-IDF weights.  A text of
    fewer words than a shingle is one shingle."""
    size = min(SHINGLE_WORDS, len(hashes))
    if size == 0:
        return np.zeros(0, np.uint64), np.zeros(0)
    n = len(hashes) - size + 1
    rarity = idf[(hashes & np.uint64(len(idf) - 1)).astype(np.intp)]
    keys, weights = np.zeros(n, np.uint64), np.zeros(n)
    for i in range(size):
        keys = keys * _STEP + hashes[i:i + n]
        weights += rarity[i:i + n]
    keys, first, counts = np.unique(mix(keys), return_index=True, return_counts=True)
    return keys, weights[first] / size * counts


def sketch(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One value per band from the consistent weighted samples of a text, and
    four bits of every sample, those of 14 samples in each of four numbers."""
    log_weight = np.log(weights).astype(np.float32)
    least = np.full(len(_SEEDS), np.inf, np.float32)
    samples = np.zeros(len(_SEEDS), np.uint64)
    rows = np.arange(len(_SEEDS))
    for start in range(0, len(keys), 4096):
        part = keys[start:start + 4096]
        point = ((part * _SEEDS[:, None]) >> np.uint64(48)).astype(np.intp)
        step = np.floor(log_weight[start:start + 4096] * _PER_R[point] + _BETA[point])
        rank = _C[point] - _R[point] * (step - _BETA[point])
        best = rank.argmin(axis=1)
        better = rank[rows, best] < least
        least = np.where(better, rank[rows, best], least)
        drawn = mix(part[best] + step[rows, best].astype(np.int64).astype(np.uint64) * _STEP)
        samples = np.where(better, drawn, samples)
    out = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_SAMPLES):
        out = mix(out * _STEP + samples[i::BAND_SAMPLES])
    nibbles = (samples & np.uint64(15)).reshape(len(_DIGEST), -1) << np.arange(0, 56, 4, dtype=np.uint64)
    return out.view(np.int64), nibbles.sum(axis=1, dtype=np.uint64).view(np.int64)


def _may_match(a: str, b: str) -> Column:
    """Whether enough samples of two texts agree for a verification to be
    worth it.  Of pairs at the threshold, one in ten thousand is lost."""
    def differing(name: str) -> Column:
        x = F.col(f"{a}{name}").bitwiseXOR(F.col(f"{b}{name}"))
        for step in (2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, step))
        return F.bit_count(x.bitwiseAND(F.lit(0x11111111111111)))
    return reduce(Column.__add__, map(differing, _DIGEST)) <= MOST_DIFFERING


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: summed minima over summed maxima."""
    at = np.searchsorted(a[0], b[0])
    found = np.flatnonzero(at < len(a[0]))
    found = found[a[0][at[found]] == b[0][found]]
    shared = np.minimum(a[1][at[found]], b[1][found]).sum()
    total = a[1].sum() + b[1].sum() - shared
    return float(shared / total) if total else 1.0


def inverse_document_frequencies(docs: DataFrame, text: str) -> np.ndarray:
    """1 + ln(texts / texts with the feature) / ln(texts + 1), for every hashed
    word feature: from 1 for words in all texts to 2 for the rarest.  The
    narrow range keeps the copies of a large group together, whose common
    words are frequent only because of the group.

    All texts are counted; what reaches the driver has a fixed size of
    ``FEATURES`` rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(FEATURES + 1, np.int64), 0
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for lo, hi in blocks(offsets):
                hashes, at = words(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                features = (hashes & np.uint64(FEATURES - 1)).astype(np.intp)
                for i in range(hi - lo):
                    found[np.unique(features[at[i]:at[i + 1]])] += 1
            texts += batch.num_rows
        found[FEATURES] = texts
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["feature", "texts"])

    counts = (docs.select(text).mapInArrow(count, "feature long, texts long")
              .groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow())
    texts = np.zeros(FEATURES + 1)
    texts[counts.column("feature").to_numpy()] = counts.column("texts").to_numpy()
    total = max(texts[FEATURES], 1)
    return 1 + np.log(total / np.maximum(texts[:FEATURES], 1)) / np.log(total + 1)


def _with_bands(docs: DataFrame, idf) -> DataFrame:
    """(text_key, bands, digest) for every row of (text_key, text)."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            bands, digests = [], []
            for lo, hi in blocks(offsets):
                hashes, at = words(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                for i in range(hi - lo):
                    keys, weights = shingle_weights(hashes[at[i]:at[i + 1]], idf.value)
                    drawn = sketch(keys, weights) if len(keys) else (np.zeros(0, np.int64), np.zeros(0, np.int64))
                    bands.append(drawn[0])
                    digests.append(drawn[1])
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(bands, longs), pa.array(digests, longs)], ["text_key", "bands", "digest"])

    return docs.mapInArrow(draw, "text_key binary, bands array<long>, digest array<long>")


def _links(pairs: DataFrame, texts: DataFrame, idf, threshold: float) -> DataFrame:
    """The pairs (a, b) of text keys whose whole texts are similar enough.

    The side ``b`` may be one text in very many pairs; it is joined last, as
    a plain inner join that Spark splits when one key is large."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple] = {}
        held = 0

        def bag(key, texts, row):
            nonlocal held
            if key not in known:
                if held > KNOWN_SHINGLES:
                    known.clear()
                    held = 0
                data, offsets = text_bytes(texts.slice(row, 1))
                known[key] = shingle_weights(words(data, offsets)[0], idf.value)
                held += len(known[key][0])
            return known[key]

        for batch in batches:
            a, b, text_a, text_b = batch.columns
            keep = [similarity(bag(ka, text_a, row), bag(kb, text_b, row)) >= threshold
                    for row, (ka, kb) in enumerate(zip(a.to_pylist(), b.to_pylist()))]
            yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = texts.select(F.col("text_key").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("text_key").alias("b"), F.col("text").alias("text_b"))
    return (pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(compare, "a binary, b binary"))


def _near_others(digests: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """:func:`_may_match` of one text with many."""
    x = digests ^ digest
    x |= x >> np.uint64(2)
    x |= x >> np.uint64(1)
    return np.bitwise_count(x & np.uint64(0x11111111111111)).sum(axis=1) <= MOST_DIFFERING


class _Held:
    """Texts of one block, against which other texts are compared all at once."""

    def __init__(self, rows: list[tuple], idf: np.ndarray):
        self.keys, self.texts = [r[0] for r in rows], [r[1] for r in rows]
        self.classes = np.array([r[2] for r in rows])
        self.bands, self.digests = np.array([r[3] for r in rows]), np.array([r[4] for r in rows])
        self.idf, self.shingles = idf, None

    def similarities(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """:func:`similarity` of a text with each one held."""
        if self.shingles is None:
            hashes, at = words(*text_bytes(pa.array(self.texts, pa.large_string())))
            bags = [shingle_weights(hashes[lo:hi], self.idf) for lo, hi in zip(at, at[1:])]
            order = np.argsort(every := np.concatenate([b[0] for b in bags]), kind="stable")
            holder = np.repeat(np.arange(len(bags), dtype=np.int32), [len(b[0]) for b in bags])
            self.shingles, self.holder, self.weights = every[order], holder[order], np.concatenate([b[1] for b in bags])[order]
            self.total = np.array([b[1].sum() for b in bags])
        low = np.searchsorted(self.shingles, keys)
        count = np.searchsorted(self.shingles, keys, side="right") - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = np.bincount(self.holder[at], np.minimum(self.weights[at], np.repeat(weights, count)), len(self.total))
        return shared / np.maximum(self.total + weights.sum() - shared, np.finfo(float).tiny)


def _compare_blocks(idf, threshold: float):
    """Links between the texts of two blocks, from partitions sorted by (band, part,
    slice) with the texts of the first block before those of the second.

    A pair is compared in the first band that it shares.  Of the links between two
    classes one is returned."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, first, held, joined = None, [], None, {}

        def root(name: int) -> int:
            while name in joined:
                name = joined[name]
            return name

        for batch in batches:
            band, part, piece, asked, main, classes, keys = (batch.column(i).to_pylist() for i in range(7))
            bands, digests = (batch.column(i).flatten().to_numpy().view(np.uint64).reshape(len(keys), size)
                              for i, size in ((7, BANDS), (8, len(_DIGEST))))
            texts, found = batch.column(9), []
            for row, place in enumerate(zip(band, part, piece)):
                if place != at:
                    at, first, held, joined = place, [], None, {}
                if asked[row]:
                    first.append((keys[row], texts[row].as_py(), classes[row], bands[row].copy(), digests[row].copy()))
                    continue
                if not first:
                    continue
                held = held or _Held(first, idf.value)
                near = _near_others(held.digests, digests[row])
                near &= held.classes != classes[row] if main[row] else held.classes < classes[row]
                near = np.flatnonzero(near)
                shared = (held.bands[near] == bands[row]).argmax(axis=1)
                near = near[bands[row][shared].view(np.int64) == band[row]]
                if not len(near):
                    continue
                alike = held.similarities(*shingle_weights(words(*text_bytes(texts.slice(row, 1)))[0], idf.value))
                for i in near[alike[near] >= threshold].tolist():
                    one, other = root(int(held.classes[i])), root(classes[row])
                    if one != other:
                        joined[one] = other
                        found.append((held.keys[i], keys[row]))
            yield pa.RecordBatch.from_arrays([pa.array([f[side] for f in found], pa.binary()) for side in (0, 1)], ["a", "b"])
    return work


def _links_between(members: DataFrame, classes: DataFrame, texts: DataFrame, idf, threshold: float, scratch: Scratch) -> DataFrame:
    """(a, b): links of texts that share a band but are in different classes so far.

    Every class that a link of such texts can join is joined.  The texts meet in
    blocks of bounded size, inside tasks, so pairs are never written or shuffled.
    Texts in the largest class of a band value are not compared with each other."""
    placed = scratch.table(members.select("band", "text_key").join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
                           .join(texts.select("text_key", "bytes"), "text_key")
                           .select("band", "text_key", "bytes", F.coalesce("component", "text_key").alias("class")))
    blocks_of = lambda n, size: F.ceil(F.greatest(n / BLOCK_TEXTS, size / BLOCK_TEXT_BYTES, F.lit(1)))
    split = (placed.groupBy("band", "class").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes")).groupBy("band")
             .agg(F.max(F.struct("n", "class", "bytes")).alias("largest"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes"),
                  F.count(F.lit(1)).alias("classes")).where("classes > 1")
             .select("band", "classes", F.col("largest.class").alias("largest"), blocks_of(F.col("n"), F.col("bytes")).alias("slices"),
                     blocks_of(F.col("n") - F.col("largest.n"), F.col("bytes") - F.col("largest.bytes")).alias("parts")))
    mixed = scratch.table(placed.join(split, "band").withColumn("main", F.col("class") == F.col("largest")))
    scratch.drop(placed)
    own = lambda count: F.pmod(F.xxhash64("text_key"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    row = ["band", "text_key", "class", "main"]
    first = mixed.where("NOT main").select(*row, F.lit(True).alias("asked"), own("parts").alias("part"), every("slices").alias("slice"))
    second = mixed.where("main OR classes > 2").select(*row, F.lit(False).alias("asked"), every("parts").alias("part"), own("slices").alias("slice"))
    place = ["band", "part", "slice"]
    return (first.union(second).join(texts, "text_key")
            .select(*place, "asked", "main", F.xxhash64("class"), "text_key", "bands", "digest", "text")
            .repartition(*place).sortWithinPartitions(*place, F.desc("asked"))
            .mapInArrow(_compare_blocks(idf, threshold), "a binary, b binary"))


def text_classes(docs: DataFrame, text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """(text_key, class_key) for every text that is linked to a different one.

    ``text_key`` is the MD5 of the text (null counts as empty).  Texts of a
    class are linked by a chain of pairs at or above ``threshold``."""
    spark = docs.sparkSession
    ship_package(spark)
    idf = spark.sparkContext.broadcast(inverse_document_frequencies(docs, text))
    keyed = docs.select(F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("text_key"), F.col(text).alias("text"))
    with Scratch(spark, "near_duplicates") as scratch:
        sketches = scratch.table(_with_bands(keyed, idf))
        digest = [F.col("digest")[i].alias(name) for i, name in enumerate(_DIGEST)]
        bands = sketches.select("text_key", *digest, F.explode("bands").alias("band")).distinct()
        shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
        members = scratch.table(bands.join(shared, "band"))
        wanted = members.select("text_key").distinct()
        texts = scratch.table(keyed.join(wanted, "text_key", "left_semi").dropDuplicates(["text_key"])
                              .join(sketches.dropDuplicates(["text_key"]), "text_key").withColumn("bytes", F.octet_length("text")))
        scratch.drop(sketches)
        # The text that meets most others leads: an original rather than one
        # of its edited copies, which may be further from each other.
        reach = members.groupBy("text_key").agg(F.sum("texts").alias("reach"))
        ranked = scratch.table(members.drop("texts").join(reach, "text_key"))
        scratch.drop(members)
        waiting, links = ranked, None
        for _ in range(LEADERS):
            leaders = waiting.groupBy("band").agg(F.max(F.struct("reach", "text_key", *_DIGEST)).alias("leader")).select(
                "band", F.col("leader.text_key").alias("leader"), *[F.col(f"leader.{c}").alias(f"l{c}") for c in _DIGEST])
            led = scratch.table(waiting.join(leaders, "band").where("text_key <> leader"))
            if waiting is not ranked:
                scratch.drop(waiting)
            if led.isEmpty():
                break
            pairs = led.where(_may_match("", "l")).select(F.col("text_key").alias("a"), F.col("leader").alias("b")).distinct()
            found = scratch.table(_links(pairs, texts, idf, threshold))
            links = found if links is None else links.union(found)
            waiting = scratch.table(led.join(found, (F.col("text_key") == F.col("a")) & (F.col("leader") == F.col("b")), "left_anti")
                                    .select("band", "text_key", "reach", *_DIGEST))
            scratch.drop(led)
        none = texts.select(F.col("text_key").alias("a"), F.col("text_key").alias("b")).where("false")
        links = none if links is None else links
        classes = components(links)
        joining = scratch.table(_links_between(ranked, classes, texts, idf, threshold, scratch))
        if not joining.isEmpty():
            classes = components(links.union(joining))
    idf.unpersist()
    return classes.select(F.col("node").alias("text_key"), F.col("component").alias("class_key"))


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           threshold: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id), one row for each input row.

    ``class_id`` is the smallest ``doc_id`` among the texts that are equal or
    linked by near-duplicate pairs.  Texts without words match only texts
    equal to them; null counts as empty.  A row with a null ``doc_id``
    belongs to a class but does not name it, so its ``class_id`` is null only
    if no row of the class has an id.
    """
    classes = text_classes(docs, text, threshold)
    rows = materialize(docs.select(F.col(doc_id).alias("doc_id"),
                                   F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("text_key"))
                       .join(classes, "text_key", "left")
                       .select("doc_id", F.coalesce("class_key", "text_key").alias("class_key")), "near_duplicates")
    names = rows.groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    return rows.join(names, "class_key").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         threshold: float = SIMILARITY) -> DataFrame:
    """One row of each class of near-duplicate texts, with all its columns.

    The row with the smallest ``doc_id`` stays (nulls last, then by text
    hash); of rows that repeat both its id and its text, one stays.
    """
    key, group, order, copies = free_names(docs, "text_key", "class_key", "keeper", "copies")
    text_key = F.unhex(F.md5(F.coalesce(text, F.lit(""))))
    classes = text_classes(docs, text, threshold).toDF(key, group)
    texts = (docs.select(text_key.alias(key), F.struct(
        F.col(doc_id).isNull().alias("none"), F.col(doc_id).alias("id"), text_key.alias("text")).alias(order))
        .groupBy(key, order).agg(F.count(F.lit(1)).alias(copies)).join(classes, key, "left")
        .groupBy(F.coalesce(group, key).alias(group)).agg(F.min(F.struct(order, copies)).alias(order)))
    keepers = materialize(texts.select(
        F.col(f"{order}.{order}.text").alias(key), F.col(f"{order}.{order}.id").alias(order),
        F.col(f"{order}.{copies}").alias(copies)), "near_duplicates")
    kept = docs.withColumn(key, text_key).alias("d").join(
        keepers.alias("k"), (F.col(f"d.{key}") == F.col(f"k.{key}")) & F.col(f"d.`{doc_id}`").eqNullSafe(F.col(f"k.{order}")))
    columns = [F.col(f"d.`{c}`") for c in docs.columns]
    single = kept.where(F.col(f"k.{copies}") == 1).select(columns)
    repeated = kept.where(F.col(f"k.{copies}") > 1).select(*columns, F.col(f"d.{key}"))
    return single.union(repeated.dropDuplicates([key]).drop(key))
