"""Benchmark passages in a corpus.

Documents are compared with a benchmark item in windows of the item's own
length.  A window gets a SimHash fingerprint of its words (Charikar, 2002).
Fingerprints within ``RADIUS`` bits are found by equality alone: of four
16-bit blocks, one at least differs in a quarter of the radius at most, and
each item is listed under all block values that close.  Pairs found this way
are verified by the weighted Jaccard similarity of their word shingles.

Windows are laid where they can match.  An item that shares its shingles to
the required degree lacks few of its words, so one of a small number of its
words must be there; windows are aligned on these, the longest and so the
rarest ones.

All steps are DataFrame operations; no Python runs in the tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plansight.llm.rows import free_names, small
from plansight.session import Scratch, materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 15
#: Anchor words compared with the corpus in one pass over it.
ANCHORS_PER_PASS = 200_000


def _words(text: Column) -> Column:
    """Runs of letters, marks and digits in lower case; the first and the last
    element may be empty."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", -1)


def _text_key(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")))


def _anchors(items: DataFrame, threshold: float) -> DataFrame:
    """(word, offset, size): the words of which one at least is in every
    window that is similar enough."""
    shingles = F.greatest(F.col("size") - SHINGLE_WORDS + 1, F.lit(1))
    needed = F.floor((1 - F.lit(threshold)) * shingles + 1e-9).cast("int") + 1
    ranked = F.array_sort(F.transform(F.array_distinct("words"), lambda w: F.struct((-F.length(w)).alias("l"), w.alias("word"))))
    return (items.select("size", "words", F.explode(F.slice(ranked, F.lit(1), needed)).alias("rare"))
            .select("size", F.col("rare.word").alias("word"), F.posexplode("words").alias("offset", "own"))
            .where("own = word").select("word", "offset", "size").distinct())


def _windows(docs: DataFrame, anchors: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(text_key, doc_id, size, window) for each place aligned on an anchor."""
    words = docs.select(_text_key(F.col(text)).alias("text_key"), F.col(doc_id).alias("doc_id"), _words(F.col(text)).alias("words"))
    placed = words.select("*", F.posexplode("words").alias("position", "word"))
    passes = anchors.count() // ANCHORS_PER_PASS + 1
    found = []
    for i in range(passes):
        # The bound on a pass is what makes the broadcast safe.
        part = anchors.where(F.pmod(F.xxhash64("word"), F.lit(passes)) == i)
        start = F.greatest(F.col("position") - F.col("offset"), F.lit(0))
        found.append(placed.join(F.broadcast(part), "word").select(
            "text_key", "doc_id", "size", F.array_join(F.slice("words", start + 1, F.col("size")), " ").alias("window")))
    return reduce(DataFrame.union, found).distinct()


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """(keys, fingerprint): the SimHash of column ``window``, words between
    single spaces.  Bit i is set if it is set in most of the words' hashes."""
    word = texts.select(*keys, F.explode(F.split("window", " ")).alias("word")).select(*keys, F.xxhash64("word").alias("hash"))
    # Each sum counts two bits, one in either half of a long.
    counts = word.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *[
        F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(F.lit((1 << 32) | 1))).alias(f"bits{i}") for i in range(32)])
    bits = [F.when(F.shiftrightunsigned(f"bits{i}", 32 * half).bitwiseAND(F.lit((1 << 32) - 1)) * 2 > F.col("n"),
                   F.shiftleft(F.lit(1).cast("long"), i + 32 * half)).otherwise(F.lit(0).cast("long"))
            for i in range(32) for half in (0, 1)]
    return counts.select(*keys, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def _blocks(fingerprint: str) -> Column:
    return F.array(*[F.shiftrightunsigned(fingerprint, 16 * i).bitwiseAND(F.lit(0xFFFF)).cast("int") for i in range(4)])


def _shingles(texts: DataFrame, *keys: str) -> DataFrame:
    """(keys, shingle, weight) of column ``window``; a shingle weighs its
    number of occurrences.  Fewer words than a shingle's are one shingle."""
    words = F.split("window", " ")
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1)))
    return (texts.select(*keys, words.alias("words"), F.explode(starts).alias("start"))
            .select(*keys, F.xxhash64(F.array_join(F.slice("words", F.col("start"), F.lit(SHINGLE_WORDS)), " ")).alias("shingle"))
            .groupBy(*keys, "shingle").agg(F.count(F.lit(1)).alias("weight")))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """(text_key, doc_id, item_id, similarity), one row for each document and
    benchmark item of which a passage at or above ``threshold`` is in it.

    ``text_key`` is the MD5 of the document's text.  Texts and items without
    words, null ones among them, match nothing.  Repeated rows count once."""
    spark = docs.sparkSession
    with Scratch(spark, "benchmark_matches") as scratch:
        words = F.filter(_words(F.col(item_text)), lambda w: w != "")
        items = scratch.table(benchmark.select(F.col(item_id).alias("item_id"), words.alias("words")).distinct()
                              .where(F.size("words") > 0).select(
            "item_id", "words", F.size("words").alias("size"), F.array_join("words", " ").alias("window")))
        anchors = scratch.table(_anchors(items, threshold))
        windows = scratch.table(_windows(docs, anchors, doc_id, text))

        near = F.filter(F.sequence(F.lit(0), F.lit(0xFFFF)), lambda x: F.bit_count(x) <= RADIUS // 4)
        of_items = scratch.table(fingerprints(items.select("size", "window").distinct(), "size", "window"))
        of_windows = scratch.table(fingerprints(windows.select("size", "window").distinct(), "size", "window"))
        # Only fingerprints are compared; the words join their pairs later.
        listed = scratch.table(
            of_items.select("size", F.col("fingerprint").alias("item_print")).distinct()
            .select("*", F.posexplode(_blocks("item_print")).alias("block", "value"))
            .select("size", "item_print", "block", "value", F.explode(near).alias("change"))
            .select("size", "item_print", "block", F.col("value").bitwiseXOR(F.col("change")).alias("value")))
        close = (of_windows.select("size", "fingerprint").distinct()
                 .select("*", F.posexplode(_blocks("fingerprint")).alias("block", "value"))
                 .join(listed, ["size", "block", "value"])
                 .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS)
                 .select("size", "fingerprint", "item_print").distinct())
        pairs = scratch.table(
            close.join(of_windows, ["size", "fingerprint"])
            .join(of_items.select("size", F.col("fingerprint").alias("item_print"), F.col("window").alias("item")), ["size", "item_print"])
            .select("window", "item"))

        left = _shingles(pairs.select("window").distinct(), "window")
        right = _shingles(pairs.select(F.col("item").alias("window")).distinct(), "window").toDF("item", "shingle", "item_weight")
        shared = (pairs.join(left, "window").join(right, ["item", "shingle"])
                  .groupBy("window", "item").agg(F.sum(F.least("weight", "item_weight")).alias("shared")))
        total = lambda c: F.greatest(F.size(F.split(c, " ")) - SHINGLE_WORDS + 1, F.lit(1))
        alike = shared.select("window", "item", (F.col("shared") / (total("window") + total("item") - F.col("shared"))).alias("similarity"))
        alike = alike.where(F.col("similarity") >= threshold)
        named = alike.join(items.select("item_id", F.col("window").alias("item")), "item").select("window", "item_id", "similarity")
        return materialize(windows.join(named, "window").groupBy("text_key", "doc_id", "item_id").agg(
            F.max("similarity").alias("similarity")), "benchmark_matches")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      threshold: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    (key,) = free_names(docs, "text_key")
    found = benchmark_matches(docs, benchmark, doc_id, text, threshold=threshold).select(F.col("text_key").alias(key))
    found = materialize(found.distinct(), "contaminated_texts")
    return docs.withColumn(key, _text_key(F.col(text))).join(small(found), key, "left_anti").select(
        *[F.col(f"`{c}`") for c in docs.columns])
