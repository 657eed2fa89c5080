"""Decided applications whose proposals are most like those of open ones.

Proposals are ranked by BM25 over an inverted index: each council's words, with
what each adds to the score of every proposal that holds it.  Open and decided
proposals of a council are dealt into blocks of a bounded number of words.  Each
pair of blocks is compared inside one task, which keeps the best few for every
open proposal, so pairs of proposals are never written or shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plansight.session import Scratch, materialize, ship_package

#: Scores are rounded to this many decimals before they are compared.
DECIMALS = 6
#: More than rounding can change a score by.
_MARGIN = 2e-6
#: Words of the proposals of a block, repeats within a proposal left out.
BLOCK_WORDS = 1 << 19


def proposal_words(text: str) -> Column:
    """Runs of letters in lower case, sorted, with repeats."""
    return F.array_sort(F.transform(F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), 1), F.lower))


def _worded(applications: DataFrame, words: Column) -> DataFrame:
    """Applications with a word in their proposal; equal lists of words share a ``bag``."""
    return applications.withColumn("words", words).where(F.size("words") > 0).withColumn(
        "bag", F.unhex(F.md5(F.array_join("words", " "))))


def _index(bags: DataFrame) -> DataFrame:
    """(council, word, bag, gain): what a word adds to the score of a proposal."""
    length = F.size("words")
    councils = bags.groupBy("council").agg(
        F.sum("copies").alias("all"), (F.sum(F.col("copies") * length) / F.sum("copies")).alias("usual"))
    found = bags.select("council", "bag", "copies", length.alias("length"), F.explode("words").alias("word")).groupBy(
        "council", "bag", "copies", "length", "word").agg(F.count(F.lit(1)).alias("f"))
    holding = found.groupBy("council", "word").agg(F.sum("copies").alias("n"))
    rarity = F.log(1 + (F.col("all") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    gain = rarity * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("length") / F.col("usual"))
    return found.join(holding, ["council", "word"]).join(councils, "council").select("council", "word", "bag", gain.alias("gain"))


def _best(past: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """(council, query, bag, score, first): for each proposal of ``asked`` the ``k``
    of ``past`` with the highest scores; of equal ones those with the lowest ``first``."""
    past = past.sort_by("first")
    words = pc.list_flatten(past.column("words")).combine_chunks().dictionary_encode()
    code = words.indices.to_numpy()
    order = np.argsort(code, kind="stable")
    holder = np.repeat(np.arange(len(past)), pc.list_value_length(past.column("words")).to_numpy())[order]
    gain = pc.list_flatten(past.column("gains")).to_numpy()[order]
    starts = np.searchsorted(code[order], np.arange(len(words.dictionary) + 1))
    wanted = pc.fill_null(pc.index_in(pc.list_flatten(asked.column("words")), words.dictionary), -1).to_numpy()
    cuts = np.cumsum(pc.list_value_length(asked.column("words")).to_numpy())[:-1]
    rows, found, scores = [], [], []
    for row, codes in enumerate(np.split(wanted, cuts) if len(asked) else []):
        total = np.zeros(len(past))
        for low, high in zip(starts[codes[codes >= 0]], starts[codes[codes >= 0] + 1]):
            total[holder[low:high]] += gain[low:high]
        least = np.partition(total, -k)[-k] if len(total) > k else 0.0
        near = np.flatnonzero((total > 0) & (total >= least - _MARGIN))
        score = np.round(total[near], DECIMALS)
        first = np.argsort(-score, kind="stable")[:k]
        rows.append(np.full(len(first), row))
        found.append(near[first])
        scores.append(score[first])
    join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
    rows, found = join(rows, np.int64), join(found, np.int64)
    return pa.table({"council": asked.column("council").take(rows), "query": asked.column("query").take(rows),
                     "bag": past.column("bag").take(found), "score": join(scores, float), "first": past.column("first").take(found)})


def precedents(undecided: DataFrame, decided: DataFrame, k: int) -> DataFrame:
    """(council, url, rank, precedent_url, decision, score): for each undecided
    application the ``k`` decided ones of its council with the highest scores.

    Both tables have council, url and description, the second one decision too.
    Equal scores are ranked by url.  Proposals without a common word never match."""
    spark = undecided.sparkSession
    ship_package(spark)
    query, pair = ["council", "query"], ["council", "past_block", "asked_block"]
    with Scratch(spark, "precedents") as scratch:
        wanted = scratch.table(_worded(undecided, F.array_distinct(proposal_words("description")))
                               .select("council", "url", "words", F.col("bag").alias("query")))
        past = scratch.table(_worded(decided, proposal_words("description")).select("council", "url", "decision", "words", "bag"))
        bags = past.groupBy("council", "bag").agg(F.min("words").alias("words"), F.count(F.lit(1)).alias("copies"), F.min("url").alias("first"))
        bags = scratch.table(bags)
        gains = _index(bags).groupBy("council", "bag").agg(F.collect_list("word").alias("words"), F.collect_list("gain").alias("gains"))
        asked = scratch.table(wanted.select(*query, "words").distinct())

        blocks = lambda table, name: table.groupBy("council").agg(F.ceil(F.sum(F.size("words")) / BLOCK_WORDS).alias(name))
        sizes = scratch.table(blocks(bags, "past_blocks").join(blocks(asked, "asked_blocks"), "council"))
        every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
        # As many tasks as shuffles have: little data can be much work here.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        dealt = lambda table, own, other, name: table.join(sizes, "council").withColumns(
            {f"{own}_block": F.pmod(F.xxhash64(name), F.col(f"{own}_blocks")), f"{other}_block": every(f"{other}_blocks")}).drop(
            "past_blocks", "asked_blocks").repartition(tasks, *pair).groupBy(*pair)
        scored = dealt(gains.join(bags.select("council", "bag", "first"), ["council", "bag"]), "past", "asked", "bag").cogroup(
            dealt(asked, "asked", "past", "query")).applyInArrow(
            lambda past, asked: _best(past, asked, k), "council string, query binary, bag binary, score double, first string")
        by_score = Window.partitionBy(*query).orderBy(F.desc("score"), "first")
        scored = scored.withColumn("nth", F.row_number().over(by_score)).where(F.col("nth") <= k).drop("nth", "first")
        # Of applications with equal proposals only the first k can be ranked.
        first = Window.partitionBy("council", "bag").orderBy("url")
        places = past.select("council", "bag", F.col("url").alias("precedent_url"), "decision", F.row_number().over(first).alias("nth")).where(
            F.col("nth") <= k).drop("nth")
        final = Window.partitionBy(*query).orderBy(F.desc("score"), "precedent_url")
        ranked = scored.join(places, ["council", "bag"]).withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
        return materialize(wanted.select(*query, "url").join(ranked, query).select(
            "council", "url", "rank", "precedent_url", "decision", "score"), "precedents")
